"""Word count over a text column.

Lines are split at every single separator (empty tokens kept), tokens are exploded and
counted with a two-phase aggregation: each task pre-counts its own tokens, so a very
frequent word moves as one partial count per task, not as every occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargrain.functions.text import split_words


def tokens(df: DataFrame, text_col: str, separator: str = " ", out: str = "word") -> DataFrame:
    """One row per token; NULL lines give none, an empty line gives one empty token."""
    return df.select(F.explode(split_words(F.col(text_col), separator)).alias(out))


def word_counts(
    df: DataFrame, text_col: str, separator: str = " ", word: str = "word", count: str = "cnt"
) -> DataFrame:
    """(word, cnt) for every distinct token, compared exactly (case, accents, punctuation)."""
    return (
        tokens(df, text_col, separator, word)
        .groupBy(word)
        .agg(F.count(F.lit(1)).cast("bigint").alias(count))
    )


def word_counts_lateral(
    df: DataFrame, text_col: str, separator: str = " ", word: str = "word", count: str = "cnt"
) -> DataFrame:
    """The same count with the generator beside the input row (``LATERAL VIEW`` form).

    Kept as its own entry point because the input's other columns stay available to filter
    or group on before counting.
    """
    exploded = df.withColumn(word, F.explode(split_words(F.col(text_col), separator)))
    return exploded.groupBy(word).agg(F.count(F.lit(1)).cast("bigint").alias(count))
