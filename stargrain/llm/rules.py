"""Quality rules: counts of words, symbols and repetition, and the divergence of a text's
histograms from its language.

Two histograms are taken of each text: its bytes by character class, and its words by a list of
common words. The references are the sums over all texts of the same language. A text whose
Jensen-Shannon distance from its reference is large isn't running prose of that language. Short
texts are spared, as their histograms differ by chance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargrain.llm.text import utf8
from stargrain.session import new_work_dir

SYMBOLS = b"#*$%&|<>"
# Character classes; the bytes in none of them (of non-ASCII letters) are the last class.
CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\n\r\x0b\x0c",
    b".,;:'\"()-",
    b"!?",
    SYMBOLS,
)
# The commonest function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for it as was with be by on not this are or from at which "
    "der die das und den von zu mit sich des auf für ist im dem nicht ein eine "
    "le la les et des du un une est en que qui dans pour pas sur au avec "
    "el los las y del que una por con no para su al lo como más"
).split()


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found twice or more, the first one included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, reach = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + 3 - max(at, reach)
            reach = at + 3
    return covered


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _without(text: bytes, bytes_: bytes) -> int:
    return len(text.translate(None, bytes_))


def _measures(common: list[bytes], text: bytes) -> tuple:
    words = text.split()
    chars = _without(text, bytes(range(0x80, 0xC0)))
    classes = [len(text) - _without(text, c) for c in CLASSES]
    counts = Counter(text.lower().split())
    known = [counts.get(w, 0) for w in common]
    return (
        len(words),
        chars - classes[3],
        classes[CLASSES.index(SYMBOLS)],
        repeated_lines(text),
        repeated_words(words),
        [*classes, len(text) - sum(classes)],
        [*known, len(words) - sum(known)],
    )


def _measured(
    common: list[bytes], text_col: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    longs = pa.int64()
    kinds = [longs] * 5 + [pa.list_(longs)] * 2
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for batch in batches:
        rows = zip(*[_measures(common, text) for text in utf8(batch, text_col)])
        columns = list(rows) or [[]] * 7
        kept = {n: batch.column(n) for n in batch.schema.names if n != text_col}
        new = {
            n: pa.array(c, k) for n, c, k in zip([*names, "classes", "common"], columns, kinds)
        }
        yield pa.RecordBatch.from_pydict(kept | new)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _distance(name: str, size: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of the counts in column ``name``, ``size`` together,
    from the reference's shares."""

    def part(p, q):
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(
        F.transform(name, lambda x: x / size), f"all_{name}", lambda p, q: part(p, q) + part(q, p)
    )
    return F.sqrt(F.greatest(_sum(terms) / 2, F.lit(0.0)))


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    common_words: list[str] = COMMON_WORDS,
    min_words: int = 50,
    most_repeated: int = 50,
    min_common: int = 100,
    most_class_distance: float = 0.3,
    most_common_distance: float = 0.5,
) -> DataFrame:
    """One row per row of ``docs``: id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, class_distance and common_distance.

    ``base_failed``: fewer than ``min_words`` words, or more than ``most_repeated`` per cent of
    them in repeated windows. The other texts are kept if both distances are within bounds; the
    common words of a text count from ``min_common`` words on. NULL and empty texts have no
    words and fail. A NULL language is a language of its own. The text is read once; its counts
    are written to the shared folder.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "rules")
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(language_col).alias("language"), F.col(text_col).alias("text")
    )
    kind = rows.schema["id"].dataType.simpleString()
    common = [w.encode() for w in common_words]
    rows.mapInArrow(
        partial(_measured, common, "text"),
        f"id {kind}, language string, n_words long, word_chars long, n_symbols long, "
        "n_dup_lines long, n_repeat_words long, classes array<long>, common array<long>",
    ).write.parquet(folder)
    measured = spark.read.parquet(folder)

    def sums(column: str, size: int) -> Column:
        return F.array(*[F.sum(F.get(column, F.lit(i))) for i in range(size)])

    def shares(name: str) -> Column:
        return F.transform(name, lambda x: x / F.col(f"{name}_size"))

    # A row per language code; the join is Spark's choice by size.
    references = measured.groupBy(F.col("language").alias("other")).agg(
        sums("classes", len(CLASSES) + 1).alias("all_classes"),
        sums("common", len(common) + 1).alias("all_common"),
    )
    references = references.withColumns(
        {f"{n}_size": _sum(F.col(n)) for n in ("all_classes", "all_common")}
    ).select("other", *[shares(n).alias(n) for n in ("all_classes", "all_common")])
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")
    )
    some = F.col("n_words") > 0
    judged = measured.join(references, F.col("language").eqNullSafe(F.col("other")))
    judged = judged.withColumn("n_bytes", _sum(F.col("classes"))).withColumns(
        {
            "base_failed": base_failed,
            "class_distance": F.when(some, _distance("classes", F.col("n_bytes"))),
            "common_distance": F.when(some, _distance("common", F.col("n_words"))),
        }
    )
    kept = (
        ~F.col("base_failed")
        & (F.col("class_distance") <= most_class_distance)
        & ((F.col("n_words") < min_common) | (F.col("common_distance") <= most_common_distance))
    )
    return judged.select(
        F.col("id").alias(id_col),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce(kept, F.lit(False)).alias("kept"),
        "class_distance", "common_distance",
    )
