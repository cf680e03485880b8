"""Groups spelling variants: words that differ by one letter, found by sorting rotations.

A word is marked with a terminator and turned into all its rotations (a permuterm index). Take a
rotation that ends in the letter to be edited: without it, it is a prefix that the rotations of all
words with another letter there begin with, and that equals a whole rotation of the word without
that letter. So each rotation is entered twice, whole and without its last letter. Sorting
puts a word's neighbours beside it, and one scan of each group finds how many there are and which
is the most frequent. A group has one entry for each letter at most, and its pairs are never listed.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargrain.llm.text import ascii_lower
from stargrain.session import new_work_dir

LETTERS = "[A-Za-zÀ-ÿ]+"
END = "\0"


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each run of Latin letters in a text: ``id_col`` and word, A-Z lower-cased. A NULL
    or empty text has none."""
    runs = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(id_col), F.explode(runs).alias("word"))


def _neighbours(words: DataFrame) -> DataFrame:
    """word, n_near and near (-n and word of the most frequent neighbour) of words that have any."""
    rotations = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    at, one, marked = F.col("at"), F.lit(1), F.concat(F.substr("word", F.col("at") + 1), F.lit(END))
    whole = rotations.select(
        "word", "n", F.concat(marked, F.substr("word", one, at)).alias("prefix"), F.lit(None).cast("int").alias("drops")
    )
    # Of equal letters in a row, leaving out any gives the same word; only the first counts.
    letter, letter_before = F.substr("word", at, one), F.substr("word", at - 1, one)
    edited = rotations.where("at > 0").select(
        "word",
        "n",
        F.concat(marked, F.substr("word", one, at - 1)).alias("prefix"),
        ((at == 1) | (letter != letter_before)).cast("int").alias("drops"),
    )
    group = Window.partitionBy("prefix")
    ranked = group.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("minus_n"), "word")
    groups = whole.union(edited).select(
        "word",
        "drops",
        F.count("*").over(group).alias("size"),
        F.count("drops").over(group).alias("edited"),
        F.sum("drops").over(group).alias("all_drops"),
        F.first(entry).over(ranked).alias("first"),
        F.nth_value(entry, 2).over(ranked).alias("second"),
    )
    shorter = F.col("size") - F.col("edited")
    return (
        groups.where("size > 1")
        .select(
            "word",
            F.when(F.col("drops").isNull(), F.col("all_drops"))
            .otherwise(F.col("edited") - 1 + F.col("drops") * shorter)
            .alias("near"),
            F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first")).alias("best"),
        )
        .groupBy("word")
        .agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    )


def group_variants(
    words: DataFrame, word_col: str = "word", least_letters: int = 5, least_count: int = 3, times: int = 2
) -> DataFrame:
    """word, form, root, n, n_near and form_n of every distinct word of ``least_letters`` code points
    that stands on ``least_count`` rows (n) or more.

    n_near is the number of such words that differ by exactly one inserted, deleted or replaced code
    point. form is the most frequent of them, the first in code-point order if there are several,
    where it is at least ``times`` (2 or more) times as frequent as the word; else it and form_n are
    NULL. root is the last word that forms lead to. NULL words and ones with a U+0000 are left out.
    """
    spark = words.sparkSession
    folder = new_work_dir(spark, "variants")
    counts = words.groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n"))
    known = (F.length("word") >= least_letters) & (F.col("n") >= least_count)
    counts = counts.where(known & ~F.contains("word", F.lit(END)))
    counts.write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    near = _neighbours(counts).withColumnRenamed("word", "of")
    found = counts.join(near, F.col("word") == F.col("of"), "left")
    more = -F.col("best.minus_n") >= times * F.col("n")
    found = found.select(
        "word",
        F.when(more, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(more, -F.col("best.minus_n")).alias("form_n"),
    )
    found.write.parquet(f"{folder}/forms")
    found = spark.read.parquet(f"{folder}/forms")
    # Counts at least double with each form, so a chain is short; each turn doubles the steps taken.
    most = found.agg(F.max("n")).first()[0] or 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for turn in range(ceil(log2(log2(most) + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        roots.write.parquet(f"{folder}/roots{turn}")
        roots = spark.read.parquet(f"{folder}/roots{turn}")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
