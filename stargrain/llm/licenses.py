"""Finding licence notices in text by diagonal voting.

Every run of ``gram`` words of a document is hashed and joined to the places where the same run
stands in a licence template. A hit at word p of the document and word q of the template lies on
the diagonal p - q: an unchanged notice puts all its hits on one diagonal, an inserted or lost
word moves the rest to a neighbouring one. Hits are counted per diagonal, neighbouring diagonals
are merged to one span, and a span counts when it covers enough of its template.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stargrain.llm.text import ALNUM_GAP, ascii_lower

# Short phrases that name a licence; only an unchanged phrase counts.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# Sentences of well-known licence notices; the longer ones may be slightly edited. Words marked with
# * tell a licence from its relatives and must be found.
NOTICES = (
    ("apache-2", "you may not use this file except in compliance with the license you may "
     "obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification "
     "are permitted provided that the following conditions are met"),
    ("cc-by", "creative commons attribution 4 0 international license"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international license"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3"),
    *(
        (f"gpl-{number}", "*gnu general public license as published by the free software "
         f"foundation {version} *{number}{end}")
        for number in (2, 3)
        for version, end in (("either version", " of the license"), ("version", ""))
    ),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of "
     "this software and associated documentation files"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
)
# Template number of the entry that every document meets once, so that none is lost.
_EVERY = -1


def _template_grams(
    spark: SparkSession, templates: Sequence[tuple[str, str, bool]], gram: int
) -> DataFrame:
    """One row per run of ``gram`` words of a template: its words, place and template."""
    rows = [(_EVERY, None, False, 1, 0, [""] * gram)]
    for number, (label, text, exact) in enumerate(templates):
        words = text.replace("*", "").split()
        if len(words) < gram:
            raise ValueError(f"a template needs {gram} words at least: {text!r}")
        runs = len(words) - gram + 1
        rows += [(number, label, exact, runs, q, words[q : q + gram]) for q in range(runs)]
    schema = (
        "template int, label string, exact boolean, runs int, place int, words array<string>"
    )
    return spark.createDataFrame(rows, schema).select(
        "template", "label", "exact", "runs", "place",
        F.xxhash64(*[F.col("words")[i] for i in range(gram)]).alias("hash"),
        *[F.col("words")[i].alias(f"t{i}") for i in range(gram)],
    )


def _marked_words_found(
    templates: Sequence[tuple[str, str, bool]], gram: int, places: Column
) -> Column:
    """Whether every marked word of the row's template stands in one of the runs at ``places``."""
    found = F.lit(True)
    for number, (_, text, _) in enumerate(templates):
        words = text.split()
        for at, word in enumerate(words):
            if word.startswith("*"):
                runs = range(max(0, at - gram + 1), min(at, len(words) - gram) + 1)
                inside = F.arrays_overlap(places, F.array(*map(F.lit, runs)))
                found = found & ((F.col("template") != number) | inside)
    return found


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    gram: int = 3,
    min_cover: float = 0.8,
    slack: int = 3,
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_words`` and ``matches``, an array of
    (start, label, exact, cover): the first word (from 0), the licence, whether a phrase matched
    as it stands, and the share of the template found. Matches are sorted by start.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased. ``notices`` may
    lack up to 1 - ``min_cover`` of their word runs and have up to ``slack`` words inserted or
    lost at one place, but not lack a word marked with ``*``; those of up to 6 words must stand
    unchanged. NULL or empty text has no words and no matches; repeated rows and NULL ids are kept
    as separate rows; other columns are ignored. The templates are the only side that is broadcast,
    and their number is fixed by the arguments.
    """
    templates = [(a, b, True) for a, b in phrases] + [(a, b, False) for a, b in notices]
    words = F.array_remove(
        F.split(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))), ALNUM_GAP), ""
    )
    tokens = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), words.alias("w")
    )
    # A run of empty words stands before each document's own runs: it meets the template entry
    # of every document and carries the word count.
    padded = F.concat(F.array_repeat(F.lit(""), gram), "w")
    shifted = [F.slice("p", i + 1, F.size("p") - F.lit(i)).alias(f"w{i}") for i in range(gram)]
    runs = (
        tokens.select("row", "id", F.size("w").alias("n_words"), padded.alias("p"))
        .select("row", "id", "n_words", F.posexplode(F.arrays_zip(*shifted)).alias("at", "run"))
        .select(
            "row", "id", "n_words", (F.col("at") - gram).alias("at"),
            *[F.col("run")[f"w{i}"].alias(f"w{i}") for i in range(gram)],
        )
        .withColumn("hash", F.xxhash64(*[f"w{i}" for i in range(gram)]))
    )
    same_words = F.lit(True)
    for i in range(gram):
        same_words = same_words & (F.col(f"w{i}") == F.col(f"t{i}"))
    # The words are compared after the join, which then has one integer key; a hit whose words
    # differ has no place and so gives no vote.
    hits = (
        runs.join(F.broadcast(_template_grams(docs.sparkSession, templates, gram)), "hash")
        .select(
            "row", "id", "n_words", "template", "label", "exact", "runs",
            F.when(same_words, F.col("place")).alias("place"),
            (F.col("at") - F.col("place")).alias("diagonal"),
        )
        .repartition("row")
    )
    diagonals = hits.groupBy(
        "row", "id", "n_words", "template", "label", "exact", "runs", "diagonal"
    ).agg(F.collect_set("place").alias("places"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.when(
        F.col("exact"), 0
    ).otherwise(slack)
    spans = (
        diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("new").over(order))
        .groupBy("row", "id", "n_words", "template", "label", "exact", "runs", "span")
        .agg(
            F.min(F.col("diagonal") + F.array_min("places")).alias("start"),
            F.array_distinct(F.flatten(F.collect_list("places"))).alias("found"),
        )
        .withColumn("cover", F.size("found") / F.col("runs"))
    )
    enough = F.when(F.col("exact"), F.col("cover") == 1).otherwise(
        (F.col("cover") >= min_cover) & _marked_words_found(templates, gram, F.col("found"))
    )
    match = F.struct(F.col("start").cast("long").alias("start"), "label", "exact", "cover")
    found = F.collect_list(F.when(enough & (F.col("template") != _EVERY), match))
    return spans.groupBy("row", "id", "n_words").agg(
        F.array_sort(found).alias("matches")
    ).select(F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), "matches")


def license_summary(scanned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: places and labels of the exact phrases, all labels, and the best cover."""
    exact = F.filter("matches", lambda m: m["exact"])

    def labels(matches):
        found = F.array_distinct(F.transform(matches, lambda m: m["label"]))
        return F.array_join(F.array_sort(found), ",")

    return scanned.select(
        id_col,
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda m: m["start"])).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(
            F.array_max(F.transform("matches", lambda m: m["cover"])), F.lit(0.0)
        ).alias("score"),
    )
