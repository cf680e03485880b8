"""A quality classifier that knows where documents come from.

A logistic regression on common words and a few style measures gives each document's own
evidence. Hierarchical empirical Bayes adds the evidence of its site: the mean quality of the
documents of a path is shrunk towards that of its host, and the host's towards that of all
documents, the more the fewer documents there are. A path that is better or worse than the
whole moves its documents' log odds by the difference.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargrain.llm.text import pieces, utf8
from stargrain.operators.facts import small_side
from stargrain.session import new_work_dir

# Labelled documents that the regression is fitted on, at most about so many.
TRAINING_ROWS = 10_000

# Lower-cases A-Z and turns everything but letters, digits and non-ASCII bytes into a space.
_WORDS = bytes(
    b if b >= 0x80 or chr(b) in string.ascii_lowercase + string.digits
    else b + 32 if chr(b) in string.ascii_uppercase
    else 32
    for b in range(256)
)
_STYLES = (b"#*$%&|<>{}[]^~=+_@", string.ascii_uppercase.encode(), b"0123456789", b"!?")


def _measures(text: bytes) -> tuple[set[bytes], list[float]]:
    """The distinct words of a text, and its style: shares of kinds of characters, and the
    variety of its words."""
    words = text.translate(_WORDS).split()
    distinct, size = set(words), len(text) + 1
    shares = [(len(text) - len(text.translate(None, kind))) / size for kind in _STYLES]
    count = len(words) or 1
    return distinct, [*shares, len(distinct) / count, len(distinct) / math.sqrt(count)]


def _inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "body"):
        words, styles = zip(*map(_measures, utf8(batch, "body")))
        yield pa.RecordBatch.from_pydict(
            {
                "words": pa.array([[w.decode() for w in s] for s in words], pa.list_(pa.string())),
                "style": pa.array(styles, pa.list_(pa.float64())),
                "good": batch.column("good"),
            }
        )


Weights = tuple[float, dict[bytes, float], list[float]]


def fit_evidence(labelled: DataFrame, vocabulary: int = 2_000) -> Weights:
    """Intercept, word weights and style weights of a regression on rows (body, good), with
    good 1.0 or 0.0. Words of fewer than five texts have no weight."""
    stages = [
        CountVectorizer(
            inputCol="words", outputCol="counts", vocabSize=vocabulary, minDF=5, binary=True
        ),
        VectorAssembler(inputCols=["counts", "styles"], outputCol="features"),
        LogisticRegression(
            featuresCol="features", labelCol="good", regParam=0.0003, elasticNetParam=0.5, maxIter=80
        ),
    ]
    rows = labelled.where("length(body) > 0").select("body", "good")
    inputs = rows.mapInArrow(_inputs, "words array<string>, style array<double>, good double")
    model = Pipeline(stages=stages).fit(inputs.withColumn("styles", array_to_vector("style")))
    known, weights = model.stages[0].vocabulary, model.stages[2].coefficients.toArray().tolist()
    words = {w.encode(): c for w, c in zip(known, weights) if c}
    return model.stages[2].intercept, words, weights[len(known) :]


def _scored(weights: Weights, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the text by the probability that the document is good."""
    intercept, words, styles = weights
    known = set(words)
    for batch in pieces(batches, "body"):
        evidence = []
        for text in utf8(batch, "body"):
            found, style = _measures(text)
            score = intercept + sum(words[w] for w in known & found)
            score += sum(c * x for c, x in zip(styles, style))
            evidence.append(1 / (1 + math.exp(-max(-50.0, min(50.0, score)))))
        yield pa.RecordBatch.from_pydict(
            {"doc": batch.column("doc"), "evidence": pa.array(evidence, pa.float64())}
        )


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    path_col: str = "lang",
    prior_documents: float = 50.0,
    min_quality: float = 0.5,
    training_rows: int = TRAINING_ROWS,
    with_text: bool = True,
) -> DataFrame:
    """One row per row of ``docs``: doc (the whole row as a struct, or all but the text), evidence, host_quality,
    path_quality, quality (0 to 1) and kept.

    ``labels``: rows (``id_col``, good) with good 1 or 0, NULLs ignored; about ``training_rows``
    of them, chosen by a hash of the id, train the regression. With labels of one kind or none
    there is nothing to learn: every document is kept. NULL and empty texts are judged as empty
    texts. A NULL host or path is a value of its own. The documents are written to the shared
    folder with their evidence, as the sites' means need all of them first.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "classifier")
    known = labels.where(f"`{id_col}` is not null and good is not null").groupBy(
        F.col(id_col).alias("id")
    ).agg(F.min("good").cast("double").alias("good"))
    total, kinds = known.agg(F.count("*"), F.countDistinct("good")).first()
    body = F.coalesce(F.col(text_col), F.lit("")).alias("body")
    columns = [f"`{c}`" for c in docs.columns if with_text or c != text_col]
    rows = docs.select(F.struct(*columns).alias("doc"), body)
    if kinds == 2:
        slots = 1 << 20
        share = int(slots * min(1.0, training_rows / total))
        chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(slots)) < share)
        training = docs.select(F.col(id_col).alias("id"), body).join(F.broadcast(chosen), "id")
        training.select("body", "good").write.parquet(f"{folder}/training")
        weights = fit_evidence(spark.read.parquet(f"{folder}/training"))
        kind = rows.schema["doc"].dataType.simpleString()
        scored = rows.mapInArrow(partial(_scored, weights), f"doc {kind}, evidence double")
    else:
        scored = rows.select("doc", F.lit(1.0).alias("evidence"))
    scored.write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")

    site = {"host": F.col("doc")[host_col], "path": F.col("doc")[path_col]}
    paths = scored.groupBy(*[c.alias(n) for n, c in site.items()]).agg(
        F.count("*").alias("n"), F.sum("evidence").alias("good")
    )
    hosts = paths.groupBy(F.col("host").alias("h")).agg(
        F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    )
    overall = hosts.agg(F.sum("host_good") / F.sum("host_n"))

    def shrunk(good: str, n: str, towards: Column) -> Column:
        return (F.col(good) + prior_documents * towards) / (F.col(n) + prior_documents)

    posteriors = (
        paths.join(hosts, F.col("host").eqNullSafe(F.col("h")))
        .withColumn("overall", overall.scalar())
        .withColumn("host_quality", shrunk("host_good", "host_n", F.col("overall")))
        .withColumn("path_quality", shrunk("good", "n", F.col("host_quality")))
        .select("host", "path", "overall", "host_quality", "path_quality")
    )
    posteriors.write.parquet(f"{folder}/sites")
    # Few sites go to the documents, so that texts aren't shuffled.
    posteriors = small_side(spark.read.parquet(f"{folder}/sites"))
    log_odds = (
        _log_odds(F.col("evidence")) + _log_odds(F.col("path_quality")) - _log_odds(F.col("overall"))
    )
    same_site = site["host"].eqNullSafe(F.col("host")) & site["path"].eqNullSafe(F.col("path"))
    return (
        scored.join(posteriors, same_site)
        .withColumn("quality", 1 / (1 + F.exp(-log_odds)))
        .select(
            "doc", "evidence", "host_quality", "path_quality", "quality",
            (F.col("quality") >= min_quality).alias("kept"),
        )
    )
