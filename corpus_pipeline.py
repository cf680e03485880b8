"""Preparation of a training corpus from raw documents, as a chain of stages.

Each stage takes (spark, documents so far, folder of the source tables) and returns a DataFrame.
Its result is written before the next stage reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stargrain.llm import bpe, classifier, copies, mixing, near
from stargrain.llm.queries import fitness_labels
from stargrain.session import new_work_dir
from stargrain.sources.files import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    judged = classifier.classify_quality(docs, fitness_labels(spark, folder))
    return judged.where("kept").select("doc.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return copies.drop_copies(docs)


def keep_different(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in their target shares; a document stands once for each copy taken."""
    return mixing.Mixture(docs).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the mixed documents."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_quality),
    ("exact dedup", keep_distinct),
    ("near dedup", keep_different),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the table ``documents``."""
    docs, work = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
