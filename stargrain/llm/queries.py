"""The jobs of this package over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargrain.llm import (
    bpe,
    centroids,
    classifier,
    copies,
    licenses,
    lm,
    mixing,
    near,
    records,
    rules,
    sharding,
    urls,
)
from stargrain.session import new_work_dir
from stargrain.sources.files import read_table


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licenses.license_summary(licenses.scan_licenses(read_table(spark, folder, "documents")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.Mixture(read_table(spark, folder, "documents")).report()


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal text, and the one that stays."""
    return copies.find_copies(read_table(spark, folder, "documents"))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Token record files of all documents, read back through their offset index."""
    work = new_work_dir(spark, "records")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = read_table(spark, folder, "documents")
    records.write_records(documents, f"{work}/files", tokenizer, end_id=1)
    return records.write_index(spark, f"{work}/files", work)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level tokens and of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encoding_digests(read_table(spark, folder, "documents"), tokenizer)


def prose_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is prose."""
    return rules.judge_quality(read_table(spark, folder, "documents"))


def fitness_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents as (doc_id, good): fit for training if of quality and not toxic."""
    return read_table(spark, folder, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good")
    )


def _shown_document(url: Column) -> Column:
    """The number in an address whose path is a two-letter language and a document's number, as in
    /en/474, /en/474/ or /en/474.html; NULL for other addresses."""
    path = urls.host_and_path(url)[1]
    return F.regexp_extract(path, r"^/[A-Za-z]{2}/([0-9]+)(?:/|\.html)?\z", 1).try_cast("long")


# The same by DuckDB.
DOCUMENT_PAGES_SQL = r"""
SELECT page_id, doc_id
FROM (SELECT page_id, regexp_extract(split_part(split_part(url, '#', 1), '?', 1),
        '^[^:/]*://[^/]*/[A-Za-z]{2}/([0-9]+)(/|\.html)?$', 1) AS number FROM pages)
JOIN documents ON doc_id = try_cast(number AS BIGINT)"""


def document_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which document each page shows, by the page's address; pages of no known document are left out."""
    pages = read_table(spark, folder, "pages").select("page_id", _shown_document(F.col("url")).alias("doc_id"))
    return pages.join(read_table(spark, folder, "documents").select("doc_id"), "doc_id").select("page_id", "doc_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed. The labels of documents are those of the pages that show
    them."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = pages.select("url", _shown_document(F.col("url")).alias("doc_id")).join(
        fitness_labels(spark, folder), "doc_id"
    )
    return urls.judge_urls(pages, labels.select("url", (1 - F.col("good")).alias("bad")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, and whether it stays."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    judged = classifier.classify_quality(documents, fitness_labels(spark, folder), with_text=False)
    return judged.select("doc.doc_id", *judged.columns[1:])


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that are linked by near-equal texts."""
    return near.find_near_copies(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out of the model."""
    part = F.crc32(F.col("doc_id").cast("string")) % 7
    return lm.score_documents(read_table(spark, folder, "documents"), part == 2)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest of 40 centroids for every embedding, and how close the clusters are."""
    return centroids.cluster_vectors(read_table(spark, folder, "embeddings")).report()


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document and its place there. Only id and weights decide, so that a new shard
    moves few documents."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.assign_shards(documents)
