"""Mixing sources to target weights with Pareto order sampling.

Each source has a target number of words. Every document gets the whole copies that its source's
target allows for sure; the remaining fraction is a sample of documents with unequal chances,
drawn by rank: a uniform draw u and an inclusion probability p give the rank
(u / (1 - u)) / (p / (1 - p)), and the lowest ranks are taken until their words fill the rest of
the target. Ranks are compared through a histogram per source, so no source is ever sorted in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargrain.llm.text import word_count
from stargrain.session import new_work_dir

# Cells of the rank histogram of a source: the sample misses its target by half a cell's words
# at most, or half a document's where a cell holds one document.
CELLS = 1 << 16
# A table of at most so many sources (about 100 bytes each) is broadcast.
BROADCAST_SOURCES = 100_000


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, most: float
) -> DataFrame:
    """Targets of the sources of ``sizes`` (source, source_size): ``share`` times all words,
    dealt by weight, none above ``most`` times its source's words.

    Sources take ``weights`` in turn, in code point order, NULL last. What a capped source can't
    take goes to the others by weight. With the sources sorted by words per weight, capping the
    first k leaves (total - capped words) / (weight left) for each unit of weight, and the level
    that fits is the largest of these values. ``share`` above ``most`` caps every source.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(
        weights
    )
    deal = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("weight", F.get(deal, turn))
    cap = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy()
    before = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    capped = F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", (total - capped) / left)
    level = F.max("level").over(everything) if share < most else F.lit(float("inf"))
    return levels.select(
        "source", "source_size", F.least(cap, F.col("weight") * level).alias("target")
    )


class Mixture:
    """A drawn mix: ``plan`` holds one row per source, ``sizes`` one small row per document."""

    def __init__(
        self,
        docs: DataFrame,
        weights: Sequence[float] = (3, 1, 2),
        share: float = 1.5,
        most: float = 2.0,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
        length_power: float = 0.5,
        seed: int = 17,
    ):
        """``length_power`` tilts the inclusion probability with a document's word count: 0
        gives all documents of a source the same chance, 0.5 prefers longer ones mildly.

        NULL and empty texts have no words; NULL is a source of its own. The draw depends on id,
        text and ``seed`` alone, so reruns agree and rows that repeat both share one draw. The
        sizes are written once to the shared folder.
        """
        self.spark = docs.sparkSession
        self.columns = (id_col, text_col, source_col)
        self.length_power, self.seed = length_power, seed
        folder = new_work_dir(self.spark, "mixture")
        self._measured(docs).write.parquet(f"{folder}/sizes")
        self.sizes = self.spark.read.parquet(f"{folder}/sizes")
        sources = self.sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            F.avg(F.pow("size", F.lit(length_power))).alias("mean_length"),
        )
        targets = source_targets(sources.drop("mean_length"), weights, share, most)
        copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
        targets = (
            targets.withColumn("copies", F.coalesce(copies, F.lit(0.0)))
            .withColumn("whole", F.floor("copies"))
            .withColumn("part", F.col("copies") - F.col("whole"))
            .join(
                sources.select(F.col("source").alias("other"), "mean_length"),
                F.col("source").eqNullSafe(F.col("other")),
            )
            .drop("other")
        )
        targets.write.parquet(f"{folder}/targets")
        targets = self.spark.read.parquet(f"{folder}/targets")
        self.small = targets.count() <= BROADCAST_SOURCES
        cells = (
            self._ranked(self.sizes, targets)
            .groupBy("source", "cell")
            .agg(F.sum("size").alias("words"), F.max(F.col("part") * F.col("source_size")).alias("rest"))
        )
        so_far = F.sum("words").over(Window.partitionBy("source").orderBy("cell"))
        cuts = (
            cells.withColumn("middle", so_far - F.col("words") / 2)
            .where(F.col("middle") <= F.col("rest"))
            .groupBy(F.col("source").alias("other"))
            .agg(F.max("cell").alias("cut"))
        )
        targets.join(cuts, F.col("source").eqNullSafe(F.col("other")), "left").drop(
            "other"
        ).write.parquet(f"{folder}/plan")
        self.plan = self.spark.read.parquet(f"{folder}/plan")

    def _measured(self, docs: DataFrame) -> DataFrame:
        id_col, text_col, source_col = (F.col(c) for c in self.columns)
        return docs.select(
            id_col.alias("id"), source_col.alias("source"), *self._measures(id_col, text_col)
        )

    def _measures(self, id_col: Column, text_col: Column) -> list[Column]:
        bits = F.pmod(F.xxhash64(F.lit(self.seed), id_col, text_col), F.lit(1 << 52))
        return [word_count(text_col).alias("size"), ((bits + 0.5) / (1 << 52)).alias("draw")]

    def _ranked(self, sized: DataFrame, plan: DataFrame) -> DataFrame:
        """Rows with their source's plan and the histogram cell of their rank. The join is a
        broadcast for a checked number of sources, otherwise one that Spark splits by size."""
        plan = plan.withColumnRenamed("source", "other")
        joined = sized.join(
            F.broadcast(plan) if self.small else plan,
            F.col("source").eqNullSafe(F.col("other")),
        ).drop("other")
        # A source without any words has a mean of 0.
        odds = F.try_divide(F.col("part") * F.pow("size", F.lit(self.length_power)), F.col("mean_length"))
        chance = F.least(F.lit(0.999), F.coalesce(odds, F.lit(0.0)))
        rank = (F.col("draw") / (1 - F.col("draw"))) * ((1 - chance) / chance)
        # rank / (1 + rank) keeps the order and lies between 0 and 1.
        cell = F.floor(F.when(chance > 0, rank / (1 + rank)).otherwise(1.0) * (CELLS - 1))
        return joined.withColumn("cell", cell)

    @staticmethod
    def _copies() -> Column:
        taken = (F.col("part") > 0) & (F.col("cell") <= F.coalesce(F.col("cut"), F.lit(-1)))
        return F.col("whole") + taken.cast("long")

    def report(self) -> DataFrame:
        """Per document: id, size, source_size, target and taken (words of all its copies)."""
        return self._ranked(self.sizes, self.plan).select(
            F.col("id").alias(self.columns[0]),
            "size",
            "source_size",
            "target",
            (F.col("size") * self._copies()).cast("long").alias("taken"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """The mixed rows of ``docs``, with its columns; a row stands once for each copy."""
        id_col, text_col, source_col = self.columns
        wrapped = docs.select(F.struct("*").alias("doc")).select(
            "doc",
            F.col("doc")[source_col].alias("source"),
            *self._measures(F.col("doc")[id_col], F.col("doc")[text_col]),
        )
        return (
            self._ranked(wrapped, self.plan)
            .select("doc", F.explode(F.array_repeat(F.lit(0), self._copies().cast("int"))))
            .select("doc.*")
        )
