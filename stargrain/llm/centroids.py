"""Centroid clustering of vectors in whole numbers, with dot products that are kept and updated.

The squared distance of vector x to centroid c is |x|² - 2 x·c + |c|². Every vector is stored
together with its dot product with each centroid. When centroids move, each product changes only
by the components that changed, so a round adds x·(new - old) over those and looks for the
nearest centroid again. All numbers are integers, so the result doesn't depend on how the rows
are split among tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargrain.session import drop_work_dir, new_work_dir


class Clustering(NamedTuple):
    """``assigned`` has the id column, cluster and distance of every vector, ``centroids`` one row
    of whole numbers for each cluster."""

    assigned: DataFrame
    centroids: np.ndarray

    def report(self) -> DataFrame:
        """``assigned`` with cluster_inertia and inertia (distances summed over the cluster and
        over all vectors) and centroid_sha256 (of the centroid's numbers joined by commas)."""
        spark = self.assigned.sparkSession
        total = F.sum(F.col("distance").cast("decimal(38,0)"))
        sums = {c: int(s) for c, s in self.assigned.groupBy("cluster").agg(total).collect()}
        rows = [
            (c, sums.get(c, 0), sum(sums.values()), hashlib.sha256(",".join(map(str, x)).encode()).hexdigest())
            for c, x in enumerate(self.centroids.tolist())
        ]
        schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
        # One row a cluster.
        found = F.broadcast(spark.createDataFrame(rows, schema))
        return self.assigned.join(found, "cluster").select(*self.assigned.columns, *found.columns[1:])


def _matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.int64, copy=False).reshape(len(batch), width)


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def _assign(
    centroids: np.ndarray, changes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Adds ``changes`` of the centroids to the stored products and finds the nearest centroid."""
    moved = [(c, np.flatnonzero(row)) for c, row in enumerate(changes) if row.any()]
    lengths = (centroids * centroids).sum(axis=1)
    for batch in batches:
        if not len(batch):
            continue
        x = _matrix(batch, "x", centroids.shape[1])
        if "products" in batch.schema.names:
            products = _matrix(batch, "products", len(centroids)).copy()
        else:
            products = np.zeros((len(x), len(centroids)), np.int64)
        for c, places in moved:
            products[:, c] += x[:, places] @ changes[c, places]
        distances = lengths - 2 * products
        nearest = distances.argmin(axis=1)
        distance = distances[np.arange(len(x)), nearest] + (x * x).sum(axis=1)
        columns = [batch.column("id"), batch.column("x"), _lists(products)]
        columns += [pa.array(nearest.astype(np.int32)), pa.array(distance)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "x", "products", "cluster", "distance"])


def _sums(width: int, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the vectors of each cluster by component; component ``width`` has their number."""
    totals = np.zeros((k, width + 1), np.int64)
    for batch in batches:
        clusters = batch.column("cluster").to_numpy()
        order = np.argsort(clusters, kind="stable")
        found, starts = np.unique(clusters[order], return_index=True)
        if len(found):
            x = _matrix(batch, "x", width)[order]
            totals[found, :width] += np.add.reduceat(x, starts)
            totals[found, width] += np.diff(starts, append=len(order))
    c, place = np.nonzero(totals)
    columns = [pa.array(c.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(totals[c, place])]
    yield pa.RecordBatch.from_arrays(columns, ["cluster", "place", "total"])


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    width: int = 64,
    k: int = 40,
    rounds: int = 5,
    scale: int = 256,
    seed: int = 2,
) -> Clustering:
    """Clusters the vectors of ``width`` components, none of them NULL, NaN or infinite; other rows
    are left out. A component x counts as the whole number floor(``scale`` * x).

    The first centroids are the ``k`` vectors with the smallest SHA-256 of "seed:id" (fewer vectors
    make fewer clusters; of repeated ids, the smaller vector comes first; a NULL id counts as
    empty). Each round assigns every vector to its nearest centroid, the lower number if two are as
    near, and moves each centroid to the floor of its vectors' mean. One without vectors stays.
    After ``rounds`` rounds, or when no centroid moves, the last assignment is the result.

    Components so large that a distance could pass 64 bits raise an error. Vectors are read twice
    and then kept in the shared folder, a copy for each round; earlier copies are removed. Only
    centroids and their sums reach the driver.
    """
    spark = vectors.sparkSession
    limit = isqrt((1 << 62) // (4 * width))
    finite = F.forall(F.col(vector_col), lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    whole = F.transform(F.col(vector_col), lambda v: F.floor(v.cast("double") * scale))
    small = F.forall("x", lambda v: v.between(-limit, limit))
    error = F.raise_error(F.lit(f"a component is beyond {limit} / {scale}")).cast("array<int>")
    kept = (
        vectors.where((F.size(vector_col) == width) & finite)
        .select(F.col(id_col).alias("id"), whole.alias("x"))
        .withColumn("x", F.when(small, F.col("x").cast("array<int>")).otherwise(error))
    )
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    first = kept.orderBy(F.sha2(name, 256), "x").limit(k).select("x").collect()
    centroids = np.array([row.x for row in first], np.int64).reshape(len(first), width)

    folder, state, changes = new_work_dir(spark, "centroids"), kept, centroids
    id_type = kept.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, x array<int>, products array<long>, cluster int, distance long"
    for turn in range(rounds + 1):
        done = state.mapInArrow(partial(_assign, centroids, changes), schema)
        done.write.parquet(f"{folder}/{turn}")
        if turn:
            drop_work_dir(spark, f"{folder}/{turn - 1}")
        state = spark.read.parquet(f"{folder}/{turn}")
        if turn == rounds:
            break
        sums = state.select("cluster", "x").mapInArrow(
            partial(_sums, width, len(centroids)), "cluster int, place int, total long"
        )
        totals = np.zeros((len(centroids), width + 1), np.int64)
        for c, place, total in sums.groupBy("cluster", "place").agg(F.sum("total")).collect():
            totals[c, place] = total
        counts = totals[:, width:]
        means = np.where(counts > 0, totals[:, :width] // np.maximum(counts, 1), centroids)
        centroids, changes = means, means - centroids
        if not changes.any():
            break
    return Clustering(state.select(F.col("id").alias(id_col), "cluster", "distance"), centroids)
