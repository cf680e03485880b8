"""Sharding by draws down a tree of regions, racks and shards.

Each region sends a row a series of offers, spaced by exponential gaps in proportion to the
region's size, so the region of the first offer is a weighted hash draw. Further draws lead the
offer down to a rack and to one of its places. A place takes the offer with the chance of its
shard's weight; an empty place takes none, and the region makes its next offer. All draws are
hashes of the id and the place in the tree. So more weight for a shard only moves rows into it,
less weight only out of it, and a new shard takes rows from all others without moving any between
them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargrain.llm.text import mix
from stargrain.operators.keys import assign_dense_keys

# Racks in a region and places in a rack.
RACKS, PLACES = 4, 4


def _draw(ids: np.ndarray, *node: int) -> np.ndarray:
    """A number above 0 and up to 1 for each id at one node of the tree."""
    for part in node:
        ids = mix(ids + np.uint64((part + 1) * 0xD1342543DE82EF95 % 2**64))
    return ((ids >> np.uint64(11)) + np.uint64(1)) * 2.0**-53


def _choose(ids: np.ndarray, count: int, *node: int) -> np.ndarray:
    """One of ``count`` children of equal size, by the smallest draw."""
    return np.argmin([_draw(ids, *node, child) for child in range(count)], axis=0)


def place(ids: np.ndarray, weights: Sequence[float]) -> np.ndarray:
    """Shard of each id (unsigned 64-bit hashes). ``weights`` has a number from 0 to 1 for each
    shard, not all of them 0; shards fill the places of the tree in turn."""
    size = RACKS * PLACES
    shard, first = np.full(len(ids), -1), np.full(len(ids), np.inf)
    for region in range(0, len(weights), size):
        taken = np.zeros(size)
        taken[: len(weights) - region] = weights[region : region + size]
        if not taken.any():
            continue
        rows, times, turn = np.arange(len(ids)), np.zeros(len(ids)), 0
        while len(rows):
            keys = ids[rows]
            times = times - np.log(_draw(keys, region, turn)) / size
            # Another region's offer came first.
            early = times < first[rows]
            rows, times, keys = rows[early], times[early], keys[early]
            rack = _choose(keys, RACKS, region, turn, 1)
            # Racks draw apart, as the rack is part of what the next draw hashes.
            keys_in_rack = mix(keys ^ rack.astype(np.uint64))
            at = rack * PLACES + _choose(keys_in_rack, PLACES, region, turn, 2)
            accepted = _draw(mix(keys ^ at.astype(np.uint64)), region, turn, 3) <= taken[at]
            shard[rows[accepted]] = region + at[accepted]
            first[rows[accepted]] = times[accepted]
            rows, times, turn = rows[~accepted], times[~accepted], turn + 1
    return shard


def shard_of(id_col: str | Column, weights: Sequence[float]) -> Column:
    """The shard of a row, which only its id and the weights decide."""

    @F.pandas_udf("int")
    def placed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for hashes in batches:
            yield pd.Series(place(hashes.to_numpy(np.int64).view(np.uint64), weights).astype(np.int32))

    return placed(F.xxhash64(id_col))


def assign_shards(docs: DataFrame, id_col: str = "doc_id", weights: Sequence[float] = (1.0,) * 40) -> DataFrame:
    """``docs`` with the columns shard (from 0), slot (the row's number in its shard, from 0 without
    gaps, in the order of ids) and grown_shard (its shard if one more of weight 1 were added).

    Rows with equal ids share a shard, those with a NULL id too. Columns of these three names are
    replaced. The rows are written once to the shared folder, so pass narrow ones where texts
    aren't needed.
    """
    others = [f"`{c}`" for c in docs.columns if c not in ("shard", "slot", "grown_shard")]
    rows = docs.select(
        F.struct(*others).alias("doc"),
        F.col(id_col).alias("id"),
        shard_of(id_col, weights).alias("shard"),
        shard_of(id_col, (*weights, 1.0)).alias("grown_shard"),
    )
    rows = assign_dense_keys(rows, ["shard", "id"], "position")
    # One row a shard.
    starts = F.broadcast(rows.groupBy("shard").agg(F.min("position").alias("start")))
    slot = (F.col("position") - F.col("start")).alias("slot")
    return rows.join(starts, "shard").select("doc.*", "shard", slot, "grown_shard")


def write_shards(docs: DataFrame, folder: str, id_col: str = "doc_id", weights: Sequence[float] = (1.0,) * 40) -> None:
    """Writes ``docs`` as Parquet into the new folder ``folder``, a subfolder ``shard=N`` for each
    shard. Rows are dealt by ranges of shard and id, so a large shard is written by several tasks."""
    rows = docs.drop("shard").withColumn("shard", shard_of(id_col, weights))
    rows = rows.repartitionByRange("shard", F.col(id_col)).sortWithinPartitions("shard", F.col(id_col))
    rows.write.partitionBy("shard").parquet(folder)
