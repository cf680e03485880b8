"""Data-quality scans: ID-number validation and key audits.

Every check is a column expression evaluated inside the scan's generated code; there is no
Python UDF and no row reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargrain.functions import idcard as idc
from stargrain.operators.links import final_keys



def invalid_id_format(df: DataFrame, column: str, row_id: str) -> DataFrame:
    """Rows whose normalised value has the wrong length or an unknown province prefix.
    NULL is never returned; an empty string is (length 0)."""
    norm = idc.normalise(F.col(column))
    return df.select(row_id, norm.alias(column)).where(
        F.col(column).isNotNull() & ~idc.format_ok(F.col(column))
    )


def invalid_id_birth_date(df: DataFrame, column: str, row_id: str) -> DataFrame:
    """Rows passing the format check whose characters 7-14 are not a real date."""
    norm = idc.normalise(F.col(column))
    c = F.col(column)
    return df.select(row_id, norm.alias(column)).where(
        idc.format_ok(c) & ~idc.birth_date_ok(c)
    )


def invalid_id_checksum(df: DataFrame, column: str, row_id: str) -> DataFrame:
    """Rows passing format and birth-date checks with a non-digit among the first 17
    characters or a wrong check character."""
    norm = idc.normalise(F.col(column))
    c = F.col(column)
    return df.select(row_id, norm.alias(column)).where(
        idc.format_ok(c) & idc.birth_date_ok(c) & ~idc.checksum_ok(c)
    )


def id_audit(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """Every row with its normalised value and the first failed check (NULL when valid)."""
    norm = idc.normalise(F.col(column))
    return df.select(*keep, norm.alias(column)).withColumn(
        "failure", idc.first_failure(F.col(column))
    )


def shared_ids(df: DataFrame, column: str, holder: str) -> DataFrame:
    """Valid normalised values held by two or more distinct non-NULL holders.

    Returns (value, n_holders, n_rows). Aggregated with partial aggregation, so a value
    repeated on many rows collapses before the shuffle.
    """
    audited = id_audit(df, column, [holder]).where(F.col("failure").isNull())
    return (
        audited.groupBy(column)
        .agg(
            F.count_distinct(holder).cast("bigint").alias("n_holders"),
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        )
        .where(F.col("n_holders") >= 2)
    )


def key_audit(
    df: DataFrame,
    primary_key: Sequence[str],
    foreign_keys: dict[str, tuple[DataFrame, Sequence[str]]] | None = None,
) -> DataFrame:
    """Primary-key and foreign-key violations of a table.

    Returns (check, key, n_rows): 'null_key' (a NULL in the primary key), 'duplicate_key'
    (a key on more than one row) and, per foreign key name, 'orphan:<name>' (a non-NULL
    reference with no parent row). References are counted by key before the anti join that
    finds the orphans, so a very frequent key is one row there.
    """
    pk = [F.col(c) for c in primary_key]
    key_struct = F.to_json(F.struct(*pk))
    any_null = reduce(lambda a, b: a | b, [c.isNull() for c in pk])
    null_keys = (
        df.where(any_null)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 0)
        .select(F.lit("null_key").alias("check"), F.lit(None).cast("string").alias("key"),
                F.col("n_rows").cast("bigint"))
    )
    dup = (
        df.where(~any_null)
        .groupBy(*primary_key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(F.lit("duplicate_key").alias("check"), key_struct.alias("key"),
                F.col("n_rows").cast("bigint"))
    )
    out = null_keys.unionByName(dup)
    for name, (parent, parent_cols) in (foreign_keys or {}).items():
        child_cols = name.split(",") if "," in name else [name]
        refs = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in child_cols]))
        parents = parent.select(
            *[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)]
        ).distinct()
        orphans = (
            refs.groupBy(*child_cols)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .join(parents, child_cols, "left_anti")
            .select(
                F.lit(f"orphan:{name}").alias("check"),
                F.to_json(F.struct(*[F.col(c) for c in child_cols])).alias("key"),
                F.col("n_rows").cast("bigint"),
            )
        )
        out = out.unionByName(orphans)
    return out


def cascade_keys(
    child: DataFrame,
    fk: str,
    deleted: DataFrame | None = None,
    rekeyed: DataFrame | None = None,
) -> DataFrame:
    """Carry a batch of parent deletes and key changes into a child table.

    ``rekeyed`` maps old to new keys (columns ``old_key``, ``new_key``) and child references follow,
    over several changes to the last key; conflicting changes and cycles raise an error (see
    ``links.final_keys``). ``deleted`` holds the parent keys (column ``fk``) that are gone after
    these changes; their child rows are dropped. No child row is multiplied, and NULL references
    stay.
    """
    out = child
    if rekeyed is not None:
        mapping = final_keys(rekeyed).select(F.col("old_key").alias(fk), F.col("new_key").alias("__new_key"))
        out = out.join(mapping, fk, "left").withColumn(fk, F.coalesce("__new_key", fk)).drop("__new_key")
    if deleted is not None:
        out = out.join(deleted.select(fk).distinct(), fk, "left_anti")
    return out.select(*child.columns)
