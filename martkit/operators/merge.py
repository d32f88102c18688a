"""Merges on immutable tables: upsert, insert-if-absent, staged merge and
keyed overwrite, each expressed as one aggregation or join.

Plain Parquet has no in-place update, so every merge is a pure function from
(target, batch) to the merged rows; callers write the result to a new
location. "First" and "last" always mean an explicit order given by
columns, never the order rows happen to arrive in. All of them aggregate
with ``min_by``/``max_by``, which Spark combines map-side, so a key holding
a large share of the rows does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BATCH = "_merge_is_batch"


def _order(order: Sequence[str]):
    return F.struct(*[F.col(c) for c in order])


def first_by(df: DataFrame, key: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per key with ``cols`` from the row first in ``order``."""
    picked = F.min_by(F.struct(*cols), _order(order)).alias("_first")
    return df.groupBy(*key).agg(picked).select(*key, *[F.col(f"_first.{c}").alias(c) for c in cols])


def last_by(df: DataFrame, key: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per key with ``cols`` from the row last in ``order``."""
    picked = F.max_by(F.struct(*cols), _order(order)).alias("_last")
    return df.groupBy(*key).agg(picked).select(*key, *[F.col(f"_last.{c}").alias(c) for c in cols])


def first_and_last(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    first_cols: Sequence[str],
    last_cols: Sequence[str],
    last_order: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: ``first_cols`` from the first row in ``order`` and
    ``last_cols`` from the last in ``last_order`` (default ``order``), in one
    aggregation."""
    agg = []
    if first_cols:
        agg.append(F.min_by(F.struct(*first_cols), _order(order)).alias("_first"))
    if last_cols:
        agg.append(F.max_by(F.struct(*last_cols), _order(last_order or order)).alias("_last"))
    out = df.groupBy(*key).agg(*agg)
    return out.select(
        *key,
        *[F.col(f"_first.{c}").alias(c) for c in first_cols],
        *[F.col(f"_last.{c}").alias(c) for c in last_cols],
    )


def upsert_columns(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    update: Sequence[str],
    order: Sequence[str],
    last_order: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert ``batch`` into ``target`` (one row per key in the target).

    On a key conflict the ``update`` columns take the value of the batch row
    last in ``last_order`` (default ``order``; a null value wins too); every
    other column keeps the target's value, or for a new key the value of its
    first batch row in ``order``. Columns are those of ``target``.
    """
    cols = [c for c in target.columns if c not in key]
    keep = [c for c in cols if c not in update]
    order = list(order)
    last_order = list(last_order or order)
    extra = list(dict.fromkeys(order + last_order))
    t = target.select(*key, *cols, F.lit(0).alias(_BATCH), *[F.lit(None).alias(o) for o in extra])
    b = batch.select(*key, *cols, F.lit(1).alias(_BATCH), *extra)
    both = t.unionByName(b)
    return first_and_last(
        both, key, [_BATCH, *order], keep, list(update), last_order=[_BATCH, *last_order]
    ).select(*target.columns)


def insert_ignore(
    target: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the keys of ``batch`` that ``target`` lacks, each from its first
    batch row in ``order``; existing target rows are left unchanged."""
    cols = [c for c in target.columns if c not in key]
    firsts = first_by(batch, key, order, cols)
    fresh = firsts.join(target.select(*key), list(key), "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def staged_merge(
    target: DataFrame, batch: DataFrame, key: Sequence[str], update: Sequence[str]
) -> DataFrame:
    """Warehouse-style merge of a batch already reduced to one row per key.

    A target row takes the batch value of an ``update`` column only when both
    values are non-null and differ; otherwise it is kept as it is (so a null
    on either side blocks the update). Batch keys missing from the target
    are inserted with their batch values. Returns the merged table.
    """
    t = target.alias("t")
    b = batch.select(*target.columns).alias("b")
    cond = None
    for k in key:
        c = F.col(f"t.{k}") == F.col(f"b.{k}")
        cond = c if cond is None else cond & c
    merged_cols = []
    for c in target.columns:
        if c in update:
            tc, bc = F.col(f"t.{c}"), F.col(f"b.{c}")
            merged_cols.append(
                F.when(tc.isNotNull() & bc.isNotNull() & (tc != bc), bc).otherwise(tc).alias(c)
            )
        else:
            merged_cols.append(F.col(f"t.{c}").alias(c))
    updated = t.join(b, cond, "left").select(*merged_cols)
    inserted = b.join(target.select(*key), list(key), "left_anti")
    return updated.unionByName(inserted)


def keyed_overwrite(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """A table where each insert replaces the row with the same key: one row
    per key holding every column of the row last in ``order``."""
    cols = [c for c in df.columns if c not in key]
    return last_by(df, key, order, cols).select(*df.columns)
