"""Join patterns of the builds.

No side is marked for broadcast: adaptive execution broadcasts a side whose
measured size allows it, and otherwise splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _pairs_condition(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lc, rc in on:
        c = left[lc] == right[rc]
        cond = c if cond is None else cond & c
    return cond


def match_inner(
    events: DataFrame, catalog: DataFrame, on: Sequence[tuple[str, str]]
) -> DataFrame:
    """Inner join on equal (event column, catalog column) pairs: unmatched
    events drop out and every matching catalog row gives a row."""
    return events.join(catalog, _pairs_condition(events, catalog, on), "inner")


def match_left(
    events: DataFrame, catalog: DataFrame, on: Sequence[tuple[str, str]]
) -> DataFrame:
    """Left join on equal column pairs: unmatched events keep one row with
    null catalog columns; several matches give several rows."""
    return events.join(catalog, _pairs_condition(events, catalog, on), "left")


def lookup_first(
    events: DataFrame,
    catalog: DataFrame,
    on: Sequence[tuple[str, str]],
    values: Sequence[str],
) -> DataFrame:
    """Left join that never fans out: the catalog is first reduced to one row
    per key, the smallest ``values`` tuple (e.g. smallest song id with its
    artist id), so each event keeps exactly one row."""
    keys = [rc for _, rc in on]
    best = F.min(F.struct(*values)).alias("_best")
    reduced = (
        catalog.where(F.col(values[0]).isNotNull())
        .groupBy(*keys)
        .agg(best)
        .select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])
    )
    return events.join(reduced, _pairs_condition(events, reduced, on), "left").drop(
        *[reduced[k] for k in keys]
    )


def conform_code(
    df: DataFrame,
    col: str,
    valid: DataFrame,
    valid_col: str,
    default: str = "99",
    out: str = "state_code",
) -> DataFrame:
    """Replace codes not found in ``valid`` by ``default``.

    ``valid`` is reduced to its distinct codes before the join, so one row in
    gives exactly one row out however often a code repeats there.
    """
    codes = valid.select(F.col(valid_col).alias("_code")).where(F.col("_code").isNotNull()).distinct()
    codes = codes.withColumn("_known", F.lit(True))
    joined = df.join(codes, df[col] == codes["_code"], "left")
    return joined.withColumn(
        out, F.when(F.col("_known"), F.col(col)).otherwise(F.lit(default))
    ).drop("_code", "_known")


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | Sequence[str]]]) -> DataFrame:
    """Inner-join a fact to each (dimension, key) in turn."""
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, "inner")
    return out


def changed_rows(
    target: DataFrame, batch: DataFrame, key: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Target rows that a batch row with the same key would change: semi join
    with an inequality residual. A null on either side is not a change."""
    cond = None
    for k in key:
        c = target[k] == batch[k]
        cond = c if cond is None else cond & c
    differs = None
    for c in cols:
        d = target[c] != batch[c]
        differs = d if differs is None else differs | d
    return target.join(batch, cond & differs, "left_semi")


def new_rows(batch: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Batch rows whose key the target does not hold (anti join)."""
    return batch.join(target.select(*key), list(key), "left_anti")
