"""Surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sequence_key(
    df: DataFrame, order: Sequence[str], out: str = "id", buckets: int | None = None
) -> DataFrame:
    """Number the rows 0, 1, 2, ... with longs, without a single-task sort.

    Rows are spread over ``buckets`` hash buckets of the ``order`` columns;
    each bucket is numbered by ``order`` in its own task, and a bucket's
    offset is the number of rows in the buckets before it. The only data
    gathered in one place is one count per bucket, so ``buckets`` bounds it.
    Given a total ``order`` and the same ``buckets``, the numbering is
    repeatable.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = [F.col(c) for c in order]
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(*ordered), F.lit(buckets)))
    within = keyed.withColumn(
        "_within", F.row_number().over(Window.partitionBy("_bucket").orderBy(*ordered)) - 1
    )
    counts = keyed.groupBy("_bucket").count()
    offsets = counts.select(
        "_bucket",
        (F.sum("count").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    # ``offsets`` has at most ``buckets`` rows, a bound fixed by the caller.
    return (
        within.join(F.broadcast(offsets), "_bucket")
        .withColumn(out, (F.col("_offset") + F.col("_within")).cast("long"))
        .drop("_bucket", "_within", "_offset")
    )
