"""Writers, table setup and loads.

Outputs are written to new locations; a table is never overwritten while it
is being read. Partitioned writes first rebalance rows on the partition
columns, which lets adaptive execution split a hot partition value over
several tasks and files instead of one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_together(steps: Sequence[Callable[[], object]], max_parallel: int = 4) -> list:
    """Run independent write steps as concurrent Spark jobs and wait for all
    of them; the first error is raised after every step has finished.

    Independent tables of one build then share the cluster instead of
    queueing behind each other, which matters when some are small.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(steps)))) as pool:
        futures = [pool.submit(step) for step in steps]
        errors = [f.exception() for f in futures]
    for err in errors:
        if err is not None:
            raise err
    return [f.result() for f in futures]


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write an unpartitioned Parquet table."""
    df.write.mode(mode).parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    mode: str = "overwrite",
    spread_by: Sequence[str] = (),
    tasks: int | None = None,
) -> None:
    """Write Parquet in one directory per value of ``by``.

    By default rows are rebalanced on ``by``, and adaptive execution sizes
    the tasks and splits a hot value over several of them. For layouts with
    very many small directories, pass ``spread_by`` (columns that make rows
    nearly unique): rows are then range-partitioned on ``by`` + ``spread_by``
    into ``tasks`` tasks (default: the shuffle partition count), so each
    directory is written by one task in one file, directories are spread
    over all tasks, and a hot value still spans several tasks.
    """
    if spread_by:
        n = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        laid_out = df.repartitionByRange(n, *by, *spread_by).sortWithinPartitions(*by)
    else:
        laid_out = df.hint("rebalance", *by)
    laid_out.write.mode(mode).partitionBy(*by).parquet(path)


def write_sorted(
    df: DataFrame, path: str, cluster_by: Sequence[str], sort_by: Sequence[str], mode: str = "overwrite"
) -> None:
    """Write a table range-partitioned on ``cluster_by`` and sorted by
    ``sort_by`` within each file, so a key lookup reads few row groups and
    finds its rows in order."""
    df.repartitionByRange(*[F.col(c) for c in cluster_by]).sortWithinPartitions(*sort_by).write.mode(
        mode
    ).parquet(path)


# With every field quoted, an empty string is written as "" and a null needs
# its own token; \N is the usual one. A text of backslashes and N gets one more
# backslash, so that no text equals the token.
CSV_NULL = "\\N"


def _escaped(df: DataFrame, change) -> DataFrame:
    texts = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(F.col(c).rlike(r"^\\+N\z"), change(F.col(c))).otherwise(F.col(c)) for c in texts}) if texts else df


def write_quoted_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV with a header and every field quoted, quotes escaped by
    doubling; blanks are kept, and null is written as the token ``\\N`` so
    that an empty string stays distinct from null."""
    (
        _escaped(df, lambda c: F.concat(F.lit("\\"), c)).write.mode(mode)
        .option("nullValue", CSV_NULL)
        .option("emptyValue", '""')
        .option("header", "true")
        .option("quoteAll", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_quoted_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files written by ``write_quoted_csv`` with the given schema."""
    found = (
        spark.read.schema(schema)
        .option("nullValue", CSV_NULL)
        .option("emptyValue", "")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return _escaped(found, lambda c: F.substring(c, 2, 1 << 30))


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batchsize: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Replace a relational table with ``df``, written by parallel tasks in
    batches of ``batchsize`` rows. ``num_partitions`` caps the number of
    concurrent connections."""
    writer = df.write.mode("overwrite").option("batchsize", str(batchsize)).option("truncate", "true")
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, properties=dict(properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a relational table back."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Name DataFrames so SQL can query them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def create_namespace(spark: SparkSession, name: str, location: str | None = None, reset: bool = False) -> None:
    """Create a database if absent (dropping it with its tables first when
    ``reset``) and make it current."""
    if reset:
        spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")
    spark.catalog.setCurrentDatabase(name)


def reset_tables(
    spark: SparkSession, specs: Mapping[str, str], database: str, root: str, reset: bool = False
) -> list[str]:
    """Create typed Parquet tables ``name -> 'col type, ...'`` if absent, or
    drop and recreate them when ``reset``. Returns the qualified names."""
    names = []
    for name, columns in specs.items():
        qualified = f"`{database}`.`{name}`"
        if reset:
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} ({columns}) USING parquet LOCATION '{root}/{name}'"
        )
        names.append(f"{database}.{name}")
    return names


def load_replace(df: DataFrame, table: str) -> None:
    """Empty a table and refill it with ``df`` (columns matched by name)."""
    cols = df.sparkSession.table(table).columns
    df.select(*cols).write.insertInto(table, overwrite=True)


def load_append(df: DataFrame, table: str) -> None:
    """Append ``df`` to a table (columns matched by name)."""
    cols = df.sparkSession.table(table).columns
    df.select(*cols).write.insertInto(table, overwrite=False)


def write_with_layout(
    df: DataFrame,
    table: str,
    path: str,
    bucket_by: Sequence[str],
    buckets: int,
    sort_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> None:
    """Save a table bucketed on ``bucket_by`` (and sorted within each file), so
    joins and aggregations on the bucket key read it without a shuffle.

    Rows are dealt by bucket first, which gives few files. Adaptive execution deals
    a bucket that is much larger than others to several tasks, each writing a file
    of it, so one very frequent key does not fill a task."""
    writer = df.hint("rebalance", buckets, *bucket_by).write.mode("overwrite").option("path", path).bucketBy(buckets, *bucket_by)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format("parquet").saveAsTable(table)
