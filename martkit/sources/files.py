"""File readers: JSON trees, JSON staging with path mappings, CSV exports.

All readers are lazy DataFrame scans that split files across tasks; the
``_metadata.file_path`` column gives each row its source file for lineage and
for ordering rules that depend on arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_tree(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    file_column: str | None = "source_file",
) -> DataFrame:
    """Read every ``*.json`` or ``*.json.gz`` file below ``root`` (any depth) as JSON lines.

    A song file with several records, or a log file with one event per line,
    yields one row per record. ``file_column`` keeps the path of each row's
    file so later steps can order by it; pass ``None`` to leave it out.
    """
    df = (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json{,.gz}")
        .json(root)
    )
    if file_column:
        df = df.withColumn(file_column, F.col("_metadata.file_path"))
    return df


def read_json_glob(spark: SparkSession, pattern: str) -> DataFrame:
    """Read a glob or directory of JSON files on any Hadoop file system,
    inferring the schema (one extra pass over the data)."""
    return spark.read.json(pattern)


def stage_json_mapped(
    df: DataFrame, mapping: Sequence[tuple[str, str, T.DataType]]
) -> DataFrame:
    """Stage JSON fields through an ordered mapping of (source path, target
    column, type): the equivalent of a bulk copy with a JSON-path file.

    Source paths use dotted names (``a.b``); a missing path gives null.
    """
    cols: list[Column] = []
    present = set(df.columns)
    for src, dst, dtype in mapping:
        top = src.split(".")[0]
        if top in present:
            cols.append(F.col(src).try_cast(dtype).alias(dst))
        else:
            cols.append(F.lit(None).cast(dtype).alias(dst))
    return df.select(*cols)


def stage_json_auto(
    spark: SparkSession, path: str, schema: T.StructType
) -> DataFrame:
    """Stage JSON by key name: extra keys are ignored, missing keys are null.

    Key names are matched case-sensitively, so a differently cased key does
    not silently fill a column.
    """
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .json(path)
    )


def read_csv_dir(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    file_column: str | None = "source_file",
) -> DataFrame:
    """Read many UTF-8 CSV files with a header line each.

    Quotes are escaped by doubling (``""``), fields may hold commas and line
    breaks, and values keep their leading and trailing blanks.
    """
    reader = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .option("recursiveFileLookup", "true")
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if file_column:
        df = df.withColumn(file_column, F.col("_metadata.file_path"))
    return df


def read_delimited(
    spark: SparkSession, path: str, sep: str = ";", infer: bool = True, schema: T.StructType | None = None
) -> DataFrame:
    """Read a delimited text file with a header. Types are those of ``schema``,
    whose columns are in the file's order, or else inferred if ``infer``."""
    reader = spark.read.option("header", "true").option("sep", sep).option("escape", '"')
    if schema is not None:
        # A file whose header differs from the schema is refused.
        return reader.schema(schema).option("enforceSchema", "false").csv(path)
    return reader.option("inferSchema", "true" if infer else "false").csv(path)
