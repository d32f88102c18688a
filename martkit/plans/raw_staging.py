"""Staging of raw JSON into typed tables, with a report of what did not fit.

Log lines are nested objects; a mapping names the path of each column. Song records
are flat and load by field name. A value that the declared type cannot hold loads as
null, and its row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions import from_epoch_millis, is_blank, is_integer_text, utf8_prefix
from martkit.operators.quality import unpivot_stats
from martkit.plans.listening import WIDTH
from martkit.session import use_utc
from martkit.sinks import run_together, write_parquet
from martkit.sources import ACTIVITY_LOG, SONG_CATALOG, read_json_tree

#: Columns with a type other than text, by table.
LOG_TYPES = {"ts": "timestamp", "registration": "bigint", "length": "double"} | dict.fromkeys(["userId", "sessionId", "itemInSession", "status"], "int")
SONG_TYPES = {"num_songs": "int", "year": "int", "duration": "double", "artist_latitude": "double", "artist_longitude": "double"}
COUNTS = ["nulls", "blanks", "misfits", "cut", "loaded"]


def nested_schema(mapping: dict[str, str], fields: T.StructType) -> T.StructType:
    """The schema of nested objects in which each column of ``fields`` lies at its path."""

    def node(columns: list[tuple[list[str], T.DataType]]) -> T.StructType:
        out = T.StructType()
        for name in dict.fromkeys(path[0] for path, _ in columns):
            inner = [(path[1:], kind) for path, kind in columns if path[0] == name]
            out.add(name, inner[0][1] if not inner[0][0] else node(inner))
        return out

    return node([(path.split("."), fields[column].dataType) for column, path in mapping.items()])


def fitted(column: str, source: T.DataType, target: str) -> Column:
    """The value as ``target``: null if it is blank or does not fit."""
    value = F.col(column)
    if target == "string":
        return F.when(~is_blank(value), utf8_prefix(value, WIDTH))
    if target == "timestamp":
        return from_epoch_millis(value)
    if isinstance(source, T.StringType):
        return F.when(is_integer_text(value), value.try_cast(target))
    cast = value.try_cast(target)
    return F.when(cast == value, cast) if target in ("int", "bigint") else cast


def staged(raw: DataFrame, types: dict[str, str]) -> DataFrame:
    """``raw`` with each column as its declared type, text cut to the column width."""
    return raw.select(*[fitted(f.name, f.dataType, types.get(f.name, "string")).alias(f.name) for f in raw.schema.fields])


def staging_report(raw: DataFrame, table: str, types: dict[str, str]) -> DataFrame:
    """Per column, how many values were null, blank or misfits, and how many loaded,
    of which ``cut`` were longer texts."""
    counts = []
    for f in raw.schema.fields:
        value, target = F.col(f.name), types.get(f.name, "string")
        blank = is_blank(value) if isinstance(f.dataType, T.StringType) else F.lit(False)
        loaded = fitted(f.name, f.dataType, target).isNotNull()
        cut = F.octet_length(value) > WIDTH if target == "string" else F.lit(False)
        each = [value.isNull(), value.isNotNull() & blank, value.isNotNull() & ~blank & ~loaded, loaded & cut, loaded]
        counts += [F.count_if(c).alias(f"{f.name}__{name}") for name, c in zip(COUNTS, each)]
    return unpivot_stats(raw.agg(*counts), raw.columns, COUNTS).select(F.lit(table).alias("table_name"), "column_name", *COUNTS)


def stage_raw_files(spark: SparkSession, log_root: str, paths: dict[str, str], song_root: str, out_dir: str) -> DataFrame:
    """Stage both sources below ``out_dir`` and return the report over all columns.

    ``paths`` maps each log column to its place in a line, such as ``user.id``."""
    use_utc(spark)
    lines = read_json_tree(spark, log_root, nested_schema(paths, ACTIVITY_LOG), file_column=None)
    log = lines.select(*[F.col(path).alias(column) for column, path in paths.items()])
    by_name = T.StructType([f for f in SONG_CATALOG.fields if f.name != "source_file"])
    songs = read_json_tree(spark, song_root, by_name, file_column=None)
    run_together(
        [
            lambda: write_parquet(staged(log, LOG_TYPES), f"{out_dir}/staging_events"),
            lambda: write_parquet(staged(songs, SONG_TYPES), f"{out_dir}/staging_songs"),
        ]
    )
    return staging_report(log, "activity_log", LOG_TYPES).unionByName(staging_report(songs, "song_catalog", SONG_TYPES))
