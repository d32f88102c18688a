"""Cleaning steps applied while staging raw rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions import blank_to_null, utf8_prefix


def drop_empty(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose ``col`` is null or the empty string; blank-only text
    is kept."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != ""))


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def blanks_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Empty and blank-only strings become null in the given text columns
    (all text columns by default)."""
    cols = text_columns(df) if cols is None else list(cols)
    return df.withColumns({c: blank_to_null(c) for c in cols})


def truncate_columns(
    df: DataFrame, widths: Mapping[str, int] | None = None, default: int = 256
) -> DataFrame:
    """Cut text columns to a byte width without splitting a character.

    ``widths`` maps columns to widths; columns not listed use ``default``.
    """
    widths = dict(widths or {})
    return df.withColumns(
        {c: utf8_prefix(c, widths.get(c, default)) for c in text_columns(df)}
    )


def stage_text(df: DataFrame, width: int = 256) -> DataFrame:
    """Warehouse staging of text: cut to ``width`` bytes, then blanks to null."""
    return blanks_to_null(truncate_columns(df, default=width))
