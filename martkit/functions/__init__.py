"""Column expressions shared by the builds.

Every function returns a ``Column`` built from Spark's built-in functions, so
it runs inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SAS_EPOCH = "1960-01-01"

# Travel mode codes of the arrivals register and their labels.
MODE_LABELS = {1: "AIR", 2: "Sea", 3: "Land"}
# Visa category codes of the arrivals register and their labels.
VISA_LABELS = {1: "Business", 2: "Pleasure", 3: "Student"}
OTHER = "other"

# Characters counted as blank: space, tab and line breaks.
BLANK_PATTERN = r"^[ \t\n\r]*$"
DIGITS_PATTERN = r"^[0-9]+\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- time -----------------------------------------------------------------


def from_epoch_millis(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_c(c))


def from_epoch_whole_seconds(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp of the whole second at or before it."""
    return F.timestamp_seconds(F.floor(_c(c) / F.lit(1000)))


def truncate_to_second(c: Column | str) -> Column:
    """Drop the fraction of a second from a timestamp."""
    return F.date_trunc("second", _c(c))


def time_of_day(c: Column | str) -> Column:
    """The clock time of a timestamp as ``HH:mm:ss.SSS`` text."""
    return F.date_format(_c(c), "HH:mm:ss.SSS")


def weekday(c: Column | str, style: str = "sunday1") -> Column:
    """Day of the week in one of three conventions.

    ``sunday1``: 1 = Sunday to 7 = Saturday; ``sunday0``: 0 = Sunday to
    6 = Saturday; ``name``: the English day name.
    """
    c = _c(c)
    if style == "sunday1":
        return F.dayofweek(c)
    if style == "sunday0":
        return F.dayofweek(c) - 1
    if style == "name":
        return F.date_format(c, "EEEE")
    raise ValueError(f"unknown weekday style {style!r}")


def calendar_parts(
    c: Column | str, with_hour: bool = True, weekday_style: str = "sunday1"
) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, year and weekday of a timestamp
    or date, as integer columns keyed by their output names."""
    c = _c(c)
    parts: dict[str, Column] = {}
    if with_hour:
        parts["hour"] = F.hour(c)
    parts["day"] = F.dayofmonth(c)
    parts["week"] = F.weekofyear(c)
    parts["month"] = F.month(c)
    parts["year"] = F.year(c)
    parts["weekday"] = weekday(c, weekday_style)
    return parts


def from_sas_date(c: Column | str) -> Column:
    """Days since 1960-01-01 (fraction dropped) to a date; null stays null."""
    days = _c(c).try_cast("int")
    return F.date_add(F.lit(SAS_EPOCH).cast("date"), days)


def whole_number(c: Column | str, dtype: str = "int") -> Column:
    """A double code or count to an integer type by dropping the fraction;
    values outside the type's range become null."""
    return _c(c).try_cast(dtype)


def file_date(c: Column | str) -> Column:
    """The ``yyyy-MM-dd`` date named in a file path, null when absent."""
    text = F.regexp_extract(_c(c), r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))).cast(
        "date"
    )


# --- codes and labels -------------------------------------------------------


def decode(c: Column | str, labels: Mapping[object, str], default: str | None) -> Column:
    """Map codes to labels; any other value, null included, gives ``default``."""
    c = _c(c)
    expr = None
    for code, label in labels.items():
        expr = (F.when(c == F.lit(code), label) if expr is None
                else expr.when(c == F.lit(code), label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def mode_label(c: Column | str) -> Column:
    """Travel mode code to 'AIR', 'Sea', 'Land' or 'other'."""
    return decode(c, MODE_LABELS, OTHER)


def visa_label(c: Column | str) -> Column:
    """Visa category code to 'Business', 'Pleasure', 'Student' or 'other'."""
    return decode(c, VISA_LABELS, OTHER)


def integer_text(c: Column | str) -> Column:
    """A numeric code as integer text (130.0 gives '130'); null for values
    with a fraction, so they match no text code."""
    c = _c(c)
    whole = c.try_cast("long")
    return F.when(whole.isNotNull() & (whole.cast("double") == c), whole.cast("string"))


def trim_blanks(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


# --- text -----------------------------------------------------------------


def is_blank(c: Column | str) -> Column:
    """True for empty or blank-only text (space, tab, line breaks)."""
    return _c(c).rlike(BLANK_PATTERN)


def blank_to_null(c: Column | str) -> Column:
    """Empty or blank-only text becomes null; other text is unchanged."""
    c = _c(c)
    return F.when(~is_blank(c), c)


def empty_to_null(c: Column | str) -> Column:
    """The empty string becomes null; blanks are kept."""
    c = _c(c)
    return F.when(c != "", c)


def utf8_prefix(c: Column | str, max_bytes: int = 256) -> Column:
    """Cut text to at most ``max_bytes`` UTF-8 bytes without splitting a
    character: the longest prefix that still decodes is kept."""
    c = _c(c)
    raw = F.encode(c, "UTF-8")
    candidates = [
        F.try_validate_utf8(F.substring(raw, 1, max_bytes - k).cast("string"))
        for k in range(4)
        if max_bytes - k >= 0
    ]
    return F.when(F.octet_length(c) <= max_bytes, c).otherwise(F.coalesce(*candidates))


def hash_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the columns' text concatenated with no
    separator; null when any part is null."""
    return F.md5(F.concat(*[_c(c).cast("string") for c in cols]))


def seconds_text(c: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(_c(c), "yyyy-MM-dd HH:mm:ss")


# --- numbers from text ----------------------------------------------------


def user_id(c: Column | str) -> Column:
    """A user id text of decimal digits to int; anything else (empty text,
    signs, blanks, out-of-range values) to null."""
    c = _c(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("int"))


def is_integer_text(c: Column | str) -> Column:
    return _c(c).rlike(INTEGER_PATTERN)


def is_number_text(c: Column | str) -> Column:
    return _c(c).rlike(NUMBER_PATTERN)


def parse_number(c: Column | str) -> Column:
    """Plain decimal or scientific text to double; anything else to null."""
    c = _c(c)
    return F.when(is_number_text(c), c.try_cast("double"))


def parse_integer(c: Column | str, dtype: str = "long") -> Column:
    """Integer text, or decimal/scientific text with no fraction, to an
    integer type; text that does not parse or is out of range gives null.

    '1.73570E+12' gives 1735700000000.
    """
    c = _c(c)
    as_double = parse_number(c)
    in_range = F.abs(as_double) < F.lit(9.2e18)
    from_number = F.when(
        in_range & (as_double == F.floor(as_double)),
        F.floor(as_double).try_cast(dtype),
    )
    return F.when(is_integer_text(c), c.try_cast(dtype)).otherwise(from_number)
