"""Readers for the raw inputs: typed tables, JSON trees, CSV exports and
register files."""

from martkit.sources.tables import (
    ACTIVITY_LOG,
    ARRIVALS,
    CITY_DEMOGRAPHICS,
    CODE_LABELS,
    EVENT_CSV_ROWS,
    SONG_CATALOG,
    SCHEMAS,
    read_table,
)
from martkit.sources.files import (
    read_csv_dir,
    read_delimited,
    read_json_glob,
    read_json_tree,
    stage_json_auto,
    stage_json_mapped,
)

__all__ = [
    "ACTIVITY_LOG",
    "ARRIVALS",
    "CITY_DEMOGRAPHICS",
    "CODE_LABELS",
    "EVENT_CSV_ROWS",
    "SONG_CATALOG",
    "SCHEMAS",
    "read_table",
    "read_csv_dir",
    "read_delimited",
    "read_json_glob",
    "read_json_tree",
    "stage_json_auto",
    "stage_json_mapped",
]
