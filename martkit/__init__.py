"""martkit: star-schema and lookup-table building on Spark DataFrames.

The package turns raw activity logs, song records, event CSV exports, arrival
records and city demographics into dimensional models (facts, dimensions and
query-shaped keyed tables), with the cleaning, merge, profiling and
data-quality operators those builds need.

Layout:
    sources    typed readers for the raw inputs
    sinks      writers, table setup and loads
    functions  column expressions (epoch conversion, calendar parts, codes)
    operators  cleaning, joins, merges, keys, profiling and quality checks
    plans      the marts and reports built from those operators
    streaming  incremental and streaming loads over daily log files
"""

__version__ = "0.1.0"
