"""Helpers shared by the corpus operators.

Every operator reads its input columns by name and returns its own columns, so
extra columns of the input never clash with working columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import new_run_dir, table_path

#: ASCII white space, the only separator between words.
WORD = r"[^\x20\x09-\x0D]+"
#: Rows of text sent to a Python worker at once; long texts make larger ones
#: needlessly heavy.
TEXT_ROWS = 256


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` into the shared folder and read it back.

    Cuts the lineage: what was computed once is not computed again for a later
    use or after the loss of an executor."""
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of the id's decimal text modulo ``modulus``: a stable way to hold rows out."""
    return F.crc32(F.col(column).cast("string")) % F.lit(modulus)


def map_rows(
    df: DataFrame, function: Callable[[Iterator[list[dict]]], Iterator[list[tuple]]], schema: str
) -> DataFrame:
    """Run ``function`` in each task over lists of column values.

    It gets an iterator of ``{column: list of values}`` and yields ``(column of
    values, ...)`` in the order of ``schema``."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_ROWS))
    fields = arrow_schema(spark, schema)

    def run(batches):
        incoming = ({n: b.column(i).to_pylist() for i, n in enumerate(b.schema.names)} for b in batches)
        for columns in function(incoming):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, fields, strict=True)], schema=fields
            )

    return df.mapInArrow(run, schema)


def numbered_words(texts: list[str | None], lower: bool = False) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """(the different words of these texts, the number of each word in that list for one
    text after another, where each text begins and the last ends). ``lower``: with A-Z in
    lower case. What costs much per word is then done once for each different one."""
    column = pa.array([t or "" for t in texts], pa.large_string())
    split = pc.ascii_split_whitespace(pc.ascii_lower(column) if lower else column)
    words = split.flatten()
    # White space at either end of a text leaves an empty string there.
    real = pc.not_equal(words, "")
    coded = words.filter(real).dictionary_encode()
    edges = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))[split.offsets.to_numpy()]
    return coded.dictionary.cast(pa.large_binary()).to_pylist(), coded.indices.to_numpy(), edges


def arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    return to_arrow_schema(_parse_datatype_string(schema))


def ship(spark: SparkSession, value: object) -> Callable[[], object]:
    """Send ``value``, of bounded size, to every worker; the result returns it there."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(sent.value)


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of the highest ``n``: all above the lowest power of two that at
    most ``most`` rows reach. Few enough to send to every worker."""
    levels = counts.groupBy(F.floor(F.log2("n")).alias("level")).count().orderBy(F.desc("level")).collect()
    least, rows = float(1 << 62), 0
    for row in levels:
        rows += row["count"]
        if rows > most:
            break
        least = float(2**row.level)
    return counts.where(F.col("n") >= least)
