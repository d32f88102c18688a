"""Daily loads of the arrivals register: append what is new, keep totals current.

The register sends one delivery a day. A load appends the visits of deliveries
that were not loaded before, as a folder of its own, and then one entry to the
ledger: for each delivery and state the number of visits, and the folder that holds
them. The entry makes the load count. A load that stopped before it leaves a folder
that nothing refers to, and its deliveries are loaded again. Nothing is rewritten.

The dashboard adds up the ledger, a few rows a day, and never reads the visits.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions import from_sas_date, whole_number
from martkit.operators.joins import conform_code
from martkit.plans.visits import UNKNOWN_STATE, clean_cities, cleaned_raw
from martkit.session import new_run_dir, use_utc
from martkit.sources import read_table

LEDGER = "added_on string, state_code string, new_visits bigint, folder string, load int"
VISITS = "added_on string, visitor_id int, date date, mode_code int, visa_code int, match_flag string, state_code string"


def read_ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    """Visits per delivery and state, with the folder and number of their load.

    A delivery without visits has one row, with a null state and no visits."""
    try:
        return spark.read.schema(LEDGER).parquet(f"{table_dir}/ledger")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def visit_rows(arrivals: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per distinct complete arrival record, with the delivery it came in
    and its state code, ``99`` for those that no city has."""
    rows = cleaned_raw(arrivals).distinct()
    conformed = conform_code(rows, "i94addr", clean_cities(cities), "state_code", UNKNOWN_STATE)
    return conformed.select(
        F.col("dtadfile").alias("added_on"),
        whole_number("cicid").alias("visitor_id"),
        from_sas_date("arrdate").alias("date"),
        whole_number("i94mode").alias("mode_code"),
        whole_number("i94visa").alias("visa_code"),
        F.col("matflag").alias("match_flag"),
        "state_code",
    )


def append_deliveries(arrivals: DataFrame, cities: DataFrame, table_dir: str, at_most: int | None = None) -> bool:
    """Append the visits of deliveries not loaded yet, the earliest ``at_most`` of
    them; false if there were none, and then nothing is written.

    Two loads at a time cannot both count: the later one fails at the ledger."""
    spark = arrivals.sparkSession
    ledger = read_ledger(spark, table_dir)
    loaded = ledger.select(F.col("added_on").alias("dtadfile")).distinct()
    new = arrivals.where(F.col("dtadfile").isNotNull()).join(loaded, "dtadfile", "left_anti").select(*arrivals.columns)
    waiting = new.select("dtadfile").distinct()
    last = (waiting.orderBy("dtadfile").limit(at_most) if at_most else waiting).agg(F.max("dtadfile")).first()[0]
    if last is None:
        return False
    new = new.where(F.col("dtadfile") <= last)
    folder = uuid.uuid4().hex
    # In order of delivery, so that a query for some days skips most files.
    visits = visit_rows(new, cities).repartitionByRange("added_on", "state_code", "visitor_id").sortWithinPartitions("added_on")
    visits.write.parquet(f"{table_dir}/visits/{folder}")
    sums = spark.read.schema(VISITS).parquet(f"{table_dir}/visits/{folder}").groupBy("added_on", "state_code").agg(F.count("*").alias("new_visits"))
    deliveries = waiting.where(F.col("dtadfile") <= last).select(F.col("dtadfile").alias("added_on"))
    entry = deliveries.join(sums, "added_on", "left").select("added_on", "state_code", F.coalesce("new_visits", F.lit(0)).alias("new_visits"), F.lit(folder).alias("folder"))
    number = (ledger.agg(F.max("load")).first()[0] or 0) + 1
    entry.coalesce(1).write.mode("errorifexists").parquet(f"{table_dir}/ledger/load={number}")
    return True


def visit_fact(spark: SparkSession, table_dir: str) -> DataFrame:
    """All visits whose load counts."""
    folders = [r.folder for r in read_ledger(spark, table_dir).select("folder").distinct().collect()]
    if not folders:
        return spark.createDataFrame([], VISITS)
    return spark.read.schema(VISITS).parquet(*(f"{table_dir}/visits/{f}" for f in folders))


def visits_to_date(ledger: DataFrame) -> DataFrame:
    """The dashboard: per delivery and state the new visits and all up to then."""
    so_far = Window.partitionBy("state_code").orderBy("added_on")
    return ledger.where(F.col("state_code").isNotNull()).select(
        "added_on", "state_code", "new_visits", F.sum("new_visits").over(so_far).alias("visits_to_date")
    )


def visit_fact_daily_append_job(spark: SparkSession, base_dir: str, table_dir: str | None = None, at_most: int = 200) -> DataFrame:
    """Load all deliveries not in the table yet, up to ``at_most`` a load, and return
    the dashboard. Without a ``table_dir`` the table is a new one."""
    use_utc(spark)
    arrivals, cities = read_table(spark, base_dir, "arrivals"), read_table(spark, base_dir, "city_demographics")
    table_dir = table_dir or new_run_dir(spark, "visit_fact")
    while append_deliveries(arrivals, cities, table_dir, at_most):
        pass
    return visits_to_date(read_ledger(spark, table_dir))
