"""Who is in the country, for how long, and how old they are.

All reports count distinct arrival records, so a record that was sent again changes
nothing. Records are reduced to sums per day or group before anything is put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions import from_sas_date, trim_blanks, visa_label, whole_number
from martkit.operators.joins import conform_code
from martkit.plans.visits import UNKNOWN_STATE, clean_cities, cleaned_raw
from martkit.session import use_utc
from martkit.sources import read_table

AGE_BAND = 10


def visitors_present_by_day(arrivals: DataFrame, cities: DataFrame) -> DataFrame:
    """Visitors in each state on each day from arrival to departure, both included.

    Arrivals and departures are added up per state and day; those sums give the
    number present, also on the days between on which nobody came or left. So no
    visit is ever spread over its days."""
    rows = cleaned_raw(arrivals).distinct().select("i94addr", from_sas_date("arrdate").alias("came"), from_sas_date("depdate").alias("left"))
    stays = conform_code(rows.where("left >= came"), "i94addr", clean_cities(cities), "state_code", UNKNOWN_STATE)
    ends = F.array(
        F.struct(F.col("came").alias("day"), F.lit(1).alias("arrived"), F.lit(0).alias("departed")),
        F.struct(F.col("left").alias("day"), F.lit(0).alias("arrived"), F.lit(1).alias("departed")),
    )
    days = stays.select("state_code", F.inline(ends)).groupBy("state_code", "day").agg(F.sum("arrived").alias("arrived"), F.sum("departed").alias("departed"))
    order = Window.partitionBy("state_code").orderBy("day")
    known = days.select(
        "*",
        (F.sum(F.col("arrived") - F.col("departed")).over(order) + F.col("departed")).alias("present"),
        F.lead("day").over(order).alias("next"),
    )
    # Those who stay on are there every day until the next on which something happens.
    staying = F.col("present") - F.col("departed")
    between = known.where((staying > 0) & (F.datediff("next", "day") > 1)).select(
        F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next", 1))).alias("day"),
        "state_code",
        staying.alias("present"),
        F.lit(0).cast("long").alias("arrived"),
        F.lit(0).cast("long").alias("departed"),
    )
    return known.select("day", "state_code", "present", "arrived", "departed").unionByName(between)


def overstays_by_country(arrivals: DataFrame, codes: DataFrame) -> DataFrame:
    """Stays with a last permitted day, per country of citizenship: how many went on
    after it, for how many days on average, and how many have no recorded departure."""
    permitted = F.when(F.col("dtaddto").rlike(r"^[0-9]{8}\z"), F.try_to_timestamp("dtaddto", F.lit("MMddyyyy"))).cast("date")
    stays = arrivals.distinct().select(
        whole_number("i94cit").alias("country_code"), F.datediff(from_sas_date("depdate"), permitted).alias("over"), F.col("depdate").isNull().alias("stayed"), permitted.alias("permitted")
    )
    late = F.col("over") > 0
    counts = stays.where("permitted is not null").groupBy("country_code").agg(
        F.count("*").alias("stays"),
        F.count_if(late).alias("overstays"),
        F.count_if("stayed").alias("no_departure"),
        F.avg(F.when(late, F.col("over"))).alias("avg_days_over"),
    )
    countries = codes.where("code_list = 'country'").select("code", trim_blanks("label").alias("country"))
    return counts.join(countries, F.col("country_code").cast("string") == F.col("code"), "left").select(
        "country_code", "country", "stays", "overstays", "no_departure", "avg_days_over"
    )


def arrivals_by_age_group(arrivals: DataFrame) -> DataFrame:
    """Arrivals per month of arrival, visa category and age band of ten years, which
    is named by its lowest age; unknown and negative ages share the null band."""
    age = whole_number("i94bir")
    band = F.when(age >= 0, age - age % AGE_BAND)
    rows = cleaned_raw(arrivals).distinct().select(
        F.trunc(from_sas_date("arrdate"), "month").alias("month"), visa_label(whole_number("i94visa")).alias("visa"), band.alias("age_from")
    )
    return rows.groupBy("month", "visa", "age_from").agg(F.count("*").alias("arrivals"))


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, name)


def visitors_present_by_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return visitors_present_by_day(_table(spark, base_dir, "arrivals"), _table(spark, base_dir, "city_demographics"))


def overstays_by_country_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return overstays_by_country(_table(spark, base_dir, "arrivals"), _table(spark, base_dir, "code_labels"))


def arrivals_by_age_group_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrivals_by_age_group(_table(spark, base_dir, "arrivals"))
