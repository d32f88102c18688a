"""Arrival analytics: cleaning of arrival records and city demographics, the
visit star schema (fact plus visitor, state and date dimensions), code
decoding and profiling of the register's deliveries.

Reference tables (city demographics, code lists) are small and of fixed size;
they are reduced to distinct codes, and adaptive execution broadcasts them by
their measured size. Arrivals are large and skewed (one state holds about a
third of them), so their rows are never gathered by state code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions import (
    calendar_parts,
    from_sas_date,
    integer_text,
    mode_label,
    trim_blanks,
    visa_label,
    whole_number,
)
from martkit.operators.joins import conform_code
from martkit.operators.keys import sequence_key
from martkit.operators.quality import (
    DataQualityError,
    check_keys,
    count_rows,
    distinct_and_nulls,
    gate,
    profile,
    union_all,
    unpivot_stats,
    value_text,
)
from martkit.session import new_run_dir, table_path, use_utc
from martkit.sinks import run_together, write_parquet, write_partitioned
from martkit.sources import CITY_DEMOGRAPHICS, read_delimited, read_table
from martkit.sources.tables import ARRIVAL_DOUBLE_FIELDS, ARRIVAL_FIELD_ORDER

REQUIRED = ["cicid", "i94addr", "i94mode"]
INT_FIELDS = ["cicid", "i94yr", "i94mon", "i94mode", "i94bir", "i94visa", "biryear"]
DATE_FIELDS = ["arrdate", "depdate"]
UNKNOWN_STATE = "99"

CITY_RENAMES = {"number_of_veterans": "total_veterans", "race_count": "count"}
CITY_REQUIRED = ["city", "state", "state_code"]


# --- cleaning -------------------------------------------------------------------


def cleaned_raw(arrivals: DataFrame) -> DataFrame:
    """Arrival rows with id, state and mode present, columns untouched."""
    return arrivals.dropna(how="any", subset=REQUIRED)


def clean_arrivals(arrivals: DataFrame) -> DataFrame:
    """Require id, state and mode; numeric codes to int (fraction dropped),
    day counts since 1960-01-01 to dates; other columns unchanged."""
    casts = {c: whole_number(c) for c in INT_FIELDS}
    casts.update({c: from_sas_date(c) for c in DATE_FIELDS})
    return cleaned_raw(arrivals).withColumns(casts)


def clean_cities(cities: DataFrame) -> DataFrame:
    """Require city, state and state code, and give columns their model names."""
    kept = cities.dropna(how="any", subset=CITY_REQUIRED)
    return kept.withColumnsRenamed(CITY_RENAMES).select(
        "city",
        "state",
        "median_age",
        "male_population",
        "female_population",
        "total_population",
        "total_veterans",
        "foreign_born",
        "average_household_size",
        "state_code",
        "race",
        "count",
    )


def conform_state_codes(arrivals: DataFrame, cities: DataFrame) -> DataFrame:
    """Each cleaned arrival with its state code conformed to the codes known
    from city demographics ('99' when unknown); one row per arrival."""
    c = cleaned_raw(arrivals).select("cicid", "i94addr")
    conformed = conform_code(c, "i94addr", clean_cities(cities), "state_code", UNKNOWN_STATE)
    return conformed.select(whole_number("cicid").alias("cicid"), "i94addr", "state_code")


# --- dimensions and fact ------------------------------------------------------------


def dim_visitors(arrivals: DataFrame) -> DataFrame:
    """Distinct visitor attributes of cleaned arrivals, mode and visa decoded."""
    c = cleaned_raw(arrivals)
    return c.select(
        whole_number("cicid").alias("visitor_id"),
        whole_number("i94yr").alias("year"),
        whole_number("i94mon").alias("month"),
        from_sas_date("arrdate").alias("arrival_date"),
        mode_label(whole_number("i94mode")).alias("mode"),
        from_sas_date("depdate").alias("departure_date"),
        whole_number("i94bir").alias("age"),
        visa_label(whole_number("i94visa")).alias("visa"),
        F.col("dtadfile").alias("create_dt"),
        F.col("visapost").alias("visa_post"),
        whole_number("biryear").alias("birth_year"),
        "gender",
        "airline",
        F.col("visatype").alias("visa_type"),
    ).distinct()


def dim_states(cities: DataFrame) -> DataFrame:
    """One numbered row per distinct (state, state code, city)."""
    d = clean_cities(cities).select("state", "state_code", "city").distinct()
    keyed = sequence_key(d, ["state", "state_code", "city"], out="state_id", buckets=16)
    return keyed.select("state_id", "state", "state_code", "city")


def dim_dates(arrivals: DataFrame) -> DataFrame:
    """Each distinct arrival date of the cleaned arrivals with day, ISO week,
    month, year and weekday (1 = Sunday)."""
    d = (
        cleaned_raw(arrivals)
        .where(F.col("arrdate").isNotNull())
        .select(from_sas_date("arrdate").alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
    )
    return d.select("date", *[v.alias(k) for k, v in calendar_parts("date", with_hour=False).items()])


def fact_visits(arrivals: DataFrame, cities: DataFrame) -> DataFrame:
    """One fact row per distinct cleaned arrival record, with its state code
    conformed to the known codes ('99' otherwise)."""
    rows = cleaned_raw(arrivals).distinct()
    conformed = conform_code(rows, "i94addr", clean_cities(cities), "state_code", UNKNOWN_STATE)
    date = from_sas_date("arrdate")
    return conformed.select(
        F.monotonically_increasing_id().alias("visit_id"),
        whole_number("cicid").alias("visitor_id"),
        date.alias("date"),
        F.month(date).alias("month"),
        F.year(date).alias("year"),
        whole_number("i94mode").alias("mode_code"),
        whole_number("i94visa").alias("visa_code"),
        F.col("matflag").alias("match_flag"),
        "state_code",
    )


def visit_keys(arrivals: DataFrame, cities: DataFrame) -> DataFrame:
    """The (visitor_id, date, mode_code, state_code) columns of the visit
    fact, distinct. Projecting before de-duplicating gives the same distinct
    tuples as projecting the fact, without shuffling every column."""
    rows = cleaned_raw(arrivals).select(
        whole_number("cicid").alias("visitor_id"),
        from_sas_date("arrdate").alias("date"),
        whole_number("i94mode").alias("mode_code"),
        "i94addr",
    ).distinct()
    conformed = conform_code(rows, "i94addr", clean_cities(cities), "state_code", UNKNOWN_STATE)
    return conformed.select("visitor_id", "date", "mode_code", "state_code").distinct()


def weekly_air_visitors(fact: DataFrame, visitors: DataFrame, dates: DataFrame, states: DataFrame) -> DataFrame:
    """Distinct air visitors per (visitor mode label, ISO week, state name).

    Each side is reduced to the distinct tuples the count needs before the
    joins; adaptive execution broadcasts the small date and state
    dimensions, so only the visitor join shuffles.
    """
    f = fact.where(F.col("mode_code") == 1).select("visitor_id", "date", "state_code").distinct()
    d = dates.select("date", "week")
    s = states.select("state_code", "state").distinct()
    weekly = f.join(d, "date").join(s, "state_code").select("visitor_id", "week", "state").distinct()
    v = visitors.select("visitor_id", "mode").distinct()
    joined = weekly.join(v, "visitor_id")
    return joined.groupBy("mode", "week", "state").agg(F.count_distinct("visitor_id").alias("visitors"))


# --- reports ----------------------------------------------------------------


def visits_per_resident(arrivals: DataFrame, cities: DataFrame, codes: DataFrame) -> DataFrame:
    """Visits per 1000 residents of each state that has cities.

    City names that differ in case or outer spaces are one city; its rows, one per
    race group, repeat its figures. Visits are counted per distinct record id."""
    name = F.lower(F.trim("city"))
    each = clean_cities(cities).groupBy("state_code", name.alias("city")).agg(
        F.max("total_population").alias("population"), F.max("foreign_born").alias("foreign_born")
    )
    states = each.groupBy("state_code").agg(
        F.count("*").alias("cities"), F.sum("population").alias("population"), F.sum("foreign_born").alias("foreign_born")
    )
    arrived = cleaned_raw(arrivals).groupBy(F.col("i94addr").alias("state_code")).agg(F.count_distinct("cicid").alias("visits"))
    names = _labels(codes, "state", "state").groupBy(F.col("_state_code").alias("state_code")).agg(F.min("state").alias("state"))
    found = states.join(arrived, "state_code", "left").join(names, "state_code", "left").withColumn("visits", F.coalesce("visits", F.lit(0)))
    per_1000 = F.when(F.col("population") != 0, 1000 * F.col("visits") / F.col("population"))
    return found.select("state_code", "state", "cities", "population", "foreign_born", "visits", per_1000.alias("visits_per_1000"))


def visits_per_resident_from_file(arrivals: DataFrame, city_file: str, codes: DataFrame) -> DataFrame:
    """The same, with the cities read from a ``;``-separated file with a header."""
    return visits_per_resident(arrivals, read_delimited(arrivals.sparkSession, city_file, schema=CITY_DEMOGRAPHICS), codes)


def _labels(codes: DataFrame, code_list: str, out: str) -> DataFrame:
    """One code list as (code, trimmed label)."""
    return codes.where(F.col("code_list") == code_list).select(
        F.col("code").alias(f"_{out}_code"), trim_blanks("label").alias(out)
    )


def decode_arrival_codes(arrivals: DataFrame, codes: DataFrame) -> DataFrame:
    """Every arrival row with the trimmed labels of its citizenship,
    residence, port, mode, state and visa codes (null when unlisted)."""
    lookups = [
        ("citizenship", "country", integer_text("i94cit")),
        ("residence", "country", integer_text("i94res")),
        ("port", "port", F.col("i94port")),
        ("mode", "mode", integer_text("i94mode")),
        ("state", "state", F.col("i94addr")),
        ("visa", "visa", integer_text("i94visa")),
    ]
    out = arrivals.select("cicid", *[expr.alias(f"_{name}_key") for name, _, expr in lookups])
    for name, code_list, _ in lookups:
        lst = _labels(codes, code_list, name)
        out = out.join(lst, out[f"_{name}_key"] == lst[f"_{name}_code"], "left")
    return out.select("cicid", *[name for name, _, _ in lookups])


def visits_by_country_month(arrivals: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct visitors per arrival month and country of citizenship."""
    rows = cleaned_raw(arrivals)
    countries = _labels(codes, "country", "country")
    per = rows.select(
        F.trunc(from_sas_date("arrdate"), "month").alias("month"),
        whole_number("i94cit").alias("country_code"),
        integer_text("i94cit").alias("_key"),
        "cicid",
    )
    joined = per.join(countries, per["_key"] == countries["_country_code"], "left")
    return joined.groupBy("month", "country_code", "country").agg(F.count_distinct("cicid").alias("visits"))


def stay_length_by_visa(arrivals: DataFrame) -> DataFrame:
    """Stays in whole days by visa category: count, mean and longest."""
    rows = cleaned_raw(arrivals).distinct()
    ok = rows.where(
        F.col("arrdate").isNotNull() & F.col("depdate").isNotNull() & (F.col("depdate") >= F.col("arrdate"))
    )
    stays = ok.select(
        visa_label(whole_number("i94visa")).alias("visa"),
        (whole_number("depdate", "long") - whole_number("arrdate", "long")).alias("stay"),
    )
    return stays.groupBy("visa").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg("stay").alias("avg_days"),
        F.max("stay").cast("int").alias("max_days"),
    )


def port_traffic_by_mode(arrivals: DataFrame) -> DataFrame:
    """Distinct arrival records and visitors per (port, travel mode)."""
    rows = arrivals.distinct()
    return rows.groupBy("i94port", mode_label(whole_number("i94mode")).alias("mode")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_distinct("cicid").alias("visitors")
    )


def arrivals_by_state(arrivals: DataFrame) -> DataFrame:
    """Cleaned arrivals per reported state code, largest first."""
    return (
        cleaned_raw(arrivals)
        .groupBy("i94addr")
        .agg(F.count(F.lit(1)).alias("arrivals"))
        .orderBy(F.desc("arrivals"), F.asc("i94addr"))
    )


def top_ports_by_arrivals(arrivals: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ports with the most air arrivals, with their names."""
    counts = (
        arrivals.where(F.col("i94mode") == 1)
        .groupBy("i94port")
        .agg(F.count(F.lit(1)).alias("arrivals"))
        .orderBy(F.desc("arrivals"), F.asc("i94port"))
        .limit(k)
    )
    ports = _labels(codes, "port", "port_name")
    named = counts.join(ports, counts["i94port"] == ports["_port_name_code"], "left")
    # ``named`` holds at most ``k`` rows, so a global window over it is cheap.
    w = Window.orderBy(F.desc("arrivals"), F.asc("i94port"))
    return named.select(
        F.row_number().over(w).cast("int").alias("rank"), "i94port", "port_name", "arrivals"
    ).orderBy("rank")


def duplicate_city_rows(cities: DataFrame) -> DataFrame:
    """Keys of city demographics found on several rows, at two levels:
    (city, state, race) and (city, state); ``identical`` counts rows equal
    to another row in every column."""
    cols = cities.columns
    full = cities.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    full = full.withColumn("_same", F.when(F.col("_n") >= 2, F.col("_n")).otherwise(F.lit(0)))

    def level(name: str, key: list[str]) -> DataFrame:
        g = full.groupBy(*key).agg(F.sum("_n").alias("rows"), F.sum("_same").alias("identical")).where(
            F.col("rows") >= 2
        )
        race = F.col("race") if "race" in key else F.lit(None).cast("string")
        return g.select(
            F.lit(name).alias("level"),
            "city",
            "state",
            race.alias("race"),
            F.col("rows").cast("long").alias("rows"),
            F.col("identical").cast("long").alias("identical"),
        )

    return level("race", ["city", "state", "race"]).unionByName(level("city", ["city", "state"]))


def arrival_profile(arrivals: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every double
    column of the arrivals, in one pass."""
    cols = [c for c in ARRIVAL_FIELD_ORDER if c in ARRIVAL_DOUBLE_FIELDS and c in arrivals.columns]
    return profile(arrivals, cols)


def arrival_distinct_counts(arrivals: DataFrame) -> DataFrame:
    """Exact distinct non-null values and nulls of every arrivals column."""
    return distinct_and_nulls(arrivals)


def approx_arrival_distinct_profile(arrivals: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct values (theta sketches, exact below
    2^``lg_nom_entries`` values) and exact nulls of every column, one pass."""
    cols = arrivals.columns
    aggs = []  # the prefix keeps empty text, which the sketch would skip
    for c in cols:
        aggs.append(
            F.call_function("theta_sketch_estimate", F.call_function("theta_sketch_agg", F.concat(F.lit("="), value_text(arrivals, c)), F.lit(lg_nom_entries)))
            .cast("double")
            .alias(f"{c}__distinct_est")
        )
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
    return unpivot_stats(arrivals.agg(*aggs), cols, ["distinct_est", "nulls"])


def arrivals_schema_check(arrivals: DataFrame) -> DataFrame:
    """Each dictionary field: expected and actual type, presence, and the
    count of values the model cannot convert."""
    spark = arrivals.sparkSession
    actual = {f.name: f.dataType.simpleString() for f in arrivals.schema.fields}
    int_max, int_min = 2147483647, -2147483648

    def uncastable(c: str):
        if c not in actual:
            return F.lit(0).cast("long")
        x = F.col(c)
        if c in INT_FIELDS:
            bad = (x != F.floor(x)) | (x > F.lit(int_max)) | (x < F.lit(int_min))
        elif c in DATE_FIELDS:
            bad = x != F.floor(x)
        elif c == "dtadfile":
            bad = ~F.coalesce(x.rlike(r"^[0-9]{8}$") & F.try_to_timestamp(x, F.lit("yyyyMMdd")).isNotNull(), F.lit(False))
        elif c == "dtaddto":
            bad = ~F.coalesce(x.rlike(r"^[0-9]{8}$") & F.try_to_timestamp(x, F.lit("MMddyyyy")).isNotNull(), F.lit(False))
        else:
            return F.lit(0).cast("long")
        return F.count_if(x.isNotNull() & F.coalesce(bad, F.lit(True)))

    counts = arrivals.agg(*[uncastable(c).alias(c) for c in ARRIVAL_FIELD_ORDER])
    meta = spark.createDataFrame(
        [
            (c, "double" if c in ARRIVAL_DOUBLE_FIELDS else "string", c in actual, actual.get(c))
            for c in ARRIVAL_FIELD_ORDER
        ],
        "column_name string, expected_type string, present boolean, actual_type string",
    )
    per_col = unpivot_stats(
        counts.select(*[F.col(c).alias(f"{c}__uncastable") for c in ARRIVAL_FIELD_ORDER]),
        ARRIVAL_FIELD_ORDER,
        ["uncastable"],
    )
    return meta.join(per_col, "column_name").select(
        "column_name", "expected_type", "present", "actual_type", F.col("uncastable").cast("long")
    )


# --- the visit mart -------------------------------------------------------------

VISIT_SCHEMAS = {
    "visits": "visit_id bigint, visitor_id int, date date, month int, year int, mode_code int, "
    "visa_code int, match_flag string, state_code string",
    "visitors": "visitor_id int, year int, month int, arrival_date date, mode string, departure_date date, "
    "age int, visa string, create_dt string, visa_post string, birth_year int, gender string, "
    "airline string, visa_type string",
    "states": "state_id bigint, state string, state_code string, city string",
    "dates": "date date, day int, week int, month int, year int, weekday int",
}


def _visits(spark: SparkSession, path: str) -> DataFrame:
    """The written fact. State codes name its folders; with the declared schema
    they stay text even if all of them look like numbers."""
    return spark.read.schema(VISIT_SCHEMAS["visits"]).parquet(path).select(*[f.split(" ")[0] for f in VISIT_SCHEMAS["visits"].split(", ")])


def build_visit_mart(arrivals: DataFrame, cities: DataFrame, out_dir: str) -> dict[str, str]:
    """Clean, build and write the visit fact and its three dimensions, then
    check completeness, key uniqueness and output schemas (raising once,
    after all checks, if any fails). Returns the path of each table."""
    spark = arrivals.sparkSession
    paths = {name: f"{out_dir}/{name}" for name in VISIT_SCHEMAS}
    run_together(
        [
            lambda: write_partitioned(fact_visits(arrivals, cities), paths["visits"], ["state_code"]),
            lambda: write_partitioned(dim_visitors(arrivals), paths["visitors"], ["year", "month"]),
            lambda: write_parquet(dim_states(cities), paths["states"]),
            lambda: write_parquet(dim_dates(arrivals), paths["dates"]),
        ]
    )

    fact = _visits(spark, paths["visits"])
    counts = count_rows({"s": cleaned_raw(arrivals).distinct(), "f": fact})
    report = union_all(
        [
            counts.select(
                F.lit("counts_match").alias("check"),
                F.lit("visits").alias("table_name"),
                F.col("f").alias("observed"),
                F.col("s").alias("expected"),
                (F.col("f") == F.col("s")).alias("passed"),
            ),
            check_keys({"visits": (fact, ["visit_id"])}),
        ]
    )
    failed_schema = []
    for name, ddl in VISIT_SCHEMAS.items():
        table = fact if name == "visits" else spark.read.parquet(paths[name])
        got = {f.name: f.dataType.simpleString() for f in table.schema.fields}
        want = {f.name: f.dataType.simpleString() for f in spark.createDataFrame([], ddl).schema.fields}
        if got != want:
            failed_schema.append(f"schema:{name}")
    try:
        gate(report, ["check", "table_name"])
    except DataQualityError as err:
        failed_schema = err.failed + failed_schema
    if failed_schema:
        raise DataQualityError(failed_schema)
    return paths


# --- jobs over the raw tables -------------------------------------------------


def _arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "arrivals")


def _cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "city_demographics")


def _codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "code_labels")


def clean_arrivals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_arrivals(_arrivals(spark, base_dir))


def clean_cities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_cities(_cities(spark, base_dir))


def conform_state_codes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform_state_codes(_arrivals(spark, base_dir), _cities(spark, base_dir))


def dim_visitors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_visitors(_arrivals(spark, base_dir))


def dim_states_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return dim_states(_cities(spark, base_dir))


def dim_dates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_dates(_arrivals(spark, base_dir))


def decode_arrival_codes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode_arrival_codes(_arrivals(spark, base_dir), _codes(spark, base_dir))


def visits_by_country_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits_by_country_month(_arrivals(spark, base_dir), _codes(spark, base_dir))


def stay_length_by_visa_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stay_length_by_visa(_arrivals(spark, base_dir))


def port_traffic_by_mode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return port_traffic_by_mode(_arrivals(spark, base_dir))


def arrivals_by_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrivals_by_state(_arrivals(spark, base_dir))


def top_ports_by_arrivals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_ports_by_arrivals(_arrivals(spark, base_dir), _codes(spark, base_dir))


def duplicate_city_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return duplicate_city_rows(_cities(spark, base_dir))


def arrival_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrival_profile(_arrivals(spark, base_dir))


def arrival_distinct_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrival_distinct_counts(_arrivals(spark, base_dir))


def approx_arrival_distinct_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_arrival_distinct_profile(_arrivals(spark, base_dir))


def arrivals_schema_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checks the file's own schema, so it reads the arrivals untyped."""
    use_utc(spark)
    return arrivals_schema_check(spark.read.parquet(table_path(base_dir, "arrivals")))


def visit_mart_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and check the visit mart; return the written fact."""
    paths = build_visit_mart(_arrivals(spark, base_dir), _cities(spark, base_dir), new_run_dir(spark, "visit_mart"))
    return _visits(spark, paths["visits"])


def weekly_air_visitors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly air visitors over the visit fact and its dimensions."""
    arrivals, cities = _arrivals(spark, base_dir), _cities(spark, base_dir)
    return weekly_air_visitors(
        visit_keys(arrivals, cities), dim_visitors(arrivals), dim_dates(arrivals), dim_states(cities)
    )


def visit_counts_match_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: cleaned arrivals, distinct cleaned arrivals and fact rows."""
    arrivals = _arrivals(spark, base_dir)
    fact = fact_visits(arrivals, _cities(spark, base_dir))
    c = cleaned_raw(arrivals)
    one = count_rows({"source_rows": c, "distinct_source": c.distinct(), "fact_rows": fact})
    return one.withColumn("passed", F.col("fact_rows") == F.col("distinct_source"))
