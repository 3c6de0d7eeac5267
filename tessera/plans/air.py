"""Gas-sensor readings: cleaning, checks and summaries.

The raw feed has one row per hourly reading, with -200 meaning "no value" in
every measure, some empty cells, exact re-sent copies of records and date text
without zero padding. :func:`clean_readings` turns it into a typed table with
calendar columns; every other job here starts from that cleaned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import scalars as S
from tessera.names import col
from tessera.operators import distributions, summaries
from tessera.operators.checks import DataCheck
from tessera.operators.cleaning import replace_sentinel
from tessera.plans.memo import remember
from tessera.sources.csv import read_csv, write_csv
from tessera.sources.tables import table_path, table_stream_path
from tessera.workspace import materialize, run_dir

# Raw column name -> cleaned name for the renamed measures.
MEASURE_RENAMES = {
    "C6H6_GT": "Benzene",
    "PT08_S1_CO": "CO",
    "PT08_S2_NMHC": "NMHC",
    "PT08_S3_NOx": "NOx",
    "PT08_S4_NO2": "NO2",
    "PT08_S5_O3": "O3",
    "T": "Temperature",
    "RH": "Rel_Humid",
    "AH": "Abs_Humid",
}

# The 13 cleaned measure columns, in table order.
MEASURES = [
    "CO_GT", "CO", "NMHC_GT", "Benzene", "NMHC", "NOx_GT", "NOx",
    "NO2_GT", "NO2", "O3", "Temperature", "Rel_Humid", "Abs_Humid",
]

# Value that the feed writes for "no value" in every measure.
NO_VALUE = -200.0

RAW_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("station", T.StringType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Time", T.StringType()),
    T.StructField("CO_GT", T.DoubleType()),
    T.StructField("PT08_S1_CO", T.DoubleType()),
    T.StructField("NMHC_GT", T.DoubleType()),
    T.StructField("C6H6_GT", T.DoubleType()),
    T.StructField("PT08_S2_NMHC", T.DoubleType()),
    T.StructField("NOx_GT", T.DoubleType()),
    T.StructField("PT08_S3_NOx", T.DoubleType()),
    T.StructField("NO2_GT", T.DoubleType()),
    T.StructField("PT08_S4_NO2", T.DoubleType()),
    T.StructField("PT08_S5_O3", T.DoubleType()),
    T.StructField("T", T.DoubleType()),
    T.StructField("RH", T.DoubleType()),
    T.StructField("AH", T.DoubleType()),
    T.StructField("note", T.StringType()),
])

CLEAN_SCHEMA = T.StructType(
    [T.StructField("reading_id", T.LongType()), T.StructField("station", T.StringType()),
     T.StructField("Date", T.DateType()), T.StructField("Time", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField(n, T.StringType()) for n in ("note", "Day_Type", "Time_Type", "Month_Name", "Season")]
)

FLAG_COLUMNS = [
    "Interval_Check_O3", "Interval_Check_Benzene", "Levels_Check_Season", "Levels_Check_Time_Type",
    "Missing_Check_NMHC_GT", "Missing_Check_Date", "Missing_Check_Benzene",
]


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed, read with its declared schema (no inference pass)."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(folder, "air_readings"))


def clean_columns(raw: DataFrame) -> DataFrame:
    """Row-by-row cleaning: renames, -200 and empty cells to NULL, date and calendar columns.

    Stateless, so it serves both batch tables and streams.
    """
    renamed = raw.withColumnsRenamed(MEASURE_RENAMES)
    typed = replace_sentinel(renamed, MEASURES, NO_VALUE).withColumn("Date", S.parse_date(col("Date")))
    cal = typed.withColumns({
        "Day_Type": S.day_type(col("Date")),
        "Time_Type": S.time_type(col("Time")),
        "Month_Name": S.month_name(col("Date")),
        "Season": S.season(col("Date")),
    })
    return cal.select(*[col(f.name) for f in CLEAN_SCHEMA.fields])


def clean_readings(raw: DataFrame) -> DataFrame:
    """One row per distinct reading_id with cleaned, typed values and calendar columns.

    Re-sent records are exact copies of the original row, so removing
    identical rows keeps every reading once. That plans as a hash aggregation
    on the whole row, with no sort; keeping the first row per id would need
    sort-based aggregation for the text columns. Few rows are copies, so they
    are brought together first: a search for copies in each input partition
    would hold nearly all its rows, spill them and remove next to nothing.
    """
    return clean_columns(raw.repartition("reading_id", "station", "Date", "Time").distinct())


def month_rank(month_name_col) -> F.Column:
    """Calendar position of a month name, 1 for January."""
    return S.level_rank(month_name_col, S.MONTH_NAMES)


def season_rank(season_col) -> F.Column:
    """Calendar position of a season, Winter first."""
    return S.level_rank(season_col, S.SEASON_ORDER)


def standard_checks(clean: DataFrame) -> DataCheck:
    """The standard chain of checks on cleaned readings."""
    return (
        DataCheck(clean)
        .check_interval("O3", lower=1300)
        .check_interval("Benzene", lower=9, upper=12)
        .check_levels("Season", ["Fall", "Winter"])
        .check_levels("Time_Type", ["AM"])
        .check_missing("NMHC_GT")
        .check_missing("Date")
        .check_missing("Benzene")
    )


# ---------------------------------------------------------------- jobs


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned readings, written once per application and folder and read back.

    The de-duplication shuffle over the raw feed then runs once, however many
    checks and summaries follow; they read the written Parquet table.
    """
    return remember(spark, folder, ["air_readings"], "air_clean", lambda: write_cleaned(spark, folder))


def write_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the feed, write the cleaned table and return the written table.

    The table is written sorted within each file by season and month rank, so
    scans that filter on the calendar can skip row groups.
    """
    out = run_dir(spark, "air_clean")
    (clean_readings(read_raw(spark, folder))
     .sortWithinPartitions(season_rank(col("Season")), month_rank(col("Month_Name")))
     .write.parquet(out))
    return spark.read.schema(CLEAN_SCHEMA).parquet(out)


def air_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the feed and write the cleaned table; return the written table."""
    return cleaned(spark, folder)


def air_check_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Seven check flags per cleaned reading; no row is dropped."""
    checked = standard_checks(cleaned(spark, folder)).df
    return checked.select("reading_id", *FLAG_COLUMNS)


def air_min_max_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest cleaned NMHC sensor response per season."""
    return DataCheck(cleaned(spark, folder)).min_max("NMHC", group_by="Season")


def air_min_max_all_by_time_type(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum and maximum of all 13 measures by AM/PM; minima first."""
    clean = cleaned(spark, folder).select("Time_Type", *MEASURES)
    return DataCheck(clean).min_max(None, group_by="Time_Type")


def air_season_time_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned readings per (Season, Time_Type) pair; NULL is a level."""
    return DataCheck(cleaned(spark, folder)).string_counts("Season", "Time_Type")


def air_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Hand the cleaned readings over as CSV with a header, and read them back.

    The folder is read back with the cleaned table's declared schema, so dates
    stay dates, times stay text and NULLs stay NULL.
    """
    out = run_dir(spark, "air_csv_export")
    write_csv(cleaned(spark, folder), out)
    return read_csv(spark, out, schema=CLEAN_SCHEMA)


def air_benzene_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution summary of cleaned Benzene per (Season, Day_Type)."""
    return summaries.describe(cleaned(spark, folder), ["Benzene"], by=["Season", "Day_Type"], name_column=None)


def air_station_month_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean pollutant levels per station and calendar month, across years.

    A hot station holding a large share of rows is handled by the partial
    aggregation on each partition before the shuffle: only one partial row
    per (station, month) and partition crosses the network.
    """
    clean = cleaned(spark, folder)
    g = clean.groupBy("station", "Month_Name").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("CO_GT").alias("mean_CO_GT"),
        F.avg("NO2_GT").alias("mean_NO2_GT"),
        F.avg("Benzene").alias("mean_Benzene"),
        F.sum("Benzene").alias("sum_Benzene"),
    )
    return g.select("station", "Month_Name", month_rank(col("Month_Name")).alias("month_rank"),
                    "readings", "mean_CO_GT", "mean_NO2_GT", "mean_Benzene", "sum_Benzene")


def air_co_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate CO_GT quartiles per station with a bounded-memory sketch."""
    return distributions.approx_quartiles(cleaned(spark, folder), "CO_GT", "station", accuracy=10_000)


def air_station_missing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of missing values per station and measure after cleaning."""
    return summaries.missing_rates(cleaned(spark, folder), "station", MEASURES)


def air_station_daily_check_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor health per station and day: how often each standard check raises a concern.

    One row per (station, Date) among cleaned readings: readings, and the
    shares of readings with O3 at or above 1300, Benzene within 9-12, NMHC_GT
    missing and Benzene missing. Interval shares count only readings where the
    flag is known (non-NULL value), so a failing sensor does not dilute them.
    """
    checked = standard_checks(cleaned(spark, folder)).df

    def share(flag: str) -> F.Column:
        return F.avg(F.col(flag).cast("double"))

    return checked.groupBy("station", "Date").agg(
        F.count(F.lit(1)).alias("readings"),
        share("Interval_Check_O3").alias("o3_high_share"),
        share("Interval_Check_Benzene").alias("benzene_band_share"),
        share("Missing_Check_NMHC_GT").alias("nmhc_missing_share"),
        share("Missing_Check_Benzene").alias("benzene_missing_share"),
    )


def air_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The daily pollution cycle: mean CO_GT, NO2_GT and Benzene by hour of day and Day_Type.

    One row per (hour, Day_Type) among cleaned readings with a readable time;
    hour is taken from the Time text. Means skip missing values.
    """
    clean = cleaned(spark, folder)
    hour = F.hour(F.try_to_timestamp(F.col("Time"), F.lit("H:mm:ss")))
    return clean.filter(hour.isNotNull()).groupBy(hour.alias("hour"), F.col("Day_Type")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("CO_GT").alias("mean_CO_GT"),
        F.avg("NO2_GT").alias("mean_NO2_GT"),
        F.avg("Benzene").alias("mean_Benzene"),
    )


# Reference SQL (DuckDB dialect) for the air jobs, for comparison in tests.
_CLEANED_READINGS_SQL = """
WITH raw AS (SELECT DISTINCT * FROM air_readings),
typed AS (
  SELECT reading_id, station, CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) AS Date, Time,
         nullif(CO_GT, -200) AS CO_GT, nullif(PT08_S1_CO, -200) AS CO, nullif(NMHC_GT, -200) AS NMHC_GT,
         nullif(C6H6_GT, -200) AS Benzene, nullif(PT08_S2_NMHC, -200) AS NMHC, nullif(NOx_GT, -200) AS NOx_GT,
         nullif(PT08_S3_NOx, -200) AS NOx, nullif(NO2_GT, -200) AS NO2_GT, nullif(PT08_S4_NO2, -200) AS NO2,
         nullif(PT08_S5_O3, -200) AS O3, nullif(T, -200) AS Temperature, nullif(RH, -200) AS Rel_Humid,
         nullif(AH, -200) AS Abs_Humid, note
  FROM raw
),
cleaned AS (
  SELECT *,
         CASE WHEN Date IS NULL THEN NULL WHEN dayofweek(Date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS Day_Type,
         CASE WHEN try_strptime(Time, '%H:%M:%S') IS NULL THEN NULL
              WHEN Time >= '12:00:00' THEN 'PM' ELSE 'AM' END AS Time_Type,
         monthname(Date) AS Month_Name,
         CASE WHEN month(Date) IN (12, 1, 2) THEN 'Winter' WHEN month(Date) IN (3, 4, 5) THEN 'Spring'
              WHEN month(Date) IN (6, 7, 8) THEN 'Summer' WHEN month(Date) IN (9, 10, 11) THEN 'Fall' END AS Season
  FROM typed
)
"""

AIR_CLEAN_SQL = _CLEANED_READINGS_SQL + "SELECT * FROM cleaned"

AIR_CHECK_FLAGS_SQL = _CLEANED_READINGS_SQL + """
SELECT reading_id,
       O3 >= 1300 AS Interval_Check_O3,
       Benzene BETWEEN 9 AND 12 AS Interval_Check_Benzene,
       CASE WHEN Season IS NULL THEN NULL ELSE Season IN ('Fall', 'Winter') END AS Levels_Check_Season,
       CASE WHEN Time_Type IS NULL THEN NULL ELSE Time_Type = 'AM' END AS Levels_Check_Time_Type,
       NMHC_GT IS NULL OR isnan(NMHC_GT) AS Missing_Check_NMHC_GT,
       Date IS NULL AS Missing_Check_Date,
       Benzene IS NULL OR isnan(Benzene) AS Missing_Check_Benzene
FROM cleaned
"""

AIR_MIN_MAX_BY_SEASON_SQL = _CLEANED_READINGS_SQL + """
SELECT Season, min(NMHC) AS min_NMHC, max(NMHC) AS max_NMHC FROM cleaned GROUP BY Season
"""

AIR_MIN_MAX_ALL_BY_TIME_TYPE_SQL = _CLEANED_READINGS_SQL + "SELECT Time_Type, " + ", ".join(
    [f"min({m}) AS min_{m}" for m in MEASURES] + [f"max({m}) AS max_{m}" for m in MEASURES]
) + " FROM cleaned GROUP BY Time_Type"

AIR_SEASON_TIME_COUNTS_SQL = _CLEANED_READINGS_SQL + """
SELECT Season, Time_Type, count(*) AS count FROM cleaned GROUP BY Season, Time_Type
"""

AIR_BENZENE_PROFILE_SQL = _CLEANED_READINGS_SQL + """
SELECT Season, Day_Type, count(Benzene) AS count, avg(Benzene) AS mean, stddev_samp(Benzene) AS std,
       min(Benzene) AS min, quantile_cont(Benzene, 0.25) AS q25, quantile_cont(Benzene, 0.5) AS q50,
       quantile_cont(Benzene, 0.75) AS q75, max(Benzene) AS max
FROM cleaned GROUP BY Season, Day_Type
"""

AIR_STATION_MONTH_MEANS_SQL = _CLEANED_READINGS_SQL + """
SELECT station, Month_Name, CAST(month(min(Date)) AS INTEGER) AS month_rank, count(*) AS readings,
       avg(CO_GT) AS mean_CO_GT, avg(NO2_GT) AS mean_NO2_GT, avg(Benzene) AS mean_Benzene,
       sum(Benzene) AS sum_Benzene
FROM cleaned GROUP BY station, Month_Name
"""

AIR_STATION_MISSING_RATES_SQL = _CLEANED_READINGS_SQL + " UNION ALL ".join(
    f"""SELECT station, '{m}' AS measure, count(*) AS readings, count(*) - count({m}) AS missing,
        (count(*) - count({m}))::DOUBLE / count(*) AS missing_share FROM cleaned GROUP BY station"""
    for m in MEASURES
)


# ----------------------------------------------------------------- gaps

# Each sensor and the reference analyser it is calibrated against.
ANALYSERS = [("CO", "CO_GT"), ("NMHC", "NMHC_GT"), ("NOx", "NOx_GT"), ("NO2", "NO2_GT")]


def fill_gaps(clean: DataFrame, lines: DataFrame) -> DataFrame:
    """Analyser values of cleaned readings, gaps filled from the station's calibration ``lines``.

    A value that is present stays as it is. ``lines`` has one row per station and pair, few against the readings,
    so each reading meets one row of lines.
    """
    own = F.map_from_entries(F.collect_list(F.struct("y", F.struct("slope", "intercept"))))
    stations = lines.where(F.col("slope").isNotNull()).groupBy("station").agg(own.alias("lines"))
    rows = clean.select("reading_id", "station", *(S.nan_to_null(c).alias(c) for pair in ANALYSERS for c in pair))
    rows = rows.join(stations, "station", "left")
    out, filled = {}, F.lit(0)
    for sensor, analyser in ANALYSERS:
        line = F.try_element_at("lines", F.lit(analyser))
        guess = F.when(F.col(analyser).isNull(), line["intercept"] + line["slope"] * F.col(sensor))
        out[f"{analyser}_filled"] = F.coalesce(F.col(analyser), guess)
        filled = filled + guess.isNotNull().cast("int")
    return rows.select("reading_id", "station", *(c.alias(name) for name, c in out.items()), filled.alias("filled"))


def air_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned reading with its analysers' gaps filled from the sensors; the calibration lines are written."""
    clean = cleaned(spark, folder)
    lines = materialize(distributions.grouped_lines(clean, ANALYSERS, "station"), spark, "air-calibration")
    return fill_gaps(clean, lines)


AIR_GAP_FILL_SQL = _CLEANED_READINGS_SQL + ", lines AS (SELECT station, " + ", ".join(f"""
       CASE WHEN min({x}) FILTER ({y} IS NOT NULL) < max({x}) FILTER ({y} IS NOT NULL) THEN regr_slope({y}, {x}) END AS slope_{y},
       regr_intercept({y}, {x}) AS intercept_{y}""" for x, y in ANALYSERS) + """
FROM cleaned GROUP BY station)
SELECT reading_id, station, """ + ", ".join(f"coalesce({y}, intercept_{y} + slope_{y} * {x}) AS {y}_filled" for x, y in ANALYSERS) + ", " + " + ".join(
    f"({y} IS NULL AND intercept_{y} + slope_{y} * {x} IS NOT NULL)::INTEGER" for x, y in ANALYSERS) + """ AS filled
FROM cleaned JOIN lines USING (station)
"""


# ----------------------------------------------------------------- outages


def outages(clean: DataFrame) -> DataFrame:
    """Longest runs of moments at which a station's measure has no value.

    A moment is a Date and Time with readings. Runs are found within each month first, where few rows stand together,
    and then joined across months, where a run is a single row.
    """
    at = F.when(S.time_of_day_seconds("Time").isNotNull(), F.concat_ws(" ", F.col("Date").cast("string"), "Time").try_cast("timestamp_ntz"))
    known = [F.max((~F.coalesce(F.isnan(m), F.lit(False)) & F.col(m).isNotNull()).cast("int")).alias(m) for m in MEASURES]
    moments = clean.where(F.col("Date").isNotNull()).withColumn("at", at).where(F.col("at").isNotNull()).groupBy("station", "at").agg(*known)
    rows = moments.select("station", "at", F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("known")) for m in MEASURES))))
    rows = rows.select("station", "measure", "known", F.substring(F.col("at").cast("string"), 1, 7).alias("month"), F.col("at").alias("started"), F.col("at").alias("last"), F.lit(1).cast("bigint").alias("n"))

    def joined(rows: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("started")
        changes = F.coalesce((F.col("known") != F.lag("known").over(order)).cast("int"), F.lit(0))
        numbered = rows.withColumn("change", changes).withColumn("run", F.sum("change").over(order))
        return numbered.groupBy(*keys, "run", "known").agg(F.min("started").alias("started"), F.max("last").alias("last"), F.sum("n").alias("n"))

    runs = joined(joined(rows, "station", "measure", "month"), "station", "measure")
    runs = runs.withColumn("restored", F.lead("started").over(Window.partitionBy("station", "measure").orderBy("started")))
    return runs.where("known = 0").select("station", "measure", "started", F.col("last").alias("last_missing"), "restored", F.col("n").alias("missing_moments"))


def air_sensor_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Every spell in which a station's measure delivered nothing, those still open included."""
    return outages(cleaned(spark, folder))


AIR_SENSOR_OUTAGES_SQL = _CLEANED_READINGS_SQL + ", moments AS (SELECT station, Date + try_strptime(Time, '%H:%M:%S')::TIME AS moment, " + ", ".join(
    f"count({m}) FILTER (NOT isnan({m})) > 0 AS {m}" for m in MEASURES) + """
FROM cleaned WHERE Date IS NOT NULL AND try_strptime(Time, '%H:%M:%S') IS NOT NULL GROUP BY ALL),
long AS (UNPIVOT moments ON """ + ", ".join(MEASURES) + """ INTO NAME measure VALUE known),
marked AS (SELECT *, count(*) FILTER (known) OVER w AS run, min(CASE WHEN known THEN moment END) OVER
           (PARTITION BY station, measure ORDER BY moment ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS restored
           FROM long WINDOW w AS (PARTITION BY station, measure ORDER BY moment))
SELECT station, measure, min(moment) AS started, max(moment) AS last_missing, any_value(restored) AS restored, count(*) AS missing_moments
FROM marked WHERE NOT known GROUP BY station, measure, run
"""


# ----------------------------------------------------------------- stream


def clean_stream(spark: SparkSession, source: str, glob: str | None = "air_readings.parquet",
                 max_files_per_trigger: int | None = 1) -> DataFrame:
    """The feed read as a stream, de-duplicated on reading_id, cleaned and checked.

    De-duplication keeps every reading_id seen so far in the query's state,
    so a re-sent copy arriving in any later batch adds nothing, and late rows
    are kept however late they are. Use the RocksDB state store provider when
    the number of distinct ids is large.
    """
    from tessera.streaming import streams

    raw = streams.parquet_stream(spark, source, RAW_SCHEMA, glob=glob, max_files_per_trigger=max_files_per_trigger)
    return standard_checks(clean_columns(raw.dropDuplicates(["reading_id"]))).df


def run_clean_stream(spark: SparkSession, source: str, out: str, checkpoint: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> None:
    """Process every file that has arrived into the append-only sink ``out``, then stop.

    Run it again with the same ``checkpoint`` after new files arrive, or after
    a stop at any point: the checkpoint resumes it without loss or repeats.
    """
    from tessera.streaming import streams

    streams.use_disk_backed_state(spark)
    stream = clean_stream(spark, source, glob=glob, max_files_per_trigger=max_files_per_trigger)
    streams.append_until_done(stream, out, checkpoint)


def air_stream_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The feed cleaned and checked as a stream; returns the sink's rows once all has arrived."""
    work = run_dir(spark, "air_stream_clean")
    run_clean_stream(spark, table_stream_path(folder, "air_readings"), f"{work}/rows", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/rows")

AIR_STATION_DAILY_CHECK_RATES_SQL = _CLEANED_READINGS_SQL + """
SELECT station, Date, count(*) AS readings,
       avg(CASE WHEN O3 IS NULL THEN NULL WHEN O3 >= 1300 THEN 1.0 ELSE 0.0 END) AS o3_high_share,
       avg(CASE WHEN Benzene IS NULL THEN NULL WHEN Benzene BETWEEN 9 AND 12 THEN 1.0 ELSE 0.0 END)
         AS benzene_band_share,
       avg(CASE WHEN NMHC_GT IS NULL THEN 1.0 ELSE 0.0 END) AS nmhc_missing_share,
       avg(CASE WHEN Benzene IS NULL THEN 1.0 ELSE 0.0 END) AS benzene_missing_share
FROM cleaned GROUP BY station, Date
"""

AIR_HOURLY_PROFILE_SQL = _CLEANED_READINGS_SQL + """
SELECT CAST(hour(try_strptime(Time, '%H:%M:%S')) AS INTEGER) AS hour, Day_Type, count(*) AS readings,
       avg(CO_GT) AS mean_CO_GT, avg(NO2_GT) AS mean_NO2_GT, avg(Benzene) AS mean_Benzene
FROM cleaned WHERE try_strptime(Time, '%H:%M:%S') IS NOT NULL
GROUP BY 1, 2
"""
