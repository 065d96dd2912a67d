"""Meter readings: preparation, typed loading, quarantine and feed-quality reports.

Raw readings arrive dirty: repeated lines, re-sent days with different values,
junk dates, blank rows and malformed ids, and one communal meter that re-sends
each day many times (a hot key). Every row gets one fate, decided by column
expressions in a single pass; deduplication and conflict detection are
aggregations keyed by (household, day), whose map-side partial aggregation
collapses a hot meter's repeats before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.config import DEFAULT_PERIOD, MAX_ID_LENGTH, Period
from gridcast.functions.dates import reading_day, reading_time, strictly_between
from gridcast.functions.numeric import as_decimal, nan_to_null
from gridcast.operators.checks import calendar_violations
from gridcast.sources.tables import read_meter_days

PREPARED_ENERGY_SCHEMA = T.StructType(
    [
        T.StructField("household_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("kwh", T.DoubleType()),
    ]
)

#: Raw readings that one task folds and sorts. Readings compress so well that tasks cut by
#: their bytes would hold many times as many, more than fits in memory.
ROWS_PER_TASK = 1_000_000
#: Conflicting keys whose hashes every executor may hold.
MOST_HASHES = 5_000_000

FATES = ("blank", "bad_date", "out_of_range", "bad_id", "conflict", "loaded", "duplicate")


def _is_blank(household_id: Column, reading_date: Column, kwh: Column) -> Column:
    return household_id.isNull() & reading_date.isNull() & kwh.isNull()


def bad_id(household_id: Column) -> Column:
    """An id the energy table cannot hold: NULL or longer than the id limit."""
    return household_id.isNull() | (F.length(household_id) > MAX_ID_LENGTH)


def classify_readings(meter_days: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Raw rows with NaN readings as NULL, the parsed ``date`` and ``reason``: the first
    rule a row breaks ('blank', 'bad_date', 'out_of_range', 'bad_id'), or NULL for a
    row that is a candidate for the energy table."""
    kwh = nan_to_null(F.col("kwh"))
    day = reading_day(F.col("reading_date"))
    reason = (
        F.when(_is_blank(F.col("household_id"), F.col("reading_date"), kwh), "blank")
        .when(day.isNull(), "bad_date")
        .when((day < F.lit(period.start)) | (day > F.lit(period.end)), "out_of_range")
        .when(bad_id(F.col("household_id")), "bad_id")
    )
    return meter_days.select(
        "household_id", "reading_date", kwh.alias("kwh"), day.alias("date"), reason.alias("reason")
    )


def prepared_energy_rows(meter_days: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The rows of the prepared energy file: blank and unparseable rows dropped, rows
    kept strictly between the trim bounds (time of day compared first), dates written
    as ISO days, ids untouched, NaN readings as NULL. Repeats are kept."""
    kwh = nan_to_null(F.col("kwh"))
    text = F.col("reading_date")
    day = reading_day(text)
    keep = (
        ~_is_blank(F.col("household_id"), text, kwh)
        & day.isNotNull()
        & strictly_between(day, reading_time(text), period.trim_after, period.trim_before)
    )
    # A kept text is a valid day, so its first ten characters are already the ISO day.
    return meter_days.where(keep).select("household_id", F.substring(text, 1, 10).alias("date"), kwh.alias("kwh"))


def typed_in_range(prepared: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Prepared rows with ``date`` as a DATE, kept to the analysed range."""
    return prepared.select("household_id", F.col("date").cast("date").alias("date"), "kwh").where(
        F.col("date").between(F.lit(period.start), F.lit(period.end))
    )


def reading_keys(prepared: DataFrame, period: Period = DEFAULT_PERIOD, tasks: int | None = None,
                 dealt_by: Sequence[str] = ("household_id",)) -> DataFrame:
    """Every household and day of the prepared rows: ``household_id, date, kwhr, single``.

    Exact repeats count once; a (household, day) with more than one distinct
    reading (NULL counted as a value) is a conflict and not ``single``; an over-long or
    NULL id is left out. One aggregation keyed by (household, day) decides both:
    the key has one distinct value exactly when its minimum equals its maximum and
    it has either no NULL or only NULLs.

    With ``tasks`` the rows are dealt out by household, or by household and day, to as many tasks. Windows over a
    household's series, or joins by household and day, then need no second shuffle, and as most keys have one row only, this
    holds and moves less than a partial aggregation before the shuffle. Repeats travel with
    the rows, and their task folds them at once.
    """
    rows = typed_in_range(prepared, period).where(~bad_id(F.col("household_id")))
    if tasks:
        rows = rows.repartition(tasks, *dealt_by)
    keys = rows.groupBy("household_id", "date").agg(
        F.min("kwh").alias("lo"),
        F.max("kwh").alias("hi"),
        F.count("kwh").alias("values"),
        F.count(F.lit(1)).alias("rows"),
    )
    single = ((F.col("values") == 0) | ((F.col("values") == F.col("rows")) & (F.col("lo") == F.col("hi"))))
    return keys.select("household_id", "date", F.col("lo").alias("kwhr"), single.alias("single"))


def load_energy_rows(prepared: DataFrame, period: Period = DEFAULT_PERIOD, tasks: int | None = None,
                     dealt_by: Sequence[str] = ("household_id",)) -> DataFrame:
    """The typed energy table (household_id, date, kwhr) from prepared rows: the ``single``
    ones of ``reading_keys``."""
    return reading_keys(prepared, period, tasks, dealt_by).where("single").drop("single")


def candidate_groups(classified: DataFrame) -> DataFrame:
    """Candidate rows collapsed to distinct (household_id, date, kwh) with ``copies``
    and ``values``, the number of distinct readings of the row's key.

    The window runs over already-collapsed rows, a handful per key.
    """
    groups = (
        classified.where(F.col("reason").isNull())
        .groupBy("household_id", "date", "kwh")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return groups.withColumn("values", F.count(F.lit(1)).over(Window.partitionBy("household_id", "date")))


def marked_conflicts(classified: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Classified rows with the reason 'conflict' where ``conflicts``, a stored table, holds
    their household and day; other rows may be left out unless they have a reason.

    Unless there are very many, the hashes of these keys go to all tasks first: the raw rows
    are then read once, and only those that a hash lets through are shuffled.
    """
    key = ["household_id", "date"]
    if conflicts.count() <= MOST_HASHES:
        hashes = conflicts.select(F.xxhash64(*key).alias("hash"), F.lit(True).alias("likely")).distinct()
        hashed = classified.withColumn("hash", F.xxhash64(*key)).join(F.broadcast(hashes), "hash", "left")
        classified = hashed.where("reason IS NOT NULL OR likely").drop("hash", "likely")
    found = classified.join(conflicts.withColumn("conflict", F.lit("conflict")), key, "left")
    return found.withColumn("reason", F.coalesce("reason", "conflict")).drop("conflict")


def quarantine_rows(classified: DataFrame, conflicts: DataFrame | None = None) -> DataFrame:
    """Every raw row that does not reach the energy table, with its reason.

    Rows rejected by a row rule are listed directly. Rows of conflicting keys are
    found with a semi-join against the (few) conflicting keys; adaptive execution
    broadcasts that side when it is small and splits a hot key otherwise. If these keys are
    stored already, ``conflicts`` saves finding them again.
    """
    if conflicts is not None:
        found = marked_conflicts(classified, conflicts).where("reason IS NOT NULL")
        return found.select("household_id", "reading_date", "kwh", "reason")
    rejected = classified.where(F.col("reason").isNotNull())
    candidates = classified.where(F.col("reason").isNull())
    conflicts = (
        candidates.groupBy("household_id", "date")
        .agg(F.min("kwh").alias("lo"), F.max("kwh").alias("hi"), F.count("kwh").alias("values"),
             F.count(F.lit(1)).alias("rows"))
        .where((F.col("lo") < F.col("hi")) | ((F.col("values") > 0) & (F.col("values") < F.col("rows"))))
        .select("household_id", "date")
    )
    conflicted = candidates.join(conflicts, ["household_id", "date"], "left_semi").withColumn(
        "reason", F.lit("conflict")
    )
    return rejected.unionByName(conflicted).select("household_id", "reading_date", "kwh", "reason")


def feed_quality(classified: DataFrame) -> DataFrame:
    """Raw rows counted by fate, with the distinct households of each fate.

    The first copy of a loaded row is 'loaded', further copies 'duplicate'. Counts
    are built from aggregates only: rows per (fate, household) first, then per fate.
    """
    rejected = (
        classified.where(F.col("reason").isNotNull())
        .groupBy(F.col("reason").alias("fate"), "household_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    groups = candidate_groups(classified)
    conflict = F.col("values") > 1
    from_groups = groups.select(
        "household_id",
        F.explode(
            F.when(
                conflict,
                F.array(F.struct(F.lit("conflict").alias("fate"), F.col("copies").alias("rows"))),
            ).otherwise(
                F.array(
                    F.struct(F.lit("loaded").alias("fate"), F.lit(1).cast("long").alias("rows")),
                    F.struct(F.lit("duplicate").alias("fate"), (F.col("copies") - 1).alias("rows")),
                )
            )
        ).alias("f"),
    ).select(F.col("f.fate").alias("fate"), "household_id", F.col("f.rows").alias("rows"))
    per_household = (
        rejected.unionByName(from_groups)
        .groupBy("fate", "household_id")
        .agg(F.sum("rows").alias("rows"))
        .where(F.col("rows") > 0)
    )
    return per_household.groupBy("fate").agg(
        F.sum("rows").cast("long").alias("rows"), F.count("household_id").alias("households")
    )


def primary_key_violations(classified: DataFrame) -> DataFrame:
    """Keys of the in-range prepared rows that are NULL or still repeated after exact
    repeats are collapsed: household_id, date, rows, distinct_kwh."""
    in_range = classified.where(F.col("reason").isNull() | (F.col("reason") == "bad_id"))
    distinct_rows = in_range.groupBy("household_id", "date", "kwh").agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct_rows.groupBy("household_id", "date").agg(F.count(F.lit(1)).alias("rows"))
    return per_key.where(F.col("household_id").isNull() | (F.col("rows") > 1)).select(
        "household_id", "date", "rows", F.col("rows").alias("distinct_kwh")
    )


def id_length_violations(classified: DataFrame) -> DataFrame:
    """Distinct household ids over the length limit among in-range prepared rows."""
    in_range = classified.where(F.col("reason").isNull() | (F.col("reason") == "bad_id"))
    return (
        in_range.where(F.length("household_id") > MAX_ID_LENGTH)
        .select("household_id")
        .distinct()
        .select(
            F.lit("id_length").alias("rule"),
            F.col("household_id").alias("value"),
            F.length("household_id").cast("string").alias("detail"),
        )
    )


def daily_mean(energy: DataFrame) -> DataFrame:
    """Mean of each day's non-NULL readings rounded once, half away from zero, to four
    decimals, as DECIMAL(7,4); NULL when a day has only NULL readings. A mean that does
    not fit DECIMAL(7,4) fails the job.

    The sum is exact: readings are summed as wide decimals and divided once. The
    aggregation is keyed by day, so partial aggregation leaves at most one row per
    day and task before the shuffle.
    """
    value = F.col("kwhr").cast("decimal(38,18)")
    mean = F.when(F.count(value) > 0, F.round(F.sum(value) / F.count(value), 4))
    return energy.groupBy("date").agg(mean.alias("mean")).select(
        "date", as_decimal(F.col("mean"), 7, 4, "daily mean consumption").alias("consumption")
    )


def mean_magnitude_violations(energy: DataFrame) -> DataFrame:
    """Days whose rounded mean reading has an absolute value of 1000 or more."""
    value = F.col("kwhr").cast("decimal(38,18)")
    mean = F.when(F.count(value) > 0, F.round(F.sum(value) / F.count(value), 4))
    return (
        energy.groupBy("date")
        .agg(mean.alias("mean"))
        .where(F.abs("mean") >= 1000)
        .select(
            F.lit("mean_magnitude").alias("rule"),
            F.date_format("date", "yyyy-MM-dd").alias("value"),
            F.col("mean").cast("decimal(38,4)").cast("string").alias("detail"),
        )
    )


def energy_calendar_violations(prepared: DataFrame, calendar: DataFrame) -> DataFrame:
    """Prepared energy days (after the strict trim only) missing from the calendar."""
    days = prepared.select(F.col("date").cast("date").alias("date"))
    return calendar_violations(days, calendar).select(F.lit("energy").alias("source"), "date", "rows")


def read_classified(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return classify_readings(read_meter_days(spark, data_dir), period)


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the input tables registered as views. The
# CTEs rebuild the classified readings, the prepared rows and the energy table; the
# queries below compare the Spark jobs with them in the tests.
ENERGY_CTES_SQL = """
md_raw AS (
    SELECT household_id, reading_date, CASE WHEN isnan(kwh) THEN NULL ELSE kwh END AS kwh
    FROM meter_days
),
md_parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(reading_date,
                  '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
             THEN try_strptime(substr(reading_date, 1, 10), '%Y-%m-%d')::DATE END AS date,
        CASE WHEN length(reading_date) > 10 THEN substr(reading_date, 12, 8) ELSE '00:00:00' END AS tod
    FROM md_raw
),
classified AS (
    SELECT household_id, reading_date, kwh, date, tod,
        CASE WHEN household_id IS NULL AND reading_date IS NULL AND kwh IS NULL THEN 'blank'
             WHEN date IS NULL THEN 'bad_date'
             WHEN date < DATE '2012-01-01' OR date > DATE '2014-02-27' THEN 'out_of_range'
             WHEN household_id IS NULL OR length(household_id) > 50 THEN 'bad_id'
        END AS reason
    FROM md_parsed
),
prepared_energy AS (
    SELECT household_id, date, kwh FROM classified
    WHERE reason IS DISTINCT FROM 'blank' AND date IS NOT NULL
      AND (date > DATE '2011-12-31' OR (date = DATE '2011-12-31' AND tod > '00:00:00'))
      AND date < DATE '2014-02-28'
),
energy AS (
    SELECT household_id, date, min(kwh) AS kwhr
    FROM classified WHERE reason IS NULL
    GROUP BY household_id, date
    HAVING count(DISTINCT kwh) + max(CASE WHEN kwh IS NULL THEN 1 ELSE 0 END) = 1
),
candidate_groups AS (
    SELECT household_id, date, kwh, count(*) AS copies,
           count(*) OVER (PARTITION BY household_id, date) AS n_values
    FROM classified WHERE reason IS NULL
    GROUP BY household_id, date, kwh
)
"""

PREPARE_ENERGY_FILE_SQL = "WITH " + ENERGY_CTES_SQL + """
SELECT household_id, strftime(date, '%Y-%m-%d') AS date, kwh FROM prepared_energy
"""

LOAD_ENERGY_SQL = "WITH " + ENERGY_CTES_SQL + """
SELECT household_id, date, kwhr FROM energy
"""

QUARANTINE_BAD_READINGS_SQL = "WITH " + ENERGY_CTES_SQL + """
SELECT household_id, reading_date, kwh, reason FROM classified WHERE reason IS NOT NULL
UNION ALL
SELECT c.household_id, c.reading_date, c.kwh, 'conflict' AS reason
FROM classified c
JOIN (SELECT DISTINCT household_id, date FROM candidate_groups WHERE n_values > 1) k
  ON c.household_id = k.household_id AND c.date = k.date
WHERE c.reason IS NULL
"""

FEED_QUALITY_SUMMARY_SQL = "WITH " + ENERGY_CTES_SQL + """,
fates AS (
    SELECT reason AS fate, household_id, count(*) AS rows FROM classified
    WHERE reason IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'conflict', household_id, copies FROM candidate_groups WHERE n_values > 1
    UNION ALL
    SELECT 'loaded', household_id, 1 FROM candidate_groups WHERE n_values = 1
    UNION ALL
    SELECT 'duplicate', household_id, copies - 1 FROM candidate_groups WHERE n_values = 1 AND copies > 1
)
SELECT fate, sum(rows)::BIGINT AS rows,
       count(DISTINCT household_id) FILTER (WHERE rows > 0)::BIGINT AS households
FROM fates GROUP BY fate
"""

CHECK_PRIMARY_KEY_SQL = "WITH " + ENERGY_CTES_SQL + """,
distinct_rows AS (
    SELECT DISTINCT household_id, date, kwh FROM classified
    WHERE reason IS NULL OR reason = 'bad_id'
)
SELECT household_id, date, count(*)::BIGINT AS rows, count(*)::BIGINT AS distinct_kwh
FROM distinct_rows GROUP BY household_id, date
HAVING household_id IS NULL OR count(*) > 1
"""

CHECK_VALUE_DOMAIN_SQL = "WITH " + ENERGY_CTES_SQL + """
SELECT DISTINCT 'id_length' AS rule, household_id AS value, length(household_id)::VARCHAR AS detail
FROM classified
WHERE (reason IS NULL OR reason = 'bad_id') AND length(household_id) > 50
"""
