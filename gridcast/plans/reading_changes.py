"""Readings that stand out, belong elsewhere or mark a lasting change, per household.

A household has at most one reading per day of the analysed period, so its ordered
windows stay small however many households there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import DEFAULT_PERIOD, Period
from gridcast.plans.energy import typed_in_range
from gridcast.plans.households import HEATING_BASE, heating_degrees
from gridcast.plans.reports import _with_daily

#: A fitted line this close to all readings, in kWh, leaves nothing to explain.
_NO_REST = 1e-9


def household_anomaly_days(energy: DataFrame, preceding: int = 14, limit: float = 3.0) -> DataFrame:
    """Readings more than ``limit`` deviations from the mean of the ``preceding`` ones.

    The reading itself is left out of its mean and deviation, so a fault can't hide in its
    own statistics. The first ``preceding`` readings of a household aren't judged. After equal
    readings every different one is listed, with ``deviations`` NULL.
    """
    before = Window.partitionBy("household_id").orderBy("date").rowsBetween(-preceding, -1)
    low, high = F.min("kwhr").over(before), F.max("kwhr").over(before)
    # equal readings have no deviation, whatever rounding makes of their sum
    judged = energy.where(F.col("kwhr").isNotNull()).select(
        "household_id", "date", "kwhr", F.count("kwhr").over(before).alias("seen"),
        F.when(low == high, low).otherwise(F.avg("kwhr").over(before)).alias("rolling_mean"),
        F.when(low == high, 0.0).otherwise(F.stddev_samp("kwhr").over(before)).alias("rolling_stddev"),
    )
    away = F.col("kwhr") - F.col("rolling_mean")
    found = judged.where((F.col("seen") == preceding) & (F.abs(away) > limit * F.col("rolling_stddev")))
    deviations = F.when(F.col("rolling_stddev") > 0, away / F.col("rolling_stddev"))
    return found.drop("seen").withColumn("deviations", deviations)


def household_level_changes(
    energy: DataFrame, weather: DataFrame, base_temp: float = HEATING_BASE, min_days: int = 30
) -> DataFrame:
    """The day that best splits each household's readings into two levels, weather aside.

    What a line over heating degrees leaves of the readings is cut into an earlier and a
    later part of at least ``min_days`` days each, so that the parts differ least from their
    own means. ``change_kwh`` is the later mean less the earlier one, ``explained`` the share of
    the squared deviations that the split takes away. All are NULL without a line or a split.
    """
    household = Window.partitionBy("household_id")
    earlier = household.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    joined = energy.join(F.broadcast(weather.select("date", "mean_temp")), "date", "left")
    both = F.col("kwhr").isNotNull() & F.col("mean_temp").isNotNull()
    days = joined.select(
        "household_id", "date", F.when(both, F.col("kwhr")).alias("y"),
        F.when(both, heating_degrees(F.col("mean_temp"), base_temp)).alias("x"),
    )
    slope = F.when(F.min("x").over(household) < F.max("x").over(household), F.regr_slope("y", "x").over(household))
    rest = F.col("y") - F.avg("y").over(household) - slope * (F.col("x") - F.avg("x").over(household))
    sums = days.select("household_id", "date", rest.alias("rest")).select(
        "household_id", "date", "rest",
        F.count("rest").over(household).alias("n"), F.sum("rest").over(household).alias("total"),
        F.var_pop("rest").over(household).alias("variance"), F.max(F.abs("rest")).over(household).alias("largest"),
        F.count("rest").over(earlier).alias("n_before"), F.sum("rest").over(earlier).alias("before"),
    )
    n_after = F.col("n") - F.col("n_before")
    change = (F.col("total") - F.col("before")) / n_after - F.col("before") / F.col("n_before")
    # what a split takes away of the squared deviations, by the distance between its means
    explained = change * change * F.col("n_before") * n_after / (F.col("n") * F.col("n") * F.col("variance"))
    possible = (
        F.col("rest").isNotNull() & (F.col("n_before") >= min_days) & (n_after >= min_days) & (F.col("largest") > _NO_REST)
    )
    split = F.when(possible, F.struct(explained.alias("explained"), "date", change.alias("change")))
    return sums.select("household_id", split.alias("split")).groupBy("household_id").agg(F.max("split").alias("best")).select(
        "household_id", F.col("best.date").alias("change_date"), F.col("best.change").alias("change_kwh"), "best.explained"
    )


def recover_stray_readings(
    prepared: DataFrame, energy: DataFrame, period: Period = DEFAULT_PERIOD, tasks: int | None = None
) -> DataFrame:
    """Readings under a misspelled household id, for days that the household itself lacks.

    The clean form of an id ends before its first slash, has no white space around it and
    a-z in upper case. Readings under other spellings of a household in ``energy`` fill a day
    if the household has no row of its own there, not even an unusable one, and if they agree.
    ``spellings`` counts the ids that they arrived under. With ``tasks``, readings are dealt out
    by clean id to as many tasks at once, and no step after that shuffles them again.
    """
    lower = "abcdefghijklmnopqrstuvwxyz"
    trimmed = F.btrim(F.substring_index("household_id", "/", 1), F.lit(" \t\r\n"))
    rows = typed_in_range(prepared, period).where(F.col("household_id").isNotNull()).select(
        F.translate(trimmed, lower, lower.upper()).alias("clean"), "household_id", "date", "kwh"
    )
    if tasks:
        rows = rows.repartition(tasks, "clean")
    # one row per spelling and day first, so that a meter which re-sends its days stays small
    spelled = rows.groupBy("clean", "household_id", "date").agg(F.min("kwh").alias("low"), F.max("kwh").alias("high"))
    own = F.col("household_id") == F.col("clean")
    days = spelled.groupBy("clean", "date").agg(
        F.max(own).alias("has_own"), F.min("low").alias("low"), F.max("high").alias("high"), F.count("low").alias("spellings")
    )
    agreed = days.where(~F.col("has_own") & (F.col("low") == F.col("high")))
    return agreed.select(F.col("clean").alias("household_id"), "date", F.col("low").alias("kwhr"), "spellings").join(
        energy.select("household_id").distinct(), "household_id", "left_semi"
    )


# Reference SQL (DuckDB dialect).
HOUSEHOLD_ANOMALY_DAYS_SQL = _with_daily("""
, readings AS (
    SELECT household_id, date, kwhr, row_number() OVER (PARTITION BY household_id ORDER BY date) AS place
    FROM energy WHERE kwhr IS NOT NULL
),
judged AS (
    SELECT r.household_id, r.date, r.kwhr,
           CASE WHEN min(p.kwhr) = max(p.kwhr) THEN min(p.kwhr) ELSE avg(p.kwhr) END AS rolling_mean,
           CASE WHEN min(p.kwhr) = max(p.kwhr) THEN 0 ELSE stddev_samp(p.kwhr) END AS rolling_stddev
    FROM readings r JOIN readings p ON p.household_id = r.household_id AND p.place BETWEEN r.place - 14 AND r.place - 1
    WHERE r.place > 14 GROUP BY ALL
)
SELECT *, CASE WHEN rolling_stddev > 0 THEN (kwhr - rolling_mean) / rolling_stddev END AS deviations
FROM judged WHERE abs(kwhr - rolling_mean) > 3 * rolling_stddev
""")

RECOVER_STRAY_READINGS_SQL = _with_daily("""
, spelled AS (
    SELECT household_id AS id, date::DATE AS date, kwh,
           translate(trim(split_part(household_id, '/', 1), ' ' || chr(9) || chr(10) || chr(13)),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS clean
    FROM prepared_energy WHERE household_id IS NOT NULL AND date::DATE BETWEEN DATE '2012-01-01' AND DATE '2014-02-27'
)
SELECT clean AS household_id, date, min(kwh) AS kwhr, count(DISTINCT id)::BIGINT AS spellings
FROM spelled s
WHERE kwh IS NOT NULL AND id <> clean AND clean IN (SELECT household_id FROM energy)
  AND NOT EXISTS (SELECT 1 FROM spelled o WHERE o.id = s.clean AND o.date = s.date)
GROUP BY clean, date HAVING min(kwh) = max(kwh)
""")
