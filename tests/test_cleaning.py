import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridcast.operators.checks import IntegrityError, key_violations, require_none
from gridcast.operators.cleaning import drop_blank_rows, repair_from_neighbours
from gridcast.plans import energy as E
from gridcast.plans import weather as W
from gridcast.sources.tables import METER_DAYS_SCHEMA, WEATHER_OBS_SCHEMA


def meter_rows(spark, rows):
    return spark.createDataFrame(rows, METER_DAYS_SCHEMA)


def test_prepared_rows_trim_strictly_and_keep_time_of_day(spark):
    raw = meter_rows(spark, [
        ("H1", "2011-12-31", 1.0), ("H1", "2012-01-01", 2.0), ("H1", "2014-02-27", 3.0),
        ("H1", "2014-02-28", 4.0), ("H1", "junk", 5.0), (None, None, None),
        ("H1", "2011-12-31 10:00:00", 6.0), ("H1", "2011-12-31T00:00:00", 7.0),
        ("H1", "2013-02-30", 8.0), ("H1", "31/12/2012", 9.0), ("H1", "2012-01-05", float("nan")),
    ])
    got = {(r.date, r.kwh) for r in E.prepared_energy_rows(raw).collect()}
    assert got == {("2012-01-01", 2.0), ("2014-02-27", 3.0), ("2011-12-31", 6.0), ("2012-01-05", None)}


def test_blank_rows_dropped_nan_counts_as_missing(spark):
    raw = meter_rows(spark, [(None, None, float("nan")), (None, None, None), ("H1", None, None)])
    assert drop_blank_rows(raw).count() == 1


def test_compact_weather_dates_fail_on_a_bad_day(spark):
    good = spark.createDataFrame([(20120302,) + (1.0,) * 9], WEATHER_OBS_SCHEMA)
    assert W.prepared_weather_rows(good).first().date == "2012-03-02"
    bad = spark.createDataFrame([(20120231,) + (1.0,) * 9], WEATHER_OBS_SCHEMA)
    with pytest.raises(PySparkException):
        W.prepared_weather_rows(bad).collect()


def _weather(spark, cloud):
    rows = [(d, c) for d, c in cloud]
    return spark.createDataFrame(rows, "date date, cloud_cover double")


@pytest.mark.parametrize(
    "target, before, after, expected",
    [(None, 3.0, 6.0, 4.5), (9.0, 3.0, 6.0, 4.5), (None, None, 6.0, 6.0), (2.0, None, None, None)],
)
def test_neighbour_repair(spark, target, before, after, expected):
    day = dt.date(2012, 3, 2)
    df = _weather(spark, [(dt.date(2012, 3, 1), before), (day, target), (dt.date(2012, 3, 3), after)])
    got = {r.date: r.cloud_cover for r in repair_from_neighbours(df, "cloud_cover", day).collect()}
    assert got[day] == expected
    assert got[dt.date(2012, 3, 1)] == before and got[dt.date(2012, 3, 3)] == after


def test_repair_without_the_day_changes_nothing(spark):
    df = _weather(spark, [(dt.date(2012, 3, 1), 1.0)])
    assert repair_from_neighbours(df, "cloud_cover", dt.date(2012, 3, 2)).collect()[0].cloud_cover == 1.0


def _energy(spark, readings):
    return spark.createDataFrame(
        [("H%d" % i, dt.date(2012, 1, 1), v) for i, v in enumerate(readings)], "household_id string, date date, kwhr double"
    )


@pytest.mark.parametrize(
    "readings, expected",
    [([1.0, 2.0, None], Decimal("1.5000")), ([None], None), ([0.0, 0.0625], Decimal("0.0313")),
     ([0.0001] * 3 + [0.0] * 4, Decimal("0.0000"))],
)
def test_daily_mean_rounds_once_half_up(spark, readings, expected):
    assert E.daily_mean(_energy(spark, readings)).first().consumption == expected


def test_daily_mean_rounding_is_not_two_step(spark):
    # 10,000 values of 0.0001 and 10,001 zeros: the exact mean 0.0000499975 rounds to 0.0000.
    rows = spark.range(20001).select(
        F.concat(F.lit("H"), F.col("id").cast("string")).alias("household_id"),
        F.lit(dt.date(2012, 1, 1)).alias("date"),
        F.when(F.col("id") < 10000, F.lit(0.0001)).otherwise(F.lit(0.0)).alias("kwhr"),
    )
    assert E.daily_mean(rows).first().consumption == Decimal("0.0000")


def test_daily_mean_too_large_fails(spark):
    with pytest.raises(PySparkException):
        E.daily_mean(_energy(spark, [1000.0])).collect()


def test_load_energy_collapses_repeats_and_quarantines_conflicts(spark):
    long_id = "H" * 51
    raw = meter_rows(spark, [
        ("A", "2012-01-01", 1.0), ("A", "2012-01-01 00:00:00", 1.0),
        ("B", "2012-01-01", 1.0), ("B", "2012-01-01", 2.0),
        ("C", "2012-01-01", None), ("C", "2012-01-01", 3.0),
        ("D", "2012-01-01", None), ("D", "2012-01-01", None),
        (long_id, "2012-01-01", 1.0), (None, "2012-01-02", 1.0), (" A", "2012-01-01", 5.0),
    ])
    energy = {(r.household_id, r.kwhr) for r in E.load_energy_rows(E.prepared_energy_rows(raw)).collect()}
    assert energy == {("A", 1.0), ("D", None), (" A", 5.0)}
    classified = E.classify_readings(raw)
    reasons = sorted((r.household_id or "", r.reason) for r in E.quarantine_rows(classified).collect())
    conflicts = E.reading_keys(E.prepared_energy_rows(raw), tasks=3).where("NOT single").select("household_id", "date")
    assert reasons == sorted((r.household_id or "", r.reason) for r in E.quarantine_rows(classified, conflicts).collect())
    assert reasons == sorted([("B", "conflict"), ("B", "conflict"), ("C", "conflict"), ("C", "conflict"),
                              (long_id, "bad_id"), ("", "bad_id")])
    fates = {r.fate: (r.rows, r.households) for r in E.feed_quality(classified).collect()}
    assert fates == {"loaded": (3, 3), "duplicate": (2, 2), "conflict": (4, 2), "bad_id": (2, 1)}
    assert sum(v[0] for v in fates.values()) == raw.count()


def test_check_violations(spark):
    raw = meter_rows(spark, [("A", "2012-01-01", 1.0), ("A", "2012-01-01", 2.0), ("H" * 51, "2012-01-01", 1.0),
                             (None, "2012-01-01", 1.0)])
    classified = E.classify_readings(raw)
    pk = {(r.household_id, r.rows) for r in E.primary_key_violations(classified).collect()}
    assert pk == {("A", 2), (None, 1)}
    ids = [r.detail for r in E.id_length_violations(classified).collect()]
    assert ids == ["51"]
    df = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    with pytest.raises(IntegrityError):
        require_none(key_violations(df, ["k"]), "k")
