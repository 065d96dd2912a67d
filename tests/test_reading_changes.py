"""Unusual days, level changes, stray readings and features as known on each day."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.plans import reading_changes as changes
from gridcast.plans.features import household_daily_features
from gridcast.plans.pipeline import Pipeline

ENERGY = "household_id string, date date, kwhr double"
DAYS = [dt.date(2012, 3, 1) + dt.timedelta(days=i) for i in range(120)]


def test_a_reading_is_judged_by_the_ones_before_it(spark):
    flat = [("flat", day, 0.1) for day in DAYS[:20]] + [("flat", DAYS[20], 0.2), ("flat", DAYS[21], None)]
    waves = [("waves", day, 5.0 + i % 2) for i, day in enumerate(DAYS[:14])] + [("waves", DAYS[14], 50.0), ("waves", DAYS[15], 6.0)]
    short = [("short", day, 1.0) for day in DAYS[:13]] + [("short", DAYS[13], 99.0)]
    found = changes.household_anomaly_days(spark.createDataFrame(flat + waves + short, ENERGY)).orderBy("household_id").collect()
    assert [(r.household_id, r.date) for r in found] == [("flat", DAYS[20]), ("waves", DAYS[14])]
    assert (found[0].rolling_mean, found[0].rolling_stddev, found[0].deviations) == (0.1, 0.0, None)
    assert found[1].deviations == pytest.approx(44.5 / np.std([5, 6] * 7, ddof=1))


def test_level_changes_equal_a_search_over_all_splits(spark):
    rng = np.random.default_rng(5)
    temperatures = rng.uniform(-2, 22, len(DAYS))
    heating = np.maximum(0, 15.5 - temperatures)
    kwh = 4 + 0.5 * heating + rng.normal(scale=0.3, size=len(DAYS)) + 3 * (np.arange(len(DAYS)) >= 71)
    rows = [(h, day, float(v) + more) for h, more in (("a", 0.0), ("b", 100.0)) for day, v in zip(DAYS, kwh)]
    rows += [("exact", day, 0.5 * float(x)) for day, x in zip(DAYS, heating)]
    rows += [("short", day, float(v)) for day, v in zip(DAYS[:59], kwh)] + [("unread", DAYS[0], None)]
    weather = spark.createDataFrame([(d, float(t)) for d, t in zip(DAYS, temperatures)], "date date, mean_temp double")
    found = {r.household_id: r for r in changes.household_level_changes(spark.createDataFrame(rows, ENERGY), weather).collect()}
    rest = kwh - np.polyval(np.polyfit(heating, kwh, 1), heating)
    left = {i: i * rest[:i].var() + (len(rest) - i) * rest[i:].var() for i in range(30, len(rest) - 29)}
    best = min(left, key=left.get)
    assert found["a"].change_date == DAYS[best]
    assert found["a"].change_kwh == pytest.approx(rest[best:].mean() - rest[:best].mean())
    assert found["a"].explained == pytest.approx(1 - left[best] / (len(rest) * rest.var()))
    assert tuple(found["b"])[1:] == (DAYS[best], pytest.approx(found["a"].change_kwh), pytest.approx(found["a"].explained))
    assert all(tuple(found[h])[1:] == (None, None, None) for h in ("exact", "short", "unread"))


def test_stray_readings_fill_only_days_without_a_row(spark):
    # Invented misspellings of two household ids.
    rows = [("HH7", "2012-05-01", 1.0), ("HH7", "2012-05-02", None), (" hh7", "2012-05-02", 2.0),
            ("hh7", "2012-05-03", 3.0), ("HH7/SITE-A", "2012-05-03", 3.0), ("hh7", "2012-05-03", 3.0), ("Hh7\t", "2012-05-03", None),
            ("hh7", "2012-05-04", 3.0), ("HH7 ", "2012-05-04", 4.0), ("hh8", "2012-05-04", 4.0), (None, "2012-05-04", 4.0)]
    prepared = spark.createDataFrame(rows, "household_id string, date string, kwh double")
    energy = spark.createDataFrame([("HH7", dt.date(2012, 5, 1), 1.0)], ENERGY)
    found = changes.recover_stray_readings(prepared, energy).collect()
    assert [tuple(r) for r in found] == [("HH7", dt.date(2012, 5, 3), 3.0, 2)]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    """Energy, updates, weather and calendar of a few households, with updates soon after their day too."""
    p = Pipeline(spark, f"{data_root.rstrip('/')}/sf0.001")
    busy = p.meter_updates.groupBy("household_id").count().orderBy(F.desc("count"), "household_id").limit(8).select("household_id")
    updates = p.meter_updates.join(busy, "household_id", "left_semi")
    # made up for the test: the same feed again, received at the midnight three days after the reading
    early = updates.withColumns({
        "received_at": F.timestamp_seconds((F.datediff("reading_date", F.lit(dt.date(1970, 1, 1))) + 3) * 86400),
        "update_id": F.col("update_id") + 10**9, "kwh": F.col("kwh") + 1})
    return p.energy.join(busy, "household_id", "left_semi").cache(), updates.union(early).cache(), p.weather.cache(), p.calendar


def by_key(rows):
    return {(r.household_id, r.date): tuple(r)[2:] for r in rows}


def test_stray_readings_are_shuffled_once(spark, data_root):
    p = Pipeline(spark, f"{data_root.rstrip('/')}/sf0.001")
    found = changes.recover_stray_readings(p.prepared_energy, p.household_series, p.period, p.household_tasks)
    expected = changes.recover_stray_readings(p.prepared_energy, p.energy, p.period)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    # one for the spellings, one for the energy table that they are looked up in
    steps = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert steps.count("Exchange hashpartitioning") == 2
