import datetime as dt
import math
from decimal import Decimal

import pytest

from gridcast.config import WEATHER_MEASURES
from gridcast.plans import modelling
from gridcast.plans.features import features_daily, features_daily_sql_variant

START = dt.date(2012, 1, 2)


def model_input(spark, values, days=None):
    days = days or [START + dt.timedelta(days=i) for i in range(len(values))]
    rows = []
    for d, v in zip(days, values):
        rows.append((d, Decimal(v)) + (1.0,) * len(WEATHER_MEASURES) + (d.weekday(), d.day, d.month, d.year,
                                                                  d.timetuple().tm_yday, 0, 0))
    schema = ("date date, consumption decimal(7,4), " + ", ".join(f"{m} double" for m in WEATHER_MEASURES)
              + ", dow int, day int, month int, year int, doy int, is_weekend int, is_holiday int")
    return spark.createDataFrame(rows, schema)


def test_rolling_windows_and_complete_rows(spark):
    from gridcast.plans.features import feature_rows

    mi = model_input(spark, list(range(1, 11)))
    base = mi.withColumn("consumption", mi.consumption.cast("double"))
    rows = sorted(feature_rows(base).collect(), key=lambda r: r.date)
    assert rows[2].rm_7 == 2.0
    assert rows[0].rs_7 is None
    assert rows[6].rs_7 == pytest.approx(2.160247, abs=1e-6)
    kept = sorted(r.consumption for r in features_daily(mi).collect())
    assert kept == [8.0, 9.0]


def test_sql_variant_keeps_leading_rows_and_copies(spark):
    rows = sorted(features_daily_sql_variant(model_input(spark, list(range(1, 11)))).collect(), key=lambda r: r.date)
    assert [r.consumption for r in rows] == [float(v) for v in range(1, 10)]
    assert rows[0].lag_1 is None and rows[0].dow_sin == rows[0].rm_7 and rows[3].doy_cos == rows[3].rm_30


def test_offsets_count_rows_not_days(spark):
    days = [dt.date(2012, 1, 1), dt.date(2012, 1, 2), dt.date(2012, 1, 4)]
    from gridcast.plans.features import feature_rows

    mi = model_input(spark, [1, 2, 4], days)
    rows = {r.date: r for r in feature_rows(mi.withColumn("consumption", mi.consumption.cast("double"))).collect()}
    assert rows[dt.date(2012, 1, 4)].lag_1 == 2.0
    assert rows[dt.date(2012, 1, 2)].y_next == 4.0


def _splits(spark, n, **kw):
    df = spark.createDataFrame([(START + dt.timedelta(days=i),) for i in range(n)], "date date")
    return [r.split for r in modelling.split_feature_rows(df, **kw).orderBy("date").collect()]


def test_split_rules(spark):
    assert "warmup" not in _splits(spark, 35)
    s36 = _splits(spark, 36)
    assert s36.count("warmup") == 35 and len([x for x in s36 if x != "warmup"]) == 1
    s = _splits(spark, 19)
    assert (s.count("fit"), s.count("validation"), s.count("test")) == (13, 4, 2)


def test_scaler_statistics(spark):
    rows = [(START + dt.timedelta(days=i), float(v), 5.0, split)
            for i, (v, split) in enumerate([(1, "fit"), (2, "fit"), (3, "validation"), (10, "test")])]
    df = spark.createDataFrame(rows, "date date, a double, b double, split string")
    stats = {r.feature: r for r in modelling.scaler_statistics(df, ["a", "b"]).collect()}
    assert stats["a"].mean == pytest.approx(2.0) and stats["a"].scale == pytest.approx(0.816497, abs=1e-6)
    assert stats["b"].scale == 1.0
    scaler = modelling.fit_scaler(df, ["a", "b"])
    test_b = spark.createDataFrame([(7.0, 7.0)], "a double, b double").select(scaler.scaled_array().alias("x"))
    assert test_b.first().x[1] == pytest.approx(2.0)


@pytest.mark.parametrize(
    "actual, predicted, mae, r2",
    [([1, 2, 3], [1, 2, 5], 2 / 3, -1.0), ([5, 5], [5, 5], 0.0, 1.0), ([5, 5], [4, 6], 1.0, 0.0)],
)
def test_forecast_metrics(spark, actual, predicted, mae, r2):
    rows = [(float(a), float(a), float(p)) for a, p in zip(actual, predicted)]
    df = spark.createDataFrame(rows, "actual double, persistence double, predicted double")
    out = modelling.evaluate_forecasts(df).first()
    assert out.model_mae == pytest.approx(mae, abs=1e-6)
    assert out.r2 == pytest.approx(r2, abs=1e-9) and not math.isnan(out.r2)
