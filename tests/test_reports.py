"""City-wide reports and the feed streams on a few rows with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from gridcast.config import WEATHER_MEASURES
from gridcast.functions.dates import reading_day
from gridcast.streaming import updates as streaming

FRIDAY, SATURDAY, SUNDAY, MONDAY = (dt.date(2013, 5, d) for d in (3, 4, 5, 6))


def daily(spark):
    rows = [(FRIDAY, Decimal("10.0000")), (SATURDAY, Decimal("12.5001")), (SUNDAY, Decimal("12.5001")), (MONDAY, Decimal("8.0000"))]
    return spark.createDataFrame(rows, "date date, consumption decimal(7,4)")


def weather(spark):
    """No observation on Monday, the day of the lowest consumption."""
    rows = [(FRIDAY, 10.0), (SATURDAY, 11.0), (SUNDAY, 12.005)]
    frame = spark.createDataFrame(rows, "date date, mean_temp double")
    return frame.select("date", *[F.col(m) if m == "mean_temp" else F.lit(1.0).alias(m) for m in WEATHER_MEASURES])


def calendar(spark):
    rows = [(day, day.isoweekday() % 7, day.day, 5, 2013, 123 + i, int(i in (1, 2)), int(i == 3))
            for i, day in enumerate((FRIDAY, SATURDAY, SUNDAY, MONDAY))]
    return spark.createDataFrame(rows, "date date, dow int, day int, month int, year int, doy int, is_weekend int, is_holiday int")


def test_a_line_break_after_a_date_makes_it_junk(spark):
    rows = spark.createDataFrame([("2013-05-01",), ("2013-05-01\n",)], "t string")
    assert [r[0] for r in rows.select(reading_day(F.col("t"))).collect()] == [dt.date(2013, 5, 1), None]


def test_message_counts_cover_every_day_of_a_folder_table_in_any_time_zone(spark, scratch_dir):
    at = dt.datetime(2013, 6, 1)
    rows = [(1, "A", FRIDAY, 1.0, at), (1, "A", FRIDAY, 1.0, at), (2, "B", FRIDAY, 1.0, at), (3, "A", MONDAY, 1.0, at)]
    frame = spark.createDataFrame(rows, "update_id long, household_id string, reading_date date, kwh double, received_at timestamp")
    frame.repartition(3).write.parquet(f"{scratch_dir}/meter_updates.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        stream = streaming.read_update_table(spark, scratch_dir)
        found = streaming.run_message_counts(stream, f"{scratch_dir}/counts", f"{scratch_dir}/checkpoint").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, found)) == [(FRIDAY, 2), (MONDAY, 1)]
