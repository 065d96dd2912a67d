import datetime as dt

from gridcast.config import Period
from gridcast.plans.calendar import build_calendar

# Bank holidays of the analysed range, as published for England and Wales.
EXPECTED_HOLIDAYS = [
    "2012-01-01", "2012-01-02", "2012-04-06", "2012-04-08", "2012-04-09", "2012-05-07", "2012-06-04",
    "2012-06-05", "2012-08-27", "2012-12-25", "2012-12-26", "2013-01-01", "2013-03-29", "2013-03-31",
    "2013-04-01", "2013-05-06", "2013-05-27", "2013-08-26", "2013-12-25", "2013-12-26", "2014-01-01",
]


def test_default_calendar_counts(spark):
    rows = build_calendar(spark).collect()
    assert len(rows) == 789
    assert sum(r.is_weekend for r in rows) == 225
    holidays = sorted(r.date.isoformat() for r in rows if r.is_holiday)
    assert holidays == EXPECTED_HOLIDAYS


def test_calendar_parts(spark):
    by_date = {r.date: r for r in build_calendar(spark).collect()}
    expected = {
        dt.date(2012, 1, 1): (6, 1, 1, 1),
        dt.date(2012, 1, 2): (0, 2, 0, 1),
        dt.date(2012, 2, 29): (2, 60, 0, 0),
        dt.date(2012, 5, 28): (0, 149, 0, 0),
        dt.date(2012, 12, 31): (0, 366, 0, 0),
    }
    for day, (dow, doy, weekend, holiday) in expected.items():
        r = by_date[day]
        assert (r.dow, r.doy, r.is_weekend, r.is_holiday) == (dow, doy, weekend, holiday)


def test_reversed_range_is_empty(spark):
    assert build_calendar(spark, Period(start=dt.date(2013, 1, 2), end=dt.date(2013, 1, 1))).count() == 0


def test_weekend_christmas_substitutes(spark):
    # 25 December 2010 was a Saturday: 27 and 28 December were substitute days.
    cal = build_calendar(spark, Period(start=dt.date(2010, 12, 20), end=dt.date(2010, 12, 31)))
    days = sorted(r.date.day for r in cal.collect() if r.is_holiday)
    assert days == [25, 26, 27, 28]
