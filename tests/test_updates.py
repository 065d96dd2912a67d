import datetime as dt
import os
from decimal import Decimal

import pytest

from pyspark.sql import functions as F
from gridcast.plans.energy import load_energy_rows
from gridcast.sources.store import TableStore
from gridcast.sources.tables import METER_UPDATES_SCHEMA
from gridcast.streaming import updates as streaming
from gridcast.streaming.merged_table import MergedEnergy

D1 = dt.date(2012, 5, 1)
T0 = dt.datetime(2012, 6, 1, tzinfo=dt.timezone.utc)


def ts(hours):
    return T0 + dt.timedelta(hours=hours)


def energy_rows(spark):
    return spark.createDataFrame(
        [("A", D1, 1.0), ("B", D1, 2.0), ("C", D1, 3.0)], "household_id string, date date, kwhr double"
    )


def messages(spark):
    # Invented feed: corrections, a withdrawal, a re-delivered copy, ties on time, an invalid day and id.
    return spark.createDataFrame(
        [
            (1, "A", D1, 10.0, ts(1)),
            (2, "A", D1, 11.0, ts(2)),
            (2, "A", D1, 11.0, ts(2)),
            (3, "B", D1, None, ts(1)),
            (5, "C", D1, 30.0, ts(3)),
            (4, "C", D1, 31.0, ts(3)),
            (6, "D", D1, 4.0, ts(1)),
            (7, "A", dt.date(2015, 1, 1), 9.0, ts(1)),
            (8, "X" * 51, D1, 9.0, ts(1)),
        ],
        METER_UPDATES_SCHEMA,
    )


def contents(table):
    readings = sorted(tuple(r) for r in table.energy().select("household_id", "kwhr", "update_id").collect())
    return readings, [tuple(r) for r in table.daily_means().collect()], sorted(r.update_id for r in table.rejected().collect())


def snapshots(folder):
    return sorted(p for p, _, files in os.walk(folder) if "_SUCCESS" in files)


def test_interrupted_stream_ends_like_an_uninterrupted_one(spark, scratch_dir):
    feed, checkpoint = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "progress")
    msgs = messages(spark)
    msgs.where("update_id <= 3").coalesce(1).write.parquet(feed)
    table = MergedEnergy(TableStore(spark, os.path.join(scratch_dir, "store")))

    def run(**more):
        streaming.run_update_stream(spark, feed, table, checkpoint, file_glob="*.parquet", **more)

    # the run stops after the batch's changes are written and before its daily means are
    write = table.store.replace

    def stop_at_means(name, df, *args):
        if name.startswith("means/"):
            raise RuntimeError("stopped")
        return write(name, df, *args)

    table.store.replace = stop_at_means
    with pytest.raises(Exception, match="stopped"):
        run(energy=energy_rows(spark))
    table.store.replace = write
    msgs.where("update_id > 3").coalesce(1).write.mode("append").parquet(feed)
    run()
    run()

    whole = MergedEnergy(TableStore(spark, os.path.join(scratch_dir, "whole")))
    whole.seed(energy_rows(spark))
    whole.apply(msgs, 0)
    assert contents(table) == contents(whole)
    assert contents(table)[0] == [("A", 11.0, 2), ("B", None, 3), ("C", 30.0, 5), ("D", 4.0, 6)]
    assert contents(table)[1:] == ([(D1, Decimal("15.0000"))], [7, 8])

    # without new files a rerun writes nothing
    before = snapshots(table.store.root)
    run()
    assert snapshots(table.store.root) == before


def test_compaction_changes_nothing_that_readers_see(spark, scratch_dir):
    table = MergedEnergy(TableStore(spark, scratch_dir), most_batches=1)
    table.seed(energy_rows(spark))
    expected = None
    for batch in range(4):
        # an older message after a newer one must not win, before or after a compaction
        table.apply(messages(spark).where(F.col("update_id").isin([2, 7] if batch == 0 else [1, 3 + batch])), batch)
        expected = contents(table)
        table.compact()
        assert contents(table) == expected
    assert expected[0][0] == ("A", 11.0, 2)
    assert table.store.read("state").first().through_batch == 3


def test_large_batches_are_merged_into_the_table_at_once(spark, scratch_dir):
    """Readers then find one table to read, and the same contents as after small batches."""
    small = MergedEnergy(TableStore(spark, os.path.join(scratch_dir, "small")))
    large = MergedEnergy(TableStore(spark, os.path.join(scratch_dir, "large")), most_changes=1)
    small.seed(energy_rows(spark))
    large.seed_with_batch(energy_rows(spark))
    # the second batch is older in part; the third repeats it, as after a failure
    for ids, batch in (([2, 3, 7], 0), ([1, 4, 5, 6, 8], 1), ([1, 4, 5, 6, 8], 1)):
        for table in (small, large):
            table.apply(messages(spark).where(F.col("update_id").isin(ids)), batch)
        assert contents(large) == contents(small)
        assert large.store.read("state").first().through_batch == batch
        assert "Join" not in large.energy()._jdf.queryExecution().executedPlan().toString()


def test_first_large_batch_does_not_shuffle_the_readings_again(spark, scratch_dir, monkeypatch):
    rows = [("A", "2012-05-01", 1.0), ("B", "2012-05-01", 2.0)]
    prepared = spark.createDataFrame(rows, "household_id string, date string, kwh double")
    energy = load_energy_rows(prepared, tasks=3, dealt_by=("household_id", "date"))
    table, plans = MergedEnergy(TableStore(spark, scratch_dir), most_changes=1), {}
    write = table.store.replace

    def replace(name, df, *args):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(name, df, *args)

    monkeypatch.setattr(table.store, "replace", replace)
    table.seed_with_batch(energy)
    table.apply(messages(spark), 0)
    # one for the readings, one for the messages
    assert plans["base"].count("Exchange") <= 2
    assert contents(table)[0] == [("A", 11.0, 2), ("B", None, 3), ("C", 30.0, 5), ("D", 4.0, 6)]
