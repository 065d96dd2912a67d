import os

import pytest

from gridcast.plans.energy import PREPARED_ENERGY_SCHEMA
from gridcast.sources.store import TableStore


def test_replace_publishes_a_new_snapshot(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.replace("t", spark.range(3))
    first = store.current("t")
    store.replace("t", spark.range(5))
    assert store.read("t").count() == 5 and store.current("t") != first
    assert len(store.versions("t")) == 2


def test_failed_write_keeps_the_previous_snapshot(spark, scratch_dir):
    from pyspark.sql import functions as F

    store = TableStore(spark, scratch_dir)
    store.replace("t", spark.range(3))
    failing = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.replace("t", failing)
    assert store.read("t").count() == 3


def test_csv_round_trip_keeps_ids_exactly(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    rows = [(" H1", "2012-01-01", 1.5), ("H2\t", "2012-01-02", None), ("", "2012-01-03", 0.001), (None, "2012-01-04", 2.0)]
    store.replace_csv("f", spark.createDataFrame(rows, PREPARED_ENERGY_SCHEMA))
    back = sorted(store.read_csv("f", PREPARED_ENERGY_SCHEMA).collect(), key=lambda r: r.date)
    assert [tuple(r) for r in back] == rows
    assert os.path.exists(store.current("f").replace("file:", "") + "/_SUCCESS")
