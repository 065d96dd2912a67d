"""Streaming application of the update feed.

``run_update_stream`` reads the feed folder as a file stream and merges every micro-batch
into a ``MergedEnergy`` table. The checkpoint records which files are applied, so a rerun
without new files writes nothing, and a batch that a failure cut short is repeated.

``windowed_message_counts`` counts messages per reading day with an event-time
watermark: a message for a day whose window has closed is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.sources.tables import METER_UPDATES_SCHEMA
from gridcast.streaming.merged_table import MergedEnergy

_DAY = 86_400


def read_update_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``meter_updates`` table of a data folder as a stream, one file or many."""
    return spark.readStream.schema(METER_UPDATES_SCHEMA).parquet(f"{data_dir.rstrip('/')}/meter_updates.parque[t]")


def read_update_stream(spark: SparkSession, folder: str, file_glob: str = "meter_updates*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The update feed files of ``folder`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(METER_UPDATES_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_update_stream(
    spark: SparkSession,
    folder: str,
    table: MergedEnergy,
    checkpoint: str,
    energy: DataFrame | None = None,
    file_glob: str | None = "meter_updates*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every available file of the feed, then stop.

    Without ``file_glob``, ``folder`` is a data folder whose ``meter_updates`` table is
    the feed. ``energy`` seeds the table when it does not exist yet. Progress is recorded in
    ``checkpoint``; running again with the same checkpoint continues where the last
    run stopped.
    """
    if not table.exists():
        if energy is None:
            raise ValueError("the merged energy table does not exist; pass the loaded energy table to seed it")
        table.seed_with_batch(energy)

    query = (
        (read_update_stream(spark, folder, file_glob, max_files_per_trigger) if file_glob
         else read_update_table(spark, folder))
        .writeStream.foreachBatch(table.apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not table.exists():
        # the feed is empty
        table.seed(energy)


def windowed_message_counts(updates: DataFrame, watermark: str = "7 days") -> DataFrame:
    """Distinct messages per reading day, with a watermark on the reading day.

    Days are those of UTC, whatever the session's time zone.

    Copies of a message are dropped by ``update_id`` within the watermark, so the
    de-duplication state is bounded too.
    """
    events = updates.withColumn("event_time", F.timestamp_seconds(F.unix_date("reading_date") * F.lit(_DAY)))
    return (
        events.withWatermark("event_time", watermark)
        .dropDuplicates(["update_id", "event_time"])
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(F.date_from_unix_date((F.unix_seconds("window.start") / _DAY).cast("int")).alias("reading_date"), "messages")
    )


def run_message_counts(updates: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Count the messages of every file there is, then return the latest count per day.

    Every batch writes the days it changed to a folder of its own, so that days still
    open at the end count too and a repeated batch replaces itself.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    query = (
        windowed_message_counts(updates)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    counts = updates.sparkSession.read.schema("reading_date date, messages long, batch long").parquet(out)
    return counts.groupBy("reading_date").agg(F.max("messages").alias("messages"))
