"""The energy table with the update feed applied: a base table and a small table of changes per batch.

A batch writes only the winning message of each key it touches and the daily means of the
days it touches, so its writes follow the size of the batch. Readers combine base and
changes; ``compact`` folds the changes into a new base once there are many. A large batch
is folded at once: every reader would otherwise shuffle the whole table to combine it. A one-row state
table names the base and the last batch in it. It is replaced in one step, so readers see
the table before or after a compaction, never between.

Every write is a new snapshot. A batch that is repeated after a failure replaces its own
changes by equal ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import DEFAULT_PERIOD, Period
from gridcast.plans import energy as energy_plans
from gridcast.plans import updates as update_plans
from gridcast.sources.store import TableStore

_STATE = "energy_path string, means_path string, through_batch long"
_CHANGES = "household_id string, date date, kwh double, received_at timestamp, update_id long"
_MEANS = "date date, consumption decimal(7,4)"
_REJECTED = "update_id long, household_id string, reading_date date, kwh double, received_at timestamp, status string"


class MergedEnergy:
    """The merged table in a ``store`` of its own."""

    def __init__(self, store: TableStore, period: Period = DEFAULT_PERIOD, most_batches: int = 50, most_changes: int = 100_000):
        self.store = store
        self.period = period
        self.most_batches = most_batches
        self.most_changes = most_changes
        self._loaded: DataFrame | None = None

    def exists(self) -> bool:
        return self.store.exists("state")

    def seed(self, energy: DataFrame) -> None:
        """Start from the loaded energy table."""
        self._publish(update_plans.with_provenance(energy), -1)

    def seed_with_batch(self, energy: DataFrame) -> None:
        """Start from the loaded energy table when the first batch is applied.

        A large first batch is merged before anything is stored. If ``energy`` is dealt out by
        household and day, its readings are not shuffled again for that.
        """
        self._loaded = energy

    def _publish(self, energy: DataFrame, through_batch: int) -> None:
        energy_path = self.store.replace("base", energy)
        means = energy_plans.daily_mean(self.store.spark.read.parquet(energy_path))
        row = (energy_path, self.store.replace("base_means", means), through_batch)
        self.store.replace("state", self.store.spark.createDataFrame([row], _STATE).coalesce(1))

    def _batches(self, kind: str, after: int) -> list[int]:
        return sorted(b for b in (int(name) for name in self.store.names(kind)) if b > after and self.store.exists(f"{kind}/{b}"))

    def _read(self, kind: str, batches: list[int], schema: str) -> DataFrame:
        """The tables of several batches, with the number of each as ``batch``."""
        found = self.store.spark.createDataFrame([], schema + ", batch long")
        for batch in batches:
            found = found.unionByName(self.store.read(f"{kind}/{batch}").withColumn("batch", F.lit(batch).cast("long")))
        return found

    def energy(self) -> DataFrame:
        """The current readings with the message that each comes from."""
        state = self.store.read("state").first()
        base = self.store.spark.read.parquet(state.energy_path)
        batches = self._batches("changes", state.through_batch)
        if not batches:
            return base
        changes = self._read("changes", batches, _CHANGES)
        latest = changes.groupBy("household_id", "date").agg(F.max(F.struct("received_at", "update_id", "kwh")).alias("w"))
        return update_plans.upsert(base, latest.select("household_id", "date", "w.*"))

    def daily_means(self) -> DataFrame:
        """The current mean of each day: that of the last batch that touched it."""
        state = self.store.read("state").first()
        base = self.store.spark.read.parquet(state.means_path).withColumn("batch", F.lit(-1).cast("long"))
        means = base.unionByName(self._read("means", self._batches("means", state.through_batch), _MEANS))
        return means.groupBy("date").agg(F.max_by("consumption", "batch").alias("consumption"))

    def rejected(self) -> DataFrame:
        """Messages that cannot be applied, with the reason as ``status``."""
        return self._read("rejected", self._batches("rejected", -1), _REJECTED).drop("batch").dropDuplicates(["update_id"])

    def apply(self, messages: DataFrame, batch: int) -> None:
        """Merge one batch of messages. Older messages than those applied change nothing."""
        reason = update_plans.invalid_reason(self.period).alias("status")
        bad = messages.select("update_id", "household_id", "reading_date", "kwh", "received_at", reason).where("status IS NOT NULL")
        self.store.replace(f"rejected/{batch}", update_plans.distinct_messages(bad))
        self.store.replace(f"changes/{batch}", update_plans.winners(messages, self.period))
        changes = self.store.read(f"changes/{batch}")
        large = changes.count() > self.most_changes
        if self._loaded is not None and not self.exists():
            if large:
                self._publish(update_plans.upsert(update_plans.with_provenance(self._loaded), changes), batch)
                return
            self.seed(self._loaded)
        if large:
            self.compact()
            return
        # at most one row per day of the period
        days = F.broadcast(changes.select("date").distinct())
        touched = self.energy().join(days, "date", "left_semi")
        self.store.replace(f"means/{batch}", energy_plans.daily_mean(touched))
        self.compact(self.most_batches)

    def compact(self, most_batches: int = 0) -> None:
        """Fold the changes into a new base if more than ``most_batches`` have gathered."""
        batches = self._batches("changes", self.store.read("state").first().through_batch)
        if len(batches) > most_batches:
            self._publish(self.energy(), batches[-1])
