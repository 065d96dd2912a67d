"""Model preparation and evaluation: splits, scaling, the model matrix, baselines,
forecast metrics and permutation importance.

Every function takes ``keys``: ``()`` for the city-wide daily series, or
``("household_id",)`` for the household panel, where splits are per household and
one scaler and model serve all households.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.series import MODEL_FEATURES, assign_splits


def split_feature_rows(features: DataFrame, keys: Sequence[str] = (), warmup: int = 35,
                       train_fraction: float = 0.9, fit_fraction: float = 0.8) -> DataFrame:
    """keys, date, pos and split of every feature row."""
    return assign_splits(features.select(*keys, "date"), keys, warmup, train_fraction, fit_fraction).select(
        *keys, "date", "pos", "split"
    )


def with_splits(features: DataFrame, keys: Sequence[str] = (), **split_args) -> DataFrame:
    """Feature rows with their ``pos`` and ``split`` (same windows, no join)."""
    return assign_splits(features, keys, **split_args)


TRAINING_SPLITS = ("fit", "validation")


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and population deviation (1 where the deviation is 0)."""

    names: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(n, i, float(m), float(s)) for i, (n, m, s) in enumerate(zip(self.names, self.means, self.scales))]
        return spark.createDataFrame(rows, "feature string, feature_index int, mean double, scale double")

    @staticmethod
    def from_frame(df: DataFrame) -> "Scaler":
        rows = sorted(df.collect(), key=lambda r: r["feature_index"])
        return Scaler(tuple(r["feature"] for r in rows), tuple(r["mean"] for r in rows),
                      tuple(r["scale"] for r in rows))

    def scaled_array(self) -> Column:
        return F.array(
            *[(F.col(n) - F.lit(m)) / F.lit(s) for n, m, s in zip(self.names, self.means, self.scales)]
        )


def scaler_statistics(split_features: DataFrame, names: Sequence[str] = MODEL_FEATURES, at_once: int = len(MODEL_FEATURES)) -> DataFrame:
    """One row per feature: feature, feature_index, mean and scale over the 'fit' and
    'validation' rows. Each global aggregation takes ``at_once`` features; over stored rows
    few at once are faster, as the code of many is too long for the JVM to compile."""
    train = split_features.where(F.col("split").isin(*TRAINING_SPLITS))
    numbered = list(enumerate(names))
    parts = [
        train.agg(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("feature"),
                        F.lit(i).alias("feature_index"),
                        F.avg(n).alias("mean"),
                        F.stddev_pop(n).alias("sd"),
                    )
                    for i, n in numbered[start:start + at_once]
                ]
            ).alias("s")
        )
        for start in range(0, len(numbered), at_once)
    ]
    stats = reduce(DataFrame.unionAll, parts)
    return stats.select(F.explode("s").alias("r")).select(
        "r.feature",
        F.col("r.feature_index").cast("int").alias("feature_index"),
        "r.mean",
        F.when(F.col("r.sd") == 0, F.lit(1.0)).otherwise(F.col("r.sd")).alias("scale"),
    )


def fit_scaler(split_features: DataFrame, names: Sequence[str] = MODEL_FEATURES, at_once: int = len(MODEL_FEATURES)) -> Scaler:
    return Scaler.from_frame(scaler_statistics(split_features, names, at_once))


def model_matrix(split_features: DataFrame, scaler: Scaler, keys: Sequence[str] = ()) -> DataFrame:
    """Non-warm-up rows with the scaled feature array and the residual target.

    Keeps ``consumption`` (unscaled) for rebuilding forecasts, and ``target_date``
    when the input has it.
    """
    extra = ["target_date"] if "target_date" in split_features.columns else []
    return split_features.where(F.col("split") != "warmup").select(
        *keys,
        "date",
        "pos",
        "split",
        scaler.scaled_array().alias("features"),
        "y_next",
        (F.col("y_next") - F.col("consumption")).alias("y_delta"),
        "consumption",
        *extra,
    )


def _r2(actual: Column, predicted: Column) -> Column:
    sse = F.sum((actual - predicted) ** 2)
    sst = F.when(F.count(actual) > 0, F.count(actual) * F.var_pop(actual))
    return F.when(sst > 0, 1 - sse / sst).when(sst == 0, F.when(sse == 0, 1.0).otherwise(0.0))


def persistence_baseline(split_features: DataFrame) -> DataFrame:
    """test_rows, MAE and R squared of predicting tomorrow as today on 'test' rows."""
    test = split_features.where(F.col("split") == "test")
    return test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("y_next") - F.col("consumption"))).alias("mae"),
        _r2(F.col("y_next"), F.col("consumption")).alias("r2"),
    )


def household_persistence_baseline(split_features: DataFrame) -> DataFrame:
    """Per household with test rows: test_rows, persistence MAE and mean actual."""
    test = split_features.where(F.col("split") == "test")
    return test.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("y_next") - F.col("consumption"))).alias("mae"),
        F.avg("y_next").alias("mean_actual"),
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """test_rows, baseline MAE, model MAE and R squared of the next-day value."""
    return forecasts.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("actual") - F.col("persistence"))).alias("baseline_mae"),
        F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("model_mae"),
        _r2(F.col("actual"), F.col("predicted")).alias("r2"),
    )


def household_forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    out = forecasts.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("actual") - F.col("persistence"))).alias("baseline_mae"),
        F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("model_mae"),
    )
    return out.withColumn("improvement", F.col("baseline_mae") - F.col("model_mae"))


def forecast_vs_actual(forecasts: DataFrame, last_n: int = 200) -> DataFrame:
    """The latest ``last_n`` test rows with the MAE of that slice on every row."""
    latest = forecasts.orderBy(F.desc("date")).limit(last_n)
    slice_mae = latest.select(F.avg(F.abs(F.col("actual") - F.col("predicted")))).scalar()
    return latest.select("date", "target_date", "actual", "predicted", slice_mae.alias("slice_mae"))


def top_features(importance: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` largest importances, ties to the lower feature index."""
    from pyspark.sql import Window

    best = importance.orderBy(F.desc("importance"), F.asc("feature_index")).limit(top)
    w = Window.orderBy(F.desc("importance"), F.asc("feature_index"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")
