"""Session helpers: sensible defaults and the shared folders jobs write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.gridcast.warehouse"


def build_session(app_name: str = "gridcast", master: str | None = None, **conf: str) -> SparkSession:
    """Create or return a session configured for these jobs.

    Adaptive execution re-plans joins and coalesces partitions at run time, skew-join
    splitting protects the household-keyed joins from hot meters, and the session
    clock is UTC so that date arithmetic does not depend on the host.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the tables the jobs store.

    ``spark.gridcast.warehouse`` wins; otherwise a ``gridcast`` folder under the
    session's SQL warehouse.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/gridcast"
