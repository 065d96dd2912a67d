"""A folder of versioned tables with atomic replacement.

Each table lives in ``<root>/<name>/`` as a series of complete snapshots
``v<time>-<id>/``. A snapshot becomes visible only when Spark's job commit has
written its ``_SUCCESS`` marker, and readers always open the newest visible one, so
a reader never sees a half-written table and a job stopped part-way leaves the
previous snapshot in place. A rerun simply writes a newer snapshot. Earlier
snapshots are kept (they are the table's history); removing them is an operator's
housekeeping decision, not something a job does.

The same mechanism stores CSV outputs, so preparing a file can never destroy the
file it reads.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# A NULL token that never occurs in data, so only truly empty fields read as NULL.
NO_NULL_TOKEN = "\u0000"

CSV_WRITE_OPTIONS = {
    "header": "true",
    # Keep ids exactly as they are: leading and trailing blanks are part of the value.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class TableStore:
    """Versioned Parquet and CSV tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system -------------------------------------------------------------
    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path):
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def names(self, folder: str) -> list[str]:
        """Names of the tables in a folder of the store."""
        base = self._path(self.table_dir(folder))
        fs = self._fs(base)
        return [s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory()] if fs.exists(base) else []

    def files(self, path: str) -> list[list]:
        """Path, length and time of change of every file at ``path``, in order."""
        base = self._path(path)
        found, files = self._fs(base).listFiles(base, True), []
        while found.hasNext():
            file = found.next()
            files.append([file.getPath().toString(), file.getLen(), file.getModificationTime()])
        return sorted(files)

    def versions(self, name: str) -> list[str]:
        """Committed snapshot paths of a table, oldest first."""
        base = self._path(self.table_dir(name))
        fs = self._fs(base)
        if not fs.exists(base):
            return []
        found = []
        for status in fs.listStatus(base):
            p = status.getPath()
            if status.isDirectory() and p.getName().startswith("v"):
                if fs.exists(self._path(p.toString() + "/_SUCCESS")):
                    found.append(p.toString())
        return sorted(found)

    def current(self, name: str) -> str | None:
        found = self.versions(name)
        return found[-1] if found else None

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    # -- writing -----------------------------------------------------------------
    @staticmethod
    def new_name() -> str:
        """A name that no earlier snapshot has and that sorts after them."""
        return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def _new_version_path(self, name: str) -> str:
        return f"{self.table_dir(name)}/{self.new_name()}"

    def replace(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        """Write ``df`` as the new current snapshot of table ``name`` (Parquet)."""
        path = self._new_version_path(name)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def replace_csv(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the new current snapshot of CSV file set ``name``."""
        path = self._new_version_path(name)
        df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
        return path

    # -- reading -----------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        path = self.current(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed snapshot under {self.root}")
        return self.spark.read.parquet(path)

    def read_csv(self, name: str, schema: StructType) -> DataFrame:
        """Read the current CSV snapshot with a declared schema, failing on a bad value."""
        path = self.current(name)
        if path is None:
            raise FileNotFoundError(f"file set {name!r} has no committed snapshot under {self.root}")
        return (
            self.spark.read.schema(schema)
            .option("header", "true")
            .option("mode", "FAILFAST")
            # A quoted id may hold a line break.
            .option("multiLine", "true")
            .option("enforceSchema", "false")
            # An unquoted empty field is NULL; a quoted "" stays an empty string.
            .option("nullValue", NO_NULL_TOKEN)
            .csv(path)
        )
