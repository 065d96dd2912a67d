"""CSV exports whose column types nobody declared: missing-value marks and type inference."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Fields that spreadsheets and data tools write for "no value", besides an empty one.
MISSING_MARKS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
)
_WHOLE = r"\A[+-]?[0-9]+\z"
_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


@dataclass(frozen=True)
class ColumnReport:
    """What was found in one column of an export."""

    column_name: str
    position: int
    inferred_type: str
    rows: int
    missing: int


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All fields of a CSV file or folder of files as text, exactly as written.

    Quotes inside a quoted field are doubled, and such a field may hold line breaks, so
    one task reads each file: large exports should come as many files. A file whose header
    differs, or a row with another number of fields, fails the read.
    """

    def reader():
        return spark.read.options(header=True, multiLine=True, escape='"', mode="FAILFAST", enforceSchema=False)

    names = reader().csv(path).columns
    return reader().schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).csv(path)


def import_csv(spark: SparkSession, path: str, missing_marks: tuple[str, ...] = MISSING_MARKS) -> tuple[DataFrame, list[ColumnReport]]:
    """The rows of an export with inferred types, and a report of its columns.

    A field is missing if it is empty or exactly one of ``missing_marks``; case and spaces
    matter. Rows without any value are dropped. A column is BIGINT if all its values are
    whole numbers in that type's range, else DOUBLE if all are numbers, else STRING, which
    is also the type of a column without values. Dates stay text. One aggregation over the
    text decides all columns.
    """
    text = read_csv_text(spark, path)
    names = text.columns
    places = [f"c{i}" for i in range(len(names))]  # a header may hold any character
    fields = [F.when(~F.col(p).isin("", *missing_marks), F.col(p)).alias(p) for p in places]
    rows = text.toDF(*places).select(*fields).where(F.coalesce(*places).isNotNull())
    counts = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(p).alias(f"{p}_present") for p in places],
        *[F.count_if(_is_whole(F.col(p))).alias(f"{p}_whole") for p in places],
        *[F.count_if(F.col(p).rlike(_NUMBER)).alias(f"{p}_numbers") for p in places],
    ).first()
    reports = []
    for i, (place, name) in enumerate(zip(places, names, strict=True)):
        present = counts[f"{place}_present"]
        kind = "STRING"
        if present and counts[f"{place}_whole"] == present:
            kind = "BIGINT"
        elif present and counts[f"{place}_numbers"] == present:
            kind = "DOUBLE"
        reports.append(ColumnReport(name, i, kind, counts["rows"], counts["rows"] - present))
    typed = rows.select(*[F.col(p).cast(r.inferred_type).alias(r.column_name) for p, r in zip(places, reports, strict=True)])
    return typed, reports


def _is_whole(field: Column) -> Column:
    return field.rlike(_WHOLE) & field.try_cast("bigint").isNotNull()


def import_exports(spark: SparkSession, store, paths: dict[str, str]) -> DataFrame:
    """Import several exports, each as the table ``imported_<source>`` of ``store``.

    Returns one row per source and column: ``source, column_name, position,
    inferred_type, rows, missing``.
    """
    found = []
    for source, path in paths.items():
        typed, reports = import_csv(spark, path)
        store.replace(f"imported_{source}", typed)
        found += [(source, r.column_name, r.position, r.inferred_type, r.rows, r.missing) for r in reports]
    schema = "source string, column_name string, position int, inferred_type string, rows long, missing long"
    return spark.createDataFrame(found, schema)
