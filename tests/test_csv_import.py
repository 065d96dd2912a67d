import os

import pytest

from gridcast.sources.csv_files import MISSING_MARKS, import_csv, import_exports
from gridcast.sources.store import TableStore


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def test_types_and_missing_marks(spark, scratch_dir):
    # an invented export: every kind of column, marks that only look like missing values, and a blank row
    path = write(scratch_dir, "export.csv", (
        "id,whole,number,mixed,day,big,void\n"
        "a,1,1.5,1,2013-01-01,9223372036854775807,NA\n"
        "b,-2,2,x,2013-01-02,9223372036854775808,\n"
        "NULL,NaN,.5e3,n/a,,+7,null\n"
        ",,,,,,#N/A\n"
        " NA,n/a,3.,Null,nan,,None\n"
    ))
    rows, reports = import_csv(spark, path)
    assert [(r.column_name, r.position, r.inferred_type, r.rows, r.missing) for r in reports] == [
        ("id", 0, "STRING", 4, 1), ("whole", 1, "BIGINT", 4, 2), ("number", 2, "DOUBLE", 4, 0), ("mixed", 3, "STRING", 4, 1),
        ("day", 4, "STRING", 4, 2), ("big", 5, "DOUBLE", 4, 1), ("void", 6, "STRING", 4, 4),
    ]
    found = rows.collect()
    assert [r.id for r in found] == ["a", "b", None, " NA"] and [r.whole for r in found] == [1, -2, None, None]
    assert [r.number for r in found] == [1.5, 2.0, 500.0, 3.0] and found[3].mixed == "Null"


@pytest.mark.parametrize("field", ["two\nlines", "two\r\nlines", 'a "quoted" word', "a,b", "back\\slash", ' " ', "\ttab "])
def test_quoted_fields_stay_whole(spark, scratch_dir, field):
    quoted = '"' + field.replace('"', '""') + '"'
    rows, reports = import_csv(spark, write(scratch_dir, "quoted.csv", f'text,n\n{quoted},1\n{quoted},2\n'))
    assert [tuple(r) for r in rows.collect()] == [(field, 1), (field, 2)]
    assert [r.rows for r in reports] == [2, 2]


def test_every_mark_counts_as_missing(spark, scratch_dir):
    lines = "".join(f"{mark},1\n" for mark in MISSING_MARKS)
    _, (marked, _) = import_csv(spark, write(scratch_dir, "marks.csv", "value,n\n5,1\n" + lines))
    assert (marked.inferred_type, marked.rows, marked.missing) == ("BIGINT", len(MISSING_MARKS) + 1, len(MISSING_MARKS))


def test_ragged_rows_and_other_headers_fail(spark, scratch_dir):
    with pytest.raises(Exception, match="(?i)malformed"):
        import_csv(spark, write(scratch_dir, "ragged.csv", "a,b\n1,2\n1\n"))
    folder = os.path.join(scratch_dir, "many")
    os.mkdir(folder)
    write(folder, "1.csv", "a,b\n1,2\n")
    write(folder, "2.csv", "b,a\n1,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        import_csv(spark, folder)


def test_tables_are_stored_with_their_types(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    paths = {"one": write(scratch_dir, "one.csv", "a.b,c\n1,x\n"), "two": write(scratch_dir, "two.csv", "only\n\nheader\n")}
    report = import_exports(spark, store, paths)
    assert report.count() == 3
    assert store.read("imported_one").dtypes == [("a.b", "bigint"), ("c", "string")]
    assert store.read("imported_two").count() == 1
