"""CSV exports read back to the very values that were written, on made-up awkward text."""

import csv

import pytest

from tessera.operators.quality import column_profile
from tessera.sources.exports import DIALECT, read_export

SCHEMA = "id bigint, name string, note string, price double, day date, open boolean"
TEXTS = [None, "", " ", "  padded  ", 'say "hi"', '"', '""', "a,b", "line\nbreak", "dos\r\nbreak", "old\rmac", "back\\slash", '\\"', "\\", "#note", "'", "NULL",
         "null", "\t", "é ü 日本 🙂", "x" * 5000, ",", "\n", "1.50", "true"]


def test_written_tables_come_back_unchanged(spark, scratch_dir):
    rows = [(i, text, TEXTS[-i], [None, 0.1, -1e300, 1e-12][i % 4], None, [True, False, None][i % 3]) for i, text in enumerate(TEXTS)]
    table = spark.createDataFrame(rows + rows[:3], SCHEMA).selectExpr("id", "name", "note", "price", "date_add(DATE'1999-12-31', int(id)) AS day", "open")
    table.repartition(3).write.options(**DIALECT, emptyValue='""').csv(scratch_dir + "/out")
    back = read_export(spark, scratch_dir + "/out", SCHEMA)
    assert back.dtypes == table.dtypes
    assert sorted(map(str, back.collect())) == sorted(map(str, table.collect()))
    profile = {row["column_name"]: tuple(row)[2:] for row in column_profile(back, "made_up").collect()}
    assert profile["id"] == (1, "long", len(rows) + 3, len(rows) + 3, len(rows))
    assert profile["name"] == (2, "string", len(rows) + 3, len(rows) + 1, len(TEXTS) - 1)


def test_files_of_other_programs_and_changed_headers(spark, scratch_dir):
    with open(scratch_dir + "/one.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_NONNUMERIC, lineterminator="\n")
        writer.writerows([["a", "b"], ['x\n"y"', 2.5], ["", 3]])
    assert [tuple(row) for row in read_export(spark, scratch_dir + "/one.csv", "a string, b double").collect()] == [('x\n"y"', 2.5), ("", 3.0)]
    with pytest.raises(Exception):
        read_export(spark, scratch_dir + "/one.csv", "b string, a double").collect()
    with pytest.raises(Exception):
        read_export(spark, scratch_dir + "/one.csv", "a double, b double").collect()
