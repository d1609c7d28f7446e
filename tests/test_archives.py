"""Flights out of zip archives: damaged ones that the test makes, and delivered ones read again in plain Python."""

import csv
import io
import os
import re
import zipfile

import duckdb
import pytest
from pyspark.sql import functions as F
from tessera.sources import archives


def zipped(members, **options):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED, **options) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return data.getvalue()


def unpacked(spark, contents):
    rows = spark.createDataFrame(list(contents.items()), "id long, content binary").repartition(2)
    return archives.unpack_archives(rows, "id", "content", F.lit("_1.csv"))


def test_fields_follow_the_header_of_each_file(spark, monkeypatch):
    # Made-up files: other column orders, CRLF, blank lines, doubled quotes, short and long lines, a byte that is not UTF-8.
    first = 'a,"b",c,\r\n1,"x, ""y""",z,\r\n\r\n \r\n2,,\r\n3, padded ,"",more,fields\r\n'
    second = b'c,extra,a\n"last\xff",,"no end'
    blocks = unpacked(spark, {1: zipped({"readme.html": "<p>", "m_1.csv": first}), 2: zipped({"deep/m_1.csv": second}),
                              3: zipped({"m_1.csv": "a,b\n"})})
    rows = archives.csv_records(blocks, ["a", "b", "c"]).orderBy("archive", "line_number").collect()
    assert [tuple(row) for row in rows] == [
        (1, 2, "1", 'x, "y"', "z"), (1, 5, "2", None, None), (1, 6, "3", " padded ", None), (2, 2, "no end", None, "last"),
    ]


def test_damaged_archives_give_a_reason_and_no_lines(spark):
    good = zipped({"m_1.csv": "a\n" + "".join(f"{i * i}\n" for i in range(100_000))})
    name = good.index(b"m_1.csv")
    bent = bytearray(good)
    bent[len(good) // 2] ^= 0xFF
    # The central directory's checksum is changed: all data unpack, but to the wrong sum.
    wrong = bytearray(good)
    wrong[good.rindex(b"PK\x01\x02") + 16] ^= 1
    found = unpacked(spark, {1: good, 2: good[:len(good) // 2], 3: bytes(bent), 4: bytes(wrong), 5: b"", 6: None,
                             7: zipped({"m_1.txt": "a\n1\n"}), 8: good[:name]}).collect()
    problems = {row["archive"]: row["problem"] for row in found}
    assert problems.pop(1) is None and problems.pop(7) == "no data file"
    assert all(problem.startswith("damaged") for problem in problems.values()) and len(problems) == 6
    assert all(row["block"] is None for row in found if row["archive"] != 1)


def test_blocks_keep_the_line_numbers(spark):
    text = "a\n" + "".join(f"{'x' * (i % 50)}{i}\r\n" for i in range(2, 120_000))
    blocks = unpacked(spark, {1: zipped({"m_1.csv": text})})
    rows = archives.csv_records(blocks, ["a"])
    assert blocks.count() > 3 and rows.count() == 119_998
    assert rows.where(~F.col("a").endswith(F.col("line_number").cast("string"))).count() == 0
