"""The digest index against plain Python, on made-up texts with copies that differ in white space only."""

import hashlib
import re

from pyspark.sql import functions as F

from tessera.llm.digest_index import DigestIndex, exact_duplicates

SCHEMA = "id long, body string, digest string"


def plain(rows):
    """The expected answer for rows that meet an empty index."""
    groups = {}
    for key, text, _ in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), key is None, key or 0))
    found = []
    for text, members in groups.items():
        keep = min(members)[2]
        found += [(key, keep, len(members), key == keep, hashlib.sha256(text.encode()).hexdigest()) for _, _, key in members]
    return sorted(found)


def answers(frame):
    return sorted(tuple(row) for row in frame.collect())


def test_new_rows_are_settled_like_in_plain_python(spark, scratch_dir):
    # Made-up rows; the third column only clashes in name.
    rows = [(1, "a b", "x"), (2, "a  b", "x"), (3, "ab", None), (4, None, None), (5, " \n", None), (6, "", None),
            (7, "A b", None), (8, "é b", None), (9, "éb", None), (10, "w " * 50_000, None), (11, "w" * 50_000, None)]
    rows += [(100 + i, "the same line", None) for i in range(300)]
    index = DigestIndex(spark, scratch_dir + "/index", buckets=4)
    assert answers(index.add(spark.createDataFrame(rows, SCHEMA), "id", "body")) == plain(rows)
    assert index.entries().count() == len({row[4] for row in plain(rows)})


def test_later_rows_lose_to_the_index_and_survive_reopening(spark, scratch_dir):
    path = scratch_dir + "/index"
    first = spark.createDataFrame([(5, "one", ""), (6, "two", "")], SCHEMA)
    DigestIndex(spark, path, buckets=4).add(first, "id", "body")
    spark.sql(f"DROP TABLE {DigestIndex(spark, path, buckets=4).table}")  # as in a new session
    index = DigestIndex(spark, path, buckets=4)
    later = spark.createDataFrame([(1, "o n e", ""), (2, "three", ""), (3, "three ", "")], SCHEMA)
    found = {row["key"]: (row["keep"], row["kept"]) for row in index.add(later, "id", "body").collect()}
    assert found == {1: (5, False), 2: (3, False), 3: (3, True)}
    again = {row["key"]: (row["keep"], row["kept"]) for row in index.add(later, "id", "body").collect()}
    assert again == found and index.entries().count() == 3


def test_nothing_and_rows_without_keys(spark, scratch_dir):
    index = DigestIndex(spark, scratch_dir + "/index", buckets=2)
    assert index.add(spark.createDataFrame([], SCHEMA), "id", "body").count() == 0
    odd = spark.createDataFrame([(None, "text", ""), (4, "text", ""), (4, "text", ""), (None, "alone", "")], SCHEMA)
    found = index.add(odd, "id", "body").select("key", "keep", "kept").orderBy("keep", "key").collect()
    assert [tuple(row) for row in found] == [(None, None, True), (None, 4, False), (4, 4, True), (4, 4, True)]


def test_the_index_is_read_in_place(spark, scratch_dir):
    index = DigestIndex(spark, scratch_dir + "/index", buckets=4)
    new = spark.range(10).select(F.sha2(F.col("id").cast("string"), 256).alias("digest")).repartition(4, "digest")
    plan = new.hint("merge").join(index.entries(), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_documents_meet_an_empty_index_each_time(spark, scratch_dir):
    spark.createDataFrame([(1, "a"), (2, "a ")], "doc_id long, text string").write.parquet(scratch_dir + "/documents.parquet")
    for _ in range(2):
        assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in exact_duplicates(spark, scratch_dir).collect()} == {(1, 2, 2), (2, 2, 2)}
