"""Exact deduplication against a persistent index of text digests.

The index holds one row per distinct text, as a table bucketed and sorted by digest. New rows are settled among
themselves, compared with the index by a sort-merge anti-join that leaves the index where it lies, and appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.steps import written
from tessera.sources.store import shared_root
from tessera.sources.tables import scan

#: Characters that do not count when texts are compared: space and tab to carriage return.
IGNORED = " \t\n\x0b\f\r"
#: A text is crowded when more than one row in so many has it, so there are fewer crowded texts than this.
CROWDED_SHARE = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, in lowercase hexadecimal; a null text counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), IGNORED, ""), 256)


class DigestIndex:
    """The digests of all texts seen so far, kept under ``path`` on shared storage.

    ``buckets`` belongs to the index: open it with the number it was created with, chosen so that one bucket fits a
    task once the index has grown. One writer at a time may add rows.
    """

    def __init__(self, spark: SparkSession, path: str, key_type: str = "bigint", buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.table = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep {key_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def entries(self) -> DataFrame:
        """``digest`` and ``keep``, the key of the row that stays, of every distinct text."""
        return self.spark.table(self.table)

    def add(self, rows: DataFrame, key: str, text: str) -> DataFrame:
        """Add the texts that the index lacks, and say which row stays for every row given.

        Returns ``key``, ``keep`` (key of the row that stays for this text), ``group_size`` (rows given here with this
        text), ``kept`` and ``digest``. A text that the index already holds keeps its earlier row. Among new equal
        texts the one with the most characters stays, white space included, then the smallest key; rows without a
        key come last. Rows that repeat the key of the one that stays count as kept too. Null texts equal empty
        ones; an empty table adds nothing; other columns play no part. Adding the same rows again changes nothing.
        """
        prints = written(rows.select(
            F.col(key).alias("key"), F.length(F.coalesce(F.col(text), F.lit(""))).alias("length"), text_digest(F.col(text)).alias("digest"),
        ))
        longest = F.min(F.struct(-F.col("length"), F.col("key").isNull(), F.col("key"))).getField("key")
        texts = written(prints.groupBy("digest").agg(longest.alias("first"), F.count("*").alias("group_size")))
        by_bucket = texts.repartition(self.buckets, "digest")
        new = by_bucket.hint("merge").join(self.entries(), "digest", "left_anti")
        new.select("digest", "first").write.insertInto(self.table)

        settled = by_bucket.hint("merge").join(self.entries(), "digest").select("digest", "keep", "group_size")
        # Rows of crowded texts stay where they are and meet the few crowded texts there; all others are shuffled.
        crowded = settled.where(F.col("group_size") * CROWDED_SHARE > prints.count())
        found = prints.join(F.broadcast(crowded), "digest").unionByName(
            prints.join(F.broadcast(crowded.select("digest")), "digest", "left_anti").join(settled, "digest")
        )
        return found.select("key", "keep", "group_size", F.col("key").eqNullSafe(F.col("keep")).alias("kept"), "digest")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group with the same text, white space aside, judged by an index of its own."""
    index = DigestIndex(spark, f"{shared_root(spark)}/digest-index/{uuid.uuid4().hex}")
    found = index.add(scan(spark, data_dir, "documents"), "doc_id", "text")
    return found.select(
        F.col("key").alias("doc_id"), F.col("keep").alias("keep_id"), "group_size", "kept", F.col("digest").alias("text_sha256"),
    )
