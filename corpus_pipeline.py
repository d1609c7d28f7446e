"""From raw documents to packed training sequences: quality rules, near copies, repeated passages, packing.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. Its result is written as Parquet in the shared
folder and read again as the next stage's documents, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.near_duplicates import link_near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.quality_rules import judge_quality
from tessera.llm.repeated_passages import remove_repeated_passages
from tessera.sources.store import shared_root
from tessera.sources.tables import scan

#: Least similarity, in percent of common five-word shingles, at which two documents count as near copies.
NEAR_COPY_PERCENT = 80


def _beside_text(docs: DataFrame) -> Column:
    """All other columns as a struct, where operators that add columns of the same names leave them alone."""
    return F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"]).alias("row")


def _as_before(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, with the text as it is now."""
    changed = {"text": F.col("text")} | changed
    return rows.select(*[changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    language = "row.lang" if "lang" in docs.columns else None
    judged = judge_quality(docs.select("text", _beside_text(docs)), language=language)
    return _as_before(judged.where("kept"), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    groups = link_near_duplicates(docs, "doc_id", "text", NEAR_COPY_PERCENT)
    dropped = groups.where(~F.col("kept")).select(F.col("key").alias("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; documents of which no word is left go."""
    cut = remove_repeated_passages(docs.select("doc_id", "text", _beside_text(docs)), "doc_id", "text")
    return _as_before(cut.where("n_words > n_removed"), docs, n_chars=F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining texts into training sequences, one row per piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(docs, "doc_id", "text", path).withColumnRenamed("key", "doc_id")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the stages' tables lie in a new folder of the shared one."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = scan(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
