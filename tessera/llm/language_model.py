"""Language-model scores of whole texts.

A gated recurrent network predicts the class of each next word from everything before it, and counts over
the whole training corpus give the word's probability within its class. The network learns in rounds: each
round deals a share of the training documents to the tasks, every task continues from the same weights, and
the weights are averaged by tokens. Word counts stay in Spark; tasks hold a bounded table of the most frequent
words, and all other words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.recurrent import Learner, initial_weights, log_likelihoods
from tessera.llm.words import Words, words_of
from tessera.sources.store import shared_root
from tessera.sources.tables import scan

CLASSES = 64
ROUNDS = 3
#: Most frequent words whose counts every task holds.
FREQUENT_WORDS = 1 << 18
#: The token that ends every text, as a hash.
END = np.uint64(0)
STEP_TEXTS = 4096


def tokens_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every token, an end token after each text, and each text's first token.

    A word's class comes from its last two letters, which tell its language and part of speech; class 0
    is the end of a text.
    """
    last = words.data[words.ends - 1].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0).astype(np.int64)
    last, before = (np.where((b >= 65) & (b <= 90), b + 32, b) for b in (last, before))
    kind = ((last * 256 + before) * 40503 >> 7) % (CLASSES - 1) + 1
    texts = len(words.counts)
    place = np.arange(len(kind)) + np.repeat(np.arange(texts), words.counts)
    hashes, classes = np.full(len(kind) + texts, END), np.zeros(len(kind) + texts, dtype=np.uint8)
    hashes[place], classes[place] = words.hashes, kind
    return hashes, classes, words.first + np.arange(texts + 1)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, STEP_TEXTS):
            part = batch.slice(at, STEP_TEXTS)
            yield part, *tokens_of(words_of(part.column(0), lower=True))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, hashes, classes, _ in _steps(batches):
        words, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), pa.array(classes[first].astype(np.int32)), pa.array(counts)],
            names=["word", "class", "n"],
        )


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in the column ``text``: ``word`` (its hash), ``class`` and ``n``."""
    counted = texts.select("text").mapInArrow(_counted, "word long, class int, n long")
    return counted.groupBy("word", "class").agg(F.sum("n").alias("n"))


def train_network(texts: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Network weights learned from every row of ``texts`` (text, and ``deal``, an integer that spreads the rounds)."""
    weights = initial_weights(CLASSES)
    for turn in range(rounds):
        start = weights

        def learned(batches: Iterator[pa.RecordBatch], start: np.ndarray = start) -> Iterator[pa.RecordBatch]:
            learner, seen = Learner(start, CLASSES), 0
            for _, _, classes, _ in _steps(batches):
                if len(classes):
                    learner.learn(classes)
                    seen += len(classes)
            if seen:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(len(start), dtype=np.int32)), pa.array(learner.weights * float(seen), pa.float64()),
                    pa.array(np.full(len(start), float(seen))),
                ], names=["at", "weight", "tokens"])

        share = texts.where(F.pmod("deal", F.lit(rounds)) == turn).select("text")
        average = (
            share.mapInArrow(learned, "at int, weight double, tokens double").groupBy("at")
            .agg((F.sum("weight") / F.sum("tokens")).alias("weight")).toPandas().sort_values("at")
        )
        if len(average):
            weights = average["weight"].to_numpy(dtype=np.float32)
    return weights


def _frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the most frequent words, at most ``most``, ordered by hash."""
    level = F.floor(16 * F.log2("n")).cast("int").alias("level")
    least = None
    for row in sorted(counts.groupBy(level).count().collect(), key=lambda r: -r["level"]):
        most -= row["count"]
        if most < 0:
            break
        least = row["level"]
    if least is None:
        return np.zeros(0, dtype=np.int64), np.zeros(0)
    table = counts.where(F.floor(16 * F.log2("n")) >= least).select("word", "n").toPandas().sort_values("word")
    return table["word"].to_numpy(), table["n"].to_numpy(dtype=np.float64)


def score_texts(documents: DataFrame, key: str, text: str, training: Column) -> DataFrame:
    """log10 probability of every whole text under a model learned from the rows where ``training`` holds.

    Returns ``key``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one word frequencies alone) and ``score`` (the network's). A null or empty text is its end
    token. Repeated rows are scored alike. Without training rows every token is unknown.
    """
    spark = documents.sparkSession
    shared_root(spark)
    rows = documents.select(
        F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(key).alias("key"),
        F.coalesce(training, F.lit(False)).alias("training"),
    ).withColumn("print", F.xxhash64("text"))
    learning = rows.where("training").withColumn("deal", F.xxhash64("key", "print"))
    counts = word_counts(learning).checkpoint()
    classes = np.zeros((CLASSES, 2))
    for row in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        classes[row["class"]] = row["n"], row["words"]
    train_tokens, train_words = classes.sum(axis=0)
    weights = train_network(learning)
    held = spark.sparkContext.broadcast((weights, np.log10(classes.sum(axis=1) + 1), *_frequent(counts, FREQUENT_WORDS)))

    def known(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, _, words, n = held.value
        if not len(words):
            return np.zeros(len(hashes), dtype=bool), np.zeros(len(hashes))
        place = np.minimum(np.searchsorted(words, hashes.view(np.int64)), len(words) - 1)
        found = words[place] == hashes.view(np.int64)
        return found, np.where(found, np.log10(n[place] + 1), 0.0)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, sizes, _, _ = held.value
        for part, hashes, kinds, first in _steps(batches):
            found, logs = known(hashes)
            sums = [np.add.reduceat(v, first[:-1]) if len(first) > 1 else np.zeros(0) for v in (found.astype(np.int64), logs, sizes[kinds])]
            yield pa.RecordBatch.from_arrays([
                part.column(1), part.column(2), pa.array(np.diff(first)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]),
                pa.array(log_likelihoods(network, CLASSES, kinds, first) - sums[2]),
            ], names=["key", "print", "n_tokens", "frequent", "logs", "network"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, hashes, _, first in _steps(batches):
            other = np.flatnonzero(~known(hashes)[0])
            owner = np.searchsorted(first, other, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [part.column(1).take(pa.array(owner)), part.column(2).take(pa.array(owner)), pa.array(hashes[other].view(np.int64))],
                names=["key", "print", "word"],
            )

    kind = documents.schema[key].dataType.simpleString()
    per_text = rows.select("text", "key", "print").mapInArrow(
        scored, f"key {kind}, print long, n_tokens long, frequent long, logs double, network double"
    )
    # Copies of a row are counted together, so their sums are shared out again.
    copies = rows.groupBy(F.col("key").alias("__row"), F.col("print").alias("__text")).agg(F.count("*").alias("copies"))
    joined = (
        rows.select("text", "key", "print").mapInArrow(rare, f"key {kind}, print long, word long")
        .groupBy("key", "print", "word").agg(F.count("*").alias("times"))
        .join(counts.select("word", "n"), "word").groupBy("key", "print")
        .agg(F.sum("times").alias("__known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("__logs"))
        .join(copies, F.col("key").eqNullSafe(F.col("__row")) & (F.col("print") == F.col("__text")))
        .select(F.col("key").alias("__key"), F.col("print").alias("__print"), (F.col("__known") / F.col("copies")).alias("__known"),
                (F.col("__logs") / F.col("copies")).alias("__logs"))
    )
    logs = F.col("logs") + F.coalesce("__logs", F.lit(0.0))
    return per_text.join(joined, F.col("key").eqNullSafe(F.col("__key")) & (F.col("print") == F.col("__print")), "left").select(
        "key", "n_tokens", (F.col("frequent") + F.coalesce("__known", F.lit(0))).cast("long").alias("n_known"),
        F.lit(int(train_tokens)).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(train_tokens + train_words + 1))).alias("base_score"),
        (logs + F.col("network")).alias("score"),
    )


def document_log_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely the language model finds every document; a seventh of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(scan(spark, data_dir, "documents"), "doc_id", "text", ~held_out)
    return scores.withColumnRenamed("key", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )
