"""Removal of long passages that earlier documents already hold, found by anchors.

Runs of 25 words are called edges. Of the edges in every 50-word window only the one with the
smallest hash is kept as the window's anchor, so equal windows have equal anchors wherever they stand.
Neighbouring windows with one anchor form a path, described by one hash of all its words. An anchor with one
path never branches: all documents on it share every window, and the path is settled as a whole. Paths of
branching anchors are opened into their windows, once per distinct path and read from the text of the first
document that holds it. The word positions of settled paths then tell each document what to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tessera.llm.steps import written
from tessera.llm.words import Words, sequence_hashes, span_hashes, words_of
from tessera.sources.store import shared_root
from tessera.sources.tables import scan

EDGE_WORDS = 25
WINDOW_WORDS = 50
#: Windows that can share an anchor; a path's windows fit the bits of one integer.
WINDOW_EDGES = WINDOW_WORDS - EDGE_WORDS + 1
STEP_TEXTS = 256


def paths_of(words: Words) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, anchor hash and path hash of every path, in order."""
    edges = sequence_hashes(words.hashes, EDGE_WORDS)
    count = len(edges) - WINDOW_EDGES + 1
    if count <= 0:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    # The leftmost smallest edge of each window, by doubling spans.
    least, place, span = edges, np.arange(len(edges)), 1
    while span < WINDOW_EDGES:
        step = min(span, WINDOW_EDGES - span)
        later = least[step:] < least[:-step]
        place = np.where(later, place[step:], place[:-step])
        least = np.where(later, least[step:], least[:-step])
        span += step
    text = np.repeat(np.arange(len(words.counts)), words.counts)[:count]
    windows = np.flatnonzero(np.arange(count) + WINDOW_WORDS <= words.first[text + 1])
    text, place = text[windows], place[windows]
    opens = np.flatnonzero(np.diff(place, prepend=-1) | np.diff(text, prepend=-1))
    length = np.diff(np.append(opens, len(windows)))
    first = windows[opens]
    return (
        text[opens], first - words.first[text[opens]], length, edges[place[opens]],
        span_hashes(words.hashes, first, first + length + (WINDOW_WORDS - 1)),
    )


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, STEP_TEXTS):
            part = batch.slice(at, STEP_TEXTS)
            text, first, length, anchor, path = paths_of(words_of(part.column(1)))
            owner = pa.array(text)
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(owner), part.column(2).take(owner), pa.array(first.astype(np.int32)),
                pa.array(length.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(path.view(np.int64)),
            ], names=["key", "version", "at", "windows", "anchor", "path"])


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each document's wanted paths, each path once."""
    for batch in batches:
        for row in range(0, batch.num_rows, STEP_TEXTS):
            part = batch.slice(row, STEP_TEXTS)
            words = words_of(part.column(1))
            text, first, length, anchor, path = paths_of(words)
            wanted = part.column(2)
            owner = np.repeat(np.arange(part.num_rows), wanted.value_lengths().to_numpy(zero_copy_only=False))
            asked = np.rec.fromarrays([owner, wanted.flatten().to_numpy(zero_copy_only=False)])
            held = np.rec.fromarrays([text, path.view(np.int64)])
            found, index = np.unique(held, return_index=True)
            index = index[np.isin(found, asked)]
            lengths = length[index]
            inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            index = np.repeat(index, lengths)
            begin = words.first[text[index]] + first[index] + inside
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(text[index])), pa.array(anchor[index].view(np.int64)),
                pa.array(path[index].view(np.int64)), pa.array(inside.astype(np.int32)),
                pa.array(span_hashes(words.hashes, begin, begin + WINDOW_WORDS).view(np.int64)),
            ], names=["first", "anchor", "path", "inside", "window"])


def _cut(text_at: int, schema: pa.Schema):
    """Cut the words of the marked windows out of each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, STEP_TEXTS):
                part = batch.slice(row, STEP_TEXTS)
                words = words_of(part.column(text_at))
                marks = part.column(part.num_columns - 1)
                texts = part.column(text_at).to_pylist()
                removed = np.zeros(part.num_rows, dtype=np.int64)
                for i in np.flatnonzero(marks.is_valid().to_numpy(zero_copy_only=False)).tolist():
                    mark = marks[i].values
                    at = mark.field("at").to_numpy(zero_copy_only=False).astype(np.int64)
                    bits = mark.field("hits").to_numpy(zero_copy_only=False)
                    hit = (bits[:, None] >> np.arange(WINDOW_EDGES)) & 1 == 1
                    starts = (at[:, None] + np.arange(WINDOW_EDGES))[hit]
                    begin, end = words.first[i], words.first[i + 1]
                    change = np.zeros(end - begin + 1, dtype=np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + WINDOW_WORDS, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    removed[i] = gone.sum()
                    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                    kept, at_byte = [], words.texts[i]
                    for one, after in edges.reshape(-1, 2).tolist():
                        kept.append(words.data[at_byte:words.starts[begin + one]].tobytes())
                        at_byte = words.starts[begin + after] if begin + after < end else words.ends[end - 1]
                    kept.append(words.data[at_byte:words.texts[i + 1]].tobytes())
                    texts[i] = b"".join(kept).decode()
                columns = part.columns[:-1]
                columns[text_at] = pa.array(texts, schema.field(text_at).type)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(words.counts), pa.array(removed)], schema=schema)

    return cut


def remove_repeated_passages(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Cut every word that lies in a 50-word window which also starts in a document with a smaller key.

    Returns all documents and columns, with the cut ``text`` and the counts ``n_words`` and ``n_removed`` (columns of
    those names are replaced). Windows are judged on the texts as given. Rows with the same key are versions of one
    document: they never cut each other, and each is cut by its own words. Null, empty and short texts, and rows without a key, come back unchanged.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    shared_root(documents.sparkSession)
    documents = documents.drop("n_words", "n_removed")
    texts = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    found = texts.withColumn("version", F.hash("text")).mapInArrow(
        _paths, "key long, version int, at int, windows int, anchor long, path long"
    )

    paths = found.groupBy("anchor", "path").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    anchors = paths.groupBy("anchor").agg(
        F.count("*").alias("paths"), F.min("first").alias("__first"), F.max("last").alias("__last")
    ).where("__first < __last").select("anchor", "paths")
    shared = written(paths.join(anchors, "anchor").select("anchor", "path", "first", "last", "paths"), free_shuffles=True)

    wanted = shared.where("paths > 1").groupBy(F.col("first").alias("key")).agg(F.collect_list("path").alias("wanted"))
    opened = written(
        texts.join(wanted, "key").select("key", "text", "wanted")
        .mapInArrow(_opened, "first long, anchor long, path long, inside int, window long"), free_shuffles=True,
    )
    earliest = opened.groupBy("anchor", "window").agg(F.min("first").alias("first"))
    settled = (
        opened.drop("first").join(earliest, ["anchor", "window"]).groupBy("anchor", "path")
        .agg(F.collect_list(F.struct("inside", "first")).alias("firsts"))
        .unionByName(shared.where("paths = 1").select(
            "anchor", "path", F.array(F.struct(F.lit(-1).alias("inside"), "first")).alias("firsts")
        ))
    )
    # One bit per window of the path; -1 stands for all of them.
    hits = F.aggregate(
        F.filter("firsts", lambda one: one["first"] < F.col("key")), F.lit(0).cast("long"),
        lambda bits, one: bits.bitwiseOR(F.when(one["inside"] < 0, F.expr("shiftleft(1L, windows) - 1")).otherwise(
            F.call_function("shiftleft", F.lit(1).cast("long"), one["inside"])
        )),
    )
    marks = (
        found.join(settled, ["anchor", "path"]).select("key", "version", "at", hits.alias("hits")).where("hits <> 0")
        .groupBy(F.col("key").alias("__key"), F.col("version").alias("__version"))
        .agg(F.collect_list(F.struct("at", "hits")).alias("__marks"))
    )
    result = StructType(list(documents.schema.fields)).add("n_words", LongType()).add("n_removed", LongType())
    same = (F.col(key).cast("long") == F.col("__key")) & (F.hash(text) == F.col("__version"))
    marked = documents.join(marks, same, "left").drop("__key", "__version")
    return marked.mapInArrow(_cut(documents.columns.index(text), to_arrow_schema(result)), result)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are cut, as counts and a digest."""
    left = remove_repeated_passages(scan(spark, data_dir, "documents").select("doc_id", "text"), "doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
