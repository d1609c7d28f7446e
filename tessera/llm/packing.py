"""Packing of tokenized documents into fixed-length training sequences.

Each document is cut into full sequences and a rest. The rests of a batch of documents are spread over
as few windows as they need by Karmarkar-Karp differencing: partial partitions are merged so that the
fullest windows of one meet the emptiest of the other, which leaves all windows nearly equal. If a
window still exceeds the sequence length, the batch gets one window more.

Packing runs inside the tasks that tokenize, batch by batch, so nothing is shuffled and memory is bound
by one batch.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tessera.sources.tables import scan

SEQUENCE_TOKENS = 2048
#: Rests are cut to pieces of at most this many tokens, so that a window holds enough of them to balance.
PIECE_TOKENS = 512
#: Windows balanced together.
BATCH_WINDOWS = 160
#: Words whose ids a Python worker keeps.
CACHED_WORDS = 500_000
END_OF_DOCUMENT = 1

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
SPACE_RUN = re.compile(r" (?:\s|\Z)")


class WordTokenizer(dict):
    """Token ids of whole texts, from a byte-level BPE vocabulary in rank form.

    The vocabulary never merges across the boundary before a single space, so the ids of space-led words
    are looked up here and only new words are encoded. Ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str):
        super().__init__()
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            "vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)},
        )

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(" " + word)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def _ids(self, text: str) -> bytes:
        special = SPECIAL in text
        ids = self.encoding.encode(text, allowed_special="all") if special else self.encoding.encode_ordinary(text)
        return np.array(ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        # Longer runs of white space belong together, so texts with such runs are encoded whole.
        if SPACE_RUN.search(text) or SPECIAL in text:
            return self._ids(text)
        first, *words = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Spread ``sizes`` over ``windows`` by multiway differencing; returns the window of each.

    A partial partition is a descending list of its windows' loads. The two with the largest differences
    merge, the fullest windows of one with the emptiest of the other, until one is left.
    """
    joined: list[tuple[int, int]] = []
    order = itertools.count()
    heap = [(-int(size), next(order), np.array([size]), np.array([item])) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, loads, nodes = heapq.heappop(heap)
        _, _, more, others = heapq.heappop(heap)
        shared = len(loads) + len(more) - windows
        if shared > 0:
            own = len(loads) - shared
            new = np.arange(len(sizes) + len(joined), len(sizes) + len(joined) + shared)
            joined.extend(zip(nodes[own:].tolist(), others[::-1][:shared].tolist()))
            merged = np.concatenate([loads[:own], loads[own:] + more[::-1][:shared], more[:len(more) - shared]])
            named = np.concatenate([nodes[:own], new, others[:len(others) - shared]])
        else:
            merged, named = np.concatenate([loads, more]), np.concatenate([nodes, others])
        sort = np.argsort(-merged, kind="stable")
        merged, named = merged[sort], named[sort]
        least = merged[-1] if len(merged) == windows else 0
        heapq.heappush(heap, (-int(merged[0] - least), next(order), merged, named))
    window = np.zeros(len(sizes) + len(joined), dtype=np.int64)
    if heap:
        window[heap[0][3]] = np.arange(len(heap[0][3]))
    for node in range(len(joined) - 1, -1, -1):
        window[list(joined[node])] = window[len(sizes) + node]
    return window[:len(sizes)]


def balance(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size, over as few windows as differencing can fill without exceeding ``capacity``."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = difference(sizes, windows)
        if not len(sizes) or np.bincount(window, weights=sizes).max() <= capacity:
            return window
        windows += 1


class _Packer:
    """Collects the pieces of one task and turns them into Arrow batches of packed sequences."""

    def __init__(self, schema: pa.Schema, capacity: int, partition: int):
        self.schema, self.capacity = schema, capacity
        self.next_sequence = partition << 33
        self.rests: list[tuple[object, int, bytes, int]] = []
        self.waiting = 0
        self.rows: list[tuple] = []

    def add(self, key: object, ids: bytes) -> None:
        total = len(ids) // 4
        full = total - total % self.capacity
        for start in range(0, full, self.capacity):
            self.rows.append((key, start, self.capacity, ids[4 * start:4 * (start + self.capacity)], total, self.next_sequence, 0))
            self.next_sequence += 1
        for start in range(full, total, PIECE_TOKENS):
            self.rests.append((key, start, ids[4 * start:4 * min(start + PIECE_TOKENS, total)], total))
        self.waiting += total - full

    def pack(self, tokens: int) -> None:
        """Pack rests holding at least ``tokens`` tokens, the oldest first."""
        sizes = np.array([len(ids) // 4 for _, _, ids, _ in self.rests], dtype=np.int64)
        count = min(len(sizes), int(np.searchsorted(np.cumsum(sizes), tokens)) + 1)
        sizes = sizes[:count]
        window = balance(sizes, self.capacity)
        filled = np.zeros(window.max() + 1, dtype=np.int64)
        for (key, start, ids, total), size, place in zip(self.rests, sizes.tolist(), window.tolist()):
            self.rows.append((key, start, size, ids, total, self.next_sequence + place, int(filled[place])))
            filled[place] += size
        self.next_sequence += len(filled)
        self.rests = self.rests[count:]
        self.waiting -= int(sizes.sum())

    def batch(self) -> pa.RecordBatch:
        columns = zip(*self.rows)
        arrays = [pa.array(list(values), type=field.type) for values, field in zip(columns, self.schema)]
        self.rows = []
        return pa.RecordBatch.from_arrays(arrays, schema=self.schema)


def pack_documents(documents: DataFrame, key: str, text: str, tokenizer_path: str,
                   sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenize and pack all documents; returns one row per piece.

    Columns: ``key``; ``start``, the document's tokens before the piece; ``length``; ``ids``, the piece's
    token ids as little-endian unsigned 32-bit integers; ``doc_tokens``; ``sequence_id``; and ``offset``, the
    piece's place in its sequence. A null or empty text is a document of its end token alone. Repeated rows are
    packed each on its own, and an empty table gives no pieces.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    result = StructType([
        StructField("key", documents.schema[key].dataType),
        StructField("start", LongType()), StructField("length", LongType()), StructField("ids", BinaryType()),
        StructField("doc_tokens", LongType()), StructField("sequence_id", LongType()), StructField("offset", LongType()),
    ])
    schema = to_arrow_schema(result)
    target = BATCH_WINDOWS * sequence_tokens
    end = np.array([end_id], dtype="<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        packer = _Packer(schema, sequence_tokens, TaskContext.get().partitionId())
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for value, content in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    packer.add(value, tokenizer.encode(content or "") + end)
                # A batch's worth of rests always stays behind, so that the last one is not a small one.
                while packer.waiting >= 2 * target:
                    packer.pack(target)
                if packer.rows:
                    yield packer.batch()
        if packer.rests:
            packer.pack(packer.waiting)
            yield packer.batch()

    return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(packed, result)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed for training at 2048 tokens, with a checksum of each piece's ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(scan(spark, data_dir, "documents"), "doc_id", "text", path)
    return pieces.select(
        F.col("key").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        "offset",
    )
