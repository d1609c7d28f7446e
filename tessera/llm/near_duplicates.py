"""Near-duplicate documents by HyperMinHash sketches, confirmed on their full shingle sets.

A document is its set of five-word shingles. One hash per shingle picks one of 64 buckets, and each bucket
keeps only its smallest hash, compressed to a leading-zero count and ten mantissa bits. Documents that agree
on a band of four registers become candidates; the share of equal registers, corrected for chance collisions,
estimates their similarity, and only pairs that may reach the threshold are compared in full.

Bands that many documents share would give a pair for every two of them. Those documents are first compared with a
few hubs only. Documents that hubs leave apart, though chains of shared bands connect them, are then compared all with
all, in blocks of bounded size that return one link per linked document and not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.words import Words, mix, sequence_hashes, span_hashes, words_of
from tessera.sources.store import shared_root
from tessera.sources.tables import scan

SHINGLE_WORDS = 5
MANTISSA_BITS = 10
BUCKETS = 64
BAND_REGISTERS = 4
#: Buckets of a band with at most this many documents pair all of them; those in larger ones are dealt by wide bands.
SMALL_BUCKET = 12
#: Registers of a wide band, and how often all registers are shuffled and cut into wide bands.
WIDE_REGISTERS = 8
WIDE_SHUFFLES = 6
#: How far an estimate may lie below the threshold: about five standard errors of 64 registers.
ESTIMATE_MARGIN = 0.25
#: Texts hashed in one step.
STEP_TEXTS = 256
#: About how many documents and shingles a piece of a family holds; two pieces are compared in one block.
PIECE_TEXTS = 256
PIECE_SHINGLES = 1 << 20
#: Shingles whose holders are multiplied in one step.
STEP_SHINGLES = 4096

SKETCH = "key long, n_shingles long, low long, high long, bands array<long>"


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct shingle hashes in ascending order, one text after the other, and their counts."""
    grams = sequence_hashes(words.hashes, SHINGLE_WORDS)
    counts = words.counts
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = dict(zip(short.tolist(), span_hashes(words.hashes, words.first[short], words.first[short + 1])))
    sets = []
    for text, (begin, end) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        if end - begin >= SHINGLE_WORDS:
            sets.append(np.unique(grams[begin:end - SHINGLE_WORDS + 1]))
        else:
            sets.append(np.array([whole[text]] if text in whole else [], dtype=np.uint64))
    return (np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)), np.array([len(s) for s in sets], dtype=np.int64)


def registers(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A row of compressed registers per set; 0 marks a bucket without shingles."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    cells = rows * BUCKETS + (shingles >> np.uint64(58)).astype(np.int64)
    # Sets are sorted, so the first hash of each bucket is its smallest.
    first = np.flatnonzero(np.diff(cells, prepend=-1))
    rest = (shingles[first] << np.uint64(6)) | np.uint64(1)
    zeros = 53 - np.frexp((rest >> np.uint64(11)).astype(np.float64))[1]
    mantissa = ((rest << np.uint64(1)) << zeros.astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    found = np.zeros(len(sizes) * BUCKETS, dtype="<u2")
    found[cells[first]] = ((zeros + 1) << MANTISSA_BITS) + mantissa.astype(np.int64)
    return found.reshape(len(sizes), BUCKETS)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, STEP_TEXTS):
            part = batch.slice(at, STEP_TEXTS)
            shingles, sizes = shingle_sets(words_of(part.column(1), lower=True))
            total = np.zeros(len(shingles) + 1, dtype=np.uint64)
            np.cumsum(mix(shingles), out=total[1:])
            other = np.zeros(len(shingles) + 1, dtype=np.uint64)
            np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), out=other[1:])
            ends = np.concatenate([[0], np.cumsum(sizes)])
            bands = registers(shingles, sizes).view("<i8")
            width = BUCKETS // BAND_REGISTERS
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(sizes),
                pa.array((total[ends[1:]] - total[ends[:-1]]).view(np.int64)),
                pa.array((other[ends[1:]] - other[ends[:-1]]).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * width), pa.array(bands.ravel())),
            ], names=["key", "n_shingles", "low", "high", "bands"])


def estimated_similarity(bands: Column, others: Column, size: Column, other: Column) -> Column:
    """Jaccard similarity from two sketches, less the register matches that chance alone would give."""
    lanes = [F.lit(0xFFFF << (16 * lane) if lane < 3 else -(1 << 48)) for lane in range(BAND_REGISTERS)]

    def counted(test) -> Column:
        per_band = F.zip_with(bands, others, lambda a, b: sum(
            (F.when(test(a, b, lane), 1).otherwise(0) for lane in lanes), F.lit(0)
        ))
        return F.aggregate(per_band, F.lit(0), lambda total, n: total + n)

    equal = counted(lambda a, b, lane: (a.bitwiseXOR(b).bitwiseAND(lane) == 0) & (a.bitwiseAND(lane) != 0))
    filled = counted(lambda a, b, lane: a.bitwiseOR(b).bitwiseAND(lane) != 0)
    # Expected share of equal registers of unrelated sets of these sizes (Yu and Weber, 2017).
    ratio = size / other
    chance = 0.16992 * 2.0 ** -MANTISSA_BITS * 4 * ratio / ((1 + ratio) * (1 + ratio))
    return (equal / filled - chance) / (1 - chance)


def wide_bands(found: np.ndarray) -> np.ndarray:
    """A row of hashes of eight registers each, from several shuffles of the registers, per row of registers.

    Registers without shingles borrow the value of another one, the same for all rows that fill it. Short texts would
    otherwise share a band for a single common shingle.
    """
    random = np.random.default_rng(0)
    lenders = np.array([[own, *random.permutation(BUCKETS)] for own in range(BUCKETS)])
    lender = np.argmax(found[:, lenders] > 0, axis=2)
    full = np.take_along_axis(found, lenders[np.arange(BUCKETS), lender], axis=1)
    shuffles = np.concatenate([random.permutation(BUCKETS) for _ in range(WIDE_SHUFFLES)])
    halves = np.ascontiguousarray(full[:, shuffles]).view("<u8").reshape(len(found), -1, WIDE_REGISTERS // 4)
    cells = np.broadcast_to(np.arange(halves.shape[1], dtype=np.uint64), halves.shape[:2])
    for half in range(halves.shape[2]):
        cells = mix(cells + np.uint64(1) ^ mix(halves[:, :, half]))
    return cells


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, STEP_TEXTS):
            part = batch.slice(at, STEP_TEXTS)
            found = part.column(1).flatten().to_numpy(zero_copy_only=False).astype("<i8").view("<u2").reshape(-1, BUCKETS)
            cells = wide_bands(found)
            keys = np.repeat(np.arange(len(cells)), cells.shape[1])
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(keys)), pa.array(cells.ravel().view(np.int64))], names=["key", "cell"]
            )


def candidate_pairs(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of documents that share a band, and pairs of hub and document for the crowded bands.

    Documents of crowded buckets are dealt anew by wide bands, which tell more of them apart. Each of them is paired
    with the first document of each of its wide bands, so these pairs connect all that share one.
    """
    banded = sketches.select("key", F.posexplode("bands").alias("slot", "band")).where("band <> 0")
    sizes = banded.groupBy("slot", "band").agg(F.count("*").alias("n")).where("n > 1")
    shared = banded.join(sizes, ["slot", "band"])
    small = shared.where(F.col("n") <= SMALL_BUCKET)
    pairs = small.select("slot", "band", F.col("key").alias("a")).join(
        small.select("slot", "band", F.col("key").alias("b")), ["slot", "band"]
    ).where("a < b").select("a", "b").distinct()

    crowded = shared.where(F.col("n") > SMALL_BUCKET).select("key").distinct()
    cells = sketches.join(crowded, "key").select("key", "bands").mapInArrow(_cells, "key long, cell long")
    hubs = cells.groupBy("cell").agg(F.min("key").alias("a"), F.count("*").alias("n")).where("n > 1").select("cell", "a")
    return pairs, cells.join(hubs, "cell").where("a < key").select("a", F.col("key").alias("b")).distinct()


def _confirmed(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, STEP_TEXTS):
                part = batch.slice(at, STEP_TEXTS)
                sides = []
                for column in (2, 3):
                    texts, index = np.unique(part.column(column).to_numpy(zero_copy_only=False), return_inverse=True)
                    shingles, sizes = shingle_sets(words_of(pa.array(texts, pa.string()), lower=True))
                    sides.append((np.split(shingles, np.cumsum(sizes)[:-1]), index))
                (left, own), (right, other) = sides
                keep = []
                for i, j in zip(own.tolist(), other.tolist()):
                    common = len(np.intersect1d(left[i], right[j], assume_unique=True))
                    keep.append(100 * common >= percent * (len(left[i]) + len(right[j]) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def alike(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of the sets are at least ``percent`` alike, for every two of them."""
    values, column, held = np.unique(shingles, return_inverse=True, return_counts=True)
    # A shingle of one set is common to no pair.
    wanted = np.cumsum(held > 1) - 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[held[column] > 1]
    column = wanted[column[held[column] > 1]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common = np.zeros((len(sizes), len(sizes)))
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, STEP_SHINGLES):
        low, high = np.searchsorted(column, [begin, begin + STEP_SHINGLES])
        holders = np.zeros((len(sizes), STEP_SHINGLES), dtype=np.float32)
        holders[rows[low:high], column[low:high] - begin] = 1
        common += holders @ holders.T
    np.fill_diagonal(common, sizes)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _linked(percent: int):
    def link(block: pa.Table) -> pa.Table:
        """Every document of the block with the first one that it reaches through documents of the block."""
        keys = block.column("key").to_numpy()
        shingles, sizes = shingle_sets(words_of(block.column("text").combine_chunks(), lower=True))
        near = alike(shingles, sizes, percent)
        label, before = np.arange(len(keys)), None
        while before is None or (label != before).any():
            before = label
            label = np.where(near, before[None, :], len(keys)).min(axis=1)
        linked = label != np.arange(len(keys))
        return pa.table({"a": keys[label[linked]], "b": keys[linked]})

    return link


def family_blocks(members: DataFrame) -> DataFrame:
    """Rows (block, key) such that any two members of one family but of different components share a block.

    ``members`` has ``key``, ``family``, ``component`` and ``n``, the number of shingles. Large components are cut into
    pieces of their own, which are not compared with each other; the small ones of a family share pieces.
    """
    share = F.greatest(F.count("*") / PIECE_TEXTS, F.sum("n") / PIECE_SHINGLES)
    sizes = members.groupBy("family", "component").agg(share.alias("share")).withColumn("large", F.col("share") >= 1)
    apart = sizes.groupBy("family").agg(F.count("*").alias("n")).where("n > 1").select("family")
    sizes = sizes.join(apart, "family").withColumn("own", F.when(F.col("large"), F.col("component")).otherwise(F.col("family")))
    sizes = sizes.checkpoint()
    cuts = sizes.groupBy("family", "large", "own").agg(F.ceil(F.sum("share")).cast("int").alias("cuts"))
    piece = F.struct("large", "own", "cut")
    pieces = cuts.withColumn("cut", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
    blocks = pieces.select("family", piece.alias("left")).join(pieces.select("family", piece.alias("right")), "family").where(
        "left <= right AND NOT (left.large AND right.large AND left.own = right.own)"
    )
    sides = blocks.select(
        "family", F.xxhash64("family", "left", "right").alias("block"), F.explode(F.array_distinct(F.array("left", "right"))).alias("piece")
    )
    placed = members.join(sizes.join(cuts, ["family", "large", "own"]), ["family", "component"]).withColumn(
        "cut", F.pmod(F.xxhash64("key"), "cuts").cast("int")
    )
    return placed.select("family", "key", piece.alias("piece")).join(sides, ["family", "piece"]).select("block", "key")


def link_near_duplicates(documents: DataFrame, key: str, text: str, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` alike, directly or through others.

    Returns one row per document: ``key`` (an integer), ``n_shingles``, ``component`` (the smallest key it
    reaches) and ``kept`` (whether that is its own). Documents without words, or without a key, link with
    nothing and are kept. Equal documents are compared once, as one class. An empty table gives no rows.
    """
    shared_root(documents.sparkSession)
    texts = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    sketches = texts.mapInArrow(_sketches, SKETCH).checkpoint()
    same_set = ["low", "high", "n_shingles"]
    classes = sketches.where("n_shingles > 0 AND key IS NOT NULL").groupBy(*same_set).agg(
        F.min("key").alias("class"), F.first("bands").alias("bands")
    ).checkpoint()
    one = classes.select(F.col("class").alias("key"), "bands", F.col("n_shingles").alias("n"))

    def side(name: str) -> DataFrame:
        return one.select(F.col("key").alias(name), F.col("bands").alias(f"bands_{name}"), F.col("n").alias(f"n_{name}"))

    pairs, hubs = candidate_pairs(one)
    hubs = hubs.checkpoint()
    likely = (
        pairs.unionByName(hubs).distinct().join(side("a"), "a").join(side("b"), "b")
        # Sets of too different sizes cannot be alike.
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .where(estimated_similarity(F.col("bands_a"), F.col("bands_b"), F.col("n_a"), F.col("n_b")) >= percent / 100 - ESTIMATE_MARGIN)
        .select("a", "b")
    )
    links = (
        likely.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_confirmed(percent), "a long, b long")
    )
    reached = connected_components(links)
    if not hubs.isEmpty():
        members = (
            connected_components(hubs).select(F.col("node").alias("key"), F.col("component").alias("family"))
            .join(reached.withColumnRenamed("node", "key"), "key", "left").join(one.select("key", "n"), "key")
            .withColumn("component", F.coalesce("component", "key")).checkpoint()
        )
        rest = (
            family_blocks(members).join(texts, "key").groupBy("block").applyInArrow(_linked(percent), "a long, b long")
        )
        reached = connected_components(rest.unionByName(reached.select(F.col("component").alias("a"), F.col("node").alias("b"))))
    reached = reached.withColumnRenamed("node", "class")
    labels = classes.join(reached, "class", "left").select(*same_set, F.coalesce("component", "class").alias("component"))
    component = F.when(F.col("key").isNotNull(), F.coalesce("component", "key"))
    return sketches.drop("bands").join(labels, same_set, "left").select(
        "key", "n_shingles", component.alias("component"),
    ).withColumn("kept", F.col("key").eqNullSafe(F.col("component")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to; one document of each group is kept."""
    return link_near_duplicates(scan(spark, data_dir, "documents"), "doc_id", "text").select(
        F.col("key").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept",
    )
