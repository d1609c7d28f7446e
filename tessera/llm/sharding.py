"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every row hashes to a point of the ring and belongs to the next virtual node clockwise. A shard takes
rows only up to its share; rows beyond it continue clockwise to the next shard with room. Only counts
per stretch of the ring reach the driver: at most one per virtual node and shuffle partition.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.store import shared_root
from tessera.sources.tables import scan

#: The ring's resolution: a virtual node sits at the end of one of these cells.
RING_CELLS = 4096
VIRTUAL_NODES = 64


def ring_owners(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[int]:
    """For every cell of the ring, the shard of the next virtual node clockwise."""
    if not 0 < shards * virtual_nodes <= RING_CELLS:
        raise ValueError(f"shards * virtual_nodes must lie between 1 and {RING_CELLS}")
    nodes: dict[int, int] = {}
    for replica in range(virtual_nodes):
        for shard in range(shards):
            digest = hashlib.blake2b(f"{shard}:{replica}".encode(), digest_size=8).digest()
            cell = int.from_bytes(digest, "big") % RING_CELLS
            while cell in nodes:
                cell = (cell + 1) % RING_CELLS
            nodes[cell] = shard
    owner = nodes[min(nodes)]
    owners = [0] * RING_CELLS
    for cell in reversed(range(RING_CELLS)):
        owner = nodes.get(cell, owner)
        owners[cell] = owner
    return owners


def place_loads(stretches: list[tuple[int, int, int]], owners: list[int], shares: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Give every row of the ring's stretches a shard within its share.

    A stretch is (cell, first row, rows), in ring order. Returns (stretch's first row, from row, to row,
    shard, first slot) per run of rows that stay together.
    """
    room = list(shares)
    taken = [0] * len(shares)
    placed, waiting = [], []

    def take(stretch: int, first: int, rows: int, shard: int) -> int:
        part = min(rows, room[shard])
        if part:
            placed.append((stretch, first, first + part, shard, taken[shard]))
            room[shard] -= part
            taken[shard] += part
        return part

    for cell, first, rows in stretches:
        part = take(first, first, rows, owners[cell])
        if part < rows:
            waiting.append((cell, first, first + part, rows - part))
    for cell, stretch, first, rows in waiting:
        while rows:
            cell = (cell + 1) % len(owners)
            part = take(stretch, first, rows, owners[cell])
            first, rows = first + part, rows - part
    return placed


def assign_shards(rows: DataFrame, key: str, shards: int = 8, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row; shard sizes differ by at most one row.

    ``slot`` numbers a shard's rows from 0 without gaps. Rows with a null or repeated key are placed like
    any other, each on its own; an empty table gives an empty table. Columns already named ``shard`` or
    ``slot`` are replaced. All columns travel through one shuffle, so pass only those to be written.
    """
    spark = rows.sparkSession
    shared_root(spark)
    ordered = (
        # The row travels as one column, so that none of its names can clash with a helper's.
        rows.select(F.shiftrightunsigned(F.xxhash64(F.col(key)), 1).alias("__point"), F.struct(*rows.drop("shard", "slot").columns).alias("__given"))
        .withColumn("__row", F.monotonically_increasing_id())
        .repartitionByRange("__point", "__row")
        .sortWithinPartitions("__point", "__row")
        .withColumn("__row", F.monotonically_increasing_id())
        .checkpoint()
    )
    owners = ring_owners(shards, virtual_nodes)
    # Neighbouring cells of one owner form an arc; it is named after its first cell.
    arcs = [0] * RING_CELLS
    for cell in range(1, RING_CELLS):
        arcs[cell] = arcs[cell - 1] if owners[cell] == owners[cell - 1] else cell
    arc = F.get(F.lit(arcs), F.shiftright("__point", 51).cast("int"))
    task = F.shiftright("__row", 33)
    ordered = ordered.withColumns({"__arc": arc, "__task": task})
    stretches = [
        (row["__arc"], row["first"], row["rows"]) for row in
        ordered.groupBy("__task", "__arc").agg(F.min("__row").alias("first"), F.count("*").alias("rows")).collect()
    ]
    total = sum(rows for _, _, rows in stretches)
    shares = [total // shards + (shard < total % shards) for shard in range(shards)]
    of_stretch = {first: (first >> 33, cell) for cell, first, _ in stretches}
    runs = spark.createDataFrame(
        [(*of_stretch[stretch], *run) for stretch, *run in place_loads(sorted(stretches, key=lambda s: s[1]), owners, shares)],
        "__task long, __arc int, __from long, __to long, shard int, __slot long",
    )
    inside = (F.col("__row") >= F.col("__from")) & (F.col("__row") < F.col("__to"))
    return (
        ordered.join(F.broadcast(runs), ["__task", "__arc"]).where(inside)
        .withColumn("slot", F.col("__slot") + F.col("__row") - F.col("__from"))
        .select("__given.*", "shard", "slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of equally many documents, with each document's size and checksum for the writers."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = scan(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(documents, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
