"""Text files delivered inside zip archives, one archive per row.

Tasks only unpack: they check a member against its checksum and pass its text on in blocks that end with a line.
Blocks are then dealt out anew, so the lines of one very large archive are split and parsed by many tasks.
"""

from __future__ import annotations

import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from io import BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text per block, up to the end of a line.
BLOCK_BYTES = 1 << 20
#: What a damaged archive or member may raise.
DAMAGE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, NotImplementedError, RuntimeError, struct.error,
          UnicodeDecodeError)


def _blocks(content: bytes, ending: str) -> Iterator[tuple[str | None, int | None, str | None, str | None]]:
    """Header, number of the first line, text and, for an archive that can't be used, the reason."""
    try:
        archive = zipfile.ZipFile(BytesIO(content))
        member = next((name for name in archive.namelist() if name.endswith(ending)), None)
        if member is None:
            yield None, None, None, "no data file"
            return
        # Nothing leaves a file that turns out damaged at its end, so it is read twice.
        with archive.open(member) as stream:
            while stream.read(BLOCK_BYTES):
                pass
    except DAMAGE as problem:
        yield None, None, None, f"damaged: {problem}"
        return
    with archive.open(member) as stream:
        header = stream.readline().decode("utf-8", "ignore").rstrip("\r\n")
        line = 2
        while block := stream.read(BLOCK_BYTES):
            block += stream.readline() if not block.endswith(b"\n") else b""
            yield header, line, block.decode("utf-8", "ignore"), None
            line += block.count(b"\n")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            for header, line, text, problem in _blocks(batch.column("content")[row].as_py() or b"", batch.column("ending")[row].as_py() or ""):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("archive").slice(row, 1), pa.array([header], pa.string()), pa.array([line], pa.int64()),
                     pa.array([text], pa.string()), pa.array([problem], pa.string())],
                    names=["archive", "header", "first_line", "block", "problem"])


def unpack_archives(archives: DataFrame, key: str, content: str, ending: Column) -> DataFrame:
    """The text of each archive's member whose name ends in ``ending``, as blocks of whole lines.

    Returns ``archive`` (the key), ``header`` (the first line), ``first_line`` (number of the block's first line), ``block``
    and ``problem``. An archive that is damaged, or lacks the member, gives one row with only the problem.
    Bytes that are not UTF-8 are dropped. A member with nothing but a header gives no row.
    """
    rows = archives.select(F.col(key).alias("archive"), F.col(content).alias("content"), ending.alias("ending"))
    kind = rows.schema["archive"].dataType.simpleString()
    return rows.mapInArrow(_unpacked, f"archive {kind}, header string, first_line long, block string, problem string")


def csv_records(blocks: DataFrame, columns: list[str]) -> DataFrame:
    """One row per line of the blocks that isn't blank: ``archive``, ``line_number`` and the named columns as text.

    Fields go to columns by the names in the file's own header, in whatever order; a column that the header lacks, a
    missing field and an empty one are NULL. A record is one line, and a doubled quote stands for one quote.
    """
    options = {"mode": "PERMISSIVE", "escape": '"', "lineSep": "\n"}
    most = blocks.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    schema = ", ".join(f"_{i} string" for i in range(most))

    def fields(line: str) -> Column:
        # As the argument of a function the parsed line is used field by field, but parsed only once.
        parsed = F.array(F.from_csv(line, schema, options))
        return F.transform(parsed, lambda one: F.array(*[one.getField(f"_{i}") for i in range(most)]))[0]

    # Places are looked up once a block, not once a line.
    places = blocks.where(F.col("problem").isNull()).withColumn("names", fields("header")).select(
        "archive", "first_line", "block", F.array(*[F.array_position("names", name).cast("int") for name in columns]).alias("places"))
    lines = places.repartition("archive", "first_line").select(
        "archive", "first_line", "places", F.posexplode(F.split("block", "\r?\n")).alias("offset", "line"))
    records = lines.where(F.length(F.trim(F.translate("line", "\t\x0b\f\r", " "))) > 0).select(
        "archive", (F.col("first_line") + F.col("offset")).alias("line_number"), "places", fields("line").alias("fields"))
    return records.select("archive", "line_number", *[
        F.when(F.get("places", F.lit(i)) > 0, F.nullif(F.get("fields", F.get("places", F.lit(i)) - 1), F.lit(""))).alias(name)
        for i, name in enumerate(columns)
    ])
