"""Encoding texts into the pieces of a SentencePiece byte-pair model, and decoding them again.

The encoder walks over a text once. For every position it keeps the last piece of the best segmentation up to
there; a piece may follow another only if the model's own merges would leave the boundary between them standing,
which makes that segmentation the model's. Only positions within the longest piece's reach stay open. As soon as
all their paths run through one boundary, the ids before it are final, so memory does not grow with the text.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from sys import getsizeof

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructType

from tessera.sources.tables import scan

SPACE = "▁"
#: Bytes of word encodings that a Python worker keeps.
CACHED_BYTES = 240_000_000
STEP_TEXTS = 256


class PieceModel(dict):
    """The pieces of a model file, and the ids of words seen before, each with the space mark that leads it."""

    def __init__(self, path: str):
        super().__init__()
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.normalize = model.normalize
        self.room = CACHED_BYTES
        count = model.vocab_size()
        self.ids: dict[str, int] = {}
        scores: dict[str, float] = {}
        self.bytes: dict[int, int] = {}
        self.texts: list[bytes] = []
        for number in range(count):
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                value = int(piece[3:5], 16)
                self.bytes[value] = number
                self.texts.append(bytes([value]))
            elif model.is_control(number) or model.is_unknown(number):
                self.texts.append(b"")
            else:
                self.ids[piece], scores[piece] = number, model.get_score(number)
                self.texts.append(piece.replace(SPACE, " ").encode())
        order = {score: 2 * place for place, score in enumerate(sorted(set(scores.values())))}
        self.rank = {piece: order[score] for piece, score in scores.items()}
        self.longest = max(map(len, self.ids))
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces must hold space marks at their start only")
        # Lengths of the pieces that end in given letters, the longest first; any single character is a piece.
        tails: dict[str, set[int]] = {}
        for piece in self.ids:
            tails.setdefault(piece[-3:], {1}).add(len(piece))
        for tail in tails:
            if len(tail) == 3 and tail[1:] in self.ids:
                tails[tail].add(2)
        self.tails = {tail: sorted(lengths, reverse=True) for tail, lengths in tails.items()}
        self.halves: dict[str, tuple[str, str]] = {}
        self.stands = lru_cache(1 << 17)(self._stands)

    def _halves(self, piece: str) -> tuple[str, str]:
        """The two parts whose merge makes the piece, by merging its characters in order of rank."""
        if piece not in self.halves:
            parts = list(piece)
            while len(parts) > 2:
                ranks = [self.rank.get(a + b, -1) for a, b in zip(parts, parts[1:])]
                at = ranks.index(max(ranks))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.halves[piece] = (parts[0], parts[1])
        return self.halves[piece]

    def _stands(self, left: str, right: str) -> bool:
        """Whether the model leaves the boundary between two pieces standing.

        Undoes the pieces' merges next to the boundary, the latest first. The boundary falls if what then meets there
        would have merged before the merge just undone.
        """
        rank = self.rank
        before = -1
        while True:
            joined = rank.get(left + right)
            if joined is not None and joined > before:
                return False
            if len(left) == 1 and len(right) == 1:
                return True
            if len(right) == 1 or len(left) > 1 and rank[left] < rank[right]:
                # A merge of the same rank on the left comes first, so one across the boundary must beat it.
                before = rank[left]
                left = self._halves(left)[1]
            else:
                before = rank[right] - 1
                right = self._halves(right)[0]

    def _final(self, pieces: list[str]) -> list[int]:
        """Ids of pieces; a character that the model lacks becomes its bytes."""
        found: list[int] = []
        for piece in pieces:
            number = self.ids.get(piece)
            found.extend([number] if number is not None else [self.bytes[value] for value in piece.encode()])
        return found

    def segment(self, text: str) -> Iterator[int]:
        """Ids of one stretch of text, as soon as they are certain."""
        last = {0: ""}
        done = 0
        keep = 4 * self.longest
        ids, stands, tails = self.ids, self.stands, self.tails
        for end in range(1, len(text) + 1):
            lengths = end > 2 and tails.get(text[end - 3:end]) or end > 1 and tails.get(text[end - 2:end]) or (1,)
            for length in lengths:
                start = end - length
                if start < done:
                    continue
                piece = text[start:end]
                if (length == 1 or piece in ids) and (not start or stands(last[start], piece)):
                    last[end] = piece
                    break
            if end - done >= keep:
                # Boundaries that the paths of all open positions share are final.
                paths = [self._path(last, place, done) for place in range(end - self.longest + 1, end + 1)]
                shared = set(paths[0]).intersection(*paths[1:])
                final = [place for place in paths[0] if place in shared]
                if final:
                    yield from self._final([last[place] for place in final])
                    done = final[-1]
                    last = {place: piece for place, piece in last.items() if place >= done}
        yield from self._final([last[place] for place in self._path(last, len(text), done)])

    @staticmethod
    def _path(last: dict[int, str], place: int, done: int) -> list[int]:
        """Ends of the pieces that lead from the final boundary to a position."""
        path = []
        while place > done:
            path.append(place)
            place -= len(last[place])
        return path[::-1]

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.segment(SPACE + word)).tobytes()
        if self.room > 0:
            # A place in the table takes about 100 bytes besides the two values.
            self.room -= getsizeof(word) + getsizeof(ids) + 100
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as 32-bit integers. No piece reaches over the start of a word."""
        if not text:
            return b""
        normal = self.normalize(text)
        if SPACE * 2 not in normal and normal[0] == SPACE and normal[-1] != SPACE:
            return b"".join(map(self.__getitem__, normal[1:].split(SPACE)))
        return array("i", self.segment(normal)).tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, without the space mark that encoding puts first."""
        text = b"".join(map(self.texts.__getitem__, ids.tolist()))
        return text[text[:1] == b" ":].decode(errors="replace")


@lru_cache(maxsize=1)
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def _with_columns(rows: DataFrame, columns: dict, convert) -> DataFrame:
    """Replace or add columns computed from the column ``__from`` of each Arrow batch; they go last."""
    from pyspark.sql.pandas.types import to_arrow_schema

    kept = rows.drop(*columns).columns[:-1]
    result = StructType([field for field in rows.schema.fields if field.name in kept])
    for name, kind in columns.items():
        result = result.add(name, kind)
    schema = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, STEP_TEXTS):
                part = batch.slice(at, STEP_TEXTS)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *convert(part.columns[-1])], schema=schema)

    return rows.select(*kept, "__from").mapInArrow(run, result)


def encode_pieces(documents: DataFrame, text: str, model_path: str, pieces: str = "pieces", restored: str | None = None) -> DataFrame:
    """Add the array column ``pieces`` with the ids of each whole text; a null text has null, an empty one no pieces.

    With ``restored``, a column of that name says whether decoding the pieces gives the text back (null: yes).
    """
    def encode(texts: pa.Array) -> list[pa.Array]:
        model = _model(model_path)
        values = texts.to_pylist()
        ids = [None if value is None else model.encode(value) for value in values]
        ends = np.cumsum([0] + [len(one or b"") // 4 for one in ids]).astype(np.int32)
        every = pa.array(np.frombuffer(b"".join(one or b"" for one in ids), dtype=np.int32))
        found = [pa.ListArray.from_arrays(pa.array(ends), every, mask=pa.array([one is None for one in ids]))]
        if restored:
            found.append(pa.array([value is None or model.decode(np.frombuffer(one, dtype=np.int32)) == value for value, one in zip(values, ids)],
                                  pa.bool_()))
        return found

    columns = {pieces: ArrayType(IntegerType())} | ({restored: BooleanType()} if restored else {})
    return _with_columns(documents.withColumn("__from", F.col(text)), columns, encode)


def decode_pieces(encoded: DataFrame, pieces: str, model_path: str, text: str = "text") -> DataFrame:
    """Add the column ``text`` with the text of each array of ids; null stays null."""
    def decode(ids: pa.Array) -> list[pa.Array]:
        model = _model(model_path)
        return [pa.array([
            None if not one.is_valid else model.decode(one.values.to_numpy(zero_copy_only=False)) for one in ids
        ], pa.string())]

    return _with_columns(encoded.withColumn("__from", F.col(pieces)), {text: StringType()}, decode)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # Encoding and the check share one pass, so that each task has one worker with one set of known words.
    encoded = encode_pieces(scan(spark, data_dir, "documents").select("doc_id", "text"), "text", path, restored="restored")
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "restored")
