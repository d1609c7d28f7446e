"""Words of Arrow text columns and their hashes, computed a whole batch at a time with numpy.

A word is a run of bytes other than space and the control characters tab to carriage return. Hashes
are 64 bits wide and depend on the bytes alone, so every task on every machine gives a word, or a
sequence of words, the same hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed in one step; bounds the working memory for texts of any length.
STEP_BYTES = 1 << 16

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(32)
    return values


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and its inverse modulo 2**64 for ``i`` up to ``length``."""
    if base not in _powers or len(_powers[base][0]) < length:
        size = 1 << max(10, (length - 1).bit_length())
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers[base] = tuple(tables)
    return _powers[base]


@dataclass
class Words:
    """The words of a column of texts, one after the other."""

    data: np.ndarray      # the bytes of all texts
    texts: np.ndarray     # where each text starts in ``data``, and the end of the last
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    hashes: np.ndarray    # of each word
    first: np.ndarray     # index of each text's first word, and the number of all words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset of each text in them; a null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(offsets):
        offsets = np.zeros(1, dtype=np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(column: pa.Array, lower: bool = False) -> Words:
    """Split every text of the column into words; ``lower`` hashes A-Z as a-z."""
    data, texts = text_bytes(column)
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    opens = np.zeros(len(data) + 1, dtype=bool)
    opens[texts] = True
    starts, ends, hashes = [], [], []
    at = 0
    while at < len(data):
        to = min(at + STEP_BYTES, len(data))
        while to < len(data) and not _SEPARATOR[data[to]] and not opens[to]:
            stop = min(to + STEP_BYTES, len(data))
            found = np.flatnonzero(_SEPARATOR[data[to:stop]] | opens[to:stop])
            to = to + int(found[0]) if len(found) else stop
        part = data[at:to]
        inside = ~_SEPARATOR[part]
        breaks = opens[at:to + 1].copy()
        breaks[0] = breaks[-1] = True
        breaks[1:-1] |= ~inside[:-1]
        begin = np.flatnonzero(inside & breaks[:-1])
        breaks = opens[at + 1:to + 1].copy()
        breaks[-1] = True
        breaks[:-1] |= ~inside[1:]
        end = np.flatnonzero(inside & breaks) + 1
        power, inverse = _power_tables(_BYTE_BASE, len(part) + 1)
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * power[:len(part)], out=total[1:])
        hashes.append(mix((total[end] - total[begin]) * inverse[begin]))
        starts.append(begin + at)
        ends.append(end + at)
        at = to
    empty = np.zeros(0, dtype=np.int64)
    starts = np.concatenate(starts) if starts else empty
    return Words(
        data, texts, starts, np.concatenate(ends) if ends else empty,
        np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64),
        np.searchsorted(starts, texts),
    )


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive values; runs across texts are the caller's to drop."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    if length <= 8:
        total = hashes[:count].copy()
        factor = 1
        for shift in range(1, length):
            factor = factor * _WORD_BASE & _MASK
            total += hashes[shift:shift + count] * np.uint64(factor)
        return mix(total)
    step = max(1 << 15, length)
    power, inverse = _power_tables(_WORD_BASE, step + length)
    result = np.empty(count, dtype=np.uint64)
    for at in range(0, count, step):
        part = hashes[at:at + step + length - 1]
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * power[:len(part)], out=total[1:])
        found = total[length:] - total[:-length]
        result[at:at + step] = mix(found * inverse[:len(found)])
    return result


def span_hashes(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of the values from ``begin`` to ``end`` (not included), for spans of any lengths."""
    power, inverse = _power_tables(_WORD_BASE, len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * power[:len(hashes)], out=total[1:])
    return mix((total[end] - total[begin]) * inverse[begin] + (end - begin).astype(np.uint64))
