"""Words and word n-grams of whole Arrow batches, found with array operations on the UTF-8 bytes.

Words are maximal runs of bytes that a table marks as word bytes. All separators are ASCII, so no
character is ever cut. A word is known by a 64-bit hash of its bytes, and an n-gram by a 64-bit
hash of its words' hashes. Null texts count as empty.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
#: Everything but ASCII white space.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: ASCII letters and digits, and everything outside ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
# Bytes hashed at a time; bounds the 8-byte arrays that hashing needs.
_BLOCK = 1 << 18
PORTION_BYTES = 1 << 20


class Words(NamedTuple):
    """Words of a batch in text order: row in the batch, byte range in ``data``, hash."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, one text after the other, and the offsets between texts."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(bounds):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return content[bounds[0] : bounds[-1]], bounds - bounds[0]


def portions(batches: Iterator[pa.RecordBatch], text: Callable[[pa.RecordBatch], pa.Array]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of at most PORTION_BYTES of text, or of one longer text.

    Arrays over words take many times the room of the text itself.
    """
    for batch in batches:
        _, ends = utf8(text(batch))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(ends, ends[at] + PORTION_BYTES, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
    # Workers stay for later tasks; what they no longer use goes back to the machine.
    pa.default_memory_pool().release_unused()


def give_back_memory() -> None:
    """Return what this process has freed to the machine, which its allocators otherwise keep."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def tidy(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``function``, after which its worker keeps no more memory than it needs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        give_back_memory()

    return run


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def lower_case(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z in lower case."""
    return _LOWER[data]


def ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(size)
    return np.repeat(start - ends + size, size) + np.arange(int(ends[-1]) if len(ends) else 0)


def spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; no word reaches over the end of a text."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    inside = word_bytes[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    opens[firsts] = inside[firsts]
    lasts = offsets[1:][offsets[1:] > 0] - 1
    closes[lasts] = inside[lasts]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are ascending and do not overlap."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + _BLOCK, "right")))
        base, size = start[i], int(end[j - 1] - start[i])
        power, inverse = _powers(_BASE, max(size, _BLOCK) + 1), _powers(_BASE_INVERSE, max(size, _BLOCK) + 1)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum((data[base : base + size].astype(np.uint64) + np.uint64(1)) * power[:size], out=total[1:])
        out[i:j] = (total[end[i:j] - base] - total[start[i:j] - base]) * inverse[start[i:j] - base]
        i = j
    return mix(out)


def words(column: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = True) -> Words:
    """The words of each text; with ``lower``, A-Z are lower-cased first."""
    data, offsets = utf8(column)
    if lower:
        data = _LOWER[data]
    start, end = spans(data, offsets, word_bytes)
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(data, row, start, end, hash_spans(data, start, end))


def ngrams(key: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one text, and the index of each run's first word."""
    count = len(key) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out *= np.uint64(_BASE)
        out += key[i : i + count]
    first = np.flatnonzero(row[:count] == row[n - 1 :])
    return mix(out[first]), first
