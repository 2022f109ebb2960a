"""Words of whole Arrow batches as NumPy arrays: where each word lies and a 64-bit hash of it.

A batch's texts lie one after another in one buffer, so splitting and hashing
run over the buffer in pieces of about a megabyte, whatever the number or the
length of the texts.  A null text has no words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

PIECE = 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_classes(separators: set[int], lower: bool) -> np.ndarray:
    """For each byte the byte it counts as; 0 for a separator."""
    out = np.arange(256, dtype=np.uint8)
    if lower:
        out[ord("A"):ord("Z") + 1] += 32
    out[list(separators)] = 0
    return out


_SPACES = {0x20, *range(0x09, 0x0E)}
#: Words between ASCII white space, as written.
SPACED = _byte_classes(_SPACES, lower=False)
#: Words between ASCII white space, A-Z in lower case.
SPACED_LOWER = _byte_classes(_SPACES, lower=True)
#: Runs of ASCII letters, digits and any character beyond ASCII, A-Z in lower case.
ALNUM_LOWER = _byte_classes(
    {b for b in range(128) if not chr(b).isalnum()}, lower=True)

# A byte b at place i of a piece counts CODES[b] * BASE**i modulo 2**64.
_CODES = _mix(np.arange(256, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))  # 0 for separators
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, PIECE + 4096), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


@dataclass
class Words:
    """All words of a batch, in order: byte ranges in ``data``, hashes, and the first word of each row."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts())

    def place_in_row(self) -> np.ndarray:
        return np.arange(len(self.starts)) - np.repeat(self.rows[:-1], self.counts())


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each text, with one offset more at the end."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def _piece_end(data: np.ndarray, classes: np.ndarray, begin: int) -> int:
    """Where a piece that starts at ``begin`` ends: at a separator, so that no word is cut."""
    end = begin + PIECE
    while end < len(data):
        gaps = np.flatnonzero(classes[data[end:end + 4096]] == 0)
        if len(gaps):
            return end + int(gaps[0])
        end += 4096
    return len(data)


def split_words(column: pa.Array, classes: np.ndarray) -> Words:
    """Split every text of a string or binary column into words by a table of byte classes."""
    data, offsets = text_buffer(column)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    begin = 0
    while begin < len(data):
        end = _piece_end(data, classes, begin)
        kept = classes[data[begin:end]]
        inside = kept != 0
        edges = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, end)] - begin
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[edges] = inside[edges]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        before = edges[edges > 0] - 1
        last[before] = inside[before]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(kept) + 1, np.uint64)
        np.cumsum(_CODES[kept] * _powers_of(_BASE, len(kept)), out=sums[1:])
        hashes = _mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(kept) + 1)[starts])
        found.append((starts + begin, ends + begin, hashes))
        begin = end
    starts, ends, hashes = (np.concatenate(x) for x in zip(*found)) if found else (
        np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` neighbouring words; runs may cross the end of a row."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:k + n]
    return _mix(total)


def whole_windows(words: Words, size: int) -> np.ndarray:
    """The first words of all runs of ``size`` words that lie within one row."""
    left = np.repeat(words.rows[1:], words.counts()) - np.arange(len(words.starts))
    return np.flatnonzero(left >= size)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 16 << 20) -> list[pa.RecordBatch]:
    """Cut a batch so that the texts of each part take about ``most_bytes``, or are a single text."""
    texts = batch.column(column)
    if not len(texts):
        return []
    lengths = np.array(pa.compute.fill_null(pa.compute.binary_length(texts), 0), dtype=np.int64)
    part = (np.cumsum(lengths) - 1) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
    return [batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a]


def runs_of(flags: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and end of each run of true flags that stays within one row."""
    edge = np.zeros(len(flags) + 1, bool)
    edge[rows] = True
    before = np.concatenate([[False], flags[:-1]]) & ~edge[:-1]
    after = np.concatenate([flags[1:], [False]]) & ~edge[1:]
    return np.flatnonzero(flags & ~before), np.flatnonzero(flags & ~after) + 1
