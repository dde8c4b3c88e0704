"""Vectorised words of Arrow text columns: each word becomes a 64-bit hash, in order, without Python strings.

Words are maximal runs of word bytes in the UTF-8 text, after lower-casing A-Z. Equal words have equal hashes;
two different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18
#: Rows whose words a task holds at once where it needs no more of them together.
ROWS_TOGETHER = 1000
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)

BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)
#: Everything but the space and the bytes 9 to 13.
SPACED = ~((BYTES == 32) | ((BYTES >= 9) & (BYTES <= 13)))
#: Digits, letters and all bytes of characters beyond ASCII.
ALPHANUMERIC = ((BYTES >= 48) & (BYTES <= 57)) | ((LOWER >= 97) & (LOWER <= 122)) | (BYTES >= 128)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that any of their bits can pick a bucket."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))[LOWER]
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, PIECE_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets (one more than rows) and bytes of a string column; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def in_slices(rows):
    """Parts of at most ROWS_TOGETHER rows of a record batch or array, without copying."""
    return (rows.slice(start, ROWS_TOGETHER) for start in range(0, len(rows), ROWS_TOGETHER))


def pieces(data: np.ndarray, is_word: np.ndarray):
    """Start and end of pieces of about PIECE_BYTES that don't cut a word."""
    start = 0
    while start < len(data):
        end = start + PIECE_BYTES
        while end < len(data):
            gap = np.flatnonzero(~is_word[data[end:end + 4096]])
            if len(gap):
                end += int(gap[0])
                break
            end += 4096
        end = min(end, len(data))
        yield start, end
        start = end


def word_hashes(column: pa.Array | pa.ChunkedArray, is_word: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of each row's words (one more than rows) and the hashes of all words in order."""
    offsets, data = utf8(column)
    hashes, bounds = [], np.zeros(len(offsets), np.int64)
    before = 0
    for start, end in pieces(data, is_word):
        piece = data[start:end]
        word = is_word[piece]
        cuts = offsets[np.searchsorted(offsets, start, "left"):np.searchsorted(offsets, end, "left")] - start
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        opens[cuts] = word[cuts]
        inner = cuts[cuts > 0] - 1
        closes[inner] = word[inner]
        first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(CODES[piece] * powers(MULTIPLIER, len(piece)), out=total[1:])
        hashes.append(mix((total[last] - total[first]) * powers(INVERSE, len(piece))[first]))
        rows = slice(np.searchsorted(offsets, start, "right"), np.searchsorted(offsets, end, "right"))
        bounds[rows] = before + np.searchsorted(first, offsets[rows] - start, "left")
        before += len(first)
    bounds[np.searchsorted(offsets, len(data), "left"):] = before
    return bounds, np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)


def joined(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words that begins at one of ``starts``."""
    total = np.full(len(starts), size, np.uint64)
    for k in range(size):
        total = total * np.uint64(MULTIPLIER) + hashes[starts + k]
    return mix(total)


def shingles(column: pa.Array | pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds and hashes of each row's runs of ``size`` words, repeats included.

    A row with fewer words has its whole sequence as its one shingle; a row without words has none.
    """
    bounds, hashes = word_hashes(column)
    counts = np.diff(bounds)
    found = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    ends = np.zeros(len(bounds), np.int64)
    np.cumsum(found, out=ends[1:])
    out = np.empty(ends[-1], np.uint64)
    starts = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], found)
    short = np.repeat(counts < size, found)
    out[~short] = joined(hashes, starts[~short], size)
    for few in range(1, size):
        rows = np.flatnonzero(counts == few)
        out[ends[rows]] = joined(hashes, bounds[rows], few)
    return ends, out
