"""CRC32 checksums of all runs of words in Arrow text columns, as arrays.

A run's checksum follows from those of its words: moving a checksum over the bytes that come after it is linear in its
bits, so it takes four table entries, whatever the text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabmeter.llm.text import LOWER, pieces, utf8

POLYNOMIAL = 0xEDB88320
#: Longer words are summed one by one; shorter ones all together, byte by byte.
SHORT_WORD = 32
#: Words whose runs are held at once.
WORDS_TOGETHER = 1 << 18


def over_one_byte() -> np.ndarray:
    """For each low byte of a checksum, what it becomes once that byte has left."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    return table


NEXT = over_one_byte()


def lookup(tables: np.ndarray, at: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    """Moves each checksum by table ``at``; a table has 256 entries for each of the four bytes."""
    place = at * 1024
    out = tables[place + (checksums & 255)]
    for byte in (1, 2, 3):
        out ^= tables[place + (256 * byte + ((checksums >> (8 * byte)) & 255))]
    return out


def tables_of_lengths() -> np.ndarray:
    """One table for each number of bytes from 0 to 255."""
    step = np.concatenate([np.arange(256, dtype=np.uint32) << (8 * byte) for byte in range(4)])
    steps = [step]
    for _ in range(255):
        step = NEXT[step & 255] ^ (step >> 8)
        steps.append(step)
    return np.concatenate(steps)


LENGTHS = tables_of_lengths()


def moved(checksums: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Each checksum moved over the next ``n_bytes`` bytes, without what these add."""
    out = lookup(LENGTHS, n_bytes & 255, checksums)
    left, single = n_bytes >> 8, LENGTHS[-1024:]
    if left.any():
        # 256 bytes are 255 and one more; twice as many are the same table applied to itself.
        single = lookup(LENGTHS, np.ones(1024, np.int64), single)
    while left.any():
        odd = np.flatnonzero(left & 1)
        out[odd] = lookup(single, np.zeros(len(odd), np.int64), out[odd])
        single, left = lookup(single, np.zeros(1024, np.int64), single), left >> 1
    return out


def word_checksums(column: pa.Array, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of each row's words (one more than rows), and the checksum and byte length of all words, A-Z lower-cased."""
    rows = pc.fill_null(column.cast(pa.large_string()), "")
    ended = pc.binary_join_element_wise(rows, *pa.array(["", "\n"], pa.large_string()))
    starts, data = utf8(ended)
    places, sums, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for start, end in pieces(data, is_word):
        piece = LOWER[data[start:end]]
        edges = np.flatnonzero(np.diff(is_word[piece], prepend=False, append=False))
        first, size = edges[::2], edges[1::2] - edges[::2]
        checksum = np.empty(len(first), np.uint32)
        by_size = np.argsort(np.minimum(size, SHORT_WORD + 1).astype(np.uint8), kind="stable")[::-1]
        n_long = int((size > SHORT_WORD).sum())
        for k in by_size[:n_long]:
            checksum[k] = zlib.crc32(piece[first[k]:first[k] + size[k]])
        short = by_size[n_long:]
        at, longer = first[short], len(short) - np.cumsum(np.bincount(size[short], minlength=SHORT_WORD + 1))
        state = np.full(len(short), 0xFFFFFFFF, np.uint32)
        for place in range(SHORT_WORD):
            now = state[:longer[place]]
            if not len(now):
                break
            state[:len(now)] = NEXT[(now ^ piece[at[:len(now)] + place]) & 255] ^ (now >> 8)
        checksum[short] = ~state
        places.append(first + start)
        sums.append(checksum)
        sizes.append(size)
    return np.searchsorted(np.concatenate(places), starts), np.concatenate(sums), np.concatenate(sizes)


def run_checksums(column: pa.Array, is_word: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of words, rows and checksums of all runs of 1 to ``longest`` words joined by one space, in parts of bounded size."""
    bounds, words, sizes = word_checksums(column, is_word)
    row_of = np.repeat(np.arange(len(column)), np.diff(bounds))
    spaced = moved(np.full(len(words), zlib.crc32(b" "), np.uint32), sizes) ^ words
    for start in range(0, len(words), WORDS_TOGETHER):
        end = min(start + WORDS_TOGETHER, len(words))
        runs = words[start:end]
        yield 1, row_of[start:end], runs
        for more in range(1, longest):
            within = min(end, len(words) - more) - start
            if within <= 0:
                break
            last = slice(start + more, start + more + within)
            runs = moved(runs[:within], sizes[last] + 1) ^ spaced[last]
            same = row_of[start:start + within] == row_of[last]
            yield more + 1, row_of[last][same], runs[same]
