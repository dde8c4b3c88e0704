"""Benchmark passages in documents: a prefix-filtered join over windows of consecutive words.

Every benchmark window is entered under its rarest word in the documents, the one word that any document with this
window must also have and that the fewest others do. A document's words fetch the windows entered under them; the
word's place gives the only possible start, windows that would pass the document's ends fall out, and the others are
compared word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.text import ALPHANUMERIC, in_slices, joined, word_hashes

#: Bytes of benchmark text that tasks hold at once; a larger benchmark is joined in several passes.
PASS_BYTES = 16 << 20
HITS = "n_words long, hits binary, item_ids array<string>"


@dataclass
class Windows:
    """Distinct windows sorted by anchor: its hash, its place in the window, the words, and the items that have them."""

    anchors: np.ndarray
    places: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    first_item: np.ndarray
    items: list[str]


def item_windows(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item number, length and words (filled up with 0) of every window; a shorter item is one window."""
    bounds, hashes = word_hashes(texts, ALPHANUMERIC)
    counts = np.diff(bounds)
    found = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    item = np.repeat(np.arange(len(counts)), found)
    starts = np.repeat(bounds[:-1], found) + np.arange(len(item)) - np.repeat(np.cumsum(found) - found, found)
    sizes = np.minimum(counts[item], size)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    words = padded[starts[:, None] + np.arange(size)]
    words[np.arange(size) >= sizes[:, None]] = 0
    return item, sizes, words


def word_counts(documents: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """How often each of the sorted ``wanted`` words is in the documents; one array for each task comes back."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted) + 1, np.int64)
        for batch in (part for batch in batches for part in in_slices(batch)):
            _, hashes = word_hashes(batch.column(0), ALPHANUMERIC)
            place = np.searchsorted(wanted, hashes)
            place[np.append(wanted, np.uint64(0))[place] != hashes] = len(wanted)
            total += np.bincount(place, minlength=len(total))
        some = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["word", "n"])

    rows = documents.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(wanted), np.int64)
    counts[rows["word"].to_numpy()] = rows["n"].to_numpy()
    return counts


def windows_by_anchor(documents: DataFrame, items: pa.Table, size: int) -> Windows:
    item, sizes, words = item_windows(items["text"].combine_chunks(), size)
    vocabulary = np.unique(words[words > 0])
    counts = np.append(word_counts(documents, vocabulary), np.iinfo(np.int64).max)
    rarity = counts[np.where(words > 0, np.searchsorted(vocabulary, words), len(vocabulary))]
    places = rarity.argmin(axis=1) if len(words) else np.zeros(0, np.int64)
    anchors = words[np.arange(len(words)), places]
    order = np.lexsort((joined(np.append(words.ravel(), np.uint64(0)), np.arange(len(words)) * size, size), anchors))
    item, sizes, words, places, anchors = (x[order] for x in (item, sizes, words, places, anchors))
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]).any(axis=1)
    ids = items["item_id"].cast(pa.string()).to_pylist()
    return Windows(anchors[new], places[new], sizes[new], words[new], np.append(np.flatnonzero(new), len(words)), [ids[k] for k in item])


def marked(windows: Windows, batch: pa.RecordBatch) -> list[pa.Array]:
    """n_words, hit words (one byte for each word, empty if none is hit) and items of each document of a batch."""
    bounds, hashes = word_hashes(batch.column("text"), ALPHANUMERIC)
    first = np.searchsorted(windows.anchors, hashes, "left")
    at = np.flatnonzero(np.append(windows.anchors, np.uint64(0))[first] == hashes)
    counts = np.searchsorted(windows.anchors, hashes[at], "right") - first[at]
    position = np.repeat(at, counts)
    window = np.repeat(first[at], counts) + np.arange(len(position)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = position - windows.places[window]
    row = np.searchsorted(bounds, position, "right") - 1
    size = windows.sizes[window]
    within = (start >= bounds[row]) & (start + size <= bounds[row + 1])
    start, row, size, window = start[within], row[within], size[within], window[within]
    for step in range(windows.words.shape[1]):
        same = (step >= size) | (np.append(hashes, np.uint64(0))[np.minimum(start + step, len(hashes))] == windows.words[window, step])
        start, row, size, window = start[same], row[same], size[same], window[same]
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + size, -1)
    hit = np.cumsum(change[:-1]) > 0
    hits, items = [b""] * len(batch), [[] for _ in range(len(batch))]
    order = np.argsort(row, kind="stable")
    for held in np.split(order, np.flatnonzero(np.diff(row[order])) + 1) if len(order) else ():
        k = row[held[0]]
        hits[k] = hit[bounds[k]:bounds[k + 1]].tobytes()
        items[k] = sorted({windows.items[i] for w in set(window[held].tolist())
                           for i in range(windows.first_item[w], windows.first_item[w + 1]) if windows.items[i] is not None})
    return [pa.array(np.diff(bounds)), pa.array(hits, pa.binary()), pa.array(items, pa.list_(pa.string()))]


def either(left: bytes, right: bytes) -> bytes:
    """Words hit in one pass or another."""
    return (np.frombuffer(left, bool) | np.frombuffer(right, bool)).tobytes() if left and right else left or right


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Adds n_words, hits and item_ids to documents with a ``text``.

    ``hits`` has one byte for each word, 1 inside an occurrence of a benchmark window, and is empty without any;
    ``item_ids`` are the items of (item_id, text) with an occurring window, sorted as text. NULL texts and items have no
    words. Columns with one of the three names are replaced.
    """
    columns = [c for c in documents.columns if c not in ("n_words", "hits", "item_ids")]
    found = documents.select(*columns)
    bytes_held = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, math.ceil(bytes_held / PASS_BYTES))
    for part in range(passes):
        items = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == part).select("item_id", "text").toArrow()
        windows = documents.sparkSession.sparkContext.broadcast(windows_by_anchor(documents, items, size))

        def joined_to(batches: Iterator[pa.RecordBatch], windows=windows, part=part) -> Iterator[pa.RecordBatch]:
            for batch in (rows for batch in batches for rows in in_slices(batch)):
                n_words, hits, items = marked(windows.value, batch)
                if part:
                    hits = pa.array([either(*x) for x in zip(hits.to_pylist(), batch.column("hits").to_pylist(), strict=True)], pa.binary())
                    items = pa.array([sorted({*a, *b}) for a, b in zip(items.to_pylist(), batch.column("item_ids").to_pylist(), strict=True)], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), n_words, hits, items], [*columns, "n_words", "hits", "item_ids"])

        schema = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in columns)
        found = found.mapInArrow(joined_to, f"{schema}, {HITS}")
    return found
