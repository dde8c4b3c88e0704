"""Corpus-wide counts of hashed keys, brought back to the documents that hold them.

Documents are dealt into blocks of bounded size. Each block asks for its distinct keys, one request for each range of
hashes; the task of a range adds up what all blocks know and answers every block with the totals, in the order of its
keys. A key that most documents share is one entry for each block, and no count ever passes the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.storage import stored

BLOCK_BYTES = 4 << 20
#: Keys are compared by these bits, which is enough to tell them apart; the others are left to the caller's marks.
SIGNIFICANT = ~np.uint64(0xFF)
#: Blocks of group g have numbers that leave g when divided by this.
GROUPS = 3


def packed(values: np.ndarray) -> bytes:
    """Eight-byte integers by byte place, so that alike high bytes lie together and compress."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes | None, dtype: type) -> np.ndarray:
    return np.frombuffer(data or b"", np.uint8).reshape(8, -1).T.copy().view(dtype).ravel()


def dealt_into_blocks(documents: DataFrame, group: Column | None = None) -> tuple[DataFrame, int]:
    """Adds ``block`` and says how many blocks there are for each group."""
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = max(1, math.ceil(size / BLOCK_BYTES))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)) * GROUPS
    return documents.withColumn("block", place + (group if group is not None else F.lit(0))), n


def distinct_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))


def count_keys(blocks: DataFrame, ranges: int, keys_of: Callable[[pa.Table], np.ndarray], wanted: tuple[tuple[tuple[int, ...], ...], ...],
               job: str) -> DataFrame:
    """(block, range, counts, distinct, total) with the totals of each block's distinct keys in ascending order.

    ``wanted`` says by group what its blocks are told: each entry of ``counts`` sums over some groups. The rows with block -1 have, by range, the number of distinct
    even keys outside group 0 and the sum of their counts.
    """
    width = (1 << 64) // ranges + 1
    borders = np.array([k * width for k in range(1, ranges)], np.uint64)

    def ask(table: pa.Table) -> pa.Table:
        keys, counts = distinct_counts(keys_of(table))
        block = table["block"][0].as_py()
        parts = list(zip(np.split(keys, cuts := np.searchsorted(keys, borders)), np.split(counts, cuts), strict=True))
        filled = [k for k, (part, _) in enumerate(parts) if len(part)]
        return pa.table({
            "range": pa.array(filled, pa.int32()), "block": pa.array([block] * len(filled), pa.int64()),
            "keys": pa.array([packed(parts[k][0]) for k in filled], pa.binary()),
            "counts": pa.array([packed(parts[k][1]) for k in filled], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        blocks, place = table["block"].to_pylist(), table["range"][0].as_py()
        asked = [unpacked(x.as_py(), np.uint64) for x in table["keys"]]
        keys = distinct_counts(np.concatenate(asked))[0]
        totals = np.zeros((GROUPS, len(keys)), np.int64)
        places = [np.searchsorted(keys, own) for own in asked]
        for block, at, counts in zip(blocks, places, table["counts"], strict=True):
            totals[block % GROUPS, at] += unpacked(counts.as_py(), np.int64)
        even = (keys & np.uint64(1) == 0) & (totals[1:].sum(axis=0) > 0)
        return pa.table({
            "block": pa.array([*blocks, -1], pa.int64()), "range": pa.array([place] * (len(blocks) + 1), pa.int32()),
            "counts": pa.array(
                [[packed(totals[list(groups)][:, at].sum(axis=0)) for groups in wanted[block % GROUPS]] for block, at in zip(blocks, places, strict=True)] + [None],
                pa.list_(pa.binary())),
            "distinct": pa.array([0] * len(blocks) + [int(even.sum())], pa.int64()),
            "total": pa.array([0] * len(blocks) + [int(totals[1:, even].sum())], pa.int64())})

    asked = blocks.groupBy("block").applyInArrow(ask, "range int, block long, keys binary, counts binary")
    return stored(asked.groupBy("range").applyInArrow(
        answer, "block long, range int, counts array<binary>, distinct long, total long"), job)


def answered(answers: pa.Table, entry: int) -> np.ndarray:
    """One entry of what a block is told about its distinct keys."""
    rows = answers.select(["range", "counts"]).sort_by("range")["counts"].to_pylist()
    return np.concatenate([unpacked(row[entry], np.int64) for row in rows]) if rows else np.zeros(0, np.int64)
