"""Draws the documents that are most like a target set: weights from hashed n-grams, then an exact top share.

Every run of one to three words falls into a bucket by its checksum. A bucket's gain says how much commoner it is in the
target than in the documents, and a document's weight is the sum of its gains. Noise from a hash of the id turns taking
the highest scores into drawing without replacement by weight.

The lowest score that still wins is found without sorting the documents. Each partition names the median of its keys
that are still open; the median of these medians, weighted by how many keys stand behind each, leaves at least a quarter
of all open keys on either side, so one side can go in every round. Only the winners are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.checksums import run_checksums
from cabmeter.llm.storage import stored
from cabmeter.llm.text import ALPHANUMERIC, in_slices

LONGEST_RUN = 3
#: So few open keys are sorted at once instead of going on with medians.
FEW_KEYS = 10_000
LAST_ID = np.iinfo(np.int64).max


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for rows in (rows for batch in batches for rows in in_slices(batch)):
            for _, _, runs in run_checksums(rows.column("text"), ALPHANUMERIC, LONGEST_RUN):
                total += np.bincount(runs % np.uint32(buckets), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def bucket_gains(documents: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """A thousand times the log of how much commoner each bucket is in the target, rounded down."""
    ours, theirs = bucket_counts(documents, buckets).tolist(), bucket_counts(target, buckets).tolist()
    all_ours, all_theirs = float(sum(ours) + buckets), float(sum(theirs) + buckets)
    return np.array([math.floor(1000 * math.log((t + 1) * all_ours / ((s + 1) * all_theirs))) for s, t in zip(ours, theirs, strict=True)], np.int64)


def with_weights(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows in in_slices(batch)):
            words, features, weight = np.zeros((3, len(rows)), np.int64)
            for length, row, runs in run_checksums(rows.column("text"), ALPHANUMERIC, LONGEST_RUN):
                gained = np.concatenate([[0], np.cumsum(gains[runs % np.uint32(len(gains))])])
                ends = np.searchsorted(row, np.arange(len(rows) + 1))
                features += np.diff(ends)
                words += np.diff(ends) if length == 1 else 0
                weight += np.diff(gained[ends])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(words), pa.array(features), pa.array(weight)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return documents.select("doc_id", "text").mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """A thousand times a Gumbel number from a hash of the id, rounded down; a NULL id counts as no text."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(hashed, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(share)))


def in_order(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Places of the keys, best first: high scores, then small ids."""
    return np.lexsort((ids, -scores))


def partition_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [(batch.column("score").to_numpy(), batch.column("id").to_numpy()) for batch in batches]
    if n := sum(len(scores) for scores, _ in parts):
        scores, ids = (np.concatenate(side) for side in zip(*parts, strict=True))
        middle = in_order(scores, ids)[n // 2]
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([scores[middle]]), pa.array([ids[middle]])], ["n", "score", "id"])


def cutoff_key(keys: DataFrame, wanted: int) -> tuple[int, int]:
    """The key (score, id) of rank ``wanted`` among all, best first. A partition's keys must fit its task."""
    while True:
        medians = keys.mapInArrow(partition_medians, "n long, score long, id long").toArrow()
        n, scores, ids = (medians[c].to_numpy() for c in ("n", "score", "id"))
        if n.sum() <= FEW_KEYS:
            few = keys.toArrow()
            scores, ids = few["score"].to_numpy(), few["id"].to_numpy()
            last = in_order(scores, ids)[wanted - 1]
            return int(scores[last]), int(ids[last])
        order = in_order(scores, ids)
        middle = order[np.searchsorted(np.cumsum(n[order]), n.sum() / 2)]
        score, key_id = int(scores[middle]), int(ids[middle])
        better = (F.col("score") > score) | ((F.col("score") == score) & (F.col("id") < key_id))
        equal = (F.col("score") == score) & (F.col("id") == key_id)
        n_better, n_equal = keys.agg(F.count_if(better), F.count_if(equal)).first()
        if n_better < wanted <= n_better + n_equal:
            return score, key_id
        if wanted <= n_better:
            keys = keys.where(better)
        else:
            keys, wanted = keys.where(~better & ~equal), wanted - n_better - n_equal


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Adds the place of each row in ``order``, from 1 on: sorted in ranges, each of which starts where the one before ends."""
    placed = stored(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "resampling-winners")
    part = F.shiftright("_at", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    starts = np.concatenate([[0], np.cumsum([row[1] for row in sizes])])
    before = rows.sparkSession.createDataFrame([(row[0], int(start)) for row, start in zip(sizes, starts[:-1], strict=True)], "part long, before long")
    within = F.col("_at") - F.shiftleft("part", 33)
    return placed.withColumn("part", part).join(F.broadcast(before), "part").withColumn(name, F.col("before") + within + 1).drop("part", "before", "_at")


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for each row of (doc_id, text): ``percent`` of those with enough words are drawn.

    ``rank`` counts the drawn rows from the highest score on, ties to the smaller doc_id; it is NULL for all others. NULL
    and empty texts have no features and weight 0. Repeated rows stand for themselves, and of rows that tie for the last
    place as many are drawn as there is room. A NULL doc_id comes last among ties. Without a target text only the
    documents' own counts decide.
    """
    scored = with_weights(documents, bucket_gains(documents, target, buckets)).withColumn("score", F.col("weight") + noise(seed))
    scored = stored(scored, "resampling-scores")
    able = F.col("n_words") >= least_words
    wanted = scored.where(able).count() * percent // 100
    public = ["doc_id", "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select(*public, undrawn)
    key_id = F.coalesce("doc_id", F.lit(int(LAST_ID)))
    score, last = cutoff_key(scored.where(able).select("score", key_id.alias("id")), wanted)
    wins = able & ((F.col("score") > score) | ((F.col("score") == score) & (key_id <= last)))
    winners = numbered(scored.where(wins).select(*public), [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    drawn = winners.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return drawn.union(scored.where(~wins).select(*public, undrawn))
