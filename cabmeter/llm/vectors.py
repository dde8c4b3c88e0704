"""Exact top-k search by inner product: columnar branch-and-bound over integer vectors.

Vectors lie in columns, one dimension after another. A query adds up the products of one block of dimensions at a time
and keeps only the candidates that can still reach its k best: what is missing is at most the product of the lengths
of the two remaining parts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score long"
BLOCK_DIMENSIONS = 8


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; NULL for a vector that is NULL or holds a NULL or non-finite component."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x * scale).cast("long")))


def matrix(column: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """One row for each dimension; vectors shorter than ``dimensions`` are filled up with 0."""
    out = np.zeros((dimensions, len(column)))
    for place, vector in enumerate(column.to_numpy(zero_copy_only=False)):
        out[:len(vector), place] = vector
    return out


def best_of_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k best candidates of one block for each query of another, ties to the smaller id."""
    found: list[tuple[int, int, int]] = []
    if queries.num_rows and candidates.num_rows:
        lengths = [len(v) for t in (queries, candidates) for v in t["whole"].to_numpy(zero_copy_only=False)]
        asked, held = matrix(queries["whole"], max(lengths)), matrix(candidates["whole"], max(lengths))
        ids = candidates["vec_id"].to_numpy()
        by_id = np.argsort(ids, kind="stable")
        ids, held = ids[by_id], np.ascontiguousarray(held[:, by_id])
        starts = range(0, len(held), BLOCK_DIMENSIONS)
        left = [np.sqrt((held[start:] ** 2).sum(axis=0)) for start in [*starts, len(held)]]
        for query, own in zip(asked.T, queries["vec_id"].to_pylist(), strict=True):
            alive = np.flatnonzero(ids != own)
            score = np.zeros(len(alive))
            for block, start in enumerate(starts):
                end = start + BLOCK_DIMENSIONS
                part = held[start:end] if len(alive) == held.shape[1] else held[start:end, alive]
                score += query[start:end] @ part
                if len(alive) > k:
                    open_mass = left[block + 1][alive] * math.sqrt((query[end:] ** 2).sum()) * (1 + 1e-9) + 1e-6
                    floor = np.partition(score - open_mass, len(alive) - k)[len(alive) - k]
                    kept = score + open_mass >= floor
                    alive, score = alive[kept], score[kept]
            top = np.lexsort((ids[alive], -score))[:k]
            found += [(own, int(ids[alive[place]]), int(score[place])) for place in top]
    columns = list(zip(*found, strict=True)) or [[], [], []]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, block_rows: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query with all other vectors.

    ``vectors`` has vec_id and an integer array ``whole``; rows with a NULL in either take no part. A repeated query is
    searched once, with its smallest vector; a repeated candidate counts once for each repeat. An empty table gives no
    rows. Scores are exact up to 2^53. Blocks of queries meet blocks of candidates, so no task holds more than two blocks.
    """
    usable = vectors.where("vec_id is not null and whole is not null").select("vec_id", "whole", is_query.alias("asks"))
    sizes = usable.agg(F.count("*"), F.count_if("asks")).first()
    columns, rows = (max(1, math.ceil(n / block_rows)) for n in sizes)
    spread = F.xxhash64("vec_id", F.lit(1))
    block = lambda n: F.pmod(spread, F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = usable.select("vec_id", "whole", block(columns).alias("held"), every(rows).alias("asked"))
    queries = usable.where("asks").groupBy("vec_id").agg(F.min("whole").alias("whole")).select("vec_id", "whole", block(rows).alias("asked"), every(columns).alias("held"))
    found = (
        queries.groupBy("held", "asked").cogroup(candidates.groupBy("held", "asked"))
        .applyInArrow(lambda left, right: best_of_block(left, right, k), FOUND)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
