"""Log-probabilities of texts under a word model with deleted interpolation.

The chance of a word after another mixes three estimates: the share of this pair among all pairs with the same first
word, the word's share of all words, and an even share. How far each is trusted depends on how often the first word
occurs: every bucket of such frequencies has its own weights, learned by expectation-maximisation on counts of
documents that were held back from the estimates. The final estimates use these documents too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.blocks import GROUPS, SIGNIFICANT, answered, count_keys, dealt_into_blocks, distinct_counts
from cabmeter.llm.text import MULTIPLIER, mix, word_hashes

#: Stands for the end of a text and, as a context, for its start.
END = np.uint64(0x51ED270B9F2A8D37)
BUCKETS = 40
#: Estimates are grouped by their binary logarithm in steps of 1/GRAIN when the weights are learned.
GRAIN = 4
ROUNDS = 60
OUTSIDE, WEIGHING, COUNTING = range(3)
#: All blocks are told the counts of everything learned; those that set the weights also the counts without them.
ALL_LEARNED, WITHOUT_OWN = range(2)
TOLD = (((WEIGHING, COUNTING),), ((WEIGHING, COUNTING), (COUNTING,)), ((WEIGHING, COUNTING),))


def text_tokens(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of each text's tokens (words, then one end), the tokens, and the token before each."""
    bounds, words = word_hashes(column)
    ends = bounds + np.arange(len(bounds))
    tokens = np.insert(words, bounds[1:], END)
    before = np.concatenate([[END], tokens[:-1]])[:len(tokens)]
    return ends, tokens, before


def token_keys(tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Even keys for tokens and odd ones for pairs."""
    return tokens & SIGNIFICANT, mix(before * np.uint64(MULTIPLIER) + tokens) & SIGNIFICANT | np.uint64(1)


def all_keys(table: pa.Table) -> np.ndarray:
    _, tokens, before = text_tokens(table["text"])
    return np.concatenate(token_keys(tokens, before))


def bucket_of(counts: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else one more than the whole binary logarithm of its count."""
    return np.minimum(np.frexp(counts.astype(float))[1], BUCKETS - 1)


def estimates(documents: pa.Table, answers: pa.Table, entry: int) -> tuple[np.ndarray, ...]:
    """Token bounds, and for each token the counts of the pair, of its first word and of the token."""
    bounds, tokens, before = text_tokens(documents["text"])
    single, pair = token_keys(tokens, before)
    keys, _ = distinct_counts(np.concatenate([single, pair]))
    counts = answered(answers, entry)
    own = counts[np.searchsorted(keys, single)]
    first = np.empty_like(own)
    first[1:] = own[:-1]
    # Every text starts after an end, and the last token of a text is one.
    first[bounds[:-1]] = own[bounds[1] - 1]
    return bounds, counts[np.searchsorted(keys, pair)], first, own


def learned_weights(cells: list[tuple[int, int, int, int]]) -> np.ndarray:
    """Weights of pair, word and even share in each bucket from (bucket, pair cell, word cell, tokens).

    The cells are the logarithms of both estimates against the even share; -1 stands for an estimate of 0.
    """
    weights = np.tile([0.3, 0.6, 0.1], (BUCKETS, 1))
    if cells:
        bucket, pair, word, n = np.array(cells, np.int64).T
        ratio = np.stack([np.where(c < 0, 0, 2.0 ** (c / GRAIN)) for c in (pair, word)] + [np.ones(len(n))], axis=1)
        for _ in range(ROUNDS):
            share = weights[bucket] * ratio
            share *= (n / share.sum(axis=1))[:, None]
            # A few imaginary tokens keep every weight above 0 and fill buckets without held-back tokens.
            total = np.stack([np.bincount(bucket, column, BUCKETS) for column in share.T], axis=1) + [0.3, 0.6, 0.1]
            weights = total / total.sum(axis=1, keepdims=True)
    weights[0] = np.array([0, weights[0, 1], weights[0, 2]]) / weights[0, 1:].sum()
    return weights


def score_texts(documents: DataFrame, learns: Column) -> DataFrame:
    """One row for each document of (doc_id, text) with its log10-probability and that of a plain word model.

    The models learn from the documents where ``learns`` holds. Columns: doc_id, learns, n_tokens (words and one end),
    n_known (tokens that occur in what was learned), train_tokens, base_score (each token's share with 0.1 added to
    every count) and score. A NULL text counts as empty; with nothing to learn from, all tokens are unknown.
    """
    learns = F.coalesce(learns, F.lit(False))
    group = F.when(~learns, OUTSIDE).when(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(10)) == 0, WEIGHING).otherwise(COUNTING)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), learns.alias("learns"))
    blocks, n_blocks = dealt_into_blocks(texts, group)
    answers = count_keys(blocks.select("block", "text"), n_blocks, all_keys, TOLD, "text-model-counts")
    distinct, total = answers.where("block = -1").agg(F.coalesce(F.sum("distinct"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    answers = answers.select("block", "range", "counts")
    even_share = 1 / (distinct + 1)

    def cells(left: pa.Table, right: pa.Table) -> pa.Table:
        _, pair, first, own = estimates(left, right, WITHOUT_OWN)
        grain = lambda share: np.where(share > 0, np.maximum(0, np.rint(GRAIN * np.log2(np.maximum(share, 1e-300) / even_share))), -1).astype(np.int64)
        codes, n = distinct_counts((bucket_of(first) << 40) + ((grain(pair / np.maximum(first, 1)) + 1) << 20) + grain(own / max(total, 1)) + 1)
        return pa.table({"code": codes, "n": n})

    held_back = F.col("block") % GROUPS == WEIGHING
    by_cell = (
        blocks.where(held_back).select("block", "text").groupBy("block")
        .cogroup(answers.where(held_back).groupBy("block")).applyInArrow(cells, "code long, n long")
        .groupBy("code").agg(F.sum("n").alias("n")).collect()
    )
    weights = learned_weights([(r.code >> 40, (r.code >> 20 & 0xFFFFF) - 1, (r.code & 0xFFFFF) - 1, r.n) for r in by_cell])

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        bounds, pair, first, own = estimates(left, right, ALL_LEARNED)
        trust = weights[bucket_of(first)]
        chance = trust[:, 0] * pair / np.maximum(first, 1) + trust[:, 1] * own / max(total, 1) + trust[:, 2] * even_share
        base = np.log10((own + 0.1) / (total + 0.1 * (distinct + 1)))
        by_text = lambda values: np.add.reduceat(values, bounds[:-1])
        return pa.table({
            "doc_id": left["doc_id"], "learns": left["learns"], "n_tokens": np.diff(bounds), "n_known": by_text((own > 0).astype(np.int64)),
            "train_tokens": np.full(len(bounds) - 1, total, np.int64), "base_score": by_text(base), "score": by_text(np.log10(chance))})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, learns boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(answers.where("block >= 0").groupBy("block")).applyInArrow(scored, schema)
