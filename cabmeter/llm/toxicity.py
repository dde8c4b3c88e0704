"""Toxic spans from a linear-chain conditional random field over words.

Only whole documents are labelled. A word counts as labelled toxic where it stands in a toxic document and is tied to
such documents far beyond chance; the field learns from these tags what each word and each change between clean and
toxic runs adds. Its forward-backward marginals give the chance that a word is toxic; the highest one is the
document's score, and words above one half are the spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.samples import class_sample
from cabmeter.llm.text import ALPHANUMERIC, in_slices, shingles, utf8, word_hashes

#: A word is tied to toxic documents if it is in this share of them, and so much likelier there than in clean ones.
LEAST_SHARE, LEAST_RATIO, LEAST_DOCUMENTS = 0.01, 8.0, 3
STEPS, RATE, SHRINK = 100, 0.3, 1e-4
#: Weights stay within this, so that odds neither vanish nor overflow.
MOST = 12.0


@dataclass
class Field:
    """Sorted word hashes with their weights, the weight of all other words, and log-weights of the four changes."""

    words: np.ndarray
    weights: np.ndarray
    other: float
    changes: np.ndarray


def by_position(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest text first: starts, lengths, and how many texts reach each position."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    reach = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    return bounds[:-1][order], lengths, reach


def odds(bounds: np.ndarray, lifts: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of toxic against clean at each word, from the words up to it and from those after it."""
    (cc, ct), (tc, tt) = np.exp(changes)
    starts, lengths, reach = by_position(bounds)
    forward, backward = np.empty(len(lifts)), np.ones(len(lifts))
    state = np.zeros(len(starts))
    for step, n in enumerate(reach):
        at = starts[:n] + step
        state = lifts[at] * ((ct + tt * state[:n]) / (cc + tc * state[:n]) if step else 1.0)
        forward[at] = state
    state = np.ones(len(starts))
    for step in range(len(reach) - 2, -1, -1):
        n = reach[step + 1]
        at = starts[:n] + step
        after = lifts[at + 1] * backward[at + 1]
        backward[at] = (tc + tt * after) / (cc + ct * after)
    return forward, backward


def fit_field(sample: pd.DataFrame) -> Field:
    """Tags words of a sample of (text, toxic) and climbs the likelihood of the tags."""
    column = pa.array(sample["text"], pa.string())
    label = sample["toxic"].to_numpy() == 1
    # Near copies would tie chance words to their label: a text is left out if its lowest shingles were seen before.
    ends, runs = shingles(column, 5)
    seen, kept = set(), np.zeros(len(label), bool)
    for row in range(len(label)):
        lowest = set(np.sort(runs[ends[row]:ends[row + 1]])[:4].tolist())
        kept[row] = bool(lowest) and not lowest & seen
        seen |= lowest
    column, label = column.filter(pa.array(kept)), label[kept]
    bounds, words = word_hashes(column, ALPHANUMERIC)
    row = np.repeat(np.arange(len(label)), np.diff(bounds))
    pairs = pd.DataFrame({"word": words, "row": row}).drop_duplicates()
    pairs["toxic"] = label[pairs["row"]]
    held = pairs.groupby("word")["toxic"].agg(["sum", "size"])
    toxic, clean = held["sum"].to_numpy(), (held["size"] - held["sum"]).to_numpy()
    n_toxic, n_clean = max(1, label.sum()), max(1, (~label).sum())
    ratio = ((toxic + 0.5) / n_toxic) / ((clean + 0.5) / n_clean)
    tied = held.index[(toxic >= np.maximum(LEAST_DOCUMENTS, LEAST_SHARE * n_toxic)) & (ratio >= LEAST_RATIO)].to_numpy(np.uint64)
    common = held.index[held["size"] >= max(LEAST_DOCUMENTS, LEAST_SHARE * len(label))].to_numpy(np.uint64)
    vocabulary = np.unique(np.concatenate([tied, common]))
    tags = np.isin(words, tied) & label[row]

    place = np.searchsorted(vocabulary, words)
    place[(place == len(vocabulary)) | (np.append(vocabulary, np.uint64(0))[place] != words)] = len(vocabulary)
    weights = np.zeros(len(vocabulary) + 5)
    weights[len(vocabulary)] = -2.0
    inner = np.ones(len(words), bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    now = np.flatnonzero(inner)
    gain = np.zeros(len(weights))
    for _ in range(STEPS if len(words) else 0):
        changes = weights[-4:].reshape(2, 2)
        lifts = np.exp(np.clip(weights[place], -MOST, MOST))
        forward, backward = odds(bounds, lifts, changes)
        toxic = forward * backward
        marginal = toxic / (1 + toxic)
        slope = np.zeros(len(weights))
        slope[:-4] = np.bincount(place, tags - marginal, len(weights) - 4)
        before, after = forward[now - 1], lifts[now] * backward[now]
        joint = np.exp(changes)[:, :, None] * np.stack([np.ones(len(now)), before])[:, None] * np.stack([np.ones(len(now)), after])[None]
        joint /= joint.sum(axis=(0, 1))
        seen_changes = np.bincount(tags[now - 1] * 2 + tags[now], minlength=4)
        slope[-4:] = seen_changes - joint.sum(axis=2).ravel()
        slope -= SHRINK * len(label) * weights
        gain += slope ** 2
        weights = np.clip(weights + RATE * slope / np.sqrt(gain + 1e-9), -MOST, MOST)
    return Field(vocabulary, weights[:-5], float(weights[-5]), weights[-4:].reshape(2, 2))


def marginals(field: Field, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of each text's words and the chance that each word is toxic."""
    bounds, words = word_hashes(texts, ALPHANUMERIC)
    table = np.append(field.words, np.uint64(0))
    place = np.searchsorted(field.words, words)
    weight = np.where(table[place] == words, np.append(field.weights, field.other)[place], field.other)
    forward, backward = odds(bounds, np.exp(np.clip(weight, -MOST, MOST)), field.changes)
    toxic = forward * backward
    return bounds, toxic / (1 + toxic)


def toxic_spans(texts: pa.Array, bounds: np.ndarray, chance: np.ndarray) -> list[list[dict]]:
    """Runs of toxic words as code points, end exclusive."""
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    toxic = chance > 0.5
    for row in np.unique(np.searchsorted(bounds, np.flatnonzero(toxic), "right") - 1):
        text = texts[int(row)].as_py()
        offsets, data = utf8(pa.array([text]))
        word = np.concatenate([[False], ALPHANUMERIC[data], [False]])
        starts, ends = np.flatnonzero(word[1:] & ~word[:-1]), np.flatnonzero(word[:-1] & ~word[1:])
        point = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        flags = np.concatenate([[False], toxic[bounds[row]:bounds[row + 1]], [False]])
        opens, closes = np.flatnonzero(flags[1:] & ~flags[:-1]), np.flatnonzero(flags[:-1] & ~flags[1:]) - 1
        out[row] = [{"start": int(point[starts[a]]), "end": int(point[ends[b]])} for a, b in zip(opens, closes, strict=True)]
    return out


def score_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 800, longest: int = 10_000) -> DataFrame:
    """Adds score (0 to 1) and toxic_spans to documents with a ``text``.

    ``labels`` (doc_id, toxic) teach: a sample of about ``per_class`` documents of each label, with excerpts of
    longer ones than ``longest`` bytes where others are too few; a document with several labels counts as toxic if one says so. Empty and NULL texts have score 0
    and no spans.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = class_sample(known, "toxic", per_class, longest, documents)
    shared = documents.sparkSession.sparkContext.broadcast(fit_field(sample))

    @F.pandas_udf("score double, toxic_spans array<struct<start: int, end: int>>")
    def judged(texts: pd.Series) -> pd.DataFrame:
        scores, spans = [], []
        for column in in_slices(pa.array(texts, pa.string(), from_pandas=True)):
            bounds, chance = marginals(shared.value, column)
            filled = np.flatnonzero(np.diff(bounds))
            score = np.zeros(len(column))
            if len(filled):
                score[filled] = np.maximum.reduceat(chance, bounds[filled])
            scores += score.tolist()
            spans += toxic_spans(column, bounds, chance)
        return pd.DataFrame({"score": pd.Series(scores, dtype=float), "toxic_spans": pd.Series(spans, dtype=object)})

    return documents.withColumn("judged", judged("text")).select(
        *[documents[c] for c in documents.columns if c not in ("score", "toxic_spans")], "judged.*")
