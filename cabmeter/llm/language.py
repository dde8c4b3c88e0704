"""Language identification with character models under interpolated Kneser-Ney smoothing, one for each language.

Texts become streams of lower-case letters in which anything else is a single gap. A letter is one UTF-16 unit, or two
for the rare ones beyond the first 65,536 characters, so four letters fit into one number in any script. Each model is kept as sorted arrays
of hashed n-grams with the log-probability under every language, so one search serves all of them. The language with the
lowest cross-entropy for each character wins; a text is rejected if even that is higher than held-back texts of this
language ever need.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.samples import class_sample

UNDETERMINED = "und"
DISCOUNT = 0.75
#: Characters that count towards the confidence of a prediction.
FULL_CONFIDENCE = 40
#: Share of held-back texts that sets the limit of rejection; the others may be labelled wrongly.
MOSTLY_CLEAN = 0.97
#: Least deviation between the entropies of whole texts, in nats a character: topic and style move them at any length.
LEAST_DIFFERENCE = 0.04
#: Characters that are scored together.
TOGETHER = 1 << 18
#: Longest n-gram of UTF-16 units that fits into 64 bits.
LONGEST_GRAM = 4
HIGH_SURROGATES = 0xD800 >> 10


@dataclass
class Order:
    """Sorted n-grams and contexts, with a column for each language."""

    grams: np.ndarray
    log_probability: np.ndarray
    contexts: np.ndarray
    log_backoff: np.ndarray


@dataclass
class Model:
    languages: list[str]
    alphabet: np.ndarray
    letters: int
    orders: list[Order]
    mean: np.ndarray
    spread: np.ndarray
    difference: np.ndarray
    allowed: np.ndarray

    def deviation(self, language: int | np.ndarray, length: np.ndarray) -> np.ndarray:
        """Of a text's entropy in its language: chance shrinks with the length, the difference between texts stays."""
        return np.sqrt(self.difference[language] ** 2 + self.spread[language] ** 2 / np.maximum(length, 1))


def characters(texts: list[str], alphabet: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Letter numbers of all texts, each after ``order - 1`` gaps, and where each text starts and ends in them."""
    pad = "\n" * (order - 1)
    lowered = [text.lower().encode("utf-16-le", "replace") for text in texts]
    gap = pad.encode("utf-16-le")
    units = np.frombuffer(gap + gap.join(lowered), np.uint16)
    ends = np.cumsum([len(text) // 2 + order - 1 for text in lowered])
    starts = ends - [len(text) // 2 for text in lowered]
    ids = alphabet[units]
    pairs = np.flatnonzero(units >> 10 == HIGH_SURROGATES)
    rare = units[np.stack([pairs, pairs + 1], axis=1)].tobytes().decode("utf-16-le")
    silent = pairs[np.array([not char.isalpha() for char in rare], bool)]
    ids[silent] = ids[silent + 1] = 0
    keep = ids > 0
    keep[1:] |= keep[:-1]
    for k in range(1, order):
        keep[starts - k] = True
    place = np.zeros(len(keep) + 1, np.int64)
    np.cumsum(keep, out=place[1:])
    return ids[keep].astype(np.uint64), np.stack([place[starts], place[ends]])


def grams_of(ids: np.ndarray, order: int, letters: int) -> np.ndarray:
    """The n-gram that ends at each character from ``order - 1`` on, as one number."""
    keys = np.zeros(max(0, len(ids) - order + 1), np.uint64)
    for k in range(order):
        keys = keys * letters + ids[k:k + len(keys)]
    return keys


def found_at(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    places = np.minimum(np.searchsorted(table, keys), max(0, len(table) - 1))
    return places, table[places] == keys if len(table) else np.zeros(len(keys), bool)


def language_orders(ids: np.ndarray, inside: np.ndarray, top: int, letters: int) -> list[tuple]:
    """For each order: n-grams, discounted shares, contexts and the share left to the order below."""
    out, grams = [], grams_of(ids, top, letters)[inside[top - 1:]]
    keys, counts = np.unique(grams, return_counts=True)
    for order in range(top, 0, -1):
        contexts, where = np.unique(keys // letters, return_inverse=True)
        total = np.bincount(where, counts)
        kinds = np.bincount(where)
        out.append((keys, (counts - DISCOUNT) / total[where], contexts, DISCOUNT * kinds / total))
        keys, counts = np.unique(keys % letters ** (order - 1), return_counts=True)
    return out[::-1]


def probability(orders: list[tuple], order: int, keys: np.ndarray, letters: int) -> np.ndarray:
    if order == 0:
        return np.full(len(keys), 1 / letters)
    grams, share, contexts, rest = orders[order - 1]
    lower = probability(orders, order - 1, keys % letters ** (order - 1), letters)
    place, known = found_at(grams, keys)
    at, seen = found_at(contexts, keys // letters)
    return np.where(known, share[place], 0) + np.where(seen, rest[at], 1) * lower


def text_difference(off: np.ndarray, length: np.ndarray, spread: float) -> float:
    """Deviation between whole texts beyond chance, from how far their entropies are off the mean.

    It is a median weighted by length, so that long texts decide and a few wrong labels don't.
    """
    # The median of a squared normal deviate is 0.455 times its variance.
    beyond = off ** 2 / 0.455 - spread ** 2 / length
    order = np.argsort(beyond)
    middle = np.searchsorted(np.cumsum(length[order]), length.sum() / 2)
    return max(LEAST_DIFFERENCE, float(np.sqrt(max(0.0, beyond[order[middle]]))))


def fit_languages(sample: pd.DataFrame, order: int = 4) -> Model:
    """Counts n-grams on three of four texts of each language and calibrates rejection on the others."""
    if not 1 <= order <= LONGEST_GRAM:
        raise ValueError(f"order must lie between 1 and {LONGEST_GRAM}, not {order}")
    texts = {lang: group["text"].tolist() for lang, group in sample.groupby("lang", sort=True)}
    seen = "".join({char for group in texts.values() for text in group for char in text.lower() if char.isalpha()})
    used = np.unique(np.frombuffer(seen.encode("utf-16-le"), np.uint16))
    # Far fewer than 65,536 units belong to letters, so there is always room for the gap and for letters not seen.
    letters = len(used) + 2
    alphabet = np.zeros(0x10000, np.uint16)
    alphabet[[unit for unit in range(0x10000) if 0xD800 <= unit < 0xE000 or chr(unit).isalpha()]] = letters - 1
    alphabet[used] = np.arange(1, len(used) + 1)
    each = []
    for group in texts.values():
        ids, (starts, ends) = characters([t for k, t in enumerate(group) if k % 4 or len(group) < 4], alphabet, order)
        steps = np.zeros(len(ids) + 1, np.int64)
        np.add.at(steps, starts, 1)
        np.add.at(steps, ends, -1)
        each.append(language_orders(ids, np.cumsum(steps[:-1]) > 0, order, letters))
    orders = []
    for n in range(1, order + 1 if each else 1):
        grams = np.unique(np.concatenate([orders_of[n - 1][0] for orders_of in each]))
        contexts = np.unique(np.concatenate([orders_of[n - 1][2] for orders_of in each]))
        backoff = np.ones((len(contexts), len(each)))
        for column, orders_of in enumerate(each):
            place, seen = found_at(orders_of[n - 1][2], contexts)
            backoff[seen, column] = orders_of[n - 1][3][place[seen]]
        chance = np.stack([probability(orders_of, n, grams, letters) for orders_of in each], axis=1)
        orders.append(Order(grams, np.log(chance).astype(np.float32), contexts, np.log(backoff).astype(np.float32)))
    model = Model(list(texts), alphabet, letters, orders, *np.zeros((4, len(texts))))
    for column, group in enumerate(texts.values()):
        total, squares, length = text_sums(model, [t for k, t in enumerate(group) if k % 4 == 0], with_squares=True)
        total, squares, length = (x[length > 0] for x in (total[:, column], squares[:, column], length))
        if len(length):
            model.mean[column] = -total.sum() / length.sum()
            model.spread[column] = np.sqrt(max(squares.sum() / length.sum() - model.mean[column] ** 2, 1e-6))
            off = -total / length - model.mean[column]
            model.difference[column] = text_difference(off, length, model.spread[column])
            model.allowed[column] = max(6.0, 3 * np.quantile(off / model.deviation(column, length), MOSTLY_CLEAN))
    return model


def log_probabilities(model: Model, keys: np.ndarray, order: int) -> np.ndarray:
    """Of each n-gram's last character after the others, for all languages."""
    if order == 0:
        return np.full((len(keys), len(model.languages)), -np.log(model.letters), np.float32)
    table = model.orders[order - 1]
    place, known = found_at(table.grams, keys)
    out = table.log_probability[place]
    missing = np.flatnonzero(~known)
    if len(missing):
        lower = log_probabilities(model, keys[missing] % model.letters ** (order - 1), order - 1)
        at, seen = found_at(table.contexts, keys[missing] // model.letters)
        out[missing] = lower + np.where(seen[:, None], table.log_backoff[at], 0)
    return out


def text_sums(model: Model, texts: list[str], with_squares: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of the log-probabilities and of their squares by text and language, and characters by text."""
    order = len(model.orders)
    shape = (len(texts), len(model.languages))
    total, squares, length = np.zeros(shape), np.zeros(shape), np.zeros(len(texts), np.int64)
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= TOGETHER):
            size += len(texts[last])
            last += 1
        ids, (starts, ends) = characters(texts[first:last], model.alphabet, order)
        # A longer text than those scored together comes in pieces, each after the last letters of the one before.
        for piece in range(0, len(ids) - order + 1, TOGETHER):
            logs = log_probabilities(model, grams_of(ids[piece:piece + TOGETHER + order - 1], order, model.letters), order)
            # The gaps before each text are summed apart from it.
            bounds = np.clip(np.stack([starts, ends], axis=1) - (order - 1) - piece, 0, len(logs))
            within = np.flatnonzero(bounds[:, 1] > bounds[:, 0])
            if len(within):
                logs = np.append(logs, np.zeros((1, shape[1]), np.float32), axis=0)
                for column, own in enumerate(logs.T.astype(np.float64)):
                    total[first + within, column] += np.add.reduceat(own, bounds[within].ravel())[::2]
                    if with_squares:
                        squares[first + within, column] += np.add.reduceat(own ** 2, bounds[within].ravel())[::2]
        filled = np.flatnonzero(ends > starts)
        rows = first + filled
        if len(filled):
            letters = np.concatenate([[0], np.cumsum(ids > 0)])
            length[rows] = np.where(letters[ends[filled]] > letters[starts[filled]], ends[filled] - starts[filled], 0)
        first = last
    return total, squares, length


def predicted(model: Model, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, confidence from 0 to 1, and whether the text is accepted as one of this language."""
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
    total, _, length = text_sums(model, texts)
    entropy = -total / np.maximum(length, 1)[:, None]
    best = entropy.argmin(axis=1)
    lowest = entropy[np.arange(len(texts)), best]
    chance = np.exp((lowest[:, None] - entropy) * np.minimum(length, FULL_CONFIDENCE)[:, None])
    limit = model.mean[best] + model.allowed[best] * model.deviation(best, length)
    some = length > 0
    return ([model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, some, strict=True)],
            np.where(some, 1 / chance.sum(axis=1), 0.0), some & (lowest <= limit))


def identify_language(documents: DataFrame, labelled: DataFrame, per_language: int = 500, longest: int = 20_000,
                      order: int = 4) -> DataFrame:
    """Adds lang_pred, score and accepted to documents with a ``text``.

    ``labelled`` (doc_id, text, lang) teaches the languages: a sample of about ``per_language`` texts of each, with
    excerpts of about ``longest`` bytes of longer ones, for models of at most four letters in a row. A text that is NULL or has no letter is ``und`` with score 0 and isn't accepted; so
    is every text if nothing is labelled.
    """
    model = fit_languages(class_sample(labelled, "lang", per_language, longest, whole_first=False), order)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def judged(texts: pd.Series) -> pd.DataFrame:
        names, score, accepted = predicted(shared.value, texts.fillna("").tolist())
        return pd.DataFrame({"lang_pred": names, "score": score, "accepted": accepted})

    return documents.withColumn("judged", judged("text")).select(
        *[documents[c] for c in documents.columns if c not in ("lang_pred", "score", "accepted")], "judged.*")
