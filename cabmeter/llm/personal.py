"""Personal data: patterns with a fixed definition, and further spans from a semi-Markov conditional random field.

The field cuts the words around digits and ``@`` into segments and gives each a kind or none. It scores whole segments
(how many digits, which signs, whether the card checksum holds), so boundaries and kinds are chosen together, by dynamic
programming over segments of at most MOST_WORDS words. It learns from the spans of the patterns; what it finds beside
them is added, and theirs always stay.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.samples import class_sample

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, fixed: boolean>>"
MOST_WORDS = 5

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
#: The look-behind only keeps a search from starting inside a run of digits, where no match can start anyway.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Words with a digit or ``@``, and what stands between them, up to the next word without.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
REGION = re.compile(r"[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*(?:[\x20\x09-\x0D]+[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*)*")

Span = tuple[str, int, int]


def digits_of(text: str) -> str:
    return "".join(DIGIT.findall(text))


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in text.split("."))


def emails(text: str) -> Iterator[Span]:
    """Matches from each ``@`` outwards, which finds what a left-to-right search finds, in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def fixed_spans(text: str) -> list[Span]:
    """Spans of the patterns by kind, then start."""
    found = list(emails(text))
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if is_address(m[0])]
        found += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(d := digits_of(m[0])) <= 19 and passes_luhn(d)]
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return found


def features(segment: str, words: int) -> list[float]:
    """What a whole candidate segment looks like."""
    digits, core = digits_of(segment), segment.strip(".,;:!?\"'<>[]{}")
    letters = sum(map(str.isalpha, segment))
    local, at, domain = core.partition("@")
    return [
        1.0, float(words > 1), float(bool(at)), float(bool(at and local and "." in domain.strip("."))), float(letters > 0),
        float(13 <= len(digits) <= 19), float(13 <= len(digits) <= 19 and passes_luhn(digits)), float(9 <= len(digits) <= 15),
        float(core.startswith("+")), float("(" in core or "-" in core), float(core.count(".") == 3 and letters == 0),
        float(core.count(".") == 3 and letters == 0 and bool(IP.fullmatch(core)) and is_address(core)), float(len(digits) < 7),
    ]


N_FEATURES = len(features("", 1))


def regions(text: str) -> Iterator[list[tuple[int, int]]]:
    """Bounds of the words of each run of words with a digit or ``@``."""
    position = 0
    while trigger := re.compile("[0-9@]").search(text, position):
        start = trigger.start()
        while start > position and not text[start - 1] in " \t\n\v\f\r":
            start -= 1
        region = REGION.match(text, start)
        position = region.end()
        yield [(start + m.start(), start + m.end()) for m in WORD.finditer(region[0])]


def segments(text: str, words: list[tuple[int, int]]) -> dict[tuple[int, int], np.ndarray]:
    """Features of each candidate segment, by first and last word."""
    return {(a, b): np.array(features(text[words[a][0]:words[b][1]], b - a + 1))
            for a in range(len(words)) for b in range(a, min(len(words), a + MOST_WORDS))}


def expected(candidates: dict, n: int, weights: np.ndarray) -> np.ndarray:
    """Sum of features by kind under the field's distribution over segmentations, from a forward and a backward pass."""
    lifts = {key: np.exp(np.clip(weights @ f, -30, 30)) for key, f in candidates.items()}
    forward, backward = np.zeros(n + 1), np.zeros(n + 1)
    forward[0] = backward[n] = 1
    for end in range(1, n + 1):
        forward[end] = forward[end - 1] + sum(forward[a] * lifts[a, end - 1].sum() for a in range(max(0, end - MOST_WORDS), end))
    for start in range(n - 1, -1, -1):
        backward[start] = backward[start + 1] + sum(backward[b + 1] * lifts[start, b].sum() for b in range(start, min(n, start + MOST_WORDS)))
    total = np.zeros_like(weights)
    for (a, b), f in candidates.items():
        total += np.outer(forward[a] * lifts[a, b] * backward[b + 1] / forward[n], f)
    return total


def dealt_regions(texts: list[str], most_regions: int) -> dict[str, list[list[tuple[int, int]]]]:
    """Regions of up to 20 words by text: one of each text, then a second of each, and so on up to ``most_regions``.

    Texts and their regions are shuffled, the same way for the same texts in any order.
    """
    rng, turns = random.Random(5), []
    for text in rng.sample(sorted(texts), len(texts)):
        short = [words for words in regions(text) if len(words) <= 20]
        turns += [(turn, text, words) for turn, words in enumerate(rng.sample(short, len(short)))]
    dealt: dict[str, list[list[tuple[int, int]]]] = {}
    for _, text, words in sorted(turns, key=lambda item: item[0])[:most_regions]:
        dealt.setdefault(text, []).append(words)
    return dealt


def fit_segments(texts: list[str], steps: int = 40, rate: float = 0.5, most_regions: int = 1_500) -> np.ndarray:
    """Weights (kind x feature) from the patterns' spans in a bounded number of regions."""
    cases, truth = [], np.zeros((len(KINDS), N_FEATURES))
    for text, chosen in dealt_regions(texts, most_regions).items():
        known = fixed_spans(text)
        for words in chosen:
            candidates = segments(text, words)
            for kind, start, end in known:
                inside = [k for k, (a, b) in enumerate(words) if a < end and b > start]
                if inside and (inside[0], inside[-1]) in candidates:
                    truth[KINDS.index(kind)] += candidates[inside[0], inside[-1]]
            cases.append((candidates, len(words)))
    weights, gain = np.zeros_like(truth), np.zeros_like(truth)
    weights[:, 0] = -2
    for _ in range(steps if cases else 0):
        slope = truth - sum(expected(candidates, n, weights) for candidates, n in cases) - 0.01 * weights
        gain += slope ** 2
        weights += rate * slope / np.sqrt(gain + 1e-9)
    return weights


def learned_spans(text: str, weights: np.ndarray) -> Iterator[Span]:
    """The best segmentation of each region; a segment must beat leaving its words alone."""
    for words in regions(text):
        n = len(words)
        best, back = [0.0] + [0.0] * n, [None] * (n + 1)
        for end in range(1, n + 1):
            best[end] = best[end - 1]
            for a in range(max(0, end - MOST_WORDS), end):
                score = weights @ np.array(features(text[words[a][0]:words[end - 1][1]], end - a))
                kind = int(score.argmax())
                if best[a] + score[kind] > best[end]:
                    best[end], back[end] = best[a] + score[kind], (a, KINDS[kind])
        end = n
        while end:
            if back[end]:
                a, kind = back[end]
                segment = text[words[a][0]:words[end - 1][1]]
                left = len(segment) - len(segment.lstrip(".,;:!?\"'<>[]{}"))
                yield kind, words[a][0] + left, words[a][0] + max(left + 1, len(segment.rstrip(".,;:!?\"'<>[]{}")))
                end = a
            else:
                end -= 1


def all_spans(text: str | None, weights: np.ndarray) -> list[dict]:
    """The patterns' spans and the field's spans that touch none of them, by kind, then start."""
    if not text:
        return []
    fixed = fixed_spans(text)
    found = [(*span, True) for span in fixed]
    if "@" in text or DIGIT.search(text):
        by_start = sorted(span[1:] for span in fixed)
        starts, reach = [start for start, _ in by_start], [0, *accumulate((end for _, end in by_start), max)]
        # Of the fixed spans that start before a found one ends, none may reach into it.
        found += [(*span, False) for span in learned_spans(text, weights) if reach[bisect_left(starts, span[2])] <= span[1]]
    found.sort(key=lambda span: (KINDS.index(span[0]), span[1]))
    return [dict(zip(("kind", "start", "end", "fixed"), span, strict=True)) for span in found]


def find_personal_data(documents: DataFrame, sampled: int = 2_000, longest: int = 20_000, most_regions: int = 1_500) -> DataFrame:
    """Adds spans (kind, start, end, fixed) to documents with a ``text``: code points, end exclusive.

    ``fixed`` marks those of the patterns. About ``sampled`` texts with a digit or ``@``, with excerpts of longer ones than
    ``longest`` bytes where others are too few, teach the field. It learns from up to ``most_regions`` runs of words with
    a digit or ``@``, dealt evenly over these texts. NULL and empty texts have no spans.
    """
    known = documents.select("doc_id", "text").where(F.col("text").rlike("[0-9@]")).withColumn("one", F.lit(1))
    weights = fit_segments(class_sample(known, "one", sampled, longest)["text"].tolist(), most_regions=most_regions)
    find = F.pandas_udf(lambda texts: pd.Series([all_spans(text, weights) for text in texts]), SPANS)
    return documents.withColumn("spans", find("text"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first by place names all."""
    in_order = F.array_sort(F.transform(spans, lambda span: F.struct(span.start.alias("start"), span.end.alias("end"), span.kind.alias("kind"))))
    state = lambda out, done: F.struct(out.alias("out"), done.alias("done"))
    step = lambda so_far, span: F.when(
        span.start >= so_far.done,
        state(F.concat(so_far.out, F.substring(text, so_far.done + 1, span.start - so_far.done), F.lit("["), F.upper(span.kind), F.lit("]")), span.end),
    ).otherwise(state(so_far.out, F.greatest(so_far.done, span.end)))
    rest = lambda so_far: F.concat(so_far.out, F.substring(text, so_far.done + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(in_order, state(F.lit(""), F.lit(0)), step, rest)).otherwise(text)
