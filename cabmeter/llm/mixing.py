"""Mixing sources to target weights by subset-sum budget fitting.

Every source has a budget in words. Whole passes over the source are taken while they fit; what remains is filled by a
choice of documents whose sizes add up to it. That choice needs only how many documents there are of each size: an
even share across all sizes first, then a bounded-knapsack search over the few words that are left. Roundings and which
documents of a size are taken follow from the seed, so reruns agree.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.llm.storage import stored

#: Units that the knapsack search tells apart.
UNITS = 1 << 15


def word_count(text: Column) -> Column:
    """Number of runs without white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(by_source: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to (source, source_size): ``share`` times all sizes, dealt by weight.

    Sources in code-point order, NULL last, take the weights in turn. None gets more than ``most`` times its size; what
    is over goes to the others by weight until no source is above. The windows here see one row for each source.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_fullness = Window.orderBy("fullness", "place")
    before, onward = by_fullness.rowsBetween(Window.unboundedPreceding, -1), by_fullness.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    return (
        by_source.withColumn("place", F.row_number().over(in_order))
        .withColumn("weight", weight)
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("fullness", F.col("cap") / F.col("weight"))
        .withColumn("budget", share * F.sum("source_size").over(everything))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("level", F.min_by("level", F.when(F.col("fullness") > F.col("level"), F.struct("fullness", "place"))).over(everything))
        .select("source", "source_size", F.coalesce(F.least("cap", F.col("weight") * F.col("level")), "cap").alias("target"))
    )


def even_share(sizes: list[int], counts: list[int], budget: int, offset: float) -> list[int]:
    """The same share of the documents of every stretch of sizes (longest first), in words about the budget, never above.

    Fractions of a document carry over to the next size, and ``offset`` (0 to 1) says how much is carried to the first:
    drawn at random, it gives every document about the same chance. What long documents take or leave, the shorter ones
    make up for.
    """
    shorter = sum(size * count for size, count in zip(sizes, counts, strict=True))
    taken, rest, carried = [], budget, offset
    for size, count in zip(sizes, counts, strict=True):
        carried += count * min(1.0, rest / shorter)
        shorter -= size * count
        needed = -((shorter - rest) // size)
        take = min(max(int(carried), needed, 0), count, rest // size)
        carried = min(max(carried - take, 0.0), 1.0)
        rest -= take * size
        taken.append(take)
    return taken


def add_closest(sizes: list[int], counts: list[int], taken: list[int], rest: int, order: list[int]) -> int:
    """Takes further documents whose sizes add up to ``rest``, or come closest from below; returns the words missing."""
    # Bit n of ``reached`` says whether the items so far can add up to n words.
    reached, steps = 1, []
    within = (1 << (rest + 1)) - 1
    for k in order:
        left, pack = min(counts[k] - taken[k], rest // sizes[k]), 1
        while left > 0 and not reached >> rest & 1:
            pack = min(pack, left)
            steps.append((k, pack, reached))
            reached |= reached << (pack * sizes[k]) & within
            left -= pack
            pack *= 2
    at = reached.bit_length() - 1
    missing = rest - at
    for k, pack, before in reversed(steps):
        if not before >> at & 1:
            taken[k] += pack
            at -= pack * sizes[k]
    return missing


def fill_rest(sizes: list[int], counts: list[int], taken: list[int], rest: int, order: list[int]) -> int:
    """Takes further documents for ``rest`` words and returns the words missing: in coarse units for many, then in finer ones."""
    while True:
        unit = max(1, -(-rest // UNITS))
        before = list(taken)
        add_closest([-(-size // unit) for size in sizes], counts, taken, rest // unit, order)
        filled = sum(size * (now - then) for size, now, then in zip(sizes, taken, before, strict=True))
        rest -= filled
        if unit == 1 or not filled:
            return rest


def closest_fill(sizes: list[int], counts: list[int], budget: int, seed: str = "") -> list[int]:
    """How many documents of each size to take so that their sizes add up to the budget, or come close from below.

    All sizes give an even share. The search gets only as many words as it needs to meet the budget, in the end all.
    """
    if sum(size * count for size, count in zip(sizes, counts, strict=True)) <= budget:
        return list(counts)
    rng = random.Random(seed)
    offset, order = rng.random(), rng.sample(range(len(sizes)), len(sizes))
    longest_first = sorted(range(len(sizes)), key=lambda k: -sizes[k])
    best, least, searched = [0] * len(sizes), budget + 1, 0
    while True:
        taken = [0] * len(sizes)
        share = even_share([sizes[k] for k in longest_first], [counts[k] for k in longest_first], max(0, budget - searched), offset)
        for k, take in zip(longest_first, share, strict=True):
            taken[k] = take
        missing = budget - sum(size * take for size, take in zip(sizes, taken, strict=True))
        missing = fill_rest(sizes, counts, taken, missing, order)
        if missing < least:
            best, least = taken, missing
        if not least or searched >= budget:
            return best
        searched = max(64, 2 * searched)


def fitted_classes(classes: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Whole passes and further documents for each size of one source."""
    first = classes.iloc[0]
    passes = int(first.target // first.source_size) if first.source_size else 0
    classes = classes.sort_values("size")
    sized = classes["size"] > 0
    extra = pd.Series(0, index=classes.index)
    if sized.any():
        budget = round(first.target - passes * first.source_size)
        extra[sized] = closest_fill(classes["size"][sized].tolist(), classes["n_docs"][sized].tolist(), budget, f"{seed} {first.source}")
    return classes[["source", "size", "n_docs"]].assign(passes=passes, extra=extra)


def mix_sources(documents: DataFrame, size: Column, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, seed: int = 17) -> DataFrame:
    """One row (doc_id, source, size, source_size, target, copies) for each document of (doc_id, source).

    ``copies`` says how often the mix takes the document. Documents without words are taken once for each whole pass.
    NULL is a source like any other; repeated rows count each; an empty table gives an empty mix.
    """
    sized = stored(documents.select("doc_id", "source", size.alias("size")), "mixing-sizes")
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(by_source, weights, share, most), "mixing-targets")
    classes = sized.groupBy("source", "size").agg(F.count("*").alias("n_docs"))
    same_source = classes.source.eqNullSafe(targets.source)
    fitted = stored(
        classes.join(targets, same_source).drop(targets.source).groupBy("source")
        .applyInPandas(lambda group: fitted_classes(group, seed), "source string, size long, n_docs long, passes long, extra long"), "mixing-classes")

    # A class may hold most documents, so its members are ranked within about sqrt(n) small slots.
    order = F.xxhash64(F.lit(seed), "doc_id")
    slot = F.pmod(order, F.ceil(F.sqrt("n_docs")))
    dealt = (
        sized.join(fitted, sized.source.eqNullSafe(fitted.source) & (sized["size"] == fitted["size"]))
        .select("doc_id", sized.source, sized["size"], "n_docs", "passes", "extra", order.alias("order"), slot.alias("slot"))
    )
    slots = (
        dealt.groupBy("source", "size", "slot").agg(F.count("*").alias("in_slot"))
        .withColumn("before", F.sum("in_slot").over(Window.partitionBy("source", "size").orderBy("slot")) - F.col("in_slot"))
        .select(F.col("source").alias("slot_source"), F.col("size").alias("slot_size"), F.col("slot").alias("slot_id"), "before")
    )
    rank = F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy("order", "doc_id"))
    placed = dealt.withColumn("rank", rank).join(
        slots, F.col("source").eqNullSafe(F.col("slot_source")) & (F.col("size") == F.col("slot_size")) & (F.col("slot") == F.col("slot_id")))
    copies = F.col("passes") + (F.col("before") + F.col("rank") <= F.col("extra")).cast("long")
    placed = placed.select("doc_id", "source", "size", copies.alias("copies"))
    return placed.join(targets, placed.source.eqNullSafe(targets.source)).select(
        "doc_id", placed.source, "size", "source_size", "target", "copies")
