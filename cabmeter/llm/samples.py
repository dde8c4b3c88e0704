"""Bounded samples of labelled documents, on which classifiers are fitted."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICES = 1 << 20


def excerpt(text: Column, longest: int) -> Column:
    """The text, or about ``longest`` bytes of it from a place that a hash of doc_id picks."""
    kept = F.floor(F.length(text).cast("long") * longest / F.octet_length(text)).cast("int")
    start = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.length(text) - kept + 1).cast("int") + 1
    return F.when(F.octet_length(text) <= longest, text).otherwise(F.substring(text, start, kept))


def class_sample(labelled: DataFrame, label: str, per_class: int, longest: int, documents: DataFrame | None = None,
                 whole_first: bool = True) -> pd.DataFrame:
    """(text, label): about ``per_class`` documents of each class, picked by a hash of doc_id.

    Of texts of more than ``longest`` bytes an excerpt is taken, so the sample's size is bounded by classes x per_class x
    longest. With ``whole_first`` they only make up for a lack of shorter ones; otherwise all have the same chance.
    Classes with fewer documents come whole. If ``labelled`` has no texts, those of ``documents`` are used.
    """
    is_long = (F.octet_length("text") > longest).alias("is_long")
    labelled = labelled.where(F.col(label).isNotNull())
    if documents is None:
        texts = labelled.where(F.col("text").isNotNull())
        known = texts.select("doc_id", label, is_long)
    else:
        texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
        known = texts.select("doc_id", is_long).join(labelled.select("doc_id", label), "doc_id")
    counts = {(row[0], row[1]): row[2] for row in known.groupBy(label, "is_long").count().collect()}
    if not counts:
        return pd.DataFrame({"text": [], label: []})
    share: Column = F.lit(0)
    for (value, long), count in counts.items():
        others = counts.get((value, not long), 0)
        wanted, among = (per_class, count + others) if not whole_first else (max(0, per_class - others) if long else per_class, count)
        slices = min(SLICES, SLICES * wanted // among + 1) if wanted else 0
        share = F.when((F.col(label) == F.lit(value)) & (F.col("is_long") == F.lit(long)), F.lit(slices)).otherwise(share)
    is_picked = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(SLICES)) < share
    if documents is None:
        picked = texts.withColumn("is_long", is_long).where(is_picked)
    else:
        # No more than about per_class ids of each class, whatever the number of labels.
        picked = texts.join(F.broadcast(known.where(is_picked).select("doc_id", label).distinct()), "doc_id")
    return picked.select(excerpt(F.col("text"), longest).alias("text"), label).toPandas()
