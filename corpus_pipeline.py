"""A training corpus from raw documents: language, near copies, benchmark passages, personal data, mix of sources.

Each stage takes the documents that the one before it kept, and all but the last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.decontaminate import find_benchmark_passages
from cabmeter.llm.jaccard import similar_groups
from cabmeter.llm.language import identify_language
from cabmeter.llm.mixing import mix_sources, word_count
from cabmeter.llm.personal import find_personal_data, redacted
from cabmeter.llm.storage import stored


#: Length of a benchmark passage.
PASSAGE_WORDS = 10


def row_key() -> Column:
    """Tells rows apart even where a doc_id is NULL or stands with several texts."""
    return F.xxhash64("doc_id", "text")


def set_apart(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """Renames all columns but those ``used``, so that no result of an operator can clash, and says how to get them back."""
    names = {name: f"held_{k}" for k, name in enumerate(docs.columns) if name not in used}
    return docs.withColumnsRenamed(names), [F.col(names.get(name, name)).alias(name) for name in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that aren't written in one of the labelled languages, those without a letter included."""
    apart, columns = set_apart(docs, "text")
    return identify_language(apart, docs.select("doc_id", "text", "lang")).where("accepted").select(columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its runs of five words."""
    groups = stored(similar_groups(docs.select(row_key().alias("doc_id"), "text"), size=5, percent=80), "corpus-groups")
    keys = groups.groupBy(F.col("doc_id").alias("row_key")).agg(F.count("*").alias("rows"), F.min("component_id").alias("first"))
    # Few documents are copies or repeated rows, so only their keys are joined; most texts stay where they are.
    special = stored(keys.where("row_key != first or rows > 1"), "corpus-copies")
    repeated = special.where("row_key = first")
    apart, columns = set_apart(docs, "doc_id", "text")
    keyed = apart.withColumn("row_key", row_key())
    once = keyed.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])
    return keyed.join(special, "row_key", "left_anti").union(once).select(columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item; shorter items are too common to tell."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    n_words = F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    apart, columns = set_apart(docs, "text")
    return find_benchmark_passages(apart, benchmark.where(n_words >= PASSAGE_WORDS), PASSAGE_WORDS).where("octet_length(hits) = 0").select(columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts the kind in place of each piece of personal data; ``n_chars`` follows the new text."""
    apart, columns = set_apart(docs, "doc_id", "text", "n_chars")
    clean = find_personal_data(apart).withColumn("text", redacted(F.col("text"), F.col("spans")))
    length = F.when(F.size("spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", length).select(columns)


def mix_to_target(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that the mix takes, and says how often each belongs in the training data.

    That number is ``copies``, or ``copies_in_mix`` where the documents have a column of that name.
    """
    mixed = mix_sources(docs.select(row_key().alias("doc_id"), "source", "text"), word_count(F.col("text")))
    taken = mixed.groupBy(F.col("doc_id").alias("row_key")).agg(F.max("copies").alias("copies")).where("copies > 0")
    apart, columns = set_apart(docs, "doc_id", "text")
    name = "copies_in_mix" if "copies" in docs.columns else "copies"
    return apart.withColumn("row_key", row_key()).join(taken, "row_key").select(*columns, F.col("copies").alias(name))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("mix of sources", mix_to_target),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is written to the shared folder and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
