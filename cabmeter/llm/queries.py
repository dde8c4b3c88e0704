"""The corpus operators over whole tables of a data folder, each with the columns that its readers compare."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.clustering import cluster_vectors
from cabmeter.llm.decontaminate import find_benchmark_passages
from cabmeter.llm.jaccard import similar_groups
from cabmeter.llm.language import identify_language
from cabmeter.llm.lmscore import score_texts
from cabmeter.llm.mixing import mix_sources, word_count
from cabmeter.llm.personal import KINDS, find_personal_data
from cabmeter.llm.resampling import resample
from cabmeter.llm.secrets import FIXED as SECRETS
from cabmeter.llm.secrets import find_secrets
from cabmeter.llm.tokencount import count_tokens
from cabmeter.llm.toxicity import score_toxicity
from cabmeter.llm.urls import judge_urls
from cabmeter.llm.vectors import nearest_vectors, whole_numbers


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(folds: int) -> Column:
    """One of ``folds`` parts of the documents by a checksum of their id; no NULL id is in it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))


def digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)


def span_columns(found: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """How many spans of each kind the fixed patterns found, a digest of these spans, and all spans as text."""
    fixed = F.filter("spans", lambda span: span.fixed)
    written = lambda spans: F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end))
    of_kind = lambda kind: F.filter(fixed, lambda span: span.kind == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, digest(written(fixed)).alias("base_sha256"), F.array_join(written(F.col("spans")), ",").alias("spans"))


def text_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under the interpolated word model, beside a plain one; a tenth is held out."""
    scores = score_texts(table(spark, data_dir, "documents"), ~is_held_out(10))
    return scores.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth is held out from learning."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = identify_language(documents.drop("lang"), documents.where(~is_held_out(5)))
    return found.select("doc_id", is_held_out(5).alias("held_out"), "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document and its toxic spans; a fifth of the documents is held out from learning."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    found = score_toxicity(documents, table(spark, data_dir, "labels").where(~is_held_out(5)))
    return found.select("doc_id", is_held_out(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the fixed patterns' spans, and all spans."""
    found = find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    return span_columns(found, KINDS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes, repeats counted."""
    mixed = mix_sources(table(spark, data_dir, "documents"), word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL filter lets every page pass, and the host rule that decided."""
    return judge_urls(table(spark, data_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors by inner product for each fiftieth vector."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("whole"))
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return similar_groups(table(spark, data_dir, "documents"), size=3, percent=90)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of vocabulary pieces in every document."""
    return count_tokens(table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document inside a run of ten words of a benchmark item, and a digest of these items."""
    found = find_benchmark_passages(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    n_hit = F.length(F.regexp_replace(F.hex("hits"), "00|(01)", "$1")) / 2
    return found.select("doc_id", "n_words", n_hit.cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        digest(F.col("item_ids")).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How like the benchmark every document is, and the rank of the twentieth part that is drawn by it."""
    return resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the vectors with 64 components, and a digest of each vector's centroid."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding"), 64).alias("whole"))
    found = cluster_vectors(vectors, 64)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest(F.col("centroid")).alias("centroid_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the fixed patterns' spans, and all spans."""
    found = find_secrets(table(spark, data_dir, "documents"))
    return span_columns(found, SECRETS)
