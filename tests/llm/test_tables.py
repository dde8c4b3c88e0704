"""Mixing, URL rules, vector search and the pipeline on small made-up rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cabmeter.llm.mixing import closest_fill, mix_sources, word_count
from cabmeter.llm.urls import Rule, judge_urls
from cabmeter.llm.vectors import nearest_vectors, whole_numbers


def test_closest_fill_meets_every_reachable_budget():
    rng = random.Random(1)
    for _ in range(400):
        sizes = rng.sample(range(1, 12), rng.randint(1, 4))
        counts = [rng.randint(1, 4) for _ in sizes]
        budget = rng.randint(0, 40)
        taken = closest_fill(sizes, counts, budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts, strict=True))
        reachable = {0}
        for size, count in zip(sizes, counts, strict=True):
            reachable = {total + k * size for total in reachable for k in range(count + 1)}
        assert sum(t * s for t, s in zip(taken, sizes, strict=True)) == max(total for total in reachable if total <= budget)


def test_fill_takes_an_even_share_of_all_lengths():
    rng = random.Random(4)
    sizes = sorted(rng.sample(range(20, 3000), 500))
    for part in (0.25, 0.5, 0.75):
        budget = round(part * sum(sizes))
        picks = [closest_fill(sizes, [1] * 500, budget, str(seed)) for seed in range(5)]
        assert all(sum(t * s for t, s in zip(taken, sizes, strict=True)) == budget for taken in picks)
        assert all(abs(sum(taken[k:k + 50]) / 50 - part) < 0.15 for taken in picks for k in range(0, 500, 50))
        assert len(set(map(tuple, picks))) > 1


def test_fill_meets_its_budget_beside_a_very_long_document():
    assert closest_fill([60_000, 90_000, 100_000], [1, 1, 1], 150_000) == [1, 1, 0]
    for seed in range(20):
        short, long = closest_fill([1, 250_000], [100_000, 1], 300_000, str(seed))
        assert (short, long) == (50_000, 1)
    assert {closest_fill([1, 500_000], [1_000_000, 1], 600_000, str(seed))[1] for seed in range(20)} == {0, 1}


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = [(k, rng.choice(["a", "b", "c", "d", None]), " ".join(["w"] * rng.randint(0, 9))) for k in range(400)] + [(1, "a", None)] * 3
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mix_sources(documents, word_count(F.col("text")))
    first = sorted(map(str, found.collect()))
    assert first == sorted(map(str, mix_sources(documents, word_count(F.col("text"))).collect())) and len(first) == len(rows)
    sources = found.groupBy("source").agg(F.sum("size").alias("size"), F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    total = sum(r["size"] for r in sources)
    assert math.isclose(sum(r.target for r in sources), 1.5 * total)
    assert all(r.target <= 2 * r["size"] + 1e-6 and abs(r.taken - r.target) <= 9 for r in sources)
    assert found.where("copies > 2 or copies < 0").count() == 0


def test_url_rules(spark):
    urls = {
        "https://Www.Example.ORG/es/1?x": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://a.org/b#c": ("a.org", "/b", "org/", "allow"), "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"), "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://x.com/DE/": ("x.com", "/DE/", None, "allow"), "http://a.org": ("a.org", "", None, "allow"),
        "http://x.net/casino/1": ("x.net", "/casino/1", None, "block"), "http://x.net?u=http://a.org/": ("x.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    found = judge_urls(spark.createDataFrame([(url, "old") for url in urls], "url string, rule string")).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == urls


def test_nearest_vectors_match_all_products(spark):
    rng = random.Random(3)
    rows = [(k, [rng.choice([-0.5, 0.25, 0.3, 0.0]) for _ in range(20)]) for k in range(150)] + [(150, None), (151, [None] * 20), (152, [float("nan")] * 20), (None, [0.1] * 20)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", whole_numbers(F.col("embedding")).alias("whole"))
    whole = {r.vec_id: r.whole for r in vectors.collect() if r.vec_id is not None and r.whole is not None}
    assert len(whole) == 150
    expected = []
    for own in range(0, 150, 10):
        best = sorted((-sum(a * b for a, b in zip(whole[own], v, strict=True)), k) for k, v in whole.items() if k != own)[:5]
        expected += [(own, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    assert sorted(map(tuple, nearest_vectors(vectors, F.col("vec_id") % 10 == 0, block_rows=40).collect())) == expected


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    """Texts, the benchmark item and the address are made up for the test."""
    rng = random.Random(5)
    text = lambda: " ".join(rng.choice(["the", "ing", "tion", "er"]) + rng.choice(["on", "at", "is"]) + rng.choice("abcdefgh") for _ in range(60))
    rows = [(k, text(), "en", f"s{k % 2}", 0) for k in range(80)]
    rows += [(100, rows[0][1], "en", "s0", 0), (101, rows[1][1] + " more", "en", "s0", 0), (102, None, "en", "s0", 0)]
    rows += [(103, text() + " " + " ".join(f"item{k}" for k in range(12)), "en", "s1", 0), (104, text() + " a.b@c.example", "en", None, 0)]
    # Columns named like what the operators add, and an item that is an everyday word, change nothing.
    further = ["accepted", "score", "row_key", "spans", "hits", "copies"]
    held = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumns({name: F.lit(name) for name in further})
    held.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(f"item{k}" for k in range(12))), (2, "theon")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert len(kept) == 81 and {102, 103}.isdisjoint(kept) and kept[104].endswith("[EMAIL]")
    assert len({0, 100} & set(kept)) == len({1, 101} & set(kept)) == 1
    final = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert final and {r.doc_id for r in final} <= set(kept) and all(r.copies_in_mix in (1, 2) and [r[name] for name in further] == further for r in final)


def test_repeated_queries_are_searched_once(spark):
    rows = [(2, [3, 1]), (2, [3, 1]), (1, [1, 1]), (3, [2, 2]), (4, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, whole array<long>")
    found = nearest_vectors(vectors, F.col("vec_id") % 2 == 0).collect()
    assert sorted(map(tuple, found)) == [(2, 1, 3, 8), (2, 2, 1, 4)]
    assert nearest_vectors(vectors.limit(0), F.col("vec_id") % 2 == 0).count() == 0


def test_url_rules_need_a_literal_token(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x")], "page_id long, url string")
    with pytest.raises(ValueError, match="literal token"):
        judge_urls(pages, (Rule("any digit", "block", ".*[0-9]", ()),))
    assert judge_urls(pages.limit(0)).count() == 0
