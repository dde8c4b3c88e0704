"""Importance resampling, clustering and secret scans against plain versions, over whole data folders made for the tests.

All texts and credentials are made up.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cabmeter.llm import checksums, resampling
from cabmeter.llm.clustering import cluster_vectors
from cabmeter.llm.queries import document_secrets, resampled_documents, vector_clusters
from cabmeter.llm.secrets import find_secrets
from cabmeter.llm.text import ALPHANUMERIC


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def features(text: str | None) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    return [zlib.crc32(" ".join(words[k:k + n]).encode()) for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def test_checksums_of_runs_across_all_borders(monkeypatch):
    rng = random.Random(1)
    for _ in range(60):
        monkeypatch.setattr(checksums, "WORDS_TOGETHER", rng.choice([2, 7, 1000]))
        rows = [rng.choice([None, "", "".join(rng.choice("aBé -\nZ9") for _ in range(90)) + "x" * rng.choice([0, 33, 300, 5000])]) for _ in range(6)]
        found = [[] for _ in rows]
        for _, row, runs in checksums.run_checksums(pa.array(rows), ALPHANUMERIC, 3):
            for place, checksum in zip(row.tolist(), runs.tolist(), strict=True):
                found[place].append(checksum)
        assert [sorted(x) for x in found] == [sorted(features(text)) for text in rows]


def folder(spark, path, **tables) -> str:
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize("few", [1, 10_000])
def test_resampling_draws_the_highest_scores(spark, tmp_path, monkeypatch, few):
    monkeypatch.setattr(resampling, "FEW_KEYS", few)
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice(["the", "Of", "sum", "é", "x-y", "proof", "cat"]) for _ in range(n))
    documents = [(k, text(rng.choice([3, 19, 20, 60])), "row") for k in range(400)] + [(400, None, "row"), (401, "", "row"), (402, text(20_000), "row")]
    benchmark = [(k, "the sum of a proof " * 3) for k in range(5)] + [(9, None)]
    path = folder(spark, tmp_path, documents=(documents, "doc_id long, text string, rank string"), benchmark=(benchmark, "item_id long, text string"))
    ours, theirs = (Counter(f % 10_000 for _, text, *_ in rows for f in features(text)) for rows in (documents, benchmark))
    n_ours, n_theirs = ours.total() + 10_000, theirs.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((theirs[b] + 1) * n_ours / ((ours[b] + 1) * n_theirs)))
    scores, able = {}, []
    for doc_id, text, _ in documents:
        found = features(text)
        weight = sum(gain(f % 10_000) for f in found)
        share = (int(sha(f"42:{doc_id}")[:8], 16) + 0.5) / 4294967296
        scores[doc_id] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share))))
        able += [doc_id] * (len(found) >= 57)
    drawn = sorted(able, key=lambda k: (-scores[k][2], k))[:len(able) * 5 // 100]
    expected = {k: (*values, drawn.index(k) + 1 if k in drawn else None) for k, values in scores.items()}
    rows = resampled_documents(spark, path).collect()
    assert len(rows) == len(documents) and {r.doc_id: tuple(r)[1:] for r in rows} == expected


def test_resampling_of_repeated_and_missing_rows(spark):
    text = " ".join(["word"] * 30)
    documents = spark.createDataFrame([(1, text)] * 50 + [(None, text)] * 10, "doc_id long, text string")
    ranks = [r.rank for r in resampling.resample(documents, documents.limit(0)).collect()]
    assert len(ranks) == 60 and sorted(r for r in ranks if r) == [1, 2, 3]
    assert resampling.resample(documents.limit(0), documents).count() == 0


def plain_clusters(vectors: dict[int, list[int]], n: int, rounds: int) -> tuple[dict, list]:
    places = [vectors[k] for k in sorted(vectors, key=lambda k: sha(f"1:{k}"))[:n]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((distance(v, place), k) for k, place in enumerate(places))
    for _ in range(rounds):
        held = [[v for v in vectors.values() if nearest(v)[1] == k] for k in range(len(places))]
        places = [[sum(x) // len(own) for x in zip(*own, strict=True)] if own else place for own, place in zip(held, places, strict=True)]
    return {key: nearest(v)[::-1] for key, v in vectors.items()}, places


def test_clusters_equal_all_distances(spark, tmp_path):
    rng = random.Random(3)
    vector = lambda centre: [centre + rng.choice([-0.25, -0.1, 0.0, 0.03]) for _ in range(64)]
    rows = [(k, vector(k % 5), "c") for k in range(300)] + [(300 + k, vector(0)[:1] * 64, "c") for k in range(20)]
    odd = [(900, None, "c"), (901, [0.5] * 63, "c"), (902, [None] * 64, "c"), (903, [float("inf")] * 64, "c")]
    path = folder(spark, tmp_path, embeddings=(rows + odd, "vec_id long, embedding array<float>, cluster string"))
    whole = {k: [math.floor(64 * float(np.float32(x))) for x in v] for k, v, _ in rows}
    expected, places = plain_clusters(whole, 16, 3)
    inertia = Counter()
    for cluster, distance in expected.values():
        inertia[cluster] += distance
    found = {r.vec_id: tuple(r)[1:] for r in vector_clusters(spark, path).collect()}
    assert found == {k: (c, d, inertia[c], inertia.total(), sha(",".join(map(str, places[c])))) for k, (c, d) in expected.items()}


def test_clusters_with_ties_repeats_and_few_vectors(spark):
    rng = random.Random(4)
    for n in (0, 1, 2, 40):
        vectors = {k: [rng.randint(-2, 2) for _ in range(3)] for k in range(n)}
        frame = spark.createDataFrame(list(vectors.items()), "vec_id long, whole array<long>")
        expected, _ = plain_clusters(vectors, 6, 4)
        assert {r.vec_id: (r.cluster, r.distance) for r in cluster_vectors(frame, 3, 6, 4).collect()} == expected
    twice = cluster_vectors(frame.union(frame), 3, 6, 1).collect()
    assert len(twice) == 80


PATTERNS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 0, 20), "hex": (r"[0-9a-f]+", 0, 0, 24)}


def plain_secrets(text: str | None) -> list[tuple[int, int, str, int]]:
    return sorted((m.start(), place, kind, m.end()) for place, (kind, (pattern, flags, group, least)) in enumerate(PATTERNS.items())
                  for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least)


def test_fixed_secrets_equal_the_patterns(spark, tmp_path):
    rng = random.Random(5)
    bits = ["password", "TOKEN", "secret", " ", " ", ":", "=", '"', "'", "token :", "AKIA", "ABCDEFGH1234", "abcdef0123456789", "é", "𝒳", "\n\n",
            "api_key=", "apikey", "user=", "bob", "https://a.example/c ", "Zz3" * 14 + " ", "."]
    rows = [(k, "".join(rng.choice(bits) for _ in range(rng.choice([1, 8, 40, 400]))), "s") for k in range(400)] + [(400, None, "s"), (401, "", "s")]
    rows += [(402, "token=abcdefg " * 3000, "s")] + [(403, rows[3][1], "s")]
    found = {r.doc_id: r for r in document_secrets(spark, folder(spark, tmp_path, documents=(rows, "doc_id long, text string, spans string"))).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        expected, row = plain_secrets(text), found[doc_id]
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [sum(span[2] == kind for span in expected) for kind in PATTERNS]
        written = [f"{kind}:{start}:{end}" for start, _, kind, end in expected]
        assert row.base_sha256 == sha(",".join(written))
        assert set(written) <= set(row.spans.split(",")) | {""}
    assert found[3].spans == found[403].spans


def test_weak_parts_need_a_complement_nearby(spark):
    key = "wJalrXUtnFEMIK7MDENGbPxRfiCYEXAMPLEKEY12"
    texts = {
        "login: bob and nothing else": [], f"a {key} alone": [], "see https://a.example/x": [], "user=bob at https://a.example/x": [],
        f"user=bob {key}": ["login", "key"], f"AKIA{'A' * 16} {key}": ["access", "key"], "https://a.example/x password=abcdefg": ["endpoint", "assign"],
        f"user=bob\n\n{key}": [], f"user=bob {'.' * 400} {key}": [], f"user=bob secret={key}": ["login", "assign"], f"{key} {key}": []}
    rows = [(k, text) for k, text in enumerate(texts)] * 2
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert all([span.kind for span in r.spans] == list(texts.values())[r.doc_id] for r in found)
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
