"""Joins of texts against plain Python versions on small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cabmeter.llm import blocks, decontaminate, jaccard
from cabmeter.llm.components import components
from cabmeter.llm.queries import digest
from cabmeter.llm.text import ALPHANUMERIC, SPACED, word_hashes
from cabmeter.llm.trie import PrefixTree

ODD_TEXTS = [None, "", "  \t\n ", "a", "A b", "é É", "x" * 5000, "a b c " * 3000, "日本 語"]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize(("is_word", "pattern"), [(SPACED, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_word_hashes_follow_the_words(is_word, pattern):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice("abAB é,\t\n1ü-") for _ in range(rng.randint(0, 60))) for _ in range(300)]
    words = [re.findall(pattern, lowered(text)) for text in texts]
    bounds, hashes = word_hashes(pa.array(texts), is_word)
    assert np.diff(bounds).tolist() == [len(x) for x in words]
    pairs = set(zip([w for x in words for w in x], hashes.tolist(), strict=True))
    assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


def test_prefix_tree_finds_all_similar_sets():
    rng = random.Random(5)
    for _ in range(400):
        universe, percent = range(rng.choice([3, 8, 30])), rng.choice([50, 80, 90])
        sets = list({frozenset(rng.sample(universe, rng.randint(1, len(universe)))) for _ in range(rng.randint(1, 12))})
        tree = PrefixTree([np.array(sorted(x), np.uint64) for x in sets])
        for k, own in enumerate(sets):
            expected = {j for j, x in enumerate(sets) if j != k and 100 * len(own & x) >= percent * len(own | x)}
            assert set(tree.partners(k, percent)) == expected


def plain_groups(rows, size, percent):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    least = {}
    for (doc_id, _), r in zip(rows, root, strict=True):
        least[r] = min(least.get(r, doc_id), doc_id)
    return sorted((doc_id, len(s), least[r]) for (doc_id, _), s, r in zip(rows, sets, root, strict=True))


@pytest.mark.parametrize("part_sets", [4, 256])
def test_similar_groups_match_all_pairs(spark, monkeypatch, part_sets):
    monkeypatch.setattr(jaccard, "PART_SETS", part_sets)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2000)
    rng = random.Random(7)
    bases = [[rng.choice("abcdefghij") + str(rng.randint(0, 9)) for _ in range(40)] for _ in range(5)]
    rows = list(enumerate(ODD_TEXTS))
    for doc_id in range(len(rows), 120):
        words = list(rng.choice(bases)) if doc_id % 3 else [rng.choice("abc") for _ in range(rng.randint(0, 12))]
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            if words:
                words[rng.randrange(len(words))] = rng.choice("xyz")
        rows.append((doc_id, " ".join(words)))
    rows += rows[20:25]
    found = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80)
    assert sorted(map(tuple, found.collect())) == plain_groups(rows, 3, 80)


def test_similar_groups_of_nothing(spark):
    assert jaccard.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("pass_bytes", [1 << 20, 40])
def test_benchmark_passages_match_a_plain_search(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontaminate, "PASS_BYTES", pass_bytes)
    rng, size, word = random.Random(3), 3, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    documents = list(enumerate(ODD_TEXTS + [" ".join(rng.choice(["a", "b", "c", "é1", "D"]) for _ in range(rng.randint(0, 12))) for _ in range(60)]))
    items = [(k % 8, None if k == 3 else "-".join(rng.choice(["a", "b", "c", "é1", "D"]) for _ in range(rng.randint(0, 6)))) for k in range(10)]
    expected = []
    for doc_id, text in documents:
        words, hit, ids = re.findall(word, lowered(text)), set(), set()
        for item_id, item in items:
            own = re.findall(word, lowered(item))
            n = min(size, len(own))
            windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if own else set()
            for start in range(len(words) - n + 1):
                if tuple(words[start:start + n]) in windows:
                    hit |= set(range(start, start + n))
                    ids.add(str(item_id))
        expected.append((doc_id, len(words), len(hit), sorted(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()))
    # A column that clashes with a result is replaced.
    frame = spark.createDataFrame([(*row, 7) for row in documents], "doc_id long, text string, n_words int")
    found = decontaminate.find_benchmark_passages(frame, spark.createDataFrame(items, "item_id long, text string"), size)
    rows = found.withColumn("sha", digest(found.item_ids)).collect()
    assert sorted((r.doc_id, r.n_words, sum(r.hits), list(r.item_ids), r.sha) for r in rows) == expected


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(9)
    links = [(k, k + 1) for k in range(100, 140)] + [(200, k) for k in range(201, 230)] + [(300, 300)] + [(rng.randrange(400, 480), rng.randrange(400, 480)) for _ in range(60)]
    least = {node: node for link in links for node in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = components(spark.createDataFrame(rng.sample(links, len(links)), "a long, b long"), "components-test")
    assert sorted((r.node, r.label) for r in found.collect()) == sorted(least.items())


def test_sets_chained_by_chance_meet_only_their_neighbours(spark, monkeypatch):
    """Each set shares one n-gram with the next; only sets 0 and 100 are similar."""
    own = {k: [k, k + 1, *range(1000 * (k + 1), 1000 * (k + 1) + 18)] for k in range(100)}
    own[100] = [*own[0][:-1], 999]
    sets = spark.createDataFrame([(k, np.array(sorted(v), np.uint64).tobytes()) for k, v in own.items()], "node long, grams binary")
    by_gram = spark.createDataFrame([(k, gram) for k, v in own.items() for gram in v[:2]], "node long, gram long")
    members = spark.createDataFrame([(k, 0, len(own)) for k in own], "node long, cluster long, sets long")
    compared, tree_links = [], jaccard.tree_links
    monkeypatch.setattr(jaccard, "PART_SETS", 4)
    monkeypatch.setattr(jaccard, "tree_links", lambda tasks, percent: compared.append(tasks.count()) or tree_links(tasks, percent))
    found = jaccard.links_in_clusters(members, sets, by_gram, 90).collect()
    assert {frozenset(link) for link in found} == {frozenset((0, 100))}
    assert sum(compared) < 6 * len(own)


@pytest.mark.parametrize(("part_sets", "times"), [(64, 0), (4, 1)])
def test_first_ngrams_are_read_once_and_only_for_crowded_clusters(spark, monkeypatch, part_sets, times):
    monkeypatch.setattr(jaccard, "PART_SETS", part_sets)
    members = spark.createDataFrame([(k, 0, k) for k in range(100)], "node long, cluster long, label long")
    rows_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    by_gram = spark.createDataFrame([(k, gram) for k in range(100) for gram in (k, k + 1)], "node long, gram long").mapInArrow(counted, "node long, gram long")
    met = {}
    for row in jaccard.still_to_meet(members, by_gram).collect():
        met.setdefault((row.cluster, row.part, row.other), {})[row.node] = row.asks
    together = {frozenset((a, b)) for task in met.values() for a, asks in task.items() if asks for b in task if a != b}
    assert {frozenset((k, k + 1)) for k in range(99)} <= together
    assert rows_read.value == times * 200
