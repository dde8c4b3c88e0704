"""Fitted and counting models: exact parts against plain versions, fitted parts on rows that they haven't seen."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from cabmeter.llm import blocks, language, personal, tokencount, toxicity
from cabmeter.llm.lmscore import score_texts
from cabmeter.llm.samples import class_sample


def test_text_scores_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 300)
    rng = random.Random(1)
    rows = [(k, None if k % 13 == 0 else " ".join(rng.choice(["a", "B", "b", "ccc", "dé"]) for _ in range(rng.randint(0, 9)))) for k in range(200)]
    tokens = lambda text: [word.lower() for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]
    known = Counter(t for k, text in rows if zlib.crc32(str(k).encode()) % 10 for t in tokens(text))
    total, kinds = sum(known.values()), len(known)
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.crc32(F.col("doc_id").cast("string")) % 10 != 0).collect()
    assert len(found) == len(rows)
    for row in found:
        own = tokens(rows[row.doc_id][1])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(known[t] > 0 for t in own), total)
        assert math.isclose(row.base_score, sum(math.log10((known[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in own), rel_tol=1e-9)
        assert row.score < 0


def test_token_counts_match_a_unigram_tokenizer():
    rng = random.Random(2)
    for _ in range(500):
        pieces = {"".join(rng.choice("ab▁c") for _ in range(rng.randint(1, 4))): float(-rng.randint(0, 3)) for _ in range(rng.randint(2, 12))}
        pieces |= {char: -3.0 for char in "abc▁" if char not in pieces}
        tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items()], 0, False))
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
        text, count = "".join(rng.choice("abc ") for _ in range(rng.randint(1, 14))), tokencount.chunk_counter(pieces)
        assert sum(count("▁" + word) for word in text.removeprefix(" ").split(" ")) == len(tokenizer.encode(text).ids)


def test_token_counts_of_odd_texts(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "ab"), (4, "é")], "doc_id long, text string")
    counts = {r.doc_id: r.n_tokens for r in tokencount.count_tokens(rows, pieces={"▁": -1.0, "a": -1.0, "b": -1.0, "▁ab": -1.0}).collect()}
    assert counts == {1: 0, 2: 0, 3: 1, 4: 3}


def test_token_counts_of_a_long_text_without_spaces_need_little_memory():
    count, chunk = tokencount.chunk_counter({"a": -1.0, "ab": -1.5, "bca": -2.0}), "abcaé" * 40_000
    tracemalloc.start()
    found = count(chunk)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # The automaton copies the text at four bytes a character; nothing else grows with it.
    assert found == 40_000 * count("abcaé") and peak < 4 * len(chunk) + 10_000


def test_fixed_spans_match_the_patterns():
    """Digits and addresses here are random strings made up for the test."""
    rng, digits = random.Random(2), lambda text: re.sub("[^0-9]", "", text)
    for _ in range(8000):
        text = "".join(rng.choice("0123456789012 .@-+a(") for _ in range(rng.randint(0, 50)))
        expected = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        expected += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
        expected += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m[0])) <= 19 and personal.passes_luhn(digits(m[0]))]
        expected += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
        assert personal.fixed_spans(text) == expected


def test_all_texts_teach_the_personal_data_field():
    """Numbers and addresses are made up for the test."""
    texts = ["a " + "7 x " * 500] + [f"{letter} {k} w a{k}@b.example" for letter in "bcdyz" for k in range(20)]
    dealt = personal.dealt_regions(texts, 101)
    assert set(dealt) == set(texts) and all(len(chosen) == 1 for chosen in dealt.values())
    assert personal.dealt_regions(texts[::-1], 101) == dealt
    assert {text[0] for text in personal.dealt_regions(texts, 50)} >= set("bcdyz")
    late = ["a " + "7 x " * 2000] + [f"z{k} w a{k}@b.example" for k in range(50)]
    weights = personal.fit_segments(late)
    assert weights[personal.KINDS.index("email")] @ np.array(personal.features("c1@d.example", 1)) > 0


def test_redaction_names_the_kind(spark):
    """The address is made up for the test."""
    rows = spark.createDataFrame([(1, "é mail a.b@c.example now"), (2, None), (3, "clean")], "doc_id long, text string")
    found = personal.find_personal_data(rows)
    texts = {r.doc_id: r.text for r in found.select("doc_id", personal.redacted(F.col("text"), F.col("spans")).alias("text")).collect()}
    assert texts == {1: "é mail [EMAIL] now", 2: None, 3: "clean"}


def made_up_text(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_languages_are_told_apart():
    rng, kinds = random.Random(4), {"aa": ["the", "ing", "er", "on"], "bb": ["che", "ür", "ung", "ein"]}
    sample = pd.DataFrame([(made_up_text(rng, s, 30), lang) for lang, s in kinds.items() for _ in range(60)], columns=["text", "lang"])
    model = language.fit_languages(sample)
    unseen = [(made_up_text(rng, s, 12), lang) for lang, s in kinds.items() for _ in range(50)]
    names, score, accepted = language.predicted(model, [text for text, _ in unseen] + ["", "12 !", "ωμ " * 40])
    assert names[:-3] == [lang for _, lang in unseen] and accepted[:-3].all()
    assert names[-3:-1] == ["und", "und"] and not accepted[-3:].any() and ((score >= 0) & (score <= 1)).all()
    top = model.orders[-1]
    contexts = np.unique(top.grams // model.letters)[:20]
    keys = (contexts[:, None] * model.letters + np.arange(model.letters)).ravel()
    totals = np.exp(language.log_probabilities(model, keys, len(model.orders))).reshape(len(contexts), model.letters, -1).sum(axis=1)
    assert np.allclose(totals, 1, atol=1e-4)


def test_long_texts_may_differ_in_topic():
    """Each made-up text prefers some words, as texts on one topic do."""
    rng = random.Random(8)
    words = made_up_text(rng, ["the", "ing", "er", "on", "ti", "ca"], 300).split()

    def on_topic(n):
        preferred = rng.sample(words, 30)
        return " ".join(rng.choice(preferred if rng.random() < 0.5 else words) for _ in range(n))

    model = language.fit_languages(pd.DataFrame({"text": [on_topic(rng.choice([40, 2000])) for _ in range(80)], "lang": "aa"}))
    assert language.predicted(model, [on_topic(40_000) for _ in range(30)])[2].all()
    other = made_up_text(rng, ["xu", "wok", "zy", "qa"], 20_000)
    assert not language.predicted(model, [other, other[:500]])[2].any()


def test_samples_hold_classes_of_long_texts(spark):
    rows = [(k, "é b " * (500 if k % 2 else 5), k % 2) for k in range(60)] + [(k, "é b " * (500 if k % 4 else 5), 2) for k in range(60, 100)] + [(100, None, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kind int")
    for source in ((documents,), (documents.drop("text"), documents.drop("kind"))):
        found = class_sample(source[0], "kind", 1000, 300, *source[1:])
        assert found["kind"].value_counts().to_dict() == {0: 30, 1: 30, 2: 40}
        assert found["text"].map(lambda text: len(text.encode())).between(20, 310).all()
        few = class_sample(source[0], "kind", 5, 300, *source[1:])
        assert set(few["kind"]) == {0, 1, 2} and (few["text"][few["kind"] == 2].str.len() == 20).all()


def test_samples_hold_excerpts_of_very_long_texts(spark):
    """The product of the text's length and the limit doesn't fit into 32 bits."""
    documents = spark.createDataFrame([(1, "é b " * 40_000, "fr"), (2, "", "fr")], "doc_id long, text string, lang string")
    found = class_sample(documents, "lang", 500, 20_000, whole_first=False)
    assert sorted(len(text) for text in found["text"]) == [0, 16_000]


def test_toxic_words_are_found_in_unseen_texts():
    """The insults are ordinary words that the test declares toxic."""
    rng = random.Random(6)

    def text(toxic):
        words = [rng.choice("abcdefghij") + rng.choice("klmnopqrst") for _ in range(40)]
        for _ in range(3 * toxic):
            words[rng.randrange(40)] = rng.choice(["Turnip,", "cabbage", "radish"])
        return " ".join(words)

    field = toxicity.fit_field(pd.DataFrame([(text(k % 2), k % 2) for k in range(400)], columns=["text", "toxic"]))
    unseen = pa.array([text(k % 2) for k in range(100)] + ["", None], pa.string())
    bounds, chance = toxicity.marginals(field, unseen)
    spans = toxicity.toxic_spans(unseen, bounds, chance)
    assert [bool(x) for x in spans] == [bool(k % 2) for k in range(100)] + [False, False]
    first = spans[1][0]
    assert set(re.findall("[a-z]+", unseen[1].as_py()[first["start"]:first["end"]].lower())) <= {"turnip", "cabbage", "radish"}


def test_odds_match_all_tag_sequences():
    rng = np.random.default_rng(3)
    lifts, changes, bounds = rng.uniform(0.2, 4, 5), rng.normal(size=(2, 2)), np.array([0, 1, 1, 5])
    forward, backward = toxicity.odds(bounds, lifts, changes)
    for start, end in ((0, 1), (1, 5)):
        weight = {}
        for code in range(2 ** (end - start)):
            tags = [code >> k & 1 for k in range(end - start)]
            weight[tuple(tags)] = np.prod([lifts[start + k] ** t for k, t in enumerate(tags)]) * np.exp(sum(changes[a][b] for a, b in zip(tags, tags[1:])))
        for k in range(end - start):
            toxic = sum(w for tags, w in weight.items() if tags[k]) / sum(w for tags, w in weight.items() if not tags[k])
            assert math.isclose(toxic, forward[start + k] * backward[start + k], rel_tol=1e-9)


def test_every_letter_of_a_large_alphabet_counts():
    """The last two languages differ only in rare letters, and every common letter of the first is used."""
    rng = random.Random(11)
    every = [chr(code) for code in range(0x20000) if chr(code).isalpha() and chr(code).lower() == chr(code)]
    assert len(every) > 60_000
    rare = {"x": every[-400:-200], "y": every[-200:]}
    words = lambda letters: " ".join("".join(rng.choices(letters, k=4)) for _ in range(60))
    rows = [("all", "".join(every[k::8])) for k in range(8)] + [(lang, words(letters)) for lang, letters in rare.items() for _ in range(20)]
    model = language.fit_languages(pd.DataFrame(rows, columns=["lang", "text"]))
    assert len(model.orders) == 4 and model.letters ** 4 <= 2 ** 64
    assert language.predicted(model, [words(rare["x"]), words(rare["y"]), "\U0001F600 \U0001F680", ""])[0] == ["x", "y", "und", "und"]


def test_pieces_of_a_long_text_add_up(monkeypatch):
    rng = random.Random(12)
    words = lambda letters, n: " ".join("".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(n))
    rows = [(lang, words(letters, 50)) for lang, letters in (("a", "abcde"), ("b", "defgh\U00020000")) for _ in range(12)]
    model = language.fit_languages(pd.DataFrame(rows, columns=["lang", "text"]))
    texts = [words("abcdefgh\U00020000!", n) for n in (0, 1, 30, 400, 2, 0, 90)]
    whole = language.text_sums(model, texts, with_squares=True)
    monkeypatch.setattr(language, "TOGETHER", 37)
    for found, expected in zip(language.text_sums(model, texts, with_squares=True), whole, strict=True):
        assert np.allclose(found, expected, rtol=1e-9)


def test_found_spans_touch_no_fixed_one():
    """The addresses and numbers are made up for the test; the field is made eager, so that many spans compete."""
    rng = random.Random(13)
    parts = ["ann@example.org", "4111 1111 1111 1111", "10.0.0.1", "+1 (555) 010-0199", "555 0100", "bob@host", "call", "1234567890"]
    texts = [" ".join(rng.choices(parts, k=12)) for _ in range(120)]
    weights = personal.fit_segments(texts[:60])
    weights[:, 0] += 4
    added = 0
    for text in texts[60:]:
        fixed = personal.fixed_spans(text)
        expected = [s for s in personal.learned_spans(text, weights) if all(s[2] <= a or s[1] >= b for _, a, b in fixed)]
        found = [(s["kind"], s["start"], s["end"]) for s in personal.all_spans(text, weights) if not s["fixed"]]
        assert sorted(found) == sorted(expected)
        added += len(found)
    assert added
