"""Phrase mining against a count of every phrase. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cardiorisk.llm import collocations

DOCS = "doc_id long, lang string, text string, prefix string, n int"


def brute(rows: list[tuple], longest: int, least: int, most: int) -> list[tuple]:
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    often = {p: n for p, n in counts.items() if n >= least and len(p[1]) > 1}
    out = []
    for (lang, phrase), a in often.items():
        k = len(phrase)
        if any(g == lang and n >= a and len(q) > k and any(q[i : i + k] == phrase for i in range(len(q) - k + 1)) for (g, q), n in often.items()):
            continue
        cuts = []
        for i in range(1, k):
            left, right = counts[lang, phrase[:i]], counts[lang, phrase[i:]]
            cuts.append((1000 * a * total[lang] // (left * right), i, left, right))
        score, _, left, right = min(cuts)
        out.append((lang, -score, -a, " ".join(phrase).encode(), left, right, total[lang]))
    ranked, last = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(out):
        last[lang] += 1
        if last[lang] <= most:
            ranked.append((lang, last[lang], phrase.decode(), -a, left, right, n, -score))
    return ranked


def texts(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["The", "the", "of", "é", "Éa", "x\x1fy", "日本", "a'b", "-", "und", *(f"w{i}" for i in range(12))]
    weights = [1 / (i + 1) for i in range(len(words))]
    signs = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r", "? "]
    out = []
    for i in range(n):
        text = "".join(w + rng.choice(signs) for w in rng.choices(words, weights, k=rng.randint(0, 60)))
        if rng.random() < 0.3:
            text += " one two three four five six seven"
        out.append((rng.choice(["en", "en", "fr", None, "und"]), text))
    return [*out, ("en", None), ("fr", ""), (None, ". , \n"), ("en", "zz " * 3000), ("de", "once")]


@pytest.mark.parametrize(("small", "hot"), [(False, 1000), (True, 5)])
def test_phrases_equal_brute_force(spark, monkeypatch, small, hot):
    if small:  # many stripes for each prefix, with hot ones in parts
        monkeypatch.setattr(collocations, "CHARS", 500)
        monkeypatch.setattr(collocations, "WORDS", 300)
    monkeypatch.setattr(collocations, "HOT", hot)
    rows = texts(3, 400)
    docs = spark.createDataFrame([(i, *r, "p", 1) for i, r in enumerate(rows)], DOCS).repartition(5)
    got = collocations.top_phrases(collocations.phrases(docs, 5, 6), 60)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(brute(rows, 5, 6, 60))


def test_scores_past_64_bits(spark):
    counts = spark.createDataFrame([("en", "", "a", "a", 3 * 10**12), ("en", "", "b", "b", 10**12), ("en", "a", "b", "a b", 10**12 - 1)], "lang string, prefix string, word string, phrase string, n long")
    totals = spark.createDataFrame([("en", 10**15 + 7)], "lang string, total long")
    row = collocations.top_phrases(collocations.Phrases(counts, totals, 2), 5).first()
    assert row["score"] == 1000 * (10**12 - 1) * (10**15 + 7) // (3 * 10**24)


def test_no_texts(spark):
    assert collocations.top_phrases(collocations.phrases(spark.createDataFrame([], DOCS)), 5).count() == 0
