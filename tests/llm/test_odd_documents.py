"""Rows that once broke corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import math
import random

from cardiorisk.llm import language, mixing, passages, warc
from cardiorisk.session import scratch_path


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words)) + "."


def test_archive_with_impossible_lengths(spark):
    forged = [f"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: {n}\r\n\r\nx" for n in ("9" * 25, "-5", "99999999", "x")]
    pages = [(i, f"u{i}", f"page {i} {text}") for i, text in enumerate([*forged, "plain"])]
    path = scratch_path(spark, "forged")
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, payload string"), path)
    archive = warc.Archive(spark, path)
    assert not archive.any_cut
    assert sorted(r["payload"].decode() for r in archive.with_payloads().collect()) == sorted(p[2] for p in pages)


def test_texts_of_one_key_stay_whole(spark):
    shared = prose(1, 30)
    rows = [(1, shared + " " + prose(2, 9)), (2, prose(3, 9) + " " + shared), (2, prose(4, 60)), (3, shared), (3, shared)]
    out = passages.without_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in out if r["doc_id"] == 2) == sorted(t for i, t in rows if i == 2)
    assert [r["text"] for r in out if r["doc_id"] == 3] == ["", ""]


def test_signs_are_no_letters():
    assert not any(map(language.has_letter, ["½ ² 12", "", "_-_", "٣"]))
    assert all(map(language.has_letter, ["½ a", "²é", "日"]))


def test_small_sources_reach_their_targets(spark):
    rng = random.Random(5)
    rows = [(i, " ".join("w" * rng.randint(1, 200)), source) for i, source in enumerate(s for s, n in (("a", 40), ("b", 15), ("c", 7), (None, 30)) for _ in range(n))]
    docs = spark.createDataFrame([*rows, (None, "x y", "a"), (999, None, "b")], "doc_id long, text string, source string")
    got = mixing.with_copies(docs).selectExpr("coalesce(source, '-') AS s", "mix.*").toPandas()
    for _, own in got.groupby("s"):
        assert math.isclose((own["size"] * own["copies"]).sum(), own["target"].iloc[0], abs_tol=1.5 * own["size"].max())
    assert set(got["copies"]) <= {0, 1, 2, 3}
