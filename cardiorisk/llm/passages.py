"""Removal of passages that repeat across documents.

Texts are cut into sentences and lines.  Each unit is normalised and hashed,
digests are grouped over the whole corpus, and the earliest occurrence (by
document, then position) is kept.  A run of later ones is followed word by word
into the sentences around it, as far as the text around the earliest occurrence
agrees.  It goes if it then has enough words: a short sentence may recur by
chance, a passage doesn't.  What was removed is told by its offsets in the
original text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiorisk.session import written

UNIT = re.compile(r"[^.!?\n]*(?:[.!?]+(?=\s|$)|\n|$|[.!?]+)")
LEAST_UNIT = 4  # words; a shorter sentence is taken together with the next one of its line

WORD = re.compile(r"\S+")
AROUND = 2  # units; a repeat that reached further would hold a whole unit, which is found itself

UNITS = "doc_id long, digest long, start int, stop int"
RUNS = "doc_id long, start int, stop int, first_doc_id long, first_start int, first_stop int, last_doc_id long, last_stop int"
SPANS = "doc_id long, spans array<struct<start:int,stop:int,first_doc_id:long>>"


def cut(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """Start, stop and words of each unit."""
    start, held = 0, []
    for sentence in UNIT.finditer(text):
        held += sentence[0].lower().split()
        if len(held) >= LEAST_UNIT or held and sentence[0].endswith("\n"):
            yield start, sentence.end(), held
            start, held = sentence.end(), []
    if held:
        yield start, len(text), held


def _units(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = [
            (doc, xxhash.xxh3_64_intdigest(" ".join(words)) - (1 << 63), start, stop)
            for doc, text in zip(frame["doc_id"], frame["text"], strict=True)
            for start, stop, words in cut(text)
        ]
        yield pd.DataFrame(rows, columns=["doc_id", "digest", "start", "stop"])


def _runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Neighbouring units become one run, with the places of its ends in the documents that had them first."""
    for frame in frames:
        rows = []
        for doc, units in zip(frame["doc_id"], frame["units"], strict=True):
            run = None
            for u in units:
                if run is None or u["start"] != run[2]:
                    rows.append(run := [doc, u["start"], None, u["first"]["doc_id"], u["first"]["start"], u["first"]["stop"], None, None])
                run[2], run[6], run[7] = u["stop"], u["first"]["doc_id"], u["first"]["stop"]
        yield pd.DataFrame(rows, columns=["doc_id", "start", "stop", "first_doc_id", "first_start", "first_stop", "last_doc_id", "last_stop"])


def _surroundings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text before and after each wanted place."""
    for frame in frames:
        rows = []
        for doc, text, places in zip(frame["doc_id"], frame["text"], frame["places"], strict=True):
            bounds = [0, *(stop for _, stop, _ in cut(text))]
            for at in places:
                k = bisect_left(bounds, at)
                rows.append((doc, at, text[bounds[max(0, k - AROUND)] : at], text[at : bounds[min(len(bounds) - 1, k + AROUND)]]))
        yield pd.DataFrame(rows, columns=["source", "place", "before", "after"])


def agreeing(own: list[str], other: list[str]) -> int:
    """How many words agree from the start on."""
    return next((k for k, (a, b) in enumerate(zip(own, other, strict=False)) if a != b), min(len(own), len(other)))


def extended(text: str, doc: int, runs: list[dict], least_words: int) -> list[dict]:
    """Spans of ``text``: runs with the words around them that agree, joined where they meet."""
    spans: list[dict] = []
    for k, run in enumerate(runs):
        start, stop = run["start"], run["stop"]
        # A document's own earlier copy must stay whole.
        copies = [run[f"{end}_stop"] for end in ("first", "last") if run[f"{end}_doc_id"] == doc]
        low = min(start, max([runs[k - 1]["stop"] if k else 0, *copies]))
        high = runs[k + 1]["start"] if k + 1 < len(runs) else len(text)
        after = run["after"][: max(0, start - run["last_stop"])] if run["last_doc_id"] == doc else run["after"]
        # No more of the text is split than could agree.
        left = list(WORD.finditer(text, max(low, start - 2 * len(run["before"]) - 1), start))[::-1]
        right = list(WORD.finditer(text, stop, min(high, stop + 2 * len(after) + 1)))
        if n := agreeing([w[0].lower() for w in left], run["before"].lower().split()[::-1]):
            start = left[n - 1].start()
        if n := agreeing([w[0].lower() for w in right], after.lower().split()):
            stop = right[n - 1].end()
        if spans and not text[spans[-1]["stop"] : start].strip():
            spans[-1]["stop"] = max(stop, spans[-1]["stop"])
        else:
            spans.append({"start": start, "stop": stop, "first_doc_id": run["first_doc_id"]})
    return [s for s in spans if len(text[s["start"] : s["stop"]].split()) >= least_words]


def repeated_passages(docs: DataFrame, least_words: int = 15) -> DataFrame:
    """Per document with something to remove: ``spans`` of (start, stop, first_doc_id).

    Offsets count characters of the text; ``first_doc_id`` holds the kept copy of
    the span's first whole unit.  Null and empty texts have no units.  Of repeated
    rows with one doc_id all count as one document: its first copy stays.  Offsets
    can't tell different texts of one doc_id apart: these take no part.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    digest = F.xxhash64("text")
    unclear = written(docs.groupBy("doc_id").agg(F.min(digest).alias("a"), F.max(digest).alias("b")).where("a <> b").select("doc_id"), "unclear_documents")
    if not unclear.isEmpty():
        docs = docs.join(unclear, "doc_id", "left_anti")
    units = docs.mapInPandas(_units, UNITS)
    first = F.min(F.struct("doc_id", "start", "stop"))
    repeated = written(units.groupBy("digest").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"), "repeated_units")
    later = units.join(repeated, "digest").where(F.struct("doc_id", "start") > F.struct("first.doc_id", "first.start"))
    placed = later.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "stop", "first"))).alias("units"))
    runs = written(placed.mapInPandas(_runs, RUNS), "repeated_runs")
    ends = runs.selectExpr("first_doc_id AS doc_id", "first_start AS place").union(runs.select("last_doc_id", "last_stop"))
    wanted = ends.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    around = written(docs.join(wanted, "doc_id").mapInPandas(_surroundings, "source long, place int, before string, after string").dropDuplicates(["source", "place"]), "surroundings")
    before = around.select(F.col("source").alias("first_doc_id"), F.col("place").alias("first_start"), "before")
    after = around.select(F.col("source").alias("last_doc_id"), F.col("place").alias("last_stop"), "after")
    run = F.struct("start", "stop", "first_doc_id", "first_stop", "last_doc_id", "last_stop", "before", "after")
    known = runs.join(before, ["first_doc_id", "first_start"]).join(after, ["last_doc_id", "last_stop"]).groupBy("doc_id").agg(F.sort_array(F.collect_list(run)).alias("runs"))

    def extend(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = [extended(text, doc, list(own), least_words) for doc, text, own in zip(frame["doc_id"], frame["text"], frame["runs"], strict=True)]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "spans": spans})[[bool(s) for s in spans]]

    return docs.join(known, "doc_id").select("doc_id", "text", "runs").mapInPandas(extend, SPANS).dropDuplicates(["doc_id"])


def without_passages(docs: DataFrame, least_words: int = 15) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text`` and told in ``removed``.

    Every row stays, also one whose whole text was a repeat (its text is then
    empty).  A column already named ``removed`` is replaced.
    """
    spans = repeated_passages(docs, least_words).select(F.col("doc_id").alias("span_doc"), F.col("spans").alias("removed"))
    joined = docs.drop("removed").join(spans, F.col("doc_id") == F.col("span_doc"), "left").drop("span_doc")
    length = F.length("text")
    bounds = F.array_sort(F.flatten(F.array(F.array(F.lit(0)), F.transform("removed", lambda s: s["stop"]))))
    kept = F.transform(
        bounds,
        lambda b, i: F.substring(F.col("text"), b + 1, F.coalesce(F.get(F.col("removed"), i)["start"], length) - b),
    )
    return joined.withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "")))
