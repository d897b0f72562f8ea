"""Toxic language: a learned lexicon, matched with spelling errors, weighed in context.

The lexicon comes from labelled rows: words, and beginnings shared by many
inflected forms, that occur in toxic texts and hardly elsewhere.  It is kept as a
trie.  Words are matched by walking the trie with a Levenshtein automaton, so a
term is found within one edit; ordinary words that merely resemble a term are
learned too and don't count.  Each hit is weighed by its surroundings: a term
inside quotation marks or after a verb of saying is reported, not used.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiorisk.llm.memo import Memo
from cardiorisk.llm.sampling import labelled_sample
from cardiorisk.session import written

EDGE = ".,;:!?()[]{}…-*_~#%$&|<>/\\"
OPENING, CLOSING = "\"'“‘«„»", "\"'”’»«“"
SAYING = frozenset("said says called calls wrote writes quoted quote".split())
SHORTEST, LONGEST = 4, 8  # letters of a beginning
FUZZY_FROM = 5  # shorter terms resemble too many words

EXACT, MISSPELLED, REPORTED, BASE = 0.96, 0.85, 0.5, 0.01


class FuzzyTrie:
    """A trie of terms, walked with up to one edit.

    A state is the set of (node, edits) that the letters so far allow.  States
    and their transitions are made when first needed and then kept, so most words
    end after a few dictionary look-ups.
    """

    def __init__(self, words: list[str], beginnings: list[str]):
        self.children: list[dict[str, int]] = [{}, {}]
        self.ends: dict[int, str] = {}
        self.open: set[int] = set()  # nodes that any further letters may follow
        # Nodes under the second root admit no edit.
        for term in words:
            self._add(term, 0 if len(term) >= FUZZY_FROM else 1)
        for term in beginnings:
            self.open.add(self._add(term, 1))
        self.moves = Memo(self._move, limit=200_000)
        self.start = self._closed({(0, 0), (1, 1)})

    def _add(self, term: str, node: int) -> int:
        for letter in term:
            if letter not in self.children[node]:
                self.children.append({})
                self.children[node][letter] = len(self.children) - 1
            node = self.children[node][letter]
        self.ends[node] = term
        return node

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """With the nodes that are reached by leaving out a letter of the term."""
        return frozenset(state | {(child, 1) for node, edits in state if not edits for child in self.children[node].values()})

    def _move(self, key: tuple[frozenset, str]) -> frozenset:
        state, letter = key
        after = set()
        for node, edits in state:
            if node in self.open:
                after.add((node, edits))
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if not edits:
                after.add((node, 1))
                after.update((child, 1) for child in self.children[node].values())
        return self._closed(after)

    def match(self, word: str) -> tuple[str, int] | None:
        """The nearest term and its edits, or None."""
        state = self.start
        for letter in word:
            state = self.moves[state, letter]
            if not state:
                return None
        # Beginnings count as exact: their nodes carry the edit they may not make.
        found = [(0 if node in self.open or self.ends[node] == word else edits, self.ends[node]) for node, edits in state if node in self.ends]
        return min(found)[::-1] if found else None


class Lexicon:
    """Scores texts by the terms in them."""

    def __init__(self, words: list[str], beginnings: list[str], ordinary: set[str] = frozenset()):
        self.words, self.beginnings, self.ordinary = words, beginnings, ordinary
        self.trie = FuzzyTrie(words, beginnings)
        self.hits = Memo(self._hit)

    def _hit(self, token: str) -> tuple[str, float] | None:
        word = token.strip(EDGE + OPENING + CLOSING)
        found = self.trie.match(word)
        if not found or found[1] and word in self.ordinary:
            return None
        term = next((b for b in self.beginnings if found[0].startswith(b)), found[0])  # all forms are one term
        return term, MISSPELLED if found[1] else EXACT

    @staticmethod
    def reported(tokens: list[str], at: int, window: int = 12) -> bool:
        """Whether the token stands in a quotation or right after a verb of saying."""
        if any(t.strip(EDGE) in SAYING for t in tokens[max(0, at - 3) : at]):
            return True
        for before in range(at, max(-1, at - window), -1):
            token = tokens[before].strip(EDGE)
            if token[:1] and token[0] in OPENING:
                return any(t.strip(EDGE)[-1:] and t.strip(EDGE)[-1] in CLOSING for t in tokens[at : at + window])
            if before < at and token[-1:] and token[-1] in CLOSING:
                return False
        return False

    def score(self, text: str | None) -> float:
        tokens = (text or "").lower().split()
        found = [(i, hit) for i, hit in enumerate(map(self.hits.__getitem__, tokens)) if hit]
        strongest: dict[str, float] = {}
        for i, (term, weight) in found:
            strongest[term] = max(strongest.get(term, 0.0), weight * (REPORTED if self.reported(tokens, i) else 1.0))
        return 1.0 - (1.0 - BASE) * math.prod(1.0 - w for w in strongest.values())


def _term_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of either label that hold a word (marked by a final blank) or a beginning."""
    counts = {0: Counter(), 1: Counter()}
    for frame in frames:
        for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
            words = {w for t in text.lower().split() if (w := t.strip(EDGE + OPENING + CLOSING)).isalpha() and len(w) >= SHORTEST}
            terms = {w + " " for w in words}
            terms.update(w[:n] for w in words for n in range(SHORTEST, min(LONGEST, len(w)) + 1))
            counts[int(toxic)].update(terms)
    terms = list(counts[0].keys() | counts[1].keys())
    yield pd.DataFrame({"term": pd.Series(terms, dtype=object), "clean": [counts[0][t] for t in terms], "toxic": [counts[1][t] for t in terms]})


def fit(docs: DataFrame, labels: DataFrame, texts_per_label: int = 4000, least_share: float = 0.01, seed_terms: tuple[str, ...] = ()) -> Lexicon:
    """A lexicon from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Reads about ``texts_per_label`` texts of each label, chosen by hash.
    Texts that share their eight least word hashes count once: a text copied many times
    would make its rare words look telling.  A term needs ``least_share`` of the
    toxic texts, five at least, and must be 50 times rarer among the others.
    Null texts and labels are left out; without toxic rows only ``seed_terms``,
    if any, make up the lexicon.
    """
    chosen = labelled_sample(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")), "toxic", "doc_id", texts_per_label)
    # The sample has a fixed size, so it can be sent to every task.
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    least = F.slice(F.array_sort(F.transform(F.array_distinct(F.split("text", r"\s+")), lambda w: F.xxhash64(w))), 1, 8)
    sample = written(rows.withColumn("least", least).dropDuplicates(["toxic", "least"]).drop("least"), "toxicity_sample")
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = n.get(1, 0), n.get(0, 0)
    enough = max(5, math.ceil(least_share * n_toxic))
    counts = sample.mapInPandas(_term_counts, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    telling = (F.col("toxic") >= enough) & ((F.col("clean") + 0.5) / max(1, n_clean) <= 0.02 * F.col("toxic") / max(1, n_toxic) + 0.5 / max(1, n_clean))
    told = {r["term"]: r["toxic"] for r in counts.where(telling).collect()}
    words, beginnings = list(seed_terms), []
    whole = [t[:-1] for t in told if t[-1] == " "]
    for term in sorted((t for t in told if t[-1] != " "), key=lambda t: (len(t), t)):
        if any(term.startswith(b) for b in beginnings) or any(w.startswith(term) for w in words):
            continue
        # One word behind nearly all occurrences is a term itself; else the beginning is.
        main = max((w for w in whole if w.startswith(term)), key=lambda w: told[w + " "], default=None)
        if main and told[main + " "] >= 0.8 * told[term]:
            words.append(main)
        else:
            beginnings.append(term)
    # A beginning admits no edit; its full forms do.
    words += sorted(w for w in whole if any(w.startswith(b) for b in beginnings))
    found = Lexicon(words, beginnings)
    shared = sample.sparkSession.sparkContext.broadcast(found)

    def alike(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Words of texts that aren't toxic, one edit from a term."""
        own = shared.value
        for frame in frames:
            tokens = {t for text in frame["text"] for t in text.lower().split()}
            yield pd.DataFrame({"word": [t.strip(EDGE + OPENING + CLOSING) for t in tokens if own.hits[t]]}, dtype=object)

    near = sample.where("toxic = 0").mapInPandas(alike, "word string").distinct().collect()
    return Lexicon(words, beginnings, {r["word"] for r in near})


def score_with(spark: SparkSession, lexicon: Lexicon) -> Column:
    """A column function: text to a score from 0 to 1; null and empty texts get the least."""
    shared = spark.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score, na_action=None).astype(float)

    return score
