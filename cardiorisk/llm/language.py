"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; a forward pass over its characters
adds up the probabilities of all of them.  A text's likelihood is the product
over its words, and Bayes' rule gives the language.  The piece probabilities are
fitted by expectation-maximisation on word counts of a bounded labelled sample.
"""

from __future__ import annotations

import json
import re
import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiorisk.llm.bpe import WORD_END, byte_symbols
from cardiorisk.llm.sampling import labelled_sample

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    """Whether ``text`` has a letter; signs like a half or a squared are none."""
    return any(any(map(str.isalpha, run[0])) for run in LETTERS.finditer(text))


#: Common characters between words become blanks first: "word," and "word" are then one key.
COMMON = (string.punctuation + string.digits).encode()
BLANKS = bytes.maketrans(COMMON, b" " * len(COMMON))
STOP = b" "  # ends each word; pieces that close a word carry it


class Pieces:
    """The vocabulary, and the cuts that words allow.

    Words of equal length are handled together as a matrix of bytes.  Their
    substrings, up to the length of the longest piece, are looked up by rolling
    hash in tables without collisions.
    """

    SLOTS, STEP, TURN = 1 << 22, np.uint64(1_099_511_628_211), np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            vocab = json.load(f)["model"]["vocab"]
        byte = {s: bytes([b]) for b, s in enumerate(byte_symbols())}
        spelled = {k: b"".join(byte[c] for c in t.removesuffix(WORD_END)) for t, k in vocab.items()}
        # Pieces that hold a blank occur in no word.
        spelled = {k: spelled[k] + STOP * t.endswith(WORD_END) for t, k in vocab.items() if STOP not in spelled[k]}
        self.size, self.longest = max(vocab.values()) + 1, max(map(len, spelled.values()))
        self.hashes = np.zeros(self.size + 1, np.uint64)
        for k, t in spelled.items():
            self.hashes[k] = self._hashes(np.frombuffer(t, np.uint8))
        self._fill_tables()

    def _fill_tables(self) -> None:
        left, self.tables = np.flatnonzero(self.hashes), []
        while len(left):  # what collides in one table goes to the next
            table = np.full(self.SLOTS, self.size, np.int32)
            slots = self._slots(self.hashes[left], len(self.tables))
            table[slots] = left
            left = left[table[slots] != left]
            self.tables.append(table)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "tables"}

    def __setstate__(self, state: dict) -> None:
        """The tables are mostly empty: each worker fills its own."""
        self.__dict__.update(state)
        self._fill_tables()

    def _hashes(self, spelled: np.ndarray) -> np.uint64:
        value = np.zeros(1, np.uint64)
        for byte in spelled:
            value = value * self.STEP + np.uint64(byte) + np.uint64(1)
        return value[0]

    def _slots(self, hashes: np.ndarray, table: int) -> np.ndarray:
        return ((hashes * (self.TURN + np.uint64(2 * table))) >> np.uint64(42)).astype(np.int64)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece ids; ``size`` where there is no such piece."""
        ids = np.full(len(hashes), self.size, np.int32)
        for k, table in enumerate(self.tables):
            found = table[self._slots(hashes, k)]
            same = self.hashes[found] == hashes
            ids[same] = found[same]
        return ids

    def cuts(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words of equal length together: their places, and the ids of the pieces by [end, bytes - 1, word].

        An end's pieces that would begin before the word are missing ones.
        """
        by_length = defaultdict(list)
        for place, word in enumerate(words):
            spelled = word.encode("utf-8", "replace") + STOP
            by_length[len(spelled)].append((place, spelled))
        for length, group in by_length.items():
            letters = np.frombuffer(b"".join([w for _, w in group]), np.uint8).reshape(-1, length).T.astype(np.uint64) + np.uint64(1)
            ids = np.full((length + 1, min(length, self.longest), len(group)), self.size, np.int32)
            hashes = np.zeros_like(letters)  # by start
            for size in range(1, ids.shape[1] + 1):
                hashes = hashes[: length - size + 1] * self.STEP + letters[size - 1 :]
                ids[size:, size - 1] = self._find(hashes.ravel()).reshape(hashes.shape)
            yield np.array([p for p, _ in group]), ids


@np.errstate(divide="ignore", over="ignore")  # a word's end alone can't be cut into pieces
def forward(ids: np.ndarray, prob: np.ndarray) -> np.ndarray:
    """Log probability of each word's beginnings, over all segmentations, by [end, word, language]."""
    logs = np.zeros((len(ids), ids.shape[2], prob.shape[1]))
    sums, scale = np.ones_like(logs), 0.0
    for end in range(1, len(ids)):
        reach = min(end, ids.shape[1])
        sums[end] = np.einsum("swl,swl->wl", sums[end - reach : end][::-1], prob[ids[end, :reach]])
        logs[end] = np.log(sums[end]) + scale
        if end % 16 == 0:
            # Long words would underflow.  What a piece can bridge is never as unlikely as the bound.
            by = sums[end].copy()
            scale = scale + np.log(by)
            near = slice(max(0, end - ids.shape[1]), end + 1)
            sums[near] = np.minimum(sums[near] / by, 1e300)
    return logs


def backward(ids: np.ndarray, prob: np.ndarray) -> np.ndarray:
    """As ``forward``, for what follows each place of a word."""
    turned = np.full_like(ids, len(prob) - 1)
    for size in range(1, ids.shape[1] + 1):
        turned[size:, size - 1] = ids[size:, size - 1][::-1]
    return forward(turned, prob)[::-1]


class LanguageModel:
    """Scores texts; remembers the words it has seen while its worker lives."""

    def __init__(self, pieces: Pieces, languages: list[str], prob: np.ndarray, prior: np.ndarray, limit: int = 600_000):
        self.pieces, self.languages, self.prob, self.prior, self.limit = pieces, languages, prob, prior, limit
        self.rows: dict[bytes, int] = {}
        self.scores = np.zeros((0, len(languages)))

    def word_scores(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(self.languages)))
        for places, ids in self.pieces.cuts(words):
            out[places] = forward(ids, self.prob)[-1]
        return out

    def learn(self, tokens: list[bytes]) -> None:
        """Scores for text between white space: the sum over its runs of letters."""
        runs = [LETTERS.findall(t.decode()) for t in tokens]
        words = list({w for own in runs for w in own})
        place = {w: k for k, w in enumerate(words)}
        scores = self.word_scores(words)
        new = np.zeros((len(tokens), len(self.languages)))
        owners = np.repeat(np.arange(len(tokens)), [len(own) for own in runs])
        np.add.at(new, owners, scores[[place[w] for own in runs for w in own]])
        self.scores = np.concatenate([self.scores, new])

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        names, best = [], []
        for at in range(0, len(texts), 500):
            split = [(t or "").lower().encode("utf-8", "replace").translate(BLANKS).split() for t in texts[at : at + 500]]
            if len(self.rows) > self.limit:
                self.rows, self.scores = {}, self.scores[:0]
            known = self.rows
            new = [t for t in {t for tokens in split for t in tokens} if t not in known]
            if new:
                known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                self.learn(new)
            for text, tokens in zip(texts[at : at + 500], split, strict=True):
                if not self.languages or not has_letter(text or ""):
                    names.append(UNKNOWN)
                    best.append(0.0)
                    continue
                total = self.prior + self.scores[np.fromiter(map(known.__getitem__, tokens), int, len(tokens))].sum(axis=0)
                k = int(total.argmax())
                names.append(self.languages[k])
                best.append(float(1 / np.exp(total - total[k]).sum()))
        return names, best


def expected_counts(pieces: Pieces, prob: np.ndarray, words: list[str], counts: np.ndarray) -> np.ndarray:
    """How often each piece is used in ``words``, averaged over all segmentations (pieces x languages)."""
    used = np.zeros_like(prob)
    for places, ids in pieces.cuts(words):
        before, after = forward(ids, prob), backward(ids, prob)
        for end in range(1, len(ids)):
            reach = min(end, ids.shape[1])
            rest = before[end - reach : end][::-1] + after[end] - before[-1]
            share = prob[ids[end, :reach]] * np.exp(np.minimum(rest, 700)) * counts[places]
            for lang in range(prob.shape[1]):
                used[:, lang] += np.bincount(ids[end, :reach].ravel(), share[..., lang].ravel(), minlength=len(prob))
    return used


def fit(labelled: DataFrame, vocabulary: str, docs_per_language: int = 1000, rounds: int = 2) -> LanguageModel:
    """A model from rows of (doc_id, text, lang).

    The fit reads about ``docs_per_language`` documents of each language,
    chosen by hash; rows without text or language teach nothing.  Without any
    row every text is ``und``.
    """
    spark = labelled.sparkSession
    pieces = Pieces(vocabulary)
    sample = labelled_sample(labelled.where(F.col("text").isNotNull()), "lang", "doc_id", docs_per_language)
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counted = sample.select("lang", words.alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n")).persist()
    languages = sorted(r[0] for r in counted.select("lang").distinct().collect())
    column = {x: k for k, x in enumerate(languages)}
    prob = np.full((pieces.size + 1, len(languages)), 1.0 / pieces.size)
    prob[-1] = 0.0
    for _ in range(rounds if languages else 0):
        shared = spark.sparkContext.broadcast((pieces, prob))

        def count(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            own, p = shared.value
            used = np.zeros_like(p)
            for frame in frames:
                codes, names = pd.factorize(frame["word"])
                counts = np.zeros((len(names), p.shape[1]))
                np.add.at(counts, (codes, frame["lang"].map(column).to_numpy()), frame["n"].to_numpy())
                used += expected_counts(own, p, list(names), counts)
            ids, langs = np.nonzero(used)
            yield pd.DataFrame({"piece": ids, "column": langs, "used": used[ids, langs]})

        sums = counted.mapInPandas(count, "piece int, column int, used double").groupBy("piece", "column").agg(F.sum("used").alias("used")).toPandas()
        used = np.zeros_like(prob)
        used[sums["piece"], sums["column"]] = sums["used"]
        everywhere = used.sum(axis=1, keepdims=True) / used.sum()
        # Pieces unseen in one language fall back to their share in all, those unseen at all to a trace.
        prob = used + 20 * everywhere + 0.01
        prob[-1] = 0.0
        prob /= prob.sum(axis=0)
    counted.unpersist()
    return LanguageModel(pieces, languages, prob, np.zeros(len(languages)))


def identify_with(spark, model: LanguageModel) -> Column:
    """A column function: text to (lang, score).

    ``lang`` is ``und`` and ``score`` 0 for null and for texts without a letter.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        names, best = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang": names, "score": best})

    return identify
