"""Phrases whose words occur together more often than chance, mined with stripes.

A stripe belongs to a prefix and counts the words that follow it.  Tasks build
stripes from their texts; stripes of one prefix are then merged word by word.  A
merged stripe gives the phrases that extend its prefix, and the most frequent
extension tells whether the prefix ever stands alone.  The stripe of the empty
prefix holds the words themselves and their total.

A phrase is no more frequent than its parts.  So words are counted first, then
pairs of frequent words, then longer phrases made of frequent pairs.  Tasks know
the frequent parts from a filter of fixed size.  It never misses one; when there
are more parts than it can tell apart it lets rare ones through, which costs time
but changes no count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiorisk.session import written

LONGEST = 5
LEAST = 100
BORDER = b"\xff"  # never part of a UTF-8 text
#: Capitals to lower case; signs and line ends that no phrase crosses to BORDER; tabs to spaces.
CLEAN = bytes(b + 32 if 65 <= b <= 90 else 255 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256))
SLICES = 1024  # parts of the stripe of the empty prefix, and of other hot ones
HOT = 1000  # a prefix is hot if it is more than a thousandth of its language's words
FILTER_BITS = 26
BUCKET = 1 << 15  # bits in one of Spark's bitmaps
CHARS = 8_000_000  # text that is cut into words at once
WORDS = 3_000_000  # words whose stripes are built at once
STRIPES = "lang string, prefix string, slice int, next array<string>, count array<long>"


@dataclass
class Known:
    """What earlier rounds found: filters of frequent words and pairs, and the hot prefixes."""

    words: np.ndarray | None = None
    pairs: np.ndarray | None = None
    hot: dict[str, frozenset[str]] = field(default_factory=dict)


def _has(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    at = at & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _filter(rows: DataFrame, number: Column) -> np.ndarray:
    """A bit for each ``number`` of ``rows``, at its lowest digits; 8 MB whatever the rows."""
    at = number.bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1
    found = rows.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) // BUCKET * (BUCKET // 8), np.uint8)
    for row in found.toLocalIterator():
        start = (row["bucket"] - 1) * (BUCKET // 8)
        bits[start : start + BUCKET // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _rows(lang: str, prefixes: pa.Array, prefix: np.ndarray, words: pa.Array, word: np.ndarray, count: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    """Counted (prefix, word) pairs as stripes, one row for each prefix and part."""
    key = prefix * SLICES + part
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    ends = pa.array(np.append(starts, len(order)).astype(np.int32))
    first = order[starts]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([lang] * len(starts), pa.string()), prefixes.take(pa.array(prefix[first])), pa.array(part[first].astype(np.int32)),
            pa.ListArray.from_arrays(ends, words.take(pa.array(word[order]))), pa.ListArray.from_arrays(ends, pa.array(count[order])),
        ],
        names=["lang", "prefix", "slice", "next", "count"],
    )


def _stripes(lang: str, words: list[bytes], ids: np.ndarray, known: Known, first: int, last: int) -> Iterator[pa.RecordBatch]:
    """Stripes of the phrases of ``first`` to ``last`` words in a run of word numbers; number 0 is a border."""
    hashes = np.array([xxhash.xxh64_intdigest(lang.encode() + b"\t" + w, seed=42) for w in words], np.uint64)
    part = (hashes % np.uint64(SLICES)).astype(np.int64)
    names = phrases = pa.array([b"", *words[1:]], pa.binary()).cast(pa.string())
    if first == 1:
        own = np.arange(1, len(words))
        if len(own):
            yield _rows(lang, pa.array([""]), np.zeros(len(own), np.int64), names, own, np.bincount(ids, minlength=len(words))[1:], part[1:])
    frequent = np.arange(len(words)) > 0
    if known.words is not None:
        frequent &= _has(known.words, hashes)
    hot_names = pa.array(sorted(known.hot.get(lang, ())), pa.string())
    hot = np.asarray(pc.is_in(phrases, hot_names))
    here = np.where(frequent[ids], ids, -1)  # number of the phrase that starts at each word
    for length in range(2, last + 1):
        at = np.flatnonzero((here[:-1] >= 0) & (here[1:] >= 0))
        found, own, count = np.unique(here[at] * len(words) + ids[at + length - 1], return_inverse=True, return_counts=True)
        prefix, word = np.divmod(found, len(words))
        if length == 2 and known.pairs is not None:
            keep = _has(known.pairs, hashes[prefix] ^ (hashes[word] << np.uint64(1)))
            own = np.where(keep, np.cumsum(keep) - 1, -1)[own]
            prefix, word, count = prefix[keep], word[keep], count[keep]
        if not len(prefix):
            return
        if length >= first:
            yield _rows(lang, phrases, prefix, names, word, count, np.where(hot[prefix], part[word], 0))
        here = np.full(len(ids), -1)
        here[at] = own
        if length < last:
            phrases = pc.binary_join_element_wise(phrases.take(pa.array(prefix)), names.take(pa.array(word)), " ")
            hot = np.asarray(pc.is_in(phrases, hot_names)) if length == 2 else hot[prefix]


class _Words:
    """One language's words as numbers, until there are enough for stripes."""

    def __init__(self):
        self.number = defaultdict()
        self.number.default_factory = self.number.__len__
        self.number[BORDER]
        self.runs: list[np.ndarray] = []
        self.size = 0

    def add(self, texts: list[str]) -> None:
        text = BORDER.join([*(t.encode() for t in texts), b""])
        found = text.translate(CLEAN).replace(BORDER, b" " + BORDER + b" ").split()
        self.runs.append(np.fromiter(map(self.number.__getitem__, found), np.int64, len(found)))
        self.size += len(found)

    def stripes(self, lang: str, known: Known, first: int, last: int) -> Iterator[pa.RecordBatch]:
        return _stripes(lang, list(self.number), np.concatenate(self.runs), known, first, last)


def _count(docs: DataFrame, known: Known, first: int, last: int, least: int) -> DataFrame:
    """Phrases of ``first`` to ``last`` words with at least ``least`` occurrences: (lang, prefix, word, n, total).

    ``total`` is the sum of the phrase's part of the stripe, rare words included.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, _Words] = defaultdict(_Words)
        for batch in batches:
            texts, chars = defaultdict(list), 0
            for i, (lang, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1), strict=True), 1):
                text = text.as_py()
                texts[lang].append(text)
                chars += len(text)
                if chars >= CHARS or i == batch.num_rows:
                    for name, own in texts.items():
                        held[name].add(own)
                        if held[name].size >= WORDS:
                            yield from held.pop(name).stripes(name, shared.value, first, last)
                    texts, chars = defaultdict(list), 0
        for name, own in held.items():
            yield from own.stripes(name, shared.value, first, last)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts, done = None, {}, []

        def finished() -> None:
            total = sum(counts.values())
            often = [(w, n) for w, n in counts.items() if n >= least]
            if held and (often or not held[1]):
                done.append((held[0], held[1], total, [w for w, _ in often], [n for _, n in often]))

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names=names)

        types = [pa.string(), pa.string(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64())]
        names = ["lang", "prefix", "total", "next", "count"]
        for batch in batches:
            for *key, words, count in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != held:
                    finished()
                    held, counts = key, {}
                for word, n in zip(words, count, strict=True):
                    counts[word] = counts.get(word, 0) + n
            if done:
                yield rows()
                done = []
        finished()
        if done:
            yield rows()

    stripes = docs.mapInArrow(build, STRIPES).repartition("lang", "prefix", "slice").sortWithinPartitions("lang", "prefix", "slice")
    return stripes.mapInArrow(merge, "lang string, prefix string, total long, next array<string>, count array<long>")


def _extensions(stripes: DataFrame) -> DataFrame:
    """One row for each word of a stripe: (lang, prefix, word, phrase, n)."""
    flat = stripes.select("lang", "prefix", F.inline(F.arrays_zip(F.col("next").alias("word"), F.col("count").alias("n"))).alias("word", "n"))
    return flat.withColumn("phrase", F.ltrim(F.concat_ws(" ", "prefix", "word")))


@dataclass
class Phrases:
    """Frequent phrases (lang, prefix, word, phrase, n) and the words of each language (lang, total)."""

    counts: DataFrame
    totals: DataFrame
    longest: int


def phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> Phrases:
    """All phrases of up to ``longest`` words that occur at least ``least`` times in their language.

    Words are separated by spaces and tabs; no phrase crosses ``.,;:!?``, a line
    end or the border of a text; A-Z count as lower case.  Null texts have no words;
    null languages are ``und``.  Repeated rows count as often as they occur.  An
    empty table has no phrases.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where(F.col("text").isNotNull())
    known = Known()
    words = written(_count(texts, known, 1, 1, least), "phrase_words")
    totals = written(words.groupBy("lang").agg(F.sum("total").alias("total")), "phrase_totals")
    found = [_extensions(words)]
    hashed = lambda word: F.xxhash64(F.concat("lang", F.lit("\t"), word))

    def hot(counted: DataFrame) -> dict[str, frozenset[str]]:
        """At most a thousand prefixes for each language."""
        rows = counted.join(totals, "lang").where(F.col("n") * HOT > F.col("total")).groupBy("lang").agg(F.collect_set("phrase").alias("all"))
        return {r["lang"]: frozenset(r["all"]) for r in rows.collect()}

    if longest > 1:
        known = Known(words=_filter(found[0], hashed(F.col("word"))), hot=hot(found[0]))
        found.append(_extensions(written(_count(texts, known, 2, 2, least), "phrase_pairs")))
    if longest > 2:
        known = Known(known.words, _filter(found[1], hashed(F.col("prefix")).bitwiseXOR(F.shiftleft(hashed(F.col("word")), 1))), hot(found[1]))
        found.append(_extensions(written(_count(texts, known, 3, longest, least), "phrases")))
    return Phrases(written(reduce(DataFrame.unionByName, found), "phrase_counts"), totals, longest)


def top_phrases(found: Phrases, most: int) -> DataFrame:
    """Each language's ``most`` phrases of two words or more that stand out: (lang, rank, phrase, a, l, r, n, score).

    A phrase of ``a`` occurrences scores 1000 * a * n / (l * r), rounded down, where
    its parts occur ``l`` and ``r`` times among ``n`` words; the cut with the lowest score
    counts.  A phrase that always stands inside the same longer one is left out.
    """
    counts = found.counts
    size = F.size(F.split("phrase", " "))
    longer = counts.where(size > 2)
    parts = longer.select("lang", F.col("prefix").alias("phrase"), "n").unionByName(
        longer.select("lang", F.expr("substr(phrase, instr(phrase, ' ') + 1)").alias("phrase"), "n")
    )
    around = parts.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    own = counts.where(size > 1).join(around, ["lang", "phrase"], "left").where(F.coalesce("around", F.lit(0)) < F.col("n"))
    cuts = own.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"), size.alias("words"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - words)"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(cast(a as decimal(19,0)) * cast(total as decimal(19,0)) * 1000) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    best = cuts.join(F.broadcast(found.totals), "lang").withColumn("score", score).groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase"))
    return best.withColumn("rank", place).where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
