"""Near-duplicate documents by improved consistent weighted sampling.

A text is the multiset of its runs of five words, each weighed by how often it
occurs there and how rare it is in the corpus.  Consistent weighted sampling
draws from these weights so that two texts get the same draw with probability
equal to their weighted Jaccard similarity.  Draws are grouped into bands; texts
that agree on a band are compared in full, unless others already connect them,
and links of the required similarity join texts into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiorisk.llm.memo import Memo
from cardiorisk.session import written

WORDS = 5
BANDS, DRAWS = 8, 3  # similarity 0.8 is found with probability 0.997, 0.3 with 0.2
POOL = 1 << 16
SKETCH = 1 << 20
TILE, PER_TEXT = 1 << 20, 1 << 12  # runs of the texts compared at a time, and what a text counts besides its runs

_word_hash = Memo(lambda w: xxhash.xxh3_64_intdigest(w), limit=500_000)


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of five words, and their counts.  Shorter texts are one run."""
    words = (text or "").lower().split()
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.fromiter(map(_word_hash.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        runs = (runs ^ hashes[k : k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs, return_counts=True)


class Weights:
    """Weight of a run: its count times the logarithm of its rarity.

    Document counts are kept by hashed run in a sketch of fixed size.  Rare runs
    share its cells and get about equal weights; runs of boilerplate stand out.
    """

    def __init__(self, counts: np.ndarray, documents: int):
        self.idf = np.log((2.0 + documents) / (1.0 + np.minimum(counts, documents))).astype(np.float32)

    def of(self, runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.idf[(runs % np.uint64(SKETCH)).astype(np.int64)] * counts


def fit_weights(docs: DataFrame) -> Weights:
    """Counts over all documents; each task sends one sketch, added up cell by cell."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells, documents = np.zeros(SKETCH, np.int64), 0
        for frame in frames:
            for text in frame["text"]:
                runs, _ = shingles(text)
                cells[np.unique((runs % np.uint64(SKETCH)).astype(np.int64))] += 1
                documents += 1
        for part, values in enumerate(cells.reshape(64, -1)):
            yield pd.DataFrame({"part": [part], "counts": [values.astype(np.int32).tobytes()], "documents": [documents]})

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        documents = 0
        for frame in frames:
            for part, counts, n in frame.itertuples(index=False):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
                documents += n if part == 0 else 0
        for part, values in sums.items():
            yield pd.DataFrame({"part": [part], "counts": [values.tobytes()], "documents": [documents if part == 0 else 0]})

    sketches = docs.select("text").mapInPandas(count, "part int, counts binary, documents long")
    rows = sketches.repartition(16, "part").mapInPandas(add, "part int, counts binary, documents long").collect()
    cells = np.zeros((64, SKETCH // 64), np.int64)
    for row in rows:
        cells[row["part"]] += np.frombuffer(row["counts"], np.int64)
    return Weights(cells.ravel(), sum(row["documents"] for row in rows))


class Sampler:
    """Draws of improved consistent weighted sampling.

    For a run of weight S and its own random r, c (gamma) and b (uniform):
    t = floor(ln S / r + b), and the run with the least ln c - r (t - b + 1) is
    drawn together with t.  The random numbers come from a fixed pool that the
    run's hash points into.
    """

    def __init__(self, draws: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.r = rng.gamma(2, 1, (POOL, draws)).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, (POOL, draws))).astype(np.float32)
        self.b = rng.random((POOL, draws)).astype(np.float32)

    def draw(self, runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        best = np.full(self.r.shape[1], np.inf, np.float32)
        drawn = np.zeros(self.r.shape[1], np.uint64)
        for at in range(0, len(runs), 1 << 14):  # long texts in parts, to keep memory bounded
            part = runs[at : at + (1 << 14)]
            slot = (part >> np.uint64(48)).astype(np.int64)
            r, b = self.r[slot], self.b[slot]
            t = np.floor(np.log(weights[at : at + (1 << 14)])[:, None] / r + b)
            level = self.log_c[slot] - r * (t - b + 1)
            first = level.argmin(axis=0)
            draws = np.arange(len(first))
            sample = part[first] ^ (t[first, draws].astype(np.int64).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
            less = level[first, draws] < best
            best, drawn = np.where(less, level[first, draws], best), np.where(less, sample, drawn)
        return drawn


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], weights: Weights) -> float:
    """Weighted Jaccard similarity of two texts' runs."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    wa, wb = weights.of(*a), weights.of(*b)
    both = np.minimum(wa[i], wb[j]).sum()
    return float(both / (wa.sum() + wb.sum() - both)) if both else 0.0


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the least node of its component.

    Each round every node takes the least root among itself and its neighbours,
    then its root's root, so long chains fold up in a logarithm of their length.
    Rounds are written to the shared folder.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")), "roots")
    while True:
        known = roots.select(F.col("node").alias("b"), F.col("root").alias("near"))
        nearest = both.join(known, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        pulled = roots.join(nearest, "node").select("node", F.col("root").alias("was"), F.least("root", "near").alias("via"))
        above = roots.select(F.col("node").alias("via"), F.col("root").alias("up"))
        after = written(pulled.join(above, "via").select("node", "was", F.least("via", "up").alias("root")), "roots")
        roots = after.select("node", "root")
        if after.where("was != root").isEmpty():
            return roots


def tile_links(texts: list[str], ids: np.ndarray, roots: np.ndarray, first: np.ndarray, weights: Weights, least_similarity: float) -> list[tuple[int, int]]:
    """Links of ``least_similarity`` that connect what ``roots`` leaves apart, and no more than that takes.

    Texts marked ``first`` are compared with the others; if all are marked, each with each.
    """
    order = np.argsort(~first, kind="stable")
    ids, group = ids[order], np.unique(roots[order], return_inverse=True)[1]
    found = [shingles(texts[k]) for k in order]
    each = [weights.of(*x) for x in found]
    ends = np.cumsum([0, *map(len, each)])
    codes, weight = np.unique(np.concatenate([runs for runs, _ in found]), return_inverse=True)[1], np.concatenate(each)
    total = np.array([w.sum() for w in each])
    own, links = np.zeros(len(codes), np.float32), []
    for i in range(int(first.sum())):
        start = i + 1 if first.all() else int(first.sum())
        if (group[start:] == group[i]).all():
            continue
        mine = slice(ends[i], ends[i + 1])
        own[codes[mine]] = weight[mine]
        both = np.add.reduceat(np.minimum(own[codes[ends[start] :]], weight[ends[start] :]), ends[start:-1] - ends[start])
        own[codes[mine]] = 0
        for j in start + np.flatnonzero((both > 0) & (both >= least_similarity * (total[i] + total[start:] - both))):
            if group[j] != group[i]:
                links.append((int(min(ids[i], ids[j])), int(max(ids[i], ids[j]))))
                group[group == group[j]] = group[i]
    return links


def tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """(band, bucket, a, b, part, text_id, root): the texts of parts a and b of a bucket, for all that ``roots`` leaves apart.

    Parts have a bounded size.  A group that fills parts of its own is never
    compared with itself, so large groups cost little once they are connected.
    """
    bucket = ["band", "bucket"]
    placed = members.join(roots, F.col("text_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "text_id")).drop("node")
    groups = placed.groupBy(*bucket, "root").agg(F.sum("size").alias("load"), F.count("*").alias("n"))
    # Buckets of two are settled: their texts were compared.
    apart = groups.groupBy(bucket).agg(F.sum(F.when(F.col("load") <= TILE, F.col("load"))).alias("rest"), F.sum("n").alias("n"), F.count("*").alias("groups"))
    sizes = groups.drop("n").join(apart.where("n > 2 AND groups > 1").select(*bucket, "rest"), bucket)
    large = F.col("load") > TILE
    part = F.xxhash64(F.when(large, F.col("root")), F.pmod(F.xxhash64(F.when(large, F.col("text_id")).otherwise(F.col("root"))), F.ceil(F.when(large, F.col("load")).otherwise(F.col("rest")) / TILE)))
    placed = written(placed.join(sizes, [*bucket, "root"]).select(*bucket, part.alias("part"), "text_id", "root"), "bucket_parts")
    parts = placed.groupBy(*bucket, "part").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    side = lambda x: parts.select(*bucket, F.col("part").alias(x), F.col("low").alias(f"low_{x}"), F.col("high").alias(f"high_{x}"))
    pairs = side("a").join(side("b"), bucket).where("a <= b AND least(low_a, low_b) < greatest(high_a, high_b)")
    return pairs.select(*bucket, "a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("part")).join(placed, [*bucket, "part"])


def near_copies(docs: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """(doc_id, group_id) for every row with a doc_id: the least doc_id of its group of near copies.

    Equal texts are one text from the start, so thousands of copies cost one
    comparison.  Texts without words, null ones included, form no groups: each
    is its own.  Rows that repeat a doc_id are one document.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    weights = fit_weights(docs)
    shared = spark.sparkContext.broadcast((weights, Sampler(BANDS * DRAWS)))

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, sampler = shared.value
        for frame in frames:
            prints, bands, sizes = [], [], []
            for text in frame["text"]:
                runs, counts = shingles(text)
                if not len(runs):
                    prints.append(None)
                    bands.append(None)
                    sizes.append(0)
                    continue
                draws = sampler.draw(runs, own.of(runs, counts)).reshape(BANDS, DRAWS)
                prints.append(xxhash.xxh3_64_intdigest(" ".join(text.lower().split())) - (1 << 63))
                bands.append([xxhash.xxh3_64_intdigest(d.tobytes()) - (1 << 63) for d in draws])
                sizes.append(PER_TEXT + len(runs))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "print": pd.array(prints, "Int64"), "bands": bands, "size": sizes})

    signed = written(docs.mapInPandas(sign, "doc_id long, print long, bands array<long>, size long"), "signatures")
    texts = written(signed.where("print IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("text_id"), F.first("bands").alias("bands"), F.first("size").alias("size")), "distinct_texts")
    # In each bucket, texts are first compared with the one that meets most others over all bands
    # and with one chosen at random: that connects most groups at little cost.
    slots = texts.select("text_id", "size", F.posexplode("bands").alias("band", "bucket"))
    buckets = slots.groupBy("band", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = written(slots.join(buckets, ["band", "bucket"]), "bucket_members")
    met = members.groupBy("text_id").agg(F.sum("n").alias("met"))
    hubs = members.join(met, "text_id").groupBy("band", "bucket").agg(
        F.max_by("text_id", F.struct("met", -F.col("text_id"))).alias("hub"), F.min_by("text_id", F.xxhash64("text_id", "band")).alias("other")
    )
    pairs = members.join(hubs, ["band", "bucket"]).select("text_id", F.explode(F.array("hub", "other")).alias("hub")).where("text_id != hub")
    pairs = written(pairs.select(F.least("text_id", "hub").alias("a"), F.greatest("text_id", "hub").alias("b")).distinct(), "candidates")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, _ = shared.value
        held: Memo = Memo(shingles, limit=200)
        for frame in frames:
            close = [similarity(held[a], held[b], own) >= least_similarity for a, b in zip(frame["text_a"], frame["text_b"], strict=True)]
            yield frame.loc[close, ["a", "b"]]

    side = lambda x: docs.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
    links = written(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInPandas(compare, "a long, b long"), "near_links")

    def compare_rest(tile: pd.DataFrame) -> pd.DataFrame:
        own, _ = shared.value
        first = (tile["part"] == tile["a"]).to_numpy()
        return pd.DataFrame(tile_links(tile["text"].tolist(), tile["text_id"].to_numpy(), tile["root"].to_numpy(), first, own, least_similarity), columns=["a", "b"])

    # Then every pair of a bucket that is still apart.
    rest = tiles(members, connected(links)).join(docs, F.col("text_id") == F.col("doc_id")).drop("doc_id")
    more = written(rest.groupBy("band", "bucket", "a", "b").applyInPandas(compare_rest, "a long, b long"), "more_links")
    groups = texts.select("print", "text_id").join(connected(links.union(more)), F.col("text_id") == F.col("node"), "left")
    groups = groups.select(F.col("print").alias("of_print"), F.coalesce("root", "text_id").alias("group_id"))
    found = signed.join(groups, F.col("print") == F.col("of_print"), "left")
    return found.select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id")).distinct()


def one_of_each(docs: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """``docs`` without all but the first document of each group of near copies.

    Rows without doc_id stay: nothing could tell them apart.
    """
    firsts = near_copies(docs, least_similarity).where("doc_id != group_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_anti").select(*docs.columns)
