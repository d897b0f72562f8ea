"""Exact search for the rows of highest inner product, block by block.

Vectors have whole-number components, which play the part of term weights.
Candidates are dealt into blocks of alike vectors; a block keeps the largest and
smallest weight of every term.  A query takes the blocks in order of the sum of
its term maxima, and stops as soon as no block can reach its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 512  # candidates scored at once
GROUP = 8_192  # candidates in one task
QUERIES = 4_096  # queries in one task
EXACT_FLOAT = 1 << 53
LARGEST = (1 << 63) - 1  # scores beyond it count as this

HITS = "query_id long, vec_id long, score long"


def whole_weights(vector: Column, unit: int = 1024) -> Column:
    """floor(unit * x) of every component; null if the vector or a component is null, NaN or infinite."""
    sound = F.forall(vector, lambda x: F.coalesce((F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x), F.lit(False)))
    return F.when(sound, F.transform(vector, lambda x: F.floor(F.lit(float(unit)) * x.cast("double"))))


def _blocks(weights: np.ndarray) -> list[np.ndarray]:
    """Rows by block: ordered by the direction they mostly point in, so that blocks hold alike vectors."""
    if len(weights) <= BLOCK:
        return [np.arange(len(weights))]
    step = max(1, len(weights) // 64)
    marks = weights[::step].astype(np.float32)
    nearest = (weights.astype(np.float32) @ marks.T).argmax(axis=1)
    return np.array_split(np.argsort(nearest, kind="stable"), -(-len(weights) // BLOCK))


def best_of(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best candidates of every query: ids and scores; -1 fills missing places."""
    order = np.argsort(ids, kind="stable")  # equal scores then go to the smaller id
    ids, weights = ids[order], weights[order]
    blocks = _blocks(weights)
    blocks = [np.sort(b) for b in blocks]
    above, below = np.array([weights[b].max(axis=0) for b in blocks]), np.array([weights[b].min(axis=0) for b in blocks])
    bounds = np.maximum(queries, 0) @ above.T + np.minimum(queries, 0) @ below.T
    turns = np.argsort(-bounds, axis=1, kind="stable")
    lowest = -float("inf")
    best_ids, best = np.full((len(queries), k), -1, np.int64), np.full((len(queries), k), lowest, weights.dtype)
    active = np.arange(len(queries))
    for turn in range(len(blocks)):
        # Blocks come in falling order of their bounds: a query that one can't improve is done.
        active = active[(bounds[active, turns[active, turn]] >= best[active, -1])]
        if not len(active):
            break
        chosen = turns[active, turn]
        for block in np.unique(chosen):
            rows, own = active[chosen == block], blocks[block]
            scores = queries[rows] @ weights[own].T
            scores[query_ids[rows][:, None] == ids[own][None, :]] = lowest
            all_scores = np.concatenate([best[rows], scores], axis=1)
            all_ids = np.concatenate([best_ids[rows], np.broadcast_to(ids[own], scores.shape)], axis=1)
            for row, own_scores, own_ids in zip(rows, all_scores, all_ids, strict=True):
                if len(own_scores) > 4 * k and weights.dtype == np.float64:
                    kept = own_scores >= np.partition(own_scores, -k)[-k]
                    own_scores, own_ids = own_scores[kept], own_ids[kept]
                top = sorted(zip(-own_scores, own_ids, strict=True))[:k]
                best[row], best_ids[row] = [-s for s, _ in top], [i if -s > lowest else -1 for s, i in top]
    return best_ids, best


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` that each query scores highest with.

    Both tables hold (vec_id, weights), weights being arrays of whole numbers; a
    shorter one counts as filled up with zeros.  A query's own vec_id is no
    candidate.  Equal scores go to the smaller vec_id; queries with fewer
    candidates return all.  Null weights take no part.  Repeated rows are
    candidates each, but a query id is answered once.

    Queries and candidates meet in tiles of fixed size, so neither side has to
    fit into one task, and a tile returns ``k`` rows a query.
    """
    vectors = vectors.where("vec_id IS NOT NULL AND weights IS NOT NULL").select("vec_id", "weights")
    queries = queries.where("vec_id IS NOT NULL AND weights IS NOT NULL").groupBy("vec_id").agg(F.max("weights").alias("weights"))
    groups, chunks = -(-max(1, vectors.count()) // GROUP), -(-max(1, queries.count()) // QUERIES)
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("chunk", part(chunks)).withColumn("part", every(groups))
    given = vectors.withColumn("part", part(groups)).withColumn("chunk", every(chunks))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(left["weights"].map(len).max(), right["weights"].map(len).max(), 1)
        q, w = (np.zeros((len(side), width), np.int64) for side in (left, right))
        for filled, side in ((q, left), (w, right)):
            for row, own in zip(filled, side["weights"], strict=True):
                row[: len(own)] = own
        reach = width * max(abs(int(q.max())), abs(int(q.min()))) * max(abs(int(w.max())), abs(int(w.min())))
        # Products of floats are fast, and exact below this bound; beyond it, Python's integers are.
        q, w = (x.astype(np.float64 if reach < EXACT_FLOAT else object) for x in (q, w))
        ids, scores = best_of(left["vec_id"].to_numpy(), q, right["vec_id"].to_numpy(), w, k)
        rows, places = np.nonzero(ids >= 0)
        return pd.DataFrame({"query_id": left["vec_id"].to_numpy()[rows], "vec_id": ids[rows, places], "score": [max(-LARGEST - 1, min(LARGEST, int(s))) for s in scores[rows, places]]})

    hits = asked.groupBy("chunk", "part").cogroup(given.groupBy("chunk", "part")).applyInPandas(search, HITS)
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, k)
    ranked = hits.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "hit"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.less")).alias("score"))
