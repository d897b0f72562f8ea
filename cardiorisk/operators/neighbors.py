"""Nearest neighbours, exact and approximate, in cells around centres.

References are grouped around centres drawn from them.  A query first meets the
cells with the nearest centres; its k-th distance there bounds the true one.
By the triangle inequality a cell can only hold something nearer if the
distance to its centre, less the cell's reach, is within that bound: the exact
search then visits exactly those cells, the approximate one stops before.

Queries and references meet in tiles of bounded size.  A tile keeps its
references in small blocks with bounding boxes, so that a query is compared with
few of them; it returns at most k rows a query, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardiorisk.operators.splits import seeded_hash

TILE = 32_768  # queries that meet a tile of references in one task; each tile gets its references anew
PART = 131_072  # references of such a tile
BLOCK = 32  # rows that share a bounding box, at most
TOGETHER = 256  # queries that are answered together, at most
MANY = 8  # columns from which on bounding boxes exclude so little that queries are answered together
FIRST, PIECE = 8, 64  # blocks compared at once: at first, and at most
FEW = 32_768  # references that every task may hold at once


def distances(a: np.ndarray, b: np.ndarray, metric: str) -> np.ndarray:
    """Distance of every row of ``a`` from every row of ``b``, summed axis by axis (equal rows are exactly 0 apart)."""
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T, strict=True):
        gap = x[:, None] - y[None, :]
        total += np.abs(gap) if metric == "manhattan" else gap * gap
    return total if metric == "manhattan" else np.sqrt(total)


class Blocks:
    """Rows in small blocks of near ones, to find those nearest to a query without comparing it with all.

    A block whose bounding box lies beyond the k-th nearest row found so far holds
    nothing nearer.  With many columns few blocks can be left out; there, queries near
    each other are answered together, by one product of matrices for many blocks.
    The result is exact; equal distances go to the earlier row.
    """

    def __init__(self, rows: np.ndarray):
        blocks = _split(rows, BLOCK)
        size, dim = max(map(len, blocks)), rows.shape[1]
        self.count = len(rows)
        self.ids = np.full((len(blocks), size), len(rows))
        self.rows = np.zeros((len(blocks), size, dim))
        self.low, self.high = np.full((2, dim, len(blocks)), np.inf)
        for i, own in enumerate(blocks if len(rows) else []):
            self.ids[i, : len(own)], self.rows[i, : len(own)] = own, rows[own]
            self.low[:, i], self.high[:, i] = rows[own].min(axis=0), rows[own].max(axis=0)
        # |q - r|² = |q|² + |r|² - 2qr tells in single precision what is surely too far: both squares are lowered by more than rounding adds.
        self.middle = rows.mean(axis=0) if len(rows) else np.zeros(dim)
        self.scale, self.lowered = (np.abs(rows - self.middle).max(initial=0) or 1.0), 1 - 2.5e-7 * (dim + 8)
        moved = (self.rows - self.middle) / self.scale
        squares = np.where(self.ids < self.count, (moved * moved).sum(axis=2) * self.lowered, np.inf)
        self.products = np.concatenate([moved, squares[:, :, None]], axis=2).astype(np.float32)

    def search(self, queries: np.ndarray, k: int, metric: str, bounds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of the ``k`` nearest rows, a line for each query.

        What lies beyond a query's bound may be left out; then, and where there are
        fewer rows, the distance is infinite.
        """
        ids, far = np.full((len(queries), k), self.count), np.full((len(queries), k), np.inf)
        limits = np.full(len(queries), np.inf) if bounds is None else np.asarray(bounds, float)
        groups = _split(queries, TOGETHER) if queries.shape[1] >= MANY and len(queries) else np.arange(len(queries))[:, None]
        for own in groups if self.count else []:
            ids[own], far[own] = self._search_together(queries[own], k, metric, limits[own])
        return ids, far

    def _search_together(self, x: np.ndarray, k: int, metric: str, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gaps = _length(np.maximum(np.maximum(self.low - x.max(axis=0)[:, None], x.min(axis=0)[:, None] - self.high), 0), metric, 0)
        order, at, piece = np.argsort(gaps), 0, FIRST
        place, near = np.full((len(x), k), self.count), np.full((len(x), k), np.inf)
        moved = (x - self.middle) / self.scale
        squares = (moved * moved).sum(axis=1) * self.lowered
        asked = np.column_stack([-2 * moved, np.ones(len(x))]).astype(np.float32)
        # The slack covers rounding.
        while at < len(order) and gaps[order[at]] * (1 - 1e-9) <= limit.max() * (1 + 1e-9):
            some = order[at : at + piece]
            ids, rows = self.ids[some].ravel(), np.take(self.rows, some, axis=0).reshape(-1, x.shape[1])
            about = distances(x, rows, metric) if metric == "manhattan" else asked @ self.products[some].reshape(len(ids), -1).T
            if not at and len(ids) > k:
                # Any k rows bound the k-th distance.
                first = np.argpartition(about, k - 1, axis=1)[:, :k]
                reach = _length(rows[first].transpose(2, 0, 1) - x.T[:, :, None], metric, 0) * (1 + 1e-9)
                limit = np.minimum(limit, np.where(ids[first] < self.count, reach, np.inf).max(axis=1))
            most = limit * (1 + 1e-9) if metric == "manhattan" else ((limit / self.scale) ** 2 * (1 + 1e-6) - squares + 1e-30).astype(np.float32)
            query, row = np.divmod(np.flatnonzero(about <= most[:, None]), len(ids))
            found = _length(np.subtract(rows[row].T, x[query].T, order="C"), metric, 0)
            close = (found <= limit[query]) & (ids[row] < self.count)
            if close.any():
                held = np.nonzero(near < np.inf)
                query = np.concatenate([held[0], query[close]])
                found, ids = np.concatenate([near[held], found[close]]), np.concatenate([place[held], ids[row[close]]])
                best = np.lexsort((ids, found, query))
                query = query[best]
                rank = np.arange(len(query)) - np.searchsorted(query, query)
                best, query, rank = best[rank < k], query[rank < k], rank[rank < k]
                near[query, rank], place[query, rank] = found[best], ids[best]
                limit = np.minimum(limit, near[:, -1])
            at, piece = at + piece, min(2 * piece, PIECE)
        return place, near


def _split(rows: np.ndarray, most: int) -> list[np.ndarray]:
    """Places of ``rows`` in groups of near ones, ``most`` in each at most: halved along the axis where they spread most."""
    groups = [np.arange(len(rows))]
    while len(groups[0]) > most:
        halves = []
        for own in groups:
            values = rows[own]
            order, half = np.argpartition(values[:, values.var(axis=0).argmax()], len(own) // 2), (len(own) + 1) // 2
            halves += [own[order[:half]], own[order[half:]]]
        groups = halves
    return groups


def _length(gap: np.ndarray, metric: str, axis: int) -> np.ndarray:
    """Length of differences along ``axis``, which are overwritten."""
    if metric == "manhattan":
        return np.abs(gap, out=gap).sum(axis=axis)
    return np.sqrt(np.multiply(gap, gap, out=gap).sum(axis=axis))


def _matrix(vectors: pd.Series, dim: int) -> np.ndarray:
    return np.array(list(vectors), dtype=float).reshape(len(vectors), dim)


def _centres(refs: DataFrame, key: str, vec: str, n: int) -> np.ndarray:
    """``n`` references chosen by a hash of their key."""
    rows = refs.select(vec, seeded_hash(11, key).alias("__h"), key).orderBy("__h", key).limit(n).collect()
    return np.array([r[vec] for r in rows], dtype=float)


def _nearest_cells(vec: Column, centres: np.ndarray, metric: str, visit: int) -> Column:
    """The ``visit`` cells with the nearest centres, nearest first, and the distance of the nearest: (cells, gap)."""
    visit = min(visit, len(centres))

    @F.pandas_udf("cells array<int>, gap double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        blocks = Blocks(centres)
        for vectors in batches:
            cells, gaps = blocks.search(_matrix(vectors, centres.shape[1]), visit, metric)
            yield pd.DataFrame({"cells": list(cells.astype(np.int32)), "gap": gaps[:, 0]})

    return nearest(vec)


def _further_cells(vec: Column, bound: Column, centres: np.ndarray, reach: np.ndarray, metric: str, visited: int) -> Column:
    """Cells beyond the ``visited`` nearest that may hold something within ``bound``."""

    @F.pandas_udf("array<int>")
    def further(vectors: pd.Series, bounds: pd.Series) -> pd.Series:
        gaps = distances(_matrix(vectors, centres.shape[1]), centres, metric)
        order = np.argsort(gaps, axis=1, kind="stable")[:, :visited]
        # The slack covers the rounding of the three distances.
        open_ = (gaps - reach) * (1 - 1e-9) <= bounds.to_numpy()[:, None] * (1 + 1e-9) + 1e-9
        np.put_along_axis(open_, order, False, axis=1)
        return pd.Series([np.flatnonzero(row).astype(np.int32) for row in open_])

    return further(vec, bound)


def _ordered(refs: pd.DataFrame, dim: int) -> tuple[pd.DataFrame, Blocks]:
    """References by key, so that equal distances go to the smaller one, and their blocks."""
    refs = refs.sort_values("rid", ignore_index=True)
    return refs, Blocks(_matrix(refs["rv"], dim))


def _nearest(queries: pd.DataFrame, refs: pd.DataFrame, blocks: Blocks, k: int, dim: int, metric: str, exclude_self: bool, keep: list[str]) -> pd.DataFrame:
    """(qid, rid, dist, ``keep``, nn_rank) of the ``k`` rows of ``refs`` nearest to each of ``queries`` (qid, qv and, if known, a bound)."""
    bounds = queries["bound"].to_numpy() if "bound" in queries else None
    places, far = blocks.search(_matrix(queries["qv"], dim), k + exclude_self, metric, bounds)
    rows, cols = np.nonzero(far < np.inf)
    place, qids = places[rows, cols], queries["qid"].to_numpy()
    if exclude_self:
        other = qids[rows] != refs["rid"].to_numpy()[place]
        rows, cols, place = rows[other], cols[other], place[other]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    first = rank < k
    rows, cols, place = rows[first], cols[first], place[first]
    return refs.loc[place, ["rid", *keep]].reset_index(drop=True).assign(qid=qids[rows], dist=far[rows, cols], nn_rank=rank[first] + 1)


def _meet(asked: DataFrame, given: DataFrame, k: int, dim: int, metric: str, exclude_self: bool, keep: list[str]) -> DataFrame:
    """(qid, rid, dist, ``keep``): for each query and tile of its cells, the ``k`` nearest references.

    ``asked`` holds (qid, qv, bound, cell), a row for each cell to visit; ``given``
    (rid, rv, cell, ``keep``).  Cells with many rows on either side are cut into tiles.
    """
    tiles = lambda df, rows, name: df.groupBy("cell").agg(F.ceil(F.count("*") / rows).cast("int").alias(name))
    # One row per cell: their number grows with the root of the references.
    shape = F.broadcast(tiles(asked, TILE, "chunks").join(tiles(given, PART, "parts"), "cell"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    place = lambda key, n: F.pmod(seeded_hash(13, key), F.col(n)).cast("int")
    left = asked.join(shape, "cell").select("qid", "qv", "cell", place("qid", "chunks").alias("chunk"), every("parts").alias("part"))
    right = given.join(shape, "cell").select("rid", "rv", *keep, "cell", place("rid", "parts").alias("part"), every("chunks").alias("chunk"))
    schema = T.StructType([asked.schema["qid"], given.schema["rid"], T.StructField("dist", T.DoubleType()), *[given.schema[c] for c in keep]])

    def nearest(queries: pd.DataFrame, refs: pd.DataFrame) -> pd.DataFrame:
        return _nearest(queries, *_ordered(refs, dim), k, dim, metric, exclude_self, keep)[[f.name for f in schema]]

    return left.groupBy("cell", "part", "chunk").cogroup(right.groupBy("cell", "part", "chunk")).applyInPandas(nearest, schema)


def _among_few(queries: DataFrame, refs: DataFrame, k: int, dim: int, metric: str, exclude_self: bool, keep: list[str]) -> DataFrame:
    """As :func:`_nearest`, with references that were counted and fit into every task: no shuffle."""
    schema = [queries.schema["qid"], refs.schema["rid"], T.StructField("dist", T.DoubleType()), *[refs.schema[c] for c in keep], T.StructField("nn_rank", T.IntegerType())]
    shared = queries.sparkSession.sparkContext.broadcast(refs.toPandas())

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        refs, blocks = _ordered(shared.value, dim)
        for batch in batches:
            yield _nearest(batch, refs, blocks, k, dim, metric, exclude_self, keep)[[f.name for f in schema]]

    return queries.mapInPandas(search, T.StructType(schema))


def _search(queries, refs, k, dim, qkey, rkey, vec, metric, exclude_self, keep, cell_rows, visit, few) -> DataFrame:
    r = refs.select(F.col(rkey).alias("rid"), F.col(vec).alias("rv"), *keep)
    q = queries.select(F.col(qkey).alias("qid"), F.col(vec).alias("qv"))
    n, exact = r.count(), few is not None
    if exact and n <= few:
        return _among_few(q, r, k, dim, metric, exclude_self, keep).select(F.col("qid").alias(qkey), F.col("rid").alias(rkey), "dist", *keep, "nn_rank")
    centres = _centres(r, "rid", "rv", max(1, min(-(-n // cell_rows), math.ceil(4 * math.sqrt(n)))))
    if not len(centres):
        centres = np.zeros((1, dim))
    given = r.withColumn("__c", _nearest_cells(F.col("rv"), centres, metric, 1)).select("*", F.col("__c.cells")[0].alias("cell"), "__c.gap").drop("__c").checkpoint()
    asked = q.select("qid", "qv", F.lit(float("inf")).alias("bound"), F.explode(_nearest_cells(F.col("qv"), centres, metric, visit)["cells"]).alias("cell"))
    hits = _meet(asked.checkpoint(), given, k, dim, metric, exclude_self, keep)
    if exact and len(centres) > visit:
        hits = hits.checkpoint()
        reach = np.full(len(centres), -np.inf)
        for row in given.groupBy("cell").agg(F.max("gap").alias("reach")).collect():
            reach[row["cell"]] = row["reach"]
        near = hits.groupBy("qid").agg(F.slice(F.sort_array(F.collect_list("dist")), k, 1).alias("d"))
        bounded = q.join(near, "qid", "left").withColumn("bound", F.coalesce(F.get("d", F.lit(0)), F.lit(float("inf"))))
        more = bounded.select("qid", "qv", "bound", F.explode(_further_cells(F.col("qv"), F.col("bound"), centres, reach, metric, visit)).alias("cell"))
        hits = hits.unionByName(_meet(more.checkpoint(), given, k, dim, metric, exclude_self, keep))
    ranked = hits.withColumn("nn_rank", F.row_number().over(Window.partitionBy("qid").orderBy("dist", "rid"))).where(F.col("nn_rank") <= k)
    return ranked.select(F.col("qid").alias(qkey), F.col("rid").alias(rkey), "dist", *keep, "nn_rank")


def exact_knn(
    queries: DataFrame,
    refs: DataFrame,
    k: int,
    dim: int,
    qkey: str = "qid",
    rkey: str = "rid",
    vec: str = "features",
    metric: str = "euclidean",
    exclude_self: bool = False,
    keep_ref_cols: list[str] | None = None,
    cell_rows: int = 65_536,
    visit: int = 1,
    few: int = FEW,
) -> DataFrame:
    """The ``k`` nearest references of every query: (qkey, rkey, dist, ref cols..., nn_rank).

    ``exclude_self`` drops pairs with equal keys (a row is not its own
    neighbour).  Ties at the k-th distance are broken by reference key.
    Up to ``few`` references are compared with every query; more are searched in
    cells.  ``few``, ``cell_rows`` and ``visit`` shape the work, not the result.
    """
    return _search(queries, refs, k, dim, qkey, rkey, vec, metric, exclude_self, keep_ref_cols or [], cell_rows, visit, few)


def near_knn(
    queries: DataFrame,
    refs: DataFrame,
    k: int,
    dim: int,
    qkey: str = "qid",
    rkey: str = "rid",
    vec: str = "features",
    metric: str = "euclidean",
    keep_ref_cols: list[str] | None = None,
    cell_rows: int = 512,
    visit: int = 12,
) -> DataFrame:
    """As :func:`exact_knn`, but among the references of the ``visit`` nearest cells alone.

    The share of references compared is about ``visit * cell_rows`` over their
    number; recall rises with ``visit``.
    """
    return _search(queries, refs, k, dim, qkey, rkey, vec, metric, False, keep_ref_cols or [], cell_rows, visit, None)


def row_keys(df: DataFrame, key: str, seed: int = 7) -> DataFrame:
    """Add ``__row``: a key unique per row and stable under recomputation
    (the id plus the occurrence number among identical rows)."""
    cols = df.columns
    w = Window.partitionBy(*cols).orderBy(key)
    return df.withColumn("__occ", F.row_number().over(w)).withColumn(
        "__row", F.concat_ws(":", F.col(key).cast("string"), F.abs(seeded_hash(seed, *cols)).cast("string"), F.col("__occ").cast("string"))
    ).drop("__occ")
