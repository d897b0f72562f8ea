"""SMOTE: synthetic minority rows on segments to near minority neighbours.

Each synthetic row is ``base + u * (neighbour - base)`` with ``neighbour``
one of the base's k nearest *other* minority rows (exact search, see
:mod:`cardiorisk.operators.neighbors`) and ``u`` in [0, 1).  The number of
new rows brings the minority count up to the majority count.  Bases are
spread evenly: every minority row is the base of ``S // m`` new rows and a
seeded random ``S % m`` of them of one more, so no single row or task
carries an outsized share.  Neighbour choice and gap are seeded hash draws
of (base row, draw number), independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiorisk.operators.metrics import running_sums
from cardiorisk.operators.neighbors import exact_knn, row_keys
from cardiorisk.operators.splits import seeded_hash, uniform01

SMOTE_OUTPUT = ["id", "synthetic", "label", "base_id", "neighbour_id", "gap", "features"]


def smote(rows: DataFrame, dim: int, k: int = 5, seed: int = 42, key: str = "id", label: str = "label", vec: str = "features") -> DataFrame:
    """Real rows plus synthetic minority rows until both labels have equal counts.

    ``rows`` holds (key, label, vec) with complete feature vectors; repeated
    rows are separate rows.  Returns :data:`SMOTE_OUTPUT` columns.
    """
    keyed = row_keys(rows.select(key, label, vec), key).checkpoint()
    counts = {r[label]: r["c"] for r in keyed.groupBy(label).agg(F.count(F.lit(1)).alias("c")).collect()}
    real = keyed.select(
        F.col(key).alias("id"), F.lit(False).alias("synthetic"), F.col(label).alias("label"),
        F.lit(None).cast("bigint").alias("base_id"), F.lit(None).cast("bigint").alias("neighbour_id"),
        F.lit(None).cast("double").alias("gap"), F.col(vec).alias("features"),
    )
    if len(counts) < 2:
        return real
    minority = min(counts, key=lambda c: (counts[c], c))
    majority_n = max(counts.values())
    m = counts[minority]
    need = majority_n - m
    if need <= 0 or m < 2:
        return real
    mino = keyed.where(F.col(label) == minority).select("__row", F.col(key).alias("__id"), F.col(vec).alias(vec))
    nn = exact_knn(
        mino.select(F.col("__row").alias("qid"), vec), mino.select(F.col("__row").alias("rid"), F.col("__id").alias("nid"), vec),
        k, dim, vec=vec, exclude_self=True, keep_ref_cols=["nid"],
    ).checkpoint()
    n_nbrs = nn.groupBy("qid").agg(F.count(F.lit(1)).alias("kk"))
    # Seeded order of the minority rows decides which bases get one extra draw.
    order = mino.select("__row").withColumn("__h", seeded_hash(seed, "__row")).withColumn("__one", F.lit(1)).withColumn(
        "__bk", F.pmod(seeded_hash(seed + 1, "__row"), F.lit(1024))
    )
    ranked = running_sums(order, [], "__h", F.col("__bk"), ["__one"]).select("__row", (F.col("cum___one") - 1).alias("__rank"))
    per_base, extra = divmod(need, m)
    draws = ranked.select("__row", (F.lit(per_base) + F.when(F.col("__rank") < extra, 1).otherwise(0)).alias("__n")).where(F.col("__n") > 0)
    draws = draws.select("__row", F.explode(F.sequence(F.lit(0), F.col("__n") - 1)).alias("__j"))
    draws = draws.join(n_nbrs, draws["__row"] == n_nbrs["qid"]).select(
        "__row", "__j",
        (F.pmod(seeded_hash(seed + 2, "__row", "__j"), F.col("kk")) + 1).alias("nn_rank"),
        uniform01(seed + 3, "__row", "__j").alias("gap"),
    )
    picked = draws.join(nn, (draws["__row"] == nn["qid"]) & (draws["nn_rank"] == nn["nn_rank"])).select(
        "__row", "gap", F.col("rid").alias("__nrow"), "nid"
    )
    base = mino.select(F.col("__row").alias("__row"), F.col("__id").alias("base_id"), F.col(vec).alias("__bv"))
    nbr = mino.select(F.col("__row").alias("__nrow"), F.col(vec).alias("__nv"))
    synth = picked.join(base, "__row").join(nbr, "__nrow").select(
        F.lit(None).cast("bigint").alias("id"), F.lit(True).alias("synthetic"), F.lit(minority).cast("int").alias("label"),
        "base_id", F.col("nid").alias("neighbour_id"), "gap",
        F.zip_with("__bv", "__nv", lambda b, n: b + F.col("gap") * (n - b)).alias("features"),
    )
    return real.unionByName(synth)
