"""Seeded, partition-independent splits and folds.

Each person (id) gets a random position from a seeded hash of its id, so
the draw does not depend on partitioning or row order.  Positions are turned
into exact shares with *bucketed running sums*: ids are counted per
(stratum, hash bucket), the bucket offsets are a running sum over a small
table, and the running count inside a bucket is a window partitioned by
(stratum, bucket).  All rows of one id land in the same split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiorisk.operators.metrics import running_sums

N_BUCKETS = 4096


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def uniform01(seed: int, *cols: Column | str) -> Column:
    """A seeded draw in [0, 1) from a hash of ``cols``."""
    h = seeded_hash(seed, *cols)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))


def id_positions(df: DataFrame, key: str, stratum: str | None, seed: int) -> DataFrame:
    """One row per id: its stratum, row count ``w``, rows of its stratum before
    it in the seeded order (``start``) and the stratum size ``n``."""
    strata = [F.min(stratum).alias("__s")] if stratum else [F.lit(0).alias("__s")]
    ids = df.groupBy(key).agg(F.count(F.lit(1)).alias("w"), *strata)
    ids = ids.withColumn("__h", seeded_hash(seed, key)).withColumn("__bk", F.pmod(seeded_hash(seed + 1, key), F.lit(N_BUCKETS)))
    cum = running_sums(ids, ["__s"], "__h", F.col("__bk"), ["w"])
    totals = ids.groupBy("__s").agg(F.sum("w").alias("n"))
    # One row per stratum: bounded by the number of labels.
    return cum.join(F.broadcast(totals), "__s").select(key, "__s", "w", (F.col("cum_w") - F.col("w")).alias("start"), "n")


def _cut(start: Column, n: Column, share: float) -> Column:
    """Rows of a stratum before the cut point of ``share`` (rounded up)."""
    return start < F.ceil(n * F.lit(share))


def assign_split(df: DataFrame, key: str, label: str | None, seed: int = 42, test: float = 0.2, validation: float = 0.2) -> DataFrame:
    """Add ``split``: test, validation or train, within each label (if given)."""
    pos = id_positions(df, key, label, seed)
    n_test = F.ceil(F.col("n") * F.lit(test))
    n_val = F.ceil((F.col("n") - n_test) * F.lit(validation / (1.0 - test))) if validation > 0 else F.lit(0)
    split = (
        F.when(F.col("start") < n_test, F.lit("test"))
        .when(F.col("start") < n_test + n_val, F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    return df.join(pos.select(key, split.alias("split")), key)


def assign_folds(df: DataFrame, key: str, label: str | None, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in [0, k): consecutive equal shares of each stratum's seeded order."""
    pos = id_positions(df, key, label, seed)
    fold = F.least(F.floor(F.col("start") * F.lit(k) / F.col("n")).cast("int"), F.lit(k - 1))
    return df.join(pos.select(key, fold.alias("fold")), key)
