"""Bounded, repeatable samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int, seed: int = 29) -> DataFrame:
    """About ``per_label`` rows of each ``label`` value (all, if fewer), chosen by a hash of ``key``.

    The rate follows from each label's count, so the sample needs no sort and
    stays the same size however many rows there are.  Null labels are left out.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    rate = F.lit(0.0)
    for value, n in counts.items():
        rate = F.when(F.col(label) == value, F.lit(per_label / n)).otherwise(rate)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 52)) / float(1 << 52)
    return rows.where(F.col(label).isNotNull() & (draw < rate))
