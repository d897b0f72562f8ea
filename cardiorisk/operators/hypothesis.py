"""Hypothesis tests as one conditional aggregate each.

All row work is a single pass computing counts, means and variances per
group; the tail probability is then evaluated on that one aggregated row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiorisk.functions.stats import normal_sf, t_two_sided_p


def welch_t_test(df: DataFrame, name: str, variable: Column, group_a: Column, group_b: Column, alpha: float = 0.05) -> DataFrame:
    """Welch two-sample t-test of ``variable`` between two row groups."""
    x = variable.cast("double")
    in_a = group_a & x.isNotNull()
    in_b = group_b & x.isNotNull()
    agg = df.agg(
        F.count_if(in_a).alias("n_a"),
        F.count_if(in_b).alias("n_b"),
        F.avg(F.when(in_a, x)).alias("mean_a"),
        F.avg(F.when(in_b, x)).alias("mean_b"),
        F.var_samp(F.when(in_a, x)).alias("v_a"),
        F.var_samp(F.when(in_b, x)).alias("v_b"),
    )
    se_a = F.col("v_a") / F.col("n_a")
    se_b = F.col("v_b") / F.col("n_b")
    t = F.try_divide(F.col("mean_a") - F.col("mean_b"), F.sqrt(se_a + se_b))
    dof = F.try_divide(
        F.pow(se_a + se_b, 2),
        F.pow(se_a, 2) / (F.col("n_a") - 1) + F.pow(se_b, 2) / (F.col("n_b") - 1),
    )
    out = agg.select(
        F.lit(name).alias("test_name"),
        F.col("n_a").cast("bigint").alias("n_a"),
        F.col("n_b").cast("bigint").alias("n_b"),
        "mean_a",
        "mean_b",
        t.alias("t"),
        dof.alias("df"),
    )
    p = t_two_sided_p(F.col("t"), F.col("df"))
    return out.withColumn("p_value", p).withColumn("reject", F.col("p_value") < F.lit(alpha))


def proportion_z_test(df: DataFrame, group_a: Column, group_b: Column, success: Column, alpha: float = 0.05) -> DataFrame:
    """One-sided (greater) pooled two-proportion z-test of group a against b."""
    agg = df.agg(
        F.count_if(group_a).cast("bigint").alias("n_a"),
        F.count_if(group_b).cast("bigint").alias("n_b"),
        F.count_if(group_a & success).cast("bigint").alias("x_a"),
        F.count_if(group_b & success).cast("bigint").alias("x_b"),
    )
    pooled = (F.col("x_a") + F.col("x_b")) / (F.col("n_a") + F.col("n_b"))
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / F.col("n_a") + F.lit(1.0) / F.col("n_b")))
    z = F.try_divide(F.col("x_a") / F.col("n_a") - F.col("x_b") / F.col("n_b"), se)
    out = agg.select("n_a", "n_b", "x_a", "x_b", z.alias("z"))
    return out.withColumn("p_value", normal_sf(F.col("z"))).withColumn("reject", F.col("p_value") < F.lit(alpha))
