"""Binary-classifier metrics over long score tables ``(group..., label, prob)``.

Every metric starts by collapsing rows to counts per distinct score (or per
threshold cell), so the heavy part is one map-side-combined aggregate.
Ordered quantities (exact AUC, ROC points) use *bucketed prefix sums*: scores
are cut into fixed score-range buckets, bucket totals get a running offset
over a table of at most groups x buckets rows, and the running sum inside a
bucket is a window partitioned by (group, bucket).  No window ever spans all
rows of a model, so a model with a billion scores still spreads over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiorisk.operators.distributions import equal_width_bin

N_BUCKETS = 1024


def clean_scores(scores: DataFrame) -> DataFrame:
    """Rows repeated in full count once; rows with null prob are left out."""
    return scores.where(F.col("prob").isNotNull()).distinct()


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


# ---------------------------------------------------------------- threshold grid
def grid_index(prob: Column, lo: int, hi: int) -> Column:
    """Largest i in [lo, hi] with prob >= i / 100, or lo - 1 when none.

    Exact for the decimal grid: the candidate floor(prob * 100) is corrected
    by comparing against i / 100 itself.
    """
    k0 = F.floor(prob * F.lit(100.0)).cast("int")
    k = (
        F.when((k0 + 1).cast("double") / F.lit(100.0) <= prob, k0 + 1)
        .when(k0.cast("double") / F.lit(100.0) > prob, k0 - 1)
        .otherwise(k0)
    )
    return F.least(F.greatest(k, F.lit(lo - 1)), F.lit(hi))


def threshold_counts(scores: DataFrame, group_cols: list[str], lo: int, hi: int) -> DataFrame:
    """Confusion counts at every threshold i / 100, i in [lo, hi], positive when prob >= t.

    Rows collapse to counts per (group, grid cell, label); each cell then
    contributes to the thresholds at or below it, on the aggregated table.
    """
    cells = scores.groupBy(*group_cols, grid_index(F.col("prob"), lo, hi).alias("k")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg")
    )
    totals = cells.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    spread = cells.where(F.col("k") >= lo).select(
        *group_cols, "pos", "neg", F.explode(F.sequence(F.lit(lo), F.col("k"))).alias("i")
    )
    at = spread.groupBy(*group_cols, "i").agg(F.sum("pos").alias("tp"), F.sum("neg").alias("fp"))
    grid = totals.select("*", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("i"))
    out = grid.join(at, [*group_cols, "i"], "left").select(
        *group_cols,
        F.col("i"),
        (F.col("i").cast("double") / F.lit(100.0)).alias("threshold"),
        F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp"),
        F.coalesce("fp", F.lit(0)).cast("bigint").alias("fp"),
        (F.col("P") - F.coalesce("tp", F.lit(0))).cast("bigint").alias("fn"),
        (F.col("N") - F.coalesce("fp", F.lit(0))).cast("bigint").alias("tn"),
        (F.col("P") + F.col("N")).cast("bigint").alias("n"),
    )
    return out


def choose_thresholds(
    val_scores: DataFrame, group_cols: list[str] = ["model_name"], min_precision: float = 0.20,
    lo: int = 10, hi: int = 90,
) -> DataFrame:
    """Best F2 with precision >= ``min_precision``; ties lowest t; else the first t, infeasible."""
    grid = threshold_counts(val_scores, group_cols, lo, hi)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    scored = grid.select(
        *group_cols,
        "i",
        "threshold",
        safe_ratio(5 * tp, 5 * tp + 4 * fn + fp).alias("f2"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
    ).withColumn("eligible", F.col("precision") >= F.lit(min_precision))
    row = F.struct("threshold", "f2", "precision", "recall")
    best = scored.groupBy(*group_cols).agg(
        F.min_by(F.when(F.col("eligible"), row), F.when(F.col("eligible"), F.struct((-F.col("f2")).alias("a"), F.col("i").alias("b")))).alias("best"),
        F.min_by(row, F.col("i")).alias("fallback"),
        F.max(F.col("eligible").cast("int")).alias("any_eligible"),
    )
    pick = F.when(F.col("any_eligible") == 1, F.col("best")).otherwise(F.col("fallback"))
    return best.select(
        *group_cols,
        pick["threshold"].alias("threshold"),
        pick["f2"].alias("f2"),
        pick["precision"].alias("precision"),
        pick["recall"].alias("recall"),
        (F.col("any_eligible") == 1).alias("feasible"),
    )


def confusion_at(scores: DataFrame, thresholds: DataFrame, group_cols: list[str], key: str = "model_name") -> DataFrame:
    """TP, FP, FN, TN per group at each key's threshold (positive when prob >= t).

    ``thresholds`` has one row per model; it is tiny and broadcast.
    """
    pred = F.col("prob") >= F.col("threshold")
    y = F.col("label") == 1
    return (
        scores.join(F.broadcast(thresholds.select(key, "threshold")), key)
        .groupBy(*group_cols, "threshold")
        .agg(
            F.count_if(pred & y).cast("bigint").alias("tp"),
            F.count_if(pred & ~y).cast("bigint").alias("fp"),
            F.count_if(~pred & y).cast("bigint").alias("fn"),
            F.count_if(~pred & ~y).cast("bigint").alias("tn"),
        )
    )


def rate_columns(prefix: str = "") -> dict[str, Column]:
    """Rates from confusion-count columns ``tp``, ``fp``, ``fn``, ``tn``; 0 on a zero denominator."""
    tp, fp, fn, tn = (F.col(prefix + k) for k in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    return {
        "accuracy": safe_ratio(tp + tn, n),
        "precision": safe_ratio(tp, tp + fp),
        "recall": safe_ratio(tp, tp + fn),
        "f1": safe_ratio(2 * tp, 2 * tp + fp + fn),
        "specificity": safe_ratio(tn, tn + fp),
        "npv": safe_ratio(tn, tn + fn),
    }


# ---------------------------------------------------------------- bucketed prefix sums
def score_bucket(prob: Column, n_buckets: int = N_BUCKETS) -> Column:
    """Monotone bucket of a score in [0, 1]; out-of-range scores clamp to the ends."""
    b = F.floor(prob * F.lit(float(n_buckets))).cast("int")
    return F.least(F.greatest(b, F.lit(0)), F.lit(n_buckets - 1))


def running_sums(
    df: DataFrame, group_cols: list[str], order_col: str, bucket: Column, sum_cols: list[str], descending: bool = False
) -> DataFrame:
    """Add ``cum_<c>``: the running sum of each column in ``order_col`` order
    within each group, inclusive of the current row.

    ``bucket`` must be monotone in ``order_col``.  Bucket totals get running
    offsets on a small (groups x buckets) table; the in-bucket running sum is
    a window partitioned by (group, bucket).
    """
    b = df.withColumn("__b", bucket)
    tot = b.groupBy(*group_cols, "__b").agg(*[F.sum(c).alias(f"__t_{c}") for c in sum_cols])
    border = F.col("__b").desc() if descending else F.col("__b").asc()
    wb = Window.partitionBy(*group_cols).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = tot.select(
        *group_cols, "__b", *[F.coalesce(F.sum(f"__t_{c}").over(wb), F.lit(0)).alias(f"__o_{c}") for c in sum_cols]
    )
    oorder = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w = Window.partitionBy(*group_cols, "__b").orderBy(oorder).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = b.join(offsets, [*group_cols, "__b"])
    return joined.select(
        *[c for c in b.columns if c != "__b"],
        "__b",
        *[(F.sum(c).over(w) + F.col(f"__o_{c}")).alias(f"cum_{c}") for c in sum_cols],
    )


def score_counts(scores: DataFrame, group_cols: list[str]) -> DataFrame:
    """(group, prob) -> positives and negatives at that exact score."""
    return scores.groupBy(*group_cols, "prob").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg")
    )


def roc_auc(scores: DataFrame, group_cols: list[str]) -> DataFrame:
    """Exact AUC per group, ties counting one half; null when a class is absent."""
    counts = score_counts(scores, group_cols)
    cum = running_sums(counts, group_cols, "prob", score_bucket(F.col("prob")), ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    return cum.groupBy(*group_cols).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(F.col("pos") * (below + F.col("neg") * F.lit(0.5))).alias("__u"),
    ).select(
        *group_cols,
        "positives",
        "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("__u") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc"),
    )


def roc_curve(scores: DataFrame, group_cols: list[str], thin: bool = True) -> DataFrame:
    """FPR and TPR at each distinct score (descending) from the origin, collinear
    interior points thinned; ``point`` numbers kept points from 0."""
    counts = score_counts(scores, group_cols)
    cum = running_sums(counts, group_cols, "prob", score_bucket(F.col("prob")), ["pos", "neg"], descending=True)
    totals = counts.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    # The step into a point is its own (neg, pos); the step out of it is the
    # next lower score's.  The next score lies in the same bucket or in the
    # first row of the next non-empty bucket below.
    w_in = Window.partitionBy(*group_cols, "__b").orderBy(F.col("prob").desc())
    cum = cum.withColumn("__next_pos", F.lead("pos").over(w_in)).withColumn("__next_neg", F.lead("neg").over(w_in))
    firsts = (
        cum.groupBy(*group_cols, "__b")
        .agg(F.max_by(F.struct("pos", "neg"), F.col("prob")).alias("__first"))
    )
    wb = Window.partitionBy(*group_cols).orderBy(F.col("__b").desc())
    follow = firsts.select(
        *group_cols,
        "__b",
        F.lead("__first").over(wb).alias("__following"),
    )
    cum = cum.join(follow, [*group_cols, "__b"])
    nxt_pos = F.coalesce(F.col("__next_pos"), F.col("__following.pos"))
    nxt_neg = F.coalesce(F.col("__next_neg"), F.col("__following.neg"))
    is_last = F.col("__next_pos").isNull() & F.col("__following").isNull()
    keep = is_last | (nxt_pos != F.col("pos")) | (nxt_neg != F.col("neg")) if thin else F.lit(True)
    pts = cum.select(*group_cols, "prob", "__b", "cum_pos", "cum_neg", "pos", "neg", keep.alias("__keep"))
    # The origin: kept; the first score point is interior once the origin is
    # prepended, and its incoming step is its own counts.
    origin = totals.select(
        *group_cols,
        F.lit(None).cast("double").alias("prob"),
        F.lit(N_BUCKETS).alias("__b"),
        F.lit(0).cast("bigint").alias("cum_pos"),
        F.lit(0).cast("bigint").alias("cum_neg"),
        F.lit(None).cast("bigint").alias("pos"),
        F.lit(None).cast("bigint").alias("neg"),
        F.lit(True).alias("__keep"),
    )
    kept = pts.unionByName(origin).where("__keep").withColumn("__one", F.lit(1))
    order_key = F.coalesce(F.col("prob"), F.lit(float("inf")))
    ranked = running_sums(kept.withColumn("__o", order_key), group_cols, "__o", F.col("__b"), ["__one"], descending=True)
    return ranked.join(totals, group_cols).select(
        *group_cols,
        (F.col("cum___one") - 1).cast("int").alias("point"),
        F.col("prob").alias("threshold"),
        F.try_divide(F.col("cum_neg").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P").cast("double")).alias("tpr"),
    )


# ---------------------------------------------------------------- curves
def calibration_curve(scores: DataFrame, group_cols: list[str], n_bins: int = 10) -> DataFrame:
    """Mean predicted probability and event rate in right-closed uniform bins; empty bins omitted."""
    p = F.col("prob")
    # Bin 1 holds [0, w]; bin k > 1 holds ((k-1)w, kw]; found by comparing with the edges.
    idx = F.ceil(p * F.lit(float(n_bins))).cast("int")
    idx = F.when((idx - 1).cast("double") / F.lit(float(n_bins)) >= p, idx - 1).when(
        idx.cast("double") / F.lit(float(n_bins)) < p, idx + 1
    ).otherwise(idx)
    b = F.least(F.greatest(idx, F.lit(1)), F.lit(n_bins))
    return scores.groupBy(*group_cols, b.alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.avg("prob").alias("mean_predicted"),
        F.avg(F.col("label").cast("double")).alias("fraction_positive"),
    )


def score_histogram(scores: DataFrame, group_cols: list[str], n_bins: int = 20) -> DataFrame:
    """Equal-width density histogram over each group's own score range, empty bins included."""
    stats = scores.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), F.min("prob").alias("vmin"), F.max("prob").alias("vmax"))
    same = F.col("vmin") == F.col("vmax")
    stats = stats.select(
        *group_cols,
        "n",
        F.when(same, F.col("vmin") - 0.5).otherwise(F.col("vmin")).alias("lo"),
        F.when(same, F.col("vmax") + 0.5).otherwise(F.col("vmax")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(n_bins)))
    counts = (
        scores.join(F.broadcast(stats), group_cols)
        .groupBy(*group_cols, equal_width_bin(F.col("prob"), F.col("lo"), F.col("w"), n_bins).alias("bin"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    grid = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"))
    rc = F.coalesce(F.col("row_count"), F.lit(0))
    return grid.join(counts, [*group_cols, "bin"], "left").select(
        *group_cols,
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_end"),
        rc.cast("bigint").alias("row_count"),
        (rc / (F.col("n") * F.col("w"))).alias("density"),
    )


def net_benefit(scores: DataFrame, group_cols: list[str], lo: int = 1, hi: int = 49) -> DataFrame:
    """TP/n - FP/n * t/(1 - t) at t = i/100 for i in [lo, hi]."""
    grid = threshold_counts(scores, group_cols, lo, hi)
    t = F.col("threshold")
    nb = F.col("tp") / F.col("n") - F.col("fp") / F.col("n") * (t / (F.lit(1.0) - t))
    return grid.select(*group_cols, "threshold", "tp", "fp", nb.alias("net_benefit"))


def calibration_by_quantile(scores: DataFrame, group_cols: list[str], n_groups: int = 10) -> DataFrame:
    """Observed event rate against mean predicted probability in score-rank groups
    (deciles by default).  Rows sharing a score stay in one group: a score's group
    is set by how many rows rank below it; ranks come from bucketed running sums."""
    counts = score_counts(scores, group_cols).withColumn("cnt", F.col("pos") + F.col("neg"))
    cum = running_sums(counts, group_cols, "prob", score_bucket(F.col("prob")), ["cnt"])
    totals = counts.groupBy(*group_cols).agg(F.sum("cnt").alias("__n"))
    start = F.col("cum_cnt") - F.col("cnt")
    q = F.least(F.floor(F.lit(float(n_groups)) * start / F.col("__n")).cast("int") + 1, F.lit(n_groups))
    return (
        cum.join(F.broadcast(totals), group_cols)
        .groupBy(*group_cols, q.alias("decile"))
        .agg(
            F.sum("cnt").cast("bigint").alias("row_count"),
            (F.sum(F.col("prob") * F.col("cnt")) / F.sum("cnt")).alias("mean_predicted"),
            (F.sum("pos") / F.sum("cnt")).alias("event_rate"),
        )
    )
