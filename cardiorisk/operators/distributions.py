"""Distribution reports: histograms, densities, box plots, correlations,
outlier fences, normal probability plots and 2-D bin counts.

The data behind every chart of an exploratory analysis, computed as grouped
aggregates.  Statistics that later steps need (ranges, quartiles) are tiny
tables keyed by (column, group); they are joined back with an explicit
broadcast whose size is bounded by columns x groups, never by rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiorisk.functions.stats import norm_ppf
from cardiorisk.operators.profile import long_values
from cardiorisk.session import written

POSITIONS = 1 << 16  # positions of one value expanded at once


def quartiles() -> Column:
    return F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))


def equal_width_bin(value: Column, lo: Column, width: Column, n_bins: int) -> Column:
    """1-based bin of ``value`` in ``n_bins`` equal bins from ``lo``: bin b holds
    [lo + (b-1) width, lo + b width), the last one also the maximum.

    The quotient may round across an edge, so it is held against the edges themselves."""
    raw = F.floor((value - lo) / width)
    raw = raw + F.when(value >= lo + (raw + 1) * width, 1).when(value < lo + raw * width, -1).otherwise(0)
    return F.least(F.greatest(raw.cast("int") + F.lit(1), F.lit(1)), F.lit(n_bins))


def class_histogram(df: DataFrame, columns: list[str], n_bins: int = 30, label: str = "TenYearCHD") -> DataFrame:
    """Per column and class, an ``n_bins`` density histogram over the class's own range."""
    vals = long_values(df, columns, label)
    stats = vals.groupBy("column_name", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("vmin"),
        F.max("value").alias("vmax"),
        F.avg("value").alias("class_mean"),
    )
    same = F.col("vmin") == F.col("vmax")
    stats = stats.select(
        "column_name", "label", "n", "class_mean",
        F.when(same, F.col("vmin") - 0.5).otherwise(F.col("vmin")).alias("lo"),
        F.when(same, F.col("vmax") + 0.5).otherwise(F.col("vmax")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(n_bins)))
    # Bounded by columns x classes rows: safe to broadcast.
    b = F.broadcast(stats)
    counts = (
        vals.join(b, ["column_name", "label"])
        .select("column_name", "label", equal_width_bin(F.col("value"), F.col("lo"), F.col("w"), n_bins).alias("bin"))
        .groupBy("column_name", "label", "bin")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    grid = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"))
    return (
        grid.join(counts, ["column_name", "label", "bin"], "left")
        .select(
            "column_name",
            "label",
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_end"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
            (F.coalesce(F.col("row_count"), F.lit(0)) / (F.col("n") * F.col("w"))).alias("density"),
            "class_mean",
        )
    )


def class_kde(df: DataFrame, columns: list[str], n_points: int = 1000, label: str = "TenYearCHD") -> DataFrame:
    """Gaussian kernel density per column and class, Scott bandwidth s * n^(-1/5).

    Values are first reduced to (value, multiplicity) pairs, so the kernel sum
    costs distinct values x grid points, not rows x grid points.
    """
    vals = long_values(df, columns, label)
    distinct = vals.groupBy("column_name", "label", "value").agg(F.count(F.lit(1)).alias("mult"))
    stats = (
        vals.groupBy("column_name", "label")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp("value").alias("s"),
            F.min("value").alias("vmin"),
            F.max("value").alias("vmax"),
        )
        .where((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        .withColumn("r", F.col("vmax") - F.col("vmin"))
    )
    grid = stats.select(
        "column_name", "label", "n", "h",
        F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))).alias("point"),
        (F.col("vmin") - F.col("r") / 2).alias("start"),
        (F.col("r") * 2 / F.lit(float(n_points - 1))).alias("step"),
    ).withColumn("x", F.col("start") + F.col("point") * F.col("step"))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2.0 * math.pi))
    kern = F.col("mult") * F.exp(-F.pow(F.col("x") - F.col("value"), 2) / (2.0 * F.col("h") * F.col("h")))
    return (
        # Columns x classes x points rows, however large the table: safe to broadcast.
        distinct.join(F.broadcast(grid), ["column_name", "label"])
        .groupBy("column_name", "label", "point", "x", "n", "h")
        .agg(F.sum(kern).alias("ksum"))
        .select("column_name", "label", F.col("point").cast("int").alias("point"), "x", (F.col("ksum") / norm).alias("density"))
    )


def box_stats(df: DataFrame, columns: list[str], label: str = "TenYearCHD", k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the last values within k IQR, and outlier counts."""
    vals = long_values(df, columns, label)
    q = vals.groupBy("column_name", "label").agg(F.percentile("value", quartiles()).alias("q"))
    q = q.select(
        "column_name", "label",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - k * F.col("iqr")
    hi_fence = F.col("q3") + k * F.col("iqr")
    whiskers = (
        vals.join(F.broadcast(q), ["column_name", "label"])
        .groupBy("column_name", "label", "q1", "median", "q3")
        .agg(
            F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("whisker_low"),
            F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("whisker_high"),
            F.count_if((F.col("value") < lo_fence) | (F.col("value") > hi_fence)).cast("bigint").alias("outlier_count"),
        )
    )
    return whiskers.select("column_name", "label", "q1", "median", "q3", "whisker_low", "whisker_high", "outlier_count")


def pearson(y: Column, x: Column) -> Column:
    """Pearson r over rows where both are non-null; null if either is constant
    there or fewer than two such rows (no divide-by-zero error)."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def pairwise_pearson(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """(col_a, col_b, r) for each pair, over rows where both are non-null.

    Each row's values are spread into one (pair, x, y) record per pair (an
    explode over pair positions, looking values up in the row's value array)
    and reduced by a three-function grouped aggregate; map-side partial
    aggregation collapses the spread to one row per pair and partition before
    any shuffle, and the generated code stays small however many pairs.
    """
    cols = sorted({c for p in pairs for c in p}, key=lambda c: df.columns.index(c))
    pos = {c: i + 1 for i, c in enumerate(cols)}
    ia = F.array(*[F.lit(pos[a]) for a, _ in pairs])
    ib = F.array(*[F.lit(pos[b]) for _, b in pairs])
    vals = df.select(F.array(*[F.col(c).cast("double") for c in cols]).alias("__v"))
    ex = vals.select("__v", F.explode(F.sequence(F.lit(1), F.lit(len(pairs)))).alias("__p"))
    xy = ex.select(
        "__p",
        F.element_at("__v", F.element_at(ia, F.col("__p"))).alias("x"),
        F.element_at("__v", F.element_at(ib, F.col("__p"))).alias("y"),
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    r = xy.groupBy("__p").agg(pearson(F.col("y"), F.col("x")).alias("r"))
    names = df.sparkSession.createDataFrame([(i + 1, a, b) for i, (a, b) in enumerate(pairs)], "__p int, col_a string, col_b string")
    return F.broadcast(names).join(r, "__p", "left").select("col_a", "col_b", "r")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair (one pass over the table)."""
    n = len(columns)
    upper = [(columns[i], columns[j]) for i in range(n) for j in range(i, n)]
    r = pairwise_pearson(df, upper)
    mirrored = r.where(F.col("col_a") != F.col("col_b")).select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r")
    full = r.unionByName(mirrored)
    grid = df.sparkSession.createDataFrame([(a, b) for a in columns for b in columns], "col_a string, col_b string")
    return grid.join(full, ["col_a", "col_b"], "left").select("col_a", "col_b", "r", F.abs("r").alias("abs_r"))


def target_trend(df: DataFrame, columns: list[str], label: str = "TenYearCHD") -> DataFrame:
    """Correlation with the label and the least-squares line label ~ x."""
    y = F.col(label).cast("double")
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        slope = F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x))
        aggs += [
            F.regr_count(y, x).alias(f"n{i}"),
            pearson(y, x).alias(f"r{i}"),
            slope.alias(f"b{i}"),
            (F.regr_avgy(y, x) - slope * F.regr_avgx(y, x)).alias(f"a{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("n"),
                F.col(f"r{i}").alias("r"),
                F.col(f"b{i}").alias("slope"),
                F.col(f"a{i}").alias("intercept"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def iqr_fences(df: DataFrame, columns: list[str], k: float = 1.5) -> dict[str, tuple[float | None, float | None, float | None, float | None]]:
    """Fit (q1, q3, lower, upper) per column in one aggregate; O(columns) result."""
    row = df.agg(*[F.percentile(F.col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias(f"q{i}") for i, c in enumerate(columns)]).first()
    out = {}
    for i, c in enumerate(columns):
        q = row[f"q{i}"]
        if q is None or q[0] is None:
            out[c] = (None, None, None, None)
            continue
        q1, q3 = float(q[0]), float(q[1])
        iqr = q3 - q1
        out[c] = (q1, q3, q1 - k * iqr, q3 + k * iqr)
    return out


def outlier_report(df: DataFrame, columns: list[str], k: float = 1.5) -> DataFrame:
    """IQR fences per column and the count and percent of rows strictly outside."""
    q = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.percentile(F.col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias(f"q{i}") for i, c in enumerate(columns)],
    )
    fences = q.select(
        "__n",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("pos"),
                        F.lit(c).alias("feature"),
                        F.col(f"q{i}")[0].alias("q1"),
                        F.col(f"q{i}")[1].alias("q3"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        ),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = fences.withColumn("lower_limit", F.col("q1") - k * F.col("iqr")).withColumn(
        "upper_limit", F.col("q3") + k * F.col("iqr")
    )
    vals = long_values(df, columns, None)
    counts = (
        vals.join(F.broadcast(fences.select(F.col("feature").alias("column_name"), "lower_limit", "upper_limit")), "column_name")
        .groupBy("column_name")
        .agg(F.count_if((F.col("value") < F.col("lower_limit")) | (F.col("value") > F.col("upper_limit"))).alias("total_outliers"))
    )
    return (
        fences.join(counts, fences.feature == counts.column_name, "left")
        .select(
            "pos",
            "feature",
            "lower_limit",
            "upper_limit",
            "iqr",
            F.coalesce("total_outliers", F.lit(0)).cast("bigint").alias("total_outliers"),
            F.round(F.lit(100.0) * F.coalesce("total_outliers", F.lit(0)) / F.col("__n"), 2).alias("percentage_outliers"),
        )
        .orderBy(F.col("percentage_outliers").desc(), "pos")
        .drop("pos")
    )


def _ranked_positions(vals: DataFrame, group_cols: list[str]) -> DataFrame:
    """Expand (group, value) multiplicities into 1-based sorted positions.

    Values are first collapsed to distinct (value, count) pairs, which are dealt
    to tasks by range, so that a column of any length is ranked by many tasks; a
    small table tells how many rows lie in earlier ranges.  The pairs are written
    once, because the ranges must not change between the two uses.  Each distinct
    value then expands back into its positions, so output size equals input size;
    a value that most rows share does so in runs of bounded length, dealt to all tasks.
    """
    distinct = vals.groupBy(*group_cols, "value").agg(F.count(F.lit(1)).alias("mult"))
    dealt = written(distinct.repartitionByRange(*group_cols, "value").withColumn("range", F.spark_partition_id()), "ranked_values")
    ranges = Window.partitionBy(*group_cols)
    earlier = F.sum("rows").over(ranges.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = dealt.groupBy(*group_cols, "range").agg(F.sum("mult").alias("rows")).select(
        *group_cols, "range", F.coalesce(earlier, F.lit(0)).alias("before"), F.sum("rows").over(ranges).alias("n")
    )
    inside = Window.partitionBy(*group_cols, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = dealt.withColumn("inside", F.sum("mult").over(inside)).join(offsets, [*group_cols, "range"]).withColumn("upto", F.col("before") + F.col("inside"))
    first = F.col("upto") - F.col("mult") + 1
    runs = cum.select(*group_cols, "value", "n", "upto", F.explode(F.sequence(first, F.col("upto"), F.lit(POSITIONS))).alias("start"))
    tasks = int(vals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last = F.least(F.col("start") + (POSITIONS - 1), F.col("upto"))
    return runs.repartition(tasks, *group_cols, "start").select(
        *group_cols, "value", "n", F.explode(F.sequence("start", last)).alias("position")
    )


def filliben_point(position: Column, n: Column) -> Column:
    """Plotting position m_i of a normal probability plot."""
    last = F.pow(F.lit(0.5), F.lit(1.0) / n)
    return (
        F.when(position == n, last)
        .when(position == 1, F.lit(1.0) - last)
        .otherwise((position - F.lit(0.3175)) / (n + F.lit(0.365)))
    )


def probability_plot(vals: DataFrame, group_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Ordered values against normal quantiles with the fitted line and r."""
    # The plotting position is a column of its own: the quantile refers to it many times.
    pos = _ranked_positions(vals, group_cols).withColumn("m", filliben_point(F.col("position").cast("double"), F.col("n").cast("double")))
    pts = pos.select(
        *group_cols,
        F.col("position").cast("bigint").alias("position"),
        norm_ppf(F.col("m")).alias("theoretical"),
        F.col("value").alias("observed"),
    )
    fit = pts.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.regr_sxy("observed", "theoretical"), F.regr_sxx("observed", "theoretical")).alias("slope"),
        F.regr_avgy("observed", "theoretical").alias("my"),
        F.regr_avgx("observed", "theoretical").alias("mx"),
        pearson(F.col("observed"), F.col("theoretical")).alias("r"),
    ).withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
    return pts, fit


def qq_normal(df: DataFrame, columns: list[str]) -> DataFrame:
    vals = long_values(df, columns, None)
    pts, fit = probability_plot(vals, ["column_name"])
    return pts.join(F.broadcast(fit.select("column_name", "slope", "intercept", "r")), "column_name").select(
        "column_name", "position", "theoretical", "observed", "slope", "intercept", "r"
    )


def power_transforms(df: DataFrame, sys_col: str = "sysBP", dia_col: str = "diaBP") -> DataFrame:
    """Straightness of the normal probability plot of four transforms of pulse pressure."""
    x = F.col(sys_col) - F.col(dia_col)
    base = df.where(F.col(sys_col).isNotNull() & F.col(dia_col).isNotNull()).select(x.alias("x"))
    log_x = F.when(F.col("x") + 1 > 0, F.log(F.col("x") + 1))
    recip = F.when(F.col("x") + 1 != 0, F.lit(1.0) / (F.col("x") + 1))
    sqrt_x = F.when(F.col("x") >= 0, F.sqrt("x"))
    root_x = F.when(F.col("x") >= 0, F.pow(F.col("x"), F.lit(1.0 / 1.2)))
    vals = base.select(
        F.inline(
            F.array(
                F.struct(F.lit("identity").alias("transform"), F.col("x").alias("value")),
                F.struct(F.lit("log").alias("transform"), log_x.alias("value")),
                F.struct(F.lit("reciprocal").alias("transform"), recip.alias("value")),
                F.struct(F.lit("sqrt").alias("transform"), sqrt_x.alias("value")),
                F.struct(F.lit("root").alias("transform"), root_x.alias("value")),
            )
        )
    ).where(F.col("value").isNotNull() & ~F.isnan("value"))
    _, fit = probability_plot(vals, ["transform"])
    return fit.select("transform", F.col("n").cast("bigint").alias("n"), "slope", "intercept", "r")


def pair_density(df: DataFrame, columns: list[str], n_bins: int = 20, label: str = "TenYearCHD") -> DataFrame:
    """2-D bin counts per column pair and class; ranges per pair over both classes."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1, len(columns))]
    both = {p: F.col(columns[p[0]]).isNotNull() & F.col(columns[p[1]]).isNotNull() for p in pairs}
    aggs = []
    for (i, j) in pairs:
        a, b = F.col(columns[i]).cast("double"), F.col(columns[j]).cast("double")
        aggs += [
            F.min(F.when(both[(i, j)], a)).alias(f"alo_{i}_{j}"),
            F.max(F.when(both[(i, j)], a)).alias(f"ahi_{i}_{j}"),
            F.min(F.when(both[(i, j)], b)).alias(f"blo_{i}_{j}"),
            F.max(F.when(both[(i, j)], b)).alias(f"bhi_{i}_{j}"),
        ]
    ranges = df.agg(*aggs).first()

    # Per-pair bin parameters as literal arrays indexed by pair position.
    def params(prefix_lo: str, prefix_hi: str, i: int, j: int) -> tuple[float, float, bool]:
        lo, hi = ranges[f"{prefix_lo}_{i}_{j}"], ranges[f"{prefix_hi}_{i}_{j}"]
        const = lo is None or hi is None or hi == lo
        return (0.0 if lo is None else float(lo)), (1.0 if const else (hi - lo) / n_bins), const

    pa = [params("alo", "ahi", i, j) for i, j in pairs]
    pb = [params("blo", "bhi", i, j) for i, j in pairs]
    cols = columns
    ia = F.array(*[F.lit(i + 1) for i, _ in pairs])
    ib = F.array(*[F.lit(j + 1) for _, j in pairs])
    arr = lambda xs: F.array(*[F.lit(x) for x in xs])  # literal lookup table
    alo, aw, ac = arr([x[0] for x in pa]), arr([x[1] for x in pa]), arr([x[2] for x in pa])
    blo, bw, bc = arr([x[0] for x in pb]), arr([x[1] for x in pb]), arr([x[2] for x in pb])
    vals = df.select(F.col(label).alias("label"), F.array(*[F.col(c).cast("double") for c in cols]).alias("__v"))
    ex = vals.select("label", "__v", F.explode(F.sequence(F.lit(1), F.lit(len(pairs)))).alias("__p"))
    a = F.element_at("__v", F.element_at(ia, F.col("__p")))
    b = F.element_at("__v", F.element_at(ib, F.col("__p")))

    at = lambda table: F.element_at(table, F.col("__p"))
    placed = ex.where(a.isNotNull() & b.isNotNull()).select(
        "label", "__p", a.alias("a"), at(alo).alias("alo"), at(aw).alias("aw"), at(ac).alias("ac"),
        b.alias("b"), at(blo).alias("blo"), at(bw).alias("bw"), at(bc).alias("bc"),
    )
    bin_of = lambda x: F.when(F.col(f"{x}c"), F.lit(1)).otherwise(equal_width_bin(F.col(x), F.col(f"{x}lo"), F.col(f"{x}w"), n_bins))
    cells = placed.select("label", "__p", bin_of("a").alias("bin_a"), bin_of("b").alias("bin_b"))
    counts = cells.groupBy("__p", "label", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("row_count"))
    names = df.sparkSession.createDataFrame(
        [(k + 1, cols[i], cols[j]) for k, (i, j) in enumerate(pairs)], "__p int, col_a string, col_b string"
    )
    return counts.join(F.broadcast(names), "__p").select("col_a", "col_b", "label", "bin_a", "bin_b", "row_count")


def approx_quartiles(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact counts and approximate quartiles (rank error about n / accuracy)."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.percentile_approx(x, quartiles(), accuracy).alias(f"q{i}")]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("n"),
                F.col(f"q{i}")[0].alias("q25"),
                F.col(f"q{i}")[1].alias("q50"),
                F.col(f"q{i}")[2].alias("q75"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))
