"""Model evaluation jobs over ``holdout_scores``.

Each model's threshold is chosen on its validation rows (best F2 with
precision at least 0.20); test rows are then judged at that threshold.
Scores repeated in full count once and failed (null) scores are left out.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiorisk.operators import metrics as mx
from cardiorisk.session import scratch_path
from cardiorisk.sources.tables import holdout_scores


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.clean_scores(holdout_scores(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return scores(spark, data_dir).where(F.col("split") == split)


def thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.choose_thresholds(split_rows(spark, data_dir, "validation"))


# DuckDB building blocks: cleaned scores and the validation-chosen threshold.
SCORES_SQL = "SELECT DISTINCT * FROM holdout_scores WHERE prob IS NOT NULL"
THRESHOLDS_SQL = f"""
WITH s AS ({SCORES_SQL}),
g AS (SELECT range AS i, CAST(range AS DOUBLE) / 100.0 AS t FROM range(10, 91)),
c AS (SELECT model_name, i, t,
             count(*) FILTER (WHERE prob >= t AND label = 1) AS tp,
             count(*) FILTER (WHERE prob >= t AND label <> 1) AS fp,
             count(*) FILTER (WHERE prob < t AND label = 1) AS fn
      FROM s, g WHERE split = 'validation' GROUP BY model_name, i, t),
m AS (SELECT model_name, i, t,
             CASE WHEN 5 * tp + 4 * fn + fp > 0 THEN 5 * tp / (5 * tp + 4 * fn + fp) ELSE 0 END AS f2,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c),
b AS (SELECT * FROM m WHERE precision >= 0.20 QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f2 DESC, i) = 1),
f AS (SELECT * FROM m WHERE i = 10)
SELECT f.model_name, coalesce(b.t, f.t) AS threshold, coalesce(b.f2, f.f2) AS f2,
       coalesce(b.precision, f.precision) AS precision, coalesce(b.recall, f.recall) AS recall,
       b.model_name IS NOT NULL AS feasible
FROM f LEFT JOIN b USING (model_name)
"""


def optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's validation-chosen threshold with its F2, precision and recall."""
    return thresholds(spark, data_dir)


OPTIMAL_THRESHOLD_SQL = THRESHOLDS_SQL

_COUNTS_SQL = f"""
WITH s AS ({SCORES_SQL}), th AS ({THRESHOLDS_SQL}),
k AS (SELECT s.model_name, s.split, th.threshold,
             count(*) FILTER (WHERE prob >= threshold AND label = 1) AS tp,
             count(*) FILTER (WHERE prob >= threshold AND label <> 1) AS fp,
             count(*) FILTER (WHERE prob < threshold AND label = 1) AS fn,
             count(*) FILTER (WHERE prob < threshold AND label <> 1) AS tn
      FROM s JOIN th USING (model_name) GROUP BY s.model_name, s.split, th.threshold)
"""


def _div(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) > 0 THEN ({a}) / ({b}) ELSE 0 END"


def confusion_on_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.confusion_at(split_rows(spark, data_dir, "test"), thresholds(spark, data_dir), ["model_name"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test confusion counts per model at its chosen threshold, also as percentages."""
    c = confusion_on_test(spark, data_dir)
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return c.select(
        "model_name", "threshold", "tn", "fp", "fn", "tp",
        *[(F.lit(100.0) * F.col(k) / n).alias(f"pct_{k}") for k in ("tn", "fp", "fn", "tp")],
    )


CONFUSION_MATRIX_SQL = _COUNTS_SQL + """
SELECT model_name, threshold, tn, fp, fn, tp, 100.0 * tn / (tp + fp + fn + tn) AS pct_tn,
       100.0 * fp / (tp + fp + fn + tn) AS pct_fp, 100.0 * fn / (tp + fp + fn + tn) AS pct_fn,
       100.0 * tp / (tp + fp + fn + tn) AS pct_tp
FROM k WHERE split = 'test'
"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and AUC per model and held-out split."""
    s = scores(spark, data_dir)
    c = mx.confusion_at(s, thresholds(spark, data_dir), ["model_name", "split"])
    r = mx.rate_columns()
    auc = mx.roc_auc(s, ["model_name", "split"]).select("model_name", "split", "auc")
    return c.join(auc, ["model_name", "split"]).select(
        "model_name", "split", "threshold",
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n"),
        r["accuracy"].alias("accuracy"), r["precision"].alias("precision"), r["recall"].alias("recall"), r["f1"].alias("f1"),
        "auc",
    )


AUC_SQL = f"""
WITH s AS ({SCORES_SQL}),
p AS (SELECT a.model_name, a.split,
             sum(CASE WHEN a.prob > b.prob THEN 1.0 WHEN a.prob = b.prob THEN 0.5 ELSE 0 END) AS u
      FROM s a JOIN s b ON a.model_name = b.model_name AND a.split = b.split AND a.label = 1 AND b.label <> 1
      GROUP BY a.model_name, a.split),
n AS (SELECT model_name, split, count(*) FILTER (WHERE label = 1) AS positives,
             count(*) FILTER (WHERE label <> 1) AS negatives FROM s GROUP BY 1, 2)
SELECT n.model_name, n.split, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN coalesce(u, 0) / (positives * negatives) END AS auc
FROM n LEFT JOIN p USING (model_name, split)
"""

BINARY_METRICS_SQL = _COUNTS_SQL + f""", a AS ({AUC_SQL})
SELECT k.model_name, k.split, threshold, tp + fp + fn + tn AS n,
       {_div('tp + tn', 'tp + fp + fn + tn')} AS accuracy, {_div('tp', 'tp + fp')} AS precision,
       {_div('tp', 'tp + fn')} AS recall, {_div('2 * tp', '2 * tp + fp + fn')} AS f1, a.auc
FROM k JOIN a USING (model_name, split)
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per model and held-out split, ties counting one half."""
    return mx.roc_auc(scores(spark, data_dir), ["model_name", "split"])


ROC_AUC_SQL = AUC_SQL


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages, on test rows."""
    c = confusion_on_test(spark, data_dir)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    n = tp + fp + fn + tn
    p0, r0 = mx.safe_ratio(tn, tn + fn), mx.safe_ratio(tn, tn + fp)
    p1, r1 = mx.safe_ratio(tp, tp + fp), mx.safe_ratio(tp, tp + fn)
    f0 = mx.safe_ratio(2 * p0 * r0, p0 + r0)
    f1 = mx.safe_ratio(2 * p1 * r1, p1 + r1)
    s0, s1 = tn + fp, tp + fn
    acc = mx.safe_ratio(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_name"), p.alias("precision"), r.alias("recall"), f.alias("f1"), s.cast("bigint").alias("support"))

    null = F.lit(None).cast("double")
    rows = F.array(
        row("No CHD", p0, r0, f0, s0),
        row("CHD", p1, r1, f1, s1),
        row("accuracy", null, null, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", mx.safe_ratio(p0 * s0 + p1 * s1, n), mx.safe_ratio(r0 * s0 + r1 * s1, n), mx.safe_ratio(f0 * s0 + f1 * s1, n), n),
    )
    return c.select("model_name", F.inline(rows))


CLASSIFICATION_REPORT_SQL = _COUNTS_SQL + f""",
r AS (SELECT model_name, tp, fp, fn, tn, tp + fp + fn + tn AS n, tn + fp AS s0, tp + fn AS s1,
             {_div('tn', 'tn + fn')} AS p0, {_div('tn', 'tn + fp')} AS r0,
             {_div('tp', 'tp + fp')} AS p1, {_div('tp', 'tp + fn')} AS r1 FROM k WHERE split = 'test'),
f AS (SELECT *, {_div('2 * p0 * r0', 'p0 + r0')} AS f0, {_div('2 * p1 * r1', 'p1 + r1')} AS f1 FROM r)
SELECT model_name, 'No CHD' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model_name, 'CHD', p1, r1, f1, s1 FROM f
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, {_div('tp + tn', 'n')}, n FROM f
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model_name, 'weighted avg', {_div('p0 * s0 + p1 * s1', 'n')}, {_div('r0 * s0 + r1 * s1', 'n')},
                 {_div('f0 * s0 + f1 * s1', 'n')}, n FROM f
"""


def diagnostic_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specificity, sensitivity, PPV and NPV per model on test rows."""
    r = mx.rate_columns()
    return confusion_on_test(spark, data_dir).select(
        "model_name", r["specificity"].alias("specificity"), r["recall"].alias("sensitivity"),
        r["precision"].alias("ppv"), r["npv"].alias("npv"),
    )


DIAGNOSTIC_RATES_SQL = _COUNTS_SQL + f"""
SELECT model_name, {_div('tn', 'tn + fp')} AS specificity, {_div('tp', 'tp + fn')} AS sensitivity,
       {_div('tp', 'tp + fp')} AS ppv, {_div('tn', 'tn + fn')} AS npv
FROM k WHERE split = 'test'
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thinned ROC points per model on test rows, from the origin."""
    return mx.roc_curve(split_rows(spark, data_dir, "test"), ["model_name"])


ROC_CURVE_SQL = f"""
WITH s AS ({SCORES_SQL}),
c AS (SELECT model_name, prob, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM s WHERE split = 'test' GROUP BY 1, 2),
t AS (SELECT model_name, sum(pos) AS P, sum(neg) AS N FROM c GROUP BY 1),
o AS (SELECT model_name, prob, pos, neg, 1 AS ord FROM c UNION ALL SELECT model_name, NULL, 0, 0, 0 FROM t),
cu AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
              lead(pos) OVER w2 AS npos, lead(neg) OVER w2 AS nneg, ord = 0 AS first
       FROM o WINDOW w AS (PARTITION BY model_name ORDER BY ord, prob DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                     w2 AS (PARTITION BY model_name ORDER BY ord, prob DESC)),
k AS (SELECT * FROM cu WHERE first OR npos IS NULL OR npos <> pos OR nneg <> neg)
SELECT k.model_name, CAST(row_number() OVER (PARTITION BY k.model_name ORDER BY ord, prob DESC) - 1 AS INTEGER) AS point,
       prob AS threshold, fp / N AS fpr, tp / P AS tpr
FROM k JOIN t USING (model_name)
"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics per model at its validation threshold (unordered)."""
    test = split_rows(spark, data_dir, "test")
    c = mx.confusion_at(test, thresholds(spark, data_dir), ["model_name"])
    auc = mx.roc_auc(test, ["model_name"]).select("model_name", "auc")
    r = mx.rate_columns()
    return c.join(auc, "model_name").select(
        F.col("model_name").alias("Model"),
        r["accuracy"].alias("Accuracy"), r["precision"].alias("Precision"), r["recall"].alias("Recall"),
        r["f1"].alias("F1"), F.col("auc").alias("ROC_AUC"), F.col("threshold").alias("Threshold"),
    )


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write a small report as one headed CSV file in the folder ``path``."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def model_comparison_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """All models' test metrics, best AUC first, also written as a headed CSV report."""
    report = model_comparison(spark, data_dir).orderBy(F.col("ROC_AUC").desc_nulls_last(), "Model")
    path = out_path or scratch_path(spark, "model_comparison")
    write_report_csv(report, path)
    return report


_TEST_AUC_SQL = f"""
WITH s AS ({SCORES_SQL}),
p AS (SELECT a.model_name, sum(CASE WHEN a.prob > b.prob THEN 1.0 WHEN a.prob = b.prob THEN 0.5 ELSE 0 END) AS u
      FROM s a JOIN s b ON a.model_name = b.model_name AND a.split = 'test' AND b.split = 'test' AND a.label = 1 AND b.label <> 1
      GROUP BY a.model_name),
n AS (SELECT model_name, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label <> 1) AS N FROM s WHERE split = 'test' GROUP BY 1)
SELECT n.model_name, CASE WHEN P > 0 AND N > 0 THEN coalesce(u, 0) / (P * N) END AS auc FROM n LEFT JOIN p USING (model_name)
"""

MODEL_COMPARISON_REPORT_SQL = _COUNTS_SQL + f""", a AS ({_TEST_AUC_SQL})
SELECT k.model_name AS Model, {_div('tp + tn', 'tp + fp + fn + tn')} AS Accuracy, {_div('tp', 'tp + fp')} AS Precision,
       {_div('tp', 'tp + fn')} AS Recall, {_div('2 * tp', '2 * tp + fp + fn')} AS F1, a.auc AS ROC_AUC, threshold AS Threshold
FROM k JOIN a USING (model_name) WHERE split = 'test' ORDER BY ROC_AUC DESC NULLS LAST, Model
"""


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model comparison as one row per model and metric."""
    wide = model_comparison(spark, data_dir)
    return wide.select(
        F.col("Model").alias("model"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("score")) for m in ("Accuracy", "Precision", "Recall", "F1", "ROC_AUC")])),
    )


METRICS_LONG_SQL = f"""
WITH w AS ({MODEL_COMPARISON_REPORT_SQL})
SELECT Model AS model, 'Accuracy' AS metric, Accuracy AS score FROM w
UNION ALL SELECT Model, 'Precision', Precision FROM w
UNION ALL SELECT Model, 'Recall', Recall FROM w
UNION ALL SELECT Model, 'F1', F1 FROM w
UNION ALL SELECT Model, 'ROC_AUC', ROC_AUC FROM w
"""


def train_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard-prediction (prob > 0.5) metrics and counts per model and split."""
    s = scores(spark, data_dir)
    pred = F.col("prob") > 0.5
    y = F.col("label") == 1
    c = s.groupBy("model_name", "split").agg(
        F.count_if(pred & y).cast("bigint").alias("tp"), F.count_if(pred & ~y).cast("bigint").alias("fp"),
        F.count_if(~pred & y).cast("bigint").alias("fn"), F.count_if(~pred & ~y).cast("bigint").alias("tn"),
    )
    r = mx.rate_columns()
    return c.select(
        "model_name", "split", "tp", "fp", "fn", "tn",
        r["accuracy"].alias("accuracy"), r["precision"].alias("precision"), r["recall"].alias("recall"), r["f1"].alias("f1"),
        ((r["recall"] + r["specificity"]) / 2).alias("balanced_accuracy"),
    )


TRAIN_TEST_METRICS_SQL = f"""
WITH s AS ({SCORES_SQL}),
k AS (SELECT model_name, split, count(*) FILTER (WHERE prob > 0.5 AND label = 1) AS tp,
             count(*) FILTER (WHERE prob > 0.5 AND label <> 1) AS fp, count(*) FILTER (WHERE prob <= 0.5 AND label = 1) AS fn,
             count(*) FILTER (WHERE prob <= 0.5 AND label <> 1) AS tn FROM s GROUP BY 1, 2)
SELECT model_name, split, tp, fp, fn, tn, {_div('tp + tn', 'tp + fp + fn + tn')} AS accuracy, {_div('tp', 'tp + fp')} AS precision,
       {_div('tp', 'tp + fn')} AS recall, {_div('2 * tp', '2 * tp + fp + fn')} AS f1,
       ({_div('tp', 'tp + fn')} + {_div('tn', 'tn + fp')}) / 2 AS balanced_accuracy
FROM k
"""


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability curve per model on test rows in ten equal-width bins."""
    return mx.calibration_curve(split_rows(spark, data_dir, "test"), ["model_name"], 10)


CALIBRATION_CURVE_SQL = f"""
WITH s AS ({SCORES_SQL}),
b AS (SELECT model_name, label, prob,
             (SELECT CAST(min(k) AS INTEGER) FROM range(1, 11) r(k) WHERE prob <= CAST(k AS DOUBLE) / 10) AS bin FROM s WHERE split = 'test')
SELECT model_name, coalesce(bin, 10) AS bin, count(*) AS row_count, avg(prob) AS mean_predicted, avg(label) AS fraction_positive
FROM b GROUP BY 1, 2
"""


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin density histogram of each model's test probabilities."""
    return mx.score_histogram(split_rows(spark, data_dir, "test"), ["model_name"], 20)


SCORE_HISTOGRAM_SQL = f"""
WITH s AS ({SCORES_SQL}),
t AS (SELECT * FROM s WHERE split = 'test'),
st AS (SELECT model_name, count(*) AS n, CASE WHEN min(prob) = max(prob) THEN min(prob) - 0.5 ELSE min(prob) END AS lo,
              CASE WHEN min(prob) = max(prob) THEN max(prob) + 0.5 ELSE max(prob) END AS hi FROM t GROUP BY 1),
w AS (SELECT *, (hi - lo) / 20.0 AS w FROM st),
c AS (SELECT t.model_name, len(list_filter(range(1, 20), lambda k: prob >= lo + k * w)) + 1 AS bin, count(*) AS k
      FROM t JOIN w USING (model_name) GROUP BY 1, 2),
g AS (SELECT w.*, CAST(b AS INTEGER) AS bin FROM w, range(1, 21) r(b))
SELECT g.model_name, g.bin, lo + (g.bin - 1) * w AS bin_start, lo + g.bin * w AS bin_end,
       CAST(coalesce(k, 0) AS BIGINT) AS row_count, coalesce(k, 0) / (n * w) AS density
FROM g LEFT JOIN c USING (model_name, bin)
"""


def net_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision-curve net benefit per model on test rows, t = 0.01 ... 0.49."""
    return mx.net_benefit(split_rows(spark, data_dir, "test"), ["model_name"], 1, 49)


NET_BENEFIT_SQL = f"""
WITH s AS ({SCORES_SQL}),
g AS (SELECT CAST(range AS DOUBLE) / 100.0 AS t FROM range(1, 50)),
c AS (SELECT model_name, t, count(*) FILTER (WHERE prob >= t AND label = 1) AS tp,
             count(*) FILTER (WHERE prob >= t AND label <> 1) AS fp, count(*) AS n
      FROM s, g WHERE split = 'test' GROUP BY 1, 2)
SELECT model_name, t AS threshold, tp, fp, tp / n - fp / n * (t / (1 - t)) AS net_benefit FROM c
"""


def select_top_models(spark: SparkSession, data_dir: str, stack_size: int = 3, stack_name: str = "Stacking") -> DataFrame:
    """Rank models by test AUC; the top base models feed the stack, rank 1 wins."""
    from pyspark.sql import Window

    auc = mx.roc_auc(split_rows(spark, data_dir, "test"), ["model_name"]).select("model_name", "auc")
    w = Window.orderBy(F.col("auc").desc_nulls_last(), "model_name")
    ranked = auc.withColumn("rank", F.row_number().over(w).cast("int"))
    base = F.when(F.col("model_name") != stack_name, F.lit(1))
    wb = Window.orderBy(F.col("model_name") == stack_name, F.col("auc").desc_nulls_last(), "model_name")
    return ranked.withColumn("__b", F.row_number().over(wb)).select(
        "model_name", "auc", "rank",
        ((F.col("__b") <= stack_size) & base.isNotNull()).alias("in_stack"),
        (F.col("rank") == 1).alias("is_best"),
    )


SELECT_TOP_MODELS_SQL = f"""
WITH a AS ({_TEST_AUC_SQL}),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY auc DESC NULLS LAST, model_name) AS INTEGER) AS rank,
             row_number() OVER (ORDER BY model_name = 'Stacking', auc DESC NULLS LAST, model_name) AS b FROM a)
SELECT model_name, auc, rank, b <= 3 AND model_name <> 'Stacking' AS in_stack, rank = 1 AS is_best FROM r
"""


def check_no_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids present in both the validation and the test split."""
    hs = holdout_scores(spark, data_dir)
    v = hs.where(F.col("split") == "validation").select("id")
    t = hs.where(F.col("split") == "test").select("id")
    shared = v.intersect(t).agg(F.count(F.lit(1)).cast("bigint").alias("shared_ids"))
    return shared.select(
        F.lit("validation").alias("left_split"), F.lit("test").alias("right_split"), "shared_ids",
        (F.col("shared_ids") == 0).alias("passed"),
    )


CHECK_NO_LEAKAGE_SQL = """
WITH s AS (SELECT count(*) AS k FROM (SELECT id FROM holdout_scores WHERE split = 'validation'
                                      INTERSECT SELECT id FROM holdout_scores WHERE split = 'test'))
SELECT 'validation' AS left_split, 'test' AS right_split, CAST(k AS BIGINT) AS shared_ids, k = 0 AS passed FROM s
"""


def sink_report_csv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the logistic model's test decision curve as one headed CSV file
    with a leading row index, and read that file back."""
    test = split_rows(spark, data_dir, "test").where(F.col("model_name") == "LogisticRegression")
    curve = mx.net_benefit(test, ["model_name"], 1, 49).select("threshold", "net_benefit")
    # The row index is the 0-based position in threshold order; the curve has
    # 49 rows, so ranking it in one window is bounded.
    from pyspark.sql import Window

    indexed = curve.select(
        (F.row_number().over(Window.orderBy("threshold")) - 1).alias(""), "threshold", "net_benefit"
    )
    path = out_path or scratch_path(spark, "decision_curve")
    write_report_csv(indexed, path)
    back = spark.read.option("header", True).schema("row_index int, threshold double, net_benefit double").csv(path)
    return back


SINK_REPORT_CSV_SQL = f"""
WITH s AS ({SCORES_SQL}),
g AS (SELECT range AS i, CAST(range AS DOUBLE) / 100.0 AS t FROM range(1, 50)),
c AS (SELECT i, t, count(*) FILTER (WHERE prob >= t AND label = 1) AS tp,
             count(*) FILTER (WHERE prob >= t AND label <> 1) AS fp, count(*) AS n
      FROM s, g WHERE split = 'test' AND model_name = 'LogisticRegression' GROUP BY 1, 2)
SELECT CAST(i - 1 AS INTEGER) AS row_index, t AS threshold, tp / n - fp / n * (t / (1 - t)) AS net_benefit FROM c
"""


def platt_calibration(spark: SparkSession, data_dir: str, model: str = "LogisticRegression") -> DataFrame:
    """Fit q = sigmoid(a * prob + b) on validation rows (L2 on a, C = 1); apply to test rows."""
    from cardiorisk.operators.calibration import fit_platt

    s = scores(spark, data_dir).where(F.col("model_name") == model)
    a, b = fit_platt(s.where(F.col("split") == "validation"), "prob", "label", c=1.0)
    test = s.where(F.col("split") == "test")
    q = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) * F.col("prob") + F.lit(b))))
    return test.select("id", "label", "prob", q.alias("calibrated_prob"), F.lit(a).alias("platt_a"), F.lit(b).alias("platt_b"))


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model on test rows: mean predicted probability and observed event rate in
    deciles of the score rank (tied scores kept together)."""
    return mx.calibration_by_quantile(split_rows(spark, data_dir, "test"), ["model_name"], 10)


CALIBRATION_BY_DECILE_SQL = f"""
WITH s AS ({SCORES_SQL}),
c AS (SELECT model_name, prob, count(*) FILTER (WHERE label = 1) AS pos, count(*) AS cnt FROM s WHERE split = 'test' GROUP BY 1, 2),
r AS (SELECT *, sum(cnt) OVER (PARTITION BY model_name ORDER BY prob ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - cnt AS start,
             sum(cnt) OVER (PARTITION BY model_name) AS n FROM c)
SELECT model_name, CAST(least(CAST(floor(10.0 * start / n) AS INTEGER) + 1, 10) AS INTEGER) AS decile,
       CAST(sum(cnt) AS BIGINT) AS row_count, sum(prob * cnt) / sum(cnt) AS mean_predicted, sum(pos) / sum(cnt) AS event_rate
FROM r GROUP BY 1, 2
"""
