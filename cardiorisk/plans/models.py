"""Model jobs: tune each classifier by five-fold AUC on the rebalanced
training rows, refit the best point, and score the validation and test rows.

Grids are each model's default search space.  Every job reads the
cohort and held-out tables, prepares features on training rows only (see
:mod:`cardiorisk.plans.training`) and returns ``(id, split, label, prob)``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiorisk.operators import classifiers as clf
from cardiorisk.operators import ensembles, fitted, tuning
from cardiorisk.operators.neighbors import near_knn, row_keys
from cardiorisk.operators.trees import shapley, shapley_baseline
from cardiorisk.plans.training import PreparedData, nb_scores, prepare

#: Training persons that classifiers learn from, at most.  Preparation statistics cover all of them.
LABELLED_ROWS = 200_000

# Default hyper-parameter search grids, per model.
LOGISTIC_GRID = {"C": [0.01, 0.1, 1, 10], "l1_ratio": [0, 1]}
FOREST_GRID = {"n_estimators": [100, 200, 300], "max_depth": [5, 10, 15, None], "min_samples_split": [2, 5], "min_samples_leaf": [1, 2]}
NEWTON_BOOSTING_GRID = {
    "max_depth": [3, 5, 7], "learning_rate": [0.01, 0.1, 0.2], "n_estimators": [100, 200, 300],
    "subsample": [0.8, 1.0], "colsample_bytree": [0.8, 1.0],
}
KNN_GRID = {"n_neighbors": [3, 5, 7, 11], "weights": ["uniform", "distance"], "metric": ["euclidean", "manhattan"]}
SVC_GRID = {"C": [0.1, 1, 10], "kernel": ["rbf", "linear"]}
NAIVE_BAYES_GRID = {"var_smoothing": [1e-9, 1e-8, 1e-7, 1e-6, 1e-5]}
GRADIENT_BOOSTING_GRID = {"n_estimators": [100, 200], "learning_rate": [0.05, 0.1, 0.2], "max_depth": [3, 5], "subsample": [0.8, 1.0]}
ADABOOST_GRID = {"n_estimators": [50, 100, 200], "learning_rate": [0.5, 1.0, 1.5]}

OUTPUT = ["id", "split", "label", "prob"]


def fitting_data(spark: SparkSession, data_dir: str) -> PreparedData:
    """Rebalanced training rows of a bounded number of persons, and all rows to score."""
    return prepare(spark, data_dir, labelled_rows=LABELLED_ROWS)


def _train_rows(data: PreparedData) -> DataFrame:
    return data.training().select("id", "label", "features", "person")


def _scored(data: PreparedData, model) -> DataFrame:
    """Validation and test rows with the probabilities of a fitted model."""
    rows = data.scored().select("id", "split", "label", "features")
    return rows.withColumn("prob", model.column(rows.sparkSession, F.col("features"))).select(*OUTPUT)


# ------------------------------------------------------------------ naive Bayes
def gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form Gaussian naive Bayes on the real training rows."""
    return nb_scores(prepare(spark, data_dir, rebalance=False))


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance-smoothing search for naive Bayes by mean five-fold AUC."""
    data = fitting_data(spark, data_dir)
    points = tuning.expand_grid(NAIVE_BAYES_GRID)
    results = tuning.cross_validated_auc(tuning.with_folds(_train_rows(data)), clf.naive_bayes_fitter, points)
    order = sorted(range(len(results)), key=lambda i: (-results[i][1], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(float(p["var_smoothing"]), m, s, rank[i], rank[i] == 1) for i, (p, m, s, _) in enumerate(results)]
    return spark.createDataFrame(rows, "var_smoothing double, mean_auc double, std_auc double, rank int, is_best boolean")


# ------------------------------------------------------------------ linear models
def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised logistic regression tuned over C and the L1/L2 choice."""
    data = fitting_data(spark, data_dir)
    return _scored(data, fitted.fit_model("LogisticRegression", tune_member("LogisticRegression", data), _train_rows(data)))


def svc_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear hinge-loss classifier with sigmoid-mapped margins."""
    data = fitting_data(spark, data_dir)
    return _scored(data, fitted.fit_model("SVC", tune_member("SVC", data, kernel="linear"), _train_rows(data)))


def svc_rbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian-kernel SVM via random Fourier features; gamma = 1 / (d * var of all feature values)."""
    data = fitting_data(spark, data_dir)
    return _scored(data, fitted.fit_model("SVC", tune_member("SVC", data, kernel="rbf"), _train_rows(data)))


# ------------------------------------------------------------------ trees and neighbours
def _tuned_scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    data = fitting_data(spark, data_dir)
    return _scored(data, fitted.fit_model(name, tune_member(name, data), _train_rows(data)))


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of classification trees tuned over size, depth, split and leaf size."""
    return _tuned_scores(spark, data_dir, "RandomForest")


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression trees on the gradient of log-loss, every one shrunk by the learning rate."""
    return _tuned_scores(spark, data_dir, "GradientBoosting")


def newton_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-order boosted trees with row and column sampling (leaf -G/(H+1))."""
    return _tuned_scores(spark, data_dir, "XGBoost")


def adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted decision stumps with multiplicative reweighting."""
    return _tuned_scores(spark, data_dir, "AdaBoost")


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-nearest-neighbour vote tuned over k, weighting and metric; exact search among the labelled rows."""
    return _tuned_scores(spark, data_dir, "KNN")


def knn_lsh_classifier(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """k = 5 uniform vote over approximately nearest real training rows, found in the cells around each row."""
    data = prepare(spark, data_dir, rebalance=False)
    refs = row_keys(data.real_training().select("id", "label", "features"), "id").select(
        F.col("__row").alias("rid"), F.col("label").alias("nlabel"), "features"
    )
    rows = row_keys(data.scored().select("id", "split", "label", "features"), "id")
    complete = rows.where(~F.exists("features", lambda x: x.isNull()))
    nn = near_knn(complete.select(F.col("__row").alias("qid"), "features"), refs, k, data.dim, keep_ref_cols=["nlabel"])
    probs = clf.vote(nn, k, "uniform")
    return complete.join(probs.select(F.col("qid").alias("__row"), "prob"), "__row", "left").select(*OUTPUT)


# ------------------------------------------------------------------ members, stacking and reports
MODEL_NAMES = ["LogisticRegression", "RandomForest", "XGBoost", "KNN", "SVC", "NaiveBayes", "GradientBoosting", "AdaBoost"]


def tune_member(name: str, data: PreparedData, **fixed) -> dict:
    """The grid point with the highest mean five-fold AUC on the rebalanced training rows; ``fixed`` settings are not searched."""
    grid = {
        "LogisticRegression": LOGISTIC_GRID, "RandomForest": FOREST_GRID, "XGBoost": NEWTON_BOOSTING_GRID, "KNN": KNN_GRID,
        "SVC": SVC_GRID, "NaiveBayes": NAIVE_BAYES_GRID, "GradientBoosting": GRADIENT_BOOSTING_GRID, "AdaBoost": ADABOOST_GRID,
    }[name] | {k: [v] for k, v in fixed.items()}
    kind = fitted.KINDS.get(name) or fitted.ENSEMBLES[name]
    return tuning.best_point(ensembles.search(tuning.with_folds(_train_rows(data)), kind, tuning.expand_grid(grid)))


def stack_members(spark: SparkSession, data_dir: str) -> list[str]:
    from cardiorisk.plans.evaluation import select_top_models

    rows = select_top_models(spark, data_dir).where("in_stack").orderBy("rank").collect()
    return [r["model_name"] for r in rows if r["model_name"] in MODEL_NAMES]


def fit_stack(rows: DataFrame, members: list[str], params: dict[str, dict], k: int = 5, seed: int = 42) -> fitted.Stack:
    """Logistic meta-model (L2, C = 1) on the members' out-of-fold probabilities over
    ``rows`` (label, features); the members are then refitted on all of them."""
    from cardiorisk.operators.calibration import fit_logistic_newton

    spark = rows.sparkSession
    folded = tuning.with_folds(rows, k, seed, key="features").checkpoint()
    tasks = [(name, fold) for fold in range(-1, k) for name in members]
    with ThreadPoolExecutor(max_workers=4) as pool:
        models = dict(zip(tasks, pool.map(lambda t: fitted.fit_model(t[0], params[t[0]], folded.where(F.col("fold") != t[1]), seed), tasks), strict=True))
    unseen = None
    for fold in range(k):
        probs = [models[name, fold].column(spark, F.col("features")).alias(name) for name in members]
        part = folded.where(F.col("fold") == fold).select("label", *probs)
        unseen = part if unseen is None else unseen.unionByName(part)
    beta = fit_logistic_newton(unseen.checkpoint(), [*map(F.col, members), F.lit(1.0)], F.col("label"), [1.0] * len(members) + [0.0])
    return fitted.Stack([models[name, -1] for name in members], [float(b) for b in beta[:-1]], float(beta[-1]))


def stacking_rows(data: PreparedData) -> DataFrame:
    """Rebalanced training rows plus validation rows."""
    return data.complete().where(F.col("split").isin("train", "validation")).select("label", "features", "person")


def stacking_run(spark: SparkSession, data_dir: str) -> tuple[DataFrame, object]:
    """Stacked scores and the stack's threshold, chosen on its validation rows."""
    from cardiorisk.operators import metrics as mx

    data = fitting_data(spark, data_dir)
    members = stack_members(spark, data_dir)
    stack = fit_stack(stacking_rows(data), members, {n: tune_member(n, data) for n in members})
    out = _scored(data, stack).checkpoint()
    threshold = mx.choose_thresholds(
        out.where("split = 'validation' AND prob IS NOT NULL").withColumn("model_name", F.lit("Stacking"))
    ).first()
    return out, threshold


def stacking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the three best base models (by held-out test AUC) with a logistic meta-model."""
    return stacking_run(spark, data_dir)[0]


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's share of the gain of all cuts in the tuned tree models, ranked."""
    from pyspark.sql import Window

    data = fitting_data(spark, data_dir)
    rows = []
    for name in fitted.ENSEMBLES:
        model = fitted.fit_model(name, tune_member(name, data), _train_rows(data))
        rows += [(name, feature, float(v)) for feature, v in zip(data.prep.kept, model.ensemble.importances(data.dim), strict=True)]
    df = spark.createDataFrame(rows, "model_name string, feature string, importance double")
    w = Window.partitionBy("model_name").orderBy(F.col("importance").desc(), "feature")
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


#: The boosted trees that :func:`explain_boosted_trees` explains.
EXPLAINED = {"max_depth": 3, "learning_rate": 0.1, "n_estimators": 100}


def explain_boosted_trees(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """How much each feature moves each test person's log-odds in a boosted-tree model.

    Also writes the features ranked by their mean absolute contribution, as a headed CSV file.
    """
    from cardiorisk.plans.evaluation import write_report_csv
    from cardiorisk.session import scratch_path, written

    data = fitting_data(spark, data_dir)
    ensemble = fitted.fit_model("XGBoost", EXPLAINED, _train_rows(data)).ensemble
    ways = ensemble.ways()
    baseline = ensemble.base + shapley_baseline(ways)
    shared = spark.sparkContext.broadcast((ensemble, ways))

    @F.pandas_udf("phi array<double>, log_odds double")
    def explained(features: pd.Series) -> pd.DataFrame:
        model, own = shared.value
        x = np.array([list(row) for row in features], dtype=float).reshape(len(features), -1)
        return pd.DataFrame({"phi": list(shapley(own, x)) if len(x) else [], "log_odds": model.score(x)})

    rows = data.complete().where("split = 'test'").select("id", explained("features").alias("e"))
    names = F.array(*map(F.lit, data.prep.kept))
    phis = rows.select("id", "e.log_odds", F.inline(F.arrays_zip(names.alias("feature"), F.col("e.phi").alias("phi"))).alias("feature", "phi"))
    phis = written(phis.select("id", "feature", "phi", "log_odds", F.lit(baseline).alias("baseline")), "explained_trees")
    ranked = phis.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi")).orderBy(F.col("mean_abs_phi").desc(), "feature")
    write_report_csv(ranked, report_path or scratch_path(spark, "explained_features"))
    return phis


def learning_curve(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Train and validation AUC of the tuned logistic model at eight nested training sizes."""
    from cardiorisk.operators import metrics as mx
    from cardiorisk.operators.splits import uniform01

    data = fitting_data(spark, data_dir)
    best = tune_member("LogisticRegression", data)
    folded = row_keys(tuning.with_folds(_train_rows(data), k, seed), "id").withColumn("u", uniform01(seed, "__row")).checkpoint()
    fractions = [0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]
    parts = []
    sizes = {}
    for f in range(k):
        fit_rows = folded.where(F.col("fold") != f)
        # Nested subsets: the rows whose seeded draw ranks in the lowest fraction.
        n_fit = fit_rows.count()
        qs = fit_rows.agg(F.percentile_approx("u", fractions, 1_000_000).alias("q")).first()["q"]
        held = folded.where(F.col("fold") == f)
        for i, frac in enumerate(fractions):
            sub = fit_rows.where(F.col("u") <= F.lit(qs[i])) if frac < 1.0 else fit_rows
            sizes[(frac, f)] = sub.count() if frac < 1.0 else n_fit
            scorer = clf.logistic_fitter(sub, best)
            parts.append(scorer(sub).select(F.lit(frac).alias("fraction"), F.lit(f).alias("fold"), F.lit("train").alias("part"), "label", "prob"))
            parts.append(scorer(held).select(F.lit(frac).alias("fraction"), F.lit(f).alias("fold"), F.lit("val").alias("part"), "label", "prob"))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    aucs = mx.roc_auc(scored, ["fraction", "fold", "part"])
    size_df = spark.createDataFrame([(fr, fo, n) for (fr, fo), n in sizes.items()], "fraction double, fold int, n bigint")
    per = aucs.groupBy("fraction").agg(
        F.avg(F.when(F.col("part") == "train", F.col("auc"))).alias("train_auc_mean"),
        F.stddev_pop(F.when(F.col("part") == "train", F.col("auc"))).alias("train_auc_std"),
        F.avg(F.when(F.col("part") == "val", F.col("auc"))).alias("val_auc_mean"),
        F.stddev_pop(F.when(F.col("part") == "val", F.col("auc"))).alias("val_auc_std"),
    )
    n = size_df.groupBy("fraction").agg(F.round(F.avg("n")).cast("bigint").alias("train_size"))
    return per.join(n, "fraction").select(
        "fraction", "train_size", "train_auc_mean", "train_auc_std", "val_auc_mean", "val_auc_std",
        (F.col("train_auc_mean") - F.col("val_auc_mean")).alias("gap"),
    ).orderBy("fraction")


def cross_validation_report(rows: DataFrame, fit, k: int = 5, seed: int = 42) -> DataFrame:
    """Mean and population std over k folds of accuracy, precision, recall, F1 and AUC,
    on the fitting folds and on the held-out fold (hard predictions at 0.5).

    ``fit`` makes a fitted model of rows (label, features)."""
    from cardiorisk.operators import metrics as mx

    folded = tuning.with_folds(rows, k, seed, key="features").checkpoint()
    with ThreadPoolExecutor(max_workers=4) as pool:
        models = list(pool.map(lambda f: fit(folded.where(F.col("fold") != f).drop("fold")), range(k)))
    parts = None
    for f, model in enumerate(models):
        part = F.when(F.col("fold") == f, F.lit("val")).otherwise(F.lit("train"))
        p = folded.select(F.lit(f).alias("fold"), part.alias("part"), "label", model.column(rows.sparkSession, F.col("features")).alias("prob"))
        parts = p if parts is None else parts.unionByName(p)
    parts = parts.checkpoint()
    pred = F.col("prob") >= 0.5
    y = F.col("label") == 1
    c = parts.groupBy("fold", "part").agg(
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"), F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn")
    )
    r = mx.rate_columns()
    m = c.select("fold", "part", r["accuracy"].alias("Accuracy"), r["precision"].alias("Precision"), r["recall"].alias("Recall"), r["f1"].alias("F1"))
    m = m.join(mx.roc_auc(parts, ["fold", "part"]).select("fold", "part", F.col("auc").alias("ROC_AUC")), ["fold", "part"])
    metrics = ["Accuracy", "Precision", "Recall", "F1", "ROC_AUC"]
    long = m.select("part", F.inline(F.array(*[F.struct(F.lit(x).alias("Metric"), F.col(x).alias("v")) for x in metrics])))
    return long.groupBy("Metric").agg(
        F.avg(F.when(F.col("part") == "train", F.col("v"))).alias("Train Mean"),
        F.stddev_pop(F.when(F.col("part") == "train", F.col("v"))).alias("Train Std"),
        F.avg(F.when(F.col("part") == "val", F.col("v"))).alias("Val Mean"),
        F.stddev_pop(F.when(F.col("part") == "val", F.col("v"))).alias("Val Std"),
    )


def cross_validation(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five-fold report of the tuned logistic model on the rebalanced training rows:
    mean and population std of accuracy, precision, recall, F1 (at 0.5) and AUC, on the
    fitting folds and on the held-out fold."""
    data = fitting_data(spark, data_dir)
    best = tune_member("LogisticRegression", data)
    return cross_validation_report(_train_rows(data), lambda rows: fitted.fit_model("LogisticRegression", best, rows), k, seed)
