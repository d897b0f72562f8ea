"""Splits and leakage-safe preparation of the training data.

The held-out persons of a modelling run are those with rows in
``holdout_scores`` (validation or test); every other cohort row is a
training row.  All fitted statistics (fills, fences, kept features, scaling)
come from training rows only and are then applied unchanged to every row;
the training rows are finally rebalanced with SMOTE.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiorisk.functions import features as fx
from cardiorisk.operators import metrics as mx
from cardiorisk.operators import splits as sp
from cardiorisk.operators import transforms as tf
from cardiorisk.operators.naive_bayes import fit_gaussian_nb
from cardiorisk.operators.smote import smote as smote_rows
from cardiorisk.session import scratch_path
from cardiorisk.sources.bundles import save_prep
from cardiorisk.sources.tables import holdout_scores, screenings

SEED = 42


# ------------------------------------------------------------------ splits
def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """60/20/20 train/validation/test within each label; an id never straddles splits."""
    df = screenings(spark, data_dir).select("id", F.col("TenYearCHD").alias("label"))
    return sp.assign_split(df, "id", "label", seed, 0.2, 0.2).select("id", "label", "split")


def random_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Unstratified 80/20 train/test split by person."""
    df = screenings(spark, data_dir).select("id", F.col("TenYearCHD").alias("label"))
    return sp.assign_split(df, "id", None, seed, 0.2, 0.0).select("id", "label", "split")


def stratified_kfold(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Five shuffled folds keeping each fold's label ratio, by person."""
    df = screenings(spark, data_dir).select("id", F.col("TenYearCHD").alias("label"))
    return sp.assign_folds(df, "id", "label", k, seed).select("id", "label", "fold")


def holdout_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, split) of held-out persons; a person listed under both splits counts as test."""
    return holdout_scores(spark, data_dir).groupBy("id").agg(F.min("split").alias("split"))


def cohort_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort rows with their split; persons absent from the held-out table are train."""
    cohort = screenings(spark, data_dir)
    return cohort.join(holdout_assignment(spark, data_dir), "id", "left").withColumn(
        "split", F.coalesce(F.col("split"), F.lit("train"))
    )


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation rows together, duplicates kept: the stacking rows."""
    return (
        cohort_with_split(spark, data_dir)
        .where(F.col("split").isin("train", "validation"))
        .select("id", "split", F.col("TenYearCHD").alias("label"))
    )


UNION_SPLITS_SQL = """
WITH a AS (SELECT id, min(split) AS split FROM holdout_scores GROUP BY id)
SELECT s.id, coalesce(a.split, 'train') AS split, s.TenYearCHD AS label
FROM screenings s LEFT JOIN a USING (id) WHERE coalesce(a.split, 'train') IN ('train', 'validation')
"""


# ------------------------------------------------------------------ preparation
PREPARED_COLUMNS = ["id", "split", "label", "synthetic", "features"]


@dataclass
class PreparedData:
    prep: tf.FeaturePrep
    rows: DataFrame  # PREPARED_COLUMNS and person (real rows of every split, then synthetic)

    @property
    def dim(self) -> int:
        return len(self.prep.kept)

    def complete(self) -> DataFrame:
        return self.rows.where(~F.exists("features", lambda x: x.isNull()))

    def training(self) -> DataFrame:
        """Rebalanced training rows with complete features."""
        return self.complete().where(F.col("split") == "train")

    def real_training(self) -> DataFrame:
        return self.training().where(~F.col("synthetic"))

    def scored(self) -> DataFrame:
        """Validation and test rows (incomplete rows included)."""
        return self.rows.where(F.col("split").isin("validation", "test"))


def prepare(spark: SparkSession, data_dir: str, seed: int = SEED, rebalance: bool = True, labelled_rows: int | None = None) -> PreparedData:
    """Preparation with the held-out persons of ``holdout_scores``."""
    return prepare_cohort(cohort_with_split(spark, data_dir), seed, rebalance, labelled_rows)


def prepare_cohort(cohort: DataFrame, seed: int = SEED, rebalance: bool = True, labelled_rows: int | None = None) -> PreparedData:
    """Fit preparation on the cohort's train rows, apply it to all rows, rebalance train rows.

    ``cohort`` holds the raw cohort columns and a ``split`` column.  Models that
    use real rows only leave the rebalancing, and its neighbour search, out.

    The statistics always come from all train rows.  ``labelled_rows`` bounds the
    persons whose rows classifiers then learn from: beyond it, a hash of the id
    decides, and the neighbour search stays as small as the sample.  ``person`` is a
    row's id or, for a synthetic row, that of its base: folds keep them together.
    """
    train_raw = cohort.where(F.col("split") == "train")
    prep = tf.fit_feature_prep(train_raw)
    real = cohort.select(
        "id", "split", F.col("TenYearCHD").alias("label"), F.lit(False).alias("synthetic"),
        tf.prepared_features(prep).alias("features"), F.col("id").alias("person"),
    )
    if labelled_rows:
        n = train_raw.count()
        if n > labelled_rows:
            real = real.where((F.col("split") != "train") | (sp.uniform01(seed, "id") < labelled_rows / n))
    if not rebalance:
        return PreparedData(prep, real.checkpoint())
    complete_train = real.where((F.col("split") == "train") & ~F.exists("features", lambda x: x.isNull()))
    balanced = smote_rows(complete_train.select("id", "label", "features"), len(prep.kept), 5, seed)
    synthetic = balanced.where(F.col("synthetic")).select(
        "id", F.lit("train").alias("split"), "label", "synthetic", "features", F.col("base_id").alias("person")
    )
    rows = real.unionByName(synthetic).checkpoint()
    return PreparedData(prep, rows)


def preprocess_train(spark: SparkSession, data_dir: str, statistics_path: str | None = None) -> DataFrame:
    """Scaled kept features of every cohort row plus synthetic training rows.

    The fitted fills, fences, kept features and scaling are written to
    ``statistics_path`` (by default a new folder beside the checkpoints), from
    where :func:`cardiorisk.sources.bundles.load_prep` reads them for scoring.
    """
    data = prepare(spark, data_dir)
    save_prep(spark, data.prep, statistics_path or scratch_path(spark, "preparation"))
    return data.rows.select(*PREPARED_COLUMNS)


def smote(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """SMOTE over the training rows' twenty standardised candidates."""
    train = cohort_with_split(spark, data_dir).where(F.col("split") == "train")
    cols = fx.candidate_columns()
    cand = train.select("id", F.col("TenYearCHD").alias("label"), *[cols[c].alias(c) for c in fx.CANDIDATE_FEATURES])
    stats = tf.fit_scaler(cand, fx.CANDIDATE_FEATURES)
    vec = F.array(*[tf.scale(F.col(c), *stats[c]) for c in fx.CANDIDATE_FEATURES])
    rows = cand.select("id", "label", vec.alias("features")).where(~F.exists("features", lambda x: x.isNull()))
    return smote_rows(rows, len(fx.CANDIDATE_FEATURES), 5, seed)


# ------------------------------------------------------------------ the flagship question
def nb_scores(data: PreparedData, var_smoothing: float = 1e-9) -> DataFrame:
    """Gaussian naive Bayes fitted on real training rows; scores of validation and test rows."""
    model = fit_gaussian_nb(data.real_training(), data.dim, var_smoothing)
    return data.scored().select("id", "split", "label", model.prob(F.col("features"), data.dim).alias("prob"))


def screening_threshold_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold chosen on validation rows and what it catches on test rows, for the
    closed-form naive Bayes model."""
    data = prepare(spark, data_dir, rebalance=False)
    s = nb_scores(data).where(F.col("prob").isNotNull()).withColumn("model_name", F.lit("NaiveBayes")).cache()
    th = mx.choose_thresholds(s.where(F.col("split") == "validation"))
    test = s.where(F.col("split") == "test")
    c = mx.confusion_at(test, th, ["model_name"])
    auc = mx.roc_auc(test, ["model_name"]).select("model_name", "auc")
    r = mx.rate_columns()
    return (
        c.join(th.select("model_name", "feasible"), "model_name")
        .join(auc, "model_name")
        .select(
            "threshold", "feasible", "tp", "fp", "fn", "tn",
            r["recall"].alias("sensitivity"), r["specificity"].alias("specificity"),
            r["precision"].alias("precision"), r["npv"].alias("npv"), "auc",
        )
    )


def _nb_sql() -> str:
    from cardiorisk.plans.features import DERIVED_SELECT_SQL

    c = fx.CANDIDATE_FEATURES
    long_rows = "\nUNION ALL ".join(
        f"SELECT rid, split, label, '{f}' AS feature, {i + 1} AS pos, CAST({f} AS DOUBLE) AS x FROM d" for i, f in enumerate(c)
    )
    mode = lambda col: (  # most frequent training value, ties smallest
        f"(SELECT v FROM (SELECT {col} AS v, count(*) AS k FROM s WHERE split = 'train' AND {col} IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)"
    )
    return f"""
WITH a AS (SELECT id, min(split) AS split FROM holdout_scores GROUP BY id),
s AS (SELECT row_number() OVER () AS rid, sc.*, coalesce(a.split, 'train') AS split FROM screenings sc LEFT JOIN a USING (id)),
fv AS (SELECT (SELECT median(glucose) FROM s WHERE split = 'train') AS glucose,
              (SELECT median(totChol) FROM s WHERE split = 'train') AS totChol,
              (SELECT median(cigsPerDay) FROM s WHERE split = 'train') AS cigsPerDay,
              (SELECT median(BMI) FROM s WHERE split = 'train') AS BMI,
              (SELECT median(heartRate) FROM s WHERE split = 'train') AS heartRate,
              {mode('education')} AS education, {mode('BPMeds')} AS BPMeds),
filled AS (SELECT s.rid, s.split, s.TenYearCHD AS label, s.id, s.age, coalesce(s.education, fv.education) AS education, s.sex, s.is_smoking,
                  coalesce(s.cigsPerDay, fv.cigsPerDay) AS cigsPerDay, coalesce(s.BPMeds, fv.BPMeds) AS BPMeds,
                  s.prevalentStroke, s.prevalentHyp, s.diabetes, coalesce(s.totChol, fv.totChol) AS totChol, s.sysBP, s.diaBP,
                  coalesce(s.BMI, fv.BMI) AS BMI, coalesce(s.heartRate, fv.heartRate) AS heartRate, coalesce(s.glucose, fv.glucose) AS glucose
           FROM s, fv),
d AS (SELECT s.rid, s.split, s.label, {DERIVED_SELECT_SQL.replace('s.id,', '', 1)} FROM filled s),
l AS ({long_rows}),
tr AS (SELECT * FROM l WHERE split = 'train'),
q AS (SELECT feature, pos, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, var_samp(x) AS v FROM tr GROUP BY feature, pos),
sv AS (SELECT feature, pos FROM q WHERE coalesce(v >= 0.01, false)),
tv AS (SELECT tr.* FROM tr JOIN sv USING (feature, pos)),
pr AS (SELECT b.feature,
              abs(CASE WHEN regr_sxx(b.x, a.x) * regr_syy(b.x, a.x) > 0
                  THEN regr_sxy(b.x, a.x) / sqrt(regr_sxx(b.x, a.x) * regr_syy(b.x, a.x)) END) AS r
       FROM tv a JOIN tv b ON a.rid = b.rid AND a.pos < b.pos GROUP BY a.feature, b.feature),
kept AS (SELECT sv.feature, sv.pos FROM sv LEFT JOIN (SELECT feature, max(r) AS mr FROM pr GROUP BY feature) m USING (feature)
         WHERE NOT coalesce(m.mr > 0.90, false)),
cl AS (SELECT l.rid, l.split, l.label, l.feature, l.pos,
              CASE WHEN l.x < q.q1 - 1.5 * (q.q3 - q.q1) THEN q.q1 - 1.5 * (q.q3 - q.q1)
                   WHEN l.x > q.q3 + 1.5 * (q.q3 - q.q1) THEN q.q3 + 1.5 * (q.q3 - q.q1) ELSE l.x END AS x
       FROM l JOIN kept USING (feature, pos) JOIN q USING (feature, pos)),
sc AS (SELECT feature, avg(x) AS m, CASE WHEN coalesce(stddev_pop(x), 0) = 0 THEN 1 ELSE stddev_pop(x) END AS sd
       FROM cl WHERE split = 'train' GROUP BY feature),
z AS (SELECT cl.rid, cl.split, cl.label, cl.feature, (cl.x - sc.m) / sc.sd AS z FROM cl JOIN sc USING (feature)),
ok AS (SELECT rid FROM z GROUP BY rid HAVING count(z) = count(*)),
fit AS (SELECT z.* FROM z WHERE split = 'train' AND rid IN (SELECT rid FROM ok)),
n AS (SELECT count(DISTINCT rid) AS n FROM fit),
eps AS (SELECT 1e-9 * max(vp) AS e FROM (SELECT feature, var_pop(z) AS vp FROM fit GROUP BY feature)),
pri AS (SELECT label, count(DISTINCT rid) * 1.0 / (SELECT n FROM n) AS prior FROM fit GROUP BY label),
st AS (SELECT label, feature, avg(z) AS m, var_pop(z) + (SELECT e FROM eps) AS v FROM fit GROUP BY label, feature),
ll AS (SELECT z.rid, st.label, ln(pri.prior) - 0.5 * sum(ln(2 * pi() * st.v) + (z.z - st.m) * (z.z - st.m) / st.v) AS ll
       FROM z JOIN st USING (feature) JOIN pri ON pri.label = st.label
       WHERE z.split IN ('validation', 'test') AND z.rid IN (SELECT rid FROM ok) GROUP BY z.rid, st.label, pri.prior),
p AS (SELECT a.rid, 1 / (1 + exp(b.ll - a.ll)) AS prob FROM ll a JOIN ll b ON a.rid = b.rid AND a.label = 1 AND b.label = 0)
SELECT s.id, s.split, s.TenYearCHD AS label, p.prob
FROM s LEFT JOIN p USING (rid) WHERE s.split IN ('validation', 'test')
"""


GAUSSIAN_NB_SQL = _nb_sql()

SCREENING_THRESHOLD_ENTRY_SQL = f"""
WITH sc AS (SELECT 'NaiveBayes' AS model_name, * FROM ({GAUSSIAN_NB_SQL}) WHERE prob IS NOT NULL),
g AS (SELECT range AS i, CAST(range AS DOUBLE) / 100.0 AS t FROM range(10, 91)),
c AS (SELECT i, t, count(*) FILTER (WHERE prob >= t AND label = 1) AS tp, count(*) FILTER (WHERE prob >= t AND label <> 1) AS fp,
             count(*) FILTER (WHERE prob < t AND label = 1) AS fn FROM sc, g WHERE split = 'validation' GROUP BY i, t),
m AS (SELECT i, t, CASE WHEN 5 * tp + 4 * fn + fp > 0 THEN 5 * tp / (5 * tp + 4 * fn + fp) ELSE 0 END AS f2,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision FROM c),
b AS (SELECT t FROM m WHERE precision >= 0.20 ORDER BY f2 DESC, i LIMIT 1),
th AS (SELECT coalesce((SELECT t FROM b), 0.10) AS threshold, (SELECT count(*) FROM b) > 0 AS feasible),
k AS (SELECT count(*) FILTER (WHERE prob >= threshold AND label = 1) AS tp, count(*) FILTER (WHERE prob >= threshold AND label <> 1) AS fp,
             count(*) FILTER (WHERE prob < threshold AND label = 1) AS fn, count(*) FILTER (WHERE prob < threshold AND label <> 1) AS tn
      FROM sc, th WHERE split = 'test'),
te AS (SELECT * FROM sc WHERE split = 'test'),
u AS (SELECT sum(CASE WHEN a.prob > b.prob THEN 1.0 WHEN a.prob = b.prob THEN 0.5 ELSE 0 END) AS u
      FROM te a JOIN te b ON a.label = 1 AND b.label <> 1)
SELECT threshold, feasible, tp, fp, fn, tn,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS sensitivity,
       CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS specificity,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS npv,
       (SELECT u FROM u) / ((tp + fn) * (fp + tn)) AS auc
FROM th, k
"""
