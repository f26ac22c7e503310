"""Skill-score model jobs: split, fit, compare, explain, save, load, score.

Fitted models are memoised per session and input folder, so the reports
that read the same fits (comparison, importances, test predictions) train
once. Saved models live under the checkpoint folder, per input folder and
tag, unless a folder is given.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from talentgrid import schemas
from talentgrid.functions.expressions import literal_table, r2
from talentgrid.models import regression as reg
from talentgrid.models import store, tuning
from talentgrid.models.isolation_forest import IsolationForest, flag
from talentgrid.operators import features as feat
from talentgrid.operators import scoring
from talentgrid.operators.cleaning import is_healed
from talentgrid.operators.versions import once_per_key
from talentgrid.plans.views import clean_view, folder_tag, input_fingerprint, latest_profiles
from talentgrid.session import scratch_path
from talentgrid.sources.tables import read_table

SKILL_TAG = "skill"
SKILL_ROUNDS, SKILL_DEPTH, SKILL_TREES, SKILL_RATE = 100, 3, 100, 0.1
PROFILE_CONTAMINATION = 0.03

_MEMO: dict[tuple, object] = {}


def memo(spark: SparkSession, base_dir: str, name: str, build):
    """Build once per session and state of the input folder, then reuse."""
    key = (spark.sparkContext.applicationId, os.path.abspath(base_dir), name,
           input_fingerprint(spark, base_dir))
    if key not in _MEMO:
        _MEMO[key] = build()
    return _MEMO[key]


def model_dir(spark: SparkSession, tag: str = SKILL_TAG, base_dir: str | None = None) -> str:
    """Where the models trained on ``base_dir`` are saved under ``tag``."""
    return scratch_path(spark, "models", folder_tag(base_dir) if base_dir else "shared", tag)


# ------------------------------------------------------------ training data

def training_frame(clean: DataFrame) -> DataFrame:
    """profile_id, 17-feature array, label, test side and MLlib vector."""
    if is_healed(clean, schemas.TARGET):
        raise ValueError("refusing to train on a healed skill_score")
    fm = feat.feature_matrix(clean)
    return (fm.withColumn("is_test", reg.split_column("profile_id"))
            .withColumn("vec", array_to_vector("features")))


def _training(spark: SparkSession, base_dir: str) -> DataFrame:
    return memo(spark, base_dir, "training",
                 lambda: sized_for_trees(training_frame(clean_view(spark, base_dir))).persist())


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seeded test/training side of every clean profile."""
    return _training(spark, base_dir).select("profile_id", "is_test")


def _sides(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and test rows."""
    data = _training(spark, base_dir)
    return data.filter(~F.col("is_test")), data.filter(F.col("is_test"))


def _fitted(spark: SparkSession, base_dir: str, name: str):
    """One fitted regressor; the others are not fitted for it."""
    estimator = reg.estimators(SKILL_ROUNDS, SKILL_TREES, SKILL_DEPTH, SKILL_RATE)[name]
    return memo(spark, base_dir, f"fit-{name}",
                lambda: estimator.fit(_sides(spark, base_dir)[0]))


def _fits(spark: SparkSession, base_dir: str) -> reg.SkillModels:
    """All three regressors, compared on the test rows."""
    def build():
        _, test = _sides(spark, base_dir)
        names = list(reg.estimators())
        # Independent fits, submitted together so they share the cluster.
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            models = dict(zip(names, pool.map(lambda n: _fitted(spark, base_dir, n), names)))
        return reg.rank_models(models, test)
    return memo(spark, base_dir, "fits", build)


def _test_predictions(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    model = _fitted(spark, base_dir, name)
    return model.transform(_sides(spark, base_dir)[1]).select("profile_id", "label", "prediction")


def fit_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares coefficients: intercept, then the 17 features."""
    model = _fitted(spark, base_dir, "linear")
    rows = [("intercept", float(model.intercept))] + reg.importances(model)
    return literal_table(spark, rows, StructType([StructField("term", StringType()),
                                                  StructField("weight", DoubleType())]))


def fit_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of the random forest."""
    return _test_predictions(spark, base_dir, "random_forest")


def fit_gradient_boosting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of the boosted trees."""
    return _test_predictions(spark, base_dir, "gradient_boosting")


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out metrics and rank of the three regressors."""
    return _fits(spark, base_dir).metrics.select("model", "r2", "mae", "rmse",
                                                 "samples_tested", "rank")


def feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked importances of the chosen skill model."""
    fits = _fits(spark, base_dir)
    return reg.importance_table(spark, fits.models[fits.chosen])


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the rule-based weighted score predicts the assessed score."""
    latest = latest_profiles(spark, base_dir)
    pred = latest.select(feat.weighted_skill_score_column().alias("prediction"),
                         F.col("skill_score").alias("label")) \
        .filter(F.col("prediction").isNotNull() & F.col("label").isNotNull())
    return reg.regression_metrics(pred)


# ---------------------------------------------------------------- anomalies

def _profile_forest_scored(spark: SparkSession, base_dir: str):
    data = _training(spark, base_dir)
    return memo(spark, base_dir, "forest",
                 lambda: IsolationForest(contamination=PROFILE_CONTAMINATION)
                 .fit_and_score(data))


def _profile_forest(spark: SparkSession, base_dir: str):
    return _profile_forest_scored(spark, base_dir)[0]


def fit_isolation_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anomaly score and flag of every clean profile (scored once, at fit)."""
    forest, scored = _profile_forest_scored(spark, base_dir)
    return scored.select("profile_id", "score",
                         (F.col("score") > F.lit(forest.cutoff)).alias("is_anomaly"))


def request_feature_frame(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Requests as the 17 training columns: base features from ``signals``
    (missing as 0), derived features computed as in training. Columns in
    ``keep`` pass through."""
    base = requests.select(
        "request_id", "profile_id", *keep,
        *[F.coalesce(F.col(f"signals.{c}"), F.lit(0.0)).alias(c) for c in schemas.BASE_FEATURES],
        *[F.lit(None).cast("double").alias(c) for c in schemas.SOCIO_ECONOMIC])
    with_derived = feat.with_model_features(base)
    return with_derived.withColumn("features", feat.feature_array())


def flag_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anomaly score and flag of every scoring request."""
    forest = _profile_forest(spark, base_dir)
    req = request_feature_frame(once_per_key(read_table(spark, base_dir,
                                                        "assessment_requests"), "request_id"))
    return flag(forest, spark, req).select("request_id", "score", "is_anomaly")


# ------------------------------------------------------- train, save, score

def train_skill_model(spark: SparkSession, base_dir: str, folder: str | None = None
                      ) -> DataFrame:
    """Fit the three regressors and the anomaly forest, save the chosen
    model and the forest with run metadata, and report the comparison."""
    folder = folder or model_dir(spark, SKILL_TAG, base_dir)
    fits = _fits(spark, base_dir)
    forest = _profile_forest(spark, base_dir)
    store.save_model(fits.models[fits.chosen], fits.chosen, os.path.join(folder, "regressor"))
    store.save_forest(spark, forest, os.path.join(folder, "anomaly"))
    metrics = fits.metrics.select("model", "r2", "mae", "rmse", "accuracy_pct",
                                  "samples_tested", "rank")
    data = _training(spark, base_dir)
    counts = data.groupBy("is_test").count().collect()
    by_side = {r["is_test"]: r["count"] for r in counts}
    version = f"v{SKILL_ROUNDS}.{SKILL_DEPTH}"
    store.write_json(spark, os.path.join(folder, "metadata"), {
        "chosen": fits.chosen, "kind": fits.chosen, "version": version,
        "features": list(schemas.MODEL_FEATURES),
        "train_rows": by_side.get(False, 0), "test_rows": by_side.get(True, 0),
        "metrics": [r.asDict() for r in metrics.collect()],
        "trained_at": dt.datetime.now(dt.timezone.utc).isoformat(),
    })
    return metrics.select("model", "r2", "mae", "rmse", "accuracy_pct", "samples_tested",
                          (F.col("rank") == 1).alias("chosen"),
                          F.lit(version).alias("version"))


DEFAULT_SETTINGS = (tuning.Setting(100, 0.1, 3), tuning.Setting(150, 0.08, 3), tuning.Setting(150, 0.1, 4))


def tune_skill_model(spark: SparkSession, base_dir: str, test_share: float = 0.2,
                     settings: Sequence[tuning.Setting] = DEFAULT_SETTINGS, seed: int = 42,
                     folder: str | None = None) -> DataFrame:
    """Train the boosted skill model with several settings, keep and save the best one.

    ``test_share`` of the profiles is set aside first and only measures the saved model.
    A fifth of the rest chooses the setting; the chosen one is then fitted on all of the
    rest. Refuses stand-in scores. Metadata of the run is saved beside the model.
    """
    folder = folder or model_dir(spark, "tuned_skill", base_dir)
    data = _training(spark, base_dir)
    test = reg.split_column("profile_id", test_share, seed)
    rest, held_out = data.where(~test), data.where(test)
    scores = tuning.validation_scores(rest, settings, reg.split_column("profile_id", 0.2, seed + 1))
    best = max(range(len(settings)), key=lambda i: scores[i])  # the first of equals
    store.save_model(tuning.fit(rest, settings[best]), "gradient_boosting", os.path.join(folder, "regressor"))
    model = store.load_model("gradient_boosting", os.path.join(folder, "regressor"))
    measured = reg.regression_metrics(model.transform(held_out)).first()
    rows = [(s.rounds, s.rate, s.depth, s.version, score, i == best, measured["r2"] if i == best else None,
             measured["samples_tested"] if i == best else None) for i, (s, score) in enumerate(zip(settings, scores))]
    result = literal_table(spark, rows, tuning.RESULT)
    store.write_json(spark, os.path.join(folder, "metadata"), {
        "kind": "gradient_boosting", "version": settings[best].version, "test_share": test_share,
        "settings": [dict(zip(tuning.RESULT.fieldNames(), row)) for row in rows],
        "features": list(schemas.MODEL_FEATURES), "train_rows": rest.count(), "test_rows": measured["samples_tested"],
        "trained_at": dt.datetime.now(dt.timezone.utc).isoformat()})
    return result


def load_skill_model(spark: SparkSession, folder: str):
    """The saved metadata, regressor and forest, or None if none is saved."""
    meta = store.read_json(spark, os.path.join(folder, "metadata"))
    if meta is None:
        return None
    model = store.load_model(meta["kind"], os.path.join(folder, "regressor"))
    forest = store.load_forest(spark, os.path.join(folder, "anomaly"))
    return meta, model, forest


def scored_requests(spark: SparkSession, base_dir: str, folder: str | None = None,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Requests scored with the saved model (trained and saved first if none
    is saved): ``score`` clamped to 0-100, ``is_anomaly`` from the saved
    forest, and the request columns in ``keep``."""
    folder = folder or model_dir(spark, SKILL_TAG, base_dir)
    loaded = load_skill_model(spark, folder)
    if loaded is None:
        train_skill_model(spark, base_dir, folder)
        loaded = load_skill_model(spark, folder)
    _, model, forest = loaded
    req = request_feature_frame(once_per_key(read_table(spark, base_dir,
                                                        "assessment_requests"), "request_id"),
                                keep)
    scored = model.transform(req.withColumn("vec", array_to_vector("features")))
    scored = flag(forest, spark, scored.withColumnRenamed("prediction", "raw_score"))
    return scored.select("request_id", "profile_id", *keep,
                         F.least(F.greatest(F.col("raw_score"), F.lit(0.0)), F.lit(100.0))
                         .alias("score"), "is_anomaly")


def score_profiles(spark: SparkSession, base_dir: str, folder: str | None = None,
                   out: str | None = None) -> DataFrame:
    """Score requests in bulk with the saved skill model, write the scored
    table and return it read back."""
    out = out or scratch_path(spark, "tables", "scored_requests", folder_tag(base_dir))
    scored_requests(spark, base_dir, folder).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


ROWS_PER_TREE_PARTITION = 100_000


def sized_for_trees(df: DataFrame, key: str = "profile_id") -> DataFrame:
    """Training rows in a fixed order, one partition per 100,000 rows.

    Tree learners run several small jobs per round, so many tiny partitions would cost
    more than the work in them; large ones would leave cores idle and fill a task's memory.
    """
    return reg.in_fixed_order(df, max(1, -(-df.count() // ROWS_PER_TREE_PARTITION)), key)


# ------------------------------------------------------ combined assessment

def assess_profiles(spark: SparkSession, base_dir: str, folder: str | None = None
                    ) -> DataFrame:
    """One nested assessment record per scoring request.

    Score (the saved model's clamped prediction) and anomaly flag, then the
    rule blocks: core, workforce assessment, intelligence, growth, ordered
    recommendations, opportunities, trust and explanations (feature impacts
    weighted by the model's importances of the ten base features). One
    projection over the scored requests; the only shuffle is the request
    de-duplication.
    """
    folder = folder or model_dir(spark, SKILL_TAG, base_dir)
    scored = scored_requests(spark, base_dir, folder, keep=("signals", "context"))
    meta, model, _ = load_skill_model(spark, folder)
    weights = dict(reg.importances(model))
    base_weights = {f: weights.get(f, 0.0) for f in schemas.BASE_FEATURES}
    flat = scored.select("request_id", "score", "is_anomaly", "context",
                         *[F.col(f"signals.{c}").alias(c) for c in schemas.BASE_FEATURES],
                         F.col("context.domain").alias("domain"))
    s = F.col("score")
    ctx = F.col("context")
    conf = scoring.prediction_confidence(F.col("experience_consistency"), F.col("is_anomaly"))
    hidden = scoring.hidden_talent_flag(s, ctx["area_type"], ctx["digital_access"])
    mig = scoring.migration_risk(s, ctx["opportunity_level"])
    bands = scoring.workforce_assessment(s, F.col("learning_behavior"))
    opps = scoring.opportunity_matches(s, F.col("domain"))
    reason = scoring.domain_reasoning(F.col("domain"))
    return flat.select(
        "request_id",
        F.struct(r_score(s).alias("score"), bands["level"].alias("level"),
                 reason["domain_used"].alias("domain"),
                 conf["confidence"].alias("confidence")).alias("core"),
        F.struct(bands["work_capacity"].alias("work_capacity"),
                 bands["growth_potential"].alias("growth_potential"),
                 bands["risk_level"].alias("risk_level")).alias("workforce_assessment"),
        F.struct(F.col("is_anomaly").alias("is_anomaly"),
                 hidden["is_hidden_talent"].alias("hidden_talent_flag"),
                 mig["risk"].alias("migration_risk"),
                 F.lit(meta["kind"]).alias("model_used")).alias("intelligence"),
        F.struct(bands["growth_curve"].alias("growth_potential"),
                 bands["learning_momentum"].alias("learning_momentum")).alias("growth"),
        scoring.recommendation_array(s).alias("recommendations"),
        F.struct(*[v.alias(k) for k, v in opps.items()]).alias("opportunities"),
        F.struct(conf["trust"].alias("confidence_level")).alias("trust"),
        F.struct(scoring.explain_factor_array(base_weights).alias("factors"),
                 reason["reasoning"].alias("domain_reasoning"),
                 hidden["reason"].alias("hidden_talent_reason"),
                 mig["reason"].alias("migration_reason")).alias("explanations"))


def r_score(c):
    """A score rounded half to even to one decimal, for display."""
    return F.rint(c * F.lit(10.0)) / F.lit(10.0) + F.lit(0.0)


# ------------------------------------------------------------ model drift

RECENT_DAYS = 90


def skill_model_drift(spark: SparkSession, base_dir: str, folder: str | None = None,
                      recent_days: int = RECENT_DAYS) -> DataFrame:
    """How the saved skill model fits recent submissions against earlier ones.

    Clean profiles submitted within ``recent_days`` of the latest submission
    form the 'recent' segment, the rest 'earlier'. Only the held-out share of
    both is scored with the saved model (trained and saved first if none is),
    as a model fits the rows it has learned from too well to show drift. The
    metrics are those of ``regression_metrics`` per segment, with the mean
    label and prediction of each segment.
    """
    folder = folder or model_dir(spark, SKILL_TAG, base_dir)
    if load_skill_model(spark, folder) is None:
        train_skill_model(spark, base_dir, folder)
    _, model, _ = load_skill_model(spark, folder)
    clean = clean_view(spark, base_dir)
    latest = clean.agg(F.max("submitted_at")).first()[0]
    data = (feat.with_model_features(clean.filter(reg.split_column("profile_id")))
            .select("profile_id", "submitted_at", feat.feature_array().alias("features"),
                    F.coalesce(F.col("skill_score"), F.lit(50.0)).alias("label"))
            .withColumn("vec", array_to_vector("features")))
    if latest is None:
        cutoff = F.lit(None).cast("timestamp")
    else:
        cutoff = F.lit(latest) - F.expr(f"INTERVAL {int(recent_days)} DAYS")
    segment = F.when(F.col("submitted_at") > cutoff, "recent").otherwise("earlier")
    scored = model.transform(data).withColumn("segment", segment)
    metrics = reg.regression_metrics(scored, by=("segment",))
    means = scored.groupBy("segment").agg(F.avg("label").alias("mean_label"),
                                          F.avg("prediction").alias("mean_prediction"))
    return metrics.join(means, "segment").select(
        "segment", "samples_tested", "r2", "mae", "rmse",
        r2("mean_label").alias("mean_label"),
        r2("mean_prediction").alias("mean_prediction"))
