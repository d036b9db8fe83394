"""Withdrawal-risk model jobs: features to matrix, split, scale, oversample, fit, evaluate.

Every job takes ``(spark, tables_dir)``. The train step saves the model; the
test step loads it, rebuilds the same features and hold-out from the current
tables and evaluates; the score step scores every enrolment. Intermediate
results that several later stages reuse are checkpointed to the shared
checkpoint folder, so a lost executor costs a re-read, not a recomputation.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import dropout_label, is_withdrawn
from ..operators import encode as EN
from ..operators import metrics as M
from ..operators import split as SP
from ..operators.activity import DEFAULT_CUTOFF
from ..operators.drift import feature_drift
from ..operators.enrolment import enrolment_features
from ..operators.logistic import DEFAULT_C, DEFAULT_MAX_ITER, DEFAULT_THRESHOLD, fit_logistic
from ..operators.model import DropoutModel
from ..operators.scale import fit_standard_scaler, identity_scaler
from ..operators.smote import smote
from ..schemas import EK, MODEL_FEATURES, NUMERIC_FEATURES, STRING_FEATURES
from ..session import checkpoint_dir, new_scratch_path
from ..sources.tables import broadcast_bounded, load_catalog
from .common import reusable

MODEL_TABLES = ["student_info", "student_vle", "student_assessment", "assessments",
                "student_registration"]
DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = 0.2


def default_model_dir(spark: SparkSession) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/dropout-model"


def _checkpoint(spark: SparkSession, df: DataFrame) -> DataFrame:
    return reusable(spark, df)


def _features(spark: SparkSession, tables_dir: str, cutoff: int) -> DataFrame:
    """Enrolment features, written once to the checkpoint folder.

    Every model stage reads this enrolment-grain table several times; the
    checkpoint keeps those reads from rescanning the click log each time.
    """
    return _checkpoint(spark, enrolment_features(load_catalog(spark, tables_dir, MODEL_TABLES),
                                                 cutoff))


def _matrix(features: DataFrame, codes: DataFrame) -> DataFrame:
    return EN.replace_infinite(EN.feature_matrix(features, codes))


def _all_rows_matrix(spark: SparkSession, tables_dir: str, cutoff: int = DEFAULT_CUTOFF):
    features = _features(spark, tables_dir, cutoff)
    codes = _checkpoint(spark, EN.ordinal_encode(features))
    return codes, _checkpoint(spark, _matrix(features, codes))


def _fit_all_rows(spark: SparkSession, tables_dir: str):
    codes, matrix = _all_rows_matrix(spark, tables_dir)
    scaler = fit_standard_scaler(matrix, MODEL_FEATURES)
    coefficients = fit_logistic(scaler.transform(matrix), MODEL_FEATURES)
    return DropoutModel(codes, scaler, coefficients), matrix


def _metric_rows(spark: SparkSession, values: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame([(k, float(v)) for k, v in values], "metric string, value double")


# ---- building blocks as jobs ----------------------------------------------------------

def run_ordinal_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EN.ordinal_encode(_features(spark, tables_dir, DEFAULT_CUTOFF))


def run_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = _features(spark, tables_dir, DEFAULT_CUTOFF)
    return EN.feature_matrix(features, _checkpoint(spark, EN.ordinal_encode(features)))


def run_replace_infinite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EN.replace_infinite(run_feature_matrix(spark, tables_dir))


def run_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, matrix = _all_rows_matrix(spark, tables_dir)
    return (SP.train_test_split(matrix, seed=DEFAULT_SEED, test_share=DEFAULT_TEST_SHARE)
            .select(*EK, "label", "split"))


def run_split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = _features(spark, tables_dir, DEFAULT_CUTOFF).select(
        dropout_label().alias("label"))
    return SP.split_summary(labelled, len(MODEL_FEATURES), test_share=DEFAULT_TEST_SHARE)


def run_standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, matrix = _all_rows_matrix(spark, tables_dir)
    return fit_standard_scaler(matrix, MODEL_FEATURES).to_frame(spark)


def run_logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = _fit_all_rows(spark, tables_dir)
    return model.coefficients.to_frame(spark)


def run_predict_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every enrolment from a model fitted on all rows (no hold-out)."""
    model, matrix = _fit_all_rows(spark, tables_dir)
    return model.score_matrix(matrix).select(*EK, "label", "probability", "prediction")


def run_binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.binary_metrics(run_predict_risk(spark, tables_dir))


def run_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.roc_auc(run_predict_risk(spark, tables_dir))


def run_approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.approx_roc_auc(run_predict_risk(spark, tables_dir))


def run_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.confusion_matrix(run_predict_risk(spark, tables_dir))


def run_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.classification_report(run_predict_risk(spark, tables_dir))


def run_course_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.course_risk_summary(run_predict_risk(spark, tables_dir))


def run_smote(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, matrix = _all_rows_matrix(spark, tables_dir)
    split = _checkpoint(spark, SP.train_test_split(matrix, seed=DEFAULT_SEED,
                                                   test_share=DEFAULT_TEST_SHARE))
    train = split.where(F.col("split") == "train").drop("split")
    scaler = fit_standard_scaler(train, MODEL_FEATURES)
    return smote(scaler.transform(train), seed=DEFAULT_SEED)


def run_approx_feature_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the 18 numeric features (rank error far below 1% of n)."""
    features = _features(spark, tables_dir, DEFAULT_CUTOFF)
    aggs = [F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], 10_000).alias(c)
            for c in NUMERIC_FEATURES]
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c)[0].alias("p25"),
                              F.col(c)[1].alias("p50"), F.col(c)[2].alias("p75"))
                     for c in NUMERIC_FEATURES])
    return features.agg(*aggs).select(F.inline(rows))


def run_model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on all rows, save into a new folder, load, and score the feature matrix."""
    model, matrix = _fit_all_rows(spark, tables_dir)
    path = new_scratch_path(spark, "model-roundtrip")
    model.save(path)
    loaded = DropoutModel.load(spark, path)
    return loaded.score_matrix(matrix).select(*EK, "label", "probability", "prediction")


# ---- the train, test and score steps -------------------------------------------------

def _hold_out(matrix: DataFrame, seed: int, test_share: float, stratify: bool = True) -> DataFrame:
    return SP.train_test_split(matrix, seed=seed, test_share=test_share, stratify=stratify)


def _hold_out_metrics(test_scored: DataFrame) -> list[tuple[str, float]]:
    metrics = M.binary_metrics(test_scored).first()
    auc = M.roc_auc(test_scored).first()["roc_auc"]
    return [("accuracy", metrics["accuracy"]), ("precision", metrics["precision"]),
            ("recall", metrics["recall"]), ("f1", metrics["f1"]), ("roc_auc", auc)]


def _fit(train: DataFrame, codes: DataFrame, seed: int = DEFAULT_SEED, c: float = DEFAULT_C,
         max_iter: int = DEFAULT_MAX_ITER, threshold: float = DEFAULT_THRESHOLD, scale: bool = True,
         oversample: bool = True) -> DropoutModel:
    """Scale, balance and fit the rows of a feature matrix."""
    scaler = fit_standard_scaler(train, MODEL_FEATURES) if scale else identity_scaler(MODEL_FEATURES)
    scaled = scaler.transform(train)
    balanced = _checkpoint(train.sparkSession, smote(scaled, seed=seed) if oversample else scaled)
    return DropoutModel(codes, scaler, fit_logistic(balanced, MODEL_FEATURES, c=c, max_iter=max_iter), threshold)


def train_dropout_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                        cutoff: int = DEFAULT_CUTOFF, seed: int = DEFAULT_SEED,
                        test_share: float = DEFAULT_TEST_SHARE, c: float = DEFAULT_C,
                        max_iter: int = DEFAULT_MAX_ITER,
                        threshold: float = DEFAULT_THRESHOLD, stratify: bool = True,
                        scale: bool = True, oversample: bool = True) -> DataFrame:
    """Train on day-``cutoff`` features with a hold-out; save; report metrics.

    ``stratify`` keeps the share of labels in the hold-out, ``scale`` standardises the
    features, and ``oversample`` balances the training labels with SMOTE.
    """
    model_dir = model_dir or default_model_dir(spark)
    features = _features(spark, tables_dir, cutoff)
    codes = _checkpoint(spark, EN.ordinal_encode(features))
    split = _checkpoint(spark, _hold_out(_matrix(features, codes), seed, test_share, stratify))
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    model = _fit(train, codes, seed, c, max_iter, threshold, scale, oversample)
    model.save(model_dir)
    test_scored = model.score_matrix(test)
    sizes = split.agg(F.count_if(F.col("split") == "train").alias("train"),
                      F.count_if(F.col("split") == "test").alias("test")).first()
    values = [("train_rows", sizes["train"]), ("test_rows", sizes["test"])]
    return _metric_rows(spark, values + _hold_out_metrics(test_scored))


def compare_training_options(spark: SparkSession, tables_dir: str, cutoff: int = DEFAULT_CUTOFF,
                             seed: int = DEFAULT_SEED, test_share: float = DEFAULT_TEST_SHARE) -> DataFrame:
    """Hold-out metrics of the model with scaling, oversampling and stratification each on and off.

    Every setting has two rows: class 1 from the tuned threshold on, or when it
    is the more probable one. Settings with the same stratification share a
    hold-out. ``fit_rows`` counts synthetic rows too; ``roc_auc`` is null if the
    hold-out has one label only. No model is saved.
    """
    features = _features(spark, tables_dir, cutoff)
    codes = _checkpoint(spark, EN.ordinal_encode(features))
    matrix, found = _checkpoint(spark, _matrix(features, codes)), []
    for stratified in (True, False):
        split = _checkpoint(spark, _hold_out(matrix, seed, test_share, stratified))
        train, test = (split.where(F.col("split") == part).drop("split") for part in ("train", "test"))
        sizes = {(r["split"], r["label"]): r["count"] for r in split.groupBy("split", "label").count().collect()}
        by_label = [n for (part, _), n in sizes.items() if part == "train"]
        test_labels = [n for (part, _), n in sizes.items() if part == "test"]
        for scaled, oversampled in ((True, True), (True, False), (False, True), (False, False)):
            model = _fit(train, codes, seed, scale=scaled, oversample=oversampled)
            scored = _checkpoint(spark, model.score_matrix(test))
            auc = M.roc_auc(scored).first()["roc_auc"] if len(test_labels) == 2 else None
            for tuned in (True, False):
                likelier = scored if tuned else scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
                m = M.binary_metrics(likelier).first()
                found.append((scaled, oversampled, stratified, tuned,
                              2 * max(by_label) if oversampled else sum(by_label), sum(test_labels),
                              m["accuracy"], m["precision"], m["recall"], m["f1"], auc))
    return spark.createDataFrame(found, "scaled boolean, oversampled boolean, stratified boolean, tuned_threshold boolean, "
                                 "fit_rows long, test_rows long, accuracy double, precision double, recall double, "
                                 "f1 double, roc_auc double")


def _scored_hold_out(spark: SparkSession, tables_dir: str, model_dir: str | None, cutoff: int, seed: int,
                     test_share: float, stratify: bool) -> DataFrame:
    """The hold-out of the training run, rebuilt from the tables and scored by the saved model.

    ``texts`` has the text features as they were before they became codes.
    """
    model = DropoutModel.load(spark, model_dir or default_model_dir(spark))
    features = _features(spark, tables_dir, cutoff).withColumn("texts", F.struct(*STRING_FEATURES))
    split = _checkpoint(spark, _hold_out(model.matrix(features, keep=("texts",)), seed, test_share, stratify))
    return model.score_matrix(split.where(F.col("split") == "test"))


def tune_decision_threshold(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                            cutoff: int = DEFAULT_CUTOFF, seed: int = DEFAULT_SEED,
                            test_share: float = DEFAULT_TEST_SHARE, stratify: bool = True) -> DataFrame:
    """What the saved model would report on its hold-out at every decision threshold."""
    return M.threshold_table(_scored_hold_out(spark, tables_dir, model_dir, cutoff, seed, test_share, stratify))


def risk_metrics_by_group(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                          cutoff: int = DEFAULT_CUTOFF, seed: int = DEFAULT_SEED,
                          test_share: float = DEFAULT_TEST_SHARE, stratify: bool = True) -> DataFrame:
    """Whether the saved model misses or wrongly flags some groups of students more than others."""
    scored = _scored_hold_out(spark, tables_dir, model_dir, cutoff, seed, test_share, stratify)
    return M.metrics_by_group(scored, "texts", STRING_FEATURES)


def temporal_holdout_evaluation(features: DataFrame, cutoff: int = DEFAULT_CUTOFF, days: int = 28,
                                seed: int = DEFAULT_SEED) -> DataFrame:
    """Train on each module's earlier presentations and evaluate on its latest one.

    ``features`` are enrolment features at ``cutoff``. On the latest
    presentations, students who left by then are not scored, and those who
    leave in the ``days`` after it are the positives; later withdrawals are
    negatives. ``roc_auc`` is null if the test rows hold one class only.
    """
    spark = features.sparkSession
    latest = broadcast_bounded(features.groupBy("code_module").agg(F.max("code_presentation").alias("latest")))
    is_latest = F.coalesce(F.col("code_presentation") == F.col("latest"), F.lit(False))
    marked = features.join(latest, "code_module", "left").withColumn("latest", is_latest)
    earlier = marked.where(~F.col("latest"))
    codes = _checkpoint(spark, EN.ordinal_encode(earlier))
    train = _checkpoint(spark, _matrix(earlier, codes))
    model = _fit(train, codes, seed)
    # A missing leaving day is 0 in the features, so it counts as having left.
    left, day = is_withdrawn(), F.col("date_unregistration")
    test = marked.where(F.col("latest") & ~(left & (day <= cutoff)))
    positive = (left & (day <= cutoff + days)).cast("int")
    scored = _checkpoint(spark, model.score_matrix(model.matrix(test, positive)))
    sizes = scored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("positive")).first()
    both = 0 < sizes["positive"] < sizes["rows"]
    auc = M.roc_auc(scored).first()["roc_auc"] if both else None
    return M.binary_metrics(scored).select(
        F.lit(train.count()).cast("long").alias("train_rows"), F.lit(sizes["rows"]).cast("long").alias("test_rows"),
        F.lit(sizes["positive"]).cast("long").alias("withdrawals"), "*", F.lit(auc).cast("double").alias("roc_auc"))


def run_temporal_holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal_holdout_evaluation(_features(spark, tables_dir, DEFAULT_CUTOFF))


def run_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each model feature has shifted between earlier and latest presentations."""
    return feature_drift(_features(spark, tables_dir, DEFAULT_CUTOFF))


def evaluate_saved_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                         cutoff: int = DEFAULT_CUTOFF, seed: int = DEFAULT_SEED,
                         test_share: float = DEFAULT_TEST_SHARE, stratify: bool = True) -> DataFrame:
    """Load the saved model, rebuild features and the same hold-out, and evaluate on it."""
    test_scored = _scored_hold_out(spark, tables_dir, model_dir, cutoff, seed, test_share, stratify)
    c = test_scored.agg(F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)).alias("tp"),
                        F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("fp"),
                        F.count_if((F.col("label") == 0) & (F.col("prediction") == 0)).alias("tn"),
                        F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("fn")
                        ).first()
    counts = [(k, c[k]) for k in ("tp", "fp", "tn", "fn")]
    return _metric_rows(spark, _hold_out_metrics(test_scored) + counts)


def score_enrolment_risk(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                         cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Score every enrolment with the saved model."""
    model = DropoutModel.load(spark, model_dir or default_model_dir(spark))
    scored = model.score(_features(spark, tables_dir, cutoff))
    return scored.select(*EK, "probability", "prediction")


def explain_enrolment_risk(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                           cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """The three features that raise the risk of each enrolment flagged by the saved model most."""
    model = DropoutModel.load(spark, model_dir or default_model_dir(spark))
    return model.explain(_features(spark, tables_dir, cutoff))


def run_train_dropout_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_dropout_model(spark, tables_dir)


def run_evaluate_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate_saved_model(spark, tables_dir)


def run_score_enrolment_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_enrolment_risk(spark, tables_dir)


def run_dropout_model(spark: SparkSession, tables_dir: str, step: str = "train",
                      model_dir: str | None = None) -> DataFrame:
    """One entry point for the train step and the test (evaluate) step."""
    if step == "train":
        return train_dropout_model(spark, tables_dir, model_dir)
    if step == "test":
        return evaluate_saved_model(spark, tables_dir, model_dir)
    raise ValueError(f"step must be 'train' or 'test', not {step!r}")


def main(argv: list[str] | None = None) -> None:
    from ..session import build_session
    parser = argparse.ArgumentParser(description="Train or evaluate the withdrawal-risk model.")
    parser.add_argument("step", choices=["train", "test", "score"])
    parser.add_argument("--tables", required=True, help="folder with the learning tables")
    parser.add_argument("--model", default=None, help="model folder (shared file system)")
    args = parser.parse_args(argv)
    spark = build_session("dropout-model")
    if args.step == "score":
        score_enrolment_risk(spark, args.tables, args.model).show(20, truncate=False)
    else:
        run_dropout_model(spark, args.tables, args.step, args.model).show(truncate=False)


if __name__ == "__main__":
    main()



# ---- reference SQL (DuckDB) ----------------------------------------------------------------

def _split_summary_sql() -> str:
    from ..operators.enrolment import ENROLMENT_FEATURES_SQL
    return f"""
SELECT (n - t)::BIGINT AS train_rows, t::BIGINT AS test_rows, {len(MODEL_FEATURES)} AS feature_count,
       dr AS dropout_rate
FROM (SELECT count(*) AS n, (count(*) + 4) // 5 AS t,
             avg(CASE WHEN final_result = 'Withdrawn' THEN 1.0 ELSE 0.0 END)::DOUBLE AS dr
      FROM ({ENROLMENT_FEATURES_SQL}) f) s
"""


def _standard_scale_sql() -> str:
    names = ", ".join(f"('{n}', {i})" for i, n in enumerate(MODEL_FEATURES))
    return f"""
WITH fm AS ({EN.FEATURE_MATRIX_SQL}),
c AS (SELECT unnest(features) AS x, unnest(range(len(features))) AS position FROM fm)
SELECT n.feature, CAST(c.position AS INTEGER) AS position, avg(c.x)::DOUBLE AS mean,
       stddev_pop(c.x)::DOUBLE AS std
FROM c JOIN (VALUES {names}) AS n(feature, position) USING (position)
GROUP BY n.feature, c.position
"""


SPLIT_SUMMARY_SQL = _split_summary_sql()
STANDARD_SCALE_SQL = _standard_scale_sql()


def run_withdrawal_risk_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course, enrolments by risk tier of the day-28 model fitted on all rows."""
    return M.risk_tiers(run_predict_risk(spark, tables_dir))
