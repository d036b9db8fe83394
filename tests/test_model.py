import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlytics.operators import encode as EN
from learnlytics.operators import metrics as M
from learnlytics.operators.logistic import LogisticCoefficients, fit_logistic, predict
from learnlytics.operators.model import DropoutModel, ModelNotFitted
from learnlytics.operators.scale import StandardScaler, fit_standard_scaler, minmax_scale
from learnlytics.operators.smote import smote
from learnlytics.operators.split import stratified_quotas, train_test_split
from learnlytics.plans import model_jobs as MJ
from learnlytics.schemas import SCHEMAS
from learnlytics.session import new_scratch_path


def test_ordinal_codes_sort_by_code_point_with_null_first(spark):
    df = spark.createDataFrame([("b",), (None,), ("0-10%",), ("A",), ("b",)], "gender string")
    codes = {r["value"]: r["code"] for r in EN.ordinal_encode(df, ["gender"]).collect()}
    assert codes == {"b": 3, None: 0, "0-10%": 1, "A": 2}


def test_ordinal_codes_with_many_ranges(spark):
    values = [f"v{i:05d}" for i in range(3000)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "region string")
    from learnlytics.operators.ordering import rank_rows
    pairs = df.select(F.lit("region").alias("column_name"), F.col("region").alias("value"))
    ranked = rank_rows(pairs, ["value"], ["column_name"], out="code", rows_per_bucket=100)
    got = {r["value"]: r["code"] for r in ranked.collect()}
    assert got[None] == 0 and all(got[v] == i + 1 for i, v in enumerate(values[:-1]))


def test_unseen_value_gets_one_extra_code(spark):
    known = spark.createDataFrame([("gender", "F", 0), ("gender", "M", 1)],
                                  "column_name string, value string, code int")
    df = spark.createDataFrame([("F",), ("x",), (None,)], "gender string")
    got = [r[0] for r in EN.apply_codes(df, known, ["gender"]).orderBy("gender").collect()]
    assert sorted(got) == [0, 2, 2]


def test_standard_scale_uses_population_deviation(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    scaler = fit_standard_scaler(df, ["a", "b"])
    rows = [r[0] for r in scaler.transform(df).collect()]
    assert sorted(rows) == [[-1.0, 0.0], [1.0, 0.0]]


def test_minmax_scale_sends_constant_columns_to_zero(spark):
    df = spark.createDataFrame([("X", "J", 1.0, 5.0), ("Y", "J", 3.0, 5.0)],
                               "code_module string, code_presentation string, a double, b double")
    rows = {r[0]: r[2] for r in minmax_scale(df, ["a", "b"]).collect()}
    assert rows == {"X": [0.0, 0.0], "Y": [1.0, 0.0]}


def test_explanation_lists_the_greatest_positive_contributions(spark):
    names = ("a", "b", "c", "d", "e")
    model = DropoutModel(spark.range(0), StandardScaler(names, (1.0,) * 5, (2.0,) * 5),
                         LogisticCoefficients(names, (1.0, -1.0, 2.0, 1.0, 0.5), 0.0), feature_names=names)
    rows = spark.createDataFrame(
        [("X", "J", 1, [3.0, -1.0, 2.0, 1.0, 9.0]), ("X", "J", 2, [-9.0, 1.0, 1.0, 1.0, 1.0]),
         ("X", "J", 3, [1.0] * 5), ("X", "J", 4, [1.0, 1.0, 3.0, 1.0, 1.0])],
        "code_module string, code_presentation string, id_student long, features array<double>")
    model.matrix = lambda features: features  # the rows are coded already
    got = sorted((r["id_student"], r["rank"], r["feature"], r["contribution"]) for r in model.explain(rows).collect())
    # Student 2 is not flagged; student 3 is, but nothing raises the risk.
    assert got == [(1, 1, "e", 2.0), (1, 2, "a", 1.0), (1, 3, "b", 1.0), (4, 1, "c", 2.0)]


def _scored(spark):
    rows = [(1, 0.9), (1, 0.4), (1, 0.2), (0, 0.4), (0, 0.3), (0, 0.1), (0, 0.05)]
    df = spark.createDataFrame(rows, "label int, probability double")
    return df.withColumn("prediction", (F.col("probability") >= 0.4).cast("int"))


def test_metrics_on_a_small_case(spark):
    scored = _scored(spark)
    m = M.binary_metrics(scored).first()
    assert math.isclose(m["accuracy"], 5 / 7)
    assert all(math.isclose(m[k], 2 / 3) for k in ("precision", "recall", "f1"))
    cells = {(r["actual"], r["predicted"]): r["count"] for r in M.confusion_matrix(scored).collect()}
    assert cells == {(1, 1): 2, (1, 0): 1, (0, 1): 1, (0, 0): 3}
    assert math.isclose(M.roc_auc(scored).first()[0], 19 / 24)
    assert abs(M.approx_roc_auc(scored).first()[0] - 19 / 24) < 0.01 * 19 / 24
    report = {r["class_name"]: r for r in M.classification_report(scored).collect()}
    assert report["Stayed"]["support"] == 4 and report["Dropped"]["support"] == 3
    assert math.isclose(report["Stayed"]["precision"], 3 / 4)
    assert report["accuracy"]["precision"] is None
    assert math.isclose(report["macro avg"]["f1"], (report["Stayed"]["f1"] + 2 / 3) / 2)


def test_roc_auc_needs_both_labels(spark):
    with pytest.raises(ValueError):
        M.roc_auc(_scored(spark).where("label = 1"))


def test_roc_auc_against_pairs(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 400)
    scores = np.round(rng.random(400), 2)  # rounding makes ties
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(labels, scores)],
                               "label int, probability double")
    pos, neg = scores[labels == 1], scores[labels == 0]
    want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) \
        / (len(pos) * len(neg))
    assert math.isclose(M.roc_auc(df).first()[0], want, rel_tol=1e-12)


def _newton(x, y, c):
    xb = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xb.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-xb @ w))
        g = c * xb.T @ (p - y)
        g[:-1] += w[:-1]
        h = c * (xb.T * (p * (1 - p))) @ xb
        h[np.arange(len(w) - 1), np.arange(len(w) - 1)] += 1
        w -= np.linalg.solve(h, g)
    return w


def test_logistic_fit_matches_newton(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(600, 3))
    y = (x @ np.array([1.5, -2.0, 0.5]) + rng.normal(size=600) > 0).astype(int)
    df = spark.createDataFrame([(x[i].tolist(), int(y[i])) for i in range(600)],
                               "features array<double>, label int")
    coef = fit_logistic(df, ["a", "b", "c"], c=0.05)
    want = _newton(x, y, 0.05)
    got = np.array(list(coef.weights) + [coef.intercept])
    assert np.abs(got - want).max() < 1e-9
    assert coef.passes <= 10


def test_logistic_fit_shortens_steps_that_go_too_far(spark):
    # Made-up rows that one feature separates: full Newton steps overshoot without much regularisation.
    x = np.array([[-30.0], [-1.0], [1.0], [40.0], [2.0], [-2.0]])
    y = np.array([0, 0, 1, 1, 0, 1])
    df = spark.createDataFrame([(a.tolist(), int(b)) for a, b in zip(x, y)], "features array<double>, label int")
    coef = fit_logistic(df, ["a"], c=1000.0)
    p = 1 / (1 + np.exp(-(x[:, 0] * coef.weights[0] + coef.intercept)))
    assert abs(1000 * (p - y).sum()) < 1e-5 and abs(1000 * ((p - y) * x[:, 0]).sum() + coef.weights[0]) < 1e-5
    with pytest.raises(ValueError):
        fit_logistic(df.where("label > 5"), ["a"])


def row_probability(coef):
    return 1 / (1 + math.exp(-coef.intercept))


def test_threshold_equality_counts_as_class_one(spark):
    coef = LogisticCoefficients(("a",), (0.0,), math.log(0.4 / 0.6))
    df = spark.createDataFrame([([1.0],)], "features array<double>")
    row = predict(df, coef, threshold=row_probability(coef)).first()
    assert row["prediction"] == 1


def _labelled(spark, n=500, copies=30):
    rows = [(i, [float(i % 7), float(i % 11)], int(i % 3 == 0)) for i in range(n)]
    rows += [(9999, [1.0, 1.0], 1)] * copies  # a group of identical rows
    return spark.createDataFrame(rows, "id long, features array<double>, label int")


def test_split_is_exact_stratified_and_repeatable(spark):
    df = _labelled(spark)
    n = df.count()
    counts = {r[0]: r[1] for r in df.groupBy("label").count().collect()}
    split = train_test_split(df, seed=42)
    test = split.where("split = 'test'")
    assert test.count() == math.ceil(0.2 * n)
    by_label = {r[0]: r[1] for r in test.groupBy("label").count().collect()}
    for label, c in counts.items():
        assert abs(by_label.get(label, 0) - math.ceil(0.2 * n) * c / n) < 1
    again = train_test_split(df.repartition(7).orderBy(F.rand(1)), seed=42)
    key = ["id", "features", "label", "split"]
    assert sorted(split.select(*key).collect()) == sorted(again.select(*key).collect())
    other = train_test_split(df, seed=43).select(*key).collect()
    assert sorted(other) != sorted(split.select(*key).collect())


def test_quotas_add_up_and_stay_within_one_of_the_share():
    for counts in ({0: 3, 1: 2}, {0: 312, 1: 142}, {0: 1, 1: 1}, {0: 10}):
        n = sum(counts.values())
        q = stratified_quotas(counts, 0.2)
        assert sum(q.values()) == math.ceil(0.2 * n)
        for label, c in counts.items():
            assert abs(q[label] - math.ceil(0.2 * n) * c / n) < 1


def test_smote_balances_and_interpolates(spark):
    rng = np.random.default_rng(11)
    rows = [("M", "J", i, int(i < 40), rng.normal(size=3).tolist()) for i in range(140)]
    train = spark.createDataFrame(rows, "code_module string, code_presentation string, "
                                        "id_student long, label int, features array<double>")
    out = smote(train, seed=42)
    counts = {r[0]: r[1] for r in out.groupBy("label").count().collect()}
    assert counts[0] == counts[1] == 100
    minority = np.array([r[4] for r in rows if r[3] == 1])
    d = np.linalg.norm(minority[:, None, :] - minority[None, :, :], axis=2)
    np.fill_diagonal(d, np.inf)
    near = np.argsort(d, axis=1)[:, :5]
    synth = [np.array(r["features"]) for r in out.where("synthetic").collect()]
    assert len(synth) == 60
    for s in synth:
        ok = False
        for i in range(len(minority)):
            for j in near[i]:
                seg = minority[j] - minority[i]
                u = float(np.dot(s - minority[i], seg) / np.dot(seg, seg))
                if 0 <= u < 1 and np.allclose(minority[i] + u * seg, s, atol=1e-9):
                    ok = True
        assert ok
    again = smote(train.repartition(5), seed=42).where("synthetic").collect()
    assert sorted(tuple(r["features"]) for r in again) == sorted(tuple(s) for s in synth)


def test_smote_needs_six_minority_rows(spark):
    rows = [("M", "J", i, int(i < 5), [float(i)]) for i in range(30)]
    train = spark.createDataFrame(rows, "code_module string, code_presentation string, "
                                        "id_student long, label int, features array<double>")
    with pytest.raises(ValueError):
        smote(train)


def test_model_save_load_scores_identically(spark):
    codes = spark.createDataFrame([("gender", "F", 0)], "column_name string, value string, code int")
    model = DropoutModel(codes, StandardScaler(("a", "b"), (1.0, 2.0), (2.0, 0.0)),
                         LogisticCoefficients(("a", "b"), (0.5, -1.0), 0.1), 0.4, ("a", "b"))
    matrix = spark.createDataFrame([([1.0, 2.0],), ([3.0, 0.0],)], "features array<double>")
    path = new_scratch_path(spark, "model-test")
    model.save(path)
    loaded = DropoutModel.load(spark, path)
    a = sorted(model.score_matrix(matrix).collect())
    b = sorted(loaded.score_matrix(matrix).collect())
    assert a == b
    with pytest.raises(ModelNotFitted):
        DropoutModel().save(new_scratch_path(spark, "model-test"))
    with pytest.raises(FileNotFoundError):
        DropoutModel.load(spark, new_scratch_path(spark, "missing"))


def test_smote_with_approximate_neighbours_balances(spark):
    rng = np.random.default_rng(13)
    rows = [("M", "J", i, int(i < 60), rng.normal(size=3).tolist()) for i in range(200)]
    train = spark.createDataFrame(rows, "code_module string, code_presentation string, "
                                        "id_student long, label int, features array<double>")
    out = smote(train, seed=42, neighbours="approx")
    counts = {r[0]: r[1] for r in out.groupBy("label").count().collect()}
    assert counts[0] == counts[1] == 140


def _learning_tables(folder, target, spark, shuffled):
    """The learning tables of ``folder``; with ``shuffled``, the click log lies in many files in another order."""
    os.makedirs(target)
    for name in SCHEMAS:
        source, path = os.path.join(folder, f"{name}.parquet"), os.path.join(target, f"{name}.parquet")
        if name == "student_vle" and shuffled:
            spark.read.parquet(source).repartition(13, F.xxhash64("logged_at", "id_site")).write.parquet(path)
        else:
            os.symlink(source, path)
    return target


def test_hold_out_does_not_depend_on_how_the_files_lie(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    splits = [sorted(tuple(r) for r in MJ.run_train_test_split(
        spark, _learning_tables(folder, str(tmp_path / str(k)), spark, k)).collect()) for k in (False, True)]
    assert splits[0] == splits[1]


def test_rows_without_a_label_keep_their_place(spark):
    df = spark.range(100).select(F.col("id"), F.when(F.col("id") % 5 > 0, F.col("id") % 2).alias("label"))
    split = train_test_split(df)
    assert split.count() == 100
    assert split.where("split = 'test'").count() == 20


def test_smote_needs_two_labels(spark):
    train = spark.createDataFrame([("M", "J", i, 1, [float(i)]) for i in range(30)],
                                  "code_module string, code_presentation string, "
                                  "id_student long, label int, features array<double>")
    with pytest.raises(ValueError):
        smote(train)


def test_one_half_is_no_withdrawal_without_a_threshold(spark):
    df = spark.createDataFrame([([0.0],)], "features array<double>")
    even = LogisticCoefficients(("a",), (1.0,), 0.0)
    assert predict(df, even, None).first()["prediction"] == 0
    assert predict(df, even, 0.5).first()["prediction"] == 1
