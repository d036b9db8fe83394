"""Laws of the jobs that have no reference SQL, checked on the small tables."""

import math
import os

import numpy as np
import pytest

from learnlytics.plans import catalog_jobs as CJ
from learnlytics.plans import course_jobs as COJ
from learnlytics.plans import model_jobs as MJ
from learnlytics.plans import vector_jobs as VJ
from learnlytics.schemas import MODEL_FEATURES, NUMERIC_FEATURES


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_predict_risk_is_the_fitted_formula(spark, small):
    coef = {r["term"]: r["coefficient"] for r in MJ.run_logistic_fit(spark, small).collect()}
    scale = {r["feature"]: (r["mean"], r["std"]) for r in MJ.run_standard_scale(spark, small).collect()}
    matrix = {(r[0], r[1], r[2], tuple(r["features"])) for r in
              MJ.run_feature_matrix(spark, small).collect()}
    scored = MJ.run_predict_risk(spark, small).collect()
    assert len(scored) == len(MJ.run_feature_matrix(spark, small).collect())
    by_key = {}
    for m in matrix:
        by_key.setdefault(m[:3], []).append(m[3])
    for r in scored[:200]:
        options = by_key[(r[0], r[1], r[2])]
        probs = []
        for x in options:
            z = [(x[i] - scale[f][0]) / scale[f][1] if scale[f][1] else 0.0
                 for i, f in enumerate(MODEL_FEATURES)]
            margin = coef["intercept"] + sum(coef[f] * z[i] for i, f in enumerate(MODEL_FEATURES))
            probs.append(1 / (1 + math.exp(-margin)))
        assert any(abs(p - r["probability"]) < 1e-9 for p in probs)
        assert r["prediction"] == int(r["probability"] >= 0.4)


def test_metrics_equal_brute_force_on_the_scores(spark, small):
    rows = MJ.run_predict_risk(spark, small).collect()
    y = np.array([r["label"] for r in rows])
    p = np.array([r["probability"] for r in rows])
    yhat = np.array([r["prediction"] for r in rows])
    tp, fp = int(((y == 1) & (yhat == 1)).sum()), int(((y == 0) & (yhat == 1)).sum())
    fn, tn = int(((y == 1) & (yhat == 0)).sum()), int(((y == 0) & (yhat == 0)).sum())
    m = MJ.run_binary_metrics(spark, small).first()
    assert math.isclose(m["accuracy"], (tp + tn) / len(y))
    assert math.isclose(m["precision"], tp / (tp + fp) if tp + fp else 0.0)
    pos, neg = p[y == 1], p[y == 0]
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) \
        / (len(pos) * len(neg))
    assert math.isclose(MJ.run_roc_auc(spark, small).first()[0], auc, rel_tol=1e-12)
    assert abs(MJ.run_approx_roc_auc(spark, small).first()[0] - auc) <= 0.01 * auc
    cells = {(r[0], r[1]): r[2] for r in MJ.run_confusion_matrix(spark, small).collect()}
    assert cells == {(1, 1): tp, (0, 1): fp, (1, 0): fn, (0, 0): tn}
    tiers = MJ.run_withdrawal_risk_tiers(spark, small).collect()
    assert sum(r["low_risk"] + r["medium_risk"] + r["high_risk"] for r in tiers) == len(y)
    assert sum(r["high_risk"] for r in tiers) == int((p >= 0.6).sum())
    assert sum(r["low_risk"] for r in tiers) == int((p < 0.3).sum())
    summary = MJ.run_course_risk_summary(spark, small).collect()
    assert sum(r["flagged"] for r in summary) == tp + fp
    assert sum(r["withdrawn"] for r in summary) == tp + fn


def test_training_metrics_reproduce_from_the_saved_model(spark, small):
    trained = {r["metric"]: r["value"] for r in MJ.train_dropout_model(spark, small).collect()}
    evaluated = {r["metric"]: r["value"] for r in MJ.evaluate_saved_model(spark, small).collect()}
    for k in ("accuracy", "precision", "recall", "f1", "roc_auc"):
        assert math.isclose(trained[k], evaluated[k])
    assert sum(evaluated[k] for k in ("tp", "fp", "tn", "fn")) == trained["test_rows"]
    n = len(MJ._features(spark, small, 28).collect())
    assert trained["train_rows"] + trained["test_rows"] == n
    scored = MJ.score_enrolment_risk(spark, small).collect()
    assert len(scored) == n and all(0 <= r["probability"] <= 1 for r in scored)


def test_course_vectors_keep_their_laws(spark, small):
    vectors = {(r[0], r[1]): r["vector"] for r in VJ.run_hybrid_embedding(spark, small).collect()}
    numeric = {(r[0], r[1]): r["numeric"] for r in VJ.run_minmax_scale(spark, small).collect()}
    texts = {(r[0], r[1]): r["description"] for r in VJ.run_text_embed(spark, small).collect()}
    assert set(vectors) == set(numeric)
    by_text = {}
    for key, v in vectors.items():
        assert len(v) == 394 and all(math.isfinite(x) for x in v)
        assert abs(math.sqrt(sum(x * x for x in v[:384])) - 1) < 1e-6
        assert v[384:] == numeric[key] and all(0 <= x <= 1 for x in v[384:])
        by_text.setdefault(texts[key], set()).add(tuple(v[:384]))
    assert all(len(blocks) == 1 for blocks in by_text.values())


def test_store_and_similar_courses_laws(spark, small):
    store = VJ.run_vector_store_build(spark, small).collect()
    assert sorted(r["ordinal"] for r in store) == list(range(len(store)))
    assert [r["course_id"] for r in sorted(store, key=lambda r: r["ordinal"])] == \
        sorted(r["course_id"] for r in store)
    for r in store:
        assert abs(math.sqrt(sum(x * x for x in r["vector"])) - 1) < 1e-6
    hits = VJ.run_similar_courses(spark, small).collect()
    for query in ("first", "high_dropout"):
        rows = sorted((r for r in hits if r["query"] == query), key=lambda r: r["rank"])
        if not rows:
            continue
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(-1 <= r["score"] <= 1 for r in rows)
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
        assert rows[0]["course_id"] == rows[0]["query_id"]
    first = [r for r in hits if r["query"] == "first"]
    assert len(first) == min(5, len(store))


def test_roundtrip_of_the_store_search(spark, small):
    hits = VJ.run_vector_store_roundtrip(spark, small).collect()
    direct = VJ.run_similar_courses_numeric(spark, small).collect()
    a = {(r["query_id"], r["rank"]): (r["course_id"], r["score"]) for r in hits}
    b = {(r["query_id"], r["rank"]): (r["course_id"], r["score"]) for r in direct}
    assert set(a) == set(b) and len(a) == len(hits)
    # The store keeps single-precision vectors, so courses may swap places only where scores tie.
    assert all(a[k][0] == b[k][0] or abs(a[k][1] - b[k][1]) < 1e-6 for k in a)
    assert all(abs(a[k][1] - b[k][1]) < 1e-5 for k in a)


def test_threshold_table_agrees_with_the_evaluation(spark, small, tmp_path):
    model = str(tmp_path / "model")
    MJ.train_dropout_model(spark, small, model).collect()
    table = {r["threshold_pct"]: r for r in MJ.tune_decision_threshold(spark, small, model).collect()}
    evaluated = {r["metric"]: r["value"] for r in MJ.evaluate_saved_model(spark, small, model).collect()}
    assert sorted(table) == list(range(101))
    assert all(math.isclose(table[40][k], evaluated[k])
               for k in ("tp", "fp", "tn", "fn", "precision", "recall", "f1"))
    assert table[0]["tn"] == table[0]["fn"] == 0
    groups = MJ.risk_metrics_by_group(spark, small, model).collect()
    for name in ("gender", "region", "highest_education", "imd_band", "age_band", "disability"):
        rows = [r for r in groups if r["characteristic"] == name]
        assert len({r["value"] for r in rows}) == len(rows) > 1
        assert sum(r["enrolments"] for r in rows) == sum(evaluated[k] for k in ("tp", "fp", "tn", "fn"))
        assert sum(r["withdrawn"] for r in rows) == evaluated["tp"] + evaluated["fn"]
        assert sum(r["flagged"] for r in rows) == evaluated["tp"] + evaluated["fp"]
        assert math.isclose(sum(r["recall"] * r["withdrawn"] for r in rows), evaluated["tp"])
        assert math.isclose(sum(r["false_alarm_rate"] * (r["enrolments"] - r["withdrawn"]) for r in rows),
                            evaluated["fp"], abs_tol=1e-9)


def test_steps_on_a_missing_model_fail_and_write_nothing(spark, small, tmp_path):
    missing = tmp_path / "no-model"
    for step in (MJ.evaluate_saved_model, MJ.score_enrolment_risk, MJ.tune_decision_threshold, MJ.explain_enrolment_risk,
                 MJ.risk_metrics_by_group):
        with pytest.raises(FileNotFoundError):
            step(spark, small, str(missing))
    assert not missing.exists()


def test_temporal_holdout_takes_the_latest_presentations(spark, small):
    got = MJ.run_temporal_holdout_evaluation(spark, small).first()
    latest, rows = {}, MJ._features(spark, small, 28).collect()
    for r in rows:
        latest[r["code_module"]] = max(latest.get(r["code_module"], ""), r["code_presentation"])
    new = [r for r in rows if r["code_presentation"] == latest[r["code_module"]]]
    left = [r["date_unregistration"] for r in new if r["final_result"] == "Withdrawn"]
    assert got["train_rows"] == len(rows) - len(new)
    assert got["test_rows"] == len(new) - sum(day <= 28 for day in left)
    assert got["withdrawals"] == sum(28 < day <= 56 for day in left) > 0
    # A handful of withdrawals: too few to ask for more than a valid area.
    assert all(0 <= got[k] <= 1 for k in ("roc_auc", "accuracy", "precision", "recall", "f1"))


def test_approximate_quantiles_and_counts(spark, small):
    features = MJ._features(spark, small, 28)
    quartiles = {r["column_name"]: r for r in MJ.run_approx_feature_quartiles(spark, small).collect()}
    assert set(quartiles) == set(NUMERIC_FEATURES)
    n = features.count()
    for c in NUMERIC_FEATURES:
        values = sorted(float(r[0]) for r in features.select(c).collect())
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            got = quartiles[c][name]
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n
    exact = {(r[0], r[1]): r[2] for r in COJ.run_course_resource_count(spark, small).collect()}
    approx = {(r[0], r[1]): r[2] for r in CJ.run_approx_course_resource_count(spark, small).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_training_options_agree_with_the_training_job(spark, small, tmp_path):
    rows = {tuple(r[:4]): r for r in MJ.compare_training_options(spark, small).collect()}
    assert len(rows) == 16
    trained = {r["metric"]: r["value"] for r in MJ.train_dropout_model(spark, small, str(tmp_path / "model")).collect()}
    full, total = rows[True, True, True, True], MJ.run_split_summary(spark, small).first()
    for name in ("accuracy", "precision", "recall", "f1", "roc_auc"):
        assert abs(full[name] - trained[name]) < 1e-9
    for (scaled, oversampled, stratified, tuned), row in rows.items():
        assert row["test_rows"] == total["test_rows"]
        if not oversampled:
            assert row["fit_rows"] + row["test_rows"] == total["train_rows"] + total["test_rows"]
        if tuned:
            other = rows[scaled, oversampled, stratified, False]
            assert other["roc_auc"] == row["roc_auc"] and row["recall"] >= other["recall"]
