import os

import pytest

from learnlytics.operators import activity as A
from learnlytics.operators import assessment as S
from learnlytics.operators import encode as EN
from learnlytics.operators import enrolment as E
from learnlytics.plans import enrolment_jobs as J
from learnlytics.plans import model_jobs as MJ
from learnlytics.schemas import ENROLMENT_FEATURE_COLUMNS

from .conftest import duck_for, normalise
from .fixtures import hand_catalog

EXPECTED = {
    ("X", 1): (12, 4, 2, -2, 28, 2, 0, 30, 6, 70, 14.142136, 60, 80, 2, 30, 1, -30, 0),
    ("X", 2): (3, 3, 0, 5, 5, 1, 23, 0, 3, 0, 0, 0, 0, 0, 11, 1, -10, 20),
    ("X", 3): (0,) * 16 + (0, 0),
    ("X", 4): (0,) * 16 + (-5, 90),
    ("Y", 1): (0,) * 16 + (0, 0),
}


def test_hand_sized_enrolment_features(spark):
    rows = E.enrolment_features(hand_catalog(spark)).collect()
    assert len(rows) == 5
    for r in rows:
        got = tuple(round(x, 6) for x in r[12:])
        assert got == EXPECTED[(r["code_module"], r["id_student"])]
    assert list(rows[0].asDict()) == ENROLMENT_FEATURE_COLUMNS


def test_unfilled_rows_keep_nulls(spark):
    cat = hand_catalog(spark)
    rows = {r["id_student"]: r for r in
            E.join_activity(cat["student_info"], cat["student_vle"]).collect()
            if r["code_module"] == "X"}
    assert rows[3]["total_clicks"] is None and rows[3]["days_since_last_access"] is None
    assert rows[1]["days_since_last_access"] == 0


def test_repeated_registrations_multiply_rows(spark):
    cat = hand_catalog(spark)
    cat["student_registration"] = cat["student_registration"].unionByName(
        cat["student_registration"].where("id_student = 1"))
    assert E.enrolment_features(cat).where("id_student = 1 AND code_module = 'X'").count() == 2


def test_cutoff_reaches_the_scan(spark, data_root):
    df = J.run_activity_aggregates(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "LessThanOrEqual(date,28)" in plan


def test_feature_plans_stay_in_the_jvm(spark, data_root):
    df = J.run_enrolment_features(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


CASES = [("activity_cutoff", A.ACTIVITY_CUTOFF_SQL),
         ("activity_aggregates", A.ACTIVITY_AGGREGATES_SQL),
         ("recency_and_span", A.RECENCY_AND_SPAN_SQL),
         ("engagement_intensity", A.ENGAGEMENT_INTENSITY_SQL),
         ("join_due_submissions", S.JOIN_DUE_SUBMISSIONS_SQL),
         ("days_early", S.DAYS_EARLY_SQL),
         ("join_late_counts", S.JOIN_LATE_COUNTS_SQL),
         ("join_activity", E.JOIN_ACTIVITY_SQL),
         ("join_assessment_features", E.JOIN_ASSESSMENT_FEATURES_SQL),
         ("join_registration", E.JOIN_REGISTRATION_SQL),
         ("enrolment_features", E.ENROLMENT_FEATURES_SQL),
         ("enrolment_features_by_cutoff", E.ENROLMENT_FEATURES_BY_CUTOFF_SQL),
         ("nonfinite_audit", E.NONFINITE_AUDIT_SQL),
         ("age_band_value", E.AGE_BAND_VALUE_SQL)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    tables = os.path.join(data_root, folder)
    got = normalise(getattr(J, f"run_{name}")(spark, tables).collect())
    want = normalise(duck_for(tables).execute(sql).fetchall())
    assert got == want


@pytest.mark.parametrize("name,sql", [("ordinal_encode", EN.ORDINAL_ENCODE_SQL),
                                      ("feature_matrix", EN.FEATURE_MATRIX_SQL),
                                      ("split_summary", MJ.SPLIT_SUMMARY_SQL),
                                      ("standard_scale", MJ.STANDARD_SCALE_SQL)])
def test_model_inputs_match_reference_sql(spark, data_root, name, sql):
    tables = os.path.join(data_root, "odd")
    got = normalise(getattr(MJ, f"run_{name}")(spark, tables).collect())
    want = normalise(duck_for(tables).execute(sql).fetchall())
    assert got == want


def test_each_cutoff_slice_equals_the_single_cutoff_table(spark):
    cat = hand_catalog(spark)
    many = E.enrolment_features_by_cutoff(cat, (0, 28, 300))
    for c in (0, 28, 300):
        one = sorted(E.enrolment_features(cat, c).collect())
        assert sorted(many.where(f"cutoff = {c}").drop("cutoff").collect()) == one
