"""Repaired tables, the retention curve and feature drift."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from learnlytics.operators.drift import feature_drift
from learnlytics.operators.repair import repair_learning_tables
from learnlytics.operators.retention import COURSE_RETENTION_CURVE_SQL, course_retention_curve
from learnlytics.plans.catalog_jobs import run_audit_learning_tables
from learnlytics.plans.course_jobs import run_course_retention_curve
from learnlytics.plans.enrolment_jobs import run_enrolment_features
from learnlytics.schemas import MODEL_FEATURES, NUMERIC_FEATURES, SCHEMAS, TABLE_NAMES
from learnlytics.sources.tables import load_catalog

from .conftest import duck_for, normalise
from .fixtures import hand_catalog


def test_repaired_tables_pass_the_audit(spark, data_root, tmp_path):
    catalog = load_catalog(spark, os.path.join(data_root, "odd"), TABLE_NAMES)
    for r in repair_learning_tables(spark, catalog, str(tmp_path / "once")).collect():
        assert r["rows_read"] == catalog[r["table_name"]].count()
        assert r["rows_read"] == sum(r[c] for c in ("repeats_removed", "key_clashes", "no_partner", "rows_written"))
    tables = str(tmp_path / "once" / "tables")
    audit = run_audit_learning_tables(spark, tables).where("check_name <> 'no_registration'")
    assert audit.where("rows_failed > 0").collect() == []
    again = repair_learning_tables(spark, load_catalog(spark, tables, TABLE_NAMES), str(tmp_path / "twice"))
    assert again.where("rows_written <> rows_read").collect() == []


def test_repair_sets_clashes_and_their_dependants_aside(spark, tmp_path):
    catalog = hand_catalog(spark)
    info = catalog["student_info"]
    # Made-up faults: student 1 of course X repeated, student 2 with two results, a site for the clicks.
    catalog["student_info"] = info.union(info.where("id_student = 1 AND code_module = 'X'")).union(
        info.where("id_student = 2").withColumn("final_result", F.lit("Pass")))
    catalog["vle"] = spark.createDataFrame([(10, "X", "2013J", "quiz", None, None)], SCHEMAS["vle"])
    for _ in range(2):  # a rerun replaces the output
        report = {r[0]: tuple(r[1:]) for r in repair_learning_tables(spark, catalog, str(tmp_path)).collect()}
    assert report == {"courses": (3, 0, 0, 0, 3), "vle": (1, 0, 0, 0, 1), "assessments": (3, 0, 0, 0, 3),
                      "student_info": (7, 1, 2, 0, 4), "student_registration": (4, 0, 0, 1, 3),
                      "student_assessment": (4, 0, 0, 1, 3), "student_vle": (5, 0, 0, 3, 2)}
    aside = spark.read.parquet(str(tmp_path / "quarantine")).groupBy("table_name", "reason").count().collect()
    assert sorted(map(tuple, aside)) == [
        ("student_assessment", "no_enrolment", 1), ("student_info", "key_clash", 2),
        ("student_registration", "no_enrolment", 1), ("student_vle", "no_enrolment", 1), ("student_vle", "no_site", 2)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_retention_matches_reference_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = normalise(run_course_retention_curve(spark, path).collect())
    assert got and got == normalise(duck_for(path).execute(COURSE_RETENTION_CURVE_SQL).fetchall())


def test_retention_of_a_small_course(spark):
    c = hand_catalog(spark)
    curve = course_retention_curve(c["courses"], c["student_info"], c["student_registration"]).where("code_module = 'X'")
    rows = {r["week"]: (r["enrolled"], r["leavers"]) for r in curve.collect()}
    # Student 3 withdrew on an unknown day; student 4 failed and stays.
    assert len(rows) == 38 and rows[1] == (3, 0) and rows[2] == (3, 1) and rows[3] == rows[37] == (2, 0)


def test_drift_equals_brute_force(spark, data_root):
    features = run_enrolment_features(spark, os.path.join(data_root, "sf0.001")).checkpoint()
    got = {r["feature"]: tuple(r[1:]) for r in feature_drift(features).collect()}
    assert list(got) and set(got) == set(MODEL_FEATURES)
    rows = features.toPandas()
    late = rows["code_presentation"] == rows.groupby("code_module")["code_presentation"].transform("max")
    for name, (drift, earlier, latest) in got.items():
        number = name in NUMERIC_FEATURES
        values = rows[name].astype(float).round(6) if number else rows[name].fillna("(none)")
        shares = pd.DataFrame({k: values[late == k].value_counts(normalize=True) for k in (False, True)}).fillna(0)
        apart = (shares[True] - shares[False]).sort_index()
        assert drift == pytest.approx(apart.cumsum().abs().max() if number else apart.abs().sum() / 2, abs=1e-9)
        want = (rows[name][~late].mean(), rows[name][late].mean()) if number else (None, None)
        assert (earlier, latest) == (pytest.approx(want) if number else want)


def test_drift_needs_two_groups(spark, data_root):
    features = run_enrolment_features(spark, os.path.join(data_root, "sf0.001"))
    one = features.where("code_module = 'none'")
    assert {r["drift"] for r in feature_drift(one).collect()} == {None}
