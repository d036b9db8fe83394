import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.operators import course as C
from learnlytics.plans import course_jobs as J
from learnlytics.schemas import SCHEMAS

from .conftest import duck_for, normalise
from .fixtures import hand_catalog


def test_hand_sized_course_features(spark):
    got = {(r[0], r[1]): tuple(r[2:]) for r in C.course_features(hand_catalog(spark)).collect()}
    assert set(got) == {("X", "2013J"), ("Y", "2013J")}  # Z has no students
    assert got[("X", "2013J")] == (260, 4, 0.5, 0.5, 41.25, 57.5, 3, 3, 80.0, 20.0)
    assert got[("Y", "2013J")] == (240, 1, 0.0, 1.0, 25.0, 0.0, 0, 0, 0.0, 0.0)


def test_course_features_basic_drops_only_the_leaving_day(spark):
    cat = hand_catalog(spark)
    full = C.course_features(cat).drop("avg_dropout_day").collect()
    basic = C.course_features_basic(cat).collect()
    assert sorted(full) == sorted(basic)


def test_avg_score_null_when_submissions_have_no_score(spark):
    cat = hand_catalog(spark)
    cat["student_assessment"] = cat["student_assessment"].where("score IS NULL")
    row = C.course_features(cat).where("code_module = 'X'").first()
    assert row["avg_score"] is None


def test_click_measures_of_odd_log_rows(spark):
    """Null students, sites and clicks, and ids beyond 32 bits; all rows are made up."""
    big = 2 ** 40
    rows = [("X", "2013J", 1, big, 1, 4, None), ("X", "2013J", 1, big + 1, 1, None, None), ("X", "2013J", big, 7, 1, 2, None),
            ("X", "2013J", None, 7, 1, 50, None), ("Y", "2013J", None, 7, 1, 5, None), ("Z", "2013J", 2, None, 1, None, None)]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in SCHEMAS["student_vle"]])
    got = {r[0]: tuple(r[2:]) for r in C.course_clicks(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"X": (3.0, 3), "Y": (None, 1), "Z": (0.0, 0)}


def test_unknown_students_leave_mean_clicks_open(spark):
    cat = hand_catalog(spark)
    cat["student_vle"] = cat["student_vle"].withColumn("id_student", F.lit(None).cast("long"))
    got = {r["code_module"]: r["avg_clicks"] for r in C.course_features(cat).collect()}
    assert got == {"X": None, "Y": 0.0}


def test_course_features_read_the_click_log_once(spark, data_root):
    plan = J.run_course_features(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "FileScan" in line and "id_site" in line]) == 1
    assert len([line for line in plan.splitlines() if "FileScan" in line and "sum_click" in line]) == 1


CASES = [("course_demographics", C.COURSE_DEMOGRAPHICS_SQL),
         ("course_avg_clicks", C.COURSE_AVG_CLICKS_SQL),
         ("course_resource_count", C.COURSE_RESOURCE_COUNT_SQL),
         ("course_assessment_stats", C.COURSE_ASSESSMENT_STATS_SQL),
         ("course_dropout_timing", C.COURSE_DROPOUT_TIMING_SQL),
         ("semi_join_withdrawn", C.SEMI_JOIN_WITHDRAWN_SQL),
         ("course_features", C.COURSE_FEATURES_SQL),
         ("course_features_basic", C.COURSE_FEATURES_BASIC_SQL),
         ("course_difficulty", C.COURSE_DIFFICULTY_SQL),
         ("describe_features", C.DESCRIBE_FEATURES_SQL),
         ("dense_ordinals", C.DENSE_ORDINALS_SQL),
         ("course_description", C.COURSE_DESCRIPTION_SQL),
         ("preview_rows", C.PREVIEW_ROWS_SQL),
         ("course_filter", C.COURSE_FILTER_SQL),
         ("course_activity_type_clicks", C.COURSE_ACTIVITY_TYPE_CLICKS_SQL),
         ("course_engagement_by_week", C.COURSE_ENGAGEMENT_BY_WEEK_SQL)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    tables = os.path.join(data_root, folder)
    got = normalise(getattr(J, f"run_{name}")(spark, tables).collect())
    want = normalise(duck_for(tables).execute(sql).fetchall())
    assert got == want


def test_describe_statistics_order(spark, data_root):
    rows = J.run_describe_features(spark, os.path.join(data_root, "sf0.001")).collect()
    assert [r["statistic"] for r in rows] == ["count", "mean", "std", "min", "25%", "50%",
                                              "75%", "max"]


def test_unknown_course_id_is_an_error(spark):
    features = C.course_features(hand_catalog(spark))
    with pytest.raises(KeyError):
        C.course_info_lookup(features, "Q-2099J")
    assert C.course_info_lookup(features, "X-2013J").count() == 1


def test_course_plan_prunes_the_click_log_and_stays_in_the_jvm(spark, data_root):
    df = J.run_course_features(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "logged_at" not in plan  # the click log is read without unused columns
