"""Physical plans of the main jobs: no cross products, filters reach the scans."""

import os

import pytest

from learnlytics.plans import course_jobs as COJ
from learnlytics.plans import enrolment_jobs as EJ
from learnlytics.plans import model_jobs as MJ
from learnlytics.plans import vector_jobs as VJ

JOBS = [COJ.run_course_features, COJ.run_course_activity_type_clicks,
        COJ.run_course_engagement_by_week, EJ.run_enrolment_features,
        EJ.run_enrolment_features_by_cutoff, MJ.run_feature_matrix, MJ.run_smote,
        VJ.run_all_pairs_vector_topk, VJ.run_similar_courses_numeric, VJ.run_minmax_scale]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cross_products(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_course_filter_reaches_the_scan(spark, data_root):
    plan = _plan(COJ.run_course_filter(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(code_module), IsNotNull(code_presentation), " \
           "EqualTo(code_module," in plan
