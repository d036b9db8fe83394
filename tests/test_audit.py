import os

import pytest

from learnlytics.operators.audit import AUDIT_LEARNING_TABLES_SQL, audit_learning_tables
from learnlytics.operators.metrics import threshold_table
from learnlytics.plans.catalog_jobs import run_audit_learning_tables

from .conftest import duck_for, normalise
from .fixtures import hand_catalog


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_matches_reference_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = normalise(tuple(r) for r in run_audit_learning_tables(spark, path).collect())
    assert got == normalise(duck_for(path).execute(AUDIT_LEARNING_TABLES_SQL).fetchall())


def test_audit_counts_known_faults(spark):
    catalog = hand_catalog(spark)
    info = catalog["student_info"]
    catalog["student_info"] = info.union(info.where("id_student = 2"))
    catalog["student_vle"] = catalog["student_vle"].selectExpr(
        "code_module", "code_presentation", "nullif(id_student, 2L) AS id_student", "id_site", "date", "sum_click",
        "logged_at")
    found = {(r[0], r[1]): (r[2], r[3]) for r in audit_learning_tables(catalog).collect()}
    assert found["student_info", "repeated_row"] == found["student_info", "repeated_key"] == (6, 1)
    assert found["student_info", "no_registration"] == (6, 1)  # student 1 of course Y
    assert found["student_vle", "no_enrolment"] == (5, 1)  # a null student matches nobody
    assert found["student_vle", "no_site"] == (5, 5)
    assert found["vle", "repeated_row"] == (0, 0)


def test_thresholds_include_equal_scores(spark):
    rows = [(i % 3 == 0, p / 100) for i, p in enumerate([*range(101), 29, 57, 58, 100])] + [(True, 0.2899999999)]
    scored = spark.createDataFrame([(int(y), p) for y, p in rows], "label int, probability double")
    for r in threshold_table(scored).collect():
        flagged = [y for y, p in rows if p >= r["threshold_pct"] / 100]
        assert (r["tp"], r["fp"]) == (sum(flagged), len(flagged) - sum(flagged))
        assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == len(rows)
