"""Recommendations and ranking metrics on hand-sized, made-up courses and students."""

import math
import os

import pytest

from learnlytics.operators import recommend as R
from learnlytics.plans.recommend_jobs import recommend_courses as recommend_job

COURSES = [  # id, vector, students, days, difficulty, engagement
    ("A-1", [1.0, 0.0], 50, 180, 0.2, 0.9), ("B-1", [0.9, 0.1], 40, 260, 0.2, 0.8), ("C-1", [0.0, 1.0], 90, 180, 0.9, 0.4),
    ("D-1", [0.9, 0.1], 90, 190, 0.6, 0.7), ("E-1", [-1.0, 0.0], 10, 150, 0.1, 0.6)]


def profile(student, enrolled, clicked, tier):
    return (student, enrolled, [(c, n, rows) for c, n, rows in clicked] if clicked else None, tier)


@pytest.fixture(scope="module")
def lists(spark):
    rows = [profile(1, ["A-1"], [("A-1", 9, 5)], "low"), profile(2, ["A-1"], [("A-1", 9, 5)], "high"),
            profile(3, ["A-1"], [("A-1", 9, 2)], "high"), profile(4, ["X-9"], None, "medium"),
            profile(5, ["A-1", "D-1", "E-1"], [("A-1", 2, 3)], "high"), profile(6, ["A-1"], [("A-1", 0, 8)], "low"),
            profile(7, [c[0] for c in COURSES], [("A-1", 2, 3)], "low")]
    profiles = spark.createDataFrame(rows, "id_student long, enrolled array<string>, "
                                     "clicked array<struct<course_id: string, clicks: long, rows: long>>, risk_tier string")
    store = spark.createDataFrame([(c[0], c[1], c[2], c[3]) for c in COURSES],
                                  "course_id string, vector array<float>, num_students long, duration_days int")
    difficulty = spark.createDataFrame([(c[0], c[4], c[5]) for c in COURSES], "course_id string, difficulty double, engagement double")
    out = {}
    for r in R.recommend_courses(profiles, store, difficulty).orderBy("id_student", "rank").collect():
        out.setdefault(r["id_student"], []).append((r["course_id"], round(r["score"], 4), r["method"]))
    return out


def test_similar_courses_come_first_and_ties_go_by_id(lists):
    assert [c for c, _, _ in lists[1]] == ["B-1", "D-1", "C-1", "E-1"]
    assert lists[1][0][1] == lists[1][1][1] == round(0.9 / math.hypot(0.9, 0.1), 4)


def test_high_risk_students_get_manageable_courses(lists):
    assert [c for c, _, _ in lists[2]] == ["D-1", "E-1"]  # B lasts too long, C is too hard
    assert lists[2][1][1] == round(0.3 * -1 + 0.7 * 0.6, 4)
    assert [c for c, _, _ in lists[5]] == ["B-1", "C-1"]  # nothing manageable is left


def test_students_with_few_clicks_get_the_largest_courses(lists):
    assert lists[3] == [("C-1", 90, "popularity"), ("D-1", 90, "popularity"), ("B-1", 40, "popularity"), ("E-1", 10, "popularity")]
    assert [c for c, _, _ in lists[4]] == ["C-1", "D-1", "A-1", "B-1", "E-1"] and lists[6] == lists[3]
    assert 7 not in lists  # enrolled everywhere


def test_ranking_metrics_of_short_lists(spark):
    lists = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (2, 1, "a")], "id_student long, rank int, course_id string")
    relevant = spark.createDataFrame([(1, "b"), (1, "z"), (2, "a"), (3, "a"), (9, "a")], "id_student long, course_id string")
    students = spark.createDataFrame([(1, "low"), (2, "high"), (3, "low")], "id_student long, risk_tier string")
    got = {r[0]: tuple(r[1:]) for r in R.ranking_metrics(lists, relevant, students).collect()}
    ndcg = (1 / math.log2(3)) / (1 + 1 / math.log2(3))
    assert got["high"] == (1, 0.1, 1.0, 1.0)
    assert got["low"] == pytest.approx((2, 0.05, 0.25, ndcg / 2)) and got["all"] == pytest.approx((3, 0.2 / 3, 0.5, (1 + ndcg) / 3))


def test_a_missing_model_is_an_error(spark, data_root, tmp_path):
    with pytest.raises(FileNotFoundError):
        recommend_job(spark, os.path.join(data_root, "sf0.001"), model_dir=str(tmp_path / "none"))
