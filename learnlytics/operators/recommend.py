"""Course recommendations from early clicks, re-ranked by the risk of withdrawal, and how good they are."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import course_id

DEFAULT_COUNT = 10
CANDIDATES = 50
EARLY_DAYS = 21
LEAST_LOG_ROWS = 3
#: How much similarity counts in each risk tier; the rest is the course's engagement.
SIMILARITY_SHARE = {"low": 1.0, "medium": 0.6, "high": 0.3}
#: Courses that students at high risk can manage.
MOST_DIFFICULTY, LONGEST_DAYS, LEAST_ENGAGEMENT = 0.7, 200, 0.5

_CELLS = 1 << 22


def risk_tier(probability: Column) -> Column:
    """'low' below 0.30, 'high' from 0.60, 'medium' between; an unknown risk is 'low'."""
    return F.when(probability >= 0.6, "high").when(probability >= 0.3, "medium").otherwise("low")


def student_profiles(student_info: DataFrame, student_vle: DataFrame, risk: DataFrame, store: DataFrame,
                     days: int = EARLY_DAYS) -> DataFrame:
    """One row per student: ``id_student, enrolled, clicked, risk_tier``.

    ``clicked`` has the clicks and log rows in each stored course up to day
    ``days``; ``risk`` is scored enrolments, of which the highest probability counts.
    """
    courses = student_info.groupBy("id_student").agg(F.collect_set(course_id()).alias("enrolled"))
    early = (student_vle.where((F.col("date") <= days) & F.col("id_student").isNotNull())
             .groupBy("id_student", course_id().alias("course_id"))
             .agg(F.coalesce(F.sum("sum_click"), F.lit(0)).alias("clicks"), F.count(F.lit(1)).alias("rows"))
             .join(store.select("course_id"), "course_id", "left_semi"))
    clicked = early.groupBy("id_student").agg(F.collect_list(F.struct("course_id", "clicks", "rows")).alias("clicked"))
    highest = risk.groupBy("id_student").agg(F.max("probability").alias("probability"))
    return (courses.join(clicked, "id_student", "left").join(highest, "id_student", "left")
            .select("id_student", "enrolled", "clicked", risk_tier(F.col("probability")).alias("risk_tier")))


def _ranked(courses: pd.DataFrame, count: int):
    """Recommend from ``courses``, which are in id order, to many students at once."""
    place = {c: i for i, c in enumerate(courses["course_id"])}
    vectors = np.vstack(courses["vector"]).astype(np.float64)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    engagement, size = courses["engagement"].to_numpy(float), courses["num_students"].to_numpy(float)
    manageable = ((courses["difficulty"] <= MOST_DIFFICULTY) & (courses["duration_days"] <= LONGEST_DAYS)
                  & (courses["engagement"] >= LEAST_ENGAGEMENT)).to_numpy()

    def recommend(rows: pd.DataFrame) -> pd.DataFrame:
        clicks, logged, taken = np.zeros((len(rows), len(place))), np.zeros(len(rows)), np.zeros((len(rows), len(place)), bool)
        for i, (enrolled, clicked) in enumerate(zip(rows["enrolled"], rows["clicked"])):
            taken[i, [place[c] for c in enrolled if c in place]] = True
            for course in clicked if clicked is not None else ():
                clicks[i, place[course["course_id"]]] = course["clicks"]
                logged[i] += course["rows"]
        profile = clicks @ vectors
        similar = profile @ vectors.T / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-12)
        known = (logged >= LEAST_LOG_ROWS) & (clicks.sum(axis=1) > 0)
        # Courses are in id order and the sort is stable, so ties go by id.
        nearest = np.argsort(-np.where(taken, -np.inf, similar.round(12)), axis=1, kind="stable")[:, :CANDIDATES]
        near = np.zeros_like(taken)
        np.put_along_axis(near, nearest, True, axis=1)
        near &= ~taken
        fit = near & manageable
        high = (rows["risk_tier"] == "high").to_numpy() & fit.any(axis=1)
        allowed = np.where(known[:, None], np.where(high[:, None], fit, near), ~taken)
        share = rows["risk_tier"].map(SIMILARITY_SHARE).to_numpy()[:, None]
        score = np.where(known[:, None], share * similar + (1 - share) * engagement, size)
        order = np.argsort(-np.where(allowed, score.round(12), -np.inf), axis=1, kind="stable")[:, :count]
        student, rank = np.nonzero(np.take_along_axis(allowed, order, axis=1))
        course = order[student, rank]
        return pd.DataFrame({
            "id_student": rows["id_student"].to_numpy()[student], "rank": (rank + 1).astype(np.int32),
            "course_id": courses["course_id"].to_numpy()[course], "score": score[student, course],
            "method": np.where(known, "profile", "popularity")[student], "risk_tier": rows["risk_tier"].to_numpy()[student]})

    def run(batches):
        step = max(1, _CELLS // len(place))
        for rows in batches:
            for start in range(0, len(rows), step):
                yield recommend(rows.iloc[start:start + step])
    return run


def recommend_courses(profiles: DataFrame, store: DataFrame, difficulty: DataFrame,
                      count: int = DEFAULT_COUNT) -> DataFrame:
    """Up to ``count`` further courses per student: ``id_student, rank, course_id, score, method, risk_tier``.

    The 50 courses most similar to the mean of the courses a student clicked
    are ranked by a blend of similarity and engagement that depends on the risk
    tier; students at high risk get manageable courses if there are any. Who
    has clicked too little gets the largest courses. Nobody is recommended a
    course they are enrolled in; ties go by course id. The course table, a
    catalog with a row per presentation, is sent to all tasks.
    """
    courses = (store.select("course_id", "vector", "num_students", "duration_days")
               .join(difficulty.select("course_id", "difficulty", "engagement"), "course_id")
               .toPandas().sort_values("course_id", ignore_index=True))
    schema = "id_student long, rank int, course_id string, score double, method string, risk_tier string"
    if courses.empty:
        return profiles.sparkSession.createDataFrame([], schema)
    return profiles.mapInPandas(_ranked(courses, count), schema)


def later_courses(student_info: DataFrame, student_vle: DataFrame) -> tuple[str | None, DataFrame]:
    """The latest presentation and the courses of it that students took up: ``id_student, course_id``.

    Taken up means enrolled and still active in days 29 to 56.
    """
    latest = student_info.agg(F.max("code_presentation")).first()[0]
    enrolled = student_info.where(F.col("code_presentation") == F.lit(latest)).select("id_student", course_id().alias("course_id"))
    active = (student_vle.where((F.col("code_presentation") == F.lit(latest)) & F.col("date").between(29, 56))
              .select("id_student", course_id().alias("course_id")))
    return latest, enrolled.distinct().join(active, ["id_student", "course_id"], "left_semi")


def ranking_metrics(lists: DataFrame, relevant: DataFrame, students: DataFrame, count: int = DEFAULT_COUNT) -> DataFrame:
    """Mean precision, recall and NDCG at ``count`` per risk tier and for 'all'.

    ``lists`` has ``id_student, rank, course_id``, ``relevant`` the right
    ``id_student, course_id`` and ``students`` the ``id_student, risk_tier`` to
    average over; a student without a list counts as without hits. Precision
    divides by ``count``, however short the list is.
    """
    gain = 1 / F.log2(F.col("rank") + 1)
    hits = (lists.join(relevant, ["id_student", "course_id"]).groupBy("id_student")
            .agg(F.count(F.lit(1)).alias("hits"), F.sum(gain).alias("gain")))
    wanted = relevant.groupBy("id_student").agg(F.count(F.lit(1)).alias("wanted"))
    best = F.aggregate(F.sequence(F.lit(1), F.least("wanted", F.lit(count)).cast("int")), F.lit(0.0),
                       lambda total, place: total + 1 / F.log2(place + 1))
    judged = (students.join(wanted, "id_student").join(hits, "id_student", "left").fillna(0, ["hits", "gain"])
              .select(F.explode(F.array("risk_tier", F.lit("all"))).alias("risk_tier"), (F.col("hits") / count).alias("p"),
                      (F.col("hits") / F.col("wanted")).alias("r"), (F.col("gain") / best).alias("n")))
    return judged.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("students"), F.avg("p").alias(f"precision_at_{count}"),
        F.avg("r").alias(f"recall_at_{count}"), F.avg("n").alias(f"ndcg_at_{count}"))
