"""How many students each course still has, week by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import CK, EK


def course_retention_curve(courses: DataFrame, student_info: DataFrame, student_registration: DataFrame) -> DataFrame:
    """Students still enrolled and students leaving, per course and week.

    A student with a withdrawal leaves on the earliest leaving day of the
    enrolment, and is not counted if no such day is known; all others stay to
    the end. Week ``w`` covers the days ``7w`` to ``7w + 6``; weeks run from 0 to
    the last one of the course, weeks without leavers included. Who leaves
    before day 0 is not enrolled in week 0.

    Students are reduced to leavers per course and week before the running
    total, so each course has a few dozen rows there.
    """
    withdrawn = student_info.groupBy(*EK).agg(F.max(F.col("final_result") == "Withdrawn").alias("leaves"))
    days = student_registration.groupBy(*EK).agg(F.min("date_unregistration").alias("day"))
    leaving = (withdrawn.join(days, EK, "left").where(~F.col("leaves") | F.col("day").isNotNull())
               .withColumn("week", F.when(F.col("leaves"), F.greatest(F.floor(F.col("day") / 7), F.lit(-1))).cast("int"))
               .groupBy(*CK, "week").agg(F.count(F.lit(1)).alias("leavers")))
    sizes = leaving.groupBy(*CK).agg(F.sum("leavers").alias("students"))
    weeks = (courses.where("module_presentation_length > 0").groupBy(*CK)
             .agg(F.max("module_presentation_length").alias("days")).join(sizes, CK)
             .select(*CK, "students", F.explode(F.expr("sequence(-1, int(floor((days - 1) / 7)))")).alias("week")))
    so_far = Window.partitionBy(*CK).orderBy("week")
    counted = (weeks.join(leaving, [*CK, "week"], "left").fillna(0, ["leavers"])
               .withColumn("enrolled", F.col("students") - F.sum("leavers").over(so_far) + F.col("leavers")))
    return counted.where("week >= 0").select(
        *CK, "week", "enrolled", "leavers",
        F.when(F.col("enrolled") > 0, F.col("leavers") / F.col("enrolled")).otherwise(0.0).alias("leave_rate"),
        ((F.col("enrolled") - F.col("leavers")) / F.col("students")).alias("retention"))


COURSE_RETENTION_CURVE_SQL = """
WITH students AS (
    SELECT code_module, code_presentation, id_student, bool_or(final_result = 'Withdrawn') AS leaves
    FROM student_info GROUP BY ALL
), days AS (
    SELECT code_module, code_presentation, id_student, min(date_unregistration) AS day
    FROM student_registration GROUP BY ALL
), counted AS (
    SELECT s.code_module, s.code_presentation, CASE WHEN leaves THEN day ELSE 1000000 END AS gone
    FROM students s LEFT JOIN days USING (code_module, code_presentation, id_student)
    WHERE NOT leaves OR day IS NOT NULL
), weeks AS (
    SELECT DISTINCT code_module, code_presentation,
           unnest(range(0, (module_presentation_length - 1) // 7 + 1))::INT AS week
    FROM courses
), curve AS (
    SELECT code_module, code_presentation, week, count(*) AS students,
           count(*) FILTER (gone >= 7 * week) AS enrolled,
           count(*) FILTER (gone BETWEEN 7 * week AND 7 * week + 6) AS leavers
    FROM weeks JOIN counted USING (code_module, code_presentation) GROUP BY ALL
)
SELECT code_module, code_presentation, week, enrolled, leavers,
       CASE WHEN enrolled > 0 THEN leavers / enrolled ELSE 0 END AS leave_rate,
       (enrolled - leavers) / students AS retention
FROM curve
"""
