"""Per-course aggregates and the course feature table.

Every measure is a grouped aggregate over the whole table. The click log is
read once for all its measures, with only the columns they need, and reduced
map-side by partial aggregates before the shuffle on the course key. The results
are one row per course (a catalog-sized table), so the final joins are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import age_band_value, course_id, is_female, is_withdrawn
from ..schemas import CK, COURSE_MEASURES, EK
from ..sources.tables import broadcast_bounded
from .ordering import rank_rows


def course_demographics(student_info: DataFrame) -> DataFrame:
    """Per course: enrolment rows, withdrawn and female shares, mean age from age bands."""
    return student_info.groupBy(*CK).agg(
        F.count(F.lit(1)).alias("num_students"),
        F.avg(is_withdrawn().cast("double")).alias("dropout_rate"),
        F.avg(is_female().cast("double")).alias("pct_female"),
        F.avg(age_band_value().cast("double")).alias("avg_age"))


def course_avg_clicks(student_vle: DataFrame) -> DataFrame:
    """Per course with log rows: mean over logged students of each student's total clicks.

    The first aggregate is on (course, student); its map-side partial sums
    collapse a hot student's rows before the shuffle.
    """
    per_student = (student_vle.groupBy(*CK, "id_student")
                   .agg(F.coalesce(F.sum("sum_click"), F.lit(0)).alias("student_clicks")))
    return per_student.groupBy(*CK).agg(
        F.avg(F.when(F.col("id_student").isNotNull(), F.col("student_clicks")))
        .alias("avg_clicks"))


def course_resource_count(student_vle: DataFrame) -> DataFrame:
    """Per course with log rows: distinct activity sites clicked (the site table is not read)."""
    return student_vle.groupBy(*CK).agg(F.count_distinct("id_site").alias("num_resources"))


def course_clicks(student_vle: DataFrame) -> DataFrame:
    """Mean clicks and distinct sites of each course with log rows, from one pass over the log.

    Equals ``course_avg_clicks`` joined to ``course_resource_count``. Every log
    row counts towards its student and towards its site; partial sums per
    student and site are all that leaves the tasks that read the log.
    """
    student = F.struct(F.lit(True).alias("is_student"), F.col("id_student").cast("long").alias("key"),
                       F.col("sum_click").cast("long").alias("clicks"))
    site = F.struct(F.lit(False).alias("is_student"), F.col("id_site").cast("long").alias("key"),
                    F.lit(None).cast("long").alias("clicks"))
    sums = (student_vle.select(*CK, F.inline(F.array(student, site)))
            .groupBy(*CK, "is_student", "key").agg(F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks")))
    known = F.col("key").isNotNull()
    return sums.groupBy(*CK).agg(F.avg(F.when(F.col("is_student") & known, F.col("clicks"))).alias("avg_clicks"),
                                 F.count_if(~F.col("is_student") & known).alias("num_resources"))


def course_assessment_stats(assessments: DataFrame, student_assessment: DataFrame) -> DataFrame:
    """Per course in assessments: defined assessments and the unweighted mean score.

    avg_score is 0 when nobody submitted and null when submissions exist but
    none has a score. The assessment table is a catalog, so it is broadcast.
    """
    defined = assessments.groupBy(*CK).agg(F.count(F.lit(1)).alias("num_assessments"))
    scores = (join_course_scores(student_assessment, assessments)
              .groupBy(*CK).agg(F.count(F.lit(1)).alias("_submissions"),
                                F.avg("score").alias("_avg_score")))
    return defined.join(scores, CK, "left").select(
        *CK, "num_assessments",
        F.when(F.col("_submissions").isNull(), F.lit(0.0)).otherwise(F.col("_avg_score"))
        .alias("avg_score"))


def join_course_scores(student_assessment: DataFrame, assessments: DataFrame) -> DataFrame:
    """Every submission to a known assessment, tagged with that assessment's course."""
    catalog = broadcast_bounded(assessments.select("id_assessment", *CK))
    return (student_assessment.select("id_assessment", "id_student", "score")
            .join(catalog, "id_assessment")
            .select(*CK, "id_assessment", "id_student", "score"))


def withdrawn_filter(student_info: DataFrame) -> DataFrame:
    """Enrolment rows whose final result is exactly 'Withdrawn'."""
    return student_info.where(is_withdrawn())


def semi_join_withdrawn(student_info: DataFrame, student_registration: DataFrame) -> DataFrame:
    """Registration rows of students who withdrew from that same course presentation."""
    withdrawn = withdrawn_filter(student_info).select(*EK)
    return student_registration.join(withdrawn, EK, "left_semi")


def course_dropout_timing(student_info: DataFrame, student_registration: DataFrame) -> DataFrame:
    """Per course with enrolments: mean leaving day of its withdrawn students, else 0."""
    left = (semi_join_withdrawn(student_info, student_registration)
            .where(F.col("date_unregistration").isNotNull())
            .groupBy(*CK).agg(F.avg("date_unregistration").alias("_day")))
    return (student_info.select(*CK).distinct().join(left, CK, "left")
            .select(*CK, F.coalesce(F.col("_day"), F.lit(0.0)).alias("avg_dropout_day")))


def join_course_aggregates(courses: DataFrame, demographics: DataFrame, clicks: DataFrame,
                           assessment_stats: DataFrame, dropout_timing: DataFrame | None) -> DataFrame:
    """One row per course with enrolments; a measure with no row for the course becomes 0."""
    base = courses.select(*CK, F.col("module_presentation_length").alias("duration_days"))
    stats = assessment_stats.withColumn("_has_assessments", F.lit(True))
    joined = (base.join(demographics, CK, "inner")
              .join(clicks, CK, "left")
              .join(stats, CK, "left"))
    cols = [*CK, "duration_days", "num_students", "dropout_rate", "pct_female", "avg_age",
            F.when(F.col("num_resources").isNull(), F.lit(0.0)).otherwise(F.col("avg_clicks")).alias("avg_clicks"),
            F.coalesce("num_resources", F.lit(0)).cast("long").alias("num_resources"),
            F.coalesce("num_assessments", F.lit(0)).cast("long").alias("num_assessments"),
            F.when(F.col("_has_assessments").isNull(), F.lit(0.0))
            .otherwise(F.col("avg_score")).alias("avg_score")]
    if dropout_timing is not None:
        joined = joined.join(dropout_timing, CK, "left")
        cols.append(F.coalesce("avg_dropout_day", F.lit(0.0)).alias("avg_dropout_day"))
    return joined.select(*cols)


def course_features(catalog: dict[str, DataFrame], with_dropout_day: bool = True) -> DataFrame:
    """The course feature table: one row per course presentation that has enrolments."""
    info, vle = catalog["student_info"], catalog["student_vle"]
    timing = (course_dropout_timing(info, catalog["student_registration"])
              if with_dropout_day else None)
    return join_course_aggregates(
        catalog["courses"], course_demographics(info), course_clicks(vle),
        course_assessment_stats(catalog["assessments"], catalog["student_assessment"]),
        timing)


def course_features_basic(catalog: dict[str, DataFrame]) -> DataFrame:
    """The course feature table without the mean leaving day."""
    return course_features(catalog, with_dropout_day=False)


def course_difficulty(features: DataFrame, assessments: DataFrame,
                      student_assessment: DataFrame) -> DataFrame:
    """Per course, ``difficulty`` (withdrawals weigh 0.6, missing score points 0.4) and ``engagement``.

    Without any scored submission the withdrawal share alone is the difficulty.
    Engagement is the share of students who stay, or 0.5 with fewer than five students.
    """
    graded = student_assessment.where(F.col("score").isNotNull()).select("id_assessment").distinct()
    scored = (assessments.select("id_assessment", *CK).join(graded, "id_assessment", "left_semi")
              .select(*CK).distinct().withColumn("_scored", F.lit(True)))
    left = F.col("dropout_rate")
    return features.join(scored, CK, "left").select(
        *CK, course_id().alias("course_id"),
        F.when(F.col("_scored"), 0.6 * left + 0.4 * (1 - F.col("avg_score") / 100)).otherwise(left).alias("difficulty"),
        F.when(F.col("num_students") < 5, 0.5).otherwise(1 - left).alias("engagement"))


def course_filter(student_vle: DataFrame, module: str, presentation: str) -> DataFrame:
    """Click-log rows of one course presentation (exact match)."""
    return student_vle.where((F.col("code_module") == F.lit(module))
                             & (F.col("code_presentation") == F.lit(presentation)))


def first_course(courses: DataFrame) -> tuple[str, str]:
    """The (module, presentation) that sorts first."""
    row = courses.select(*CK).orderBy(*CK).first()
    if row is None:
        raise ValueError("the courses table is empty")
    return row[0], row[1]


def high_dropout_courses(course_features_df: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Courses whose withdrawal share is strictly above ``threshold``."""
    return course_features_df.where(F.col("dropout_rate") > F.lit(threshold))


def preview_rows(course_features_df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` courses in key order with size, withdrawal share and mean leaving day."""
    return (course_features_df.orderBy(*CK).limit(n)
            .select(*CK, "num_students", "dropout_rate", "avg_dropout_day"))


def with_course_id(df: DataFrame) -> DataFrame:
    """``df`` with course_id in front."""
    return df.select(course_id().alias("course_id"), *df.columns)


def course_ids(courses: DataFrame) -> DataFrame:
    """The text id of each course presentation."""
    return courses.select(*CK, course_id().alias("course_id"))


def dense_ordinals(course_features_df: DataFrame) -> DataFrame:
    """Number courses 0..n-1 by ascending course_id; a repeated id is an error."""
    ids = course_features_df.select(course_id().alias("course_id"))
    dup = ids.groupBy("course_id").count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"course id {dup[0][0]!r} appears more than once")
    return rank_rows(ids, ["course_id"]).select("ordinal", "course_id")


def course_info_lookup(course_features_df: DataFrame, wanted_id: str) -> DataFrame:
    """The feature row of the course whose id equals ``wanted_id``; unknown ids raise."""
    hit = with_course_id(course_features_df).where(F.col("course_id") == F.lit(wanted_id))
    found = hit.limit(2).count()
    if found == 0:
        raise KeyError(f"unknown course id {wanted_id!r}")
    if found > 1:
        raise ValueError(f"course id {wanted_id!r} is not unique")
    return hit


_STATISTICS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]


def describe_features(course_features_df: DataFrame,
                      measures: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each measure, to 2 decimals.

    Quartiles are exact with linear interpolation. The input is the course
    table, whose size is bounded by the catalog, so the exact percentile
    buffer stays small.
    """
    measures = measures or COURSE_MEASURES
    aggs = []
    for m in measures:
        x = F.col(m).cast("double")
        aggs += [F.count(x).cast("double").alias(f"{m}__count"),
                 F.avg(x).alias(f"{m}__mean"),
                 F.stddev_samp(x).alias(f"{m}__std"),
                 F.min(x).alias(f"{m}__min"),
                 F.percentile(x, [0.25, 0.5, 0.75]).alias(f"{m}__q"),
                 F.max(x).alias(f"{m}__max")]
    wide = course_features_df.agg(*aggs)

    def stat(m: str, s: str):
        if s in ("25%", "50%", "75%"):
            return F.col(f"{m}__q")[["25%", "50%", "75%"].index(s)]
        return F.col(f"{m}__{s}")

    rows = F.array(*[F.struct(F.lit(s).alias("statistic"),
                              *[F.bround(stat(m, s), 2).alias(m) for m in measures])
                     for s in _STATISTICS])
    order = F.array_position(F.array(*[F.lit(s) for s in _STATISTICS]), F.col("statistic"))
    return wide.select(F.inline(rows)).orderBy(order)


# Reference SQL (DuckDB) for the course measures, over tables registered under their names.
COURSE_DEMOGRAPHICS_SQL = """
SELECT code_module, code_presentation,
       count(*)::BIGINT AS num_students,
       avg(CASE WHEN final_result = 'Withdrawn' THEN 1.0 ELSE 0.0 END)::DOUBLE AS dropout_rate,
       avg(CASE WHEN gender = 'F' THEN 1.0 ELSE 0.0 END)::DOUBLE AS pct_female,
       avg(CASE age_band WHEN '0-35' THEN 25 WHEN '35-55' THEN 45 WHEN '55<=' THEN 60
                ELSE 35 END)::DOUBLE AS avg_age
FROM student_info
GROUP BY code_module, code_presentation
"""

COURSE_AVG_CLICKS_SQL = """
SELECT code_module, code_presentation,
       avg(CASE WHEN id_student IS NOT NULL THEN student_clicks END)::DOUBLE AS avg_clicks
FROM (SELECT code_module, code_presentation, id_student,
             coalesce(sum(sum_click), 0) AS student_clicks
      FROM student_vle GROUP BY code_module, code_presentation, id_student) s
GROUP BY code_module, code_presentation
"""

COURSE_RESOURCE_COUNT_SQL = """
SELECT code_module, code_presentation, count(DISTINCT id_site)::BIGINT AS num_resources
FROM student_vle
GROUP BY code_module, code_presentation
"""

COURSE_ASSESSMENT_STATS_SQL = """
SELECT d.code_module, d.code_presentation, d.num_assessments,
       CASE WHEN s.n IS NULL THEN 0.0 ELSE s.avg_score END::DOUBLE AS avg_score
FROM (SELECT code_module, code_presentation, count(*)::BIGINT AS num_assessments
      FROM assessments GROUP BY code_module, code_presentation) d
LEFT JOIN (SELECT a.code_module, a.code_presentation, count(*) AS n, avg(sa.score) AS avg_score
           FROM student_assessment sa JOIN assessments a USING (id_assessment)
           GROUP BY a.code_module, a.code_presentation) s
  USING (code_module, code_presentation)
"""

COURSE_DROPOUT_TIMING_SQL = """
SELECT c.code_module, c.code_presentation, coalesce(t.d, 0.0)::DOUBLE AS avg_dropout_day
FROM (SELECT DISTINCT code_module, code_presentation FROM student_info) c
LEFT JOIN (SELECT r.code_module, r.code_presentation, avg(r.date_unregistration) AS d
           FROM student_registration r
           WHERE r.date_unregistration IS NOT NULL
             AND EXISTS (SELECT 1 FROM student_info i
                         WHERE i.final_result = 'Withdrawn' AND i.code_module = r.code_module
                           AND i.code_presentation = r.code_presentation
                           AND i.id_student = r.id_student)
           GROUP BY r.code_module, r.code_presentation) t
  USING (code_module, code_presentation)
"""

JOIN_COURSE_SCORES_SQL = """
SELECT a.code_module, a.code_presentation, sa.id_assessment, sa.id_student, sa.score
FROM student_assessment sa JOIN assessments a USING (id_assessment)
"""

WITHDRAWN_FILTER_SQL = "SELECT * FROM student_info WHERE final_result = 'Withdrawn'"

SEMI_JOIN_WITHDRAWN_SQL = """
SELECT r.* FROM student_registration r
WHERE EXISTS (SELECT 1 FROM student_info i
              WHERE i.final_result = 'Withdrawn' AND i.code_module = r.code_module
                AND i.code_presentation = r.code_presentation AND i.id_student = r.id_student)
"""


def _course_features_sql(with_dropout_day: bool) -> str:
    day_cte = f", t AS ({COURSE_DROPOUT_TIMING_SQL})" if with_dropout_day else ""
    day_col = ",\n       coalesce(t.avg_dropout_day, 0.0)::DOUBLE AS avg_dropout_day" \
        if with_dropout_day else ""
    day_join = "\nLEFT JOIN t USING (code_module, code_presentation)" if with_dropout_day else ""
    return f"""
WITH d AS ({COURSE_DEMOGRAPHICS_SQL}), k AS ({COURSE_AVG_CLICKS_SQL}),
     r AS ({COURSE_RESOURCE_COUNT_SQL}), s AS ({COURSE_ASSESSMENT_STATS_SQL}){day_cte}
SELECT c.code_module, c.code_presentation, c.module_presentation_length AS duration_days,
       d.num_students, d.dropout_rate, d.pct_female, d.avg_age,
       CASE WHEN r.num_resources IS NULL THEN 0.0 ELSE k.avg_clicks END::DOUBLE AS avg_clicks,
       coalesce(r.num_resources, 0)::BIGINT AS num_resources,
       coalesce(s.num_assessments, 0)::BIGINT AS num_assessments,
       CASE WHEN s.num_assessments IS NULL THEN 0.0 ELSE s.avg_score END::DOUBLE AS avg_score{day_col}
FROM courses c
JOIN d USING (code_module, code_presentation)
LEFT JOIN k USING (code_module, code_presentation)
LEFT JOIN r USING (code_module, code_presentation)
LEFT JOIN s USING (code_module, code_presentation){day_join}
"""


COURSE_FEATURES_SQL = _course_features_sql(True)
COURSE_FEATURES_BASIC_SQL = _course_features_sql(False)

COURSE_DIFFICULTY_SQL = f"""
SELECT code_module, code_presentation, code_module || '-' || code_presentation AS course_id,
       CASE WHEN EXISTS (SELECT 1 FROM assessments a JOIN student_assessment s USING (id_assessment)
                         WHERE a.code_module = f.code_module AND a.code_presentation = f.code_presentation
                           AND s.score IS NOT NULL AND NOT isnan(s.score))
            THEN 0.6::DOUBLE * dropout_rate + 0.4::DOUBLE * (1 - avg_score / 100) ELSE dropout_rate END AS difficulty,
       CASE WHEN num_students < 5 THEN 0.5::DOUBLE ELSE 1 - dropout_rate END AS engagement
FROM ({COURSE_FEATURES_SQL}) f
"""

HIGH_DROPOUT_COURSES_SQL = f"SELECT * FROM ({COURSE_FEATURES_SQL}) f WHERE dropout_rate > 0.3"

PREVIEW_ROWS_SQL = f"""
SELECT code_module, code_presentation, num_students, dropout_rate, avg_dropout_day
FROM ({COURSE_FEATURES_SQL}) f ORDER BY code_module, code_presentation LIMIT 5
"""

COURSE_ID_SQL = """
SELECT code_module, code_presentation, code_module || '-' || code_presentation AS course_id
FROM courses
"""

DENSE_ORDINALS_SQL = f"""
SELECT (row_number() OVER (ORDER BY course_id) - 1)::BIGINT AS ordinal, course_id
FROM (SELECT code_module || '-' || code_presentation AS course_id
      FROM ({COURSE_FEATURES_SQL}) f) x
"""

COURSE_DESCRIPTION_SQL = f"""
SELECT code_module, code_presentation,
       'Course ' || code_module || ' offered in semester ' || code_presentation || '. Enrolled '
       || CAST(num_students AS BIGINT) || ' students. Duration '
       || CAST(duration_days AS BIGINT) || ' days.' AS description
FROM ({COURSE_FEATURES_SQL}) f
"""

COURSE_FILTER_SQL = """
SELECT v.* FROM student_vle v
JOIN (SELECT code_module, code_presentation FROM courses
      ORDER BY code_module, code_presentation LIMIT 1) c
  USING (code_module, code_presentation)
"""


def _describe_sql() -> str:
    parts = []
    for i, s in enumerate(_STATISTICS):
        cols = []
        for m in COURSE_MEASURES:
            x = f"CAST({m} AS DOUBLE)"
            expr = {"count": f"count({x})", "mean": f"avg({x})", "std": f"stddev_samp({x})",
                    "min": f"min({x})", "25%": f"quantile_cont({x}, 0.25)",
                    "50%": f"quantile_cont({x}, 0.5)", "75%": f"quantile_cont({x}, 0.75)",
                    "max": f"max({x})"}[s]
            cols.append(f"round_even(CAST({expr} AS DOUBLE), 2) AS {m}")
        parts.append(f"SELECT {i} AS o, '{s}' AS statistic, {', '.join(cols)} FROM f")
    body = "\nUNION ALL\n".join(parts)
    names = ", ".join(COURSE_MEASURES)
    return (f"WITH f AS ({COURSE_FEATURES_SQL})\nSELECT statistic, {names} FROM ({body}) u "
            "ORDER BY o")


DESCRIBE_FEATURES_SQL = _describe_sql()


def course_activity_type_clicks(student_vle: DataFrame, vle: DataFrame) -> DataFrame:
    """Per course and activity type: click-log rows, clicks, students, sites and click share.

    Each log row takes the activity type of its site (null for a site missing
    from the site table). The site table is a catalog, so it is broadcast; the
    distinct counts are combined map-side per (course, type, student or site),
    so a hot student or site never sits whole in one task.
    """
    sites = broadcast_bounded(vle.select("id_site", "activity_type"))
    typed = student_vle.select(*CK, "id_student", "id_site", "sum_click").join(
        sites, "id_site", "left")
    by_type = typed.groupBy(*CK, "activity_type").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.coalesce(F.sum("sum_click"), F.lit(0)).cast("long").alias("clicks"),
        F.count_distinct("id_student").alias("students"),
        F.count_distinct("id_site").alias("sites"))
    totals = by_type.groupBy(*CK).agg(F.sum("clicks").alias("_course_clicks"))
    return by_type.join(totals, CK).select(
        *CK, "activity_type", "log_rows", "clicks", "students", "sites",
        F.coalesce(F.try_divide(F.col("clicks").cast("double"),
                                F.col("_course_clicks").cast("double")), F.lit(0.0))
        .alias("click_share"))


COURSE_ACTIVITY_TYPE_CLICKS_SQL = """
WITH t AS (
  SELECT l.code_module, l.code_presentation, s.activity_type,
         count(*)::BIGINT AS log_rows, coalesce(sum(l.sum_click), 0)::BIGINT AS clicks,
         count(DISTINCT l.id_student)::BIGINT AS students,
         count(DISTINCT l.id_site)::BIGINT AS sites
  FROM student_vle l LEFT JOIN vle s USING (id_site)
  GROUP BY l.code_module, l.code_presentation, s.activity_type)
SELECT t.code_module, t.code_presentation, t.activity_type, t.log_rows, t.clicks, t.students,
       t.sites,
       CASE WHEN c.total = 0 THEN 0.0 ELSE t.clicks / c.total END::DOUBLE AS click_share
FROM t JOIN (SELECT code_module, code_presentation, sum(clicks) AS total FROM t
             GROUP BY code_module, code_presentation) c
  USING (code_module, code_presentation)
"""


def course_engagement_by_week(student_vle: DataFrame) -> DataFrame:
    """Per course and week of the presentation: click-log rows, clicks, students and sites.

    Week ``w`` holds days ``7w`` to ``7w + 6``, so days before the start fall in
    negative weeks; rows without a day are left out. Distinct counts are
    combined map-side per (course, week, student or site).
    """
    dated = student_vle.where(F.col("date").isNotNull())
    return (dated.withColumn("week", F.floor(F.col("date") / F.lit(7)).cast("int"))
            .groupBy(*CK, "week").agg(
                F.count(F.lit(1)).alias("log_rows"),
                F.coalesce(F.sum("sum_click"), F.lit(0)).cast("long").alias("clicks"),
                F.count_distinct("id_student").alias("active_students"),
                F.count_distinct("id_site").alias("active_sites")))


COURSE_ENGAGEMENT_BY_WEEK_SQL = """
SELECT code_module, code_presentation, CAST(floor(date / 7) AS INTEGER) AS week,
       count(*)::BIGINT AS log_rows, coalesce(sum(sum_click), 0)::BIGINT AS clicks,
       count(DISTINCT id_student)::BIGINT AS active_students,
       count(DISTINCT id_site)::BIGINT AS active_sites
FROM student_vle
WHERE date IS NOT NULL
GROUP BY code_module, code_presentation, CAST(floor(date / 7) AS INTEGER)
"""
