"""Features maintained from the click log read as a stream.

The click log lands as Parquet files in landing order. Both jobs keep their
running aggregates in Spark's checkpointed state store, emit only the keys a
micro-batch changed (update mode), and write just those rows to a keyed
table. Rows that land late are counted like any other: there is no watermark,
so nothing is dropped. A stopped job restarted on the same checkpoint resumes
after the last committed batch: no row is counted twice or missed.

* :func:`start_activity_features` keeps the day-``cutoff`` activity features of
  every enrolment (the same values as the batch activity aggregates).
* :func:`start_course_engagement` keeps each course's mean clicks per logged
  student and its number of distinct sites clicked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.activity import DEFAULT_CUTOFF
from ..schemas import CK, EK, SCHEMAS
from .keyed_table import read_keyed, upsert


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()

ACTIVITY_SCHEMA = _schema(
    ("code_module", _S), ("code_presentation", _S), ("id_student", _L),
    ("total_clicks", _L), ("avg_clicks_per_day", _D), ("std_clicks", _D),
    ("first_access", _I), ("last_access", _I), ("days_active", _L))

STUDENT_CLICKS_SCHEMA = _schema(
    ("code_module", _S), ("code_presentation", _S), ("id_student", _L),
    ("student_clicks", _L), ("sites", T.ArrayType(_L)))

ENGAGEMENT_SCHEMA = _schema(
    ("code_module", _S), ("code_presentation", _S), ("avg_clicks", _D),
    ("num_resources", _L))


def read_click_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The click-log files of ``source_dir`` as a stream, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS["student_vle"]).option("latestFirst", False)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start(agg: DataFrame, checkpoint: str, on_batch, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(on_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_activity_features(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                            cutoff: int = DEFAULT_CUTOFF, file_glob: str | None = None,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Start the job that upserts day-``cutoff`` activity features per enrolment into ``table``."""
    clicks = read_click_stream(spark, source_dir, file_glob, max_files_per_trigger)
    counted = clicks.where((F.col("date") <= F.lit(cutoff)) & F.col("code_module").isNotNull()
                           & F.col("code_presentation").isNotNull()
                           & F.col("id_student").isNotNull())
    agg = counted.groupBy(*EK).agg(
        F.coalesce(F.sum("sum_click"), F.lit(0)).cast("long").alias("total_clicks"),
        F.avg("sum_click").alias("avg_clicks_per_day"),
        F.stddev_samp("sum_click").alias("std_clicks"),
        F.min("date").alias("first_access"), F.max("date").alias("last_access"),
        F.size(F.collect_set("date")).cast("long").alias("days_active"))

    def on_batch(updates: DataFrame, epoch: int) -> None:
        upsert(updates, table, EK, epoch, ACTIVITY_SCHEMA)

    return _start(agg, checkpoint, on_batch, available_now, processing_time)


def course_engagement_from(student_clicks: DataFrame) -> DataFrame:
    """Per course: mean clicks over logged students, and distinct sites clicked."""
    clicks = student_clicks.groupBy(*CK).agg(
        F.avg(F.when(F.col("id_student").isNotNull(), F.col("student_clicks")))
        .alias("avg_clicks"))
    sites = (student_clicks.select(*CK, F.explode("sites").alias("id_site")).distinct()
             .groupBy(*CK).agg(F.count(F.lit(1)).alias("num_resources")))
    return clicks.join(sites, CK, "left").select(
        *CK, "avg_clicks", F.coalesce("num_resources", F.lit(0)).cast("long")
        .alias("num_resources"))


def start_course_engagement(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                            file_glob: str | None = None,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Start the job that keeps per-course engagement in ``table``.

    The state is one row per (course, student) with its click total and the
    set of sites it clicked (bounded by the course's sites); ``table/students``
    holds those rows and ``table/courses`` the per-course result.
    """
    clicks = read_click_stream(spark, source_dir, file_glob, max_files_per_trigger)
    agg = clicks.groupBy(*CK, "id_student").agg(
        F.coalesce(F.sum("sum_click"), F.lit(0)).cast("long").alias("student_clicks"),
        F.collect_set("id_site").alias("sites"))
    students_table, courses_table = f"{table}/students", f"{table}/courses"

    def on_batch(updates: DataFrame, epoch: int) -> None:
        upsert(updates, students_table, [*CK, "id_student"], epoch, STUDENT_CLICKS_SCHEMA)
        touched = updates.select(*CK).distinct()
        current = read_keyed(spark, students_table, [*CK, "id_student"], STUDENT_CLICKS_SCHEMA)
        fresh = course_engagement_from(current.join(touched, CK, "left_semi"))
        upsert(fresh, courses_table, CK, epoch, ENGAGEMENT_SCHEMA)

    return _start(agg, checkpoint, on_batch, available_now, processing_time)


def read_activity_features(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed(spark, table, EK, ACTIVITY_SCHEMA)


def read_course_engagement(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed(spark, f"{table}/courses", CK, ENGAGEMENT_SCHEMA)


def main(argv: list[str] | None = None) -> None:
    """Command line: run a click-log streaming job until stopped (or once over all files)."""
    import argparse

    from ..session import build_session
    parser = argparse.ArgumentParser(description="Click-log streaming jobs.")
    parser.add_argument("job", choices=["activity", "engagement"])
    parser.add_argument("--source", required=True, help="folder the click-log files land in")
    parser.add_argument("--table", required=True, help="feature table folder")
    parser.add_argument("--checkpoint", required=True, help="stream checkpoint folder")
    parser.add_argument("--trigger", default="1 minute",
                        help="processing-time trigger, or 'once' to read what is there now")
    parser.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    args = parser.parse_args(argv)
    spark = build_session(f"click-stream-{args.job}")
    once = args.trigger == "once"
    start = start_activity_features if args.job == "activity" else start_course_engagement
    query = start(spark, args.source, args.table, args.checkpoint,
                  max_files_per_trigger=args.max_files, available_now=once,
                  processing_time=None if once else args.trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
