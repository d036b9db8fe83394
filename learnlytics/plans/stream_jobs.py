"""Streaming jobs run to completion over the click-log file of a tables folder.

Each run uses a new table and checkpoint folder under the shared checkpoint
folder, reads every click-log file available now, and returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_scratch_path
from ..sources.tables import table_path
from ..streaming import click_stream as CS


def click_log_source(spark: SparkSession, tables_dir: str) -> tuple[str, str | None]:
    """The folder to stream the click log from and the file name to keep to, if other tables lie there.

    The log is one Parquet file or a folder of them, as Spark writes it.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, "student_vle"))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        raise FileNotFoundError(f"no click log at {path}")
    return (str(path), None) if files.getFileStatus(path).isDirectory() else (tables_dir, path.getName())


def run_activity_features_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = new_scratch_path(spark, "activity-features")
    source, only = click_log_source(spark, tables_dir)
    query = CS.start_activity_features(spark, source, table, f"{table}-checkpoint", file_glob=only)
    query.awaitTermination()
    return CS.read_activity_features(spark, table)


def run_course_engagement_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = new_scratch_path(spark, "course-engagement")
    source, only = click_log_source(spark, tables_dir)
    query = CS.start_course_engagement(spark, source, table, f"{table}-checkpoint", file_glob=only)
    query.awaitTermination()
    return CS.read_course_engagement(spark, table)


def _sql():
    from ..operators.activity import ACTIVITY_AGGREGATES_SQL
    from ..operators.course import COURSE_AVG_CLICKS_SQL, COURSE_RESOURCE_COUNT_SQL
    engagement = f"""
SELECT k.code_module, k.code_presentation, k.avg_clicks, r.num_resources
FROM ({COURSE_AVG_CLICKS_SQL}) k JOIN ({COURSE_RESOURCE_COUNT_SQL}) r
  USING (code_module, code_presentation)
"""
    return ACTIVITY_AGGREGATES_SQL, engagement


# Reference SQL (DuckDB): the final tables equal the batch aggregates over the whole log.
ACTIVITY_FEATURES_STREAM_SQL, COURSE_ENGAGEMENT_STREAM_SQL = _sql()
