"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir


def reusable(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    For intermediate tables that a job reads several times: later reads do not
    recompute the plan, and a lost executor costs a re-read.
    """
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)
