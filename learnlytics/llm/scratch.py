"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_scratch_path


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and return it as read from there.

    Cuts the lineage: later reads neither recompute the plan nor depend on the
    executors that made the rows.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
