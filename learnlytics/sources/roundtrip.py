"""Writing tables to files and reading them back with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: Keeps text as it is: padding, quotes and line breaks inside a field survive.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def csv_roundtrip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write headered CSV (no index column) into ``path``; read it back with ``df``'s schema."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return spark.read.schema(df.schema).options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(path)


def parquet_roundtrip(spark: SparkSession, df: DataFrame, path: str,
                      compression: str = "snappy") -> DataFrame:
    """Write Parquet with the given compression into ``path`` and read it back."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return spark.read.parquet(path)


def json_roundtrip(spark: SparkSession, df: DataFrame, path: str,
                   schema: T.StructType | str | None = None) -> DataFrame:
    """Write JSON lines into ``path``; read back with ``schema`` (``df``'s by default)."""
    df.write.mode("overwrite").json(path)
    return spark.read.schema(schema or df.schema).json(path)
