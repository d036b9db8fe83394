"""Reading the learning tables with their declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import SCHEMAS, TABLE_NAMES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating NaN into NULL so that NaN never reaches an aggregate."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType))
                        .alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One learning table, read with its declared schema, NaN as NULL."""
    schema = SCHEMAS[name]
    return nan_to_null(spark.read.schema(schema).parquet(table_path(tables_dir, name)))


def load_catalog(spark: SparkSession, tables_dir: str,
                 names: list[str] | None = None) -> dict[str, DataFrame]:
    """Lazy DataFrames for the named tables (all seven by default)."""
    return {name: read_table(spark, tables_dir, name) for name in (names or TABLE_NAMES)}


def catalog_row_counts(catalog: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and how many rows it holds, copies included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in catalog.items()]
    return reduce(DataFrame.unionByName, parts)


def broadcast_bounded(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else leave it to a shuffle join.

    Meant for catalog tables (courses, assessments, sites), whose size does not
    grow with the enrolment data; the count keeps the promise checked.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
