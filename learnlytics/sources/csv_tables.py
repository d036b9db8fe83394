"""Reading the learning tables from the headered CSV files the dataset is published as.

Every column is read as text first, then cast to its declared type. An empty
field is missing in every column; a lone ``?`` is missing in a numeric column
but stays a value in a text column (it is a real category of the published
``imd_band``). A value that does not parse as its type becomes null, so the
ingest job can quarantine its row instead of the whole read failing. The
click-log files carry no landing time, so ``logged_at`` is null when absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import SCHEMAS, TABLE_NAMES

# File name of each table in the published dataset.
CSV_FILES = {
    "courses": "courses.csv",
    "vle": "vle.csv",
    "assessments": "assessments.csv",
    "student_info": "studentInfo.csv",
    "student_registration": "studentRegistration.csv",
    "student_assessment": "studentAssessment.csv",
    "student_vle": "studentVle.csv",
}

# Field contents that mean "missing" in a numeric column.
NUMERIC_MISSING_MARKERS = ["", "?"]


def _typed(column: str, dtype: T.DataType):
    c = F.col(column)
    if isinstance(dtype, T.StringType):
        return F.when(c == F.lit(""), F.lit(None).cast(dtype)).otherwise(c).alias(column)
    raw = F.trim(c)
    missing = raw.isNull() | raw.isin(*NUMERIC_MISSING_MARKERS)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        # Integers may be written as "12.0": parse as a decimal, keep whole values only.
        number = raw.try_cast("decimal(38,10)")
        value = F.coalesce(raw.try_cast(dtype), F.when(number == F.floor(number), number).try_cast(dtype))
    else:
        value = raw.try_cast(dtype)
    value = F.nanvl(value, F.lit(None).cast(dtype)) if isinstance(dtype, T.DoubleType) else value
    return F.when(missing, F.lit(None).cast(dtype)).otherwise(value).alias(column)


def read_csv_table(spark: SparkSession, csv_dir: str, name: str,
                   file_name: str | None = None) -> DataFrame:
    """One learning table from its CSV file, with declared types and nulls for missing values."""
    path = f"{csv_dir.rstrip('/')}/{file_name or CSV_FILES[name]}"
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    cols = []
    for field in SCHEMAS[name].fields:
        if field.name in raw.columns:
            cols.append(_typed(field.name, field.dataType))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def load_csv_catalog(spark: SparkSession, csv_dir: str,
                     names: list[str] | None = None) -> dict[str, DataFrame]:
    """Lazy DataFrames for the named tables read from their CSV files."""
    return {n: read_csv_table(spark, csv_dir, n) for n in (names or TABLE_NAMES)}
