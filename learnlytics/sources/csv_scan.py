"""Loading the published CSV files with every broken record kept apart.

A record is broken if it has the wrong number of fields or a value that is not
of its column's type. Broken records keep their text and the reason, all others
are written as typed tables, and a report adds up both.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import CK, SCHEMAS, TABLE_NAMES
from ..session import new_scratch_path
from .csv_tables import CSV_FILES
from .tables import table_path

#: How the files are written: ``?`` or nothing for a missing value, quotes doubled, blanks kept.
PUBLISHED_CSV = {"nullValue": "?", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                 "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
WRONG_COUNT, BAD_VALUE = "wrong field count", "bad value"
_RECORD = "_broken_record"
_FIELD = r'(?:^|,)(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def _reader(spark: SparkSession, name: str):
    # Only a table with free text can have line breaks inside a field; the others stay splittable.
    free_text = any(isinstance(f.dataType, T.StringType) and f.name not in CK for f in SCHEMAS[name])
    return spark.read.options(**PUBLISHED_CSV, header="true", emptyValue="?", multiLine=free_text)


def scan_csv_table(spark: SparkSession, csv_dir: str, name: str) -> DataFrame:
    """All records of a table's file: its declared columns, with ``record`` and ``reason`` for broken ones.

    Columns may stand in any order, and undeclared ones are left out. A file
    whose header lacks a declared column is an error. The result is written
    once to the scratch folder, as counting fields needs every column.
    """
    path, declared = f"{csv_dir.rstrip('/')}/{CSV_FILES[name]}", {f.name: f for f in SCHEMAS[name]}
    header = _reader(spark, name).csv(path).columns
    if missing := [c for c in declared if c not in header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    schema = T.StructType([*[declared.get(c, T.StructField(c, T.StringType())) for c in header],
                           T.StructField(_RECORD, T.StringType())])
    parsed = (_reader(spark, name).schema(schema)
              .options(mode="PERMISSIVE", columnNameOfCorruptRecord=_RECORD, enforceSchema="false").csv(path))
    record = F.regexp_replace(_RECORD, r"\r?\n$", "")
    reason = F.when(F.regexp_count(record, F.lit(_FIELD)) != len(header), WRONG_COUNT).otherwise(BAD_VALUE)
    scratch = new_scratch_path(spark, f"scan-{name}")
    (parsed.select(*declared, record.alias("record"), F.when(F.col(_RECORD).isNotNull(), reason).alias("reason"))
     .write.parquet(scratch))
    return spark.read.parquet(scratch)


def load_csv_files(spark: SparkSession, csv_dir: str, out_dir: str, names: list[str] | None = None) -> DataFrame:
    """Load tables from their CSV files into ``out_dir`` and report the counts of each.

    Loaded rows become ``<table>.parquet`` there, ready for all jobs; broken
    records go to ``broken_records``, by table and reason. Returns
    ``table_name, records, rows_loaded, wrong_field_count, bad_value`` and
    ``missing_values``, the number of null fields in loaded rows.
    """
    reports = []
    for name in names or TABLE_NAMES:
        found = scan_csv_table(spark, csv_dir, name)
        loaded, columns = F.col("reason").isNull(), [f.name for f in SCHEMAS[name]]
        found.where(loaded).select(*columns).write.mode("overwrite").parquet(table_path(out_dir, name))
        (found.where(~loaded).select("record", "reason").write.mode("overwrite")
         .parquet(f"{out_dir.rstrip('/')}/broken_records/table_name={name}"))
        nulls = reduce(add, [F.col(c).isNull().cast("long") for c in columns])
        reports.append(found.agg(
            F.count(F.lit(1)).alias("records"), F.count_if(loaded).alias("rows_loaded"),
            F.count_if(F.col("reason") == WRONG_COUNT).alias("wrong_field_count"),
            F.count_if(F.col("reason") == BAD_VALUE).alias("bad_value"),
            F.coalesce(F.sum(F.when(loaded, nulls)), F.lit(0)).alias("missing_values"))
            .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


def read_broken_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The text of every broken record: ``record, reason, table_name``."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/broken_records")
