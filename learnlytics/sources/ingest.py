"""Ingest of the raw learning tables into typed tables, with a quarantine for unusable rows.

Each table is read with its declared schema (floating NaN becomes null). A
row whose key columns are not all present is set aside in the quarantine
table, tagged with its table name and kept whole as JSON; every other row,
copies included, is written unchanged. Output folders are overwritten, so a
rerun on the same input gives the same tables and counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import KEY_COLUMNS, TABLE_NAMES
from .csv_tables import read_csv_table
from .tables import read_table

def _bad_row(name: str):
    keys = KEY_COLUMNS[name]
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def _read_raw(spark: SparkSession, raw_dir: str, name: str, raw_format: str) -> DataFrame:
    if raw_format == "parquet":
        return read_table(spark, raw_dir, name)
    if raw_format == "csv":
        return read_csv_table(spark, raw_dir, name)
    raise ValueError(f"raw_format must be 'parquet' or 'csv', not {raw_format!r}")


def ingest_table(spark: SparkSession, raw_dir: str, out_dir: str, name: str,
                 raw_format: str = "parquet") -> DataFrame:
    """Ingest one table; returns its one-row load report."""
    df = _read_raw(spark, raw_dir, name, raw_format)
    bad = _bad_row(name)
    good_path, bad_path = f"{out_dir}/tables/{name}", f"{out_dir}/quarantine/table_name={name}"
    df.where(~bad).write.mode("overwrite").parquet(good_path)
    missing = F.filter(F.array(*[F.when(F.col(k).isNull(), F.lit(k))
                                 for k in KEY_COLUMNS[name]]), lambda x: x.isNotNull())
    (df.where(bad).select(missing.alias("missing_keys"),
                          F.to_json(F.struct(*df.columns)).alias("row"))
     .write.mode("overwrite").parquet(bad_path))
    written = spark.read.parquet(good_path).count()
    quarantined = spark.read.parquet(bad_path).count()
    return spark.createDataFrame(
        [(name, df.count(), written, quarantined)],
        "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint")


def ingest_learning_tables(spark: SparkSession, raw_dir: str, out_dir: str,
                           names: list[str] | None = None,
                           raw_format: str = "parquet") -> DataFrame:
    """Ingest all seven tables (Parquet or the published CSV files) into ``out_dir``."""
    reports = [ingest_table(spark, raw_dir, out_dir, n, raw_format)
               for n in (names or TABLE_NAMES)]
    return reduce(DataFrame.unionByName, reports)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine")


def main(argv: list[str] | None = None) -> None:
    """Command line: ingest the raw tables of a folder into typed tables and a quarantine."""
    import argparse

    from ..session import build_session
    parser = argparse.ArgumentParser(description="Ingest the learning tables.")
    parser.add_argument("--raw", required=True, help="folder with the raw tables")
    parser.add_argument("--out", required=True, help="output folder (replaced on a rerun)")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)
    spark = build_session("ingest")
    ingest_learning_tables(spark, args.raw, args.out, raw_format=args.format).show()


if __name__ == "__main__":
    main()
