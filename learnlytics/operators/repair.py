"""Learning tables without the faults that multiply or drop rows in later joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import CK, KEY_COLUMNS
from ..session import checkpoint_dir
from .audit import PARTNERS

#: Tables in the order of repair: each one after those that its rows refer to.
REPAIR_ORDER = ["courses", "vle", "assessments", "student_info", "student_registration", "student_assessment",
                "student_vle"]


def _clashing(rows: DataFrame, key: list[str]) -> DataFrame:
    """Keys that several different rows have; a key with a null equals no other."""
    return rows.dropna(subset=key).groupBy(*key).count().where("count > 1").select(*key)


def _partners(table: str, repaired: dict[str, DataFrame]) -> list[tuple[str, DataFrame]]:
    """Checks of ``table`` with the keys that pass them."""
    found = [(check, repaired[other].select(*key).distinct())
             for name, check, other, key in PARTNERS if name == table and check != "no_registration"]
    if table == "student_assessment":
        enrolled = repaired["assessments"].select("id_assessment", *CK).join(repaired["student_info"], CK)
        found.append(("no_enrolment", enrolled.select("id_assessment", "id_student").distinct()))
    return found


def _marked(rows: DataFrame, keys: DataFrame, mark: str) -> DataFrame:
    """``rows`` with ``mark``: whether the row's key is among ``keys``."""
    return (rows.join(keys.withColumn(mark, F.lit(True)), keys.columns, "left")
            .select(*rows.columns, F.coalesce(mark, F.lit(False)).alias(mark)))


def repair_table(spark: SparkSession, table: str, rows: DataFrame, repaired: dict[str, DataFrame],
                 out_dir: str) -> DataFrame:
    """Repair one table against those already ``repaired``; returns its one-row report."""
    columns = rows.columns
    checkpoint_dir(spark)
    different = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")).checkpoint()
    reasons: list[Column] = []
    judged = different
    if table != "student_vle":  # the click log has no key
        judged = _marked(judged, _clashing(different, KEY_COLUMNS[table]), "_clash")
        reasons.append(F.when(F.col("_clash"), "key_clash"))
    for check, keys in _partners(table, repaired):
        judged = _marked(judged, keys, f"_{check}")
        reasons.append(F.when(~F.col(f"_{check}"), check))
    reason = F.coalesce(*reasons, F.lit(None).cast("string")).alias("_reason")
    judged = judged.select(*columns, "_copies", reason).checkpoint()

    judged.where("_reason IS NULL").select(*columns).write.mode("overwrite").parquet(f"{out_dir}/tables/{table}.parquet")
    (judged.where("_reason IS NOT NULL").select(F.col("_reason").alias("reason"), F.to_json(F.struct(*columns)).alias("row"))
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine/table_name={table}"))
    return judged.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows_read"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeats_removed"),
        F.count_if(F.col("_reason") == "key_clash").alias("key_clashes"),
        F.count_if(F.col("_reason") != "key_clash").alias("no_partner"),
        F.count_if(F.col("_reason").isNull()).alias("rows_written"),
    ).select(F.lit(table).alias("table_name"), "*")


def repair_learning_tables(spark: SparkSession, catalog: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write repaired tables to ``out_dir`` and report what was taken out of each.

    Of equal rows one stays. Where different rows then still share a key, all
    of them are set aside, as nothing tells which one is right. So are rows
    whose course, enrolment, assessment or site is missing from the repaired
    tables. A missing registration removes nothing.

    ``out_dir/tables`` has the tables, under the names that the other jobs
    read. ``out_dir/quarantine`` has the rows set aside, as JSON with the table
    and the first reason. A rerun replaces both.
    """
    repaired: dict[str, DataFrame] = {}
    reports = []
    for table in REPAIR_ORDER:
        reports.append(repair_table(spark, table, catalog[table], repaired, out_dir))
        repaired[table] = spark.read.schema(catalog[table].schema).parquet(f"{out_dir}/tables/{table}.parquet")
    return reduce(DataFrame.unionByName, reports)
