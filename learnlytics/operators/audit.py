"""Faults in the learning tables that silently multiply or drop rows in later joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import CK, EK, KEY_COLUMNS, TABLE_NAMES

#: (table, check, table that should hold the partner, shared columns).
PARTNERS = [
    ("vle", "no_course", "courses", CK),
    ("assessments", "no_course", "courses", CK),
    ("student_info", "no_course", "courses", CK),
    ("student_registration", "no_course", "courses", CK),
    ("student_vle", "no_course", "courses", CK),
    ("student_registration", "no_enrolment", "student_info", EK),
    ("student_vle", "no_enrolment", "student_info", EK),
    ("student_info", "no_registration", "student_registration", EK),
    ("student_assessment", "no_assessment", "assessments", ["id_assessment"]),
    ("student_vle", "no_site", "vle", ["id_site"]),
]


def _result(table: str, check: str, groups: DataFrame, failed) -> DataFrame:
    """One report row from ``groups``, which has the number of rows of each group as ``n``."""
    return groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("checked"),
                      F.coalesce(F.sum(failed), F.lit(0)).alias("failed")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
        F.col("checked").alias("rows_checked"), F.col("failed").alias("rows_failed"))


def _sizes(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))


def _without_partner(table: str, check: str, groups: DataFrame, partners: DataFrame,
                     key: list[str]) -> DataFrame:
    known = partners.select(*key).distinct().withColumn("known", F.lit(True))
    return _result(table, check, groups.join(known, key, "left"),
                   F.when(F.col("known").isNull(), F.col("n")))


def audit_learning_tables(catalog: dict[str, DataFrame]) -> DataFrame:
    """Rows that fail each check: ``table_name, check_name, rows_checked, rows_failed``.

    * ``repeated_row``: rows beyond the first of each group of equal rows; nulls are equal.
    * ``repeated_key``: rows beyond the first with the same key. The click log has no key.
    * ``no_course``, ``no_enrolment``, ``no_registration``, ``no_assessment``, ``no_site``:
      rows whose partner is missing. A submission belongs to the course of its assessment.

    A key with a null equals no other key. Each table is reduced to the number of
    rows per key before it is joined, so a hot key is one row there.
    """
    parts = [_result(t, "repeated_row", _sizes(catalog[t], catalog[t].columns), F.col("n") - 1)
             for t in TABLE_NAMES]
    for table in TABLE_NAMES:
        if table != "student_vle":
            key = KEY_COLUMNS[table]
            whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
            parts.append(_result(table, "repeated_key", _sizes(catalog[table], key),
                                 F.when(whole, F.col("n") - 1)))
    # The checks of a table share one grouping, whose shuffle Spark then reuses.
    used = {t: list(dict.fromkeys(c for table, _, _, key in PARTNERS if table == t for c in key))
            for t, *_ in PARTNERS}
    used["student_assessment"] = KEY_COLUMNS["student_assessment"]
    groups = {t: _sizes(catalog[t], columns) for t, columns in used.items()}
    parts += [_without_partner(t, check, groups[t], catalog[other], key) for t, check, other, key in PARTNERS]
    pair = KEY_COLUMNS["student_assessment"]
    enrolled = (groups["student_assessment"].select(*pair)
                .join(catalog["assessments"].select("id_assessment", *CK).distinct(), "id_assessment")
                .join(catalog["student_info"].select(*EK), EK, "left_semi"))
    parts.append(_without_partner("student_assessment", "no_enrolment", groups["student_assessment"],
                                  enrolled, pair))
    return reduce(DataFrame.unionByName, parts)


def _audit_sql() -> str:
    numbers = {"assessments": "weight", "student_assessment": "score"}

    def rows(table: str) -> str:
        c = numbers.get(table)
        return f"SELECT * REPLACE (CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}) FROM {table}" if c \
            else f"SELECT * FROM {table}"

    def line(table: str, check: str, failed: str) -> str:
        return f"SELECT '{table}' AS table_name, '{check}' AS check_name, " \
               f"(SELECT count(*) FROM {table})::BIGINT AS rows_checked, ({failed})::BIGINT AS rows_failed"

    parts = [line(t, "repeated_row", f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM "
                                     f"(SELECT DISTINCT * FROM ({rows(t)}) a) b)") for t in TABLE_NAMES]
    for t in TABLE_NAMES:
        if t != "student_vle":
            whole = " AND ".join(f"{c} IS NOT NULL" for c in KEY_COLUMNS[t])
            parts.append(line(t, "repeated_key", f"SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM {t} "
                                                 f"WHERE {whole} GROUP BY {', '.join(KEY_COLUMNS[t])}) a"))
    for t, check, other, key in PARTNERS:
        same = " AND ".join(f"o.{c} = t.{c}" for c in key)
        parts.append(line(t, check, f"SELECT count(*) FROM {t} t WHERE NOT EXISTS (SELECT 1 FROM {other} o WHERE {same})"))
    parts.append(line("student_assessment", "no_enrolment", """
        SELECT count(*) FROM student_assessment t WHERE NOT EXISTS (
            SELECT 1 FROM (SELECT a.id_assessment, i.id_student FROM assessments a
                           JOIN student_info i USING (code_module, code_presentation)) o
            WHERE o.id_assessment = t.id_assessment AND o.id_student = t.id_student)"""))
    return "\nUNION ALL\n".join(parts)


AUDIT_LEARNING_TABLES_SQL = _audit_sql()
