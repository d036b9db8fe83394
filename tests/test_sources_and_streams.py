import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from learnlytics.operators import activity as A
from learnlytics.plans import stream_jobs as SJ
from learnlytics.schemas import SCHEMAS
from learnlytics.session import new_scratch_path
from learnlytics.sources import roundtrip as RT
from learnlytics.sources.csv_tables import read_csv_table
from learnlytics.sources.ingest import ingest_learning_tables, read_quarantine
from learnlytics.sources.tables import read_table
from learnlytics.streaming import click_stream as CS

from .conftest import duck_for, normalise


def _landing_files(spark, tables, parts):
    """The click log cut into ``parts`` files in landing order, in a new folder."""
    src = new_scratch_path(spark, "landing")
    vle = read_table(spark, tables, "student_vle")
    # A test-sized table: one ordered window is fine here.
    ordered = vle.withColumn("_part", F.ntile(parts).over(Window.orderBy("logged_at")))
    for p in range(1, parts + 1):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1) \
            .write.parquet(f"{src}/part{p:02d}")
    return src


def _copy_parts(src, dst, names):
    import shutil
    os.makedirs(dst, exist_ok=True)
    for n in names:
        for f in os.listdir(f"{src}/{n}"):
            if f.endswith(".parquet"):
                shutil.copy(f"{src}/{n}/{f}", f"{dst}/{n}-{f}")


def test_activity_stream_survives_a_restart(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    src = _landing_files(spark, tables, 4)
    live = new_scratch_path(spark, "live")
    table, ckpt = new_scratch_path(spark, "table"), new_scratch_path(spark, "ckpt")
    _copy_parts(src, live, ["part01", "part02"])
    CS.start_activity_features(spark, live, table, ckpt, max_files_per_trigger=1).awaitTermination()
    _copy_parts(src, live, ["part03", "part04"])
    CS.start_activity_features(spark, live, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = normalise(CS.read_activity_features(spark, table).collect())
    want = normalise(duck_for(tables).execute(A.ACTIVITY_AGGREGATES_SQL).fetchall())
    assert got == want


def test_engagement_stream_survives_a_restart(spark, data_root):
    tables = os.path.join(data_root, "odd")
    src = _landing_files(spark, tables, 3)
    live = new_scratch_path(spark, "live")
    table, ckpt = new_scratch_path(spark, "table"), new_scratch_path(spark, "ckpt")
    _copy_parts(src, live, ["part01"])
    CS.start_course_engagement(spark, live, table, ckpt, max_files_per_trigger=1).awaitTermination()
    _copy_parts(src, live, ["part02", "part03"])
    CS.start_course_engagement(spark, live, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = normalise(CS.read_course_engagement(spark, table).collect())
    want = normalise(duck_for(tables).execute(SJ.COURSE_ENGAGEMENT_STREAM_SQL).fetchall())
    assert got == want


@pytest.mark.parametrize("job, sql", [(SJ.run_activity_features_stream, A.ACTIVITY_AGGREGATES_SQL),
                                      (SJ.run_course_engagement_stream, SJ.COURSE_ENGAGEMENT_STREAM_SQL)])
def test_streams_read_one_file_or_a_folder_of_files(spark, data_root, job, sql):
    tables, folder = os.path.join(data_root, "sf0.001"), new_scratch_path(spark, "tables")
    read_table(spark, tables, "student_vle").repartition(3).write.parquet(f"{folder}/student_vle.parquet")
    want = normalise(duck_for(tables).execute(sql).fetchall())
    assert normalise(job(spark, tables).collect()) == want
    assert normalise(job(spark, folder).collect()) == want
    with pytest.raises(FileNotFoundError):
        job(spark, f"{folder}/none")


def test_ingest_quarantines_incomplete_keys_and_reruns(spark):
    raw = new_scratch_path(spark, "raw")
    # Made-up rows: one with a missing student id.
    rows = [("X", "J", 1, 10, 1, 2, None), ("X", "J", None, 10, 1, 2, None),
            ("X", "J", 1, 10, 1, 2, None)]
    spark.createDataFrame(rows, SCHEMAS["student_vle"]).write.parquet(f"{raw}/student_vle.parquet")
    out = new_scratch_path(spark, "ingested")
    for _ in range(2):
        report = ingest_learning_tables(spark, raw, out, ["student_vle"]).first()
        assert (report["rows_read"], report["rows_written"], report["rows_quarantined"]) == (3, 2, 1)
    bad = read_quarantine(spark, out).collect()
    assert len(bad) == 1 and bad[0]["table_name"] == "student_vle"
    assert bad[0]["missing_keys"] == ["id_student"]


def test_csv_roundtrip_keeps_nulls_and_precision(spark):
    df = spark.createDataFrame([("A", 1 / 3, None), ("B", 1e-17, 2.5)],
                               "k string, x double, y double")
    back = RT.csv_roundtrip(spark, df, new_scratch_path(spark, "csv"))
    assert sorted(back.collect()) == sorted(df.collect())
    assert back.schema == df.schema


def test_json_roundtrip_restores_integer_ordinals(spark):
    df = spark.createDataFrame([(0, "A-J"), (1, "B-J")], "ordinal bigint, course_id string")
    back = RT.json_roundtrip(spark, df, new_scratch_path(spark, "json"))
    assert dict(back.dtypes)["ordinal"] == "bigint"
    assert sorted(back.collect()) == sorted(df.collect())


@pytest.mark.parametrize("name", ["catalog_row_counts"])
def test_catalog_counts(spark, data_root, name):
    from learnlytics.plans import catalog_jobs as CJ
    tables = os.path.join(data_root, "odd")
    got = normalise(CJ.run_catalog_row_counts(spark, tables).collect())
    want = normalise(duck_for(tables).execute(CJ.CATALOG_ROW_COUNTS_SQL).fetchall())
    assert got == want


def test_csv_tables_read_with_declared_types(spark):
    from learnlytics.sources.csv_tables import read_csv_table
    folder = new_scratch_path(spark, "csv-tables")
    os.makedirs(folder)
    # Made-up rows in the published file layout, with the dataset's missing markers.
    with open(os.path.join(folder, "studentInfo.csv"), "w") as f:
        f.write("code_module,code_presentation,id_student,gender,region,highest_education,"
                "imd_band,age_band,num_of_prev_attempts,studied_credits,disability,final_result\n"
                "AAA,2013J,11391,M,East Anglian Region,HE Qualification,90-100%,55<=,0,240,N,Pass\n"
                "AAA,2013J,28400,F,Scotland,HE Qualification,?,35-55,0,60,N,Withdrawn\n"
                "AAA,2013J,30268,F,North Western Region,A Level,,35-55,,60.0,Y,Withdrawn\n")
    with open(os.path.join(folder, "studentAssessment.csv"), "w") as f:
        f.write("id_assessment,id_student,date_submitted,is_banked,score\n"
                "1752,11391,18,0,78\n1752,28400,22,0,?\n1752,31604,17,0,\n")
    info = {r["id_student"]: r for r in read_csv_table(spark, folder, "student_info").collect()}
    assert info[28400]["imd_band"] == "?"
    assert info[30268]["imd_band"] is None and info[30268]["num_of_prev_attempts"] is None
    assert info[30268]["studied_credits"] == 60
    scores = {r["id_student"]: r["score"]
              for r in read_csv_table(spark, folder, "student_assessment").collect()}
    assert scores == {11391: 78.0, 28400: None, 31604: None}
    vle = read_csv_table(spark, folder, "student_info")
    assert vle.schema == SCHEMAS["student_info"]


def test_csv_keeps_padding_quotes_breaks_and_nulls(spark, tmp_path):
    rows = [(" A ", 9007199254740993), ('say "so", twice', 1), ("two\nlines", 2), (None, None), ("back\\slash", 3)]
    df = spark.createDataFrame(rows, "text string, n long")
    back = RT.csv_roundtrip(spark, df, str(tmp_path / "csv")).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_long_ids_survive_reading_csv(spark, tmp_path):
    (tmp_path / "studentInfo.csv").write_text(
        "code_module,code_presentation,id_student\nX,2013J,9007199254740993\nX,2013J,12.0\n")
    ids = [r["id_student"] for r in read_csv_table(spark, str(tmp_path), "student_info").collect()]
    assert sorted(ids) == [12, 9007199254740993]

