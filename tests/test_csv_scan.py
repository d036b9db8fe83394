"""Scanning CSV files with broken records. All records are made up."""

import pytest

from learnlytics.sources.csv_scan import load_csv_files, read_broken_records
from learnlytics.sources.tables import read_table

HEADER = "id_site,activity_type,extra,code_module,code_presentation,week_from,week_to\n"
RECORDS = ('1,"say ""so"", twice",x,A,J,?,\n'
           '2," two\nlines ",,A,J,3,4\n'
           '3,quiz,x,A,J,3\n'                        # a field is missing
           '4,quiz,x,A,J,3,4,5\n'                    # one too many
           '5,"a,b\nc",x,A,J,three,4\n'              # not a number
           '99999999999999999999,quiz,x,A,J,1,2\n'   # too large
           '6,?,"",A,"",1,2\n'
           '7000000000,back\\slash,x,A,J,1,2\n')


def test_broken_records_are_kept_apart(spark, tmp_path):
    (tmp_path / "vle.csv").write_text(HEADER + RECORDS)
    out = str(tmp_path / "out")
    report = load_csv_files(spark, str(tmp_path), out, ["vle"]).collect()
    assert [tuple(r) for r in report] == [("vle", 8, 4, 2, 2, 4)]
    rows = {r["id_site"]: tuple(r)[1:] for r in read_table(spark, out, "vle").collect()}
    assert rows == {1: ("A", "J", 'say "so", twice', None, None), 2: ("A", "J", " two\nlines ", 3, 4),
                    6: ("A", None, None, 1, 2), 7000000000: ("A", "J", "back\\slash", 1, 2)}
    broken = {(r["record"], r["reason"]) for r in read_broken_records(spark, out).collect()}
    assert broken == {("3,quiz,x,A,J,3", "wrong field count"), ("4,quiz,x,A,J,3,4,5", "wrong field count"),
                      ('5,"a,b\nc",x,A,J,three,4', "bad value"), ("99999999999999999999,quiz,x,A,J,1,2", "bad value")}


def test_a_missing_column_is_an_error(spark, tmp_path):
    (tmp_path / "courses.csv").write_text("code_module,code_presentation\nA,J\n")
    with pytest.raises(ValueError, match="module_presentation_length"):
        load_csv_files(spark, str(tmp_path), str(tmp_path / "out"), ["courses"])


def test_a_file_without_records(spark, tmp_path):
    (tmp_path / "courses.csv").write_text("code_module,code_presentation,module_presentation_length\n")
    report = load_csv_files(spark, str(tmp_path), str(tmp_path / "out"), ["courses"]).collect()
    assert [tuple(r) for r in report] == [("courses", 0, 0, 0, 0, 0)]
