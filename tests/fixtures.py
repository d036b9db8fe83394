"""Hand-sized learning tables with known answers. All rows are made up for the tests."""

from learnlytics.schemas import SCHEMAS

COURSES = [("X", "2013J", 260), ("Y", "2013J", 240), ("Z", "2013J", 200)]

STUDENT_INFO = [
    ("X", "2013J", 1, "F", "r", "e", "b1", "0-35", 0, 60, "N", "Pass"),
    ("X", "2013J", 2, "M", "r", "e", "b1", "35-55", 0, 60, "N", "Withdrawn"),
    ("X", "2013J", 3, "F", "r", "e", "b1", "55<=", 0, 60, "N", "Withdrawn"),
    ("X", "2013J", 4, "M", "r", "e", "b1", "other", 0, 60, "N", "Fail"),
    ("Y", "2013J", 1, "F", "r", "e", "b1", "0-35", 0, 60, "N", "Pass"),
]

STUDENT_VLE = [
    ("X", "2013J", 1, 10, -2, 4, None), ("X", "2013J", 1, 11, -2, 2, None),
    ("X", "2013J", 1, 10, 28, 6, None), ("X", "2013J", 1, 12, 29, 100, None),
    ("X", "2013J", 2, 10, 5, 3, None),
]

ASSESSMENTS = [("X", "2013J", 100, "TMA", 10, 20.0), ("X", "2013J", 101, "TMA", 28, 20.0),
               ("X", "2013J", 102, "Exam", None, 100.0)]

STUDENT_ASSESSMENT = [(100, 1, 9, 0, 80.0), (101, 1, 30, 0, 60.0), (102, 1, 250, 0, 100.0),
                      (100, 2, 11, 0, None)]

STUDENT_REGISTRATION = [("X", "2013J", 1, -30, None), ("X", "2013J", 2, -10, 20),
                        ("X", "2013J", 3, None, None), ("X", "2013J", 4, -5, 90)]


def hand_catalog(spark):
    rows = {"courses": COURSES, "student_info": STUDENT_INFO, "student_vle": STUDENT_VLE,
            "assessments": ASSESSMENTS, "student_assessment": STUDENT_ASSESSMENT,
            "student_registration": STUDENT_REGISTRATION, "vle": []}
    return {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}
