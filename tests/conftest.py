import os

import duckdb
import pytest

from learnlytics.session import build_session

TABLES = ["courses", "vle", "assessments", "student_info", "student_registration",
          "student_assessment", "student_vle", "embeddings"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("learnlytics-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir":
                                   str(tmp_path_factory.mktemp("checkpoints"))})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(rows, digits: int = 6):
    def norm(x):
        if isinstance(x, float):
            return round(x, digits)
        if isinstance(x, (list, tuple)):
            return tuple(norm(y) for y in x)
        if hasattr(x, "tzinfo") and x.tzinfo is not None:
            return x.replace(tzinfo=None)
        return x
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))
