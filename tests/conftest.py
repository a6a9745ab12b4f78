import os
import tempfile

import duckdb
import pytest

from storeline.session import local_session

DATA = os.environ["TEST_DATA_DIR"]
TABLES = ["sales_transactions", "branches", "sales_agents", "event_messages", "branch_targets"]


@pytest.fixture(scope="session")
def spark():
    s = local_session("storeline-tests", cores=4)
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="storeline-tests-"))
    yield s


@pytest.fixture(scope="session")
def small():
    return os.path.join(DATA, "sf0.001")


@pytest.fixture(scope="session")
def mid():
    return os.path.join(DATA, "sf0.01")


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()
