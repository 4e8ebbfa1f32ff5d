import os
import tempfile

import duckdb
import pytest

from retailflow.session import build_session
from retailflow.sources.schemas import TABLE_SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="retailflow-test-")
    session = build_session(master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="retailflow-out-")


def duck_for(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_SCHEMAS:
        file = os.path.join(path, f"{name}.parquet")
        if os.path.exists(file):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file}')")
    return con


@pytest.fixture(scope="session")
def sf01():
    return folder("sf0.01")


@pytest.fixture(scope="session")
def duck01(sf01):
    return duck_for(sf01)
