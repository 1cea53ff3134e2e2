import os

import duckdb
import pytest

from kestrel.session import local_session

TABLES = ["claim_train", "claim_test", "campaign_calls", "students", "wholesale_spend", "drive_steps", "trial_log"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="kestrel-tests")


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_sf(sf_dir):
    return duck(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck(odd_dir)
