import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_dir(sf: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    from tempora.session import local_session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = local_session(cores=8, shuffle_partitions=8, app="tempora-tests", checkpoint_dir=scratch)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def duck():
    """DuckDB connection with every table of the sf0.01 folder registered as a view."""
    import duckdb

    con = duckdb.connect()
    base = data_dir("sf0.01")
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base}/{f}')")
    return con
