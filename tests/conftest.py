import os
import tempfile

import pytest

from adtrail.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]
RAW_FEEDS = ("impressions", "cookie_proxy", "ttd_match", "device_match", "member_proxy",
             "purchases")
LATER_IDENTITY_FEEDS = ("cookie_proxy_next", "ttd_match_next", "device_match_next", "member_proxy_next")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="adtrail-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adtrail-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def all_tasks(spark):
    """Small shuffles keep all their tasks, so a test can see how rows are spread."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="adtrail-test-")


def data_folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duckdb_over(folder: str):
    import duckdb
    con = duckdb.connect()
    for t in RAW_FEEDS + LATER_IDENTITY_FEEDS:
        con.sql(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return con


def normalize(rows):
    """Rows as sorted tuples of comparable values."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 6)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)
