"""Test session: a local Spark session with a scratch lake root and checkpoint folder."""

from __future__ import annotations

import pytest

from cinelake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    lake = tmp_path_factory.mktemp("lake")
    warehouse = tmp_path_factory.mktemp("warehouse")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "cinelake.lake.root": str(lake),
        "spark.sql.warehouse.dir": str(warehouse),
    }
    session = build_session("local[*]", app_name="cinelake-tests", conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture
def scratch(tmp_path):
    """A fresh folder for one test's files."""
    return str(tmp_path)
