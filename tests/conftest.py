"""Fixtures for the shared Spark session and for exercising large-data code paths with small inputs."""

from __future__ import annotations

import pytest

from scorebox.operators import ordering
from scorebox.session import build_session, settings

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable automatic broadcast joins and partition coalescing, and lower the small-group threshold."""
    monkeypatch.setattr(ordering, "SMALL_GROUP", 7)
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_data_conf):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test once with the default settings and once with :func:`as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
