"""Shared fixtures for the Spark session and source data directories."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ordermart import LiveStar, Staging, StoredStar, build_session, build_warehouse
from tests import shops
from tests.support import require_supplied_data_dir, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # DST transitions in this zone used to skip midnight, exposing time zone dependencies.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    root = tmp_path_factory.mktemp("shops")
    return {
        "small": write_tables(root / "small", shops.build_small_shop()),
        "messy": write_tables(root / "messy", shops.build_messy_shop(seed=1)),
        "empty": write_tables(root / "empty", {}),
    }


@pytest.fixture(scope="session", params=["supplied", "messy"])
def data_dir(request, folders) -> str:
    return (
        require_supplied_data_dir("sf0.01")
        if request.param == "supplied"
        else folders[request.param]
    )


@pytest.fixture(scope="session")
def small(spark, folders) -> Staging:
    return Staging.open(spark, folders["small"])


@pytest.fixture(scope="session")
def small_warehouse(small, tmp_path_factory):
    return build_warehouse(small, str(tmp_path_factory.mktemp("warehouse"))).or_raise()


@pytest.fixture(params=["live", "stored"])
def small_star(request, small):
    if request.param == "live":
        return LiveStar(small)
    return StoredStar(request.getfixturevalue("small_warehouse"))


@pytest.fixture
def dest(tmp_path) -> str:
    return str(tmp_path / "dest")
