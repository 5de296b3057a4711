"""Shared fixtures: a session-scoped SparkSession, input extracts, warehouses and topics."""

import os
import shutil
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.shop import PRODUCT_ROWS, SESSION_ROWS, USER_ROWS
from tests.support import (
    EXTRACT_KINDS,
    create_df,
    planned_as_large,
    configure_planner,
    write_extract,
)
from tradehall.schemas import PRODUCTS, SESSIONS, USERS
from tradehall.session import build_session, build_local_config
from tradehall.sources.topic import Topic
from tradehall.sources.warehouse import Warehouse

TEST_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            **build_local_config(4),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{TEST_JVM_OPTIONS} -Dderby.system.home={base_dir}",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.log.level": "FATAL",
            # Fail the test on codegen compile errors instead of silently falling back to slower execution.
            "spark.sql.codegen.fallback": "false",
            # Use a zone with daylight saving time: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with planned_as_large(spark):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=EXTRACT_KINDS)
def data_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Yield the directory of each extract kind, with the planner configured to match."""
    with configure_planner(spark, request.param):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(
        spark, f"db_{uuid.uuid4().hex}", str(tmp_path / "warehouse" / "tables")
    )


@pytest.fixture
def topic(spark: SparkSession, tmp_path) -> Topic:
    return Topic(
        Warehouse(spark, f"topics_{uuid.uuid4().hex}", str(tmp_path / "topics"))
    )


@pytest.fixture(scope="session")
def shop_template(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    template = Warehouse(spark, "shop", str(tmp_path_factory.mktemp("shop")))
    for table, records in (
        (USERS, USER_ROWS),
        (SESSIONS, SESSION_ROWS),
        (PRODUCTS, PRODUCT_ROWS),
    ):
        template.append(table, create_df(spark, table, records))
    return template.location


@pytest.fixture
def shop(spark: SparkSession, shop_template: str, warehouse: Warehouse) -> Warehouse:
    """Return a per-test warehouse seeded with the hand-written users, sessions and products."""
    for table in (USERS, SESSIONS, PRODUCTS):
        warehouse.create(table)
    shutil.copytree(shop_template, warehouse.location, dirs_exist_ok=True)
    for table in (SESSIONS, PRODUCTS):
        spark.catalog.recoverPartitions(warehouse.name(table))
    return warehouse
