from __future__ import annotations

import os
from pathlib import Path
from uuid import uuid4

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrameWriter

from clickwake.plans import matching, ordered
from clickwake.queries.workspace import DATABASE_CONF_KEY, WORKSPACE_CONF_KEY, Workspace
from clickwake.session import build_session
from clickwake.tables import Database, JdbcTable, ParquetTable
from tests import awkward_shop
from tests.support import get_executed_plan

settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "clickwake tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} -XX:TieredStopAtLevel=1",
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.maxMetadataStringLength": 2000,
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            # This zone has a DST transition in the month of the test data, which must not affect any result.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to test on the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_shop.write(tmp_path_factory.mktemp("awkward"), awkward_shop.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_shop.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward_shop.tables(), [])
    )


@pytest.fixture
def as_if_large(monkeypatch):
    """Disable small-input optimizations so that tests exercise the plans for large inputs."""
    monkeypatch.setattr(ordered, "FEW_ROWS", 0)
    monkeypatch.setattr(matching, "SMALL_TABLE_BYTES", 0)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def database() -> Database:
    """Return a fresh in-memory database using the Derby engine bundled with Spark."""
    return Database(f"jdbc:derby:memory:{uuid4().hex};create=true")


@pytest.fixture
def configure(spark):
    """Yield a function that sets a Spark config value for the duration of the test."""
    modified_keys = set()

    def set_conf(key: str, value: object) -> None:
        modified_keys.add(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in modified_keys:
        spark.conf.unset(key)


@pytest.fixture
def session_with_database(spark, database, configure):
    configure(f"{DATABASE_CONF_KEY}.url", database.url)
    return spark


@pytest.fixture
def workspace(spark, tmp_path, configure) -> Workspace:
    """Return the workspace shared by all queries in a test."""
    configure(WORKSPACE_CONF_KEY, tmp_path / "workspace")
    return Workspace(spark)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during a test, including in micro-batches."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture(params=["parquet", "database"])
def new_table(request, spark, tmp_path, database):
    """Return a factory for empty tables, parametrized over the storage backends."""

    def create_table(columns: str, key=(), **options):
        name = f"t{uuid4().hex[:8]}"
        if request.param == "parquet":
            table = ParquetTable(
                spark, name, columns, str(tmp_path / name), key, **options
            )
        else:
            table = JdbcTable(spark, name, columns, database, key=key, **options)
        table.create()
        return table

    return create_table


@pytest.fixture
def without_coalescing(configure):
    """Disable AQE partition coalescing so that small shuffles stay partitioned like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
