"""Shared fixtures for the Spark session and source data."""

import os
import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import DataFrame, SparkSession

from dispense_recon.session import build_session
from dispense_recon.sources.schemas import MASTER_TABLES
from dispense_recon.sources.tables import SourceTables
from dispense_recon.streaming.live_table import LiveTable
from tests import worked_example
from tests.awkward import generate_edge_case_tables
from tests.building import write_source
from tests.feeding import StreamFeeder

# DST skips 02:00 to 03:00 on 2024-03-10 in this zone, which exposes any time zone conversion.
SESSION_TIME_ZONE = "America/New_York"
# Also non-UTC, but without a DST gap: the embedded database cannot store a nonexistent local time.
JVM_TIME_ZONE = "Asia/Kolkata"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Duser.timezone={JVM_TIME_ZONE} -Dderby.system.home={base_dir}",
        "spark.sql.session.timeZone": SESSION_TIME_ZONE,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def spark_settings(spark: SparkSession):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(settings: dict[str, str]) -> Iterator[None]:
        original_settings = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)

    return override_settings


@pytest.fixture(scope="session")
def small_sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def example(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("example"), **worked_example.TABLES)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(spark, tmp_path):
    """Return a factory for the worked example's source tables, with optional table overrides."""
    source_dirs = (tmp_path / f"source-{index}" for index in count())

    def make_tables(**overrides: list[dict]) -> SourceTables:
        return SourceTables(
            spark, write_source(next(source_dirs), **worked_example.TABLES | overrides)
        )

    return make_tables


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def feeder(spark, example, tmp_path, output):
    """Return a feeder factory whose live table's source has only the tenant and master tables."""

    def make_feeder(
        table_cls: type[LiveTable], source: str = example, **settings
    ) -> StreamFeeder:
        static_dir = tmp_path / "static"
        static_dir.mkdir(exist_ok=True)
        for name in (*MASTER_TABLES, "tenants"):
            shutil.copy(f"{source}/{name}.parquet", static_dir)
        live_table = table_cls(
            SourceTables(spark, str(static_dir)), str(output), **settings
        )
        return StreamFeeder(live_table, tmp_path / "in")

    return make_feeder


@pytest.fixture
def final_plan(capsys, spark_settings):
    """Return a function that executes a DataFrame and returns its final adaptive (AQE) plan."""

    def get_final_plan(df: DataFrame) -> str:
        with spark_settings({"spark.sql.maxMetadataStringLength": "1000"}):
            df.toArrow()
            df.explain()
        return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]

    return get_final_plan
