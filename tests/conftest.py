import os
from pathlib import Path

import pytest

from parcelworks.session import build_session
from parcelworks.sources.schemas import TABLE_SCHEMAS
from tests.dirt import write_dirty_copy
from tests.support import append_table_file, make_arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "parcelworks tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Shuffle row counts need every stage. Above this limit, Spark evicts skipped stages, even recent ones.
            "spark.ui.retainedStages": "1000000",
            # A time zone with DST and a half-hour offset exposes unintended time zone dependencies.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            # Hundreds of tiny jobs finish sooner without the JVM's optimizing compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_dir(data_dir, tmp_path_factory) -> str:
    """Return a directory of sample tables with injected nulls, duplicates, key skew and fractional seconds."""
    target_dir = tmp_path_factory.mktemp("dirty")
    write_dirty_copy(data_dir / "sf0.01", target_dir)
    return str(target_dir)


@pytest.fixture
def table(spark):
    """Return a factory that builds an in-memory DataFrame for a source table from dicts."""
    return lambda name, *rows: spark.createDataFrame(
        make_arrow_table(name, list(rows)), TABLE_SCHEMAS[name]
    )


@pytest.fixture
def store(tmp_path_factory):
    """Return a factory that writes rows to a new input directory. Unspecified tables are written empty."""

    def write_tables(**rows_by_table: list[dict]) -> str:
        input_dir = tmp_path_factory.mktemp("store")
        for name in TABLE_SCHEMAS | rows_by_table:
            append_table_file(input_dir, name, rows_by_table.get(name, []))
        return str(input_dir)

    return write_tables


@pytest.fixture
def out(tmp_path) -> Path:
    """Return the path of an output directory that does not exist yet."""
    return tmp_path / "out"
