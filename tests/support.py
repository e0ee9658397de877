"""Helpers for building test tables, reading job output, and comparing results."""

import csv
import gzip
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from parcelworks.sources.schemas import TABLE_SCHEMAS


def at(text: str) -> datetime:
    """Parse a string such as ``08-21 20:00`` as a datetime in 2023."""
    return datetime.fromisoformat(f"2023-{text}")


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with a source table's schema, filling omitted columns with nulls."""
    unknown_columns = {column for row in rows for column in row} - set(
        TABLE_SCHEMAS[table_name].names
    )
    assert not unknown_columns, f"{table_name} has no column {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def append_table_file(
    base_dir: Path, table_name: str, rows: pa.Table | list[dict]
) -> None:
    """Append ``rows`` as a new Parquet part file to the source table ``table_name`` in ``base_dir``."""
    table_dir = base_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        make_arrow_table(table_name, rows) if isinstance(rows, list) else rows,
        part_path,
    )


def make_input_lines(kind: str, *lines: str, first_id: int = 1) -> list[dict]:
    return [
        dict(line_id=n, kind=kind, file_name=f"{kind}.txt", line=line)
        for n, line in enumerate(lines, first_id)
    ]


def _row_sort_key(row: tuple) -> list:
    return [
        (value is None, f"{value:.6g}" if isinstance(value, float) else repr(value))
        for value in row
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    pairs = df.select(key_col, value_col).collect()
    assert len(pairs) == len(dict(pairs)), f"{key_col} is not unique"
    return dict(pairs)


def read_parquet_rows(table_dir: Path) -> list[dict]:
    """Read a Parquet table with PyArrow to check it independently of Spark."""
    return ds.dataset(table_dir, partitioning="hive").to_table().to_pylist()


def read_csv_files(csv_dir: Path) -> list[list[list[str]]]:
    """Read the records of each CSV part file, including the header, with Python's ``csv`` module."""
    records_by_file = []
    for path in sorted(csv_dir.glob("part-*")):
        with (gzip.open if path.suffix == ".gz" else open)(
            path, "rt", newline="", encoding="utf-8"
        ) as file:
            records_by_file.append(list(csv.reader(file)))
    return records_by_file


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def measure_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle records written across all stages of ``action``, with automatic broadcast joins disabled."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the bytes read from files across all stages of ``action``."""
    return sum(stage.inputBytes() for stage in _collect_stage_metrics(spark, action))


def connect_duckdb(base_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in ``base_dir``."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = Path(base_dir) / f"{table_name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that ``df`` matches the DuckDB query's schema and rows, ignoring row order. Return the row count."""
    expected = connection.sql(sql).to_arrow_table()
    expected_dtypes = [
        (
            field.name,
            from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString(),
        )
        for field in expected.schema
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    actual_rows = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected_rows = sorted(
        zip(*(column.to_pylist() for column in expected.columns)), key=_row_sort_key
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    return len(actual_rows)
