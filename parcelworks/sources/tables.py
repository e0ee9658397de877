"""Readers for the store tables. Each table is a Parquet file or directory at ``<input_dir>/<name>.parquet``."""

from collections.abc import Collection, Iterable, Mapping
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelworks.errors import InputError
from parcelworks.operators.partitioning import repartition_if_small
from parcelworks.sources.schemas import TABLE_SCHEMAS

# Exceptions that Spark raises when a source cannot be opened.
READ_ERRORS = (PySparkException, Py4JJavaError)
# For each declared type, the narrower types that can be upcast to it without loss.
_NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
}


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a store table with its declared schema. The table may be partitioned, for example by ``day``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(input_dir, name))


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, input_dir, name) for name in names]


def read_for_parsing(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table whose documents will all be parsed, repartitioning if needed to use every core."""
    return repartition_if_small(read_table(spark, input_dir, name))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, using Arrow so that the plan needs no Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, source_label: str, optional: Collection[str] = ()
) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to their declared types.

    Missing ``optional`` columns are filled with null. Other missing columns and type mismatches raise ``InputError``.
    """
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            if field.name not in optional:
                errors.append(f"{field.name} is missing")
        elif actual_types[field.name] not in (
            expected_type,
            *_NARROWER_TYPES.get(expected_type, ()),
        ):
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise InputError(f"{source_label}: {'; '.join(errors)}")
    field_exprs = {
        name: col(name) if name in actual_types else lit(None) for name in schema.names
    }
    return df.select(
        *(
            field_exprs[field.name].cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def validate_tables(spark: SparkSession, input_dir: str, names: Iterable[str]) -> None:
    """Raise ``InputError`` if any named table is unreadable or does not conform to its declared schema."""
    for name in names:
        try:
            df = spark.read.parquet(table_path(input_dir, name))
        except READ_ERRORS as error:
            raise InputError(f"table {name} cannot be read") from error
        conform_to_schema(df, TABLE_SCHEMAS[name], f"table {name}")
