"""Data quality checks for the store table constraints that all other jobs rely on."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    xxhash64,
    zeroifnull,
)

from parcelworks.operators.sets import union_all
from parcelworks.sources.schemas import (
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    TABLE_SCHEMAS,
    TABLES_WITH_DUPLICATES,
)
from parcelworks.sources.tables import validate_tables, read_table


def compute_table_health(df: DataFrame, table: str) -> DataFrame:
    """Return one row counting a table's total rows, rows with nulls in required columns and conflicting primary keys."""
    is_incomplete = reduce(
        operator.or_, map(isnull, REQUIRED_COLUMNS[table]), lit(False)
    )
    counts = count("*").alias("row_count"), count_if(is_incomplete).alias(
        "incomplete_rows"
    )
    if table not in PRIMARY_KEYS:
        stats = df.agg(*counts, lit(False).alias("clash"))
    else:
        row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
        has_conflict = (
            F.min(row_hash) != F.max(row_hash)
            if table in TABLES_WITH_DUPLICATES
            else count("*") > 1
        )
        stats = df.groupBy(PRIMARY_KEYS[table]).agg(
            *counts, (isnotnull(PRIMARY_KEYS[table]) & has_conflict).alias("clash")
        )
    return stats.agg(
        lit(table).alias("table_name"),
        *(
            zeroifnull(F.sum(metric)).alias(metric)
            for metric in ("row_count", "incomplete_rows")
        ),
        count_if("clash").alias("clashing_keys"),
    )


def store_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate every table's schema and count its not-null and primary key violations."""
    validate_tables(spark, input_dir, TABLE_SCHEMAS)
    return union_all(
        compute_table_health(read_table(spark, input_dir, table), table)
        for table in TABLE_SCHEMAS
    )
