"""Makes a deliberately corrupted copy of the sample tables. The damage is made up for the tests.

Only what the stores guarantee is kept: keys stay unique, required columns stay filled, and rows with the same event id
stay copies of each other.
"""

from pathlib import Path

from parcelworks.sources.schemas import (
    REQUIRED_COLUMNS,
    TABLE_SCHEMAS,
    TIMESTAMP_NTZ,
    TABLES_WITH_DUPLICATES,
)
from tests.support import connect_duckdb

# The column to skew in each table. A third of the rows are assigned a single hot key.
SKEWED_COLUMNS = {
    "tracking_events": "sr_id",
    "status_history": "shipment_id",
    "route_events": "tracking_id",
    "creation_failures": "tracking_id",
    "outbound_messages": "group_id",
}


def _build_dirty_column_sql(table: str, column: str) -> str:
    expr = column
    if TABLE_SCHEMAS[table][column].dataType == TIMESTAMP_NTZ:
        expr = f"{expr} + to_microseconds(if(hash(t, '{column}') % 5 = 0, (hash(t) % 1000000)::BIGINT, 0))"
    if SKEWED_COLUMNS.get(table) == column:
        hot_key_query = f"SELECT {column} FROM {table} GROUP BY 1 ORDER BY count({column}) DESC, 1 LIMIT 1"
        expr = f"if(hash(t) % 3 = 0, ({hot_key_query}), {expr})"
    if column not in REQUIRED_COLUMNS[table]:
        expr = f"if(hash(t, '{column}') % 23 = 0, NULL, {expr})"
    return f"{expr} AS {column}"


def write_dirty_copy(source_dir: Path, target_dir: Path) -> None:
    connection = connect_duckdb(source_dir)
    for name, schema in TABLE_SCHEMAS.items():
        query = f"SELECT {', '.join(_build_dirty_column_sql(name, column) for column in schema.names)} FROM {name} t"
        if name in TABLES_WITH_DUPLICATES:
            query = f"{query} UNION ALL {query} WHERE hash(t) % 11 = 0"
        connection.sql(query).write_parquet(str(target_dir / f"{name}.parquet"))
