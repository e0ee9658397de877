"""Helpers for building column expressions and sort keys."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    struct,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def sort_key(*cols: ColumnOrName) -> Column:
    """Build a composite sort key that orders by ``cols``, ascending with nulls first."""
    return struct(
        *(column(col).alias(f"part_{index}") for index, col in enumerate(cols))
    )


def nulls_last(*cols: ColumnOrName) -> list[Column]:
    """Return sort expressions that order by ``cols``, each ascending with nulls last."""
    return [expr for col in cols for expr in (column(col).isNull(), column(col))]


def row_hash(df: DataFrame) -> Column:
    """Hash all columns that Spark can hash, for deterministic partitioning."""
    return F.hash(
        *(
            name
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
    )


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first rule whose condition is true."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def look_up(key: ColumnOrName, mapping: Mapping[str, Any]) -> Column:
    """Look up ``key`` in a small mapping of literals, returning null if it is missing."""
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(map_col, column(key))
