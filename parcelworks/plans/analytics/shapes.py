"""Profile the fields and types in JSON documents to detect schema drift before it affects reports."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.session import register_pickle_by_value
from parcelworks.sources.tables import read_for_parsing

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _extract_path_types(body: str, decoder: json.JSONDecoder) -> list[tuple[str, type]]:
    """Return the path and type of every value below the root, or an empty list if ``body`` is not a JSON object."""
    try:
        root = decoder.decode(body) if body.lstrip().startswith("{") else {}
    except ValueError:
        return []
    except RecursionError:
        raise ValueError(
            f"the document that begins {body[:200]!r} is nested too deeply to profile"
        ) from None
    path_types, stack = [], list(root.items())
    while stack:
        path, value = stack.pop()
        path_types.append((path, type(value)))
        if type(value) is dict:
            stack += [(f"{path}.{key}", member) for key, member in value.items()]
        elif type(value) is list:
            stack += [(f"{path}[]", element) for element in value]
    return path_types


def _count_path_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_json_constant)
    for batch in batches:
        document_counts, value_counts = Counter(), Counter()
        for body in batch.column(0).to_pylist():
            path_types = _extract_path_types(body, decoder)
            value_counts.update(path_types)
            document_counts.update(set(path_types))
        if value_counts:
            yield pa.record_batch(
                {
                    "path": [
                        path.encode(errors="replace").decode()
                        for path, _ in value_counts
                    ],
                    "json_type": [
                        _JSON_TYPES[value_type] for _, value_type in value_counts
                    ],
                    "documents": [
                        document_counts[path_type] for path_type in value_counts
                    ],
                    "occurrences": list(value_counts.values()),
                }
            )


def profile_paths(df: DataFrame, json_column: str) -> DataFrame:
    """Count documents and values for each path and JSON type in ``json_column``.

    Parsing runs in Python because no Spark built-in traverses JSON of arbitrary depth. Each Arrow batch is
    pre-aggregated to one row per path and type.
    """
    register_pickle_by_value(__name__)
    partial_counts = (
        df.select(json_column)
        .dropna()
        .mapInArrow(
            _count_path_types,
            "path string, json_type string, documents long, occurrences long",
        )
    )
    return partial_counts.groupBy("path", "json_type").agg(
        F.sum("documents").alias("document_count"),
        F.sum("occurrences").alias("value_count"),
    )


def document_path_profile(
    spark: SparkSession,
    input_dir: str,
    *,
    table: str = "track_documents",
    column: str = "body",
) -> DataFrame:
    """Profile the fields and types in a JSON column, by default the tracking service's documents."""
    return profile_paths(read_for_parsing(spark, input_dir, table), column)
