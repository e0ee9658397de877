"""Build JSON payloads and request IDs for outgoing commands."""

import string
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    left,
    lit,
    named_struct,
    right,
    sha2,
    substring,
    to_json,
    translate,
)


def _template_to_column(template: Any) -> Column:
    if isinstance(template, Mapping):
        return named_struct(
            *(_template_to_column(item) for entry in template.items() for item in entry)
        )
    if isinstance(template, list):
        return array(*map(_template_to_column, template))
    return lit(template)


def build_json_body(template: Mapping[str, Any]) -> Column:
    """Serialize nested dicts and lists of columns and literals to compact JSON, preserving key order and nulls."""
    return to_json(_template_to_column(template), {"ignoreNullFields": "false"})


def payload_digest(*parts: Column | str) -> Column:
    """Return a deterministic 32-character hex digest of ``parts``, which are columns or string literals.

    The parts are hashed as a JSON array so that delimiters inside values cannot cause collisions.
    """
    json_array = to_json(array(*(lit(part).cast("string") for part in parts)))
    return substring(sha2(json_array, 256), 1, 32)


def deterministic_request_id(suffix_length: int, *parts: Column | str) -> Column:
    """Build an ID that is stable across reruns and ends in ``suffix_length`` ASCII letters, as the services require."""
    digest = payload_digest(*parts)
    suffix = translate(right(digest, lit(suffix_length)), string.digits, "ghijklmnop")
    return concat(left(digest, lit(32 - suffix_length)), lit("-"), suffix)
