"""Strict parsing of JSON documents against a declared schema.

``from_json`` returns partial results for truncated documents, accepts trailing garbage, and discards an entire
array if one element has the wrong type. This module instead parses each document once into a variant and extracts
fields from it, with these rules:

- Input that is not exactly one valid JSON object is malformed and has no fields.
- A missing value or type mismatch yields null without affecting sibling values.
- A number in a string field is read as a string. For duplicate keys, the last value is used.
- Valid documents are never treated as malformed. Strings of any length are supported. A document that exceeds
  variant limits, such as 1,000 levels of nesting, fails the job with an error that includes the document's key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    from_json,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

# Follows the document in a wrapper array. It parses as the second element only if there is no trailing content.
_END_SENTINEL = "end-3f9c1b7e"
# The variant types, as named by ``schema_of_variant``, accepted for numeric, string and boolean fields.
_NUMERIC_VARIANT_TYPES = "'BIGINT', 'DECIMAL', 'DOUBLE'"
_ACCEPTED_VARIANT_TYPES = {
    "string": f"'STRING', {_NUMERIC_VARIANT_TYPES}",
    "boolean": "'BOOLEAN'",
}

# The variant parser rejects strings of 20 million UTF-16 code units, so a very long string is rewritten as an object
# with an array of chunks under _STRING_CHUNKS_KEY. The total chunk capacity exceeds the 128 MB variant size limit.
_STRING_CHUNKS_KEY = "pieces_3f9c1b7e"
_PIECE_CHARS, _MAX_PIECES = 9_000_000, 15
_JSON_CHAR_PATTERN = r'(?:[^"\\]|\\u[dD][89abAB]..\\u....|\\u....|\\.)'
_STRING_CHUNK_PATTERN = f"{_JSON_CHAR_PATTERN}{{0,{_PIECE_CHARS}}}+"
_LONG_STRING_PATTERN = (
    rf'\G((?:[^"]++|"{_STRING_CHUNK_PATTERN}")*+)"'
    + f"({_STRING_CHUNK_PATTERN})" * _MAX_PIECES
    + '"'
)
_CHUNKED_STRING_REPLACEMENT = (
    f'$1{{"{_STRING_CHUNKS_KEY}":['
    + ",".join(f'"${group + 2}"' for group in range(_MAX_PIECES))
    + "]}"
)
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# Documents shorter than this cannot hit any variant parser limit.
_MIN_OVER_LIMIT_LENGTH = 1000
_STRICT_UNLIMITED_JSON_OPTIONS = {
    **dict.fromkeys(("allowSingleQuotes", "allowNonNumericNumbers"), "false"),
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}


def _variant_leaf_schema(data_type: DataType) -> str:
    """Return the DDL for ``data_type`` with every leaf type replaced by variant."""
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'{field.name}: {_variant_leaf_schema(field.dataType)}' for field in data_type)}>"
    return (
        f"array<{_variant_leaf_schema(data_type.elementType)}>"
        if isinstance(data_type, ArrayType)
        else "variant"
    )


def _cast_variant_leaves(expr: str, data_type: DataType) -> str:
    """Build SQL to type-check and cast each variant leaf. A plain cast coerces objects to strings and true to 1."""
    if isinstance(data_type, StructType):
        fields_sql = ", ".join(
            f"'{field.name}', {_cast_variant_leaves(f'{expr}.{field.name}', field.dataType)}"
            for field in data_type
        )
        return f"if({expr} is null, null, named_struct({fields_sql}))"
    if isinstance(data_type, ArrayType):
        return f"transform({expr}, _element -> {_cast_variant_leaves('_element', data_type.elementType)})"
    ddl = data_type.simpleString()
    variant_type = f"substring_index(schema_of_variant({expr}), '(', 1)"
    joined_chunks = f"array_join(try_variant_get({expr}, '$.{_STRING_CHUNKS_KEY}', 'array<string>'), '')"
    fallback = joined_chunks if ddl == "string" else "null"
    return f"if({variant_type} in ({_ACCEPTED_VARIANT_TYPES.get(ddl, _NUMERIC_VARIANT_TYPES)}), try_cast({expr} as {ddl}), {fallback})"


@dataclass(frozen=True)
class JsonNode:
    """A JSON path into a variant column, together with its declared type.

    Expressions are built as SQL strings because a document has dozens of fields, and building each one from
    ``Column`` objects would take longer than running a small job.
    """

    variant: str
    declared: DataType
    path: str = "$"

    def __getitem__(self, key: str | int) -> JsonNode:
        """Return the node at an array index or dotted field path. Fields not in the schema raise an error."""
        if isinstance(key, int):
            return replace(
                self, declared=self.declared.elementType, path=f"{self.path}[{key}]"
            )
        data_type = self.declared
        for name in key.split("."):
            data_type = data_type[name].dataType
        return replace(self, declared=data_type, path=f"{self.path}.{key}")

    def _as(self, ddl: str) -> str:
        return f"try_variant_get({self.variant}, '{self.path}', '{ddl}')"

    def read(self) -> Column:
        """Return the value cast to its declared type."""
        return F.expr(
            _cast_variant_leaves(
                self._as(_variant_leaf_schema(self.declared)), self.declared
            )
        )

    def each(self, field: str) -> Column:
        """Extract ``field`` from every array element, preserving order."""
        field_type = element_type = self[0][field].declared
        for name in reversed(field.split(".")):
            element_type = StructType().add(name, element_type)
        return F.expr(
            _cast_variant_leaves(
                f"{self._as(_variant_leaf_schema(ArrayType(element_type)))}.{field}",
                ArrayType(field_type),
            )
        )

    def exists(self) -> Column:
        """Check whether the key exists, even if its value is null."""
        return F.expr(f"{self._as('variant')} is not null")

    def is_object(self) -> Column:
        return F.expr(f"{self._as('struct<>')} is not null")

    def has_keys(self) -> Column:
        """Check whether the value is an object with at least one key, including keys not in the schema."""
        return F.expr(f"(size({self._as('map<string, struct<>>')}) > 0) is true")

    def elements(self) -> Column:
        """Return the array elements as variants, or null if the value is not an array."""
        return F.expr(self._as("array<variant>"))

    def element(self, variant_col: str) -> JsonNode:
        """Return a node with the declared element type for a column containing one item of ``elements()``."""
        return JsonNode(variant_col, self.declared.elementType)


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that downstream filters do not recompute it.

    Spark pushes filters through a projection by inlining the projected expression, but cannot do so for a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def _leaf_fields(data_type: DataType, name: str = "") -> Iterator[tuple[str, DataType]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _leaf_fields(field.dataType, field.name)
    elif isinstance(data_type, ArrayType):
        yield from _leaf_fields(data_type.elementType, name)
    else:
        yield name, data_type


def _quote_numeric_text_fields(json_col: str, schema: StructType) -> Column:
    """Quote numbers that follow a string field's key, since variant parsing would normalize 1.10 to 1.1."""
    non_string_names = {
        name for name, data_type in _leaf_fields(schema) if data_type != StringType()
    }
    name_pattern = "|".join(
        sorted({name for name, _ in _leaf_fields(schema)} - non_string_names)
    )
    return (
        regexp_replace(
            json_col,
            rf'("(?:{name_pattern})"\s*+:[\s\[]*+)({_JSON_NUMBER_PATTERN})',
            '$1"$2"',
        )
        if name_pattern
        else col(json_col)
    )


def _parse_wrapped(json_col: str, schema: StructType, key: str) -> Column:
    """Parse ``[document, sentinel]`` as a variant. Only documents the variant parser rejects are parsed again."""
    wrapped_json = concat(
        lit("["),
        _quote_numeric_text_fields(json_col, schema),
        lit(f',"{_END_SENTINEL}"]'),
    )
    byte_length = octet_length(json_col)
    chunked_json = regexp_replace(
        wrapped_json, _LONG_STRING_PATTERN, _CHUNKED_STRING_REPLACEMENT
    )
    validation_json = concat(
        lit('{"skipped":'), wrapped_json, lit(f',"last":"{_END_SENTINEL}"}}')
    )
    is_valid = (
        from_json(validation_json, "last string", _STRICT_UNLIMITED_JSON_OPTIONS)[
            "last"
        ]
        == _END_SENTINEL
    )
    error_message = format_string(
        f"the {json_col} with {key} %.200s is valid JSON, but too deep or too large to read",
        key,
    )
    return coalesce(
        try_parse_json(
            when(byte_length > _PIECE_CHARS, chunked_json).otherwise(wrapped_json)
        ),
        when(
            (byte_length > _MIN_OVER_LIMIT_LENGTH)
            & col(json_col).rlike(r"\A\s*\{")
            & is_valid,
            raise_error(error_message),
        ),
    )


def parse_documents(
    df: DataFrame, json_col: str, schema: StructType
) -> tuple[DataFrame, JsonNode]:
    """Parse ``json_col`` and return the parsed DataFrame and the root node for selecting document fields."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped_df = df.withColumn(
        "_wrapped", _parse_wrapped(json_col, schema, key=df.columns[0])
    )
    has_sentinel = try_variant_get("_wrapped", "$[1]", "string") == _END_SENTINEL
    valid_document = when(
        has_sentinel & JsonNode("_wrapped", schema, "$[0]").is_object(), col("_wrapped")
    )
    return with_column_no_pushdown(wrapped_df, "_document", valid_document), JsonNode(
        "_document", schema, "$[0]"
    )


def with_nested_column(parsed_df: DataFrame, name: str, node: JsonNode) -> DataFrame:
    """Add a nested value as a column of its declared type. Unlike ``read``, this traverses the document only once."""
    raw_value = try_variant_get(
        node.variant, node.path, _variant_leaf_schema(node.declared)
    )
    return parsed_df.withColumn(name, raw_value).withColumn(
        name, F.expr(_cast_variant_leaves(name, node.declared))
    )
