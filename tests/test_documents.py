"""Strict reading of JSON. The broken documents here are made up for the tests."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, repeat
from pyspark.sql.types import ArrayType, DecimalType

from parcelworks.functions.documents import parse_documents, with_nested_column
from parcelworks.plans.analytics.shapes import profile_paths
from parcelworks.sources.schemas import BOOLEAN, STRING, build_struct
from tests.support import get_executed_plan, collect_sorted_rows

SCHEMA = build_struct(
    name=STRING,
    ok=BOOLEAN,
    box=build_struct(cost=DecimalType(18, 2)),
    items=ArrayType(build_struct(kind=STRING)),
)
MALFORMED_DOCUMENTS = [
    None,
    "",
    " ",
    "null",
    '"text"',
    '[{"name":"a"}]',
    '{"name":"a"',
    '{"name":"a"} trailing',
    '{"name":"a"}{"name":"b"}',
    '{"name":"a"},{"name":"b"}',
    '{"name":"a"}]',
    '{"name":"a",}',
    "{'name':'a'}",
    '{"name":"a","other":NaN}',
    "<html>error</html>",
]


@pytest.fixture
def read(table):
    """Return a helper that evaluates an expression on each JSON document."""

    def extract_values(bodies: list, build_expr) -> list:
        parsed_df, root = parse_documents(
            table("track_documents", *(dict(body=body) for body in bodies)),
            "body",
            SCHEMA,
        )
        values_by_body = dict(parsed_df.select("body", build_expr(root)).collect())
        return [values_by_body[body] for body in bodies]

    return extract_values


def test_malformed_documents_have_no_fields(read):
    assert set(read(MALFORMED_DOCUMENTS, lambda root: root["name"].read())) == {None}
    assert set(read(MALFORMED_DOCUMENTS, lambda root: root.is_object())) == {False}
    assert read(["{}", ' {\n"name": "a"}\n'], lambda root: root.is_object()) == [
        True,
        True,
    ]


@pytest.mark.parametrize(
    "field, template, cases",
    [
        (
            "name",
            '{"name":%s}',
            {
                '"a"': "a",
                '""': "",
                '"true"': "true",
                "560001": "560001",
                '"a","name":"b"': "b",
            },
        ),
        ("name", '{"name":%s}', dict.fromkeys(["null", "true", '{"a":1}', '["a"]'])),
        ("ok", '{"ok":%s}', {"true": True, "false": False, '"true"': None, "1": None}),
        (
            "box.cost",
            '{"box":{"cost":%s}}',
            {
                "9007199254740993.01": Decimal("9007199254740993.01"),
                "1e2": Decimal(100),
            },
        ),
        (
            "box.cost",
            '{"box":%s}',
            dict.fromkeys(
                ['{"cost":"1"}', '{"cost":true}', '{"cost":1e30}', "[]", "5"]
            ),
        ),
    ],
)
def test_read_enforces_schema_types(read, field, template, cases):
    assert read(
        [template % text for text in cases], lambda root: root[field].read()
    ) == list(cases.values())


def test_invalid_array_element_does_not_affect_other_values(read):
    bodies = [
        '{"items":[{"kind":"a"},7,null,{},{"kind":"b"}],"name":"n"}',
        '{"items":[]}',
        '{"items":{"kind":"a"}}',
    ]
    assert read(bodies, lambda root: root["items"].each("kind")) == [
        ["a", None, None, None, "b"],
        [],
        None,
    ]
    assert read(bodies, lambda root: root["items"][0]["kind"].read()) == [
        "a",
        None,
        None,
    ]
    assert read(bodies[:1], lambda root: root["name"].read()) == ["n"]


def test_detects_key_presence(read):
    bodies = [
        "{}",
        '{"box":null}',
        '{"box":{}}',
        '{"box":{"undeclared":null}}',
        '{"box":[1]}',
    ]
    assert read(bodies, lambda root: root["box"].exists()) == [
        False,
        True,
        True,
        True,
        True,
    ]
    assert read(bodies, lambda root: root["box"].has_keys()) == [
        False,
        False,
        False,
        True,
        False,
    ]


def test_with_nested_column_enforces_schema_types(table):
    docs_df = table(
        "track_documents",
        dict(
            body='{"name":{"a":1},"ok":true,"box":3,"items":[{"kind":5},"x"],"more":1}'
        ),
    )
    parsed_df, root = parse_documents(docs_df, "body", SCHEMA)
    document = (
        with_nested_column(parsed_df, "whole", root)
        .select("whole")
        .first()[0]
        .asDict(recursive=True)
    )
    assert document == {
        "name": None,
        "ok": True,
        "box": None,
        "items": [{"kind": "5"}, None],
    }


def test_undeclared_field_raises_key_error(table):
    _, root = parse_documents(table("track_documents"), "body", SCHEMA)
    with pytest.raises(KeyError):
        root["box.price"]


def test_filtered_query_parses_json_once(spark, dirty_dir):
    parsed_df, root = parse_documents(
        spark.read.parquet(f"{dirty_dir}/track_documents.parquet"), "body", SCHEMA
    )
    filtered_df = parsed_df.select(
        root["name"].read().alias("name"), root["ok"].read().alias("ok")
    ).filter("name = 'a' or ok")
    assert get_executed_plan(filtered_df).count("parseJson") == 1


def test_path_profile_counts_documents_and_values(table):
    bodies = [
        '{"a":[{"b":1},{"b":2.5},[null]],"a.b":"x"}',
        '{"a":1,"a":[true]}',
        *MALFORMED_DOCUMENTS,
    ]
    assert collect_sorted_rows(
        profile_paths(
            table("track_documents", *(dict(body=body) for body in bodies)), "body"
        )
    ) == [
        ("a", "array", 2, 2),
        ("a.b", "string", 1, 1),
        ("a[]", "array", 1, 1),
        ("a[]", "boolean", 1, 1),
        ("a[]", "object", 1, 2),
        ("a[].b", "number", 1, 2),
        ("a[][]", "null", 1, 1),
    ]


def test_number_in_string_field_is_preserved_verbatim(read):
    numbers = ["1.10", "1" * 40, "-0", "5.00E+09"]
    bodies = [
        f'{{"name" : {number}, "note": "\\"name\\":2"}}'
        for number in [*numbers, "01", "1."]
    ]
    assert read(bodies, lambda root: root["name"].read()) == [*numbers, None, None]


def test_strings_over_parser_limit_are_parsed_strictly_without_truncation(spark):
    suffixes = [('","ok":true}',), ('","ok":true',), ('","ok":true} trailing',)]
    oversized_body = concat(
        lit('{"name":"'), repeat(lit("x"), 20_100_000), lit(r"\"\ud83d\ude42"), "ending"
    )
    parsed_df, root = parse_documents(
        spark.createDataFrame(suffixes, ["ending"]).withColumn("body", oversized_body),
        "body",
        SCHEMA,
    )
    result_df = parsed_df.select(
        "ending", root["name"].read().alias("name"), root["ok"].read().alias("ok")
    )
    assert set(
        result_df.selectExpr("ending", "length(name)", "right(name, 3)", "ok").collect()
    ) == {
        (*suffixes[0], 20_100_002, 'x"🙂', True),
        *((*suffix, None, None, None) for suffix in suffixes[1:]),
    }


def test_valid_json_over_nesting_limit_raises_descriptive_error(table):
    def make_nested_document(depth: int, suffix: str):
        return table(
            "track_documents",
            dict(tracking_id="T7", body='{"a":' + "[" * depth + "]" * depth + suffix),
        )

    def collect_names(docs_df) -> list:
        parsed_df, root = parse_documents(docs_df, "body", SCHEMA)
        return parsed_df.select(root["name"].read()).collect()

    assert (
        collect_names(
            make_nested_document(1001, "").union(
                make_nested_document(1001, "} trailing")
            )
        )
        == [(None,)] * 2
    )
    with pytest.raises(PySparkException, match="tracking_id T7 is valid JSON"):
        collect_names(make_nested_document(1001, "}"))
    with pytest.raises(PySparkException, match="nested too deeply"):
        profile_paths(make_nested_document(100_000, "}"), "body").collect()
