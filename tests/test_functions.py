import json
import re
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from parcelworks import clock
from parcelworks.functions import payloads, statuses, text, times
from tests.support import at


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


@pytest.fixture
def apply(table):
    """Return a helper that applies a column function to strings and maps each input to its result."""

    def apply_column_function(column_fn, texts) -> dict:
        lines_df = table("input_lines", *(dict(line=line) for line in texts))
        return dict(lines_df.select("line", column_fn("line")).collect())

    return apply_column_function


def test_parse_id_requires_one_to_eighteen_ascii_digits(apply):
    invalid_ids = ["", " 1", "1\n", "-1", "+1", "5.00E+09", "9" * 19, "٣", None]
    cases = {"007": 7, "9" * 18: int("9" * 18), **dict.fromkeys(invalid_ids)}
    assert apply(text.parse_id, cases) == cases


def test_timestamp_parsing_requires_exact_format_and_valid_datetime(apply):
    invalid_timestamps = [
        "2023-02-30 00:00:00",
        "2023-8-1 00:00:00",
        "2023-08-01",
        "2023-08-01T10:00:00",
        "2023-08-01 24:00:00",
    ]
    invalid_timestamps += [
        "2023-08-01 10:00:00 ",
        "2023-08-01 10:00:00.5",
        "2023-08-01 23:59:60",
        "0000-00-00 00:00:00",
    ]
    cases = {
        "2023-03-12 02:30:00": at("03-12 02:30"),
        **dict.fromkeys(invalid_timestamps),
    }
    assert apply(times.parse_clock_text, cases) == cases


def test_extract_blob_attribute_returns_last_match_even_if_truncated(apply):
    prefix = '"name":"zone","type":"string","value":"'
    cases = {
        f'{prefix}A"}},{{{prefix}B"}}': "B",
        f"{prefix}CU": "CU",
        f'{prefix}"': "",
        '{"zone":"A"}': None,
        None: None,
    }
    assert apply(lambda body: text.extract_blob_attribute(body, "zone"), cases) == cases


def test_canonical_id_normalizes_only_spaces_and_ascii_letters(apply):
    cases = {"  aB1 ": "AB1", "é\ta": "é\tA", "\ta": "\tA"}
    assert apply(text.canonical_id, cases) == cases


def test_message_template(apply):
    cases = {" Lane 12 to 3.5\r\n\tCLOSED É ": "lane # to #.# closed é", None: ""}
    assert apply(text.message_template, cases) == cases


def test_request_type_classification(apply):
    assert apply(statuses.seller_type, ["FA_RVP", "FAST_FORWARD", None]) == {
        "FA_RVP": "FBF",
        "FAST_FORWARD": "NFBF",
        None: "NFBF",
    }
    assert apply(statuses.direction, ["GROCERY", "grocery", None]) == {
        "GROCERY": "FORWARD",
        "grocery": "REVERSE",
        None: "REVERSE",
    }


def test_formats_timestamps_as_iso_and_epoch_millis(evaluate):
    run_time = times.timestamp_literal(datetime(2024, 1, 1, 20, 0, 0, 987000))
    formatted_columns = (
        times.format_iso_with_offset(run_time),
        times.format_iso_with_offset(run_time, "-03:00"),
        times.epoch_millis(run_time),
    )
    assert evaluate(*formatted_columns) == [
        "2024-01-02T01:30:00+05:30",
        "2024-01-01T17:00:00-03:00",
        1704139200000,
    ]


def test_time_arithmetic_ignores_session_timezone_dst(evaluate):
    before_dst = times.timestamp_literal(at("03-12 01:00"))
    in_dst_gap = times.timestamp_literal(at("03-12 02:30:00.9"))
    assert evaluate(
        times.hours_between(before_dst, in_dst_gap),
        times.seconds_between(before_dst, in_dst_gap),
        times.format_timestamp(in_dst_gap),
        times.hour_start(in_dst_gap),
    ) == [pytest.approx(1.50025), 5400, "2023-03-12 02:30:00", at("03-12 02:00")]


def test_json_body_preserves_key_order_nulls_and_special_characters(evaluate):
    template = {
        "z": 'a"b\\\n\x01é/',
        "none": None,
        "empty": {},
        "list": [],
        "nested": [{"n": 1, "flag": False}],
    }
    assert evaluate(payloads.build_json_body(template)) == [
        json.dumps(template, separators=(",", ":"), ensure_ascii=False)
    ]


def test_payload_digest_distinguishes_inputs_with_same_concatenation(evaluate):
    cases = [
        ("a,b", "c"),
        ("a", "b,c"),
        ("a", lit(None)),
        ("a", ""),
        ("a", "null"),
        ("a",),
    ]
    assert len(
        set(evaluate(*(payloads.payload_digest(*parts) for parts in cases)))
    ) == len(cases)


def test_request_ids_are_unique_with_alphabetic_suffix(apply):
    request_ids = apply(
        lambda column_name: payloads.deterministic_request_id(10, col(column_name)),
        map(str, range(50)),
    ).values()
    assert len(set(request_ids)) == 50 and all(
        re.fullmatch(r"[0-9a-f]+-[a-z]{10}", request_id) for request_id in request_ids
    )


def test_default_date_ranges_and_utc_conversion():
    assert clock.previous_half_month_range(date(2023, 8, 16)) == (
        date(2023, 8, 1),
        date(2023, 8, 15),
    )
    assert clock.previous_half_month_range(date(2024, 3, 15)) == (
        date(2024, 2, 16),
        date(2024, 2, 29),
    )
    assert clock.previous_months_range(date(2024, 2, 10), 2) == (
        date(2023, 12, 1),
        date(2024, 1, 31),
    )
    assert clock.to_naive_utc(
        datetime(2023, 8, 22, 1, 30, tzinfo=timezone(timedelta(minutes=330)))
    ) == at("08-21 20:00")
