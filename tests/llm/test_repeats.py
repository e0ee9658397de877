import hashlib
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelworks.errors import InputError
from parcelworks.llm import jobs, prefix_free
from parcelworks.llm.arrays import flatten_bytes
from parcelworks.llm.repeats import remove_repeated_substrings
from tests.llm.support import documents, generate_random_text
from tests.support import get_executed_plan, spark_settings


def reference_remove_repeats(
    texts: list[str | None], min_length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's removed spans and remaining bytes, using a set of previously seen substrings."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        remaining = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", removal_mask)
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", removal_mask)], remaining)
        )
    return results


def assert_matches_reference_removal(spark, texts, min_length=100, **options):
    rows = sorted(
        remove_repeated_substrings(
            documents(spark, enumerate(texts)), min_length, **options
        ).collect()
    )
    assert [
        ([*map(tuple, row.removed)], bytes(row.kept)) for row in rows
    ] == reference_remove_repeats(texts, min_length)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("ab\0", max_size=80), max_size=6), st.integers(8, 30))
def test_suffix_array_sorts_suffixes_up_to_given_depth(texts, depth):
    data, offsets = flatten_bytes(
        pa.array([*texts, *(text[3:] * 2 for text in texts)], pa.string())
    )
    suffixes, is_group_start = prefix_free.suffix_array(data, offsets, depth)
    starts = [
        start
        for text_start, text_end in pairwise(offsets)
        for start in range(text_start, text_end - depth + 1)
    ]
    prefixes = [data[start : start + depth].tobytes() for start in suffixes]
    assert sorted(suffixes) == starts and prefixes == sorted(prefixes)
    assert is_group_start.tolist() == [
        curr != prev for curr, prev in zip(prefixes, [None, *prefixes], strict=False)
    ]


def test_phrase_count_and_length_are_bounded(rng):
    data, offsets = flatten_bytes(pa.array([generate_random_text(rng, 5000)]))
    counts = prefix_free.parse_phrases(data, offsets, 100).counts
    assert (
        counts.sum() == len(data) - 99 and counts.max() <= 49 and np.mean(counts) > 20
    )


def test_sample_corpus_matches_reference(spark, corpus_dir, corpus):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (spans, remaining) in zip(
            corpus.items(),
            reference_remove_repeats([*corpus.values()], 100),
            strict=True,
        )
    ]
    assert (
        sorted(map(tuple, jobs.repeated_passages(spark, corpus_dir).collect()))
        == expected
    )


def test_boundaries_overlaps_and_edge_case_texts(spark, rng):
    passage = "".join(rng.choices("abcdefgh", k=300))
    short_text = generate_random_text(rng, 40)
    long_text = generate_random_text(rng, 150_000)
    texts = [
        *(
            passage,
            f"<{passage[:99]}>",
            f"[{passage[50:150]}]",
            passage[:100] + passage[200:],
        ),
        *(short_text[:60], short_text[60:120], short_text),
        *(
            "x" * 100,
            "y" * 101,
            "ab" * 5000,
            "é" * 60 + "è",
            "è" + "é" * 49 + "ê",
            None,
            "",
            "\0" * 150,
        ),
        *(long_text + long_text[5:9000], long_text[::2] + long_text[-333:]),
    ]
    assert_matches_reference_removal(spark, texts)


@pytest.mark.parametrize("shard_stretches", [3, 4096])
def test_skewed_triggers_match_reference(spark, rng, shard_stretches):
    common_phrase = generate_random_text(rng, 3)
    texts = [
        common_phrase.join(
            "".join(rng.choices("ab", k=rng.randint(0, 30))) for _ in range(3)
        )
        for _ in range(300)
    ]
    assert_matches_reference_removal(
        spark, texts + texts[:1] * 150, 24, shard_stretches=shard_stretches
    )


def test_null_and_duplicate_ids_and_conflicting_columns(spark, rng):
    text_a = generate_random_text(rng, 40)
    text_b = generate_random_text(rng, 40)
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (7, f"{text_b}!"),
        (7, f"{text_b}?"),
    ]
    result = [
        (row.doc_id, row.text)
        for row in remove_repeated_substrings(
            documents(spark, rows, clashing=True)
        ).collect()
    ]
    assert result.count((5, text_a)) == 2 and (None, "") in result
    assert sorted(text[:-1] for doc_id, text in result if doc_id == 7) == ["", text_b]


def test_text_shuffle_is_reused_across_joins(spark, corpus_dir):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(jobs.repeated_passages(spark, corpus_dir))
    assert len(re.findall(r"FileScan parquet \[doc_id#[0-9]+L,text#", plan)) == 1


def test_empty_table_and_invalid_length(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
    with pytest.raises(InputError):
        remove_repeated_substrings(documents(spark, []), 3)
