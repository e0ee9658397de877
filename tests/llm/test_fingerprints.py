import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit

from parcelworks.llm import fingerprints
from parcelworks.llm.fingerprints import edit_distance, cluster_by_edit_distance, embed
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_random_text


def apply_random_edits(text: str, n_edits: int, rng) -> str:
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "X", f"X{text[position]}"])
            + text[position + 1 :]
        )
    return text


def compute_mean_similarity(left_texts: list[str], right_texts: list[str]) -> float:
    differing_bits = np.bitwise_count(
        (embed(pa.array(left_texts)) ^ embed(pa.array(right_texts))).view(np.uint64)
    )
    return 1 - 2 * differing_bits.sum(axis=1).mean() / fingerprints.FINGERPRINT_BITS


def test_fingerprints_are_independent_of_batching(rng):
    texts = [generate_random_text(rng, length) for length in (300, 1, 0, 40, 2000)]
    assert (
        embed(pa.array(texts))
        == np.concatenate([embed(pa.array([text])) for text in texts])
    ).all()


def test_similarity_decreases_with_edit_distance(rng):
    texts = [generate_random_text(rng, 400) for _ in range(40)]
    sim_1_edit, sim_10_edits, sim_100_edits = (
        compute_mean_similarity(
            texts, [apply_random_edits(text, n, rng) for text in texts]
        )
        for n in (1, 10, 100)
    )
    assert sim_1_edit > 0.9 and sim_1_edit > sim_10_edits > sim_100_edits > abs(
        compute_mean_similarity(texts, texts[::-1])
    )


def test_embedding_realigns_after_insertion_and_covers_end_of_text(rng):
    texts = [generate_random_text(rng, 400) for _ in range(40)]
    assert compute_mean_similarity(texts, [f"X{text}" for text in texts]) > 0.9
    assert (
        0.85
        < compute_mean_similarity(texts, [text[:-240] + "X" * 240 for text in texts])
        < 0.95
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 8))
def test_edit_distance_matches_reference_levenshtein(left, right, limit):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for n, right_char in enumerate(right):
            row.append(
                min(
                    row[n] + 1,
                    prev_row[n + 1] + 1,
                    prev_row[n] + (left_char != right_char),
                )
            )
    assert edit_distance(left, right, limit) == (row[-1] if row[-1] <= limit else None)


def test_column_functions_handle_edge_case_and_long_texts(spark, rng):
    texts = [*EDGE_CASE_TEXTS, generate_random_text(rng, 40_000)]
    docs = documents(spark, enumerate(texts), clashing=True).withColumn(
        "longer", concat("text", lit("!"))
    )
    comparison_col = fingerprints.compare_texts("text", "longer")
    fingerprint_col = fingerprints.fingerprint()
    fingerprinted = docs.select(
        "doc_id", comparison_col.alias("pair"), fingerprint_col.alias("own")
    )
    result = fingerprinted.select(
        "doc_id",
        fingerprints.fingerprint_to_hex("own"),
        fingerprints.fingerprint_similarity("own", "pair.one"),
        "pair",
    )
    rows = sorted(result.collect())
    expected = embed(pa.array([text or "" for text in texts])).astype(">i8")
    assert [row[1:3] for row in rows] == [
        (fingerprint.tobytes().hex(), 1.0) for fingerprint in expected
    ]
    assert rows[0][1] == rows[1][1] == "0" * 256 and rows[-1].pair.edits == 1


def test_banding_finds_near_duplicates_and_verification_rejects_false_positives(
    spark, rng
):
    texts = [generate_random_text(rng, 400) for _ in range(40)]
    similar_texts = [apply_random_edits(text, 4, rng) for text in texts]
    dissimilar_texts = [text + "X" * 20 for text in texts]
    edge_case_rows = [(None, texts[0]), (3, texts[3]), (200, None), (201, "")]
    rows = cluster_by_edit_distance(
        documents(
            spark,
            [*enumerate(texts + similar_texts + dissimilar_texts), *edge_case_rows],
            clashing=True,
        )
    ).collect()
    expected = {n: n % 40 if n < 80 else n for n in range(120)} | {
        None: 0,
        200: 200,
        201: 200,
    }
    assert len(rows) == 124 and {row.doc_id: row.class_id for row in rows} == expected


def test_empty_table(spark):
    assert cluster_by_edit_distance(documents(spark, [])).collect() == []
