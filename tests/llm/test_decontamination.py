import itertools
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from parcelworks.errors import InputError
from parcelworks.llm import decontamination, jobs
from parcelworks.llm.decontamination import (
    OverlapSettings,
    flag_contamination,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.support import (
    documents,
    reference_tokenize,
    generate_random_text,
    replace_words,
)


def make_benchmark_df(spark, rows):
    return documents(spark, rows, clashing=True).withColumnRenamed("doc_id", "item_id")


def reference_overlaps(
    texts: dict[int, str], items: dict[int, str]
) -> set[tuple[int, int]]:
    """Find overlapping (doc_id, item_id) pairs by comparing every benchmark n-gram with every document n-gram."""
    hashed_items = {
        item_id: np.array([*map(hash, reference_tokenize(item))])
        for item_id, item in items.items()
    }
    overlaps = set()
    for doc_id, text in texts.items():
        word_hashes = np.array([*map(hash, reference_tokenize(text))])
        for item_id, item in hashed_items.items():
            ngram_size, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 0)
            if 8 <= ngram_size <= len(word_hashes):
                mismatches = (item[:, None] != word_hashes).astype(np.int8)
                n_rows, n_cols = (
                    len(item) - ngram_size + 1,
                    len(word_hashes) - ngram_size + 1,
                )
                if (
                    sum(
                        mismatches[n : n + n_rows, n : n + n_cols]
                        for n in range(ngram_size)
                    ).min()
                    <= max_mismatches
                ):
                    overlaps.add((doc_id, item_id))
    return overlaps


def test_overlap_allows_at_most_two_substitutions(spark, rng):
    item = generate_random_text(rng, 13)
    substitutions = [
        positions
        for count in range(4)
        for positions in itertools.combinations(range(13), count)
    ]
    texts = [
        f"{generate_random_text(rng, 4)} {replace_words(item, positions, rng).upper()}. {generate_random_text(rng, 3)}"
        for positions in substitutions
    ]
    overlaps = find_overlaps(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, [(9, item)])
    )
    expected = [
        (n, 9, 4, 17, len(positions))
        for n, positions in enumerate(substitutions)
        if len(positions) <= 2
    ]
    assert (
        sorted(
            overlaps.select(
                "doc_id", "item_id", "first_word", "end_word", "substitutions"
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("filter_words", [1, decontamination.MAX_FILTER_WORDS])
def test_small_vocabulary_matches_reference_regardless_of_filter_size(
    spark, rng, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    texts = {n: " ".join(rng.choices("ab", k=rng.randint(0, 30))) for n in range(150)}
    items = {n: " ".join(rng.choices("ab", k=n)) for n in range(5, 22)}
    overlaps = find_overlaps(
        documents(spark, texts.items()), make_benchmark_df(spark, items.items())
    ).collect()
    assert {(row.doc_id, row.item_id) for row in overlaps} == reference_overlaps(
        texts, items
    )


def test_sample_corpus_matches_reference(spark, corpus_dir, corpus):
    items = {
        row["item_id"]: row["text"]
        for row in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    }
    contaminated_ids = {doc_id for doc_id, _ in reference_overlaps(corpus, items)}
    rows = jobs.benchmark_contamination(spark, corpus_dir).collect()
    assert contaminated_ids and {row.doc_id: row.contaminated for row in rows} == {
        doc_id: doc_id in contaminated_ids for doc_id in corpus
    }


def test_handles_edge_cases_in_documents_and_benchmark(spark, rng):
    item = generate_random_text(rng, 20)
    long_text = generate_random_text(rng, 150_000)
    halves = " ".join(item.split()[:10]), " ".join(item.split()[10:])
    clean = [
        (1, None),
        (2, ""),
        (3, halves[0]),
        (4, halves[1]),
        (5, long_text),
        (6, "fine"),
        (6, "fine"),
        (None, "fine"),
    ]
    docs = documents(
        spark,
        [*clean, (6, item), (None, item), (7, f"{long_text} {item}"), *[(8, item)] * 9],
        clashing=True,
    )
    benchmark = make_benchmark_df(
        spark, [(None, item), (None, item), (2, None), (3, ""), (4, "fine")]
    )
    result = drop_contaminated(docs, benchmark)
    assert result.columns == docs.columns and Counter(
        row[:2] for row in result.collect()
    ) == Counter(clean)
    assert Counter(
        row.n_overlaps for row in flag_contamination(docs, benchmark).collect()
    ) == {0: 8, 1: 12}


def test_empty_tables(spark, rng):
    rows = [(1, generate_random_text(rng, 20))]
    assert (
        flag_contamination(
            documents(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert flag_contamination(
        documents(spark, rows), make_benchmark_df(spark, [])
    ).collect() == [(1, False, 0, None)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(InputError):
        OverlapSettings(masks=("11111111",))
