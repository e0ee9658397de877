import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from parcelworks.llm import jobs
from parcelworks.llm.corpus import select_keyed_texts
from parcelworks.llm.minhash import (
    WeightedMinHashSampler,
    drop_near_duplicates,
    near_duplicates,
)
from parcelworks.llm.shingles import tfidf_vectors
from tests.llm.support import (
    documents,
    reference_tokenize,
    generate_random_text,
    reference_connected_components,
    replace_words,
)


def reference_shingle_counts(texts) -> dict[str, Counter]:
    shingle_counts = {}
    for text in set(texts):
        words = reference_tokenize(text)
        shingle_counts[text] = Counter(
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        )
    return shingle_counts


def reference_tfidf_vectors(texts) -> dict[str, dict[tuple, float]]:
    shingle_counts = reference_shingle_counts(texts)
    doc_freq = Counter(itertools.chain.from_iterable(shingle_counts.values()))
    idf = {
        shingle: 1 + math.log((1 + len(shingle_counts)) / (1 + count))
        for shingle, count in doc_freq.items()
    }
    return {
        text: {shingle: tf * idf[shingle] for shingle, tf in counts.items()}
        for text, counts in shingle_counts.items()
    }


def weighted_jaccard(left: dict, right: dict) -> float:
    intersection = sum(
        min(weight, right.get(shingle, 0)) for shingle, weight in left.items()
    )
    return (
        1
        if left == right
        else intersection / (sum(left.values()) + sum(right.values()) - intersection)
    )


def reference_duplicate_clusters(texts: dict[int, str]) -> dict[int, int]:
    """Cluster documents by comparing all pairs that share a shingle or have identical text."""
    vectors = reference_tfidf_vectors(texts.values())
    shingle_counts = reference_shingle_counts(texts.values())
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        for key in [text, *vectors[text]]:
            inverted_index[key].append(doc_id)
    pairs = {
        pair
        for ids in inverted_index.values()
        for pair in itertools.combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if weighted_jaccard(vectors[texts[a]], vectors[texts[b]]) >= 0.8
    ]
    edges += [
        (a, b)
        for a, b in pairs
        if weighted_jaccard(shingle_counts[texts[a]], shingle_counts[texts[b]]) >= 0.8
    ]
    return reference_connected_components(list(texts), edges)


def test_minhash_collision_rate_approximates_weighted_jaccard():
    np_rng = np.random.default_rng(1)
    sampler = WeightedMinHashSampler(4000)
    for size in (2, 30, 1500):
        shingles = np_rng.integers(-(2**63), 2**63, size)
        left = np_rng.exponential(5, size)
        right = left * np_rng.choice([0.3, 1, 2.5], size)
        similarity = np.minimum(left, right)[1:].sum() / (
            left[0] + np.maximum(left, right)[1:].sum()
        )
        collisions = sampler.sample(shingles, left) == sampler.sample(
            shingles[:0:-1].copy(), right[:0:-1]
        )
        assert collisions.mean() == pytest.approx(similarity, abs=0.03)


def test_tfidf_weights_are_computed_over_all_distinct_texts(spark, corpus):
    texts = select_keyed_texts(documents(spark, corpus.items()))
    expected = reference_tfidf_vectors(corpus.values())
    rows = tfidf_vectors(texts).join(texts, "text_key").collect()
    assert len(rows) > 300
    for row in rows:
        assert sum(row.weights) + row.own_weight == pytest.approx(
            sum(expected[row.text].values())
        )


def test_sample_corpus_matches_reference(spark, corpus_dir, corpus):
    rows = jobs.near_duplicate_classes(spark, corpus_dir).collect()
    expected = reference_duplicate_clusters(corpus)
    sizes = Counter(expected.values())
    assert sorted(map(tuple, rows)) == [
        (n, min_id, sizes[min_id], n == min_id) for n, min_id in expected.items()
    ]


@pytest.mark.parametrize("tile_bytes", [30_000, 4 * 2**20])
def test_transitive_chains_and_sparse_clusters_match_reference(spark, rng, tile_bytes):
    chain = [generate_random_text(rng, 200)]
    for position in range(5, 200, 10):
        chain.append(replace_words(chain[-1], [position], rng))
    original = generate_random_text(rng, 300)
    variants = [
        replace_words(original, rng.sample(range(300), rng.randint(1, 7)), rng)
        for _ in range(40)
    ]
    edited_variants = [
        replace_words(text, [rng.randrange(300)], rng) for text in variants
    ]
    texts = dict(
        enumerate(
            [
                *chain,
                *variants,
                *edited_variants,
                *[original] * 100,
                *(generate_random_text(rng, 30) for _ in range(150)),
            ]
        )
    )
    clusters = near_duplicates(documents(spark, texts.items()), tile_bytes=tile_bytes)
    assert {
        row.doc_id: row.class_id for row in clusters.collect()
    } == reference_duplicate_clusters(texts)


@pytest.mark.parametrize("n_copies", [3, 400])
def test_finds_near_duplicates_regardless_of_cluster_size(spark, rng, n_copies):
    # Synthetic edits: replacing four words gives a Jaccard similarity of 0.81 to the original; five gives 0.77.
    original = generate_random_text(rng, 200)
    positions = range(5, 195, 5)
    above_threshold = [
        replace_words(original, rng.sample(positions, 4), rng) for _ in range(n_copies)
    ]
    below_threshold = [
        replace_words(original, rng.sample(positions, 5), rng) for _ in range(20)
    ]
    texts = [
        original,
        *above_threshold,
        *below_threshold,
        *(generate_random_text(rng, 30) for _ in range(20)),
    ]
    cluster_ids = [
        row.class_id
        for row in sorted(near_duplicates(documents(spark, enumerate(texts))).collect())
    ]
    assert cluster_ids == [0] * (1 + n_copies) + list(range(1 + n_copies, len(texts)))


def test_clusters_documents_that_differ_only_in_common_boilerplate(spark, rng):
    article = generate_random_text(rng, 100)
    footer = generate_random_text(rng, 50)
    texts = [
        article,
        f"{article} {footer}",
        *(f"{generate_random_text(rng, 20)} {footer}" for _ in range(100)),
    ]
    cluster_ids = [
        row.class_id
        for row in sorted(near_duplicates(documents(spark, enumerate(texts))).collect())
    ]
    assert cluster_ids == [0, 0, *range(2, len(texts))]


def test_similarity_threshold_is_inclusive(spark):
    docs = documents(spark, enumerate(["la " * 8, "la " * 9, "do " * 7, "do " * 8]))
    assert [row.class_id for row in sorted(near_duplicates(docs).collect())] == [
        0,
        0,
        2,
        3,
    ]


def test_deduplication_keeps_one_row_per_cluster_on_edge_cases(spark, rng):
    text = generate_random_text(rng, 80)
    long_text = generate_random_text(rng, 150_000)
    unique_text = generate_random_text(rng, 20)
    expected = [
        (1, None),
        (3, "?!"),
        (5, "Two words"),
        (7, text),
        (8, long_text),
        (None, unique_text),
        (7, "same id, other text"),
    ]
    duplicates = [
        (2, ""),
        (4, "?!"),
        (6, "two, WORDS."),
        (7, text),
        (None, text),
        (9, replace_words(long_text, [99], rng)),
    ]
    docs = documents(spark, expected + duplicates, clashing=True)
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert Counter(row[:2] for row in result.collect()) == Counter(expected)


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
