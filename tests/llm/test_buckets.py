import numpy as np
import pytest

from parcelworks.llm import buckets, jobs
from parcelworks.llm.corpus import select_keyed_texts
from parcelworks.llm.shingles import tfidf_vectors

COLUMN_DTYPES = {"value": "<i8"}


def shingle_vectors(spark, corpus_dir):
    return tfidf_vectors(select_keyed_texts(jobs.read_documents(spark, corpus_dir)))


def test_packs_many_records_per_row_with_millions_of_buckets():
    route = buckets.Route.to(10**7, COLUMN_DTYPES)
    targets = np.random.default_rng(1).integers(10**7, size=400_000)
    assert len(targets) / len(route.pack({"value": targets}, targets)) > 100


def test_batches_for_one_range_are_balanced_across_intermediate_buckets():
    route = buckets.Route.to(200**2, COLUMN_DTYPES)
    batches = np.random.default_rng(1).integers(200, size=(2000, 500))
    bucket_ids = [
        bucket
        for targets in batches
        for bucket in route.pack({"value": targets}, targets)["bucket"].tolist()
    ]
    assert len(bucket_ids) == len(batches) and max(bucket_ids) < route.span
    assert np.bincount(bucket_ids).max() < 3 * len(batches) / route.span


@pytest.mark.parametrize("n_buckets", [1, 10**7])
def test_packing_empty_input_returns_no_rows(n_buckets):
    empty = np.empty(0, np.uint64)
    assert (
        len(buckets.Route.to(n_buckets, COLUMN_DTYPES).pack({"value": empty}, empty))
        == 0
    )


@pytest.mark.parametrize("job", [jobs.repeated_passages, shingle_vectors])
def test_multi_stage_shuffle_matches_direct_shuffle(
    spark, corpus_dir, monkeypatch, job
):
    expected = sorted(job(spark, corpus_dir).collect())
    monkeypatch.setattr(buckets, "MAX_FAN_OUT", 2)
    monkeypatch.setattr(buckets, "bucket_count", lambda *args: 11)
    assert sorted(job(spark, corpus_dir).collect()) == expected
