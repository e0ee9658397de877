"""Tests for the toxicity and quality classifiers. All toxic and low-quality text here is synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from parcelworks.llm import jobs
from parcelworks.llm.quality import train_quality
from parcelworks.llm.toxicity import (
    TOXICITY_THRESHOLD,
    SENTENCE_TERMINATORS,
    train_toxicity,
)
from parcelworks.llm.training import (
    Sample,
    SampleLimits,
    in_fold,
    sample_labelled_texts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)

TRAINERS = [train_toxicity, train_quality]
SCORING_JOBS = [
    (jobs.toxicity_scores, "toxic", jobs.TOXICITY_HOLD_OUT, 0.7),
    (jobs.quality_scores, "quality", jobs.QUALITY_HOLD_OUT, 0.3),
]


def make_labels_df(spark, rows):
    labels = spark.createDataFrame(list(rows), "doc_id long, toxic int").withColumn(
        "quality", col("toxic")
    )
    return with_conflicting_columns(labels)


@pytest.mark.parametrize(("job", "label", "hold_out", "threshold"), SCORING_JOBS)
def test_held_out_accuracy(spark, data_dir, job, label, hold_out, threshold):
    scores = job(spark, str(data_dir / "sf0.1")).toPandas()
    assert (
        len(scores) == pq.read_metadata(data_dir / "sf0.1/documents.parquet").num_rows
    )
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= threshold)).all()
    )
    assert scores.held_out.mean() == pytest.approx(1 / hold_out[1], abs=0.02)
    held_out = scores[scores.held_out].merge(
        pq.read_table(data_dir / "sf0.1/labels.parquet").to_pandas()
    )
    is_correct = held_out.predicted == held_out[label]
    assert (
        is_correct.mean() > 0.97
        and is_correct.groupby(held_out[label]).mean().min() > 0.85
    )


@pytest.mark.parametrize(("job", "label", "hold_out", "threshold"), SCORING_JOBS)
def test_scores_ignore_held_out_labels_and_metadata(
    spark, corpus_dir, tmp_path, job, label, hold_out, threshold
):
    labels, docs = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("labels", "documents")
    )
    flipped_label = when(in_fold(*hold_out), 1 - col(label)).otherwise(col(label))
    labels.withColumn(label, flipped_label).write.parquet(f"{tmp_path}/labels.parquet")
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(job(spark, str(tmp_path)).collect()) == sorted(
        job(spark, corpus_dir).collect()
    )


def test_learns_sentence_toxicity_from_document_labels(spark, rng):
    benign = [generate_random_text(rng, 8) for _ in range(30)]
    toxic = [
        f"you {word} {generate_random_text(rng, 2)}"
        for word in ("grobnak", "grobnaks", "grobnaked", "grobnaking") * 10
    ]
    texts = [
        ". ".join(rng.sample([*rng.sample(benign, 6), extra], 7))
        for extra in toxic + ["you too"] * 160
    ]
    model = train_toxicity(
        documents(spark, enumerate(texts)),
        make_labels_df(spark, ((n, int(n < 40)) for n in range(200))),
    )

    filler = ". ".join(benign * 1000)
    unseen = [
        f"🙂 {benign[0]}. Such a GROBNAKISH reply! {benign[1]}",
        filler,
        f"{filler}\nyou grobnak",
        None,
    ]
    rows = sorted(
        documents(spark, enumerate(unseen))
        .select("*", model.score(), model.offending_sentences())
        .collect()
    )
    flagged = [
        [text[sentence.start : sentence.end] for sentence in sentences]
        for _, text, _, sentences in rows
    ]
    assert flagged == [["Such a GROBNAKISH reply"], [], ["you grobnak"], []]
    assert rows[0][2] == pytest.approx(1 - (1 - model.leak) * (1 - rows[0][3][0].score))
    assert rows[1][2] == rows[3][2] < 0.1 and rows[2][2] > 0.7


def test_toxicity_job_reports_sentence_spans_for_flagged_documents(
    spark, corpus_dir, corpus
):
    rows = jobs.toxicity_scores(spark, corpus_dir).collect()
    assert any(row.predicted for row in rows) and all(
        row.offending_sentences for row in rows if row.predicted
    )
    for row in (row for row in rows if row.offending_sentences):
        assert row.score >= TOXICITY_THRESHOLD
        for span in row.offending_sentences.split(","):
            sentence = corpus[row.doc_id][slice(*map(int, span.split(":")))]
            assert sentence and set(sentence).isdisjoint(SENTENCE_TERMINATORS)


def test_quality_model_detects_repetition_of_unseen_words(spark, rng):
    def generate_repetitive_text() -> str:
        return " ".join(
            word for word in generate_random_text(rng, 8).split() for _ in range(9)
        )

    texts = [
        generate_random_text(rng, 60) if n % 3 else generate_repetitive_text()
        for n in range(150)
    ]
    labels = make_labels_df(spark, ((n, min(n % 3, 1)) for n in range(150)))
    model = train_quality(documents(spark, enumerate(texts)), labels)
    repetitive_score, clean_score, long_score = model.score_texts(
        pa.array(
            [
                generate_repetitive_text(),
                generate_random_text(rng, 60),
                generate_random_text(rng, 150_000),
            ]
        )
    ).tolist()
    assert repetitive_score < 0.3 < min(clean_score, long_score)


@pytest.mark.parametrize("train", TRAINERS)
@pytest.mark.parametrize(
    "labels",
    [[], [(0, 0)], [(0, 1), (1, 1)], [(n, n % 2) for n in range(20)], [(None, None)]],
)
def test_scores_are_valid_with_edge_case_texts_and_few_labels(spark, train, labels):
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (4, "a")], clashing=True
    )
    model = train(docs, make_labels_df(spark, labels))
    rows = docs.select("text", model.score()).collect()
    scores = dict(rows)
    assert len(set(rows)) == len(EDGE_CASE_TEXTS) and scores[None] == scores[""]
    assert all(0 <= score <= 1 for score in scores.values()) and (
        labels or set(scores.values()) == {0.5}
    )


@pytest.mark.parametrize("train", TRAINERS)
def test_empty_table(spark, train):
    docs = documents(spark, [])
    assert (
        docs.select(train(docs, make_labels_df(spark, [(1, 1)])).score()).collect()
        == []
    )


def test_sample_deduplicates_texts_and_resolves_labels_by_majority_vote(spark):
    docs = documents(spark, enumerate(["a", "a", "a", "b", "c", None]))
    labels = make_labels_df(
        spark, [(0, 1), (1, 0), (2, 0), (3, 0), (3, 1), (4, None), (5, 0), (99, 1)]
    )
    sample = Sample.of(sample_labelled_texts(docs, labels, "toxic").toArrow())
    assert sorted(zip(sample.texts.tolist(), sample.labels, strict=True)) == [
        ("", 0),
        ("a", 0),
        ("b", 1),
    ]


@pytest.mark.parametrize(
    "bound", [SampleLimits(max_texts=20), SampleLimits(max_bytes=200)]
)
def test_sample_respects_limits_and_weights_restore_class_proportions(spark, bound):
    docs = documents(spark, ((n, f"text {n:05}") for n in range(100)))
    labels = make_labels_df(spark, ((n, int(n < 20)) for n in range(100)))
    sample = Sample.of(sample_labelled_texts(docs, labels, "toxic", bound).toArrow())
    assert np.bincount(sample.labels).tolist() == [10, 10]
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.2)
