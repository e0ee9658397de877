"""The personal data and the insults here are made up for the tests."""

from collections import Counter

import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from parcelworks.llm import jobs
from parcelworks.llm.vocabularies import vocabulary_path
from parcelworks.operators.lineage import materialize
from tests.llm.support import documents, generate_random_text, replace_words


def test_each_stage_changes_only_targeted_rows(spark, corpus_dir, rng):
    benchmark_text = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"][0].as_py()
    original = generate_random_text(rng, 300).replace("a", "q")
    long_text = " ".join(f"w{n}" for n in range(150_000))
    clean = [(1, original), (2, None), (None, "no id"), (3, long_text)]
    toxic = [(0, f"{original} You idiot, worthless trash, clown.")]
    duplicates = [(4, replace_words(original, [9], rng)), (1, original), (5, "")]
    contaminated = [(6, f"As they say: {benchmark_text}")]
    with_pii = [(7, "Write to a@b.co")]
    redacted = [(7, "Write to [EMAIL]")]
    docs = documents(
        spark, clean + toxic + duplicates + contaminated + with_pii, clashing=True
    )
    docs = docs.selectExpr(
        "*", "string(null) as lang", "'web' as source", "0L as n_chars"
    )

    input_dtypes = docs.dtypes
    expected = [
        clean + duplicates + contaminated + with_pii,
        clean + contaminated + with_pii,
        clean + with_pii,
        clean + redacted,
    ]
    for (_, stage), rows in zip(corpus_pipeline.STAGES, expected, strict=False):
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes and Counter(
            row[:2] for row in docs.collect()
        ) == Counter(rows)
    assert docs.filter("doc_id = 7").first().n_chars == len(redacted[0][1])

    reference_tokenizer = Tokenizer.from_file(
        str(vocabulary_path(jobs.WORD_VOCABULARY))
    )
    tokens = {
        row.doc_id: row.token_ids
        for row in corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    }
    assert tokens == {
        doc_id: reference_tokenizer.encode(text or "").ids
        for doc_id, text in clean + redacted
    }


def test_every_stage_accepts_an_empty_table(spark, corpus_dir):
    empty_docs = materialize(jobs.read_documents(spark, corpus_dir).filter("false"))
    assert [
        stage(spark, empty_docs, corpus_dir).collect()
        for _, stage in corpus_pipeline.STAGES
    ] == [[]] * 5


def test_pipeline_drops_flagged_documents_and_retains_most_of_sample_corpus(
    spark, corpus_dir, corpus
):
    retained_ids = [
        row.doc_id for row in corpus_pipeline.run_pipeline(spark, corpus_dir).collect()
    ]
    toxic = jobs.toxicity_scores(spark, corpus_dir).filter("predicted = 1")
    contaminated = jobs.benchmark_contamination(spark, corpus_dir).filter(
        "contaminated"
    )
    assert not {
        row.doc_id for row in toxic.collect() + contaminated.collect()
    }.intersection(retained_ids)
    assert (
        len({corpus[doc_id] for doc_id in retained_ids})
        == len(retained_ids)
        > 0.7 * len(corpus)
    )
