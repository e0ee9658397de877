import hashlib
import json

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from parcelworks.errors import InputError
from parcelworks.llm import bpe, jobs
from parcelworks.llm.token_counts import SentencePieceVocabulary, token_count
from parcelworks.llm.vocabularies import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    generate_fuzz_texts,
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def hard_texts(rng) -> list[str]:
    long_texts = [
        generate_random_text(rng, 30_000),
        generate_random_text(rng, 10_000).replace(" ", ""),
        "a" * 50_001,
        " " * 50_000,
        "ab" * 20_000,
    ]
    return (
        [text or "" for text in EDGE_CASE_TEXTS]
        + generate_fuzz_texts(rng, 3000)
        + [" " * n for n in range(40)]
        + long_texts
    )


@pytest.fixture(scope="module")
def pieces() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(vocabulary_path(jobs.PIECE_VOCABULARY))
    )


@pytest.fixture(scope="module")
def words() -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_path(jobs.WORD_VOCABULARY)))


@pytest.mark.parametrize("name", [jobs.WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_bpe_encode_and_decode_match_reference_tokenizer(name, hard_texts):
    vocabulary = bpe.BpeVocabulary(vocabulary_path(name))
    reference_tokenizer = Tokenizer.from_file(str(vocabulary_path(name)))
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            hard_texts, add_special_tokens=False
        )
    ]
    assert vocabulary.encode(pa.array(hard_texts)).tolist() == expected
    token_ids = [
        *expected,
        [500, 99_999, 158],
        *(sequence[1::2] for sequence in expected[:200]),
    ]
    decoded = vocabulary.decode(pa.array(token_ids, pa.list_(pa.int32())))
    assert decoded.tolist() == reference_tokenizer.decode_batch(
        token_ids, skip_special_tokens=False
    )


def test_byte_level_bpe_round_trips_text(spark):
    vocabulary = bpe.BpeVocabulary(vocabulary_path("byte_bpe_50k.json"))
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS), clashing=True)
    rows = docs_df.select(
        "text", bpe.decode(vocabulary, bpe.encode(vocabulary))
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) and all(
        (text or "") == decoded for text, decoded in rows
    )
    assert vocabulary.decode(
        pa.array([None, [None, -3]], pa.list_(pa.int32()))
    ).tolist() == ["", ""]


def test_token_counts_match_sentencepiece(pieces, hard_texts):
    counts = SentencePieceVocabulary(vocabulary_path(jobs.PIECE_VOCABULARY)).count(
        pa.array(hard_texts)
    )
    assert counts.tolist() == [
        len(token_ids) for token_ids in pieces.encode(hard_texts)
    ]


def test_token_digests_match_reference_on_sample_corpus(
    spark, corpus_dir, corpus, words
):
    expected = []
    for doc_id, text in corpus.items():
        token_ids = words.encode(text, add_special_tokens=False).ids
        decoded = words.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(decoded),
            )
        )
    assert (
        sorted(map(tuple, jobs.token_digests(spark, corpus_dir).collect())) == expected
    )


def test_document_lengths_match_reference_on_sample_corpus(
    spark, corpus_dir, corpus, pieces
):
    counts = {doc_id: len(pieces.encode(text)) for doc_id, text in corpus.items()}
    expected = [
        (doc_id, len(corpus[doc_id].encode()), count, count > 4096)
        for doc_id, count in counts.items()
    ]
    assert (
        sorted(map(tuple, jobs.document_lengths(spark, corpus_dir).collect()))
        == expected
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, " ")], [(None, "two words"), (2, "again"), (2, "again")]],
)
def test_tokenizers_handle_nulls_blanks_duplicates_and_empty_input(
    spark, pieces, words, rows
):
    docs_df = documents(spark, rows, clashing=True)
    texts = [text or "" for _, text in rows]
    counts = docs_df.select(
        token_count(SentencePieceVocabulary(vocabulary_path(jobs.PIECE_VOCABULARY)))
    ).collect()
    assert sorted(count for (count,) in counts) == sorted(
        len(pieces.encode(text)) for text in texts
    )
    assert sorted(
        row.token_ids for row in jobs.tokenize_documents(docs_df).collect()
    ) == sorted(words.encode(text).ids for text in texts)


def test_rejects_unsupported_and_missing_vocabularies(tmp_path):
    tokenizer_config = json.loads(vocabulary_path(jobs.WORD_VOCABULARY).read_text())
    tokenizer_config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(InputError):
        bpe.BpeVocabulary(tmp_path / "random.json")
    with pytest.raises(InputError):
        vocabulary_path("absent.json", str(tmp_path))
