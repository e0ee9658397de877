"""Jobs that run the operators on a corpus directory and produce results small enough to compare between runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    octet_length,
    sha2,
    size,
    transform,
)

from parcelworks.llm import (
    bpe,
    chat,
    decontamination,
    minhash,
    pii,
    repeats,
    token_counts,
)
from parcelworks.llm.corpus import DOC_KEY_COLUMNS, read_corpus_table, sanitize_text
from parcelworks.llm.quality import train_quality
from parcelworks.llm.toxicity import ToxicityModel, train_toxicity
from parcelworks.llm.training import in_fold
from parcelworks.llm.vocabularies import vocabulary_path
from parcelworks.operators.partitioning import repartition_if_small

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# Each classifier's holdout split, as (fold, number of folds), and its minimum score for a positive prediction.
TOXICITY_HOLD_OUT, TOXIC_FROM = (1, 3), 0.7
QUALITY_HOLD_OUT, GOOD_FROM = (0, 5), 0.3
# PII types that are reported regardless of context.
BASE_KINDS = ("email", "ip", "card", "phone")


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_corpus_table(spark, input_dir, "documents")


def repeated_passages(
    spark: SparkSession, input_dir: str, *, min_bytes: int = 100
) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the deduplicated text."""
    return repeats.remove_repeated_substrings(
        read_documents(spark, input_dir), min_bytes
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) as n_removed",
        "cast(size(removed) as long) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def tokenize_documents(
    docs: DataFrame, vocabulary: str = WORD_VOCABULARY, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each row of ``docs``, returning ``token_ids``, the token count and digests of the ids and decoded text."""
    return bpe.encode_and_decode(
        docs, bpe.BpeVocabulary(vocabulary_path(vocabulary, tokenizer_dir))
    ).selectExpr(
        "doc_id",
        "cast(size(token_ids) as long) as n_tokens",
        "sha2(array_join(cast(token_ids as array<string>), ' '), 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
        "token_ids",
    )


def token_digests(
    spark: SparkSession,
    input_dir: str,
    *,
    vocabulary: str = WORD_VOCABULARY,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    return tokenize_documents(
        repartition_if_small(read_documents(spark, input_dir)),
        vocabulary,
        tokenizer_dir,
    ).drop("token_ids")


def _format_spans(spans: Column) -> Column:
    labels = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(labels, ",")


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the PII spans in each document, with a count for each type in ``BASE_KINDS``."""
    pii_spans = repartition_if_small(read_documents(spark, input_dir)).select(
        "doc_id", pii.find_pii_spans().alias("spans")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return pii_spans.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(_format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def _read_training_tables(
    spark: SparkSession, input_dir: str, hold_out: tuple[int, int]
) -> tuple[DataFrame, DataFrame]:
    return read_documents(spark, input_dir), read_corpus_table(
        spark, input_dir, "labels"
    ).filter(~in_fold(*hold_out))


def _prediction_columns(
    score: Column, hold_out: tuple[int, int], threshold: float
) -> list[Column]:
    predicted = (score >= threshold).cast("int")
    return [
        in_fold(*hold_out).alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    ]


def fit_toxicity(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train a toxicity model on a corpus directory, excluding the held-out labels."""
    return train_toxicity(*_read_training_tables(spark, corpus_dir, TOXICITY_HOLD_OUT))


def toxicity_scores(
    spark: SparkSession, input_dir: str, *, threshold: float = TOXIC_FROM
) -> DataFrame:
    """Return the probability that each document is toxic and whether its label was held out from training.

    ``offending_sentences`` lists the flagged sentences as comma-separated ``start:end`` code point offsets.
    """
    model = fit_toxicity(spark, input_dir)
    scored = repartition_if_small(read_documents(spark, input_dir)).select(
        "doc_id", model.assess().alias("found")
    )
    spans = transform(
        "found.sentences",
        lambda sentence: concat_ws(":", sentence["start"], sentence["end"]),
    )
    prediction = _prediction_columns(col("found.score"), TOXICITY_HOLD_OUT, threshold)
    return scored.select(
        "doc_id", *prediction, array_join(spans, ",").alias("offending_sentences")
    )


def quality_scores(
    spark: SparkSession, input_dir: str, *, threshold: float = GOOD_FROM
) -> DataFrame:
    """Return the probability that each document is high quality and whether its label was held out from training."""
    docs, labels = _read_training_tables(spark, input_dir, QUALITY_HOLD_OUT)
    scored = repartition_if_small(docs).select(
        "doc_id", train_quality(docs, labels).score().alias("score")
    )
    return scored.select(
        "doc_id", *_prediction_columns(col("score"), QUALITY_HOLD_OUT, threshold)
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing a few word substitutions."""
    benchmark = read_corpus_table(spark, input_dir, "benchmark")
    return decontamination.flag_contamination(
        read_documents(spark, input_dir), benchmark
    )


def near_duplicate_classes(
    spark: SparkSession, input_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return minhash.near_duplicates(read_documents(spark, input_dir), threshold).drop(
        *DOC_KEY_COLUMNS
    )


def document_lengths(
    spark: SparkSession,
    input_dir: str,
    *,
    limit: int = 4096,
    vocabulary: str = PIECE_VOCABULARY,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's length in bytes and tokens, and whether it exceeds the context limit."""
    tokenizer = token_counts.SentencePieceVocabulary(
        vocabulary_path(vocabulary, tokenizer_dir)
    )
    lengths = repartition_if_small(read_documents(spark, input_dir)).select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        token_counts.token_count(tokenizer).alias("n_tokens"),
    )
    return lengths.withColumn("over_limit", col("n_tokens") > limit)


def chat_examples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render each conversation with loss masks, once per participant in the assistant role."""
    return chat.rotate_perspectives(
        read_corpus_table(spark, input_dir, "conversations")
    )
