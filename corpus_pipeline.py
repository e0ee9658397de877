"""Convert raw documents to token IDs: ``spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR``.

Each stage's output is materialized in the shared scratch directory before the next stage reads it. Filter stages
pass retained rows through unchanged, including any extra columns. Null text is treated as empty but remains null.
Each row is evaluated on its own text, even if its ID is null or duplicated. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from parcelworks import storage
from parcelworks.llm import decontamination, jobs, minhash, pii
from parcelworks.llm.corpus import read_corpus_table
from parcelworks.operators.lineage import discard, materialize
from parcelworks.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on ``sf_dir``. Keep all rows if it has no labels."""
    return docs.filter(jobs.fit_toxicity(spark, sf_dir).score() < jobs.TOXIC_FROM)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Null and empty texts form one cluster."""
    return minhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and set ``n_chars`` to the redacted text's length. No rows are dropped."""
    return docs.withColumn("text", pii.redact("text", pii.find_pii_spans())).withColumn(
        "n_chars", length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids``, token count, and digests of the token IDs and decoded text."""
    return jobs.tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = jobs.read_documents(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            discard(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mask and tokenize a corpus."
    )
    parser.add_argument(
        "input_dir", help="folder that holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="new folder for the token ids")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    try:
        run_pipeline(spark, args.input_dir).write.parquet(args.output_dir)
    finally:
        storage.remove_scratch_folders(spark)


if __name__ == "__main__":
    main()
