"""Corpus table schemas and document keys.

Operators read only ``doc_id`` and ``text`` from their input, so other columns cannot collide with intermediate ones.
Null text is treated as empty. Neither column has to be unique: together they form a composite key, so rows that share
both count as one document and each gets that document's result. Where order matters, null ids sort last and ties are
broken by the hash of the text. Text is never truncated.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    xxhash64,
)

from parcelworks.functions.columns import ColumnOrName
from parcelworks.operators.joins import join_skewed
from parcelworks.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}
# Composite key that identifies a document and defines the corpus sort order. Both columns are non-null.
DOC_KEY_COLUMNS = ["id_key", "text_key"]
_MAX_DOC_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<input_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(input_dir, name))


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def _key_columns() -> list[Column]:
    id_key = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return [id_key.alias("id_key"), xxhash64(sanitize_text()).alias("text_key")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the full sanitized ``text`` and ``DOC_KEY_COLUMNS``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().alias("text"),
        *_key_columns()
    )


def _select_keyed_rows(docs: DataFrame) -> DataFrame:
    return docs.select(struct("*").alias("row"), *_key_columns())


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``keys`` on ``DOC_KEY_COLUMNS``, returning the remaining rows unchanged."""
    return join_skewed(
        _select_keyed_rows(docs),
        keys.select(*DOC_KEY_COLUMNS),
        DOC_KEY_COLUMNS,
        "left_anti",
    ).select("row.*")


def select_one_row_per_document(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` deterministically, returning one unchanged row per document whose key is in ``keys``."""
    dedup_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(
        xxhash64(col("row").cast("string"))
    )
    deduplicated = (
        _select_keyed_rows(docs)
        .withColumn("number", row_number().over(dedup_window))
        .filter("number = 1")
    )
    return deduplicated.join(keys, DOC_KEY_COLUMNS, "left_semi").select("row.*")
