"""Sampling of labelled texts for classifier training. Scoring always covers the whole corpus."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, count_if, crc32, octet_length

from parcelworks.llm.corpus import select_keyed_texts
from parcelworks.operators.joins import join_skewed
from parcelworks.operators.lineage import materialize_with_metrics


@dataclass(frozen=True)
class SampleLimits:
    """Maximum training sample size, split evenly between the classes. A class within its limits is used in full."""

    max_texts: int = 40_000
    max_bytes: int = 32 * 2**20


@dataclass(frozen=True)
class Sample:
    """A training sample of distinct, untruncated texts, sorted by text hash."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray
    """Sample weights that restore the original class proportions, normalized to a mean of 1."""

    @classmethod
    def of(cls, rows: pa.Table) -> "Sample":
        """Build a sample from the full output of ``sample_labelled_texts``."""
        rows = rows.sort_by("text_key")
        return cls(
            rows["text"].combine_chunks(),
            rows["label"].to_numpy(),
            rows["weight"].to_numpy(),
        )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits = SampleLimits(),
) -> DataFrame:
    """Return a deterministic, stratified sample of the texts whose ``label_col`` in ``labels`` is 0 or 1.

    Labels are joined on ``doc_id``. The output columns are ``text_key``, ``text``, ``label`` and ``weight``. Duplicate
    texts count once. Conflicting labels are resolved by majority vote, with ties going to 1. Labels that are null or
    match no document are ignored.
    """
    texts = select_keyed_texts(docs)
    votes = labels.filter(col(label_col).isin(0, 1)).groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    sizes = texts.select("doc_id", "text_key", octet_length("text").alias("bytes"))
    text_votes = join_skewed(
        sizes, votes.agg(avg(label_col).alias("vote")), ["doc_id"]
    ).groupBy("text_key", "bytes")
    labelled, class_counts = materialize_with_metrics(
        text_votes.agg((avg("vote") >= 0.5).cast("int").alias("label")),
        negative=count_if(col("label") == 0),
        positive=count_if(col("label") == 1),
    )

    class_samples = []
    for value in (0, 1):
        candidates = labelled.filter(
            (col("label") == value) & (col("bytes") <= limits.max_bytes // 2)
        )
        selected = candidates.orderBy("text_key").limit(limits.max_texts // 2).toArrow()
        class_samples.append(
            selected.filter(
                np.cumsum(selected["bytes"].to_numpy()) <= limits.max_bytes // 2
            )
        )
    keys = pa.concat_tables(class_samples)
    classes = keys["label"].to_numpy()
    weights = (
        np.array([class_counts["negative"], class_counts["positive"]])[classes]
        / np.bincount(classes)[classes]
    )
    weights *= len(weights) / max(weights.sum(), 1)
    weighted_keys = pa.table(
        {"text_key": keys["text_key"].to_numpy(), "label": classes, "weight": weights}
    )
    sampled_texts = texts.join(
        broadcast(docs.sparkSession.createDataFrame(weighted_keys)), "text_key"
    )
    return sampled_texts.select("text_key", "text", "label", "weight").dropDuplicates(
        ["text_key"]
    )


def fit_on_executor(sample: DataFrame, fit: Callable[[Sample], tuple]) -> tuple:
    """Run ``fit`` on a bounded sample in one task and return its parameters. No text is collected to the driver."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            local_sample = Sample.of(pa.Table.from_batches([first_batch, *batches]))
            yield pa.record_batch({"parameters": [pickle.dumps(fit(local_sample))]})

    fitted = (
        sample.repartition(1).mapInArrow(fit_partition, "parameters binary").collect()
    )
    empty_sample = Sample(pa.array([], pa.string()), np.empty(0, int), np.empty(0))
    return pickle.loads(fitted[0].parameters) if fitted else fit(empty_sample)
