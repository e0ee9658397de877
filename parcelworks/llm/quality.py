"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

Runs of symbols count as tokens, and a token that repeats the previous one is replaced by a repeat marker, so symbol
noise and repetition are detected regardless of vocabulary. Each feature value is the square root of the n-gram's
relative frequency in the text. This gives every vector unit L2 norm, so a pattern has the same weight in short and
long texts.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from parcelworks.functions.columns import ColumnOrName
from parcelworks.llm.arrays import combine_hashes, run_start_mask, text_slices
from parcelworks.llm.corpus import sanitize_text
from parcelworks.llm.training import (
    Sample,
    SampleLimits,
    fit_on_executor,
    sample_labelled_texts,
)
from parcelworks.llm.words import split_words

_REPEAT_MARKER = np.uint64(1)


@dataclass(frozen=True)
class FtrlSettings:
    """Feature, regularization and learning rate settings. The rate is ``alpha / (beta + sqrt(sum(gradient ** 2)))``."""

    longest_gram: int = 2
    hash_bits: int = 20
    alpha: float = 4.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.001
    passes: int = 5


def _vectorize(
    texts: pa.Array, settings: FtrlSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix in COO format (rows, columns, values), with one row per text, sorted by row."""
    words = split_words(texts, with_symbols=True)
    hash_bits = settings.hash_bits
    text_ids = words.owners
    tokens = np.where(
        run_start_mask(text_ids, words.hashes), words.hashes, _REPEAT_MARKER
    )
    keys = []
    for length in range(1, settings.longest_gram + 1):
        count = max(len(tokens) - length + 1, 0)
        columns = combine_hashes(
            *(tokens[i : i + count] for i in range(length))
        ) >> np.uint64(64 - hash_bits)
        keys.append(
            (text_ids[:count] << hash_bits | columns.view(np.int64))[
                text_ids[:count] == text_ids[length - 1 :]
            ]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> hash_bits
    return (
        rows,
        (keys & (2**hash_bits - 1)).astype(np.int32),
        np.sqrt(counts / np.bincount(rows, counts)[rows]),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class QualityModel:
    """A sparse model with at most ``2 ** hash_bits`` nonzero weights, small enough to serialize with each task."""

    settings: FtrlSettings
    columns: np.ndarray
    weights: np.ndarray
    intercept: float

    def score_texts(self, texts: pa.Array) -> pa.Array:
        weights = np.zeros(2**self.settings.hash_bits, np.float32)
        log_odds = np.full(len(texts), self.intercept)
        weights[self.columns] = self.weights
        for chunk in text_slices(texts):
            rows, columns, values = _vectorize(texts[chunk], self.settings)
            log_odds[chunk] += np.bincount(
                rows, weights[columns] * values, chunk.stop - chunk.start
            )
        return pa.array(_sigmoid(log_odds))

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that the full text is high quality. Null or empty text uses only the intercept.

        Rows are scored independently, so duplicate rows, ties, other columns and empty tables need no special handling.
        """
        return arrow_udf(lambda texts: self.score_texts(texts), "double")(
            sanitize_text(text)
        )


def fit_ftrl(
    settings: FtrlSettings, sample: Sample
) -> tuple[np.ndarray, np.ndarray, float]:
    """Train with FTRL-Proximal and return the feature indices, their nonzero weights and the intercept.

    Each example is scored with the weights that minimize the cumulative regularized loss so far.
    """
    intercept_idx = 2**settings.hash_bits
    examples = []
    for chunk in text_slices(sample.texts):
        rows, columns, values = _vectorize(sample.texts[chunk], settings)
        ends = np.searchsorted(rows, np.arange(1, chunk.stop - chunk.start))
        examples += zip(
            np.split(columns, ends),
            np.split(values.astype(np.float32), ends),
            strict=True,
        )
    grad_sums = np.zeros(intercept_idx + 1)
    sq_grad_sums = np.zeros(intercept_idx + 1)

    def compute_weights(columns: np.ndarray) -> np.ndarray:
        soft_thresholded = grad_sums[columns] - grad_sums[columns].clip(
            -settings.l1, settings.l1
        )
        return -soft_thresholded / (
            (settings.beta + np.sqrt(sq_grad_sums[columns])) / settings.alpha
            + settings.l2
        )

    # Shuffle the examples: the sample is in hash order, and each class spans a different range of hashes.
    order = pd.util.hash_array(np.arange(len(examples))).argsort()
    for i in np.tile(order, settings.passes):
        columns, values = np.append(examples[i][0], intercept_idx), np.append(
            examples[i][1], 1.0
        )
        weights = compute_weights(columns)
        old_sq_sums = sq_grad_sums[columns]
        gradient = (
            sample.weights[i] * (_sigmoid(weights @ values) - sample.labels[i]) * values
        )
        sq_grad_sums[columns] = new_sq_sums = old_sq_sums + gradient**2
        grad_sums[columns] += (
            gradient
            - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums)) / settings.alpha * weights
        )

    weights = compute_weights(np.arange(intercept_idx + 1))
    nonzero_idx = np.flatnonzero(weights[:intercept_idx])
    return (
        nonzero_idx.astype(np.int32),
        weights[nonzero_idx].astype(np.float32),
        float(weights[intercept_idx]),
    )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: FtrlSettings = FtrlSettings(),
    bound: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Train on the texts in ``docs`` that have ``labels`` (``doc_id``, ``quality``), up to the limits in ``bound``.

    See ``sample_labelled_texts`` for how null, duplicate and conflicting labels are handled. With no labels, every text
    scores 0.5.
    """
    sample = sample_labelled_texts(docs, labels, "quality", bound)
    return QualityModel(settings, *fit_on_executor(sample, partial(fit_ftrl, settings)))
