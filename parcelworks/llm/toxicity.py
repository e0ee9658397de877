"""Toxicity classification by multiple-instance learning: a document is toxic if any of its sentences is.

Labels are per document. Each sentence is scored from the weights of its words and word prefixes, and the document score
is the noisy-or of those scores, ``1 - (1 - leak) * product(1 - sentence score)``. Training assigns weight to the
sentences that explain the labels, so the same model also locates them. Weights are non-negative and a sentence with no
known features scores 0, so neither length nor benign padding changes a document's score.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from parcelworks.functions.columns import ColumnOrName
from parcelworks.llm.arrays import (
    list_array,
    map_slices,
    splitmix64,
    lengths_to_offsets,
    run_start_mask,
    text_slices,
)
from parcelworks.llm.corpus import sanitize_text
from parcelworks.llm.training import (
    Sample,
    SampleLimits,
    fit_on_executor,
    sample_labelled_texts,
)
from parcelworks.llm.words import Words, split_words

SENTENCE_TERMINATORS = ".!?\n。！？"
# Minimum score for a sentence to be reported as offending.
TOXICITY_THRESHOLD = 0.5
# Word prefixes of these lengths are also features, so the model generalizes to unseen inflections.
STEM_LENGTHS = range(3, 11)
# Feature selection keeps the most informative features that are at least MIN_LIFT times as frequent in toxic texts.
MAX_FEATURES = 20_000
MIN_LIFT = 4
# A prefix must be shared by this many distinct words, or it would only spread one word's weight to benign words.
MIN_STEM_WORDS = 3
# Log-odds of a sentence before any feature weights are added.
BIAS = -3.0
# L1 penalty in log-likelihood per unit of weight, divided by each feature's importance (adaptive lasso).
SPARSITY_PENALTY = 30.0
# Weight of a toxic text relative to a clean one. False negatives cost more than false positives.
TOXIC_CLASS_WEIGHT = 4.0
# Optimizer schedule.
STEPS, LEARNING_RATE = 400, 0.15


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the source word index and the hash of each word and prefix feature."""
    word_ids = [np.arange(len(words.hashes))]
    hashes = [splitmix64(words.hashes)]
    lengths = words.ends - words.starts
    for length in STEM_LENGTHS:
        word_ids.append(word_ids[-1][lengths[word_ids[-1]] > length])
        starts = words.starts[word_ids[-1]]
        hashes.append(words.hash_span(starts, starts + length))
    return np.concatenate(word_ids), np.concatenate(hashes)


@dataclass(frozen=True)
class _SentenceFeatures:
    """Sentences with at least one known feature, and their sparse sentence-feature matrix."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sentences: np.ndarray
    features: np.ndarray

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return BIAS + np.bincount(
            self.sentences, weights[self.features], len(self.owners)
        )


def _build_sentence_features(
    texts: pa.Array, vocabulary: pd.Index
) -> _SentenceFeatures:
    parts, sentence_offset = [], 0
    for part in text_slices(texts):
        words = split_words(texts[part])
        word_ids, hashes = _extract_features(words)
        features = vocabulary.get_indexer(hashes)
        terminators = np.flatnonzero(
            np.isin(words.codes, [*map(ord, SENTENCE_TERMINATORS)], kind="sort")
        )
        is_sentence_start = run_start_mask(
            words.owners, np.searchsorted(terminators, words.starts)
        )
        bounds = np.append(np.flatnonzero(is_sentence_start), len(is_sentence_start))
        matched, sentences = np.unique(
            np.searchsorted(bounds, word_ids[features >= 0], "right") - 1,
            return_inverse=True,
        )
        first_words = bounds[matched]
        last_words = bounds[matched + 1] - 1
        row_ids = words.owners[first_words]
        starts, ends = (
            np.array([words.starts[first_words], words.ends[last_words]])
            - words.text_offsets[row_ids]
        )
        parts.append(
            (
                row_ids + part.start,
                starts,
                ends,
                sentences + sentence_offset,
                features[features >= 0],
            )
        )
        sentence_offset += len(matched)
    return _SentenceFeatures(*map(np.concatenate, zip(*parts, strict=True)))


def _hazards(logits: np.ndarray) -> np.ndarray:
    """Return each sentence's hazard, ``-ln(1 - score)``. Hazards are additive under noisy-or."""
    return np.logaddexp(0, logits) - np.logaddexp(0, BIAS)


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-or toxicity classifier. With at most ``MAX_FEATURES`` weights, it is small enough for task closures."""

    features: np.ndarray
    weights: np.ndarray
    leak: float
    """Baseline score of a text with no toxic features, including an empty text."""

    def assess_texts(
        self, texts: pa.Array, min_score: float = TOXICITY_THRESHOLD
    ) -> pa.StructArray:
        matrix = _build_sentence_features(texts, pd.Index(self.features))
        hazards = _hazards(matrix.logits(self.weights))
        doc_scores = 1 - (1 - self.leak) * np.exp(
            -np.bincount(matrix.owners, hazards, len(texts))
        )
        scores = -np.expm1(-hazards)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, matrix.owners, scores)
        is_toxic = (
            scores
            >= np.where(
                doc_scores >= min_score, max_scores.clip(max=min_score), min_score
            )[matrix.owners]
        )
        offsets = lengths_to_offsets(
            np.bincount(matrix.owners[is_toxic], minlength=len(texts))
        )
        sentences = pa.StructArray.from_arrays(
            [matrix.starts, matrix.ends, scores], ["start", "end", "score"]
        )
        offending = list_array(offsets, sentences.filter(is_toxic))
        return pa.StructArray.from_arrays(
            [pa.array(doc_scores), offending], ["score", "sentences"]
        )

    def assess(
        self, text: ColumnOrName = "text", min_score: float = TOXICITY_THRESHOLD
    ) -> Column:
        """Return a struct of the text's ``score`` and its offending ``sentences``, computed in a single pass."""
        return_type = "struct<score: double, sentences: array<struct<start: long, end: long, score: double>>>"
        return arrow_udf(
            lambda texts: self.assess_texts(texts, min_score), return_type
        )(sanitize_text(text))

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that the text is toxic. Null and empty texts score ``leak``.

        Rows are scored independently, so duplicate rows, ties, other columns and empty tables need no special handling.
        """
        return self.assess(text)["score"]

    def offending_sentences(
        self, text: ColumnOrName = "text", min_score: float = TOXICITY_THRESHOLD
    ) -> Column:
        """Return the sentences scoring at least ``min_score`` as an array of (``start``, ``end``, ``score``) structs.

        Offsets are in code points and ``end`` is exclusive. If the text reaches ``min_score`` but no single sentence
        does, the highest-scoring sentence is returned.
        """
        return self.assess(text, min_score)["sentences"]


def _features_by_text(texts: pa.Array) -> np.ndarray:
    """Return all feature hashes, deduplicated within each text."""
    words = split_words(texts)
    word_ids, hashes = _extract_features(words)
    return hashes[~pd.Index(hashes + splitmix64(words.owners[word_ids])).duplicated()]


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    lowered = words.codes.tobytes().decode("utf-32-le")
    word_ids = np.unique(words.hashes, return_index=True)[1]
    return pa.array(
        map(
            lowered.__getitem__,
            map(slice, words.starts[word_ids], words.ends[word_ids]),
        ),
        pa.string(),
    )


def _candidate_features(texts: pa.Array) -> np.ndarray:
    """Return the hashes of all words, and of the prefixes shared by at least ``MIN_STEM_WORDS`` distinct words."""
    words = split_words(map_slices(_distinct_words, texts).unique())
    word_hashes, stems = np.split(_extract_features(words)[1], [len(words.hashes)])
    stems, n_words = np.unique(stems, return_counts=True)
    return np.union1d(word_hashes, stems[n_words >= MIN_STEM_WORDS])


def _document_frequencies(vocabulary: pd.Index, texts: pa.Array) -> np.ndarray:
    counts = np.zeros(len(vocabulary) + 1)
    for part in text_slices(texts):
        np.add.at(counts, vocabulary.get_indexer(_features_by_text(texts[part])), 1.0)
    return counts[:-1]


def _select_features(sample: Sample) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected features and their importance: document frequency in toxic texts times log lift."""
    toxic, clean = (sample.texts.filter(sample.labels == value) for value in (1, 0))
    vocabulary = pd.Index(_candidate_features(toxic))
    toxic_counts = _document_frequencies(vocabulary, toxic)
    clean_counts = _document_frequencies(vocabulary, clean)
    lift = toxic_counts / len(toxic) / ((clean_counts + 0.5) / (len(clean) + 1))
    eligible = np.flatnonzero((lift >= MIN_LIFT) & (toxic_counts > 1))
    importance = toxic_counts[eligible] * np.log(lift[eligible])
    top_indices = np.argsort(-importance, kind="stable")[:MAX_FEATURES]
    return vocabulary.to_numpy()[eligible[top_indices]], importance[top_indices]


def fit_noisy_or(sample: Sample) -> tuple[np.ndarray, np.ndarray, float]:
    """Maximize the L1-penalized log-likelihood with projected Adam, and return the features, weights and leak."""
    prior = (sample.weights @ sample.labels + 0.5) / (len(sample.labels) + 1)
    if len(set(sample.labels)) < 2:
        return np.empty(0, np.uint64), np.empty(0), float(prior)
    features, importance = _select_features(sample)
    matrix = _build_sentence_features(sample.texts, pd.Index(features))
    costs = sample.weights * np.where(sample.labels, TOXIC_CLASS_WEIGHT, 1)
    penalties = SPARSITY_PENALTY / importance
    # The last parameter is the log of the leak hazard.
    parameters = np.append(np.zeros(len(features)), np.log(prior))
    momentum = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        logits = matrix.logits(parameters[:-1])
        leak = np.exp(parameters[-1])
        hazards = leak + np.bincount(
            matrix.owners, _hazards(logits), len(sample.labels)
        )
        text_grad = costs * (1 + sample.labels / np.expm1(-hazards))
        sentence_grad = text_grad[matrix.owners] / (1 + np.exp(-logits))
        feature_grad = np.bincount(
            matrix.features, sentence_grad[matrix.sentences], len(features)
        )
        # Warm up the penalty, since even an informative feature has a small gradient at zero weight.
        gradient = np.append(
            feature_grad + penalties * min(1, 4 * step / STEPS), leak * text_grad.sum()
        )
        momentum = 0.9 * momentum + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        parameters -= (
            LEARNING_RATE
            * min(1, 4 - 4 * step / STEPS)
            * momentum
            / (np.sqrt(second_moment) + 1e-8)
        )
        parameters[:-1] = parameters[:-1].clip(min=0)
    is_nonzero = parameters[:-1] > 0
    leak_odds = np.expm1(np.exp(parameters[-1])) / TOXIC_CLASS_WEIGHT
    return (
        features[is_nonzero],
        parameters[:-1][is_nonzero],
        float(leak_odds / (1 + leak_odds)),
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Train on the texts of ``docs`` labelled in ``labels`` (``doc_id``, ``toxic``), up to the limits in ``bound``.

    See ``sample_labelled_texts`` for how null, duplicate and conflicting labels are handled. If either class is
    missing, every text gets the same score: roughly the fraction of toxic labels, or 0.5 if there are no labels.
    """
    return ToxicityModel(
        *fit_on_executor(
            sample_labelled_texts(docs, labels, "toxic", bound), fit_noisy_or
        )
    )
