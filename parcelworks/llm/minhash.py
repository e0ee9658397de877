"""Near-duplicate detection with weighted MinHash over TF-IDF shingles.

Uses improved consistent weighted sampling (Ioffe, 2010): two vectors produce the same sample with probability equal to
their weighted Jaccard similarity. Samples are grouped into LSH bands, and texts that share a band are verified by
computing the exact similarity.

IDF weighting lets duplicates match even when their boilerplate differs. However, it also downweights content shared by
many near duplicates, so the same edits reduce similarity more in a larger cluster. Each vector is therefore also
sampled and verified using raw term frequencies, which are independent of the rest of the corpus.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelworks.errors import InputError
from parcelworks.llm.arrays import (
    combine_hashes,
    list_array,
    splitmix64,
    lengths_to_offsets,
)
from parcelworks.llm.corpus import select_keyed_texts, select_one_row_per_document
from parcelworks.llm.linking import (
    TILE_BYTES,
    assign_duplicate_classes,
    find_duplicate_components,
)
from parcelworks.llm.shingles import WEIGHTINGS, tfidf_vectors
from parcelworks.operators.lineage import discard, materialize

# Floating-point sums depend on summation order; rounding error must not reject a pair exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9
_SHINGLES_PER_BATCH = 512
_SKETCH_SCHEMA = "text_key long, bands array<long>, oddness double, bytes long"


class WeightedMinHashSampler:
    """Draws a fixed number of consistent samples per vector, deriving each shingle's random values from its hash."""

    def __init__(self, num_samples: int) -> None:
        self._factors = (splitmix64(np.arange(1, num_samples + 1)) | np.uint64(1))[
            :, None
        ]
        # Lookup table of Gamma(2, 1) quantiles, indexed by 16 random bits.
        grid = np.linspace(0, 20, 2**18)
        probabilities = (np.arange(2**16) + 0.5) / 2**16
        self._gamma = np.interp(
            probabilities, 1 - (1 + grid) * np.exp(-grid), grid
        ).astype(np.float32)
        self._log_gamma = np.log(self._gamma)

    def _best(
        self, shingles: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        bits = self._factors * shingles
        bits ^= bits >> np.uint64(32)
        bits *= self._factors
        fields = bits.view("<u2").reshape(*bits.shape, 4)
        step = self._gamma.take(fields[..., 3])
        log_scale = self._log_gamma.take(fields[..., 2])
        phase = fields[..., 1] * np.float32(2**-16)
        level = np.floor(
            np.log(weights).astype(np.float32)[..., None, :] / step + phase
        )
        log_cost = log_scale - step * (level - phase + 1)
        min_idx = log_cost.argmin(axis=-1, keepdims=True)
        costs, levels = (
            np.take_along_axis(values, min_idx, -1).ravel()
            for values in (log_cost, level)
        )
        return costs, combine_hashes(
            shingles[min_idx.ravel()], levels.astype(np.int64).view(np.uint64)
        )

    def sample(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of the selected shingle and its quantized weight for each sample.

        Weights must be positive. If ``weights`` has multiple rows, their samples are concatenated in row order.
        """
        chunks = (
            slice(start, start + _SHINGLES_PER_BATCH)
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH)
        )
        chunk_minima = (
            self._best(shingles[chunk].view(np.uint64), weights[..., chunk])
            for chunk in chunks
        )
        costs, hashes = zip(*chunk_minima, strict=True)
        return np.array(hashes)[np.argmin(costs, axis=0), np.arange(len(hashes[0]))]


def _compute_sketches(
    bands: int, band_samples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sampler = WeightedMinHashSampler(bands * band_samples)
    band_ids = np.arange(len(WEIGHTINGS) * bands, dtype=np.uint64)
    for vectors in batches:
        hashes = np.empty((len(vectors), len(band_ids)), np.uint64)
        mean_idfs = np.empty(len(vectors))
        for row, (
            key,
            shingles,
            weights,
            unshared_weight,
            tf,
            unshared_tf,
        ) in enumerate(zip(*vectors.columns, strict=True)):
            # Collapse a text's unshared shingles into a single feature; this preserves all pairwise similarities.
            shingles = np.append(shingles.values.to_numpy(), key.as_py())
            weights = np.append(weights.values.to_numpy(), unshared_weight.as_py())
            tf = np.append(tf.values.to_numpy(), unshared_tf.as_py())
            samples = sampler.sample(
                shingles[tf > 0], np.stack([weights[tf > 0], tf[tf > 0]])
            )
            hashes[row] = combine_hashes(
                band_ids, *np.hstack(samples.reshape(-1, band_samples, bands))
            )
            # Mean IDF is lowest at the centre of a cluster, even one so large that its members share edits.
            mean_idfs[row] = weights.sum() / tf.sum()
        yield pa.record_batch(
            {
                "text_key": vectors["text_key"],
                "bands": list_array(
                    np.arange(len(vectors) + 1) * len(band_ids),
                    hashes.ravel().view(np.int64),
                ),
                "oddness": mean_idfs,
                "bytes": 20
                * (vectors["shingles"].value_lengths().to_numpy().astype(np.int64) + 4),
            }
        )


def _weighted_jaccard_matcher(
    threshold: float, tile: pa.Table
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a predicate for similarity >= ``threshold`` under either weighting (one row of weights and sums each)."""
    shingles = tile["shingles"].combine_chunks()
    weights = np.stack(
        [tile[name].combine_chunks().flatten().to_numpy() for name in WEIGHTINGS]
    )
    lengths = shingles.value_lengths().to_numpy()
    offsets, (columns, vocabulary) = lengths_to_offsets(lengths), pd.factorize(
        shingles.flatten().to_numpy()
    )
    shared_totals = np.add.reduceat(weights, offsets[:-1], axis=1)
    totals = shared_totals + np.stack(
        [tile[name].to_numpy() for name in WEIGHTINGS.values()]
    )

    def is_match(row: int, candidates: np.ndarray) -> np.ndarray:
        min_overlap = (
            threshold / (1 + threshold) * (totals[:, [row]] + totals[:, candidates])
        )
        mask = (
            np.minimum(shared_totals[:, [row]], shared_totals[:, candidates])
            >= min_overlap
        ).any(axis=0)
        row_slice = slice(offsets[row], offsets[row + 1])
        dense = np.zeros((len(weights), len(vocabulary)))
        dense[:, columns[row_slice]] = weights[:, row_slice]
        sizes = lengths[candidates[mask]]
        starts = lengths_to_offsets(sizes)[:-1]
        indices = np.repeat(offsets[candidates[mask]] - starts, sizes) + np.arange(
            sizes.sum()
        )
        overlap = np.minimum(
            dense.take(columns[indices], axis=1), weights.take(indices, axis=1)
        )
        mask[mask] = (
            np.add.reduceat(overlap, starts, axis=1) >= min_overlap[:, mask]
        ).any(axis=0)
        return mask

    return is_match


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    shingle_words: int = 5,
    bands: int = 28,
    band_samples: int = 5,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Group documents into duplicate classes by identical text or weighted Jaccard similarity >= ``threshold``.

    Similarity is the maximum of the TF-IDF and raw term frequency scores. Near duplicates therefore match regardless of
    cluster size, as do texts that consist almost entirely of the same template.

    Returns ``doc_id``, ``class_id`` (the class's smallest id), ``class_size``, ``is_representative`` and the document
    key for each row of ``docs``. Every match is verified. A pair with similarity ``s`` shares no band with probability
    at most ``(1 - s ** band_samples) ** bands``: by default 1 in 67,000 at 0.8, and 1 in 13 million at 0.85.

    Case and punctuation are ignored. Texts without words match only identical texts, and null is treated as empty. Rows
    with the same id and text get the same result. A null id represents a class only if the class has no other id. Other
    columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise InputError("the threshold must be above 0 and at most 1")
    texts = select_keyed_texts(docs)
    threshold = threshold - _ROUNDING_TOLERANCE
    # The fraction of a text's weight in shared shingles is an upper bound on its similarity to any other text.
    vectors = materialize(tfidf_vectors(texts, shingle_words, min_shared=threshold))
    sketches = materialize(
        vectors.mapInArrow(
            partial(_compute_sketches, bands, band_samples), _SKETCH_SCHEMA
        )
    )
    components = find_duplicate_components(
        vectors, sketches, partial(_weighted_jaccard_matcher, threshold), tile_bytes
    )
    discard(vectors, sketches)
    return assign_duplicate_classes(texts.drop("text"), components)


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` class, choosing the smallest id and preserving all columns."""
    return select_one_row_per_document(
        docs, near_duplicates(docs, threshold).where("is_representative")
    )
