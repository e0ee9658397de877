"""TF-IDF vectors of word shingles, with document frequencies counted over the whole corpus.

Distinct texts are hash-partitioned into buckets. Each bucket pre-aggregates its shingle counts and sends them to
reducers, so even a shingle found in every text reaches its reducer only once per bucket. Reducers return totals only
for shingles found in multiple texts. Shingles unique to a text cannot match, so only their total weight is kept.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod

from parcelworks.llm import buckets
from parcelworks.llm.arrays import (
    combine_hashes,
    list_array,
    lengths_to_offsets,
    ragged_indices,
    run_start_mask,
    run_lengths,
    text_slices,
)
from parcelworks.llm.words import split_words

# Bytes of text per bucket. Each reducer receives the shingles of about this much text.
BUCKET_BYTES = 8 * 2**20
# TF-IDF and raw TF weightings. Maps the column of shared shingle weights to the column totalling the unique ones.
WEIGHTINGS = {"weights": "own_weight", "uses": "own_uses"}
# A shingle's shuffle key is its reducer id plus 40 more hash bits. Reducer size is independent of corpus size, so the
# collision rate stays at about one shingle in a million.
_ADDRESS_BITS = 40
_MAX_BUCKETS = 2 ** (64 - _ADDRESS_BITS) - 1
_COUNT_LAYOUT = {"low_bits": "<u4", "high_bits": "u1", "sender": "<u4", "texts": "<i8"}


def _term_frequencies(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, shingle hash and term frequency for each distinct shingle of each text."""
    words = split_words(texts)
    row_ids, positions = ragged_indices(
        np.maximum(words.counts - length + 1, np.minimum(words.counts, 1))
    )
    starts = words.offsets[row_ids] + positions
    n_words = words.counts[row_ids]
    shingles = combine_hashes(
        *(
            words.hashes.take(starts + n, mode="clip") * (n < n_words)
            for n in range(length)
        )
    )
    order = np.argsort(shingles)
    shingles = shingles[
        order[
            np.argsort(
                row_ids[order].astype(np.min_scalar_type(len(texts))), kind="stable"
            )
        ]
    ]
    is_run_start = run_start_mask(row_ids, shingles)
    return row_ids[is_run_start], shingles[is_run_start], run_lengths(is_run_start)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["text_key"].to_numpy(), return_index=True)[1])


def _unpack_local_hash(counts: buckets.Records) -> np.ndarray:
    return counts["high_bits"].astype(np.uint64) << np.uint64(32) | counts["low_bits"]


def _aggregate_document_frequencies(route: buckets.Route, rows: pa.Table) -> pa.Table:
    counts = buckets.unpack_records(rows, _COUNT_LAYOUT)
    shingle_ids, _ = pd.factorize(_unpack_local_hash(counts))
    counts["texts"] = np.bincount(shingle_ids, counts["texts"])[shingle_ids]
    shared = buckets.take(counts, counts["texts"] > 1)
    totals = shared | {
        "sender": np.full(len(shared["sender"]), rows["bucket"][0].as_py())
    }
    return pa.table(route.pack(totals, shared["sender"]))


@dataclass(frozen=True)
class _TfidfWeighter:
    length: int
    min_shared: float
    n_texts: int
    route: buckets.Route

    def _address(self, shingles: np.ndarray) -> np.ndarray:
        return shingles % np.uint64(self.route.n_buckets << _ADDRESS_BITS)

    def ask(self, rows: pa.Table) -> pa.Table:
        texts = rows["text"].combine_chunks()
        shingles = np.concatenate(
            [
                _term_frequencies(texts[part], self.length)[1]
                for part in text_slices(texts)
            ]
        )
        keys, counts = np.unique(self._address(shingles), return_counts=True)
        sender = np.broadcast_to(rows["bucket"][0].as_py(), len(counts))
        partial_counts = {
            "low_bits": keys,
            "high_bits": keys >> np.uint64(32),
            "sender": sender,
            "texts": counts,
        }
        return pa.table(
            self.route.pack(partial_counts, keys >> np.uint64(_ADDRESS_BITS))
        )

    def weigh(self, rows: pa.Table, packed_totals: pa.Table) -> pa.Table:
        totals = buckets.unpack_records(packed_totals, _COUNT_LAYOUT)
        shingle_index = pd.Index(
            totals["sender"].astype(np.uint64) << np.uint64(_ADDRESS_BITS)
            | _unpack_local_hash(totals)
        )
        frequencies = np.append(totals["texts"], 1)
        texts, vectors = rows["text"].combine_chunks(), []
        for part in text_slices(texts):
            keys = rows["text_key"][part]
            row_ids, shingles, tf = _term_frequencies(texts[part], self.length)
            doc_freq = frequencies[shingle_index.get_indexer(self._address(shingles))]
            weights, is_shared = (
                tf * (1 + np.log((1 + self.n_texts) / (1 + doc_freq))),
                doc_freq > 1,
            )
            offsets = lengths_to_offsets(
                np.bincount(row_ids[is_shared], minlength=len(keys))
            )
            columns = {
                "text_key": keys,
                "shingles": list_array(offsets, shingles[is_shared].view(np.int64)),
            }
            meets_threshold = np.zeros(len(keys), bool)
            for (shared_col, unique_col), values in zip(
                WEIGHTINGS.items(), (weights, tf.astype(np.int32)), strict=True
            ):
                unique, shared = (
                    np.bincount(row_ids, values * mask, len(keys))
                    for mask in (~is_shared, is_shared)
                )
                columns |= {
                    shared_col: list_array(offsets, values[is_shared]),
                    unique_col: unique.astype(float),
                }
                meets_threshold |= (shared > 0) & (
                    shared >= self.min_shared * (shared + unique)
                )
            vectors.append(pa.table(columns).filter(meets_threshold))
        return pa.concat_tables(vectors)


def tfidf_vectors(
    texts: DataFrame, length: int = 5, min_shared: float = 0.0
) -> DataFrame:
    """Return a TF-IDF vector for each distinct text that shares at least ``min_shared`` of its weight with others.

    ``texts`` has columns ``text_key`` and ``text``. Each output row has ``text_key``, the ``shingles`` also found in
    other texts, their ``weights``, and ``own_weight``, the total weight of the rest. A shingle is ``length``
    consecutive words, or all words of a shorter text. Its weight is ``tf * (1 + ln((1 + N) / (1 + n)))``, where ``n``
    of the ``N`` distinct texts contain it. Exact duplicates count once; otherwise a heavily duplicated text would have
    negligible weight compared with even a small edit. Texts with no shared shingles are omitted.

    Near duplicates all count toward IDF, so ``uses`` and ``own_uses`` hold the same vector as raw term frequencies,
    which do not depend on other texts. A text is included if it reaches ``min_shared`` under either weighting.
    """
    sizes = texts.select("text_key", octet_length("text").alias("bytes")).distinct()
    n_texts, n_bytes = sizes.agg(count("*"), F.sum("bytes")).first()
    n_buckets = min(
        buckets.bucket_count(texts.sparkSession, n_bytes, BUCKET_BYTES), _MAX_BUCKETS
    )
    route = buckets.Route.to(n_buckets, _COUNT_LAYOUT)
    weighter = _TfidfWeighter(length, min_shared, n_texts, route)

    bucketed = texts.select(
        pmod("text_key", lit(n_buckets)).cast("int").alias("bucket"), "text_key", "text"
    )
    partitioned = buckets.repartition_by_bucket(
        bucketed.mapInArrow(
            _deduplicate_batches, "bucket int, text_key long, text string"
        ),
        n_buckets,
    )
    by_bucket = partitioned.dropDuplicates(["bucket", "text_key"]).groupBy("bucket")
    partial_counts = route.deliver(
        by_bucket.applyInArrow(lambda rows: weighter.ask(rows), route.schema)
    )
    totals = route.deliver(
        partial_counts.applyInArrow(
            lambda rows: _aggregate_document_frequencies(route, rows), route.schema
        )
    )
    return by_bucket.cogroup(totals).applyInArrow(
        lambda rows, packed_totals: weighter.weigh(rows, packed_totals),
        "text_key long, shingles array<long>, "
        "weights array<double>, own_weight double, uses array<int>, own_uses double",
    )
