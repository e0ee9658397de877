"""Benchmark contamination detection in training text using spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions, so it tolerates substitutions
there. Benchmark and corpus seeds are joined, and each hit is verified against its context words. Full texts are never
shuffled: tasks emit only the seeds that pass a Bloom filter of the benchmark seeds, along with their context.
"""

import itertools
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftleft

from parcelworks.errors import InputError
from parcelworks.llm.arrays import combine_hashes, list_array, text_slices
from parcelworks.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    sanitize_text,
    exclude_documents,
)
from parcelworks.llm.words import Words, split_words
from parcelworks.operators.joins import join_skewed
from parcelworks.operators.lineage import materialize_with_count

# The Bloom filter uses a 64-bit word per seed, capped at 32 MB. Past the cap, more false positives reach the join.
MAX_FILTER_WORDS = 2**22
_FILTER_SHIFTS = (40, 46, 52, 58)
_HITS_AT_ONCE = 50_000


@dataclass(frozen=True)
class OverlapSettings:
    """Overlap criteria: a window of ``words`` consecutive words with at most ``substitutions`` mismatches.

    A shorter benchmark item must match exactly and in full, and an item shorter than every mask is ignored. The masks
    must be lossless: for any placement of the substitutions, at least one seed in the window must avoid them all.
    """

    words: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11111101", "11110111", "11001001111")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.words <= 32:
            raise InputError(
                "an overlap has at most 32 words, and fewer substitutions than words"
            )
        seeds = [
            {start + pos for pos in _set_bit_positions(mask)}
            for mask in self.masks
            for start in range(self.words - len(mask) + 1)
        ]
        for substituted in itertools.combinations(
            range(self.words), self.substitutions
        ):
            if not any(seed.isdisjoint(substituted) for seed in seeds):
                raise InputError(
                    f"the masks miss an overlap whose words {substituted} are substituted"
                )

    @property
    def lead(self) -> int:
        """The maximum offset, in words, of a seed from the start of an overlap that contains it."""
        return self.words - min(map(len, self.masks))


def _set_bit_positions(mask: str) -> list[int]:
    return [pos for pos, digit in enumerate(mask) if digit == "1"]


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that pass the Bloom filter."""
    indices = np.arange(len(seeds))
    words = bloom.take(seeds.view(np.int64) & (len(bloom) - 1))
    for shift in _FILTER_SHIFTS:
        matches = np.flatnonzero(
            words >> (seeds >> np.uint64(shift) & np.uint64(63)) & np.uint64(1)
        )
        indices = indices[matches]
        words = words[matches]
        seeds = seeds[matches]
    return indices


def _build_bloom_filter(seeds: DataFrame, count: int) -> np.ndarray:
    bloom = np.zeros(min(2 ** (2 * count).bit_length(), MAX_FILTER_WORDS), np.int64)
    bits = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    word_index = col("seed").bitwiseAND(len(bloom) - 1).alias("word")
    words = seeds.groupBy(word_index).agg(expr(f"bit_or({bits}) as bits")).toArrow()
    bloom[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bloom.view(np.uint64)


def _build_seed_context_batch(
    ids: pa.RecordBatch,
    words: Words,
    positions: np.ndarray,
    seeds: np.ndarray,
    overlap: OverlapSettings,
) -> pa.RecordBatch:
    row_indices = np.searchsorted(words.offsets, positions, "right") - 1
    context_pos = positions[:, None] + np.arange(-overlap.lead, overlap.words)
    in_bounds = (context_pos >= words.offsets[row_indices, None]) & (
        context_pos < words.offsets[row_indices + 1, None]
    )
    context_hashes = pa.array(
        words.hashes.take(context_pos, mode="clip").view(np.int64).ravel(),
        mask=~in_bounds.ravel(),
    )
    columns = [seeds.view(np.int64), positions - words.offsets[row_indices]]
    columns.append(
        list_array(
            np.arange(0, context_pos.size + 1, context_pos.shape[1]), context_hashes
        )
    )
    return pa.record_batch(
        [*ids.take(row_indices).columns, *columns],
        [*ids.column_names, "seed", "place", "around"],
    )


def _emit_seeds(
    overlap: OverlapSettings, bloom: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[part] for batch in batches for part in text_slices(batch["text"])
    ):
        words = split_words(rows["text"])
        remaining_words = words.offsets[1:].repeat(words.counts) - np.arange(
            len(words.hashes)
        )
        for mask_index, mask in enumerate(overlap.masks):
            count = max(len(remaining_words) - len(mask) + 1, 0)
            seeds = combine_hashes(
                *(words.hashes[pos : pos + count] for pos in _set_bit_positions(mask))
            ) + np.uint64(mask_index)
            positions = (
                np.arange(count)
                if bloom is None
                else _probe_bloom_filter(bloom.value, seeds)
            )
            positions = positions[remaining_words[positions] >= len(mask)]
            for start in range(0, len(positions), _HITS_AT_ONCE):
                batch_pos = positions[start : start + _HITS_AT_ONCE]
                yield _build_seed_context_batch(
                    rows.drop_columns("text"),
                    words,
                    batch_pos,
                    seeds[batch_pos],
                    overlap,
                )


def _extract_seeds(
    texts: DataFrame, overlap: OverlapSettings, bloom: Broadcast | None = None
) -> DataFrame:
    """Return one row per seed with the non-text columns, its position (``place``) and null-padded context (``around``)."""
    schema = f"{', '.join(map(' '.join, texts.drop('text').dtypes))}, seed long, place long, around array<long>"
    return texts.mapInArrow(partial(_emit_seeds, overlap, bloom), schema)


def _to_bitmask(flags: list[Column]) -> Column:
    return reduce(
        operator.add,
        (shiftleft(flag.cast("long"), pos) for pos, flag in enumerate(flags)),
    )


def _verify_hits(hits: DataFrame, overlap: OverlapSettings) -> DataFrame:
    """Explode each hit into one row per verified overlap, adding ``first_word``, ``end_word`` and ``substitutions``."""
    pairs = [
        (col("around")[n], col("item_around")[n])
        for n in range(overlap.lead + overlap.words)
    ]
    compared = hits.withColumns(
        {
            "in_item": _to_bitmask([item_word.isNotNull() for _, item_word in pairs]),
            "in_both": _to_bitmask(
                [
                    doc_word.isNotNull() & item_word.isNotNull()
                    for doc_word, item_word in pairs
                ]
            ),
            "differing": _to_bitmask(
                [~doc_word.eqNullSafe(item_word) for doc_word, item_word in pairs]
            ),
        }
    )
    is_full_match = f"item_place <= {overlap.lead} and bit_count(in_item) < {overlap.words} and differing & in_item = 0"
    windows = [
        f"if({is_full_match}, array(place - item_place, place - item_place + bit_count(in_item), 0), null)"
    ]
    for start in range(overlap.lead + 1):
        window_mask = f"{(2**overlap.words - 1) << start}L"
        first_word = f"place - {overlap.lead - start}"
        n_mismatches = f"bit_count(differing & {window_mask})"
        is_overlap = f"in_both & {window_mask} = {window_mask} and {n_mismatches} <= {overlap.substitutions}"
        windows.append(
            f"if({is_overlap}, array({first_word}, {first_word} + {overlap.words}, {n_mismatches}), null)"
        )
    matches = compared.selectExpr(
        "*", f"explode(array({', '.join(windows)})) as found"
    ).filter("found is not null")
    return matches.selectExpr(
        "*",
        "found[0] as first_word",
        "found[1] as end_word",
        "found[2] as substitutions",
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return one row per overlapping alignment of a document with a ``benchmark`` item (``item_id``, ``text``).

    Each row has ``doc_id``, the document key, ``item_id``, the document's word range [``first_word``, ``end_word``)
    and the minimum ``substitutions`` among its overlaps. Matching ignores case and punctuation and has no false negatives.
    """
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    item_seeds, count = materialize_with_count(
        _extract_seeds(items, overlap).toDF(
            "item_id", "seed", "item_place", "item_around"
        )
    )
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, count)
    )
    hits = join_skewed(
        _extract_seeds(select_keyed_texts(docs), overlap, bloom), item_seeds, ["seed"]
    )
    alignments = _verify_hits(hits, overlap).groupBy(
        "doc_id", *DOC_KEY_COLUMNS, "item_id", expr("place - item_place as shift")
    )
    agg_exprs = (
        "min(first_word) as first_word",
        "max(end_word) as end_word",
        "min(substitutions) as substitutions",
    )
    return alignments.agg(*map(expr, agg_exprs)).drop("shift")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, ``n_overlaps`` and ``first_item_id`` for each row of ``docs``.

    Null or empty text on either side never matches, and an empty benchmark flags nothing. Each row is evaluated on its
    own text even if ids are null or duplicated, and duplicate benchmark items count once. Other columns are ignored,
    and empty input returns an empty result.
    """
    doc_overlaps = find_overlaps(docs, benchmark, overlap).groupBy(*DOC_KEY_COLUMNS)
    doc_overlaps = doc_overlaps.agg(
        F.count("*").alias("n_overlaps"), F.min("item_id").alias("first_item_id")
    )
    return join_skewed(
        select_keyed_texts(docs).drop("text"), doc_overlaps, DOC_KEY_COLUMNS, "left"
    ).selectExpr(
        "doc_id",
        "n_overlaps is not null as contaminated",
        "zeroifnull(n_overlaps) as n_overlaps",
        "first_item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``flag_contamination`` would flag, preserving all columns."""
    return exclude_documents(docs, find_overlaps(docs, benchmark, overlap))
