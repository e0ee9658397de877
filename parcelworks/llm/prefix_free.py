"""Bounded-depth prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

A trigger is a short string selected by a rolling hash, and a phrase runs from one trigger through the next. No phrase
suffix that contains a full trigger is a prefix of another. Text suffixes can therefore be sorted by their leading
phrase suffix, with ties broken by the parse suffix that follows it.

Here a string is a trigger if the rolling hash is minimal at either end (a closed syncmer; Edgar, 2021). Unlike a
modulo test, this bounds the distance between triggers, so every string of ``depth`` bytes contains one.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from parcelworks.llm.arrays import lengths_to_offsets, ragged_indices, run_start_mask

# Window size of the rolling hash.
GRAM_BYTES = 4
_GRAM_BASE = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class PrefixFreeParse:
    """The ordered phrases of a ragged byte array. Offsets are relative to the start of the flattened array."""

    owners: np.ndarray
    starts: np.ndarray
    """Offset of the phrase's first suffix: one byte into its opening trigger, or the start of the text."""
    counts: np.ndarray
    """Number of suffixes that start in the phrase and are at least ``depth`` bytes long."""
    triggers: np.ndarray
    """Start offset of the closing trigger."""


def max_trigger_length(depth: int) -> int:
    """Return the maximum trigger length that guarantees a trigger in every string of ``depth`` bytes."""
    return (depth + GRAM_BYTES + 1) // 2


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_triggers(data: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(max(len(data) - GRAM_BYTES + 1, 0), np.uint32)
    for offset in range(GRAM_BYTES):
        hashes += data[offset : offset + len(hashes)]
        hashes *= _GRAM_BASE
    num_grams = length - GRAM_BYTES + 1
    min_hashes = _sliding_minimum(hashes, num_grams)
    return np.flatnonzero(
        (hashes[: len(min_hashes)] == min_hashes)
        | (hashes[num_grams - 1 :] == min_hashes)
    )


def parse_phrases(data: np.ndarray, offsets: np.ndarray, depth: int) -> PrefixFreeParse:
    """Split texts into phrases. Every suffix of at least ``depth`` bytes starts in exactly one phrase."""
    triggers = _find_triggers(data, max_trigger_length(depth))
    text_ids = np.searchsorted(offsets, triggers, "right") - 1
    starts = np.maximum(np.append(-1, triggers)[:-1] + 1, offsets[text_ids])
    counts = np.minimum(triggers, offsets[text_ids + 1] - depth) - starts + 1
    has_suffixes = counts > 0
    return PrefixFreeParse(
        text_ids[has_suffixes],
        starts[has_suffixes],
        counts[has_suffixes],
        triggers[has_suffixes],
    )


def _rank_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
):
    """Return the dense rank of each zero-padded ``data[start : start + length]`` and the sorted distinct strings."""
    strings = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    strings *= np.arange(width) < lengths[:, None]
    distinct, ranks = np.unique(strings.view(f"S{width}").ravel(), return_inverse=True)
    return ranks, distinct.view(np.uint8).reshape(-1, width)


def _dictionary_ranks(
    data: np.ndarray, phrases: PrefixFreeParse, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inverse suffix array of the distinct phrases and each parsed phrase's start offset in that array."""
    trigger_length = max_trigger_length(depth)
    lengths = phrases.triggers + trigger_length - phrases.starts
    entries, dictionary = _rank_strings(data, phrases.starts, lengths, depth)
    entry_lengths = np.zeros(len(dictionary), np.int64)
    entry_lengths[entries] = lengths
    suffix_counts = entry_lengths - trigger_length + 1
    entry_ids, positions = ragged_indices(suffix_counts)
    ranks, _ = _rank_strings(
        dictionary.ravel(),
        entry_ids * depth + positions,
        entry_lengths[entry_ids] - positions,
        depth,
    )
    return ranks, lengths_to_offsets(suffix_counts)[entries]


def suffix_array(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of at least ``depth`` bytes by their first ``depth`` bytes.

    Returns the suffix offsets and a mask of the suffixes that differ from their predecessor within those bytes.
    Only the dictionary's suffixes and one parse suffix per phrase are sorted as strings.
    """
    phrases = parse_phrases(data, offsets, depth)
    dictionary_ranks, rank_offsets = _dictionary_ranks(data, phrases, depth)
    ends = phrases.triggers + max_trigger_length(depth)
    lookahead = depth - max_trigger_length(depth)
    parse_ranks, parse_suffixes = _rank_strings(
        data, ends, offsets[phrases.owners + 1] - ends, lookahead
    )

    phrase_ids, positions = ragged_indices(phrases.counts)
    dictionary_keys = dictionary_ranks[rank_offsets[phrase_ids] + positions]
    parse_keys = parse_ranks[phrase_ids]
    order = np.argsort(dictionary_keys * len(parse_suffixes) + parse_keys)
    phrase_ids = phrase_ids[order]
    parse_keys = parse_keys[order]
    suffixes = phrases.starts[phrase_ids] + positions[order]

    is_run_start = run_start_mask(dictionary_keys[order])
    tied = np.flatnonzero(~is_run_start)
    within_depth = (
        np.arange(lookahead)
        < (suffixes[tied] + depth - ends[phrase_ids[tied]])[:, None]
    )
    is_run_start[tied] = (
        (parse_suffixes[parse_keys[tied]] != parse_suffixes[parse_keys[tied - 1]])
        & within_depth
    ).any(axis=1)
    return suffixes, is_run_start
