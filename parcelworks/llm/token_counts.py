"""Token counting for SentencePiece BPE models using vectorized, rank-synchronous merging.

The distinct pre-tokens in a batch of texts are stored as one ragged array of symbols. Each round merges the lowest-rank
pair of every sequence in a few array operations, and drops sequences with no merges left. Tokens are never
materialized: only the remaining symbols are counted.
"""

import heapq
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from parcelworks.errors import InputError
from parcelworks.functions.columns import ColumnOrName
from parcelworks.llm.arrays import (
    flatten_code_points,
    map_slices,
    lengths_to_offsets,
    run_lengths,
    sum_by_row,
)
from parcelworks.llm.corpus import sanitize_text
from parcelworks.llm.vocabularies import NO_RANK, MergeTable
from parcelworks.llm.words import distinct_chunks

# Bytes of text per batch. Pre-tokens are deduplicated within each batch.
BATCH_BYTES = 16 * 2**20
# A sequence needs one round per merge, so the rare sequences longer than this fall back to heap-based merging.
MAX_MERGE_ROUNDS = 256
_SPACE_MARK = "▁"
# Used to validate counts against SentencePiece. Covers repeated spaces, normalizable forms and rare characters.
_PROBE_TEXT = " Unbelievably  long-winded ﬁne\tprint, é Ａ 2024\n<s>\U00013000   "


def merge_in_rounds(
    symbols: np.ndarray, lengths: np.ndarray, merges: MergeTable
) -> np.ndarray:
    """Return each sequence's length after BPE merging. Sequences must be non-empty. Rank ties merge leftmost first."""
    counts = lengths.copy()
    active = np.arange(len(lengths))
    symbols = symbols.copy()
    ranks, merged = merges.look_up(symbols, np.roll(symbols, -1))
    ranks[lengths_to_offsets(lengths)[1:] - 1] = NO_RANK
    while len(active):
        offsets = lengths_to_offsets(counts[active])
        best_pairs = np.minimum.reduceat(
            ranks.astype(np.int64) << 32 | np.arange(len(ranks)), offsets[:-1]
        )
        can_merge = best_pairs >> 32 != NO_RANK
        positions = best_pairs[can_merge] & 0xFFFFFFFF
        starts = offsets[:-1][can_merge]
        ends = offsets[1:][can_merge]
        symbols[positions], ranks[positions] = merged[positions], NO_RANK
        right_pairs = positions[positions + 2 < ends]
        left_pairs = positions[positions > starts] - 1
        ranks[right_pairs], merged[right_pairs] = merges.look_up(
            symbols[right_pairs], symbols[right_pairs + 2]
        )
        ranks[left_pairs], merged[left_pairs] = merges.look_up(
            symbols[left_pairs], symbols[left_pairs + 1]
        )
        keep_mask = can_merge.repeat(counts[active])
        keep_mask[positions + 1] = False
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        merged = merged[keep_mask]
        active = active[can_merge]
        counts[active] -= 1
    return counts


def merge_with_heap(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> int:
    """Compute the same count as ``merge_in_rounds`` for a single long sequence, in ``O(n log n)`` time."""
    symbols = [*symbols, None]
    next_pos = list(range(1, len(symbols) + 1))
    prev_pos = list(range(-1, len(symbols) - 1))
    heap = [
        (merges[pair][0], pos, pair)
        for pos, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]
    heapq.heapify(heap)
    while heap:
        _, pos, pair = heapq.heappop(heap)
        if pair != (symbols[pos], symbols[next_pos[pos]]):
            continue
        symbols[pos], symbols[next_pos[pos]] = merges[pair][1], None
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        for left in (prev_pos[pos], pos):
            if (
                left >= 0
                and (pair := (symbols[left], symbols[next_pos[left]])) in merges
            ):
                heapq.heappush(heap, (merges[pair][0], left, pair))
    return len(symbols) - symbols.count(None)


class SentencePieceVocabulary:
    """Token counter for a SentencePiece BPE model with byte fallback and no normalization.

    The SentencePiece library is only used to load and validate the model.
    """

    def __init__(self, path: str | Path) -> None:
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        )
        scores = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): model.get_score(i)
            for i in normal_ids
        }
        ranks = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        # Single characters use their code point as symbol id. Longer pieces get ids above the Unicode range.
        symbols = {piece: 0x110000 + i for i, piece in enumerate(scores)}
        symbols |= {
            character: ord(character) for piece in scores for character in piece
        }
        self._pairs = MergeTable(
            [
                (
                    symbols[piece[:split]],
                    symbols[piece[split:]],
                    ranks[score],
                    symbols[piece],
                )
                for piece, score in scores.items()
                for split in range(1, len(piece))
                if piece[:split] in symbols and piece[split:] in symbols
            ]
        )
        self._characters = np.array([ord(piece) for piece in scores if len(piece) == 1])
        self._neighbours = pa.array(
            {ord(a) << 32 | ord(b) for piece in scores for a, b in pairwise(piece)}
        )
        probes = [_PROBE_TEXT[:end] for end in range(len(_PROBE_TEXT) + 1)]
        if self.count(pa.array(probes)).tolist() != [
            len(model.encode(probe)) for probe in probes
        ]:
            raise InputError(
                f"{path} is not a BPE model with byte fallback and without normalization"
            )

    def _count_chunks(self, chunks: pa.Array) -> pa.Array:
        codes, offsets = flatten_code_points(chunks)
        codes = codes.astype(np.int32)
        # Split into pre-tokens between characters that are never adjacent in a vocabulary piece.
        is_start = ~np.asarray(
            pc.is_in(np.roll(codes, 1).astype(np.int64) << 32 | codes, self._neighbours)
        )
        is_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_start)
        lengths = run_lengths(is_start)
        is_short = lengths <= MAX_MERGE_ROUNDS

        # Byte fallback: an out-of-vocabulary character adds one token for each UTF-8 byte after the first.
        counts = np.digitize(codes, [0x80, 0x800, 0x10000]) * ~np.isin(
            codes, self._characters, kind="table"
        )
        counts[starts[is_short]] += merge_in_rounds(
            codes[is_short.repeat(lengths)], lengths[is_short], self._pairs
        )
        for start, length in zip(starts[~is_short], lengths[~is_short], strict=True):
            counts[start] += merge_with_heap(
                codes[start : start + length].tolist(), self._pairs.as_dict()
            )
        return pa.array(sum_by_row(counts, offsets))

    def _count_slice(self, texts: pa.Array) -> pa.Array:
        space_prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        chunks, chunk_ids, offsets = distinct_chunks(space_prefixed)
        counts = sum_by_row(
            map_slices(self._count_chunks, chunks).to_numpy()[chunk_ids], offsets
        )
        return pa.array(counts * (pc.binary_length(texts).to_numpy() > 0))

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        return map_slices(self._count_slice, texts, BATCH_BYTES)


def token_count(
    vocabulary: SentencePieceVocabulary, text: ColumnOrName = "text"
) -> Column:
    """Return the token count of the text, without truncation or BOS/EOS tokens. Null and empty texts return 0.

    Special-token strings such as ``<s>`` are treated as plain text. Rows are counted independently, so duplicate rows,
    ties, other columns and empty tables need no special handling.
    """
    return arrow_udf(lambda texts: vocabulary.count(texts), "long")(sanitize_text(text))
