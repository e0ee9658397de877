"""Byte-pair encoding (BPE) and decoding, using an inverted index of pair positions.

Each task deduplicates the pre-tokens in a batch of texts and indexes every position by the merge rank of the pair
starting there. It then processes the active ranks in ascending order, merging all positions of a rank at once and
indexing the resulting pairs. The number of iterations depends on the ranks in use rather than the number of words.
"""

import heapq
import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from parcelworks.errors import InputError
from parcelworks.functions.columns import ColumnOrName, column
from parcelworks.llm.arrays import (
    flatten_code_points,
    list_array,
    map_slices,
    lengths_to_offsets,
    ragged_indices,
    run_lengths,
    text_slices,
)
from parcelworks.llm.corpus import select_keyed_texts, sanitize_text
from parcelworks.llm.vocabularies import NO_RANK, MergeTable
from parcelworks.llm.words import distinct_chunks

# Bytes of text processed per pair index.
INDEX_BYTES = 16 * 2**20
_DECODE_BATCH_BYTES = 2**20
_CHUNKS_PER_BATCH = 20_000
_PAIRS_PER_BATCH = 2**18


class _PairIndex:
    """Inverted index from merge rank to pair start positions. Stale entries are skipped on read."""

    def __init__(self, size: int) -> None:
        self.rank_at = np.full(size, NO_RANK, np.int32)
        self._places: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    def file(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self.rank_at[positions] = ranks
        order = ranks.argsort()
        positions = positions[order]
        ranks = ranks[order]
        start = 0
        while start < len(ranks) and (rank := ranks[start]) != NO_RANK:
            end = ranks.searchsorted(rank, "right")
            if rank not in self._places:
                heapq.heappush(self._active, int(rank))
            self._places.setdefault(int(rank), []).append(positions[start:end])
            start = end

    def drain(self) -> Iterator[np.ndarray]:
        """Pop the lowest active rank and yield its sorted positions, until no ranks remain."""
        while self._active:
            rank = heapq.heappop(self._active)
            positions = np.concatenate(self._places.pop(rank))
            if len(positions := positions[self.rank_at[positions] == rank]):
                yield np.sort(positions)


def merge_by_index(
    symbols: np.ndarray, offsets: np.ndarray, merge_table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to a ragged array of non-empty pre-tokens and return a ragged array of token ids."""
    symbols, merged_ids = symbols.copy(), np.empty_like(symbols)
    next_pos = np.arange(1, len(symbols) + 1, dtype=np.int32)
    prev_pos = np.arange(-1, len(symbols) - 1, dtype=np.int32)
    next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = -1
    keep_mask = np.ones(len(symbols), bool)
    index = _PairIndex(len(symbols))

    def index_pairs(positions: np.ndarray) -> None:
        ranks, merged_ids[positions] = merge_table.look_up(
            symbols[positions], symbols[next_pos[positions]]
        )
        index.file(positions, ranks)

    for start in range(0, len(symbols), _PAIRS_PER_BATCH):
        index_pairs(
            start
            + np.flatnonzero(next_pos[start : start + _PAIRS_PER_BATCH] >= 0).astype(
                np.int32
            )
        )
    for positions in index.drain():
        overlapping = next_pos[positions[:-1]] == positions[1:]
        if overlapping.any():
            positions = positions[
                ragged_indices(run_lengths(np.append(True, ~overlapping)))[1] % 2 == 0
            ]
        right_pos = next_pos[positions]
        keep_mask[right_pos], index.rank_at[right_pos], index.rank_at[positions] = (
            False,
            NO_RANK,
            NO_RANK,
        )
        symbols[positions], next_pos[positions] = (
            merged_ids[positions],
            next_pos[right_pos],
        )
        with_successor = positions[next_pos[positions] >= 0]
        prev_pos[next_pos[with_successor]] = with_successor
        predecessors = prev_pos[positions]
        predecessors[1:][predecessors[1:] == positions[:-1]] = -1
        index_pairs(np.concatenate([with_successor, predecessors[predecessors >= 0]]))
    return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def _char_to_byte_map() -> dict[str, int]:
    """Map the byte-level alphabet to bytes. Printable Latin-1 bytes map to themselves; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _concat_selected_rows(
    rows: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the ``rows`` selected by each row of the ragged array ``indices``."""
    selected = rows.take(indices)
    return list_array(selected.offsets.to_numpy()[offsets], selected.values)


class BpeVocabulary:
    """A byte-level BPE vocabulary that loads a ``tokenizers`` JSON file and matches that library's output.

    The library is used only for the file's normalizer and pre-tokenizer, which depend on its Unicode tables.
    """

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        tokenizer = Tokenizer.from_file(str(path))
        model = config["model"]
        alphabet = _char_to_byte_map()
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._check_support(config)

        ids = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        rank_by_token = {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        if any(
            rank_by_token.get(part, -1) > rank
            for rank, merge in enumerate(merges)
            for part in merge
        ):
            raise InputError("a merge of the vocabulary uses the result of a later one")
        self._pairs = MergeTable(
            [(ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(merges)]
        )
        self._inner, self._final = np.zeros((2, 2 * len(alphabet)), np.int32)
        for character in alphabet:
            self._inner[ord(character)], self._final[ord(character)] = (
                ids[character],
                ids[character + suffix],
            )

        self._joins_bytes = config["decoder"] is not None
        to_bytes = (
            (lambda token: bytes(map(alphabet.get, token)))
            if self._joins_bytes
            else str.encode
        )
        bytes_by_id = {token_id: to_bytes(token) for token, token_id in ids.items()}
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._spellings = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 2)],
            pa.binary(),
        )

    def _check_support(self, config: dict) -> None:
        model = config["model"]
        probe = ["Two", "  words,", " 12", " more"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        unsupported_flags = (
            "single_word",
            "lstrip",
            "rstrip",
            *["normalized"] * (self._normalizer is not None),
        )
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or "ByteLevel" not in str(config["pre_tokenizer"])
            or (config["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
            or any(
                " " in token["content"] or any(map(token.get, unsupported_flags))
                for token in config["added_tokens"]
            )
            or self._pre_tokens("".join(probe))
            != [part for chunk in probe for part in self._pre_tokens(chunk)]
        ):
            raise InputError(
                "only plain byte-level BPE whose pre-tokens end before a space is supported"
            )

    def _pre_tokens(self, chunk: str) -> list[str]:
        """Split a chunk into byte-level pre-tokens. A leading space (not in that alphabet) marks a special token."""
        pre_tokens = []
        for i, part in enumerate(self._special_pattern.split(chunk)):
            if i % 2:
                pre_tokens.append(f" {part}")
            else:
                normalized = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                pre_tokens += [
                    text for text, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return pre_tokens

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        code_points, offsets = flatten_code_points(pre_tokens)
        symbols = self._inner[code_points]
        symbols[offsets[1:] - 1] = self._final[code_points[offsets[1:] - 1]]
        ids, offsets = merge_by_index(symbols, offsets, self._pairs)
        return list_array(offsets, ids)

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        chunks, chunk_indices, text_offsets = distinct_chunks(texts)
        # Prepend the special tokens so they become the first entries in the dictionary encoding.
        split = [
            pa.array([[f" {token}" for token in self._special]], pa.list_(pa.string()))
        ]
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            split.append(
                pa.array(
                    map(
                        self._pre_tokens,
                        chunks.slice(start, _CHUNKS_PER_BATCH).tolist(),
                    ),
                    split[0].type,
                )
            )
        split = pa.concat_arrays(split)
        pre_tokens = split.values.dictionary_encode()
        special = pa.array(
            [[token_id] for token_id in self._special.values()], pa.list_(pa.int32())
        )
        ids_by_pre_token = pa.concat_arrays(
            [special, self._encode_pre_tokens(pre_tokens.dictionary[len(special) :])]
        )
        ids_by_chunk = _concat_selected_rows(
            ids_by_pre_token, pre_tokens.indices, split.offsets.to_numpy()[1:]
        )
        return _concat_selected_rows(ids_by_chunk, chunk_indices, text_offsets)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Special tokens in the text are recognized, but none are added."""
        return map_slices(self._encode_slice, texts, INDEX_BYTES)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, keeping special tokens and skipping unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        tokens = self._spellings.take(np.minimum(flat_ids, len(self._spellings) - 1))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets],
            )
        joined = pc.binary_join(
            list_array(offsets, tokens), b"" if self._joins_bytes else b" "
        )
        if self._joins_bytes:
            return pa.array(
                (text.as_py().decode(errors="replace") for text in joined), pa.string()
            )
        return joined.cast(pa.string())


def encode(vocabulary: BpeVocabulary, text: ColumnOrName = "text") -> Column:
    """Encode a text column as token ids, without truncation. Null or empty text returns an empty array.

    Rows are encoded independently, so duplicates, ties, extra columns and empty tables need no special handling.
    """
    return arrow_udf(lambda texts: vocabulary.encode(texts), "array<int>")(
        sanitize_text(text)
    )


def decode(vocabulary: BpeVocabulary, ids: ColumnOrName) -> Column:
    """Decode token ids to text (empty for null). Tokens are joined with spaces if the vocabulary has no decoder."""
    return arrow_udf(lambda id_lists: vocabulary.decode(id_lists), "string")(
        column(ids).cast("array<int>")
    )


def encode_and_decode(docs: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Encode and decode each row in a single pass, returning ``doc_id``, ``token_ids`` and the ``decoded`` text."""

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part]
            for batch in batches
            for part in text_slices(batch["text"], INDEX_BYTES)
        ):
            ids = vocabulary.encode(rows["text"])
            for part in text_slices(rows["text"], _DECODE_BATCH_BYTES):
                columns = [
                    rows["doc_id"][part],
                    ids[part],
                    vocabulary.decode(ids[part]),
                ]
                yield pa.record_batch(columns, ["doc_id", "token_ids", "decoded"])

    texts = select_keyed_texts(docs).select("doc_id", "text")
    return texts.mapInArrow(
        round_trip_batches, "doc_id long, token_ids array<int>, decoded string"
    )
