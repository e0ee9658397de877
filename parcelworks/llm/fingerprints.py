"""Edit-tolerant fingerprints based on the CGK embedding of Chakraborty, Goldenberg and Koucký (2016).

A random walk emits the current character, then advances or stays based on a random bit that depends only on the step
and that character. All texts share the random bits, so two walks diverge after an edit until they resynchronize, which
maps edit distance to Hamming distance. A fingerprint samples bits from several walks (Zhang and Zhang, 2017). Each bit is
a reservoir sample of one walk with shared randomness, so it covers the full text and is comparable across text lengths.
"""

import itertools
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    bit_count,
    concat,
    expr,
    greatest,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    xxhash64,
    zip_with,
)

from parcelworks.functions.columns import ColumnOrName
from parcelworks.llm.arrays import (
    flatten_code_points,
    list_array,
    splitmix64,
    lengths_to_offsets,
    text_slices,
)
from parcelworks.llm.corpus import select_keyed_texts, sanitize_text
from parcelworks.llm.linking import assign_duplicate_classes, find_duplicate_components
from parcelworks.operators.lineage import discard, materialize

NUM_WALKS = 8
BITS_PER_WALK = 128
FINGERPRINT_BITS = NUM_WALKS * BITS_PER_WALK
_STEPS_PER_BATCH = 256
# Maximum reservoir replacements per bit, enough for texts far beyond Spark's maximum string length.
_REPLACEMENTS = 64


def _sampling_steps() -> tuple[np.ndarray, np.ndarray]:
    """Return sorted replacement steps and their bit indices. Step ``n`` replaces each bit with probability 1/(n + 1)."""
    uniforms = (
        splitmix64(np.arange(1, _REPLACEMENTS * FINGERPRINT_BITS + 1)).reshape(
            _REPLACEMENTS, FINGERPRINT_BITS
        )
        + 1.0
    ) / 2.0**64
    steps = np.ravel(
        list(
            itertools.accumulate(
                uniforms,
                lambda step, u: (step + 1) // u,
                initial=np.zeros(FINGERPRINT_BITS),
            )
        )
    )
    order = np.argsort(steps, kind="stable")
    return steps[order], order % FINGERPRINT_BITS


def _encode_symbols(columns: Sequence[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as a ragged array of symbols in 1..255. Each text ends with a 0 sentinel that stops the walk."""
    offsets = lengths_to_offsets(
        np.concatenate([pc.utf8_length(texts) for texts in columns]) + 1
    )
    symbols, end = np.empty(offsets[-1], np.uint8), 0
    for code_points, text_offsets in (
        flatten_code_points(texts[part])
        for texts in columns
        for part in text_slices(texts)
    ):
        encoded = np.insert(
            (code_points % 255 + 1).astype(np.uint8), text_offsets[1:], 0
        )
        symbols[end : (end := end + len(encoded))] = encoded
    return symbols, offsets


def embed(*columns: pa.Array) -> np.ndarray:
    """Embed each text as a row of 64-bit words, column by column. Each step is vectorized across all walks and texts."""
    symbols, offsets = _encode_symbols(columns)
    longest_first = np.argsort(-np.diff(offsets))
    positions = np.tile(offsets[longest_first], (NUM_WALKS, 1))
    bits = np.zeros((FINGERPRINT_BITS, len(longest_first)), np.uint8)
    sampling_steps, sampled_bits = _sampling_steps()
    sample_index = 0
    for first_step in itertools.count(0, _STEPS_PER_BATCH):
        active_texts = np.flatnonzero(symbols.take(positions).any(axis=0))
        if not len(active_texts):
            break
        positions = np.ascontiguousarray(positions[:, : active_texts[-1] + 1])
        multipliers = splitmix64(
            ~np.arange(
                first_step * NUM_WALKS, (first_step + _STEPS_PER_BATCH) * NUM_WALKS
            )
        ).astype(np.uint8)
        for step, multiplier in enumerate(
            multipliers.reshape(-1, NUM_WALKS, 1), first_step
        ):
            current = symbols.take(positions)
            while sampling_steps[sample_index] == step:
                bit = sampled_bits[sample_index]
                sampled_symbols = current[sampled_bits[sample_index] // BITS_PER_WALK]
                symbol_to_bit = (
                    splitmix64(np.arange(256) + 256 * sample_index).astype(np.uint8) & 1
                )
                np.copyto(
                    bits[bit, : len(sampled_symbols)],
                    symbol_to_bit.take(sampled_symbols),
                    where=sampled_symbols > 0,
                )
                sample_index += 1
            current *= multiplier
            current >>= 7
            positions += current
    return (
        np.packbits(bits, axis=0)
        .T[np.argsort(longest_first)]
        .copy()
        .view(">i8")
        .astype(np.int64)
    )


def _to_list_array(words: np.ndarray) -> pa.Array:
    return list_array(
        np.arange(0, words.size + 1, FINGERPRINT_BITS // 64), words.ravel()
    )


def fingerprint(text: ColumnOrName = "text") -> Column:
    """Compute a deterministic fingerprint of the full text as an array of 64-bit words (all zeros if null or empty).

    Rows are embedded independently, so duplicates, ties, extra columns and empty tables need no special handling.
    A batch takes about ten seconds per million characters of its longest text.
    """
    return arrow_udf(lambda texts: _to_list_array(embed(texts)), "array<long>")(
        sanitize_text(text)
    )


def fingerprint_to_hex(words: ColumnOrName) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return lower(
        array_join(transform(words, lambda word: lpad(F.hex(word), 16, "0")), "")
    )


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the fraction of steps where two fingerprints' walks agree: 1 for equal texts, near 0 for unrelated ones."""
    differences = zip_with(left, right, lambda a, b: bit_count(a.bitwiseXOR(b)))
    return greatest(
        1
        - 2 * aggregate(differences, lit(0), lambda acc, n: acc + n) / FINGERPRINT_BITS,
        lit(0.0),
    )


def bands(words: ColumnOrName) -> Column:
    """Hash each 32-bit LSH band of a fingerprint. Texts a few edits apart are very likely to share a band."""
    high_bands = transform(
        words, lambda word, n: xxhash64(2 * n, shiftrightunsigned(word, 32))
    )
    return concat(
        high_bands,
        transform(
            words, lambda word, n: xxhash64(2 * n + 1, word.bitwiseAND(2**32 - 1))
        ),
    )


def _extend_match(left: str, right: str, pos: int, shift: int) -> int:
    """Return the end index in ``left`` of the longest common prefix of ``left[pos:]`` and ``right[pos + shift:]``."""
    end = min(len(left), len(right) - shift)
    stride = 1
    while stride:
        if pos + stride <= end and right.startswith(
            left[pos : pos + stride], pos + shift
        ):
            pos, stride = pos + stride, stride * 2
        else:
            stride //= 2
    return min(pos, end)


def edit_distance(left: str, right: str, limit: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``limit``, using the diagonal method (Ukkonen, 1985)."""
    target_shift = len(right) - len(left)
    furthest = {0: -1}
    for edits in range(limit + 1 if abs(target_shift) <= limit else 0):
        previous, furthest = furthest, {}
        for shift in range(-min(edits, len(left)), min(edits, len(right)) + 1):
            pos = max(
                previous.get(shift - 1, -1),
                previous.get(shift, -2) + 1,
                previous.get(shift + 1, -2) + 1,
            )
            furthest[shift] = _extend_match(left, right, pos, shift)
        if furthest.get(target_shift) == len(left):
            return edits
    return None


def compare_texts(
    left: ColumnOrName, right: ColumnOrName, max_edits: int = 8
) -> Column:
    """Compare two text columns, returning a struct of their fingerprints (``one``, ``other``) and ``edits``.

    ``edits`` is the exact edit distance, or null if the fingerprints share no band or the distance exceeds ``max_edits``.
    """

    def compare_batch(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        left_fingerprints, right_fingerprints = np.split(
            embed(left_texts, right_texts), 2
        )
        shares_band = (
            left_fingerprints.view(np.int32) == right_fingerprints.view(np.int32)
        ).any(axis=1)
        pairs = zip(left_texts, right_texts, shares_band, strict=True)
        edits = [
            edit_distance(a.as_py(), b.as_py(), max_edits) if is_candidate else None
            for a, b, is_candidate in pairs
        ]
        fields = [
            _to_list_array(left_fingerprints),
            _to_list_array(right_fingerprints),
            pa.array(edits, pa.int32()),
        ]
        return pa.StructArray.from_arrays(fields, ["one", "other", "edits"])

    return_type = "struct<one: array<long>, other: array<long>, edits: int>"
    return arrow_udf(compare_batch, return_type)(
        sanitize_text(left), sanitize_text(right)
    )


def _edit_distance_matcher(
    max_edits: int, tile: pa.Table
) -> Callable[[int, np.ndarray], np.ndarray]:
    texts = tile["text"].to_pylist()

    def is_near_duplicate(row: int, candidates: np.ndarray) -> np.ndarray:
        return np.array(
            [
                edit_distance(texts[row], texts[i], max_edits) is not None
                for i in candidates
            ],
            bool,
        )

    return is_near_duplicate


def cluster_by_edit_distance(docs: DataFrame, max_edits: int = 8) -> DataFrame:
    """Cluster documents by linking texts that share a fingerprint band and are at most ``max_edits`` edits apart.

    Returns ``doc_id``, ``class_id`` (the cluster's smallest id), ``class_size``, ``is_representative`` and the document
    key for each row of ``docs``. Every link is verified, but false negatives are possible, mostly when the edits cover
    a large fraction of a short text. Null text is treated as empty, and rows with the same id and text get the same
    result. Other columns are ignored, and empty input returns an empty result.
    """
    texts = select_keyed_texts(docs)
    distinct_texts = materialize(
        texts.select("text_key", "text").dropDuplicates(["text_key"])
    )
    sketches = distinct_texts.withColumn("words", fingerprint()).select(
        "text_key",
        bands("words").alias("bands"),
        lit(0).alias("oddness"),
        expr("octet_length(text) + 64 as bytes"),
    )
    components = find_duplicate_components(
        distinct_texts,
        materialize(sketches),
        partial(_edit_distance_matcher, max_edits),
    )
    discard(distinct_texts)
    return assign_duplicate_classes(texts.drop("text"), components)
