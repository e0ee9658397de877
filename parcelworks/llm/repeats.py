"""Substring deduplication using a suffix array built by prefix-free parsing. The first occurrence is kept.

Suffixes that begin with the same ``min_bytes`` bytes have the same first trigger, so the dictionary is sharded by the
trigger that ends each phrase and no global sort is needed. Each phrase is shuffled as a *segment*: its own bytes plus
the lookahead needed to compare its suffixes.

1. Shuffle the parse as 64-bit hashes. Among identical segments, all but the first are full duplicates. A segment that
   shares its trigger with no different segment needs no suffix sorting.
2. Extract the remaining (*contested*) segments from their texts and shuffle them by trigger. Each shard sorts the
   suffixes of its dictionary and its parse, combines them, and keeps the earliest suffix per ``min_bytes`` prefix.
3. For skewed triggers with too many distinct segments for one shard, hash and shuffle each suffix as in step 1.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from parcelworks.errors import InputError
from parcelworks.llm import buckets, prefix_free
from parcelworks.llm.arrays import (
    flatten_bytes,
    splitmix64,
    ragged_indices,
    run_start_mask,
    run_lengths,
    span_hasher,
    text_slices,
)
from parcelworks.llm.buckets import Records, Route
from parcelworks.llm.corpus import DOC_KEY_COLUMNS, select_keyed_texts
from parcelworks.operators.joins import join_skewed
from parcelworks.operators.lineage import materialize_with_metrics

# Bytes of text per chunk (compared map-side before the shuffle) and per shuffle bucket.
CHUNK_BYTES = 8 * 2**20
BUCKET_BYTES = 16 * 2**20
# Target number of segments per shard, and the maximum that a single trigger may contribute.
SEGMENTS_PER_SHARD = 4096

_ALONE, _CONTESTED, _REPEAT = range(3)
_SEGMENT_LAYOUT = {
    "trigger": "<i4",
    "content": "<u8",
    "id_key": "<i8",
    "text_key": "<i8",
    "start": "<i4",
    "count": "<i2",
    "verdict": "i1",
}
_MATCH_COLUMNS = {
    "id_key": "long",
    "text_key": "long",
    "start": "int",
    "count": "short",
}
_CLASSIFIED_COLUMNS = _MATCH_COLUMNS | {"trigger": "int", "verdict": "byte"}


def _to_ddl_schema(columns: dict[str, str]) -> str:
    return ", ".join(map(" ".join, columns.items()))


def _to_document_positions(
    rows: pa.RecordBatch, offsets: np.ndarray, row_ids: np.ndarray, starts: np.ndarray
) -> Records:
    """Convert positions in the flattened bytes of ``rows`` to document keys and document-relative offsets."""
    records = {
        name: rows[name].to_numpy()[row_ids] for name in (*DOC_KEY_COLUMNS, "start")
    }
    return records | {
        "start": (records["start"] + starts - offsets[row_ids]).astype(np.int32)
    }


def _hash_phrases(depth: int, rows: pa.RecordBatch) -> Records:
    data, offsets = flatten_bytes(rows["bytes"])
    phrases = prefix_free.parse_phrases(data, offsets, depth)
    hash_span = span_hasher(data)
    return _to_document_positions(rows, offsets, phrases.owners, phrases.starts) | {
        "trigger": hash_span(
            phrases.triggers, phrases.triggers + prefix_free.max_trigger_length(depth)
        ),
        "content": hash_span(
            phrases.starts, phrases.starts + phrases.counts - 1 + depth
        ),
        "count": phrases.counts,
    }


def _hash_suffixes(depth: int, rows: pa.RecordBatch) -> Records:
    data, offsets = flatten_bytes(rows["bytes"])
    row_ids, positions = ragged_indices(np.diff(offsets) - depth + 1)
    starts = offsets[row_ids] + positions
    content_hashes = span_hasher(data)(starts, starts + depth)
    return _to_document_positions(rows, offsets, row_ids, starts) | {
        "trigger": content_hashes,
        "content": content_hashes,
        "count": np.ones_like(starts),
    }


def _any_in_run(flags: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    return np.logical_or.reduceat(flags, np.flatnonzero(is_run_start)).repeat(
        run_lengths(is_run_start)
    )


def _classify_segments(segments: Records) -> tuple[np.ndarray, np.ndarray]:
    """Return verdicts based on these segments only, and the index of one representative segment per trigger."""
    order = np.lexsort(
        [
            segments[name]
            for name in ("start", "text_key", "id_key", "content", "trigger")
        ]
    )
    ordered = buckets.take(segments, order)
    new_trigger = run_start_mask(ordered["trigger"])
    new_content = new_trigger | run_start_mask(ordered["content"])
    # Duplicate rows produce the same segment at the same position. Only one copy gets the verdict.
    new_position = new_content | run_start_mask(
        ordered["id_key"], ordered["text_key"], ordered["start"]
    )
    is_repeat = ~new_content | _any_in_run(ordered["verdict"] == _REPEAT, new_position)
    is_contested = _any_in_run(
        (new_content & ~new_trigger) | (ordered["verdict"] == _CONTESTED), new_trigger
    )
    verdicts = np.empty(len(order), np.int8)
    verdicts[order] = np.select(
        [new_position & is_repeat, new_position & is_contested],
        [_REPEAT, _CONTESTED],
        _ALONE,
    )
    return verdicts, order[new_trigger]


def _route_segments(
    hash_rows: Callable[[pa.RecordBatch], Records],
    chunk_bytes: int,
    route: Route,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route one segment per trigger and chunk to the trigger's bucket.

    Other repeated or contested segments are spread across buckets to avoid skew.
    """
    for chunk in (
        batch[part]
        for batch in batches
        for part in text_slices(batch["bytes"], chunk_bytes)
    ):
        segments = buckets.concat_records(
            [hash_rows(chunk[part]) for part in text_slices(chunk["bytes"])]
        )
        segments["verdict"] = np.full(len(segments["start"]), _ALONE, np.int8)
        segments["verdict"], representatives = _classify_segments(segments)
        shuffle_keys = splitmix64(
            segments["id_key"]
            ^ segments["text_key"]
            ^ (np.arange(len(segments["start"])) >> 10)
        )
        shuffle_keys[representatives] = segments["trigger"][
            representatives
        ] >> np.uint64(32)
        emit_mask = segments["verdict"] != _ALONE
        emit_mask[representatives] = True
        yield route.pack(
            buckets.take(segments, emit_mask),
            shuffle_keys[emit_mask] % np.uint64(route.n_buckets),
        )


def _classify_bucket(rows: pa.Table) -> pa.Table:
    segments = buckets.unpack_records(rows, _SEGMENT_LAYOUT)
    segments["verdict"], _ = _classify_segments(segments)
    return (
        pa.table(segments)
        .select(list(_CLASSIFIED_COLUMNS))
        .filter(segments["verdict"] != _ALONE)
    )


def _hash_and_classify(
    rows: DataFrame, hash_rows: Callable, chunk_bytes: int, n_buckets: int
) -> DataFrame:
    # A segment's bucket depends on its chunk, so chunking must be deterministic across task retries.
    ordered = rows.sortWithinPartitions(*DOC_KEY_COLUMNS, "start")
    route = Route.to(n_buckets, _SEGMENT_LAYOUT)
    packed = ordered.mapInArrow(
        partial(_route_segments, hash_rows, chunk_bytes, route), route.schema
    )
    return route.deliver(packed).applyInArrow(
        _classify_bucket, _to_ddl_schema(_CLASSIFIED_COLUMNS)
    )


def _find_repeats_in_shard(depth: int, shard: pa.Table) -> pa.Table:
    """Return the runs of suffixes that share their first ``depth`` bytes with an earlier suffix."""
    (rows,) = (
        shard.sort_by([(name, "ascending") for name in (*DOC_KEY_COLUMNS, "start")])
        .combine_chunks()
        .to_batches()
    )
    data, offsets = flatten_bytes(rows["bytes"])
    suffixes, new_prefix = prefix_free.suffix_array(data, offsets, depth)
    earliest = np.minimum.reduceat(suffixes, np.flatnonzero(new_prefix)).repeat(
        run_lengths(new_prefix)
    )
    repeats = np.sort(suffixes[suffixes != earliest])
    new_run = run_start_mask(repeats - np.arange(len(repeats)))
    row_ids = np.searchsorted(offsets, repeats[new_run], "right") - 1
    return pa.table(
        _to_document_positions(rows, offsets, row_ids, repeats[new_run])
        | {"count": run_lengths(new_run).astype(np.int16)}
    )


def _bind_bytes_column(expression: str) -> str:
    """Bind the ``bytes`` column to ``whole`` in ``expression``, to avoid copying it on every use inside a lambda."""
    return f"transform(array(bytes), whole -> {expression})[0]"


def _extract_segments(texts: DataFrame, positions: DataFrame, depth: int) -> DataFrame:
    doc_positions = positions.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_set(struct("start", "count", "trigger")).alias("places")
    )
    segment_expr = f"struct(at.start, at.trigger, substring(whole, at.start + 1, at.count + {depth - 1}))"
    segments = inline(
        expr(_bind_bytes_column(f"transform(places, at -> {segment_expr})"))
    )
    # Every join on texts selects all of its columns, so that Spark can reuse a single shuffle.
    return join_skewed(texts, doc_positions, DOC_KEY_COLUMNS).select(
        "doc_id", *DOC_KEY_COLUMNS, segments.alias("start", "trigger", "bytes")
    )


def _find_repeated_suffixes(
    texts: DataFrame, depth: int, shard_stretches: int
) -> DataFrame:
    """Find the runs of suffixes whose first ``depth`` bytes also occur earlier.

    Returns ``DOC_KEY_COLUMNS``, ``start`` and ``count`` for each run.
    """
    spark = texts.sparkSession
    n_buckets = buckets.bucket_count(
        spark, texts.agg(F.sum(length("bytes"))).first()[0], BUCKET_BYTES
    )
    full_texts = texts.select(*DOC_KEY_COLUMNS, lit(0).alias("start"), "bytes")
    classified, contested_counts = materialize_with_metrics(
        _hash_and_classify(
            full_texts, partial(_hash_phrases, depth), CHUNK_BYTES, n_buckets
        ),
        stretches=count_if(col("verdict") == _CONTESTED),
        suffixes=zeroifnull(F.sum(when(col("verdict") == _CONTESTED, col("count")))),
    )
    contested = classified.filter(col("verdict") == _CONTESTED)
    hot_triggers = (
        contested.groupBy("trigger")
        .agg(count("*").alias("size"))
        .filter(col("size") > shard_stretches)
    )
    regular_segments, skewed_segments = (
        _extract_segments(
            texts, join_skewed(contested, hot_triggers, ["trigger"], how), depth
        )
        for how in ("left_anti", "left_semi")
    )

    n_shards = buckets.bucket_count(
        spark, contested_counts["stretches"], shard_stretches
    )
    sharded = regular_segments.withColumn(
        "bucket", pmod("trigger", lit(n_shards))
    ).drop("trigger")
    shards = buckets.repartition_by_bucket(sharded, n_shards).groupBy("bucket")
    shard_repeats = shards.applyInArrow(
        lambda rows: _find_repeats_in_shard(depth, rows), _to_ddl_schema(_MATCH_COLUMNS)
    )
    n_buckets = buckets.bucket_count(
        spark, contested_counts["suffixes"] * depth // 4, BUCKET_BYTES
    )
    classified_skewed = _hash_and_classify(
        skewed_segments, partial(_hash_suffixes, depth), CHUNK_BYTES // 8, n_buckets
    )
    hash_repeats = classified.unionByName(classified_skewed).filter(
        col("verdict") == _REPEAT
    )
    return shard_repeats.unionByName(hash_repeats.select(*_MATCH_COLUMNS))


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, *, shard_stretches: int = SEGMENTS_PER_SHARD
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by offset. Substrings never cross documents, may overlap, and are
    matched against the original input. Each row of ``docs`` produces ``doc_id``, ``n_bytes``, ``removed`` (the maximal
    removed byte ranges as ``start``, ``end``), ``kept`` (the remaining bytes) and ``text`` (``kept`` decoded, with
    partially removed characters replaced by U+FFFD).

    Nothing is removed from null, empty or short texts. Rows with the same id and text count as one document and are not
    deduplicated against each other. Null ids sort last, and ties on id are broken by text hash. Other columns are
    ignored, and empty input returns an empty result.
    """
    if not 2 * prefix_free.GRAM_BYTES <= min_bytes <= 1000:
        raise InputError(f"min_bytes must be from {2 * prefix_free.GRAM_BYTES} to 1000")
    texts = select_keyed_texts(docs).select(
        "doc_id", *DOC_KEY_COLUMNS, col("text").cast("binary").alias("bytes")
    )
    byte_range = struct(
        "start", (col("start") + col("count") + (min_bytes - 1)).alias("end")
    )
    ranges = _find_repeated_suffixes(texts, min_bytes, shard_stretches).groupBy(
        *DOC_KEY_COLUMNS
    )
    ranges = ranges.agg(sort_array(collect_set(byte_range)).alias("ranges"))
    merged_ranges = ranges.selectExpr(
        *DOC_KEY_COLUMNS,
        "filter(ranges.start, (start, n) -> n = 0 or start > get(ranges, n - 1).end) as starts",
        "filter(ranges.end, (end, n) -> n = size(ranges) - 1 or end < get(ranges, n + 1).start) as ends",
    )
    bounds = {
        name: coalesce(name, array().cast("array<int>")) for name in ("starts", "ends")
    }
    retained_expr = """zip_with(array_prepend(ends, 0), array_append(starts, length(bytes)),
        (start, end) -> cast(substring(whole, start + 1, end - start) as string))"""
    texts_with_ranges = join_skewed(
        texts, merged_ranges, DOC_KEY_COLUMNS, "left"
    ).withColumns(bounds)
    return texts_with_ranges.selectExpr(
        "doc_id",
        "cast(length(bytes) as long) as n_bytes",
        "zip_with(starts, ends, (start, end) -> named_struct('start', start, 'end', end)) as removed",
        f"cast(array_join({_bind_bytes_column(retained_expr)}, '') as binary) as kept",
    ).withColumn("text", make_valid_utf8(col("kept").cast("string")))
