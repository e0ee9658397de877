"""Build verified near-duplicate clusters from LSH bands without enumerating all pairs in a bucket.

Each bucket has a *pivot*, whose *candidate set* is the union of the members of all its buckets. Members are first
compared only with their pivot, which resolves a cluster of near-identical texts of any size in linear time. After the
edges from all candidate sets are combined, members outside their set's largest connected component are *unmerged*.
These are compared with the rest of their set in rounds of increasing size, skipping those merged in an earlier round.
Any two texts that share a band are therefore either compared or already connected. Comparisons run in tiles of bounded
size, each emitting only the edges needed to connect its matches.
"""

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    struct,
)

from parcelworks.llm.corpus import DOC_KEY_COLUMNS
from parcelworks.operators.components import connected_components
from parcelworks.operators.joins import join_skewed
from parcelworks.operators.lineage import (
    discard,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Takes a tile and returns a predicate that marks which candidate rows are near duplicates of a given row.
MatcherFactory = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]
# Target size of each side (probes and members) of a tile.
TILE_BYTES = 4 * 2**20
# Approximate number of unmerged members probed per candidate set in the first round, and the growth factor per round.
FIRST_WAVE, WAVE_GROWTH = 64, 16


def _find_edges_in_tile(matcher_factory: MatcherFactory, tile: pa.Table) -> pa.Table:
    # The emitted edges depend on row order, so sort to keep task retries deterministic.
    tile = tile.sort_by("text_key")
    components = tile["component"].to_numpy().copy()
    is_probe = tile["is_probe"].to_numpy()
    is_match = matcher_factory(tile)
    sources = []
    targets = []
    for probe in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(~is_probe & (components != components[probe]))
        matched_components = np.unique(
            components[candidates[is_match(probe, candidates)]]
        )
        sources.append(np.full(len(matched_components), components[probe]))
        targets.append(matched_components)
        components[np.isin(components, matched_components)] = components[probe]
    return pa.table({"one": np.concatenate(sources), "other": np.concatenate(targets)})


def _verify_candidates(
    probes: DataFrame,
    members: DataFrame,
    items: DataFrame,
    matcher_factory: MatcherFactory,
    tile_bytes: int,
) -> DataFrame:
    """Return edges between the components of ``probes`` and of matching ``members`` in the same candidate set."""
    candidates = probes.withColumn("is_probe", lit(True)).unionByName(
        members.withColumn("is_probe", lit(False))
    )
    block_count_exprs = (
        expr(
            f"least(count_if({predicate}), ceil(sum(if({predicate}, bytes, 0)) / {tile_bytes})) as {name}"
        )
        for name, predicate in (
            ("probe_blocks", "is_probe"),
            ("member_blocks", "not is_probe"),
        )
    )
    block_counts = (
        candidates.groupBy("pivot")
        .agg(*block_count_exprs)
        .filter("probe_blocks > 0 and member_blocks > 0")
    )
    tiles = join_skewed(candidates, block_counts, ["pivot"]).selectExpr(
        "*",
        "explode(sequence(0, if(is_probe, member_blocks, probe_blocks) - 1)) as opposite",
    )
    tiles = tiles.selectExpr(
        "text_key",
        "component",
        "is_probe",
        "pivot",
        "if(is_probe, pmod(text_key, probe_blocks), opposite) as probe_block",
        "if(is_probe, opposite, pmod(text_key, member_blocks)) as member_block",
    )
    grouped_tiles = join_skewed(tiles, items, ["text_key"]).groupBy(
        "pivot", "probe_block", "member_block"
    )
    return grouped_tiles.applyInArrow(
        lambda tile: _find_edges_in_tile(matcher_factory, tile), "one long, other long"
    )


def _edges_to_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).toDF("text_key", "component")


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Set each row's ``component``, defaulting to its ``text_key`` if it is missing from ``components``."""
    joined = join_skewed(rows.drop("component"), components, ["text_key"], "left")
    return joined.withColumn("component", coalesce("component", "text_key"))


def _find_unmerged_members(members: DataFrame, round_idx: int) -> DataFrame:
    """Return members outside their candidate set's largest component. ``is_due`` marks this round's probes."""
    component_sizes = members.groupBy("pivot", "component").agg(
        count("*").alias("size")
    )
    pivot_stats = component_sizes.groupBy("pivot").agg(
        max_by("component", struct("size", "component")).alias("largest"),
        ceil(
            (F.sum("size") - F.max("size")) / (FIRST_WAVE * WAVE_GROWTH**round_idx)
        ).alias("one_in"),
    )
    unmerged = join_skewed(members, pivot_stats.filter("one_in > 0"), ["pivot"]).filter(
        "component != largest"
    )
    return unmerged.select(
        *members.columns,
        expr(f"xxhash64(text_key, {round_idx}) % one_in = 0 as is_due"),
    )


def find_duplicate_components(
    items: DataFrame,
    sketches: DataFrame,
    matcher_factory: MatcherFactory,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return ``text_key`` and ``component`` for every item that has a near duplicate.

    Both inputs must be materialized and have one row per ``text_key``. ``items`` holds the columns that
    ``matcher_factory`` reads. ``sketches`` holds ``bands`` (LSH band hashes), ``oddness`` (an outlier score; the
    lowest-scoring item in a bucket is its pivot) and ``bytes`` (the item's size, which must be positive).
    """
    banded = sketches.select(
        "text_key", "bytes", "oddness", explode("bands").alias("band")
    )
    pivots = banded.groupBy("band").agg(
        min_by("text_key", struct("oddness", "text_key")).alias("pivot")
    )
    candidates = materialize(
        join_skewed(banded.drop("oddness"), pivots, ["band"]).drop("band").distinct()
    )
    candidates = candidates.withColumn("component", col("text_key"))
    pivot_rows = candidates.filter("text_key = pivot")
    members = candidates.filter("text_key != pivot")

    # An extra tile only replicates the pivot here, so use small tiles to spread large clusters across tasks.
    components = _edges_to_components(
        materialize(
            _verify_candidates(
                pivot_rows, members, items, matcher_factory, tile_bytes // 16
            )
        )
    )
    stale_dfs = []
    for round_idx in itertools.count():
        members = materialize(_with_components(members, components))
        discard(*stale_dfs)
        unmerged, counts = materialize_with_metrics(
            _find_unmerged_members(members, round_idx),
            all=count("*"),
            due=count_if("is_due"),
        )
        probes = unmerged.filter("is_due").drop("is_due")
        if counts["due"]:
            edges, edge_count = materialize_with_count(
                _verify_candidates(probes, members, items, matcher_factory, tile_bytes)
            )
            components = (
                _edges_to_components(components.union(edges))
                if edge_count
                else components
            )
        if counts["due"] == counts["all"]:
            discard(members, unmerged)
            return components
        # Each probe has been checked against its whole candidate set, so exclude it from later rounds.
        stale_dfs = [members, unmerged]
        members = members.join(probes, ["pivot", "text_key"], "left_anti")


def assign_duplicate_classes(documents: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each row of ``documents`` (``doc_id`` and ``DOC_KEY_COLUMNS``) to its text's duplicate class.

    ``class_id`` is the id of the class's first document, flagged by ``is_representative``; ``class_size`` counts rows.
    """
    docs_with_components = _with_components(documents, components)
    classes = docs_with_components.groupBy("component").agg(
        F.min(struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first"),
        count("*").alias("class_size"),
    )
    return join_skewed(docs_with_components, classes, ["component"]).selectExpr(
        "doc_id",
        "first.doc_id as class_id",
        "class_size",
        "id_key = first.id_key and text_key = first.text_key as is_representative",
        *DOC_KEY_COLUMNS,
    )
