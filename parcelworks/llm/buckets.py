"""Packed shuffles for records that are much smaller than a Spark row.

A corpus produces one shingle per word and roughly one phrase per 24 bytes. Storing each as a row would take several
times the size of the text, so each task packs all its records for a bucket into a single row of binary columns.

The bucket count grows with the corpus, until a task has barely one record per bucket. A two-stage shuffle handles this
case: map tasks pack records by bucket range, and an intermediate *relay* task repacks the output of many map tasks for
one range. With ten million buckets, a task in either stage emits about 3,000 rows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from parcelworks.llm.arrays import flatten_bytes, splitmix64, run_start_mask

Records = dict[str, np.ndarray]
# Record schema: maps each column name to its NumPy dtype.
Layout = Mapping[str, str]
# Minimum fraction of a full bucket that justifies a separate task.
_LEAST_FILL = 1 / 64
# Above this bucket count, packed rows are so small that per-row overhead costs about as much as a second shuffle.
MAX_FAN_OUT = 2**15


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(spark: SparkSession, total: int | None, per_bucket: int) -> int:
    """Return the bucket count needed for ``total`` at ``per_bucket`` each, rounded up to a multiple of the task count."""
    min_buckets = (total or 1) / per_bucket
    n_tasks = min(_shuffle_partitions(spark), math.ceil(min_buckets / _LEAST_FILL))
    return n_tasks * math.ceil(min_buckets / n_tasks)


def repartition_by_bucket(rows: DataFrame, n_buckets: int) -> DataFrame:
    """Repartition by ``bucket``, assigning buckets round-robin because hash partitioning would spread them unevenly."""
    return rows.repartitionById(
        min(n_buckets, _shuffle_partitions(rows.sparkSession)), "bucket"
    )


def _packed_schema(layout: Layout) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in layout)])


def take(records: Records, selection: np.ndarray) -> Records:
    return {name: values[selection] for name, values in records.items()}


def concat_records(parts: Sequence[Records]) -> Records:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _pack_records(
    records: Records, buckets: np.ndarray, layout: Layout
) -> pa.RecordBatch:
    """Pack records into one row per non-empty bucket, preserving their order so repeated values compress well."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    columns = {"bucket": pa.array(buckets[order[starts]].astype(np.int32))}
    for name, dtype in layout.items():
        values = records[name].astype(dtype, copy=False)[order]
        offsets = pa.array(
            np.append(starts, len(order)) * values.itemsize, pa.int32()
        ).buffers()[1]
        columns[name] = pa.Array.from_buffers(
            pa.binary(), len(starts), [None, offsets, pa.py_buffer(values)]
        )
    return pa.record_batch(columns)


def unpack_records(rows: pa.Table, layout: Layout) -> Records:
    """Deserialize packed rows into one NumPy array per column."""
    return {
        name: flatten_bytes(rows[name].combine_chunks())[0].view(dtype)
        for name, dtype in layout.items()
    }


@dataclass(frozen=True)
class Route:
    """Shuffle plan for one record layout: single-stage if ``span`` is 1, otherwise two-stage via relays."""

    layout: Layout
    n_buckets: int
    span: int
    """The number of buckets per range, and also of relays, so each relay handles about one bucket of data."""

    @classmethod
    def to(cls, n_buckets: int, layout: Layout) -> "Route":
        return cls(
            layout,
            n_buckets,
            1 if n_buckets <= MAX_FAN_OUT else math.ceil(math.sqrt(n_buckets)),
        )

    @property
    def _sent_layout(self) -> Layout:
        return (
            self.layout if self.span == 1 else {**self.layout, "place_in_range": "<u2"}
        )

    @property
    def schema(self) -> str:
        """The DDL schema of the rows returned by ``pack``."""
        return _packed_schema(self._sent_layout)

    def pack(self, records: Records, buckets: np.ndarray) -> pa.RecordBatch:
        """Pack records for ``deliver``. The relay in each range is derived from the data, so retries are deterministic."""
        buckets = buckets.astype(np.int64)
        positions = buckets % self.span
        relay = int(splitmix64(buckets.sum(keepdims=True))[0]) % self.span
        return _pack_records(
            records | {"place_in_range": positions},
            buckets - positions + relay,
            self._sent_layout,
        )

    def _repack(self, rows: pa.Table) -> pa.Table:
        records = unpack_records(rows, self._sent_layout)
        range_start = rows["bucket"][0].as_py() // self.span * self.span
        return pa.table(
            _pack_records(
                records,
                range_start + records["place_in_range"].astype(np.int64),
                self.layout,
            )
        )

    def deliver(self, packed: DataFrame) -> GroupedData:
        """Shuffle packed rows into one group per bucket. Read each group with ``unpack_records`` and the layout."""
        if self.span > 1:
            relay_groups = repartition_by_bucket(packed, self.n_buckets).groupBy(
                "bucket"
            )
            packed = relay_groups.applyInArrow(
                lambda rows: self._repack(rows), _packed_schema(self.layout)
            )
        return repartition_by_bucket(packed, self.n_buckets).groupBy("bucket")
