"""Helpers for reading source tables as streams and running streaming queries with a micro-batch handler."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from parcelworks import storage
from parcelworks.sources.schemas import TABLE_SCHEMAS
from parcelworks.sources.tables import table_path

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class MicroBatchConfig:
    """Trigger interval and size limit for a stream's micro-batches."""

    every: timedelta | None = None
    """Trigger interval for polling new files. If unset, the job processes the available files and stops."""
    max_files: int = 10_000
    """Maximum number of files per source in a micro-batch."""


CATCH_UP_CONFIG = MicroBatchConfig()


def read_stream(
    spark: SparkSession, input_dir: str, table_name: str, pace: MicroBatchConfig
) -> DataFrame:
    """Read a source table as a file stream with its declared schema."""
    path = table_path(input_dir, table_name)
    if storage.exists(spark, path) and not storage.is_folder(spark, path):
        # The file stream source accepts only folders and globs, so match a single-file table with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    # By default Spark ignores files over a week older than the newest one, which could skip files copied in late.
    reader = spark.readStream.options(
        maxFilesPerTrigger=pace.max_files, maxFileAge="36500d"
    )
    return reader.schema(TABLE_SCHEMAS[table_name]).parquet(path)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context unless a provider is already set, as state outgrows the heap."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


def run_stream(
    rows: DataFrame,
    folder: str,
    pace: MicroBatchConfig,
    batch_handler: Callable[[DataFrame, int], None],
    when_idle: Callable[[], None] | None = None,
) -> None:
    """Call ``batch_handler`` with each micro-batch of ``rows`` and its batch id. Aggregations emit only changed keys.

    The last batch may be replayed after a restart. ``when_idle`` is a callback for time-based work. It is called after
    a run or trigger interval with no new data, and never concurrently with a batch.
    """
    handler_lock = threading.Lock()
    batch_processed = threading.Event()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with handler_lock:
            batch_handler(batch, batch_id)
            batch_processed.set()

    interval_seconds = pace.every.total_seconds() if pace.every else None
    trigger = (
        {"processingTime": f"{interval_seconds} seconds"}
        if interval_seconds
        else {"availableNow": True}
    )
    writer = (
        rows.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(rows.sparkSession):
        query = writer.start(checkpointLocation=f"{folder}/checkpoint")
    try:
        running = True
        while running:
            running = query.awaitTermination(interval_seconds) is False
            with handler_lock:
                if when_idle and not batch_processed.is_set():
                    when_idle()
                batch_processed.clear()
    finally:
        query.stop()
