"""Execute a DataFrame of HTTP calls against a service and log the responses."""

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from parcelworks import clock
from parcelworks.functions.columns import ColumnOrName
from parcelworks.functions.times import timestamp_literal
from parcelworks.operators.lineage import materialize_with_count
from parcelworks.plans.services import client
from parcelworks.session import register_pickle_by_value
from parcelworks.sinks.tables import read_table_or_empty, write_table
from parcelworks.sources.schemas import TIMESTAMP_NTZ
from parcelworks.storage import allocate_scratch_folder

ANSWER_LOG = from_arrow_schema(client.ANSWERS).add("called_at", TIMESTAMP_NTZ)
# Target batch duration. Responses are written after each batch, which limits the calls an interrupted run must repeat.
SECONDS_PER_WAVE = 600


def url_encode(text: ColumnOrName) -> Column:
    """Percent-encode text for use in a URL path or query string."""
    return F.replace(F.url_encode(text), lit("+"), lit("%20"))


def is_http_success() -> Column:
    return col("http_status").between(200, 299)


def read_response_log(spark: SparkSession, log_path: str) -> DataFrame:
    return read_table_or_empty(spark, log_path, ANSWER_LOG)


def execute_calls(
    calls: DataFrame, service: client.Service, log_path: str
) -> DataFrame:
    """Execute calls (``call_id``, ``method``, ``path``, ``headers``, ``body``) and return the updated response log.

    Calls with the same ``queue`` run sequentially, ordered by ``place``. Each connection is one Spark task.
    A retried task repeats its calls, so the service may receive duplicates.
    """
    spark = calls.sparkSession
    register_pickle_by_value(client.__name__)
    calls, num_calls = materialize_with_count(
        service.prepare(calls) if service.prepare else calls
    )
    execute_partition = partial(client.answer_calls, replace(service, prepare=None))
    num_batches = math.ceil(
        num_calls / max(service.calls_per_second * SECONDS_PER_WAVE, 1)
    )
    calls = calls.withColumn("wave", pmod(xxhash64("queue"), lit(num_batches)))
    if num_batches > 1:
        calls = write_table(
            calls, allocate_scratch_folder(spark, "calls"), partition_by=["wave"]
        )
    for batch_id in range(num_batches):
        partitioned_calls = calls.where(col("wave") == batch_id).repartition(
            service.connections, "queue"
        )
        sorted_calls = partitioned_calls.sortWithinPartitions("queue", "place").drop(
            "place"
        )
        responses = sorted_calls.mapInArrow(
            execute_partition, from_arrow_schema(client.ANSWERS)
        )
        responses.withColumn("called_at", timestamp_literal(clock.now())).write.parquet(
            log_path, mode="append"
        )
    return read_response_log(spark, log_path)
