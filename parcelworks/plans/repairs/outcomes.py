"""Derive a repair run's outcomes from service replies and find the requests that still need to be sent."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, max_by, zeroifnull

from parcelworks.errors import InputError
from parcelworks.functions.columns import (
    first_matching_label,
    is_true,
    look_up,
    sort_key,
)
from parcelworks.functions.text import parse_id
from parcelworks.operators.joins import join_skewed
from parcelworks.operators.picks import first_per_key
from parcelworks.operators.sequences import with_window_measures, row_number
from parcelworks.plans.services.calls import read_response_log
from parcelworks.plans.services.delivery import get_response_log_path
from parcelworks.plans.tracking import NOT_FOUND, PROBLEM_REASONS
from parcelworks.sinks.ledgers import DEFAULT_RUN_ID, append_ledger
from parcelworks.sinks.outbox import SEND_ORDER_COLUMNS, read_outbox
from parcelworks.sinks.reports import write_id_list
from parcelworks.sinks.tables import append_new_rows, read_table_or_empty, write_table
from parcelworks.sources.documents import with_reply_result
from parcelworks.sources.tables import read_table
from parcelworks.sources.worklists import (
    IDS_LAYOUT,
    REPLY_LAYOUT,
    parse_id_lines,
    parse_replies,
    read_lines,
    read_listed_ids,
)
from parcelworks.storage import build_partition_path, resolve_job_folder

OUTCOME_REASONS = {
    NOT_FOUND: PROBLEM_REASONS[NOT_FOUND],
    "pending": "the service has not replied",
    "ok": "the service accepted the command",
    "rejected": "the service refused the command",
    "bad_response": "the service's reply could not be understood",
}
# Command kinds keyed by request id. All other kinds are keyed by tracking id.
_REQUEST_KEYED_KINDS = ("rollback", "replay")


@dataclass(frozen=True)
class SentCommands:
    """Commands sent by ``command_delivery``, identified by the folder containing their outbox, kind and run id."""

    folder: str
    kind: str
    run_id: str

    def replies(self, index: DataFrame) -> DataFrame:
        """Return the logged replies to these commands, with the same columns as ``parse_replies``."""
        spark = index.sparkSession
        run_filter = (col("kind") == self.kind) & (col("run_id") == self.run_id)
        commands = read_outbox(spark, self.folder).filter(run_filter)
        responses = read_response_log(
            spark, get_response_log_path(spark, self.folder)
        ).withColumnRenamed("call_id", "command_id")
        results = with_reply_result(responses.join(commands.drop("body"), "command_id"))
        if self.kind in _REQUEST_KEYED_KINDS:
            results = results.withColumn("sr_id", parse_id("entity_key"))
        else:
            results = join_skewed(
                results.withColumnRenamed("entity_key", "tracking_id"),
                index,
                ["tracking_id"],
            )
        return results.select(
            sort_key("called_at", *SEND_ORDER_COLUMNS).alias("line_id"),
            "sr_id",
            "successful",
        )


def _read_replies(
    index: DataFrame,
    input_dir: str,
    files: Sequence[str] | None,
    sent: SentCommands | None,
) -> DataFrame:
    if files is not None and sent is not None:
        raise InputError("give the replies either as files or as sent commands")
    return (
        sent.replies(index)
        if sent
        else parse_replies(
            read_lines(index.sparkSession, input_dir, REPLY_LAYOUT, files)
        )
    )


def summarize_replies(replies: DataFrame) -> DataFrame:
    """Return each request's number of ``replies``, its ``last`` result and whether it ``ever`` succeeded."""
    return replies.groupBy("sr_id").agg(
        count("*").alias("replies"),
        max_by("successful", "line_id").alias("last"),
        bool_or("successful").alias("ever"),
    )


def classify_outcomes(
    ids: DataFrame, index: DataFrame, replies: DataFrame
) -> DataFrame:
    """Assign exactly one ``outcome`` to each tracking id, based on the latest reply for its request."""
    outcome = first_matching_label(
        {
            NOT_FOUND: col("sr_id").isNull(),
            "pending": col("replies").isNull(),
            "ok": col("last"),
            "rejected": ~col("last"),
        },
        otherwise="bad_response",
    )
    joined = join_skewed(
        ids.join(index, "tracking_id", "left"),
        summarize_replies(replies),
        ["sr_id"],
        "left",
    )
    return joined.select(
        "tracking_id",
        "sr_id",
        outcome.alias("outcome"),
        zeroifnull("replies").alias("replies"),
    )


def find_remaining_requests(
    id_lines: DataFrame, index: DataFrame, replies: DataFrame
) -> DataFrame:
    """Return the listed requests with no successful reply, numbered in order of first occurrence."""
    first_occurrences = id_lines.groupBy("tracking_id").agg(
        F.min("line_id").alias("first_line_id")
    )
    requests = first_per_key(
        first_occurrences.join(index, "tracking_id"), ["sr_id"], ["first_line_id"]
    )
    remaining = (
        requests.join(summarize_replies(replies), "sr_id", "left")
        .filter(~is_true(col("ever")))
        .select(
            "sr_id",
            "tracking_id",
            "first_line_id",
            zeroifnull("replies").alias("earlier_tries"),
        )
    )
    return with_window_measures(
        remaining, [], ["first_line_id"], send_order=row_number()
    )


def repair_outcome_ledger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    id_files: Sequence[str] | None = None,
    reply_files: Sequence[str] | None = None,
    sent: SentCommands | None = None,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Classify every id in a repair run from the service's replies, and append the outcomes to the ledger.

    Replies come from files with a request id and a response per line, or from the response log of ``sent`` commands.
    The table and the ledger both record an id only once per run id, so use a new run id to pick up later replies.
    """
    index = read_table(spark, input_dir, "tracking_index")
    ids = read_listed_ids(spark, input_dir, id_files)
    replies = _read_replies(index, input_dir, reply_files, sent)
    folder = resolve_job_folder(spark, output_dir, "repair_outcome_ledger")
    classified = classify_outcomes(ids, index, replies)
    table_path = f"{folder}/table/{build_partition_path(run=run_id)}"
    append_new_rows(classified, table_path, ["tracking_id"])
    outcomes = read_table_or_empty(spark, table_path, classified.schema)
    append_ledger(
        outcomes.withColumn("reason", look_up("outcome", OUTCOME_REASONS)),
        folder,
        run_id,
    )
    return outcomes


def repair_resume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    id_files: Sequence[str] | None = None,
    reply_files: Sequence[str] | None = None,
    sent: SentCommands | None = None,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """List the requests from a stopped repair run that still have no successful reply, in their original order."""
    index = read_table(spark, input_dir, "tracking_index")
    id_lines = parse_id_lines(read_lines(spark, input_dir, IDS_LAYOUT, id_files))
    remaining = find_remaining_requests(
        id_lines, index, _read_replies(index, input_dir, reply_files, sent)
    )
    folder = resolve_job_folder(spark, output_dir, "repair_resume")
    remaining = write_table(
        remaining, f"{folder}/table/{build_partition_path(run=run_id)}"
    )
    write_id_list(
        remaining,
        f"{folder}/work_list/{build_partition_path(run=run_id)}",
        sort_by="send_order",
    )
    return remaining
