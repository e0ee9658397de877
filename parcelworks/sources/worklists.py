"""Readers for operator-supplied text files: id lists, repair lists, service replies and query dumps.

These files do not support quoting: every separator delimits a field and whitespace is not trimmed. The raw line is
kept alongside its parsed fields, so that a malformed line can be quarantined exactly as it was written.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, monotonically_increasing_id, size, trim
from pyspark.sql.types import StructType

from parcelworks.errors import InputError
from parcelworks.functions.columns import is_true
from parcelworks.functions.text import parse_id
from parcelworks.functions.times import parse_clock_text
from parcelworks.operators.sequences import with_window_measures, row_number
from parcelworks.sources.documents import with_reply_result
from parcelworks.sources.schemas import LONG, STRING, TIMESTAMP_NTZ, build_struct
from parcelworks.sources.tables import create_local_dataframe, read_table

LINE_COLUMNS = ("line_id", "kind", "file_name", "line")
LINE_KEY_COLUMNS = ("kind", "file_name", "line", "occurrence")
_PARSERS = {LONG: parse_id, TIMESTAMP_NTZ: parse_clock_text, STRING: col}


@dataclass(frozen=True)
class FileLayout:
    """The positional schema and field separator for one kind of file."""

    kind: str
    schema: StructType
    separator: str = ","

    def split(self, lines: DataFrame) -> DataFrame:
        """Split lines of this kind into one string column per field (null if missing) and add ``field_count``."""
        parts = F.split("line", self.separator, -1)
        fields = {
            name: get(parts, index) for index, name in enumerate(self.schema.names)
        }
        return lines.filter(col("kind") == self.kind).withColumns(
            {"field_count": size(parts), **fields}
        )

    def typed(self) -> list[Column]:
        """Return expressions that parse the ``split`` fields to their declared types, with null for invalid values."""
        return [
            _PARSERS[field.dataType](field.name).alias(field.name)
            for field in self.schema
        ]

    def defects(
        self, *names: str, required: Sequence[str] | None = None
    ) -> dict[str, Column]:
        """Return the conditions that detect the named defects in ``split`` lines, in the order given.

        Validation rules differ between jobs, so each selects its own checks. ``required`` lists the fields that must
        not be empty and defaults to all fields.
        """
        fields = self.schema.names
        numeric_fields = [field.name for field in self.schema if field.dataType == LONG]

        def any_of(conditions: list[Column]) -> Column:
            return is_true(lit(True).isin(conditions))

        conditions = {
            "blank": trim("line") == "",
            "header": col(fields[0]).isin("tracking_id", "sr_id"),
            "too_few_fields": col("field_count") < len(fields),
            "empty_field": any_of([col(name) == "" for name in required or fields]),
            "padded": any_of([trim(name) != col(name) for name in fields]),
            "bad_request_id": any_of(
                [parse_id(name).isNull() for name in numeric_fields]
            ),
        }
        return {name: conditions[name] for name in names}


IDS_LAYOUT = FileLayout("ids", build_struct(tracking_id=STRING))
BACKFILL_LAYOUT = FileLayout(
    "backfill",
    build_struct(tracking_id=STRING, sr_id=LONG, creation_date=STRING, status=STRING),
)
REPLAY_LAYOUT = FileLayout(
    "replay", build_struct(sr_id=LONG, merchant_reference_id=STRING)
)
REPLY_LAYOUT = FileLayout("reply", build_struct(sr_id=LONG, body=STRING), "\t")
DUMP_LAYOUT = FileLayout(
    "dump",
    build_struct(id=LONG, tracking_id=STRING, state=STRING, updated_at=TIMESTAMP_NTZ),
    "\t",
)
WORK_LIST_LAYOUTS = {
    layout.kind: layout for layout in (IDS_LAYOUT, BACKFILL_LAYOUT, REPLAY_LAYOUT)
}


def _read_text_lines(
    spark: SparkSession, files: Sequence[str], layout: FileLayout
) -> DataFrame:
    """Read files as text, since Spark's CSV reader drops blank lines and conflates empty and missing fields."""
    return spark.read.text(list(files)).select(
        lit(layout.kind).alias("kind"), col("value").alias("line"), "_metadata"
    )


def read_line_files(
    spark: SparkSession, files: Sequence[str], layout: FileLayout
) -> DataFrame:
    """Read text files and number their lines from 1, ordered by file path and then by position in the file."""
    lines = _read_text_lines(spark, files, layout).select(
        "kind",
        "line",
        "_metadata.file_name",
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("read_as"),
    )
    numbered = with_window_measures(
        lines, [], ["file_path", "file_block_start", "read_as"], line_id=row_number()
    )
    return numbered.select(*LINE_COLUMNS)


def read_lines(
    spark: SparkSession,
    input_dir: str,
    layout: FileLayout,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Read lines of one kind from ``files`` if given, otherwise from the ``input_lines`` table."""
    if files is not None:
        return read_line_files(spark, files, layout)
    return read_table(spark, input_dir, "input_lines").filter(
        col("kind") == layout.kind
    )


def with_occurrence_number(lines: DataFrame) -> DataFrame:
    """Add an ``occurrence`` number that distinguishes duplicate lines within a file.

    Unlike ``line_id``, the key formed by ``LINE_KEY_COLUMNS`` is stable when lines are added.
    """
    partition_columns = [name for name in LINE_KEY_COLUMNS if name != "occurrence"]
    return with_window_measures(
        lines,
        partition_columns,
        ["line_id"],
        min_slice_rows=500_000,
        occurrence=row_number(),
    )


def _filter_valid_ids(df: DataFrame) -> DataFrame:
    return df.filter(~col("tracking_id").isin("", "tracking_id"))


def parse_id_lines(lines: DataFrame) -> DataFrame:
    """Parse id-list lines into ``line_id`` and ``tracking_id``, skipping empty ids and headers."""
    return _filter_valid_ids(IDS_LAYOUT.split(lines)).select("line_id", "tracking_id")


def read_listed_ids(
    spark: SparkSession,
    input_dir: str,
    files: Sequence[str] | None = None,
    ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return the distinct tracking ids from ``ids``, ``files`` or, by default, the ``input_lines`` table."""
    if ids is not None and files is not None:
        raise InputError("give the ids either as files or as a list")
    if ids is not None:
        listed_ids = create_local_dataframe(
            spark,
            ({"tracking_id": tracking_id} for tracking_id in ids),
            IDS_LAYOUT.schema,
        )
    elif files is not None:
        listed_ids = IDS_LAYOUT.split(_read_text_lines(spark, files, IDS_LAYOUT))
    else:
        listed_ids = IDS_LAYOUT.split(read_table(spark, input_dir, "input_lines"))
    return _filter_valid_ids(listed_ids).select("tracking_id").distinct()


def parse_replies(lines: DataFrame) -> DataFrame:
    """Parse reply lines (request id, tab, response body) into ``line_id``, ``sr_id`` and ``successful``."""
    parts = F.split("line", REPLY_LAYOUT.separator, 2)
    replies = lines.filter(col("kind") == REPLY_LAYOUT.kind).select(
        "line_id", parse_id(get(parts, 0)).alias("sr_id"), get(parts, 1).alias("body")
    )
    return with_reply_result(replies.dropna(subset=["sr_id", "body"])).drop("body")
