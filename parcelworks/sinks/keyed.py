"""A Parquet table that supports upserts and deletes by key, maintained by streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import BooleanType, StructType

from parcelworks import storage
from parcelworks.errors import JobError
from parcelworks.operators.bloom import bloom_prefilter
from parcelworks.operators.joins import join_salted
from parcelworks.operators.partitioning import input_bytes
from parcelworks.operators.picks import first_per_key
from parcelworks.operators.sets import union_all
from parcelworks.sinks.snapshots import get_current_version, new_version
from parcelworks.sinks.tables import create_empty_df

# Tombstone column: a change row with this flag set deletes its key.
DELETED = "deleted"
# Compaction rewrites the whole table only when the deltas reach this fraction of the base snapshot's size.
REWRITE_SHARE = 0.25
# A filter on key columns, which can be pushed down to each layer before the layers are merged.
RowFilter = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class KeyedTable:
    """A merge-on-read table: updates publish delta layers, and reads apply them to the latest base snapshot.

    Layers are compacted once there are more than ``max_layers``, which bounds read cost. Assumes non-null keys and a
    single writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_layers: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.max_layers = max_layers
        self._made_here: set[str] = set()

    def _state(self) -> tuple[list[str], int | None]:
        """Return the version names of the active layers, newest first, and the last applied micro-batch id."""
        version_path = get_current_version(self.spark, self.path)
        if version_path is None:
            return [], None
        metadata = storage.read_completion_details(self.spark, version_path)
        return [version_path.rsplit("/", 1)[1], *metadata["lies_on"]], metadata[
            "batch_id"
        ]

    def _layer(self, name: str) -> DataFrame:
        layer_schema = StructType(list(self.schema)).add(DELETED, BooleanType())
        return self.spark.read.schema(layer_schema).parquet(f"{self.path}/{name}")

    def _newest_changes(
        self, layers: Sequence[str], row_filter: RowFilter = _identity
    ) -> DataFrame:
        changes_df = union_all(
            self._layer(name).withColumn("_age", lit(age))
            for age, name in enumerate(layers)
        )
        return first_per_key(row_filter(changes_df), self.keys, ["_age"]).drop("_age")

    def _publish(
        self, rows: DataFrame, parent_layers: list[str], batch_id: int | None
    ) -> None:
        if DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, lit(False))
        with new_version(
            self.spark, self.path, lies_on=parent_layers, batch_id=batch_id
        ) as version_path:
            rows.select(*self.schema.names, DELETED).write.parquet(version_path)
        self._made_here.add(version_path)

    def _merge_layers(self) -> None:
        """Compact the layers, then delete versions written by this instance that an earlier compaction superseded.

        Newly superseded layers remain available to in-flight readers until the next compaction.
        """
        layers, batch_id = self._state()
        changes_df = self._newest_changes(layers[:-1])
        if (
            input_bytes(changes_df)
            < input_bytes(self._layer(layers[-1])) * REWRITE_SHARE
        ):
            self._publish(changes_df, layers[-1:], batch_id)
        else:
            self._publish(self.read().orderBy(self.keys), [], batch_id)
        retained_paths = {
            f"{self.path}/{name}" for name in (*layers, *self._state()[0])
        }
        storage.remove_owned_folders(self.spark, self._made_here - retained_paths)
        self._made_here &= retained_paths

    def exists(self) -> bool:
        return get_current_version(self.spark, self.path) is not None

    def read(self, row_filter: RowFilter = _identity) -> DataFrame:
        layers, _ = self._state()
        if not layers:
            return create_empty_df(self.spark, self.schema)
        df = row_filter(self._layer(layers[-1]))
        if len(layers) > 1:
            changes_df = self._newest_changes(layers[:-1], row_filter)
            df = df.join(changes_df, self.keys, "left_anti").unionByName(changes_df)
        return df.filter(~col(DELETED)).select(*self.schema.names)

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows that match ``keys_df`` on all of its columns, which must be key columns.

        Prefiltering avoids shuffling unrelated rows. When ids increase over time, filtering on the batch's id range
        also lets Parquet statistics skip most files.
        """
        if not self.exists():
            return self.read()
        leading_key = keys_df.columns[0]
        in_range = col(leading_key).between(
            *keys_df.agg(F.min(leading_key), F.max(leading_key)).first()
        )
        candidates_df = self.read(
            lambda df: bloom_prefilter(df.filter(in_range), keys_df, *keys_df.columns)
        )
        return join_salted(
            candidates_df, keys_df.distinct(), keys_df.columns, "left_semi"
        )

    def apply(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``changes_df``, which must have one row per key, and delete the keys flagged as ``deleted``.

        A micro-batch already applied before a restart is skipped, giving exactly-once updates even for counts.
        """
        layers, last_batch_id = self._state()
        if batch_id is not None and last_batch_id is not None:
            if batch_id < last_batch_id:
                raise JobError(
                    f"{self.path} holds batch {last_batch_id}, but the stream's checkpoint is at {batch_id}"
                )
            if batch_id == last_batch_id:
                # A streaming aggregation commits its state only when its output is consumed.
                changes_df.write.format("noop").mode("append").save()
                return
        self._publish(changes_df, layers, batch_id)
        if len(layers) >= self.max_layers:
            self._merge_layers()

    def replace(
        self, old_df: DataFrame, new_df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, writing only the differences."""
        value_struct = struct(
            *(name for name in self.schema.names if name not in self.keys)
        )
        before_df = old_df.select(*self.keys, value_struct.alias("before"))
        after_df = new_df.select(*self.keys, value_struct.alias("after"))
        diff_df = before_df.join(after_df, self.keys, "full").filter(
            ~col("before").eqNullSafe(col("after"))
        )
        self.apply(
            diff_df.select(*self.keys, "after.*", col("after").isNull().alias(DELETED)),
            batch_id,
        )
