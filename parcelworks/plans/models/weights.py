"""Detect recorded weights that are inconsistent with a parcel's size and would cause billing errors.

The model is a small lookup table of median densities. Medians keep the expected weight robust to the outliers that
the job looks for: weights that are off by powers of ten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    grouping_id,
    log,
    percentile_approx,
    rint,
)

from parcelworks.functions.documents import with_column_no_pushdown
from parcelworks.operators.joins import join_salted
from parcelworks.operators.lineage import materialize
from parcelworks.sinks.snapshots import new_version
from parcelworks.sinks.tables import write_table
from parcelworks.sources.documents import with_track_document_fields
from parcelworks.sources.tables import read_for_parsing, table_path
from parcelworks.storage import resolve_job_folder

# Minimum sample size for a request type, or a size class within one, to get its own density estimate.
MIN_PARCELS = 10
OUTLIER_FACTOR = 4
# The ``grouping_id`` values of the model's rollup levels, from most to least specific.
BY_TYPE_AND_SIZE, BY_TYPE, OVERALL = 0, 1, 3


def get_measured_parcels(documents: DataFrame) -> DataFrame:
    """Return parcels with positive dimensions and weight. Each ``size_class`` spans a factor of e in volume."""
    # The logarithm of a null or non-positive dimension is null.
    log_volume = log("length") + log("breadth") + log("height")
    with_volume = with_column_no_pushdown(
        with_track_document_fields(documents), "log_volume", log_volume
    )
    parcels = with_volume.select(
        "tracking_id",
        "request_type",
        col("shipment_weight").alias("weight"),
        "log_volume",
    )
    return parcels.filter("weight > 0 and log_volume is not null").withColumn(
        "size_class", rint("log_volume")
    )


def fit_densities(parcels: DataFrame) -> DataFrame:
    """Compute the median ``log_density`` at each ``level``: per request type and size class, per type, and overall."""
    return (
        parcels.rollup("request_type", "size_class")
        .agg(
            grouping_id().alias("level"),
            count("*").alias("parcels"),
            percentile_approx(log("weight") - col("log_volume"), 0.5).alias(
                "log_density"
            ),
        )
        .filter((col("parcels") >= MIN_PARCELS) | (col("level") == OVERALL))
    )


def score_weights(parcels: DataFrame, model: DataFrame) -> DataFrame:
    """Compute ``expected_weight`` from the most specific density available and flag outliers as ``suspect``."""

    def get_densities(level: int, output_col: str, *keys: str) -> DataFrame:
        return model.filter(col("level") == level).select(
            *keys, col("log_density").alias(output_col)
        )

    size_keys = ["request_type", "size_class"]
    type_keys = ["request_type"]
    joined = join_salted(
        parcels,
        get_densities(BY_TYPE_AND_SIZE, "of_size", *size_keys),
        size_keys,
        "left",
    )
    joined = join_salted(
        joined, get_densities(BY_TYPE, "of_type", *type_keys), type_keys, "left"
    )
    expected = exp(
        col("log_volume")
        + coalesce("of_size", "of_type", get_densities(OVERALL, "of_all").scalar())
    )
    weight = col("weight")
    is_outlier = (weight > expected * OUTLIER_FACTOR) | (
        weight < expected / OUTLIER_FACTOR
    )
    return joined.select(
        "tracking_id",
        weight,
        expected.alias("expected_weight"),
        is_outlier.alias("suspect"),
    )


def weight_anomalies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_path: str | None = None
) -> DataFrame:
    """Fit and save the density model, then flag weights that are outliers for the parcel's size.

    If ``model_path`` is given, skip fitting and use the densities saved there by a previous run.
    """
    parcels = get_measured_parcels(
        read_for_parsing(spark, input_dir, "track_documents")
    )
    if model_path is not None:
        return score_weights(parcels, spark.read.parquet(model_path))
    parcels = materialize(parcels)
    with new_version(
        spark, resolve_job_folder(spark, output_dir, "weight_anomalies")
    ) as version_dir:
        model = write_table(
            fit_densities(parcels), table_path(version_dir, "densities")
        )
    return score_weights(parcels, model)
