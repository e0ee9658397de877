"""Booking-time predictions: late delivery, hours to completion, and return to origin.

All three are linear models over the same features, which take a few passes to fit at any scale. Each trains on the
labelled requests created before a ``split`` date (default: the first of the current month) and scores every request
created on or after it. With ``refit=False``, scoring uses the model saved by a previous run.
"""

from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    dayofweek,
    exp,
    explode,
    floor,
    hour,
    lit,
    log,
    percentile_approx,
    size,
    struct,
    substring,
    when,
)

from parcelworks import clock
from parcelworks.functions.text import to_string_or_default
from parcelworks.functions.times import hours_between, timestamp_literal
from parcelworks.operators.lineage import materialize_with_metrics
from parcelworks.plans.events import get_completion_times
from parcelworks.plans.models.store import load_model, report_model_metrics, save_model
from parcelworks.sinks.tables import write_table
from parcelworks.sources.documents import with_booking_fields, with_booking_attributes
from parcelworks.sources.tables import read_for_parsing, read_table
from parcelworks.storage import resolve_job_folder
from parcelworks.vocabulary import DELIVERED, RETURN_COMPLETED

# Feature hashing needs no vocabulary, so clients and hubs unseen in training are scored without special handling.
NUM_HASH_FEATURES = 2**14
# Reference values used to centre the numeric features and impute missing values.
TYPICAL_AMOUNT = 1000.0
TYPICAL_HOURS = 96.0
# L2 regularization strength as a pseudo-count of rows, so that the penalty shrinks as the training set grows.
PRIOR_ROWS = 5.0
AUC_BINS = 10_000


def _log_ratio(value: Column, reference: float) -> Column:
    return coalesce(log(when(value > 0, value / reference)), lit(0.0))


def build_booking_features(requests: DataFrame, blobs: DataFrame) -> DataFrame:
    """Return each request with the features available at booking time in the ``known`` struct."""
    bookings = with_booking_fields(with_booking_attributes(blobs)).drop("body")
    promised_hours = hours_between("created_at", "service_completion_date")
    # Pincodes that share their first two digits share a sorting hub.
    categorical_features = {
        "client": col("client_id"),
        "request_type": col("sr_type"),
        "service_tier": col("tier"),
        "zone": col("zone"),
        "cash_on_delivery": when(
            size("payment_types") > 0, array_contains("payment_types", "COD")
        ),
        "source_hub": substring("source_pincode", 1, 2),
        "destination_hub": substring("delivery_pincode", 1, 2),
        "weekday": dayofweek("created_at"),
    }
    # All features share one penalty, so scale the numeric ones to have effects comparable to the categorical ones.
    numeric_features = {
        "amount": _log_ratio(col("total_amount"), TYPICAL_AMOUNT),
        "promise": _log_ratio(promised_hours, TYPICAL_HOURS) * 5,
        "hour": (hour("created_at") - 12) / 12,
    }
    feature_struct = struct(
        *(
            to_string_or_default(value, "unknown").alias(name)
            for name, value in categorical_features.items()
        ),
        *(value.alias(name) for name, value in numeric_features.items()),
    )
    return requests.join(bookings, "sr_id", "left").select(
        "sr_id", "created_at", "service_completion_date", feature_struct.alias("known")
    )


def vectorize_features(bookings: DataFrame) -> DataFrame:
    """Hash the ``known`` struct into the ``features`` vector expected by the saved models."""
    feature_cols = bookings.schema["known"].dataType.names
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return hasher.transform(bookings.select("*", "known.*")).drop(
        "known", *feature_cols
    )


def area_under_roc(scores: DataFrame, label_col: str, prob_col: str) -> float | None:
    """Compute ROC AUC over the labelled rows from a fixed-size histogram. Return None if either class is absent."""
    histogram = scores.groupBy(floor(col(prob_col) * AUC_BINS)).agg(
        count_if(label_col), count_if(~col(label_col))
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )


def _train_test_split(
    labelled: DataFrame, split: date | None
) -> tuple[DataFrame, DataFrame, dict]:
    """Return the training set, the test set, and training statistics (``rows`` count and ``median`` label)."""
    is_before_split = col("created_at") < timestamp_literal(
        split or clock.today().replace(day=1)
    )
    train_label = when(is_before_split, col("label"))
    df, stats = materialize_with_metrics(
        labelled,
        rows=count(train_label),
        median=percentile_approx(train_label, 0.5, 100),
    )
    vectors = vectorize_features(df)
    return (
        vectors.filter(train_label.isNotNull()),
        vectors.filter(~is_before_split),
        stats,
    )


def _fit_model(
    estimator: Estimator,
    train_df: DataFrame,
    row_count: int,
    neutral_labels: list[float],
) -> Model:
    """Fit the estimator. If the training set is empty, fit an uninformative model on ``neutral_labels``."""
    if not row_count:
        labels = explode(lit(neutral_labels)).alias("label")
        train_df = vectorize_features(
            train_df.sparkSession.range(1).select(struct("id").alias("known"), labels)
        )
    estimator.setParams(
        regParam=PRIOR_ROWS / max(row_count, 1),
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    return estimator.fit(train_df)


def score_risk(
    bookings: DataFrame,
    label_col: str,
    prob_col: str,
    split: date | None,
    folder: str,
    refit: bool,
) -> DataFrame:
    """Predict the boolean ``label_col``; write and return its probability as ``prob_col`` from ``split`` onward."""
    spark = bookings.sparkSession
    train_df, test_df, stats = _train_test_split(
        bookings.withColumn("label", col(label_col).cast("double")), split
    )
    if refit:
        save_model(
            spark,
            _fit_model(
                LogisticRegression(family="binomial"),
                train_df,
                stats["rows"],
                [0.0, 1.0],
            ),
            folder,
        )
    predictions = load_model(spark, LogisticRegressionModel, folder).transform(test_df)
    scores = predictions.select(
        "sr_id", label_col, vector_to_array("probability")[1].alias(prob_col)
    )
    scores = write_table(scores, f"{folder}/scores")
    report_model_metrics(
        spark, folder, area_under_roc=area_under_roc(scores, label_col, prob_col)
    )
    return scores


def score_hours(
    bookings: DataFrame, split: date | None, folder: str, refit: bool
) -> DataFrame:
    """Predict ``actual_hours``; write and return ``predicted_hours`` for requests from ``split`` onward.

    The target is log-transformed, so predictions are positive and estimate the median rather than the mean.
    """
    spark = bookings.sparkSession
    actual = col("actual_hours")
    train_df, test_df, stats = _train_test_split(
        bookings.withColumn("label", log(actual / TYPICAL_HOURS)), split
    )
    if refit:
        save_model(
            spark,
            _fit_model(
                LinearRegression(solver="l-bfgs"), train_df, stats["rows"], [-1.0, 1.0]
            ),
            folder,
        )
    predictions = load_model(spark, LinearRegressionModel, folder).transform(test_df)
    scores = predictions.select(
        "sr_id", actual, (exp("prediction") * TYPICAL_HOURS).alias("predicted_hours")
    )
    scores = write_table(scores, f"{folder}/scores")
    median_hours = exp(lit(stats["median"])) * TYPICAL_HOURS
    errors = scores.agg(
        avg(F.abs(actual - col("predicted_hours"))).alias("mean_absolute_error"),
        avg(F.abs(actual - median_hours)).alias("error_of_median"),
    )
    report_model_metrics(spark, folder, **errors.first().asDict())
    return scores


def _read_bookings(
    spark: SparkSession, input_dir: str, outcomes: DataFrame
) -> DataFrame:
    requests = read_table(spark, input_dir, "requests")
    blobs = read_for_parsing(spark, input_dir, "request_blobs")
    return build_booking_features(requests, blobs).join(outcomes, "sr_id", "left")


def late_delivery_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    split: date | None = None,
    refit: bool = True,
) -> DataFrame:
    """Predict at booking time which requests will miss their promised completion date."""
    bookings = _read_bookings(
        spark,
        input_dir,
        get_completion_times(read_table(spark, input_dir, "tracking_events")),
    )
    labelled = bookings.withColumn(
        "late", col("completed_at") > col("service_completion_date")
    )
    folder = resolve_job_folder(spark, output_dir, "late_delivery_model")
    return score_risk(labelled, "late", "late_probability", split, folder, refit)


def transit_time_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    split: date | None = None,
    refit: bool = True,
) -> DataFrame:
    """Predict at booking time how many hours a request will take to complete."""
    bookings = _read_bookings(
        spark,
        input_dir,
        get_completion_times(read_table(spark, input_dir, "tracking_events")),
    )
    hours = hours_between("created_at", "completed_at")
    labelled = bookings.withColumn("actual_hours", when(hours > 0, hours))
    return score_hours(
        labelled,
        split,
        resolve_job_folder(spark, output_dir, "transit_time_model"),
        refit,
    )


def return_risk_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    split: date | None = None,
    refit: bool = True,
) -> DataFrame:
    """Score at booking time the risk that a shipment is refused and returned to origin."""
    final_events = read_table(spark, input_dir, "tracking_events").filter(
        col("status").isin(RETURN_COMPLETED, DELIVERED)
    )
    outcomes = final_events.groupBy("sr_id").agg(
        bool_or(col("status") == RETURN_COMPLETED).alias("returned")
    )
    folder = resolve_job_folder(spark, output_dir, "return_risk_model")
    return score_risk(
        _read_bookings(spark, input_dir, outcomes),
        "returned",
        "return_probability",
        split,
        folder,
        refit,
    )
