"""Tests that the models outperform their baselines on holdout data and do not leak future information."""

import json
from datetime import date, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from parcelworks.errors import InputError
from parcelworks.plans.models import bookings, volumes, weights
from parcelworks.presets import MONTH_START, YESTERDAY
from parcelworks.sinks.snapshots import get_current_version
from parcelworks.sources.tables import read_tables
from tests.support import assert_matches_sql, at, connect_duckdb, collect_sorted_rows

LABELS_SQL = """
    SELECT sr_id, completed_at > service_completion_date AS late,
        if(completed_at > created_at, epoch(completed_at - created_at) / 3600, NULL) AS actual_hours,
        CASE WHEN came_back THEN true WHEN arrived THEN false END AS returned
    FROM requests LEFT JOIN (
        SELECT sr_id, min(event_time) FILTER (status IN ('ShipmentDelivered', 'ShipmentRvpCompleted')) AS completed_at,
            bool_or(status = 'ShipmentRtoCompleted') AS came_back, bool_or(status = 'ShipmentDelivered') AS arrived
        FROM tracking_events
        GROUP BY sr_id
    ) USING (sr_id)
"""


@pytest.fixture
def sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


def held_out(label: str) -> str:
    return (
        f"SELECT sr_id, {label} FROM ({LABELS_SQL} WHERE created_at >= '{MONTH_START}')"
    )


@pytest.mark.parametrize(
    "job, label, probability, least_auc",
    [
        (bookings.late_delivery_model, "late", "late_probability", 0.72),
        (bookings.return_risk_model, "returned", "return_probability", 0.67),
    ],
)
def test_risk_models_meet_minimum_auc_on_holdout(
    spark, sample, out, job, label, probability, least_auc
):
    result_df = job(spark, sample, str(out), split=MONTH_START)
    assert_matches_sql(
        result_df.drop(probability), connect_duckdb(sample), held_out(label)
    )
    scores = result_df.toPandas()
    assert scores[probability].between(0, 1).all()
    labelled = scores.dropna()
    is_positive = labelled[label].astype(bool)
    auc = (
        labelled[probability].rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()
    assert auc >= least_auc
    metrics = json.loads((out / job.__name__ / "quality.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=1e-3)


def test_transit_time_model_beats_median_baseline(spark, sample, out):
    result_df = bookings.transit_time_model(spark, sample, str(out), split=MONTH_START)
    conn = connect_duckdb(sample)
    assert_matches_sql(
        result_df.drop("predicted_hours"), conn, held_out("actual_hours")
    )
    median = (
        conn.sql(f"{LABELS_SQL} WHERE created_at < '{MONTH_START}'")
        .df()
        .actual_hours.median()
    )
    scores = result_df.toPandas()
    mae = (scores.actual_hours - scores.predicted_hours).abs().mean()
    assert (scores.predicted_hours > 0).all() and mae <= 0.85 * (
        scores.actual_hours - median
    ).abs().mean()
    metrics = json.loads((out / "transit_time_model/quality.json").read_text())
    assert metrics["mean_absolute_error"] == pytest.approx(mae)


def test_features_use_only_columns_available_at_booking(spark, dirty_dir):
    requests_df, blobs_df = read_tables(spark, dirty_dir, "requests", "request_blobs")
    booking_df = requests_df.select(
        "sr_id", "client_id", "sr_type", "tier", "created_at", "service_completion_date"
    )
    assert (
        bookings.build_booking_features(booking_df, blobs_df)
        .select("known.*")
        .dropna()
        .count()
        == requests_df.count()
    )


@pytest.mark.parametrize("training_rows", [0, 1])
def test_models_score_requests_with_little_or_no_training_data(
    spark, store, training_rows
):
    input_dir = store(
        requests=[
            dict(sr_id=1, created_at=at("07-01")),
            dict(sr_id=2, created_at=at("08-02")),
        ],
        tracking_events=[
            dict(sr_id=1, status="ShipmentDelivered", event_time=at("07-03"))
        ][:training_rows],
    )
    ((_, _, risk),) = collect_sorted_rows(
        bookings.return_risk_model(spark, input_dir, split=MONTH_START)
    )
    ((_, _, hours),) = collect_sorted_rows(
        bookings.transit_time_model(spark, input_dir, split=MONTH_START)
    )
    assert (risk, hours) == pytest.approx(
        (0, 48) if training_rows else (0.5, bookings.TYPICAL_HOURS)
    )


def test_saved_model_scores_new_bookings_without_training_data(spark, store, out):
    score = partial(
        bookings.transit_time_model, spark, output_dir=str(out), split=MONTH_START
    )
    new_bookings_dir = store(requests=[dict(sr_id=2, created_at=at("08-02"))])
    with pytest.raises(InputError, match="no model"):
        score(new_bookings_dir, refit=False)
    delivery = dict(sr_id=1, status="ShipmentDelivered", event_time=at("07-03"))
    score(
        store(
            requests=[dict(sr_id=1, created_at=at("07-01"))], tracking_events=[delivery]
        )
    )
    assert collect_sorted_rows(score(new_bookings_dir, refit=False)) == [
        (2, None, pytest.approx(48))
    ]


def test_weight_model_fits_and_can_be_reloaded(spark, dirty_dir, out):
    result_df = weights.weight_anomalies(spark, dirty_dir, str(out))
    scores = result_df.toPandas()
    abs_log_error = np.log(scores.weight / scores.expected_weight).abs()
    assert (
        abs_log_error.median()
        <= 0.4 * np.log(scores.weight / scores.weight.median()).abs().median()
    )
    assert (
        scores.suspect == (abs_log_error > np.log(4))
    ).all() and 0.01 <= scores.suspect.mean() <= 0.04
    model_path = (
        f"{get_current_version(spark, str(out / 'weight_anomalies'))}/densities.parquet"
    )
    assert collect_sorted_rows(
        weights.weight_anomalies(spark, dirty_dir, model_path=model_path)
    ) == collect_sorted_rows(result_df)


def test_volume_forecast_beats_moving_average_baseline(spark, sample, out):
    daily_counts = connect_duckdb(sample).sql("""
        SELECT from_hub, left_at::DATE, count(*)
        FROM (SELECT DISTINCT * FROM route_events WHERE from_hub LIKE 'MH%' AND left_at IS NOT NULL)
        GROUP BY ALL
    """)
    actual_volumes = {(hub, day): count for hub, day, count in daily_counts.fetchall()}
    hubs = sorted({hub for hub, day in actual_volumes if day < date(2023, 8, 14)})
    forecast_days = [date(2023, 8, day) for day in range(14, 21)]
    rows = collect_sorted_rows(
        volumes.hub_volume_forecast(spark, sample, str(out), last_day=YESTERDAY)
    )
    assert [row[:3] for row in rows] == [
        (hub, day, actual_volumes.get((hub, day), 0))
        for hub in hubs
        for day in forecast_days
    ]

    def compute_moving_average(hub: str, day: date) -> float:
        return (
            sum(
                actual_volumes.get((hub, day - timedelta(days=lag)), 0)
                for lag in range(1, 57)
            )
            / 56
        )

    forecast_error = sum(abs(forecast - actual) for _, _, actual, forecast in rows)
    baseline_error = sum(
        abs(compute_moving_average(hub, day) - actual) for hub, day, actual, _ in rows
    )
    assert min(row[3] for row in rows) >= 0 and forecast_error <= 0.7 * baseline_error
    metrics = json.loads((out / "hub_volume_forecast/quality.json").read_text())
    assert metrics == pytest.approx(
        {"forecast_error": forecast_error, "baseline_error": baseline_error}
    )


def test_forecast_does_not_leak_same_day_or_future_actuals(spark):
    series_df = spark.range(120).selectExpr(
        "string(id % 2) AS hub",
        "DATE '2023-06-01' + int(id / 2) AS day",
        "id % 13 AS actual",
    )
    cutoff_date = date(2023, 7, 25)
    modified_df = series_df.withColumn(
        "actual", when(col("day") >= cutoff_date, 999).otherwise(col("actual"))
    )
    before, after = (
        collect_sorted_rows(
            volumes.forecast_volumes(df).where(col("day") <= cutoff_date),
            "hub",
            "day",
            "forecast",
        )
        for df in (series_df, modified_df)
    )
    assert before == after
