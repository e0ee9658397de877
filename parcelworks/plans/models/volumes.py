"""Day-ahead forecast of outbound parcel volume per sorting hub.

A single hub's daily count is noisy, but its share of network volume is stable. The network total has little noise but
jumps when a sale starts. The forecast is therefore the product of the hub's recent share, yesterday's total and the
typical day-over-day ratio for the weekday. That ratio is a median, which makes it robust to the jumps.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofweek,
    explode,
    lag,
    lit,
    percentile,
    sequence,
    to_date,
    try_divide,
    zeroifnull,
)

from parcelworks import clock
from parcelworks.functions.times import timestamp_literal
from parcelworks.operators.lineage import materialize
from parcelworks.plans.models.store import report_model_metrics
from parcelworks.sinks.tables import write_table
from parcelworks.sources.tables import read_table
from parcelworks.storage import resolve_job_folder

SORTING_HUB_PREFIX = "MH"
HISTORY_DAYS = 56


def compute_daily_volumes(routes: DataFrame, first: date, last: date) -> DataFrame:
    """Compute zero-filled daily ``actual`` volumes, including the lookback, for sorting hubs active before ``first``."""
    departures = routes.filter(
        col("from_hub").startswith(SORTING_HUB_PREFIX)
        & (col("left_at") < timestamp_literal(last + clock.ONE_DAY))
    )
    by_day = departures.distinct().groupBy(
        col("from_hub").alias("hub"), to_date("left_at").alias("day")
    )
    counts = materialize(by_day.agg(count("*").alias("actual")))
    days = sequence(lit(first - timedelta(days=HISTORY_DAYS)), lit(last))
    date_spine = (
        counts.filter(col("day") < first)
        .select("hub")
        .distinct()
        .withColumn("day", explode(days))
    )
    return date_spine.join(counts, ["hub", "day"], "left").fillna({"actual": 0})


def forecast_volumes(volumes: DataFrame) -> DataFrame:
    """Add each day's ``forecast`` and a ``baseline`` (the hub's trailing mean), both using only earlier days."""
    hub_window = Window.partitionBy("hub").orderBy("day")
    hub_stats = volumes.withColumns(
        {
            "day_before": lag("actual").over(hub_window),
            "baseline": F.sum("actual").over(hub_window.rowsBetween(-HISTORY_DAYS, -1))
            / HISTORY_DAYS,
        }
    )
    network_stats = hub_stats.groupBy("day").agg(
        try_divide(F.sum("actual"), F.sum("day_before")).alias("change"),
        try_divide(F.sum("day_before"), F.sum("baseline")).alias("level"),
    )
    weekday_window = (
        Window.partitionBy(dayofweek("day"))
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    median_change = coalesce(percentile("change", 0.5).over(weekday_window), lit(1.0))
    factors = network_stats.select(
        "day", (col("level") * median_change).alias("factor")
    )
    forecast = zeroifnull(col("baseline") * col("factor"))
    return hub_stats.join(factors, "day").select(
        "hub", "day", "actual", forecast.alias("forecast"), "baseline"
    )


def hub_volume_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    last_day: date | None = None,
    days: int = 7,
) -> DataFrame:
    """Forecast each sorting hub's volume one day ahead for the ``days`` through ``last_day`` (default: yesterday).

    Total absolute error is reported for both the forecast and the trailing-mean baseline.
    """
    last_day = last_day or clock.yesterday()
    first_day = last_day - timedelta(days=days - 1)
    volumes = compute_daily_volumes(
        read_table(spark, input_dir, "route_events"), first_day, last_day
    )
    folder = resolve_job_folder(spark, output_dir, "hub_volume_forecast")
    forecasts = write_table(
        forecast_volumes(volumes).filter(col("day") >= first_day), f"{folder}/forecasts"
    )
    errors = forecasts.agg(
        *(
            F.sum(F.abs(col(name) - col("actual"))).alias(f"{name}_error")
            for name in ("forecast", "baseline")
        )
    )
    report_model_metrics(spark, folder, **errors.first().asDict())
    return forecasts.drop("baseline")
