"""Persistence for fitted models and their evaluation metrics."""

import json
import logging

from pyspark.ml import Model
from pyspark.sql import SparkSession

from parcelworks.errors import InputError
from parcelworks.sinks.snapshots import get_current_version, new_version
from parcelworks.storage import write_text

log = logging.getLogger(__name__)


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Publish ``model`` as the latest version in a job's folder."""
    with new_version(spark, folder) as version_dir:
        model.save(f"{version_dir}/model")


def load_model(spark: SparkSession, model_class: type[Model], folder: str) -> Model:
    """Load the latest model published in a job's folder."""
    version_dir = get_current_version(spark, folder)
    if version_dir is None:
        raise InputError(f"no model has been published in {folder}")
    return model_class.load(f"{version_dir}/model")


def report_model_metrics(
    spark: SparkSession, folder: str, **metrics: float | None
) -> None:
    """Log the figures of the latest run and store them as ``quality.json`` in the job's folder."""
    write_text(spark, f"{folder}/quality.json", json.dumps(metrics, indent=2))
    log.info("%s: %s", folder, metrics)
