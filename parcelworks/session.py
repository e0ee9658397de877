"""SparkSession setup shared by all jobs."""

import sys
from collections.abc import Mapping

from pyspark import SparkConf, cloudpickle
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "parcelworks", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, overridden by ``settings``."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**RECOMMENDED_SETTINGS, **(settings or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
