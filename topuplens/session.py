"""Default Spark configuration for the jobs. These settings do not affect results."""

from __future__ import annotations

from pyspark.sql import SparkSession

SPARK_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams rerun the same small plans every batch, so minimize planning and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with ``SPARK_DEFAULTS``, which later ``config`` calls can override."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_DEFAULTS)
