"""Spark session setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.app.name": "specsift",
    "spark.ui.enabled": "false",
    # Delete this session's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes plans markedly slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with ``settings`` overriding the defaults."""
    builder = SparkSession.builder.config(map={**_DEFAULTS, **(settings or {})})
    return SparkSession.getActiveSession() or builder.getOrCreate()
