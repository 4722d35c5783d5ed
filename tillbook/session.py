"""Spark session configuration for the jobs. These settings affect performance only, never results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One load cycle uses more generated classes than the default codegen cache holds, and artifact
    # isolation would recompile them all every time a stream starts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site for every column slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

RUNTIME_SETTINGS = {
    # Lets the XML parser match names case-sensitively, which saves a pass over each document.
    "spark.sql.caseSensitive": "true",
    # Splits skewed join partitions even if that adds a shuffle for the downstream operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the startup and runtime settings, plus any ``overrides``."""
    builder = SparkSession.builder.appName("tillbook")
    builder = builder.config(
        map={**STARTUP_SETTINGS, **RUNTIME_SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session, skipping any that are already set."""
    for name, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a Spark config value for the duration of the ``with`` block, unless it is already set."""
    is_unset = spark.conf.get(name, None) is None
    if is_unset:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(name)
