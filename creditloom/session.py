"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Streaming state holds one row per guarantor and may not fit in executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording a Python call site for each expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The feature table alone generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
