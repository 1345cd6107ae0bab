"""SparkSession creation and recommended configuration.

The jobs return the same results in any session, regardless of its time zone. These settings only
affect performance and memory usage.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Otherwise whole-stage codegen fuses the parsing of 39 columns into one method too large for the JIT compiler.
    "spark.sql.codegen.hugeMethodLimit": "3000",
    # Streaming queries and graph traversals run the same plans repeatedly.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, data is small and directory listing is cheap.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}


def build_session(
    app_name: str = "adloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    local_settings = LOCAL_SETTINGS if master and _is_local_master(master) else {}
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **local_settings, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks run in the driver process."""
    return _is_local_master(spark.conf.get("spark.master"))


def _is_local_master(master: str) -> bool:
    return master == "local" or master.startswith("local[")
