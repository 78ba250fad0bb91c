"""Spark session helpers. These settings affect performance only, never results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# AQE coalesces partitions by size, but parsing pages or opening a file per date is slow even for
# small inputs. Lower the minimum partition size during writes so small stages also use every core.
WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings; ``spark-submit`` sets ``master`` if omitted."""
    builder = SparkSession.builder.appName("valuesift")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    current_settings = {key: spark.conf.get(key, None) for key in settings}
    # Skip settings already at the target value: another thread may own them and will restore them.
    settings_to_restore = {
        key: value for key, value in current_settings.items() if value != settings[key]
    }
    try:
        for key in settings_to_restore:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in settings_to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
