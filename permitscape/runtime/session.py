"""Spark session setup with recommended settings. The jobs also run without these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A stage compiles several hundred classes, and the default cache would keep evicting them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings and overrides. ``spark-submit`` sets the master."""
    builder = SparkSession.builder.appName("permitscape")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(overrides or {})}
    ).getOrCreate()


def create_observation_session(spark: SparkSession) -> SparkSession:
    """Create a separate session with the same context and config for ``Observation`` queries.

    In Spark 4.1, a session that has run such a query is no longer serializable, so any MLlib model
    fitted in it afterwards fails to score.
    """
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session
