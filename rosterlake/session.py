"""Recommended Spark session settings for these jobs. The jobs also run on any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A daily run exceeds the default codegen cache of 100 classes, and every stream would otherwise recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "rosterlake") -> SparkSession.Builder:
    """Return a configured builder, leaving the master, memory and shuffle partitions to the caller or spark-submit."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
