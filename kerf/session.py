"""SparkSession factory with tuning defaults for kerf jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance settings only; they never affect results.
TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # The jobs have many stages in common. These settings let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, extra_config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("kerf").config(
        map={**TUNING_CONFIG, **(extra_config or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
