"""SparkSession builder with default configuration tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

BATCH_BYTES_CONF_KEY = "spark.clickwake.batchBytes"
BATCH_BYTES_PER_CORE = 256 << 20
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming jobs rebuild their plans for every micro-batch, and recording the Python call
    # site of each column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cache compiled codegen classes across micro-batches, and share them between streams instead of
    # giving each stream its own class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Streams enable this for their own batches; setting it here also covers cached table lookups.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(
    app_name: str, conf: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The default configuration does not affect job results."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum number of input file bytes per micro-batch."""
    configured_bytes = spark.conf.get(BATCH_BYTES_CONF_KEY, None)
    return (
        int(configured_bytes)
        if configured_bytes
        else BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
