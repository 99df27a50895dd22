"""Recommended Spark session configuration. The jobs also run unchanged on any existing session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress to a few bytes each, so even a small file benefits from several tasks.
    "spark.sql.files.openCostInBytes": str(1024 * 1024),
    # Later stages and batches reuse the generated code of earlier ones.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Boosting checkpoints its residuals at each stage, and needs only the latest checkpoint.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def session_builder(name: str = "chargetide") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Callers can add a master or further settings."""
    return SparkSession.builder.appName(name).config(map=RECOMMENDED_SETTINGS)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def batches_by_rows(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches by row count only for jobs run inside this context.

    Otherwise Spark checks the batch size after every row, which for narrow numeric rows costs more than sending them.
    """
    previous_limit = spark.conf.get(BATCH_BYTES_SETTING)
    spark.conf.set(BATCH_BYTES_SETTING, 2**31 - 1)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_SETTING, previous_limit)
