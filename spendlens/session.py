"""Starting a Spark session and running independent actions concurrently."""

import warnings
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A skewed key's rows compress so well that over ten million fit in the default of 256 MB.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Beyond 2,000 shuffle partitions Spark averages block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A job compiles several hundred stages, so the default of 100 would cause cache evictions.
    "spark.sql.codegen.cache.maxEntries": "10000",
    # Recording the Python call site of every column takes longer than planning a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(app_name: str = "spendlens") -> SparkSession:
    """Get or create a session with skew join optimization enabled.

    Master, memory and partition settings come from the cluster configuration.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF)
        .getOrCreate()
    )


def warn_if_skew_join_disabled(spark: SparkSession) -> None:
    """Warn if the session's settings would send all rows of a skewed join key to one task."""
    get_conf = spark.conf.get
    required_keys = [
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    ]
    missing_keys = [key for key in required_keys if get_conf(key).lower() != "true"]
    compression_threshold = int(
        get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    averages_block_sizes = (
        int(get_conf("spark.sql.shuffle.partitions")) > compression_threshold
    )
    if (
        averages_block_sizes
        and float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) <= 0
    ):
        missing_keys.append("spark.shuffle.accurateBlockSkewedFactor")
    if missing_keys:
        suggested_conf = ", ".join(
            f"{key}={DEFAULT_SPARK_CONF[key]}" for key in missing_keys
        )
        warnings.warn(
            f"Hot join keys will not be split. Set {suggested_conf}.", RuntimeWarning, 3
        )


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run Spark actions concurrently, so that small ones use cores left idle by large ones."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        try:
            return {name: future.result() for name, future in futures.items()}
        finally:
            pool.shutdown(cancel_futures=True)
