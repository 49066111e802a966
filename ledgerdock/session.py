"""Spark session configuration for the jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    # The jobs salt hot keys themselves. Adaptive query execution sizes partitions and handles any remaining skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Halves the size of these tables compared with the default codec, at the same speed.
    "spark.sql.parquet.compression.codec": "zstd",
    # The same steps run for each daily batch, so keep their generated code in the cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression takes longer than many of the jobs' steps.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "ledgerdock") -> SparkSession.Builder:
    """Return a builder with the library's settings. Master, memory and partition counts are left to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently so that a small step doesn't leave the cluster idle.

    Returns their results in order. If a step fails, its exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
