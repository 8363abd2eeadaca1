"""Spark session configuration and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only. Results don't depend on these, so jobs also run on externally created sessions.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let AQE split a skewed join even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A full run generates more classes than the default codegen cache holds, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without this, a duplicate key nested in one entry would make the entire keyed file fail to parse.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    app_name: str = "trackloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended and required settings, overridden by `settings`."""
    merged_settings = {**RECOMMENDED_SETTINGS, **REQUIRED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def configure_existing_session(
    spark: SparkSession, settings: Mapping[str, str] = REQUIRED_SETTINGS
) -> None:
    """Apply the settings that lazily evaluated plans need to an existing session, keeping any values already set."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits a Spark action and its arguments to a thread pool without blocking.

    On exit, wait for all actions to finish, then re-raise the exception if one failed.
    """
    futures = []

    def submit(action: Callable[..., Any], *args: Any) -> Future:
        futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
        return futures[-1]

    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Return their results in input order. If one fails, its exception is raised after the others finish.
    """
    with in_background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
