"""Spark session setup and job submission."""

import os
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_settings_lock = threading.RLock()


def start_session(
    app_name: str = "reviewmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI. The master and resource settings come from ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        # Recording the Python call site of every column expression slows down plan construction.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A load compiles hundreds of small, often similar classes, and streaming reuses them in every micro-batch.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the driver's library path to the Python workers' ``PYTHONPATH``. On a cluster, use ``--py-files``."""
    root = str(Path(__file__).resolve().parents[1])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings and restore them on exit. Holds a lock throughout, so keep the block short."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent jobs concurrently, so small jobs can use the cores that large ones leave idle.

    Each job inherits the caller's job group, tags and scratch scope. A failure is raised after all jobs finish.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
