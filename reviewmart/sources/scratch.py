"""Materialize intermediate tables in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from reviewmart.session import run_concurrently
from reviewmart.sources.folders import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up with the current :func:`scratch_scope`, or else on application exit."""
    return f"{(_scope.get() or _application_folder(spark)).uri}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Streaming jobs need this after each micro-batch."""
    scratch_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.remove()


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(spark, checkpoint_dir)
    return _application_folders[cache_key]


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using the ``spark`` session if given.

    This truncates the lineage like a checkpoint. It also enables column pruning downstream and
    gives Spark accurate size statistics for choosing a join strategy.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames concurrently."""
    jobs = {str(index): partial(materialize, df) for index, df in enumerate(dfs)}
    return list(run_concurrently(dfs[0].sparkSession, jobs).values())


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and also return the named aggregates, computed over all materialized rows.

    An ``Observation`` would avoid the extra scan, but in Spark 4.1 it makes the session
    unserializable, which breaks fitted ML models.
    """
    result_df = materialize(rows)
    return (
        result_df,
        result_df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict(),
    )
