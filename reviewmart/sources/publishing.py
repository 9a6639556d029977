"""Publish results to a stable path for tools that read plain Parquet directories."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from reviewmart.sources.folders import Folder

_RUN_FILE = "_RUN"


@contextmanager
def publishing(spark: SparkSession, destination: str, name: str) -> Iterator[str]:
    """Yield a staging path that is promoted to ``<destination>/<name>`` if the block succeeds.

    The previous result stays in place until then. It is archived to ``<destination>/_runs``, which readers
    ignore and a retention job may clean up; nothing is deleted here. A directory that was not published by
    this function is never modified.
    """
    target_dir = Folder(spark, f"{destination}/{name}")
    if target_dir.exists() and not target_dir.exists(_RUN_FILE):
        raise FileExistsError(
            f"{destination}/{name} is in the way and is no earlier result"
        )
    run_id = f"{name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    yield f"{destination}/_runs/{run_id}"
    staging_dir = Folder(spark, f"{destination}/_runs/{run_id}")
    staging_dir.publish_text(_RUN_FILE, run_id)
    if target_dir.exists():
        target_dir.move_to(f"{destination}/_runs/before-{run_id}")
    staging_dir.move_to(f"{destination}/{name}")
