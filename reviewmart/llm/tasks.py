"""Helpers for running Arrow functions in Spark tasks on size-limited batches."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewmart.llm.spans import lengths_to_offsets
from reviewmart.session import add_library_to_worker_path, temporary_settings
from reviewmart.sources.scratch import materialize, scratch_path, scratch_scope

BATCH_BYTES = 1 << 20
BATCH_ROWS = 1 << 14

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 6_000_000


def _prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on Python workers.

    Also lower the Arrow batch size unless the session sets it, since the JVM and the worker both hold each batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)
    add_library_to_worker_path(spark)


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Call :func:`materialize` and immediately delete the upstream shuffle files, which are no longer needed."""
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def materialize_and_clean_scratch(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate scratch tables it created."""
    path = scratch_path(spark, "rows")
    with scratch_scope(spark):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def positional_column_names(df: DataFrame, *preserved_columns: str) -> list[str]:
    """Return positional aliases for all but ``preserved_columns``, so columns with any name can be passed through."""
    return [
        name if name in preserved_columns else f"column_{idx}"
        for idx, name in enumerate(df.columns)
    ]


def bounded_slices(values: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of a string or list array, limited to ``max_bytes`` and :data:`BATCH_ROWS`.

    An oversized value gets its own slice.
    """
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + BATCH_ROWS)
        yield slice(start, stop)
        start = stop


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the ``schema`` columns by applying ``compute`` to batches of ``input_col``. Other columns stay in the JVM."""
    _prepare_workers(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def compute_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in bounded_slices(values, max_bytes):
                columns = [
                    pa.array(column, field.type)
                    for column, field in zip(compute(values[chunk]), fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    compute_udf = arrow_udf(compute_in_slices, return_type).asNondeterministic()
    result_col = f"result_{uuid.uuid4().hex}"
    output_columns = {name: col(result_col)[name] for name in return_type.names}
    return (
        df.withColumn(result_col, compute_udf(input_col))
        .withColumns(output_columns)
        .drop(result_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after preparing the workers to run this library's code."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as dictionaries, for row-by-row work such as file access."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    chunk_size = 256

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )
        results = iter(func(record for chunk in chunks for record in chunk.to_pylist()))
        while records := list(islice(results, chunk_size)):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return map_batches(df, process_partition, schema)
