"""A corpus stored as compressed blocks of rows, for jobs that must look up every shingle or substring."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reviewmart.llm.tasks import (
    BATCH_ROWS,
    bounded_slices,
    map_batches,
    positional_column_names,
)
from reviewmart.sources.scratch import materialize_with_metrics

BlockFunction = Callable[[int, pa.Table, pa.Table], pa.Table]

# Bounds memory usage per task; does not affect results.
BLOCK_BYTES = 3 << 20

_BLOCKS_PER_PARTITION = 1 << 22


class BlockStore:
    """Block storage for rows with ``doc_id`` and ``text``, materialized once in the shared folder.

    A ``block_id`` is a multiple of :data:`BATCH_ROWS`; adding a row's index within the block gives a unique row id.
    """

    def __init__(self, docs: DataFrame, *extra_columns: str):
        self._names = docs.columns
        docs = docs.toDF(
            *positional_column_names(docs, "doc_id", "text", *extra_columns)
        )
        self._fields = docs.schema.fields
        blocks = map_batches(
            docs,
            partial(_serialise_blocks, BLOCK_BYTES),
            "block_id long, text_bytes long, content binary",
        )
        self._stored, metrics = materialize_with_metrics(
            blocks, text_bytes=F.sum("text_bytes")
        )
        self.text_bytes = metrics["text_bytes"] or 0

    def scan(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Call ``func`` with each block's id and its rows."""

        def process_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, content in zip(batch["block_id"], batch["content"]):
                    yield from func(
                        block_id.as_py(), _deserialise_block(content)
                    ).to_batches()

        return map_batches(self._stored, process_blocks, schema)

    def visit(
        self, messages: DataFrame, func: BlockFunction, schema: StructType | str
    ) -> DataFrame:
        """Cogroup with ``messages`` on ``block_id`` and call ``func`` with each block's id, rows and messages."""

        def process_block(block: pa.Table, block_messages: pa.Table) -> pa.Table:
            return func(
                block["block_id"][0].as_py(),
                _deserialise_block(block["content"][0]),
                block_messages,
            )

        return (
            self._stored.groupBy("block_id")
            .cogroup(messages.groupBy("block_id"))
            .applyInArrow(process_block, schema)
        )

    def rewrite(
        self,
        messages: DataFrame,
        func: BlockFunction,
        added_fields: Sequence[StructField] = (),
    ) -> DataFrame:
        """Run :meth:`visit` with a function that returns rows in the block's schema, followed by ``added_fields``."""
        result = self.visit(messages, func, StructType([*self._fields, *added_fields]))
        return result.toDF(*self._names, *(field.name for field in added_fields))


def _serialise_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_counter = count(TaskContext.get().partitionId() * _BLOCKS_PER_PARTITION)
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for row_slice in bounded_slices(batch["text"], block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch[row_slice])
            block = (
                next(block_counter) * BATCH_ROWS,
                batch["text"][row_slice].nbytes,
                sink.getvalue().to_pybytes(),
            )
            yield pa.record_batch(
                [[value] for value in block], ["block_id", "text_bytes", "content"]
            )


def _deserialise_block(content: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        content.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
