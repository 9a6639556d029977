"""SentencePiece encoding and decoding of a corpus, using shortest-path search over a weighted transducer.

Both run in a single pass with no shuffle. The model bytes are sent in the task closure and compiled once per worker.
"""

from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from reviewmart.llm.piece_model import PieceModel, default_model_path
from reviewmart.llm.piece_transducer import PieceTransducer
from reviewmart.llm.tasks import with_computed_columns


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenise ``text`` without truncation, adding ``token_ids``, ``n_tokens`` and ``round_trip`` columns.

    The ids match the SentencePiece library's, without BOS or EOS tokens. Empty text yields an empty list;
    null text yields null ids and 0 tokens. Invalid UTF-8 is replaced with U+FFFD. ``round_trip`` indicates
    whether decoding the ids reproduces the text. It is false only when the model's normaliser changes the
    text (e.g. U+2581 becomes a space) or a model without byte fallback lacks a character. Every row is
    encoded independently, including duplicates.
    """
    model_bytes = _read(model_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        transducer = _compile_transducer(model_bytes)
        ids = transducer.encode(transducer.normalise(texts))
        return [
            ids,
            ids.value_lengths().fill_null(0),
            pc.equal(transducer.decode(ids), texts).fill_null(True),
        ]

    texts = make_valid_utf8("text").cast("binary")
    return with_computed_columns(
        docs,
        texts,
        encode_batch,
        "token_ids array<int>, n_tokens long, round_trip boolean",
    )


def decode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column. A null list yields null text.

    Control pieces decode to the empty string. Null and out-of-vocabulary ids decode as the unknown piece,
    and byte pieces that do not form valid UTF-8 become U+FFFD.
    """
    model_bytes = _read(model_path)
    ids = col("token_ids").cast("array<long>")
    decoded = with_computed_columns(
        docs,
        ids,
        lambda batch: [_compile_transducer(model_bytes).decode(batch)],
        "text binary",
    )
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


def _read(model_path: str | None) -> bytes:
    """Read a model file's bytes, validating them on the driver before any task uses them."""
    model_bytes = Path(model_path or default_model_path()).read_bytes()
    PieceModel.parse(model_bytes)
    return model_bytes


@lru_cache(maxsize=1)
def _compile_transducer(model: bytes) -> PieceTransducer:
    return PieceTransducer(PieceModel.parse(model))
