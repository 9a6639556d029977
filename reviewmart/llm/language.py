"""Language identification by a sparse multinomial logistic regression on TF-IDF character n-grams.

Text is lower-cased, and non-letter ASCII characters are replaced with spaces. N-grams of one to three characters
are hashed to a fixed number of features, which bounds the model size, and weighted by ``(1 + log count)``
times their inverse document frequency. Each vector is L2-normalised.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, when

from reviewmart.llm.softmax import Ftrl, SparseRows, fit_temperature, log_softmax
from reviewmart.llm.spans import run_start_mask
from reviewmart.llm.tasks import (
    bounded_slices,
    map_batches,
    positional_column_names,
    materialize_and_clean_shuffle,
    with_computed_columns,
)
from reviewmart.llm.training import balanced_sample, class_sizes

UNDETERMINED = "und"
FEATURE_BITS = 18
MAX_NGRAM_LENGTH = 3

_BATCH_BYTES = 1 << 17
_CALIBRATION_MODULUS = 8
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else ord(" ")
    for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    :ivar idf: inverse document frequency per feature; 0 for features not seen in training.
    :ivar weights: matrix with one row per feature and one column per language.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    @classmethod
    def fit(
        cls, docs: DataFrame, *, sample_per_language: int = 2000, learner: Ftrl = Ftrl()
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang``, skipping rows with a null language or no letters.

        Document frequencies are computed over all remaining rows. The weights are fitted on at most
        ``sample_per_language`` distinct texts per language, with an eighth held out for temperature calibration.
        If there are too few texts to hold any out, the whole sample is used for calibration.
        """
        labelled = docs.filter(col("lang").isNotNull() & has_letter(col("text")))
        examples = labelled.select(
            col("lang").alias("label"), col("text").cast("binary")
        )
        label_counts = class_sizes(examples)
        if not label_counts:
            return cls(
                (),
                np.zeros(1 << FEATURE_BITS, np.float32),
                np.zeros((1 << FEATURE_BITS, 0), np.float32),
                1.0,
            )
        idf = _inverse_document_frequencies(examples, sum(label_counts.values()))

        def vectorise(texts: pa.Array) -> list[pa.Array]:
            offsets, *columns = _tf_idf(texts, idf)
            return [
                pa.ListArray.from_arrays(offsets.astype(np.int32), column)
                for column in columns
            ]

        sample = balanced_sample(examples, label_counts, "text", sample_per_language)
        vectors = with_computed_columns(
            sample, col("text"), vectorise, "features array<int>, values array<float>"
        )
        # A language with few examples needs them all for training.
        has_enough_examples = col("label").isin(
            [
                label
                for label, count in label_counts.items()
                if count >= 2 * _CALIBRATION_MODULUS
            ]
        )
        is_holdout = has_enough_examples & (
            pmod(F.hash("draw"), lit(_CALIBRATION_MODULUS)) == 0
        )
        label_index = array_position(lit(list(label_counts)), col("label")) - 1
        vectors = materialize_and_clean_shuffle(
            vectors.withColumns({"calibrates": is_holdout, "label": label_index}).drop(
                "text"
            )
        )
        weights = learner.fit(
            vectors.filter("NOT calibrates"), len(idf), len(label_counts)
        )
        holdout = vectors.filter("calibrates")
        return cls(
            tuple(label_counts),
            idf,
            weights,
            fit_temperature(vectors if holdout.isEmpty() else holdout, weights),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language of each full ``text`` as ``lang_pred``, and its probability as ``score``.

        A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no
        languages. Ties are broken by language name, ascending. Duplicate rows get the same prediction.
        """
        if not self.languages:
            return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        texts = when(has_letter(col("text")), col("text").cast("binary"))
        schema = "lang_pred string, score double"
        return with_computed_columns(
            docs,
            texts,
            lambda batch: broadcast_model.value.predict(batch),
            schema,
            _BATCH_BYTES,
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and its probability for each text in a batch."""
        logits = _tf_idf(texts, self.idf).times(self.weights).astype(np.float64)
        probabilities = np.exp(log_softmax(logits / self.temperature))
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        predictions = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        return (
            np.where(is_valid, predictions, UNDETERMINED),
            probabilities.max(axis=1) * is_valid,
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the unchanged rows whose language is identified with a score of at least ``min_score``.

        If the model has no languages, return all rows whose text contains a letter.
        """
        if not self.languages:
            return docs.filter(has_letter(col("text")))
        column_names = positional_column_names(docs, "text")
        predictions = self.identify(docs.toDF(*column_names))
        is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        return (
            predictions.filter(is_identified).select(*column_names).toDF(*docs.columns)
        )


def has_letter(text: Column) -> Column:
    """Return whether the text contains a letter in any script."""
    return text.rlike(r"\p{L}")


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count hashed n-grams per text. Padding gives every text at least one feature and separates adjacent texts."""
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    cleaned_texts = (
        (text or b"").translate(_LETTER_TRANSLATION_TABLE).decode(errors="replace")
        for text in texts.tolist()
    )
    padded = [f"{padding}{text.lower()} " for text in cleaned_texts]
    code_points = np.frombuffer(
        ("".join(padded) + padding).encode("utf-32-le"), np.uint32
    )
    # Batches are small enough to pack the row index and feature into a 32-bit key, which sorts fastest.
    row_keys = np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS
    rows = np.repeat(row_keys, [len(text) for text in padded])
    hashes, keys = np.ones(len(rows), np.uint32), []
    for char_offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ hashes >> 15) + code_points[char_offset : char_offset + len(rows)]
        ) * np.uint32(0x9E3779B1)
        keys.append(rows | hashes >> (32 - FEATURE_BITS))
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(run_start_mask(keys))
    distinct_keys = keys[run_starts]
    counts = np.diff(run_starts, append=len(keys))
    offsets = np.append(np.searchsorted(distinct_keys, row_keys), len(distinct_keys))
    return SparseRows(
        offsets,
        (distinct_keys & (1 << FEATURE_BITS) - 1).astype(np.int32),
        counts.astype(np.float32),
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    offsets, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts)) * idf.take(features)
    norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
    return SparseRows(
        offsets, features, values / np.repeat(np.maximum(norms, 1e-9), np.diff(offsets))
    )


def _inverse_document_frequencies(examples: DataFrame, doc_count: int) -> np.ndarray:
    def count_docs_per_feature(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << FEATURE_BITS, np.int64)
        for batch in batches:
            for row_slice in bounded_slices(batch["text"], _BATCH_BYTES):
                np.add.at(counts, _count_ngrams(batch["text"][row_slice]).features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "docs": counts[counts > 0]}
        )

    partial_counts = map_batches(
        examples.select("text"), count_docs_per_feature, "feature long, docs long"
    )
    doc_frequencies = (
        partial_counts.groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow()
    )
    idf = np.zeros(1 << FEATURE_BITS, np.float32)
    idf[doc_frequencies["feature"].to_numpy()] = 1 + np.log(
        (1 + doc_count) / (1 + doc_frequencies["docs"].to_numpy())
    )
    return idf
