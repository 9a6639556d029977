"""Sparse multinomial logistic regression, trained with follow-the-regularised-leader (FTRL) and then calibrated.

See McMahan et al., "Ad click prediction: a view from the trenches" (KDD 2013), for the update rule with elastic-net
regularisation, and Guo et al., "On calibration of modern neural networks" (ICML 2017), for temperature scaling.

Each example has a ``label`` (class index), a ``draw`` (hash used to randomise the order), and non-empty
``features`` and ``values`` arrays. In each epoch, every shard runs online updates from the same initial state,
and Spark averages the resulting states.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from reviewmart.llm.spans import lengths_to_offsets
from reviewmart.llm.tasks import map_batches

EXAMPLES_PER_SHARD = 1000

_TEMPERATURES = np.geomspace(0.05, 20, 121)


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format. Rows must be non-empty."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, examples: pa.RecordBatch) -> "SparseRows":
        """Build a matrix from the ``features`` and ``values`` columns of a batch of examples."""
        lengths = examples["features"].value_lengths().to_numpy()
        return cls(
            lengths_to_offsets(lengths),
            *(examples[name].flatten().to_numpy() for name in ("features", "values"))
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per feature."""
        return np.add.reduceat(
            weights.take(self.features, axis=0) * self.values[:, None],
            self.offsets[:-1],
        )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to log-probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with L1/L2 penalties and per-weight learning rates ``alpha / (beta + norm(past gradients))``."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def fit(self, examples: DataFrame, n_features: int, n_classes: int) -> np.ndarray:
        """Fit weights, one row per feature, on materialized examples. The L1 penalty makes many exactly zero."""
        n_shards = max(1, math.ceil(examples.count() / EXAMPLES_PER_SHARD))
        sharded = examples.withColumn("shard", pmod(xxhash64("draw"), lit(n_shards)))
        sorted_examples = sharded.repartitionById(
            n_shards, col("shard").cast("int")
        ).sortWithinPartitions("draw", "label")
        # Per-weight accumulators: the sum of adjusted gradients and the sum of squared gradients.
        state = np.zeros((n_features, 2, n_classes), np.float32)
        for _ in range(self.epochs):
            broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
            deltas = map_batches(
                sorted_examples,
                partial(self._run_epoch, broadcast_state),
                "cell long, change float",
            )
            totals = (
                deltas.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
            )
            broadcast_state.destroy()
            state.reshape(-1)[totals["cell"].to_numpy()] += (
                totals["change"].to_numpy() / n_shards
            )
        return self._weights(state[:, 0], np.sqrt(state[:, 1]))

    def _weights(self, grad_sums: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        return (grad_sums.clip(-self.l1, self.l1) - grad_sums) / (
            (self.beta + grad_norms) / self.alpha + self.l2
        )

    def _run_epoch(
        self, broadcast_state: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value.copy()
        for batch in batches:
            rows = SparseRows.of(batch)
            for label, start, stop in zip(
                batch["label"].to_pylist(), rows.offsets, rows.offsets[1:]
            ):
                features = rows.features[start:stop]
                values = rows.values[start:stop]
                feature_state = state.take(features, axis=0)
                grad_sums = feature_state[:, 0]
                squared_grad_sums = feature_state[:, 1]
                grad_norms = np.sqrt(squared_grad_sums)
                weights = self._weights(grad_sums, grad_norms)
                errors = np.exp(log_softmax(values @ weights))
                errors[label] -= 1
                gradients = np.outer(values, errors)
                squared_grad_sums += gradients * gradients
                grad_sums += (
                    gradients
                    - (np.sqrt(squared_grad_sums) - grad_norms) / self.alpha * weights
                )
                state[features] = feature_state
        deltas = (state - broadcast_state.value).reshape(-1)
        changed_idx = np.flatnonzero(deltas)
        yield pa.record_batch({"cell": changed_idx, "change": deltas[changed_idx]})


def fit_temperature(examples: DataFrame, weights: np.ndarray) -> float:
    """Grid-search for the softmax temperature that minimises log loss on materialized examples.

    Labels are smoothed with one pseudo-count per class. Otherwise, a model with no errors would become overconfident.
    """
    n_examples = examples.count()
    n_classes = weights.shape[1]
    targets = (np.eye(n_classes) * n_examples + 1) / (n_examples + n_classes)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits, batch_targets = (
                SparseRows.of(batch).times(weights),
                targets[batch["label"].to_numpy()],
            )
            loss = [
                -(batch_targets * log_softmax(logits / temperature)).sum()
                for temperature in _TEMPERATURES
            ]
            yield pa.record_batch({"temperature": _TEMPERATURES, "loss": loss})

    totals = (
        map_batches(examples, compute_losses, "temperature double, loss double")
        .groupBy("temperature")
        .sum("loss")
    )
    return totals.orderBy("sum(loss)", "temperature").first().temperature
