"""Iterative solver for large sparse linear systems. A vector is a DataFrame of ``node`` and ``value``."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reviewmart.operators.joins import repeated_join
from reviewmart.sources.scratch import materialize_with_metrics

_ANDERSON_HISTORY_SIZE = 8


class ConvergenceError(RuntimeError):
    """Raised when an iteration does not converge within the maximum number of passes."""


@dataclass(frozen=True)
class AffineMap:
    """Maps each node to its constant plus the weighted sum of the values on its incoming edges.

    ``links`` is a materialized edge list of ``source``, ``target`` and ``weight``; ``constants`` is a
    materialized vector covering all output nodes.
    """

    links: DataFrame
    constants: DataFrame


def solve_fixed_point(
    maps: Sequence[AffineMap],
    sweeps: int,
    tolerance: float = 1e-9,
    max_passes: int = 100,
) -> DataFrame:
    """Return the fixed point of a sweep, which applies ``maps`` in order and must be a contraction.

    Each pass runs ``sweeps`` sweeps in a single Spark plan and materializes the result.
    """
    with ExitStack() as stack:
        joins = [
            stack.enter_context(
                repeated_join(step.links, ["source"], spread_by="target")
            )
            for step in maps
        ]

        def run_pass(vector: DataFrame) -> DataFrame:
            for step, join in [*zip(maps, joins)] * sweeps:
                messages = join(vector.toDF("source", "value")).selectExpr(
                    "target AS node", "weight * value AS value"
                )
                vector = (
                    messages.unionByName(step.constants)
                    .groupBy("node")
                    .agg(expr("sum(value) AS value"))
                )
            return vector

        return _anderson_accelerate(run_pass, maps[-1].constants, tolerance, max_passes)


def _anderson_accelerate(
    run_pass: Callable[[DataFrame], DataFrame],
    initial_vector: DataFrame,
    tolerance: float,
    max_passes: int,
) -> DataFrame:
    """Iterate to convergence, starting each pass from the combination of recent results that minimizes the residual.

    See Anderson, "Iterative procedures for nonlinear integral equations" (1965). This needs few passes even when
    plain iteration converges slowly, and only the inner products of the residuals are collected to the driver.
    """
    history = initial_vector
    recent: list[int] = []
    gram: dict[tuple[int, int], float] = {}
    for pass_no in range(max_passes):
        image = run_pass(history.select("node", "value"))
        recent = [*recent, pass_no][-_ANDERSON_HISTORY_SIZE:]
        extended = history.join(
            image.withColumnRenamed("value", f"image_{pass_no}"), "node"
        ).selectExpr(
            "node",
            *(f"image_{i}" for i in recent),
            *(f"residual_{i}" for i in recent[:-1]),
            f"image_{pass_no} - value AS residual_{pass_no}",
        )
        gram_aggs = {
            f"with_{i}": expr(f"coalesce(sum(residual_{pass_no} * residual_{i}), 0)")
            for i in recent
        }
        stored, metrics = materialize_with_metrics(
            extended, size=expr(f"sum(pow(image_{pass_no}, 2))"), **gram_aggs
        )
        threshold = tolerance**2 * max(metrics["size"] or 0.0, 1.0)
        if metrics[f"with_{pass_no}"] <= threshold:
            return stored.selectExpr("node", f"image_{pass_no} AS value")
        gram.update({(i, pass_no): metrics[f"with_{i}"] for i in recent})
        weights, residual_bound = _solve_mixing_weights(
            np.array([[gram[min(i, j), max(i, j)] for i in recent] for j in recent])
        )
        weighted_sum_sql = " + ".join(
            f"{weight!r}D * image_{i}" for weight, i in zip(weights, recent)
        )
        history = stored.withColumn("value", expr(weighted_sum_sql))
        # The maps are affine, so the residual of the weighted sum is known without another pass.
        if residual_bound <= threshold:
            return history.select("node", "value")
    raise ConvergenceError(f"no fixed point within {max_passes} passes")


def _solve_mixing_weights(inner_products: np.ndarray) -> tuple[list[float], float]:
    """Return weights that sum to 1 and minimize the combined residual's squared norm, plus a bound on that value."""
    scale = 1 / np.sqrt(np.diag(inner_products))
    conditioned = inner_products * np.outer(scale, scale) + 1e-12 * np.eye(len(scale))
    weights = scale * np.linalg.solve(conditioned, scale)
    return (weights / weights.sum()).tolist(), abs(1 / weights.sum())
