"""Mix data sources by a curriculum whose weights change during training, using only DataFrame functions.

A source's schedule is a piecewise-linear weight function with evenly spaced knots from the start of training
to the end. Its integral determines the source's share of the token budget, and its cumulative integral, scaled
to the source's target, is the demand for that source's tokens up to a given time. Each source's documents are
shuffled in a seeded random order, which is the same in every epoch. Inverting the demand at a document's
midpoint gives its scheduled time, and the total demand of all sources at that time is its position
in the training stream, in tokens.

Unpartitioned windows are only applied to tables with one row per source, or per block of a source's documents.
"""

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract,
    row_number,
    shiftright,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from reviewmart.sources.scratch import materialize

# Approximate rows per block if a single source held all documents. Each source is split into at most 2^20 blocks.
BLOCK_ROWS = 256
_MAX_BLOCK_BITS = 20


class TrainingMix(NamedTuple):
    """A training stream and its per-source token allocation.

    :ivar sequence: one row per document occurrence, range-sorted by ``position``, with a zero-based ``epoch``.
    :ivar sources: one row per ``source``, with its ``source_size`` and ``target`` in tokens.
    """

    sequence: DataFrame
    sources: DataFrame


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def mix_documents(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget: float,
    max_epochs: int,
    size: Column | None = None,
    identity: Column | None = None,
    seed: int = 0,
) -> TrainingMix:
    """Interleave documents into one training stream in which each ``source`` follows its schedule.

    Documents are never split, so a source misses its target by at most half a document. A null source is treated
    like any other. Sources without a schedule and documents with a null or zero size are excluded.
    Duplicate rows are separate documents. The result does not depend on how the input is partitioned.

    :param schedules: one row per ``source`` with its ``weights``. All arrays must have the same length, at least 2.
    :param budget: the token budget, as a multiple of the total tokens in ``docs``.
    :param max_epochs: maximum passes over a source. Any shortfall is redistributed to the other sources by weight.
    :param size: a document's token count; defaults to the word count of ``text``.
    :param identity: the value hashed to determine the random order; defaults to ``doc_id`` and ``text``.
    """
    knot_count = _knot_count(schedules)
    size = greatest(
        (word_count(col("text")) if size is None else size).cast("long"), lit(0)
    )
    sort_hash = xxhash64(
        lit(seed), struct("doc_id", "text") if identity is None else identity
    )
    block_bits = min(max((docs.count() // BLOCK_ROWS).bit_length(), 1), _MAX_BLOCK_BITS)
    # Wrap the source in a struct to make the join key null-safe.
    keyed_docs = docs.select(
        struct("*").alias("doc"),
        struct("source").alias("key"),
        size.alias("size"),
        sort_hash.alias("draw"),
    ).withColumn("block", shiftright("draw", 64 - block_bits))

    block_sizes = keyed_docs.groupBy("key", "block").agg(
        F.sum("size").alias("block_size")
    )
    blocks = materialize(
        block_sizes.withColumn(
            "block_start", _exclusive_running_sum("block_size", ["key"], ["block"])
        )
    )
    source_sizes = blocks.groupBy("key").agg(F.sum("block_size").alias("source_size"))
    weights = schedules.select(
        struct("source").alias("key"), col("weights").cast("array<double>")
    )
    sources = materialize(
        _with_targets(
            source_sizes.join(weights, "key", "left"), knot_count, budget, max_epochs
        )
    )
    total_rates = sources.agg(
        *(coalesce(F.sum(col("rates")[knot]), lit(0.0)) for knot in range(knot_count))
    ).first()

    docs_with_targets = keyed_docs.join(blocks.join(sources, "key"), ["key", "block"])
    start_offset = col("block_start") + _exclusive_running_sum(
        "size", ["key", "block"], ["draw", "size"]
    )
    occurrences = (
        docs_with_targets.withColumn("start", start_offset)
        .withColumn("epoch", explode(F.sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("middle", expr("epoch * source_size + start + size / 2"))
        .filter("IF(size > 0, middle < target, false)")
    )
    ordered_docs = _with_positions(
        occurrences, knot_count, array(*map(lit, total_rates))
    ).orderBy("position", "key", "draw")
    doc_columns = [
        col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("epoch", "position")
    ]
    return TrainingMix(
        ordered_docs.select(*doc_columns, "epoch", "position"),
        sources.select("key.source", "source_size", "target"),
    )


def assign_schedules_round_robin(
    docs: DataFrame, schedule_cycle: list[list[float]]
) -> DataFrame:
    """Assign ``schedule_cycle`` round-robin to the sources, sorted in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    schedules = array(
        *(
            array(*(lit(float(weight)) for weight in weights))
            for weights in schedule_cycle
        )
    )
    return materialize(
        docs.select("source")
        .distinct()
        .withColumn("weights", schedules[source_index % len(schedule_cycle)])
    )


def restore_write_order(df: DataFrame) -> DataFrame:
    """Sort a saved sequence back into write order, since Spark reads files in order of size.

    A DataFrame that is not backed by files is returned unchanged.
    """
    try:
        file_metadata = df.metadataColumn("_metadata")
        partition_id = regexp_extract(
            file_metadata["file_name"], r"^part-(\d+)", 1
        ).try_cast("long")
        return df.orderBy(
            partition_id, file_metadata["file_name"], file_metadata["row_index"]
        )
    except AnalysisException:
        return df


def _knot_count(schedules: DataFrame) -> int:
    stats = schedules.selectExpr(
        "coalesce(min(size(weights)), 2) AS fewest",
        "coalesce(max(size(weights)), 2) AS most",
        "count_if(forall(weights, weight -> weight >= 0 AND weight < double('inf')) IS NOT TRUE) AS faulty",
        "count(*) - count(DISTINCT struct(source)) AS repeated",
    ).first()
    if stats.faulty or stats.repeated or not 2 <= stats.fewest == stats.most:
        raise ValueError(
            "each source needs one schedule of two or more finite weights, as many for all, none negative"
        )
    return stats.most


def _exclusive_running_sum(
    value_col: str, partition_cols: list[str], order_cols: list[str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(preceding_window), lit(0))


def _cumulative_integral(values: Column, knot_count: int) -> Column:
    """Integrate a schedule up to each knot by the trapezoidal rule, with knots one unit apart."""

    def append_area(areas: Column, knot: Column) -> Column:
        return array_append(
            areas, areas[knot - 1] + (values[knot - 1] + values[knot]) / 2
        )

    return aggregate(
        F.sequence(lit(1), lit(knot_count - 1)), array(lit(0.0)), append_area
    )


def _with_targets(
    sources: DataFrame, knot_count: int, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling, plus its ``rates`` and cumulative ``demand`` at each knot.

    Sources are exhausted in order of supply per weight. For each source, assuming that only the preceding sources
    are exhausted gives a candidate level of tokens per weight for the rest. The true level is the maximum of these.
    """
    order_cols = ["supply_per_weight", "key"]
    global_window = Window.partitionBy()
    remaining_window = Window.orderBy(*map(desc, order_cols)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    remaining_budget = F.sum("source_size").over(global_window) * float(
        budget
    ) - _exclusive_running_sum("supply", [], order_cols)
    level = coalesce(F.max("level").over(global_window), lit(0.0))
    return (
        sources.withColumn(
            "weight",
            coalesce(
                _cumulative_integral(col("weights"), knot_count)[knot_count - 1],
                lit(0.0),
            ),
        )
        .withColumn("supply", expr(f"IF(weight > 0, source_size * {max_epochs}, 0)"))
        .withColumn("supply_per_weight", try_divide("supply", "weight"))
        .withColumn(
            "level",
            try_divide(remaining_budget, F.sum("weight").over(remaining_window)),
        )
        .withColumn("target", least("supply", level * col("weight")))
        .withColumn(
            "rates",
            expr("transform(weights, value -> try_divide(value * target, weight))"),
        )
        .select(
            "key",
            "source_size",
            "target",
            "rates",
            _cumulative_integral(col("rates"), knot_count).alias("demand"),
        )
    )


def _with_positions(
    occurrences: DataFrame, knot_count: int, total_rates: Column
) -> DataFrame:
    """Add ``position``: the total demand at the time ``t`` solving ``demand(t) = middle``, a quadratic between knots."""
    knot = col("knot")
    segment_fraction = col("share")
    residual_demand = expr("middle - demand[knot]")
    rate = expr("rates[knot]")
    slope = expr("rates[knot + 1] - rates[knot]")
    sqrt_discriminant = sqrt(
        greatest(rate * rate + 2 * slope * residual_demand, lit(0.0))
    )
    tokens_since_knot = segment_fraction * (
        total_rates[knot]
        + segment_fraction * (total_rates[knot + 1] - total_rates[knot]) / 2
    )
    return (
        occurrences.withColumn(
            "knot",
            expr(
                f"least(size(filter(demand, due -> due <= middle)) - 1, {knot_count - 2})"
            ),
        )
        .withColumn(
            "share",
            coalesce(
                try_divide(2 * residual_demand, rate + sqrt_discriminant), lit(0.0)
            ),
        )
        .withColumn(
            "position",
            _cumulative_integral(total_rates, knot_count)[knot] + tokens_since_knot,
        )
        .select("doc", "key", "draw", "epoch", "position")
    )
