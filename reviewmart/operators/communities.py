"""Louvain community detection on a weighted graph.

See Blondel, Guillaume, Lambiotte and Lefebvre, "Fast unfolding of communities in large networks"
(2008). Nodes move to the neighbouring community with the highest modularity gain; communities then become
the nodes of a smaller graph. This implementation moves nodes in parallel. To stop neighbours from simply
swapping communities, a node only joins a community larger than itself, and a sweep that does not improve
modularity is retried with fewer nodes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit
from pyspark.sql.types import DecimalType

from reviewmart.operators.components import compose, relabel
from reviewmart.operators.joins import lookup, repeated_join
from reviewmart.operators.linear import ConvergenceError
from reviewmart.operators.unions import union_all
from reviewmart.sources.scratch import materialize, materialize_with_metrics

_MOVE_FRACTION = 0.85

# Nodes with more edges than this have their candidate moves salted across tasks. Affects performance only.
HUB_LINKS = 1 << 14


def detect_communities(
    edges: DataFrame, min_gain: float = 0.002, max_sweeps: int = 1000
) -> DataFrame:
    """Return the community ``label`` of each ``node``, given undirected ``source``, ``target``, ``weight`` edges.

    Stops when the remaining moves would improve modularity by less than ``min_gain``. Raises
    :class:`ConvergenceError` if any level needs more than ``max_sweeps`` sweeps.
    """
    graph = edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)",
        "double(weight) AS weight",
    )
    node_type = dict(graph.dtypes)["source"]
    graph = _downcast_ids(graph)
    mappings: list[DataFrame] = []
    while True:
        graph = materialize(
            graph.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
        )
        labels, gain = _move_nodes(graph, node_type, min_gain, max_sweeps)
        mappings.append(labels)
        if gain < min_gain:
            return compose(mappings).select(
                *(col(name).cast(node_type) for name in ("node", "label"))
            )
        graph = relabel(graph, labels)


def _downcast_ids(graph: DataFrame) -> DataFrame:
    """Cast a symmetric graph's decimal ids to bigint if all fit, since bigints hash and sort several times faster."""
    id_type = graph.schema["source"].dataType
    if not isinstance(id_type, DecimalType) or id_type.scale:
        return graph
    if not graph.filter("try_cast(source AS bigint) IS NULL").isEmpty():
        return graph
    return graph.withColumns(
        {name: col(name).cast("bigint") for name in ("source", "target")}
    )


def _move_nodes(
    graph: DataFrame, node_type: str, min_gain: float, max_sweeps: int
) -> tuple[DataFrame, float]:
    """Run the local moving phase from singleton communities; return the best labels and their modularity gain."""
    degrees, totals = materialize_with_metrics(
        graph.groupBy("source").agg(
            F.sum("weight").alias("degree"), (count("*") > HUB_LINKS).alias("is_hub")
        ),
        weight=coalesce(F.sum("degree"), lit(1.0)),
    )
    links = materialize(
        lookup(
            graph.filter("source != target"),
            degrees,
            ["source"],
            spread_by="target",
            stored=True,
        )
    )
    state = best_state = degrees.selectExpr(
        "source AS node", "degree", "is_hub", "source AS label"
    )
    best_gain, move_fraction = -1.0, _MOVE_FRACTION
    with repeated_join(links, ["target"], spread_by="source") as join_links:
        for sweep in range(max_sweeps):
            candidates, metrics = materialize_with_metrics(
                _best_moves(state, join_links, totals["weight"], by_weight=sweep == 0),
                gain=expr("coalesce(sum(own_gain), 0)") / totals["weight"],
                within_reach=expr("coalesce(sum(best_gain - own_gain), 0)")
                / totals["weight"],
            )
            if metrics["gain"] > best_gain:
                best_state, best_gain, moves, move_gain = (
                    state,
                    metrics["gain"],
                    candidates,
                    metrics["within_reach"],
                )
            else:
                move_fraction /= 2
            if move_gain * move_fraction < min_gain:
                return best_state.select("node", "label"), best_gain
            is_moving = f"pmod(xxhash64('sweep {sweep}', CAST(node AS {node_type})), 1000) < {1000 * move_fraction}"
            state = moves.selectExpr(
                "node",
                "degree",
                "is_hub",
                f"IF({is_moving}, best_label, own_label) AS label",
            )
    raise ConvergenceError(
        f"nodes still move between communities after {max_sweeps} sweeps"
    )


def _best_moves(
    state: DataFrame,
    join_links: Callable[[DataFrame], DataFrame],
    total_weight: float,
    by_weight: bool,
) -> DataFrame:
    """Compute each node's gain in its current community and in the best candidate, relative to being a singleton.

    With ``by_weight``, a node prefers its heaviest edge among those with a positive gain. This lets large
    communities form immediately, whereas ranking by gain alone would form pairs first.

    All candidates of a non-hub node land in one partition, so the edges are shuffled once and only one row per
    such node is passed downstream.
    """
    volumes = state.groupBy("label").agg(F.sum("degree").alias("volume"))
    assignments = lookup(state, volumes, ["label"], spread_by="node", stored=True)
    neighbour_communities = join_links(
        assignments.selectExpr("node AS target", "label", "volume")
    )
    candidate_cols = ["degree", "label", "volume", "weight"]
    candidates = (
        union_all(
            [neighbour_communities.withColumnRenamed("source", "node"), assignments]
        )
        .selectExpr(
            "node",
            "IF(is_hub, hash(label), NULL) AS part",
            *candidate_cols,
            "target IS NULL AS is_own",
        )
        .repartition("node", "part")
        .groupBy("node", "part", "label")
        .agg(
            expr("max(degree) AS degree"),
            expr("coalesce(sum(weight), 0) AS weight"),
            expr("max(volume) AS volume"),
            expr("bool_or(is_own) AS is_own"),
        )
        .filter("is_own OR volume > degree OR (volume = degree AND label > node)")
        .withColumn(
            "gain",
            expr(
                f"weight - degree * (volume - IF(is_own, degree, 0)) / {total_weight}D"
            ),
        )
    )
    score_sql = "IF(gain > 0, weight, gain)" if by_weight else "gain"
    return candidates.groupBy("node").agg(
        expr("max(degree) AS degree"),
        expr("bool_or(part IS NOT NULL) AS is_hub"),
        expr("max(label) FILTER (WHERE is_own) AS own_label"),
        expr("max(gain) FILTER (WHERE is_own) AS own_gain"),
        expr("max(gain) AS best_gain"),
        expr(
            f"max_by(label, struct({score_sql}, is_own, volume, label)) AS best_label"
        ),
    )
