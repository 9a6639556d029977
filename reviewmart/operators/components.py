"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each node is
labelled with the id of its lowest-hash neighbour, and nodes with the same label are merged. The graph shrinks
by a constant factor per pass, so even a chain needs only a logarithmic number of passes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, min_by, xxhash64

from reviewmart.operators.joins import fits_broadcast, lookup, join_lookup_tables
from reviewmart.sources.scratch import materialize


def connected_components(edges: DataFrame, tree_depth: int = 0) -> DataFrame:
    """Return the component ``label`` of each ``node``, given materialised, undirected ``source``, ``target`` edges.

    The label is the id of one of the component's nodes. Pass isolated nodes as self-loops.

    :param tree_depth: number of initial passes in which each source is simply labelled with one of its targets. This
        fully contracts trees of that depth whose edges point to the root, whereas randomised contraction would only
        halve a hub's neighbours on each pass.
    """
    graph = edges
    mappings: list[DataFrame] = []
    while not mappings or not graph.isEmpty():
        stack_args = (
            "source, target, 0, source, source, 2, target, target, 1, target, source, 2"
        )
        neighbours = graph.selectExpr(
            f"stack(4, {stack_args}) AS (node, neighbour, preference)"
        )
        if len(mappings) < tree_depth:
            label = coalesce(
                *(
                    expr(f"min(neighbour) FILTER (WHERE preference = {rank})")
                    for rank in (0, 1)
                )
            )
        else:
            label = min_by(
                "neighbour", xxhash64(lit(f"pass {len(mappings)}"), "neighbour")
            )
        mappings.append(
            materialize(neighbours.groupBy("node").agg(label.alias("label")))
        )
        contracted = (
            relabel(graph, mappings[-1])
            .filter("source != target")
            .select("source", "target")
        )
        if len(mappings) >= tree_depth:
            contracted = contracted.selectExpr(
                "least(source, target) AS source", "greatest(source, target) AS target"
            )
        graph = materialize(contracted.distinct())
    return compose(mappings)


def relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their ``label``. Expects materialised ``edges``."""
    lookups = [
        (labels.selectExpr(f"node AS {col}", f"label AS new_{col}"), [col])
        for col in ("source", "target")
    ]
    labelled = join_lookup_tables(
        edges, lookups, spread_by="xxhash64(source, target)", stored=True
    )
    return labelled.drop("source", "target").withColumnsRenamed(
        {"new_source": "source", "new_target": "target"}
    )


def compose(mappings: Sequence[DataFrame]) -> DataFrame:
    """Resolve each node's final label through materialised mappings, where the labels of one are the nodes of the next.

    Later mappings that are too large to broadcast are composed first, so each mapping is shuffled only once.
    """
    labels, *remaining = mappings
    if len(remaining) > 1 and not all(map(fits_broadcast, remaining)):
        remaining = [compose(remaining)]
    for mapping in remaining:
        joined = lookup(
            labels,
            mapping.toDF("label", "next_label"),
            ["label"],
            "left",
            spread_by="node",
            stored=True,
        )
        labels = joined.selectExpr("node", "coalesce(next_label, label) AS label")
    return materialize(labels) if remaining else labels
