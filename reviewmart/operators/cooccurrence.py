"""Top-k co-occurring items for each item, by number of shared baskets. Results are exact for baskets of any size.

A basket of n items produces n^2 pairs, so two lossless optimisations are applied first:

* Items below the minimum support are dropped, and identical baskets are expanded once, with a weight.
* Giant baskets, which would produce most of the pairs, are not expanded individually. Each item gets a bitmask of
  the giant baskets that contain it, and two masks are compared once, however many baskets and items they represent.

The remaining work is quadratic in the size of a regular basket and in the number of distinct masks. It is split
into tiles to bound the amount of either that a single task handles.

The input must be materialised, distinct rows of ``basket`` and ``item``, both ``bigint``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, desc, expr, greatest, least, lit

from reviewmart.operators.joins import (
    lookup,
    join_lookup_tables,
    shuffle_partitions,
    materialize_if_large,
)
from reviewmart.operators.ranking import top_per_group
from reviewmart.sources.scratch import materialize, materialize_with_metrics

TILE_ITEMS = 512
_MAX_GIANT_BASKETS = 1024


def top_cooccurring_items(
    baskets: DataFrame, top_k: int, min_shared: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return ``item``, ``partner``, ``shared`` count and rank (``place``), by descending count, then lowest partner."""
    frequent = (
        baskets.groupBy("item").count().filter(f"count >= {min_shared}").select("item")
    )
    baskets = materialize(
        lookup(
            baskets,
            materialize_if_large(frequent),
            ["item"],
            spread_by="basket",
            stored=True,
        )
    )
    oversized, total_pairs = _find_oversized_baskets(baskets, tile_items)
    giant_ids = _select_giant_baskets(oversized, total_pairs)
    if giant_ids:
        candidates = _candidates_with_giant_baskets(
            baskets, oversized, giant_ids, top_k, min_shared, tile_items
        )
    else:
        candidates = _symmetrize_pairs(
            _count_item_pairs(baskets, oversized, tile_items).filter(
                f"shared >= {min_shared}"
            )
        )
    return top_per_group(candidates, ["item"], [desc("shared"), "partner"], top_k)


def _find_oversized_baskets(
    baskets: DataFrame, tile_items: int
) -> tuple[DataFrame, float]:
    """Return the ``size`` of each basket larger than a tile, and the sum of squared sizes over all baskets."""
    sizes, metrics = materialize_with_metrics(
        baskets.groupBy("basket").agg(count("*").alias("size")),
        pairs=F.sum(F.pow("size", 2)),
    )
    return (
        materialize_if_large(sizes.filter(f"size > {tile_items}")),
        metrics["pairs"] or 0.0,
    )


def _select_giant_baskets(oversized: DataFrame, total_pairs: float) -> list[int]:
    """Select basket ids by descending size, while each accounts for a significant share of the remaining pairs."""
    giant_ids = []
    for basket, size in oversized.orderBy(desc("size"), "basket").take(
        _MAX_GIANT_BASKETS
    ):
        if size**2 * _MAX_GIANT_BASKETS < total_pairs:
            break
        giant_ids.append(basket)
        total_pairs -= size**2
    return giant_ids


def _generate_item_pairs(
    baskets: DataFrame, oversized: DataFrame, tile_items: int
) -> DataFrame:
    """Expand each basket's tile pairs into item pairs ``a``, ``b``, with ``weight`` counting identical baskets."""
    tile_pairs = (
        lookup(baskets, oversized, ["basket"], "left", spread_by="item", stored=True)
        .selectExpr(
            "basket",
            "item",
            f"CAST(coalesce(ceil(size / {tile_items}), 1) AS INT) AS tiles",
        )
        .selectExpr(
            "basket",
            "item",
            "pmod(hash(item), tiles) AS tile",
            "explode(sequence(0, tiles - 1)) AS other",
        )
        .selectExpr(
            "basket",
            "item",
            "tile",
            "least(tile, other) AS low",
            "greatest(tile, other) AS high",
        )
        .groupBy("basket", "low", "high")
        .agg(
            expr("sort_array(collect_list(IF(tile = low, item, NULL))) AS lefts"),
            expr("sort_array(collect_list(IF(tile = low, NULL, item))) AS rights"),
        )
        .filter("size(lefts) + size(rights) > 1")
        .groupBy(expr("low = high AS same_tile"), "lefts", "rights")
        .agg(count("*").alias("weight"))
        # Use a fixed partition count, since tile pairs are cheap to shuffle but expensive to explode.
        .repartition(shuffle_partitions(baskets))
    )
    return (
        tile_pairs.selectExpr(
            "same_tile",
            "weight",
            "IF(same_tile, lefts, rights) AS others",
            "explode(lefts) AS a",
        )
        .selectExpr("same_tile", "weight", "a", "explode(others) AS b")
        .filter("a < b OR NOT same_tile")
    )


def _count_item_pairs(
    baskets: DataFrame, oversized: DataFrame, tile_items: int
) -> DataFrame:
    """Count the ``shared`` baskets of each pair, with ``item`` < ``partner``."""
    pair_cols = [least("a", "b").alias("item"), greatest("a", "b").alias("partner")]
    return (
        _generate_item_pairs(baskets, oversized, tile_items)
        .groupBy(*pair_cols)
        .agg(F.sum("weight").alias("shared"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, item, partner, partner, item) AS (item, partner)", "shared"
    )


def _count_common_bits_sql(left_mask: str, right_mask: str, num_words: int) -> str:
    return f"bigint({' + '.join(f'bit_count({left_mask}[{word}] & {right_mask}[{word}])' for word in range(num_words))})"


def _candidates_with_giant_baskets(
    baskets: DataFrame,
    oversized: DataFrame,
    giant_ids: list[int],
    top_k: int,
    min_shared: int,
    tile_items: int,
) -> DataFrame:
    """Return pairs from regular baskets with their total counts, plus the top pairs found only in giant baskets."""
    num_words = -(-len(giant_ids) // 64)
    bits = baskets.sparkSession.sql(
        f"SELECT posexplode(array({', '.join(f'{n}L' for n in giant_ids)})) AS (bit, basket)"
    )
    with_bits = baskets.join(broadcast(bits), "basket", "left")
    mask_sql = ", ".join(
        f"bit_or(IF(bit DIV 64 = {word}, shiftleft(1L, bit % 64), 0))"
        for word in range(num_words)
    )
    masks = materialize(
        with_bits.filter("bit IS NOT NULL")
        .groupBy("item")
        .agg(expr(f"array({mask_sql}) AS mask"))
    )
    pairs = _count_item_pairs(
        with_bits.filter("bit IS NULL").drop("bit"), oversized, tile_items
    )
    lookups = [(masks, ["item"]), (masks.toDF("partner", "partner_mask"), ["partner"])]
    with_masks = join_lookup_tables(pairs, lookups, "left", spread_by="item ^ partner")
    giant_count_sql = (
        f"coalesce({_count_common_bits_sql('mask', 'partner_mask', num_words)}, 0)"
    )
    pair_counts = with_masks.selectExpr(
        "item", "partner", f"shared + {giant_count_sql} AS shared"
    )
    candidates = _symmetrize_pairs(pair_counts.filter(f"shared >= {min_shared}"))
    if len(giant_ids) < min_shared:
        return candidates
    eligible_masks = masks.filter(
        f"{_count_common_bits_sql('mask', 'mask', num_words)} >= {min_shared}"
    )
    giant_candidates = _top_partners_in_giant_baskets(
        eligible_masks, num_words, top_k, min_shared, tile_items
    )
    return (
        candidates.unionByName(giant_candidates)
        .groupBy("item", "partner")
        .agg(F.max("shared").alias("shared"))
    )


def _top_partners_in_giant_baskets(
    masks: DataFrame, num_words: int, top_k: int, min_shared: int, tile_items: int
) -> DataFrame:
    """Return each item's top partners, counting only giant baskets.

    Items with the same mask differ only by id, so they form a group whose ``kind`` is its lowest item id. Groups
    are paired instead of items, and only the lowest ids of the top groups can rank in the top k. One extra rank is
    kept to allow for the item itself.
    """
    groups = materialize(masks.groupBy("mask").agg(F.min("item").alias("kind")))
    members = materialize(
        lookup(masks, groups, ["mask"], spread_by="item", stored=True).select(
            "kind", "item"
        )
    )
    self_pairs = groups.selectExpr(
        "kind", "kind", _count_common_bits_sql("mask", "mask", num_words)
    )
    pairs = (
        _symmetrize_pairs(_pair_mask_groups(groups, num_words, min_shared, tile_items))
        .union(self_pairs)
        .toDF("kind", "other", "shared")
    )
    top_groups = top_per_group(pairs, ["kind"], [desc("shared"), "other"], top_k + 1)

    lowest_ids = top_per_group(members, ["kind"], ["item"], top_k + 1).selectExpr(
        "kind AS other", "item AS partner"
    )
    candidates = lookup(
        top_groups, materialize(lowest_ids), ["other"], spread_by="kind"
    )
    top_partners = materialize(
        top_per_group(candidates, ["kind"], [desc("shared"), "partner"], top_k + 1)
    )
    partners = lookup(members, top_partners, ["kind"], spread_by="item", stored=True)
    return partners.filter("item != partner").select("item", "partner", "shared")


def _pair_mask_groups(
    groups: DataFrame, num_words: int, min_shared: int, tile_items: int
) -> DataFrame:
    """Return the pairs of mask groups that share at least ``min_shared`` giant baskets.

    Compares all pairs once, or generates pairs per giant basket if that is cheaper.
    """
    items = groups.selectExpr("struct(kind, mask) AS item")
    giant_baskets = items.selectExpr(
        "item", f"explode(sequence(0, {64 * num_words - 1})) AS basket"
    )
    giant_baskets = giant_baskets.filter(
        "getbit(item.mask[int(basket DIV 64)], basket % 64) = 1"
    )
    oversized, giant_pair_count = _find_oversized_baskets(giant_baskets, tile_items)
    use_all_pairs = groups.count() ** 2 <= giant_pair_count
    baskets = items.withColumn("basket", lit(0)) if use_all_pairs else giant_baskets
    candidates = _generate_item_pairs(
        baskets,
        _find_oversized_baskets(baskets, tile_items)[0] if use_all_pairs else oversized,
        tile_items,
    )
    pair_cols = ["least(a.kind, b.kind) AS item", "greatest(a.kind, b.kind) AS partner"]
    shared_sql = _count_common_bits_sql("a.mask", "b.mask", num_words)
    pairs = candidates.selectExpr(*pair_cols, f"{shared_sql} AS shared").filter(
        f"shared >= {min_shared}"
    )
    return pairs if use_all_pairs else pairs.distinct()
