"""Near-duplicate detection by an exact Jaccard self-join on word shingles, using a grouped prefix join.

See Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (VLDB 2012). Documents with the same size and the
same prefix form a group. Groups are joined on their prefix shingles and pruned by size and positional filters;
only then are group pairs expanded to document pairs and verified against the full shingle sets.

The output is the connected components of the similarity graph, so edges between documents already known to be
connected can be skipped. This avoids enumerating all pairs in a large cluster of duplicates. Identical sets are
first linked to one representative. When many groups share a hot shingle, each member is first compared with one
*leader*, and members that match the same leader are never paired with each other. The rest are joined in full.
"""

from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode, xxhash64

from reviewmart.llm.blocks import BlockStore
from reviewmart.llm.filtering import filter_by_decisions, row_key
from reviewmart.llm.overlaps import filter_similar_pairs
from reviewmart.llm.shingles import build_shingle_sets
from reviewmart.llm.tasks import (
    materialize_and_clean_shuffle,
    materialize_and_clean_scratch,
)
from reviewmart.operators.components import connected_components

# A shingle that indexes more documents than this is treated as a hot key. Affects performance only.
CROWD = 12

# Groups without a leader get negative labels, which salt a shingle's posting list into this many tiles.
_TILES = 256
_MAX_STALLED_PASSES = 2


class NearDuplicates:
    """Clusters of near-duplicate documents in a DataFrame with ``doc_id`` and ``text`` columns.

    Text is lower-cased (A-Z only) and split on ASCII whitespace. Each document is represented by its set of shingles
    of ``words`` words; a shorter document becomes a single shingle. Two documents match if the Jaccard similarity
    of their sets is at least ``threshold``, in exact arithmetic. A null text, or one without words, has an empty
    set and matches nothing. Every row is a separate document, even if its id is duplicated or null.
    """

    def __init__(self, docs: DataFrame, *, words: int = 5, threshold: float = 0.8):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "words must be at least 1, and threshold above 0 and at most 1"
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._docs = docs
        self._judged = materialize_and_clean_scratch(
            docs.sparkSession, lambda: _cluster_documents(docs, words, exact_threshold)
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

        ``component_id`` is the smallest id in the row's cluster.
        """
        return self._judged.drop("row_key", "kept")

    def survivors(self) -> DataFrame:
        """Deduplicate to one unchanged row per cluster, choosing the smallest id, nulls last."""
        return filter_by_decisions(
            self._docs, self._judged.filter("component_size > 1")
        )


def _cluster_documents(docs: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    shingle_sets = build_shingle_sets(
        BlockStore(docs.select("doc_id", "text", row_key()), "row_key"),
        words,
        threshold,
    )
    # Most edges form trees of depth 2: duplicate -> representative -> leader.
    components = connected_components(
        _PrefixJoin(shingle_sets, threshold).links(), tree_depth=2
    ).toDF("row_id", "label")
    clustered_docs = materialize_and_clean_shuffle(
        components.join(shingle_sets.select("row_id", "doc_id"), "row_id")
    )
    canonical_doc = expr("min(struct(doc_id IS NULL AS no_id, doc_id, row_id))").alias(
        "first"
    )
    clusters = materialize_and_clean_shuffle(
        clustered_docs.groupBy("label").agg(
            canonical_doc, F.count("*").alias("members")
        )
    )
    return shingle_sets.join(
        clustered_docs.drop("doc_id").join(clusters, "label"), "row_id", "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(members, 1) AS component_size",
        "row_key",
        "coalesce(row_id = first.row_id, true) AS kept",
    )


class _PrefixJoin:
    """Finds enough edges between materialized shingle sets to recover the similarity graph's connected components.

    Both sides of each join come from materialized tables, so adaptive query execution can split skewed partitions.
    """

    def __init__(self, shingle_sets: DataFrame, threshold: Fraction):
        self._sets = shingle_sets.filter("fingerprint IS NOT NULL")
        self._threshold = threshold
        self._part = threshold.numerator
        self._whole = threshold.denominator

    def links(self) -> DataFrame:
        """Return the materialized edges as ``source``, ``target`` pairs of row ids."""
        distinct_sets = self._sets.groupBy(
            "fingerprint", "size", "n_shared", "prefix"
        ).agg(F.min("row_id").alias("row_id"), F.min("rarity").alias("rarity"))
        distinct_sets = materialize_and_clean_shuffle(
            distinct_sets.withColumn("group", xxhash64("size", "prefix"))
        )
        representatives = distinct_sets.selectExpr("fingerprint", "row_id AS target")
        duplicate_edges = self._sets.join(representatives, "fingerprint").selectExpr(
            "row_id AS source", "target"
        )
        leader_edges = self._follow_leaders(distinct_sets)
        members = distinct_sets.join(
            leader_edges.toDF("row_id", "leader"), "row_id", "left"
        ).withColumns(
            {
                "label": expr(f"coalesce(leader, -1 - pmod(group, {_TILES}))"),
                "group": xxhash64("group", "leader"),
            }
        )
        members = materialize_and_clean_shuffle(
            members.drop("fingerprint", "rarity", "leader")
        )
        pairs = (
            self._group_pairs(members)
            .join(members.selectExpr("group", "row_id AS source", "size"), "group")
            .join(
                members.selectExpr("group AS other_group", "row_id AS target"),
                "other_group",
            )
            .filter("group != other_group OR source > target")
        )
        return materialize_and_clean_shuffle(
            duplicate_edges.union(leader_edges)
            .union(self._verified(pairs))
            .filter("source != target")
        )

    def _postings(self, groups: DataFrame) -> DataFrame:
        """Return one posting per group and prefix shingle.

        ``partner`` is the maximum size of a matching set whose first common shingle is this one. The overlap is at
        most the number of shingles from that position on, and must reach ``t / (1 + t)`` of the combined sizes.
        For the smaller set of a pair, only postings with ``partner >= size`` are needed.
        """
        exploded = groups.select("*", posexplode("prefix").alias("place", "shingle"))
        max_partner_size = expr(
            f"(n_shared - place) * {self._part + self._whole} div {self._part} - size"
        )
        return exploded.withColumn("partner", max_partner_size).drop(
            "prefix", "place", "n_shared"
        )

    def _group_pairs(self, members: DataFrame) -> DataFrame:
        """Return materialized ``group``, ``other_group`` pairs that pass the filters and do not share a leader.

        The set size of ``other_group`` is at most that of ``group``. Postings are joined first to one summary per
        shingle and label, then to the postings under those labels, so pairs with the same leader are never enumerated.
        """
        groups = members.groupBy("group", "label", "size", "n_shared", "prefix").agg(
            F.count("*").alias("members")
        )
        probe_postings = self._postings(materialize_and_clean_shuffle(groups))
        index_postings = probe_postings.filter("partner >= size").select(
            "shingle",
            *(
                col(name).alias(f"other_{name}")
                for name in ("label", "group", "size", "partner")
            ),
        )
        size_bounds = [
            F.min("other_size").alias("least_size"),
            F.max("other_partner").alias("largest_partner"),
        ]
        summaries = materialize_and_clean_shuffle(
            index_postings.groupBy("shingle", "other_label").agg(*size_bounds)
        )
        pairs = (
            probe_postings.join(summaries, "shingle")
            .filter("label != other_label OR label < 0")
            .filter("least_size <= least(size, partner) AND size <= largest_partner")
            .join(index_postings, ["shingle", "other_label"])
            .filter("other_size <= partner AND size <= other_partner")
            .filter("other_size < size OR other_size = size AND other_group <= group")
            .filter("other_group != group OR members > 1")
        )
        return materialize_and_clean_shuffle(
            pairs.select("group", "other_group").distinct()
        )

    def _follow_leaders(self, members: DataFrame) -> DataFrame:
        """Return verified edges from members with hot shingles to their leaders, including leader self-loops.

        The first pass picks the members with the lowest rarity as leaders. Counting only unique text is not enough:
        edits recur in a large corpus, and a leader far from its cluster's centre leaves many members to be paired with
        all the others. Later passes pick leaders at random from the unmatched members. Iteration stops when hot
        shingles produce few pairs, or when the pair count stops shrinking.
        """
        leader_edges = members.selectExpr("row_id AS source", "row_id AS target").limit(
            0
        )
        unmatched = members
        stalled_passes = 0
        initial_posting_count = None
        previous_pair_count = None
        for pass_index in count():
            rarity = "rarity" if pass_index == 0 else "0"
            candidate = expr(
                f"struct({rarity} AS rarity, xxhash64(row_id, {pass_index}) AS draw, row_id)"
            )
            groups = unmatched.groupBy("group", "size", "n_shared", "prefix").agg(
                F.count("*").alias("members"), F.min(candidate).alias("candidate")
            )
            postings = self._postings(materialize_and_clean_shuffle(groups)).filter(
                "partner >= size"
            )
            hot_shingles = postings.groupBy("shingle").agg(
                expr("sum(members) AS crowd"), F.min("candidate").alias("best")
            )
            hot_shingles = materialize_and_clean_shuffle(
                hot_shingles.filter(col("crowd") > CROWD)
            )
            posting_count, pair_count = hot_shingles.selectExpr(
                "sum(crowd)", "sum(crowd / 2 * (crowd - 1))"
            ).first()
            if not posting_count:
                return leader_edges
            if pass_index:
                stalled_passes += pair_count > 0.9 * previous_pair_count
                if (
                    pair_count <= CROWD * initial_posting_count
                    or stalled_passes == _MAX_STALLED_PASSES
                ):
                    return leader_edges
            initial_posting_count = initial_posting_count or posting_count
            previous_pair_count = pair_count
            leaders = (
                postings.join(hot_shingles, "shingle")
                .groupBy("group")
                .agg(F.min("best")["row_id"].alias("target"))
            )
            candidate_pairs = unmatched.selectExpr(
                "group", "row_id AS source", "size"
            ).join(materialize_and_clean_shuffle(leaders), "group")
            leader_edges = materialize_and_clean_shuffle(
                leader_edges.union(self._verified(candidate_pairs))
            )
            unmatched = members.join(
                leader_edges.selectExpr("source AS row_id"), "row_id", "left_anti"
            )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the ``source``, ``target`` pairs whose full shingle sets meet the similarity threshold."""
        return filter_similar_pairs(pairs, self._sets, self._threshold)
