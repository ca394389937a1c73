"""Set overlap counting and clustering without shuffling candidate pairs.

Each set is encoded as a *profile*: a bitmap of the 64 most frequent items plus an array of its
remaining items. Profiles are self-joined on item and block. Each pair is counted only for its
rarest shared item, checked using the bitmaps, and is partially aggregated within the task. Prefix
filtering (Chaudhuri, Ganti and Kaushik, 2006) excludes each set's ``min_shared - 1`` most frequent
items from the join.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.graph import connected_components
from claimloom.operators.joins import lookup_join
from claimloom.operators.ranking import rank_rows
from claimloom.sources.scratch import materialize

_BITS = 64
_OWNERS_PER_BLOCK = 2048


class Overlaps(NamedTuple):
    """Sets that meet the overlap threshold. A set with enough items also overlaps itself.

    Attributes:
        partners: Total ``weight`` of the overlapping sets for each ``owner`` with a match.
        edges: A subset of the (``one``, ``other``) pairs that connects all overlapping sets.
    """

    partners: DataFrame
    edges: DataFrame


def build_set_profiles(members: DataFrame) -> DataFrame:
    """Build each owner's ``profile`` and ranked ``items`` from distinct (owner, item) rows."""
    item_counts = materialize(members.groupBy("item").count(), "holders")
    ranks = rank_rows(item_counts, [], [F.desc("count"), "item"]).selectExpr(
        "item", "position - 1 AS rank", f"ceil(count / {_OWNERS_PER_BLOCK}) AS blocks"
    )
    profile_sql = f"""struct(
        bit_or(IF(rank < {_BITS}, shiftleft(1L, int(rank)), 0L)) AS bits,
        collect_list(IF(rank >= {_BITS}, rank, NULL)) AS rare
    ) AS profile"""
    profiles = (
        lookup_join(members, ranks, ["item"], "inner")
        .groupBy("owner")
        .agg(
            F.expr(profile_sql),
            F.expr("sort_array(collect_list((rank, blocks))) AS items"),
        )
    )
    return materialize(profiles, "profiles")


def intersection_size_sql(left: str, right: str) -> str:
    """Return a SQL expression for the number of items that two profiles share."""
    rare_count = f"IF({_both_have_rare_items_sql(left, right)}, size(array_intersect({left}.rare, {right}.rare)), 0)"
    return f"(bit_count({left}.bits & {right}.bits) + {rare_count})"


def find_overlaps(profiles: DataFrame, min_shared: int) -> Overlaps:
    """Find sets sharing at least ``min_shared`` items. ``profiles`` needs a ``weight`` column."""
    # Use numeric surrogate ids for owners, because min() on a string would force a sort aggregate.
    numbered = materialize(
        profiles.withColumn("number", F.monotonically_increasing_id()), "sets"
    )
    postings = numbered.selectExpr(
        "number",
        "weight",
        "profile.*",
        f"inline(slice(items, {min_shared}, size(items)))",
    )
    partners = materialize(
        _find_overlapping_pairs(postings, postings, min_shared)
        .groupBy("one.number")
        .agg(
            F.sum("other.weight").alias("weight"), F.min("other.number").alias("lowest")
        ),
        "partners",
    )
    overlapping = postings.join(partners, "number", "left_semi")
    components = _find_components(overlapping, partners, min_shared)
    owners = numbered.select("number", "owner")
    edges = components.join(owners.toDF("node", "one"), "node").join(
        owners.toDF("component", "other"), "component"
    )
    weights = partners.join(owners, "number").select("owner", "weight")
    return Overlaps(weights, edges.select("one", "other"))


def _find_components(
    postings: DataFrame, partners: DataFrame, min_shared: int
) -> DataFrame:
    """Merge each component with its lowest-id neighbour until convergence (Boruvka's algorithm).

    For each item, only the sets outside its largest component are probed again.
    """
    edges = partners.select("number", "lowest")
    while True:
        components = connected_components(edges, "number", "lowest")
        labelled = postings.join(
            components.toDF("number", "component"), "number", "left"
        )
        labelled = labelled.withColumn("component", F.coalesce("component", "number"))
        largest_expr = F.expr("max((count, component)).component AS leading")
        largest_by_item = (
            labelled.groupBy("rank", "component")
            .count()
            .groupBy("rank")
            .agg(largest_expr)
        )
        candidates = lookup_join(labelled, largest_by_item, ["rank"]).filter(
            "component != leading"
        )
        cross_component_edges = materialize(
            _find_overlapping_pairs(candidates, labelled, min_shared)
            .filter("one.component != other.component")
            .groupBy("one.component")
            .agg(F.min("other.component").alias("lowest")),
            "bridges",
        )
        if cross_component_edges.isEmpty():
            return components
        edges = components.toDF("number", "lowest").union(cross_component_edges)


def _both_have_rare_items_sql(left: str, right: str) -> str:
    return f"size({left}.rare) > 0 AND size({right}.rare) > 0"


def _find_overlapping_pairs(
    left_df: DataFrame, right_df: DataFrame, min_shared: int
) -> DataFrame:
    """Return each overlapping pair once, aliased as ``one`` and ``other``, for aggregation."""
    # The input is small but expensive to join, so Spark must not coalesce its partitions.
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def repartition_by_block(df: DataFrame, block_sql: str) -> DataFrame:
        return df.withColumn("block", F.expr(block_sql)).repartition(
            num_partitions, "rank", "block"
        )

    left = repartition_by_block(left_df, "explode(sequence(0L, blocks - 1))").alias(
        "one"
    )
    right = repartition_by_block(right_df, "pmod(xxhash64(number), blocks)").alias(
        "other"
    )
    is_rarest_bit = "shiftrightunsigned(one.bits & other.bits, int(one.rank)) = 1"
    is_rarest_item = f"coalesce(array_max(array_intersect(one.rare, other.rare)) = one.rank, {is_rarest_bit})"
    join_condition = f"""one.rank = other.rank AND one.block = other.block
        AND IF({_both_have_rare_items_sql("one", "other")}, {is_rarest_item}, {is_rarest_bit})
        AND {intersection_size_sql("one", "other")} >= {min_shared}"""
    return left.join(right.hint("merge"), F.expr(join_condition))
