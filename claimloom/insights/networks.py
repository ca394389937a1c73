"""Care networks: connected components of prescribers linked by shared patients.

Most patients have few prescribers, so generating their pairs is cheap. A *hub* is a skewed patient
key, such as a placeholder id used by every clinic, that would generate millions of pairs. Hubs are
therefore excluded from pair generation. Prescribers with identical hub sets form a *hub group* (the
``circle`` column), and shared hubs are counted between groups. When hubs alone link two groups,
every member of one is linked to every member of the other, and those links are counted without
being enumerated. The result is exact in both cases.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.graph import connected_components
from claimloom.operators.joins import lookup_join
from claimloom.operators.overlap import (
    find_overlaps,
    build_set_profiles,
    intersection_size_sql,
)
from claimloom.operators.reshape import union_all
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import Tables

HUB_THRESHOLD = 64


class _Links(NamedTuple):
    """``edges`` (one, other) define connectivity; ``counts`` sum to each prescriber's degree."""

    edges: DataFrame
    counts: DataFrame


def prescriber_networks(
    tables: Tables, min_shared: int = 3, hub_threshold: int = HUB_THRESHOLD
) -> DataFrame:
    """Return each prescriber's network id (its lowest member id), network size and degree.

    Two prescribers are linked if at least ``min_shared`` patients have a claim with both. A patient
    with more than ``hub_threshold`` prescribers is treated as a hub; this affects only performance.
    """
    visits = materialize(
        tables.claims.select("patient_id", "prescriber_id").distinct(), "visits"
    )
    hubs = (
        visits.groupBy("patient_id")
        .count()
        .filter(F.col("count") > hub_threshold)
        .drop("count")
    )
    if hubs.isEmpty():
        links = _links_from_pairs(
            _count_shared_patients(visits).filter(F.col("patients") >= min_shared)
        )
    else:
        links = _links_with_hubs(visits, materialize(hubs, "hubs"), min_shared)

    components = connected_components(links.edges, "one", "other")
    networks = components.toDF("prescriber_id", "network_id")
    sizes = networks.groupBy("network_id").agg(F.count("*").alias("network_size"))
    link_counts = links.counts.groupBy("prescriber_id").agg(
        F.sum("links").alias("link_count")
    )
    return (
        visits.select("prescriber_id")
        .distinct()
        .join(lookup_join(networks, sizes, ["network_id"]), "prescriber_id", "left")
        .join(link_counts, "prescriber_id", "left")
        .withColumn("network_id", F.coalesce("network_id", "prescriber_id"))
        .fillna({"network_size": 1, "link_count": 0})
    )


def _count_shared_patients(non_hub_visits: DataFrame) -> DataFrame:
    """Count shared patients per prescriber pair (``one`` < ``other``). Input must exclude hubs."""
    return (
        non_hub_visits.groupBy("patient_id")
        .agg(F.sort_array(F.collect_list("prescriber_id")).alias("seen"))
        .selectExpr("seen", "posexplode(seen) AS (place, other)")
        .selectExpr("explode(slice(seen, 1, place)) AS one", "other")
        .groupBy("one", "other")
        .agg(F.count("*").alias("patients"))
    )


def _links_from_pairs(pairs: DataFrame) -> _Links:
    edges = materialize(pairs.select("one", "other"), "links")
    endpoints = edges.selectExpr(
        "explode(array(one, other)) AS prescriber_id", "1L AS links"
    )
    return _Links(edges, endpoints)


def _links_with_hubs(visits: DataFrame, hubs: DataFrame, min_shared: int) -> _Links:
    hub_visits = visits.join(hubs, "patient_id", "left_semi")
    hub_groups = materialize(_group_by_hub_set(hub_visits), "circles")
    hubs_by_group = hub_visits.join(
        hub_groups.filter("prescriber_id = circle"), "prescriber_id", "left_semi"
    ).selectExpr("prescriber_id AS owner", "patient_id AS item")
    profiles = build_set_profiles(materialize(hubs_by_group, "circle-hubs"))
    members = hub_groups.withColumnRenamed("circle", "owner")
    prescriber_hubs = members.join(profiles, "owner").select("prescriber_id", "profile")

    # Exclude pairs linked by hubs alone, as they are already counted at the hub group level.
    shared_hubs_sql = f"coalesce({intersection_size_sql('one_hubs', 'other_hubs')}, 0)"
    pairwise_links = _links_from_pairs(
        _count_shared_patients(lookup_join(visits, hubs, ["patient_id"], "left_anti"))
        .join(prescriber_hubs.toDF("one", "one_hubs"), "one", "left")
        .join(prescriber_hubs.toDF("other", "other_hubs"), "other", "left")
        .filter(
            f"{shared_hubs_sql} < {min_shared} AND {shared_hubs_sql} + patients >= {min_shared}"
        )
    )

    group_sizes = members.groupBy("owner").agg(F.count("*").alias("weight"))
    overlaps = find_overlaps(profiles.join(group_sizes, "owner"), min_shared)
    linked_members = members.join(overlaps.partners, "owner")
    intra_group_edges = linked_members.selectExpr(
        "owner AS one", "prescriber_id AS other"
    )
    edges = union_all([pairwise_links.edges, intra_group_edges, overlaps.edges])
    return _Links(
        edges,
        pairwise_links.counts.union(
            linked_members.selectExpr("prescriber_id", "weight - 1")
        ),
    )


def _group_by_hub_set(hub_visits: DataFrame) -> DataFrame:
    """Assign each prescriber a group id (``circle``): the lowest id with the same hub set.

    Hub sets are compared by a 128-bit fingerprint to avoid collecting them into arrays.
    """
    hash_cols = ["high_bits", "low_bits"]
    fingerprints = hub_visits.groupBy("prescriber_id").agg(
        *(
            F.bit_xor(F.xxhash64(F.lit(name), "patient_id")).alias(name)
            for name in hash_cols
        )
    )
    group_ids = fingerprints.groupBy(*hash_cols).agg(
        F.min("prescriber_id").alias("circle")
    )
    return lookup_join(fingerprints, group_ids, hash_cols).select(
        "prescriber_id", "circle"
    )
