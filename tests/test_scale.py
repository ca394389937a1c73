"""Optimizations for large and skewed inputs return the same rows as naive implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimloom.audit import history
from claimloom.catalog import QUERIES
from claimloom.insights.networks import prescriber_networks
from claimloom.operators.graph import connected_components
from claimloom.operators.joins import salted_left_join, lookup_join, with_measured_size
from claimloom.operators.ranking import rank_rows, add_running_total
from claimloom.sources.folders import read_stored_tables
from claimloom.specs import load_spec
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    make_tables,
    make_dict_rows,
    settings,
    shown,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return 90,000 rows, a third of which share one hot key."""
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, -1, id) AS key"
    )


def test_lookup_join_splits_hot_key_when_joining_own_aggregate(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, LARGE_DATA_CONF | skew_join_conf):
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    hot_key_rows = [row for row in rows if row.key == -1]
    assert (len(rows), {row["count"] for row in hot_key_rows}) == (90_000, {30_000})
    assert len({row.task for row in hot_key_rows}) > 1


@pytest.mark.parametrize("block_rows", [1, 50, 1000])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, block_rows):
    left_df = spark.range(6).selectExpr("id AS claim", "nullif(id % 4, 3) AS key")
    right_df = spark.range(301).selectExpr(
        "id AS salt", "id AS copy", "id DIV 300 AS key"
    )
    with settings(spark, LARGE_DATA_CONF):
        joined_df = salted_left_join(left_df, right_df, "key", "salt", block_rows)
        result = joined_df.withColumn("task", F.spark_partition_id()).collect()
    expected = left_df.join(right_df.drop("salt"), "key", "left").collect()
    assert Counter(row[:-1] for row in result) == Counter(expected)
    assert (len({row.task for row in result if row.key == 0}) > 1) == (block_rows < 300)


def test_lookup_is_broadcast_only_if_measured_size_is_below_threshold(
    spark, skewed, plan_of
):
    counts_df = skewed.groupBy("key").count()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        small_plan = plan_of(
            lookup_join(
                skewed, with_measured_size(counts_df.filter("count > 1")), ["key"]
            )
        )
        large_plan = plan_of(
            lookup_join(skewed, with_measured_size(counts_df), ["key"])
        )
    assert "BroadcastHashJoin" in small_plan and "hashpartitioning" not in small_plan
    assert "Broadcast" not in large_plan


def test_plan_partially_deduplicates_before_shuffle_and_prunes_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["claim_status_profile"](spark, sample_dir))
    assert "row_number(), 1, Partial" in plan
    assert (
        "ReadSchema: struct<row_no:bigint,claim_id:string,claim_status:string>" in plan
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("denial_breakdown", "EqualTo(claim_status,Denied)"),
        ("patient_refills", "EqualTo(claim_status,Approved)"),
        ("audit_field_changes", "EqualTo(action,UPDATE)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, plan_of, name, pushed):
    assert pushed in plan_of(QUERIES[name](spark, sample_dir))


def test_ranks_and_running_totals_are_exact_across_blocks(spark):
    df = spark.range(500).selectExpr(
        "id", "nullif(id % 3, 0) AS team", "id * id % 7 AS points"
    )
    with settings(spark, LARGE_DATA_CONF):
        ranked_df = rank_rows(df, ["team"], [F.desc("points"), "id"])
        result = add_running_total(
            ranked_df, ["team"], "points", "so_far", block_rows=16
        ).collect()
    assert len(result) == 500
    for team in (None, 1, 2):
        members = sorted(
            (r for r in result if r.team == team), key=lambda r: (-r.points, r.id)
        )
        assert [row.position for row in members] == list(range(1, len(members) + 1))
        assert [row.so_far for row in members] == list(
            accumulate(row.points for row in members)
        )
        assert {row.group_size for row in members} == {len(members)}


@pytest.mark.parametrize("chunk_ids", [1, 10, 100])
def test_audit_history_is_independent_of_chunk_size(spark, awkward_dir, chunk_ids):
    tables = read_stored_tables(spark, awkward_dir)
    for name, df in {
        "claim_status_history": history.status_history(tables.audit_log, chunk_ids),
        "audit_reconciliation": history.reconcile(tables, chunk_ids),
    }.items():
        assert_matches_sql(df, awkward_dir, load_spec(name))


def test_long_chain_in_random_order_forms_one_connected_component(spark):
    nodes = random.Random(3).sample(range(300), 300)
    edges = [*zip(nodes, nodes[1:], strict=False), (900, 901), (901, 900), (950, 950)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert sorted(shown(components_df)) == [
        *((n, 0) for n in range(300)),
        (900, 900),
        (901, 900),
    ]


def compute_networks_brute_force(visits, min_shared):
    patients = defaultdict(set)
    for patient, prescriber in visits:
        patients[prescriber].add(patient)
    components = {prescriber: {prescriber} for prescriber in patients}
    degrees = Counter()
    for src, dst in combinations(patients, 2):
        if len(patients[src] & patients[dst]) >= min_shared:
            degrees.update([src, dst])
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (p, min(members), len(members), degrees[p]) for p, members in components.items()
    )


def compute_networks_with_spark(spark, visits, *options):
    tables = make_tables(
        spark, claims=make_dict_rows("patient_id prescriber_id", *visits)
    )
    return sorted(shown(prescriber_networks(tables, *options)))


@pytest.mark.parametrize(("min_shared", "hub_above"), [(3, 0), (3, 6), (2, 4), (1, 5)])
def test_networks_match_brute_force_for_any_hub_threshold(spark, min_shared, hub_above):
    rng = random.Random(hub_above)
    patient_degrees = [
        50,
        30,
        22,
        15,
        9,
        8,
        *rng.choices(range(1, 7), k=40 if hub_above else 120),
    ]
    visits = [
        (f"P{patient}", f"R{prescriber}")
        for patient, degree in enumerate(patient_degrees)
        for prescriber in rng.sample(range(60), degree)
    ]
    expected = compute_networks_brute_force(visits, min_shared)
    assert (
        compute_networks_with_spark(spark, visits * 2, min_shared, hub_above)
        == expected
    )


def test_counts_fifty_million_hub_edges_without_materializing_them(spark):
    prescribers = [f"R{i:05d}" for i in range(10_000)]
    visits = [(patient, prescriber) for patient in "ABC" for prescriber in prescribers]
    assert compute_networks_with_spark(spark, visits) == [
        (p, "R00000", 10_000, 9_999) for p in prescribers
    ]


def test_edge_counts_are_exact_with_twenty_randomly_overlapping_hubs(spark):
    hub_masks = np.random.default_rng(5).integers(1, 1 << 20, 10_000)
    hub_masks[:4] = [0b1, 0b11, 0b111 << 20, 0b111 << 20]
    prescribers = [f"R{i:05d}" for i in range(len(hub_masks))]
    visits = [
        (f"P{hub}", prescribers[n])
        for hub in range(23)
        for n in np.flatnonzero(hub_masks >> hub & 1)
    ]
    labels, degrees = np.arange(len(hub_masks)), []
    for i, mask in enumerate(hub_masks):
        is_adjacent = np.bitwise_count(hub_masks & mask) >= 3
        is_adjacent[i] = True
        degrees.append(int(is_adjacent.sum()) - 1)
        labels[np.isin(labels, labels[is_adjacent])] = labels[is_adjacent].min()
    sizes = np.bincount(labels)
    expected = [
        (prescribers[n], prescribers[label], sizes[label], degrees[n])
        for n, label in enumerate(labels)
    ]
    assert compute_networks_with_spark(spark, visits) == expected
