"""Near-duplicate detection using MinHash LSH banding and sequential Bayesian verification.

Candidate pairs are never materialized as rows. Candidates are partitioned into tiles of bounded
size, and each tile returns only the edges that merge separate components.

1. Exact duplicates are collapsed, and the remaining documents are hashed to one bucket per band.
2. Each document that shares a bucket is assigned one home tile, keyed by the minimum id across its
   buckets. This connects most of each duplicate cluster in linear time.
3. Buckets that still span multiple components and tiles are merged into candidate groups (the
   ``family`` column). Very large families are first pruned in linear time: random chunks merge
   their large components, and documents that provably cannot reach the similarity threshold with
   any other, such as pages sharing a template, are dropped.
4. The rest is resolved exactly: documents outside a family's largest component are compared with
   all other members.

Each document is represented by its set of distinct word shingles, after ASCII lowercasing and
splitting on ASCII whitespace. A text shorter than one shingle yields a single shingle of all its
words. A null or blank text has an empty set and matches nothing. Rows with a null id are dropped,
and duplicate ids keep the text that sorts last. Empty input returns no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.arrays import enable_buffer_reuse
from claimloom.llm.documents import deduplicate_by_id, select_texts
from claimloom.llm.minhash import (
    SimilarityConfig,
    find_components,
    hash_shingles,
    compute_signatures,
)
from claimloom.llm.tasks import (
    OutputSchema,
    estimate_file_count,
    freeing_shuffles,
    chunk_slices,
)
from claimloom.llm.words import Words
from claimloom.operators.graph import connected_components
from claimloom.operators.joins import lookup_join
from claimloom.sources.scratch import Workspace, materialize

CHUNK_WORDS = 500_000

# Minimum weight per document, in words. This bounds a tile's pair count as well as its text size.
_MIN_WEIGHT = 500
# One in N documents of a family's first chunk is replicated to all its chunks to connect them.
_REPRESENTATIVE_SPACING = 32
# Above this many chunks, pruning a family is worth the cost of counting its shingles.
_LARGE_FAMILY_CHUNKS = 16

_CONTENT_COLUMNS = ("signature", "bands", "text")


def near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    chunk_words: int = CHUNK_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the minimum id in the document's connected component of near duplicates, and
    ``kept`` is true for the document with that id. A tile holds up to two chunks of about
    ``chunk_words`` words; this setting does not affect the result.
    """
    return _find_duplicate_groups(
        select_texts(deduplicate_by_id(docs)), config, chunk_words
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = (
        _find_duplicate_groups(select_texts(docs), config, CHUNK_WORDS)
        .filter("NOT kept")
        .select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _find_duplicate_groups(
    texts: DataFrame, config: SimilarityConfig, chunk_words: int
) -> DataFrame:
    spark = texts.sparkSession
    with Workspace(spark, "near-duplicates") as workspace, freeing_shuffles(spark):
        signatures = workspace.keep(_with_signatures(texts, config))
        num_files = estimate_file_count(signatures)
        buckets = workspace.keep(_shared_buckets(signatures).coalesce(num_files))
        contents = workspace.keep(
            buckets.groupBy("doc_id")
            .agg(F.min("lowest").alias("family"))
            .join(signatures.drop("digest"), "doc_id")
            .join(texts, "doc_id")
        )
        local_components = workspace.keep(
            _find_local_components(contents, config, chunk_words)
        )
        home_components = local_components.filter("is_home").drop("is_home")
        unresolved = workspace.keep(
            _find_unresolved_members(buckets, home_components).coalesce(num_files)
        )
        # Edges not captured by the component labels: across chunks, and to any lower id.
        edges = local_components.filter("is_envoy OR doc_id < component").select(
            "doc_id", "component"
        )
        family_weights = unresolved.groupBy("family").agg(
            F.sum("weight").alias("total")
        )
        large_families = family_weights.filter(
            F.col("total") > _LARGE_FAMILY_CHUNKS * chunk_words
        )
        if not large_families.isEmpty():
            large_family_members = workspace.keep(
                lookup_join(unresolved, large_families, ["family"], "inner")
            )
            tile_edges = _find_component_links(
                _assign_random_tiles(large_family_members, chunk_words),
                contents,
                config,
            )
            label_mapping = connected_components(
                tile_edges, "component", "joins", num_files
            )
            isolated = _find_isolated_members(
                large_family_members, contents, config, workspace
            )
            unresolved = workspace.keep(
                _prune_members(unresolved, label_mapping, isolated)
            )
            edges = edges.union(label_mapping)
        edges = _find_component_links(
            _meeting_tiles(unresolved, chunk_words), contents, config
        ).union(edges)
        global_components = connected_components(edges, "component", "joins", num_files)
        groups = (
            _with_original(signatures)
            .join(
                home_components.selectExpr("doc_id AS original", "component AS node"),
                "original",
                "left",
            )
            .withColumn("node", F.coalesce("node", "original"))
            .join(global_components, "node", "left")
            .selectExpr(
                "doc_id", "n_shingles", "coalesce(component, node) AS component_id"
            )
            .withColumn("kept", F.expr("doc_id = component_id"))
        )
        return materialize(groups.coalesce(num_files), "near-duplicate-groups")


def _with_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    output = OutputSchema(
        "doc_id long, weight long, n_shingles long, digest binary, signature binary,"
        " bands array<long>"
    )

    def compute_batch_signatures(batches):
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                yield output.batch(
                    batch["doc_id"][chunk],
                    *compute_signatures(batch["text"][chunk], config),
                )

    signatures = texts.mapInArrow(compute_batch_signatures, output.schema)
    return signatures.withColumn("weight", F.greatest("weight", F.lit(_MIN_WEIGHT)))


def _with_original(signatures: DataFrame) -> DataFrame:
    """Add ``original``, the minimum id among documents with identical words."""
    canonical_ids = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    joined = lookup_join(signatures, canonical_ids, ["digest"])
    return joined.withColumn("original", F.coalesce("first", "doc_id"))


def _shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``lowest`` id for buckets with multiple distinct texts."""
    members = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest", "bands")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", F.explode("bands").alias("bucket"))
    )
    shared = (
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("lowest"), F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    return lookup_join(members, shared, ["bucket"], "inner")


def _find_local_components(
    contents: DataFrame, config: SimilarityConfig, chunk_words: int
) -> DataFrame:
    """Return each document's ``component`` within every family chunk it is assigned to.

    A component containing a replicated representative (``is_envoy``) is labeled with that
    representative's id, so its label is the same across chunks.
    """
    output = OutputSchema(
        "component long, doc_id long, weight long, home long, is_home boolean, is_envoy boolean"
    )

    def label_components(tile):
        tile = tile.sort_by([("is_envoy", "descending"), ("doc_id", "ascending")])
        passthrough_columns = (
            tile[name].combine_chunks() for name in output.schema.names[1:]
        )
        return output.table(_find_tile_components(tile, config), *passthrough_columns)

    chunk_counts = contents.groupBy("family").agg(
        F.ceil(F.sum("weight") / chunk_words).alias("chunks")
    )
    is_representative = f"chunks > 1 AND chunk = 0 AND pmod(hash(doc_id), {_REPRESENTATIVE_SPACING}) = 0"
    target_chunks = F.expr("IF(is_envoy, sequence(0L, chunks - 1), array(chunk))")
    return (
        lookup_join(contents, chunk_counts, ["family"], "inner")
        .withColumn("chunk", F.expr("pmod(xxhash64(doc_id), chunks)"))
        .withColumn("is_envoy", F.expr(is_representative))
        .withColumn("place", F.explode(target_chunks))
        .selectExpr(
            "xxhash64(family, place) AS home",
            "place = chunk AS is_home",
            "is_envoy",
            "doc_id",
            "doc_id AS component",
            "doc_id AS met",
            "weight",
            *_CONTENT_COLUMNS,
        )
        .groupBy("home")
        .applyInArrow(label_components, output.schema)
    )


def _find_unresolved_members(
    buckets: DataFrame, home_components: DataFrame
) -> DataFrame:
    """Return the members of buckets with pairs that are neither connected nor compared yet.

    These buckets are grouped into families by their minimum component id, so documents that share
    many bands are compared only once.
    """
    assignments = home_components.select("doc_id", "component", "weight", "home")
    members = buckets.join(assignments, "doc_id")
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg(
            F.min("component").alias("family"),
            F.expr("min(component) < max(component) AND min(home) < max(home)").alias(
                "open"
            ),
        )
        .filter("open")
    )
    joined = lookup_join(members, unresolved_buckets, ["bucket"], "inner")
    return joined.select("family", *assignments.columns).distinct()


def _assign_random_tiles(members: DataFrame, chunk_words: int) -> DataFrame:
    """Hash each member to one tile, scaling the tile count with its family's ``total`` weight."""
    tile_expr = (
        f"xxhash64(family, pmod(xxhash64(family, doc_id), ceil(total / {chunk_words})))"
    )
    return members.selectExpr(
        "doc_id", "component", "home AS met", f"array({tile_expr}) AS tiles"
    )


def _prune_members(
    members: DataFrame, label_mapping: DataFrame, isolated: DataFrame
) -> DataFrame:
    return (
        members.join(isolated, isolated.columns, "left_anti")
        .join(label_mapping.toDF("component", "new_name"), "component", "left")
        .withColumn("component", F.coalesce("new_name", "component"))
        .drop("new_name")
    )


def _find_isolated_members(
    members: DataFrame,
    contents: DataFrame,
    config: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return ``family`` and ``doc_id`` for members that cannot match any other member.

    A shingle unique to one member is in none of its intersections and all of its unions. A member
    with ``u`` such shingles out of ``n`` therefore has a Jaccard similarity of at most
    ``(n - u) / (n + v)``, where ``v`` is the minimum ``u`` in the family.
    """
    output = OutputSchema("family long, doc_id long, shingle long")

    def explode_shingles(batches):
        for batch in batches:
            words = Words.of(pc.ascii_lower(batch["text"]))
            shingle_sets = list(hash_shingles(words, config.shingle_words))
            row_indices = np.repeat(
                np.arange(len(shingle_sets)), list(map(len, shingle_sets))
            )
            key_columns = (
                batch[name].take(row_indices) for name in ("family", "doc_id")
            )
            yield output.batch(
                *key_columns, np.concatenate(shingle_sets).view(np.int64)
            )

    members = members.select("family", "doc_id")
    unique_counts = workspace.keep(
        members.join(contents.select("doc_id", "text"), "doc_id")
        .mapInArrow(explode_shingles, output.schema)
        .groupBy("family", "shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("family", "doc_id")
        .agg(F.count("*").alias("private"))
    )
    members_with_counts = members.join(unique_counts, members.columns, "left").fillna(
        {"private": 0}
    )
    min_unique_counts = members_with_counts.groupBy("family").agg(
        F.min("private").alias("fewest")
    )
    numerator, denominator = config.exact_threshold.as_integer_ratio()
    return (
        lookup_join(members_with_counts, min_unique_counts, ["family"])
        .join(contents.select("doc_id", "n_shingles"), "doc_id")
        .filter(
            f"{denominator} * (n_shingles - private) < {numerator} * (n_shingles + fewest)"
        )
        .select(*members.columns)
    )


def _meeting_tiles(members: DataFrame, chunk_words: int) -> DataFrame:
    """Assign tiles that pair each of a family's outer chunks with every chunk in that family.

    Inner chunks hold the family's largest component and need no comparison with each other. Outer
    chunks hold the remaining members. A small enough family uses a single tile.
    """
    fits_one_tile = f"total <= {2 * chunk_words}"
    chunk_counts = (
        members.groupBy("family", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("family")
        .agg(
            F.sum("weight").alias("total"),
            F.expr("max((weight, component)) AS largest"),
        )
        .filter("largest.weight < total")
        .selectExpr(
            "family",
            "largest.component AS inside",
            f"IF({fits_one_tile}, 1, ceil((total - largest.weight) / {chunk_words})) AS outer_chunks",
            f"IF({fits_one_tile}, 0, ceil(largest.weight / {chunk_words})) AS inner_chunks",
        )
    )
    chunk_expr = """IF(component = inside AND inner_chunks > 0,
        outer_chunks + pmod(xxhash64(doc_id), inner_chunks),
        pmod(xxhash64(doc_id), outer_chunks))"""
    partners_expr = (
        "sequence(0L, outer_chunks + IF(chunk < outer_chunks, inner_chunks, 0) - 1)"
    )
    tile_expr = "xxhash64(family, least(chunk, partner), greatest(chunk, partner))"
    return (
        lookup_join(members, chunk_counts, ["family"], "inner")
        .withColumn("chunk", F.expr(chunk_expr))
        .withColumn(
            "tiles", F.expr(f"transform({partners_expr}, partner -> {tile_expr})")
        )
        .selectExpr("doc_id", "component", "home AS met", "tiles")
    )


def _find_component_links(
    assignments: DataFrame, contents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare documents within their ``tiles`` and return (``component``, ``joins``) edges."""
    output = OutputSchema("component long, joins long")

    def find_edges(tile):
        before = tile["component"].to_numpy()
        after = _find_tile_components(tile, config)
        return output.table(
            *np.unique([before[before != after], after[before != after]], axis=1)
        )

    return (
        assignments.join(contents, "doc_id")
        .select(F.explode("tiles").alias("tile"), "component", "met", *_CONTENT_COLUMNS)
        .groupBy("tile")
        .applyInArrow(find_edges, output.schema)
    )


def _find_tile_components(tile: pa.Table, config: SimilarityConfig) -> np.ndarray:
    enable_buffer_reuse()
    return find_components(tile, config)
