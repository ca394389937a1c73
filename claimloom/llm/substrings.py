"""Deduplicate substrings across documents using a compacted De Bruijn graph.

Each n-gram of ``window`` words is an edge, and each document is a walk through the graph.

1. Split runs of repeated edges into short strands (``strands.py``).
2. Split potentially branching strands into single edges. A strand that occurs exactly as often as
   its edges is guaranteed not to branch: no walk enters or leaves it midway.
3. Self-join the graph to link each strand to the one that ends where it starts. If their shared
   node has no other incoming or outgoing edges, compact the two into one path.
4. Join occurrences to their paths to find their source in the earliest document.

Strands are identified by SHA-256 digests of their words, and are linked only if they are adjacent
in the source document. A long span is therefore a true duplicate, not just a possible walk in the
graph. All occurrences of a strand within a block of documents are shuffled as a single row.

Words are split on ASCII whitespace and compared without normalization. Null and short texts have no
n-grams, and repeats confined to one document are ignored. Rows with a null id are dropped, and
duplicate ids keep the text that sorts last. Empty input produces no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.llm.arrays import enable_buffer_reuse, run_starts
from claimloom.llm.documents import deduplicate_by_id, select_texts
from claimloom.llm.strands import DIGEST_BYTES, FingerprintConfig, find_repeated_strands
from claimloom.llm.tasks import OutputSchema, estimate_file_count, freeing_shuffles
from claimloom.sources.scratch import Workspace, materialize

# Translation table mapping ASCII whitespace to 0 and every other byte to 1.
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))


def repeated_spans(
    docs: DataFrame, window: int = 50, config: FingerprintConfig = FingerprintConfig()
) -> DataFrame:
    """Return the maximal non-branching spans that also occur in a document with a smaller id.

    The columns are ``doc_id``, ``start``, ``n_words``, ``source_doc_id`` and ``source_start``.
    Positions are zero-based word offsets. Adjacent spans overlap by up to ``window - 1`` words.
    """
    return (
        _path_occurrences(select_texts(deduplicate_by_id(docs)), window, config)
        .selectExpr("inline(arrays_zip(doc_ids, starts)) AS (doc_id, start)", "*")
        .filter("doc_id > source_doc_id")
        .select("doc_id", "start", "n_words", "source_doc_id", "source_start")
    )


def remove_repeats(
    docs: DataFrame, window: int = 50, config: FingerprintConfig = FingerprintConfig()
) -> DataFrame:
    """Remove words covered by a repeated span. Other words keep the whitespace that follows them.

    Returns ``doc_id``, the remaining ``text``, the original ``n_words`` and ``n_removed``.
    """
    return _with_deduplicated_text(
        docs.select("doc_id", "text"), window, config
    ).select("doc_id", "cut.*")


def without_repeats(
    docs: DataFrame, window: int = 50, config: FingerprintConfig = FingerprintConfig()
) -> DataFrame:
    """Remove repeated spans, preserving all columns and dropping fully duplicated documents."""
    return (
        _with_deduplicated_text(docs, window, config).select(
            F.col("doc").withField("text", F.col("cut.text")).alias("doc"), "cut"
        )
        # A filter would be pushed below the projection and evaluate the UDF twice.
        .selectExpr(
            "inline(IF(cut.n_removed < greatest(cut.n_words, 1), array(doc), NULL))"
        )
    )


def _path_occurrences(
    texts: DataFrame, window: int, config: FingerprintConfig
) -> DataFrame:
    """Return each path's occurrences (``doc_ids``, ``starts``), length and source, per block."""
    spark = texts.sparkSession
    with Workspace(spark, "de-bruijn") as workspace, freeing_shuffles(spark):
        strands = workspace.keep(find_repeated_strands(texts, window, config))
        num_files = estimate_file_count(strands)
        candidates = workspace.keep(
            _find_overlap_candidates(strands).coalesce(num_files)
        )
        occurrences = workspace.keep(
            _split_overlapping_strands(strands, candidates, window).coalesce(num_files)
        )
        paths = _compact_paths(
            workspace.keep(_build_graph(occurrences).coalesce(num_files))
        )
        joined = occurrences.select("block", "strand", "doc_ids", "starts").join(
            paths, "strand"
        )
        joined = joined.withColumn("n_words", F.col("edges") + window - 1).drop(
            "strand", "edges"
        )
        return materialize(joined.coalesce(num_files), "repeated-paths")


def _find_overlap_candidates(strands: DataFrame) -> DataFrame:
    """Find strands whose edges also occur elsewhere. Hash collisions may add false positives."""
    return (
        strands.filter("edges > 1")
        .groupBy("strand", "frequency")
        .agg(F.expr("sum(size(doc_ids)) != frequency AS is_doubtful"))
        .filter("is_doubtful")
        .drop("frequency")
    )


def _split_overlapping_strands(
    strands: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Split overlap candidates into single edges so every edge belongs to exactly one strand."""
    ngram_sql = f"array_join(slice(words, edge, {window}), ' ')"
    digest_sql = f"unhex(left(sha2({ngram_sql}, 256), {2 * DIGEST_BYTES}))"
    edge_sql = f"struct({digest_sql} AS strand, IF(edge = 1, previous, words[edge - 2]) AS previous)"
    edges_sql = f"transform(sequence(1, int(edges)), edge -> {edge_sql})"
    return (
        strands.join(candidates, "strand", "left")
        .withColumn("words", F.expr("IF(is_doubtful, split(words, ' '), NULL)"))
        .selectExpr(
            "block",
            "IF(is_doubtful, 1, edges) AS edges",
            f"posexplode(IF(is_doubtful, {edges_sql}, array((strand, previous)))) AS (shift, part)",
            "doc_ids",
            "starts",
        )
        .selectExpr(
            "block",
            "edges",
            "part.*",
            "doc_ids",
            "transform(starts, start -> start + shift) AS starts",
        )
    )


def _build_graph(occurrences: DataFrame) -> DataFrame:
    """Return strands shared by multiple documents, with their source and ``one_way_in`` flag."""
    previous_hash_sql = "xxhash64(previous)"
    single_predecessor_sql = f"count(previous) = count(*) AND min({previous_hash_sql}) = max({previous_hash_sql}) AS one_way_in"
    # Pack the document id and offset into one number, since min over a struct would require a sort.
    position_sql = f"CAST(doc_ids[0] AS decimal(19, 0)) * {2**31} + starts[0]"
    return (
        occurrences.groupBy("strand", "edges")
        .agg(
            F.expr("sum(size(doc_ids)) AS visits"),
            F.expr("min(doc_ids[0]) AS source_doc_id"),
            F.expr(f"min_by(starts[0], {position_sql}) AS source_start"),
            F.expr("max(element_at(doc_ids, -1)) AS last_doc_id"),
            F.expr(single_predecessor_sql),
        )
        .filter("last_doc_id > source_doc_id")
        .drop("last_doc_id")
    )


def _compact_paths(graph: DataFrame) -> DataFrame:
    """Return one row per maximal non-branching path, keyed by its first strand.

    A path is contiguous in its source document, so a single ordered window pass collects it
    regardless of its length.
    """
    predecessors = graph.selectExpr(
        "source_doc_id",
        "source_start + edges AS source_start",
        "true AS one_way_in",
        "visits",
        "true AS continues",
    )
    source_window = Window.partitionBy("source_doc_id").orderBy("source_start")
    first_strand = F.last(
        F.when(F.isnull("continues"), F.col("strand")), ignorenulls=True
    )
    return (
        graph.join(
            predecessors,
            ["source_doc_id", "source_start", "one_way_in", "visits"],
            "left",
        )
        .withColumn("strand", first_strand.over(source_window))
        .groupBy("source_doc_id", "strand")
        .agg(F.min("source_start").alias("source_start"), F.sum("edges").alias("edges"))
    )


def _covered_spans(occurrences: DataFrame) -> DataFrame:
    """Return merged ``spans`` as flattened (start, stop) pairs for each document with repeats."""
    output = OutputSchema("doc_id long, spans array<long>")

    def merge_spans(block):
        path_idx = pc.list_parent_indices(block["doc_ids"].combine_chunks()).to_numpy()
        doc_ids, starts = (
            pc.list_flatten(block[name]).to_numpy() for name in ("doc_ids", "starts")
        )
        order = np.lexsort((starts, doc_ids))
        order = order[(doc_ids > block["source_doc_id"].to_numpy()[path_idx])[order]]
        doc_ids, starts = doc_ids[order], starts[order]
        stops = starts + block["n_words"].to_numpy()[path_idx[order]]
        bounds = np.append(
            run_starts(doc_ids, np.cumsum(starts > np.roll(stops, 1))), len(doc_ids)
        )
        doc_ids = doc_ids[bounds[:-1]]
        spans = np.column_stack([starts[bounds[:-1]], stops[bounds[1:] - 1]])
        bounds = np.append(run_starts(doc_ids), len(doc_ids))
        return output.table(
            doc_ids[bounds[:-1]], pa.ListArray.from_arrays(2 * bounds, spans.ravel())
        )

    return occurrences.groupBy("block").applyInArrow(merge_spans, output.schema)


def _with_deduplicated_text(
    docs: DataFrame, window: int, config: FingerprintConfig
) -> DataFrame:
    """Return ``doc_id``, the input row as ``doc``, and the remaining text and counts as ``cut``."""
    docs = deduplicate_by_id(docs)
    spans_df = _covered_spans(_path_occurrences(select_texts(docs), window, config))
    output = OutputSchema("text binary, n_words long, n_removed long")

    def remove_spans_batch(texts, span_lists):
        enable_buffer_reuse()
        rows = [
            _remove_spans(text.as_py(), spans.values)
            for text, spans in zip(texts, span_lists)
        ]
        return output.batch(*zip(*rows)).to_struct_array()

    deduplicated = F.arrow_udf(remove_spans_batch, output.schema)(
        F.col("doc.text").cast("binary"), "spans"
    )
    return (
        docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("doc"))
        .join(spans_df, "doc_id", "left")
        .withColumn(
            "cut",
            deduplicated.cast("struct<text: string, n_words: long, n_removed: long>"),
        )
    )


def _remove_spans(
    text: bytes | None, spans: pa.Array | None
) -> tuple[bytes | None, int, int]:
    in_word = np.frombuffer((b" " + (text or b"")).translate(_IS_WORD_BYTE), bool)
    word_starts = np.flatnonzero(in_word[1:] > in_word[:-1])
    if spans is None:
        return text, len(word_starts), 0
    span_bounds = spans.to_numpy()
    byte_bounds = [
        word_starts[0],
        *np.append(word_starts, len(text))[span_bounds].tolist(),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:stop] for start, stop in zip(byte_bounds[::2], byte_bounds[1::2])
    )
    return (
        remaining_text.rstrip(),
        len(word_starts),
        int((span_bounds[1::2] - span_bounds[::2]).sum()),
    )
