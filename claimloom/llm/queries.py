"""Corpus operators with production settings, each exposed as ``query(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings``
and ``pages``. The classifiers train on a subset of the labels and flag the remaining rows as
``held_out`` for unbiased evaluation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.decontamination import contamination_report
from claimloom.llm.language import fit_language_model, identify_languages
from claimloom.llm.minhash import SimilarityConfig
from claimloom.llm.near_duplicates import near_duplicate_groups
from claimloom.llm.packing import pack
from claimloom.llm.quality import score_quality
from claimloom.llm.search import quantize, top_inner_products
from claimloom.llm.substrings import remove_repeats
from claimloom.llm.tokens import token_pieces
from claimloom.llm.toxicity import fit_toxicity_model, score_toxicity
from claimloom.llm.urls import classify_urls
from claimloom.session import create_literal_df

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER = "word_bpe_49k.json"

# Crawl policy rules as (host, path, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return token_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def _fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _marked(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select(
        "doc_id", held_out.alias("held_out"), *scored.drop("doc_id").columns
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(3) == 1
    return _marked(
        identify_languages(docs, fit_language_model(docs.filter(~held_out))), held_out
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates using a Jaccard threshold of 0.85 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(5) == 0
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _marked(score_toxicity(docs, model), held_out)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's sequence id and offset, with a checksum of its tokens."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"))
    piece_checksums = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return pack(piece_checksums, SEQUENCE_TOKENS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for each vector with an id divisible by 50."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist: DataFrame | None = None
) -> DataFrame:
    """Apply the crawl policy to each page, falling back to ``blocklist`` if no rule matches."""
    pages = read_table(spark, data_dir, "pages")
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(
        pages, rules, pages.limit(0) if blocklist is None else blocklist
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(3) == 1
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return _marked(score_quality(docs, labels), held_out)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with at most 20% of its words edited."""
    docs = read_table(spark, data_dir, "documents")
    return contamination_report(docs, read_table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as 13-word repeats and hash the remaining text."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"), window=13)
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\t-\r ]{2,}|[\t-\r]", " "
    )
    text_hash = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", text_hash)
