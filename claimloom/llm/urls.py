"""Allow or block web pages using site rules and a blocklist of exact URLs.

Each URL is expanded into lookup expressions: its canonical form, and its host or a parent domain
followed by a path prefix. A blocked Bloom filter built from the blocklist and rules discards nearly
all of them map-side. Only pages with a candidate match go through an exact hash join, which removes
false positives. The blocklist can therefore be arbitrarily large, and most pages are never
shuffled.

The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, and is ASCII-lowercased.
The path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.arrays import sizes_to_offsets
from claimloom.llm.bloom import build_bloom_filter
from claimloom.llm.tasks import share
from claimloom.operators.joins import lookup_join
from claimloom.sources.scratch import materialize

# Suffix for blocklist entries. It cannot occur in a host or path, so no site rule contains it.
_EXACT_MATCH_MARKER = "#"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# URL components that do not identify the page: user info, default ports and tracking parameters.
_HOST_STRIP_PATTERN = r"^.*@|\.?(:80|:443)?\z"
_IGNORED_PARAMETER_PATTERN = r"^(utm_|(gclid|fbclid)=|\z)"


def canonical_url() -> Column:
    """Return the canonical form of the ``url`` column, or null if it has no host.

    Drops the scheme, fragment, user info, default port and tracking parameters, and sorts the query.
    """
    host, path, query = _parse_url_parts()
    query_params = F.filter(
        F.split(query, "&"),
        lambda parameter: ~parameter.rlike(_IGNORED_PARAMETER_PATTERN),
    )
    return F.concat(
        F.nullif(F.regexp_replace(host, _HOST_STRIP_PATTERN, ""), F.lit("")),
        F.coalesce(F.nullif(path, F.lit("")), F.lit("/")),
        F.lit("?"),
        F.array_join(F.array_sort(query_params), "&"),
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` for each page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``) columns. A rule matches
    its host and all subdomains when its path is a prefix of the URL's path. The longest match takes
    precedence, and ties resolve to ``block``. With no match, ``rule`` is null and the page is
    blocked only if it is ``listed``, meaning a ``url`` in ``blocklist`` has the same canonical form.

    Rules with no host or an invalid verdict are ignored, and a null path is treated as empty. Null
    and duplicate ids are passed through. Only the Bloom filter, capped at ``filter_bytes``, is
    broadcast.
    """
    entries = materialize(_build_rule_entries(rules, blocklist), "url-list")
    bloom_filter = build_bloom_filter(entries.select(F.xxhash64("rule")), filter_bytes)
    broadcast_filter = share(pages.sparkSession, bloom_filter)

    def probe_bloom_filter(keys):
        is_candidate = broadcast_filter.value.may_hold(np.asarray(keys.flatten()))
        return pa.ListArray.from_arrays(
            sizes_to_offsets(pc.list_value_length(keys).to_numpy()), is_candidate
        )

    keys = F.transform("expressions", lambda expression: F.xxhash64(expression))
    probed = materialize(
        pages.select("page_id", "url", *_parse_url_parts()[:2])
        .withColumn("expressions", _build_lookup_expressions(entries))
        .withColumn("passed", F.arrow_udf(probe_bloom_filter, "array<boolean>")(keys))
        .selectExpr(
            "page_id",
            "host",
            "path",
            "filter(expressions, (_, i) -> passed[i]) AS hits",
        ),
        "url-hits",
    )
    candidates = probed.filter("size(hits) > 0")
    is_listed = F.col("rule").endswith(_EXACT_MATCH_MARKER)
    longest_match = F.max(
        F.when(~is_listed, F.struct(F.length("rule"), "verdict", "rule"))
    )
    matches = (
        candidates.select("hits")
        .distinct()
        .withColumn("rule", F.explode("hits"))
        .join(entries.hint("shuffle_hash"), "rule")
        .groupBy("hits")
        .agg(longest_match.alias("best"), F.bool_or(is_listed).alias("listed"))
    )
    return (
        lookup_join(candidates, matches, ["hits"])
        .unionByName(probed.filter("size(hits) = 0"), allowMissingColumns=True)
        .fillna({"listed": False})
        .withColumn(
            "verdict", F.expr("coalesce(best.verdict, IF(listed, 'block', 'allow'))")
        )
        .select("page_id", "host", "path", "best.rule", "verdict", "listed")
    )


def _build_rule_entries(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Combine site rules and the blocklist into one row per ``rule``, with its ``verdict``."""
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.filter("host != '' AND verdict IN ('allow', 'block')")
    site_entries = valid_rules.filter(path.rlike(r"^(/[^?#]*)?\z")).select(
        F.concat(_ascii_lower(F.col("host")), path).alias("rule"), "verdict"
    )
    url_entries = blocklist.select(
        F.concat(canonical_url(), F.lit(_EXACT_MATCH_MARKER)), F.lit("block")
    )
    return (
        site_entries.union(url_entries)
        .dropna()
        .groupBy("rule")
        .agg(F.max("verdict").alias("verdict"))
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_url_parts() -> tuple[Column, Column, Column]:
    url = F.coalesce("url", F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return _ascii_lower(host).alias("host"), path.alias("path"), query


def _build_lookup_expressions(entries: DataFrame) -> Column:
    """Build a URL's lookup expressions, limited to domain depths and path lengths used by rules."""
    rule_sizes = entries.filter(
        ~F.col("rule").endswith(_EXACT_MATCH_MARKER)
    ).selectExpr(
        "size(split(substring_index(rule, '/', 1), '[.]')) AS labels",
        "length(rule) - length(substring_index(rule, '/', 1)) AS length",
    )
    label_counts_sql, path_lengths_sql = (
        f"CAST(array({', '.join(map(str, sorted(sizes)))}) AS array<int>)"
        for sizes in rule_sizes.agg(
            F.collect_set("labels"), F.collect_set("length")
        ).first()
    )
    domains_sql = f"array_distinct(transform({label_counts_sql}, n -> substring_index(host, '.', -n)))"
    domain_paths_sql = f"transform(filter({path_lengths_sql}, n -> n <= length(path)), n -> domain || left(path, n))"
    prefixes = F.expr(
        f"flatten(transform({domains_sql}, domain -> {domain_paths_sql}))"
    )
    return F.array_append(
        prefixes, F.concat_ws("", canonical_url(), F.lit(_EXACT_MATCH_MARKER))
    )
