"""Apply URL allowlist and blocklist rules at any scale, using only built-in Spark functions.

A rule is a canonical URL: a lowercase host and a path prefix. A URL can only match the few combinations of
its host suffixes and path prefixes, so matching is a lookup of those candidates. They are prefiltered with a
blocked Bloom filter of the rules (Putze et al., 2007), which is small enough to broadcast to every executor.
Only candidates that pass are shuffled, for a hash join against the rules that removes false positives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.words import lower_ascii
from tradelake.operators.joins import find_hot_keys, lookup, salted_join
from tradelake.operators.lineage import materialize
from tradelake.operators.naming import unique_column_name

ALLOW, BLOCK = "allow", "block"
# Each Bloom filter block is one 64-bit word. These settings give a false positive rate of about 0.5%.
RULES_PER_BLOCK = 4
BITS_PER_RULE = 5
# Caps the broadcast at two million blocks of two integers each. More rules raise the false positive rate.
MAX_BLOOM_BLOCKS = 2**21


def parse_url_parts(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host (from the first ``://`` up to ``/``, ``?`` or ``#``) and the path after it.

    Both are empty if the URL is null or does not contain ``://``.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return lower_ascii(host), path


def _bloom_block_index(rule: Column, num_blocks: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(rule), 6 * BITS_PER_RULE) % num_blocks


def _bloom_bit_mask(rule: Column) -> Column:
    positions = (
        F.shiftright(F.xxhash64(rule), 6 * i).bitwiseAND(63)
        for i in range(BITS_PER_RULE)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))
        for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def bloom_filter_candidates(
    candidates: DataFrame, rules: DataFrame, num_blocks: int
) -> DataFrame:
    """Return candidates whose ``rule`` passes a Bloom filter of ``num_blocks`` blocks built from ``rules``."""
    rule = F.col("rule")
    bloom_filter = rules.groupBy(
        _bloom_block_index(rule, num_blocks).alias("block")
    ).agg(F.bit_or(_bloom_bit_mask(rule)).alias("bits"))
    probes = candidates.withColumns(
        {"block": _bloom_block_index(rule, num_blocks), "wanted": _bloom_bit_mask(rule)}
    )
    probable_matches = probes.join(
        F.broadcast(materialize(bloom_filter)), "block"
    ).filter("bits & wanted = wanted")
    return probable_matches.select(candidates.columns)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return one row per valid ``rule``, with its ``verdict``, host label count (``labels``) and ``path_length``."""
    host = lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    verdict = F.coalesce("verdict", F.lit(BLOCK))
    invalid_verdict_error = F.raise_error(
        F.concat(F.lit("a rule must allow or block, not "), verdict)
    )
    rules = rules.filter(host.rlike(r"^[^/]+\z") & path.rlike(r"^(/|\z)")).select(
        F.concat(host, path).alias("rule"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        F.when(verdict.isin(ALLOW, BLOCK), verdict)
        .otherwise(invalid_verdict_error)
        .alias("verdict"),
    )
    return materialize(
        rules.groupBy("rule", "labels", "path_length").agg(
            F.max("verdict").alias("verdict")
        )
    )


def _generate_candidate_rules(
    urls: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode each ``host`` and ``path`` into one candidate ``rule`` per applicable label count and path length."""
    num_labels = F.col("labels")
    host = F.col("host")
    path = F.col("path")
    suffixes = urls.withColumn(
        "labels", F.explode(F.lit(label_counts).cast("array<int>"))
    )
    suffixes = suffixes.filter(
        num_labels <= F.length(host) - F.length(F.replace(host, F.lit("."))) + 1
    )
    prefixes = suffixes.withColumn(
        "path_length", F.explode(F.lit(path_lengths).cast("array<int>"))
    )
    rule = F.concat(
        F.call_function("substring_index", host, F.lit("."), -num_labels),
        F.left(path, F.col("path_length")),
    )
    return prefixes.filter(F.col("path_length") <= F.length(path)).select(
        host, path, rule.alias("rule")
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url_col: str = "url",
    most_blocks: int = MAX_BLOOM_BLOCKS,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` (null if none) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``) columns. A rule matches its host and
    all subdomains when its path is a prefix of the URL's path. The longest match wins; ties go to a blocking
    rule, then to the more specific host. Unmatched URLs get the ``default`` verdict, as do null and
    unparseable URLs, whose host and path are empty. Duplicate pages are preserved and each gets a verdict.

    In a rule, a null path is treated as empty and a null verdict as ``block``. Rules with no host, or with a
    non-empty path that lacks a leading slash, are ignored. A rule listed with both verdicts resolves to ``block``.
    """
    normalized_rules = _normalize_rules(rules)
    rule_stats = normalized_rules.agg(
        F.count("*"), F.collect_set("labels"), F.collect_set("path_length")
    )
    num_rules, label_counts, path_lengths = rule_stats.first()
    host, path = parse_url_parts(F.col(url_col))
    # Truncate to the longest rule path, so URLs with the same host and path prefix share one verdict.
    path_prefix = F.substring(path, 1, max(path_lengths, default=0))

    candidates = _generate_candidate_rules(
        pages.select(host.alias("host"), path_prefix.alias("path")),
        label_counts,
        path_lengths,
    )
    probable_matches = bloom_filter_candidates(
        candidates, normalized_rules, min(num_rules // RULES_PER_BLOCK + 1, most_blocks)
    )
    matches = salted_join(
        probable_matches,
        normalized_rules,
        ["rule"],
        "inner",
        find_hot_keys(probable_matches, ["rule"]),
        "shuffle_hash",
    )

    best_match = F.max(F.struct(F.length("rule"), "verdict", "labels", "rule"))
    prefix_col = unique_column_name("path_start", pages)
    verdicts = (
        matches.groupBy("host", "path")
        .agg(best_match["rule"], best_match["verdict"])
        .toDF("host", prefix_col, "rule", "verdict")
    )
    pages = pages.withColumns(
        {"host": host, "path": path, prefix_col: path_prefix}
    ).drop("rule", "verdict")
    pages_with_verdicts = lookup(pages, verdicts, ["host", prefix_col], "left").drop(
        prefix_col
    )
    return pages_with_verdicts.withColumn(
        "verdict", F.coalesce("verdict", F.lit(default))
    )
