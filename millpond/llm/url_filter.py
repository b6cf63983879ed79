"""URL allowlists and blocklists, matched on hashed host-suffix and path-prefix expressions without Python UDFs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.llm.frames import ascii_lower, stored

ALLOW, BLOCK = "allow", "block"
# Capping the rule length bounds the lookup expressions generated per URL, regardless of the URL's length.
MAX_RULE_CHARS = 2048
HASH_PREFIX_BYTES = 4

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of (verdict, host, path) rules. Read large lists from a table instead."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1, numPartitions=1).select(
        F.inline(
            rows.cast("array<struct<verdict: string, host: string, path: string>>")
        )
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Match each row's `url` against the rules and add host, path, rule and verdict columns.

    A rule (verdict, host, path) matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence; ties go to block rules, then to the longer host. If no rule matches, rule is null
    and the verdict is `default`.

    The host spans from the first "://" to the next "/", "?" or "#" and is ASCII-lowercased. The path continues up to a
    "?" or "#". Both are empty if the URL is null or has no "://". All rows are kept, including duplicates, and existing
    columns with the four output names are overwritten. Rules without a host or verdict are ignored, and a null rule
    path is treated as empty. URLs can be any length, and empty input produces an empty result.
    """
    rules = stored(_hash_rules(rules))
    label_counts, path_lengths = _collect_rule_lengths(rules)
    url = F.coalesce("url", F.lit(""))
    parsed = pages.withColumns(
        {
            "host": ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
        }
    )

    # Classify each (host, path) once. Keep the full expression to verify hash-prefix matches against the full digest.
    unique_urls = parsed.select("host", "path").distinct()
    expressions = unique_urls.select(
        "host", "path", F.explode(_host_suffixes(label_counts)).alias("suffix")
    ).select("*", F.explode(_path_prefixes(path_lengths)).alias("prefix"))
    digest = _digest(F.col("suffix"), F.col("prefix"))
    candidates = expressions.withColumn("hash_prefix", _hash_prefix(digest)).join(
        rules, "hash_prefix"
    )
    best_matches = (
        candidates.filter(digest == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max("precedence").alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
    classified = parsed.drop("rule", "verdict").join(
        stored(best_matches), ["host", "path"], "left"
    )
    return classified.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _digest(host: Column, path: Column) -> Column:
    # "#" cannot appear in a host or path, so it is an unambiguous delimiter.
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _hash_prefix(digest: Column) -> Column:
    return F.substring(digest, 1, HASH_PREFIX_BYTES)


def _hash_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule = F.concat(host, path)
    precedence = F.struct(
        F.length(rule).alias("length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.length(host).alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    complete_rules = rules.filter((F.col("host") != "") & F.col("verdict").isNotNull())
    return complete_rules.select(
        _hash_prefix(_digest(host, path)).alias("hash_prefix"),
        _digest(host, path).alias("digest"),
        precedence.alias("precedence"),
        F.size(F.split(host, r"\.")).alias("label_count"),
        F.length(path).alias("path_length"),
    ).distinct()


def _collect_rule_lengths(rules: DataFrame) -> tuple[list[int], list[int]]:
    """Validate the rules and collect their distinct host label counts and path lengths. No other lengths can match."""
    is_valid = (F.col("precedence.length") <= MAX_RULE_CHARS) & F.col(
        "precedence.verdict"
    ).isin(ALLOW, BLOCK)
    label_counts, path_lengths, num_invalid = rules.agg(
        F.collect_set(F.when(is_valid, F.col("label_count"))),
        F.collect_set(F.when(is_valid, F.col("path_length"))),
        F.count_if(~is_valid),
    ).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} rules have over {MAX_RULE_CHARS} characters or neither {ALLOW} nor {BLOCK}"
        )
    return sorted(label_counts), sorted(path_lengths)


def _filter_at_most(numbers: list[int], limit: Column) -> Column:
    return F.filter(F.lit(numbers).cast("array<int>"), lambda number: number <= limit)


def _host_suffixes(label_counts: list[int]) -> Column:
    counts = _filter_at_most(label_counts, F.regexp_count("host", F.lit(r"\.")) + 1)
    return F.transform(
        counts,
        lambda count: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -count
        ),
    )


def _path_prefixes(path_lengths: list[int]) -> Column:
    return F.transform(
        _filter_at_most(path_lengths, F.length("path")),
        lambda length: F.left("path", length),
    )
