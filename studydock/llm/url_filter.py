"""Allow or block pages using host and path rules, without joining or shuffling the pages.

Each rule has a host label count and a path length. Truncating a URL to those sizes gives the lookup
key that a matching rule would have. The lookup keys of all URLs form the universe of a Bloom filter
cascade that tests membership in the rule set. A second cascade, over the rule keys, identifies the
block rules. No Python runs on the executors.
"""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.llm.bloom import BloomFilterCascade
from studydock.llm.frames import temp_column_name
from studydock.sources.scratch import materialize

# The cascades are serialized with the tasks and use under ten bytes per rule. Larger rule sets are
# partitioned, with one pass over the pages per partition.
RULES_PER_PASS = 4_000_000

# Separates the host and path in a key; neither can contain this character.
_KEY_SEPARATOR = "#"


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each page's URL, the best matching `rule`, and the `verdict`.

    The host follows the first '://' up to '/', '?', '#' or the end, with A-Z lowercased; the path
    follows up to '?', '#' or the end. A rule (verdict, host, path) matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest match takes precedence, with
    ties broken by the longer host. `rule` holds that rule's host and path. If no rule matches,
    `rule` is null and the verdict is `default`.

    A URL that is null or lacks '://' has an empty host and path and matches no rule. Rows are
    evaluated independently, and the new columns replace any with the same name. Rules without a
    host, or with a verdict other than 'allow' or 'block', are ignored. A null rule path is treated
    as empty, and 'block' takes precedence if a rule has both verdicts. The pages are read twice and
    must not change between reads.
    """
    normalized_rules = _normalize_rules(rules)
    num_rules, label_counts, path_lengths = normalized_rules.agg(
        F.count("*"), F.collect_set("labels"), F.collect_set("path_length")
    ).first()
    rows = pages.withColumns(_host_and_path(F.col("url").cast("string")))
    best_rule_col = temp_column_name()
    keys = _build_lookup_keys(sorted(label_counts), sorted(path_lengths))
    universe = rows.select(F.explode(keys).alias("key"))
    max_keys = pages.count() * len(label_counts) * len(path_lengths)

    rows = rows.withColumn(
        best_rule_col, F.when(F.lit(False), _rule_priority(F.lit(""), F.lit(False)))
    )
    num_passes = math.ceil(num_rules / RULES_PER_PASS)
    for pass_index in range(num_passes):
        pass_rules = normalized_rules.filter(
            F.pmod(F.xxhash64("key"), num_passes) == pass_index
        )
        rows = materialize(rows) if pass_index else rows
        rows = rows.withColumn(
            best_rule_col,
            F.greatest(best_rule_col, _best_rule(pass_rules, keys, universe, max_keys)),
        )

    is_blocked = F.col(best_rule_col)["blocks"]
    verdict = F.when(is_blocked, "block").when(~is_blocked, "allow").otherwise(default)
    rule = F.replace(F.col(best_rule_col)["key"], F.lit(_KEY_SEPARATOR))
    return rows.withColumns({"rule": rule, "verdict": verdict}).drop(best_rule_col)


def _host_and_path(url: Column) -> dict[str, Column]:
    pattern, url = r"://([^/?#]*)([^?#]*)", F.coalesce(url, F.lit(""))
    host, path = (F.regexp_extract(url, pattern, group) for group in (1, 2))
    return {"host": _ascii_lower(host), "path": path}


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return deduplicated valid rules with their key, label count, path length and `blocks` flag."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = host.rlike(r"\A[^/?#]+\z") & ~path.rlike("[?#]")
    return (
        rules.filter(is_valid & F.col("verdict").isin("allow", "block"))
        .groupBy(
            F.concat_ws(_KEY_SEPARATOR, host, path).alias("key"),
            F.size(F.split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
        )
        .agg(F.bool_or(F.col("verdict") == "block").alias("blocks"))
    )


def _build_lookup_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build keys from host suffixes and path prefixes, using the full value if it is too short."""

    def int_array(values: list[int]) -> Column:
        return F.lit(values).cast("array<int>")

    def build_host_keys(host: Column) -> Column:
        paths = F.transform(
            int_array(path_lengths), lambda length: F.left("path", length)
        )
        return F.transform(
            F.array_distinct(paths),
            lambda path: F.concat_ws(_KEY_SEPARATOR, host, path),
        )

    def get_host_suffix(label_count: Column) -> Column:
        return F.call_function(
            "substring_index", F.col("host"), F.lit("."), -label_count
        )

    hosts = F.array_distinct(F.transform(int_array(label_counts), get_host_suffix))
    return F.flatten(F.transform(hosts, build_host_keys))


def _best_rule(
    rules: DataFrame, keys: Column, universe: DataFrame, max_keys: int
) -> Column:
    rule_filter = BloomFilterCascade.of(rules.select("key"), universe, max_keys)
    block_filter = BloomFilterCascade.of(
        rules.filter("blocks").select("key"), rules.select("key"), rules.count()
    )
    matching_keys = F.filter(keys, rule_filter.contains)
    return F.array_max(
        F.transform(
            matching_keys, lambda key: _rule_priority(key, block_filter.contains(key))
        )
    )


def _rule_priority(key: Column, is_blocked: Column) -> Column:
    """Build a sortable struct that ranks more specific rules higher."""
    return F.struct(
        F.length(key).alias("length"),
        F.instr(key, _KEY_SEPARATOR).alias("host_length"),
        key.alias("key"),
        is_blocked.alias("blocks"),
    )
