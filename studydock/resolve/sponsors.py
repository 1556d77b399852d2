"""Resolve spelling variants of an organisation's name to a canonical name.

Names that differ only in case, accents, punctuation, spacing or legal form are one organisation.
A rare name is also merged into a much more frequent name of the same class if they differ by one
typo. Similar names with comparable frequencies stay separate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studydock.functions.text import is_fuzzy_match, normalize_text, strip
from studydock.resolve.forms import with_shared_forms
from studydock.sources.scratch import Scratch, materialize

# Legal suffixes as they appear after punctuation is replaced with spaces.
LEGAL_FORMS = (
    "ab",
    "ag",
    "b v",
    "bv",
    "co",
    "corp",
    "corporation",
    "gmbh",
    "inc",
    "incorporated",
    "limited",
    "llc",
    "ltd",
    "n v",
    "nv",
    "plc",
    "pty",
    "s a",
    "s p a",
    "sa",
)

# A name is treated as a typo only if its correction has at least this many times as many studies.
MIN_FREQUENCY_RATIO = 20


def name_key(name: Column) -> Column:
    """Normalize a name into a match key; punctuation-only names are just trimmed."""
    normalized = normalize_text(F.replace(name, F.lit("&"), F.lit(" and ")))
    base_name = F.regexp_replace(
        normalized, rf"\Athe |(?: (?:{'|'.join(LEGAL_FORMS)})){{1,3}}\z", ""
    )
    return F.when(base_name != "", F.replace(base_name, F.lit(" "))).otherwise(
        strip(name)
    )


def get_stored_mentions(studies: DataFrame, sponsors: DataFrame) -> DataFrame:
    """Return (nct_id, name, class) for all lead sponsors and collaborators in the store."""
    leads = studies.selectExpr(
        "nct_id", "lead_sponsor_name AS name", "lead_sponsor_class AS class"
    )
    return leads.unionByName(sponsors.select(*leads.columns))


def resolve(mentions: DataFrame, min_ratio: int = MIN_FREQUENCY_RATIO) -> DataFrame:
    """Map each distinct name in `mentions` (nct_id, name, class) to its canonical name.

    canonical_name is the organisation's most frequent spelling, and `studies` counts the distinct
    studies under the name. `match` is 'canonical', 'spelling' or 'slip' (a typo). Only the ratios
    between counts matter, so the mapping is stable when all counts grow proportionally.
    """
    known_class = F.nullif("class", F.lit("UNKNOWN"))
    name = F.col("name")
    # Break ties by preferring mixed case over uppercase, then the shorter spelling.
    rank = F.struct(-F.col("studies"), name == F.upper(name), F.length(name), name)
    match_type = (
        F.when(F.col("meant").isNotNull(), "slip")
        .when(name == F.col("spelling"), "canonical")
        .otherwise("spelling")
    )
    with Scratch(mentions.sparkSession) as scratch:
        names = scratch.materialize(
            mentions.filter(name.isNotNull())
            .groupBy("name")
            .agg(
                F.count_distinct("nct_id").alias("studies"),
                F.min(known_class).alias("class"),
            )
            .withColumn("key", name_key(name))
        )
        keys = scratch.materialize(
            names.groupBy("key").agg(
                F.min_by("name", rank).alias("spelling"),
                F.min_by("class", rank).alias("class"),
                F.sum("studies").alias("weight"),
            )
        )
        # Names are far larger in memory than on disk, so use sort-merge joins, not broadcasts.
        corrections = _find_typo_corrections(keys, min_ratio, scratch).hint("merge")
        resolved = (
            keys.select("key", "spelling")
            .join(corrections, "key", "left")
            .hint("merge")
        )
        canonical = F.coalesce("meant", "spelling").alias("canonical_name")
        joined = names.join(resolved, "key")
        return materialize(
            joined.select("name", canonical, match_type.alias("match"), "studies")
        )


def with_canonical_names(df: DataFrame, column: str, resolved: DataFrame) -> DataFrame:
    """Replace the names in `column` with their canonical names."""
    mapping = materialize(
        resolved.filter("name != canonical_name").select("name", "canonical_name")
    )
    # Shuffle the mapping since it grows with the number of names; AQE splits skewed partitions.
    joined = df.join(
        mapping.withColumnRenamed("name", column).hint("merge"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("canonical_name", column)).select(
        *df.columns
    )


def _find_typo_corrections(
    keys: DataFrame, min_ratio: int, scratch: Scratch
) -> DataFrame:
    """Return the keys identified as typos, with the corrected spelling in `meant`.

    Two keys that differ by one typo become equal after deleting at most one character from each.
    A key is compared only with the most frequent key in each such block, avoiding an all-pairs
    comparison.
    """
    candidate = F.when(
        F.col("weight") >= min_ratio, F.struct("weight", "spelling", "key")
    )
    most_frequent = F.max(candidate).over(Window.partitionBy("form"))
    meets_min_ratio = F.col("leader.weight") >= min_ratio * F.col("weight")
    matches = scratch.materialize(
        with_shared_forms(keys, "class", "key")
        .withColumn("leader", most_frequent)
        .filter(meets_min_ratio & is_fuzzy_match(F.col("key"), F.col("leader.key")))
        .select("key", "leader")
    )
    # Exclude targets that are themselves typos, so corrections do not chain.
    typo_keys = matches.select(F.col("key").alias("slip")).hint("merge")
    valid_matches = matches.join(
        typo_keys, F.col("leader.key") == F.col("slip"), "left_anti"
    )
    return valid_matches.groupBy("key").agg(F.max("leader")["spelling"].alias("meant"))
