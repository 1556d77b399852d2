"""Exact item-partner co-occurrence metrics that avoid join explosion on wide groups.

Both operators take distinct (group, item) and (group, partner) rows. Narrow groups are joined
directly, as their fan-out is bounded by a small factor. Wide groups never are: items with the same
set of wide groups form an *equivalence class*, as do partners, and only the classes are joined.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studydock.operators.frames import union_with_label, union
from studydock.sources.scratch import Scratch, materialize

# A group is wide if joining its two sides produces more than this many pairs per input row.
PAIRS_PER_ROW = 16

# Target number of class pairs per salt bucket, for groups that are still wide at the class level.
PAIRS_PER_SALT = 1_000_000


@dataclass(frozen=True)
class _EquivalenceClasses:
    """Rows (item, item_class), (partner, partner_class) and (item_class, partner_class, shared)."""

    items: DataFrame
    partners: DataFrame
    meetings: DataFrame

    def with_shared(self, pairs: DataFrame) -> DataFrame:
        """Add `shared`, the number of wide groups that each (item, partner) pair has in common."""
        with_classes = pairs.join(self.items, "item", "left").join(
            self.partners, "partner", "left"
        )
        with_overlaps = with_classes.join(
            self.meetings, ["item_class", "partner_class"], "left"
        )
        return with_overlaps.fillna(0, ["shared"])


def get_top_partners(items: DataFrame, partners: DataFrame, limit: int) -> DataFrame:
    """Get each item's top partners by shared group count, breaking ties by ascending partner.

    Returns (item, place, partner, groups), where `place` is the rank.
    """
    with Scratch(items.sparkSession) as scratch:
        pairs, classes = _split(items, partners, scratch)
        if classes:
            # Partners in one class share the same wide groups with any item. Without a shared
            # narrow group, only the first `limit` partners of the best classes can make the top N.
            top_members = _top_n_per_group(
                classes.partners, "partner_class", ["partner"], limit
            )
            overlaps = classes.meetings.join(
                scratch.materialize(top_members), "partner_class"
            )
            best = _top_n_per_group(
                overlaps, "item_class", [F.desc("shared"), "partner"], limit
            )
            candidates = classes.items.join(scratch.materialize(best), "item_class")
            pairs = pairs.unionByName(
                candidates.select("item", "partner"), allowMissingColumns=True
            )
        counts = pairs.groupBy("item", "partner").agg(F.count("group").alias("groups"))
        if classes:
            counts = classes.with_shared(counts).withColumn(
                "groups", F.expr("groups + shared")
            )
        ranked = _top_n_per_group(counts, "item", [F.desc("groups"), "partner"], limit)
        return materialize(ranked.select("item", "place", "partner", "groups"))


def count_partners(
    items: DataFrame, partners: DataFrame, extra_pairs: DataFrame | None = None
) -> DataFrame:
    """Count distinct partners across groups as (item, partners), omitting items with none.

    `extra_pairs` adds (item, partner) rows that need no shared group; duplicates are allowed.
    """
    with Scratch(items.sparkSession) as scratch:
        pairs, classes = _split(items, partners, scratch)
        if extra_pairs is not None:
            pairs = pairs.unionByName(extra_pairs, allowMissingColumns=True)
        counts = (
            pairs.select("item", "partner").distinct().withColumn("count", F.lit(1))
        )
        if classes:
            class_sizes = scratch.materialize(
                classes.partners.groupBy("partner_class").count()
            )
            overlaps = classes.meetings.join(class_sizes, "partner_class").groupBy(
                "item_class"
            )
            wide_counts = scratch.materialize(
                overlaps.agg(F.sum("count").alias("count"))
            )
            # Subtracting double-counted pairs lets rows without a class skip the joins.
            counts = scratch.materialize(counts)
            corrections = (
                classes.with_shared(counts)
                .filter("shared > 0")
                .withColumn("count", F.lit(-1))
            )
            parts = (counts, classes.items.join(wide_counts, "item_class"), corrections)
            counts = union(part.select("item", "count") for part in parts)
        return materialize(counts.groupBy("item").agg(F.sum("count").alias("partners")))


def find_wide_groups(
    items: DataFrame, partners: DataFrame, tolerance: int = 1
) -> DataFrame:
    """Return the wide groups and their `pairs` counts; `tolerance` scales the threshold."""
    sides = union_with_label(
        "side", {"item": items.select("group"), "partner": partners.select("group")}
    )
    is_item = F.col("side") == "item"
    pair_count = (F.count_if(is_item).cast("double") * F.count_if(~is_item)).alias(
        "pairs"
    )
    sizes = sides.groupBy("group").agg(pair_count, F.count("*").alias("rows"))
    return sizes.filter(
        F.col("pairs") > tolerance * PAIRS_PER_ROW * F.col("rows")
    ).drop("rows")


def _split(
    items: DataFrame, partners: DataFrame, scratch: Scratch
) -> tuple[DataFrame, _EquivalenceClasses | None]:
    """Return joined pairs for narrow groups, and equivalence classes for wide groups if any."""
    wide_groups = scratch.materialize(find_wide_groups(items, partners))
    if wide_groups.isEmpty():
        return _pairs(items, partners, ["group"]), None
    items, partners = scratch.materialize(items), scratch.materialize(partners)
    narrow_dfs = (
        df.join(wide_groups, "group", "left_anti") for df in (items, partners)
    )
    item_classes, item_groups = _build_equivalence_classes(
        items.join(wide_groups, "group", "left_semi"), "item", scratch
    )
    partner_classes, partner_groups = _build_equivalence_classes(
        partners.join(wide_groups, "group", "left_semi"), "partner", scratch
    )
    overlaps = scratch.materialize(
        _find_overlapping_classes(item_groups, partner_groups, scratch)
    )
    return _pairs(*narrow_dfs, ["group"]), _EquivalenceClasses(
        item_classes, partner_classes, overlaps
    )


def _build_equivalence_classes(
    df: DataFrame, name: str, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return each member's class (a 128-bit hash of its group set) and each class's groups."""
    class_hash = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "group")).alias(seed) for seed in "ab")
    )
    members = scratch.materialize(
        df.groupBy(name).agg(class_hash.alias(f"{name}_class"))
    )
    groups = df.join(members, name).select("group", f"{name}_class").distinct()
    return members, scratch.materialize(groups)


def _find_overlapping_classes(
    items: DataFrame, partners: DataFrame, scratch: Scratch
) -> DataFrame:
    """Count shared groups per class pair, salting both join sides for skewed groups."""
    skewed_groups = scratch.materialize(find_wide_groups(items, partners))
    num_salts = F.coalesce(F.ceil(F.sqrt(F.col("pairs") / PAIRS_PER_SALT)), F.lit(1))

    def add_salts(classes: DataFrame, side: str, other_side: str) -> DataFrame:
        with_sizes = classes.join(skewed_groups, "group", "left")
        salted = with_sizes.withColumn(
            f"{side}_salt", F.pmod(F.xxhash64(f"{side}_class"), num_salts)
        )
        return salted.withColumn(
            f"{other_side}_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )

    join_key = ["group", "item_salt", "partner_salt"]
    joined = _pairs(
        add_salts(items, "item", "partner"),
        add_salts(partners, "partner", "item"),
        join_key,
    )
    return joined.groupBy("item_class", "partner_class").agg(
        F.count("*").alias("shared")
    )


def _pairs(items: DataFrame, partners: DataFrame, key: list[str]) -> DataFrame:
    """Join items to partners. This is the only join here that risks row explosion."""
    return items.join(partners, key)


def _top_n_per_group(
    df: DataFrame, group_col: str, order: list[Column | str], limit: int
) -> DataFrame:
    """Return each group's top rows, ranked in `place`. Spark trims groups before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= limit)
