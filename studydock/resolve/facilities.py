"""Resolve free-text study sites to distinct facilities.

Named sites are clustered transitively by strong matches: a fuzzy name match at the same
coordinates, or an exact name match at the same full address or in the same city. A missing postal
code or incorrect coordinates therefore do not split a facility, while facilities with the same name
in other locations stay separate. A cluster without coordinates is then merged into the best-ranked
facility with a fuzzy name match and no conflicting address fields.

A site with a missing or generic name is assigned to the facility at its coordinates or postal code,
if there is exactly one. Otherwise, such sites are grouped into unnamed facilities by coordinates,
postal code or city, using the first one available.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studydock.functions.text import (
    is_fuzzy_match,
    null_if_empty,
    normalize_text,
    strip,
)
from studydock.operators.frames import get_mode_by_key
from studydock.operators.graph import connected_components
from studydock.operators.proximity import is_valid_coordinate
from studydock.operators.skew import salted_join
from studydock.resolve.forms import scoped_form, with_shared_forms
from studydock.sources.scratch import Scratch, materialize

SITE_COLUMNS = ("facility", "city", "state", "country", "zip", "latitude", "longitude")

# A name containing only these words and numbers, such as 'Study Site 12', is treated as missing.
GENERIC_NAME_WORDS = (
    "center",
    "centre",
    "clinic",
    "clinical",
    "facility",
    "hospital",
    "institution",
    "investigational",
    "investigative",
    "local",
    "location",
    "number",
    "research",
    "site",
    "study",
    "trial",
    "unit",
    "unknown",
    "ward",
)

# Coordinates are compared to this many decimal places, about a hundred metres.
POINT_PRECISION = 3

# Maps spelling variants in names to their canonical form.
VARIANT_SPELLINGS = {
    "centre": "center",
    "clinics": "clinic",
    "sued": "sud",
    "saint": "st",
}

_ADDRESS_COLUMNS = ("code", "city", "country")


def resolve(locations: DataFrame) -> DataFrame:
    """Return each distinct site description with its `sites` count, facility_id and `matched_by`.

    `matched_by` is 'name', 'point' or 'postal_code' for a named facility, and 'place' for an
    unnamed one. Both it and facility_id are null if the description has no name or location.
    """
    site_counts = locations.groupBy(*SITE_COLUMNS).agg(F.count("*").alias("sites"))
    raw_site = F.struct(*SITE_COLUMNS, "sites").alias("given")
    with Scratch(locations.sparkSession) as scratch:
        variants = scratch.materialize(
            _assign_variant_ids(
                site_counts.select(
                    raw_site,
                    _normalized_name().alias("name"),
                    *_normalized_location_parts(),
                )
            )
        )
        named = _resolve_by_name(variants.filter(F.col("name").isNotNull()), scratch)
        unnamed = _resolve_by_location(variants.filter(F.col("name").isNull()), named)
        resolved = named.unionByName(unnamed).select(
            "given.*", "facility_id", "matched_by"
        )
        return materialize(resolved.select(_site_key(), "*"))


def assign(locations: DataFrame, resolved: DataFrame) -> DataFrame:
    """Add facility_id and `matched_by` to every site."""
    matches = resolved.select("description", "facility_id", "matched_by")
    sites = locations.select("*", _site_key())
    return sites.join(matches, "description", "left").drop("description")


def build_facility_register(locations: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return one row per facility with its most frequent name, address and coordinates.

    Each row includes site and study counts. Unresolved sites are counted under a null facility_id.
    """
    fields = {
        "name": F.when(F.col("matched_by") == "name", strip("facility")),
        **{field: strip(field) for field in ("city", "state", "country", "zip")},
        "point": F.when(
            _has_valid_coordinates(), F.concat_ws(" ", "latitude", "longitude")
        ),
    }
    field_values = (
        resolved.select(
            "facility_id", "sites", *(col.alias(field) for field, col in fields.items())
        )
        .unpivot(["facility_id", "sites"], None, "field", "value")
        .filter(F.col("value") != "")
    )
    attributes = (
        get_mode_by_key(field_values, ["facility_id", "field"], "value", F.col("sites"))
        .groupBy("facility_id")
        .agg(
            *(
                F.max(F.when(F.col("field") == c, F.col("value"))).alias(c)
                for c in fields
            )
        )
    )
    counts = (
        assign(locations, resolved)
        .groupBy("facility_id")
        .agg(F.count("*").alias("sites"), F.count_distinct("nct_id").alias("studies"))
    )
    coordinates = F.split("point", " ").cast("array<decimal(9,6)>")
    return counts.join(attributes, "facility_id", "left").select(
        *attributes.drop("point").columns,
        coordinates[0].alias("latitude"),
        coordinates[1].alias("longitude"),
        "sites",
        "studies",
    )


def _site_key() -> Column:
    """Hash the site description into a 128-bit join key."""
    parts = [part for name in SITE_COLUMNS for part in (F.isnull(name), F.col(name))]
    return F.array(*(F.xxhash64(F.lit(seed), *parts) for seed in range(2))).alias(
        "description"
    )


def _has_valid_coordinates() -> Column:
    return is_valid_coordinate(F.col("latitude"), F.col("longitude"))


def _normalized_name() -> Column:
    """Normalize the name's spelling and keep only letters and digits; generic names become null."""
    name = normalize_text("facility")
    for variant, canonical in VARIANT_SPELLINGS.items():
        name = F.replace(name, F.lit(variant), F.lit(canonical))
    distinctive_words = F.array_except(
        F.split(name, "[ 0-9]+"), F.lit(["", *GENERIC_NAME_WORDS])
    )
    return F.when(F.size(distinctive_words) > 0, F.replace(name, F.lit(" ")))


def _normalized_location_parts() -> list[Column]:
    """Return the normalized location columns, with null for missing values."""
    coordinates = [F.round(c, POINT_PRECISION) for c in ("latitude", "longitude")]
    # Sort the coordinates so that points with swapped latitude and longitude still match.
    point = F.concat_ws(" ", F.least(*coordinates), F.greatest(*coordinates))
    is_valid = _has_valid_coordinates() | is_valid_coordinate(
        F.col("longitude"), F.col("latitude")
    )
    return [
        F.when(is_valid, point).alias("point"),
        null_if_empty(F.replace(normalize_text("zip"), F.lit(" "))).alias("code"),
        *(
            null_if_empty(normalize_text(c)).alias(c)
            for c in ("city", "state", "country")
        ),
    ]


def _match_key(kind: str, *parts: Column | str) -> Column:
    """Concatenate `kind` and `parts` into a match key, which is null if any part is null."""
    return F.concat(F.lit(kind), *(col for part in parts for col in (F.lit("|"), part)))


def _name_match_keys() -> list[Column]:
    """Return match keys pairing the name with the coordinates, address and city.

    If all three are null, fall back to the name and any available address fields.
    """
    point_key = _match_key("point", "name", "point")
    address_key = _match_key("address", "name", "code", "city", "country")
    city_key = _match_key(
        "town", "name", "city", F.coalesce("state", F.lit("")), "country"
    )
    fallback_key = F.concat(
        F.lit("unplaced"), F.to_json(F.struct("name", *_ADDRESS_COLUMNS))
    )
    return [
        point_key,
        address_key,
        F.coalesce(
            city_key, F.when(point_key.isNull() & address_key.isNull(), fallback_key)
        ),
    ]


def _assign_variant_ids(variants: DataFrame) -> DataFrame:
    """Add a numeric `variant` ID and `hubs`, the minimum variant ID for each name match key.

    The first hub is the variant's graph `node`. Numeric IDs take far less space in the graph than
    string keys. They depend on row order, so the result must be materialized before use.
    """
    shard = F.when(F.col("name").isNull(), F.xxhash64("given")).otherwise(
        F.xxhash64("name")
    )
    hub_ids = (
        F.when(key.isNotNull(), F.min("variant").over(Window.partitionBy("shard", key)))
        for key in _name_match_keys()
    )
    return (
        variants.withColumn("shard", shard)
        .repartition("shard")
        .withColumn("variant", F.monotonically_increasing_id())
        .withColumn("hubs", F.array_distinct(F.array_compact(F.array(*hub_ids))))
        .withColumn("node", F.col("hubs")[0])
        .drop("shard")
    )


def _resolve_by_name(variants: DataFrame, scratch: Scratch) -> DataFrame:
    """Add facility_id to named variants using the connected components of the match key graph."""
    exact_edges = variants.select(
        F.col("node").alias("a"), F.explode("hubs").alias("b")
    )
    components = _find_components(
        exact_edges.union(_find_colocated_typo_edges(variants, scratch)), scratch
    )
    # Force a sort-merge join: numeric IDs compress so well that Spark would otherwise broadcast
    # a million of them, twice concurrently.
    ranks = scratch.materialize(_rank_components(variants, components.hint("merge")))
    merged_components = _find_components(
        _find_address_match_edges(variants, ranks, scratch), scratch
    )
    facilities = scratch.materialize(
        ranks.select("node", "standing.label")
        .join(merged_components.toDF("label", "component"), "label", "left")
        .select("node", F.md5(F.coalesce("component", "label")).alias("facility_id"))
    )
    return variants.join(facilities, "node").withColumn("matched_by", F.lit("name"))


def _find_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the connected `component` of each `node` in the edges (a, b), ignoring self-loops."""
    components = connected_components(edges.filter("a != b").distinct(), scratch)
    return components.select("node", "component")


def _rank_components(variants: DataFrame, components: DataFrame) -> DataFrame:
    """Return each node with `standing`, the struct used to rank its cluster.

    Clusters are compared by presence of coordinates, address completeness, site count and finally
    `label`, the cluster's minimum match key.
    """
    nodes = variants.groupBy("node").agg(
        F.bool_or(F.col("point").isNotNull()).alias("has_point"),
        F.max(F.size(F.array_compact(F.array(*_ADDRESS_COLUMNS)))).alias("parts"),
        F.sum("given.sites").alias("sites"),
        F.min(F.least(*_name_match_keys())).alias("label"),
    )
    rank = F.struct(
        F.bool_or("has_point").alias("has_point"),
        F.max("parts").alias("parts"),
        F.sum("sites").alias("sites"),
        F.min("label").alias("label"),
    )
    return (
        nodes.join(components, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("component"))
        .agg(rank.alias("standing"))
        .join(components, "component", "left")
        .select(F.coalesce("node", "component").alias("node"), "standing")
    )


def _find_colocated_typo_edges(variants: DataFrame, scratch: Scratch) -> DataFrame:
    """Return edges between names at the same coordinates that differ by one typo.

    Names link only to the most frequent name in each block, avoiding an all-pairs comparison.
    """
    spellings = scratch.materialize(
        variants.filter("point IS NOT NULL")
        .groupBy("point", "name", "node")
        .agg(F.sum("given.sites").alias("sites"))
    )
    shared_points = scratch.materialize(
        spellings.groupBy("point").count().filter("count > 1")
    )
    colocated = scratch.materialize(spellings.join(shared_points, "point", "left_semi"))
    most_frequent = F.max(F.struct("sites", "name", "node")).over(
        Window.partitionBy("point", "form")
    )
    blocks = with_shared_forms(colocated, "point", "name").withColumn(
        "leader", most_frequent
    )
    candidates = blocks.filter("node != leader.node")
    return candidates.filter(
        is_fuzzy_match(F.col("name"), F.col("leader.name"))
    ).select("node", "leader.node")


def _find_address_match_edges(
    variants: DataFrame, ranks: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return at most one edge from each cluster without coordinates to a higher-ranked cluster.

    A source site joins on all its known address fields; a target is indexed by subsets of its own.
    Exact name matches take priority over fuzzy ones. Each cluster picks only one target, so it
    cannot merge two facilities that have coordinates.
    """
    candidates = scratch.materialize(
        _find_match_candidates(
            variants, ranks.filter("NOT standing.has_point"), scratch
        )
        .join(ranks, "node")
        .select("name", *_ADDRESS_COLUMNS, "form", "asks", "standing")
    )
    # Lookups always include the postal code, or the city if there is no code.
    field_subsets = ((), ("city",), ("country",), ("city", "country"))
    address_keys = F.array(
        *(F.to_json(F.struct("code", *subset)) for subset in field_subsets)
    )
    sources = candidates.filter("asks AND NOT standing.has_point").select(
        F.element_at(address_keys, -1).alias("place"), "form", "name", "standing"
    )
    is_full_name = F.col("form") == scoped_form("area", F.xxhash64("name"))
    targets = (
        candidates.withColumns(
            {
                "area": _address_blocking_key(),
                "place": F.explode(F.array_distinct(address_keys)),
            }
        )
        .select("place", "form", is_full_name.alias("is_whole"), "name", "standing")
        .join(sources, ["place", "form"], "left_semi")
        .groupBy("place", "form", "is_whole")
        .agg(F.max(F.struct("standing", "name")).alias("host"))
    )
    match_priority = F.struct(F.col("name") == F.col("host.name"), "host.standing")
    return (
        sources.join(targets.hint("merge"), ["place", "form"])
        .filter(F.col("host.standing") > F.col("standing"))
        .filter(is_fuzzy_match(F.col("name"), F.col("host.name")))
        .groupBy(F.col("standing.label").alias("a"))
        .agg(F.max_by("host.standing.label", match_priority).alias("b"))
    )


def _address_blocking_key() -> Column:
    """Return the blocking key a source and its target must share: postal code, or else city."""
    return F.coalesce(_match_key("code", "code"), _match_key("city", "city"))


def _find_match_candidates(
    sites: DataFrame, source_nodes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return sites with each blocking key (`form`) on which they may match a `source_nodes` site.

    The keys are the source site's full-name key and any key it shares with another name in its
    area. A site without coordinates is looked up by its full address (flagged by `asks`). Every
    site is a candidate target under its full address, and under its city without the postal code.
    """
    by_address = sites.select(
        "node", "name", *_ADDRESS_COLUMNS, F.col("point").isNull().alias("asks")
    )
    without_code = {"code": F.lit(None), "asks": F.lit(False)}
    by_city = by_address.filter("code IS NOT NULL").withColumns(without_code)
    candidates = (
        by_address.union(by_city)
        .withColumn("area", _address_blocking_key())
        .filter("area IS NOT NULL")
    )
    source_names = scratch.materialize(
        candidates.filter("asks")
        .join(source_nodes, "node", "left_semi")
        .select("area", "name")
        .distinct()
    )
    areas = source_names.select("area").distinct()
    target_names = candidates.select("area", "name").join(areas, "area", "left_semi")
    spellings = scratch.materialize(
        target_names.withColumn("is_sought", F.lit(False))
        .union(source_names.withColumn("is_sought", F.lit(True)))
        .groupBy("area", "name")
        .agg(F.max("is_sought").alias("is_sought"))
    )
    shared_keys = with_shared_forms(spellings, "area", "name", F.col("is_sought")).drop(
        "is_sought"
    )
    full_name_keys = source_names.select("*", scoped_form("area", F.xxhash64("name")))
    return candidates.join(
        scratch.materialize(shared_keys.union(full_name_keys).distinct()),
        ["area", "name"],
    )


def _resolve_by_location(variants: DataFrame, named: DataFrame) -> DataFrame:
    """Add facility_id to variants with a missing or generic name, matching on location only."""
    point_key = _match_key("point", "point")
    postal_key = _match_key("postal_code", F.coalesce("city", "country"), "code")
    match_keys = F.array(point_key, postal_key)
    unambiguous_keys = (
        named.select(
            "facility_id", F.explode(F.array_compact(match_keys)).alias("anchor")
        )
        .groupBy("anchor")
        .agg(F.min("facility_id").alias("tenant"), F.max("facility_id").alias("other"))
        .filter("tenant = other")
    )
    # Coordinate matches take priority over postal code matches.
    variant_keys = variants.select(
        "variant", F.posexplode(match_keys).alias("rank", "anchor")
    )
    matches = (
        salted_join(variant_keys, unambiguous_keys, ["anchor"])
        .groupBy("variant")
        .agg(
            F.min_by("tenant", "rank").alias("tenant"),
            F.min_by("anchor", "rank").alias("anchor"),
        )
    )
    city_key = _match_key("town", "city", F.coalesce("country", F.lit("")))
    fallback_id = F.md5(F.coalesce(point_key, postal_key, city_key))
    matched_by = F.coalesce(
        F.substring_index("anchor", "|", 1), F.when(fallback_id.isNotNull(), "place")
    )
    facility_id = F.coalesce("tenant", fallback_id).alias("facility_id")
    return variants.join(matches, "variant", "left").select(
        *variants.columns, facility_id, matched_by.alias("matched_by")
    )
