"""Geographic analyses of study locations and competition for participants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydock.functions.numbers import total
from studydock.operators import proximity
from studydock.operators.overlap import count_partners, find_wide_groups
from studydock.reports.overview import study_countries
from studydock.sources.scratch import Scratch, materialize

COMPETITOR_RADIUS_KM = 50.0

# 2^14 registers per HyperLogLog sketch give a standard error of about 0.8%.
SKETCH_PRECISION = 14


def count_study_countries(studies: DataFrame, locations: DataFrame) -> DataFrame:
    """Count sites and distinct countries per study, and flag multi-country studies."""
    counts = (
        locations.groupBy("nct_id", "country")
        .count()
        .groupBy("nct_id")
        .agg(F.sum("count").alias("sites"), F.count("country").alias("num_countries"))
    )
    with_counts = studies.select("nct_id").join(counts, "nct_id", "left").fillna(0)
    return with_counts.withColumn("multicountry", F.col("num_countries") > 1)


def country_pairs(locations: DataFrame) -> DataFrame:
    """Return the shared study count and Jaccard similarity for countries with studies in common.

    Studies are first grouped by their country set, whose size is bounded by the country count.
    Pairs are generated once per distinct set, and each corresponds to a row of the result.
    """
    countries = study_countries(locations.filter(F.col("country") != ""))
    remaining_countries = F.slice("countries", F.col("at") + 2, F.size("countries"))
    pairs = (
        countries.groupBy("nct_id")
        .agg(F.sort_array(F.collect_list("country")).alias("countries"))
        .filter(F.size("countries") > 1)
        .groupBy("countries")
        .count()
        .select("*", F.posexplode("countries").alias("at", "country_a"))
        .withColumn("country_b", F.explode(remaining_countries))
        .groupBy("country_a", "country_b")
        .agg(F.sum("count").alias("studies"))
    )
    study_counts = countries.groupBy("country").count()
    with_counts = pairs.join(study_counts.toDF("country_a", "in_a"), "country_a")
    return with_counts.join(
        study_counts.toDF("country_b", "in_b"), "country_b"
    ).selectExpr(
        "country_a",
        "country_b",
        "studies",
        "studies / (in_a + in_b - studies) AS overlap",
    )


def estimate_country_reach(locations: DataFrame) -> DataFrame:
    """Count sites exactly and estimate distinct studies and facility names per country.

    The row with a null country is the global total. It merges the per-country sketches, which
    avoids a second pass and counts each study once.
    """
    # Hash facility names because the sketch would ignore empty strings.
    facility_hash = F.when(F.col("facility").isNotNull(), F.xxhash64("facility"))
    by_country = (
        locations.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.count("*").alias("sites"),
            F.hll_sketch_agg(F.xxhash64("nct_id"), SKETCH_PRECISION).alias("studies"),
            F.hll_sketch_agg(facility_hash, SKETCH_PRECISION).alias("facilities"),
        )
    )
    sketch_cols = ("studies", "facilities")
    global_totals = by_country.agg(
        total("sites").alias("sites"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_cols)
    )
    return by_country.unionByName(global_totals, allowMissingColumns=True).withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_cols}
    )


def find_nearby_competitors(
    studies: DataFrame,
    conditions: DataFrame,
    locations: DataFrame,
    radius_km: float = COMPETITOR_RADIUS_KM,
) -> DataFrame:
    """Return each not-yet-recruiting study's competitor count and the distance to the nearest.

    A competitor is recruiting, shares a condition name and has a site within `radius_km` of one of
    the study's sites. Sites without valid coordinates are ignored.
    """
    status = F.col("overall_status")
    open_studies = studies.filter(
        status.isin("NOT_YET_RECRUITING", "RECRUITING")
    ).select("nct_id", (status == "RECRUITING").alias("recruiting"))
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    points = (
        locations.filter(proximity.is_valid_coordinate(latitude, longitude))
        .join(open_studies, "nct_id")
        .select(
            "nct_id",
            "recruiting",
            proximity.to_cartesian(latitude, longitude).alias("point"),
        )
        .distinct()
    )
    study_conditions = conditions.join(open_studies, "nct_id").distinct()
    with Scratch(studies.sparkSession) as scratch:
        points = scratch.materialize(points)
        groups = _build_competitor_groups(
            scratch.materialize(study_conditions), points, scratch
        )
        group_points = scratch.materialize(points.join(groups, "nct_id"))
        upcoming = group_points.filter("NOT recruiting")
        recruiting = group_points.filter("recruiting")
        competitor_counts = _count_competitors(upcoming, recruiting, radius_km, scratch)
        upcoming_ids = open_studies.filter("NOT recruiting").select("nct_id")
        return materialize(
            upcoming_ids.join(competitor_counts, "nct_id", "left").fillna(0, ["rivals"])
        )


def _build_competitor_groups(
    conditions: DataFrame, points: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return (nct_id, group) rows that group upcoming and recruiting studies sharing a condition.

    The group is normally the condition. A study with very many conditions and points would cause
    a join explosion, so it gets a single dedicated group with its candidate competitors instead.
    """
    by_condition = conditions.selectExpr(
        "nct_id", "'condition ' || condition_name AS group"
    )
    join_sides = (df.selectExpr("nct_id AS group") for df in (conditions, points))
    high_fanout = scratch.materialize(
        find_wide_groups(*join_sides, tolerance=32).selectExpr("group AS nct_id")
    )
    if high_fanout.isEmpty():
        return by_condition
    high_fanout_conditions = conditions.join(high_fanout, "nct_id").selectExpr(
        "condition_name", "nct_id AS host", "recruiting AS host_recruiting"
    )
    by_study = (
        conditions.join(high_fanout_conditions, "condition_name")
        .filter("nct_id = host OR recruiting != host_recruiting")
        .selectExpr("nct_id", "'study ' || host AS group")
    )
    return by_condition.join(high_fanout, "nct_id", "left_anti").unionByName(
        by_study.distinct()
    )


def _count_competitors(
    upcoming: DataFrame, recruiting: DataFrame, radius_km: float, scratch: Scratch
) -> DataFrame:
    """Match two (nct_id, group, point) inputs; return (nct_id, rivals, nearest_km) for matches."""
    probes = upcoming.selectExpr("group", "point", "nct_id AS item")
    targets = recruiting.selectExpr("group", "point", "nct_id AS partner")
    result = proximity.search(probes, targets, radius_km, scratch)
    # Matches grow faster than sites, so keep the location key only where there is no competitor ID.
    location_key = F.when(F.col("crowded"), F.struct("group", "place")).alias("group")
    matches = scratch.materialize(
        result.matches.select("crowded", location_key, "item", "partner", "km")
    )
    dense_probes = matches.filter("crowded").select("group", "item").distinct()
    dense_targets = (
        result.places.filter("crowded").select(location_key, "partner").distinct()
    )
    direct_pairs = matches.filter("NOT crowded").select("item", "partner")
    counts = count_partners(
        scratch.materialize(dense_probes),
        scratch.materialize(dense_targets),
        direct_pairs,
    )
    min_distances = matches.groupBy("item").agg(F.min("km"))
    return counts.join(min_distances, "item").toDF("nct_id", "rivals", "nearest_km")
