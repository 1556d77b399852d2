"""Exact range and nearest-neighbour search between two sets of points on the globe.

Points are converted to 3-D coordinates, so the date line and the poles need no special case.
Targets are bucketed into cubic *areas*, and a probe is compared only with nearby areas. Dense areas
are never searched pairwise. They are recursively subdivided into grid cells, each of which is
matched as a whole if fully within range and pruned if fully out of range.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studydock.operators.frames import union
from studydock.operators.skew import salted_join
from studydock.sources.scratch import Scratch

EARTH_RADIUS_KM = 6371.0
MAX_POINTS_PER_AREA = 256
MAX_POINTS_PER_CELL = 16
SPLITS_PER_AXIS = 4

_AXES = ("x", "y", "z")
_AREA_KEY = ["group", "area"]


@dataclass(frozen=True)
class Neighbourhoods:
    """Range search results per probe, where a `place` is a single point, a cell or an area.

    `matches` has (group, probe, place, km); a probe's minimum `km` is the distance to its nearest
    target. `places` has (group, place, point). Matches keep the probe's label columns and places
    keep the target's. Both have a `crowded` flag that marks dense areas. In sparse areas, each
    match refers to a single target and also includes that target's labels.
    """

    matches: DataFrame
    places: DataFrame


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), the sentinel for an unknown location."""
    in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert to (x, y, z) in km. Equal locations give equal points, even on the date line."""
    normalized_lon = (
        F.when(F.abs(latitude) == 90, 0)
        .when(longitude == -180, 180)
        .otherwise(longitude)
    )
    lat_rad = F.radians(latitude.cast("double"))
    lon_rad = F.radians(normalized_lon.cast("double"))
    return F.struct(
        (EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat_rad)).alias("z"),
    )


def search(
    probes: DataFrame, targets: DataFrame, radius_km: float, scratch: Scratch
) -> Neighbourhoods:
    """Match each probe to the targets in its group that are within `radius_km`.

    Both inputs have (group, point) and may have extra label columns, whose names must not collide.
    """
    if radius_km <= 0:
        raise ValueError(f"The radius must be positive, not {radius_km}.")
    max_chord = (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )
    targets = targets.withColumn("area", _grid_cell("point", 2 * max_chord))
    probes = _explode_to_nearby_areas(
        probes.withColumnRenamed("point", "probe"), 2 * max_chord
    )
    # The bucket is a compact key for counting and sorting. Matches still check group and distance.
    probes, targets = (
        df.withColumn("bucket", F.xxhash64(*_AREA_KEY)) for df in (probes, targets)
    )
    bucket_sizes = targets.groupBy("bucket").count()
    dense_buckets = scratch.materialize(
        bucket_sizes.filter(F.col("count") > MAX_POINTS_PER_AREA)
    )
    if dense_buckets.isEmpty():
        return _search_pairwise(probes, targets, max_chord)

    sparse = _search_pairwise(
        probes, targets.join(dense_buckets, "bucket", "left_anti"), max_chord
    )
    dense_inputs = (
        df.join(dense_buckets, "bucket", "left_semi").drop("bucket")
        for df in (probes, targets)
    )
    dense = _search_dense_areas(
        *map(scratch.materialize, dense_inputs), max_chord, scratch
    )
    return Neighbourhoods(
        sparse.matches.unionByName(dense.matches, allowMissingColumns=True),
        sparse.places.unionByName(dense.places),
    )


def _search_pairwise(
    probes: DataFrame, targets: DataFrame, max_chord: float
) -> Neighbourhoods:
    targets = targets.withColumns(
        {"place": _grid_cell("point", 0), "crowded": F.lit(False)}
    )
    candidates = targets.withColumnRenamed("group", "target_group")
    chord = _vector_length("probe.{0} - point.{0}")
    matches = (
        salted_join(probes.drop("area"), candidates, ["bucket"])
        .filter((F.col("group") == F.col("target_group")) & (chord <= max_chord))
        .withColumn("km", _chord_to_arc_km(chord))
    )
    return Neighbourhoods(
        matches.drop("bucket", "area", "target_group", "point"),
        targets.drop("bucket", "area"),
    )


def _search_dense_areas(
    probes: DataFrame, targets: DataFrame, max_chord: float, scratch: Scratch
) -> Neighbourhoods:
    """Deduplicate points within each group, search them, then join the labels back."""
    points = targets.select(*_AREA_KEY, "point").distinct()
    unique_probes = (
        probes.select(*_AREA_KEY, "probe")
        .distinct()
        .join(points.groupBy(*_AREA_KEY).count(), _AREA_KEY)
    )
    matches, places = map(
        union,
        zip(
            *_search_grid_levels(unique_probes, points, max_chord, scratch), strict=True
        ),
    )
    labelled = (
        salted_join(probes, _collapse_covered_areas(matches), [*_AREA_KEY, "probe"]),
        salted_join(targets, places, ["group", "point"]),
    )
    return Neighbourhoods(
        *(df.drop("area").withColumn("crowded", F.lit(True)) for df in labelled)
    )


def _search_grid_levels(
    probes: DataFrame, targets: DataFrame, max_chord: float, scratch: Scratch
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield (matches, places) for each grid level, down to single points.

    A probe descends into a cell that intersects its range boundary or may contain the nearest
    target. If the cell was fully in range, its points are marked `covered` (already counted).
    """
    cell_size = 2 * max_chord / SPLITS_PER_AXIS
    probes = probes.withColumns({"parent": F.col("area"), "covered": F.lit(False)})
    targets = targets.withColumns(
        {"parent": F.col("area"), "place": _grid_cell("point", cell_size)}
    )
    whole_areas = [targets.select("group", F.col("area").alias("place"), "point")]
    while not (targets := scratch.materialize(targets)).isEmpty():
        cells = scratch.materialize(_bounding_boxes(targets))
        candidates = scratch.materialize(_cells_in_range(probes, cells, max_chord))
        yield (
            candidates.filter(
                "inside AND (NOT covered OR (km IS NOT NULL AND may_hold_nearest))"
            ),
            union([targets.select("group", "place", "point"), *whole_areas]),
        )
        cell_size = cell_size / SPLITS_PER_AXIS
        whole_areas = []
        probes = (
            candidates.filter("points > 1 AND (may_hold_nearest OR NOT inside)")
            .withColumns({"parent": F.col("place"), "covered": F.col("inside")})
            .select(*probes.columns)
        )
        child_cell = F.when(
            F.col("points") > MAX_POINTS_PER_CELL, _grid_cell("point", cell_size)
        )
        targets = targets.join(
            cells.filter("points > 1"), ["group", "parent", "place"]
        ).select(
            "group",
            "point",
            F.col("place").alias("parent"),
            child_cell.otherwise(_grid_cell("point", 0)).alias("place"),
        )


def _collapse_covered_areas(matches: DataFrame) -> DataFrame:
    """Merge cell matches into one area match when the whole area is in range, e.g. in a city."""
    matched_points = F.sum(F.when(~F.col("covered"), F.col("points")))
    covers_area = matched_points.over(Window.partitionBy(*_AREA_KEY, "probe")) == F.col(
        "count"
    )
    return (
        matches.withColumn(
            "place", F.when(covers_area, F.col("area")).otherwise(F.col("place"))
        )
        .groupBy(*_AREA_KEY, "probe", "place")
        .agg(F.min("km").alias("km"))
    )


def _bounding_boxes(targets: DataFrame) -> DataFrame:
    return targets.groupBy("group", "parent", "place").agg(
        F.count("*").alias("points"),
        F.struct(*(F.min(f"point.{axis}").alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(f"point.{axis}").alias(axis) for axis in _AXES)).alias("high"),
    )


def _cells_in_range(probes: DataFrame, cells: DataFrame, max_chord: float) -> DataFrame:
    min_dist = _vector_length("greatest(low.{0} - probe.{0}, probe.{0} - high.{0}, 0D)")
    max_dist = _vector_length("greatest(probe.{0} - low.{0}, high.{0} - probe.{0})")
    nearest_upper_bound = F.min(max_dist).over(Window.partitionBy("group", "probe"))
    in_range = salted_join(probes, cells, ["group", "parent"]).filter(
        min_dist <= max_chord
    )
    return in_range.select(
        *probes.columns,
        "place",
        "points",
        (max_dist <= max_chord).alias("inside"),
        (min_dist <= nearest_upper_bound).alias("may_hold_nearest"),
        F.when(F.col("points") == 1, _chord_to_arc_km(min_dist)).alias("km"),
    )


def _grid_cell(point: str, cell_size: float) -> Column:
    """Return the key of the grid cell containing the point; size 0 identifies the point itself."""
    corner = (
        f"floor({point}.{axis} / {cell_size}D)" if cell_size else f"{point}.{axis}"
        for axis in _AXES
    )
    return F.expr(f"array({cell_size}D, {', '.join(corner)})")


def _explode_to_nearby_areas(probes: DataFrame, area_size: float) -> DataFrame:
    """Replicate each probe to the eight areas covering everything within `area_size / 2` of it."""
    corner = (
        f"floor(probe.{axis} / {area_size}D - 0.5D) + getbit(octant, {bit})"
        for bit, axis in enumerate(_AXES)
    )
    octants = probes.withColumn("octant", F.explode(F.sequence(F.lit(0), F.lit(7))))
    return octants.selectExpr(
        "*", f"array({area_size}D, {', '.join(corner)}) AS area"
    ).drop("octant")


def _vector_length(component_sql: str) -> Column:
    """Return a vector's Euclidean norm, given a SQL template for its component along axis {0}."""
    return F.expr(
        "sqrt("
        + " + ".join(f"pow({component_sql.format(axis)}, 2)" for axis in _AXES)
        + ")"
    )


def _chord_to_arc_km(chord: Column) -> Column:
    """Convert a straight-line (chord) distance to a great-circle distance."""
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.least(chord / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    )
