"""Exact geospatial nearest-neighbor and radius searches without a cross join.

Sites are indexed in a hierarchical grid, where each cell stores the bounding box of its sites. A
search descends one level per join and prunes cells that cannot affect the result. This finds the
nearest site at any distance and aggregates dense areas by cell instead of by site.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from stallworks.functions.geo import chord_length, great_circle_km, unit_vector
from stallworks.operators.joins import lookup_join
from stallworks.scratch import materialize

# Cells are 6,371 km wide at the top level and shrink by a factor of 8 per level, down to 1.6 km.
LEVELS = 5
BITS_PER_LEVEL = 3
_BITS_PER_AXIS = 1 + BITS_PER_LEVEL * (LEVELS - 1)
_AXES = ("x", "y", "z")

# Well above the floating-point error of a distance, so sites on the boundary are never pruned.
_DISTANCE_EPSILON = 1e-9


class SiteIndex:
    """Spatial index of sites and their tenants, built from `site`, `lat`, `lng` and `tenant`.

    Search methods expect one row per origin, with the columns `origin`, `lat` and `lng`.
    """

    def __init__(self, sites: DataFrame) -> None:
        locations = sites.selectExpr(
            "site", "tenant", "lat AS site_lat", "lng AS site_lng"
        ).distinct()
        self._places = materialize(
            locations.withColumns(unit_vector("site_lat", "site_lng")).withColumn(
                "path", array(*map(_cell, range(LEVELS)))
            )
        )
        self._boxes = materialize(
            self._places.select("*", posexplode("path").alias("level", "child"))
            .groupBy("level", get("path", col("level") - 1).alias("parent"), "child")
            .agg(
                *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
                *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
            )
        )

    def nearest(self, origins: DataFrame) -> DataFrame:
        """Return each origin's nearest `site` and `distance_km`, breaking ties by lowest `site`."""
        frontier = _explode_top_level_cells(origins)
        upper_bound = F.min(_max_box_distance()).over(Window.partitionBy("origin"))
        for level in range(1, LEVELS):
            frontier = (
                frontier.join(self._level(level), col("cell") == col("parent"))
                .withColumn("surely_within", upper_bound)
                .where(_min_box_distance() <= col("surely_within") + _DISTANCE_EPSILON)
                .withColumn("cell", col("child"))
                .select(*frontier.columns)
            )
        locations = self._places.groupBy(_finest_cell(), "site_lat", "site_lng").agg(
            F.min("site").alias("site")
        )
        nearest_site = F.min(struct(_distance_km().alias("distance_km"), "site")).alias(
            "best"
        )
        return (
            lookup_join(frontier, locations, "cell", "inner")
            .groupBy("origin")
            .agg(nearest_site)
            .select("origin", "best.site", "best.distance_km")
        )

    def count_within(self, origins: DataFrame, radius_km: float) -> DataFrame:
        """Count distinct `tenants` at most `radius_km` away, omitting origins with none."""
        chord_radius = chord_length(radius_km)
        is_contained = col("whole")
        frontier = _explode_top_level_cells(origins).withColumn("whole", lit(False))
        should_expand = (col("cell") == col("parent")) & ~is_contained
        for level in range(1, LEVELS):
            frontier = (
                frontier.join(self._level(level), should_expand, "left")
                .where(
                    is_contained
                    | (
                        col("child").isNotNull()
                        & (_min_box_distance() <= chord_radius + _DISTANCE_EPSILON)
                    )
                )
                .withColumn("cell", coalesce("child", "cell"))
                .withColumn(
                    "whole",
                    is_contained
                    | (_max_box_distance() < chord_radius - _DISTANCE_EPSILON),
                )
                .select(*frontier.columns)
            )
        # Single-site tenants can be pre-aggregated into counts. Multi-site tenants keep their ID
        # so they can be deduplicated when several of their sites fall within the radius.
        site_counts = self._places.groupBy("tenant").agg(count("*").alias("sites"))
        locations = lookup_join(self._places, site_counts, "tenant").withColumn(
            "named", when(col("sites") > 1, col("tenant"))
        )
        by_cell = locations.select(explode("path").alias("cell"), "named").groupBy(
            "cell", "named"
        )
        by_location = locations.groupBy(_finest_cell(), "named", "site_lat", "site_lng")
        tenant_counts = (
            by_cell.count()
            .unionByName(by_location.count(), allowMissingColumns=True)
            .withColumn("whole", col("site_lat").isNull())
        )
        single_site_count = F.sum(
            when(col("named").isNull(), col("count")).otherwise(0)
        )
        return (
            frontier.join(tenant_counts, ["cell", "whole"])
            .where(is_contained | (_distance_km() <= radius_km))
            .groupBy("origin")
            .agg((single_site_count + count_distinct("named")).alias("tenants"))
        )

    def _level(self, level: int) -> DataFrame:
        return self._boxes.where(col("level") == level).drop("level")


def _encode_cell_id(level: int, indices: Iterable[int | Column]) -> int | Column:
    """Pack a cell's level and per-axis grid indices into a single integer ID."""
    cell_id = level
    for index in indices:
        cell_id = cell_id * 2**_BITS_PER_AXIS + index
    return cell_id


def _cell(level: int) -> Column:
    cells_per_unit = 2 ** (BITS_PER_LEVEL * level)
    max_index = lit(2 * cells_per_unit - 1)
    indices = (
        least(floor((col(axis) + 1) * cells_per_unit), max_index) for axis in _AXES
    )
    return _encode_cell_id(level, indices)


def _finest_cell() -> Column:
    return col("path")[LEVELS - 1].alias("cell")


def _explode_top_level_cells(origins: DataFrame) -> DataFrame:
    octants = [
        _encode_cell_id(0, indices)
        for indices in itertools.product((0, 1), repeat=len(_AXES))
    ]
    cells = explode(lit(octants).cast("array<bigint>")).alias("cell")
    return origins.select("origin", "lat", "lng", cells).withColumns(
        unit_vector("lat", "lng")
    )


def _min_box_distance() -> Column:
    """Return the Euclidean distance from an origin to the nearest point of a bounding box."""
    return _euclidean_norm(
        f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)" for axis in _AXES
    )


def _max_box_distance() -> Column:
    """Return the Euclidean distance from an origin to the farthest corner of a bounding box."""
    return _euclidean_norm(
        f"greatest({axis} - min_{axis}, max_{axis} - {axis})" for axis in _AXES
    )


def _euclidean_norm(components: Iterable[str]) -> Column:
    return expr(
        f"sqrt({' + '.join(f'{component} * {component}' for component in components)})"
    )


def _distance_km() -> Column:
    return great_circle_km("lat", "lng", "site_lat", "site_lng")
