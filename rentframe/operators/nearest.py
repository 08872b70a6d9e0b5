"""Exact 2D nearest-neighbour search for any number of points and sites."""

from __future__ import annotations

import json
from collections.abc import Sequence
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    greatest,
    lit,
    struct,
    transform,
)

from rentframe.operators.joins import join_lookup
from rentframe.operators.windows import with_row_numbers
from rentframe.sources.scratch import pin, pin_counted

FAN_OUT = 64

# A bounding box: its id, a representative site's coordinates, and its bounds. A single site is a zero-size box.
_BOUNDING_BOX_TYPE = "struct<box:bigint,site_x:double,site_y:double,west:double,east:double,south:double,north:double>"


def find_nearest_site(
    points: DataFrame, sites: DataFrame, fan_out: int = FAN_OUT
) -> DataFrame:
    """Add the nearest site's ``site_id`` and ``distance`` to each point, breaking ties by lowest id.

    Both inputs must have finite ``x`` and ``y``, and ``points`` must have no duplicate rows. Up to ``fan_out``
    sites are compared directly, without a shuffle. Larger sets are indexed in an R-tree, and the search
    prunes bounding boxes that are farther from a point than the nearest site found so far.
    """
    boxes = sites.selectExpr(
        "site_id AS box",
        "x AS site_x",
        "y AS site_y",
        "x AS west",
        "x AS east",
        "y AS south",
        "y AS north",
    )
    levels = []
    while len(root_boxes := boxes.limit(fan_out + 1).collect()) > fan_out:
        levels.append(
            _build_parent_boxes(boxes if levels else _deduplicate_sites(boxes), fan_out)
        )
        boxes = levels[-1].drop("contents")

    root_array = from_json(
        lit(json.dumps([box.asDict() for box in root_boxes])),
        f"array<{_BOUNDING_BOX_TYPE}>",
    )
    frontier = points.where(lit(bool(root_boxes))).withColumn("contents", root_array)
    for level in reversed(levels):
        candidates = pin(_find_candidate_boxes(frontier, points.columns))
        frontier = join_lookup(
            candidates,
            level.select("box", "contents"),
            "box",
            spread_by=struct(*points.columns),
        )

    nearest = array_min(
        transform(
            "contents",
            lambda box: struct(
                _squared_distance_to_site(box).alias("square"), box["box"]
            ),
        )
    )
    matches = frontier.select(
        *points.columns,
        nearest.cast("struct<square:double,site_id:bigint>").alias("best"),
    )
    if levels:
        matches = matches.groupBy(*points.columns).agg(F.min("best").alias("best"))
    return matches.select(
        *points.columns, "best.site_id", F.sqrt("best.square").alias("distance")
    )


def _find_candidate_boxes(
    frontier: DataFrame, point_columns: Sequence[str]
) -> DataFrame:
    """Pair each point with every ``box`` in its ``contents`` that is no farther than its nearest site so far."""
    min_squared_distance = F.min(
        array_min(transform("contents", _squared_distance_to_site))
    ).over(Window.partitionBy(*point_columns))
    candidates = F.filter(
        "contents", lambda box: _squared_distance_to_box(box) <= col("best_seen")
    )
    return frontier.withColumn("best_seen", min_squared_distance).select(
        *point_columns, explode(candidates["box"]).alias("box")
    )


def _deduplicate_sites(sites: DataFrame) -> DataFrame:
    """Deduplicate sites by location, keeping the lowest id to match the tie-breaking rule."""
    return (
        sites.groupBy(*sites.columns[1:])
        .agg(F.min("box").alias("box"))
        .select(*sites.columns)
    )


def _build_parent_boxes(boxes: DataFrame, fan_out: int) -> DataFrame:
    """Sort boxes into vertical strips and group every ``fan_out`` neighbours under a parent (Sort-Tile-Recursive)."""
    boxes, box_count = pin_counted(boxes)
    boxes_per_strip = fan_out * ceil(sqrt(box_count / fan_out))
    strips = with_row_numbers(boxes, ["site_x", "box"], "across", box_count)
    strips = pin(
        strips.withColumn("strip", expr(f"(across - 1) div {boxes_per_strip}"))
    )
    return pin(
        with_row_numbers(strips, ["strip", "site_y", "box"], "along", box_count)
        .select(
            expr(f"(along - 1) div {fan_out}").alias("box"),
            struct(*boxes.columns).alias("inner"),
        )
        .groupBy("box")
        .agg(collect_list("inner").alias("contents"))
        .selectExpr(
            "box",
            "contents[0].site_x AS site_x",
            "contents[0].site_y AS site_y",
            "array_min(contents.west) AS west",
            "array_max(contents.east) AS east",
            "array_min(contents.south) AS south",
            "array_max(contents.north) AS north",
            "contents",
        )
    )


def _squared_distance_to_site(box: Column) -> Column:
    """Return the squared distance from the point to the box's representative site."""
    dx = col("x") - box["site_x"]
    dy = col("y") - box["site_y"]
    return dx * dx + dy * dy


def _squared_distance_to_box(box: Column) -> Column:
    """Return the minimum squared distance from the point to the bounding box."""
    dx = greatest(box["west"] - col("x"), col("x") - box["east"], lit(0.0))
    dy = greatest(box["south"] - col("y"), col("y") - box["north"], lit(0.0))
    return dx * dx + dy * dy
