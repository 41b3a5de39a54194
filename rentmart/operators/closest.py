"""Geospatial nearest-neighbour search by branch and bound, with no distance limit.

Candidates are aggregated into a hierarchical 3D grid. A cell is searched only while the bounding
box of its candidates could contain a better match than the point's current best. This keeps the
number of pairs small, even for dense candidate clusters or points far from every candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, min_by, struct

from rentmart.functions.geo import (
    to_cartesian,
    euclidean_distance_metres,
    chord_to_great_circle_metres,
)
from rentmart.operators.reshape import union_all
from rentmart.sources.workspace import checkpoint

AXES = ("x", "y", "z")
MAX_CELL_METRES = 2.0**20
REFINEMENT_FACTOR = 16


def find_closest_candidates(points: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return (id, candidate_id, metres) for each point's nearest candidate in its group, if any.

    Both inputs must have a unique ``id`` and non-null ``group``, ``latitude`` and ``longitude``,
    and should be cheap to read. Great-circle distances are measured in whole metres, and ties are
    broken by the smaller id.
    """
    position = [col(axis) for axis in AXES]
    points_xyz, candidates_xyz = (
        df.select("id", "group", "latitude", "longitude")
        .withColumns(to_cartesian(col("latitude"), col("longitude")))
        .drop("latitude", "longitude")
        for df in (points, candidates)
    )

    def build_bound(target: list[Column]) -> Column:
        metres = chord_to_great_circle_metres(
            euclidean_distance_metres(position, target)
        )
        return struct(metres.alias("metres"), col("first_id").alias("candidate_id"))

    upper_bound = build_bound([col(f"first_{axis}") for axis in AXES])
    lower_bound = build_bound(
        [least(greatest(axis, f"low_{axis}"), f"high_{axis}") for axis in AXES]
    )

    frontier = points_xyz.withColumns({"parent": lit(0), "best": lit(None)})
    parent, cell_size, results = lit(0), MAX_CELL_METRES, []
    while True:
        cell = struct(*[floor(col(axis) / cell_size).alias(axis) for axis in AXES])
        cells = candidates_xyz.groupBy(
            "group", parent.alias("parent"), cell.alias("cube")
        ).agg(
            F.min("id").alias("first_id"),
            *[min_by(axis, "id").alias(f"first_{axis}") for axis in AXES],
            *[F.min(axis).alias(f"low_{axis}") for axis in AXES],
            *[F.max(axis).alias(f"high_{axis}") for axis in AXES],
        )
        candidate_cells = checkpoint(
            frontier.join(cells, ["group", "parent"])
            .withColumns({"best": least("best", upper_bound), "hoped": lower_bound})
            .select(*points_xyz.columns, "cube", "best", "hoped")
            .withColumn("best", F.min("best").over(Window.partitionBy("id")))
            .filter(col("hoped") <= col("best"))
        )
        results.append(candidate_cells.select("id", "best"))
        unresolved = candidate_cells.filter(col("hoped") < col("best"))
        if unresolved.isEmpty():
            break
        frontier = unresolved.drop("hoped").withColumnRenamed("cube", "parent")
        parent, cell_size = cell, cell_size / REFINEMENT_FACTOR
    nearest = union_all(results).groupBy("id").agg(F.min("best").alias("best"))
    return nearest.select("id", "best.candidate_id", "best.metres")
