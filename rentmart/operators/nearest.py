"""Exact k-nearest-neighbour join by great-circle distance.

Pairing all points within the search radius is quadratic in dense areas, so the radius is adapted
to the local density:

1. Points are bucketed into sites, cubes so small that all distances inside one round to 0 metres.
2. A site's neighbours along a Z-order curve bound the distance to its k-th nearest point (Yao, Li
   and Kumar, 2010).
3. Each site searches a grid whose cells are about the size of that bound.
4. The site's candidates are ranked for each of its points. A site with many points and many
   candidates is first subdivided, and the candidates are pruned for each child site.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    min_by,
    pmod,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from rentmart.concurrency import get_shuffle_partitions
from rentmart.functions.geo import (
    to_cartesian,
    euclidean_distance_metres,
    chord_to_great_circle_metres,
    z_order,
)
from rentmart.operators.ranking import top_per_group
from rentmart.operators.reshape import union_all
from rentmart.sources.workspace import checkpoint

AXES = ("x", "y", "z")
SITE_KEY = ("group", "site_x", "site_y", "site_z")
CELL_KEY = ("group", "level", "cell_x", "cell_y", "cell_z")
ELIGIBLE_NEIGHBOUR_FILTER = "last_id IS NULL OR neighbour_id <= last_id"

# Chosen to keep a site's diagonal under half a metre.
SITE_METRES = 0.25
SITE_DIAGONAL_METRES = 0.44
# A site is subdivided while both its point count and its candidate count exceed this threshold.
CROWD = 64
# Distances below this are lost in floating-point error.
MIN_SITE_METRES = 1e-8


def find_nearest_neighbours(points: DataFrame, k: int, max_metres: int) -> DataFrame:
    """Find each point's ``k`` nearest other points in the same group within ``max_metres``.

    ``points`` needs a unique ``id`` and a non-null ``group``, ``latitude`` and ``longitude``. The
    result is (id, neighbour_id, metres). Great-circle distances are rounded to whole metres, and
    ties go to the smaller id. ``points`` is read several times, so it should be cheap to read.
    """
    site_points = (
        points.select("id", "group", "latitude", "longitude")
        .withColumns(to_cartesian(col("latitude"), col("longitude")))
        .withColumns(_site_columns(SITE_METRES))
    )
    # Among points with identical coordinates, only the k + 1 smallest ids can be neighbours.
    candidates = top_per_group(site_points, ["group", *AXES], ["id"], k + 1).select(
        "group",
        col("id").alias("neighbour_id"),
        *[col(a).alias(f"other_{a}") for a in AXES],
    )
    sites = _with_search_radius(_aggregate_sites(site_points, k), k, max_metres)
    site_candidates = _find_candidates_in_radius(sites, candidates, max_metres)

    metres = chord_to_great_circle_metres(
        euclidean_distance_metres(_position_columns(), _position_columns("other_"))
    )
    pairs = (
        union_all(
            _join_site_candidates(
                site_points.select("id", *SITE_KEY, *AXES), site_candidates, k
            )
        )
        .select("id", "neighbour_id", metres.alias("metres"))
        .filter((col("id") != col("neighbour_id")) & (col("metres") <= max_metres))
    )
    return top_per_group(pairs, ["id"], ["metres", "neighbour_id"], k).drop("rank")


def _position_columns(prefix: str = "") -> list[Column]:
    return [col(prefix + axis) for axis in AXES]


def _site_columns(width_metres: float) -> dict[str, Column]:
    return {f"site_{axis}": floor(col(axis) / width_metres) for axis in AXES}


def _aggregate_sites(points: DataFrame, k: int) -> DataFrame:
    """Return one row per site, using the coordinates of its point with the smallest id.

    In a site with more than k points, all neighbours are at 0 metres and are ranked by id alone.
    Its ``last_id`` is the largest id that can still be a neighbour; for other sites it is null.
    """
    first_points = top_per_group(points, SITE_KEY, ["id"], k + 1)
    return (
        first_points.groupBy(*SITE_KEY)
        .agg(
            *[
                min_by(column, "id").alias(column)
                for column in (*AXES, "latitude", "longitude")
            ],
            F.max(when(col("rank") == k + 1, col("id"))).alias("last_id"),
        )
        .withColumn("curve", z_order(col("latitude"), col("longitude")))
    )


def _with_search_radius(sites: DataFrame, k: int, max_metres: int) -> DataFrame:
    """Add ``reach``, an upper bound on the distance from a site to its points' neighbours.

    Any k other sites give a valid bound, so the Z-order curve may be partitioned at any boundary.
    """
    partitioned = sites.repartitionByRange("group", "curve").withColumn(
        "stretch", spark_partition_id()
    )
    z_order_window = (
        Window.partitionBy("stretch", "group").orderBy("curve").rowsBetween(-k, k)
    )
    nearby = partitioned.withColumn(
        "nearby", collect_list(struct(*AXES)).over(z_order_window)
    )
    distances = transform(
        "nearby",
        lambda other: euclidean_distance_metres(
            _position_columns(), [other[axis] for axis in AXES]
        ),
    )
    # The site itself is at index 0.
    kth_metres = floor(get(sort_array(distances), k) + SITE_DIAGONAL_METRES + 0.5)
    metres = when(isnotnull("last_id"), 0).otherwise(least(kth_metres, lit(max_metres)))
    return nearby.select(
        *SITE_KEY,
        *AXES,
        "last_id",
        (metres + 0.5 + SITE_DIAGONAL_METRES).alias("reach"),
    )


def _find_candidates_in_radius(
    sites: DataFrame, candidates: DataFrame, max_metres: int
) -> DataFrame:
    """Join each site to the candidates in its search radius. Level-n cells are 4^n metres wide."""

    def to_cell_index(coordinate: Column) -> Column:
        return floor(coordinate / F.pow(4.0, "level"))

    radius = col("reach")
    probes = sites.withColumn(
        "level", greatest(ceil(log(4.0, radius)), lit(0)).cast("int")
    )
    for axis in AXES:
        cells = sequence(
            to_cell_index(col(axis) - radius), to_cell_index(col(axis) + radius)
        )
        probes = probes.withColumn(f"cell_{axis}", explode(cells))

    levels = list(range(math.ceil(math.log(max_metres + 1, 4)) + 1))
    candidate_cells = candidates.withColumn("level", explode(lit(levels))).withColumns(
        {f"cell_{axis}": to_cell_index(col(f"other_{axis}")) for axis in AXES}
    )
    return (
        probes.join(candidate_cells, list(CELL_KEY))
        .filter(ELIGIBLE_NEIGHBOUR_FILTER)
        .filter(
            euclidean_distance_metres(_position_columns(), _position_columns("other_"))
            <= radius
        )
        .select(*SITE_KEY, "neighbour_id", *_position_columns("other_"))
    )


def _join_site_candidates(
    points: DataFrame, candidates: DataFrame, k: int
) -> Iterator[DataFrame]:
    """Join points to their site's candidates, first subdividing sites that have many of both."""

    def find_dense_sites(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*SITE_KEY)
            .count()
            .filter(col("count") > max(CROWD, k))
            .drop("count")
        )

    def repartition_and_checkpoint(df: DataFrame, key: str) -> DataFrame:
        return checkpoint(df.repartition(get_shuffle_partitions(df.sparkSession), key))

    join_keys, width = list(SITE_KEY), SITE_METRES
    while width > MIN_SITE_METRES and not find_dense_sites(points).isEmpty():
        candidates = repartition_and_checkpoint(candidates, "neighbour_id")
        dense_sites = checkpoint(
            find_dense_sites(points).join(find_dense_sites(candidates), join_keys)
        )
        if dense_sites.isEmpty():
            break
        yield points.join(dense_sites, join_keys, "left_anti").join(
            candidates, join_keys
        )
        width /= 4
        remaining = points.join(dense_sites, join_keys, "left_semi")
        points = repartition_and_checkpoint(
            remaining.withColumns(_site_columns(width)), "id"
        )
        candidates = _propagate_candidates(candidates, points, k)
    yield points.join(candidates, join_keys)


def _propagate_candidates(
    candidates: DataFrame, points: DataFrame, k: int
) -> DataFrame:
    """Propagate candidates from parent sites to the points' child sites, a quarter as wide.

    In a dense site all neighbours are at 0 metres. A child site keeps the candidates that may be
    that close to one of its points, unless k + 1 smaller ids are guaranteed to be that close to
    all of them.
    """
    min_corner, max_corner = ([agg(axis) for axis in AXES] for agg in (F.min, F.max))
    sites = points.groupBy(*SITE_KEY).agg(
        *[((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in AXES],
        (euclidean_distance_metres(min_corner, max_corner) / 2 + MIN_SITE_METRES).alias(
            "radius"
        ),
    )
    parents = {f"site_{axis}": f"parent_{axis}" for axis in AXES}
    distance = euclidean_distance_metres(
        _position_columns(), _position_columns("other_")
    )
    radius = col("radius")

    def join_parent_candidates(df: DataFrame) -> DataFrame:
        children = df.withColumns(
            {parent: shiftright(child, 2) for child, parent in parents.items()}
        )
        return children.join(
            candidates.withColumnsRenamed(parents), ["group", *parents.values()]
        )

    # Any k + 1 ids guaranteed to be at 0 metres give a valid upper bound on the id. Taking the
    # minimum of each hash bucket gives a low bound without sorting all candidates.
    id_bounds = (
        join_parent_candidates(sites)
        .filter(distance + radius < 0.5)
        .groupBy(*SITE_KEY, pmod(xxhash64("neighbour_id"), lit(4 * (k + 1))))
        .agg(F.min("neighbour_id").alias("least"))
        .groupBy(*SITE_KEY)
        .agg(get(sort_array(collect_list("least")), k).alias("last_id"))
    )
    inherited = join_parent_candidates(sites.join(id_bounds, list(SITE_KEY), "left"))
    return (
        inherited.filter(ELIGIBLE_NEIGHBOUR_FILTER)
        .filter(distance - radius <= 0.5)
        .select(*candidates.columns)
    )
