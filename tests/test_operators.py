"""Tests that compare the reusable operators with brute-force reference implementations."""

import datetime
import math
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, sort_array

from rentmart.operators.closest import find_closest_candidates
from rentmart.operators.components import connected_components, build_star_edges
from rentmart.operators.days import deduplicate_days, get_latest_per_day
from rentmart.operators.duplicates import group_records_in_parts, get_latest_per_key
from rentmart.operators.joins import join_as_of
from rentmart.operators.keys import profile_foreign_key, profile_primary_key
from rentmart.operators.nearest import find_nearest_neighbours
from rentmart.operators.ranking import (
    cumulative_histogram,
    quantile,
    top_per_group,
    with_global_rank,
)
from rentmart.operators.runs import build_validity_periods
from tests.support import (
    assert_same_rows,
    day,
    parse_utc_timestamp,
    get_physical_plan,
    collect_rows,
    override_spark_conf,
)

hypothesis_settings = examples(max_examples=6, deadline=None, derandomize=True)
dates = st.dates(day("1969-09-01"), day("1970-04-01"))
numbers = st.lists(
    st.sampled_from([-1e9, -2.5, 0.0, 1e-9, 50.0, 50.001]) | st.floats(-1e6, 1e6),
    min_size=5,
)


@hypothesis_settings
@given(numbers)
def test_quantiles_are_exact(spark, values):
    df = spark.createDataFrame([(None, v) for v in values], "area string, v double")
    histogram = cumulative_histogram(df.groupBy("area", "v").count(), ["area"], "v")
    levels = [0, 0.25, 0.5, 0.9, 1]
    (actual,) = collect_rows(
        histogram.agg(*[quantile("v", q).alias(str(q)) for q in levels])
    )
    assert actual == pytest.approx(np.quantile(values, levels), abs=1e-6)


@hypothesis_settings
@given(numbers)
def test_ties_share_the_same_global_rank(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    expected = [(v, 1 + sum(other > v for other in values)) for v in values]
    assert_same_rows(with_global_rank(df, col("v"), "rank"), expected)


@hypothesis_settings
@given(st.lists(st.tuples(st.none() | st.booleans(), st.none() | dates), min_size=20))
def test_deduplicate_days_matches_distinct(spark, rows):
    actual = deduplicate_days(
        spark.createDataFrame(rows * 2, "available boolean, date date")
    )
    assert_same_rows(actual, list(set(rows)))


def test_top_per_group_limits_rows_before_the_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).withColumn("odd", col("id") % 2), ["odd"], ["id"], 2
    )
    assert_same_rows(top_df, [(0, 0, 1), (2, 0, 2), (1, 1, 1), (3, 1, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_latest_per_key_breaks_ties_in_column_order_with_nulls_lowest(spark):
    rows = [
        (1, 9, "z", 1),
        (1, None, "z", 2),
        (1, 0, None, 2),
        (1, 0, "a", 2),
        (1, 0, "a", 2),
    ]
    rows += [(None, 9, "z", None), (None, 1, "a", 0)]
    snapshots = spark.createDataFrame(rows, "key int, rank int, name string, seen int")
    assert_same_rows(
        get_latest_per_key(snapshots, ["key"], "seen"),
        [(1, 0, "a", 2), (None, 1, "a", 0)],
    )


def test_latest_per_key_shuffles_one_row_per_hot_key_per_task(spark, recorded):
    snapshots = spark.range(90_000, numPartitions=16).selectExpr(
        "id % 2 AS key", "id AS seen"
    )
    with recorded() as metrics:
        assert_same_rows(
            get_latest_per_key(snapshots, ["key"], "seen"), [(0, 89_998), (1, 89_999)]
        )
    assert metrics.largest_task <= 2 * 16


def test_latest_per_day_matches_latest_per_key(spark, monkeypatch):
    rng = random.Random(2)
    column_values = [
        [None, -1, 2**62 + 1],
        [
            None,
            *[day("1969-09-01") + datetime.timedelta(days=n) for n in range(0, 200, 2)],
        ],
        [None, False, True],
        [None, -1.5, 0.0, math.inf, math.nan],
        [None, 2**62, 2**62 + 1],
        [None, parse_utc_timestamp("1969-12-31"), parse_utc_timestamp("2020-06-01")],
    ]
    snapshots = spark.createDataFrame(
        [tuple(map(rng.choice, column_values)) for _ in range(4000)],
        "key bigint, date date, available boolean, price double, stay bigint, seen timestamp",
    ).coalesce(2)
    monkeypatch.setattr("rentmart.operators.days.ROWS_PACKED_AT_ONCE", 1500)
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "111"}
    ):
        actual = collect_rows(get_latest_per_day(snapshots, ["key"], "seen"))
    expected = collect_rows(get_latest_per_key(snapshots, ["key", "date"], "seen"))
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_large_group_is_split_into_parts_without_losing_records(spark):
    rows = [(None, n) for n in range(300)] + [(1, 0), (1, 0)]
    parts = group_records_in_parts(
        spark.createDataFrame(rows, "k int, v int"), ["k"], 30
    ).collect()
    assert Counter(
        (part.k, record.v) for part in parts for record in part.records
    ) == Counter(rows)
    assert Counter(part.k for part in parts) == {None: 10, 1: 1}
    assert max(len(part.records) for part in parts) < 60
    part_metadata = {
        (part.k, part.part, part.parts, part.record_count) for part in parts
    }
    assert part_metadata == {
        (1, 1, 1, 2),
        *[(None, number, 10, 300) for number in range(1, 11)],
    }


def test_validity_periods_within_and_across_hours(spark):
    rng = random.Random(1)
    start = parse_utc_timestamp("2020-01-01")
    expected = []
    rows = []
    for key in range(8):
        minutes = sorted(rng.sample(range(600), 5 * key))
        timestamps = [start + datetime.timedelta(minutes=m) for m in minutes]
        timeline = [(key, ts, rng.choice("aaaab")) for ts in timestamps]
        change_rows = [next(run) for _, run in groupby(timeline, lambda row: row[2])]
        end_times = [ts for _, ts, _ in change_rows[1:]] + [None]
        expected += [
            (key, n + 1, v, ts, end_times[n])
            for n, (_, ts, v) in enumerate(change_rows)
        ]
        rows += timeline
    observations = spark.createDataFrame(rows, "k int, at timestamp, v string")
    assert_same_rows(build_validity_periods(observations, "k", "at", "v"), expected)


def test_primary_key_profile_detects_duplicates(spark):
    keys = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    assert collect_rows(profile_primary_key(keys, ["k"])) == [(4, 3, 1, False)]


def test_null_parent_key_masks_orphans_only_under_not_in_semantics(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (None,)], "k int")
    assert collect_rows(profile_foreign_key(child, parent, "k")) == [(3, 1, 1, 1, 0)]
    assert collect_rows(profile_foreign_key(child, parent.dropna(), "k")) == [
        (3, 1, 0, 1, 1)
    ]


@pytest.mark.parametrize("edges_in_memory", [40, 10**6])
def test_connected_components_of_paths_stars_and_cycles(spark, edges_in_memory):
    shuffled_nodes = random.Random(2).sample(range(1000, 1300), 300)
    components = [range(-200, 0), shuffled_nodes, range(2**40, 2**40 + 150), [5, 6]]
    edges = [
        *zip(components[0], components[0][1:]),
        *zip(components[1], components[1][1:]),
        *((components[2][70], leaf) for leaf in components[2]),
        *[(5, 6), (6, 5), (7, 7)],
    ]
    graph = spark.createDataFrame(edges, "a long, b long")
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        labels = connected_components(graph, edges_in_memory)
    actual = labels.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert sorted(row.nodes for row in actual.collect()) == sorted(
        map(sorted, components)
    )


def haversine_metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = np.radians([a, b])
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    half_chord = math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)
    return round(2 * 6371000 * math.asin(min(1, half_chord)))


def assert_nearest(spark, points, k, max_metres):
    expected = []
    for id_, group, *coords in points:
        candidates = [
            point for point in points if point[1] == group and point[0] != id_
        ]
        distances = [
            (haversine_metres(coords, candidate[2:]), candidate[0])
            for candidate in candidates
        ]
        expected += [
            (id_, neighbour_id, m)
            for m, neighbour_id in sorted(distances)[:k]
            if m <= max_metres
        ]
    points_df = spark.createDataFrame(points, ["id", "group", "latitude", "longitude"])
    assert_same_rows(find_nearest_neighbours(points_df, k, max_metres), expected)


@pytest.mark.parametrize(("k", "max_metres"), [(5, 1000), (1, 64)])
def test_nearest_neighbours_in_dense_clusters_at_pole_and_across_antimeridian(
    spark, k, max_metres
):
    rng = random.Random(3)

    def generate_coords(count, latitude, longitude, spread_degrees):
        offsets = [
            [rng.uniform(-spread_degrees, spread_degrees) for _ in "yx"]
            for _ in range(count)
        ]
        return [
            (latitude + dy, (longitude + dx + 180) % 360 - 180) for dy, dx in offsets
        ]

    locations = [
        *generate_coords(60, 30.25, -97.75, 0),
        *generate_coords(150, 30.25, -97.75, 0.000004),
        *generate_coords(80, 30.25, -97.75, 0.00005),
        *generate_coords(120, 30.25, -97.75, 0.03),
        *generate_coords(40, 0.0, 180.0, 0.005),
        *[(90 - rng.uniform(0, 0.004), rng.uniform(-180, 180)) for _ in range(40)],
        (-45.0, 10.0),
    ]
    ids = rng.sample(range(-100, 1000), len(locations))
    points = [(id_, rng.choice("aaab"), *coords) for id_, coords in zip(ids, locations)]
    assert_nearest(spark, points, k, max_metres)


def test_nearest_neighbours_on_dense_line_with_sequential_ids(spark, monkeypatch):
    monkeypatch.setattr("rentmart.operators.nearest.CROWD", 8)
    line_points = [
        (n, "a", 30.25 + n * 4.1e-8, -97.75 + n % 3 * 1e-8) for n in range(400)
    ]
    colocated_points = [(400 + n, "a", 30.250005, -97.75) for n in range(30)]
    assert_nearest(spark, line_points + colocated_points, 5, 1000)


def test_closest_candidates_with_dense_clusters_and_outliers(spark):
    rng = random.Random(8)

    def generate_points(first_id, count):
        spreads = rng.choices([0, 1e-5, 1e-2, 50], k=count)
        return [
            (first_id + n, n % 2, 30 + rng.uniform(-s, s), -97 + rng.uniform(-s, s))
            for n, s in enumerate(spreads)
        ]

    def distance_metres(a, b):
        lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[2:], *b[2:]))
        sin_half_dlat = math.sin((lat_b - lat_a) / 2)
        sin_half_dlon = math.sin((lon_b - lon_a) / 2)
        h = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
        return math.floor(2 * 6_371_000 * math.asin(math.sqrt(h)) + 0.5)

    points = generate_points(0, 200)
    candidates = generate_points(1000, 600)
    schema = "id long, group int, latitude double, longitude double"
    actual = find_closest_candidates(
        *[spark.createDataFrame(r, schema) for r in (points, candidates)]
    )
    expected = [
        min((distance_metres(p, c), c[0], p[0]) for c in candidates if c[1] == p[1])
        for p in points
    ]
    assert_same_rows(actual, [row[::-1] for row in expected])


def test_hot_key_joins_avoid_skew_without_broadcast(spark, recorded):
    num_rows = 90_000
    skewed_df = spark.range(num_rows, numPartitions=16).selectExpr(
        "xxhash64(id) AS id",
        "if(id % 3 = 0, 0, id) AS key",
        "make_date(2020, 1, id % 3 + 1) AS date",
    )
    lookup_df = spark.range(1).selectExpr(
        "id AS key", "DATE '2019-01-01' AS read_on", "1 AS value"
    )
    scaled_down_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with override_spark_conf(spark, scaled_down_conf), recorded() as metrics:
        assert (
            len(collect_rows(build_star_edges(skewed_df, ["key"], "id")))
            == num_rows // 3
        )
        assert (
            len(
                collect_rows(join_as_of(skewed_df, lookup_df, "key", "date", "read_on"))
            )
            == num_rows
        )
    assert metrics.largest_task < num_rows / 6
