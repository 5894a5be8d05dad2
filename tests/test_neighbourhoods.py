"""Tests for the spatial and graph jobs against brute-force, all-pairs reference implementations."""

import math
import random
from collections import Counter

import pytest

from spokehouse import schemas
from spokehouse.analytics import neighbourhoods
from spokehouse.functions.geo import EARTH_RADIUS_M
from spokehouse.operators import graphs, proximity
from spokehouse.queries import analyses
from spokehouse.queries.statements import statement
from spokehouse.schemas import DOUBLE, STRING, LONG, build_struct
from tests.building import make_df, make_station_info_row, readings, status
from tests.comparing import to_sorted_tuples, assert_same_rows, run_sql


def haversine_metres(point_a, point_b) -> float:
    half_dlat, half_dlon = (math.radians(b - a) / 2 for a, b in zip(point_a, point_b))
    cos_lat_product = math.cos(math.radians(point_a[0])) * math.cos(
        math.radians(point_b[0])
    )
    haversine = math.sin(half_dlat) ** 2 + cos_lat_product * math.sin(half_dlon) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(haversine, 1)))


def match_greedily(candidates) -> list[int]:
    """Greedily match pre-sorted ``(group, left, right)`` candidates and return the accepted indices."""
    matched_nodes, accepted_indices = set(), []
    for index, (group, left, right) in enumerate(candidates):
        endpoints = {(group, "left", left), (group, "right", right)}
        if not endpoints & matched_nodes:
            matched_nodes |= endpoints
            accepted_indices.append(index)
    return accepted_indices


@pytest.fixture(scope="module")
def positions() -> dict[str, tuple[float, float]]:
    """Generate station coordinates that include spatial edge cases.

    Covers a town, a dense cluster, duplicate coordinates, a long chain, the antimeridian
    and the North Pole.
    """
    rng = random.Random(5)

    def sample_points(lat, lon, spread, count):
        return [
            (lat + rng.uniform(0, spread), lon + rng.uniform(0, spread))
            for _ in range(count)
        ]

    points = [
        *sample_points(40, -74, 0.03, 90),
        *sample_points(40.01, -73.99, 0.0002, 60),
        *[(40.02, -73.98)] * 40,
        *((10 + 0.0026 * step, 20.0) for step in range(150)),
        *(
            (-16 + rng.uniform(0, 0.01), sign * rng.uniform(179.997, 180))
            for sign in (1, -1) * 10
        ),
        *((rng.uniform(89.995, 90), rng.uniform(-180, 180)) for _ in range(20)),
    ]
    rng.shuffle(points)
    return {f"s{i:03d}": point for i, point in enumerate(points)}


@pytest.fixture(scope="module")
def station_info(spark, positions):
    rows = [
        make_station_info_row(i, station, *positions[station], capacity=2)
        for i, station in enumerate(positions)
    ]
    return make_df(spark, rows, schemas.STATION_INFO)


@pytest.fixture(scope="module")
def lows(positions) -> dict[tuple[int, str], int]:
    """Generate the minimum bike count per hour and station.

    Two hours mix empty and stocked stations; in the third, almost all are empty.
    """
    rng = random.Random(6)
    counts = {9: [0, 0, 1, 15, 20], 10: [0, 15], 11: [0] * 30 + [16]}
    return {
        (hour, station): rng.choice(counts[hour])
        for hour in counts
        for station in positions
    }


@pytest.fixture(scope="module")
def hourly_readings(spark, lows):
    rows = [
        status(station, f"02-08 {hour:02d}:10", min_bikes)
        for (hour, station), min_bikes in lows.items()
    ]
    return readings(spark, rows)


def find_candidate_pairs(positions, lows, at_least: int) -> list[tuple]:
    """Pair each empty station with every stocked station within 1 km, sorted by distance."""
    pairs = [
        (haversine_metres(positions[station], positions[donor]), hour, station, donor)
        for (hour, station), min_bikes in lows.items()
        if min_bikes == 0
        for donor in positions
        if lows[hour, donor] >= at_least
    ]
    return sorted(
        (round(distance, 6), *rest) for distance, *rest in pairs if distance <= 1000
    )


def test_walkable_clusters_match_connected_components(station_info, positions):
    adjacency = {
        station: [
            other
            for other in positions
            if haversine_metres(point, positions[other]) <= 300
        ]
        for station, point in positions.items()
    }
    cluster_by_station = {}
    for root in sorted(positions):
        stack = [root]
        while stack:
            station = stack.pop()
            if station not in cluster_by_station:
                cluster_by_station[station] = root
                stack += adjacency[station]
    sizes = Counter(cluster_by_station.values())

    assert to_sorted_tuples(neighbourhoods.find_walkable_clusters(station_info)) == [
        (
            station,
            cluster,
            len(adjacency[station]) - 1,
            sizes[cluster],
            2 * sizes[cluster],
        )
        for station, cluster in sorted(cluster_by_station.items())
    ]


def test_radius_join_splits_skewed_cells_without_losing_pairs(
    station_info, positions, monkeypatch
):
    monkeypatch.setattr(proximity, "SITES_PER_SHARE", 7)
    sites_df = (
        neighbourhoods.get_station_locations(station_info).select("site").distinct()
    )
    distinct_points = set(positions.values())
    expected = sum(
        haversine_metres(a, b) <= 500 for a in distinct_points for b in distinct_points
    )
    assert proximity.join_sites_within_radius(sites_df, 500).count() == expected


@pytest.fixture(params=[12, 1000], ids=["in rings", "at once"])
def first_ring(request, monkeypatch):
    monkeypatch.setattr(proximity, "SITES_IN_FIRST_RING", request.param)


def test_nearest_stocked_stations_match_brute_force(
    hourly_readings, station_info, positions, lows, first_ring
):
    expected = {key: None for key, min_bikes in lows.items() if min_bikes == 0}
    for _, hour, station, nearest in reversed(
        find_candidate_pairs(positions, lows, at_least=1)
    ):
        expected[hour, station] = nearest

    actual = to_sorted_tuples(
        neighbourhoods.find_nearest_stocked_stations(hourly_readings, station_info)
    )
    assert len(actual) == len(expected)
    assert {
        (hour.hour, station): nearest for station, hour, nearest, *_ in actual
    } == expected


def test_rebalancing_pairs_match_brute_force(
    hourly_readings, station_info, positions, lows, first_ring
):
    candidates = [
        pair[1:] for pair in find_candidate_pairs(positions, lows, at_least=15)
    ]
    actual = to_sorted_tuples(
        neighbourhoods.match_rebalancing_pairs(hourly_readings, station_info)
    )
    assert sorted(
        (hour.hour, station, donor) for hour, station, donor, *_ in actual
    ) == sorted(candidates[index] for index in match_greedily(candidates))


def test_rebalancing_pairs_query_matches_reference(spark, data_dir):
    candidates = run_sql(data_dir, statement("rebalancing_candidates"))
    accepted_indices = match_greedily(
        zip(*(column.to_pylist() for column in candidates.columns[:3]))
    )
    assert_same_rows(
        analyses.rebalancing_pairs(spark, data_dir), candidates.take(accepted_indices)
    )


@pytest.mark.parametrize("max_per_task", [0, 40, 10_000])
def test_greedy_matching_is_independent_of_task_size(spark, max_per_task):
    rng = random.Random(7)
    schema = build_struct(cost=DOUBLE, group=LONG, left=STRING, right=STRING)
    candidates = sorted(
        (float(rng.randrange(9)), group, f"l{left}", f"r{right}")
        for group in range(3)
        for left in range(12)
        for right in rng.sample(range(12), 3 + 3 * group)
    )
    candidates_df = make_df(
        spark, [dict(zip(schema.names, candidate)) for candidate in candidates], schema
    )

    matched_df = graphs.greedy_matching(
        candidates_df, "group", "left", "right", "cost", max_per_task
    )
    accepted_indices = match_greedily(candidate[1:] for candidate in candidates)
    assert sorted(to_sorted_tuples(matched_df)) == [
        candidates[index] for index in accepted_indices
    ]


def test_colocated_stations_are_matched_in_id_order_across_blocks(spark):
    station_ids = [f"s{i:03d}" for i in range(120)]
    empty_ids = station_ids[:60:2] + station_ids[100:]
    donor_ids = station_ids[1:100:2]
    info_df = make_df(
        spark,
        [make_station_info_row(*entry) for entry in enumerate(station_ids)],
        schemas.STATION_INFO,
    )
    status_rows = [status(station, "02-08 09:10", 0) for station in empty_ids]
    status_rows += [status(station, "02-08 09:10", 20) for station in donor_ids]
    pairs_df = neighbourhoods.match_rebalancing_pairs(
        readings(spark, status_rows), info_df
    )
    assert to_sorted_tuples(pairs_df.select("station_id", "donor_id")) == list(
        zip(empty_ids, donor_ids)
    )
