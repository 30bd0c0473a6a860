"""Tests that rebalancing moves the right number of bikes between stations and keeps distances short."""

import math
import random
from collections import Counter

import pytest

from dockpulse.operators.rebalancing import plan_moves
from dockpulse.session import create_local_dataframe
from tests.comparison import assert_rows, rows_of

_STATIONS_SCHEMA = "city_name string, station_id string, lat double, lon double, urgent boolean, surplus int"


def test_moves_prioritise_nearby_then_urgent_stations(spark):
    stations = [
        ("Alpha", "full", 0.001, 0.001, False, 10),
        ("Alpha", "next door", 0.002, 0.001, False, -3),
        ("Alpha", "far", 0.5, 0.001, False, -6),
        ("Alpha", "far and urgent", 1.001, 0.001, True, -5),
        ("Beta", "unplaced", None, None, False, 4),
        ("Beta", "short", 0.001, 0.001, False, -1),
        ("Gamma", "alone", 0.001, 0.001, True, -9),
    ]
    assert sorted(
        rows_of(plan_moves(create_local_dataframe(spark, stations, _STATIONS_SCHEMA)))
    ) == [
        ("Alpha", "full", "far", 2, pytest.approx(55.49, abs=0.01)),
        ("Alpha", "full", "far and urgent", 5, pytest.approx(111.19, abs=0.01)),
        ("Alpha", "full", "next door", 3, pytest.approx(0.111, abs=0.001)),
        ("Beta", "unplaced", "short", 1, None),
    ]


@pytest.fixture(scope="module")
def scattered() -> list[tuple]:
    rng = random.Random(0)
    cities = ["Alpha"] * 8 + ["Beta", "Gamma"]
    return [
        (
            rng.choice(cities),
            f"s{n}",
            50 + rng.random() / 10,
            rng.random() / 10,
            n % 7 == 0,
            rng.randint(-9, 9),
        )
        for n in range(400)
    ]


@pytest.mark.parametrize("max_candidates", [1000, 5])
def test_moves_exhaust_city_supply_or_demand_without_overshooting(
    spark, scattered, max_candidates
):
    remaining = {(city, station): surplus for city, station, *_, surplus in scattered}
    moves = rows_of(
        plan_moves(
            create_local_dataframe(spark, scattered, _STATIONS_SCHEMA),
            max_candidates=max_candidates,
        )
    )
    for city, source, destination, bikes, _ in moves:
        assert 0 < bikes <= min(remaining[city, source], -remaining[city, destination])
        remaining[city, source] -= bikes
        remaining[city, destination] += bikes

    imbalance_signs = {
        (city, surplus > 0) for (city, _), surplus in remaining.items() if surplus
    }
    assert len(imbalance_signs) == len(dict(imbalance_signs))
    assert len(moves) < len(scattered)


def test_queue_matching_equals_per_bike_matching(spark, scattered):
    expected = Counter()
    for city in {row[0] for row in scattered}:
        queue = sorted(
            (row for row in scattered if row[0] == city),
            key=lambda row: (not row[4], row[1]),
        )
        supply, demand = (
            [row[1] for row in queue for _ in range(sign * row[5])] for sign in (1, -1)
        )
        expected.update((city, *pair) for pair in zip(supply, demand, strict=False))

    moves = plan_moves(
        create_local_dataframe(spark, scattered, _STATIONS_SCHEMA), reaches_km=()
    )
    assert_rows(
        moves.drop("distance_km"), [(*pair, bikes) for pair, bikes in expected.items()]
    )


def test_each_source_is_matched_to_nearest_destination(spark):
    locations = [
        ("g1", 50.36191, 1),
        ("g2", 50.54177, 1),
        ("t2", 50.36211, -1),
        ("t1", 50.54197, -1),
    ]
    rows = [
        ("Alpha", name, lat, 4.0, False, surplus) for name, lat, surplus in locations
    ]
    stations = create_local_dataframe(spark, rows, _STATIONS_SCHEMA)
    distance_km = pytest.approx(0.022, abs=0.001)
    assert sorted(rows_of(plan_moves(stations))) == [
        ("Alpha", "g1", "t2", 1, distance_km),
        ("Alpha", "g2", "t1", 1, distance_km),
    ]


def test_total_distance_is_close_to_greedy_all_pairs_baseline(spark, scattered):
    def distance_km(a: tuple, b: tuple) -> float:
        return 111.195 * math.hypot(
            a[2] - b[2], (a[3] - b[3]) * math.cos(math.radians(a[2]))
        )

    remaining = {row: row[5] for row in scattered}
    greedy_km = 0.0
    pairs = [
        (a, b) for a in scattered for b in scattered if a[0] == b[0] and a[5] > 0 > b[5]
    ]
    for a, b in sorted(
        pairs, key=lambda pair: (not (pair[0][4] or pair[1][4]), distance_km(*pair))
    ):
        bikes = min(remaining[a], -remaining[b])
        remaining[a], remaining[b], greedy_km = (
            remaining[a] - bikes,
            remaining[b] + bikes,
            greedy_km + bikes * distance_km(a, b),
        )
    moves = rows_of(
        plan_moves(create_local_dataframe(spark, scattered, _STATIONS_SCHEMA))
    )
    assert sum(bikes * distance for *_, bikes, distance in moves) < 1.15 * greedy_km
