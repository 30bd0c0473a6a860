"""Tests for station clustering and rebalancing recommendations."""

import numpy as np
import pytest

from dockpulse.ml.advice import build_station_recommendations
from dockpulse.ml.clustering import cluster_profiles, build_daily_profiles
from dockpulse.operators.stations import latest_station_state
from dockpulse.session import create_local_dataframe
from tests.builders import (
    at,
    listing,
    listings,
    make_message,
    observations,
    reading,
    readings,
    stations_json,
    weather_json,
)
from tests.comparison import assert_rows, rows_of

_PROFILES_SCHEMA = "station int, profile array<double>"


def test_daily_profile_is_hourly_mean_minus_overall_mean(spark):
    polls = [
        (at("01:00"), 2),
        (at("01:30", day=1), 4),
        (at("03:00"), 9),
        (at("04:00"), None),
    ]
    readings_df = readings(
        spark,
        *(
            make_message(1, time, stations_json(reading("A", n), reading("B", n)))
            for time, n in polls
        )
    )
    listings_df = listings(
        spark,
        make_message(1, at("00:00"), stations_json(listing("A", 10), listing("B", 0))),
    )
    assert rows_of(build_daily_profiles(readings_df, listings_df)) == [
        ("Alpha", "A", 2, [0.0, -20.0, 0.0, 40.0] + [0.0] * 20)
    ]


def test_clustering_recovers_synthetic_clusters(spark):
    rng = np.random.default_rng(0)
    true_labels = np.repeat(np.arange(4), [200, 60, 30, 10])
    points = rng.normal(0, 10, (4, 24))[true_labels] + rng.normal(0, 2, (300, 24))
    profiles_df = create_local_dataframe(
        spark, list(enumerate(points.tolist())), _PROFILES_SCHEMA
    )
    clusters_pdf = cluster_profiles(profiles_df).orderBy("station").toPandas()

    assert sorted(set(clusters_pdf.cluster)) == [0, 1, 2, 3]
    assert len(set(zip(true_labels, clusters_pdf.cluster, strict=True))) == 4
    centroids = np.array(
        [points[true_labels == label].mean(axis=0) for label in range(4)]
    )
    assert clusters_pdf.distance.tolist() == pytest.approx(
        np.linalg.norm(points - centroids[true_labels], axis=1)
    )


@pytest.mark.parametrize("kinds", [0, 1, 3])
def test_assigns_one_cluster_per_distinct_profile_when_fewer_than_k(spark, kinds):
    profiles = [
        (station, [float(station % kinds)] * 24) for station in range(2 * kinds)
    ]
    clusters_df = cluster_profiles(
        create_local_dataframe(spark, profiles, _PROFILES_SCHEMA)
    )
    assert_rows(
        clusters_df, [(station, station % kinds, 0.0) for station, _ in profiles]
    )


def test_recommendations_bring_each_station_within_service_level(spark, model):
    bikes_by_station = {
        "empty": 0,
        "sinking": 200,
        "fine": 500,
        "crowded": 900,
        "overfull": 1200,
        "faulty": -1,
    }
    info_payload = stations_json(
        *(listing(name, 1000) for name in [*bikes_by_station, "stale"])
    )
    listings_df = listings(spark, make_message(1, at("03:00"), info_payload))
    readings_df = readings(
        spark,
        make_message(1, at("03:00"), stations_json(reading("stale", 0))),
        make_message(
            2,
            at("05:55"),
            stations_json(
                *(reading(name, bikes) for name, bikes in bikes_by_station.items())
            ),
        ),
    )
    weather_df = observations(spark, make_message(1, at("05:00"), weather_json()))
    recommendations_df = build_station_recommendations(
        model, latest_station_state(readings_df, listings_df), weather_df
    )

    # In the model's training data, utilisation falls during the morning.
    [(forecast_hour, predicted_change)] = set(
        rows_of(recommendations_df.select("forecast_hour", "predicted_change"))
    )
    predicted_outflow = round(-10 * predicted_change)
    assert forecast_hour == at("06:00")
    assert 0 < predicted_outflow < 100
    assert_rows(
        recommendations_df.select("station_id", "action", "bikes_to_move", "urgent"),
        [
            ("empty", "deliver", 200, True),
            ("sinking", "deliver", predicted_outflow, False),
            ("fine", "leave", 0, False),
            ("crowded", "collect", 100 - predicted_outflow, False),
            ("overfull", "collect", 400 - predicted_outflow, True),
            ("faulty", "inspect", 0, False),
            ("stale", "inspect", 0, False),
        ],
    )
