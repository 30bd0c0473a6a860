"""Compare the approximate queries with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from dockpulse.columns import HISTORY_NUMERIC_COLUMNS
from dockpulse.operators import activity
from dockpulse.plans.history_analysis import approx_feature_quartiles
from dockpulse.plans.inputs_sql import HISTORY_CTES
from dockpulse.plans.stations import approx_active_stations
from dockpulse.plans.stations_sql import EXACT_ACTIVE_STATIONS
from dockpulse.plans.summaries import approx_rate_quantiles
from dockpulse.plans.summaries_sql import SORTED_DAILY_RATES
from tests.builders import readings
from tests.comparison import assert_rows, rows_of, run_sql


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def _assert_quantiles(
    actual: list[float],
    probabilities: list[float],
    sorted_values: list[float],
    error: float,
) -> None:
    for value, probability in zip(actual, probabilities, strict=True):
        lower_rank = bisect_left(sorted_values, value)
        upper_rank = bisect_right(sorted_values, value)
        assert lower_rank < upper_rank
        assert lower_rank <= (probability + error) * len(sorted_values) + 1
        assert upper_rank >= (probability - error) * len(sorted_values) - 1


def test_rate_quantiles_are_within_rank_error(spark, tables):
    exact = {
        (city, day): rates
        for city, day, rates in rows_of(run_sql(SORTED_DAILY_RATES, tables))
    }
    actual = rows_of(approx_rate_quantiles(spark, tables))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(rates)) for key, rates in exact.items()
    )
    for city, day, _, *quantiles in actual:
        _assert_quantiles(
            quantiles, [0.1, 0.5, 0.9, 0.99], exact[city, day], error=0.001
        )


def test_feature_quartiles_are_within_rank_error(spark, tables):
    exact = run_sql(f"WITH {HISTORY_CTES} FROM history", tables)
    actual = rows_of(approx_feature_quartiles(spark, tables))
    assert sorted(row[0] for row in actual) == sorted(HISTORY_NUMERIC_COLUMNS)
    for variable, count, minimum, *quartiles, maximum in actual:
        sorted_values = sorted(exact[variable].drop_null().to_pylist())
        assert (count, minimum, maximum) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        _assert_quantiles(quartiles, [0.25, 0.5, 0.75], sorted_values, error=0.0001)


def test_active_station_estimates_are_close_to_exact_counts(spark, tables):
    exact = {
        row[:3]: row[3:] for row in rows_of(run_sql(EXACT_ACTIVE_STATIONS, tables))
    }
    actual = {
        row[:3]: row[3:] for row in rows_of(approx_active_stations(spark, tables))
    }
    assert actual == {
        key: pytest.approx(counts, rel=0.03, abs=1) for key, counts in exact.items()
    }


def test_active_station_estimates_are_accurate_at_high_cardinality(spark):
    readings_df = spark.range(400_000).selectExpr(
        "string(id % 7) AS city_name",
        "string(id % 30000) AS station_id",
        "int(id % 3) AS num_bikes_available",
        "timestamp_seconds(id) AS status_timestamp",
    )
    total = activity.approx_active_stations(readings_df).filter("grain = 'all'").first()
    assert total[2:] == (
        400_000,
        pytest.approx(210_000, rel=0.03),
        pytest.approx(70_000, rel=0.03),
    )


def test_empty_input_returns_zero_total_row(spark):
    assert_rows(
        activity.approx_active_stations(readings(spark)), [("all", None, 0, 0, 0)]
    )
