"""Plan short rebalancing moves from stations with a surplus of bikes to stations with a shortage.

Each round uses a larger search radius. It partitions the city into grid cells several radii wide, and within a cell
greedily matches urgent stations first, then the nearest pairs. The grid shifts between rounds, so stations
separated by a cell boundary can be matched later. Any remaining stations, such as those without coordinates,
form a supply queue and a demand queue, where the n-th surplus bike is assigned to the n-th unit of demand.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.columns import STATION_KEY
from dockpulse.functions.places import EARTH_RADIUS_KM, distance_km, grid_cell
from dockpulse.operators.reuse import materialise
from dockpulse.operators.sequences import with_running_aggregates

_MOVES_SCHEMA = "city_name string, from_station string, to_station string, bikes bigint, distance_km double"
_RADII_PER_GRID_CELL = 8


def plan_moves(
    stations: DataFrame,
    reaches_km: Sequence[float] = (1.0, 4.0, 16.0, math.inf),
    max_candidates: int = 1000,
) -> DataFrame:
    """Plan moves of ``bikes`` that offset as much of each city's surpluses and shortages as possible.

    ``stations`` must have ``lat``, ``lon``, ``surplus`` (negative for a shortage) and ``urgent``. Grid cells are
    split into strips of at most ``max_candidates`` stations, which bounds task size without dropping any bikes.
    """
    unbalanced = materialise(
        stations.where(F.col("surplus") != 0).select(
            *STATION_KEY, "lat", "lon", "urgent", "surplus"
        )
    )
    moves_by_round = []
    for round_index, radius_km in enumerate(reaches_km):
        cell = grid_cell(
            F.col("lat"),
            F.col("lon"),
            _RADII_PER_GRID_CELL * radius_km,
            shift=round_index / 3,
        )
        geolocated = unbalanced.where("abs(lat) <= 90 AND abs(lon) <= 180")
        geolocated = geolocated.withColumn(
            "area", cell if math.isfinite(radius_km) else F.lit("")
        )
        moves_by_round.append(
            materialise(_match_nearest(geolocated, radius_km, max_candidates))
        )
        unbalanced = materialise(_apply_moves(unbalanced, moves_by_round[-1]))
    return reduce(DataFrame.unionByName, moves_by_round, _match_queues(unbalanced))


def _match_nearest(
    stations: DataFrame, radius_km: float, max_candidates: int
) -> DataFrame:
    def match_strip(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("station_id")
        station_ids = pdf.station_id.tolist()
        urgent = pdf.urgent.to_numpy(bool)
        surplus = pdf.surplus.tolist()
        lat = np.radians(pdf.lat.to_numpy())
        lon = np.radians(pdf.lon.to_numpy())
        points = np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )
        sources, targets = np.nonzero(np.outer(pdf.surplus > 0, pdf.surplus < 0))
        chords = np.linalg.norm(points[sources] - points[targets], axis=1)
        distances = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chords / 2, 1))
        order = np.lexsort((distances, ~(urgent[sources] | urgent[targets])))

        moves = []
        for pair in order[distances[order] <= radius_km]:
            source, target = sources[pair], targets[pair]
            if bikes := min(surplus[source], -surplus[target]):
                surplus[source] -= bikes
                surplus[target] += bikes
                moves.append(
                    (
                        pdf.city_name.iloc[0],
                        station_ids[source],
                        station_ids[target],
                        bikes,
                        distances[pair],
                    )
                )
        return pd.DataFrame(moves)

    cell_key = ["city_name", "area"]
    ranked = with_running_aggregates(
        stations, cell_key, ["lat", "station_id"], sums={"rank": F.lit(1)}
    )
    strips = ranked.withColumn("strip", F.ceil(F.col("rank") / max_candidates))
    return strips.groupBy(*cell_key, "strip").applyInPandas(match_strip, _MOVES_SCHEMA)


def _match_queues(stations: DataFrame) -> DataFrame:
    """Give each station an interval of cumulative supply or demand, and emit a move for each source-target overlap."""
    city_key = ["city_name"]
    is_source = F.col("gives")
    quantity = F.abs("surplus")
    flagged = stations.withColumns(
        {"gives": F.col("surplus") > 0, "can_wait": ~F.col("urgent")}
    )
    queued = with_running_aggregates(
        flagged,
        [*city_key, "gives"],
        ["can_wait", "station_id"],
        sums={"end": quantity},
    )

    interval = F.struct("end", "station_id", "lat", "lon")
    intervals = {
        "giver": F.when(is_source, interval),
        "taker": F.when(~is_source, interval),
    }
    paired = with_running_aggregates(
        queued.withColumn("start", F.col("end") - quantity),
        city_key,
        ["start", "gives"],
        maxima=intervals,
    )
    source, target = F.col("giver"), F.col("taker")
    return paired.where(
        (source["end"] > F.col("start")) & (target["end"] > F.col("start"))
    ).select(
        "city_name",
        source["station_id"].alias("from_station"),
        target["station_id"].alias("to_station"),
        (F.least(source["end"], target["end"]) - F.col("start")).alias("bikes"),
        distance_km(source, target).alias("distance_km"),
    )


def _apply_moves(stations: DataFrame, moves: DataFrame) -> DataFrame:
    def station_delta(station_col: str, delta: Column) -> Column:
        return F.struct(F.col(station_col).alias("station_id"), delta.alias("gain"))

    deltas = F.array(
        station_delta("from_station", -F.col("bikes")),
        station_delta("to_station", F.col("bikes")),
    )
    net_deltas = (
        moves.select("city_name", F.inline(deltas))
        .groupBy(*STATION_KEY)
        .agg(F.sum("gain").alias("gain"))
    )
    updated = stations.join(net_deltas, STATION_KEY, "left").withColumn(
        "surplus", F.col("surplus") + F.zeroifnull("gain")
    )
    return updated.where(F.col("surplus") != 0).drop("gain")
