"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.scratch import Materialiser
from dockpulse.operators.joins import skew_join


def connected_components(links_df: DataFrame, materialise: Materialiser) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each ``node`` to its ``root``, the smallest node in its component.

    Roots themselves are omitted. Each step uses partial aggregation to reduce high-degree nodes before the shuffle,
    then a join that adaptive query execution can split, so no adjacency list has to fit in one task. Converges in a
    logarithmic number of iterations.
    """
    oriented_df = links_df.filter("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges_df = materialise(oriented_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialise(_small_star(materialise(_large_star(edges_df))))
    return edges_df.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("high", "low")
    return skew_join(edges_df, min_neighbours_df, ["low"], "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = skew_join(edges_df, _find_min_neighbours(edges_df), ["high"])
    return joined_df.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees_df.filter("degree > 1 AND is_high = 1").isEmpty()
