"""Partition a corpus into evenly sized shards, co-locating linked documents.

Uses balanced label propagation (Ugander and Backstrom, 2013). Each round proposes moving every linked document to the
shard with the most of its neighbours, then accepts as many moves as the shard quotas allow. Unlinked documents can go
in any shard, so they skip propagation and are assigned afterwards to balance the load.
"""

import itertools
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.prefix_sums import with_exclusive_prefix_sum
from dockpulse.llm.scratch import Materialiser, workspace
from dockpulse.llm.text import text_or_empty
from dockpulse.operators.joins import skew_join

# Quotas are enforced on the driver using aggregates per shard pair, so the number of shards must be bounded.
MAX_SHARDS = 512

_GAIN_LEVELS = 4
_MOVE_BUCKETS = 8192


class MoveBucket(NamedTuple):
    """Moves between two shards that are accepted or rejected as a unit. Higher ``priority`` means higher gain."""

    priority: int
    source: int
    target: int
    size: int


@dataclass(frozen=True)
class ShardQuotas:
    """Shard size limits: none may grow beyond ``capacity``, and ``filler`` bytes must suffice to fill all to ``floor``."""

    floor: float
    capacity: float
    filler: int

    def grant(
        self, loads: list[int], buckets: list[MoveBucket]
    ) -> tuple[set[MoveBucket], list[int]]:
        """Return the accepted move buckets and the resulting shard loads.

        Starts by accepting every bucket, then rejects the lowest-priority ones until the quotas are met. Outgoing
        moves free capacity for incoming ones. A shard that already violates its quota gets no worse.
        """
        accepted, new_loads = set(buckets), list(loads)
        incoming = defaultdict(list)
        outgoing = defaultdict(list)
        for bucket in sorted(buckets, reverse=True):
            incoming[bucket.target].append(bucket)
            outgoing[bucket.source].append(bucket)
            new_loads[bucket.source] -= bucket.size
            new_loads[bucket.target] += bucket.size

        shards = range(len(loads))
        max_shortfall = max(self.filler, self._shortfall(loads))
        while True:
            overloaded = next(
                (
                    shard
                    for shard in shards
                    if new_loads[shard] > max(self.capacity, loads[shard])
                ),
                None,
            )
            if overloaded is not None:
                bucket = incoming[overloaded].pop()
            elif self._shortfall(new_loads) > max_shortfall:
                shrinking_shards = (
                    shard for shard in shards if new_loads[shard] < loads[shard]
                )
                bucket = outgoing[
                    min(shrinking_shards, key=lambda shard: new_loads[shard])
                ].pop()
            else:
                return accepted, new_loads
            if bucket in accepted:
                accepted.remove(bucket)
                new_loads[bucket.source] += bucket.size
                new_loads[bucket.target] -= bucket.size

    def _shortfall(self, loads: list[int]) -> float:
        return sum(max(self.floor - load, 0) for load in loads)


def measure_texts(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` (UTF-8 bytes plus a separator), ``text_crc32`` and MD5 ``digest``."""
    encoded = text_or_empty().cast("binary")
    return docs.select(
        F.col("doc_id").cast("long"),
        (F.length(encoded).cast("long") + 1).alias("size"),
        F.crc32(encoded).alias("text_crc32"),
        F.unhex(F.md5(encoded)).alias("digest"),
    )


def build_group_edges(items: DataFrame, group_col: str) -> DataFrame:
    """Build edges (``a``, ``b``) from each ``doc_id`` to the smallest one with the same non-null ``group_col``.

    Each group forms a star graph rather than a clique.
    """
    members = items.select(F.col(group_col).alias("group"), F.col("doc_id").alias("a"))
    hubs = (
        members.groupBy("group")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter("b < last")
    )
    return skew_join(members, hubs, ["group"]).filter("a != b").select("a", "b")


def assign_shards(
    items: DataFrame,
    links: DataFrame,
    n_shards: int,
    slack: float = 0.01,
    max_rounds: int = 12,
) -> DataFrame:
    """Assign each row of ``items`` (``doc_id``, ``size``) a ``shard`` and a consecutive, zero-based ``slot`` in it.

    ``links`` holds undirected edges between the ids ``a`` and ``b``. Shard sizes are within ``slack`` of the mean, plus
    or minus one document; larger groups are split. Slots are in hash order, and the result is deterministic.

    Edges are deduplicated, and self-loops and edges to null or unknown ids are ignored. Linked rows with the same id
    move together, but each row gets its own slot. A null or negative size counts as 0. Existing ``shard`` and ``slot``
    columns are overwritten. Other columns are preserved and go through the shuffle, so drop text columns first. Empty
    input returns an empty result.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"n_shards must be between 1 and {MAX_SHARDS}")
    with workspace(items.sparkSession) as materialise:
        rows = materialise(
            items.drop("shard", "slot").select(
                F.col("doc_id").alias("node"),
                F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size"),
                F.xxhash64("doc_id").alias("draw"),
                F.monotonically_increasing_id().alias("serial"),
                F.struct("*").alias("item"),
            )
        )
        both_directions = F.array(
            *(
                F.struct(F.col(x).alias("node"), F.col(y).alias("neighbour"))
                for x, y in ("ab", "ba")
            )
        )
        edges = materialise(
            links.filter("a != b").select(F.inline(both_directions)).distinct()
        )
        linked = skew_join(rows, edges.select("node").distinct(), ["node"], "left_semi")
        nodes = materialise(
            linked.groupBy("node", "draw").agg(F.sum("size").alias("size"))
        )

        total, mean_size = rows.agg(
            F.zeroifnull(F.sum("size")), F.zeroifnull(F.avg("size"))
        ).first()
        quotas = ShardQuotas(
            (1 - slack) * total / n_shards,
            (1 + slack) * total / n_shards,
            total - _total_bytes(nodes),
        )
        labels = _distribute_rows(nodes, ["draw", "node"], [0] * n_shards, materialise)
        labels = _propagate_labels(
            labels, edges, quotas, n_shards, max_rounds, materialise
        )

        labelled = materialise(
            rows.join(labels.select("node", "shard"), "node", "left")
        )
        order_cols = ["draw", "size", "serial"]
        assigned = labelled.filter("shard IS NOT NULL")
        # Assign large documents first so that small ones can correct the remaining imbalance.
        for size_filter in (F.col("size") > mean_size, F.col("size") <= mean_size):
            unassigned = labelled.filter(F.col("shard").isNull() & size_filter)
            assigned = assigned.unionByName(
                _distribute_rows(
                    unassigned, order_cols, _loads(assigned, n_shards), materialise
                )
            )
        return with_exclusive_prefix_sum(
            assigned, ["shard"], order_cols, F.lit(1), "slot"
        ).select("item.*", "shard", "slot")


def _total_bytes(df: DataFrame) -> int:
    return df.agg(F.zeroifnull(F.sum("size"))).first()[0]


def _loads(df: DataFrame, n_shards: int) -> list[int]:
    sizes = dict(df.groupBy("shard").agg(F.sum("size")).collect())
    return [sizes.get(shard, 0) for shard in range(n_shards)]


def _distribute_rows(
    df: DataFrame, order_cols: list[str], loads: list[int], materialise: Materialiser
) -> DataFrame:
    """Assign rows to shards so that sizes are as balanced as possible, given the existing ``loads``."""
    total_size = _total_bytes(df)
    target_load = min(
        (total_size + prefix_sum) / (n + 1)
        for n, prefix_sum in enumerate(itertools.accumulate(sorted(loads)))
    )
    bounds = list(itertools.accumulate(max(target_load - load, 0.0) for load in loads))
    midpoint = F.col("before") + F.col("size") / 2
    shard = F.least(
        F.size(F.filter(F.lit(bounds), lambda bound: bound <= midpoint)),
        F.lit(len(loads) - 1),
    )
    with_offsets = with_exclusive_prefix_sum(
        df, [], order_cols, F.col("size"), "before", materialise
    )
    return materialise(with_offsets.withColumn("shard", shard).drop("before"))


def _propagate_labels(
    labels: DataFrame,
    edges: DataFrame,
    quotas: ShardQuotas,
    n_shards: int,
    max_rounds: int,
    materialise: Materialiser,
) -> DataFrame:
    """Propagate labels and return those with the smallest edge cut. Stop early after two rounds without improvement."""
    loads = _loads(labels, n_shards)
    best_labels = labels
    best_cut = None
    best_round = 0
    for round_number in range(max_rounds + 1):
        proposals = materialise(
            _propose_moves(labels, edges).withColumn(
                "priority", _move_priority(round_number, n_shards)
            )
        )
        totals = (
            proposals.groupBy("priority", "shard", "target")
            .agg(F.sum("size"), F.sum("cut"))
            .collect()
        )
        cut = sum(row[4] for row in totals)
        if best_cut is None or cut < best_cut:
            best_labels = labels
            best_cut = cut
            best_round = round_number
        if round_number in (max_rounds, best_round + 2) or all(
            row["shard"] == row["target"] for row in totals
        ):
            break

        accepted, loads = quotas.grant(
            loads,
            [MoveBucket(*row[:4]) for row in totals if row["priority"] is not None],
        )
        bucket_ids = [
            (bucket.priority * n_shards + bucket.source) * n_shards + bucket.target
            for bucket in accepted
        ]
        bucket_ids_sql = ", ".join(map(str, [-1, *bucket_ids]))
        is_accepted = F.expr(
            f"(priority * {n_shards} + shard) * {n_shards} + target IN ({bucket_ids_sql})"
        )
        labels = proposals.select(
            "node",
            "size",
            F.when(is_accepted, F.col("target"))
            .otherwise(F.col("shard"))
            .alias("shard"),
        )
    return best_labels


def _propose_moves(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's ``target`` shard (most neighbours), the ``gain`` of moving there and its ``cut`` edge count."""
    votes = edges.join(
        labels.select(F.col("node").alias("neighbour"), "shard"), "neighbour"
    )
    vote_counts = (
        votes.unionByName(
            labels.select("node", "shard", "size"), allowMissingColumns=True
        )
        .groupBy("node", "shard")
        .agg(
            F.count("neighbour").alias("votes"),
            F.min("neighbour").alias("eldest"),
            F.max("size").alias("size"),
        )
    )
    is_current_shard = F.col("size").isNotNull()
    nodes = vote_counts.groupBy("node").agg(
        F.max("size").alias("size"),
        F.max(F.when(is_current_shard, F.col("shard"))).alias("shard"),
        F.max(F.when(is_current_shard, F.col("votes"))).alias("at_home"),
        F.sum("votes").alias("degree"),
        F.max(
            F.struct(
                "votes", is_current_shard, F.bitwise_not("eldest"), "eldest", "shard"
            )
        ).alias("best"),
    )
    return nodes.filter("size IS NOT NULL").selectExpr(
        "node",
        "size",
        "shard",
        "best.shard AS target",
        "best.votes - at_home AS gain",
        "degree - at_home AS cut",
        "best.eldest < node AS follows_elder",
    )


def _move_priority(round_number: int, n_shards: int) -> Column:
    """Return a node's move priority, or null if it does not move in this round.

    The priority is the gain level, salted with a hash to keep move buckets small. Neighbours that move simultaneously
    would just swap shards, so the first round only allows moves towards a smaller id, and later rounds only allow a
    pseudorandom half of the nodes to move.
    """
    node_hash = F.xxhash64("node", F.lit(round_number))
    is_eligible = F.col("follows_elder") if round_number == 0 else node_hash < 0
    n_bins = max(_MOVE_BUCKETS // n_shards**2, 1)
    gain_level = F.least(F.floor(F.log2("gain")), F.lit(_GAIN_LEVELS - 1))
    return F.when(
        (F.col("gain") > 0) & is_eligible,
        gain_level * n_bins + F.pmod(node_hash, F.lit(n_bins)),
    )
