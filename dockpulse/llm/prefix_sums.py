"""Distributed prefix sums over arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm.scratch import Materialiser, stored
from dockpulse.llm.text import null_safe_join


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
    materialise: Materialiser = stored,
) -> DataFrame:
    """Add ``output_col``, the sum of the integer ``value`` over preceding rows in the group, ordered by ``order_cols``.

    Rows are range-partitioned, so a large group spans many partitions. Prefix sums are computed within each partition,
    and only one total per partition and group is propagated. ``df`` is scanned twice, so it should be cheap to read.
    """
    # Range boundaries are sampled, so materialise the rows to give both consumers below the same partitioning.
    partitioned = materialise(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "range", F.spark_partition_id()
        )
    )

    def sum_preceding(
        amount: Column | str,
        partition_by: Sequence[str | Column],
        order_by: Sequence[str],
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(amount).over(window))

    partition_totals = partitioned.groupBy(*group_cols, "range").agg(
        F.sum(value).alias("amount")
    )
    offsets = partition_totals.select(
        *group_cols,
        "range",
        sum_preceding("amount", group_cols, ["range"]).alias("carried")
    )
    local_sums = partitioned.withColumn(
        output_col, sum_preceding(value, [*group_cols, "range"], order_cols)
    )
    joined = null_safe_join(local_sums, offsets, [*group_cols, "range"])
    return joined.withColumn(output_col, F.col(output_col) + F.col("carried")).drop(
        "range", "carried"
    )
