"""Helpers that avoid recomputing expensive columns and intermediate results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.storage import ensure_checkpoint_dir


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    After a plain ``withColumn``, predicate pushdown inlines the expression into every filter that references the
    column. Wrapping it in a generator prevents this.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
