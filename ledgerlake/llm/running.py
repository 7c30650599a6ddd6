"""Running totals over groups of any size, and the small tables that they need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def salt(*columns: str, parts: int) -> Column:
    """A number from 0 to ``parts`` - 1 that spreads rows evenly and depends on their values alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(parts)).cast("int")


def running_total(df: DataFrame, group: list[str], blocks: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the same group.

    Rows of a group are ordered by ``blocks``, then ``order``.  Each block is
    summed on its own, so a group of any size is spread over as many tasks as it
    has blocks; only one total per block is then added up within the group.
    Groups and blocks must not be null: plain equality lets the rows stay where the
    sums within blocks have put them, so they are shuffled once.  ``df`` is read twice
    and must return the same rows each time.
    """
    keys = [*group, *blocks]
    in_group = Window.partitionBy(*group).orderBy(*blocks).rowsBetween(Window.unboundedPreceding, -1)
    in_block = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    starts = starts.select(
        *[F.col(key).alias(f"_{key}") for key in keys], F.coalesce(F.sum("_sum").over(in_group), F.lit(0)).alias("_start")
    )
    inner = df.withColumn("_inner", F.coalesce(F.sum(value).over(in_block), F.lit(0)))
    matched = [inner[key] == starts[f"_{key}"] for key in keys]
    return inner.join(starts, matched, "left").withColumn(name, F.col("_start") + F.col("_inner")).select(*df.columns, name)
