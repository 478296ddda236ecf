"""Ordered computations within a run without putting the run in one task.

A window partitioned by ``run_id`` alone sends every row of a run to one
task, and one soak run can hold a large share of all rows.  The helpers here
split each run into ordered blocks (ranges of time or of issue numbers):

1. within a block, an ordinary window over ``(keys, block)`` -- a block holds
   a bounded slice of the run;
2. across blocks, a window over one summary row per block -- a run has as
   many blocks as its length divided by the block width, not as many rows;
3. the two are combined with an equi-join on ``(keys, block)``.

This is the textbook two-pass parallel prefix sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def block_of(order_value: Column, width: int) -> Column:
    """Block number of an integer order value (seq, or microseconds)."""
    return F.floor(order_value / F.lit(int(width))).cast("bigint")


def running_totals(df: DataFrame, keys: list[str], block: str, order: list[Column],
                   values: dict[str, Column]) -> DataFrame:
    """Add inclusive running sums of ``values`` per ``keys`` in ``(block, *order)`` order.

    ``block`` must be non-decreasing in ``order``.  Each output column
    ``name`` holds the sum over all rows of the same keys up to and
    including this row.  The rows are shuffled once, by ``(keys, block)``;
    the block totals are aggregated from that same partitioning, and only
    the small per-block offsets move again.
    """
    staged = df.select("*", *[v.alias(f"_v_{k}") for k, v in values.items()])
    inside = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = staged.select(
        "*", *[F.sum(f"_v_{k}").over(inside).alias(f"_loc_{k}") for k in values])
    block_totals = (local.groupBy(*keys, block)
                    .agg(*[F.sum(f"_v_{k}").alias(f"_bt_{k}") for k in values]))
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = block_totals.select(
        *keys, block,
        *[F.coalesce(F.sum(f"_bt_{k}").over(before), F.lit(0)).alias(f"_off_{k}") for k in values])
    joined = local.join(offsets, [*keys, block], "inner")
    return joined.select(
        *df.columns, *[(F.col(f"_off_{k}") + F.col(f"_loc_{k}")).alias(k) for k in values])


def previous_value(df: DataFrame, keys: list[str], block: str, value: str,
                   name: str = "previous") -> DataFrame:
    """Add the previous distinct ``value`` per ``keys`` (NULL for the first).

    ``df`` holds distinct ``(keys, value)`` rows and ``block`` is
    non-decreasing in ``value``.
    """
    inside = Window.partitionBy(*keys, block).orderBy(value)
    local = df.withColumn("_local_prev", F.lag(value).over(inside))
    bounds = local.groupBy(*keys, block).agg(F.max(value).alias("_block_max"))
    across = Window.partitionBy(*keys).orderBy(block)
    carried = bounds.select(*keys, block, F.lag("_block_max").over(across).alias("_carried"))
    return (local.join(carried, [*keys, block], "inner")
            .withColumn(name, F.coalesce(F.col("_local_prev"), F.col("_carried")))
            .drop("_local_prev", "_carried"))


def global_numbering(df: DataFrame, group: str, order: str, name: str = "row_number",
                     group_block: int = 4096, order_block: int = 65536) -> DataFrame:
    """Number rows 1..N in ``(group, order)`` order without gaps, at any skew.

    Three levels, none of which puts many rows in one task:

    1. rows are cut into blocks ``(group, order // order_block)``; inside a
       block a ``row_number`` gives the position (a block is bounded);
    2. block sizes get exclusive prefix sums inside ranges of
       ``group_block`` consecutive groups (one row per block);
    3. the range totals get a global exclusive prefix (one row per range).

    The only join of the full data is on the block key, which spreads even a
    group holding a third of all rows.  ``(group, order)`` must be unique.
    """
    rows = df.withColumn("_ob", block_of(F.col(order), order_block))
    inside = Window.partitionBy(group, "_ob").orderBy(order)
    local = rows.withColumn("_pos", F.row_number().over(inside))
    sizes = (local.groupBy(group, "_ob").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_gb", block_of(F.col(group), group_block)))
    in_range = Window.partitionBy("_gb").orderBy(group, "_ob").rowsBetween(
        Window.unboundedPreceding, -1)
    sized = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(in_range), F.lit(0)))
    range_totals = sized.groupBy("_gb").agg(F.sum("_n").alias("_range_n"))
    ranges_before = Window.orderBy("_gb").rowsBetween(Window.unboundedPreceding, -1)
    range_offsets = range_totals.select(
        "_gb", F.coalesce(F.sum("_range_n").over(ranges_before), F.lit(0)).alias("_range_off"))
    offsets = (sized.join(range_offsets, "_gb")
               .select(group, "_ob", (F.col("_range_off") + F.col("_before")).alias("_off")))
    return (local.join(offsets, [group, "_ob"])
            .withColumn(name, (F.col("_off") + F.col("_pos")).cast("bigint"))
            .drop("_ob", "_pos", "_off"))


def consecutive_ids(df: DataFrame, order: list[str], block_width: int = 65536,
                    start: int = 1, name: str = "id") -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order`` without gaps, as auto-increment keys do.

    ``order`` is one integer column, or a group column and an integer column
    within it; values must be unique.
    """
    if len(order) == 1:
        staged = df.withColumn("_id_group", block_of(F.col(order[0]), block_width))
        numbered = global_numbering(staged, "_id_group", order[0], name,
                                    order_block=block_width).drop("_id_group")
    elif len(order) == 2:
        numbered = global_numbering(df, order[0], order[1], name, order_block=block_width)
    else:
        raise ValueError("order takes one or two columns")
    return numbered.withColumn(name, F.col(name) + F.lit(int(start) - 1))
