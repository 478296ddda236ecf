"""Exact order statistics per group without gathering a group in one task.

Nearest-rank percentiles need the k-th smallest value of a group.  Instead
of collecting the group's values:

1. values are counted per (group, value) -- combined map-side, and spread over
   tasks by value;
2. the counts get running sums inside blocks of the value range, and the
   block totals get prefix sums per group (one row per block).  A block has
   at most ``VALUE_BLOCK`` rows, however often its values occur;
3. the group size and the target ranks ride on that small per-block table,
   so the only join of the counted values is on (group, block), which
   spreads even a group holding a third of all rows;
4. the answer is the smallest value whose running count reaches the rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benchscope.operators.sequences import block_of

VALUE_BLOCK = 4096


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Occurrences ``count`` of each non-NULL ``value`` per ``keys``."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("count")))


def nearest_rank_percentiles(df: DataFrame, keys: list[str], value: str,
                             percents: list[int], counts: str | None = None) -> DataFrame:
    """Per ``keys``: ``n``; ``p<q>`` = the ceil(q * n / 100)-th smallest non-NULL
    ``value`` (an integer column) for each q in ``percents``; and ``max``.

    With ``counts``, each row stands for that many occurrences of its value
    (as produced by ``value_counts``).
    """
    weight = F.col(counts) if counts else F.lit(1)
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*keys, value).agg(F.sum(weight).cast("bigint").alias("_c"))
               .withColumn("_vb", block_of(F.col(value), VALUE_BLOCK)))
    inside = Window.partitionBy(*keys, "_vb").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = counted.withColumn("_loc", F.sum("_c").over(inside))
    blocks = local.groupBy(*keys, "_vb").agg(F.sum("_c").alias("_bt"), F.max(value).alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy("_vb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_off", F.coalesce(F.sum("_bt").over(before), F.lit(0)))
    sizes = blocks.groupBy(*keys).agg(F.sum("_bt").alias("n"), F.max("_bmax").alias("max"))
    # ceil(q * n / 100) in integer arithmetic
    ranks = [F.floor((F.lit(q) * F.col("n") + F.lit(99)) / F.lit(100)).cast("bigint").alias(f"_k{q}")
             for q in percents]
    targets = offsets.join(sizes.select(*keys, *ranks), keys).drop("_bt", "_bmax")
    running = local.join(targets, [*keys, "_vb"]).withColumn("_cum", F.col("_off") + F.col("_loc"))
    picks = (running.groupBy(*keys)
             .agg(*[F.min(F.when(F.col("_cum") >= F.col(f"_k{q}"), F.col(value))).alias(f"p{q}")
                    for q in percents]))
    return sizes.join(picks, keys).select(*keys, "n", *[f"p{q}" for q in percents], "max")
