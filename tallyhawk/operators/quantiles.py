"""Exact quantiles by distributed rank selection.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task.  Here equal values are counted first, so that a frequent value is one
row.  The distinct values are range-partitioned into blocks (sampling balances
the blocks even when one group holds most of them), running offsets over the
small block table locate the blocks holding the target ranks, and only in
those blocks are the counts added up.  Interpolation is linear between the
order statistics at positions floor((n-1)q) and the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.session import pin


def _num_blocks(df: DataFrame, blocks: int | None) -> int:
    if blocks:
        return blocks
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float],
                    group: list[str] | None = None, blocks: int | None = None) -> DataFrame:
    """One row per group with count ``n`` and one column per name in ``probs``.

    Null values are ignored (NaN should be removed by the caller).
    """
    if not group:
        return exact_quantiles(df.withColumn("_all", F.lit(0)), value, probs, ["_all"], blocks).drop("_all")
    v = (df.where(F.col(value).isNotNull()).select(*group, F.col(value).cast("double").alias("v"))
         .groupBy(*group, "v").agg(F.count(F.lit(1)).alias("times")))
    ranged = pin(v.repartitionByRange(_num_blocks(df, blocks), *group, "v")
                 .withColumn("blk", F.spark_partition_id()))
    counts = ranged.groupBy(*group, "blk").agg(F.sum("times").alias("cnt"))
    gw = Window.partitionBy(*group)
    counts = counts.select(
        *group, "blk", "cnt",
        (F.sum("cnt").over(gw.orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("before"),
        F.sum("cnt").over(gw).alias("n"))
    counts = counts.withColumn("before", F.coalesce("before", F.lit(0)))
    # One target row per (group, quantile name, side) with its 0-based global rank.
    names = list(probs)
    targets = counts.select(*group, "n").distinct().select(
        *group, "n", F.explode(F.array(*[F.struct(F.lit(k).alias("name"), F.lit(float(q)).alias("q"))
                                         for k, q in probs.items()])).alias("t"))
    targets = targets.select(*group, "n", F.col("t.name").alias("name"),
                             ((F.col("n") - 1) * F.col("t.q")).alias("h"))
    targets = targets.select(*group, "n", "name", "h",
                             F.explode(F.array(F.floor("h"), F.least(F.floor("h") + 1, F.col("n") - 1)))
                             .alias("rank"))
    located = targets.join(counts.select(*group, "blk", "cnt", "before"), group, "inner").where(
        (F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("cnt")))
    wanted = located.select(*group, "blk").distinct()
    chosen = ranged.join(wanted, group + ["blk"], "left_semi")
    bw = Window.partitionBy(*group, "blk").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    numbered = chosen.select(*group, "blk", "v", "times", F.sum("times").over(bw).alias("upto"))
    picked = located.join(numbered, group + ["blk"], "inner").where(
        (F.col("rank") - F.col("before") < F.col("upto"))
        & (F.col("rank") - F.col("before") >= F.col("upto") - F.col("times")))
    per_name = picked.groupBy(*group, "n", "name", "h").agg(
        F.min_by("v", "rank").alias("lo"), F.max_by("v", "rank").alias("hi"))
    interp = per_name.select(*group, "n", "name",
                             (F.col("lo") + (F.col("hi") - F.col("lo")) * (F.col("h") - F.floor("h")))
                             .alias("value"))
    wide = interp.groupBy(*group, "n").pivot("name", names).agg(F.first("value"))
    return wide
