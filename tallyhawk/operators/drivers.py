"""What moved sales on an abnormal day: the names whose sales left their usual level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.operators.detect import IQR_WINDOW, ZSCORE_WINDOW

# Kinds of names and the columns that hold them.
KINDS = {"product": "product_id", "customer": "customer_id"}


def _windows(grain: DataFrame, anomalies: DataFrame) -> DataFrame:
    """The region-days that each anomaly's detector looked at, whether they are its own day, and how many days came before."""
    place = grain.select("order_date", "region").distinct()
    days = place.select(F.lit("global").alias("level"), F.lit("All_Regions").alias("entity_id"), "region", "order_date").unionByName(
        place.where(F.col("region").isNotNull()).select(F.lit("region").alias("level"), F.col("region").alias("entity_id"), "region", "order_date"))
    series = Window.partitionBy("level", "entity_id").orderBy("order_date")
    days = days.withColumn("nth", F.dense_rank().over(series))
    key = ["level", "entity_id"]
    own = days.select(*key, F.col("order_date").alias("period_start"), F.col("nth").alias("own_nth")).distinct()
    reach = F.when(F.col("detector") == "zscore", ZSCORE_WINDOW - 1).otherwise(IQR_WINDOW - 1)
    before = F.least(F.col("own_nth") - 1, reach)
    found = anomalies.select("detector", *key, "period_start").join(own, [*key, "period_start"])
    found = found.withColumn("n_before", before).withColumn("nth", F.explode(F.sequence(F.col("own_nth") - F.col("n_before"), "own_nth")))
    return found.join(days, [*key, "nth"]).select(
        "detector", "entity_id", "period_start", "region", "order_date", "n_before", (F.col("nth") == F.col("own_nth")).alias("own"))


def anomaly_drivers(clean: DataFrame, grain: DataFrame, anomalies: DataFrame, n: int = 3) -> DataFrame:
    """For each global z-score and regional IQR anomaly, the ``n`` names of each kind with the largest excess.

    Excess is a name's sales on the day less its mean over the observed days before,
    as far as the detector looks back.  Ties go by name.  ``grain`` is the daily
    grain of ``clean``.  Lines are summed per region, day and name before they meet
    the anomalies, and only the best ``n`` of each task are sent on to be ranked.
    """
    names = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("name")) for kind, c in KINDS.items()])
    sums = (clean.select("order_date", F.col("region").alias("_region"), "sales", F.inline(names))
            .groupBy("order_date", "_region", "kind", "name").agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales")))
    windows = _windows(grain, anomalies).withColumnRenamed("order_date", "_day")
    key = ["detector", "entity_id", "period_start", "kind"]
    moved = sums.join(windows, (F.col("order_date") == F.col("_day")) & F.col("_region").eqNullSafe(F.col("region"))).groupBy(*key, "name").agg(
        F.coalesce(F.sum(F.when(F.col("own"), F.col("sales"))), F.lit(0.0)).alias("actual"),
        (F.coalesce(F.sum(F.when(~F.col("own"), F.col("sales"))), F.lit(0.0)) / F.first("n_before")).alias("usual"))
    moved = moved.withColumn("excess", F.col("actual") - F.col("usual"))
    best = Window.partitionBy(*key).orderBy(F.abs("excess").desc(), "name")
    return moved.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        *key, "rank", "name", "actual", "usual", "excess")
