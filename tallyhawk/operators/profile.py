"""Data profiling: overview, null counts, numeric summaries, histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.operators.quantiles import exact_quantiles

NUMERIC_MEASURES = ["sales", "quantity", "discount", "profit"]
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def dataset_overview(clean: DataFrame) -> DataFrame:
    """Rows, columns, first and last order date and total sales of clean lines."""
    return clean.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(clean.columns)).cast("int").alias("column_count"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total_sales"))


def null_counts(raw: DataFrame, limit: int = 20) -> DataFrame:
    """Type and null count per column, most nulls first (ties by name), first ``limit``."""
    counts = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns])
    rows = [F.struct(F.lit(f.name).alias("column"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f.name).cast("bigint").alias("null_count"))
            for f in raw.schema.fields]
    return (counts.select(F.inline(F.array(*rows)))
            .orderBy(F.col("null_count").desc(), F.col("column")).limit(limit))


def _moments(df: DataFrame, columns: list[str]) -> DataFrame:
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__std"), F.min(c).cast("double").alias(f"{c}__min"),
                 F.max(c).cast("double").alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__count").alias("count"),
                     F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"),
                     F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
            for c in columns]
    return wide.select(F.inline(F.array(*rows)))


def _long(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, v) pairs of the non-null values of ``columns``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v"))
                      for c in columns])
    return df.select(F.inline(pairs)).where(F.col("v").isNotNull())


def numeric_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column."""
    columns = [c for c in (columns or NUMERIC_MEASURES) if c in df.columns]
    quarts = exact_quantiles(_long(df, columns), "v", QUARTILES, group=["column"]).drop("n")
    return (_moments(df, columns).join(quarts, "column", "left")
            .select("column", "count", "mean", "std", "min", "p25", "p50", "p75", "max"))


# Size of a quantile sketch: ranks are off by less than 0.5 % of the count.
SKETCH_K = 1000


def sketch_measures(df: DataFrame, day: str, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, squared deviations, bounds and a quantile sketch of each measure per ``day``.

    These can be merged, so any period is summed up from its days.
    """
    columns = [c for c in (columns or NUMERIC_MEASURES) if c in df.columns]
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns])
    return df.select(F.col(day).alias("day"), F.inline(pairs)).groupBy("day", "column").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), (F.var_pop("v") * F.count("v")).alias("deviations"),
        F.min("v").alias("min"), F.max("v").alias("max"), F.kll_sketch_agg_double("v", SKETCH_K).alias("sketch"))


def summary_from_sketches(days: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """As ``numeric_summary``, from ``sketch_measures``; the quartiles are values that occur, near the exact rank."""
    n = F.col("count")
    whole = days.where(n > 0).groupBy("column").agg(
        F.sum("count").alias("count"), (F.sum(n * F.col("mean")) / F.sum("count")).alias("mean"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch"))
    between = days.where(n > 0).join(whole.select("column", F.col("mean").alias("all_mean")), "column").groupBy("column").agg(
        F.sum(F.col("deviations") + n * (F.col("mean") - F.col("all_mean")) ** 2).alias("deviations"))
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUARTILES.items()]
    names = days.sparkSession.createDataFrame([(c,) for c in columns or NUMERIC_MEASURES], "column string")
    return names.join(whole.join(between, "column").withColumns({"std": F.when(n > 1, F.sqrt(F.col("deviations") / (n - 1)))}), "column", "left").select(
        "column", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", *quartiles, "max")


def equal_width_histogram(df: DataFrame, value: str, bins: int = 60) -> DataFrame:
    """Equal-width bins between min and max of non-null ``value``; the last bin is closed.

    Only the two bounds travel to the bins, as a scalar subquery.
    """
    v = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    bounds = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    width = (hi - lo) / bins
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - lo) / width).cast("int") + 1, F.lit(bins)))
    counts = v.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        F.col("bin").cast("int").alias("bin"),
        (lo + (F.col("bin") - 1) * width).alias("bin_start"),
        (lo + F.col("bin") * width).alias("bin_end"),
        "count")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` exactly as stored."""
    return df.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()
