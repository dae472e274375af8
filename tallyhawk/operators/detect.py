"""Anomaly detectors over daily totals.

Every detector reads *daily totals*: one row per (entity, order_date) that has
at least one clean line, with the day's summed value in ``total``.  Building
them is the only step that touches the fact table; it is a partial + final
hash aggregate, so the windows below only ever see one row per entity-day.
Windows are partitioned by entity, so each entity's series is scanned once in
date order; the series length is bounded by the number of calendar days.

Frames count observed rows, not calendar days, and include the current row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.functions.numbers import fixed, r2, text2
from tallyhawk.schemas import ANOMALY_COLUMNS
from tallyhawk.session import pin

GROUP_LEVELS = ("region", "category")
# Observed days that a detector looks at, the tested one included.
ZSCORE_WINDOW = 30
IQR_WINDOW = 14


def daily_totals(clean: DataFrame, group: str | None = None, value: str = "sales") -> DataFrame:
    """Sum of ``value`` and line count per observed (entity, order_date).

    With no group the entity is 'All'.  Rows with a null group value are left
    out; a day whose values are all null totals 0.
    """
    src = clean if group is None else clean.where(F.col(group).isNotNull())
    entity = F.lit("All") if group is None else F.col(group)
    return (src.groupBy(entity.alias("entity"), F.col("order_date"))
            .agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("total"),
                 F.count(F.lit(1)).alias("lines")))


def daily_grain(clean: DataFrame, value: str = "sales") -> DataFrame:
    """Pre-aggregate clean lines to (order_date, region, category) once.

    Several detectors need totals by region, by category and overall; they are
    re-aggregated from this small table instead of rescanning the facts.
    """
    return (clean.groupBy("order_date", "region", "category")
            .agg(F.sum(value).alias("total"), F.count(F.lit(1)).alias("lines")))


def totals_from_grain(grain: DataFrame, group: str | None = None) -> DataFrame:
    """Daily totals for ``group`` (or overall) from ``daily_grain`` output."""
    src = grain if group is None else grain.where(F.col(group).isNotNull())
    entity = F.lit("All") if group is None else F.col(group)
    return (src.groupBy(entity.alias("entity"), F.col("order_date"))
            .agg(F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"),
                 F.sum("lines").alias("lines")))


def anomaly_id(detector: str, entity: Column, day: Column, score: Column) -> Column:
    """'{detector}_{entity with spaces as _}_{YYYY-MM-DD}_s{floor(score)}'."""
    return F.concat(F.lit(detector + "_"), F.replace(entity, F.lit(" "), F.lit("_")),
                    F.lit("_"), F.date_format(day, "yyyy-MM-dd"),
                    F.lit("_s"), F.floor(score).cast("string"))


def _records(df: DataFrame, **cols: Column) -> DataFrame:
    return df.select(*[cols[name].alias(name) for name in ANOMALY_COLUMNS])


def _series(entity: str = "entity") -> Window:
    return Window.partitionBy(entity).orderBy("order_date")


def trailing_z(daily: DataFrame, window: int = ZSCORE_WINDOW) -> DataFrame:
    """Each day's z against the last ``window`` days, itself included; null on the first day.

    A deviation of 0 becomes 1.
    """
    w = _series().rowsBetween(-(window - 1), 0)
    stats = daily.select(
        "entity", "order_date", F.col("total").alias("x"),
        F.avg("total").over(w).alias("mean"),
        F.stddev_samp("total").over(w).alias("sd"))
    sd = F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd"))
    return stats.withColumn("z", (F.col("x") - F.col("mean")) / sd)


def detect_zscore(daily: DataFrame, window: int = ZSCORE_WINDOW, threshold: float = 3.0,
                  metric: str = "sales") -> DataFrame:
    """Days whose trailing z-score is beyond ``threshold``; never the first day."""
    flagged = trailing_z(daily, window).where(F.abs("z") > threshold)
    score = r2(F.abs("z"))
    return _records(
        flagged,
        anomaly_id=anomaly_id("zscore", F.lit("Global"), F.col("order_date"), score),
        level=F.lit("global"), entity_id=F.lit("All_Regions"),
        period_start=F.col("order_date"), period_end=F.col("order_date"),
        metric=F.lit(metric), value=F.col("x"), expected=r2(F.col("mean")),
        score=score, detector=F.lit("zscore"),
        reason=F.concat(F.lit("Spike detected (Z="), text2(score), F.lit(")")),
        context=F.create_map(F.lit("window_mean"), r2(F.col("mean")),
                             F.lit("window_std"), r2(F.col("sd")),
                             F.lit("threshold"), F.lit(float(threshold))))


def _quantile(sorted_values: Column, q: float) -> Column:
    """Linear-interpolation quantile of a sorted array (position (n-1)*q)."""
    n = F.size(sorted_values)
    h = (n - 1) * F.lit(q)
    i = F.floor(h).cast("int")
    lo = F.element_at(sorted_values, i + 1)
    hi = F.element_at(sorted_values, F.least(i + 2, n))
    return lo + (hi - lo) * (h - i)


def trailing_quartiles(daily: DataFrame, window: int = IQR_WINDOW) -> DataFrame:
    """Q1, Q3 and IQR of each entity's last ``window`` observed days.

    They come from the sorted frame values, which is exact and independent of
    how the frame was accumulated.
    """
    w = _series().rowsBetween(-(window - 1), 0)
    frame = daily.select("entity", "order_date", F.col("total").alias("x"),
                         F.array_sort(F.collect_list("total").over(w)).alias("frame"))
    return (frame.select("entity", "order_date", "x",
                         _quantile(F.col("frame"), 0.25).alias("q1"),
                         _quantile(F.col("frame"), 0.75).alias("q3"))
            .withColumn("iqr", F.col("q3") - F.col("q1")))


def outside_fences(k: Column) -> Column:
    """Whether a day of ``trailing_quartiles`` isn't negative and lies beyond its Tukey fences.

    lower = max(Q1 - k*IQR, Q1/4), upper = Q3 + k*IQR.
    """
    x = F.col("x")
    lower = F.greatest(F.col("q1") - k * F.col("iqr"), F.col("q1") * 0.25)
    return (x >= 0) & ((x < lower) | (x > F.col("q3") + k * F.col("iqr")))


def detect_iqr(daily: DataFrame, level: str = "region", window: int = IQR_WINDOW, k: float = 1.5,
               metric: str = "sales") -> DataFrame:
    """Days outside the rolling Tukey fences of their entity."""
    x = F.col("x")
    flagged = trailing_quartiles(daily, window).where(outside_fences(F.lit(k)))
    quart = F.when(x > F.col("q3"), F.col("q3")).otherwise(F.col("q1"))
    iqr = F.when(F.col("iqr") == 0, F.lit(1.0)).otherwise(F.col("iqr"))
    score = r2(F.abs(x - quart) / iqr)
    return _records(
        flagged,
        anomaly_id=anomaly_id("iqr", F.col("entity"), F.col("order_date"), score),
        level=F.lit(level), entity_id=F.col("entity"),
        period_start=F.col("order_date"), period_end=F.col("order_date"),
        metric=F.lit(metric), value=x, expected=r2(quart), score=score,
        detector=F.lit("iqr"),
        reason=F.concat(F.lit("Outside Tukey Fence (Score="), text2(score), F.lit(")")),
        context=F.create_map(F.lit("Q1"), r2(F.col("q1")), F.lit("Q3"), r2(F.col("q3")),
                             F.lit("IQR"), r2(F.col("iqr"))))


def day_changes(daily: DataFrame) -> DataFrame:
    """Relative change ``p`` from an entity's previous observed day; null after a day of 0."""
    prev = F.lag("total").over(_series())
    return (daily.select("entity", "order_date", F.col("total").alias("x"), prev.alias("prev"))
            .where(F.col("prev").isNotNull())
            .withColumn("p", F.when(F.col("prev") != 0,
                                    (F.col("x") - F.col("prev")) / F.col("prev"))))


def rise_from_zero() -> Column:
    """Whether a day of ``day_changes`` rose from 0."""
    return (F.col("prev") == 0) & (F.col("x") > 0)


def detect_pct_drop(daily: DataFrame, threshold: float = 0.5, level: str = "category",
                    metric: str = "sales") -> DataFrame:
    """Day-over-day fall against the previous observed day, beyond ``threshold``."""
    p = F.col("p")
    flagged = day_changes(daily).where(p < -threshold)
    score = F.least(F.lit(10.0), 10 * F.abs(p))
    return _records(
        flagged,
        anomaly_id=anomaly_id("pct_drop", F.col("entity"), F.col("order_date"), score),
        level=F.lit(level), entity_id=F.col("entity"),
        period_start=F.col("order_date"), period_end=F.col("order_date"),
        metric=F.lit(metric), value=F.col("x"), expected=F.col("prev"), score=score,
        detector=F.lit("pct_drop"),
        reason=F.concat(F.lit("Extreme drop: "), fixed(p * 100, 1), F.lit("% from "),
                        fixed(F.col("prev"), 0), F.lit(" to "), fixed(F.col("x"), 0)),
        context=F.create_map(F.lit("pct_change"), p))


def detect_pct_spike(daily: DataFrame, threshold: float = 0.5, level: str = "category",
                     metric: str = "sales") -> DataFrame:
    """Day-over-day rise beyond ``threshold``; a rise from 0 is infinite (score 10)."""
    p = F.col("p")
    infinite = rise_from_zero()
    flagged = day_changes(daily).where((p > threshold) | infinite)
    score = F.when(infinite, F.lit(10.0)).otherwise(F.least(F.lit(10.0), 5 * p))
    pct_text = F.when(infinite, F.lit("inf")).otherwise(fixed(p * 100, 1))
    return _records(
        flagged,
        anomaly_id=anomaly_id("pct_spike", F.col("entity"), F.col("order_date"), score),
        level=F.lit(level), entity_id=F.col("entity"),
        period_start=F.col("order_date"), period_end=F.col("order_date"),
        metric=F.lit(metric), value=F.col("x"), expected=F.col("prev"), score=score,
        detector=F.lit("pct_spike"),
        reason=F.concat(F.lit("Extreme spike: +"), pct_text, F.lit("% from "),
                        fixed(F.col("prev"), 0), F.lit(" to "), fixed(F.col("x"), 0)),
        context=F.create_map(F.lit("pct_change"), F.when(~infinite, p)))


def shared_grain(clean: DataFrame) -> DataFrame:
    """The daily grain, pinned so every detector reads one aggregate of one scan.

    Without pinning, Catalyst pushes each detector's null-group filter through
    the aggregate into its own scan, and the facts would be read per detector.
    The grain holds one row per (day, region, category), not per line.
    """
    return pin(daily_grain(clean))


def pipeline_anomalies(clean: DataFrame) -> DataFrame:
    """Detect stage preset: global z-score and IQR by region, at defaults."""
    return grain_anomalies(shared_grain(clean))


def grain_anomalies(grain: DataFrame) -> DataFrame:
    """``pipeline_anomalies`` of lines that are already summed by ``daily_grain``."""
    return (detect_zscore(totals_from_grain(grain))
            .unionByName(detect_iqr(totals_from_grain(grain, "region"), "region")))


def all_anomalies(clean: DataFrame) -> DataFrame:
    """Union of every detector at its defaults, without de-duplication."""
    grain = shared_grain(clean)
    by_category = totals_from_grain(grain, "category")
    return (detect_zscore(totals_from_grain(grain))
            .unionByName(detect_iqr(totals_from_grain(grain, "region"), "region"))
            .unionByName(detect_iqr(by_category, "category"))
            .unionByName(detect_pct_drop(by_category))
            .unionByName(detect_pct_spike(by_category)))


def evaluation_anomalies(clean: DataFrame) -> DataFrame:
    """Evaluation preset: z-score at 2.0, IQR by region and by category,
    percentage drop at 0.05 and percentage spike at 0.5."""
    grain = shared_grain(clean)
    by_category = totals_from_grain(grain, "category")
    return (detect_zscore(totals_from_grain(grain), threshold=2.0)
            .unionByName(detect_iqr(totals_from_grain(grain, "region"), "region"))
            .unionByName(detect_iqr(by_category, "category"))
            .unionByName(detect_pct_drop(by_category, threshold=0.05))
            .unionByName(detect_pct_spike(by_category, threshold=0.5)))


def anomaly_counts(anomalies: DataFrame, level: str = "region") -> DataFrame:
    """Anomalies per (entity_id, detector) among rows of one level."""
    return (anomalies.where(F.col("level") == level)
            .groupBy("entity_id", "detector").agg(F.count(F.lit(1)).alias("count")))


def top_anomalies(anomalies: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest raw scores across detectors, ranked 1..n."""
    order = [F.col("score").desc(), "anomaly_id", "detector", "level", "entity_id"]
    top = anomalies.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "anomaly_id",
                      "detector", "entity_id", "period_start", "score")


def filter_anomalies(anomalies: DataFrame, min_score: float = 3.0,
                     detectors: list[str] | None = None) -> DataFrame:
    """Rows with score >= min_score from the chosen detectors, highest first."""
    detectors = detectors or ["zscore", "iqr", "pct_drop", "pct_spike"]
    return (anomalies.where((F.col("score") >= min_score) & F.col("detector").isin(detectors))
            .orderBy(F.col("score").desc(), "anomaly_id", "detector", "level", "entity_id")
            .select("anomaly_id", "detector", "level", "entity_id", "period_start",
                    "value", "expected", "score"))


def anomaly_payload(anomalies: DataFrame, n: int = 50) -> DataFrame:
    """One row: the anomaly count and the ``n`` highest (anomaly_id, score)."""
    count = anomalies.agg(F.count(F.lit(1)).alias("anomaly_count"))
    top = (anomalies.orderBy(F.col("score").desc(), "anomaly_id").limit(n)
           .agg(F.sort_array(F.collect_list(F.struct(
               (-F.col("score")).alias("neg"), F.col("anomaly_id"),
               F.col("score")))).alias("items")))
    return count.crossJoin(top).select(
        "anomaly_count",
        F.transform("items", lambda e: F.struct(e["anomaly_id"].alias("anomaly_id"),
                                                e["score"].alias("score"))).alias("top"))


def grains_around(lines: DataFrame, early: Column, value: str = "sales") -> tuple[DataFrame, DataFrame]:
    """The daily grains of the lines that are ``early`` and of all lines, from one scan."""
    both = pin(lines.groupBy("order_date", "region", "category").agg(
        F.sum(F.when(early, F.col(value))).alias("early_total"), F.count_if(early).alias("early_lines"),
        F.sum(value).alias("total"), F.count(F.lit(1)).alias("lines")))
    key = ["order_date", "region", "category"]
    before = both.where("early_lines > 0").select(*key, F.col("early_total").alias("total"), F.col("early_lines").alias("lines"))
    return before, both.select(*key, "total", "lines")


def corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """Anomalies that only one of two detections holds: 'added' if the later one, else 'withdrawn'."""
    key = ["detector", "level", "entity_id", "period_start"]
    rest = ["anomaly_id", "value", "expected", "score"]
    added = after.join(before.select(*key), key, "left_anti").withColumn("change", F.lit("added"))
    withdrawn = before.join(after.select(*key), key, "left_anti").withColumn("change", F.lit("withdrawn"))
    return added.unionByName(withdrawn).select("change", *key, *rest)


def anomaly_incidents(anomalies: DataFrame) -> DataFrame:
    """Merge anomalies of one level and entity on successive days, whichever detectors found them.

    An incident ends before the first calendar day without an anomaly.  Its peak is the
    highest score (ties: the first anomaly_id).
    """
    days = Window.partitionBy("level", "entity_id").orderBy("period_start")
    run = F.date_sub("period_start", F.dense_rank().over(days))
    first = F.struct(-F.col("score"), "anomaly_id")
    return anomalies.withColumn("_run", run).groupBy("level", "entity_id", "_run").agg(
        F.min("period_start").alias("start_date"), F.max("period_start").alias("end_date"),
        F.count(F.lit(1)).alias("anomalies"), F.array_sort(F.collect_set("detector")).alias("detectors"),
        F.min_by("anomaly_id", first).alias("peak_anomaly_id"), F.min_by("score", first).alias("peak_score")).drop("_run")
