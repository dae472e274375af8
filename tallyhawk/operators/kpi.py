"""Headline KPIs, period series and top-n rankings over clean lines.

Every KPI is one partial + final aggregate; top-n lists use ``orderBy().limit()``
which Spark runs as a per-partition top-n merged on one task (n rows each).
One-row results are combined with scalar subqueries, never a join of facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FREQS = ("D", "W", "M")


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def kpi_summary(clean: DataFrame) -> DataFrame:
    """Revenue, profit, distinct orders, average order value and margin ratio.

    Money is rounded half up to 2 places and the margin to 4, both computed
    from the unrounded sums; empty input gives zeros.
    """
    sums = clean.agg(_sum0("sales").alias("rev"), _sum0("profit").alias("prof"),
                     F.count_distinct("order_id").alias("orders"))
    return sums.select(
        F.round("rev", 2).alias("revenue"), F.round("prof", 2).alias("profit"),
        F.col("orders").cast("bigint").alias("orders"),
        F.when(F.col("orders") > 0, F.round(F.col("rev") / F.col("orders"), 2))
        .otherwise(F.lit(0.0)).alias("avg_order_value"),
        F.when(F.col("rev") != 0, F.round(F.col("prof") / F.col("rev"), 4))
        .otherwise(F.lit(0.0)).alias("margin"))


def kpi_cards(clean: DataFrame) -> DataFrame:
    """Dashboard cards: sums, line count as orders, margin in percent (unrounded)."""
    sums = clean.agg(_sum0("sales").alias("revenue"), _sum0("profit").alias("profit"),
                     F.count(F.lit(1)).alias("orders"))
    return sums.select(
        "revenue", "profit", "orders",
        F.when(F.col("revenue") > 0, 100 * F.col("profit") / F.col("revenue"))
        .otherwise(F.lit(0.0)).alias("margin_pct"))


def period_label(day: Column, freq: str) -> Column:
    """Period end label: the day (D), the Sunday ending its week (W), month end (M)."""
    if freq == "D":
        return day
    if freq == "W":
        return F.next_day(F.date_sub(day, 1), "Sun")
    if freq == "M":
        return F.last_day(day)
    raise ValueError(f"freq must be one of {FREQS}, got {freq!r}")


def value_by_period(clean: DataFrame, value: str = "sales", freq: str = "D") -> DataFrame:
    """Dense series of summed ``value`` per period; empty periods are 0.

    The calendar is generated from the min and max order date, so its size is
    bounded by the calendar span, not by the number of lines.
    """
    label = period_label(F.col("order_date"), freq)
    sums = clean.groupBy(label.alias("period")).agg(_sum0(value).alias("value"))
    bounds = clean.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    if freq == "M":
        steps = F.sequence(F.trunc("lo", "MM"), F.trunc("hi", "MM"), F.expr("INTERVAL 1 MONTH"))
        calendar = (bounds.where(F.col("lo").isNotNull()).select(F.explode(steps).alias("start"))
                    .select(F.last_day("start").alias("period")))
    else:
        step = F.expr("INTERVAL 7 DAYS") if freq == "W" else F.expr("INTERVAL 1 DAY")
        calendar = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence(
            period_label(F.col("lo"), freq), period_label(F.col("hi"), freq), step)).alias("period"))
    return (calendar.join(sums, "period", "left")
            .select("period", F.coalesce("value", F.lit(0.0)).alias("value")))


def period_moving_average(series: DataFrame, window: int = 7, min_periods: int = 1) -> DataFrame:
    """Mean over the current and up to ``window``-1 previous periods.

    The dense series has one row per calendar period, so one ordered window
    over it is bounded by the calendar span.
    """
    w = Window.partitionBy(F.lit(0)).orderBy("period").rowsBetween(-(window - 1), 0)
    return series.select(
        "period", "value",
        F.when(F.count("value").over(w) >= min_periods, F.avg("value").over(w)).alias("ma"))


def revenue_zscore(series: DataFrame) -> DataFrame:
    """z of each period against the whole dense series (population deviation; 0 -> 1)."""
    whole = Window.partitionBy(F.lit(0))
    sd = F.stddev_pop("value").over(whole)
    return series.select(
        "period", "value",
        ((F.col("value") - F.avg("value").over(whole))
         / F.when(sd == 0, F.lit(1.0)).otherwise(sd)).alias("z"))


def top_zscore_periods(zs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` periods with the largest abs(z), ties by earlier period."""
    order = [F.abs("z").desc(), F.col("period")]
    top = zs.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "period", "value", "z")


def segment_share(clean: DataFrame) -> DataFrame:
    """Sales per non-null segment and its percent of the total over segments."""
    per = clean.where(F.col("segment").isNotNull()).groupBy("segment").agg(_sum0("sales").alias("sales"))
    total = F.sum("sales").over(Window.partitionBy(F.lit(0)))
    return per.select("segment", "sales",
                      F.when(total != 0, 100 * F.col("sales") / total).alias("pct"))


def top_by(clean: DataFrame, dim: str, value: str = "sales", n: int = 10) -> DataFrame:
    """Top ``n`` non-null values of ``dim`` by summed ``value``; ties by name; rank 1..n."""
    per = (clean.where(F.col(dim).isNotNull()).groupBy(dim)
           .agg(_sum0(value).alias("value")))
    order = [F.col("value").desc(), F.col(dim)]
    top = per.orderBy(*order).limit(n)
    return top.select(dim, "value",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def loss_lines(clean: DataFrame, n: int = 20,
               columns: tuple[str, ...] = ("order_id", "order_date", "profit")) -> DataFrame:
    """The ``n`` lines with the most negative profit, ties by line_id."""
    order = [F.col("profit"), F.col("line_id")]
    top = clean.where(F.col("profit") < 0).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "line_id", *columns)


def _sorted_list(top: DataFrame, key: list[Column], fields: list[str], name: str) -> DataFrame:
    """Collect the rows of a small ranked frame into one sorted array of structs."""
    packed = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(key)],
                      F.struct(*fields).alias("item"))
    return top.agg(F.transform(F.sort_array(F.collect_list(packed)), lambda e: e["item"]).alias(name))


def kpi_report(clean: DataFrame, n: int = 10) -> DataFrame:
    """One-row payload: headline KPIs, top categories and regions, worst loss lines."""
    cats = top_by(clean, "category", n=n)
    regs = top_by(clean, "region", n=n)
    losses = clean.where(F.col("profit") < 0).orderBy("profit", "line_id").limit(n)
    cat_list = _sorted_list(cats.select(F.col("category").alias("name"), F.col("value").alias("sales"),
                                        "rank"),
                            [F.col("rank")], ["name", "sales"], "top_categories")
    reg_list = _sorted_list(regs.select(F.col("region").alias("name"), F.col("value").alias("sales"),
                                        "rank"),
                            [F.col("rank")], ["name", "sales"], "top_regions")
    loss_list = _sorted_list(losses, [F.col("profit"), F.col("line_id")],
                             ["line_id", "order_id", "profit"], "worst_losses")
    summary = kpi_summary(clean)
    return summary.select(
        "*",
        cat_list.scalar().alias("top_categories"),
        reg_list.scalar().alias("top_regions"),
        loss_list.scalar().alias("worst_losses"))


def peak_dates(clean: DataFrame) -> DataFrame:
    """Top two days by total sales per category and overall ('All'), earliest on ties."""
    from tallyhawk.operators.detect import daily_totals
    daily = daily_totals(clean).unionByName(daily_totals(clean, "category"))
    w = Window.partitionBy("entity").orderBy(F.col("total").desc(), F.col("order_date"))
    ranked = daily.select("entity", F.row_number().over(w).cast("int").alias("rank"),
                          "order_date", "total")
    return ranked.where(F.col("rank") <= 2)
