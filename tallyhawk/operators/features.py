"""Feature transforms over clean lines: calendar parts, rolling means, lag growth.

Row windows over the whole table (or a hot region) use ``blocked_window`` so
the work stays spread over balanced blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.operators.ordering import blocked_window

LINE_ORDER = ["order_date", "line_id"]


def time_features(clean: DataFrame) -> DataFrame:
    """Year, month, quarter and full English weekday name of order_date."""
    d = F.col("order_date")
    return clean.select("line_id", "order_date",
                        F.year(d).alias("year"), F.month(d).alias("month"),
                        F.quarter(d).alias("quarter"), F.date_format(d, "EEEE").alias("weekday"))


def rolling_mean(clean: DataFrame, window: int = 3, value: str = "sales",
                 group: str | None = None) -> DataFrame:
    """Mean of non-null ``value`` over the current and ``window``-1 previous lines.

    Lines are ordered by (order_date, line_id); with ``group`` the frame stays
    within each non-null group value.
    """
    cols = ["line_id"] + ([group] if group else []) + ["order_date", value]
    src = clean if group is None else clean.where(F.col(group).isNotNull())
    src = src.select(*cols)

    def compute(w: Window):
        return {"rolling_mean": F.avg(value).over(w.rowsBetween(-(window - 1), 0))}

    out = blocked_window(src, LINE_ORDER, window - 1, compute, group=[group] if group else None)
    return out.select(*cols, "rolling_mean")


def lag_growth(clean: DataFrame, lag: int = 1, value: str = "sales") -> DataFrame:
    """Previous line's value and percent growth over all lines in date order.

    0/0 is 0 and x/0 is +/-infinity; null lag and null growth become 0 afterwards.
    """
    src = clean.select("line_id", "order_date", value)

    def compute(w: Window):
        return {"lag": F.lag(value, lag).over(w)}

    out = blocked_window(src, LINE_ORDER, lag, compute)
    return out.select("line_id", "order_date", value, *_lag_and_growth(F.col(value), F.col("lag")))


def _lag_and_growth(x: Column, prev: Column) -> list[Column]:
    growth = (F.when(prev == 0,
                     F.when(x == 0, F.lit(0.0))
                     .when(x > 0, F.lit(float("inf")))
                     .when(x < 0, F.lit(float("-inf"))))
              .otherwise((x - prev) / prev * 100))
    return [F.coalesce(prev, F.lit(0.0)).alias("lag"), F.coalesce(growth, F.lit(0.0)).alias("growth")]


def feature_table(clean: DataFrame, window: int = 3) -> DataFrame:
    """Clean lines with quarter, weekday, rolling mean of sales, lag and growth.

    One pass in (order_date, line_id) order computes all row-window features.
    """
    def compute(w: Window):
        return {"rolling_mean": F.avg("sales").over(w.rowsBetween(-(window - 1), 0)),
                "lag": F.lag("sales").over(w)}

    out = blocked_window(clean, LINE_ORDER, max(window - 1, 1), compute)
    return out.select(*clean.columns, F.quarter("order_date").alias("quarter"),
                      F.date_format("order_date", "EEEE").alias("weekday"), "rolling_mean",
                      *_lag_and_growth(F.col("sales"), F.col("lag")))
