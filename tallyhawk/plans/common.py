"""Shared loading steps for query plans and the reference SQL they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhawk.operators.clean import clean_lines
from tallyhawk.sources.tables import read_table


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def clean_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean lines of ``order_lines`` in ``base_dir``."""
    return clean_lines(load(spark, base_dir, "order_lines"))


# DuckDB text of the clean-lines view used by the reference SQL of many queries:
# the three accepted date layouts, shape-checked, parsed strictly.
CLEAN_LINES_SQL = r"""
SELECT * EXCLUDE (order_date, ship_date, batch_file, ingested_at),
       od AS order_date, sd AS ship_date,
       CAST(year(od) AS INTEGER) AS order_year, CAST(month(od) AS INTEGER) AS order_month
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE)
         WHEN regexp_full_match(order_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}') THEN CAST(try_strptime(order_date, '%d.%m.%Y') AS DATE)
    END AS od,
    CASE WHEN regexp_full_match(ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(ship_date, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(ship_date, '%m/%d/%Y') AS DATE)
         WHEN regexp_full_match(ship_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}') THEN CAST(try_strptime(ship_date, '%d.%m.%Y') AS DATE)
    END AS sd
  FROM order_lines) raw
WHERE od IS NOT NULL
"""


def with_clean(sql: str) -> str:
    """Prefix ``sql`` with the clean-lines CTE named ``clean``."""
    return f"WITH clean AS ({CLEAN_LINES_SQL})\n{sql}"
