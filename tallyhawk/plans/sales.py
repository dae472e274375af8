"""Sales queries: ingest, profiling, KPIs, rankings, period series and features."""

from __future__ import annotations

import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.operators import clean as cleaning
from tallyhawk.operators import features, kpi, profile
from tallyhawk.plans.common import clean_order_lines, load, with_clean
from tallyhawk.schemas import ORDER_LINES
from tallyhawk.session import finished_folders, output_dir, path_exists
from tallyhawk.sources.files import write_csv_report, write_json_document


def ingest_order_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean order lines, the snapshot every later job reads.

    The snapshot is written partitioned by order_year to ``out_dir`` (default: a
    new folder under the session's shared checkpoint folder) and read back.
    """
    from tallyhawk.plans.pipeline import ingest_snapshot

    snapshot, _ = ingest_snapshot(spark, base_dir, out_dir or output_dir(spark, "snapshot"))
    return snapshot.select(*cleaning.SNAPSHOT_COLUMNS)


def unify_names(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The one spelling that stands for each region, category and other dimension value.

    Also writes the clean lines with these names to ``out_dir`` (default: a new folder).
    """
    out = out_dir or output_dir(spark, "unified")
    cleaning.unify_names(load(spark, base_dir, "order_lines")).write.parquet(f"{out}/names")
    names = spark.read.parquet(f"{out}/names")
    cleaning.with_unified_names(clean_order_lines(spark, base_dir), names).write.parquet(f"{out}/lines")
    return names


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The stored snapshot; no rows, but the same columns, if nothing exists at ``path``.

    Any other fault of the read fails the job.
    """
    if not path_exists(spark, path):
        return cleaning.clean_lines(spark.createDataFrame([], ORDER_LINES)).select(*cleaning.SNAPSHOT_COLUMNS)
    return spark.read.parquet(path).select(*cleaning.SNAPSHOT_COLUMNS)


def feature_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean lines with calendar, rolling and lag features, and return what was written."""
    lines = clean_order_lines(spark, base_dir).select(*cleaning.SNAPSHOT_COLUMNS)
    table = features.feature_table(lines)
    path = out_dir or output_dir(spark, "features")
    table.write.mode("errorifexists").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def validate_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which required sales columns the raw order lines carry."""
    return cleaning.validate_columns(load(spark, base_dir, "order_lines"))


def parse_order_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid, invalid and missing counts of the raw order and ship dates."""
    return cleaning.parse_order_dates(load(spark, base_dir, "order_lines"))


def fill_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw order lines with null measures replaced by zero."""
    raw = load(spark, base_dir, "order_lines")
    return cleaning.fill_measures(raw).select("line_id", "sales", "profit", "quantity", "discount")


def time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar parts of each clean line's order date."""
    return features.time_features(clean_order_lines(spark, base_dir))


def dataset_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns, date range and total sales of the clean lines."""
    return profile.dataset_overview(clean_order_lines(spark, base_dir))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and null count of each raw column, most nulls first."""
    return profile.null_counts(load(spark, base_dir, "order_lines"))


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact summary statistics of the raw measures."""
    return profile.numeric_summary(load(spark, base_dir, "order_lines"))


def approx_numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics with approximate quartiles, from sketches of each day's loads."""
    return period_summary(spark, write_sketches(spark, base_dir, output_dir(spark, "sketches")))


def write_sketches(spark: SparkSession, base_dir: str, sketches: str) -> str:
    """Add the summaries of load days that the folder ``sketches`` lacks; returns the folder.

    Days that it has are taken as closed, and their lines aren't read into a sketch again.
    """
    lines = load(spark, base_dir, "order_lines").withColumn("day", F.to_date("ingested_at"))
    if path_exists(spark, sketches):
        lines = lines.join(spark.read.parquet(sketches).select("day").distinct(), "day", "left_anti")
    profile.sketch_measures(lines, "day").write.mode("append").parquet(sketches)
    return sketches


def period_summary(spark: SparkSession, sketches: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """Summary of the lines loaded from ``first`` to ``last`` (None: no limit), without reading any line."""
    days = spark.read.parquet(sketches)
    if first:
        days = days.where(F.col("day") >= F.lit(first))
    if last:
        days = days.where(F.col("day") <= F.lit(last))
    return profile.summary_from_sketches(days)


def measure_histogram(spark: SparkSession, base_dir: str, measure: str = "sales") -> DataFrame:
    """Sixty equal-width bins of a raw measure."""
    return profile.equal_width_histogram(load(spark, base_dir, "order_lines"), measure, 60)


def distinct_values(spark: SparkSession, base_dir: str, column: str = "region") -> DataFrame:
    """Distinct stored values of a dimension for filter lists."""
    return profile.distinct_values(load(spark, base_dir, "order_lines"), column)


def kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, profit, orders, average order value and margin."""
    return kpi.kpi_summary(clean_order_lines(spark, base_dir))


def kpi_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard KPI cards."""
    return kpi.kpi_cards(clean_order_lines(spark, base_dir))


def kpi_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One-row KPI payload with top lists, also written as a JSON document."""
    payload = kpi.kpi_report(clean_order_lines(spark, base_dir))
    row = spark.createDataFrame(payload.collect(), payload.schema)
    write_json_document(row, out_dir or output_dir(spark, "kpi-report"))
    return row


def revenue_by_period(spark: SparkSession, base_dir: str, freq: str = "D") -> DataFrame:
    """Dense sales series per day, week or month."""
    return kpi.value_by_period(clean_order_lines(spark, base_dir), "sales", freq)


def profit_by_period(spark: SparkSession, base_dir: str, freq: str = "D") -> DataFrame:
    """Dense profit series per day, week or month."""
    return kpi.value_by_period(clean_order_lines(spark, base_dir), "profit", freq)


def period_moving_average(spark: SparkSession, base_dir: str, freq: str = "D") -> DataFrame:
    """Moving average over the dense sales series (7 days or 4 weeks)."""
    series = kpi.value_by_period(clean_order_lines(spark, base_dir), "sales", freq)
    return kpi.period_moving_average(series, window=7 if freq == "D" else 4)


def revenue_zscore(spark: SparkSession, base_dir: str, freq: str = "D") -> DataFrame:
    """z-score of each period's sales against the whole dense series."""
    return kpi.revenue_zscore(kpi.value_by_period(clean_order_lines(spark, base_dir), "sales", freq))


def top_zscore_periods(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Periods deviating most from the whole series."""
    return kpi.top_zscore_periods(revenue_zscore(spark, base_dir), n)


def segment_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and percent share per customer segment."""
    return kpi.segment_share(clean_order_lines(spark, base_dir))


def slice_sales(spark: SparkSession, base_dir: str, region: str = "All",
                category: str = "All") -> DataFrame:
    """Clean lines for a region and category; 'All' switches a filter off."""
    df = clean_order_lines(spark, base_dir)
    if region != "All":
        df = df.where(F.col("region") == region)
    if category != "All":
        df = df.where(F.col("category") == category)
    return df.select("line_id", "region", "category", "order_date", "sales", "profit")


def revenue_by_category(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Top categories by sales."""
    return kpi.top_by(clean_order_lines(spark, base_dir), "category", "sales", n)


def revenue_by_region(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Top regions by sales."""
    return kpi.top_by(clean_order_lines(spark, base_dir), "region", "sales", n)


def profit_by_category(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Top categories by profit."""
    return kpi.top_by(clean_order_lines(spark, base_dir), "category", "profit", n)


def top_products(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Product names with the highest sales."""
    return kpi.top_by(clean_order_lines(spark, base_dir), "product_name", "sales", n)


def loss_lines(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Lines with the most negative profit."""
    return kpi.loss_lines(clean_order_lines(spark, base_dir), n)


def peak_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best and runner-up sales day overall and per category."""
    return kpi.peak_dates(clean_order_lines(spark, base_dir))


def rolling_mean(spark: SparkSession, base_dir: str, window: int = 3) -> DataFrame:
    """Row-count rolling mean of sales over all lines in date order."""
    return features.rolling_mean(clean_order_lines(spark, base_dir), window)


def rolling_mean_grouped(spark: SparkSession, base_dir: str, window: int = 3) -> DataFrame:
    """Row-count rolling mean of sales within each region."""
    return features.rolling_mean(clean_order_lines(spark, base_dir), window, group="region")


def lag_growth(spark: SparkSession, base_dir: str, lag: int = 1) -> DataFrame:
    """Previous line's sales and percent growth in date order."""
    return features.lag_growth(clean_order_lines(spark, base_dir), lag)


# Reference SQL (DuckDB) for the queries above.
INGEST_ORDER_LINES_SQL = with_clean("""SELECT line_id, order_id, order_date, ship_date, ship_mode, customer_id,
  segment, region, city, product_id, category, sub_category, product_name, sales, quantity, discount, profit,
  order_year, order_month FROM clean""")

PARSE_ORDER_DATES_SQL = r"""
WITH p AS (
  SELECT order_date AS v, 'order_date' AS col FROM order_lines
  UNION ALL SELECT ship_date, 'ship_date' FROM order_lines),
q AS (SELECT col, v,
  CASE WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v, '%Y-%m-%d') AS DATE)
       WHEN regexp_full_match(v, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(v, '%m/%d/%Y') AS DATE)
       WHEN regexp_full_match(v, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}') THEN CAST(try_strptime(v, '%d.%m.%Y') AS DATE) END AS d
  FROM p)
SELECT col AS "column", count(*) AS total, count(d) AS valid,
       count(*) FILTER (WHERE v IS NOT NULL AND d IS NULL) AS invalid,
       count(*) FILTER (WHERE v IS NULL) AS missing
FROM q GROUP BY col"""

FILL_MEASURES_SQL = """SELECT line_id, coalesce(sales, 0) AS sales, coalesce(profit, 0) AS profit,
  coalesce(quantity, 0) AS quantity, coalesce(discount, 0) AS discount FROM order_lines"""

TIME_FEATURES_SQL = with_clean("""SELECT line_id, order_date, CAST(year(order_date) AS INTEGER) AS year,
  CAST(month(order_date) AS INTEGER) AS month, CAST(quarter(order_date) AS INTEGER) AS quarter,
  dayname(order_date) AS weekday FROM clean""")

DATASET_OVERVIEW_SQL = with_clean("""SELECT count(*) AS row_count, 19 AS column_count, min(order_date) AS first_date,
  max(order_date) AS last_date, coalesce(sum(sales), 0.0) AS total_sales FROM clean""")

NUMERIC_SUMMARY_SQL = """
WITH v AS (
  SELECT 'sales' AS col, sales AS x FROM order_lines UNION ALL
  SELECT 'quantity', CAST(quantity AS DOUBLE) FROM order_lines UNION ALL
  SELECT 'discount', discount FROM order_lines UNION ALL
  SELECT 'profit', profit FROM order_lines)
SELECT col AS "column", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v GROUP BY col"""

MEASURE_HISTOGRAM_SQL = """
WITH v AS (SELECT sales AS x FROM order_lines WHERE sales IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
k AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 60)) AS INTEGER) + 1, 60) END AS bin,
             lo, hi FROM v, b)
SELECT bin, any_value(lo) + (bin - 1) * (any_value(hi) - any_value(lo)) / 60 AS bin_start,
       any_value(lo) + bin * (any_value(hi) - any_value(lo)) / 60 AS bin_end, count(*) AS count
FROM k GROUP BY bin"""

DISTINCT_VALUES_SQL = "SELECT DISTINCT region AS value FROM order_lines WHERE region IS NOT NULL"

KPI_SUMMARY_SQL = with_clean("""SELECT round(rev, 2) AS revenue, round(prof, 2) AS profit, orders,
  CASE WHEN orders > 0 THEN round(rev / orders, 2) ELSE 0.0 END AS avg_order_value,
  CASE WHEN rev <> 0 THEN round(prof / rev, 4) ELSE 0.0 END AS margin
FROM (SELECT coalesce(sum(sales), 0.0) AS rev, coalesce(sum(profit), 0.0) AS prof,
             count(DISTINCT order_id) AS orders FROM clean)""")

KPI_CARDS_SQL = with_clean("""SELECT revenue, profit, orders,
  CASE WHEN revenue > 0 THEN 100 * profit / revenue ELSE 0.0 END AS margin_pct
FROM (SELECT coalesce(sum(sales), 0.0) AS revenue, coalesce(sum(profit), 0.0) AS profit,
             count(*) AS orders FROM clean)""")

_DAY_SERIES = """
s AS (SELECT order_date AS period, coalesce(sum({v}), 0.0) AS value FROM clean GROUP BY order_date),
cal AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS period FROM clean),
series AS (SELECT cal.period, coalesce(s.value, 0.0) AS value FROM cal LEFT JOIN s USING (period))"""

REVENUE_BY_PERIOD_SQL = with_clean("").rstrip() + "," + _DAY_SERIES.format(v="sales") + "\nSELECT * FROM series"
PROFIT_BY_PERIOD_SQL = with_clean("").rstrip() + "," + _DAY_SERIES.format(v="profit") + "\nSELECT * FROM series"
PERIOD_MOVING_AVERAGE_SQL = (with_clean("").rstrip() + "," + _DAY_SERIES.format(v="sales") + """
SELECT period, value, avg(value) OVER (ORDER BY period ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma FROM series""")
REVENUE_ZSCORE_SQL = (with_clean("").rstrip() + "," + _DAY_SERIES.format(v="sales") + """
SELECT period, value, (value - avg(value) OVER ()) /
  CASE WHEN stddev_pop(value) OVER () = 0 THEN 1.0 ELSE stddev_pop(value) OVER () END AS z FROM series""")
TOP_ZSCORE_PERIODS_SQL = (with_clean("").rstrip() + "," + _DAY_SERIES.format(v="sales") + """,
z AS (SELECT period, value, (value - avg(value) OVER ()) /
  CASE WHEN stddev_pop(value) OVER () = 0 THEN 1.0 ELSE stddev_pop(value) OVER () END AS z FROM series)
SELECT CAST(row_number() OVER (ORDER BY abs(z) DESC, period) AS INTEGER) AS rank, period, value, z
FROM z ORDER BY rank LIMIT 10""")

SEGMENT_SHARE_SQL = with_clean("""SELECT segment, sales, CASE WHEN sum(sales) OVER () <> 0
  THEN 100 * sales / sum(sales) OVER () END AS pct
FROM (SELECT segment, coalesce(sum(sales), 0.0) AS sales FROM clean WHERE segment IS NOT NULL GROUP BY segment)""")

SLICE_SALES_SQL = with_clean("SELECT line_id, region, category, order_date, sales, profit FROM clean")


def _top_sql(dim: str, value: str, n: int) -> str:
    return with_clean(f"""SELECT {dim}, value, CAST(row_number() OVER (ORDER BY value DESC, {dim}) AS INTEGER) AS rank
FROM (SELECT {dim}, coalesce(sum({value}), 0.0) AS value FROM clean WHERE {dim} IS NOT NULL GROUP BY {dim})
ORDER BY rank LIMIT {n}""")


REVENUE_BY_CATEGORY_SQL = _top_sql("category", "sales", 10)
REVENUE_BY_REGION_SQL = _top_sql("region", "sales", 10)
PROFIT_BY_CATEGORY_SQL = _top_sql("category", "profit", 10)
TOP_PRODUCTS_SQL = _top_sql("product_name", "sales", 10)

LOSS_LINES_SQL = with_clean("""SELECT CAST(row_number() OVER (ORDER BY profit, line_id) AS INTEGER) AS rank,
  line_id, order_id, order_date, profit FROM clean WHERE profit < 0 ORDER BY rank LIMIT 20""")

PEAK_DATES_SQL = with_clean("""SELECT * FROM (
  SELECT entity, CAST(row_number() OVER (PARTITION BY entity ORDER BY total DESC, order_date) AS INTEGER) AS rank,
         order_date, total
  FROM (SELECT 'All' AS entity, order_date, coalesce(sum(sales), 0.0) AS total FROM clean GROUP BY order_date
        UNION ALL
        SELECT category, order_date, coalesce(sum(sales), 0.0) FROM clean WHERE category IS NOT NULL
        GROUP BY category, order_date)) WHERE rank <= 2""")

ROLLING_MEAN_SQL = with_clean("""SELECT line_id, order_date, sales,
  avg(sales) OVER (ORDER BY order_date, line_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_mean FROM clean""")

ROLLING_MEAN_GROUPED_SQL = with_clean("""SELECT line_id, region, order_date, sales,
  avg(sales) OVER (PARTITION BY region ORDER BY order_date, line_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_mean
FROM clean WHERE region IS NOT NULL""")

LAG_GROWTH_SQL = with_clean("""SELECT line_id, order_date, sales, coalesce(lag, 0.0) AS lag,
  coalesce(CASE WHEN lag = 0 THEN CASE WHEN sales = 0 THEN 0.0 WHEN sales > 0 THEN 'inf'::DOUBLE
                                       WHEN sales < 0 THEN '-inf'::DOUBLE END
                ELSE (sales - lag) / lag * 100 END, 0.0) AS growth
FROM (SELECT line_id, order_date, sales, lag(sales) OVER (ORDER BY order_date, line_id) AS lag FROM clean)""")


def report_lines(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Loss-making lines for the analyst report: most negative profit first, at most n."""
    clean = clean_order_lines(spark, base_dir)
    return (clean.where(F.col("profit") < 0).orderBy("profit", "line_id").limit(n)
            .select("line_id", "order_id", "order_date", "customer_id", "product_name", "sales", "profit"))


def export_report(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the loss report as a headed CSV file and return the rows written."""
    rows = report_lines(spark, base_dir)
    write_csv_report(rows, out_dir)
    return rows


REPORT_LINES_SQL = with_clean("""SELECT line_id, order_id, order_date, customer_id, product_name, sales, profit
FROM clean WHERE profit < 0 ORDER BY profit, line_id LIMIT 20""")


KPI_REPORT_SQL = with_clean(""", k AS (
  SELECT coalesce(sum(sales), 0.0) AS rev, coalesce(sum(profit), 0.0) AS prof,
         count(DISTINCT order_id) AS orders FROM clean),
cats AS (SELECT category AS name, coalesce(sum(sales), 0.0) AS sales FROM clean WHERE category IS NOT NULL GROUP BY 1),
regs AS (SELECT region AS name, coalesce(sum(sales), 0.0) AS sales FROM clean WHERE region IS NOT NULL GROUP BY 1)
SELECT round(rev, 2) AS revenue, round(prof, 2) AS profit, orders,
  CASE WHEN orders > 0 THEN round(rev / orders, 2) ELSE 0.0 END AS avg_order_value,
  CASE WHEN rev <> 0 THEN round(prof / rev, 4) ELSE 0.0 END AS margin,
  (SELECT list(struct_pack(name := name, sales := sales) ORDER BY sales DESC, name)[1:10] FROM cats) AS top_categories,
  (SELECT list(struct_pack(name := name, sales := sales) ORDER BY sales DESC, name)[1:10] FROM regs) AS top_regions,
  (SELECT list(struct_pack(line_id := line_id, order_id := order_id, profit := profit) ORDER BY profit, line_id)[1:10]
     FROM clean WHERE profit < 0) AS worst_losses
FROM k""")

FEATURE_TABLE_SQL = with_clean("""SELECT line_id, order_id, order_date, ship_date, ship_mode, customer_id, segment,
  region, city, product_id, category, sub_category, product_name, sales, quantity, discount, profit, order_year,
  order_month, CAST(quarter(order_date) AS INTEGER) AS quarter, dayname(order_date) AS weekday, rolling_mean,
  coalesce(lag, 0.0) AS lag,
  coalesce(CASE WHEN lag = 0 THEN CASE WHEN sales = 0 THEN 0.0 WHEN sales > 0 THEN 'inf'::DOUBLE
                                       WHEN sales < 0 THEN '-inf'::DOUBLE END
                ELSE (sales - lag) / lag * 100 END, 0.0) AS growth
FROM (SELECT *, lag(sales) OVER (ORDER BY order_date, line_id) AS lag,
             avg(sales) OVER (ORDER BY order_date, line_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_mean
      FROM clean)""")


def current_exports(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the newest complete KPI publication below ``out_dir``, or None."""
    complete = finished_folders(spark, out_dir, "payload")
    return f"{out_dir}/{max(complete, key=lambda name: int(name[2:]))}" if complete else None


def kpi_exports(spark: SparkSession, base_dir: str, out_dir: str | None = None, n: int = 20) -> DataFrame:
    """Publish loss lines and daily revenue outliers as CSV files and the KPI payload as JSON.

    Each publication is a new version under ``out_dir``, which becomes current once its
    last file is written (see ``current_exports``).  Returns the records of both lists
    as read back from the files.
    """
    clean = clean_order_lines(spark, base_dir)
    version = f"{out_dir or output_dir(spark, 'kpi-exports')}/v={time.time_ns()}"
    columns = ("order_id", "customer_id", "category", "sales", "profit", "discount")
    losses = kpi.loss_lines(clean, n, columns)
    zscores = kpi.revenue_zscore(kpi.value_by_period(clean, "sales", "D"))
    outliers = kpi.top_zscore_periods(zscores, n).withColumnRenamed("period", "day")
    back = []
    for name, rows in (("loss_lines", losses), ("outliers", outliers)):
        write_csv_report(rows, f"{version}/{name}")
        back.append(spark.read.schema(rows.schema).option("header", True).option("escape", '"')
                    .option("multiLine", True).csv(f"{version}/{name}"))
    losses, outliers = back
    first = outliers.where("rank <= 5").agg(F.sort_array(F.collect_list(F.struct("rank", "day", "value", "z"))).alias("top"))
    first = first.select(F.transform("top", lambda x: F.struct(x["day"].alias("day"), x["value"].alias("value"), x["z"].alias("z"))))
    write_json_document(kpi.kpi_report(clean).withColumn("daily_outliers", first.scalar()), f"{version}/payload")
    return losses.select(F.lit("loss_lines").alias("export"), "rank", F.col("line_id").cast("string").alias("label"),
                         F.col("profit").alias("value"), F.lit(None).cast("double").alias("z")).unionByName(
        outliers.select(F.lit("outliers").alias("export"), "rank", F.col("day").cast("string").alias("label"), "value", "z"))


KPI_EXPORTS_SQL = f"""SELECT 'loss_lines' AS export, rank, CAST(line_id AS VARCHAR) AS label, profit AS value, NULL::DOUBLE AS z
FROM ({LOSS_LINES_SQL})
UNION ALL
SELECT 'outliers', rank, strftime(period, '%Y-%m-%d'), value, z FROM ({TOP_ZSCORE_PERIODS_SQL.replace("LIMIT 10", "LIMIT 20")})"""
UNIFY_NAMES_SQL = """WITH v AS (
  SELECT column_name, value, count(*) AS lines, lower(trim(regexp_replace(value, '\\s+', ' ', 'g'))) AS bare
  FROM (UNPIVOT (SELECT region, segment, category, sub_category, ship_mode, city FROM order_lines)
        ON region, segment, category, sub_category, ship_mode, city INTO NAME column_name VALUE value)
  GROUP BY ALL)
SELECT column_name, value, first(value) OVER (PARTITION BY column_name, bare ORDER BY lines DESC, value) AS name, lines FROM v"""
