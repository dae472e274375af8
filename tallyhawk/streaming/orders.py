"""Order lines as a stream: daily totals, regional IQR alerts and the snapshot.

Sources are folders of order-line Parquet files that arrive over time; the
streaming checkpoint records which files were merged, so a restart resumes
without losing or repeating a load.  Late rows are simply rows of an older
day: totals are kept for every (region, day), so a row changes its day's
total however late it arrives.  Alerts wait until their day is closed, and
then never change.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhawk.operators import detect
from tallyhawk.operators.clean import REQUIRED_COLUMNS, clean_lines
from tallyhawk.schemas import ANOMALY, ORDER_LINES
from tallyhawk.streaming import versioned

# Observed days that a regional alert looks back over, its own included.
IQR_WINDOW = 14
# Before all days.
_NEVER = date(1000, 1, 1)
# Comes after every micro-batch.
_LAST_VERSION = 1 << 62
TOTALS_SCHEMA = "region string, order_date date, total_sales double, line_count bigint"


def order_line_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ORDER_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _batch_sums(batch: DataFrame) -> DataFrame:
    """A micro-batch's sums per (region, day), and when the latest of these lines was loaded.

    Lines without a region or a usable date count in no total; they are in groups with a null.
    """
    return (clean_lines(batch, keep_load_columns=True, keep_undated=True)
            .groupBy("region", "order_date")
            .agg(F.sum("sales").alias("s"), F.count(F.lit(1)).alias("n"), F.max("ingested_at").alias("loaded")))


def _merge_totals(spark: SparkSession, out_dir: str, sums: DataFrame, batch_id: int) -> DataFrame:
    """Add a micro-batch's per-(region, day) sums to the previous totals version."""
    empty = spark.createDataFrame([], TOTALS_SCHEMA)
    prev = versioned.latest(spark, f"{out_dir}/totals", empty)
    found = versioned.versions(spark, f"{out_dir}/totals")
    if found and found[-1] >= batch_id:
        older = [v for v in found if v < batch_id]
        prev = spark.read.parquet(f"{out_dir}/totals/v={older[-1]}") if older else empty
    merged = (prev.join(sums, ["region", "order_date"], "full")
              .where(F.col("region").isNotNull() & F.col("order_date").isNotNull())
              .select("region", "order_date",
                      F.when(F.col("s").isNull(), F.col("total_sales"))
                      .when(F.col("total_sales").isNull(), F.col("s"))
                      .otherwise(F.col("total_sales") + F.col("s")).alias("total_sales"),
                      (F.coalesce("line_count", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("line_count")))
    versioned.write_version(merged, f"{out_dir}/totals", batch_id)
    return spark.read.parquet(f"{out_dir}/totals/v={batch_id}")


def _close_days(spark: SparkSession, out_dir: str, totals: DataFrame, version: int, until: date | None) -> None:
    """Write the alerts of days up to ``until`` that no earlier version has closed.

    Besides these days, only the last ones before them are read: as many as a window spans.
    """
    older = [v for v in versioned.versions(spark, f"{out_dir}/closed") if v < version]
    closed = spark.read.parquet(f"{out_dir}/closed/v={older[-1]}").first()["until"] if older else None
    until = max([x for x in (closed, until) if x], default=None)
    day, start = F.col("order_date"), F.lit(closed or _NEVER)
    latest = Window.partitionBy("region", day > start).orderBy(day.desc())
    near = totals.where(day <= F.lit(until or _NEVER)).withColumn("_nth", F.row_number().over(latest)).where(
        (day > start) | (F.col("_nth") < IQR_WINDOW))
    daily = near.select(F.col("region").alias("entity"), "order_date", F.coalesce("total_sales", F.lit(0.0)).alias("total"))
    alerts = detect.detect_iqr(daily, "region", window=IQR_WINDOW).where(F.col("period_start") > start)
    versioned.write_version(alerts, f"{out_dir}/alerts", version)
    versioned.write_version(spark.createDataFrame([(until,)], "until date"), f"{out_dir}/closed", version)


def close_all_days(spark: SparkSession, out_dir: str) -> None:
    """Emit the alerts of the days still open, once no more lines will come."""
    totals = read_daily_totals(spark, out_dir)
    _close_days(spark, out_dir, totals, _LAST_VERSION, totals.agg(F.max("order_date")).first()[0])


def start_daily_totals(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       alerts: bool = False, files_per_batch: int | None = None,
                       available_now: bool = True, lateness_days: int = 400) -> StreamingQuery:
    """Maintain daily sales per region (and, with ``alerts``, regional IQR alerts).

    A day is closed ``lateness_days`` before the latest load: lines that come later still
    count in the totals, but change no alert.  Each alert is written once, also if a batch
    is repeated or the stream restarted.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        sums = _batch_sums(batch)
        if not alerts:
            _merge_totals(spark, out_dir, sums, batch_id)
            return
        sums.persist()  # one row per region and day, so that the lines are read once
        totals = _merge_totals(spark, out_dir, sums, batch_id)
        until = sums.agg(F.date_sub(F.max("loaded").cast("date"), lateness_days)).first()[0]
        sums.unpersist()
        _close_days(spark, out_dir, totals, batch_id, until)

    # Reading a micro-batch reads every column of its stream, also those that no total needs.
    lines = order_line_stream(spark, source_dir, files_per_batch).select(*REQUIRED_COLUMNS, "ingested_at")
    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current daily totals (a day whose sales are all null totals 0)."""
    totals = versioned.latest(spark, f"{out_dir}/totals", spark.createDataFrame([], TOTALS_SCHEMA))
    return totals.select("region", "order_date", F.coalesce("total_sales", F.lit(0.0)).alias("total_sales"),
                         "line_count")


def read_region_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alerts of all closed days."""
    found = versioned.versions(spark, f"{out_dir}/alerts")
    if not found:
        return spark.createDataFrame([], ANOMALY)
    return spark.read.schema(ANOMALY).parquet(*[f"{out_dir}/alerts/v={v}" for v in found])


def _without_copies(lines: DataFrame) -> DataFrame:
    """One row per line_id.

    Rows are ranked and shuffled as they are; ``dropDuplicates`` aggregates each
    column by itself, which takes more time and makes the shuffled rows wider.
    """
    copies = Window.partitionBy("line_id").orderBy("line_id")
    return lines.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1).drop("_copy")


def start_snapshot_upsert(spark: SparkSession, source_dir: str, snapshot_dir: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge arriving loads into the clean snapshot by line_id (one row per id).

    Lines never change once loaded, so a load adds a version with the lines that
    earlier ones lack. Of those, only the range of ids that the load touches is read.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        new = _without_copies(clean_lines(batch))
        found = [v for v in versioned.versions(spark, snapshot_dir) if v < batch_id]
        if found:
            low, high = batch.agg(F.min("line_id"), F.max("line_id")).first()
            known = _read_versions(spark, snapshot_dir, found).where(F.col("line_id").between(low, high))
            new = new.join(known.select("line_id"), "line_id", "left_anti")
        versioned.write_version(new, snapshot_dir, batch_id)

    writer = order_line_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(each) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    found = versioned.versions(spark, snapshot_dir)
    if not found:
        raise FileNotFoundError(f"no snapshot version under {snapshot_dir}")
    return _read_versions(spark, snapshot_dir, found)


def _read_versions(spark: SparkSession, snapshot_dir: str, found: list[int]) -> DataFrame:
    return spark.read.parquet(*[f"{snapshot_dir}/v={v}" for v in found])


# Reference SQL (DuckDB) of the final stream results over the whole input.
STREAM_DAILY_TOTALS_SQL = """WITH clean AS ({clean})
SELECT region, order_date, coalesce(sum(sales), 0.0) AS total_sales, count(*) AS line_count
FROM clean WHERE region IS NOT NULL GROUP BY region, order_date"""

SNAPSHOT_UPSERT_LINES_SQL = """WITH clean AS ({clean})
SELECT line_id, order_id, order_date, ship_date, region, category, customer_id, product_id, sales, quantity,
       discount, profit, order_year, order_month
FROM (SELECT DISTINCT * FROM clean)"""


def _with_clean_sql() -> None:
    from tallyhawk.plans.common import CLEAN_LINES_SQL

    global STREAM_DAILY_TOTALS_SQL, SNAPSHOT_UPSERT_LINES_SQL
    STREAM_DAILY_TOTALS_SQL = STREAM_DAILY_TOTALS_SQL.format(clean=CLEAN_LINES_SQL)
    SNAPSHOT_UPSERT_LINES_SQL = SNAPSHOT_UPSERT_LINES_SQL.format(clean=CLEAN_LINES_SQL)


_with_clean_sql()
