"""Alerts of a stream of order lines that arrive late and in several loads. All sales are made up for the test."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tallyhawk.operators import clean, detect
from tallyhawk.operators.clean import clean_lines
from tallyhawk.schemas import ORDER_LINES
from tallyhawk.streaming import orders


def test_each_alert_comes_once_after_its_day_closes(spark, tmp_path):
    rng = random.Random(5)
    first, rows = dt.date(2024, 1, 1), []
    for i in range(90):
        for region in ("East", "West"):
            for _ in range(3):
                day = first + dt.timedelta(days=i)
                loaded = dt.datetime.combine(day, dt.time(1)) + dt.timedelta(days=rng.choice([0, 1, 9]))
                sales = 900.0 if rng.random() < 0.05 else rng.uniform(5, 15)
                rows.append({"line_id": len(rows), "order_date": str(day), "region": region, "sales": sales, "ingested_at": loaded})
    raw = spark.createDataFrame([tuple(r.get(f.name) for f in ORDER_LINES) for r in rows], ORDER_LINES)
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    daily = detect.daily_totals(clean_lines(raw), "region")
    want = {(r.anomaly_id, r.score) for r in detect.detect_iqr(daily, "region").collect()}
    seen = []
    for begin in range(0, 120, 30):  # a load each month; the stream restarts for it
        day = F.datediff(F.col("ingested_at").cast("date"), F.lit(first))
        raw.where((day >= begin) & (day < begin + 30)).coalesce(1).write.mode("append").parquet(source)
        orders.start_daily_totals(spark, source, out, str(tmp_path / "checkpoint"), alerts=True, lateness_days=10).awaitTermination()
        now = [(r.anomaly_id, r.score) for r in orders.read_region_alerts(spark, out).collect()]
        assert set(seen) <= set(now) and len(now) == len(set(now))
        seen = now
    assert seen and set(seen) <= want
    orders.close_all_days(spark, out)
    final = [(r.anomaly_id, r.score) for r in orders.read_region_alerts(spark, out).collect()]
    assert len(final) == len(want) and set(final) == want


def _lines(spark, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in ORDER_LINES) for r in rows], ORDER_LINES).coalesce(1)


def test_lines_of_a_load_are_read_once(spark, tmp_path, monkeypatch):
    read, stream = spark.sparkContext.accumulator(0), orders.order_line_stream

    def counted(sales):
        read.add(1)
        return sales

    monkeypatch.setattr(orders, "order_line_stream", lambda *args: stream(*args).withColumn(
        "sales", F.udf(counted, "double").asNondeterministic()("sales")))
    loaded = dt.datetime(2024, 3, 1)
    _lines(spark, [{"line_id": i, "order_date": "2024-01-02", "region": "East", "sales": 1.0, "ingested_at": loaded} for i in range(50)]).write.parquet(str(tmp_path / "in"))
    orders.start_daily_totals(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint"), alerts=True).awaitTermination()
    assert [tuple(r) for r in orders.read_daily_totals(spark, str(tmp_path / "out")).collect()] == [("East", dt.date(2024, 1, 2), 50.0, 50)]
    assert read.value == 50


def test_days_close_by_the_latest_load_of_any_line(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    # Each load ends with a line that counts in no total: a bad date, no region, or both. The first has no other line.
    loads = [[("no date", "East", 20)], [("2024-01-02", "East", 1), ("2024-01-02", None, 30)], [("2024-01-02", "East", 2), (None, None, 40)]]
    closed = []
    for i, load in enumerate(loads):
        _lines(spark, [{"line_id": i, "order_date": day, "region": region, "ingested_at": dt.datetime(2024, 1, 1) + dt.timedelta(days=later)}
                       for day, region, later in load]).write.mode("append").parquet(source)
        orders.start_daily_totals(spark, source, out, str(tmp_path / "checkpoint"), alerts=True, lateness_days=10).awaitTermination()
        closed.append(spark.read.parquet(f"{out}/closed/v={i}").first()["until"])
    assert closed == [dt.date(2024, 1, 11), dt.date(2024, 1, 21), dt.date(2024, 1, 31)]
    assert [tuple(r) for r in orders.read_daily_totals(spark, out).collect()] == [("East", dt.date(2024, 1, 2), 0.0, 2)]


def test_order_dates_are_parsed_once(spark, tmp_path, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    def parse(text):
        parsed.add(1)
        return dt.date.fromisoformat(text) if text[0] == "2" else None

    monkeypatch.setattr(clean, "parse_date", F.udf(parse, "date"))
    rows = [{"line_id": i, "order_date": "2024-01-02" if i % 5 else "no date", "region": None if i % 10 == 1 else "East", "sales": 1.0} for i in range(50)]
    _lines(spark, rows).write.parquet(str(tmp_path / "in"))
    orders.start_daily_totals(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    assert [tuple(r) for r in orders.read_daily_totals(spark, str(tmp_path / "out")).collect()] == [("East", dt.date(2024, 1, 2), 35.0, 35)]
    assert parsed.value == 50


def test_columns_that_no_total_needs_are_not_read(spark, tmp_path, monkeypatch):
    read, stream = spark.sparkContext.accumulator(0), orders.order_line_stream

    def counted(name):
        read.add(1)
        return name

    monkeypatch.setattr(orders, "order_line_stream", lambda *args: stream(*args).withColumn(
        "product_name", F.udf(counted, "string")("product_name")))
    _lines(spark, [{"line_id": i, "order_date": "2024-01-02", "region": "East", "sales": 1.0} for i in range(9)]).write.parquet(str(tmp_path / "in"))
    orders.start_daily_totals(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    assert orders.read_daily_totals(spark, str(tmp_path / "out")).first()["line_count"] == 9
    assert read.value == 0
