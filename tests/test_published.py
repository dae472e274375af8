"""Tables and files that jobs write for later runs, and exact quantiles of frequent values."""

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pytest
from tallyhawk.operators.quantiles import exact_quantiles
from tallyhawk.plans import  sales
from tallyhawk.plans.pipeline import ingest_snapshot
from tallyhawk.schemas import ORDER_LINES


def lines(spark, rows):
    """Order lines with the given fields; the others are null."""
    names = [f.name for f in ORDER_LINES]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ORDER_LINES)


def test_missing_snapshot_is_empty_and_a_broken_one_fails(spark, data_root, tmp_path):
    written, _ = ingest_snapshot(spark, f"{data_root}/sf0.001", str(tmp_path / "out"))
    stored = sales.read_snapshot(spark, str(tmp_path / "out/snapshot"))
    missing = sales.read_snapshot(spark, str(tmp_path / "nothing"))
    assert stored.count() == written.count() > 0
    assert missing.count() == 0
    assert [(f.name, f.dataType) for f in missing.schema] == [(f.name, f.dataType) for f in stored.schema]
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken/part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        sales.read_snapshot(spark, str(tmp_path / "broken")).count()


def test_kpi_files_keep_text_and_are_replaced_as_a_whole(spark, tmp_path):
    name = 'a, "b"\nc'
    rows = [{"line_id": i, "order_id": name, "order_date": f"2024-01-0{i}", "category": name, "sales": 10.0 * i, "profit": -1.0 * i} for i in (1, 2, 3)]
    lines(spark, rows).write.parquet(str(tmp_path / "order_lines.parquet"))
    for _ in range(2):
        found = sales.kpi_exports(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert [(r.rank, r.label, r.value) for r in found if r.export == "loss_lines"] == [(1, "3", -3.0), (2, "2", -2.0), (3, "1", -1.0)]
    versions = sorted((tmp_path / "out").iterdir())
    assert len(versions) == 2
    back = spark.read.options(header=True, escape='"', multiLine=True).csv(str(versions[-1] / "loss_lines"))
    assert {r.order_id for r in back.collect()} == {name}
    payload = json.loads(next(Path(versions[-1] / "payload").glob("*.json")).read_text())
    assert payload["revenue"] == 60.0
    assert len(payload["daily_outliers"]) == 3
    (tmp_path / "out/v=9999999999999999999/loss_lines").mkdir(parents=True)  # a publication that hasn't ended
    assert sales.current_exports(spark, str(tmp_path / "out")) == str(versions[-1])
    assert sales.current_exports(spark, str(tmp_path / "none")) is None


def test_sketches_sum_up_any_period(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [{"line_id": i, "ingested_at": datetime(2024, 1, 1 + i % 9, tzinfo=timezone.utc), "sales": float(x)} for i, x in enumerate(rng.lognormal(3, 1, 9000))]
    half = [r for r in rows if r["ingested_at"].day < 5]
    lines(spark, half).write.parquet(str(tmp_path / "a/order_lines.parquet"))
    lines(spark, rows).write.parquet(str(tmp_path / "b/order_lines.parquet"))
    for part in "abb":
        sales.write_sketches(spark, str(tmp_path / part), str(tmp_path / "sketches"))
    for first, last in ((None, None), (date(2024, 1, 3), date(2024, 1, 6))):
        own = np.sort([r["sales"] for r in rows if not first or first <= r["ingested_at"].date() <= last])
        got = {r.column: r for r in sales.period_summary(spark, str(tmp_path / "sketches"), first, last).collect()}
        row = got["sales"]
        assert (row["count"], row["min"], row["max"]) == (len(own), own[0], own[-1])
        assert (row["mean"], row["std"]) == (pytest.approx(own.mean()), pytest.approx(own.std(ddof=1)))
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert row[name] in own
            assert abs(np.searchsorted(own, row[name]) / len(own) - q) < 0.01
        assert got["profit"]["count"] == 0 and got["profit"].p50 is None


def test_quantiles_of_frequent_values(spark):
    values = [0.0] * 700 + [float(x) for x in range(300)]
    frame = spark.createDataFrame([(x,) for x in values], "x double")
    row = exact_quantiles(frame, "x", {"a": 0.25, "b": 0.7, "c": 0.7007, "d": 1.0}, blocks=5).first()
    assert row.n == len(values)
    assert [row.a, row.b, row.c, row.d] == pytest.approx(np.quantile(values, [0.25, 0.7, 0.7007, 1.0]).tolist())
