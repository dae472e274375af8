import datetime as dt

import numpy as np

from tallyhawk.operators import detect


def daily(spark, values, entity="North", start=dt.date(2024, 1, 1), gaps=None):
    days = [start + dt.timedelta(days=i) for i in range(len(values))]
    if gaps:
        days = gaps
    rows = [(entity, d, float(v)) for d, v in zip(days, values)]
    return spark.createDataFrame(rows, "entity string, order_date date, total double")


def test_zscore_finds_spike(spark):
    rng = np.random.default_rng(42)
    values = rng.normal(100, 10, 100)
    values[90] = 500
    out = detect.detect_zscore(daily(spark, values)).collect()
    assert [r.period_start for r in out if r.value == 500.0] == [dt.date(2024, 3, 31)]
    spike = [r for r in out if r.value == 500.0][0]
    assert spike.score > 3 and spike.anomaly_id.startswith("zscore_Global_2024-03-31_s")
    assert spike.entity_id == "All_Regions" and spike.level == "global"


def test_zscore_single_row_and_constant(spark):
    assert detect.detect_zscore(daily(spark, [100])).count() == 0
    assert detect.detect_zscore(daily(spark, [5] * 40)).count() == 0


def test_iqr_flags_jump_with_zero_iqr(spark):
    out = detect.detect_iqr(daily(spark, [100, 100, 100, 100, 500]), "region").collect()
    assert len(out) == 1
    r = out[0]
    assert r.value == 500 and r.score == 400.0 and r.expected == 100.0
    assert r.context == {"Q1": 100.0, "Q3": 100.0, "IQR": 0.0}
    assert r.reason == "Outside Tukey Fence (Score=400.0)"
    assert r.anomaly_id == "iqr_North_2024-01-05_s400"


def test_iqr_ignores_negative_days(spark):
    assert detect.detect_iqr(daily(spark, [100, 100, 100, 100, -5]), "region").count() == 0


def test_iqr_entity_spaces_in_id(spark):
    out = detect.detect_iqr(daily(spark, [100, 100, 100, 100, 500], entity=" East"), "region").collect()
    assert out[0].anomaly_id == "iqr__East_2024-01-05_s400"


def test_iqr_reference_case(spark):
    rng = np.random.default_rng(42)
    values = rng.normal(100, 10, 100)
    values[90] = 500
    out = detect.detect_iqr(daily(spark, values), "region", window=20).collect()
    assert out and all(r.level == "region" and r.entity_id == "North" for r in out)


def test_pct_drop_strict_and_gap(spark):
    assert detect.detect_pct_drop(daily(spark, [100, 50], entity="Furniture")).count() == 0
    gap = [dt.date(2024, 1, 1), dt.date(2024, 1, 9)]
    out = detect.detect_pct_drop(daily(spark, [100, 40], entity="Furniture", gaps=gap)).collect()
    assert len(out) == 1 and abs(out[0].score - 6.0) < 1e-9
    assert out[0].reason == "Extreme drop: -60.0% from 100 to 40"
    assert out[0].anomaly_id == "pct_drop_Furniture_2024-01-09_s6"


def test_pct_spike_from_zero(spark):
    out = detect.detect_pct_spike(daily(spark, [0, 0, 5], entity="Garden")).collect()
    assert len(out) == 1
    r = out[0]
    assert r.score == 10.0 and r.context == {"pct_change": None}
    assert r.reason == "Extreme spike: +inf% from 0 to 5"


def test_daily_totals_skip_null_groups(spark):
    rows = [(dt.date(2024, 1, 1), "East", 1.0), (dt.date(2024, 1, 1), None, 2.0),
            (dt.date(2024, 1, 1), "East", None), (dt.date(2024, 1, 2), "east", None)]
    clean = spark.createDataFrame(rows, "order_date date, region string, sales double")
    got = {(r.entity, r.order_date): (r.total, r.lines) for r in detect.daily_totals(clean, "region").collect()}
    assert got == {("East", dt.date(2024, 1, 1)): (1.0, 2), ("east", dt.date(2024, 1, 2)): (0.0, 1)}
    overall = detect.daily_totals(clean).collect()
    assert sorted((r.total, r.lines) for r in overall) == [(0.0, 1), (3.0, 3)]
