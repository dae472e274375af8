import datetime as dt

from tallyhawk.operators import kpi


def lines(spark, rows):
    return spark.createDataFrame(
        rows, "line_id bigint, order_id string, order_date date, region string, category string, "
              "segment string, product_name string, sales double, profit double")


def test_weekly_labels_fill_gaps(spark):
    df = lines(spark, [(1, "a", dt.date(2024, 1, 7), "E", "X", "S", "p", 10.0, 1.0),
                       (2, "b", dt.date(2024, 1, 15), "E", "X", "S", "p", 5.0, 1.0)])
    got = [(r.period, r.value) for r in kpi.value_by_period(df, "sales", "W").orderBy("period").collect()]
    assert got == [(dt.date(2024, 1, 7), 10.0), (dt.date(2024, 1, 14), 0.0), (dt.date(2024, 1, 21), 5.0)]
    months = kpi.value_by_period(df, "sales", "M").collect()
    assert [r.period for r in months] == [dt.date(2024, 1, 31)]


def test_month_ends_do_not_drift(spark):
    df = lines(spark, [(1, "a", dt.date(2024, 1, 31), "E", "X", "S", "p", 1.0, 1.0),
                       (2, "b", dt.date(2024, 5, 2), "E", "X", "S", "p", 1.0, 1.0)])
    got = [r.period for r in kpi.value_by_period(df, "sales", "M").orderBy("period").collect()]
    assert got == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31),
                   dt.date(2024, 4, 30), dt.date(2024, 5, 31)]


def test_empty_summary_is_zero(spark):
    row = kpi.kpi_summary(lines(spark, [])).collect()[0]
    assert (row.revenue, row.profit, row.orders, row.avg_order_value, row.margin) == (0.0, 0.0, 0, 0.0, 0.0)


def test_summary_and_report(spark):
    df = lines(spark, [(1, "a", dt.date(2024, 1, 1), "E", "X", "S", "p", 100.0, -10.0),
                       (2, "a", dt.date(2024, 1, 1), "W", "Y", "S", "q", 50.0, -20.0),
                       (3, None, dt.date(2024, 1, 2), "W", None, "S", "q", 50.0, 5.0)])
    s = kpi.kpi_summary(df).collect()[0]
    assert (s.revenue, s.orders, s.avg_order_value, s.margin) == (200.0, 1, 200.0, -0.125)
    r = kpi.kpi_report(df).collect()[0]
    assert [(c.name, c.sales) for c in r.top_regions] == [("E", 100.0), ("W", 100.0)]
    assert [l.line_id for l in r.worst_losses] == [2, 1]
    cards = kpi.kpi_cards(df).collect()[0]
    assert cards.orders == 3 and abs(cards.margin_pct - (-12.5)) < 1e-12
