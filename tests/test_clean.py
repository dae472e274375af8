import datetime as dt

import pytest

from tallyhawk.operators import clean as cleaning
from tallyhawk.schemas import ORDER_LINES


def raw(spark, rows):
    full = []
    for i, (od, sd, region, sales) in enumerate(rows):
        full.append((i, f"ORD-{i}", od, sd, "Standard", "CUST-1", "Consumer", region, "City", "P1",
                     "Furniture", "Chairs", "Chair", sales, 1, 0.0, 1.0, "f.csv", None))
    return spark.createDataFrame(full, ORDER_LINES)


def test_dates_in_three_layouts_and_junk(spark):
    df = raw(spark, [("2023-07-17", "7/19/2023", "West", 1.0), ("7/4/2023", "pending", "West", 2.0),
                     ("17.07.2023", None, "West", 3.0), ("2023-02-30", "2023-03-01", "West", 4.0),
                     ("", None, "West", 5.0), (None, None, "West", 6.0), ("2023-7-4", None, "West", 7.0),
                     ("N/A", None, "West", 8.0)])
    out = cleaning.clean_lines(df).orderBy("line_id").collect()
    assert [(r.order_date, r.ship_date) for r in out] == [
        (dt.date(2023, 7, 17), dt.date(2023, 7, 19)), (dt.date(2023, 7, 4), None),
        (dt.date(2023, 7, 17), None)]
    assert [r.order_year for r in out] == [2023] * 3 and [r.order_month for r in out] == [7] * 3
    assert "batch_file" not in cleaning.clean_lines(df).columns
    counts = {r.column: (r.total, r.valid, r.invalid, r.missing)
              for r in cleaning.parse_order_dates(df).collect()}
    assert counts["order_date"] == (8, 3, 4, 1)
    assert counts["ship_date"] == (8, 2, 1, 5)


def test_missing_required_column_fails(spark):
    df = raw(spark, [("2023-07-17", None, "West", 1.0)]).drop("profit")
    with pytest.raises(cleaning.MissingColumnsError):
        cleaning.clean_lines(df)
    present = {r.column: r.present for r in cleaning.validate_columns(df).collect()}
    assert present["profit"] is False and present["sales"] is True


def test_normalize_headers_keeps_inner_spaces(spark):
    df = spark.createDataFrame([(1, 2)], "`  Order Date ` int, ` sales` int")
    assert cleaning.normalize_headers(df).columns == ["Order Date", "sales"]


def test_fill_measures_only_nulls(spark):
    df = raw(spark, [("2023-07-17", None, "West", None), ("2023-07-17", None, "West", -2.0)])
    out = cleaning.fill_measures(df).orderBy("line_id").collect()
    assert [r.sales for r in out] == [0.0, -2.0]
