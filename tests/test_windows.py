import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhawk.operators.features import lag_growth, rolling_mean
from tallyhawk.operators.quantiles import exact_quantiles


def lines(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        region = rnd.choice(["East", "East", "East", "West", " west", None])
        sales = None if rnd.random() < 0.1 else rnd.choice([0.0, rnd.uniform(-50, 500)])
        day = f"2024-01-{rnd.randint(1, 5):02d}"
        rows.append((i // 2 if rnd.random() < 0.1 else i, day, region, sales))
    rows += rows[:15]  # verbatim repeats
    return spark.createDataFrame(rows, "line_id bigint, order_date string, region string, sales double") \
        .withColumn("order_date", F.to_date("order_date"))


def plain(df, window, group=None):
    w = (Window.partitionBy(group) if group else Window.partitionBy(F.lit(0))).orderBy("order_date", "line_id")
    return df.withColumn("expect", F.avg("sales").over(w.rowsBetween(-(window - 1), 0)))


def key(rows):
    return sorted(((r.line_id, str(r.order_date), r.sales, None if r[-1] is None else round(r[-1], 9))
                   for r in rows), key=repr)


def test_grouped_rolling_mean_equals_plain_window(spark):
    df = lines(spark).where(F.col("region").isNotNull())
    got = rolling_mean(df, 4, group="region")
    exp = plain(df, 4, "region")
    assert key(got.select("line_id", "order_date", "sales", "rolling_mean").collect()) == \
        key(exp.select("line_id", "order_date", "sales", "expect").collect())


def test_lag_growth_edges(spark):
    rows = [(1, "2024-01-01", 0.0), (2, "2024-01-02", 0.0), (3, "2024-01-03", 5.0), (4, "2024-01-04", -5.0)]
    df = spark.createDataFrame(rows, "line_id bigint, order_date string, sales double") \
        .withColumn("order_date", F.to_date("order_date"))
    got = [(r.lag, r.growth) for r in lag_growth(df).orderBy("line_id").collect()]
    assert got == [(0.0, 0.0), (0.0, 0.0), (0.0, float("inf")), (5.0, -200.0)]


def test_exact_quantiles_match_numpy(spark):
    import numpy as np
    rnd = np.random.default_rng(3)
    vals = {"a": rnd.normal(0, 1, 301), "b": rnd.integers(0, 5, 40).astype(float), "c": np.array([7.0])}
    rows = [(g, float(v)) for g, arr in vals.items() for v in arr] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, "v", {"p25": .25, "p50": .5, "p75": .75}, ["g"], blocks=4).collect()}
    for g, arr in vals.items():
        for name, q in (("p25", .25), ("p50", .5), ("p75", .75)):
            assert abs(got[g][name] - float(np.quantile(arr, q))) < 1e-12
        assert got[g].n == len(arr)
