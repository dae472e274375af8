"""Nested traces: how timed operations hang together, and where their time goes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.session import pin

_HOUR = 3_600_000_000


def _linked(spans: DataFrame) -> DataFrame:
    """Depth, root and sums below each span, by pointers that reach twice as far in each round.

    After k rounds ``up`` is the ancestor 2^k levels above, and the sums cover as many
    levels below.  Depths have no gaps, so once a round reaches no new root, the spans
    that are left hang in loops.
    """
    parents = spans.select(F.col("span_id").alias("up"), F.lit(True).alias("known"))
    state = pin(spans.withColumnRenamed("parent_span_id", "up").join(parents, "up", "left").select(
        "span_id", F.when(F.col("known"), F.col("up")).alias("up"), (F.col("up").isNotNull() & F.col("known").isNull()).alias("orphan"),
        F.when(F.col("known"), 1).otherwise(0).alias("depth"), F.when(F.col("known"), F.col("up")).otherwise(F.col("span_id")).alias("root"),
        F.lit(0).cast("bigint").alias("descendants"), F.lit(0).cast("bigint").alias("failed_below"),
        F.lit(1).cast("bigint").alias("own"), (F.coalesce(F.col("status") == "error", F.lit(False))).cast("bigint").alias("failed")))
    open_spans = state.where("up is not null").count()
    while open_spans:
        # what each span adds to the one that far above it: itself and what is known below it
        below = state.where("up is not null").groupBy(F.col("up").alias("span_id")).agg(
            F.sum(F.col("descendants") + F.col("own")).alias("more"), F.sum(F.col("failed_below") + F.col("failed")).alias("more_failed"))
        above = state.select(F.col("span_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("further"), F.col("root").alias("top"))
        state = pin(state.join(above, "up", "left").join(below, "span_id", "left").select(
            "span_id", F.col("next").alias("up"), "orphan", (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth"),
            F.coalesce("top", "root").alias("root"), (F.col("descendants") + F.coalesce("more", F.lit(0))).alias("descendants"),
            (F.col("failed_below") + F.coalesce("more_failed", F.lit(0))).alias("failed_below"), "own", "failed"))
        before, open_spans = open_spans, state.where("up is not null").count()
        if open_spans == before:
            break
    return state


def _covered(spans: DataFrame) -> DataFrame:
    """Microseconds of each span in which at least one direct child was running.

    Time is cut at full hours, so that a span with very many children isn't one group.
    """
    times = spans.select("span_id", "parent_span_id", F.unix_micros("start_ts").alias("begin"), F.unix_micros("end_ts").alias("end"))
    own = times.select(F.col("span_id").alias("parent_span_id"), F.col("begin").alias("first"), F.col("end").alias("last"))
    inside = times.join(own, "parent_span_id").select(
        "parent_span_id", F.greatest("begin", "first").alias("begin"), F.least("end", "last").alias("end")).where("begin < end")
    hours = F.sequence(F.floor(F.col("begin") / _HOUR), F.floor((F.col("end") - 1) / _HOUR))
    cut = inside.select("*", F.explode(hours).alias("hour")).select(
        "parent_span_id", "hour", F.greatest("begin", F.col("hour") * _HOUR).alias("begin"), F.least("end", (F.col("hour") + 1) * _HOUR).alias("end"))
    earlier = Window.partitionBy("parent_span_id", "hour").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(earlier), F.col("begin"))))
    return cut.select("parent_span_id", fresh.alias("fresh")).groupBy(F.col("parent_span_id").alias("span_id")).agg(F.sum("fresh").alias("covered"))


def span_tree(spans: DataFrame) -> DataFrame:
    """Each span's place below its root, what ran and failed below it, and the time that no direct child accounts for.

    A span whose parent is missing is a root and an orphan.  Spans in or below a loop of
    parents have no place: all their columns but ``orphan`` are null.  Span ids are unique.
    """
    looped = F.col("up").isNotNull()
    times = spans.select("span_id", (F.unix_micros("end_ts") - F.unix_micros("start_ts")).alias("took"))
    full = _linked(spans).join(times, "span_id").join(_covered(spans), "span_id", "left")
    own = F.greatest(F.lit(0), F.coalesce(F.col("took"), F.lit(0)) - F.coalesce("covered", F.lit(0))) / 1000
    placed = {"depth": F.col("depth"), "root_span_id": F.col("root"), "descendants": F.col("descendants"),
              "failed_below": F.col("failed_below"), "own_ms": own}
    return full.select("span_id", "orphan", *[F.when(~looped, x).alias(name) for name, x in placed.items()])
