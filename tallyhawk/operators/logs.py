"""Analytics over the pipeline's own logs: runs, spans, model calls, counters.

All of these are aggregates or top-n over log tables of any size; per-model
statistics are grouped aggregates with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.operators.quantiles import exact_quantiles

LATENCY_BOUNDS = [100, 500, 1000, 2000, 5000, 10000]


def _number(c: Column) -> Column:
    """True for a non-null, non-NaN double."""
    return c.isNotNull() & ~F.isnan(c)


def run_durations(runs: DataFrame) -> DataFrame:
    """Seconds from start to end of each run (null while running)."""
    secs = (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(1e6)
    return runs.select("run_id", "start_ts", "status", secs.cast("double").alias("seconds"))


def run_status_counts(runs: DataFrame) -> DataFrame:
    """Runs per status, most frequent first."""
    return (runs.groupBy("status").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("status")))


def latest_run_tasks(runs: DataFrame) -> DataFrame:
    """Tasks of the newest run (largest start_ts, ties by run_id), one row each."""
    newest = runs.orderBy(F.col("start_ts").desc(), F.col("run_id")).limit(1)
    return newest.select("run_id", F.posexplode("tasks").alias("position", "t")).select(
        "run_id", F.col("position").cast("int").alias("position"),
        F.col("t.task_id").alias("task_id"), F.col("t.status").alias("status"),
        F.col("t.duration_ms").alias("duration_ms"), F.col("t.attempts").alias("attempts"))


def span_timeline(spans: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` latest spans (ties by span_id descending), durations floored at 1 ms."""
    top = spans.orderBy(F.col("start_ts").desc(), F.col("span_id").desc()).limit(n)
    d = F.col("duration_ms")
    return top.select("span_id", "name", "component", "start_ts",
                      F.when(d < 1, F.lit(1.0)).otherwise(d).alias("duration_ms"), "status")


def call_stats(calls: DataFrame) -> DataFrame:
    """Call count, mean latency (null and NaN ignored) and total estimated tokens."""
    lat = F.col("latency_ms")
    return calls.agg(F.count(F.lit(1)).alias("calls"),
                     F.avg(F.when(_number(lat), lat)).alias("mean_latency_ms"),
                     F.sum("est_tokens").cast("bigint").alias("tokens"))


def latency_distribution(calls: DataFrame, bins: int = 20) -> DataFrame:
    """Histogram rows (kind 'bin') and per-model box statistics (kind 'box')."""
    from tallyhawk.operators.profile import equal_width_histogram

    valid = calls.where(_number(F.col("latency_ms")))
    counts = equal_width_histogram(valid, "latency_ms", bins).select("bin", "count")
    bounds = valid.agg(F.min("latency_ms").alias("lo"), F.max("latency_ms").alias("hi")).where("lo is not null")
    edge = lambda n: F.col("lo") + n * (F.col("hi") - F.col("lo")) / bins
    hist = bounds.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")).join(
        counts, "bin", "left").select(
        F.lit("bin").alias("kind"), F.col("bin").cast("string").alias("label"),
        F.coalesce("count", F.lit(0)).alias("count"), edge(F.col("bin") - 1).alias("min"),
        F.lit(None).cast("double").alias("p25"), F.lit(None).cast("double").alias("median"),
        F.lit(None).cast("double").alias("p75"), edge(F.col("bin")).alias("max"))
    by_model = valid.select(F.coalesce("model", F.lit("Unknown")).alias("label"),
                            F.col("latency_ms"))
    quarts = exact_quantiles(by_model, "latency_ms", {"p25": 0.25, "median": 0.5, "p75": 0.75},
                             group=["label"])
    bounds = by_model.groupBy("label").agg(F.min("latency_ms").alias("min"),
                                           F.max("latency_ms").alias("max"))
    box = bounds.join(quarts, "label").select(
        F.lit("box").alias("kind"), "label", F.col("n").alias("count"), "min", "p25", "median",
        "p75", "max")
    return hist.unionByName(box)


def approx_latency_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of successful call latency per model; exact count."""
    ok = calls.where((F.col("status") == "SUCCESS") & _number(F.col("latency_ms")))
    return (ok.groupBy(F.coalesce("model", F.lit("Unknown")).alias("model"))
            .agg(F.count(F.lit(1)).alias("count"),
                 F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy).alias("qs"))
            .select("model", "count", F.col("qs")[0].alias("p50"), F.col("qs")[1].alias("p90"),
                    F.col("qs")[2].alias("p99")))


def latency_buckets(calls: DataFrame) -> DataFrame:
    """Cumulative counts of successful call latency per model, plus sum and count."""
    lat = F.col("latency_ms")
    ok = calls.where((F.col("status") == "SUCCESS") & _number(lat)).select(
        F.coalesce("model", F.lit("unknown")).alias("model"), lat)
    aggs = [F.count_if(lat <= b).cast("double").alias(str(b)) for b in LATENCY_BOUNDS]
    aggs += [F.count(F.lit(1)).cast("double").alias("+Inf"),
             F.sum(lat).cast("double").alias("sum"),
             F.count(F.lit(1)).cast("double").alias("count")]
    wide = ok.groupBy("model").agg(*aggs)
    labels = [str(b) for b in LATENCY_BOUNDS] + ["+Inf", "sum", "count"]
    return wide.select("model", F.inline(F.array(*[
        F.struct(F.lit(le).alias("le"), F.col(f"`{le}`").alias("value")) for le in labels])))


def recent_calls(calls: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest calls (ties by prompt_hash), ranked 1..n."""
    order = [F.col("call_ts").desc(), F.col("prompt_hash")]
    top = calls.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "call_ts", "anomaly_id", "model", "status", "latency_ms")


def current_responses(responses: DataFrame) -> DataFrame:
    """The current stored row per prompt hash: latest write, then longest, then text.

    A keyed ``min_by`` aggregate, so repeated writes of one hash combine map-side.
    """
    key = F.struct(
        (-F.unix_micros("written_at")).alias("t"),
        (-F.coalesce(F.length("response"), F.lit(-1))).alias("len"),
        F.coalesce("response", F.lit("")).alias("text"))
    best = responses.groupBy("prompt_hash").agg(
        F.min_by(F.struct(*[c for c in responses.columns if c != "prompt_hash"]), key).alias("r"))
    return best.select("prompt_hash", "r.*")


def call_audit(calls: DataFrame, responses: DataFrame) -> DataFrame:
    """Current response per prompt hash with its token estimate and call count."""
    current = current_responses(responses)
    counts = calls.groupBy("prompt_hash").agg(F.count(F.lit(1)).alias("calls"))
    return current.join(counts, "prompt_hash", "left").select(
        "prompt_hash", "anomaly_id", "written_at", "response",
        F.floor(F.length("prompt") / 4).cast("bigint").alias("est_tokens"),
        F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"))


def call_response_lookup(calls: DataFrame, responses: DataFrame) -> DataFrame:
    """The latest call's prompt (first 1,000 characters) and its current response."""
    latest = calls.orderBy(F.col("call_ts").desc(), F.col("prompt_hash")).limit(1)
    current = current_responses(responses.join(F.broadcast(latest.select("prompt_hash")), "prompt_hash", "left_semi"))
    return latest.join(current, "prompt_hash", "left").select(
        "call_ts", "prompt_hash", F.substring("prompt", 1, 1000).alias("prompt"), "response")


def flatten_enriched(calls: DataFrame) -> DataFrame:
    """Display fields of call metadata with defaults: model 'Unknown', latency 0, version '1.0'."""
    lat = F.col("latency_ms")
    return calls.select("anomaly_id", F.coalesce("model", F.lit("Unknown")).alias("model"),
                        F.when(_number(lat), lat).otherwise(F.lit(0.0)).alias("latency_ms"),
                        F.lit("1.0").alias("version"), "status")


def rating_summary(reviews: DataFrame) -> DataFrame:
    """Count and mean of 1-5 ratings and the share of factual among non-null flags."""
    rated = reviews.where(F.col("human_score").between(1, 5))
    return rated.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("human_score").alias("mean_score"),
        (F.count_if(F.col("factual")) / F.nullif(F.count("factual"), F.lit(0)))
        .alias("factual_share"))


def metric_counters(runs: DataFrame, calls: DataFrame, actions: DataFrame,
                    memory_writes: DataFrame, memory_queries: DataFrame) -> DataFrame:
    """(name, labels, value) counters over the run, call, action and memory logs."""
    def counter(df: DataFrame, name: str, labels: Column) -> DataFrame:
        return (df.groupBy(labels.alias("labels")).agg(F.count(F.lit(1)).alias("value"))
                .select(F.lit(name).alias("name"), "labels", "value"))

    runs_c = counter(runs, "runs_total", F.concat(F.lit("status="), F.col("status")))
    calls_c = counter(calls, "llm_calls_total", F.concat(
        F.lit("model="), F.coalesce("model", F.lit("unknown")), F.lit(",status="), F.col("status")))
    status = F.when(F.col("result").isNull(), F.lit("unknown")).otherwise(
        F.coalesce(F.col("result.status"), F.lit("unknown")))
    actions_c = counter(actions, "actions_total",
                        F.concat(F.lit("type="), F.col("type"), F.lit(",status="), status))
    mem_c = counter(memory_writes, "memory_ops_total", F.concat(F.lit("op="), F.col("op")))
    query_c = memory_queries.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("memory_ops_total").alias("name"), F.lit("op=query").alias("labels"), "value")
    return (runs_c.unionByName(calls_c).unionByName(actions_c).unionByName(mem_c)
            .unionByName(query_c).select("name", "labels", F.col("value").cast("bigint")))


def memory_op_stats(memory_writes: DataFrame, memory_queries: DataFrame,
                    state: DataFrame) -> DataFrame:
    """Upserts, rejected writes, deletes, queries, and ids lost to TTL or capacity."""
    blank = F.col("text").isNull() | (F.trim("text") == "")
    upsert = F.col("op") == "upsert"
    counts = memory_writes.agg(
        F.count_if(upsert & ~blank).alias("upserts"),
        F.count_if(upsert & blank).alias("rejected"),
        F.count_if(F.col("op") == "delete").alias("deletes"))
    accepted = memory_writes.where(upsert & ~blank).select("memory_id").distinct()
    deleted = memory_writes.where(F.col("op") == "delete").select("memory_id").distinct()
    lost = (accepted.join(deleted, "memory_id", "left_anti")
            .join(state.select("memory_id"), "memory_id", "left_anti"))
    return counts.select(
        "upserts", "rejected", "deletes",
        memory_queries.agg(F.count(F.lit(1))).scalar().alias("queries"),
        lost.agg(F.count(F.lit(1))).scalar().alias("expired_or_evicted"))


def anomaly_case_file(explained: DataFrame, calls: DataFrame, actions: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per anomaly that any of the tables names: its calls, latest explanation, actions and ratings."""
    key = "anomaly_id"
    rated = F.when(F.col("human_score").between(1, 5), F.col("human_score"))
    latest = F.when(F.col("error").isNull(), F.struct("explained_at", "explanation_id"))
    texts = explained.groupBy(key).agg(
        F.max_by(F.struct("score", "confidence", "explanation_short"), latest).alias("e"))
    called = calls.groupBy(key).agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status") == "FAILED").alias("failed_calls"))
    sent = actions.groupBy(key, "action_id").agg(
        F.bool_or(F.coalesce(F.col("result.status") == "success", F.lit(False))).alias("ok"))
    sent = sent.groupBy(key).agg(F.count(F.lit(1)).alias("actions"), F.count_if("ok").alias("delivered"))
    ratings = reviews.groupBy(key).agg(F.count(rated).alias("ratings"), F.avg(rated).alias("mean_rating"))
    found = texts.join(called, key, "full").join(sent, key, "full").join(ratings, key, "full")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return found.select(key, count("calls"), count("failed_calls"), "e.score", "e.confidence", "e.explanation_short",
                        count("actions"), count("delivered"), count("ratings"), "mean_rating")
