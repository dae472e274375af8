"""Queries over the run, span, model-call, response and review logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhawk.operators import logs, traces
from tallyhawk.plans.common import load
from tallyhawk.plans.memory import memory_writes


def run_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duration of each pipeline run in seconds."""
    return logs.run_durations(load(spark, base_dir, "run_log"))


def run_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs per status."""
    return logs.run_status_counts(load(spark, base_dir, "run_log"))


def latest_run_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tasks of the newest run."""
    return logs.latest_run_tasks(load(spark, base_dir, "run_log"))


def span_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth, root, own time and failures below each timed operation."""
    return traces.span_tree(load(spark, base_dir, "trace_spans"))


def span_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest 100 spans."""
    return logs.span_timeline(load(spark, base_dir, "trace_spans"))


def call_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model call count, mean latency and tokens."""
    return logs.call_stats(load(spark, base_dir, "model_calls"))


def latency_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latency histogram and per-model box statistics."""
    return logs.latency_distribution(load(spark, base_dir, "model_calls"))


def approx_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate latency percentiles per model."""
    return logs.approx_latency_quantiles(load(spark, base_dir, "model_calls"))


def latency_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative latency buckets per model."""
    return logs.latency_buckets(load(spark, base_dir, "model_calls"))


def recent_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 newest model calls."""
    return logs.recent_calls(load(spark, base_dir, "model_calls"))


def call_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current stored response per prompt hash with call counts."""
    return logs.call_audit(load(spark, base_dir, "model_calls"), load(spark, base_dir, "model_responses"))


def call_response_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prompt and response of the latest call."""
    return logs.call_response_lookup(load(spark, base_dir, "model_calls"),
                                     load(spark, base_dir, "model_responses"))


def flatten_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display fields of model call metadata."""
    return logs.flatten_enriched(load(spark, base_dir, "model_calls"))


def rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean human rating and factual share."""
    return logs.rating_summary(load(spark, base_dir, "reviews"))


def metric_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counter table over runs, calls, actions and memory operations."""
    return logs.metric_counters(load(spark, base_dir, "run_log"), load(spark, base_dir, "model_calls"),
                                load(spark, base_dir, "action_log"), memory_writes(spark, base_dir),
                                load(spark, base_dir, "memory_queries"))


RUN_DURATIONS_SQL = """SELECT run_id, start_ts, status,
  (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS seconds FROM run_log"""
RUN_STATUS_COUNTS_SQL = "SELECT status, count(*) AS count FROM run_log GROUP BY status"
LATEST_RUN_TASKS_SQL = """SELECT run_id, CAST(pos - 1 AS INTEGER) AS position, t.task_id, t.status, t.duration_ms, t.attempts
FROM (SELECT run_id, unnest(tasks) AS t, generate_subscripts(tasks, 1) AS pos
      FROM (SELECT * FROM run_log ORDER BY start_ts DESC, run_id LIMIT 1))"""
SPAN_TIMELINE_SQL = """SELECT span_id, name, component, start_ts,
  CASE WHEN duration_ms < 1 THEN 1.0 ELSE duration_ms END AS duration_ms, status
FROM trace_spans ORDER BY start_ts DESC, span_id DESC LIMIT 100"""
CALL_STATS_SQL = """SELECT count(*) AS calls, avg(latency_ms) FILTER (WHERE lower(CAST(latency_ms AS VARCHAR)) NOT LIKE '%nan') AS mean_latency_ms,
  CAST(sum(est_tokens) AS BIGINT) AS tokens FROM model_calls"""
RECENT_CALLS_SQL = """SELECT CAST(row_number() OVER (ORDER BY call_ts DESC, prompt_hash) AS INTEGER) AS rank,
  call_ts, anomaly_id, model, status, latency_ms FROM model_calls ORDER BY rank LIMIT 20"""
_CURRENT = """cur AS (SELECT * FROM model_responses QUALIFY row_number() OVER (PARTITION BY prompt_hash
  ORDER BY written_at DESC, coalesce(length(response), -1) DESC, coalesce(response, '')) = 1)"""
CALL_AUDIT_SQL = f"""WITH {_CURRENT},
cnt AS (SELECT prompt_hash, count(*) AS calls FROM model_calls GROUP BY prompt_hash)
SELECT cur.prompt_hash, anomaly_id, written_at, response, CAST(floor(length(prompt) / 4) AS BIGINT) AS est_tokens,
  coalesce(calls, 0) AS calls FROM cur LEFT JOIN cnt USING (prompt_hash)"""
CALL_RESPONSE_LOOKUP_SQL = f"""WITH {_CURRENT},
latest AS (SELECT call_ts, prompt_hash FROM model_calls ORDER BY call_ts DESC, prompt_hash LIMIT 1)
SELECT call_ts, latest.prompt_hash, left(prompt, 1000) AS prompt, response FROM latest LEFT JOIN cur USING (prompt_hash)"""
FLATTEN_ENRICHED_SQL = """SELECT anomaly_id, coalesce(model, 'Unknown') AS model,
  CASE WHEN lower(CAST(latency_ms AS VARCHAR)) NOT LIKE '%nan' THEN latency_ms ELSE 0.0 END AS latency_ms,
  '1.0' AS version, status FROM model_calls"""
RATING_SUMMARY_SQL = """SELECT count(*) AS ratings, avg(human_score) AS mean_score,
  count(*) FILTER (WHERE factual) / nullif(count(factual), 0) AS factual_share
FROM reviews WHERE human_score BETWEEN 1 AND 5"""
LATENCY_BUCKETS_SQL = """WITH ok AS (SELECT coalesce(model, 'unknown') AS model, latency_ms AS x FROM model_calls
  WHERE status = 'SUCCESS' AND lower(CAST(latency_ms AS VARCHAR)) NOT LIKE '%nan')
SELECT model, le, value FROM (
  SELECT model, CAST(count(*) FILTER (WHERE x <= 100) AS DOUBLE) AS "100",
    CAST(count(*) FILTER (WHERE x <= 500) AS DOUBLE) AS "500", CAST(count(*) FILTER (WHERE x <= 1000) AS DOUBLE) AS "1000",
    CAST(count(*) FILTER (WHERE x <= 2000) AS DOUBLE) AS "2000", CAST(count(*) FILTER (WHERE x <= 5000) AS DOUBLE) AS "5000",
    CAST(count(*) FILTER (WHERE x <= 10000) AS DOUBLE) AS "10000", CAST(count(*) AS DOUBLE) AS "+Inf",
    CAST(sum(x) AS DOUBLE) AS "sum", CAST(count(*) AS DOUBLE) AS "count" FROM ok GROUP BY model)
UNPIVOT (value FOR le IN ("100", "500", "1000", "2000", "5000", "10000", "+Inf", "sum", "count"))"""
METRIC_COUNTERS_SQL = """SELECT 'runs_total' AS name, 'status=' || status AS labels, count(*) AS value FROM run_log GROUP BY 2
UNION ALL SELECT 'llm_calls_total', 'model=' || coalesce(model, 'unknown') || ',status=' || status, count(*) FROM model_calls GROUP BY 2
UNION ALL SELECT 'actions_total', 'type=' || type || ',status=' || coalesce(result.status, 'unknown'), count(*) FROM action_log GROUP BY 2
UNION ALL SELECT 'memory_ops_total', 'op=' || op, count(*) FROM memory_writes GROUP BY 2
UNION ALL SELECT 'memory_ops_total', 'op=query', count(*) FROM memory_queries"""

LATENCY_DISTRIBUTION_SQL = """WITH v AS (
  SELECT coalesce(model, 'Unknown') AS model, latency_ms AS x FROM model_calls
  WHERE latency_ms IS NOT NULL AND lower(CAST(latency_ms AS VARCHAR)) NOT LIKE '%nan'),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
k AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 20)) AS INTEGER) + 1, 20) END AS bin,
             lo, hi FROM v, b)
SELECT 'bin' AS kind, CAST(n AS VARCHAR) AS label, (SELECT count(*) FROM k WHERE bin = n) AS count,
       lo + (n - 1) * (hi - lo) / 20 AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS median, NULL::DOUBLE AS p75,
       lo + n * (hi - lo) / 20 AS max
FROM b, range(1, 21) AS r(n) WHERE lo IS NOT NULL
UNION ALL
SELECT 'box', model, count(*), min(x), quantile_cont(x, 0.25), quantile_cont(x, 0.5), quantile_cont(x, 0.75), max(x)
FROM v GROUP BY model"""


def anomaly_case_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything the logs hold about each anomaly, in one row."""
    return logs.anomaly_case_file(*[load(spark, base_dir, x) for x in ("explained_anomalies", "model_calls", "action_log", "reviews")])


ANOMALY_CASE_FILE_SQL = """WITH ids AS (
  SELECT anomaly_id FROM explained_anomalies UNION SELECT anomaly_id FROM model_calls
  UNION SELECT anomaly_id FROM action_log UNION SELECT anomaly_id FROM reviews),
texts AS (SELECT DISTINCT ON (anomaly_id) * FROM explained_anomalies WHERE error IS NULL
          ORDER BY anomaly_id, explained_at DESC, explanation_id DESC)
SELECT anomaly_id, (SELECT count(*) FROM model_calls c WHERE c.anomaly_id = ids.anomaly_id) AS calls,
  (SELECT count(*) FROM model_calls c WHERE c.anomaly_id = ids.anomaly_id AND status = 'FAILED') AS failed_calls,
  texts.score, texts.confidence, texts.explanation_short,
  (SELECT count(DISTINCT action_id) FROM action_log a WHERE a.anomaly_id = ids.anomaly_id) AS actions,
  (SELECT count(DISTINCT action_id) FROM action_log a WHERE a.anomaly_id = ids.anomaly_id AND result.status = 'success') AS delivered,
  (SELECT count(*) FROM reviews r WHERE r.anomaly_id = ids.anomaly_id AND human_score BETWEEN 1 AND 5) AS ratings,
  (SELECT avg(human_score) FROM reviews r WHERE r.anomaly_id = ids.anomaly_id AND human_score BETWEEN 1 AND 5) AS mean_rating
FROM ids LEFT JOIN texts USING (anomaly_id)"""
