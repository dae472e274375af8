"""Explicit schemas of the raw tables and of the records the jobs produce.

Reading with a declared schema keeps jobs from depending on inference and
lets Parquet prune columns and push filters down.
"""

from pyspark.sql import types as T

ORDER_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("ship_date", T.StringType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("profit", T.DoubleType()),
    T.StructField("batch_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

TASK = T.StructType([
    T.StructField("task_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("duration_ms", T.DoubleType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()),
    T.StructField("error", T.StringType()),
    T.StructField("error_type", T.StringType()),
])

RUN_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("conversation_id", T.StringType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("config", T.StructType([
        T.StructField("parallelism", T.IntegerType()),
        T.StructField("confirm_actions", T.BooleanType()),
        T.StructField("max_anomalies", T.IntegerType()),
        T.StructField("dry_run", T.BooleanType()),
    ])),
    T.StructField("artifacts", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("path", T.StringType()),
    ]))),
    T.StructField("tasks", T.ArrayType(TASK)),
])

TRACE_SPANS = T.StructType([
    T.StructField("span_id", T.StringType()),
    T.StructField("trace_id", T.StringType()),
    T.StructField("parent_span_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()),
    T.StructField("duration_ms", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("component", T.StringType()),
])

MODEL_CALLS = T.StructType([
    T.StructField("call_ts", T.TimestampType()),
    T.StructField("anomaly_id", T.StringType()),
    T.StructField("prompt_hash", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("est_tokens", T.LongType()),
    T.StructField("error_type", T.StringType()),
])

MODEL_RESPONSES = T.StructType([
    T.StructField("prompt_hash", T.StringType()),
    T.StructField("anomaly_id", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("prompt", T.StringType()),
    T.StructField("response", T.StringType()),
    T.StructField("error", T.StringType()),
])

ACTION_RESULT = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("http_code", T.IntegerType()),
    T.StructField("response", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("error", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

ACTION_META = T.StructType([
    T.StructField("attempts", T.IntegerType()),
    T.StructField("http_code", T.IntegerType()),
    T.StructField("latency_ms", T.DoubleType()),
])

ACTION_LOG = T.StructType([
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("action_id", T.StringType()),
    T.StructField("anomaly_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("idempotency_key", T.StringType()),
    T.StructField("meta", ACTION_META),
    T.StructField("result", ACTION_RESULT),
])

MEMORY_METADATA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("action_type", T.StringType()),
])

MEMORY_WRITES = T.StructType([
    T.StructField("memory_id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("metadata", MEMORY_METADATA),
    T.StructField("ttl_seconds", T.LongType()),
])

MEMORY_QUERIES = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("top_k", T.IntegerType()),
    T.StructField("min_score", T.DoubleType()),
    T.StructField("filter", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("entity", T.StringType()),
    ])),
])

REVIEWS = T.StructType([
    T.StructField("anomaly_id", T.StringType()),
    T.StructField("human_score", T.IntegerType()),
    T.StructField("factual", T.BooleanType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("rated_at", T.TimestampType()),
])

INJECTION_PLAN = T.StructType([
    T.StructField("scenario_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("target_date", T.DateType()),
    T.StructField("factor", T.DoubleType()),
])

EXPLAINED_ANOMALIES = T.StructType([
    T.StructField("explanation_id", T.LongType()),
    T.StructField("anomaly_id", T.StringType()),
    T.StructField("explained_at", T.TimestampType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("confidence", T.StringType()),
    T.StructField("needs_human_review", T.BooleanType()),
    T.StructField("explanation_short", T.StringType()),
    T.StructField("explanation_full", T.StringType()),
    T.StructField("error", T.StringType()),
])

ACTION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("anomaly_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("payload", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
])

TABLES = {
    "explained_anomalies": EXPLAINED_ANOMALIES,
    "action_requests": ACTION_REQUESTS,
    "order_lines": ORDER_LINES,
    "run_log": RUN_LOG,
    "trace_spans": TRACE_SPANS,
    "model_calls": MODEL_CALLS,
    "model_responses": MODEL_RESPONSES,
    "action_log": ACTION_LOG,
    "memory_writes": MEMORY_WRITES,
    "memory_queries": MEMORY_QUERIES,
    "reviews": REVIEWS,
    "injection_plan": INJECTION_PLAN,
}

# One detected anomaly; context keys depend on the detector.
ANOMALY = T.StructType([
    T.StructField("anomaly_id", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("expected", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("detector", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("context", T.MapType(T.StringType(), T.DoubleType())),
])

ANOMALY_COLUMNS = [f.name for f in ANOMALY.fields]
