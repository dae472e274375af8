"""Stage jobs that write their results: snapshot, detections, explanations, actions.

Each stage writes its output once and the next stage reads what was written,
so a recomputed task never repeats a model call or an action.  Output folders
are arguments; every run writes new folders and never overwrites the input
it is reading.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhawk.operators import clean as cleaning
from tallyhawk.operators import detect
from tallyhawk.operators import memory as mem
from tallyhawk.operators.actions import action_outbox, plan_actions
from tallyhawk.operators.explain import build_prompts
from tallyhawk.plans.common import load
from tallyhawk.plans.explanation import record_explanations
from tallyhawk.plans.memory import memory_writes
from tallyhawk.plans.routing import route_plans


def ingest_snapshot(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate, clean and write the snapshot partitioned by order_year.

    The counts of valid, invalid and missing dates are taken while the lines are written, and written beside them.
    Returns (snapshot read back, date parse counts).
    """
    raw = load(spark, base_dir, "order_lines")
    cleaning.require_columns(raw)
    columns = [c for c in cleaning.DATE_COLUMNS if c in raw.columns]
    seen, path = Observation("dates"), os.path.join(out_dir, "snapshot")
    (cleaning.clean_lines(raw.observe(seen, *cleaning.date_counts(columns))).write.mode("errorifexists").partitionBy("order_year").parquet(path))
    counts = cleaning.date_count_rows(spark.createDataFrame([seen.get]), columns)
    counts.write.mode("errorifexists").json(os.path.join(out_dir, "date_counts"))
    return spark.read.parquet(path), counts


def publish_detections(spark: SparkSession, clean: DataFrame, out_dir: str, top_n: int = 50) -> DataFrame:
    """Write the detect stage's anomalies and the payload (count + top scores) as JSON."""
    anomalies = detect.pipeline_anomalies(clean)
    table = os.path.join(out_dir, "anomalies")
    anomalies.write.mode("errorifexists").parquet(table)
    written = spark.read.parquet(table)
    written.write.mode("errorifexists").option("ignoreNullFields", "false").json(
        os.path.join(out_dir, "anomalies_json"))
    detect.anomaly_payload(written, top_n).coalesce(1).write.mode("errorifexists").json(
        os.path.join(out_dir, "payload"))
    return written


def run_pipeline(spark: SparkSession, base_dir: str, out_dir: str, model: Callable[[str], str] | None,
                 send: Callable[[dict], tuple] | None, max_anomalies: int = 5, dry_run: bool = False,
                 confirm_actions: bool = True, sleep: Callable[[float], None] | None = None) -> DataFrame:
    """One run: ingest, detect, explain the top anomalies, act; returns the manifest row.

    All runs with the same ``out_dir`` share its model_calls and action_ledger, so
    an action that one of them delivered isn't sent again.
    """
    run_id = uuid.uuid4().hex
    run_dir = os.path.join(out_dir, f"run-{run_id}")
    tasks = []

    def stage(name: str, fn):
        started = datetime.now(timezone.utc)
        try:
            result = fn()
            status, error = "completed", None
        except Exception as exc:
            result, status, error = None, "failed", f"{type(exc).__name__}: {exc}"
        ended = datetime.now(timezone.utc)
        tasks.append((name, status, (ended - started).total_seconds() * 1000, 1, started, ended, error,
                      None if error is None else error.split(":")[0]))
        if status == "failed":
            raise RuntimeError(error)
        return result

    started = datetime.now(timezone.utc)
    status, error = "completed", None
    try:
        snapshot, _ = stage("Ingestor", lambda: ingest_snapshot(spark, base_dir, run_dir))
        anomalies = stage("Detector", lambda: publish_detections(spark, snapshot, run_dir))

        def explain_stage():
            top = anomalies.orderBy(F.col("score").desc(), "anomaly_id").limit(max_anomalies)
            state = mem.memory_state(memory_writes(spark, base_dir))
            history = mem.history_text(mem.retrieve_history(top, state), state)
            return record_explanations(build_prompts(top, history), model, os.path.join(run_dir, "enriched"),
                                       os.path.join(out_dir, "model_calls"), dry_run)

        enriched = stage("Explainer", explain_stage)

        def act_stage():
            plans = plan_actions(enriched.where(~F.col("skipped") & F.col("error").isNull()))
            if dry_run or not confirm_actions or send is None:
                return action_outbox(plans, load(spark, base_dir, "action_log"))
            return route_plans(plans, load(spark, base_dir, "action_log"),
                               os.path.join(out_dir, "action_ledger"), send, sleep)

        stage("Actor", act_stage)
    except RuntimeError as exc:
        status, error = "failed", str(exc)
    ended = datetime.now(timezone.utc)
    manifest = spark.createDataFrame(
        [(run_id, run_id, started, ended, status, error,
          (1, confirm_actions, max_anomalies, dry_run), [("run_dir", run_dir)], tasks)],
        "run_id string, conversation_id string, start_ts timestamp, end_ts timestamp, status string, "
        "error string, config struct<parallelism:int,confirm_actions:boolean,max_anomalies:int,dry_run:boolean>, "
        "artifacts array<struct<name:string,path:string>>, tasks array<struct<task_id:string,status:string,"
        "duration_ms:double,attempts:int,start_ts:timestamp,end_ts:timestamp,error:string,error_type:string>>")
    manifest.write.mode("append").json(os.path.join(out_dir, "manifest"))
    return manifest


__all__ = ["ingest_snapshot", "publish_detections", "run_pipeline"]
