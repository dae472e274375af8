import os
import tempfile

from tallyhawk.plans import pipeline
from tallyhawk.plans.common import clean_order_lines


def test_snapshot_is_partitioned_by_year(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="snap-", dir="/tmp")
    snapshot, counts = pipeline.ingest_snapshot(spark, base, out)
    assert snapshot.count() == clean_order_lines(spark, base).count()
    parts = sorted(p for p in os.listdir(os.path.join(out, "snapshot")) if p.startswith("order_year="))
    assert parts and all(p[len("order_year="):].isdigit() for p in parts)
    assert {r.column for r in counts.collect()} == {"order_date", "ship_date"}


def test_dry_run_calls_nothing_and_completes(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    manifest = pipeline.run_pipeline(spark, base, out, model=None, send=None, dry_run=True).first()
    assert manifest.status == "completed"
    assert [t.task_id for t in manifest.tasks] == ["Ingestor", "Detector", "Explainer", "Actor"]
    run_dir = manifest.artifacts[0].path
    enriched = spark.read.parquet(os.path.join(run_dir, "enriched")).collect()
    assert len(enriched) == 5
    assert all(r.confidence == "High" and r.error is None for r in enriched)
