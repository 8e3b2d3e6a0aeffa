"""Plan checks: read-only jobs stay in the JVM and scans read only the columns they need."""

import io
from contextlib import redirect_stdout

import pytest

from driftline import jobs
from driftline.contracts import ENTITIES
from driftline.reference_sql import all_reference_sql

READ_ONLY = sorted(n for n in all_reference_sql()
                   if n not in {"gold_incremental_upsert", "incremental_enrichment", "late_arrival_replay",
                                "batch_rerun_restart", "bronze_ingest", "silver_build", "gold_publish",
                                "provider_enrich", "former_customer_erasure"})


def planned(spark, root, name):
    """What a job computes, before it is written."""
    job = getattr(jobs, f"{name}_job")
    if name == "quarantine_rows":
        return jobs.all_quarantine(spark, root)
    if name.removeprefix("silver_") in ENTITIES:
        return jobs.silver_table(spark, root, name.removeprefix("silver_"))
    return getattr(job, "plan", job)(spark, root)


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_evaluation(spark, data_dir, name):
    plan = plan_text(planned(spark, f"{data_dir}/sf0.001", name))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, f"{name} evaluates Python: {node}"


def test_projection_reaches_the_scan(spark, data_dir):
    plan = plan_text(jobs.mask_email_job(spark, f"{data_dir}/sf0.001"))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read == ["ReadSchema: struct<user_id:string,email:string,batch_id:string>"]


def test_snapshot_is_a_scalar_subquery_in_daily_metrics(spark, data_dir):
    plan = plan_text(jobs.daily_product_metrics_job.plan(spark, f"{data_dir}/sf0.001"))
    assert "Subquery" in plan  # the one-row subscription snapshot, evaluated once
    for join in ("BroadcastNestedLoopJoin", "CartesianProduct", "BroadcastExchange"):
        assert join not in plan


def test_tasks_read_little_unless_the_session_says_otherwise(spark, data_dir):
    from driftline.session import TASK_INPUT

    sizes = lambda session: {setting: session.conf.get(setting, None) for setting in TASK_INPUT}
    usual, own = spark.newSession(), spark.newSession()
    for setting in TASK_INPUT:
        own.conf.set(setting, "5m")
    for session in (usual, own):
        jobs.latest_per_key_job(session, f"{data_dir}/sf0.001")
    assert sizes(usual) == TASK_INPUT
    assert set(sizes(own).values()) == {"5m"}
