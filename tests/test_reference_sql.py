"""Every read-only job against its reference SQL in DuckDB, over the small and the odd tables."""

import pytest

from driftline import jobs
from driftline.reference_sql import all_reference_sql
from tests.compare import diff, duckdb_views

# Jobs whose reference SQL replays every landing time; they are compared on the small tables only.
HISTORY = {"gold_after_each_drop", "gold_incremental_upsert", "incremental_enrichment",
           "late_arrival_replay", "batch_rerun_restart"}
WRITES = {"bronze_ingest", "silver_build", "gold_publish", "former_customer_erasure"}
READ_ONLY = sorted(n for n in all_reference_sql() if n not in HISTORY | WRITES)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, duckdb_views(root)


@pytest.mark.parametrize("name", READ_ONLY)
def test_matches_reference(spark, tables, name):
    root, con = tables
    assert diff(getattr(jobs, f"{name}_job")(spark, root), con, all_reference_sql()[name]) is None


def test_history_matches_reference(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    con = duckdb_views(root)
    assert diff(jobs.gold_after_each_drop_job(spark, root), con, all_reference_sql()["gold_after_each_drop"]) is None


@pytest.mark.parametrize("name", ["silver_build", "gold_publish", "former_customer_erasure"])
def test_write_jobs_match_reference(spark, data_dir, name):
    root = f"{data_dir}/sf0.001"
    assert diff(getattr(jobs, f"{name}_job")(spark, root), duckdb_views(root), all_reference_sql()[name]) is None


def test_bronze_round_trip(spark, data_dir):
    root = f"{data_dir}/odd"
    assert diff(jobs.bronze_ingest_job(spark, root), duckdb_views(root), all_reference_sql()["bronze_ingest"]) is None
