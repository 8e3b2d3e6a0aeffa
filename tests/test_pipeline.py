"""Batch job laws: reruns change nothing, drop-by-drop equals all-at-once, restarts converge."""

import os

import pytest
from pyspark.sql import functions as F

from driftline import jobs
from driftline.plans.audit import AuditLog, SUMMARY_SCHEMA
from driftline.plans.pipeline import GOLD_TABLES, Pipeline, gold_name
from driftline.plans.tables import DuplicateKeyError, TableStore, keyed_upsert
from driftline.sources.feeds import drop_list
from tests import scenario
from tests.feeds import event, write_feeds


def rows(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


@pytest.fixture(scope="module")
def feeds(spark):
    import tempfile

    return write_feeds(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), scenario.drops())


def pipeline(spark, feeds, tmp_root):
    p = Pipeline(spark, tmp_root, feeds)
    return p, p.know_drops(drop_list(spark, feeds))


def test_drop_by_drop_equals_all_at_once(spark, feeds, tmp_root):
    p, drops = pipeline(spark, feeds, tmp_root)
    assert drops == [scenario.D1, scenario.D2, scenario.LATE, scenario.REPLAY]
    p.replay(drops, with_enrichment=True)
    for entity in ("app_events", "users_workspaces", "subscriptions", "experiments", "support_feedback"):
        assert rows(p.silver(entity), ["_silver_updated_at"]) == rows(jobs.silver_table(spark, feeds, entity),
                                                                       ["_silver_updated_at"]), entity
    assert rows(p.store.read(gold_name("gold_daily_product_metrics"))) == rows(
        jobs.daily_product_metrics_job(spark, feeds))
    assert rows(p.store.read(gold_name("gold_feature_adoption"))) == rows(jobs.feature_adoption_job(spark, feeds))
    assert rows(p.store.read(gold_name("gold_experiment_readout"))) == rows(jobs.experiment_readout_job(spark, feeds))
    # E4's correction moved it to 03-04; the replayed first drop landed last and its E2 wins
    silver = {r.event_id: r for r in p.silver("app_events").collect()}
    assert silver["E4"].event_name == "publish" and silver["E2"]._batch_id == scenario.REPLAY
    assert "E9" not in silver and "E6" not in silver and "E13" not in silver


def test_rerunning_a_drop_changes_nothing(spark, feeds, tmp_root):
    p, drops = pipeline(spark, feeds, tmp_root)
    for b in drops[:2]:
        p.run_batch(b)
    before = {t: rows(p.store.read(gold_name(t))) for t in GOLD_TABLES}
    bronze_before = rows(p.bronze("app_events"))
    p.run_batch(drops[1])
    assert rows(p.bronze("app_events")) == bronze_before  # the drop replaced its own partition
    assert {t: rows(p.store.read(gold_name(t))) for t in GOLD_TABLES} == before


def test_restart_after_any_task_converges(spark, feeds, tmp_root):
    clean, drops = pipeline(spark, feeds, tmp_root + "/clean")
    for b in drops:
        clean.run_batch(b)
    for stop_after in ("silver", "enrichment"):
        p, _ = pipeline(spark, feeds, f"{tmp_root}/{stop_after}")
        for i, b in enumerate(drops):
            if i == 2:
                p.run_batch(b, stop_after=stop_after)
                p = Pipeline(spark, p.store.root, feeds)
                p.know_drops(drop_list(spark, feeds))
            p.run_batch(b)
        for t in GOLD_TABLES:
            assert rows(p.store.read(gold_name(t))) == rows(clean.store.read(gold_name(t))), (stop_after, t)
        assert rows(p.bronze("app_events")) == rows(clean.bronze("app_events"))
        assert rows(p.store.read("silver/support_feedback_enriched"), ["_enriched_at"]) == rows(
            clean.store.read("silver/support_feedback_enriched"), ["_enriched_at"])


def test_drop_stopped_after_bronze_reaches_silver_later(spark, feeds, tmp_root):
    for restarted in (False, True):
        p, drops = pipeline(spark, feeds, f"{tmp_root}/{restarted}")
        p.run_batch(drops[0])
        p.run_batch(drops[1], stop_after="bronze")
        if restarted:
            p, _ = pipeline(spark, feeds, p.store.root)
        p.run_batch(drops[2])
        assert {"E8", "E10", "E11"} <= {r.event_id for r in p.silver("app_events").collect()}
        trends = p.store.read(gold_name("gold_support_topic_trends")).agg(F.sum("ticket_count")).first()[0]
        assert trends == p.silver("support_feedback").count()


def test_a_new_drop_opens_only_its_own_files(spark, feeds, tmp_root):
    p, drops = pipeline(spark, feeds, tmp_root)
    for b in drops[:2]:
        p.ingest_drop(b)
    assert rows(p.bronze("app_events", [drops[1]])) == rows(p.bronze("app_events").where(F.col("_batch_id") == drops[1]))
    assert all(f"_batch_id={drops[1]}/" in file for file in p.bronze("app_events", [drops[1]]).inputFiles())
    assert p.bronze("app_events", ["never delivered"]).isEmpty()


def test_corrected_delivery_replaces_its_quarantine(spark, tmp_root):
    bad, good = event("E1", "junk", "U1", "W1", "login", scenario.D1), event("E1", "2026-03-01T09:00:00Z", "U1", "W1", "login", scenario.D1)
    empty = {e: [] for e in ("users_workspaces", "subscriptions", "experiments", "support_feedback")}
    for name, row, quarantined in (("first", bad, 1), ("second", good, 0)):
        p = Pipeline(spark, f"{tmp_root}/tables", write_feeds(spark, f"{tmp_root}/{name}", {"app_events": [row], **empty}))
        p.ingest_drop(scenario.D1)
        assert p.silver_build(scenario.D1) == [("app_events", 1, 1 - quarantined, quarantined)]  # feeds without rows are left out
        assert p.quarantine("app_events").count() == quarantined


def test_audit_rows(spark, feeds, tmp_root):
    p, drops = pipeline(spark, feeds, tmp_root)
    p.run_batch(drops[0])
    audit = p.audit.read()
    skipped = audit.filter(F.col("status") == "SKIPPED").collect()
    assert not skipped  # the first drop carries every feed
    p.run_batch(drops[2])  # the late drop has events and tickets only
    names = {r.step_name for r in p.audit.read().filter((F.col("batch_id") == drops[2]) &
                                                      (F.col("status") == "SKIPPED")).collect()}
    assert names == {"bronze_users_workspaces", "bronze_subscriptions", "bronze_experiments"}
    assert p.audit.read().filter("duration_seconds < 0 OR ended_at < started_at").count() == 0


def test_failed_step_is_audited_and_raised(spark, tmp_root):
    store = TableStore(spark, tmp_root)
    log = AuditLog(store)
    with pytest.raises(ZeroDivisionError):
        with log.step("silver_app_events", "b1"):
            1 / 0
    [row] = log.read().collect()
    assert row.status == "FAILED" and "ZeroDivisionError" in row.message


def test_keyed_upsert(spark, tmp_root):
    store = TableStore(spark, tmp_root)
    first = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v long")
    assert keyed_upsert(store, "t", first, ["k"]) == 3
    update = spark.createDataFrame([("b", 20), ("c", 30), (None, 40)], "k string, v long")
    keyed_upsert(store, "t", update, ["k"])
    # NULL keys never match: both NULL-key rows stay
    assert rows(store.read("t")) == sorted([("a", 1), ("b", 20), ("c", 30), (None, 3), (None, 40)], key=repr)
    keyed_upsert(store, "t", spark.createDataFrame([("b", 20), ("c", 30)], "k string, v long"), ["k"])
    keyed_upsert(store, "t", spark.createDataFrame([("b", 20), ("c", 30)], "k string, v long"), ["k"])
    assert store.read("t").filter("k IS NOT NULL").count() == 3
    with pytest.raises(DuplicateKeyError):
        keyed_upsert(store, "t", spark.createDataFrame([("x", 1), ("x", 2)], "k string, v long"), ["k"])


def test_append_log_schema(spark, tmp_root):
    store = TableStore(spark, tmp_root)
    ok = spark.createDataFrame([("b1", "app_events", 3)], "batch_id string, asset_name string, row_count long")
    store.append("log", ok, SUMMARY_SCHEMA)
    store.append("log", ok, SUMMARY_SCHEMA)
    store.append("log", ok.limit(0), SUMMARY_SCHEMA)
    log = store.read_log("log", SUMMARY_SCHEMA).collect()
    assert len(log) == 2 and log[0].notes is None
    with pytest.raises(ValueError):
        store.append("log", ok.withColumn("extra", F.lit(1)), SUMMARY_SCHEMA)


def test_snapshot_replace_is_versioned(spark, tmp_root):
    store = TableStore(spark, tmp_root)
    store.replace("t", spark.range(3))
    store.replace("t", store.read("t").union(spark.range(3, 5)))  # a table rebuilt from itself
    assert store.read("t").count() == 5


def test_csv_columns_go_by_each_files_header(spark, tmp_root):
    from driftline.sources.csv_drops import read_csv_drops

    for drop, text in (("d1", "experiment_id,user_id,variant\nEXP1,U1,control\n"),
                       ("d2", "variant,experiment_id,user_id\nvariant_a,EXP2,U2\n")):
        os.makedirs(f"{tmp_root}/{drop}")
        with open(f"{tmp_root}/{drop}/experiments.csv", "w", encoding="utf-8") as file:
            file.write(text)
    got = read_csv_drops(spark, tmp_root, "experiments").select("batch_id", "experiment_id", "user_id", "variant", "assigned_at")
    assert sorted(map(tuple, got.collect())) == [("d1", "EXP1", "U1", "control", ""), ("d2", "EXP2", "U2", "variant_a", "")]
    assert read_csv_drops(spark, tmp_root, "subscriptions").count() == 0
