"""Values in the quality log, the run summary and the audit log of one run over the hand-built drops."""

import pytest

from driftline.operators import checks
from driftline.plans.pipeline import GOLD_TABLES, Pipeline, gold_name
from tests import scenario
from tests.feeds import at, write_feeds


@pytest.fixture(scope="module")
def done(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("run"))
    p = Pipeline(spark, f"{root}/warehouse", write_feeds(spark, f"{root}/feeds", scenario.drops()))
    p.setup("b")
    p.ingest_all()
    p.silver_build("b")
    p.gold_publish("b")
    p.enrich_feedback("b")
    return p


def test_landing_all_drops_records_rows_and_load_times(spark, tmp_root):
    p = Pipeline(spark, f"{tmp_root}/warehouse", write_feeds(spark, f"{tmp_root}/feeds", scenario.drops()))
    landed = {(r.step_name, r.batch_id): (r.status, r.input_count) for r in p.ingest_all().collect()}
    assert len(landed) == 20  # five feeds, four drops
    assert landed["bronze_app_events", scenario.D1] == ("SUCCESS", 7)
    assert landed["bronze_experiments", scenario.LATE] == ("SKIPPED", 0)
    assert p.as_of["app_events"] == at("2026-03-08") and p.as_of["experiments"] == at(scenario.D2)


def test_quality_report_values(done):
    found = {r.check_name: (r.status, r.observed_value) for r in done.quality_report("b").collect()}
    assert found == {
        "primary_key_uniqueness": ("PASS", "0"), "plan_tier_enum": ("PASS", "0"),
        "invalid_event_name": ("WARN", "4"),  # E6, E7, E9 and E13
        "publish_metric_reconciliation": ("PASS", "silver=4,gold=4"),
        "null_summary_fields": ("PASS", "summary=0,topic=0,sentiment=0")}


def test_run_summary_and_audit_counts(done):
    counts = {r.asset_name: r.row_count for r in done.run_summary("b").collect()}
    assert counts == {t: done.store.read(gold_name(t)).count() for t in GOLD_TABLES}
    assert counts["gold_experiment_readout"] == 3 and counts["gold_support_topic_trends"] == 3
    done.audit.flush()
    audit = {r.step_name: (r.status, r.input_count, r.output_count) for r in done.audit.read().where("batch_id = 'b'").collect()}
    assert audit["silver_app_events"] == ("SUCCESS", len(scenario.drops()["app_events"]), 9)
    assert audit["silver_subscriptions"] == ("SUCCESS", 4, 2)
    assert audit["gold_activation_funnel"][2] == counts["gold_activation_funnel"]


def test_checks_that_fail(spark):
    status = lambda df: df.first().status
    users = spark.createDataFrame([("U1",), ("U1",), ("U2",)], "user_id string")
    assert status(checks.primary_key_uniqueness(users, ["user_id"], "users")) == "FAIL"
    assert status(checks.plan_tier_enum(spark.createDataFrame([("basic",), (None,)], "plan_tier string"))) == "FAIL"
    blank = spark.createDataFrame([(" ", "billing", "negative")], "summary string, topic string, sentiment string")
    assert status(checks.null_summary_fields(blank)) == "FAIL"
    events = spark.createDataFrame([("publish",)], "event_name string")
    assert status(checks.publish_reconciliation(events, spark.createDataFrame([(2,)], "publish_events bigint"))) == "FAIL"
