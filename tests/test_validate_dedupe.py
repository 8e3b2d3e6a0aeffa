"""Contract validation, error order, latest-per-key ties and partitioning independence."""

import datetime as dt

from pyspark.sql import functions as F

from driftline.contracts import APP_EVENTS, SUBSCRIPTIONS
from driftline.operators.dedupe import latest_per_key
from driftline.operators.validate import contract_split, revalidate, split_valid_invalid, with_errors
from driftline.plans import silver as S
from tests.feeds import event, feed_frame, subscription


def errors_of(df):
    return {r["event_id"] if "event_id" in df.columns else r["subscription_id"]: r["_validation_errors"]
            for r in df.collect()}


def test_several_errors_in_contract_order(spark):
    rows = [event("E1", "2026-03-01T10:00:00Z"),
            event("E2", " ", user=None, name="Publish", asset_type="gif", event_value="2.5"),
            event("E3", "yesterday", name=" publish", asset_type="IMAGE", event_value=" 7"),
            event(None, "2026-03-01T10:00:00Z", ws="\t")]
    got = errors_of(with_errors(feed_frame(spark, "app_events", rows), APP_EVENTS))
    assert got["E1"] == []
    assert got["E2"] == ["missing_required:event_ts", "missing_required:user_id", "invalid_enum:event_name=Publish",
                         "invalid_enum:asset_type=gif", "invalid_type:event_value"]
    # a padded enum passes (checked stripped); a wrong-case asset type does not
    assert got["E3"] == ["invalid_enum:asset_type=IMAGE", "invalid_type:event_ts"]
    assert got[None] == ["missing_required:event_id", "missing_required:workspace_id"]


def test_absent_optional_column_passes_and_absent_required_fails(spark):
    df = spark.createDataFrame([("E1", "2026-03-01T10:00:00Z", "U1", "W1", "login")],
                               "event_id string, event_ts string, user_id string, workspace_id string, event_name string")
    assert [r["_validation_errors"] for r in with_errors(df, APP_EVENTS).collect()] == [[]]
    short = df.drop("user_id")
    assert [r["_validation_errors"] for r in with_errors(short, APP_EVENTS).collect()] == [["missing_required:user_id"]]


def test_subscription_type_errors_and_alias_quarantined_first(spark):
    rows = [subscription("S1", "W1", tier="pro", mrr="99.5", seats="ten", start_date="2026/01/05"),
            subscription("S2", "W1", tier=" Starter ", status="canceled", mrr="-120")]
    got = errors_of(with_errors(feed_frame(spark, "subscriptions", rows), SUBSCRIPTIONS))
    assert got["S1"] == ["invalid_enum:plan_tier=pro", "invalid_type:seats", "invalid_type:monthly_recurring_revenue",
                         "invalid_type:start_date"]
    assert got["S2"] == ["invalid_enum:plan_tier=Starter", "invalid_enum:status=canceled"]


def test_split_laws(spark):
    rows = [event(f"E{i}", "2026-03-01T10:00:00Z" if i % 3 else "", name="login" if i % 4 else "export")
            for i in range(40)]
    df = feed_frame(spark, "app_events", rows)
    valid, invalid = split_valid_invalid(df, APP_EVENTS)
    assert valid.count() + invalid.count() == df.count()
    split = contract_split(df, APP_EVENTS)
    assert split.filter("is_valid").count() == valid.count()
    assert split.filter("is_valid AND validation_errors <> ''").count() == 0


def test_invalid_rows_get_their_errors_after_the_pass_over_all_rows(spark, capsys):
    rows = [event("E1", "2026-03-01T10:00:00Z"), event("E2", "\u3000", name="Publish"), event("E3", "~", name="\x1flogin ")]
    df = feed_frame(spark, "app_events", rows)
    _, invalid = split_valid_invalid(df, APP_EVENTS)
    assert errors_of(invalid) == {k: ";".join(v) for k, v in errors_of(with_errors(df, APP_EVENTS)).items() if v}
    invalid.explain()
    plan = capsys.readouterr().out
    assert plan.index("array_join") < plan.index("Exchange") < plan.index("Filter")  # printed from the last step to the first


def test_quarantine_rows_of_a_drop_come_into_one_task(spark):
    days = ["2026-03-01", "2026-03-05", "2026-03-07"]
    rows = feed_frame(spark, "app_events", [event(f"E{i}", "", batch=days[i % 3]) for i in range(90)]).repartition(4)
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")  # few rows would come into one task anyway
    try:
        _, quarantine = S.build_silver(S.stamp_drop(rows, APP_EVENTS), "app_events")
        tasks = quarantine.select("_batch_id", F.spark_partition_id()).distinct().collect()
    finally:
        spark.conf.unset(merge)
    assert sorted(drop for drop, _ in tasks) == days


def test_latest_per_key_ties(spark):
    t = dt.datetime(2026, 3, 5, 2)
    rows = [event("E1", "2026-03-01T10:00:00Z", event_value="1", batch="2026-03-01"),
            event("E1", "2026-03-01T10:00:00Z", event_value="2", batch="2026-03-05", landed=t),
            event("E1", "2026-03-01T10:00:00Z", event_value="3", batch="2026-03-05", landed=t),
            event("E1", "2026-03-01T10:00:00Z", event_value="9", batch="2026-03-04", landed=t),
            event(None, "2026-03-01T10:00:00Z", event_value="5"),
            event(None, "2026-03-01T10:00:00Z", event_value=None, landed=t),
            event("", "2026-03-01T10:00:00Z", event_value="6")]
    df = feed_frame(spark, "app_events", rows)
    out = {r["event_id"]: r for r in latest_per_key(df, ["event_id"], ["landed_at", "batch_id"],
                                                    APP_EVENTS.schema.names).collect()}
    assert out["E1"]["event_value"] == "3"  # same load time: greater batch id, then greater row
    assert out[None]["landed_at"] == t and out[None]["event_value"] is None
    assert out[""]["event_value"] == "6"
    assert len(out) == 3


def test_latest_per_key_does_not_depend_on_partitioning(spark):
    rows = [event(f"E{i % 7}", "2026-03-01T10:00:00Z", event_value=str(i), batch=f"2026-03-0{1 + i % 5}")
            for i in range(60)]
    df = feed_frame(spark, "app_events", rows)
    a = sorted(map(tuple, latest_per_key(df.repartition(1), ["event_id"], ["landed_at", "batch_id"]).collect()))
    b = sorted(map(tuple, latest_per_key(df.repartition(13, "event_value"), ["event_id"],
                                         ["landed_at", "batch_id"]).collect()))
    assert a == b


def test_invalid_update_keeps_older_valid_version(spark):
    rows = [subscription("S1", "W1", tier="trial", mrr="0", batch="2026-03-01"),
            subscription("S1", "W1", tier="pro", mrr="799", batch="2026-03-05")]
    bronze = S.stamp_drop(feed_frame(spark, "subscriptions", rows), SUBSCRIPTIONS)
    silver, quarantine = S.build_silver(bronze, "subscriptions")
    [row] = silver.collect()
    assert row["plan_tier"] == "trial" and row["monthly_recurring_revenue"] == 0
    assert [r["_validation_errors"] for r in quarantine.collect()] == ["invalid_enum:plan_tier=pro"]
    assert silver.schema["monthly_recurring_revenue"].metadata["comment"]


def test_silver_users_hold_no_raw_personal_data(spark):
    from driftline.contracts import USERS_WORKSPACES
    from driftline.operators.checks import pii_leak_check
    from tests.feeds import user

    # made-up people for the test
    raw = [user("U1", email=" Ada.Lovelace@Example.com", full_name="Ada Lovelace"),
           user("U2", email="@nodomain", full_name="Grace  Hopper"),
           user("U3", email="no-at-sign", full_name="李 小龙"),
           user("U4", email="a@b@c", full_name="Émile Zola", role="Editor")]
    bronze = S.stamp_drop(feed_frame(spark, "users_workspaces", raw), USERS_WORKSPACES)
    silver, quarantine = S.build_silver(bronze, "users_workspaces")
    rows = {r.user_id: r for r in silver.collect()}
    assert {u: (r.email, r.full_name) for u, r in rows.items()} == {
        "U1": (" ***@Example.com", "user_u1"), "U2": ("u***@nodomain", "user_u2"), "U3": ("", "user_u3")}
    assert [r.user_id for r in quarantine.collect()] == ["U4"]  # 'Editor' fails the role enum, kept raw
    [check] = pii_leak_check(silver).collect()
    assert (check.rows_checked, check.leaking_rows, check.status) == (3, 0, "PASS")
    raw_values = {v for r in raw for v in (r["email"], r["full_name"])}
    assert not raw_values & {v for r in silver.collect() for v in (r.email, r.full_name)}


def test_wider_contract_frees_only_rows_without_other_errors(spark):
    rows = [subscription("S1", "W1", " pro "), subscription("S2", "W1", "Pro"), subscription("S3", "W1", "pro", mrr="n/a")]
    _, invalid = split_valid_invalid(feed_frame(spark, "subscriptions", rows), SUBSCRIPTIONS)
    now = {r.subscription_id: (r.remaining_errors, r.passes_now) for r in revalidate(invalid, SUBSCRIPTIONS.allowing(plan_tier=("pro",))).collect()}
    assert now == {"S1": ("", True), "S2": ("invalid_enum:plan_tier=Pro", False), "S3": ("invalid_type:monthly_recurring_revenue", False)}
    same = revalidate(invalid, SUBSCRIPTIONS)
    assert same.where("passes_now or remaining_errors != _validation_errors").isEmpty()
