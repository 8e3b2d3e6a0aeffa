"""Metric semantics on hand-built silver rows."""

import datetime as dt

from driftline.functions import ratio_half_up
from driftline.operators import metrics
from driftline.plans import silver as S
from driftline.contracts import contract
from tests.feeds import assignment, event, feed_frame, subscription
from pyspark.sql import functions as F


def silver(spark, entity, rows):
    return S.build_silver(S.stamp_drop(feed_frame(spark, entity, rows), contract(entity)), entity)[0]


def test_daily_metrics_exact_publish_and_snapshot(spark):
    ev = silver(spark, "app_events", [
        event("E1", "2026-03-01T10:00:00Z", "U1", "W1", "publish"),
        event("E2", "2026-03-01T23:30:00-02:00", "U2", "W1", "publish"),  # next UTC day
        event("E3", "2026-03-01T11:00:00Z", "U1", "W2", " publish"),
        event("E4", "2026-03-01T12:00:00Z", "U3", "W3", "login")])
    subs = silver(spark, "subscriptions", [subscription("S1", "W1", mrr="100"), subscription("S2", "W1", mrr="50"),
                                           subscription("S3", "W2", status="past_due", mrr="70"),
                                           subscription("S4", "W3", tier="trial", mrr="0")])
    out = {r["metric_date"]: r for r in metrics.daily_product_metrics(ev, subs).collect()}
    day1, day2 = out[dt.date(2026, 3, 1)], out[dt.date(2026, 3, 2)]
    assert (day1.active_users, day1.active_workspaces, day1.publish_events) == (2, 3, 1)
    assert (day2.active_users, day2.publish_events) == (1, 1)
    assert (day1.paid_workspaces, day1.monthly_recurring_revenue) == (1, 150)


def test_snapshot_without_paid_rows(spark):
    subs = silver(spark, "subscriptions", [subscription("S1", "W1", tier="trial", mrr="0")])
    [row] = metrics.subscription_snapshot(subs).collect()
    assert (row.paid_workspaces, row.monthly_recurring_revenue) == (0, None)


def test_funnel_stages_are_independent_and_login_only_day_gets_zeros(spark):
    ev = silver(spark, "app_events", [
        event("E1", "2026-03-01T10:00:00Z", "U1", "W1", "publish"),
        event("E2", "2026-03-01T10:00:00Z", "U2", "W2", "publish"),
        event("E3", "2026-03-01T10:00:00Z", "U2", "W2", "signup"),
        event("E4", "2026-03-02T10:00:00Z", "U2", "W2", "login")])
    out = {r["metric_date"]: r for r in metrics.activation_funnel(ev).collect()}
    assert out[dt.date(2026, 3, 1)].published_workspaces == 2
    assert out[dt.date(2026, 3, 1)].signup_workspaces == 1
    assert tuple(out[dt.date(2026, 3, 2)])[1:] == (0, 0, 0, 0, 0)


def test_retention_shrinking_cohort(spark):
    rows = []
    for i in range(32):
        rows.append(event(f"A{i}", "2026-01-10T10:00:00Z", f"U{i}", f"W{i}"))
    rows.append(event("B1", "2026-02-10T10:00:00Z", "U1", "W1"))
    rows.append(event("C1", "2026-02-11T10:00:00Z", "U99", "W99"))
    ev = silver(spark, "app_events", rows)
    published = {(r[0], r[1]): tuple(r[2:]) for r in metrics.workspace_retention(ev).collect()}
    assert published[("2026-01", "2026-02")] == (1, 1, 1.0)
    first = {(r[0], r[1]): tuple(r[2:]) for r in metrics.workspace_retention(ev, True).collect()}
    assert first[("2026-01", "2026-01")] == (32, 32, 1.0)
    assert first[("2026-01", "2026-02")] == (1, 32, 0.0313)  # 1/32 rounds half up
    assert first[("2026-02", "2026-02")] == (1, 1, 1.0)


def test_half_up_ratio(spark):
    df = spark.createDataFrame([(1, 32), (1, 3), (2, 3), (0, 5), (1, 0)], "n long, d long")
    assert [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"))).collect()] == [
        0.0313, 0.3333, 0.6667, 0.0, None]


def test_experiment_goals_at_or_after_assignment(spark):
    ev = silver(spark, "app_events", [
        event("E1", "2026-03-01T00:00:00Z", "U1", "W1", "publish"),      # exactly at assignment: counts
        event("E2", "2026-02-28T23:59:59Z", "U2", "W1", "publish"),      # before: does not
        event("E3", "2026-03-02T00:00:00Z", "U3", "W9", "publish"),      # another workspace
        event("E4", "2026-03-03T00:00:00Z", "U1", "W1", "generate_asset")])
    xs = silver(spark, "experiments", [assignment("EXP1", u, "W1") for u in ("U1", "U2", "U3", "U4")])
    [row] = metrics.experiment_readout(ev, xs).collect()
    assert (row.assigned_users, row.generated_users, row.published_users, row.publish_conversion_rate) == (
        4, 1, 1, 0.25)
    [by_user] = metrics.experiment_readout(ev, xs, match_on=("user_id",)).collect()
    assert by_user.published_users == 2


def test_spellings_form_separate_groups(spark):
    ev = silver(spark, "app_events", [event("E1", "2026-03-01T10:00:00Z", name="publish"),
                                      event("E2", "2026-03-01T10:00:00Z", name=" publish")])
    names = sorted(r["event_name"] for r in metrics.feature_adoption(ev).collect())
    assert names == [" publish", "publish"]
    assert metrics.feature_adoption(ev).agg(F.sum("event_count")).first()[0] == ev.count()


def test_approximate_counts_within_their_bound(spark, data_dir):
    from driftline import jobs

    root = f"{data_dir}/sf0.01"

    def close(a, b):
        return abs(a - b) <= max(2, 0.05 * b)

    exact = {r.metric_date: r for r in jobs.daily_product_metrics_job(spark, root).collect()}
    approx = {r.metric_date: r for r in jobs.approx_daily_active_job(spark, root).collect()}
    assert set(exact) == set(approx)
    assert all(close(approx[d].approx_active_users, exact[d].active_users)
               and close(approx[d].approx_active_workspaces, exact[d].active_workspaces)
               and approx[d].publish_events == exact[d].publish_events for d in exact)
    fe = {(r.metric_date, r.event_name): r for r in jobs.feature_adoption_job(spark, root).collect()}
    fa = {(r.metric_date, r.event_name): r for r in jobs.approx_feature_adoption_job(spark, root).collect()}
    assert set(fe) == set(fa)
    assert all(close(fa[k].approx_unique_users, fe[k].unique_users)
               and close(fa[k].approx_unique_workspaces, fe[k].unique_workspaces)
               and fa[k].event_count == fe[k].event_count for k in fe)
