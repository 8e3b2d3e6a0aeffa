"""Product metrics over silver tables.

Plans are shaped for large, skewed event volumes: multi-stage distinct counts are
reduced to one row per (group, id) before counting, goal events are reduced per
user before the join with assignments, and the one-row subscription snapshot is
attached as a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions import ratio_half_up
from driftline.operators.attach import attach_one_row

# Activation funnel stages: output column -> event name.  Stages are counted independently.
FUNNEL_STAGES = (
    ("signup_workspaces", "signup"),
    ("created_project_workspaces", "create_project"),
    ("uploaded_asset_workspaces", "upload_asset"),
    ("generated_asset_workspaces", "generate_asset"),
    ("published_workspaces", "publish"),
)
PUBLISH = "publish"
GENERATE = "generate_asset"


def utc_day(ts: str | Column = "event_ts") -> Column:
    """UTC calendar day of an instant (the session zone is pinned to UTC)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def utc_month(ts: str | Column = "event_ts") -> Column:
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def paid_subscriptions(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.filter((F.col("status") == "active") & (F.col("monthly_recurring_revenue") > 0))


def subscription_snapshot(subscriptions: DataFrame) -> DataFrame:
    """Exactly one row: distinct paying workspaces and their summed revenue (0 and NULL if none)."""
    return paid_subscriptions(subscriptions).agg(
        F.count_distinct("workspace_id").cast("bigint").alias("paid_workspaces"),
        F.sum("monthly_recurring_revenue").cast("bigint").alias("monthly_recurring_revenue"),
    )


def daily_activity(events: DataFrame) -> DataFrame:
    """Per event day: distinct users, distinct workspaces, exact 'publish' events."""
    return events.groupBy(utc_day().alias("metric_date")).agg(
        F.count_distinct("user_id").cast("bigint").alias("active_users"),
        F.count_distinct("workspace_id").cast("bigint").alias("active_workspaces"),
        F.count_if(F.col("event_name") == PUBLISH).cast("bigint").alias("publish_events"),
    )


def daily_product_metrics(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Daily activity, each day stamped with the current subscription snapshot."""
    snapshot = subscription_snapshot(subscriptions)
    return attach_one_row(daily_activity(events), snapshot)


def activation_funnel(events: DataFrame, stages: Sequence[tuple[str, str]] = FUNNEL_STAGES) -> DataFrame:
    """Per event day: distinct workspaces with each stage event, stages counted independently."""
    per_workspace = events.groupBy(utc_day().alias("metric_date"), "workspace_id").agg(
        *[F.max((F.col("event_name") == name).cast("int")).alias(out) for out, name in stages]
    )
    return per_workspace.groupBy("metric_date").agg(
        *[F.sum(out).cast("bigint").alias(out) for out, _ in stages]
    )


def feature_adoption(events: DataFrame) -> DataFrame:
    """Per (event day, event name as stored): distinct users, distinct workspaces, events."""
    return events.groupBy(utc_day().alias("metric_date"), "event_name").agg(
        F.count_distinct("user_id").cast("bigint").alias("unique_users"),
        F.count_distinct("workspace_id").cast("bigint").alias("unique_workspaces"),
        F.count(F.lit(1)).cast("bigint").alias("event_count"),
    )


def approx_daily_active(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily activity with HyperLogLog++ distinct counts (fixed-size sketches per day)."""
    return events.groupBy(utc_day().alias("metric_date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_active_users"),
        F.approx_count_distinct("workspace_id", rsd).cast("bigint").alias("approx_active_workspaces"),
        F.count_if(F.col("event_name") == PUBLISH).cast("bigint").alias("publish_events"),
    )


def approx_feature_adoption(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    return events.groupBy(utc_day().alias("metric_date"), "event_name").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_unique_users"),
        F.approx_count_distinct("workspace_id", rsd).cast("bigint").alias("approx_unique_workspaces"),
        F.count(F.lit(1)).cast("bigint").alias("event_count"),
    )


def _workspace_months(events: DataFrame) -> DataFrame:
    """One row per active (workspace, month) with the workspace's cohort month.

    Months per workspace are bounded by the calendar, so the set per workspace is
    small and is combined map-side even for the largest customer.
    """
    months = events.groupBy("workspace_id").agg(F.collect_set(utc_month()).alias("_months"))
    return months.select(
        F.array_min("_months").alias("cohort_month"),
        F.explode("_months").alias("activity_month"),
    )


def workspace_retention(events: DataFrame, first_month_denominator: bool = False) -> DataFrame:
    """Cohort retention by first active month.

    By default each cell is divided by itself, as the published table always did
    (rate 1.0).  With ``first_month_denominator`` the cohort size is the cohort's
    workspace count in its first month.
    """
    cells = _workspace_months(events).groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("retained_workspaces")
    )
    if first_month_denominator:
        sizes = cells.filter(F.col("activity_month") == F.col("cohort_month")).select(
            "cohort_month", F.col("retained_workspaces").alias("cohort_size")
        )
        cells = cells.join(sizes, "cohort_month")
    else:
        cells = cells.withColumn("cohort_size", F.col("retained_workspaces"))
    return cells.select(
        "cohort_month", "activity_month", "retained_workspaces", "cohort_size",
        ratio_half_up(F.col("retained_workspaces"), F.col("cohort_size")).alias("retention_rate"),
    )


def experiment_readout(
    events: DataFrame,
    assignments: DataFrame,
    match_on: Sequence[str] = ("user_id", "workspace_id"),
) -> DataFrame:
    """Per (experiment, name, variant): assigned users and goal conversions at or after assignment.

    A goal event exists at or after the assignment exactly when the latest one does,
    so events are first reduced to one row per ``match_on`` key with the latest
    generate and publish times; only then are they joined to the assignments.
    """
    keys = list(match_on)
    goals = events.filter(F.col("event_name").isin(GENERATE, PUBLISH)).groupBy(*keys).agg(
        F.max(F.when(F.col("event_name") == GENERATE, F.col("event_ts"))).alias("_last_generate"),
        F.max(F.when(F.col("event_name") == PUBLISH, F.col("event_ts"))).alias("_last_publish"),
    )
    per_assignment = assignments.join(goals, keys, "left").select(
        "experiment_id", "experiment_name", "variant",
        F.coalesce((F.col("_last_generate") >= F.col("assigned_at")).cast("int"), F.lit(0)).alias("_gen"),
        F.coalesce((F.col("_last_publish") >= F.col("assigned_at")).cast("int"), F.lit(0)).alias("_pub"),
    )
    out = per_assignment.groupBy("experiment_id", "experiment_name", "variant").agg(
        F.count(F.lit(1)).cast("bigint").alias("assigned_users"),
        F.sum("_gen").cast("bigint").alias("generated_users"),
        F.sum("_pub").cast("bigint").alias("published_users"),
    )
    return out.withColumn(
        "publish_conversion_rate", ratio_half_up(F.col("published_users"), F.col("assigned_users"))
    )


def mrr_by_plan_tier(subscriptions: DataFrame) -> DataFrame:
    """Active subscriptions per plan tier: rows, workspaces, revenue, paying workspaces."""
    active = subscriptions.filter(F.col("status") == "active")
    return active.groupBy("plan_tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("subscriptions"),
        F.count_distinct("workspace_id").cast("bigint").alias("workspaces"),
        F.sum("monthly_recurring_revenue").cast("bigint").alias("monthly_recurring_revenue"),
        F.count_distinct(F.when(F.col("monthly_recurring_revenue") > 0, F.col("workspace_id")))
        .cast("bigint").alias("paid_workspaces"),
    )


def workspace_activity_summary(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One profile row per active workspace, with its current paid revenue."""
    activity = events.groupBy("workspace_id").agg(
        F.min(utc_day()).alias("first_active_date"),
        F.max(utc_day()).alias("last_active_date"),
        F.count_distinct(utc_day()).cast("bigint").alias("active_days"),
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_distinct("user_id").cast("bigint").alias("active_users"),
        F.count_if(F.col("event_name") == PUBLISH).cast("bigint").alias("publish_events"),
    )
    paid = paid_subscriptions(subscriptions).groupBy("workspace_id").agg(
        F.sum("monthly_recurring_revenue").cast("bigint").alias("_mrr")
    )
    return activity.join(paid, "workspace_id", "left").select(
        "workspace_id", "first_active_date", "last_active_date", "active_days", "events",
        "active_users", "publish_events",
        F.coalesce(F.col("_mrr"), F.lit(0)).cast("bigint").alias("monthly_recurring_revenue"),
        F.col("_mrr").isNotNull().alias("is_paid"),
    )
