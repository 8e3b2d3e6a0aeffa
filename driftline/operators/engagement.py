"""How steadily people use the product: sliding activity windows and working sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions import ratio_half_up
from driftline.operators.metrics import PUBLISH

WEEK, MONTH = 7, 30


def active_in_window(activity: DataFrame, who: str, days: int, out: str) -> DataFrame:
    """(day, change): by how much the number of distinct ``who`` active in the last ``days`` days changes on a day.

    Each active day counts from then on until its window ends or the next active day takes over, so nobody counts
    twice, and no row is copied to every day of its window.
    """
    seen = activity.where(F.col(who).isNotNull()).select(who, "metric_date").distinct()
    following = F.lead("metric_date").over(Window.partitionBy(who).orderBy("metric_date"))
    spans = seen.withColumn("_until", F.least(F.date_add("metric_date", days), following))  # ignores a NULL following day
    turns = spans.select(F.explode(F.array(
        F.struct(F.col("metric_date"), F.lit(1).alias("by")), F.struct(F.col("_until").alias("metric_date"), F.lit(-1).alias("by")))).alias("turn"))
    return turns.groupBy("turn.metric_date").agg(F.sum("turn.by").alias(out))


def rolling_active_users(activity: DataFrame) -> DataFrame:
    """Daily, weekly and monthly active users and workspaces for every day with events.

    ``activity`` holds metric_date, user_id and workspace_id, repeated rows allowed.  It is read once per figure, so
    pass a stored table.
    """
    windows = {"weekly_active_users": ("user_id", WEEK), "monthly_active_users": ("user_id", MONTH),
               "weekly_active_workspaces": ("workspace_id", WEEK), "monthly_active_workspaces": ("workspace_id", MONTH)}
    days = activity.groupBy("metric_date").agg(F.countDistinct("user_id").alias("active_users"))
    for out, (who, length) in windows.items():
        days = days.join(active_in_window(activity, who, length, out), "metric_date", "full")
    so_far = Window.orderBy("metric_date").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar day
    figures = days.withColumns({c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in windows})
    return figures.where(F.col("active_users").isNotNull()).select(
        "metric_date", "active_users", *windows,
        ratio_half_up(F.col("active_users"), F.col("monthly_active_users")).alias("stickiness"))


def user_sessions(events: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """One row per session: a user's events with no pause longer than ``gap_minutes`` between neighbours.

    Events are first grouped within each day and then joined over midnight, so that an automated user with very many
    events is spread over its days.  Events without a time belong to no session.
    """
    gap = int(gap_minutes * 60_000_000)
    in_day = Window.partitionBy("user_id", "_day").orderBy("_at")
    starts = lambda at, before: F.when(before.isNull() | (at - before > gap), at)
    since = lambda start, window: F.max(start).over(window.rangeBetween(Window.unboundedPreceding, 0))

    timed = events.where(F.col("event_ts").isNotNull()).select(
        "user_id", "workspace_id", "event_ts", (F.col("event_name") == PUBLISH).cast("bigint").alias("_publish"),
        F.to_date("event_ts").alias("_day"), F.unix_micros("event_ts").alias("_at"))
    marked = timed.withColumn("_start", starts(F.col("_at"), F.lag("_at").over(in_day)))
    pieces = marked.withColumn("_piece", since("_start", in_day)).groupBy("user_id", "_piece", "workspace_id").agg(
        F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"), F.count(F.lit(1)).alias("_events"),
        F.coalesce(F.sum("_publish"), F.lit(0)).alias("_publishes"))

    in_order = Window.partitionBy("user_id").orderBy("_piece")
    before: Column = F.max(F.unix_micros("_last")).over(in_order.rangeBetween(Window.unboundedPreceding, -1))
    joined = pieces.withColumn("_start", starts(F.col("_piece"), before)).withColumn("_session", since("_start", in_order))
    length = F.max(F.unix_micros("_last")) - F.min(F.unix_micros("_first"))
    return joined.groupBy("user_id", "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.floor(length / 1_000_000).cast("bigint").alias("duration_seconds"), F.sum("_events").alias("event_count"),
        F.countDistinct("workspace_id").alias("workspace_count"), F.sum("_publishes").alias("publish_events")).drop("_session")
