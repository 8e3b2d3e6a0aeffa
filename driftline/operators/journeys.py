"""What users do next: forward as-of lookups, the activation path and time-limited conversions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions import ratio_half_up
from driftline.operators.metrics import GENERATE, PUBLISH

#: Stages in their order: the event that reaches each, and the column with the time it was reached.
ACTIVATION_PATH = (
    ("signup", "signup_at"),
    ("create_project", "created_project_at"),
    ("upload_asset", "uploaded_asset_at"),
    ("generate_asset", "generated_asset_at"),
    ("publish", "published_at"),
)


def first_at_or_after(moments: DataFrame, events: DataFrame, keys: Sequence[str], at: str, out: str,
                      ts: str = "event_ts") -> DataFrame:
    """The distinct rows of ``moments`` with ``out``: the earliest event of their ``keys`` at or after ``at``.

    ``out`` is NULL where no event follows, or where ``at`` or a key is NULL.

    Events of later days are reduced to the first of each day before they meet the moments.  Only events of a
    moment's own day are joined one by one, by key and day.  So the events of a very busy key are spread over its
    days, and no task gets more of a key than one row per day and moment.
    """
    day = lambda moment: F.unix_date(F.to_date(moment)).cast("bigint").alias("_day")
    timed = events.select(*keys, F.col(ts).alias("_ts"), day(F.col(ts)))
    firsts = timed.groupBy(*keys, "_day").agg(F.min("_ts").alias("_first"))
    both = moments.select("*", day(F.col(at)), F.lit(True).alias("_asks")).unionByName(firsts, allowMissingColumns=True)
    later_days = Window.partitionBy(*keys).orderBy("_day").rangeBetween(1, Window.unboundedFollowing)
    asking = both.withColumn("_later", F.when(F.col(at).isNotNull(), F.min("_first").over(later_days))).where("_asks")
    same_day = asking.drop("_first", "_asks").join(
        timed.select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_day").alias("_on"), "_ts"),
        [F.col(k) == F.col(f"_of_{k}") for k in keys] + [F.col("_day") == F.col("_on"), F.col("_ts") >= F.col(at)], "left")
    return same_day.groupBy(*moments.columns, "_later").agg(F.min("_ts").alias("_ts")).select(
        *moments.columns, F.coalesce("_ts", "_later").alias(out))


def activation_path(events: DataFrame, stages: Sequence[tuple[str, str]] = ACTIVATION_PATH) -> DataFrame:
    """Per workspace that signed up, the time it reached each stage in order, by any of its users.

    A stage is reached by its earliest event at or after the stage before; events at the same instant count as in
    order, and an event before its turn doesn't count.  ``events`` is read twice per stage, so pass a stored table.
    """
    (name, reached), *rest = stages
    path = events.where(F.col("event_name") == name).groupBy("workspace_id").agg(F.min("event_ts").alias(reached))
    for name, column in rest:
        path = first_at_or_after(path, events.where(F.col("event_name") == name), ["workspace_id"], reached, column)
        reached = column
    start, end = (F.unix_micros(c) for c in (stages[0][1], reached))
    return path.withColumns({
        "stages_reached": sum((F.col(c).isNotNull().cast("bigint") for _, c in rest), F.lit(1).cast("bigint")),
        "seconds_to_publish": F.floor((end - start) / 1_000_000).cast("bigint"),
    })


def experiment_readout_windowed(events: DataFrame, assignments: DataFrame, window_days: float = 7) -> DataFrame:
    """Per (experiment, name, variant): assigned users, and those who generated or published in time.

    An assignment counts as converted when the first goal event of its user in its workspace, at or after the
    assignment, comes at most ``window_days`` times 24 hours later.  Later events change nothing.
    """
    goals = events.where(F.col("event_name").isin(GENERATE, PUBLISH)).select(
        "user_id", "workspace_id", F.col("event_name").alias("goal"), "event_ts")
    asked = assignments.select("experiment_id", "experiment_name", "variant", "user_id", "workspace_id", "assigned_at",
                               F.explode(F.array(F.lit(GENERATE), F.lit(PUBLISH))).alias("goal"))
    first = first_at_or_after(asked, goals, ["user_id", "workspace_id", "goal"], "assigned_at", "reached_at")
    waited = F.unix_micros("reached_at") - F.unix_micros("assigned_at")
    in_time = F.coalesce(waited <= int(window_days * 86_400_000_000), F.lit(False))
    count = lambda goal, rows: F.count_if((F.col("goal") == goal) & rows).cast("bigint")
    out = first.groupBy("experiment_id", "experiment_name", "variant").agg(
        count(PUBLISH, F.lit(True)).alias("assigned_users"),
        count(GENERATE, in_time).alias("generated_users"),
        count(PUBLISH, in_time).alias("published_users"))
    return out.withColumn("publish_conversion_rate", ratio_half_up(F.col("published_users"), F.col("assigned_users")))
