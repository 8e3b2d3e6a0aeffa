"""Gold tables published by upsert on their grain, month after month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from driftline.operators import enrich, metrics
from driftline.plans import history
from driftline.plans.audit import AuditLog
from driftline.plans.tables import TableStore

#: The columns that identify a row of each gold table.
GRAIN = {
    "gold_daily_product_metrics": ["metric_date"],
    "gold_activation_funnel": ["metric_date"],
    "gold_feature_adoption": ["metric_date", "event_name"],
    "gold_workspace_retention": ["cohort_month", "activity_month"],
    "gold_experiment_readout": ["experiment_id", "experiment_name", "variant"],
    "gold_support_topic_trends": ["feedback_date", "topic"],
}
COUNTS = ("inserted_rows", "replaced_rows", "restated_rows", "untouched_rows")


def gold_tables(events: DataFrame, subscriptions: DataFrame, assignments: DataFrame, enriched: DataFrame) -> dict[str, DataFrame]:
    """The six gold tables from silver rows and enriched tickets."""
    return {
        "gold_daily_product_metrics": metrics.daily_product_metrics(events, subscriptions),
        "gold_activation_funnel": metrics.activation_funnel(events),
        "gold_feature_adoption": metrics.feature_adoption(events),
        "gold_workspace_retention": metrics.workspace_retention(events),
        "gold_experiment_readout": metrics.experiment_readout(events, assignments),
        "gold_support_topic_trends": enrich.support_topic_trends(enriched),
    }


def counted_upsert(store: TableStore, name: str, updates: DataFrame, keys: list[str]) -> dict[str, int]:
    """Replace matched rows, insert the rest, delete nothing; returns how many rows were treated which way.

    One full outer join both writes the table and sorts its rows: inserted, replaced, of those restated (a whole number
    differs), and untouched.  ``updates`` holds each key once.
    """
    target = store.read(name)
    target = updates.limit(0) if target is None else target
    side = lambda df, row: df.select(*keys, F.struct(*updates.columns).alias(row))
    both = side(target, "_old").join(side(updates, "_new"), keys, "full")
    old, new = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    differs = F.lit(False)
    for column, kind in updates.dtypes:
        if kind == "bigint":
            differs = differs | ~F.col(f"_old.{column}").eqNullSafe(F.col(f"_new.{column}"))
    seen = Observation()
    both = both.observe(seen, *[F.count_if(rows).alias(c) for c, rows in zip(
        COUNTS, (~old & new, old & new, old & new & differs, old & ~new), strict=True)])
    store.replace(name, both.select(F.coalesce("_new", "_old").alias("_row")).select("_row.*"))
    return {c: int(seen.get.get(c) or 0) for c in COUNTS}


def publish_by_month(store: TableStore, audit: AuditLog, bronze: dict[str, DataFrame], months: Iterable[dt.date]) -> DataFrame:
    """Publish the gold tables as of the end of each month, in order, into the tables kept from earlier publishes.

    Every feed's silver versions are written once; a month's silver is the versions that were current when it ended.
    Returns one row per month and table with the counts of :func:`counted_upsert`.
    """
    from driftline.plans.pipeline import ENRICHED_COLUMNS, gold_name, run_parallel

    needed = {"app_events": ["event_ts", "event_name", "user_id", "workspace_id"],
              "subscriptions": ["workspace_id", "status", "monthly_recurring_revenue"],
              "experiments": ["experiment_id", "experiment_name", "variant", "user_id", "workspace_id", "assigned_at"],
              "support_feedback": ENRICHED_COLUMNS}
    versions = dict(zip(needed, run_parallel([lambda e=e, c=c: history.written_versions(store, bronze[e], e, c)[0] for e, c in needed.items()])))
    report = []
    for month in months:
        after = F.lit((month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)).cast("timestamp")
        events, subscriptions, assignments, tickets = (
            v.where((F.col(history.FROM) < after) & (F.col(history.TO).isNull() | (F.col(history.TO) >= after))).drop(history.FROM, history.TO)
            for v in versions.values())
        tables = gold_tables(events, subscriptions, assignments, enrich.mock_enrich(tickets))
        written = month.strftime("%Y-%m")

        def publish(name: str) -> tuple:
            with audit.step(name, written) as record:
                counts = counted_upsert(store, gold_name(name), tables[name], GRAIN[name])
                record.input_count = counts["inserted_rows"] + counts["replaced_rows"]
                record.output_count = record.input_count + counts["untouched_rows"]
                record.message = ", ".join(f"{n} {c.removesuffix('_rows')}" for c, n in counts.items())
            return (written, name, *counts.values())

        report += run_parallel([lambda n=n: publish(n) for n in GRAIN])
        audit.flush()
    return store.spark.createDataFrame(report, "publish_month string, table_name string, " + ", ".join(f"{c} bigint" for c in COUNTS))
