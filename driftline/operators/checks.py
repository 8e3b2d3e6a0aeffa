"""Data-quality checks.  Each is one aggregate returning one row; checks report, never raise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions import is_blank
from driftline.operators.attach import attach_one_row

CHECK_COLUMNS = ("check_name", "target_name", "status", "observed_value", "details")
PLAN_TIERS = ("starter", "professional", "enterprise", "trial")


def _result(agg: DataFrame, check_name: str, target: str, status: Column, observed: Column,
            details: Column) -> DataFrame:
    return agg.select(
        F.lit(check_name).alias("check_name"), F.lit(target).alias("target_name"),
        status.alias("status"), observed.alias("observed_value"), details.alias("details"),
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str], batch_col: str | None = None) -> DataFrame:
    """Key values seen in more than one row, with row counts (and distinct drops)."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias("row_count")]
    if batch_col:
        aggs.append(F.count_distinct(batch_col).cast("bigint").alias("drop_count"))
    return df.groupBy(*keys).agg(*aggs).filter(F.col("row_count") > 1)


def primary_key_uniqueness(df: DataFrame, keys: Sequence[str], target: str) -> DataFrame:
    dup = duplicate_keys(df, keys).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return _result(dup, "primary_key_uniqueness", target,
                   F.when(F.col("n") == 0, "PASS").otherwise("FAIL"), F.col("n").cast("string"),
                   F.concat(F.lit("key values occurring more than once on "), F.lit(", ".join(keys))))


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: values that are NULL or blank, and all rows.  One pass over the table."""
    counts = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("_rows"),
        *[F.count_if(is_blank(c)).cast("bigint").alias(f"_b{i}") for i, c in enumerate(columns)],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_b{i}").alias("blank_count"))
        for i, c in enumerate(columns)
    ]))
    return counts.select(stacked.alias("_p"), "_rows").select(
        "_p.column_name", "_p.blank_count", F.col("_rows").alias("row_count")
    )


def null_summary_fields(enriched: DataFrame, fields: Sequence[str] = ("summary", "topic", "sentiment"),
                        target: str = "silver_support_feedback_enriched") -> DataFrame:
    counts = enriched.agg(*[F.count_if(is_blank(f)).cast("bigint").alias(f) for f in fields])
    observed = F.concat_ws(",", *[F.concat(F.lit(f"{f}="), F.col(f).cast("string")) for f in fields])
    ok = F.lit(True)
    for f in fields:
        ok = ok & (F.col(f) == 0)
    return _result(counts, "null_summary_fields", target, F.when(ok, "PASS").otherwise("FAIL"), observed,
                   F.lit("rows whose value is NULL or only whitespace"))


def enum_conformance(df: DataFrame, allowed: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Per column: rows whose exact value is NULL or outside its set (blank counts as outside)."""
    counts = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("_rows"),
        *[F.count_if(F.col(c).isNull() | ~F.col(c).isin(*vals)).cast("bigint").alias(f"_v{i}")
          for i, (c, vals) in enumerate(allowed)],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_v{i}").alias("violating_rows"))
        for i, (c, _) in enumerate(allowed)
    ]))
    return counts.select(stacked.alias("_p"), "_rows").select(
        "_p.column_name", "_p.violating_rows", F.col("_rows").alias("row_count")
    )


def plan_tier_enum(subscriptions: DataFrame, tiers: Sequence[str] = PLAN_TIERS,
                   target: str = "silver_subscriptions") -> DataFrame:
    bad = subscriptions.agg(
        F.count_if(F.col("plan_tier").isNull() | ~F.col("plan_tier").isin(*tiers)).cast("bigint").alias("n")
    )
    return _result(bad, "plan_tier_enum", target, F.when(F.col("n") == 0, "PASS").otherwise("FAIL"),
                   F.col("n").cast("string"), F.lit("rows outside " + ", ".join(tiers)))


def invalid_event_name(quarantined_events: DataFrame | None, spark=None,
                       target: str = "quarantine_app_events") -> DataFrame:
    """WARN when any event row sits in quarantine; a missing quarantine counts as 0."""
    if quarantined_events is None:
        counts = spark.range(1).select(F.lit(0).cast("bigint").alias("n"))
    else:
        counts = quarantined_events.agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return _result(counts, "invalid_event_name", target, F.when(F.col("n") > 0, "WARN").otherwise("PASS"),
                   F.col("n").cast("string"), F.lit("quarantined event rows, all drops and reasons"))


def metric_reconciliation(component: DataFrame, component_col: str, expected: DataFrame,
                          tolerance: int = 0) -> DataFrame:
    """component_total = sum of ``component_col`` (0 if empty) against the rows of ``expected``."""
    comp = component.agg(F.coalesce(F.sum(component_col), F.lit(0)).cast("bigint").alias("component_total"))
    exp = expected.agg(F.count(F.lit(1)).cast("bigint").alias("expected_total"))
    both = attach_one_row(comp, exp)
    return both.select(
        "component_total", "expected_total", F.lit(tolerance).cast("bigint").alias("tolerance"),
        (F.abs(F.col("component_total") - F.col("expected_total")) <= tolerance).alias("passed"),
        F.concat(F.lit("silver="), F.col("expected_total").cast("string"),
                 F.lit(",gold="), F.col("component_total").cast("string")).alias("observed_value"),
    )


def publish_reconciliation(silver_events: DataFrame, daily: DataFrame, tolerance: int = 0,
                           target: str = "gold_daily_product_metrics") -> DataFrame:
    silver = silver_events.agg(F.count_if(F.col("event_name") == "publish").cast("bigint").alias("s"))
    gold = daily.agg(F.coalesce(F.sum("publish_events"), F.lit(0)).cast("bigint").alias("g"))
    both = attach_one_row(silver, gold)
    observed = F.concat(F.lit("silver="), F.col("s").cast("string"), F.lit(",gold="), F.col("g").cast("string"))
    return _result(both, "publish_metric_reconciliation", target,
                   F.when(F.abs(F.col("s") - F.col("g")) <= tolerance, "PASS").otherwise("FAIL"), observed,
                   F.lit(f"tolerance {tolerance}"))


def pii_leak_check(users: DataFrame) -> DataFrame:
    """Rows of the silver users table still holding a raw email or name."""
    email_ok = (F.col("email") == "") | F.col("email").rlike(r"(?s)\A.\*\*\*@")
    name_ok = (F.col("full_name") == "anonymous_user") | (
        F.col("full_name") == F.concat(F.lit("user_"), F.lower(F.col("user_id")))
    )
    leaking = ~(F.coalesce(email_ok, F.lit(False)) & F.coalesce(name_ok, F.lit(False)))
    counts = users.agg(F.count(F.lit(1)).cast("bigint").alias("rows_checked"),
                       F.count_if(leaking).cast("bigint").alias("leaking_rows"))
    return counts.withColumn("status", F.when(F.col("leaking_rows") == 0, "PASS").otherwise("FAIL"))
