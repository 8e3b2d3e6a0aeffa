"""Profiles of raw drops and of quarantine: inventories, lateness, error breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.contracts import FEEDS, FeedContract
from driftline.functions import event_time, is_blank


def batch_inventory(raw: DataFrame, feed: FeedContract, batch_col: str = "batch_id",
                    landed_col: str = "landed_at") -> DataFrame:
    """Per drop of one feed: landing time, rows, distinct non-blank keys, rows with a blank key part."""
    any_blank = F.lit(False)
    for k in feed.primary_key:
        any_blank = any_blank | is_blank(k)
    parts = [F.when(~any_blank, F.col(k)) for k in feed.primary_key]
    return raw.groupBy(F.col(batch_col).alias("batch_id")).agg(
        F.max(landed_col).alias("landed_at"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_distinct(*parts).cast("bigint").alias("distinct_keys"),
        F.count_if(any_blank).cast("bigint").alias("blank_keys"),
    ).select(F.lit(feed.entity).alias("entity"), "*")


def late_event_profile(raw_events: DataFrame) -> DataFrame:
    """Per drop: parsable event rows, rows more than a day late, and the greatest lateness in days."""
    parsed = raw_events.filter(~is_blank("event_ts")).withColumn("_t", event_time("event_ts")) \
        .filter(F.col("_t").isNotNull())
    lateness = F.datediff(F.to_date("landed_at"), F.to_date("_t"))
    return parsed.groupBy("batch_id").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).cast("bigint").alias("event_rows"),
        F.count_if(lateness > 1).cast("bigint").alias("late_rows"),
        F.max(lateness).cast("bigint").alias("max_lateness_days"),
    )


def quarantined_values(quarantine: DataFrame) -> DataFrame:
    """Per (entity, drop, error code, offending value): rows; the value is NULL for codes without one."""
    codes = quarantine.select(
        "entity", "batch_id", F.explode(F.array_distinct(F.split("validation_errors", ";"))).alias("_e")
    )
    code = F.split("_e", "=", 2)
    value = F.when(F.size(code) > 1, code[1])
    return codes.groupBy("entity", "batch_id", code[0].alias("error_code"), value.alias("value")).agg(
        F.count(F.lit(1)).cast("bigint").alias("error_rows"))


def combined_breakdown(values: DataFrame) -> DataFrame:
    """Add up :func:`quarantined_values` of any number of parts: rows and distinct values per code."""
    return values.groupBy("entity", "batch_id", "error_code").agg(
        F.sum("error_rows").cast("bigint").alias("error_rows"),
        F.count_distinct("value").cast("bigint").alias("distinct_values"))


def quarantine_error_breakdown(quarantine: DataFrame) -> DataFrame:
    """Per (entity, drop, error code): rows with the code, distinct offending values."""
    return combined_breakdown(quarantined_values(quarantine))


def quarantine_volume(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per feed over all drops, every feed listed; WARN above 0."""
    spark = quarantine.sparkSession
    feeds = spark.createDataFrame([(e,) for e in FEEDS], "entity string")
    counts = quarantine.groupBy("entity").agg(F.count(F.lit(1)).cast("bigint").alias("_n"))
    joined = feeds.join(F.broadcast(counts), "entity", "left")  # at most one row per feed
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select("entity", n.alias("quarantined_rows"),
                         F.when(n > 0, "WARN").otherwise("PASS").alias("status"))
