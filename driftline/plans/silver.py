"""Silver builds: validate, keep the latest valid version per key, cleanse, type.

The order matters and is kept on purpose: validation runs on the raw text, so an
alias such as 'pro' is quarantined before it could be normalised, and an invalid
update leaves the older valid version current.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.contracts import FeedContract, contract
from driftline.operators.attach import attach_one_row
from driftline.operators.cleanse import normalize_feedback, normalize_subscriptions, project_contract, sanitize_users
from driftline.operators.dedupe import latest_per_key
from driftline.operators.validate import ERRORS, split_valid_invalid

BATCH = "_batch_id"
LOADED = "_loaded_at"
SOURCE_FILE = "_source_file"
UPDATED = "_silver_updated_at"


def stamp_drop(raw: DataFrame, feed: FeedContract, batch_col: str = "batch_id",
               landed_col: str = "landed_at") -> DataFrame:
    """Source columns unchanged plus _batch_id, _source_file and _loaded_at (ingestion metadata)."""
    cols = [F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in feed.schema.names]
    return raw.select(
        *cols,
        F.col(batch_col).alias(BATCH),
        F.lit(feed.source_file).alias(SOURCE_FILE),
        F.col(landed_col).alias(LOADED),
    )


CLEANSE = {"users_workspaces": sanitize_users, "subscriptions": normalize_subscriptions,
           "support_feedback": normalize_feedback}


def silver_columns(rows: DataFrame, entity: str, extra: list) -> DataFrame:
    """The silver columns of raw ``rows``, cleansed and typed, then ``extra``; tickets also get their fingerprint."""
    own = ["feedback_hash"] if entity == "support_feedback" else []
    return project_contract(CLEANSE.get(entity, lambda r: r)(rows), contract(entity), [*own, *extra])


def build_silver(
    bronze: DataFrame,
    entity: str,
    updated_at: dt.datetime | None = None,
    stamp: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """(silver rows, quarantine rows) of one feed from its bronze history.

    ``updated_at`` stamps ``_silver_updated_at``; by default it is the latest load time
    in the input, so rebuilding from the same bronze gives identical tables.
    Quarantine rows keep every raw column, unmasked, with ``_validation_errors``.
    ``stamp=False`` leaves out ``_silver_updated_at``, for plans that only read silver.
    """
    feed = contract(entity)
    src = bronze.select(
        *[F.col(c) if c in bronze.columns else F.lit(None).cast("string").alias(c) for c in feed.schema.names],
        F.col(BATCH),
        F.col(SOURCE_FILE) if SOURCE_FILE in bronze.columns else F.lit(feed.source_file).alias(SOURCE_FILE),
        F.col(LOADED),
    )
    valid, invalid = split_valid_invalid(src, feed, together=[BATCH])
    latest = latest_per_key(valid, feed.primary_key, [LOADED, BATCH], feed.schema.names)
    typed = silver_columns(latest, entity, [BATCH, LOADED])
    if not stamp:
        silver = typed
    elif updated_at is not None:
        silver = typed.withColumn(UPDATED, F.lit(updated_at).cast("timestamp"))
    else:
        as_of = src.agg(F.max(LOADED).alias(UPDATED))
        silver = attach_one_row(typed, as_of)
    quarantine = invalid.select(*feed.schema.names, BATCH, SOURCE_FILE, LOADED, ERRORS)
    return silver, quarantine


def states_per_load(bronze: DataFrame, entity: str) -> DataFrame:
    """The silver columns of every valid state of every key, one per load time, with ``_loaded_at``."""
    feed = contract(entity)
    valid, _ = split_valid_invalid(bronze, feed)
    return silver_columns(latest_per_key(valid, [*feed.primary_key, LOADED], [BATCH], feed.schema.names), entity, [LOADED])


def version_history(bronze: DataFrame, entity: str) -> DataFrame:
    """The silver columns of every version of every key, with valid_from, valid_to and is_current.

    A version lasts until a load brings other values; loads that repeat the values before them, and invalid rows,
    change nothing.  ``valid_to`` of the current version is NULL.
    """
    states = states_per_load(bronze, entity)
    in_order = Window.partitionBy(*contract(entity).primary_key).orderBy(LOADED)
    values = F.struct(*[c for c in states.columns if c != LOADED])
    changed = states.withColumn("_changed", ~values.eqNullSafe(F.lag(values).over(in_order))).where("_changed")
    until = F.lead(LOADED).over(in_order)
    return changed.select(*[c for c in states.columns if c != LOADED], F.col(LOADED).alias("valid_from"),
                          until.alias("valid_to"), until.isNull().alias("is_current"))


def record_key(feed: FeedContract) -> "F.Column":
    """The primary key as delivered; composite keys joined with '|', NULL parts as ''."""
    if len(feed.primary_key) == 1:
        return F.col(feed.primary_key[0])
    return F.concat_ws("|", *[F.coalesce(F.col(k), F.lit("")) for k in feed.primary_key])
