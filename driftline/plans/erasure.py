"""Erases the personal data of former customers' users from every stored layer; the rows stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.contracts import PERSONAL, USERS_WORKSPACES
from driftline.functions import is_blank
from driftline.plans import silver as S
from driftline.plans.deliveries import bronze_name, note_landed
from driftline.plans.pipeline import Pipeline, bronze_schema, silver_name

ERASED = "erased"
ENTITY = "users_workspaces"
PERSONAL_COLUMNS = [f.name for f in USERS_WORKSPACES.schema if f.metadata[PERSONAL]]


def former_workspaces(subscriptions: DataFrame) -> DataFrame:
    """Workspaces whose subscriptions are all cancelled."""
    return subscriptions.groupBy("workspace_id").agg(F.every(F.col("status") == "cancelled").alias("_former")).where("_former")


def with_erasures(users: DataFrame, former: DataFrame) -> DataFrame:
    """Raw user rows with ``_erase``.

    A user is erased when their rows, valid or not, name only former workspaces, and at least one.  A row without a user
    id is erased when its own workspace is a former one.
    """
    flagged = users.join(former, "workspace_id", "left")
    own = F.when(~is_blank("workspace_id"), F.coalesce("_former", F.lit(False)))
    gone = flagged.where(~is_blank("user_id")).groupBy(F.col("user_id").alias("_gone")).agg(F.every(own).alias("_all")).where("_all")
    joined = flagged.join(gone, F.col("user_id") == F.col("_gone"), "left")
    return joined.withColumn("_erase", F.when(is_blank("user_id"), F.coalesce(own, F.lit(False))).otherwise(F.col("_gone").isNotNull())).drop(
        "_former", "_gone", "_all")


def erase_former_customers(pipeline: Pipeline, batch_id: str) -> int:
    """Overwrite the personal columns of former customers' users in bronze, then silver and quarantine; returns the rows.

    Only drops that hold such values are rewritten.  They count as delivered again, so silver and quarantine are
    rebuilt from what is left of them, and silver's older copies are emptied.  A second run finds nothing to erase.
    """
    store = pipeline.store
    with pipeline.audit.step("erase_former_customers", batch_id) as record:
        stored = store.read_partitioned(bronze_name(ENTITY), bronze_schema(ENTITY).add("_part", "string"))
        users = with_erasures(stored, former_workspaces(pipeline.silver("subscriptions")))
        holds = [~is_blank(c) & (F.col(c) != ERASED) for c in PERSONAL_COLUMNS]
        touched = users.where(F.col("_erase") & (holds[0] | holds[1])).groupBy(S.BATCH).agg(F.count(F.lit(1)).alias("rows"))
        drops = {r[S.BATCH]: r["rows"] for r in touched.collect()}  # one row per drop
        record.input_count = record.output_count = sum(drops.values())
        record.message = f"erased in {len(drops)} drops"
        if drops:
            clean = users.where(F.col(S.BATCH).isin(*drops)).withColumns(
                {c: F.when(F.col("_erase") & ~is_blank(c), F.lit(ERASED)).otherwise(F.col(c)) for c in PERSONAL_COLUMNS})
            store.write_partitions(bronze_name(ENTITY), clean.select(*stored.columns))
            note_landed(store, store.spark.createDataFrame([(ENTITY, d) for d in drops], "entity string, batch_id string"))
    if drops:
        pipeline.silver_build(batch_id)
        store.empty_older(silver_name(ENTITY))
    return sum(drops.values())
