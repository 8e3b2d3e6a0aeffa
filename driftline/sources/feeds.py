"""Raw feed tables.

A feed table holds every delivered row of one feed as strings, plus ``batch_id``
(the drop folder name) and ``landed_at`` (when the drop landed).  Columns are
selected by name, so Parquet reads only what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftline.contracts import contract
from driftline.session import use_small_tasks


def feed_path(root: str, entity: str) -> str:
    return f"{root.rstrip('/')}/{entity}.parquet"


def read_feed(spark: SparkSession, root: str, entity: str, schema: StructType | None = None) -> DataFrame:
    """One feed with its contract's columns (absent ones as NULL), batch_id and landed_at.

    The schema is looked up in the files unless the caller knows it.
    """
    use_small_tasks(spark)
    feed = contract(entity)
    df = (spark.read if schema is None else spark.read.schema(schema)).parquet(feed_path(root, entity))
    cols = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in feed.schema.names]
    return df.select(*cols, "batch_id", "landed_at")


def drop_list(spark: SparkSession, root: str, entities=None) -> list[tuple[str, object]]:
    """Distinct (batch_id, landed_at) of the given feeds, in landing order.

    The list has one entry per delivered drop: it grows with the calendar, not with rows.
    """
    from driftline.contracts import ENTITIES

    frames = [spark.read.parquet(feed_path(root, e)).select("batch_id", "landed_at")
              for e in (entities or ENTITIES)]
    allrows = frames[0]
    for f in frames[1:]:
        allrows = allrows.unionByName(f)
    drops = allrows.groupBy("batch_id").agg(F.min("landed_at").alias("landed_at"))
    return [(r["batch_id"], r["landed_at"]) for r in drops.orderBy("landed_at", "batch_id").collect()]
