"""Which deliveries of drops reached bronze, and which of them silver takes into account.

Batch loads and streams note each drop that they land by :func:`note_landed`: one row per delivery, also when a drop is
delivered again.  Silver appends the deliveries that it includes to a second log.  Both logs grow with the
number of deliveries, not with their rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftline.plans.tables import TableStore

LANDED, INCLUDED = "ops/landed_deliveries", "ops/silver_deliveries"
SCHEMA = T.StructType().add("entity", "string").add("batch_id", "string").add("delivery", "string")


def bronze_name(entity: str) -> str:
    return f"bronze/{entity}"


def note_landed(store: TableStore, drops: DataFrame) -> None:
    """Note a delivery of each of ``drops`` (entity, batch_id), after its rows are in bronze.

    A load that stops in between is run again by its batch or its stream, and noted then.
    """
    store.append(LANDED, drops.select("entity", "batch_id", F.lit(uuid.uuid4().hex).alias("delivery")).coalesce(1), SCHEMA)


def deliveries(store: TableStore, log: str) -> dict[str, set[tuple[str, str]]]:
    """Per feed, the (drop, delivery) pairs of one of the two logs."""
    out: dict[str, set[tuple[str, str]]] = {}
    for row in store.read_log(log, SCHEMA).collect():  # one row per delivery
        out.setdefault(row["entity"], set()).add((row["batch_id"], row["delivery"]))
    return out


def include(store: TableStore, taken: dict[str, Iterable[tuple[str, str]]]) -> None:
    """Note which deliveries silver now includes, after its tables are written."""
    rows = [(entity, *pair) for entity, pairs in taken.items() for pair in pairs]
    if rows:
        store.append(INCLUDED, store.spark.createDataFrame(rows, SCHEMA).coalesce(1), SCHEMA)
