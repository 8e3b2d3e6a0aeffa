"""Builders for small feed tables written by the tests themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from driftline.contracts import contract


def at(day: str, hour: int = 2) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


def feed_frame(spark, entity: str, rows: list[dict]):
    """A feed table: contract columns as strings, batch_id and landed_at; absent values are NULL."""
    feed = contract(entity)
    schema = T.StructType(list(feed.delivered()) + [T.StructField("batch_id", T.StringType()),
                                                     T.StructField("landed_at", T.TimestampType())])
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def write_feeds(spark, root: str, tables: dict[str, list[dict]]) -> str:
    """Write every feed (empty ones too) as <root>/<entity>.parquet."""
    from driftline.contracts import ENTITIES

    for entity in ENTITIES:
        feed_frame(spark, entity, tables.get(entity, [])).coalesce(1).write.parquet(f"{root}/{entity}.parquet")
    return root


def event(eid, ts, user="U1", ws="W1", name="login", batch="2026-03-01", landed=None, **kw):
    row = {"event_id": eid, "event_ts": ts, "user_id": user, "workspace_id": ws, "event_name": name,
           "project_id": kw.get("project_id", ""), "asset_type": kw.get("asset_type", ""),
           "experiment_id": kw.get("experiment_id", ""), "event_value": kw.get("event_value", "1"),
           "batch_id": batch, "landed_at": landed or at(batch[:10])}
    return row


def subscription(sid, ws, tier="starter", status="active", mrr="100", batch="2026-03-01", landed=None, **kw):
    return {"subscription_id": sid, "workspace_id": ws, "plan_tier": tier, "status": status,
            "seats": kw.get("seats", "5"), "start_date": kw.get("start_date", "2026-01-01"),
            "renewal_date": kw.get("renewal_date", "2026-02-01"), "monthly_recurring_revenue": mrr,
            "batch_id": batch, "landed_at": landed or at(batch[:10])}


def user(uid, ws="W1", batch="2026-03-01", landed=None, **kw):
    row = {"user_id": uid, "email": kw.get("email", f"{uid.lower()}@example.com"),
           "full_name": kw.get("full_name", "Ada Example"), "workspace_id": ws,
           "workspace_name": kw.get("workspace_name", "Example Studio"), "role": kw.get("role", "editor"),
           "region": kw.get("region", "EMEA"), "acquisition_channel": kw.get("acquisition_channel", "Paid  Search"),
           "signup_date": kw.get("signup_date", "2026-01-05"), "is_enterprise": kw.get("is_enterprise", "false"),
           "batch_id": batch, "landed_at": landed or at(batch[:10])}
    return row


def assignment(exp, uid, ws="W1", variant="control", assigned="2026-03-01T00:00:00Z", batch="2026-03-01",
               landed=None, name=None):
    return {"experiment_id": exp, "workspace_id": ws, "user_id": uid, "experiment_name": name or f"{exp.lower()}_test",
            "variant": variant, "assigned_at": assigned, "batch_id": batch, "landed_at": landed or at(batch[:10])}


def ticket(tid, text, created="2026-03-01T10:00:00Z", priority="medium", area="editor", status="open",
           batch="2026-03-01", landed=None, comment="", user_id="U1", ws="W1"):
    return {"ticket_id": tid, "created_at": created, "user_id": user_id, "workspace_id": ws, "product_area": area,
            "priority": priority, "resolution_status": status, "feedback_text": text, "user_comment": comment,
            "batch_id": batch, "landed_at": landed or at(batch[:10])}
