"""Counted upserts, monthly publishing, erasure in every layer, and runs of an unsteady text model."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq

from driftline.contracts import ENTITIES, contract
from driftline.operators.enrich import KeywordProvider, mock_enrich
from driftline.plans import silver as S
from driftline.plans.audit import AuditLog, ensure_ops_tables
from driftline.plans.erasure import erase_former_customers
from driftline.plans.pipeline import GOLD_TABLES, Pipeline, gold_name
from driftline.plans.publishing import counted_upsert, gold_tables, publish_by_month
from driftline.plans.tables import TableStore
from tests import scenario
from tests.feeds import at, event, feed_frame, subscription, user, write_feeds


def test_upsert_counts_each_row_once(spark, tmp_root):
    store = TableStore(spark, tmp_root)
    rows = lambda *r: spark.createDataFrame(r, "day string, name string, n bigint, share double")
    upsert = lambda *r: tuple(counted_upsert(store, "t", rows(*r), ["day", "name"]).values())
    first = [("d1", "a", 1, 0.5), ("d1", "b", None, 0.5), ("d2", "a", 3, 0.5)]
    assert upsert(*first) == (3, 0, 0, 0)
    assert upsert(*first) == (0, 3, 0, 0)
    #              only the share differs, NULL becomes 0,         new;                d2 is left alone
    assert upsert(("d1", "a", 1, 0.9), ("d1", "b", 0, 0.5), ("d3", "a", 1, 0.1)) == (1, 2, 1, 1)
    assert sorted(tuple(r) for r in store.read("t").collect()) == [("d1", "a", 1, 0.9), ("d1", "b", 0, 0.5), ("d2", "a", 3, 0.5), ("d3", "a", 1, 0.1)]


def test_publishing_month_after_month(spark, tmp_root):
    drops = scenario.drops()
    drops["app_events"] += [event("E90", "2026-02-03T10:00:00Z", batch="2026-02-04"), event("E90", "2026-03-01T10:00:00Z", batch="2026-04-01")]
    bronze = {e: S.stamp_drop(feed_frame(spark, e, drops[e]), contract(e)) for e in ENTITIES}
    store = TableStore(spark, tmp_root)
    ensure_ops_tables(store)
    months = [dt.date(2026, m, 1) for m in (2, 3, 4, 4)]
    *earlier, again = [publish_by_month(store, AuditLog(store), bronze, [m]).collect() for m in months]
    april = {r.table_name: r for r in earlier[-1]}
    now = {e: S.build_silver(bronze[e], e)[0] for e in ENTITIES}
    whole = gold_tables(now["app_events"], now["subscriptions"], now["experiments"], mock_enrich(now["support_feedback"]))
    assert {n: r.inserted_rows + r.replaced_rows for n, r in april.items()} == {n: t.count() for n, t in whole.items()}
    assert april["gold_activation_funnel"].untouched_rows == 1  # the event left 3 February; its row stays
    assert all(r.inserted_rows == r.restated_rows == 0 for r in again) and len(again) == len(GOLD_TABLES)


def everything_stored(root) -> str:
    return "\n".join(str(pq.ParquetFile(f).read().to_pydict()) for f in Path(root).rglob("*.parquet"))


def test_erased_values_are_nowhere_to_be_found(spark, tmp_root):
    # made-up people
    feeds = write_feeds(spark, f"{tmp_root}/feeds", {
        "subscriptions": [subscription("S1", "GONE", status="cancelled"), subscription("S2", "HALF", status="cancelled"), subscription("S3", "HALF")],
        "users_workspaces": [
            user("U1", "GONE", email="zoe.gone@example.com", full_name="Zoe Gone"),
            user("U1", " ", email="old.zoe@example.com", role="Owner", batch="2026-03-02"),  # an invalid version of the same person
            user("U2", "GONE", email="bo@example.com", full_name="Bo Both"), user("U2", "HALF", batch="2026-03-02", email="bo@example.com"),
            user(" ", "GONE", email="nobody.gone@example.com"), user("", "HALF", email="kept.anon@example.com"), user("U3", None, email="no.home@example.com")]})
    p = Pipeline(spark, f"{tmp_root}/warehouse", feeds)
    p.setup("all")
    p.ingest_all()
    p.silver_build("2026-03-02")
    p.gold_publish("2026-03-02")
    gold = {t: p.store.read(gold_name(t)).collect() for t in GOLD_TABLES}
    errors = lambda: sorted(str(r[0]) for r in p.quarantine("users_workspaces").select("_validation_errors").collect())
    before = errors()
    assert erase_former_customers(p, "2026-03-02") == 3
    left = everything_stored(f"{tmp_root}/warehouse")
    assert not any(value in left for value in ("zoe.gone", "Zoe Gone", "old.zoe", "nobody.gone", "z***@"))
    assert all(value in left for value in ("bo@example.com", "kept.anon", "no.home", "Bo Both"))
    assert errors() == before and p.bronze("users_workspaces").count() == 7
    assert erase_former_customers(p, "2026-03-02") == 0
    p.gold_publish("2026-03-02")
    assert {t: p.store.read(gold_name(t)).collect() for t in GOLD_TABLES} == gold
