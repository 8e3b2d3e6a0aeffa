"""The batch job: bronze, silver, gold, enrichment, quality checks and run summary.

Every task reads and writes tables in a ``TableStore`` and is idempotent for a
given drop: bronze and quarantine replace the drop's own partition, silver and
gold are rebuilt from the full history below them and replace their table
atomically, and only the append-only logs grow on a rerun.  So rerunning a drop,
or restarting it after a stop at any task, ends in the state of one clean run,
and processing drops one at a time ends where one run over all drops does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftline.contracts import ENTITIES, FEEDS, contract
from driftline.operators import checks, enrich, metrics
from driftline.operators.dedupe import latest_per_key
from driftline.operators.validate import ERRORS
from driftline.plans import silver as S
from driftline.plans.audit import (
    AUDIT_SCHEMA,
    AUDIT_TABLE,
    QUALITY_SCHEMA,
    QUALITY_TABLE,
    SUMMARY_SCHEMA,
    SUMMARY_TABLE,
    AuditLog,
    StepRecord,
    ensure_ops_tables,
    utc_now,
)
from driftline.plans.deliveries import INCLUDED, LANDED, bronze_name, deliveries, include, note_landed
from driftline.plans.publishing import GRAIN, gold_tables
from driftline.plans.tables import TableStore, upsert_stored
from driftline.session import use_utc
from driftline.sources.feeds import read_feed

GOLD_TABLES = tuple(GRAIN)
ENRICHED_TABLE = "silver/support_feedback_enriched"
ENRICHED_COLUMNS = [
    "ticket_id", "created_at", "user_id", "workspace_id", "product_area", "priority", "resolution_status",
    "feedback_text", "user_comment", "feedback_hash",
]


def silver_name(entity: str) -> str:
    return f"silver/{entity}"


def quarantine_name(entity: str) -> str:
    return f"quarantine/{entity}"


def gold_name(table: str) -> str:
    return f"gold/{table}"


def bronze_schema(entity: str) -> T.StructType:
    feed = contract(entity)
    return T.StructType(list(feed.delivered()) + [
        T.StructField(S.BATCH, T.StringType()),
        T.StructField(S.SOURCE_FILE, T.StringType()),
        T.StructField(S.LOADED, T.TimestampType()),
    ])


def quarantine_schema(entity: str) -> T.StructType:
    return T.StructType(list(bronze_schema(entity)) + [T.StructField("_validation_errors", T.StringType())])


def run_parallel(tasks: Sequence[Callable[[], object]], max_workers: int = 6) -> list:
    """Run independent table writes as concurrent Spark jobs; results in task order."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


class Pipeline:
    """The warehouse of one deployment: tables under ``root``, feeds read from ``feeds_root``.

    Tickets are enriched by ``provider``, or by the keyword rules where there is none.
    """

    def __init__(self, spark: SparkSession, root: str, feeds_root: str, provider: enrich.Provider | None = None):
        use_utc(spark)
        self.spark = spark
        self.store = TableStore(spark, root)
        self.feeds_root = feeds_root
        self.audit = AuditLog(self.store)
        # The versions each gold table was last made from in this process; one whose inputs are still current is kept.
        self.made_from: dict[str, tuple[str | None, ...]] = {}
        self.as_of: dict[str, dt.datetime] = {}
        self.landed: dict[str, dt.datetime] = {}
        self.provider = provider
        self.feed_schemas: dict[str, T.StructType] = {}

    # ---- inputs --------------------------------------------------------------------
    def feed(self, entity: str) -> DataFrame:
        rows = read_feed(self.spark, self.feeds_root, entity, self.feed_schemas.get(entity))
        self.feed_schemas[entity] = rows.schema
        return rows

    def bronze(self, entity: str, drops: Collection[str] | None = None) -> DataFrame | None:
        return self.store.read_partitioned(bronze_name(entity), bronze_schema(entity), drops)

    def silver(self, entity: str) -> DataFrame | None:
        return self.store.read(silver_name(entity))

    def silver_or_empty(self, entity: str) -> DataFrame:
        """The current silver table, or an empty one with the silver schema."""
        current = self.silver(entity)
        if current is not None:
            return current
        empty = self.spark.createDataFrame([], bronze_schema(entity))
        return S.build_silver(empty, entity, utc_now())[0]

    def quarantine(self, entity: str) -> DataFrame | None:
        rows = self.store.read_partitioned(quarantine_name(entity), quarantine_schema(entity))
        return None if rows is None else rows.filter(F.col(ERRORS).isNotNull())

    def write_quarantine(self, entity: str, invalid: DataFrame, drops: set[str] | None) -> int:
        """Replace the quarantine of ``drops`` (None: of all) by their ``invalid`` rows; returns how many there are.

        A drop delivered again may hold no invalid rows any more.  Drops quarantined before therefore get a
        row without errors, which replaces what they had and which readers leave out.
        """
        before = self.store.partition_values(quarantine_name(entity))
        again = sorted(before if drops is None else before & drops)
        if again:
            blank = self.spark.createDataFrame([(d,) for d in again], f"{S.BATCH} string")
            invalid = invalid.unionByName(blank, allowMissingColumns=True)
        return self.store.write_partitions(quarantine_name(entity), invalid) - len(again)

    # ---- task 1: setup ------------------------------------------------------------
    def setup(self, batch_id: str) -> None:
        with self.audit.step("setup", batch_id):
            ensure_ops_tables(self.store)

    # ---- task 2: bronze -------------------------------------------------------------
    def ingest_drop(self, batch_id: str) -> dict[str, int]:
        """Land one drop of every feed; a feed without rows in the drop is audited SKIPPED."""

        def one(entity: str) -> tuple[str, int]:
            with self.audit.step(f"bronze_{entity}", batch_id) as rec:
                rows = self.feed(entity).filter(F.col("batch_id") == batch_id)
                n = self.store.write_partitions(bronze_name(entity), S.stamp_drop(rows, contract(entity)))
                rec.input_count = rec.output_count = n
                rec.message = f"landed {n} rows"
                if n == 0:
                    rec.status, rec.message = "SKIPPED", f"no {contract(entity).source_file} in drop"
            return entity, n

        out = dict(run_parallel([lambda e=e: one(e) for e in ENTITIES]))
        there = [(entity, batch_id) for entity, n in out.items() if n]
        if there:
            note_landed(self.store, self.spark.createDataFrame(there, "entity string, batch_id string"))
        landed = self.landed.get(batch_id)
        for entity, n in out.items():
            if n > 0 and landed is not None and (entity not in self.as_of or self.as_of[entity] < landed):
                self.as_of[entity] = landed
        return out

    def ingest_all(self, batch_id: str = "all") -> DataFrame:
        """Land every drop of every feed at once (one write per feed).

        Returns the audit rows: one per feed and drop, SUCCESS with counts, or SKIPPED
        for a drop id seen in some feed but without rows in this one.
        """
        started = utc_now()

        run_parallel([lambda e=e: self.store.write_partitions(bronze_name(e), S.stamp_drop(self.feed(e), contract(e)))
                      for e in ENTITIES])
        per_feed = [self.bronze(e).groupBy(S.BATCH).agg(F.count(F.lit(1)).alias("rows"), F.max(S.LOADED).alias("loaded"))
                    .select(F.lit(e).alias("entity"), "*") for e in ENTITIES]
        found = {(r["entity"], r[S.BATCH]): r for r in reduce(DataFrame.unionByName, per_feed).collect()}  # one row per feed and drop
        note_landed(self.store, self.spark.createDataFrame(list(found), "entity string, batch_id string"))
        for entity in {entity for entity, _ in found}:
            self.as_of[entity] = max(r["loaded"] for (e, _), r in found.items() if e == entity)
        ended = utc_now()
        records = []
        for entity, drop in product(ENTITIES, {drop for _, drop in found}):
            n = found[entity, drop]["rows"] if (entity, drop) in found else 0
            status, message = ("SUCCESS", "landed") if n else ("SKIPPED", "no rows for this feed in the drop")
            records.append(StepRecord(f"bronze_{entity}", drop, status, n, n, message, started, ended).row())
        rows = self.spark.createDataFrame(records, AUDIT_SCHEMA).coalesce(1)
        self.store.append(AUDIT_TABLE, rows, AUDIT_SCHEMA)
        return rows

    # ---- task 3: silver -------------------------------------------------------------
    def silver_build(self, batch_id: str, updated_at: dt.datetime | None = None) -> list[tuple[str, int, int, int]]:
        """Bring all silver tables and quarantines up to the drops in bronze, however they were landed.

        Deliveries that silver doesn't include yet are merged into it.  When one of them brings a drop again that silver
        has seen, the table is rebuilt from the whole bronze history.
        Returns (entity, input_rows, silver_rows, quarantined_rows) per entity that has rows.
        """
        landed, included = run_parallel([lambda log=log: deliveries(self.store, log) for log in (LANDED, INCLUDED)])

        def one(entity: str):
            name, notes, taken = silver_name(entity), landed.get(entity, set()), included.get(entity, set())
            bronze, current = self.bronze(entity), self.silver(entity)
            if bronze is None or (current is None and bronze.isEmpty()):
                return None
            if current is not None and notes <= taken and updated_at is None:
                self.audit.record(StepRecord(name.replace("/", "_"), batch_id, "SUCCESS", 0, self.store.count(name),
                                             "bronze unchanged; silver kept", utc_now(), utc_now()))
                return entity, 0, self.store.count(name), 0
            with self.audit.step(f"silver_{entity}", batch_id) as rec:
                as_of = updated_at or self.as_of.get(entity) or bronze.agg(F.max(S.LOADED)).first()[0]
                self.as_of[entity] = as_of
                fresh, seen = {drop for drop, _ in notes - taken}, {drop for drop, _ in taken}
                if current is None or not taken or updated_at is not None or fresh & seen:
                    s, q, n = self.rebuild(entity, bronze, fresh if taken and updated_at is None and current is not None else None, as_of)
                    rec.message = f"rebuilt from all bronze; {q} rows quarantined"
                else:
                    s, q, n = self._merge_new_drops(entity, current, sorted(fresh), as_of)
                    rec.message = f"merged drop {', '.join(sorted(fresh))}; {q} rows quarantined"
                rec.input_count, rec.output_count = n, s
            return entity, n, s, q

        built = [r for r in run_parallel([lambda e=e: one(e) for e in ENTITIES]) if r is not None]
        include(self.store, {entity: landed.get(entity, set()) - included.get(entity, set()) for entity, *_ in built})
        return built

    def rebuild(self, entity: str, bronze: DataFrame, fresh: set[str] | None, as_of) -> tuple[int, int, int]:
        """Silver from the whole bronze history; quarantine for the ``fresh`` drops, or all
        (validation is row-local, so other drops' quarantine partitions cannot change)."""
        seen = Observation(f"in_{entity}_{id(bronze)}")
        counted = bronze.observe(seen, F.count(F.lit(1)).alias("rows"))
        silver_df, _ = S.build_silver(counted, entity, as_of)
        q_input = bronze if fresh is None else bronze.filter(F.col(S.BATCH).isin(*sorted(fresh)))
        _, quarantine_df = S.build_silver(q_input, entity, as_of)
        q = self.write_quarantine(entity, quarantine_df, fresh)
        s = self.store.replace(silver_name(entity), silver_df)
        return s, q, int(seen.get["rows"])

    def _merge_new_drops(self, entity: str, current: DataFrame, drops: list[str], as_of) -> tuple[int, int, int]:
        """Silver after drops never seen before: current silver merged with the drops' winners.

        Every current row carries another drop id than the new rows, so the newest version of a
        key is decided by (load time, drop id) alone and the merge equals a full rebuild.  Only
        the new drops' partitions are read.
        """
        rows = self.bronze(entity, drops)
        seen = Observation(f"in_{entity}_{id(rows)}")
        counted = rows.observe(seen, F.count(F.lit(1)).alias("rows"))
        winners, _ = S.build_silver(counted, entity, as_of, stamp=False)
        _, quarantine_df = S.build_silver(rows, entity, as_of, stamp=False)
        feed = contract(entity)
        kept = current.drop(S.UPDATED)
        merged = latest_per_key(kept.unionByName(winners), feed.primary_key, [S.LOADED, S.BATCH])
        silver_df = merged.withColumn(S.UPDATED, F.lit(as_of).cast("timestamp"))
        q, s = run_parallel([lambda: self.write_quarantine(entity, quarantine_df, set(drops)),
                             lambda: self.store.replace(silver_name(entity), silver_df)])
        return s, q, int(seen.get["rows"])

    # ---- task 4: gold ---------------------------------------------------------------
    def gold_frames(self) -> dict[str, tuple[DataFrame, str]]:
        """Gold table -> (plan, the silver table it is built from)."""
        tables = gold_tables(*[self.silver_or_empty(e) for e in ("app_events", "subscriptions", "experiments")], self.enriched())
        source = {"gold_experiment_readout": "experiments", "gold_support_topic_trends": "support_feedback"}
        return {name: (table, source.get(name, "app_events")) for name, table in tables.items()}

    def enriched(self) -> DataFrame:
        """The enriched ticket table if it was made from current silver, else the keyword enrichment of silver."""
        if self.made_from.get(ENRICHED_TABLE) == self.versions("support_feedback"):
            return self.store.read(ENRICHED_TABLE)
        return enrich.mock_enrich(self.silver_or_empty("support_feedback").select(*ENRICHED_COLUMNS))

    def versions(self, *entities: str) -> tuple[str | None, ...]:
        return tuple(self.store.current_path(silver_name(e)) for e in entities)

    def gold_publish(self, batch_id: str) -> list[tuple[str, int]]:
        """Recompute the gold tables from all of silver and replace them; (table, rows written).

        Tickets are enriched first where a provider does it, so that topic trends are never older than silver.
        """
        if self.provider is not None:
            self.enrich_feedback(batch_id)
        frames = self.gold_frames()

        inputs = {
            "gold_daily_product_metrics": ("app_events", "subscriptions"),
            "gold_activation_funnel": ("app_events",),
            "gold_feature_adoption": ("app_events",),
            "gold_workspace_retention": ("app_events",),
            "gold_experiment_readout": ("app_events", "experiments"),
            "gold_support_topic_trends": ("support_feedback",),
        }

        def one(name: str):
            df, source = frames[name]
            made_from, rows_in = self.versions(*inputs[name]), self.store.count(silver_name(source))
            if any(made_from) and self.made_from.get(name) == made_from:
                rows = self.store.count(gold_name(name))
                self.audit.record(StepRecord(name, batch_id, "SUCCESS", rows_in, rows, "inputs unchanged; table kept",
                                             utc_now(), utc_now()))
                return name, rows
            with self.audit.step(name, batch_id) as rec:
                rec.output_count = self.store.replace(gold_name(name), df)
                rec.input_count = rows_in
                rec.message = f"replaced from silver_{source}"
            self.made_from[name] = made_from
            return name, rec.output_count

        return run_parallel([lambda n=n: one(n) for n in GOLD_TABLES])

    # ---- task 5: enrichment -----------------------------------------------------------
    def enrich_feedback(self, batch_id: str) -> int:
        """Enrich every current ticket, upsert on ticket_id, rebuild the topic trends."""
        feedback = self.silver("support_feedback")
        if feedback is None:
            return 0
        made_from = self.versions("support_feedback")
        if self.made_from.get(ENRICHED_TABLE) == made_from:
            rows = self.store.count(ENRICHED_TABLE)
            self.audit.record(StepRecord("enrich_feedback", batch_id, "SUCCESS", 0, rows,
                                         "tickets unchanged; enrichment kept", utc_now(), utc_now()))
            return rows
        with self.audit.step("enrich_feedback", batch_id) as rec:
            tickets = feedback.select(*ENRICHED_COLUMNS)
            if self.provider is None:
                enriched = enrich.mock_enrich(tickets)
            else:
                results_name = f"work/provider_results/{batch_id}"
                self.store.replace(results_name, enrich.provider_enrich(tickets, self.provider))
                enriched = tickets.join(self.store.read(results_name), "ticket_id")
            enriched = enriched.withColumn("_enriched_at", F.lit(utc_now()).cast("timestamp"))
            # Silver holds one row per ticket_id, so the update set is unique by construction.
            rec.input_count = self.store.count(silver_name("support_feedback"))
            rec.output_count = upsert_stored(self.store, ENRICHED_TABLE, enriched, ["ticket_id"])
            trends = enrich.support_topic_trends(self.store.read(ENRICHED_TABLE))
            self.store.replace(gold_name("gold_support_topic_trends"), trends)
            rec.message = "enriched and upserted; topic trends rebuilt"
        self.made_from[ENRICHED_TABLE] = self.made_from["gold_support_topic_trends"] = made_from
        return rec.output_count

    # ---- task 6: quality --------------------------------------------------------------
    def quality_frames(self) -> DataFrame:
        users = self.silver_or_empty("users_workspaces")
        subs = self.silver_or_empty("subscriptions")
        events = self.silver_or_empty("app_events")
        daily = self.store.read(gold_name("gold_daily_product_metrics"))
        if daily is None:
            daily = metrics.daily_product_metrics(events, subs)
        enriched = self.store.read(ENRICHED_TABLE)
        if enriched is None:
            enriched = enrich.mock_enrich(self.silver_or_empty("support_feedback").select(*ENRICHED_COLUMNS))
        results = [
            checks.primary_key_uniqueness(users, ["user_id"], "silver_users_workspaces"),
            checks.plan_tier_enum(subs),
            checks.invalid_event_name(self.quarantine("app_events"), self.spark),
            checks.publish_reconciliation(events, daily),
            checks.null_summary_fields(enriched),
        ]
        out = results[0]
        for r in results[1:]:
            out = out.unionByName(r)
        return out

    def quality_report(self, batch_id: str) -> DataFrame:
        with self.audit.step("quality_checks", batch_id) as rec:
            rows = self.quality_frames().withColumns({
                "batch_id": F.lit(batch_id), "checked_at": F.lit(utc_now()).cast("timestamp")})
            rec.output_count = self.store.append(QUALITY_TABLE, rows, QUALITY_SCHEMA)
            rec.message = "five checks appended"
        return self.store.read_log(QUALITY_TABLE, QUALITY_SCHEMA).filter(F.col("batch_id") == batch_id)

    # ---- task 7: run summary ------------------------------------------------------------
    def run_summary(self, batch_id: str) -> DataFrame:
        with self.audit.step("run_summary", batch_id) as rec:
            written = [name for name in GOLD_TABLES if self.store.current_path(gold_name(name))]
            counts = self.spark.createDataFrame([(batch_id, name, self.store.count(gold_name(name))) for name in written],
                                                "batch_id string, asset_name string, row_count bigint")
            generated = utc_now()
            rows = counts.withColumns({"notes": F.lit("gold row count"),
                                       "generated_at": F.lit(generated).cast("timestamp")})
            rec.output_count = self.store.append(SUMMARY_TABLE, rows, SUMMARY_SCHEMA)
        log = self.store.read_log(SUMMARY_TABLE, SUMMARY_SCHEMA)
        return log.filter((F.col("batch_id") == batch_id) & (F.col("generated_at") == F.lit(generated)))

    # ---- the whole job ----------------------------------------------------------------
    TASKS = ("setup", "bronze", "silver", "gold", "enrichment", "quality", "summary")

    def run_batch(self, batch_id: str, stop_after: str | None = None) -> DataFrame | None:
        """Run the seven tasks for one drop in order; a failure stops the run.

        ``stop_after`` ends the run early after the named task, as an operator's stop would.
        """
        steps: list[tuple[str, Callable[[], object]]] = [
            ("setup", lambda: self.setup(batch_id)),
            ("bronze", lambda: self.ingest_drop(batch_id)),
            ("silver", lambda: self.silver_build(batch_id)),
            ("gold", lambda: self.gold_publish(batch_id)),
            ("enrichment", lambda: self.enrich_feedback(batch_id)),
            ("quality", lambda: self.quality_report(batch_id)),
            ("summary", lambda: self.run_summary(batch_id)),
        ]
        result = None
        try:
            for name, task in steps:
                result = task()
                if name == stop_after:
                    return None
        finally:
            self.audit.flush()
        return result

    def know_drops(self, drops: Iterable[tuple[str, dt.datetime]]) -> list[str]:
        """Register (batch_id, landed_at) of the drops to process; returns the ids in order."""
        ids = []
        for batch_id, landed in drops:
            self.landed[batch_id] = landed
            ids.append(batch_id)
        return ids

    def replay(self, drops: Iterable[str], with_enrichment: bool = False) -> None:
        """Process drops one by one: bronze, silver and gold per drop, restating history."""
        ensure_ops_tables(self.store)
        for batch_id in drops:
            self.ingest_drop(batch_id)
            self.silver_build(batch_id)
            if with_enrichment:
                self.enrich_feedback(batch_id)
            self.gold_publish(batch_id)
            self.audit.flush()
