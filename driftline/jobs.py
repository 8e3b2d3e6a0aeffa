"""Runnable jobs over a folder of feed tables.

Each job takes a session and the folder holding the feed tables
(``app_events.parquet``, ``users_workspaces.parquet``, ...) and returns a
DataFrame.  Jobs that only read are lazy plans; jobs that write tables do so
under a fresh folder inside the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline import contracts as C
from driftline.functions import (
    event_time,
    fingerprint,
    mask_email,
    normalize_lower,
    normalize_plan_tier,
    normalize_text,
    pseudonymize_name,
    summarize,
)
from driftline.operators import checks, cleanse, engagement, enrich, journeys, metrics, profiles, resolution, revenue, validate
from driftline.operators.dedupe import latest_per_key
from driftline.plans import silver as S
from driftline.session import use_utc, written_once
from driftline.sources.feeds import read_feed


def _feed(spark: SparkSession, root: str, entity: str) -> DataFrame:
    use_utc(spark)
    return read_feed(spark, root, entity)


def _bronze_like(spark: SparkSession, root: str, entity: str) -> DataFrame:
    return S.stamp_drop(_feed(spark, root, entity), C.contract(entity))


def silver_table(spark: SparkSession, root: str, entity: str, stamp: bool = True) -> DataFrame:
    silver, _ = S.build_silver(_bronze_like(spark, root, entity), entity, stamp=stamp)
    return silver


def silver_input(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Silver rows as an input to other jobs (without the build's time stamp)."""
    return silver_table(spark, root, entity, stamp=False)


def quarantine_table(spark: SparkSession, root: str, entity: str) -> DataFrame:
    _, quarantine = S.build_silver(_bronze_like(spark, root, entity), entity)
    return quarantine


# ---- text and privacy transforms over raw rows ---------------------------------------

def normalize_text_job(spark, root):
    """Ticket text and comment with whitespace runs collapsed and stripped (NULL as ''), per raw row."""
    f = _feed(spark, root, "support_feedback")
    return f.select("ticket_id", "batch_id", normalize_text("feedback_text").alias("feedback_text_clean"),
                    normalize_text("user_comment").alias("user_comment_clean"))


def normalize_plan_tier_job(spark, root):
    """Each raw subscription's plan tier stripped, lowercased and with 'pro' mapped to 'professional'."""
    f = _feed(spark, root, "subscriptions")
    return f.select("subscription_id", "batch_id", "plan_tier",
                    normalize_plan_tier("plan_tier").alias("plan_tier_normalized"))


def mask_email_job(spark, root):
    """Each raw user's email masked to its first character, '***@' and the domain."""
    f = _feed(spark, root, "users_workspaces")
    return f.select("user_id", "batch_id", mask_email("email").alias("email_masked"))


def pseudonymize_name_job(spark, root):
    """Each raw user's name replaced by a pseudonym derived from the user id."""
    f = _feed(spark, root, "users_workspaces")
    return f.select("user_id", "batch_id", pseudonymize_name("user_id").alias("full_name_pseudonym"))


def text_fingerprint_job(spark, root):
    """The 64-bit SHA-256 prefix of each raw ticket text, as delivered."""
    f = _feed(spark, root, "support_feedback")
    return f.select("ticket_id", "batch_id", fingerprint("feedback_text").alias("fingerprint"))


def sanitize_users_job(spark, root):
    """Raw user rows with email masked, name pseudonymised and channel normalised."""
    f = _feed(spark, root, "users_workspaces")
    return cleanse.sanitize_users(f).select(*C.USERS_WORKSPACES.schema.names, "batch_id")


def normalize_subscriptions_job(spark, root):
    """Raw subscription rows with plan tier and status spellings normalised."""
    f = _feed(spark, root, "subscriptions")
    return cleanse.normalize_subscriptions(f).select(*C.SUBSCRIPTIONS.schema.names, "batch_id")


def normalize_feedback_job(spark, root):
    """Raw ticket rows with normalised text and comment and the cleaned text's fingerprint."""
    f = _feed(spark, root, "support_feedback")
    return cleanse.normalize_feedback(f).select(*C.SUPPORT_FEEDBACK.schema.names, "batch_id", "feedback_hash")


def classify_feedback_job(spark, root):
    """Topic, sentiment, severity and confidence of every raw ticket by the keyword rules."""
    f = _feed(spark, root, "support_feedback")
    return enrich.classify_feedback(f).select("ticket_id", "batch_id", "topic", "sentiment",
                                              "severity_hint", "confidence")


def summarize_feedback_job(spark, root):
    """The 96-character summary of every raw ticket text."""
    f = _feed(spark, root, "support_feedback")
    return f.select("ticket_id", "batch_id", summarize("feedback_text").alias("summary"))


# ---- validation, dedupe and typing of raw rows ----------------------------------------

def required_check_job(spark, root):
    """Every raw event with the list of its blank required columns."""
    f = _feed(spark, root, "app_events")
    return validate.required_check(f.drop("landed_at"), C.APP_EVENTS)


def enum_check_job(spark, root):
    """Every raw event with its event name and asset type values outside their sets."""
    f = _feed(spark, root, "app_events")
    return validate.enum_check(f.select("event_id", "event_name", "asset_type", "batch_id"), C.APP_EVENTS)


def contract_split_job(spark, root):
    """Every raw event marked valid or invalid by the required and enum checks, with its errors."""
    return validate.contract_split(_feed(spark, root, "app_events"), C.APP_EVENTS)


def event_time_buckets_job(spark, root):
    """Every raw event time parsed to a UTC instant with its day and month (blank: the epoch)."""
    f = _feed(spark, root, "app_events")
    t = event_time("event_ts")
    return f.select("event_id", "event_ts", "batch_id", t.alias("event_time")).select(
        "*", F.to_date("event_time").alias("event_date"),
        F.date_format(F.to_date("event_time"), "yyyy-MM").alias("event_month"))


def _raw_latest(spark, root, order):
    f = _feed(spark, root, "app_events")
    return latest_per_key(f, ["event_id"], order, C.APP_EVENTS.schema.names)


def latest_per_key_job(spark, root):
    """The most recently loaded raw version of each event key, without validation."""
    return _raw_latest(spark, root, ["landed_at", "batch_id"])


def latest_per_key_by_batch_job(spark, root):
    """The raw version of each event key from the greatest drop id, without validation."""
    return _raw_latest(spark, root, ["batch_id", "landed_at"])


def contract_projection_job(spark, root):
    """Raw subscriptions projected on their contract types; failed casts become NULL."""
    f = _feed(spark, root, "subscriptions")
    return cleanse.project_contract(f, C.SUBSCRIPTIONS, ["batch_id", "landed_at"])


def ingestion_metadata_job(spark, root):
    """Raw experiment rows stamped with drop id, source file name and load time."""
    return S.stamp_drop(_feed(spark, root, "experiments"), C.EXPERIMENTS)


def duplicate_keys_job(spark, root):
    """Event ids delivered more than once, with row and drop counts."""
    return checks.duplicate_keys(_feed(spark, root, "app_events"), ["event_id"], batch_col="batch_id")


def null_profile_job(spark, root):
    """Blank values per ticket column over all raw rows."""
    return checks.null_profile(_feed(spark, root, "support_feedback"), C.SUPPORT_FEEDBACK.schema.names)


def enum_conformance_job(spark, root):
    """Raw subscription rows whose exact plan tier or status is outside its set."""
    return checks.enum_conformance(_feed(spark, root, "subscriptions"), C.SUBSCRIPTIONS.enums.items())


def bronze_batch_inventory_job(spark, root):
    """Rows, distinct keys and blank keys per feed and drop, with the drop's landing time."""
    out = None
    for entity in C.ENTITIES:
        inv = profiles.batch_inventory(_feed(spark, root, entity), C.contract(entity))
        out = inv if out is None else out.unionByName(inv)
    return out


def late_event_profile_job(spark, root):
    """Per drop: parsable event rows, rows over a day late and the greatest lateness."""
    return profiles.late_event_profile(_feed(spark, root, "app_events"))


# ---- silver and quarantine ----------------------------------------------------------

def _silver_written(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The silver table of one feed, written with its quarantine and an audit row, and read back."""
    p, _ = _pipeline(spark, root, f"silver_{entity}")
    bronze = _bronze_like(spark, root, entity)
    with p.audit.step(f"silver_{entity}", REPORT_BATCH) as record:
        as_of = bronze.agg(F.max(S.LOADED)).first()[0]
        record.output_count, quarantined, record.input_count = p.rebuild(entity, bronze, None, as_of)
        record.message = f"{quarantined} rows quarantined"
    p.audit.flush()
    return p.silver(entity)


def silver_app_events_job(spark, root):
    """The current silver events: latest valid version of each event, typed."""
    return _silver_written(spark, root, "app_events")


def silver_users_workspaces_job(spark, root):
    """The current silver users: latest valid version, personal data masked."""
    return _silver_written(spark, root, "users_workspaces")


def silver_subscriptions_job(spark, root):
    """The current silver subscriptions: latest valid version, tier and status normalised, typed."""
    return _silver_written(spark, root, "subscriptions")


def silver_experiments_job(spark, root):
    """The current silver assignments: latest valid version per experiment and user."""
    return _silver_written(spark, root, "experiments")


def silver_support_feedback_job(spark, root):
    """The current silver tickets: latest valid version, text normalised and fingerprinted."""
    return _silver_written(spark, root, "support_feedback")


def _quarantined(entity: str) -> list:
    """What identifies a quarantined row: entity, record key, drop, landing time, joined errors."""
    return [F.lit(entity).alias("entity"), S.record_key(C.contract(entity)).alias("record_key"),
            F.col(S.BATCH).alias("batch_id"), F.col(S.LOADED).alias("landed_at"),
            F.col(validate.ERRORS).alias("validation_errors")]


def all_quarantine(spark, root) -> DataFrame:
    """Invalid rows of all five feeds: entity, record key, drop, landing time, joined errors."""
    return reduce(DataFrame.unionByName, [quarantine_table(spark, root, e).select(*_quarantined(e)) for e in C.ENTITIES])


#: Values that customers already send and the product now has.
WIDER_CONTRACTS = {"app_events": C.APP_EVENTS.allowing(event_name=("download_export",)),
                   "subscriptions": C.SUBSCRIPTIONS.allowing(plan_tier=("pro",))}


def quarantine_repair_replay_job(spark, root, changed=WIDER_CONTRACTS):
    """Every quarantined row validated again by the ``changed`` contracts: what still blocks it, if anything."""
    return reduce(DataFrame.unionByName, [
        validate.revalidate(quarantine_table(spark, root, e), changed.get(e, C.contract(e)))
        .select(*_quarantined(e), "remaining_errors", "passes_now") for e in C.ENTITIES])


def quarantine_rows_job(spark, root):
    """Every invalid raw row of the five feeds with its key, drop and joined errors, from the written quarantine."""
    from driftline.plans.pipeline import run_parallel

    p, _ = _pipeline(spark, root, "quarantine_rows")
    run_parallel([lambda e=e: p.write_quarantine(e, quarantine_table(spark, root, e), None) for e in C.ENTITIES])
    return reduce(DataFrame.unionByName, [p.quarantine(e).select(*_quarantined(e)) for e in C.ENTITIES])


def quarantine_masked_job(spark, root):
    """Invalid raw user rows with the contract's personal-data columns masked."""
    q = quarantine_table(spark, root, "users_workspaces")
    masked = cleanse.mask_pii(q, C.USERS_WORKSPACES)
    return masked.select(*C.USERS_WORKSPACES.schema.names, F.col(S.BATCH).alias("batch_id"),
                         validate.ERRORS)


def quarantine_error_breakdown_job(spark, root):
    """Quarantine errors per feed, drop and error code, with distinct offending values."""
    return profiles.quarantine_error_breakdown(all_quarantine(spark, root))


def quarantine_volume_job(spark, root):
    """Quarantined rows per feed over all drops, flagged WARN above zero."""
    return profiles.quarantine_volume(all_quarantine(spark, root))


# ---- metrics ------------------------------------------------------------------------

def published(table: str):
    """A job whose rows are written as ``table`` and read back; ``job.plan`` gives them without writing."""
    def wrap(plan):
        @wraps(plan)
        def job(spark, root):
            return written_once(plan(spark, root), table)

        job.plan = plan
        return job

    return wrap


def subscription_snapshot_job(spark, root):
    """Distinct paying workspaces and their summed recurring revenue, now."""
    return metrics.subscription_snapshot(silver_input(spark, root, "subscriptions"))


@published("gold_daily_product_metrics")
def daily_product_metrics_job(spark, root):
    """Per event day: active users, workspaces, publishes, with the current subscription snapshot."""
    return metrics.daily_product_metrics(silver_input(spark, root, "app_events"),
                                         silver_input(spark, root, "subscriptions"))


@published("gold_activation_funnel")
def activation_funnel_job(spark, root):
    """Per event day: workspaces reaching each activation stage, stages independent."""
    return metrics.activation_funnel(silver_input(spark, root, "app_events"))


@published("gold_feature_adoption")
def feature_adoption_job(spark, root):
    """Per event day and name: distinct users, workspaces and events."""
    return metrics.feature_adoption(silver_input(spark, root, "app_events"))


def approx_daily_active_job(spark, root):
    """Daily active users and workspaces by approximate distinct counting."""
    return metrics.approx_daily_active(silver_input(spark, root, "app_events"))


def approx_feature_adoption_job(spark, root):
    """Feature adoption with approximate distinct users and workspaces."""
    return metrics.approx_feature_adoption(silver_input(spark, root, "app_events"))


@published("gold_workspace_retention")
def workspace_retention_job(spark, root):
    """Cohort retention as published: each cell divided by itself."""
    return metrics.workspace_retention(silver_input(spark, root, "app_events"))


def workspace_retention_first_month_job(spark, root):
    """Cohort retention divided by the cohort's first-month size."""
    return metrics.workspace_retention(silver_input(spark, root, "app_events"), first_month_denominator=True)


@published("gold_experiment_readout")
def experiment_readout_job(spark, root):
    """Per experiment variant: assigned users and goal conversions in the same workspace."""
    return metrics.experiment_readout(silver_input(spark, root, "app_events"),
                                      silver_input(spark, root, "experiments"))


def experiment_readout_by_user_job(spark, root):
    """Experiment readout matching goal events on the user alone."""
    return metrics.experiment_readout(silver_input(spark, root, "app_events"),
                                      silver_input(spark, root, "experiments"), match_on=("user_id",))


def workspace_activation_path_job(spark, root):
    """When each new workspace reached the activation stages in order, and how long publishing took."""
    stages = silver_input(spark, root, "app_events").select("workspace_id", "event_name", "event_ts").where(
        F.col("event_name").isin(*[name for name, _ in journeys.ACTIVATION_PATH]))
    return journeys.activation_path(written_once(stages, "stage_events"))


def experiment_readout_windowed_job(spark, root, window_days=7):
    """Experiment readout counting only conversions within ``window_days`` after assignment."""
    goals = silver_input(spark, root, "app_events").select("user_id", "workspace_id", "event_name", "event_ts")
    return journeys.experiment_readout_windowed(goals, silver_input(spark, root, "experiments"), window_days)


def rolling_active_users_job(spark, root):
    """Weekly and monthly active users and workspaces for every day."""
    activity = silver_input(spark, root, "app_events").select(F.to_date("event_ts").alias("metric_date"), "user_id", "workspace_id")
    return engagement.rolling_active_users(written_once(activity.distinct(), "daily_activity"))


def user_sessions_job(spark, root, gap_minutes=30):
    """Each user's events grouped into working sessions."""
    return engagement.user_sessions(silver_input(spark, root, "app_events"), gap_minutes)


@published("silver_subscription_history")
def subscription_history_job(spark, root):
    """Every version of every subscription, with the times between which it was current."""
    return S.version_history(_bronze_like(spark, root, "subscriptions"), "subscriptions")


def _revenue(spark, root) -> tuple[DataFrame, DataFrame]:
    """(changes of each workspace's revenue from month end to month end, the months to report)."""
    from driftline.plans import history

    bronze = _bronze_like(spark, root, "subscriptions")
    versions = history.silver_versions(bronze, "subscriptions")
    return revenue.revenue_changes(versions, history.FROM, history.TO), revenue.landing_months(bronze, S.LOADED)


def mrr_movements_job(spark, root):
    """Monthly bridge of recurring revenue: opening, new, expansion, contraction, churned, closing."""
    return revenue.revenue_movements(*_revenue(spark, root))


def mrr_cohort_retention_job(spark, root):
    """Recurring revenue kept by each signup cohort, month by month."""
    return revenue.revenue_cohort_retention(*_revenue(spark, root), silver_input(spark, root, "users_workspaces"))


def mrr_by_plan_tier_job(spark, root):
    """Active subscriptions, workspaces and revenue per plan tier."""
    return metrics.mrr_by_plan_tier(silver_input(spark, root, "subscriptions"))


def workspace_activity_summary_job(spark, root):
    """One activity and revenue profile per active workspace."""
    return metrics.workspace_activity_summary(silver_input(spark, root, "app_events"),
                                              silver_input(spark, root, "subscriptions"))


# ---- enrichment over silver tickets ---------------------------------------------------

ENRICHED_COLUMNS = [
    "ticket_id", "created_at", "user_id", "workspace_id", "product_area", "priority", "resolution_status",
    "feedback_text", "user_comment", "feedback_hash",
]


def enriched_tickets(spark, root) -> DataFrame:
    """Current tickets with the keyword enrichment (not persisted)."""
    f = silver_input(spark, root, "support_feedback").select(*ENRICHED_COLUMNS)
    return enrich.mock_enrich(f)


@published("gold_support_topic_trends")
def support_topic_trends_job(spark, root):
    """Per ticket day and topic: tickets, negative tickets, mean confidence."""
    return enrich.support_topic_trends(enriched_tickets(spark, root))


def feedback_topic_by_area_job(spark, root):
    """Enriched tickets per product area, priority and topic."""
    return enrich.feedback_topic_by_area(enriched_tickets(spark, root))


def ticket_resolution_times_job(spark, root):
    """How long tickets take to be resolved, per product area and priority, with open and reopened ones."""
    states = S.states_per_load(_bronze_like(spark, root, "support_feedback"), "support_feedback")
    return resolution.resolution_times(written_once(resolution.ticket_outcomes(states, S.LOADED), "ticket_outcomes"))


def duplicate_feedback_texts_job(spark, root):
    """Ticket fingerprints shared by two or more current tickets."""
    return enrich.duplicate_feedback_texts(silver_input(spark, root, "support_feedback"))


# ---- checks over silver and gold ------------------------------------------------------

def primary_key_uniqueness_check_job(spark, root):
    """Check: the silver users table has no duplicate user id."""
    return checks.primary_key_uniqueness(silver_input(spark, root, "users_workspaces"), ["user_id"],
                                         "silver_users_workspaces")


def plan_tier_enum_check_job(spark, root):
    """Check: every silver subscription has one of the four plan tiers."""
    return checks.plan_tier_enum(silver_input(spark, root, "subscriptions"))


def invalid_event_name_check_job(spark, root):
    """Check: warn when any event row sits in quarantine."""
    return checks.invalid_event_name(quarantine_table(spark, root, "app_events"))


def publish_reconciliation_check_job(spark, root):
    """Check: silver publish events equal the gold daily publish total."""
    events = silver_input(spark, root, "app_events")
    return checks.publish_reconciliation(events, daily_product_metrics_job.plan(spark, root))


def null_summary_fields_check_job(spark, root):
    """Check: every enriched ticket has a summary, topic and sentiment."""
    return checks.null_summary_fields(enriched_tickets(spark, root))


def metric_reconciliation_job(spark, root):
    """Feature adoption's event total reconciled with the silver event rows."""
    events = silver_input(spark, root, "app_events")
    return checks.metric_reconciliation(metrics.feature_adoption(events), "event_count", events)


def silver_pii_leak_check_job(spark, root):
    """Check: no raw email or name remains in the silver users table."""
    return checks.pii_leak_check(silver_input(spark, root, "users_workspaces"))


# ---- jobs that write tables -----------------------------------------------------------
# Each run gets a fresh warehouse folder under the shared checkpoint root.

REPORT_BATCH = "2026-04-04"


def _pipeline(spark: SparkSession, root: str, job: str):
    from driftline.plans.pipeline import Pipeline
    from driftline.session import new_run_dir
    from driftline.sources.feeds import drop_list

    p = Pipeline(spark, new_run_dir(spark, job), root)
    drops = p.know_drops(drop_list(spark, root))
    return p, drops


def _loaded(spark, root, job):
    """A warehouse with every drop landed in bronze and silver rebuilt from it."""
    from driftline.plans.audit import ensure_ops_tables

    p, drops = _pipeline(spark, root, job)
    ensure_ops_tables(p.store)
    p.ingest_all()
    return p, drops


def bronze_ingest_job(spark, root):
    """Bronze app_events after landing every drop of every feed."""
    p, _ = _loaded(spark, root, "bronze_ingest")
    return p.bronze("app_events")


def silver_build_job(spark, root):
    """Per feed: input, silver and quarantined rows after rebuilding silver from all bronze."""
    p, _ = _loaded(spark, root, "silver_build")
    counts = p.silver_build(REPORT_BATCH)
    p.audit.flush()
    return spark.createDataFrame(
        counts, "entity string, input_rows bigint, silver_rows bigint, quarantined_rows bigint")


def step_audit_job(spark, root):
    """The audit rows a full silver build appends."""
    p, _ = _loaded(spark, root, "step_audit")
    p.silver_build(REPORT_BATCH)
    p.audit.flush()
    return p.audit.read().filter(F.col("step_name").startswith("silver_") & (F.col("batch_id") == REPORT_BATCH))


def gold_publish_job(spark, root):
    """Row counts of the six gold tables written from all of silver."""
    p, _ = _loaded(spark, root, "gold_publish")
    p.silver_build(REPORT_BATCH)
    written = p.gold_publish(REPORT_BATCH)
    p.audit.flush()
    return spark.createDataFrame(written, "table_name string, row_count bigint")


def gold_publish_upsert_job(spark, root):
    """The six gold tables upserted as of every month's end: rows inserted, replaced, restated and left alone."""
    from driftline.plans.audit import ensure_ops_tables
    from driftline.plans.publishing import publish_by_month

    p, _ = _pipeline(spark, root, "gold_publish_upsert")
    ensure_ops_tables(p.store)
    landed = reduce(DataFrame.union, [_feed(spark, root, e).select(F.to_date(F.trunc("landed_at", "month"))) for e in C.ENTITIES])
    months = sorted(row[0] for row in landed.distinct().collect())  # calendar months
    return publish_by_month(p.store, p.audit, {e: _bronze_like(spark, root, e) for e in C.ENTITIES}, months)


def former_customer_erasure_job(spark, root):
    """Bronze users after the personal data of former customers' users is erased from every layer."""
    from driftline.plans.erasure import ENTITY, erase_former_customers

    p, _ = _loaded(spark, root, "former_customer_erasure")
    p.silver_build(REPORT_BATCH)
    erase_former_customers(p, REPORT_BATCH)
    p.audit.flush()
    return p.bronze(ENTITY).drop(S.SOURCE_FILE)


def enrich_feedback_job(spark, root):
    """The enriched ticket table after enriching every current ticket."""
    p, _ = _loaded(spark, root, "enrich_feedback")
    p.silver_build(REPORT_BATCH)
    p.enrich_feedback(REPORT_BATCH)
    p.audit.flush()
    from driftline.plans.pipeline import ENRICHED_TABLE

    return p.store.read(ENRICHED_TABLE)


def provider_enrich_job(spark, root):
    """The five fields through the Python provider path (keyword provider), written once, read back."""
    p, _ = _pipeline(spark, root, "provider_enrich")
    tickets = silver_input(spark, root, "support_feedback")
    p.store.replace("work/provider_results", enrich.provider_enrich(tickets, enrich.KeywordProvider()))
    return p.store.read("work/provider_results")


def _full_run(spark, root, job):
    p, drops = _loaded(spark, root, job)
    p.silver_build(REPORT_BATCH)
    p.gold_publish(REPORT_BATCH)
    p.enrich_feedback(REPORT_BATCH)
    return p


def quality_report_job(spark, root):
    """The five quality results appended for the report batch."""
    p = _full_run(spark, root, "quality_report")
    out = p.quality_report(REPORT_BATCH)
    p.audit.flush()
    return out


def run_summary_job(spark, root):
    """Row counts of the six gold tables appended to the run summary."""
    p = _full_run(spark, root, "run_summary")
    out = p.run_summary(REPORT_BATCH)
    p.audit.flush()
    return out


def late_arrival_replay_job(spark, root):
    """Drops processed one at a time in landing order; the final gold daily metrics."""
    from driftline.plans.pipeline import gold_name

    p, drops = _pipeline(spark, root, "late_arrival_replay")
    p.replay(drops)
    return p.store.read(gold_name("gold_daily_product_metrics"))


def end_to_end_batch_run_job(spark, root):
    """The seven-task batch job per drop in landing order; the last run's summary rows."""
    p, drops = _pipeline(spark, root, "end_to_end_batch_run")
    out = None
    for batch_id in drops:
        out = p.run_batch(batch_id)
    return out


def batch_rerun_restart_job(spark, root, stop_drop_index: int | None = None, stop_after: str = "gold"):
    """Every drop's batch job, with one drop's run stopped after ``stop_after`` and restarted
    from its first task by a fresh process state; the final gold daily metrics."""
    from driftline.plans.pipeline import Pipeline, gold_name

    p, drops = _pipeline(spark, root, "batch_rerun_restart")
    stop_at = len(drops) // 2 if stop_drop_index is None else stop_drop_index
    for i, batch_id in enumerate(drops):
        if i == stop_at:
            p.run_batch(batch_id, stop_after=stop_after)
            landed = dict(p.landed)
            p = Pipeline(spark, p.store.root, root)  # a restarted process knows only the tables
            p.landed = landed
        p.run_batch(batch_id)
    return p.store.read(gold_name("gold_daily_product_metrics"))


def gold_after_each_drop_job(spark, root):
    """Daily product metrics as they stood after each landing time, in one plan."""
    from driftline.plans.history import daily_metrics_history

    return daily_metrics_history(_bronze_like(spark, root, "app_events"), _bronze_like(spark, root, "subscriptions"))


def gold_incremental_upsert_job(spark, root):
    """Feature adoption upserted on its grain after every drop; groups emptied later keep stale values."""
    from driftline.plans.history import incremental_feature_adoption

    p, _ = _pipeline(spark, root, "gold_incremental_upsert")
    return incremental_feature_adoption(p.store, _bronze_like(spark, root, "app_events"))


def incremental_enrichment_job(spark, root):
    """Enrichment after each drop that classifies only new or changed tickets; the final table."""
    from driftline.plans.history import incremental_enrichment

    p, _ = _pipeline(spark, root, "incremental_enrichment")
    table, _ = incremental_enrichment(p.store, _bronze_like(spark, root, "support_feedback"))
    return table.drop("_enriched_at")
