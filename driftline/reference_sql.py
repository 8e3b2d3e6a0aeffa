"""Reference SQL (DuckDB dialect) stating what the read-only jobs return.

Each constant is an independent statement of one job's result over views named
after the feed tables; tests run it in DuckDB and compare with the Spark job.
Shared pieces (whitespace class, blank test, strict parsers, silver builds)
are spelled once below and composed into the statements.
"""

from __future__ import annotations

from dataclasses import replace

from driftline.contracts import FEEDS, FeedContract

WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
TS_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?"


def blank(c: str) -> str:
    return f"({c} IS NULL OR regexp_full_match({c}, '{WS}*'))"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def norm(c: str) -> str:
    return f"regexp_replace(regexp_replace(coalesce({c}, ''), '{WS}+', ' ', 'g'), '^ | $', '', 'g')"


def ts(c: str) -> str:
    s = strip(c)
    iso = f"replace({s}, ' ', 'T') || CASE WHEN regexp_matches({s}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN '' ELSE 'Z' END"
    return f"(CASE WHEN regexp_full_match({s}, '{TS_SHAPE}') THEN timezone('UTC', try_cast({iso} AS TIMESTAMPTZ)) END)"


def event_time(c: str) -> str:
    return f"(CASE WHEN {blank(c)} THEN TIMESTAMP '1970-01-01 00:00:00' ELSE {ts(c)} END)"


def long_(c: str) -> str:
    s = strip(c)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN try_cast({s} AS BIGINT) END)"


def date_(c: str) -> str:
    s = strip(c)
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({s} AS DATE) END)"


def bool_(c: str) -> str:
    s = strip(c)
    return f"(CASE WHEN {s} = 'true' THEN TRUE WHEN {s} = 'false' THEN FALSE END)"


PARSE = {"bigint": long_, "date": date_, "timestamp": ts, "boolean": bool_}


def mask(c: str) -> str:
    local = f"split_part({c}, '@', 1)"
    return (f"(CASE WHEN {c} IS NULL OR strpos({c}, '@') = 0 THEN '' ELSE "
            f"(CASE WHEN length({local}) > 0 THEN substr({local}, 1, 1) ELSE 'u' END) || '***@' || "
            f"substr({c}, length({local}) + 2) END)")


def pseudo(uid: str) -> str:
    return f"(CASE WHEN {uid} IS NULL OR {uid} = '' THEN 'anonymous_user' ELSE 'user_' || lower({uid}) END)"


def fp(c: str) -> str:
    return f"substr(sha256(coalesce({c}, '')), 1, 16)"


def tier(c: str) -> str:
    t = f"lower({strip(f'coalesce({c}, {chr(39)}{chr(39)})')})"
    return f"(CASE WHEN {t} = 'pro' THEN 'professional' ELSE {t} END)"


def summary(c: str) -> str:
    n = norm(c)
    return f"(CASE WHEN length({n}) > 96 THEN substr({n}, 1, 93) || '...' ELSE {n} END)"


def half_up(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) > 0 THEN ((20000 * ({n}) + ({d})) // (2 * ({d}))) / 10000.0 END)"


def _q(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def required_codes(f: FeedContract) -> list[str]:
    return [f"CASE WHEN {blank(c)} THEN 'missing_required:{c}' END" for c in f.required]


def enum_codes(f: FeedContract) -> list[str]:
    out = []
    for c, allowed in f.enums.items():
        v = strip(f"coalesce({c}, '')")
        out.append(f"CASE WHEN {v} <> '' AND {v} NOT IN ({', '.join(map(_q, allowed))}) "
                   f"THEN 'invalid_enum:{c}=' || {v} END")
    return out


def type_codes(f: FeedContract) -> list[str]:
    return [f"CASE WHEN NOT {blank(c)} AND {PARSE[f.type_of(c)](c)} IS NULL THEN 'invalid_type:{c}' END"
            for c in f.type_checked]


def codes_list(codes: list[str]) -> str:
    if not codes:
        return "[]::VARCHAR[]"
    return f"list_filter([{', '.join(codes)}], lambda x: x IS NOT NULL)"


def checked(f: FeedContract, types: bool = True) -> str:
    codes = required_codes(f) + enum_codes(f) + (type_codes(f) if types else [])
    return f"SELECT *, {codes_list(codes)} AS _errs FROM {f.entity}"


def _order(f: FeedContract, first: tuple[str, str] = ("landed_at", "batch_id")) -> str:
    return ", ".join([f"{first[0]} DESC", f"{first[1]} DESC"] + [f"{c} DESC NULLS LAST" for c in f.schema.names])


def latest(source: str, f: FeedContract, first: tuple[str, str] = ("landed_at", "batch_id")) -> str:
    keys = ", ".join(f.primary_key)
    return (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {_order(f, first)}) AS _rn "
            f"FROM {source}) WHERE _rn = 1")


def _cleansed(f: FeedContract, c: str) -> str:
    e = f.entity
    if e == "users_workspaces":
        if c == "email":
            return mask("email")
        if c == "full_name":
            return pseudo("user_id")
        if c == "acquisition_channel":
            return f"lower({norm(c)})"
    if e == "subscriptions":
        if c == "plan_tier":
            return tier(c)
        if c == "status":
            return f"lower({norm(c)})"
    if e == "support_feedback" and c in ("feedback_text", "user_comment"):
        return norm(c)
    t = f.type_of(c)
    return PARSE[t](c) if t in PARSE else c


def silver(entity: str) -> str:
    """The silver build of one feed as a SELECT."""
    f = FEEDS[entity]
    cols = [f"{_cleansed(f, c)} AS {c}" for c in f.schema.names]
    if entity == "support_feedback":
        cols.append(f"{fp(norm('feedback_text'))} AS feedback_hash")
    valid = f"(SELECT * FROM ({checked(f)}) WHERE len(_errs) = 0)"
    return (f"SELECT {', '.join(cols)}, batch_id AS _batch_id, timezone('UTC', landed_at) AS _loaded_at, "
            f"(SELECT timezone('UTC', max(landed_at)) FROM {entity}) AS _silver_updated_at "
            f"FROM ({latest(valid, f)})")


def with_silver(*entities: str) -> str:
    return "WITH " + ", ".join(f"silver_{e} AS ({silver(e)})" for e in entities) + " "


def quarantine_replayed(**allowed: str) -> str:
    """Quarantined rows and their errors once the given enumeration columns also allow one more value."""
    parts = []
    for e, f in FEEDS.items():
        wider = replace(f, enums={c: (*v, allowed[c]) if c in allowed else v for c, v in f.enums.items()})
        key = " || '|' || ".join(f"coalesce({k}, '')" for k in f.primary_key) if len(f.primary_key) > 1 else f.primary_key[0]
        now = codes_list(required_codes(wider) + enum_codes(wider) + type_codes(wider))
        parts.append(f"SELECT '{e}' AS entity, {key} AS record_key, batch_id, timezone('UTC', landed_at) AS landed_at, "
                     f"array_to_string(_errs, ';') AS validation_errors, array_to_string({now}, ';') AS remaining_errors, "
                     f"len({now}) = 0 AS passes_now FROM ({checked(f)}) WHERE len(_errs) > 0")
    return " UNION ALL ".join(parts)


def quarantine_all() -> str:
    parts = []
    for e, f in FEEDS.items():
        key = f.primary_key[0] if len(f.primary_key) == 1 else \
            " || '|' || ".join(f"coalesce({k}, '')" for k in f.primary_key)
        parts.append(f"SELECT '{e}' AS entity, {key} AS record_key, batch_id, timezone('UTC', landed_at) AS landed_at, "
                     f"array_to_string(_errs, ';') AS validation_errors FROM ({checked(f)}) WHERE len(_errs) > 0")
    return " UNION ALL ".join(parts)


EV, US, SU, EX, SF = (FEEDS[e] for e in ("app_events", "users_workspaces", "subscriptions", "experiments",
                                          "support_feedback"))
DAY = "CAST(event_ts AS DATE)"

NORMALIZE_TEXT_SQL = (f"SELECT ticket_id, batch_id, {norm('feedback_text')} AS feedback_text_clean, "
                      f"{norm('user_comment')} AS user_comment_clean FROM support_feedback")
NORMALIZE_PLAN_TIER_SQL = (f"SELECT subscription_id, batch_id, plan_tier, {tier('plan_tier')} AS plan_tier_normalized "
                           f"FROM subscriptions")
MASK_EMAIL_SQL = f"SELECT user_id, batch_id, {mask('email')} AS email_masked FROM users_workspaces"
PSEUDONYMIZE_NAME_SQL = f"SELECT user_id, batch_id, {pseudo('user_id')} AS full_name_pseudonym FROM users_workspaces"
TEXT_FINGERPRINT_SQL = f"SELECT ticket_id, batch_id, {fp('feedback_text')} AS fingerprint FROM support_feedback"
SANITIZE_USERS_SQL = (f"SELECT user_id, {mask('email')} AS email, {pseudo('user_id')} AS full_name, workspace_id, "
                      f"workspace_name, role, region, lower({norm('acquisition_channel')}) AS acquisition_channel, "
                      f"signup_date, is_enterprise, batch_id FROM users_workspaces")
NORMALIZE_SUBSCRIPTIONS_SQL = (f"SELECT subscription_id, workspace_id, {tier('plan_tier')} AS plan_tier, "
                               f"lower({norm('status')}) AS status, seats, start_date, renewal_date, "
                               f"monthly_recurring_revenue, batch_id FROM subscriptions")
NORMALIZE_FEEDBACK_SQL = (f"SELECT ticket_id, created_at, user_id, workspace_id, product_area, priority, "
                          f"resolution_status, {norm('feedback_text')} AS feedback_text, "
                          f"{norm('user_comment')} AS user_comment, batch_id, {fp(norm('feedback_text'))} AS feedback_hash "
                          f"FROM support_feedback")
SUMMARIZE_FEEDBACK_SQL = f"SELECT ticket_id, batch_id, {summary('feedback_text')} AS summary FROM support_feedback"


def _classify_sql(text: str, priority: str) -> str:
    from driftline.operators.enrich import FALLBACK, RULES

    t = f"lower({norm(text)})"

    def hit(words):
        return " OR ".join(f"contains({t}, {_q(w)})" for w in words)

    def case(field):
        arms = []
        for r in RULES:
            val = getattr(r, field)
            if field == "sentiment" and r.positive_if:
                val_sql = f"CASE WHEN {hit(r.positive_if)} THEN 'positive' ELSE {_q(val)} END"
            elif field == "confidence":
                val_sql = f"CAST({val} AS DOUBLE)"
            else:
                val_sql = _q(val)
            arms.append(f"WHEN {hit(r.keywords)} THEN {val_sql}")
        fb = getattr(FALLBACK, field)
        fb_sql = f"CAST({fb} AS DOUBLE)" if field == "confidence" else _q(fb)
        return f"CASE {' '.join(arms)} ELSE {fb_sql} END"

    sev = case("severity_hint")
    low = f"lower(coalesce({priority}, 'medium')) = 'low'"
    return (f"{case('topic')} AS topic, {case('sentiment')} AS sentiment, "
            f"CASE WHEN {low} AND ({sev}) = 'high' THEN 'medium' ELSE {sev} END AS severity_hint, "
            f"{case('confidence')} AS confidence")


CLASSIFY_FEEDBACK_SQL = (f"SELECT ticket_id, batch_id, {_classify_sql('feedback_text', 'priority')} "
                         f"FROM support_feedback")

REQUIRED_CHECK_SQL = (f"SELECT {', '.join(EV.schema.names)}, batch_id, {codes_list(required_codes(EV))} "
                      f"AS missing_required FROM app_events")
ENUM_CHECK_SQL = (f"SELECT event_id, event_name, asset_type, batch_id, {codes_list(enum_codes(EV))} AS enum_errors "
                  f"FROM app_events")
CONTRACT_SPLIT_SQL = (f"SELECT {', '.join(EV.schema.names)}, batch_id, timezone('UTC', landed_at) AS landed_at, "
                      f"len(_errs) = 0 AS is_valid, array_to_string(_errs, ';') AS validation_errors "
                      f"FROM ({checked(EV, types=False)})")
EVENT_TIME_BUCKETS_SQL = (f"SELECT event_id, event_ts, batch_id, event_time, CAST(event_time AS DATE) AS event_date, "
                          f"strftime(CAST(event_time AS DATE), '%Y-%m') AS event_month FROM "
                          f"(SELECT *, {event_time('event_ts')} AS event_time FROM app_events)")
_RAW_COLS = ", ".join(EV.schema.names)
LATEST_PER_KEY_SQL = (f"SELECT {_RAW_COLS}, batch_id, timezone('UTC', landed_at) AS landed_at "
                      f"FROM ({latest('app_events', EV)})")
LATEST_PER_KEY_BY_BATCH_SQL = (f"SELECT {_RAW_COLS}, batch_id, timezone('UTC', landed_at) AS landed_at "
                               f"FROM ({latest('app_events', EV, ('batch_id', 'landed_at'))})")
CONTRACT_PROJECTION_SQL = (f"SELECT subscription_id, workspace_id, plan_tier, status, {long_('seats')} AS seats, "
                           f"{date_('start_date')} AS start_date, {date_('renewal_date')} AS renewal_date, "
                           f"{long_('monthly_recurring_revenue')} AS monthly_recurring_revenue, batch_id, "
                           f"timezone('UTC', landed_at) AS landed_at FROM subscriptions")
INGESTION_METADATA_SQL = (f"SELECT {', '.join(EX.schema.names)}, batch_id AS _batch_id, "
                          f"'experiments.csv' AS _source_file, timezone('UTC', landed_at) AS _loaded_at FROM experiments")
DUPLICATE_KEYS_SQL = ("SELECT event_id, CAST(count(*) AS BIGINT) AS row_count, "
                      "CAST(count(DISTINCT batch_id) AS BIGINT) AS drop_count FROM app_events GROUP BY event_id "
                      "HAVING count(*) > 1")
NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({blank(c)}) AS BIGINT) AS blank_count, "
    f"CAST(count(*) AS BIGINT) AS row_count FROM support_feedback" for c in SF.schema.names)
ENUM_CONFORMANCE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL OR {c} NOT IN ({', '.join(map(_q, vals))})) AS BIGINT) "
    f"AS violating_rows, CAST(count(*) AS BIGINT) AS row_count FROM subscriptions" for c, vals in SU.enums.items())


def _inventory(f: FeedContract) -> str:
    anyb = " OR ".join(blank(k) for k in f.primary_key)
    if len(f.primary_key) == 1:
        distinct = f"count(DISTINCT CASE WHEN NOT ({anyb}) THEN {f.primary_key[0]} END)"
    else:
        distinct = f"count(DISTINCT CASE WHEN NOT ({anyb}) THEN [{', '.join(f.primary_key)}] END)"
    return (f"SELECT '{f.entity}' AS entity, batch_id, timezone('UTC', max(landed_at)) AS landed_at, "
            f"CAST(count(*) AS BIGINT) AS row_count, CAST({distinct} AS BIGINT) AS distinct_keys, "
            f"CAST(count_if({anyb}) AS BIGINT) AS blank_keys FROM {f.entity} GROUP BY batch_id")


BRONZE_BATCH_INVENTORY_SQL = " UNION ALL ".join(_inventory(f) for f in FEEDS.values())
LATE_EVENT_PROFILE_SQL = (
    f"SELECT batch_id, timezone('UTC', max(landed_at)) AS landed_at, CAST(count(*) AS BIGINT) AS event_rows, "
    f"CAST(count_if(lateness > 1) AS BIGINT) AS late_rows, CAST(max(lateness) AS BIGINT) AS max_lateness_days "
    f"FROM (SELECT batch_id, landed_at, CAST(timezone('UTC', landed_at) AS DATE) - CAST(t AS DATE) AS lateness "
    f"FROM (SELECT *, {ts('event_ts')} AS t FROM app_events WHERE NOT {blank('event_ts')}) WHERE t IS NOT NULL) "
    f"GROUP BY batch_id")

SILVER_APP_EVENTS_SQL = silver("app_events")
SILVER_USERS_WORKSPACES_SQL = silver("users_workspaces")
SILVER_SUBSCRIPTIONS_SQL = silver("subscriptions")
SILVER_EXPERIMENTS_SQL = silver("experiments")
SILVER_SUPPORT_FEEDBACK_SQL = silver("support_feedback")

QUARANTINE_ROWS_SQL = quarantine_all()
QUARANTINE_REPAIR_REPLAY_SQL = quarantine_replayed(event_name="download_export", plan_tier="pro")
QUARANTINE_MASKED_SQL = (f"SELECT user_id, {mask('email')} AS email, {pseudo('user_id')} AS full_name, workspace_id, "
                         f"workspace_name, role, region, acquisition_channel, signup_date, is_enterprise, batch_id, "
                         f"array_to_string(_errs, ';') AS _validation_errors FROM ({checked(US)}) WHERE len(_errs) > 0")
QUARANTINE_ERROR_BREAKDOWN_SQL = (
    f"WITH q AS ({quarantine_all()}), codes AS (SELECT entity, batch_id, "
    f"unnest(list_distinct(string_split(validation_errors, ';'))) AS e FROM q) "
    f"SELECT entity, batch_id, split_part(e, '=', 1) AS error_code, CAST(count(*) AS BIGINT) AS error_rows, "
    f"CAST(count(DISTINCT CASE WHEN strpos(e, '=') > 0 THEN substr(e, strpos(e, '=') + 1) END) AS BIGINT) "
    f"AS distinct_values FROM codes GROUP BY ALL")
QUARANTINE_VOLUME_SQL = (
    f"WITH q AS ({quarantine_all()}), feeds AS (SELECT unnest([{', '.join(map(_q, FEEDS))}]) AS entity) "
    f"SELECT f.entity, CAST(count(q.entity) AS BIGINT) AS quarantined_rows, "
    f"CASE WHEN count(q.entity) > 0 THEN 'WARN' ELSE 'PASS' END AS status FROM feeds f "
    f"LEFT JOIN q ON q.entity = f.entity GROUP BY f.entity")

_SNAPSHOT = ("SELECT CAST(count(DISTINCT workspace_id) AS BIGINT) AS paid_workspaces, "
             "CAST(sum(monthly_recurring_revenue) AS BIGINT) AS monthly_recurring_revenue FROM silver_subscriptions "
             "WHERE status = 'active' AND monthly_recurring_revenue > 0")
SUBSCRIPTION_SNAPSHOT_SQL = with_silver("subscriptions") + _SNAPSHOT
_DAILY = (f"SELECT {DAY} AS metric_date, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users, "
          f"CAST(count(DISTINCT workspace_id) AS BIGINT) AS active_workspaces, "
          f"CAST(count_if(event_name = 'publish') AS BIGINT) AS publish_events FROM silver_app_events GROUP BY 1")
DAILY_PRODUCT_METRICS_SQL = with_silver("app_events", "subscriptions") + \
    f"SELECT d.*, s.* FROM ({_DAILY}) d CROSS JOIN ({_SNAPSHOT}) s"
ACTIVATION_FUNNEL_SQL = with_silver("app_events") + (
    f"SELECT {DAY} AS metric_date, "
    + ", ".join(f"CAST(count(DISTINCT CASE WHEN event_name = '{n}' THEN workspace_id END) AS BIGINT) AS {o}"
                for o, n in (("signup_workspaces", "signup"), ("created_project_workspaces", "create_project"),
                             ("uploaded_asset_workspaces", "upload_asset"),
                             ("generated_asset_workspaces", "generate_asset"), ("published_workspaces", "publish")))
    + " FROM silver_app_events GROUP BY 1")
FEATURE_ADOPTION_SQL = with_silver("app_events") + (
    f"SELECT {DAY} AS metric_date, event_name, CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users, "
    f"CAST(count(DISTINCT workspace_id) AS BIGINT) AS unique_workspaces, CAST(count(*) AS BIGINT) AS event_count "
    f"FROM silver_app_events GROUP BY 1, 2")
# A workspace's list of active months: its first entry is the cohort, and each entry is one cell of the grid.
_MONTHS = ("SELECT list_sort(list_distinct(list(strftime(event_ts, '%Y-%m')))) AS months "
           "FROM silver_app_events GROUP BY workspace_id")
_GRID = (f"SELECT months[1] AS cohort_month, unnest(months) AS activity_month FROM ({_MONTHS})")
_RETAINED = f"SELECT *, CAST(count(*) AS BIGINT) AS retained_workspaces FROM ({_GRID}) GROUP BY ALL"
WORKSPACE_RETENTION_SQL = with_silver("app_events") + (
    f"SELECT *, retained_workspaces AS cohort_size, 1.0::DOUBLE AS retention_rate FROM ({_RETAINED})")
_SIZED = (f"SELECT *, first_value(retained_workspaces) OVER (PARTITION BY cohort_month ORDER BY activity_month) "
          f"AS cohort_size FROM ({_RETAINED})")
WORKSPACE_RETENTION_FIRST_MONTH_SQL = with_silver("app_events") + (
    f"SELECT *, {half_up('retained_workspaces', 'cohort_size')} AS retention_rate FROM ({_SIZED})")


def _readout(match_ws: bool) -> str:
    cond = "e.user_id = x.user_id" + (" AND e.workspace_id = x.workspace_id" if match_ws else "")

    def goal(name):
        return (f"CASE WHEN EXISTS (SELECT 1 FROM silver_app_events e WHERE {cond} AND e.event_name = '{name}' "
                f"AND e.event_ts >= x.assigned_at) THEN 1 ELSE 0 END")

    return with_silver("app_events", "experiments") + (
        f"SELECT experiment_id, experiment_name, variant, CAST(count(*) AS BIGINT) AS assigned_users, "
        f"CAST(sum(g) AS BIGINT) AS generated_users, CAST(sum(p) AS BIGINT) AS published_users, "
        f"{half_up('sum(p)', 'count(*)')} AS publish_conversion_rate FROM "
        f"(SELECT x.*, {goal('generate_asset')} AS g, {goal('publish')} AS p FROM silver_experiments x) GROUP BY 1, 2, 3")


EXPERIMENT_READOUT_SQL = _readout(True)
EXPERIMENT_READOUT_BY_USER_SQL = _readout(False)
MRR_BY_PLAN_TIER_SQL = with_silver("subscriptions") + (
    "SELECT plan_tier, CAST(count(*) AS BIGINT) AS subscriptions, CAST(count(DISTINCT workspace_id) AS BIGINT) "
    "AS workspaces, CAST(sum(monthly_recurring_revenue) AS BIGINT) AS monthly_recurring_revenue, "
    "CAST(count(DISTINCT CASE WHEN monthly_recurring_revenue > 0 THEN workspace_id END) AS BIGINT) AS paid_workspaces "
    "FROM silver_subscriptions WHERE status = 'active' GROUP BY 1")
WORKSPACE_ACTIVITY_SUMMARY_SQL = with_silver("app_events", "subscriptions") + (
    f"SELECT a.*, CAST(coalesce(p.mrr, 0) AS BIGINT) AS monthly_recurring_revenue, p.mrr IS NOT NULL AS is_paid FROM "
    f"(SELECT workspace_id, min({DAY}) AS first_active_date, max({DAY}) AS last_active_date, "
    f"CAST(count(DISTINCT {DAY}) AS BIGINT) AS active_days, CAST(count(*) AS BIGINT) AS events, "
    f"CAST(count(DISTINCT user_id) AS BIGINT) AS active_users, "
    f"CAST(count_if(event_name = 'publish') AS BIGINT) AS publish_events FROM silver_app_events GROUP BY 1) a "
    f"LEFT JOIN (SELECT workspace_id, sum(monthly_recurring_revenue) AS mrr FROM silver_subscriptions "
    f"WHERE status = 'active' AND monthly_recurring_revenue > 0 GROUP BY 1) p USING (workspace_id)")

_ENRICHED = (f"enriched AS (SELECT ticket_id, created_at, user_id, workspace_id, product_area, priority, "
             f"resolution_status, feedback_text, user_comment, feedback_hash, "
             f"{_classify_sql('feedback_text', 'priority')}, {summary('feedback_text')} AS summary "
             f"FROM silver_support_feedback) ")
SUPPORT_TOPIC_TRENDS_SQL = with_silver("support_feedback") + ", " + _ENRICHED + (
    f"SELECT CAST(created_at AS DATE) AS feedback_date, CASE WHEN {blank('topic')} THEN 'unknown' ELSE topic END "
    f"AS topic, CAST(count(*) AS BIGINT) AS ticket_count, CAST(count_if(sentiment = 'negative') AS BIGINT) "
    f"AS negative_ticket_count, ((2 * sum(CAST(round(coalesce(confidence, 0) * 1000000) AS BIGINT)) + 100 * count(*)) "
    f"// (200 * count(*))) / 10000.0 AS avg_confidence FROM enriched GROUP BY 1, 2")
FEEDBACK_TOPIC_BY_AREA_SQL = with_silver("support_feedback") + ", " + _ENRICHED + (
    "SELECT product_area, priority, topic, CAST(count(*) AS BIGINT) AS ticket_count, "
    "CAST(count_if(sentiment = 'negative') AS BIGINT) AS negative_tickets, "
    "CAST(count_if(severity_hint = 'high') AS BIGINT) AS high_severity_tickets, "
    "CAST(count_if(resolution_status = 'open') AS BIGINT) AS open_tickets, "
    "CAST(count(DISTINCT workspace_id) AS BIGINT) AS workspaces FROM enriched GROUP BY 1, 2, 3")
DUPLICATE_FEEDBACK_TEXTS_SQL = with_silver("support_feedback") + (
    "SELECT feedback_hash, min(feedback_text) AS feedback_text, CAST(count(*) AS BIGINT) AS ticket_count, "
    "CAST(count(DISTINCT workspace_id) AS BIGINT) AS workspace_count, min(created_at) AS first_created_at, "
    "max(created_at) AS last_created_at FROM silver_support_feedback GROUP BY 1 HAVING count(*) >= 2")

SILVER_PII_LEAK_CHECK_SQL = with_silver("users_workspaces") + (
    "SELECT CAST(count(*) AS BIGINT) AS rows_checked, CAST(count_if(NOT (coalesce(email = '' OR "
    "regexp_matches(email, '^(?s:.)\\*\\*\\*@'), FALSE) AND coalesce(full_name = 'anonymous_user' OR "
    "full_name = 'user_' || lower(user_id), FALSE))) AS BIGINT) AS leaking_rows, "
    "CASE WHEN count_if(NOT (coalesce(email = '' OR regexp_matches(email, '^(?s:.)\\*\\*\\*@'), FALSE) AND "
    "coalesce(full_name = 'anonymous_user' OR full_name = 'user_' || lower(user_id), FALSE))) = 0 "
    "THEN 'PASS' ELSE 'FAIL' END AS status FROM silver_users_workspaces")
METRIC_RECONCILIATION_SQL = with_silver("app_events") + (
    "SELECT CAST(c AS BIGINT) AS component_total, CAST(e AS BIGINT) AS expected_total, CAST(0 AS BIGINT) AS tolerance, "
    "abs(c - e) <= 0 AS passed, 'silver=' || e || ',gold=' || c AS observed_value FROM "
    "(SELECT count(*) AS c FROM silver_app_events) CROSS JOIN (SELECT count(*) AS e FROM silver_app_events)")


def all_reference_sql() -> dict[str, str]:
    """Job name -> reference SQL, for every job this module states."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str) and not name.startswith("_"):
            out[name[: -len("_SQL")].lower()] = value
    return out


def _visible_latest(f: FeedContract, times: str) -> str:
    """Valid rows of a feed visible at each landing time L, latest per key and L."""
    keys = ", ".join(f.primary_key)
    return (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY L, {keys} ORDER BY {_order(f)}) AS _rn "
            f"FROM (SELECT t.L, v.* FROM (SELECT * FROM ({checked(f)}) WHERE len(_errs) = 0) v "
            f"JOIN {times} t ON v.landed_at <= t.L)) WHERE _rn = 1")


GOLD_AFTER_EACH_DROP_SQL = (
    "WITH times AS (SELECT DISTINCT landed_at AS L FROM (SELECT landed_at FROM app_events UNION ALL "
    "SELECT landed_at FROM subscriptions)), "
    f"ev AS ({_visible_latest(EV, 'times')}), su AS ({_visible_latest(SU, 'times')}), "
    f"daily AS (SELECT L, CAST({ts('event_ts')} AS DATE) AS metric_date, "
    "CAST(count(DISTINCT user_id) AS BIGINT) AS active_users, CAST(count(DISTINCT workspace_id) AS BIGINT) "
    "AS active_workspaces, CAST(count_if(event_name = 'publish') AS BIGINT) AS publish_events FROM ev GROUP BY 1, 2), "
    f"paid AS (SELECT L, workspace_id, {long_('monthly_recurring_revenue')} AS mrr FROM su "
    f"WHERE lower({norm('status')}) = 'active' AND {long_('monthly_recurring_revenue')} > 0), "
    "snap AS (SELECT t.L, CAST(count(DISTINCT p.workspace_id) AS BIGINT) AS paid_workspaces, "
    "CAST(sum(p.mrr) AS BIGINT) AS monthly_recurring_revenue FROM times t LEFT JOIN paid p ON p.L = t.L GROUP BY 1) "
    "SELECT timezone('UTC', d.L) AS as_of_landed_at, d.metric_date, d.active_users, d.active_workspaces, "
    "d.publish_events, s.paid_workspaces, s.monthly_recurring_revenue FROM daily d JOIN snap s USING (L)")

GOLD_INCREMENTAL_UPSERT_SQL = (
    "WITH times AS (SELECT DISTINCT landed_at AS L FROM app_events), "
    f"ev AS ({_visible_latest(EV, 'times')}), "
    f"fa AS (SELECT L, CAST({ts('event_ts')} AS DATE) AS metric_date, event_name, "
    "CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users, CAST(count(DISTINCT workspace_id) AS BIGINT) "
    "AS unique_workspaces, CAST(count(*) AS BIGINT) AS event_count FROM ev GROUP BY 1, 2, 3) "
    "SELECT metric_date, event_name, unique_users, unique_workspaces, event_count FROM "
    "(SELECT *, row_number() OVER (PARTITION BY metric_date, event_name ORDER BY L DESC) AS _rn FROM fa) "
    "WHERE _rn = 1")

_ENRICHED_TABLE = (f"SELECT ticket_id, created_at, user_id, workspace_id, product_area, priority, resolution_status, "
                   f"feedback_text, user_comment, feedback_hash, topic, summary, sentiment, confidence, severity_hint "
                   f"FROM enriched")
INCREMENTAL_ENRICHMENT_SQL = with_silver("support_feedback") + ", " + _ENRICHED + _ENRICHED_TABLE

BRONZE_INGEST_SQL = (
    "SELECT event_id, event_ts, user_id, workspace_id, event_name, project_id, asset_type, experiment_id, "
    "event_value, batch_id AS _batch_id, 'app_events.csv' AS _source_file, timezone('UTC', landed_at) AS _loaded_at "
    "FROM app_events")
LATE_ARRIVAL_REPLAY_SQL = DAILY_PRODUCT_METRICS_SQL
BATCH_RERUN_RESTART_SQL = DAILY_PRODUCT_METRICS_SQL


def _check(name: str, target: str, status: str, observed: str, details: str, source: str) -> str:
    return (f"SELECT '{name}' AS check_name, '{target}' AS target_name, {status} AS status, {observed} "
            f"AS observed_value, {_q(details)} AS details FROM ({source})")


PRIMARY_KEY_UNIQUENESS_CHECK_SQL = with_silver("users_workspaces") + _check(
    "primary_key_uniqueness", "silver_users_workspaces", "CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END",
    "CAST(n AS VARCHAR)", "key values occurring more than once on user_id",
    "SELECT count(*) AS n FROM (SELECT user_id FROM silver_users_workspaces GROUP BY 1 HAVING count(*) > 1)")
PLAN_TIER_ENUM_CHECK_SQL = with_silver("subscriptions") + _check(
    "plan_tier_enum", "silver_subscriptions", "CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END", "CAST(n AS VARCHAR)",
    "rows outside starter, professional, enterprise, trial",
    "SELECT count_if(plan_tier IS NULL OR plan_tier NOT IN ('starter', 'professional', 'enterprise', 'trial')) "
    "AS n FROM silver_subscriptions")
INVALID_EVENT_NAME_CHECK_SQL = _check(
    "invalid_event_name", "quarantine_app_events", "CASE WHEN n > 0 THEN 'WARN' ELSE 'PASS' END",
    "CAST(n AS VARCHAR)", "quarantined event rows, all drops and reasons",
    f"SELECT count(*) AS n FROM ({checked(EV)}) WHERE len(_errs) > 0")
PUBLISH_RECONCILIATION_CHECK_SQL = with_silver("app_events") + _check(
    "publish_metric_reconciliation", "gold_daily_product_metrics",
    "CASE WHEN abs(s - g) <= 0 THEN 'PASS' ELSE 'FAIL' END", "'silver=' || s || ',gold=' || g", "tolerance 0",
    "SELECT count_if(event_name = 'publish') AS s, count_if(event_name = 'publish') AS g FROM silver_app_events")
NULL_SUMMARY_FIELDS_CHECK_SQL = with_silver("support_feedback") + ", " + _ENRICHED + _check(
    "null_summary_fields", "silver_support_feedback_enriched",
    "CASE WHEN a = 0 AND b = 0 AND c = 0 THEN 'PASS' ELSE 'FAIL' END",
    "'summary=' || a || ',topic=' || b || ',sentiment=' || c", "rows whose value is NULL or only whitespace",
    f"SELECT count_if({blank('summary')}) AS a, count_if({blank('topic')}) AS b, "
    f"count_if({blank('sentiment')}) AS c FROM enriched")
PROVIDER_ENRICH_SQL = with_silver("support_feedback") + ", " + _ENRICHED + (
    "SELECT ticket_id, topic, summary, sentiment, confidence, severity_hint FROM enriched")


def _silver_counts(entity: str) -> str:
    f = FEEDS[entity]
    return (f"SELECT '{entity}' AS entity, CAST((SELECT count(*) FROM {entity}) AS BIGINT) AS input_rows, "
            f"CAST((SELECT count(*) FROM ({silver(entity)})) AS BIGINT) AS silver_rows, "
            f"CAST((SELECT count(*) FROM ({checked(f)}) WHERE len(_errs) > 0) AS BIGINT) AS quarantined_rows")


SILVER_BUILD_SQL = " UNION ALL ".join(_silver_counts(e) for e in FEEDS)
GOLD_PUBLISH_SQL = (
    f"SELECT 'gold_daily_product_metrics' AS table_name, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM ({DAILY_PRODUCT_METRICS_SQL}) UNION ALL "
    f"SELECT 'gold_activation_funnel', CAST(count(*) AS BIGINT) FROM ({ACTIVATION_FUNNEL_SQL}) UNION ALL "
    f"SELECT 'gold_feature_adoption', CAST(count(*) AS BIGINT) FROM ({FEATURE_ADOPTION_SQL}) UNION ALL "
    f"SELECT 'gold_workspace_retention', CAST(count(*) AS BIGINT) FROM ({WORKSPACE_RETENTION_SQL}) UNION ALL "
    f"SELECT 'gold_experiment_readout', CAST(count(*) AS BIGINT) FROM ({EXPERIMENT_READOUT_SQL}) UNION ALL "
    f"SELECT 'gold_support_topic_trends', CAST(count(*) AS BIGINT) FROM ({SUPPORT_TOPIC_TRENDS_SQL})")


def _next_stage(stage: str, name: str, column: str, after: str) -> str:
    return (f"{stage} AS (SELECT p.*, (SELECT min(e.event_ts) FROM silver_app_events e WHERE e.workspace_id = p.workspace_id "
            f"AND e.event_name = '{name}' AND e.event_ts >= p.{after}) AS {column} FROM ")


WORKSPACE_ACTIVATION_PATH_SQL = with_silver("app_events") + (
    ", s1 AS (SELECT workspace_id, min(event_ts) AS signup_at FROM silver_app_events WHERE event_name = 'signup' GROUP BY 1), "
    + _next_stage("s2", "create_project", "created_project_at", "signup_at") + "s1 p), "
    + _next_stage("s3", "upload_asset", "uploaded_asset_at", "created_project_at") + "s2 p), "
    + _next_stage("s4", "generate_asset", "generated_asset_at", "uploaded_asset_at") + "s3 p), "
    + _next_stage("s5", "publish", "published_at", "generated_asset_at") + "s4 p) "
    "SELECT *, CAST(1 + (created_project_at IS NOT NULL)::INT + (uploaded_asset_at IS NOT NULL)::INT + "
    "(generated_asset_at IS NOT NULL)::INT + (published_at IS NOT NULL)::INT AS BIGINT) AS stages_reached, "
    "CAST(floor((epoch_us(published_at) - epoch_us(signup_at)) / 1000000) AS BIGINT) AS seconds_to_publish FROM s5")


def _in_time(name: str) -> str:
    return (f"(SELECT count(*) > 0 FROM silver_app_events e WHERE e.user_id = x.user_id AND e.workspace_id = x.workspace_id "
            f"AND e.event_name = '{name}' AND e.event_ts BETWEEN x.assigned_at AND x.assigned_at + INTERVAL 168 HOUR)")


EXPERIMENT_READOUT_WINDOWED_SQL = with_silver("app_events", "experiments") + (
    f"SELECT experiment_id, experiment_name, variant, CAST(count(*) AS BIGINT) AS assigned_users, "
    f"CAST(count_if(g) AS BIGINT) AS generated_users, CAST(count_if(p) AS BIGINT) AS published_users, "
    f"{half_up('count_if(p)', 'count(*)')} AS publish_conversion_rate FROM (SELECT x.*, {_in_time('generate_asset')} AS g, "
    f"{_in_time('publish')} AS p FROM silver_experiments x) GROUP BY 1, 2, 3")

# Subscriptions as they stood at every month's end, and each workspace's paid revenue then.
_MONTH_ENDS = (
    "months AS (SELECT unnest(generate_series(date_trunc('month', min(timezone('UTC', landed_at))), "
    "date_trunc('month', max(timezone('UTC', landed_at))), INTERVAL 1 MONTH)) AS m FROM subscriptions), "
    f"stood AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY m, subscription_id ORDER BY {_order(SU)}) AS _rn "
    f"FROM ({checked(SU)}), months WHERE len(_errs) = 0 AND timezone('UTC', landed_at) < m + INTERVAL 1 MONTH) WHERE _rn = 1), "
    f"r AS (SELECT m, workspace_id, CAST(sum({long_('monthly_recurring_revenue')}) AS BIGINT) AS paid FROM stood "
    f"WHERE lower({norm('status')}) = 'active' AND {long_('monthly_recurring_revenue')} > 0 GROUP BY 1, 2)")
MRR_MOVEMENTS_SQL = (
    f"WITH {_MONTH_ENDS}, pair AS (SELECT m, workspace_id, sum(p) AS p, sum(c) AS c FROM (SELECT m, workspace_id, 0 AS p, paid AS c "
    "FROM r UNION ALL SELECT m + INTERVAL 1 MONTH, workspace_id, paid, 0 FROM r) GROUP BY 1, 2) "
    "SELECT strftime(m, '%Y-%m') AS revenue_month, "
    + ", ".join(f"CAST(coalesce(sum({amount}), 0) AS BIGINT) AS {name}_revenue" for name, amount in (
        ("opening", "p"), ("new", "CASE WHEN p = 0 THEN c END"), ("expansion", "CASE WHEN c > p AND p > 0 THEN c - p END"),
        ("contraction", "CASE WHEN p > c AND c > 0 THEN p - c END"), ("churned", "CASE WHEN c = 0 THEN p END"), ("closing", "c")))
    + " FROM months LEFT JOIN pair USING (m) GROUP BY m")
MRR_COHORT_RETENTION_SQL = with_silver("users_workspaces") + (
    f", {_MONTH_ENDS}, cohorts AS (SELECT workspace_id, date_trunc('month', min(signup_date)) AS k FROM silver_users_workspaces GROUP BY 1), "
    "grid AS (SELECT k, m, (SELECT CAST(count(*) AS BIGINT) FROM r JOIN cohorts c USING (workspace_id) WHERE c.k = g.k AND r.m = g.m) AS n, "
    "(SELECT CAST(coalesce(sum(paid), 0) AS BIGINT) FROM r JOIN cohorts c USING (workspace_id) WHERE c.k = g.k AND r.m = g.m) AS v "
    "FROM (SELECT DISTINCT k, m FROM cohorts, months WHERE m >= k) g), "
    "started AS (SELECT *, first_value(v) OVER (PARTITION BY k ORDER BY m) AS s FROM grid) "
    "SELECT strftime(k, '%Y-%m') AS cohort_month, strftime(m, '%Y-%m') AS revenue_month, n AS paid_workspaces, "
    f"v AS monthly_recurring_revenue, s AS starting_revenue, {half_up('v', 's')} AS revenue_retention FROM started")

_OWN = f"CASE WHEN NOT {blank('u.workspace_id')} THEN u.workspace_id IN (SELECT * FROM former) END"
FORMER_CUSTOMER_ERASURE_SQL = with_silver("subscriptions") + (
    ", former AS (SELECT workspace_id FROM silver_subscriptions GROUP BY 1 HAVING bool_and(status = 'cancelled')), "
    f"gone AS (SELECT user_id FROM users_workspaces u WHERE NOT {blank('user_id')} GROUP BY 1 HAVING bool_and({_OWN})), "
    f"marked AS (SELECT *, CASE WHEN {blank('user_id')} THEN coalesce({_OWN}, FALSE) ELSE user_id IN (SELECT * FROM gone) END AS e "
    "FROM users_workspaces u) SELECT "
    + ", ".join(f"CASE WHEN e AND NOT {blank(c)} THEN 'erased' ELSE {c} END AS {c}" if c in ("email", "full_name") else c for c in US.schema.names)
    + ", batch_id AS _batch_id, timezone('UTC', landed_at) AS _loaded_at FROM marked")

ROLLING_ACTIVE_USERS_SQL = with_silver("app_events") + (
    "SELECT *, " + half_up("active_users", "monthly_active_users") + " AS stickiness FROM (SELECT d AS metric_date, "
    "count(DISTINCT user_id) FILTER (e = d) AS active_users, count(DISTINCT user_id) FILTER (e > d - 7) AS weekly_active_users, "
    "count(DISTINCT user_id) AS monthly_active_users, count(DISTINCT workspace_id) FILTER (e > d - 7) AS weekly_active_workspaces, "
    f"count(DISTINCT workspace_id) AS monthly_active_workspaces FROM (SELECT DISTINCT {DAY} AS d FROM silver_app_events) "
    f"JOIN (SELECT DISTINCT {DAY} AS e, user_id, workspace_id FROM silver_app_events) ON e BETWEEN d - 29 AND d GROUP BY d)")

USER_SESSIONS_SQL = with_silver("app_events") + (
    "SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, "
    "(epoch_us(max(event_ts)) - epoch_us(min(event_ts))) // 1000000 AS duration_seconds, count(*) AS event_count, "
    "count(DISTINCT workspace_id) AS workspace_count, count(*) FILTER (event_name = 'publish') AS publish_events "
    "FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY event_ts) AS session FROM "
    "(SELECT *, coalesce(event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) > INTERVAL 30 MINUTE, TRUE) "
    "AS starts FROM silver_app_events)) GROUP BY user_id, session")

_STATES = (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id, landed_at ORDER BY {_order(SU)}) AS _rn "
           f"FROM ({checked(SU)}) WHERE len(_errs) = 0) WHERE _rn = 1")
_TYPED = (f"SELECT {', '.join(f'{_cleansed(SU, c)} AS {c}' for c in SU.schema.names)}, timezone('UTC', landed_at) AS valid_from "
          f"FROM ({_STATES})")
_VALUES = f"concat_ws('|', {', '.join(f'coalesce(CAST({c} AS VARCHAR), chr(1))' for c in SU.schema.names)})"
SUBSCRIPTION_HISTORY_SQL = (
    "SELECT *, valid_to IS NULL AS is_current FROM (SELECT * EXCLUDE (_before, _values), "
    "lead(valid_from) OVER (PARTITION BY subscription_id ORDER BY valid_from) AS valid_to FROM "
    "(SELECT *, lag(_values) OVER (PARTITION BY subscription_id ORDER BY valid_from) AS _before FROM "
    f"(SELECT *, {_VALUES} AS _values FROM ({_TYPED}))) WHERE _before IS DISTINCT FROM _values)")

_TICKET_STATES = (f"SELECT ticket_id, product_area, priority, timezone('UTC', landed_at) AS loaded, {ts('created_at')} AS created, "
                  "coalesce(resolution_status = 'resolved', FALSE) AS done FROM (SELECT *, row_number() OVER "
                  f"(PARTITION BY ticket_id, landed_at ORDER BY {_order(SF)}) AS _rn FROM ({checked(SF)}) WHERE len(_errs) = 0) WHERE _rn = 1")
_TICKETS = ("SELECT arg_max(product_area, loaded) AS product_area, arg_max(priority, loaded) AS priority, arg_max(done, loaded) AS resolved, "
            "bool_or(before AND NOT done) AS reopened, CASE WHEN arg_max(done, loaded) THEN "
            "(epoch_us(max(loaded) FILTER (done AND NOT before)) - epoch_us(arg_max(created, loaded))) / 3600000000.0 END AS hours "
            "FROM (SELECT *, lag(done, 1, FALSE) OVER (PARTITION BY ticket_id ORDER BY loaded) AS before "
            f"FROM ({_TICKET_STATES})) GROUP BY ticket_id")
TICKET_RESOLUTION_TIMES_SQL = (
    "SELECT product_area, priority, count(*) AS tickets, count_if(NOT resolved) AS unresolved_tickets, "
    "count_if(reopened) AS reopened_tickets, CAST(median(hours) AS DOUBLE) AS median_hours, "
    f"CAST(max(hours) AS DOUBLE) AS longest_hours FROM ({_TICKETS}) GROUP BY ALL")
