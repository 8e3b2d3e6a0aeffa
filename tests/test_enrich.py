"""Keyword classification, summaries, topic trends and the provider path."""

import json
import urllib.error

import pytest

from driftline.contracts import contract
from driftline.operators import enrich
from driftline.plans.pipeline import ENRICHED_TABLE, Pipeline, silver_name
from driftline.plans.silver import build_silver, stamp_drop
from tests.feeds import feed_frame, ticket

CASES = [
    ("Export is SLOW today", "medium", ("performance", "negative", "high", 0.92)),
    ("Saving gave an error", "high", ("reliability", "negative", "high", 0.94)),
    ("Wrong invoice again", "low", ("billing", "negative", "medium", 0.90)),
    ("Invite flow was fast", "medium", ("collaboration", "positive", "medium", 0.84)),
    ("Lost a comment", "medium", ("collaboration", "negative", "medium", 0.84)),
    ("Nice   checklist", "medium", ("onboarding", "positive", "low", 0.88)),
    ("No confirmation shown", None, ("ux_clarity", "negative", "medium", 0.82)),
    ("The dark theme looks great", "medium", ("general_product_feedback", "neutral", "medium", 0.73)),
    ("a flag in the collage", "medium", ("performance", "negative", "high", 0.92)),   # substrings on purpose
    ("slow publish and an error", "Low", ("performance", "negative", "medium", 0.92)),  # first rule wins
    (None, "medium", ("general_product_feedback", "neutral", "medium", 0.73)),
]


def test_every_rule(spark):
    df = feed_frame(spark, "support_feedback",
                    [ticket(f"T{i}", text, priority=p) for i, (text, p, _) in enumerate(CASES)])
    out = {r["ticket_id"]: (r.topic, r.sentiment, r.severity_hint, r.confidence)
           for r in enrich.classify_feedback(df).collect()}
    for i, (_, _, expected) in enumerate(CASES):
        assert out[f"T{i}"] == expected, CASES[i]


def test_python_provider_equals_column_rules(spark):
    texts = [c[0] for c in CASES] + ["x" * 97, "  tabs\tand　spaces ", "Émoji 🎉 slow"]
    df = feed_frame(spark, "support_feedback", [ticket(f"T{i}", t, priority="low" if i % 2 else "high")
                                                for i, t in enumerate(texts)])
    columns = enrich.mock_enrich(df).select("ticket_id", *enrich.ENRICHMENT_FIELDS)
    provider = enrich.provider_enrich(df, enrich.KeywordProvider())
    assert sorted(map(tuple, columns.collect())) == sorted(map(tuple, provider.collect()))


def incomplete(tickets):
    return [{"topic": "x", "summary": "", "sentiment": "neutral"}] * len(tickets)  # made up for the test: no confidence


def too_few(tickets):
    return []


def failing(tickets):
    raise RuntimeError("model unavailable")


@pytest.mark.parametrize("provider", [incomplete, too_few, failing])
def test_provider_errors_fail_the_job(spark, provider):
    df = feed_frame(spark, "support_feedback", [ticket("T1", "hello")])
    with pytest.raises(Exception):
        enrich.provider_enrich(df, provider).collect()


def service_stand_in():
    """A transport that answers in this process, after being busy once for each ticket."""
    asked = set()

    def transport(message):
        question = json.loads(message.data)
        assert message.full_url == "http://model.test/v1/classify" and message.get_method() == "POST"
        if question["text"] not in asked:
            asked.add(question["text"])
            raise urllib.error.HTTPError(message.full_url, 503, "busy", None, None)
        return json.dumps({"topic": question["context"]["priority"], "summary": question["text"], "sentiment": "neutral",
                           "confidence": 1, "severity_hint": "low"}).encode()

    return transport


def test_pipeline_asks_the_service_again_when_it_is_busy(spark, tmp_root):
    service = enrich.TextModelService("http://model.test/v1/", pause=0.0, transport=service_stand_in())
    p = Pipeline(spark, tmp_root, "", provider=service)
    rows = feed_frame(spark, "support_feedback", [ticket("T1", "hello", priority="low"), ticket("T2", "bye", priority="high")])
    bronze = stamp_drop(rows, contract("support_feedback"))
    p.store.replace(silver_name("support_feedback"), build_silver(bronze, "support_feedback")[0])
    assert p.enrich_feedback("2026-03-01") == 2
    found = {r.ticket_id: (r.topic, r.summary) for r in p.store.read(ENRICHED_TABLE).collect()}
    assert found == {"T1": ("low", "hello"), "T2": ("high", "bye")}


def test_service_refusal_is_not_repeated():
    asked = []

    def transport(message):
        asked.append(message)
        raise urllib.error.HTTPError(message.full_url, 401, "no", None, None)

    with pytest.raises(urllib.error.HTTPError):
        enrich.TextModelService("http://model.test", transport=transport).ask(
            dict.fromkeys(["feedback_text", *enrich.CONTEXT_FIELDS]))
    assert len(asked) == 1


def test_topic_trends_by_day(spark):
    """Days split at midnight UTC, blank topics are unknown, a missing confidence counts as 0."""
    df = spark.sql("""
        select timestamp'2025-12-31 23:59:59' as created_at, 'editor_crash' as topic, 'negative' as sentiment, 0.5D as confidence
        union all select timestamp'2026-01-01 00:00:00', 'editor_crash', 'negative', 0.25D
        union all select timestamp'2026-01-01 08:30:00', 'editor_crash', 'negative', null
        union all select timestamp'2026-01-01 09:00:00', 'editor_crash', 'neutral', 0.5D
        union all select timestamp'2026-01-01 09:00:00', null, null, null
        union all select timestamp'2026-01-01 10:00:00', '\t', 'positive', 1.0D""")
    found = sorted((str(r.feedback_date), r.topic, r.ticket_count, r.negative_ticket_count, r.avg_confidence)
                   for r in enrich.support_topic_trends(df).collect())
    assert found == [("2025-12-31", "editor_crash", 1, 1, 0.5), ("2026-01-01", "editor_crash", 3, 2, 0.25),
                     ("2026-01-01", "unknown", 2, 0, 0.5)]


def test_calls_of_all_tasks_together_are_bounded(spark):
    tickets = feed_frame(spark, "support_feedback", [ticket(f"T{i}", "slow") for i in range(50)])
    service = enrich.TextModelService("https://text-model.invalid", at_once=4)
    assert enrich.provider_enrich(tickets, service, most_calls=11).rdd.getNumPartitions() == 2
    with pytest.raises(ValueError):
        enrich.provider_enrich(tickets, service, most_calls=3)
