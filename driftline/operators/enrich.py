"""Support-ticket enrichment: keyword classification, summaries and pluggable providers.

The default classifier is a chain of ``when`` over ``contains`` and runs in the
JVM.  Other providers are Python callables that answer a batch of tickets, applied
with ``mapInPandas``; their replies are checked before they become rows.
"""

from __future__ import annotations

import json
import os
import time
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftline.functions import is_blank, normalize_text, summarize
from driftline.functions.numeric import mean_half_up


@dataclass(frozen=True)
class Rule:
    topic: str
    keywords: tuple[str, ...]
    sentiment: str
    severity_hint: str
    confidence: float
    positive_if: tuple[str, ...] = ()  # sentiment becomes 'positive' when any of these also occurs


# The keyword rules, in the order they are tried; the first match wins and keywords
# match as substrings of the lowercased, whitespace-normalised text.
RULES: tuple[Rule, ...] = (
    Rule("performance", ("slow", "latency", "lag"), "negative", "high", 0.92),
    Rule("reliability", ("fail", "error", "blank", "disappear", "bug"), "negative", "high", 0.94),
    Rule("billing", ("billing", "card", "upgrade", "invoice", "plan"), "negative", "high", 0.90),
    Rule("collaboration", ("invite", "collaborator", "comment"), "negative", "medium", 0.84,
         positive_if=("fast", "intuitive")),
    Rule("onboarding", ("checklist", "onboard", "first-run"), "positive", "low", 0.88),
    Rule("ux_clarity", ("publish", "confirmation", "success state"), "negative", "medium", 0.82),
)
FALLBACK = Rule("general_product_feedback", (), "neutral", "medium", 0.73)

ENRICHMENT_FIELDS = ("topic", "summary", "sentiment", "confidence", "severity_hint")
RESULT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("severity_hint", T.StringType()),
])


def _any(text: Column, words: Sequence[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def classify(text: Column, priority: Column, rules: Sequence[Rule] = RULES,
             fallback: Rule = FALLBACK) -> Column:
    """Struct(topic, sentiment, severity_hint, confidence) of a ticket text.

    Priority 'low' (lowercased, untrimmed; NULL counts as 'medium') lowers a
    'high' severity to 'medium'.
    """
    t = F.lower(normalize_text(text))
    topic, sentiment, severity, confidence = (F.lit(fallback.topic), F.lit(fallback.sentiment),
                                              F.lit(fallback.severity_hint), F.lit(fallback.confidence))
    for rule in reversed(list(rules)):
        hit = _any(t, rule.keywords)
        rule_sentiment = F.lit(rule.sentiment)
        if rule.positive_if:
            rule_sentiment = F.when(_any(t, rule.positive_if), F.lit("positive")).otherwise(rule_sentiment)
        topic = F.when(hit, F.lit(rule.topic)).otherwise(topic)
        sentiment = F.when(hit, rule_sentiment).otherwise(sentiment)
        severity = F.when(hit, F.lit(rule.severity_hint)).otherwise(severity)
        confidence = F.when(hit, F.lit(rule.confidence)).otherwise(confidence)
    is_low = F.lower(F.coalesce(priority, F.lit("medium"))) == "low"
    severity = F.when(is_low & (severity == "high"), F.lit("medium")).otherwise(severity)
    return F.struct(
        topic.alias("topic"), sentiment.alias("sentiment"),
        severity.alias("severity_hint"), confidence.cast("double").alias("confidence"),
    )


def classify_feedback(df: DataFrame, text: str = "feedback_text", priority: str = "priority") -> DataFrame:
    c = classify(F.col(text), F.col(priority) if priority in df.columns else F.lit(None))
    return df.withColumn("_class", c).select(
        *df.columns, "_class.topic", "_class.sentiment", "_class.severity_hint", "_class.confidence"
    )


def mock_enrich(df: DataFrame) -> DataFrame:
    """The five enrichment fields from the keyword rules, with the ticket's priority as context."""
    return df.select(*df.columns, *keyword_fields())


@cache
def keyword_fields() -> tuple[Column, ...]:
    c = classify(F.col("feedback_text"), F.col("priority"))
    return (c["topic"].alias("topic"), summarize("feedback_text").alias("summary"), c["sentiment"].alias("sentiment"),
            c["confidence"].alias("confidence"), c["severity_hint"].alias("severity_hint"))


# ---- text models outside the JVM -----------------------------------------------------

CONTEXT_FIELDS = ("priority", "product_area", "resolution_status")

#: Answers a batch of tickets (ticket_id, feedback_text and the context fields): one dict per ticket, in order.
Provider = Callable[[pd.DataFrame], Sequence[dict]]


class KeywordProvider:
    """The keyword rules as a Python provider, for the provider path and for testing it."""

    def __init__(self, rules: Sequence[Rule] = RULES, fallback: Rule = FALLBACK, limit: int = 96):
        self.rules, self.fallback, self.limit = tuple(rules), fallback, limit

    def __call__(self, tickets: pd.DataFrame) -> list[dict]:
        return [self.answer(t, p) for t, p in zip(tickets["feedback_text"], tickets["priority"], strict=True)]

    def answer(self, text: str | None, priority: str | None) -> dict:
        clean = " ".join((text or "").split())
        low = clean.lower()
        rule = next((r for r in self.rules if any(k in low for k in r.keywords)), self.fallback)
        calm = (priority or "").lower() == "low" and rule.severity_hint == "high"
        return {"topic": rule.topic,
                "summary": clean if len(clean) <= self.limit else clean[: self.limit - 3] + "...",
                "sentiment": "positive" if any(k in low for k in rule.positive_if) else rule.sentiment,
                "confidence": rule.confidence,
                "severity_hint": "medium" if calm else rule.severity_hint}


def send(message: urllib.request.Request) -> bytes:
    with urllib.request.urlopen(message, timeout=30) as reply:
        return reply.read()


@dataclass(frozen=True)
class TextModelService:
    """A text model behind HTTP, asked about several tickets of a batch at once.

    A busy or failing service (status 429 or 5xx, or no connection) is asked again after a pause that doubles
    each time; other refusals fail at once.  The key is read from the environment of the machine that asks,
    so it never travels with the job.
    """

    address: str
    key_variable: str = "EXTERNAL_LLM_API_KEY"
    at_once: int = 4
    attempts: int = 4
    pause: float = 1.0
    transport: Callable[[urllib.request.Request], bytes] = send

    def __call__(self, tickets: pd.DataFrame) -> list[dict]:
        with ThreadPoolExecutor(self.at_once) as askers:
            return list(askers.map(self.ask, tickets.to_dict("records")))

    def ask(self, ticket: dict) -> dict:
        question = {"text": ticket["feedback_text"], "context": {f: ticket[f] for f in CONTEXT_FIELDS}}
        message = urllib.request.Request(self.address.rstrip("/") + "/classify", json.dumps(question).encode())
        message.add_header("Content-Type", "application/json")
        message.add_header("Authorization", "Bearer " + os.environ.get(self.key_variable, ""))
        for attempt in range(1, self.attempts + 1):
            try:
                return json.loads(self.transport(message))
            except OSError as refusal:  # urllib's errors are OSErrors; those with a status code carry it
                status = getattr(refusal, "code", 503)
                if attempt == self.attempts or not (status == 429 or status >= 500):
                    raise
            time.sleep(self.pause * 2 ** (attempt - 1))
        raise ValueError("attempts must be at least 1")


class ProviderReplyError(RuntimeError):
    pass


def checked_replies(tickets: pd.DataFrame, replies: Sequence[dict]) -> pd.DataFrame:
    """The replies as rows; one that is missing, incomplete or out of range is an error naming its ticket."""
    if len(replies) != len(tickets):
        raise ProviderReplyError(f"{len(replies)} replies to {len(tickets)} tickets")
    for ticket, reply in zip(tickets["ticket_id"], replies, strict=True):
        lacking = [f for f in ENRICHMENT_FIELDS if f not in reply]
        lacking += [f for f in ("topic", "sentiment") if f in reply and not str(reply[f] or "").strip()]
        if lacking:
            raise ProviderReplyError(f"ticket {ticket}: reply lacks {', '.join(lacking)}")
        if reply["confidence"] is not None and not 0 <= float(reply["confidence"]) <= 1:
            raise ProviderReplyError(f"ticket {ticket}: confidence {reply['confidence']} outside 0 to 1")
    rows = pd.DataFrame(list(replies), columns=list(ENRICHMENT_FIELDS)).astype({"confidence": "float64"})
    rows.insert(0, "ticket_id", tickets["ticket_id"].to_numpy())
    return rows


def provider_enrich(tickets: DataFrame, provider: Provider, most_calls: int = 32) -> DataFrame:
    """ticket_id plus the five fields from a Python provider.

    Tickets are asked about batch by batch, so no task holds more than one batch of replies.  At most ``most_calls``
    calls are open in all tasks together: a provider makes ``at_once`` of them for a batch (one, if it doesn't say), and
    there are only as many tasks as that allows.  A provider error or an incomplete reply fails the job.
    """
    tasks = most_calls // getattr(provider, "at_once", 1)
    if not tasks:
        raise ValueError(f"the provider makes more than {most_calls} calls at once")
    wanted = ["ticket_id", "feedback_text", *CONTEXT_FIELDS]
    asked = tickets.select(*[F.col(c) if c in tickets.columns else F.lit(None).cast("string").alias(c) for c in wanted])

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield checked_replies(batch, provider(batch))

    return asked.repartition(tasks).mapInPandas(answer, T.StructType([T.StructField("ticket_id", T.StringType()), *RESULT_SCHEMA]))


def support_topic_trends(enriched: DataFrame) -> DataFrame:
    """Per (UTC ticket day, topic): tickets, negative tickets, mean confidence (NULL as 0)."""
    topic = F.when(is_blank("topic"), F.lit("unknown")).otherwise(F.col("topic"))
    return enriched.groupBy(F.to_date("created_at").alias("feedback_date"), topic.alias("topic")).agg(
        F.count(F.lit(1)).cast("bigint").alias("ticket_count"),
        F.count_if(F.col("sentiment") == "negative").cast("bigint").alias("negative_ticket_count"),
        mean_half_up(F.col("confidence")).alias("avg_confidence"),
    )


def feedback_topic_by_area(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("product_area", "priority", "topic").agg(
        F.count(F.lit(1)).cast("bigint").alias("ticket_count"),
        F.count_if(F.col("sentiment") == "negative").cast("bigint").alias("negative_tickets"),
        F.count_if(F.col("severity_hint") == "high").cast("bigint").alias("high_severity_tickets"),
        F.count_if(F.col("resolution_status") == "open").cast("bigint").alias("open_tickets"),
        F.count_distinct("workspace_id").cast("bigint").alias("workspaces"),
    )


def duplicate_feedback_texts(feedback: DataFrame) -> DataFrame:
    """Fingerprints held by two or more tickets, with the tickets' span and spread."""
    return feedback.groupBy("feedback_hash").agg(
        F.min("feedback_text").alias("feedback_text"),
        F.count(F.lit(1)).cast("bigint").alias("ticket_count"),
        F.count_distinct("workspace_id").cast("bigint").alias("workspace_count"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    ).filter(F.col("ticket_count") >= 2)
