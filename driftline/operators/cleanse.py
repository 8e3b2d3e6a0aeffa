"""Cleansing and privacy projections applied to feed rows.

Each function keeps the row shape (no shuffle) and replaces only the columns it owns.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.contracts import PERSONAL, FeedContract
from driftline.functions import (
    fingerprint,
    mask_email,
    normalize_lower,
    normalize_plan_tier,
    normalize_text,
    pseudonymize_name,
    typed,
)


def sanitize_users(df: DataFrame) -> DataFrame:
    """Mask email, pseudonymise the name from the user id, normalise the acquisition channel."""
    out = {}
    if "email" in df.columns:
        out["email"] = mask_email("email")
    if "full_name" in df.columns:
        out["full_name"] = pseudonymize_name("user_id")
    if "acquisition_channel" in df.columns:
        out["acquisition_channel"] = normalize_lower("acquisition_channel")
    return df.withColumns(out)


def normalize_subscriptions(df: DataFrame) -> DataFrame:
    """Plan tier alias and spelling, status spelling."""
    out = {}
    if "plan_tier" in df.columns:
        out["plan_tier"] = normalize_plan_tier("plan_tier")
    if "status" in df.columns:
        out["status"] = normalize_lower("status")
    return df.withColumns(out)


def normalize_feedback(df: DataFrame) -> DataFrame:
    """Normalise ticket text and comment; ``feedback_hash`` fingerprints the cleaned text."""
    out = {c: normalize_text(c) for c in ("feedback_text", "user_comment") if c in df.columns}
    cleaned = df.withColumns(out)
    return cleaned.withColumn("feedback_hash", fingerprint("feedback_text"))


def mask_pii(df: DataFrame, contract: FeedContract) -> DataFrame:
    """Mask the contract's PII columns: emails masked, names pseudonymised, others blanked."""
    out = {}
    for name in [f.name for f in contract.schema if f.metadata[PERSONAL] and f.name in df.columns]:
        if name == "email":
            out[name] = mask_email(name)
        elif name == "full_name":
            out[name] = pseudonymize_name("user_id")
        else:
            out[name] = F.lit("")
    return df.withColumns(out)


def project_contract(df: DataFrame, contract: FeedContract, extra: list[str] | None = None) -> DataFrame:
    """The contract's columns in order, each typed by its declaration (failed casts give NULL),
    with comment and PII flag kept as column metadata; then ``extra`` columns unchanged."""
    return df.select(*typed_columns(contract, frozenset(df.columns)), *(extra or []))


@cache
def typed_columns(contract: FeedContract, there: frozenset[str]) -> tuple[Column, ...]:
    """The contract's columns of a frame that has the columns ``there``; made once, for runs that go drop by drop."""
    return tuple((typed(f.name, f.dataType.simpleString()) if f.name in there else F.lit(None).cast(f.dataType))
                 .alias(f.name, metadata=f.metadata) for f in contract.schema)
