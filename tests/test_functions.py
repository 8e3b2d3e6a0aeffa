"""Column expressions on hand-built strings, including odd whitespace and malformed values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from driftline.functions import (
    event_time,
    fingerprint,
    is_blank,
    mask_email,
    normalize_plan_tier,
    normalize_text,
    parse_date,
    parse_long,
    parse_timestamp,
    pseudonymize_name,
    summarize,
)


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_text_collapses_every_whitespace_kind(spark):
    values = ["  a\t\tb\n c ", "x 　y", None, " z\u0085", "Keep CASE, émoji 🎉"]
    assert one_col(spark, values, normalize_text) == ["a b c", "x y", "", "z", "Keep CASE, émoji 🎉"]


def test_normalize_text_is_idempotent(spark):
    values = [" a  b ", "\tq　 r\n"]
    once = one_col(spark, values, normalize_text)
    assert one_col(spark, once, normalize_text) == once


def test_is_blank(spark):
    assert one_col(spark, [None, "", " \t", "　", "a", " a "], is_blank) == [True, True, True, True, False, False]
    assert one_col(spark, ["!", "~", "\x1f", "\x7f", "\x85", "\xa0é", "é"], is_blank) == [False, False, True, False, True, False, False]


@pytest.mark.parametrize("email,masked", [
    ("ada@example.com", "a***@example.com"),
    (" a@x", " ***@x"),
    ("a@b@c", "a***@b@c"),
    ("@x", "u***@x"),
    ("no-at-sign", ""),
    ("", ""),
    (None, ""),
    ("Élise@exämple.fr", "É***@exämple.fr"),
])
def test_mask_email(spark, email, masked):
    assert one_col(spark, [email], mask_email) == [masked]


def test_pseudonymize_name(spark):
    assert one_col(spark, ["U001", None, "", " "], pseudonymize_name) == [
        "user_u001", "anonymous_user", "anonymous_user", "user_ "]


def test_fingerprint_of_empty_and_null(spark):
    assert one_col(spark, ["", None], fingerprint) == ["e3b0c44298fc1c14", "e3b0c44298fc1c14"]
    a, b = one_col(spark, ["same text", "same text"], fingerprint)
    assert a == b and len(a) == 16


def test_summarize_limits(spark):
    s96, s97 = "x" * 96, "y" * 97
    out = one_col(spark, [s96, s97, "  short\ttext "], summarize)
    assert out[0] == s96
    assert out[1] == "y" * 93 + "..." and len(out[1]) == 96
    assert out[2] == "short text"


def test_plan_tier(spark):
    assert one_col(spark, [" Pro ", "pro", "basic", None, "Starter", "pro plan"], normalize_plan_tier) == [
        "professional", "professional", "basic", "", "starter", "pro plan"]


def test_parse_timestamp_shapes(spark):
    values = ["2026-03-01T10:00:00Z", "2026-03-01 10:00:00", "2026-03-01T10:00:00.5+02:00",
              "2026-03-01T10:00:00.123456-05:00", " 2026-03-01T10:00:00Z\t", "2026-02-30T00:00:00Z",
              "1767225600", "03/15/2026 10:00", "yesterday", "2026-03-01T24:00:00Z", "", None]
    got = one_col(spark, values, parse_timestamp)
    assert got[:5] == [dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 1, 8, 0, 0, 500000),
                       dt.datetime(2026, 3, 1, 15, 0, 0, 123456), dt.datetime(2026, 3, 1, 10)]
    assert got[5:] == [None] * 7


def test_event_time_maps_blank_to_epoch(spark):
    assert one_col(spark, ["", " \t", None, "junk"], event_time) == [dt.datetime(1970, 1, 1)] * 3 + [None]


def test_parse_long(spark):
    values = ["7", " 7", "+7", "-3", "2.5", "n/a", "1e3", "1,200", "4000000000", "9223372036854775808", "", None]
    assert one_col(spark, values, parse_long) == [7, 7, 7, -3, None, None, None, None, 4000000000, None, None, None]


def test_parse_date(spark):
    assert one_col(spark, ["2026-01-05", "2026/01/05", "2025-02-29", "2024-02-29", "soon"], parse_date) == [
        dt.date(2026, 1, 5), None, None, dt.date(2024, 2, 29), None]
