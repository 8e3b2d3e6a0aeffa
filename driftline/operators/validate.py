"""Contract validation: required columns, enumerations and types.

Each check is a Column producing an error code or NULL; a row's errors are the
non-NULL codes in contract order.  Validity of a row never depends on other rows,
so validation is a narrow projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.contracts import FeedContract
from driftline.functions import is_blank, strip_ws, typed

ERRORS = "_validation_errors"


def required_errors(columns: Collection[str], contract: FeedContract) -> list[Column]:
    """'missing_required:<c>' per blank required column; an absent column is blank on every row."""
    out = []
    for name in contract.required:
        code = F.lit(f"missing_required:{name}")
        out.append(code if name not in columns else F.when(is_blank(name), code))
    return out


def enum_errors(columns: Collection[str], contract: FeedContract) -> list[Column]:
    """'invalid_enum:<c>=<stripped>' for a non-empty stripped value outside its set (case-sensitive)."""
    out = []
    for name, allowed in contract.enums.items():
        if name not in columns:
            continue
        raw = F.coalesce(F.col(name), F.lit(""))
        v = strip_ws(raw)
        # Nearly all values are allowed as they stand, and need no stripping.
        wrong = ~raw.isin("", *allowed) & (v != "") & ~v.isin(*allowed)
        out.append(F.when(wrong, F.concat(F.lit(f"invalid_enum:{name}="), v)))
    return out


def type_errors(columns: Collection[str], contract: FeedContract) -> list[Column]:
    """'invalid_type:<c>' for a non-blank value whose text does not parse as its declared type."""
    out = []
    for name in contract.type_checked:
        if name not in columns:
            continue
        bad = ~is_blank(name) & typed(name, contract.type_of(name)).isNull()
        out.append(F.when(bad, F.lit(f"invalid_type:{name}")))
    return out


def error_list(checks: list[Column]) -> Column:
    """The non-NULL codes of ``checks`` as an array, in order (empty when none).

    Built as a concatenation of one- or zero-element arrays: unlike a lambda filter,
    this keeps the whole validation projection inside whole-stage code generation.
    """
    empty = F.array().cast("array<string>")
    if not checks:
        return empty
    return F.concat(*[F.when(c.isNotNull(), F.array(c)).otherwise(empty) for c in checks])


def all_checks(columns: Collection[str], contract: FeedContract, check_types: bool = True) -> list[Column]:
    """Every error code of a row or NULL: required, then enums, then (optionally) types."""
    checks = required_errors(columns, contract) + enum_errors(columns, contract)
    return checks + type_errors(columns, contract) if check_types else checks


def with_errors(df: DataFrame, contract: FeedContract, check_types: bool = True) -> DataFrame:
    """Add the ``_validation_errors`` array: required, then enums, then (optionally) types."""
    return df.withColumn(ERRORS, error_list(all_checks(df.columns, contract, check_types)))


@cache
def verdict(columns: tuple[str, ...], contract: FeedContract, check_types: bool) -> tuple[Column, Column]:
    """(whether a row with these columns passes, its errors joined by ';').

    Made once per contract: runs that validate drop after drop would else spend most of their time on making it.
    """
    checks = all_checks(columns, contract, check_types)
    return reduce(and_, [c.isNull() for c in checks], F.lit(True)), F.array_join(error_list(checks), ";")


def split_valid_invalid(
    df: DataFrame, contract: FeedContract, check_types: bool = True, together: Collection[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the error column, invalid rows with errors joined by ';').

    Rows are told apart by the checks alone, each made once.  Invalid rows are few; they are dealt out again before they
    get their list of errors, whose code would slow down the pass over all rows.  Those alike in the columns ``together``
    come into the same task where they aren't too many, so that a table partitioned by these gets few files.
    """
    passes, errors = verdict(tuple(df.columns), contract, check_types)
    invalid = df.filter(~passes).hint("rebalance", *together).withColumn(ERRORS, errors)
    return df.filter(passes), invalid


def required_check(df: DataFrame, contract: FeedContract) -> DataFrame:
    return df.withColumn("missing_required", error_list(required_errors(df.columns, contract)))


def enum_check(df: DataFrame, contract: FeedContract) -> DataFrame:
    return df.withColumn("enum_errors", error_list(enum_errors(df.columns, contract)))


def contract_split(df: DataFrame, contract: FeedContract) -> DataFrame:
    """Every row with ``is_valid`` and ``validation_errors`` from the required and enum checks only."""
    checked = with_errors(df, contract, check_types=False)
    return checked.select(
        *[c for c in checked.columns if c != ERRORS],
        (F.size(ERRORS) == 0).alias("is_valid"),
        F.array_join(ERRORS, ";").alias("validation_errors"),
    )


def revalidate(quarantine: DataFrame, changed: FeedContract) -> DataFrame:
    """Quarantined raw rows with ``remaining_errors`` by a changed contract ('' for none) and ``passes_now``."""
    errors = error_list(all_checks(quarantine.columns, changed))
    return quarantine.withColumn("remaining_errors", F.array_join(errors, ";")).withColumn("passes_now", F.col("remaining_errors") == "")
