"""Text expressions: whitespace handling, masking, pseudonyms, fingerprints, summaries.

All of them are built-in Spark functions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.strip() and str.split() see it: tab to carriage return,
# the four information separators U+001C-U+001F, NEXT LINE U+0085 and every Unicode
# space separator (\p{Z}).  Spark's trim() and plain \s both match less.
WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"

# The same 29 characters listed one by one, for the regex-free set functions trim() and translate():
# tab to carriage return, U+001C-U+001F, U+0085, then the Unicode space separators: space,
# no-break space, U+1680, U+2000-U+200A, line and paragraph separators, U+202F, U+205F, U+3000.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85"
    " \xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: ColumnOrName) -> Column:
    """NULL, empty, or only whitespace.

    Text that starts with a visible ASCII character isn't blank, which a plain comparison tells without trimming.
    """
    c = _col(c)
    return c.isNull() | (((c < "!") | (c > "~")) & (F.trim(c, F.lit(WS_CHARS)) == ""))


def strip_ws(c: ColumnOrName) -> Column:
    """Remove outer whitespace; NULL stays NULL.  A character-set trim: no regex per value."""
    return F.trim(_col(c), F.lit(WS_CHARS))


def normalize_text(c: ColumnOrName) -> Column:
    """Collapse whitespace runs to one space and strip; NULL gives ''."""
    collapsed = F.regexp_replace(F.coalesce(_col(c), F.lit("")), f"{WS}+", " ")
    return F.trim(collapsed, F.lit(" "))


def normalize_lower(c: ColumnOrName) -> Column:
    """normalize_text, then lowercased: the spelling fix for channels and statuses."""
    return F.lower(normalize_text(c))


# Spelling aliases of plan tiers, applied after stripping and lowercasing.
PLAN_TIER_ALIASES = {"pro": "professional"}


def normalize_plan_tier(c: ColumnOrName, aliases: dict[str, str] = PLAN_TIER_ALIASES) -> Column:
    """Strip outer whitespace, lowercase, map aliases; other values pass through; NULL gives ''."""
    tier = F.lower(strip_ws(F.coalesce(_col(c), F.lit(""))))
    out = tier
    for alias, canonical in aliases.items():
        out = F.when(tier == alias, F.lit(canonical)).otherwise(out)
    return out


def mask_email(c: ColumnOrName) -> Column:
    """First character of the local part + '***@' + everything after the first '@'.

    An empty local part shows as 'u'; NULL, empty or no '@' gives ''.
    """
    email = _col(c)
    at = F.instr(email, "@")
    first = F.when(at > 1, email.substr(F.lit(1), F.lit(1))).otherwise(F.lit("u"))
    rest = email.substr(at + 1, F.length(email) + 1)
    return F.when(email.isNull() | (at == 0), F.lit("")).otherwise(F.concat(first, F.lit("***@"), rest))


def pseudonymize_name(user_id: ColumnOrName) -> Column:
    """'user_' + lowercased user id; 'anonymous_user' when the id is NULL or empty."""
    uid = _col(user_id)
    return F.when(uid.isNull() | (uid == ""), F.lit("anonymous_user")).otherwise(
        F.concat(F.lit("user_"), F.lower(uid))
    )


def fingerprint(c: ColumnOrName) -> Column:
    """First 16 lowercase hex digits of SHA-256 over the UTF-8 text; NULL hashes as ''."""
    return F.substring(F.sha2(F.coalesce(_col(c), F.lit("")), 256), 1, 16)


SUMMARY_LIMIT = 96


def summarize(c: ColumnOrName, limit: int = SUMMARY_LIMIT) -> Column:
    """Normalised text, case kept; longer than ``limit`` code points: cut with '...'."""
    s = normalize_text(c)
    return F.when(F.length(s) > limit, F.concat(F.substring(s, 1, limit - 3), F.lit("..."))).otherwise(s)
