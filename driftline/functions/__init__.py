"""Column expressions: pure, JVM-side building blocks used by the operators."""

from driftline.functions.parse import (
    event_time,
    parse_bool,
    parse_date,
    parse_long,
    parse_timestamp,
    typed,
)
from driftline.functions.text import (
    WS,
    fingerprint,
    is_blank,
    mask_email,
    normalize_lower,
    normalize_plan_tier,
    normalize_text,
    pseudonymize_name,
    strip_ws,
    summarize,
)
from driftline.functions.numeric import ratio_half_up, mean_half_up

__all__ = [
    "WS", "event_time", "fingerprint", "is_blank", "mask_email", "mean_half_up", "normalize_lower",
    "normalize_plan_tier", "normalize_text", "parse_bool", "parse_date", "parse_long", "parse_timestamp",
    "pseudonymize_name", "ratio_half_up", "strip_ws", "summarize", "typed",
]
