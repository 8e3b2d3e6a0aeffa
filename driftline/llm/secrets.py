"""Secret scan with multipart credential linking.

Strong candidates are reported wherever they stand: assignments to a name such as ``password``, access
key identifiers and long hexadecimal strings.  Weak candidates (a bare mixed-case key, an account name,
an endpoint) are common in harmless text, so they are reported only when a complementary part stands
within ``REACH`` code points in the same text: a secret near an identifier or an endpoint.  The parts meet
by text and stretch of text, the end of one near the start of the other, never as all pairs of a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.llm.scratch import stored

REACH = 200

#: Strong candidates by kind, in the order in which kinds with the same start are listed.
ASSIGN = (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

#: Weak candidates by the part they play in a credential.
WEAK = {
    "key": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]*[0-9])(?=[A-Za-z0-9+/_=-]*[A-Z])(?=[A-Za-z0-9+/_=-]*[a-z])"
           r"[A-Za-z0-9+/_=-]{32,}(?![A-Za-z0-9+/_=-])",
    "account": r"(?i)(?:client_id|access_key_id|account|username|user)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9@_.-]{3,}",
    "endpoint": r"(?i)(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\x00-\x20\"'<>]{4,}",
}


def spans(text: Column, pattern: str, kind: str, rank: int, keep=None) -> Column:
    """Leftmost non-overlapping matches as (start, rank, end, kind), in code points, end exclusive.

    The text between the matches gives their places.  ``keep`` tests the matched string.
    """
    long, between = F.lit(0).cast("long"), F.split(text, pattern, -1)
    hits = F.zip_with(F.slice(between, 1, F.size(between) - 1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                      lambda gap, hit: F.struct(F.length(gap).cast("long").alias("gap"), hit.alias("hit")))
    one = lambda start, end: F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                                      F.lit(kind).alias("kind"))
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.length(x["hit"])
        added = F.concat(state["out"], F.array(one(start, end)))
        return F.struct(end.alias("at"), (F.when(keep(x["hit"]), added).otherwise(state["out"]) if keep else added).alias("out"))

    found = F.aggregate(hits, F.struct(long.alias("at"), none.alias("out")), step, lambda state: state["out"])
    return F.when(F.size(between) > 1, found).otherwise(none)


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """One row per row of ``docs``: doc_id and ``spans``, an array of (start, rank, end, kind) by start.

    Kinds: assign (a value of six characters or more given to a telling name), access, hex, and for
    linked weak candidates key, account and endpoint.

    A NULL or empty text has no spans; repeated rows are scanned each for itself, also under one
    doc_id; an empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    long_value = lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 2)) >= 6
    strong = F.concat(spans(text, ASSIGN, "assign", 0, long_value), spans(text, ACCESS, "access", 1), spans(text, HEX, "hex", 2))
    weak = F.concat(*[spans(text, pattern, kind, 3 + i) for i, (kind, pattern) in enumerate(WEAK.items())])
    found = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", strong.alias("strong"),
                               weak.alias("weak")), "secret_parts")
    parts = (found.where(F.size("weak") > 0)
             .select("row", F.explode(F.concat("strong", "weak")).alias("part"))
             .withColumn("role", F.when(F.col("part.kind").isin("access", "account"), "identifier")
                         .when(F.col("part.kind") == "endpoint", "endpoint").otherwise("secret")))
    # a part's two edges by stretch: even numbers where it ends and another may start, odd ones the other way round
    start, end = (F.floor(F.col(f"part.{edge}") / reach) for edge in ("start", "end"))
    candidates = parts.where(F.col("part.rank") >= 3).withColumn("edge", F.explode(F.array(2 * end, 2 * start + 1))).alias("c")
    near = (parts.select("row", F.col("part").alias("other"), F.col("role").alias("other_role"),
                         F.explode(F.array(2 * start, 2 * (start - 1), 2 * end + 1, 2 * (end + 1) + 1)).alias("edge")).alias("o"))
    apart = F.greatest(F.col("o.other.start") - F.col("c.part.end"), F.col("c.part.start") - F.col("o.other.end"))
    complementary = ((F.col("c.role") != F.col("o.other_role"))
                     & ((F.col("c.role") == "secret") | (F.col("o.other_role") == "secret")))
    linked = candidates.join(near, (F.col("c.row") == F.col("o.row")) & (F.col("c.edge") == F.col("o.edge"))
                             & complementary & (apart <= reach) & (apart >= 0), "left_semi")
    linked = linked.groupBy(F.col("row").alias("_row")).agg(F.collect_set("part").alias("linked"))
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>")
    return found.join(linked, F.col("row") == F.col("_row"), "left").select(
        "doc_id", F.array_sort(F.concat("strong", F.coalesce("linked", none))).alias("spans"))
