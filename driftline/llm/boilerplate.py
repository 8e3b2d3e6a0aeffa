"""Removal of lines that recur across documents, by a log-template tree.

Lines, and the sentences in them, are parsed down a tree of fixed depth: first by number of words, then
word by word for the first ``DEPTH`` words, where a word holding a digit is a variable field.  Whatever
follows is variable too.  A leaf is a template; templates that recur across documents are dropped.  A path
without any constant word, as in the rows of a table of numbers, says nothing: such units go by their exact text.

Two different documents suffice for a passage: neighbouring units that together exceed ``PASSAGE_WORDS`` words
and stand in both as they are.  Lines of a few words count too, once enough documents hold them.

Copies of one document repeat all its lines without any of them being boilerplate.  Copies and near copies
therefore form one family, and a template must recur across families.  Families rest on sketches of whole
documents: a passage that different documents share sets only its part of a sketch and doesn't join them.
"""

from __future__ import annotations

import re
from collections.abc import Container, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.near_duplicates import components, mixed
from driftline.llm.scratch import stored

DEPTH = 8
LEAST_WORDS = 4
PASSAGE_WORDS = 50
#: Line breaks, and the space after a sentence.  Both begin with a fixed character, which the search can skip to.
BREAK = re.compile(r"(\n\n*| (?<=[.!?] ) *)")
DIGIT = re.compile(r"\d")
LETTER = re.compile(r"[^\W\d_]")
#: A sketch's places, the bands in which near copies meet, and the share of equal places that makes a near copy.
PLACES, BANDS, NEAR = 64, 16, 0.7
POINTS = np.arange(PLACES, dtype=np.uint64) * np.uint64(2**64 // PLACES)


def template(unit: str, words: list[str]) -> int:
    """Leaf of the tree that a line or sentence belongs to."""
    path = words[:DEPTH]
    if DIGIT.search(unit):
        masked = ["\0" if DIGIT.search(w) else w for w in path]
        path = masked if LETTER.search(" ".join(masked)) else words
    leaf = xxhash.xxh3_64_intdigest(f"{len(words)} {' '.join(path)}")
    return numbered(leaf, min(len(words), PASSAGE_WORDS))


def numbered(leaf: int, words: int) -> int:
    """``leaf`` as a signed number whose low bits carry the number of words: above ``PASSAGE_WORDS`` for passages."""
    return ((leaf >> 8 << 8) | words) - (1 << 63)


def passages(units: list[str], sizes: list[int]) -> list[tuple[int, int, int]]:
    """Shortest runs of units with more than ``PASSAGE_WORDS`` words from each start and to each end: (key, first, end)."""
    found: list[tuple[int, int, int]] = []
    if sum(sizes) <= PASSAGE_WORDS:
        return found
    hashes, digest, words = b"".join(map(xxhash.xxh3_64_digest, units)), xxhash.xxh3_64_intdigest, PASSAGE_WORDS + 1
    first, total, before = 0, 0, -1
    for end, size in enumerate(sizes, 1):
        total += size
        if total <= PASSAGE_WORDS:
            continue
        while total - sizes[first] > PASSAGE_WORDS:
            total -= sizes[first]
            first += 1
        for at in range(min(before + 1, first), first + 1):
            found.append((numbered(digest(hashes[8 * at:8 * end]), words), at, end))
        before = first
    return found


def keys(parts: list[str], lengths: Container[int] = range(PASSAGE_WORDS + 2)) -> list[tuple[int, int, int]]:
    """Templates and passages of a text split at ``BREAK``: (key, first unit, end), those whose key carries one of ``lengths``.

    Fewer than ``LEAST_WORDS`` words have a template only as a whole line.
    """
    units, found, sizes = parts[::2], [], []
    for i, unit in enumerate(units):
        held = unit.split()
        sizes.append(len(held))
        if min(len(held), PASSAGE_WORDS) in lengths and (len(held) >= LEAST_WORDS or held and
                (i == 0 or "\n" in parts[2 * i - 1]) and (i == len(units) - 1 or "\n" in parts[2 * i + 1])):
            found.append((template(unit, held), i, i + 1))
    return found + passages(units, sizes) if PASSAGE_WORDS + 1 in lengths else found


def sketch(text: str) -> np.ndarray:
    """For each of ``PLACES`` points of the hash range, the next higher hash of any run of eight bytes.

    Two texts agree in a place with a probability equal to the share of their runs that both have.
    """
    raw = text.encode("utf-8", "surrogatepass").ljust(8)
    runs = mixed(np.ndarray(len(raw) - 7, np.uint64, raw, strides=(1,)).copy())
    runs.sort()
    return runs[np.searchsorted(runs, POINTS) % len(runs)]


def bands(of: np.ndarray) -> np.ndarray:
    """One number for each band of each sketch, a row of ``of``."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(of), 1))
    for at in range(0, PLACES, BANDS):
        keys = mixed(keys + of[:, at:at + BANDS])
    return keys.view(np.int64)


def without(text: str, dropped: set[int]) -> str:
    """``text`` without the units of ``dropped`` templates, and without up to three short units between two such."""
    parts = BREAK.split(text)
    units, breaks = parts[::2], parts[1::2] + [""]
    gone = [False] * len(units)
    for key, first, end in keys(parts, {key & 255 for key in dropped}):
        if key in dropped:
            gone[first:end] = [True] * (end - first)
    if True not in gone:
        return text
    known = [i for i, g in enumerate(gone) if g or len(units[i].split()) >= LEAST_WORDS]
    for a, b in zip(known, known[1:]):
        if gone[a] and gone[b] and b - a <= 4:
            gone[a + 1:b] = [True] * (b - a - 1)
    out: list[str] = []
    for unit, gap, g in zip(units, breaks, gone, strict=True):
        if not g:
            out += [unit, gap]
        elif out and "\n" in gap and "\n" not in out[-1]:
            out[-1] = gap
    return "".join(out).rstrip(" \n") if gone[-1] else "".join(out)


def families(parsed: DataFrame) -> DataFrame:
    """Family of each text in ``parsed`` (copy, sketch, bands) that has near copies: rows (node, class).

    Texts that meet in a band are compared with the band's first text, and chains of near copies are followed.
    """
    banded = parsed.select("copy", F.explode("bands").alias("band")).distinct()
    first = banded.groupBy("band").agg(F.min("copy").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    pairs = banded.join(first, "band").where("a != copy").select("a", F.col("copy").alias("b")).distinct()
    sketches = stored(parsed.groupBy("copy").agg(F.min("sketch").alias("sketch")), "sketches")

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), np.uint16).reshape(-1, PLACES) for s in (a, b))
        return pd.Series((x == y).mean(1) >= NEAR)

    pairs = (pairs.join(sketches.select(F.col("copy").alias("a"), F.col("sketch").alias("_of_a")), "a")
             .join(sketches.select(F.col("copy").alias("b"), F.col("sketch").alias("_of_b")), "b"))
    return components(stored(pairs.where(near("_of_a", "_of_b")).select("a", "b"), "near_copies"))


def recurring_templates(parsed: DataFrame, least_documents: int, least_evidence: int) -> DataFrame:
    """Templates that recur across families of ``parsed`` (copy, sketch, bands, templates)."""
    texts = parsed.select("copy", "templates").dropDuplicates(["copy"]).join(families(parsed), F.col("copy") == F.col("node"), "left")
    seen = (texts.select(F.coalesce("class", "copy").alias("family"), F.explode("templates").alias("template")).distinct()
            .groupBy("template").agg(F.count(F.lit(1)).alias("families")))
    words = F.col("template").bitwiseAND(F.lit(255))
    enough = (F.col("families") >= least_documents) & (F.col("families") * words >= least_evidence)
    return seen.where(enough | ((F.col("families") >= 2) & (words > PASSAGE_WORDS))).select("template")


def drop_recurring_lines(docs: DataFrame, least_documents: int = 3, least_evidence: int = 32) -> DataFrame:
    """All rows of ``docs`` with recurring lines and sentences taken out of ``text``.

    A template recurs when at least ``least_documents`` families hold it, however many copies each has, and its
    number of words times families is at least ``least_evidence``, so that short sentences need more evidence.
    Passages of more than ``PASSAGE_WORDS`` words recur in two families.  Added columns: ``removed_chars``, the code points taken out.

    A NULL text stays NULL and an empty one empty; repeated rows are one family and are treated alike; an
    empty table gives an empty result; a ``removed_chars`` column is replaced.
    """
    text = F.col("text").cast("string")

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].array
            found = [list({key for key, _, _ in keys(BREAK.split(x))}) for x in texts]
            sketches = np.array([sketch(x) for x in texts], np.uint64).reshape(-1, PLACES)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "copy": [xxhash.xxh3_64_intdigest(x.encode("utf-8", "surrogatepass")) - (1 << 63) for x in texts],
                                "sketch": [x.tobytes() for x in sketches.astype(np.uint16)], "bands": list(bands(sketches)),
                                "templates": found})

    parsed = stored(docs.where(text.isNotNull()).select(F.col("doc_id").cast("long"), text.alias("text"))
                    .mapInPandas(parse, "doc_id long, copy long, sketch binary, bands array<long>, templates array<long>"), "templates")
    recurring = stored(recurring_templates(parsed, least_documents, least_evidence), "recurring_templates")
    dropped = (parsed.select("doc_id", F.explode("templates").alias("template")).join(recurring, "template")
               .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("template").alias("_dropped")))

    @F.pandas_udf("string")
    def clean(texts: pd.Series, drops: pd.Series) -> pd.Series:
        return pd.Series([t if d is None or t is None else without(t, set(d.tolist())) for t, d in zip(texts, drops, strict=True)], dtype=object)

    joined = docs.join(dropped, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")), "left").withColumn(
        "_clean", F.when(F.col("_dropped").isNull(), text).otherwise(clean(text, F.col("_dropped"))))
    names = [c for c in docs.columns if c != "removed_chars"]
    return joined.select(*[F.col("_clean").alias("text") if c == "text" else F.col(c) for c in names],
                         (F.length(text) - F.length("_clean")).alias("removed_chars"))
