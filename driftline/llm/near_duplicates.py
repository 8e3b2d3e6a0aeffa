"""Near-duplicate classes by weighted MinHash with darts and banded joining.

A document is the multiset of its runs of five words.  Darts are thrown at every element: their ranks form
a random process that depends on the element alone, so equal elements catch equal darts in all documents.
Each dart belongs to one of ``COORDINATES`` coordinates, and a document's signature is the earliest dart of
each.  Two documents agree in a coordinate with a probability equal to their weighted Jaccard similarity.

Documents whose signatures agree in a whole band are candidates.  A band's documents are not paired among
themselves: each is compared with the band's leader, exactly, on the full multisets.  Where the others
still belong to several classes, one of them leads next, and is compared with those of other classes.  What
a few such rounds leave apart is joined on its rarest elements: two documents that are alike enough must
share one of these, so no link among them is missed.  Exact copies take part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.scratch import stored

WORDS = 5
BANDS, ROWS = 24, 5
COORDINATES = BANDS * ROWS
#: Rounds with further leaders.  Each costs at most one comparison per document and band.
FURTHER_LEADERS = 3
#: Darts that fill all coordinates in nearly every case; a document lacking some throws more.
DARTS = COORDINATES * (np.log(COORDINATES) + 3)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def elements(text: str | None) -> np.ndarray:
    """Distinct 64-bit numbers for the runs of five words; a run's second, third ... occurrence has its own.

    A text of one to four words is a single run.
    """
    words = np.array([xxhash.xxh3_64_intdigest(w) for w in (text or "").split()], np.uint64)
    if not len(words):
        return words
    n = min(WORDS, len(words))
    runs = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        runs = mixed(runs + words[i:len(words) - n + 1 + i])
    runs.sort()
    first = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
    occurrence = np.arange(len(runs)) - np.repeat(first, np.diff(np.r_[first, len(runs)]))
    return np.where(occurrence > 0, mixed(runs + occurrence.astype(np.uint64)), runs)


def signature(of: np.ndarray) -> np.ndarray:
    """Earliest dart in each coordinate, for a non-empty array of elements."""
    reach = DARTS / len(of)
    rank_of = lambda darts: -np.log(((mixed(darts) >> np.uint64(11)).astype(float) + 0.5) / 2**53)
    while True:
        hit = of[rank_of(mixed(of)) <= reach]
        throws = int(reach + 7 * np.sqrt(reach) + 7)
        darts = mixed(hit[:, None] + np.arange(throws, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        rank = rank_of(darts).cumsum(1)
        darts, rank = darts[rank <= reach], rank[rank <= reach]
        order = np.argsort(-rank, kind="stable")
        coordinate = (darts[order] >> np.uint64(20)) % np.uint64(COORDINATES)
        earliest, filled = np.zeros(COORDINATES, np.uint64), np.zeros(COORDINATES, bool)
        earliest[coordinate], filled[coordinate] = darts[order], True
        if filled.all():
            return earliest
        reach *= 2


def band_keys(text: str | None) -> np.ndarray:
    """One number for each band of the signature; none for a text without words."""
    of = elements(text)
    if not len(of):
        return np.zeros(0, np.int64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in signature(of).reshape(BANDS, ROWS).T:
        keys = mixed(keys + row)
    return keys.view(np.int64)


def text_key(text: Column) -> Column:
    """16 bytes that equal texts share; NULL counts as the empty text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def components(links: DataFrame) -> DataFrame:
    """Classes of nodes connected by ``links`` (a, b): one row (node, class) per node, class the least node."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
        "node", F.least("node", "least").alias("class"))
    while True:
        labels = stored(labels, "classes")
        heard = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("class").alias("heard")))
        nearer = labels.join(heard, F.col("node") == F.col("a")).select(
            "node", F.col("class").alias("old"), F.least("class", "heard").alias("class"))
        jump = labels.select(F.col("node").alias("_node"), F.col("class").alias("further"))
        moved = stored(nearer.join(jump, F.col("class") == F.col("_node")).select(
            "node", "old", F.least("class", "further").alias("class")), "classes")
        if moved.where(F.col("old") != F.col("class")).isEmpty():
            return labels
        labels = moved.select("node", "class")


def alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts have at least this weighted Jaccard similarity."""
    first = texts.select(F.col("key").alias("a"), F.col("elements").alias("_of_a"))
    second = texts.select(F.col("key").alias("b"), F.col("elements").alias("_of_b"))

    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series) -> pd.Series:
        def one(x: bytes, y: bytes) -> bool:
            both = np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)])
            both.sort(kind="stable")  # two sorted halves
            common = int((both[1:] == both[:-1]).sum())
            return common >= similarity * (len(both) - common) - 1e-9
        return pd.Series([one(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)

    return pairs.join(first, "a").join(second, "b").where(close("_of_a", "_of_b")).select(*pairs.columns)


def follow_leaders(bands: DataFrame, texts: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Compare the members of each band with some of them, one leader after the other.

    ``bands`` holds (band, key, class).  Returns the links found (a, b), and the rows of ``bands`` not yet compared with
    each other, in the classes that these links make.
    """
    found = []
    for _ in range(FURTHER_LEADERS):
        leader = F.min(F.struct(F.xxhash64("band", "key"), "key", "class"))  # another one in each band
        leaders = several_classes(bands, leader.alias("_first")).select(
            "band", F.col("_first.key").alias("leader"), F.col("_first.class").alias("led"))
        bands = stored(bands.join(leaders, "band"), "led_bands")
        pairs = bands.where("class != led").select(F.col("leader").alias("a"), F.col("key").alias("b"), "led", "class").distinct()
        found.append(stored(alike(pairs, texts, similarity), "links_to_further_leaders"))
        merged = components(found[-1].select(F.col("led").alias("a"), F.col("class").alias("b"))).withColumnRenamed("class", "merged")
        bands = bands.where("key != leader").join(merged, F.col("class") == F.col("node"), "left").select(
            "band", "key", F.coalesce("merged", "class").alias("class"))
    return reduce(DataFrame.union, found).select("a", "b"), stored(bands, "bands_left")


def several_classes(bands: DataFrame, *more: Column) -> DataFrame:
    """The bands whose members (band, key, class) belong to more than one class, with ``more`` aggregates."""
    return bands.groupBy("band").agg(F.min("class").alias("_least"), F.max("class").alias("_most"), *more).where("_least != _most")


def rare_pairs(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of ``members`` (key, class) in different classes, with all that have at least this similarity.

    With the elements of each text in one order, rarest first, the first element that two similar texts share stands
    so early in both that enough others can follow.
    """
    @F.pandas_udf("array<long>")
    def numbers(of: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(x, np.int64) for x in of], dtype=object)

    held = members.join(texts, "key").select("key", "class", numbers("elements").alias("of")).select(
        "key", "class", F.size("of").alias("n"), F.explode("of").alias("element"))
    often = held.groupBy("element").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.col("often").asc_nulls_first(), "element")) - 1
    early = lambda share: F.col("place") <= F.col("n") - F.ceil(share * F.col("n") - 1e-9)
    rare = stored(held.join(often, "element", "left").withColumn("place", place)
                  .where(F.col("often").isNotNull() & early(similarity)).drop("often"), "rare_elements")
    x, y = rare.where(early(2 * similarity / (1 + similarity))).alias("x"), rare.alias("y")  # x: the shorter text
    shorter = (F.col("x.n") < F.col("y.n")) | ((F.col("x.n") == F.col("y.n")) & (F.col("x.key") < F.col("y.key")))
    most = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    enough = (1 + similarity) * most >= similarity * (F.col("x.n") + F.col("y.n")) - 1e-9
    return (x.join(y, (F.col("x.element") == F.col("y.element")) & (F.col("x.class") != F.col("y.class")) & shorter & enough)
            .select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct())


def duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: doc_id, key (of the text), class_id and ``kept``.

    Documents are in one class when a chain of pairs with at least ``similarity`` connects them; class_id
    is the smallest doc_id in the class.  ``kept`` marks one text of each class under one doc_id: the
    smallest doc_id, with the smaller key if that doc_id has several texts.

    NULL, empty and blank texts are exact copies only of equal ones; repeated rows share a class; a class
    without any doc_id has a NULL class_id; an empty table gives an empty result; other columns are ignored.
    """
    text = F.col("text").cast("string")

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["bands"] = [band_keys(t) if isinstance(t, str) else [] for t in batch["text"].array]
            yield batch[["doc_id", "key", "bands"]].astype({"doc_id": "Int64"})

    signed = stored(docs.select(F.col("doc_id").cast("long"), text_key(text).alias("key"), text.alias("text"))
                    .mapInPandas(sign, "doc_id long, key binary, bands array<long>"), "signatures")
    distinct = stored(signed.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "distinct_texts")
    banded = distinct.select("key", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("key").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared = stored(banded.join(leaders, "band").select("band", "a", F.col("key").alias("b")), "shared_bands")
    pairs = stored(shared.where("a != b").select("a", "b").distinct(), "pairs")

    def dissect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["elements"] = [np.sort(elements(t)).tobytes() for t in batch["text"].array]
            yield batch[["key", "elements"]]

    wanted = distinct.join(shared.select(F.col("b").alias("key")).distinct(), "key").select(
        F.col("doc_id").alias("_id"), F.col("key").alias("_key"))
    whole = docs.select(F.col("doc_id").cast("long"), text_key(text).alias("key"), text.alias("text"))
    texts = whole.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left_semi")
    texts = stored(texts.select("key", "text").mapInPandas(dissect, "key binary, elements binary").dropDuplicates(["key"]), "elements")

    links = stored(alike(pairs, texts, similarity), "links_to_leaders")
    classes = components(links)
    # Members of a band that were only compared with its leader: find the links between their classes.
    followers = shared.where("a != b").join(classes, F.col("b") == F.col("node"), "left")
    further, left = follow_leaders(stored(followers.select("band", F.col("b").alias("key"), F.coalesce("class", "b").alias("class")), "followers"),
                                   texts, similarity)
    members = left.join(several_classes(left), "band", "left_semi").select("key", "class").distinct()
    last = stored(alike(rare_pairs(members, texts, similarity), texts, similarity), "last_links")
    classes = components(links.union(further).union(last))

    named = distinct.join(classes, F.col("key") == F.col("node"), "left").select(
        "key", F.coalesce("class", "key").alias("class"), "doc_id")
    first = named.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    marks = named.join(first, "class").select("key", "class_id", F.col("first.doc_id").alias("_kept_id"),
                                              (F.col("first.key") == F.col("key")).alias("_kept_text"))
    kept = F.col("_kept_text") & F.col("doc_id").eqNullSafe(F.col("_kept_id"))
    return signed.select("doc_id", "key").join(marks, "key").select("doc_id", "key", "class_id", kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep one document of each class of :func:`duplicate_classes`, and of repeated rows one."""
    kept = duplicate_classes(docs, similarity).where("kept").select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"))
    keyed = docs.withColumn("_text_key", text_key(F.col("text")))
    keyed = keyed.join(kept.distinct(), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left_semi")
    repeat = F.row_number().over(Window.partitionBy("doc_id", "_text_key").orderBy(F.lit(0)))
    return keyed.withColumn("_repeat", repeat).where("_repeat = 1").select(*docs.columns)
