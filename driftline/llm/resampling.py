"""Draws the documents that look most like a target collection, by importance resampling.

Texts are bags of hashed word runs.  A bucket's gain says how much more frequent it is in the target than in the raw
documents, and a document weighs the sum of its gains.  Seeded Gumbel noise on top makes the highest scores a draw
without replacement in proportion to the weights.

The draw needs the exact key at which it ends.  It is found without sorting all documents: every task reports the
median of its remaining keys, the median of these, weighted by how many keys each stands for, is at least a quarter
of all keys away from either end, and the side without the cutoff is discarded.  Only the drawn documents are sorted.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.scratch import stored

BUCKETS = 10_000
SEED = 2024
#: A-Z in lower case; a-z, digits and all bytes of non-ASCII characters as they are; any other byte separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def hashed_runs(text: bytes | None, longest: int) -> tuple[np.ndarray, int]:
    """CRC32 of all runs of 1 to ``longest`` consecutive words, joined by one space; and the number of words."""
    words = (text or b"").translate(WORD_BYTES).split()
    runs = list(map(zlib.crc32, words))
    found = [runs]
    for n in range(1, longest):  # a run's checksum goes on from that of the run one word shorter
        runs = [zlib.crc32(b" " + word, run) for run, word in zip(runs, words[n:])]
        found.append(runs)
    return np.concatenate([np.array(r, np.int64) for r in found]), len(words)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all ``texts`` fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"].array:
                runs, _ = hashed_runs(text, longest)
                np.add.at(total, runs % buckets, 1)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    counted = texts.select(F.col("text").cast("string").cast("binary").alias("text")).mapInPandas(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row for each bucket at most
        total[row["bucket"]] = row["n"]
    return total


def gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, every bucket counted once more."""
    raw_size, target_size = float(raw.sum() + len(raw)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * raw_size / ((s + 1) * target_size)))
                     for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel variate that depends on the seed and the id alone."""
    written = f"{seed}:{'' if doc_id is None else doc_id}"
    h = int(hashlib.sha256(written.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def weigh(docs: DataFrame, gain: np.ndarray, longest: int, seed: int) -> DataFrame:
    """doc_id, n_features, n_words, weight and score of every document."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"].array):
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                runs, words = hashed_runs(text, longest)
                weight = int(gain[runs % len(gain)].sum())
                rows.append((doc_id, len(runs), words, weight, weight + noise(doc_id, seed)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_features", "n_words", "weight", "score"]).astype({"doc_id": "Int64"})

    read = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string").cast("binary").alias("text"))
    return read.mapInPandas(score, "doc_id long, n_features long, n_words long, weight long, score long")


Key = tuple[int, int]


def beyond(key: Key) -> Column:
    """Whether a row's key (fall, id) comes after ``key``."""
    fall, doc_id = key
    return (F.col("fall") > fall) | ((F.col("fall") == fall) & (F.col("id") > doc_id))


def halves(keys: DataFrame, pivot: Key | None) -> list:
    """For each task, how many keys equal the pivot, and the number and the median of those before and after it."""
    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b.to_numpy(np.int64) for b in batches]
        own = np.concatenate(parts) if parts else np.zeros((0, 2), np.int64)
        own = own[np.lexsort((own[:, 1], own[:, 0]))]
        first, last = 0, 0
        if pivot is not None:
            fall, doc_id = own[:, 0], own[:, 1]
            first = int(((fall < pivot[0]) | ((fall == pivot[0]) & (doc_id < pivot[1]))).sum())
            last = first + int(((fall == pivot[0]) & (doc_id == pivot[1])).sum())
        yield pd.DataFrame([(side, len(part), *(part[len(part) // 2] if len(part) else (0, 0)))
                            for side, part in (("before", own[:first]), ("equal", own[first:last]), ("after", own[last:]))],
                           columns=["side", "n", "fall", "id"])

    return keys.mapInPandas(report, "side string, n long, fall long, id long").where("n > 0").collect()  # three rows a task


def key_at(keys: DataFrame, place: int) -> Key:
    """The ``place``-th (from 1) of all keys (fall, id) in ascending order."""
    stored_size, pivot, low, high = None, None, None, None
    while True:
        left = keys if low is None else keys.where(beyond(low))
        left = left if high is None else left.where(~beyond(high) & ~((F.col("fall") == high[0]) & (F.col("id") == high[1])))
        reports = halves(left, pivot)
        size = {side: sum(r["n"] for r in reports if r["side"] == side) for side in ("before", "equal", "after")}
        if place <= size["before"]:
            side, high = "before", pivot
        elif place <= size["before"] + size["equal"]:
            return pivot
        else:
            side, low, place = "after", pivot, place - size["before"] - size["equal"]
        if stored_size is None:
            stored_size = size[side]
        elif 8 * size[side] < stored_size:  # read no discarded keys again and again
            left = left.where(beyond(low)) if side == "after" else left.where(~beyond(high))
            keys, stored_size = stored(left, "remaining_keys"), size[side]
        medians, passed = sorted((r["fall"], r["id"], r["n"]) for r in reports if r["side"] == side), 0
        for fall, doc_id, n in medians:
            passed += n
            if 2 * passed >= size[side]:
                pivot = (fall, doc_id)
                break


def in_order(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``rank`` (from 1) in the given order, sorted in ranges and never in one task."""
    place = F.monotonically_increasing_id()
    ranged = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place), "sorted_ranges")
    part = F.shiftright("_place", 33)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))  # a row for each range
    return ranged.join(F.broadcast(before), part == F.col("_part")).withColumn(
        "rank", F.col("_before") + F.col("_place") - F.shiftleft("_part", 33) + 1).drop("_place", "_part", "_before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Every document's doc_id, n_features, weight and score, and its ``rank`` if it is among the drawn ones.

    ``percent`` of the documents with at least ``least_words`` words are drawn, those with the highest scores, ties to
    the smaller doc_id.  ``longest`` is the greatest number of words in a feature.

    NULL and empty texts have no features and weigh 0.  A NULL doc_id comes after all others among ties.  Repeated rows
    are drawn as often as they occur.  Empty tables give an empty result; other columns are ignored.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = stored(weigh(docs, gain, longest, seed), "scored_documents").withColumn("id", F.coalesce("doc_id", F.lit(2**63 - 1)))
    scored = scored.withColumn("fall", -F.col("score"))
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    wins = eligible & ~beyond(key_at(scored.where(eligible).select("fall", "id"), drawn))
    ranked = in_order(scored.where(wins).select(*columns, "id"), F.col("score").desc(), F.col("id"))
    ranked = ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))  # of repeated rows at the cutoff, some
    return ranked.unionByName(scored.where(~wins).select(*columns), allowMissingColumns=True)
