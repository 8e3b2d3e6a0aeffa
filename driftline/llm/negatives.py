"""Hard negatives: for an anchor and a positive, the nearest vectors of other labels that stay clearly below the positive.

Vectors are scaled and rounded down to integers, so every score is an exact integer.  Few pairs are scored, though.
Each vector is turned by one fixed rotation and stored as a bit per component, which name a corner of the cube, and its
alignment: how far the vector goes along that corner.  What the corner leaves out gets bits of its own, and so on for
``CODES`` codes.  Counting common bits gives an anchor's product with every corner.  The last rest is at right angles to
its corner, so by the Cauchy-Schwarz inequality it moves the score by a known amount at most.  Only vectors whose
interval could still hold one of the wanted scores are scored.

Anchors meet vectors in blocks.  A block holds at most ``BLOCK`` of either, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.scratch import stored

BLOCK = 2**16
SCALE = 256
CODES = 4  # each leaves out about 0.6 of what the one before it left
PLANES = 6  # bits that an anchor's components are rounded to for estimates
ENCODED = "vec_id long, label long, anchor boolean, vector binary, codes binary, along binary, aside double"


def rotation(dimension: int) -> np.ndarray:
    """A fixed orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(dimension).standard_normal((dimension, dimension)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    held = np.packbits(bits, axis=1)
    return np.pad(held, ((0, 0), (0, -held.shape[1] % 8))).view(np.uint64)


def encode(vectors: DataFrame, dimension: int, scale: int) -> DataFrame:
    """Each vector as integers (in single precision), with its codes and alignments; shorter ones end in zeros."""
    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = rotation(dimension)
        for batch in batches:
            whole = np.zeros((len(batch), dimension))
            for row, x in zip(whole, batch.pop("embedding").array):
                row[:len(x)] = np.floor(scale * np.asarray(x, float))
            rest, codes, along = whole @ turn, [], np.zeros((len(batch), CODES))
            for i in range(CODES):
                codes.append(packed(rest > 0))
                along[:, i] = np.abs(rest).sum(axis=1) / np.sqrt(dimension)
                rest -= np.where(rest > 0, 1, -1) * (along[:, i:i + 1] / np.sqrt(dimension))
            batch["vector"] = [row.tobytes() for row in whole.astype(np.float32)]
            batch["codes"] = [row.tobytes() for row in np.hstack(codes)]
            batch["along"] = [row.tobytes() for row in along]
            batch["aside"] = np.linalg.norm(rest, axis=1)
            yield batch

    return vectors.mapInPandas(coded, ENCODED)


class Vectors:
    """Encoded vectors of one block."""

    def __init__(self, rows: pd.DataFrame):
        words = lambda column, kind: np.frombuffer(b"".join(rows[column]), kind).reshape(len(rows), -1)
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.whole, self.along = words("vector", np.float32), words("along", float)
        self.codes = words("codes", np.uint64).reshape(len(rows), CODES, -1)
        self.ones = np.bitwise_count(self.codes).sum(axis=2, dtype=np.int64)
        self.aside = rows["aside"].to_numpy()

    def intervals(self, turned: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of the vectors ``at`` with an anchor, given as rotated."""
        least, step = turned.min(), max(np.ptp(turned), 1e-9) / (2**PLANES - 1)
        levels = np.rint((turned - least) / step).astype(np.int64)
        rounded = least + step * levels
        codes, common = self.codes[at], np.zeros((len(at), CODES), np.int64)
        for plane in range(PLANES):
            common += np.bitwise_count(codes & packed((levels >> plane & 1)[None] > 0)).sum(axis=2, dtype=np.int64) << plane
        corners = (2 * (least * self.ones[at] + step * common) - rounded.sum()) / np.sqrt(len(turned))
        along, off, square = self.along[at], np.linalg.norm(turned - rounded), turned @ turned
        left_out = self.aside[at] * np.sqrt(np.maximum(0, square - np.maximum(0, np.abs(corners[:, -1]) - off) ** 2))
        middle, total = (along * corners).sum(axis=1), along.sum(axis=1)
        reach = total * off + left_out + 1e-6 * (1 + np.sqrt(square) * total)  # the last part is for the rounding of doubles
        return middle - reach, middle + reach


def possible(low: np.ndarray, high: np.ndarray, least: float, most: float, count: int) -> np.ndarray:
    """Which intervals may hold one of the ``count`` greatest scores between ``least`` and ``most``."""
    within = low[(low >= least) & (high <= most)]
    floor = np.partition(within, -count)[-count] if len(within) >= count else -np.inf
    return (high >= max(least, floor)) & (low <= most)


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the greatest ``count`` scores, greatest first, ties to the smaller id."""
    at = np.flatnonzero(scores >= np.partition(scores, -count)[-count]) if len(scores) > count else np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:count]]


def search(anchors: DataFrame, vectors: DataFrame, dimension: int, count: int, same_label: bool) -> DataFrame:
    """For every row of ``anchors``, the first ``count`` vectors of its label, or of others, with scores from ``least`` to ``most``.

    An anchor may come with several ranges of scores, told apart by ``asked``.
    """
    blocks = lambda rows: -(-rows.count() // BLOCK)
    shards = max(4 * vectors.sparkSession.sparkContext.defaultParallelism, blocks(vectors))
    groups = max(1, blocks(anchors))
    dealt = lambda name, n: F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(n)).cast("int").alias(name)
    each = lambda name, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    left = anchors.select("*", dealt("group", groups)).select("*", each("shard", shards))
    right = vectors.select("*", dealt("shard", shards)).select("*", each("group", groups))

    def score(asking: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(rows):
            block, turn = Vectors(rows), rotation(dimension)
            for anchor, own in asking.groupby("vec_id"):
                whole = np.frombuffer(own["vector"].iloc[0], np.float32).astype(float)
                at = np.flatnonzero((block.ids != anchor) & ((block.labels == own["label"].iloc[0]) == same_label))
                low, high = block.intervals(whole @ turn, at)
                ranges = list(zip(own["asked"], own["least"], own["most"]))
                wanted = np.logical_or.reduce([possible(low, high, least, most, count) for _, least, most in ranges])
                at = at[wanted]
                scores = block.whole[at].astype(float) @ whole
                for asked, least, most in ranges:
                    fits = np.flatnonzero((scores >= least) & (scores <= most))
                    first = fits[best(scores[fits], block.ids[at[fits]], count)]
                    found += [(anchor, asked, i, s) for i, s in zip(block.ids[at[first]], scores[first])]
        return pd.DataFrame(found, columns=["anchor_id", "asked", "vec_id", "score"]).astype(
            {"anchor_id": int, "asked": int, "vec_id": int, "score": int})

    met = left.groupBy("shard", "group").cogroup(right.groupBy("shard", "group"))
    found = met.applyInPandas(score, "anchor_id long, asked long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "asked").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90, scale: int = SCALE) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score for the rows of ``vectors`` that are anchors.

    ``vectors`` has vec_id, embedding and label.  Scores are inner products of vectors times ``scale``, rounded down
    componentwise; they are exact while a component stays within 2**24.  An anchor's positives are the rows of its label
    with the highest scores, and a positive's negatives those of other labels with the highest scores between
    ``least_percent`` and ``most_percent`` of the positive's.  Ties go to the smaller vec_id.

    Rows without id, label or vector, or with a component that is NULL or not finite, take no part.  Repeated rows count
    as different vectors, but an id is an anchor only once, with its smallest label and vector.  Shorter vectors count as
    ending in zeros.  An anchor without positives, and a positive without negatives, give no row; an empty table gives an
    empty result.  Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", is_anchor.alias("anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding"))
    dimension = max(1, rows.agg(F.max(F.size("embedding"))).first()[0] or 0)
    encoded = stored(encode(rows, dimension, scale), "encoded_vectors")
    own = encoded.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own"))
    anchors = stored(own.select("vec_id", "own.*"), "anchors")
    near = stored(search(anchors.select("*", F.lit(0).alias("asked"), F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("most")),
                         encoded.drop("anchor"), dimension, positives, True), "positives")
    near = near.select("anchor_id", F.col("rank").alias("asked"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    share = lambda percent: F.col("positive_score") * percent / 100
    ranges = near.select(F.col("anchor_id").alias("vec_id"), "asked", share(least_percent).alias("least"), share(most_percent).alias("most"))
    far = search(anchors.join(ranges, "vec_id"), encoded.drop("anchor"), dimension, negatives, False)
    return far.join(near, ["anchor_id", "asked"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                                                         "positive_score", F.col("score").alias("negative_score"))
