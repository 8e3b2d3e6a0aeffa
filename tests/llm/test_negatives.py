"""Hard negatives against all pairs, over made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftline.llm import negatives

ROWS = "vec_id long, embedding array<float>, label int, score string, anchor string"


def plain(rows, step):
    """All pairs scored, with integers."""
    kept = [(i, np.floor(256 * np.array(x, float)).astype(np.int64), c) for i, x, c, *_ in rows if c is not None and x is not None]
    out = []
    for anchor, a, label in kept:
        if anchor % step:
            continue
        scored = sorted((-int(a @ x), i, c == label) for i, x, c in kept if i != anchor)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [(i, -n) for n, i, same in scored if not same and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(anchor, positive, rank, i, -p, n) for rank, (i, n) in enumerate(fits[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("dimension,spread", [(64, 0.3), (70, 1.5), (3, 0.5)])
def test_equals_all_pairs(spark, dimension, spread):
    r = np.random.default_rng(dimension)
    centres = r.standard_normal((6, dimension))
    vectors = np.float32([centres[i % 6] + spread * r.standard_normal(dimension) for i in range(900)])
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[100:180] = vectors[100]  # many equal vectors
    vectors[7] = 0
    rows = [(i, v.tolist(), int(r.integers(4)) if i % 5 == 0 else i % 6, "x", "y") for i, v in enumerate(vectors)]
    rows += [(2000, None, 1, "x", "y"), (2010, rows[0][1], None, "x", "y")]
    found = negatives.hard_negatives(spark.createDataFrame(rows, ROWS).repartition(5), F.col("vec_id") % 30 == 0)
    assert sorted(tuple(x) for x in found.collect()) == plain(rows, 30)


def test_intervals_hold_every_score_and_rule_most_out(spark):
    r = np.random.default_rng(1)
    rows = [(i, (r.standard_normal(64) / 8).tolist(), 0, "", "") for i in range(2000)]
    encoded = negatives.encode(spark.createDataFrame(rows, ROWS).select("vec_id", "embedding", F.col("label").cast("long"), F.lit(True).alias("anchor")), 64, 256)
    block = negatives.Vectors(encoded.toPandas())
    for a in range(0, 2000, 200):
        whole = block.whole[a].astype(float)
        low, high = block.intervals(whole @ negatives.rotation(64), np.arange(2000))
        scores = block.whole @ whole
        assert (low <= scores).all() and (scores <= high).all()
        assert negatives.possible(low, high, -np.inf, np.inf, 1).sum() < 200


def test_odd_rows(spark):
    one = [0.5] * 4
    rows = [(0, one, 1), (0, one, 1), (1, one, 1), (2, [0.4] * 3, 2), (3, [0.3, float("nan"), 0.1, 0.1], 2), (4, [0.3, None], 2), (5, [], 2),
            (6, [float("inf")] * 4, 2), (None, one, 2), (7, [0.4] * 4, 2)]
    frame = spark.createDataFrame([(*row, "", "") for row in rows], ROWS)
    found = negatives.hard_negatives(frame, F.col("vec_id") == 0)
    assert [tuple(x) for x in found.orderBy("rank").collect()] == [(0, 1, 1, 7, 65536, 52224), (0, 1, 2, 2, 65536, 39168)]
    assert negatives.hard_negatives(frame.limit(0), F.col("vec_id") == 0).isEmpty()
