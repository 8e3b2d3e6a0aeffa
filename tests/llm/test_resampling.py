"""Importance resampling against a plain version, over made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from driftline.llm import resampling

LETTERS = "abcdeé1"


def texts(seed, count, longest=60):
    r = random.Random(seed)
    return ["".join(r.choice([" ", ", ", "\n", "-"]) + "".join(r.choice(LETTERS + "BÉ") for _ in range(r.randint(1, 3)))
                    for _ in range(r.randint(0, longest))) for _ in range(count)]


def plain(docs, target, longest, percent=10, buckets=10_000):
    def features(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)

    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = (Counter(bucket(f) for text in of for f in features(text)[0]) for of in ([d[1] for d in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    out, keys = {}, []
    for doc_id, text in docs:
        found, words = features(text)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(found), weight, score, None]
        if words >= 20:
            keys.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(keys)[:len(keys) * percent // 100], 1):
        out[doc_id][3] = rank
    return out


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_plain_version(spark, longest):
    docs = [*enumerate(texts(1, 700)), (1000, None), (1001, ""), (1002, "x " * 50_000), (-5, "a1 " * 30)]
    target = [*texts(2, 20), None]
    frame = spark.createDataFrame([(i, t, "en", 1) for i, t in docs], "doc_id long, text string, score string, rank int").repartition(7)
    drawn = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    assert {r[0]: list(r[1:]) for r in drawn.collect()} == plain(docs, target, longest)


@pytest.mark.parametrize("count,few", [(1, 1), (2, 2), (500, 3), (3000, 10**6)])
def test_cutoff_key_of_any_place(spark, count, few):
    r = random.Random(count)
    keys = [(r.randint(-few, few), r.randint(0, few)) for _ in range(count)]
    frame = spark.createDataFrame(keys, "fall long, id long").repartition(5).cache()
    for place in {1, count // 3 or 1, count}:
        assert resampling.key_at(frame, place) == sorted(keys)[place - 1]


def test_repeated_rows_and_empty_tables(spark):
    same = spark.createDataFrame([(1, "word " * 25)] * 30 + [(None, "other " * 25)], "doc_id long, text string")
    out = resampling.resample(same, same.limit(0)).collect()
    assert len(out) == 31 and sorted(r["rank"] for r in out if r["rank"]) == [1, 2, 3]
    assert resampling.resample(same.limit(0), same).isEmpty()
