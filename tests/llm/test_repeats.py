"""Removal of repeated windows against counting all windows, over made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from driftline.llm import repeats

DOCS = "doc_id long, text string, start int, n_words string"


def plain(texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    runs = [[tuple(w[i:i + 35]) for i in range(len(w) - 34)] for w in words]
    times, out = Counter(run for of in runs for run in of), []
    for w, of in zip(words, runs):
        gone = {j for i, run in enumerate(of) if times[run] > 1 for j in range(i, i + 35)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def made(seed):
    """Texts that share passages of 20 to 90 words, copies with single changes, loops and neighbours of every limit."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcé") for _ in range(r.randint(1, 6)))
    fresh = lambda n: [word() for _ in range(n)]
    passages = [fresh(n) for n in (20, 34, 35, 36, 60, 90)]
    texts = []
    for i in range(160):
        parts = fresh(r.randint(0, 60))
        for _ in range(r.randint(0, 3)):
            parts += r.choice(passages) + fresh(r.randint(0, 40))
        texts.append(parts)
    page = fresh(200)
    for i in range(12):
        copy = list(page)
        copy[r.randrange(200)] = word() + "x"
        texts.append(copy)
    texts += [page, page, ["so"] * 35, ["so"] * 34, ["la", "li"] * 40, ["na"] * 36, fresh(3000)]
    return [r.choice([" ", "\n", " \t"]).join(t) for t in texts] + [None, "", " \n", "no break\x85here " * 40]


@pytest.mark.parametrize("shard", [4096, 3])  # 3: most grams are too busy for an index
def test_equals_counting_all_windows(spark, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD", shard)
    texts = made(shard)
    frame = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], DOCS).repartition(6)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(frame).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts)
    assert sum(r[1] for r in got.values()) > 5000


def test_index_counts_runs():
    r = np.random.default_rng(4)
    symbols = np.r_[r.integers(1, 5, 700), 0]
    index = repeats.Index(symbols, 12)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, 12)
    for times in (1, 2, 5):
        for run, length in zip(windows[::9], index.matched(windows[::9], times)):
            occurs = [sum((symbols[i:i + n] == run[12 - n:]).all() for i in range(len(symbols) - n + 1)) >= times for n in range(1, 13)]
            assert length == (occurs.index(False) if False in occurs else 12)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = " ".join(map(str, range(50)))
    frame = spark.createDataFrame([(1, text, 0, ""), (1, text, 0, ""), (None, "a b", 0, ""), (None, text + " end", 0, ""), (2**60 + 1, "x", 0, "")], DOCS)
    got = sorted(((r.doc_id, r.n_removed, r.text) for r in repeats.remove_repeats(frame).collect()), key=str)
    assert got == sorted([(1, 50, ""), (1, 50, ""), (None, 0, "a b"), (None, 50, "end"), (2**60 + 1, 0, "x")], key=str)
    assert repeats.remove_repeats(frame.limit(0)).isEmpty()
