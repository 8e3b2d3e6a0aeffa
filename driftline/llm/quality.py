"""Quality classifier: histogram gradient-boosted trees over document statistics.

The trees are complete binary trees kept as flat arrays, node i having the children 2i+1 and 2i+2, so a
batch of documents moves down all of them one level at a time in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = ("log_bytes", "log_words", "word_bytes", "distinct_words", "letters", "capitals", "digits", "spaces",
              "marks", "other_bytes", "log_lines", "repeated_lines", "words_ending_in_marks", "longest_word")
BINS = 64

#: Class of each byte of UTF-8: 0 letter, 1 capital, 2 digit, 3 white space, 4 punctuation, 5 beyond ASCII
_CLASS = np.array([5 if b > 127 else 1 if chr(b).isupper() else 0 if chr(b).isalpha() else 2 if chr(b).isdigit()
                   else 3 if chr(b).isspace() else 4 for b in range(256)], np.uint8)


def statistics(text: str | None) -> list[float]:
    """The values named in ``STATISTICS``; NULL counts as the empty text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words, lines = raw.split(), raw.split(b"\n")
    n, w = max(1, len(raw)), max(1, len(words))
    kinds = np.bincount(_CLASS[np.frombuffer(raw, np.uint8)], minlength=6)
    ends = _CLASS[np.frombuffer(b"".join([x[-1:] for x in words]), np.uint8)] == 4
    return [np.log1p(len(raw)), np.log1p(len(words)), len(raw) / w, len(set(words)) / w, kinds[0] / n, kinds[1] / n,
            kinds[2] / n, kinds[3] / n, kinds[4] / n, kinds[5] / n, np.log1p(len(lines)),
            1 - len(set(lines)) / len(lines), ends.sum() / w, max(map(len, words), default=0)]


@dataclass
class Trees:
    """Boosted trees: ``feature`` and ``threshold`` by tree and inner node, ``value`` by tree and leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        tree, rows = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(tree)), np.int64)
        inner = self.feature.shape[1]
        while inner and len(tree) and node.size and node[0, 0] < inner:
            node = 2 * node + 1 + (x[rows, self.feature[tree, node]] > self.threshold[tree, node])
        return 1 / (1 + np.exp(-self.start - self.value[tree, node - inner].sum(1)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, ridge: float = 2.0) -> Trees:
    """Fit boosted trees to labels 0 and 1 by histograms of gradients over quantile bins."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T] if len(x) else []
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T, strict=True)], 1) if len(x) else x
    share = (y.sum() + 0.5) / (len(y) + 1)
    start, inner, width = float(np.log(share / (1 - share))), 2 ** depth - 1, x.shape[1]
    if not 0 < y.sum() < len(y):
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    score, fitted = np.full(len(y), start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * width + np.arange(width)) * BINS + binned
            g, h = (np.bincount(cell.ravel(), np.repeat(v, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(2)
                    for v in (gradient, weight))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g ** 2 / (all_h + ridge)
            best = gain.reshape(nodes, -1).argmax(1)
            for i, (f, b) in enumerate(zip(*np.divmod(best, BINS), strict=True)):
                if gain[i, f, b] > 1e-6 and b < len(edges[f]):
                    feature[first + i], threshold[first + i] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + ridge)
        score += value[leaf]
        fitted.append((feature, threshold, value))
    return Trees(*(np.stack(part) for part in zip(*fitted, strict=True)), start)


def text_statistics(text: Column) -> Column:
    """The values named in ``STATISTICS`` as an array, for each text."""

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts.tolist()], dtype=object)

    return of(text.cast("string"))


def fit_quality(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> Trees:
    """Fit the classifier to the rows of ``docs`` that ``labels`` (doc_id, label 0 or 1) marks.

    At most ``max_examples`` labels are used, chosen by a hash of their doc_id.
    """
    labels = labels.where("doc_id is not null and label is not null")
    chosen = (labels.select(F.col("doc_id").alias("_id"), F.col("label").cast("double").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id", "label").limit(max_examples))
    marked = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    rows = marked.select("doc_id", "label", text_statistics(F.col("text")).alias("x")).collect()  # at most max_examples
    rows.sort(key=lambda r: (r["doc_id"], r["label"], r["x"]))
    return fit_trees(np.array([r["x"] for r in rows], float).reshape(-1, len(STATISTICS)), np.array([r["label"] for r in rows], float))


def score_quality(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """Score every row of ``docs``: its own columns and ``quality``, 0 to 1, higher for likelier good text.

    A NULL text is scored as an empty one.  Without labels of both kinds every score is the share of good
    ones, or one half.  Repeated rows get equal scores; an empty table gives an empty result; a ``quality``
    column is replaced.
    """
    trees = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels, **settings))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([statistics(t) for t in texts.tolist()], float).reshape(-1, len(STATISTICS))
        return pd.Series(trees.value.predict(x))

    return docs.withColumn("quality", score(F.col("text").cast("string")))
