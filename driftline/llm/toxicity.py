"""Toxicity by nearest labelled examples.

A document's score comes from its nearest labelled examples by TF-IDF cosine, each voting with its
similarity.  The vocabulary is the set of words whose presence in the examples depends on the label.
Document frequencies are counted over the whole corpus.  The examples lie in an inverted index of
blocks: for each block, the highest weight of every word bounds the cosine that any example of the block
can reach, and a block is scored only for documents whose bound beats their k-th best cosine so far.  The
neighbours are therefore exactly those of a full comparison.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.llm.scratch import stored

WORD = re.compile(r"\w+")
BLOCK = 64


def learnable(doc_id: Column) -> Column:
    """Rows whose labels may be used for learning; the others are held out."""
    return F.crc32(doc_id.cast("string")) % 4 != 2


@dataclass
class ExampleIndex:
    """Labelled examples in blocks of ``BLOCK``, each with the words it holds and their weights."""

    words: dict[str, int]
    idf: np.ndarray
    labels: np.ndarray
    block_words: list[np.ndarray]
    block_weights: list[np.ndarray]
    block_max: np.ndarray
    base_rate: float
    k: int

    def nearest(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cosine and number of the ``k`` nearest examples of each row of ``docs`` (unit vectors).

        Examples with cosine 0 are no neighbours; they show as cosine 0 and number -1.
        """
        best = np.zeros((len(docs), self.k), np.float32)
        number = np.full((len(docs), self.k), -1)
        bounds = docs @ self.block_max
        for block in np.argsort(-bounds.sum(0), kind="stable"):
            rows = np.flatnonzero(bounds[:, block] > best[:, -1])
            if len(rows):
                cosine = docs[np.ix_(rows, self.block_words[block])] @ self.block_weights[block]
                all_cosines = np.hstack([best[rows], cosine])
                numbers = np.hstack([number[rows], np.broadcast_to(np.arange(cosine.shape[1]) + block * BLOCK, cosine.shape)])
                order = np.argsort(-all_cosines, axis=1, kind="stable")[:, :self.k]
                best[rows] = np.take_along_axis(all_cosines, order, 1)
                number[rows] = np.take_along_axis(numbers, order, 1)
        number[best <= 0] = -1
        return best, number

    def vectors(self, texts: list[str | None]) -> np.ndarray:
        """Unit TF-IDF vectors over the index's words; a text without any of them is all zero."""
        out = np.zeros((len(texts), len(self.idf)), np.float32)
        for row, text in enumerate(texts):
            for word, n in word_counts(text, self.words).items():
                out[row, self.words[word]] = 1 + np.log(n)
        out *= self.idf
        length = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, length, out=out, where=length > 0)

    def scores(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Score of each text, and its nearest example's number (-1: none)."""
        cosine, number = self.nearest(self.vectors(texts))
        votes = cosine.astype(float) ** 2
        # one vote of the size of a weak match for what is usual among texts without any such word
        score = ((votes * self.labels[number]).sum(1) + 0.1 * self.base_rate) / (votes.sum(1) + 0.1)
        return score, number[:, 0]


def word_counts(text: str | None, known: dict[str, int]) -> Counter:
    return Counter(filter(known.__contains__, WORD.findall(text.lower()))) if text else Counter()


def telling_words(examples: DataFrame, most: int, least_texts: int = 6, least_chi2: float = 60.0) -> list[str]:
    """Words whose presence depends on the label by a chi-squared test, the strongest ``most`` of them.

    Texts are counted by the least hash of their runs of three words, which near copies mostly share: words that only
    the copies of one text have in common say nothing about others.
    """
    texts = examples.select("label", F.expr(r"regexp_extract_all(lower(text), '(?U)\\w+', 0)").alias("words"))
    runs = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    texts = texts.select("label", F.array_distinct("words").alias("words"), F.array_min(runs).alias("origin"))
    rows, pos = (F.lit(float(x)) for x in texts.groupBy("origin").agg(F.max("label").alias("label")).agg(
        F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first())
    table = (texts.select("label", "origin", F.explode("words").alias("word"))
             .groupBy("word", "origin").agg(F.max("label").alias("label"))
             .groupBy("word").agg(F.count("label").alias("seen"), F.sum("label").alias("hit")).where(F.col("seen") >= least_texts))
    seen, hit = F.col("seen").cast("double"), F.col("hit").cast("double")
    chi2 = rows * (hit * rows - seen * pos) ** 2 / F.nullif(seen * pos * (rows - seen) * (rows - pos), F.lit(0.0))
    strong = table.where(chi2 >= least_chi2).orderBy(chi2.desc(), "word").limit(most)
    return [r["word"] for r in strong.select("word").collect()]


def document_frequencies(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many rows of ``docs`` each of ``words`` occurs; 0 is left out."""
    known = dict.fromkeys(words, 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"].array:
                if isinstance(text, str):
                    seen.update(set(filter(known.__contains__, WORD.findall(text.lower()))))
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())}).astype({"word": "object", "n": "int64"})

    found = docs.select(F.col("text").cast("string")).mapInPandas(count, "word string, n long")
    return {r["word"]: r["n"] for r in found.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def build_index(docs: DataFrame, labels: DataFrame, k: int = 15, max_examples: int = 8192, max_words: int = 1024) -> ExampleIndex:
    """Index the rows of ``docs`` that ``labels`` (doc_id, label 0 or 1) marks; all of ``docs`` weighs the words.

    At most ``max_examples`` examples are kept, by a hash of their doc_id, and ``max_words`` words: these
    bound the index, which every task holds.  Only the examples are sampled; frequencies cover all rows.
    """
    labels = labels.where("doc_id is not null and label is not null")
    order = labels.select(F.xxhash64("doc_id").alias("h")).orderBy("h").limit(max_examples)
    last = order.agg(F.max("h")).first()[0]
    chosen = labels.where(F.xxhash64("doc_id") <= F.lit(last)).select(
        F.col("doc_id").alias("_id"), F.col("label").cast("long").alias("label"))
    sample = stored(docs.where("text is not null").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
                    .select("text", "label"), "toxicity_examples")
    words = sorted(telling_words(sample, max_words))
    seen = document_frequencies(docs, words)
    total = docs.count()
    known = {w: i for i, w in enumerate(words)}
    idf = np.array([np.log((1 + total) / (1 + seen.get(w, 0))) + 1 for w in words], np.float32)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [word_counts(text, known) for text in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "words": [[known[w] for w in x] for x in held], "n": [list(x.values()) for x in held]})

    rows = sample.mapInPandas(count, "label long, words array<int>, n array<int>").collect()  # at most max_examples
    blank = [r["label"] for r in rows if not r["words"]]
    rows = sorted((r for r in rows if r["words"]), key=lambda r: (sorted(r["words"], key=lambda w: -idf[w]), r["n"], r["label"]))
    weights = np.zeros((len(words), len(rows)), np.float32)
    for column, r in enumerate(rows):
        weights[r["words"], column] = (1 + np.log(np.array(r["n"]))) * idf[r["words"]]
        weights[:, column] /= np.linalg.norm(weights[:, column])
    block_words, block_weights, block_max = [], [], [np.zeros((len(words), 0), np.float32)]
    for at in range(0, len(rows), BLOCK):
        part = weights[:, at:at + BLOCK]
        held = np.flatnonzero(part.any(1))
        block_words.append(held)
        block_weights.append(np.ascontiguousarray(part[held]))
        block_max.append(part.max(1, keepdims=True))
    return ExampleIndex(known, idf, np.array([r["label"] for r in rows] + [0], float), block_words, block_weights,
                        np.hstack(block_max), float(np.mean(blank)) if blank else 0.0, k)


def score_toxicity(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """Score every row of ``docs``: its own columns and ``toxicity``, 0 to 1, higher for likelier toxic.

    A NULL or empty text, and one without any telling word, gets the rate of toxic examples among those
    without such words.  Without labelled examples of both kinds every score is that rate, or 0.  Repeated
    rows get equal scores; an empty table gives an empty result; a ``toxicity`` column is replaced.
    """
    index = docs.sparkSession.sparkContext.broadcast(build_index(docs, labels, **settings))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        values = texts.tolist()
        parts = [index.value.scores(values[at:at + 512])[0] for at in range(0, len(values), 512)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return docs.withColumn("toxicity", score(F.col("text").cast("string")))
