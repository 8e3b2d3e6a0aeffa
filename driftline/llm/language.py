"""Language of web pages by Bayesian fusion of evidence.

Four kinds of evidence are combined: how likely each language makes the page's text, the language its
markup declares, and how often the pages of its host and of its address suffix are in each language.
Host frequencies are smoothed towards those of the suffix and these towards those of all pages, so a host
with few pages says little.  A page's own first guess is left out of the frequencies it is judged by.
"""

from __future__ import annotations

import html as markup
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.llm.scratch import stored

BUCKETS = 8192
#: Runs of three letters that count in full; more text than that adds no certainty.
MOST_RUNS = 60
#: How often declared languages are right, and how many pages a prior from above weighs.
TRUST, PRIOR_PAGES = 0.9, 10.0

_HIDDEN = re.compile(r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>")
_DECLARED = r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-zA-Z]{2,3})"


def visible_text(page: str | None) -> str:
    """Text of an HTML page without tags, comments, scripts and styles."""
    return markup.unescape(_HIDDEN.sub(" ", page or ""))


def letter_runs(text: str | None) -> np.ndarray:
    """Count of each hashed run of three characters, in lower case."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if len(codes) < 3:
        return np.zeros(BUCKETS, np.int64)
    runs = (codes[:-2] * np.uint64(0x1F123BB5) + codes[1:-1] * np.uint64(0x5851F42D) + codes[2:]) * np.uint64(0x9E3779B97F4A7C15)
    return np.bincount((runs >> np.uint64(51)).astype(np.int64), minlength=BUCKETS)


@dataclass
class LetterModel:
    """Log-probability of each run of letters by language."""

    languages: list[str]
    log_p: np.ndarray

    def log_likelihood(self, text: str | None) -> np.ndarray:
        runs = letter_runs(text)
        n = runs.sum()
        return self.log_p @ runs * (min(n, MOST_RUNS) / n) if n else np.zeros(len(self.languages))


def fit_letters(docs: DataFrame) -> LetterModel:
    """Learn the model from all rows of ``docs`` (text, lang)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"].array, batch["lang"].array, strict=True):
                total[lang] = total.get(lang, 0) + letter_runs(text)
        for lang, runs in total.items():
            held = np.flatnonzero(runs)
            yield pd.DataFrame({"lang": lang, "bucket": held, "n": runs[held]})

    known = docs.where("text is not null and lang is not null").select("text", "lang")
    counts = known.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = counts.toPandas()  # at most BUCKETS rows for each language
    languages = sorted(rows["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[[languages.index(x) for x in rows["lang"]], rows["bucket"].to_numpy(int)] += rows["n"].to_numpy(float)
    return LetterModel(languages, np.log(table / table.sum(1, keepdims=True)))


def identify_languages(pages: DataFrame, model: LetterModel) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, host, declared, lang and score.

    ``lang`` is the likeliest of the model's languages, the first by name where several are, and ``score``
    its probability.  A NULL or empty page or address, and a declared language that the model doesn't know,
    are no evidence; pages without an address form one host.  Repeated rows count twice in the frequencies;
    an empty table, or a model without languages, gives an empty result; other columns are ignored.
    """
    languages = model.languages
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def text_evidence(of: pd.Series) -> pd.Series:
        return pd.Series([shared.value.log_likelihood(visible_text(x)) for x in of], dtype=object)

    names = F.array(*[F.lit(x) for x in languages]).cast("array<string>")
    declared = F.lower(F.regexp_extract("html", _DECLARED, 1))
    doubt = float(np.log((1 - TRUST) / max(1, len(languages) - 1)))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    seen = pages.select("page_id", host.alias("host"), F.nullif(declared, F.lit("")).alias("declared"),
                        text_evidence(F.col("html").cast("string")).alias("text"))
    said = F.when(F.array_contains(names, F.col("declared")), F.transform(names, lambda x: F.when(x == F.col("declared"), float(np.log(TRUST))).otherwise(doubt)))
    said = F.coalesce(said, F.transform(names, lambda x: F.lit(0.0)))
    seen = seen.withColumn("evidence", F.zip_with("text", said, lambda a, b: a + b)).drop("text")
    seen = stored(seen.where(F.size("evidence") > 0).withColumn("suffix", F.substring_index("host", ".", -1))
                  .withColumn("guess", F.array_position("evidence", F.array_max("evidence")).cast("int")), "page_evidence")

    tally = F.array(*[F.count_if(F.col("guess") == i + 1).cast("double") for i in range(len(languages))]).cast("array<double>")
    by_host = seen.groupBy("host", "suffix").agg(tally.alias("of_host"))
    by_suffix = seen.groupBy("suffix").agg(tally.alias("of_suffix"))
    overall = seen.agg(tally.alias("of_all")).first()["of_all"]  # one number for each language

    own = F.transform(names, lambda _, i: (i + 1 == F.col("guess")).cast("double"))

    def smoothed(counts: str | Column, above: Column) -> Column:
        others = F.zip_with(counts, own, lambda n, mine: n - mine)
        total = F.aggregate(others, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(others, above, lambda n, p: (n + PRIOR_PAGES * p) / (total + PRIOR_PAGES))

    flat = F.transform(names, lambda x: F.lit(1.0 / max(1, len(languages))))
    judged = (seen.join(by_host.join(by_suffix, "suffix").drop("suffix"), "host")
              .withColumn("prior", smoothed(F.array(*[F.lit(x) for x in overall]).cast("array<double>"), flat))
              .withColumn("prior", smoothed("of_suffix", F.col("prior")))
              .withColumn("prior", smoothed("of_host", F.col("prior")))
              .withColumn("log_p", F.zip_with("evidence", "prior", lambda e, p: e + F.log(p)))
              .withColumn("best", F.array_max("log_p")))
    weight = F.aggregate("log_p", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))
    return judged.select("page_id", "host", "declared", F.get(names, F.array_position("log_p", F.col("best")).cast("int") - 1).alias("lang"),
                         (1 / weight).alias("score"))
