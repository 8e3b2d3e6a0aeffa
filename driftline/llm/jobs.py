"""Corpus jobs over a folder of tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm import boilerplate, language, mixing, near_duplicates, neighbours, packing, quality, repeats, resampling, secrets, toxicity

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = TOKENIZER) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, sources weighing 5, 2, 1 in turn."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts by kind, all spans, and a digest of the strong ones."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    strong = F.filter("spans", lambda s: s["rank"] < 3)
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_written(strong), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))


def identify_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, from its text, markup, address and host."""
    return language.identify_languages(table(spark, folder, "pages"), language.fit_letters(table(spark, folder, "documents")))


def _labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Labels to learn from; the held-out quarter of the documents is left out."""
    labels = table(spark, folder, "labels").select("doc_id", F.col(column).alias("label"))
    return labels.where(~held_out(F.col("doc_id")))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def score_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; 0.7 and more counts as good."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, _labels(spark, folder, "quality"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= 0.7).cast("int").alias("predicted"))


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file())


def nearest_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def score_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; 0.3 and more counts as toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, _labels(spark, folder, "toxic"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document; ``kept`` marks the one that stays."""
    return near_duplicates.duplicate_classes(table(spark, folder, "documents")).select("doc_id", "class_id", "kept")


def drop_recurring_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines and sentences that recur across documents."""
    return boilerplate.drop_recurring_lines(table(spark, folder, "documents").select("doc_id", "text"))


def resample_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents drawn for its likeness to the benchmark texts, with everyone's scores."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def remove_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because a window of 35 words around them occurs elsewhere, and a digest of the rest."""
    left = repeats.remove_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
