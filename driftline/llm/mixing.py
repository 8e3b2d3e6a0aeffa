"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-sized word blocks.

Each source's target is its weight's share of all words, limited to ``max_passes`` times what the
source has; what exceeds the limit is shared again among the others.  The total is cut into blocks of
``BLOCK_WORDS`` words, and blocks are allocated to sources by highest quotients, then in the same way
to the shards of each source.  In a shard, documents lie on a line in a seeded order and the mix takes
the shard's quota as full passes plus one run of blocks from a seeded start.

Only a shard's own rows meet in one task.  The number of shards of a source and the size of a shard
both grow with the square root of the source, so a source holding a third of all rows is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.scratch import stored

BLOCK_WORDS = 32
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; NULL has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def apportion(cells: DataFrame, key: str, weight: str, seats: str, within: list[str]) -> DataFrame:
    """Add ``quota``: the integer share of ``seats`` of each cell by the Sainte-Laguë method.

    A cell with weight w competes with the quotients w/1, w/3, w/5, ... and the highest quotients win
    one seat each; equal quotients go to the smaller ``key``.  Seats that a cell wins in any case are
    counted at once, so the rows ranked are a few for each cell, however many seats there are.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    total, n = F.sum(weight).over(group), F.count(F.lit(1)).over(group)
    share = F.when(total > 0, F.col(weight) / total).otherwise(F.lit(0.0))
    ideal, slack = share * F.col(seats), share * n / 2 + 1
    cells = (cells.withColumn("_sure", F.greatest(F.floor(ideal - slack), F.lit(0)).cast("long"))
             .withColumn("_most", F.ceil(ideal + slack).cast("long"))
             .withColumn("_left", F.col(seats) - F.sum("_sure").over(group)))
    quotient = F.col(weight) / (2 * F.col("_k") + 1)
    order = group.orderBy(quotient.desc(), F.col(key), F.col("_k"))
    won = F.col("_k").isNotNull() & (F.row_number().over(order) <= F.col("_left")) & (F.col(weight) > 0)
    names = [c for c in cells.columns if c not in ("_sure", "_most", "_left")]
    return (cells.withColumn("_k", F.explode(F.sequence(F.col("_sure"), F.col("_most"))))
            .withColumn("_won", won.cast("long"))
            .groupBy(*names, "_sure").agg(F.sum("_won").alias("_won"))
            .select(*names, (F.col("_sure") + F.col("_won")).alias("quota")))


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources ``weights`` in turn, by code point of their names, the NULL source last."""
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name)
    values = F.array(*[F.lit(float(w)) for w in weights])
    return (sources.withColumn("source_no", number)
            .withColumn("weight", F.get(values, (number - 1) % len(weights))))


def targets(sources: DataFrame, max_passes: int) -> DataFrame:
    """Add ``target``: words due to each source, at most ``max_passes`` times ``source_words``.

    With sources in order of limit per weight, the level at which the rest would share what the
    limited ones leave is highest exactly where no further source hits its limit.
    """
    everything = Window.partitionBy(F.lit(0))
    limit = F.col("source_words") * max_passes
    order = everything.orderBy(limit / F.col("weight"), F.col("source_no"))
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_words").over(everything) - before) / weight_left
    return (sources.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(limit.cast("double"), F.col("_level") * F.col("weight"))).drop("_level"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_passes: int = 3,
                seed: int = 17) -> DataFrame:
    """Plan the mix: one row per row of ``docs`` with how often and which part of it the mix takes.

    Columns: doc_id, source, size (words), source_size, target (the source's), passes (how often the
    whole document is taken), head (further words taken from its start), run_start and run (a further
    run of words), taken (all words taken, repeats counted).

    NULL and empty texts have size 0 and are never taken; a NULL source is a source of its own; a row
    that occurs twice counts twice; an empty table gives an empty plan; other columns are ignored.
    Equal input and seed give equal plans.
    """
    measured = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix_sizes")
    sources = cyclic_weights(measured.groupBy("source").agg(F.sum("size").alias("source_words")), weights)
    blocks = F.round(F.sum("source_words").over(Window.partitionBy(F.lit(0))) / BLOCK_WORDS).cast("long")
    sources = apportion(targets(sources, max_passes).withColumn("blocks", blocks), "source_no", "target", "blocks", [])
    shards = F.greatest(F.ceil(F.sqrt(F.col("source_words") / (8 * BLOCK_WORDS))), F.lit(1)).cast("long")
    sources = stored(sources.select("source", "source_no", "source_words", "target",
                                    F.col("quota").alias("source_quota"), shards.alias("shards")), "mix_sources")
    named = sources.withColumnRenamed("source", "_source")
    placed = (measured.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("_order", F.xxhash64(F.lit(seed), "doc_id"))
              .withColumn("shard", F.pmod(F.col("_order"), F.col("shards"))))
    cells = placed.groupBy("source_no", "shard").agg(
        F.sum("size").alias("shard_words"), F.first("source_quota").alias("source_quota"))
    cells = apportion(cells, "shard", "shard_words", "source_quota", ["source_no"]).drop("source_quota")
    line = Window.partitionBy("source_no", "shard").orderBy(
        F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("a", F.coalesce(F.sum("size").over(line), F.lit(0)))
    words = F.least(F.col("quota") * BLOCK_WORDS, F.col("shard_words") * max_passes)
    has = F.col("shard_words") > 0
    start = F.pmod(F.xxhash64(F.lit(seed), "source_no", "shard"), F.col("shard_words"))
    mixed = (placed.join(cells, ["source_no", "shard"])
             .withColumn("passes", F.when(has, F.floor(words / F.col("shard_words"))).otherwise(0).cast("long"))
             .withColumn("rest", F.when(has, words % F.col("shard_words")).otherwise(0).cast("long"))
             .withColumn("from", F.when(has, start - start % BLOCK_WORDS).otherwise(0).cast("long"))
             .withColumn("b", F.col("a") + F.col("size")).withColumn("to", F.col("from") + F.col("rest")))
    zero = F.lit(0).cast("long")
    run_from, run_to = F.greatest("a", "from"), F.least("b", "to")
    head = F.greatest(F.least(F.col("b"), F.col("to") - F.col("shard_words")) - F.col("a"), zero)
    mixed = mixed.withColumn("head", head).withColumn("run", F.greatest(run_to - run_from, zero))
    taken = F.col("passes") * F.col("size") + F.col("head") + F.col("run")
    return mixed.select("doc_id", "source", "size", F.col("source_words").alias("source_size"), "target", "passes",
                        "head", F.greatest(run_from - F.col("a"), zero).alias("run_start"), "run", taken.alias("taken"))


def take_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a plan of :func:`mix_sources` to the documents it was made from.

    A document taken n times as a whole gives n equal rows, and each further part a row holding only
    the words taken, with their white space.  ``n_chars`` follows the text.
    """
    marks = (plan.where("taken > 0").groupBy("doc_id", "source", "size")
             .agg(*[F.first(c).alias(f"_{c}") for c in ("passes", "head", "run_start", "run")])
             .select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"),
                     "_passes", "_head", "_run_start", "_run"))
    same = (F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
            & (word_count(F.col("text")) == F.col("_size")))
    words = F.regexp_extract_all(F.col("text"), F.lit(f"[{SPACE}]*{WORD}"), F.lit(0))

    def part(start: Column, length: Column) -> Column:
        return F.when(length > 0, F.array(F.array_join(F.slice(words, (start + 1).cast("int"), length.cast("int")), "")))

    none = F.array().cast("array<string>")
    texts = F.concat(F.array_repeat(F.col("text"), F.col("_passes").cast("int")),
                     F.coalesce(part(F.lit(0), F.col("_head")), none),
                     F.coalesce(part(F.col("_run_start"), F.col("_run")), none))
    taken = docs.join(marks, same).withColumn("_text", F.explode(texts))
    return taken.select(*[F.col("_text").alias("text") if c == "text" else F.length("_text").cast("long").alias(c)
                          if c == "n_chars" else F.col(c) for c in docs.columns])
