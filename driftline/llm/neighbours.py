"""Approximate nearest neighbours by inner product: a navigable small-world graph for each shard.

Vectors are dealt to shards of about ``SHARD_ROWS`` rows.  A shard's graph is kept as flat arrays: for
each layer its members and a table of neighbour numbers.  Every layer above the first holds a sixteenth
of the one below.  A query descends greedily to the lowest layer and keeps a beam of the best vectors
there; the results of all shards are merged and scored in double precision.

Queries and shards meet in blocks of bounded size, so a task holds one shard and one block of queries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.scratch import stored

SHARD_ROWS = 4096
QUERY_BLOCK = 1024
LINKS = 16
SHRINK = 16
BEAM = 96

GRAPH = "shard long, ids binary, vectors binary, layers array<struct<members:binary,links:binary>>"
FOUND = "query_id long, vec_id long, score double"


def diverse_links(x: np.ndarray, links: int = LINKS) -> np.ndarray:
    """Neighbour table of one layer: row i holds up to 2 * ``links`` numbers of rows near i, then -1.

    Of a row's nearest rows, those are linked first that are nearer to it than to any row linked before;
    links back from other rows follow.
    """
    n = len(x)
    table = np.full((n, 2 * links), -1, np.int32)
    near = min(n - 1, 3 * links)
    if near < 1:
        return table
    for at in range(0, n, 256):
        rows = np.arange(at, min(n, at + 256))
        likeness = x[rows] @ x.T
        likeness[rows - at, rows] = -np.inf
        close = np.argpartition(-likeness, near - 1, axis=1)[:, :near]
        of = np.take_along_axis(likeness, close, 1)
        order = np.argsort(-of, axis=1, kind="stable")
        close, of = np.take_along_axis(close, order, 1), np.take_along_axis(of, order, 1)
        among = np.matmul(x[close], x[close].transpose(0, 2, 1))
        kept = np.zeros(close.shape, bool)
        for c in range(near):
            kept[:, c] = ((among[:, c] < of[:, c:c + 1]) | ~kept).all(1) & (kept.sum(1) < links)
        first = np.argsort(~kept, axis=1, kind="stable")[:, :links]
        table[rows, :first.shape[1]] = np.take_along_axis(close, first, 1)
    source, column = np.nonzero(table[:, :links] >= 0)
    target = table[source, column]
    mutual = (table[target][:, :links] == source[:, None]).any(1)
    source, target = source[~mutual], target[~mutual]
    order = np.lexsort((-np.einsum("ij,ij->i", x[source], x[target]), target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target, "left")
    fits = place < links
    table[target[fits], links + place[fits]] = source[fits]
    return table


def build_graph(ids: np.ndarray, vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers (members, links), the lowest first; members are numbers of rows, links numbers of members."""
    length = np.einsum("ij,ij->i", vectors, vectors)
    # one more coordinate makes all vectors equally long, so that the largest inner product is the nearest vector
    x = np.hstack([vectors, np.sqrt(np.maximum(length.max(initial=0) - length, 0))[:, None]]).astype(np.float32)
    order = np.argsort((ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20), kind="stable")
    layers, n = [], len(ids)
    while n:
        members = np.sort(order[:n]).astype(np.int32)
        layers.append((members, diverse_links(x[members])))
        n //= SHRINK
    return layers


def search(queries: np.ndarray, vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], beam: int = BEAM) -> np.ndarray:
    """Numbers of the ``beam`` best rows found for each query, best first, -1 where there are fewer."""
    all_q = np.arange(len(queries))
    at = np.zeros(len(queries), np.int64)
    for depth in range(len(layers) - 1, 0, -1):
        members, links = layers[depth]
        best = np.einsum("ij,ij->i", queries, vectors[members[at]])
        moving = all_q
        while len(moving):
            near = links[at[moving]]
            likeness = np.where(near >= 0, np.einsum("ij,ikj->ik", queries[moving], vectors[members[near]]), -np.inf)
            top = likeness.argmax(1)
            value = likeness[np.arange(len(moving)), top]
            better = value > best[moving]
            at[moving[better]], best[moving[better]] = near[np.arange(len(moving)), top][better], value[better]
            moving = moving[better]
        at = np.searchsorted(layers[depth - 1][0], members[at])
    links = layers[0][1]
    width = min(beam, len(vectors))
    number = np.full((len(queries), width), -1, np.int64)
    value = np.full((len(queries), width), -np.inf, np.float32)
    done = np.ones((len(queries), width), bool)
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    number[:, 0], value[:, 0], done[:, 0] = at, np.einsum("ij,ij->i", queries, vectors[at]), False
    seen[all_q, at] = True
    seen[:, -1] = True
    moving = all_q
    while len(moving):
        step = np.argmin(done[moving], axis=1)  # the best row whose links were not followed yet
        done[moving, step] = True
        near = links[number[moving, step]]
        fresh = ~seen[moving[:, None], near]
        seen[moving[:, None], near] = True
        likeness = np.where(fresh, np.einsum("ij,ikj->ik", queries[moving], vectors[near]), -np.inf)
        values = np.hstack([value[moving], likeness])
        order = np.argsort(-values, axis=1, kind="stable")[:, :width]
        value[moving] = np.take_along_axis(values, order, 1)
        number[moving] = np.take_along_axis(np.hstack([number[moving], np.where(fresh, near, -1)]), order, 1)
        done[moving] = np.take_along_axis(np.hstack([done[moving], ~fresh]), order, 1)
        moving = moving[~done[moving].all(1)]
    return number


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not NULL, not zero, every component a finite number."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def build_index(vectors: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> tuple[DataFrame, int]:
    """Graphs over ``vectors`` (vec_id, embedding), one stored row per shard, and the number of shards.

    Of equal vectors only the k + 1 smallest vec_ids are indexed: a k nearest search that leaves out the
    query's own row and breaks ties by vec_id can return no other.
    """
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = vectors.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1).drop("_copy")
    rows = stored(rows, "vectors_to_index")
    shards = max(1, -(-rows.count() // shard_rows))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id")
        ids, x = part["vec_id"].to_numpy(np.int64), np.stack(part["embedding"].to_numpy()).astype(np.float32)
        layers = [{"members": m.tobytes(), "links": links.tobytes()} for m, links in build_graph(ids, x)]
        return pd.DataFrame({"shard": part["shard"].iloc[:1], "ids": [ids.tobytes()], "vectors": [x.tobytes()], "layers": [layers]})

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    return stored(dealt.groupBy("shard").applyInPandas(build, GRAPH), "vector_graphs"), shards


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = SHARD_ROWS, beam: int = BEAM) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``.

    Both have vec_id and embedding (an array of float).  Returns query_id, rank (from 1), vec_id and score,
    best first, equal scores by smaller vec_id, without the row that has the query's own vec_id.

    NULL and zero vectors, vectors holding NULL or non-finite components and vectors whose length is not
    the most common one take no part.  An empty table gives an empty result; other columns are ignored.
    """
    vectors = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    size = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = size["n"] if size else 0
    index, shards = build_index(vectors.where(F.size("embedding") == size), k, shard_rows)
    queries = queries.select("vec_id", "embedding").where(usable(F.col("embedding")) & (F.size("embedding") == size))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    up_to = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("shard", up_to(shards))
    offered = index.withColumn("block", up_to(blocks))

    def answer(ask: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        if ask.empty or graph.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        g = graph.iloc[0]
        ids, x = np.frombuffer(g["ids"], np.int64), np.frombuffer(g["vectors"], np.float32).reshape(-1, size)
        layers = [(np.frombuffer(a["members"], np.int32), np.frombuffer(a["links"], np.int32).reshape(-1, 2 * LINKS)) for a in g["layers"]]
        q, query_ids = np.stack(ask["embedding"].to_numpy()).astype(np.float32), ask["vec_id"].to_numpy(np.int64)
        found = search(q, x, layers, max(beam, k + 1))
        row, column = np.nonzero(found >= 0)
        hit = found[row, column]
        score = np.einsum("ij,ij->i", q[row].astype(np.float64), x[hit].astype(np.float64))
        out = pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[hit], "score": score, "row": row})
        out = out[out["query_id"] != out["vec_id"]].sort_values(["row", "score", "vec_id"], ascending=[True, False, True])
        return out.groupby("row").head(k)[["query_id", "vec_id", "score"]]

    found = asked.groupBy("shard", "block").cogroup(offered.groupBy("shard", "block")).applyInPandas(answer, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
