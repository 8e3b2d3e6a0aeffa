"""Best-fit packing of tokenised documents into training sequences.

Documents become pieces of at most ``capacity`` tokens.  How pieces share sequences depends only on
their lengths, and there are at most ``capacity`` of those, so the packing is worked out on the number
of pieces of each length: a table whose size the capacity bounds, however many documents there are.
Pieces above a third of the capacity are matched first, at most two to a sequence, the longest with the
longest that fits beside it; shorter ones then go where they leave the smallest gap.  The outcome is a
list of runs ("the next n pieces of length l go to n consecutive sequences at this offset"), and Spark
joins every piece with its run.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache
from itertools import filterfalse

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.scratch import stored

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Words whose ids a task remembers, about 200 bytes each.
CACHED_WORDS = 800_000
ROWS_TO_NUMBER_AT_ONCE = 50_000


class WordCoder:
    """Token ids of texts, for a tokenizer that lower-cases and whose tokens never hold white space.

    Such a tokenizer treats every word by itself, and letters apart from the marks that follow them.  Each
    distinct word is therefore encoded once, and remembered for the texts to come, until :meth:`forget`.
    """

    BETWEEN = "\x01"
    LETTERS_MARKS = re.compile(r"([^\W\d_]+)([!-/:-@\[-^`{-~]+)")

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer, normalizers

        self.any = Tokenizer.from_file(tokenizer_file)
        self.latin = Tokenizer.from_file(tokenizer_file)
        self.latin.normalizer = normalizers.Sequence([])  # lower-case Latin letters are normal already
        self.any.encode_special_tokens = self.latin.encode_special_tokens = True
        self.mark = self.any.encode(self.BETWEEN, add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        """Free the memory that the words take."""
        self.known: dict[str, bytes] = {"": b""}

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; NULL has none."""
        texts = [(t or "").replace("\u03a3", "\u03c3").lower().replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.forget()
        self.learn(set().union(*[filterfalse(self.known.__contains__, words) for words in texts]))
        return [b"".join(map(self.known.__getitem__, words)) for words in texts]

    def learn(self, new: set[str]) -> None:
        parts = [(w, m[1], m[2]) for w in new if (m := self.LETTERS_MARKS.fullmatch(w))]
        single = new.difference(w for w, _, _ in parts).union(x for part in parts for x in part[1:]).difference(self.known)
        odd = [w for w in single if self.BETWEEN in w]
        single.difference_update(odd)
        for word in odd:
            self.known[word] = np.array(self.any.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        latin = [w for w in single if w.isascii() or max(w) < "\u0250"]
        for tokenizer, words in ((self.latin, latin), (self.any, list(single.difference(latin)))):
            if words:
                ids = np.array(tokenizer.encode_batch_fast([f" {self.BETWEEN} ".join(words)], add_special_tokens=False)[0].ids, "<u4")
                ends, raw = np.flatnonzero(ids == self.mark[0]).tolist(), ids.tobytes()
                self.known.update(zip(words, [raw[4 * a + 4:4 * b] for a, b in zip([-1, *ends], [*ends, len(ids)], strict=True)], strict=True))
        for word, letters, marks in parts:
            self.known[word] = self.known[letters] + self.known[marks]


@cache
def word_coder(tokenizer_file: str) -> WordCoder:
    """One coder for each file and Python worker."""
    return WordCoder(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise whole texts and cut them into pieces: doc_id, piece, start, length, ids_crc32.

    A text's ids end with ``end_id``.  Only longer documents are cut, every ``capacity`` tokens.
    ``ids_crc32`` is taken over the ids as little-endian unsigned 32-bit numbers.  The tokenizer must be of
    the kind that :class:`WordCoder` takes.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, end, size = word_coder(tokenizer_file), np.uint32(end_id).tobytes(), 4 * capacity
        for batch in batches:
            rows = []
            for at in range(0, len(batch), 500):
                some = batch.iloc[at:at + 500]
                for doc_id, ids in zip(some["doc_id"].array, coder.ids([t if isinstance(t, str) else None for t in some["text"].array]), strict=True):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), size)):
                        part = ids[start:start + size]
                        rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})
        coder.forget()  # later tasks of other jobs run in the same Python worker

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(cut, PIECE)


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack ``counts[length]`` pieces of each length into sequences of ``capacity`` tokens.

    Returns runs (length, first, n, sequence, offset): of the pieces of that length, those numbered
    first to first + n - 1 go to the sequences from ``sequence`` on, one each, at ``offset``.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    runs: list[tuple[int, int, int, int, int]] = []
    given = dict.fromkeys(left, 0)
    open_gaps: list[int] = []
    by_gap: dict[int, list[tuple[int, int]]] = {}
    sequences = 0

    def place(length: int, n: int, sequence: int, offset: int) -> None:
        runs.append((length, given[length], n, sequence, offset))
        given[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap > 0 and n > 0:
            if gap not in by_gap:
                insort(open_gaps, gap)
                by_gap[gap] = []
            by_gap[gap].append((sequence, n))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        partner = bisect_left(large, capacity - length + 1) - 1
        other = large[partner] if partner >= 0 else 0
        if other == length and left[length] == 1:
            other = large[partner - 1] if partner else 0
        n = left[length] if not other else left[length] // 2 if other == length else min(left[length], left[other])
        place(length, n, sequences, 0)
        if other:
            place(other, n, sequences, length)
        leave(capacity - length - other, sequences, n)
        sequences += n
        large = [x for x in large if left[x]] if not left[length] or other and not left[other] else large

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                each = capacity // length
                n, copies = (left[length] // each, each) if left[length] >= each else (1, left[length])
                for k in range(copies):
                    place(length, n, sequences, k * length)
                leave(capacity - copies * length, sequences, n)
                sequences += n
                continue
            gap = open_gaps[at]
            sequence, free = by_gap[gap].pop()
            n = min(free, left[length])
            if n < free:
                by_gap[gap].append((sequence + n, free - n))
            elif not by_gap[gap]:
                del by_gap[gap], open_gaps[at]
            place(length, n, sequence, capacity - gap)
            leave(gap - length, sequence, n)
    return runs


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which have a ``length`` of 1 to ``capacity`` each.

    Sequences are filled without gaps from offset 0 and hold at most ``capacity`` tokens.  Pieces of
    equal length are interchangeable, so repeated rows and ties need no rule; each row gets a place of
    its own.  ``pieces`` must be a stored table: it is read more than once.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length").count()
    runs = pack_lengths({r["length"]: r["count"] for r in counts.collect()}, capacity)  # one row for each length
    slots = spark.createDataFrame(pd.DataFrame(runs, columns=["_length", "_first", "_n", "_sequence", "offset"], dtype="int64"),
                                  "_length long, _first long, _n long, _sequence long, offset long")
    # Pieces are numbered within their length in groups of bounded size, whatever a length's share is.
    groups = counts.select(F.col("length").alias("_of"), F.ceil(F.col("count") / ROWS_TO_NUMBER_AT_ONCE).alias("_groups"))
    grouped = (pieces.join(F.broadcast(groups), F.col("length") == F.col("_of")).drop("_of")
               .withColumn("_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.col("_groups"))))
    by_length = Window.partitionBy("length").orderBy("_group")
    before = (grouped.groupBy("length", "_group").count()
              .withColumn("_before", F.sum("count").over(by_length) - F.col("count")).drop("count"))
    numbered = (grouped.withColumn("_in_group", F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "start")))
                .join(before, ["length", "_group"])
                .withColumn("_number", F.col("_before") + F.col("_in_group") - 1))
    mine = ((F.col("length") == F.col("_length")) & (F.col("_number") >= F.col("_first"))
            & (F.col("_number") < F.col("_first") + F.col("_n")))
    return numbered.join(F.broadcast(slots), mine).select(
        *pieces.columns, (F.col("_sequence") + F.col("_number") - F.col("_first")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise ``docs`` and pack them: one row per piece, with its sequence and place there.

    A NULL or empty text is a piece holding the end id alone; repeated rows and rows without a doc_id
    are packed each for itself; an empty table gives an empty result; other columns are ignored.
    """
    return pack(stored(token_pieces(docs, tokenizer_file, capacity, end_id), "token_pieces"), capacity)
