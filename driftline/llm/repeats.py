"""Removes passages that occur more than once, wherever a window of ``LENGTH`` words also starts anywhere else.

Equal windows must meet without comparing all documents with each other.  A window is known by its gram: the one of its
runs of ``GRAM`` words with the smallest hash.  Neighbouring windows mostly share it, so a text falls into segments,
each the words of up to ``PLACES`` windows with one gram, and equal windows always lie in segments of one gram.

1. Grams are counted over all documents.  Those seen twice go into a bitmap of fixed size, and segments with other grams
   are dropped where they are read.  A false hit costs some work and changes nothing.
2. Equal segments are counted.  All windows of a segment seen twice occur twice.
3. Segments seen once can still share windows with others of their gram.  They are indexed by shards of grams: the
   Burrows-Wheeler transform of a shard's segments in a wavelet matrix (an FM-index).  Each window is searched backwards
   through it, as long as what is matched occurs twice; those matched to their first word are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.near_duplicates import mixed
from driftline.llm.scratch import stored

LENGTH, GRAM = 35, 12
PLACES = LENGTH - GRAM + 1  # of the gram in a window; so many windows share one at most
FACTOR = 0x9E3779B97F4A7C15  # odd, so that it has an inverse among 64-bit numbers
BITMAP = 2**27  # bits, 16 MB
SHARD = 4096  # segments; grams with more are counted window by window
REMEMBERED = 2**20  # segments whose words a task knows it has sent


def words_of(text: bytes | None) -> list[bytes]:
    """Words between spaces, tabs, line and page breaks."""
    return (text or b"").split()


@lru_cache(maxsize=2)
def powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(count, base, np.uint64)], dtype=np.uint64)


class Runs:
    """Hashes of any runs within a sequence of numbers."""

    def __init__(self, of: np.ndarray):
        room = max(2**20, 1 << len(of).bit_length())  # nearly always the same
        self.sums = np.zeros(len(of) + 1, np.uint64)
        np.cumsum(of * powers(FACTOR, room)[:len(of)], dtype=np.uint64, out=self.sums[1:])
        self.shrink = powers(pow(FACTOR, -1, 2**64), room)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.shrink[start] + (end - start).astype(np.uint64))


class Segments:
    """Segments of some texts: each one's text, first window, number of windows, gram and content; and the hashed words."""

    def __init__(self, texts: list[bytes]):
        read = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        space = (read == 32) | ((read >= 9) & (read <= 13))
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        first, last = edges[::2], edges[1::2]
        self.words = Runs(read.astype(np.uint64))(first, last)
        begins = np.searchsorted(first, np.cumsum([1, *(len(t) + 1 for t in texts)]))  # each text's first word
        text = np.repeat(np.arange(len(texts)), np.diff(begins))
        self.text = self.start = self.windows = self.gram = self.content = np.zeros(0, np.int64)
        if len(text) < LENGTH:
            return
        runs, at = Runs(self.words), np.arange(len(text) - GRAM + 1)
        grams = runs(at, at + GRAM)
        least, reach = grams, 1
        while reach < PLACES:  # the smallest of 2, 4, 8 ... and at last of all grams in a window
            step = min(reach, PLACES - reach)
            least, reach = np.minimum(least[:-step], least[step:]), reach + step
        whole = text[:len(least)] == text[LENGTH - 1:]
        # The next window has another gram when a smaller one comes in, or when this one's first place goes out.
        turns = np.r_[True, (least[1:] != least[:-1]) | (grams[:len(least) - 1] == least[:-1]) | ~whole[:-1]]
        windows = np.flatnonzero(whole)
        opens = np.flatnonzero(turns[windows])
        at, self.windows = windows[opens], np.diff(np.r_[opens, len(windows)])
        self.place, self.text, self.start = at, text[at], at - begins[text[at]]
        self.gram, self.content = least[at].view(np.int64), runs(at, at + self.windows + LENGTH - 1).view(np.int64)


def in_portions(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, Segments]]:
    """Rows with the segments of their texts, half a megabyte at a time."""
    for batch in batches:
        texts = [text or b"" for text in batch["text"].array]
        portion = np.cumsum([len(t) for t in texts]) >> 19
        for first, end in zip(*(np.flatnonzero(np.r_[True, portion[1:] != portion[:-1], True])[k] for k in (slice(-1), slice(1, None)))) if texts else ():
            yield batch.iloc[first:end], Segments(texts[first:end])


def texts_of(docs: DataFrame) -> DataFrame:
    """doc_id in digits, text as bytes, and a hash that tells texts under one doc_id apart."""
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("string"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))


def bitmap(grams: DataFrame) -> np.ndarray:
    """A bit for each gram (several may share one), as 64-bit words."""
    bit = F.pmod("gram", F.lit(BITMAP))
    held = grams.select(F.shiftright(bit, 6).alias("at"), F.expr(f"shiftleft(1L, cast(pmod(gram, {BITMAP}) & 63 as int))").alias("bit"))
    rows = held.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()  # bounded by the size of the bitmap
    out = np.zeros(BITMAP // 64, np.int64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return out


def marked(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    at = grams % BITMAP
    return (bits[at >> 6] >> (at & 63) & 1) == 1


def recurring_segments(texts: DataFrame) -> DataFrame:
    """Segments whose gram occurs twice, nearly without others; with their words where a gram has different segments.

    Words that a task sent lately are left out, so that copies don't repeat them.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, found in in_portions(batches):
            yield pd.DataFrame({"gram": found.gram, "content": found.content})

    grams = stored(texts.select("text").mapInPandas(cut, "gram long, content long").groupBy("gram").agg(
        F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("several")).where("n > 1").drop("n"), "recurring_grams")
    context = texts.sparkSession.sparkContext
    twice, several = context.broadcast(bitmap(grams)), context.broadcast(bitmap(grams.where("several")))

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent = np.zeros(REMEMBERED, np.int64)
        for rows, found in in_portions(batches):
            at = np.flatnonzero(marked(twice.value, found.gram))
            content = found.content[at]
            told = ~marked(several.value, found.gram[at]) | (sent[content % REMEMBERED] == content)
            sent[content % REMEMBERED] = content
            spans = zip(told, found.place[at], found.place[at] + found.windows[at] + LENGTH - 1) if len(at) else ()
            of = rows.iloc[found.text[at]]
            yield pd.DataFrame({"doc_id": of["doc_id"].array, "text_hash": of["text_hash"].array, "start": found.start[at],
                                "windows": found.windows[at], "gram": found.gram[at], "content": content,
                                "words": [None if known else found.words[a:b].tobytes() for known, a, b in spans]})

    return texts.mapInPandas(pick, "doc_id string, text_hash long, start long, windows long, gram long, content long, words binary")


class Index:
    """An FM-index: how often runs of symbols occur in a sequence.  Symbols are numbers from 0."""

    def __init__(self, symbols: np.ndarray, longest: int):
        """Runs of up to ``longest`` symbols can be counted."""
        rank, reach = symbols.astype(np.int64), 1
        while reach < longest:  # rank suffixes by their first 1, 2, 4 ... symbols
            ahead = np.zeros_like(rank)
            ahead[:-reach] = rank[reach:] + 1
            rank, reach = np.unique(rank * (len(rank) + rank.max() + 2) + ahead, return_inverse=True)[1], 2 * reach
        last = symbols[np.argsort(rank, kind="stable") - 1]  # the transform: the symbol before each suffix
        self.levels, self.first = [], np.r_[0, np.cumsum(np.bincount(symbols))]
        for level in reversed(range(max(1, int(symbols.max()).bit_length()))):
            bit = last >> level & 1
            held = np.zeros((len(bit) // 64 + 1) * 64, np.uint8)
            held[:len(bit)] = bit
            held = np.packbits(held, bitorder="little").view(np.uint64)
            self.levels.append((level, held, np.r_[0, np.cumsum(np.bitwise_count(held), dtype=np.int64)], int(len(bit) - bit.sum())))
            last = np.concatenate([last[bit == 0], last[bit == 1]])

    def before(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before place ``at`` of the transform."""
        start = np.zeros_like(at)
        for level, held, ones, zeros in self.levels:
            is_one = (symbol >> level & 1).astype(bool)

            def down(place: np.ndarray) -> np.ndarray:
                below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
                one = ones[place >> 6] + np.bitwise_count(held[place >> 6] & below)
                return np.where(is_one, zeros + one, place - one)

            start, at = down(start), down(at)
        return at - start

    def matched(self, runs: np.ndarray, times: int = 2) -> np.ndarray:
        """For each row of symbols, how many of its last ones occur together at least ``times``."""
        lengths, alive = np.zeros(len(runs), np.int64), np.arange(len(runs))
        low, high = np.zeros(len(runs), np.int64), np.full(len(runs), self.first[-1])
        for column in runs.T[::-1]:
            symbol = column[alive]
            low, high = (self.first[symbol] + self.before(symbol, at) for at in (low, high))
            still = high - low >= times
            alive, low, high = alive[still], low[still], high[still]
            lengths[alive] += 1
        return lengths


def shared_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """A mask of the windows of each segment seen once that occur twice among all segments of a shard."""
    parts = [np.frombuffer(w, np.uint64) for w in rows["words"]]
    symbols = np.unique(np.concatenate(parts), return_inverse=True)[1] + 1
    sizes = np.array([len(p) for p in parts])
    gaps = np.zeros(len(symbols) + len(parts), np.int64)  # 0 stands behind every segment
    starts = np.r_[0, np.cumsum(sizes + 1)[:-1]]
    gaps[np.arange(len(symbols)) + np.repeat(np.arange(len(parts)), sizes)] = symbols
    once = np.flatnonzero(rows["n"].to_numpy() == 1)
    windows = sizes[once] - LENGTH + 1
    place = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    runs = gaps[(np.repeat(starts[once], windows) + place)[:, None] + np.arange(LENGTH)]
    repeated = Index(gaps, LENGTH).matched(runs) == LENGTH
    mask = np.zeros(len(once), np.int64)
    np.bitwise_or.at(mask, np.repeat(np.arange(len(once)), windows)[repeated], np.int64(1) << place[repeated])
    return rows.iloc[once][["gram", "content"]].assign(mask=mask)[mask > 0]


def counted_windows(busy: DataFrame) -> DataFrame:
    """The same masks for grams with too many segments for one index: windows are counted by their hashes."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for gram, content, n, words in batch[["gram", "content", "n", "words"]].itertuples(index=False):
                runs = np.lib.stride_tricks.sliding_window_view(np.frombuffer(words, np.uint64), LENGTH)
                hashes = np.array([xxhash.xxh3_64_intdigest(run.tobytes()) for run in runs], np.uint64).view(np.int64)
                yield pd.DataFrame({"gram": gram, "content": content, "once": n == 1, "bit": 1 << np.arange(len(runs)), "window": hashes})

    windows = stored(busy.mapInPandas(split, "gram long, content long, once boolean, bit long, window long"), "busy_windows")
    twice = windows.groupBy("window").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    return windows.where("once").join(twice, "window").groupBy("gram", "content").agg(F.bit_or("bit").alias("mask"))


def repeated_windows(texts: DataFrame) -> DataFrame:
    """doc_id, text_hash, start and mask: bit i says that the window at start + i also occurs elsewhere."""
    likely = stored(recurring_segments(texts), "recurring_segments")
    contents = stored(likely.groupBy("gram", "content").agg(F.count(F.lit(1)).alias("n"), F.max("words").alias("words")), "segment_contents")
    kinds = contents.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    unlike = stored(contents.join(kinds.drop("least"), "gram"), "unlike_segments")
    shards = -(-unlike.count() // SHARD) or 1
    indexed = unlike.where(F.col("kinds") <= SHARD).select("*", F.pmod(F.xxhash64("gram"), F.lit(shards)).alias("shard"))
    found = (contents.where("n > 1").select("gram", "content", F.lit(2**PLACES - 1).cast("long").alias("mask"))
             .union(indexed.groupBy("shard").applyInPandas(shared_windows, "gram long, content long, mask long"))
             .union(counted_windows(unlike.where(F.col("kinds") > SHARD))))
    own = F.expr("shiftleft(1L, cast(windows as int)) - 1")
    return likely.drop("words").join(found, ["gram", "content"]).select("doc_id", "text_hash", "start", F.col("mask").bitwiseAND(own).alias("mask"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and ``text`` of every document: the words outside repeated windows, joined by one space.

    Windows are judged on the whole input.  NULL and empty texts have no words; repeated rows repeat each other's
    windows; a NULL doc_id stays NULL; an empty table gives an empty result.  Other columns are ignored.
    """
    texts = texts_of(docs)
    packed = F.shiftleft("start", PLACES) + F.col("mask")
    marks = repeated_windows(texts).groupBy("doc_id", "text_hash").agg(F.collect_set(packed).alias("marks")).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "marks")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept, counts, removed = [], [], []
            for text, marks in zip(batch["text"].array, batch["marks"].array):
                words = words_of(text)
                change = np.zeros(len(words) + 1, np.int64)
                if marks is not None:
                    marks = np.asarray(marks, np.int64)
                    row, place = np.nonzero(marks[:, None] >> np.arange(PLACES) & 1)
                    start = (marks >> PLACES)[row] + place
                    np.add.at(change, start, 1)
                    np.add.at(change, start + LENGTH, -1)
                stays = np.cumsum(change[:-1]) == 0
                kept.append(b" ".join(w for w, stay in zip(words, stays) if stay))
                counts.append(len(words))
                removed.append(int(len(words) - stays.sum()))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": counts, "n_removed": removed, "text": kept})

    held = texts.join(marks, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    out = held.select(F.col("doc_id"), "text", "marks").mapInPandas(remove, "doc_id string, n_words long, n_removed long, text binary")
    return out.select(F.col("doc_id").cast("long"), "n_words", "n_removed", F.col("text").cast("string"))
