"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed by a rolling hash; of each ``WINDOW`` consecutive hashes the
smallest is kept, the rightmost one where several are smallest, with its position.  Two texts sharing a
passage of ``WINDOW + GRAM - 1`` characters or more therefore always share a fingerprint, and no shared
passage shorter than ``GRAM`` characters counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 16
WINDOW = 64
BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def gram_hashes(text: str, gram: int = GRAM) -> np.ndarray:
    """64-bit hash of each run of ``gram`` characters; a shorter text is one run."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    gram = min(gram, len(codes))
    if not gram:
        return np.zeros(0, np.uint64)
    # binary steps: the hash of 2n characters comes from two hashes of n characters
    hashes, size, done, out = codes, 1, 0, None
    power = np.array([BASE])  # an array: wrapping around is meant
    while True:
        if gram & size:
            if out is None:
                out, done = hashes, size
            else:
                n = len(codes) - done - size + 1
                out, done = out[:n] * power + hashes[done:done + n], done + size
        if done == gram:
            break
        hashes = hashes[:len(hashes) - size] * power + hashes[size:]
        size, power = 2 * size, power * power
    out = (out ^ (out >> np.uint64(32))) * _MIX
    return out ^ (out >> np.uint64(29))


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (32 bits of each) and their positions, ascending."""
    hashes = (gram_hashes(text, gram) >> np.uint64(32)).astype(np.int64)
    n = len(hashes)
    if not n:
        return hashes, hashes
    # the smallest key in a window is the smallest hash, at its rightmost place
    keys = (hashes << 31) - np.arange(n)
    width = min(window, n)
    size, least = 1, keys
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < width:
        least = np.minimum(least[:n - width + 1], least[width - size:width - size + n - width + 1])
    chosen = least[np.r_[True, least[1:] != least[:-1]]]
    at = -chosen & 0x7FFFFFFF
    return hashes[at], at


def written(hashes: np.ndarray, at: np.ndarray) -> str:
    """Fingerprint as text: ``hash@position`` in hexadecimal, by position."""
    return " ".join(["%x@%x" % x for x in zip(hashes.tolist(), at.tolist(), strict=True)])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of two sets of distinct hashes, 0 to 1; two empty sets are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def fingerprint(text: Column) -> Column:
    """Fingerprint of each text as written by :func:`written`; NULL counts as the empty text, which has none."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: written(*winnow(t)) if isinstance(t, str) else "")

    return of(text)
