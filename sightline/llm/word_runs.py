"""Finding stretches of text that repeat themselves with a period, and collapsing them.

A run is a stretch of words in which words ``q`` apart are equal, at least two periods and
twelve words long, that can't grow at either end. ``q`` is its smallest period.

Comparing a text with itself gives a diagonal of matches for each lag; a run is a long match on
the diagonal of its period. For each block of words, its earlier occurrences lengthen the
matches of their lags; a match that ends long enough is a run. To stay sparse, a lag is only
followed by blocks of about half its length, laid end to end: every match that is long enough
for the lag holds one whole. Common words therefore cost nothing unless they repeat in blocks
that long, and the work grows with n log n even for a text of one repeated word.
All texts of an Arrow batch are searched together.

Null and empty texts have no words and no runs. Rows are judged one by one, so repeated rows
give equal results. Texts are never cut: memory grows with the longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.shingles import mixed, running_hashes

SHORTEST = 12
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one byte of each blank-separated word."""
    raw = np.frombuffer(text, dtype=np.uint8)
    edge = np.diff(np.concatenate([[True], _BLANK[raw], [True]]).astype(np.int8))
    return np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)


def _block_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on."""
    done, found = 1, words
    total = None
    at = 0
    while size:
        if size & 1:
            part = found[at : at + len(words)]
            part = np.concatenate([part, np.zeros(len(words) - len(part), dtype=np.uint64)])
            total = part if total is None else mixed(total * np.uint64(3) + part)
            at += done
        size >>= 1
        if size:
            found = mixed(found[:-done] * np.uint64(5) + found[done:]) if len(found) > done else found[:0]
            done *= 2
    return total


def _longest(fits: Callable[[np.ndarray], np.ndarray], most: np.ndarray) -> np.ndarray:
    """The largest numbers up to ``most`` that fit, where all smaller ones fit too."""
    low, high = np.zeros_like(most), most
    while (low < high).any():
        middle = (low + high + 1) // 2
        good = fits(middle)
        low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
    return low


def _matches(words: np.ndarray, start: np.ndarray, end: np.ndarray, low: int, high: int, block: int, known: np.ndarray) -> np.ndarray:
    """Matches (first word, last word + 1, lag) with lags from ``low`` to ``high``.

    ``start`` and ``end`` bound each word's text. ``known`` marks blocks inside a run of so
    small a period that other lags can only be its multiples.
    """
    hashes = _block_hashes(words, block)
    place = np.arange(len(words))
    whole = place + block <= end
    # most blocks occur once: a coarse count leaves few others to sort
    bits = max(4 * len(words), 2).bit_length()
    slot = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    whole &= np.bincount(slot[whole], minlength=1 << bits)[slot] > 1
    asked = np.flatnonzero(whole & ((place - start) % block == 0) & (place - start >= low) & ~known)
    if not len(asked):
        return np.empty((0, 3), dtype=np.int64)
    held = np.flatnonzero(whole)
    _, number = np.unique(hashes[held], return_inverse=True)
    of_word = np.zeros(len(words), dtype=np.int64)
    of_word[held] = number
    span = len(words) + 1
    keys = np.sort(number * span + held)
    first = np.searchsorted(keys, of_word[asked] * span + np.maximum(asked - high, start[asked]))
    last = np.searchsorted(keys, of_word[asked] * span + asked - low, side="right")
    count = np.maximum(last - first, 0)
    i = np.repeat(asked, count)
    earlier = keys[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())] % span
    lag = i - earlier
    # blocks that follow each other on one diagonal are one match
    order = np.lexsort([i, lag])
    i, lag = i[order], lag[order]
    new = np.ones(len(i), dtype=bool)
    new[1:] = (lag[1:] != lag[:-1]) | (i[1:] != i[:-1] + block) | (start[i[1:]] != start[i[:-1]])
    heads = np.flatnonzero(new)
    if not len(heads):
        return np.empty((0, 3), dtype=np.int64)
    tails = np.append(heads[1:], len(i)) - 1
    lag, left, right = lag[heads], i[heads], i[tails] + block
    # less than a block may match beyond either end; more means a known block, so a multiple of its period
    stretch = running_hashes(words)

    def same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return stretch(a, b) == stretch(a - lag, b - lag)

    before = _longest(lambda n: same(left - n, left), np.minimum(left - lag - start[left], block))
    after = _longest(lambda n: same(right, right + n), np.minimum(end[left] - right, block))
    return np.stack([left - before, right + after, lag], axis=1)[(before < block) & (after < block)]


def find_runs(words: np.ndarray, sizes: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Runs (start, end, period), in order, of texts whose word numbers follow each other in ``words``."""
    ends = np.cumsum(sizes)
    start, end = np.repeat(ends - sizes, sizes), np.repeat(ends, sizes)
    least = shortest - shortest // 2  # the shortest match of a run
    low, high, block = 1, least + 1, (least + 1) // 2
    runs = np.empty((0, 3), dtype=np.int64)
    while True:
        some = end - start >= 2 * low
        if not some.any():
            return runs[np.lexsort([runs[:, 2], runs[:, 0]])]
        known = np.zeros(len(words) + 1, dtype=np.int64)
        if len(runs):
            first, last = runs[:, 0] + high, runs[:, 1] - block
            deep = (first <= last) & (runs[:, 2] <= block)
            np.add.at(known, first[deep], 1)
            np.add.at(known, last[deep] + 1, -1)
        places = np.flatnonzero(some)
        number = np.zeros(len(words), dtype=np.int64)
        number[places] = np.arange(len(places))
        found = _matches(
            words[places], number[start[places]], number[end[places] - 1] + 1, low, high, block, np.cumsum(known)[places] > 0
        )
        found[:, 0] -= found[:, 2]
        length = found[:, 1] - found[:, 0]
        found = found[length >= np.maximum(shortest, 2 * found[:, 2])]
        if len(found):
            found[:, 1] = places[found[:, 1] - 1] + 1
            found[:, 0] = places[found[:, 0]]
            # of the periods of one stretch, the smallest counts
            runs = np.concatenate([runs, found])
            runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
            runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))]
        low, high = high + 1, 2 * high + 1
        block = (low + 1) // 2


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` per row of ``docs`` (doc_id, text).

    ``runs`` lists start, length and period in words, by start, then period. ``collapsed`` is the
    text's words without those that a run contains after its first period.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            texts = [x or b"" for x in batch["text"]]
            places = [word_places(x) for x in texts]
            sizes = np.array([len(first) for first, _ in places])
            words = [running_hashes(np.frombuffer(x, dtype=np.uint8))(*place) for x, place in zip(texts, places, strict=True)]
            found = find_runs(np.concatenate(words), sizes)
            begins = np.cumsum(sizes) - sizes
            bounds = np.searchsorted(found[:, 0], np.append(begins, sizes.sum()))
            rows = []
            for i, (text, (first, last)) in enumerate(zip(texts, places, strict=True)):
                own = found[bounds[i] : bounds[i + 1]] - [begins[i], begins[i], 0]
                dropped = np.zeros(len(first) + 1, dtype=np.int64)
                np.add.at(dropped, own[:, 0] + own[:, 2], 1)
                np.add.at(dropped, own[:, 1], -1)
                kept = np.flatnonzero(np.cumsum(dropped)[:-1] == 0)
                collapsed = b" ".join([text[a:b] for a, b in zip(first[kept].tolist(), last[kept].tolist(), strict=True)])
                runs = [{"start": a, "length": b - a, "period": q} for a, b, q in own.tolist()]
                rows.append((len(first), runs, collapsed))
            out = pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])
            yield out.assign(doc_id=batch["doc_id"].astype("Int64").to_numpy())

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInPandas(
        run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    )


def run_digest(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and checksums of all runs and of the collapsed text."""
    found = repeated_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("s"), r["period"].alias("q"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("_longest.s").alias("start"),
        (-F.col("_longest.l")).alias("length"),
        F.col("_longest.q").alias("period"),
        F.expr("1000 * -_longest.l div _longest.q").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

