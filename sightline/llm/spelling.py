"""Grouping the spelling variants of a vocabulary: words that one edited letter tells apart.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Pairs
come from an index of grams of variable length:

1. A dictionary holds the frequent grams. A word is decomposed into one gram per letter: from
   two letters on, a gram grows while the dictionary has it, up to five.
   Frequent grams so give way to rarer, longer ones.
2. An edited letter changes only grams that hold it. The most grams that share one letter bound
   what an edit can change, word by word; one gram more than that, rarest first, must include a
   gram that a near word has among its own.
3. The words of each such gram are merged, and pairs verified.

The dictionary is kept small enough to send to every task: in a very large vocabulary only the
most frequent grams are in it. A gram whose list is longer than ``LONG_LIST`` words doesn't give
pairs. Its words are matched by what is left of them without one letter instead, which
leaves short lists, so the work doesn't grow with the square of a list.

Null and empty texts have no words. Repeated rows count as often as they occur. Texts of any
length are processed whole. An empty table gives no words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.shingles import running_hashes
from sightline.llm.tables import staged

UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
FREQUENT = 128  # words from which on a gram is in the dictionary
LONG_LIST = 1024  # words of one gram from which on they are matched without a letter instead
DICTIONARY = 200_000  # most grams that the dictionary may hold; about 20 MB in a task
PIECE_BYTES = 4_000_000

_SMALL = bytes.maketrans(UPPER, LOWER)
_ASCII_LETTER = np.isin(np.arange(256), np.frombuffer(LOWER, dtype=np.uint8))


def word_counts(text: bytes, shortest: int) -> tuple[list[str], np.ndarray]:
    """Distinct runs of at least ``shortest`` letters (a-z and U+00C0 to U+00FF) in ``text``, A-Z taken as a-z, and their counts."""
    text = text.translate(_SMALL)
    raw = np.frombuffer(text, dtype=np.uint8)
    second = np.append(False, raw[:-1] == 0xC3)  # letters beyond a-z have two bytes, the first always this one
    edge = np.diff(np.concatenate([[False], _ASCII_LETTER[raw] | (raw == 0xC3) | second, [False]]).astype(np.int8))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    seconds = np.append(0, np.cumsum(second))
    long = end - start - (seconds[end] - seconds[start]) >= shortest
    start, end = start[long], end[long]
    _, first, count = np.unique(running_hashes(raw)(start, end), return_index=True, return_counts=True)
    return [text[a:b].decode() for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)], count


def vocabulary(docs: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """``word, n``: runs of letters with at least ``shortest`` letters and ``least`` occurrences in ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, waiting = [], 0
            for text in batch["text"].dropna():
                texts.append(text)
                waiting += len(text)
                if waiting > PIECE_BYTES:
                    yield pd.DataFrame(dict(zip(("word", "n"), word_counts(b" ".join(texts), shortest), strict=True)))
                    texts, waiting = [], 0
            if waiting:
                yield pd.DataFrame(dict(zip(("word", "n"), word_counts(b" ".join(texts), shortest), strict=True)))

    found = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def padded(word: str) -> str:
    """The word between marks for its start and end, which count as letters of its grams."""
    return f"<{word}>"


def frequent_grams(words: DataFrame, longest: int, most: int = DICTIONARY) -> dict[str, int]:
    """The ``most`` frequent grams of 2 to ``longest`` letters that more than ``FREQUENT`` words hold."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[str] = Counter()
            for word in map(padded, batch["word"]):
                for size in range(2, longest + 1):
                    found.update(word[i : i + size] for i in range(len(word) - size + 1))
            yield pd.DataFrame({"gram": list(found), "n": list(found.values())}, columns=["gram", "n"]).astype({"n": "int64"})

    counts = words.select("word").mapInPandas(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    chosen = counts.where(F.col("n") > FREQUENT).orderBy(F.desc("n"), "gram").limit(most)
    return {row["gram"]: row["n"] for row in chosen.collect()}  # at most ``most`` rows


def decomposed(word: str, frequent: dict[str, int], longest: int) -> list[str]:
    """One gram for each place in the word: the shortest one there that is not frequent, if any."""
    marked = padded(word)
    grams = []
    for start in range(len(marked) - 1):
        end = start + 2
        while end < min(start + longest, len(marked)) and marked[start:end] in frequent:
            end += 1
        grams.append(marked[start:end])
    return grams


def telling_grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[str, int]]:
    """The rarest grams of a word, one more than an edited letter can change, with their places."""
    grams = decomposed(word, frequent, longest)
    # an edit touches one letter, or falls between two that a gram must both hold to change
    changed = max(sum(i <= at < i + len(gram) for i, gram in enumerate(grams)) for at in range(1, len(word) + 1))
    chosen = set(sorted(grams, key=lambda gram: (frequent.get(gram, 0), gram))[: changed + 1])
    return [(gram, at) for at, gram in enumerate(grams) if gram in chosen]


def without_a_letter(words: DataFrame) -> DataFrame:
    """``key, word``: each word as it is, and without each of its letters."""
    shorter = F.expr("transform(sequence(1, char_length(word)), i -> concat(left(word, i - 1), substring(word, i + 1)))")
    return words.select(F.explode(F.array_distinct(F.array_append(shorter, F.col("word")))).alias("key"), "word", F.lit(0).alias("at"))


def _pairs(lists: DataFrame) -> DataFrame:
    """Near words (a < b) that share a ``key`` at about the same place."""
    a = lists.select("key", F.col("word").alias("a"), F.col("at").alias("at_a"))
    b = lists.select("key", F.col("word").alias("b"), F.col("at").alias("at_b"))
    together = (F.abs(F.col("at_a") - F.col("at_b")) <= 1) & (F.col("a") < F.col("b"))
    return a.join(b, "key").where(together & (F.levenshtein("a", "b", 1) == 1)).select("a", "b")


def near_words(words: DataFrame, longest: int = 5) -> DataFrame:
    """Every pair (a < b) of the distinct ``words`` (word) that are near.

    Grams have up to ``longest`` letters, no more than the shortest word, so that each word keeps one through any edit.
    """
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words, longest))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(gram, word, at) for word in batch["word"] for gram, at in telling_grams(word, frequent.value, longest)]
            yield pd.DataFrame(rows, columns=["key", "word", "at"])

    lists = staged(words.select("word").mapInPandas(run, "key string, word string, at int"), "gram-lists")
    long = lists.groupBy("key").count().where(F.col("count") > LONG_LIST).select("key")
    short_pairs = _pairs(lists.join(long, "key", "left_anti"))
    rest = lists.join(long, "key", "left_semi").select("word").distinct()
    return short_pairs.union(_pairs(without_a_letter(rest))).distinct()


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form) with ``root``: the last word that following the forms leads to.

    Each round doubles the steps taken, so a chain of n forms takes log n rounds.
    """
    roots = staged(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        if after.where("next IS NOT NULL").isEmpty():
            return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
        roots = after.select("word", "root")


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the texts.

    A word's ``form`` is its most frequent near word, if that occurs at least ``times`` as often.
    """
    words = staged(vocabulary(docs, shortest, least), "vocabulary")
    pairs = near_words(words, min(5, shortest))
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"))
    both = both.union(both.select("near", "word"))
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near")))
    nearest = both.join(counts, "near").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.n") >= times * F.col("n")
    found = words.join(nearest, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.n")).alias("form_n"),
    )
    return with_roots(staged(found, "near-words")).select("word", "form", "root", "n", "n_near", "form_n")
