"""Spelling variants against a comparison of all words; the texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sightline.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_texts() -> list[str | None]:
    rng = random.Random(11)
    syllables = ["an", "ban", "tion", "é", "ü", "ss", "ert", "aa", "o"]
    words = ["".join(rng.choices(syllables, k=rng.randint(2, 6))) for _ in range(150)]
    for word in words[:80]:
        at = rng.randrange(len(word))
        words.append(word[:at] + rng.choice(["", "x", word[at] * 2]) + word[at + 1 :])
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=300)) for _ in range(40)]
    return [*texts, None, "", texts[0], "Éclair éclair ÉCLAIR, eclair—eclairs! " * 5, "a" * 70_000 + " x" * 5, "aaaaaa aaaaaaa " * 9]


@pytest.mark.parametrize("long_list", [1024, 3])
def test_variants_match_all_pairs(spark, monkeypatch, long_list):
    monkeypatch.setattr(spelling, "LONG_LIST", long_list)
    monkeypatch.setattr(spelling, "FREQUENT", 4)
    texts = made_up_texts()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    expected = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        expected.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    assert {tuple(row) for row in spelling.spelling_variants(docs).collect()} == expected
    assert sum(x[1] is not None for x in expected) > 5


def test_chains_and_empty_table(spark):
    chain = [(f"w{i}", f"w{i + 1}" if i < 11 else None) for i in range(12)]
    roots = spelling.with_roots(spark.createDataFrame(chain, "word string, form string"))
    assert {row["root"] for row in roots.collect()} == {"w11"}
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
