"""Periodic stretches against a plain search over all periods; the texts are made up."""

from __future__ import annotations

import hashlib
import random

from sightline.llm.word_runs import repeated_runs, run_digest


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, period, length) of every run, by comparing the text with itself at every lag."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = period
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - period]:
                j += 1
            if j - i + period >= max(12, 2 * period):
                found.setdefault((i - period, j), period)
            i = j + 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n", "a " * 500, "word", "a b " * 6, "a b " * 5 + "a"]
    for _ in range(150):
        words: list[str] = []
        for _ in range(rng.randint(1, 6)):
            root = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.randint(1, 40))]
            words += (root * 100)[: rng.randint(0, 120)]
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    return texts


def test_runs_match_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {row["doc_id"]: row for row in repeated_runs(docs).collect()}
    digests = {row["doc_id"]: row for row in run_digest(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        expected = plain_runs(words)
        assert [(r["start"], r["period"], r["length"]) for r in found[i]["runs"]] == expected
        gone = {k for start, period, length in expected for k in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert bytes(found[i]["collapsed"]).decode() == kept
        assert digests[i]["collapsed_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
        lines = "".join(f"{s},{n},{q}\n" for s, q, n in expected)
        assert digests[i]["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        longest = min(expected, key=lambda r: (-r[2], r[0], r[1]), default=None)
        assert digests[i]["n_runs"] == len(expected)
        if longest is None:
            assert digests[i]["start"] is None and digests[i]["exponent_milli"] is None
        else:
            start, period, length = longest
            row = digests[i]
            assert (row["start"], row["length"], row["period"]) == (start, length, period)
            assert row["exponent_milli"] == 1000 * length // period


def test_long_text_and_empty_table(spark):
    words = [str(i) for i in range(60_000)]
    text = " ".join(words + words[:25_000] * 3)  # the end of the first part isn't its start, so one run of 3 periods
    docs = spark.createDataFrame([(None, text)], "doc_id long, text string")
    row = repeated_runs(docs).first()
    assert [tuple(r) for r in row["runs"]] == [(60_000, 75_000, 25_000)]
    assert bytes(row["collapsed"]).decode() == " ".join(words + words[:25_000])
    assert repeated_runs(docs.limit(0)).count() == 0
