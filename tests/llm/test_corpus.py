"""Corpus operators against plain definitions, on small rows made up for these tests."""

from __future__ import annotations

import glob
import hashlib
import itertools
import os
import random
import re
import tempfile
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from sightline.llm import (
    mixing,
    neighbours,
    quality,
    secret_scan,
    sentencepieces,
    sentences,
    toxicity,
    urls,
)
from sightline.llm.tables import rows_of, staged

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double"


def _texts(seed: int = 5, n: int = 60) -> list[tuple[int | None, str | None]]:
    """Made-up texts: near copies, a shared passage, repeats, odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=30)) + ". "
    rows: list[tuple[int | None, str | None]] = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.choice([3, 12, 60, 150]))
        rows.append((10 * i, " ".join(words) + ". " + (passage if i % 3 == 0 else "")))
    for i in range(25):
        words = rows[rng.randrange(n)][1].split(" ")
        words[rng.randrange(len(words))] = "Changed"
        rows.append((10 * i + 5, " ".join(words)))
    return [*rows, (7, None), (8, ""), (9, " \n\t "), (3, rows[2][1]), (4, rows[2][1]), (20, rows[2][1]), (2, "a" * 3000)]


def _docs(spark, rows):
    full = [(i, t, "en", "s", len(t or ""), None) for i, t in rows]
    return spark.createDataFrame(full, DOCS)


def test_repeated_sentences_are_cut_from_later_documents(spark):
    passage = "This made-up passage is long enough to count. It has a second sentence, so that a run exists. "
    rows = [(1, "First words. " + passage + "End."), (2, "Other words. " + passage + "Another end."), (3, None), (4, "")]
    found = {r["doc_id"]: r for r in sentences.remove_repeats(_docs(spark, rows)).collect()}
    assert found[1]["text"] == rows[0][1] and found[1]["n_removed"] == 0
    assert found[2]["text"] == "Other words. Another end." and found[2]["n_removed"] == 2
    assert found[3]["text"] is None and found[4]["text"] == ""


def test_passages_of_short_sentences_are_cut_whole(spark):
    short = [f"Line {i} is short." for i in range(12)]
    long = "One made-up sentence that is long enough to count without any neighbour."
    rows = [
        (1, "Begin one.\n" + "\n".join(short) + "\nEnd one."),
        (2, "Begin two. " + " ".join(short) + " End two."),
        (3, long + "\nTiny.\nThree."),
        (4, "Four. " + long + " Tiny. Five."),
        (5, "Six.\n\n" + long),
        (6, "Line 3 is short. Seven."),
    ]
    found = {r["doc_id"]: r["text"] for r in sentences.remove_repeats(_docs(spark, rows)).collect()}
    assert found == {**dict(rows), 2: "Begin two. End two.", 4: "Four. Five.", 5: "Six.\n\n"}


def test_every_prefix_of_the_mix_is_within_a_block():
    parts = mixing.whole_parts({"a": 0.5, "b": 0.31, "c": 0.19}, 100)
    done = dict.fromkeys(parts, 0)
    for source, block, slot in mixing.period_schedule(parts):
        assert done[source] == block
        done[source] += 1
        assert all(abs(n - parts[s] * (slot + 1) / sum(parts.values())) < 1 for s, n in done.items())


def test_mix_keeps_every_document_once(spark):
    rows = [(i, "x", None, "big" if i % 3 else (None, "")[i % 2], 1, 0.5) for i in range(500)] + [(None, "x", None, "big", 1, 0.5)] * 2
    docs = spark.createDataFrame(rows, DOCS)
    placed = mixing.mix(docs, {"big": 2, "": 1, None: 1}, block=4).select("doc_id", "_place.*").collect()
    assert len(placed) == len(rows) and len({r["place"] for r in placed}) == len(rows)
    assert sorted(r["doc_id"] for r in placed if r["doc_id"] is not None) == list(range(500))
    assert mixing.in_mixed_order(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="no target weight"):
        mixing.mix(docs, {"big": 1.0})


def test_text_measures_match_plain_python(spark):
    rng = random.Random(3)
    loop = " ".join("abcdefghij") + " "
    rows = [(i, " ".join(rng.choices("ab cd # <x> Q!".split(), k=rng.randint(0, 60)))) for i in range(80)]
    rows += [(90, loop * 3), (91, None), (92, ""), (93, "x\nx\n\n \nx\ny")]
    measured = quality.text_measures(_docs(spark, rows)).select("doc_id", "_measures.*").collect()
    for r in measured:
        text = dict(rows)[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected


def test_binomial_tail_is_exact(spark):
    from math import comb

    for k, m, p in [(0, 50, 0.1), (3, 60, 0.1), (20, 3000, 0.01), (9, 10, 0.2)]:
        exact = 1.0 if k >= m * p else sum(comb(m, j) * p**j * (1 - p) ** (m - j) for j in range(k + 1))
        row = spark.range(1).select(quality.binomial_at_most(F.lit(k).cast("long"), F.lit(m).cast("long"), p).alias("p"))
        assert row.first()["p"] == pytest.approx(exact, rel=1e-9)


def test_cutoffs_reject_bad_documents_and_keep_good_ones(spark):
    good = [("en", [i % 20, 0, 0, 0], True) for i in range(4000)]
    bad = [("en", [500, 0, 0, 0], False) for _ in range(100)]
    few = [("xx", [0, 0, 0, 0], True)] * 3
    rows = spark.createDataFrame(good + bad + few, "stratum string, levels array<int>, good boolean")
    cutoffs = {r["stratum"]: r["cutoffs"] for r in quality.select_cutoffs(rows).collect()}
    assert 15 <= cutoffs["en"][0] <= 20
    assert cutoffs["xx"] == [1001] * 4


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(size=8).round(2).tolist()) for i in range(400)] + [(1000 + i, [0.5] * 8) for i in range(200)]
    odd = [(2000, None), (2001, [float("nan")] * 8), (None, [0.1] * 8), (2002, [None] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.top_k(neighbours.usable_vectors(table), F.col("vec_id") % 20 == 0, k=7, pivots=9).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    whole = {i: np.floor(np.array(v) * 64) for i, v in vectors}
    assert set(found) == {i for i in whole if i % 20 == 0}
    for q, ranks in found.items():
        scores = sorted(((-int(whole[q] @ v), i) for i, v in whole.items() if i != q))[:7]
        assert [ranks[k + 1] for k in range(7)] == [(i, -s) for s, i in scores]


def test_piece_ids_match_the_public_encoder(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    from sentencepiece import SentencePieceProcessor

    reference = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], sentencepieces.MODEL_NAME))
    texts = ["Hello  world\n\n x", " ", "a" * 500, "日本語 é😀\r\n\t<s>", "    def f(x):;\r\n", "https://a.example/?q=1"]
    texts += [t for _, t in _texts() if t]
    rows = [(i, t) for i, t in enumerate([*texts, "", None])]
    found = {r["doc_id"]: r for r in sentencepieces.encoded_documents(_docs(spark, rows)).collect()}
    assert all(found[i]["restored"] for i, _ in rows)
    assert [found[i]["token_ids"] for i, t in rows if t] == [reference.encode(t) for _, t in rows if t]
    assert found[len(rows) - 1]["token_ids"] is None and found[len(rows) - 2]["token_ids"] == []


def test_secrets_are_replaced_and_other_strings_stay(spark):
    rng = random.Random(1)
    # made-up credentials and card-like numbers
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(30)]
    rows = [(i, f'see token = "{k}" and 4{i:015d} here') for i, k in enumerate(keys)]
    rows += [(98, None), (99, "plain words only")]
    docs = _docs(spark, rows)
    cleaned = secret_scan.redact(docs)
    assert cleaned.columns == docs.columns
    found = {r["doc_id"]: r for r in cleaned.collect()}
    for i, _ in enumerate(keys):
        assert found[i]["text"] == f'see token = "{secret_scan.PLACEHOLDER}" and 4{i:015d} here'
        assert found[i]["n_chars"] == len(found[i]["text"])
    assert found[98]["text"] is None and found[99]["text"] == "plain words only"
    assert secret_scan.redact(docs.limit(0)).count() == 0


def test_short_and_known_secrets_are_replaced(spark):
    # made-up credentials
    key, hidden = "AKIA" + "QWERTYUIOPASDFGH", secret_scan.PLACEHOLDER
    texts = {
        'password="hunter22" is short': f'password="{hidden}" is short',
        "MY_OLD_DB_PASSWORD=p@ss!w*rd and p@ss": f"MY_OLD_DB_PASSWORD={hidden} and p@ss",
        "{'secret': 'two words', 'a': 1}": f"{{'secret': '{hidden}', 'a': 1}}",
        "pwd: a, then a cat": f"pwd: {hidden}, then a cat",
        "token = 123456.": f"token = {hidden}.",
        f"see {key} or files/2024/{key}/x": f"see {hidden} or files/2024/{hidden}/x",
        'password="" or secret words': 'password="" or secret words',
        "x1" * 300_000: "a run of any length",
    }
    harmless = [(100 + i, f"commit {i:040x}") for i in range(50)]
    docs = _docs(spark, [*enumerate(texts), *harmless])
    found = {r["doc_id"]: r["text"] for r in secret_scan.redact(docs).collect()}
    assert [found[i] for i in range(len(texts) - 1)] == list(texts.values())[:-1]
    assert all(found[i] == text for i, text in harmless)


def test_labels_overrule_the_forest(spark):
    features = dict.fromkeys(secret_scan.FEATURES, 0.5)
    rows = [{"doc_id": i, "candidate": str(i), "label": int(i == 0), **features} for i in range(50)]
    scored = secret_scan.score(spark.createDataFrame(rows)).where("is_secret").collect()
    assert [r["doc_id"] for r in scored] == [0]


def test_toxic_words_are_learnt_for_held_out_texts(spark):
    rng = random.Random(2)
    clean = ["".join(rng.choices("abcdefg", k=6)) for _ in range(300)]
    rows, labels = [], []
    for i in range(600):
        words = rng.choices(clean, k=30)
        if i % 6 == 0:
            words.insert(5, rng.choice(["zonkish", "zonkers", "wobbler"]))  # made-up insults
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 6 == 0)))
    docs = _docs(spark, rows)
    model = toxicity.fit(docs, spark.createDataFrame(labels[:400], "doc_id long, toxic int"))
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.score(F.col("text"), model)).collect()}
    assert all((scores[i] >= 0.5) == bool(t) for i, t in labels[400:])
    nothing = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity.score(F.col("text"), nothing).alias("s")).where("s <> 0").isEmpty()


def test_url_parts_and_longest_rule(spark):
    rows = [
        ("HTTP://WWW.Example.ORG/es/1?x#y", "www.example.org", "/es/1", "example.org/es/"),
        ("http://a.example.org/en/17", "a.example.org", "/en/17", "example.org/en/1"),
        ("http://notexample.com/de/", "notexample.com", "/de/", "com/de/"),
        ("http://example.org", "example.org", "", None),
        ("http://a.org?q=://b.com/de/", "a.org", "", None),
        ("no scheme", "", "", None),
        (None, "", "", None),
    ]
    pages = spark.createDataFrame([(r[0],) for r in rows], "url string")
    found = urls.with_url_parts(pages).withColumn("rule", urls.longest_rule()["rule"]).collect()
    assert sorted(map(str, ((r["url"], r["host"], r["path"], r["rule"]) for r in found))) == sorted(map(str, rows))


def test_templates_with_bad_labels_are_rejected(spark):
    rows = [("a.example", ["shop", f"item{'x' * i}"], 1, 1) for i in range(40)] + [("a.example", ["news", "#"], 40, 0), ("b.example", [], 0, 0)]
    shapes = spark.createDataFrame(rows, "host string, shape array<string>, labelled long, bad long")
    found = {(r["host"], r["template"]): r["learnt"] for r in urls.template_verdicts(shapes).collect()}
    assert found == {("a.example", "/shop/*"): "block", ("a.example", "/news/#"): "allow", ("b.example", "/"): "allow"}


def test_rows_of_few_ids_are_found_without_sending_all_rows(spark):
    rows = spark.range(-5_000, 5_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    ids = spark.range(-6_000, 6_000, 100).select(F.col("id").alias("doc_id"))
    found = rows_of(rows, ids, "doc_id")
    assert sorted(r.doc_id for r in found.collect()) == list(range(-5_000, 5_000, 100))
    assert found.columns == ["doc_id", "text"]
    assert rows_of(rows, ids.limit(0), "doc_id").count() == 0


def test_staging_leaves_no_shuffle_files(spark):
    def shuffled():
        return set(glob.glob(f"{spark.conf.get('spark.local.dir', tempfile.gettempdir())}/blockmgr-*/*/shuffle_*.data"))

    rows = spark.range(1000).repartition(4, "id")
    before = shuffled()
    rows.write.format("noop").mode("overwrite").save()
    assert shuffled() - before  # shuffle files are seen here

    before = shuffled()
    assert staged(rows, "rows").count() == 1000
    for _ in range(50):  # files are removed in the background
        left = {path for path in shuffled() - before if os.path.getsize(path) > 1000}
        if not left:
            break
        time.sleep(0.1)
    assert not left
