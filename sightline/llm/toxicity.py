"""Toxicity scores learnt by weak supervision.

Labelled documents suggest a lexicon: word beginnings that toxic documents use far
more often than others, at all or several times. Each entry is a voter, and so are a
few patterns of writing. A
generative label model estimates how often each voter speaks in toxic and in clean
documents, and how much voters repeat each other, and turns votes into a posterior.
A linear classifier is fitted on the posteriors. It scores whole texts with built-in
SQL functions, in one pass and without a shuffle.

Only the fit is bounded: it uses at most ``max_labelled`` labelled documents, spread
by hash. Null and empty texts get the score of a text without any sign. Without toxic
labels every score is 0. Rows that repeat a document are scored each on their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.tables import read

MAX_LABELLED = 20_000
MAX_TERMS = 96
OFTEN = 3  # a beginning used this often in a text is a sign of its own, written with a "+"
PATTERNS = ("shouting", "exclaiming", "addressing")


@dataclass(frozen=True)
class ToxicityModel:
    """Word beginnings and the weights of the linear classifier."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]  # of the terms, then of the patterns
    bias: float


def _lower(text: Column) -> Column:
    return F.lower(F.coalesce(text, F.lit("")))


def _with_often(starts: Column) -> Column:
    """The distinct strings of ``starts``, and those that occur often once more with a "+"."""
    # equal strings are neighbours once sorted
    often = F.transform(F.array(F.array_sort(starts)), lambda s: F.filter(s, lambda x, i: x == F.get(s, i + OFTEN - 1)))[0]
    return F.array_distinct(F.concat(starts, F.transform(often, lambda x: F.concat(x, F.lit("+")))))


def signs(text: Column, terms: tuple[str, ...]) -> Column:
    """Struct of ``terms`` found (distinct) and one boolean per pattern."""
    if terms:
        any_term = "|".join(sorted({t.rstrip("+") for t in terms}))
        hits = F.regexp_extract_all(_lower(text), F.lit(rf"(?<![\p{{L}}])({any_term})"), 1)
    else:
        hits = F.array().cast("array<string>")
    whole = F.coalesce(text, F.lit(""))
    marks = F.length(whole) - F.length(F.replace(whole, F.lit("!"), F.lit("")))
    return F.struct(
        F.array_intersect(_with_often(hits), F.array(*map(F.lit, terms)) if terms else hits).alias("terms"),
        ((F.length(whole) > 20) & (F.upper(whole) == whole)).alias("shouting"),
        (marks * 50 > F.length(whole)).alias("exclaiming"),
        _lower(text).rlike(r"\byou (are|re|all|fucking|stupid|damn)\b").alias("addressing"),
    )


def _starts(words: Column, n: int) -> Column:
    return F.transform(words, lambda w: F.substring(w, 1, n))


def find_terms(labelled: DataFrame, max_terms: int = MAX_TERMS) -> tuple[str, ...]:
    """Word beginnings of 4 to 6 letters that mark toxic documents.

    ``labelled`` has ``text`` and ``toxic``. No beginning extends another one.
    """
    words = F.regexp_extract_all(_lower(F.col("text")), F.lit(r"(\p{L}{4,})"), 1)
    starts = F.array_distinct(F.concat(*(_with_often(_starts(words, n)) for n in (4, 5, 6))))
    counts = labelled.select("toxic", F.explode(starts).alias("term")).groupBy("term").agg(
        F.count(F.when(F.col("toxic") == 1, 1)).alias("bad"), F.count(F.when(F.col("toxic") == 0, 1)).alias("good")
    )
    bad, good = (labelled.where(F.col("toxic") == x).count() for x in (1, 0))
    if not bad:
        return ()
    # cautious: two standard deviations less among the toxic documents, and more among the clean
    low = F.greatest(F.col("bad") - 2 * F.sqrt("bad"), F.lit(0.01)) / (bad + 1)
    high = (F.col("good") + 2 * F.sqrt("good") + 0.5) / (good + 1)
    odds = F.log(low / high)
    best = (
        counts.withColumn("odds", odds)
        .where(F.col("odds") > 1.5)
        .orderBy(F.desc(F.col("odds") * F.sqrt("bad")), "term")
        .limit(max_terms * 10)
        .collect()
    )
    kept: list[str] = []
    for term in (r["term"] for r in best):
        start = term.rstrip("+")
        others = {k.rstrip("+") for k in kept} - {start}
        if not any(start.startswith(k) or k.startswith(start) for k in others):
            kept.append(term)
    return tuple(kept[:max_terms])


def correlated_groups(votes: np.ndarray, classes: np.ndarray, limit: float = 0.2) -> list[list[int]]:
    """Voters that agree with each other beyond what the two classes explain, as groups."""
    rest = votes.astype(float)
    for side in (classes, 1 - classes):
        rest -= side[:, None] * (side @ votes / max(side.sum(), 1))
    spread = np.sqrt((rest**2).mean(0)) + 1e-9
    related = (rest.T @ rest) / len(votes) / np.outer(spread, spread) > limit
    groups: list[list[int]] = []
    left = set(range(votes.shape[1]))
    while left:
        group, new = set(), {min(left)}
        while new:
            group |= new
            new = {int(j) for i in new for j in np.flatnonzero(related[i])} - group
        groups.append(sorted(group))
        left -= group
    return groups


def label_model(votes: np.ndarray, gold: np.ndarray, trust: float = 0.95, rounds: int = 20) -> np.ndarray:
    """Posterior probability of class 1 per row of 0/1 ``votes``, from the votes alone.

    Correlated voters speak as one: their strongest voice counts, or their silence.
    Expectation maximisation estimates how often either class has each voice. The labels ``gold`` count as one more voter, right with
    probability ``trust``, so that the classes keep their meaning.
    """
    strength = np.log((gold @ votes + 0.1) / (gold.sum() + 1)) - np.log(((1 - gold) @ votes + 0.1) / ((1 - gold).sum() + 1))
    voices = []
    for group in correlated_groups(votes, gold):
        members = sorted(group, key=lambda j: -strength[j])
        first = np.where(votes[:, members].any(1), votes[:, members].argmax(1), len(members))
        voices.append(np.eye(len(members) + 1)[first])
    said = np.hstack(voices)
    prior = gold.mean().clip(1e-3, 1 - 1e-3)
    anchor = np.log(trust / (1 - trust)) * (2 * gold - 1)
    posterior = np.where(gold == 1, trust, 1 - trust)
    for _ in range(rounds):
        rate1 = (posterior @ said + 0.1) / (posterior.sum() + 1)
        rate0 = ((1 - posterior) @ said + 0.1) / ((1 - posterior).sum() + 1)
        odds = np.log(prior / (1 - prior)) + said @ np.log(rate1 / rate0)
        posterior = 1 / (1 + np.exp(-(odds + anchor).clip(-30, 30)))
    return 1 / (1 + np.exp(-odds.clip(-30, 30)))


def fit_linear(features: np.ndarray, target: np.ndarray, ridge: float = 0.05, rounds: int = 25) -> np.ndarray:
    """Logistic regression on soft targets by Newton steps; the last weight is the bias."""
    x = np.hstack([features, np.ones((len(features), 1))])
    penalty = np.diag([ridge] * features.shape[1] + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        slope = x.T @ (p - target) + penalty @ w
        w -= np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + penalty, slope)
    return w


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic)."""
    sample = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most max_labelled rows
    terms = find_terms(labelled)
    if not terms:
        return ToxicityModel((), (0.0,) * len(PATTERNS), -30.0)
    rows = labelled.select("toxic", signs(F.col("text"), terms).alias("s")).select("toxic", "s.*").toPandas()
    place = {t: i for i, t in enumerate(terms)}
    votes = np.zeros((len(rows), len(terms) + len(PATTERNS)))
    for i, found in enumerate(rows["terms"]):
        votes[i, [place[t] for t in found]] = 1
    votes[:, len(terms) :] = rows[list(PATTERNS)].to_numpy(dtype=float)
    toxic = rows["toxic"].to_numpy(dtype=float)
    weights = fit_linear(votes, label_model(votes, toxic))
    return ToxicityModel(terms, tuple(map(float, weights[:-1])), float(weights[-1]))


def score(text: Column, model: ToxicityModel) -> Column:
    """Probability between 0 and 1 that ``text`` is toxic."""
    if not model.terms:
        return F.lit(0.0)
    found = F.transform(F.array(signs(text, model.terms)), lambda s: _odds(s, model))[0]
    return 1 / (1 + F.exp(-found))


def _odds(found: Column, model: ToxicityModel) -> Column:
    pairs = [x for t, w in zip(model.terms, model.weights, strict=False) for x in (F.lit(t), F.lit(w))]
    weight = F.create_map(*pairs)
    total = F.aggregate(found["terms"], F.lit(model.bias), lambda a, t: a + weight[t])
    for name, w in zip(PATTERNS, model.weights[len(model.terms) :], strict=True):
        total = total + F.when(found[name], w).otherwise(0.0)
    return total


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by the checksum of their id; null ids belong to it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of those not held out."""
    docs = read(spark, root, "documents", "doc_id", "text")
    labels = read(spark, root, "labels", "doc_id", "toxic").where(~held_out(F.col("doc_id")))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), fit(docs, labels)).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
