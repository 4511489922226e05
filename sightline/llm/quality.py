"""Quality rules whose thresholds carry a guarantee on false rejections.

Each rule is a share between 0 and 1 (symbols, repeated lines, repeated
phrases, exclamation marks) and rejects a document that reaches its
cutoff. Labelled documents choose the cutoffs, per stratum (language): starting
above every good document and going downwards, a cutoff is accepted while an exact binomial test shows that
the rule rejects less than its allowance of the good documents. The walk stops
at the first failure, so cutoffs need no correction among themselves; strata
and rules are corrected by Bonferroni.

Everything is built-in SQL functions; only counts per stratum, rule and
thousandth are shuffled, and the text never is.

Null or empty texts have no words and fail the base rule. A null language is a
stratum of its own; a stratum without enough labels rejects nothing by rule.
Repeated rows are judged each on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.tables import read, staged

RULES = ("symbols", "duplicate_lines", "repeated_phrases", "exclamations")
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Words in 8-word windows that occur twice or more. Pairs of hashes are joined to
# windows of 2, 4 and 8 words. They are sorted only in documents that have a repeat
# at all; each start then adds the words that the start before it has not covered.
_REPEATED_WORDS = """
CASE WHEN size(_words) < 9 THEN 0L ELSE element_at(transform(transform(transform(transform(
  array(transform(_words, w -> xxhash64(w))),
  h -> transform(h, (x, i) -> xxhash64(x, get(h, i + 1)))),
  h -> transform(h, (x, i) -> xxhash64(x, get(h, i + 2)))),
  h -> slice(transform(h, (x, i) -> xxhash64(x, get(h, i + 4))), 1, size(h) - 7)),
  h -> CASE WHEN size(array_distinct(h)) = size(h) THEN 0L ELSE element_at(transform(
    array(sort_array(transform(h, (x, i) -> struct(x AS x, i AS i)))),
    s -> aggregate(
      sort_array(transform(filter(s, (v, k) ->
        coalesce(get(s, k - 1).x = v.x, false) OR coalesce(get(s, k + 1).x = v.x, false)), v -> v.i)),
      struct(-8 AS last, 0L AS n),
      (a, i) -> struct(i AS last, a.n + least(8, i - a.last) AS n),
      a -> a.n)), 1) END), 1) END"""


def _occurrences(text: Column, characters: str) -> Column:
    rest = text
    for character in characters:
        rest = F.replace(rest, F.lit(character), F.lit(""))
    return (F.length(text) - F.length(rest)).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` plus a struct column ``_measures`` of counts over the whole text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.withColumn("_words", F.array_remove(F.split(text, BLANKS, -1), ""))
        .withColumn("_lines", lines)
        .withColumn(
            "_measures",
            F.struct(
                F.size("_words").cast("long").alias("n_words"),
                F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                _occurrences(text, SYMBOLS).alias("n_symbols"),
                (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                F.expr(_REPEATED_WORDS).cast("long").alias("n_repeat_words"),
                F.size("_lines").cast("long").alias("n_lines"),
                _occurrences(text, "!").alias("n_exclamations"),
            ),
        )
        .drop("_words", "_lines")
    )


def base_failed(m: Column) -> Column:
    """Too short, or over 30 % of the words in repeated phrases."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def rule_levels(m: Column) -> Column:
    """Each rule's share in thousandths, in the order of :data:`RULES`."""

    def level(part: str, whole: str) -> Column:
        return F.least(F.lit(1000), F.floor(1000 * m[part] / F.greatest(m[whole], F.lit(1)))).cast("int")

    return F.array(
        level("n_symbols", "word_chars"),
        level("n_dup_lines", "n_lines"),
        level("n_repeat_words", "n_words"),
        level("n_exclamations", "word_chars"),
    )


def binomial_at_most(k: Column, m: Column, rate: float) -> Column:
    """P(X <= k) for X ~ Binomial(m, rate), exact, in logarithms; 1 where k >= m * rate."""
    odds = rate / (1 - rate)
    start = F.struct((m * F.log(F.lit(1 - rate))).alias("log_term"), F.lit(1.0).alias("total"))

    def add(state: Column, j: Column) -> Column:
        ratio = (m - j + 1) / j * F.lit(odds)
        return F.struct(
            (state["log_term"] + F.log(ratio)).alias("log_term"), (state["total"] / ratio + 1).alias("total")
        )

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k >= m * rate, F.lit(1.0)).otherwise(
        F.aggregate(steps, start, add, lambda s: F.exp(s["log_term"] + F.log(s["total"])))
    )


def select_cutoffs(
    labelled: DataFrame, max_false_rejection: float = 0.05, confidence: float = 0.95
) -> DataFrame:
    """Cutoffs per stratum from rows ``(stratum, levels, good)``.

    Returns ``stratum`` and ``cutoffs``, one per rule in thousandths; 1001 rejects
    nothing. With the given confidence, all rules of a stratum together reject at most
    ``max_false_rejection`` of its good documents.
    """
    rate = max_false_rejection / len(RULES)
    counts = (
        labelled.where("good")
        .select("stratum", F.posexplode("levels").alias("rule", "level"))
        .groupBy("stratum", "rule", "level")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    each = Window.partitionBy("stratum", "rule")
    down = each.orderBy(F.desc("level"))
    strata = F.size(F.collect_set("stratum").over(Window.partitionBy("rule")))
    tested = (
        # a level below every good document's is reached when the rule rejects them all
        counts.withColumn("m", F.sum("n").over(each))
        .withColumn("k", F.sum("n").over(down))
        .withColumn("p", binomial_at_most(F.col("k"), F.col("m"), rate))
        .withColumn("tests", strata * len(RULES))
        .withColumn("failed", F.max(F.col("p") * F.col("tests") > 1 - confidence).over(down))
        # with few labels, not even a cutoff that rejects none of them is safe
        .withColumn("too_few", binomial_at_most(F.lit(0).cast("long"), F.col("m"), rate) * F.col("tests") > 1 - confidence)
    )
    # the cutoff just above the highest level whose rejection the test does not allow
    chosen = tested.groupBy("stratum", "rule").agg(
        (F.max(F.when(F.col("too_few"), 1000).when(F.col("failed"), F.col("level"))) + 1).alias("cutoff")
    )
    return chosen.groupBy("stratum").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("rule", "cutoff"))), lambda x: F.coalesce(x["cutoff"], F.lit(1001))
        ).alias("cutoffs")
    )


def _stratum(lang: Column) -> Column:
    return F.coalesce(lang, F.lit(""))


def judge(docs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``docs`` with ``_measures``, ``_base_failed`` and ``_kept``; ``cutoffs`` from :func:`select_cutoffs`."""
    found = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("_cutoffs"))
    rejected = F.exists(
        F.zip_with(rule_levels(F.col("_measures")), "_cutoffs", lambda level, cutoff: level >= cutoff), lambda x: x
    )
    return (
        docs.withColumn("_stratum", _stratum(F.col("lang")))
        .join(found, "_stratum", "left")
        .withColumn("_base_failed", base_failed(F.col("_measures")))
        .withColumn("_kept", ~F.col("_base_failed") & ~F.coalesce(rejected, F.lit(False)))
        .drop("_stratum", "_cutoffs")
    )


def fit_cutoffs(measured: DataFrame, labels: DataFrame, **risk: float) -> DataFrame:
    """Cutoffs from measured documents and ``labels`` (doc_id, quality); the small table is staged."""
    good = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("good")
    )
    rows = measured.join(good, "doc_id").select(
        _stratum(F.col("lang")).alias("stratum"), rule_levels(F.col("_measures")).alias("levels"), "good"
    )
    return staged(select_cutoffs(rows, **risk), "quality-cutoffs")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts, base rule and verdict of every document."""
    docs = read(spark, root, "documents", "doc_id", "lang", "text")
    measured = staged(text_measures(docs).select("doc_id", "lang", "_measures"), "quality-measures")
    cutoffs = fit_cutoffs(measured, read(spark, root, "labels", "doc_id", "quality"))
    return judge(measured, cutoffs).select(
        "doc_id",
        *(F.col(f"_measures.{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        F.col("_base_failed").alias("base_failed"),
        F.col("_kept").alias("kept"),
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged.

    Texts are measured again for the verdict instead of being shuffled to meet it.
    """
    measured = text_measures(docs.select("doc_id", "lang", "text")).select("doc_id", "lang", "_measures")
    cutoffs = fit_cutoffs(measured, labels)
    rows = docs.select("lang", "text", F.struct("*").alias("_row"))  # so that no other column's name can clash
    return judge(text_measures(rows), cutoffs).where("_kept").select("_row.*")
