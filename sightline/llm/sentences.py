"""Removing passages that repeat across the corpus, by runs of sentences.

The shortest runs of sentences with enough characters are hashed, from every sentence
on and up to every sentence, so that a repeated passage is covered to both its ends.
Hashes meet in one global join. The first place of a run (smallest document id,
then position) keeps it; all sentences that another place covers are removed, so
overlapping runs cut out a repeated passage whole. Short runs are no evidence:
they repeat by chance.

Case, surrounding blanks and blank lines do not count. What is left of a text is unchanged.
Null texts stay null and lose nothing. Rows that repeat a document id and text
count as one document and are all kept. A null id sorts before all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.tables import read

#: A sentence keeps the blanks after it, so that the sentences add up to the text.
SENTENCE_END = r"(?<=[.!?][ \t])|(?<=\n)"


def sentence_runs(docs: DataFrame, min_chars: int = 60) -> DataFrame:
    """``doc_id, start, length, hash, check`` for every shortest run of ``min_chars`` characters."""

    def size_of_run(sentences: str) -> str:
        return f"""aggregate({sentences}, struct(0 AS n, 0 AS chars),
            (a, x) -> CASE WHEN a.chars >= {min_chars} THEN a ELSE struct(a.n + 1 AS n, a.chars + length(x.s) AS chars) END,
            a -> CASE WHEN a.chars >= {min_chars} THEN a.n END)"""

    # no sentence is empty, so a run has at most min_chars of them; first sentence and size go into one number
    # most runs are short, so the few nearest sentences are tried before all that could be needed
    onwards, back = (
        "coalesce(" + ", ".join(size_of_run(near.format(n=n)) for n in (4, min_chars)) + ")"
        for near in (
            "slice(_sentences, i + 1, {n})",
            "reverse(slice(_sentences, greatest(i + 2 - {n}, 1), least(i + 1, {n})))",
        )
    )
    runs = F.expr(f"""
        array_distinct(array_compact(flatten(transform(_sentences, (x, i) -> CASE WHEN length(x.s) >= {min_chars}
          THEN array(i * {min_chars}L)
          ELSE array(i * {min_chars}L + {onwards} - 1, transform(array({back}), n -> (i + 1 - n) * {min_chars}L + n - 1)[0]) END))))""")
    spans = F.expr(f"""
        transform(transform(_runs, r -> slice(_sentences, cast(r DIV {min_chars} AS int) + 1, cast(r % {min_chars} AS int) + 1)),
          run -> struct(run[0].i AS start, element_at(run, -1).i - run[0].i + 1 AS length,
                        xxhash64(transform(run, x -> x.s)) AS hash, hash(transform(run, x -> x.s)) AS check))""")
    trimmed = F.transform(
        F.split(F.lower("text"), SENTENCE_END, -1),
        lambda s, i: F.struct(F.btrim(s, F.lit(" \t\n\r\f\v")).alias("s"), i.alias("i")),
    )
    return (
        docs.select("doc_id", F.explode(F.array(F.filter(trimmed, lambda x: x["s"] != ""))).alias("_sentences"))
        .select("doc_id", "_sentences", F.explode(F.array(runs)).alias("_runs"))
        .select("doc_id", F.inline(spans))
    )


def repeated_sentences(runs: DataFrame) -> DataFrame:
    """``doc_id, covered``: the positions of sentences in runs that an earlier place has."""
    place = F.struct("doc_id", "start")
    first = (
        runs.groupBy("hash", "check")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where(~F.col("first").eqNullSafe(F.col("last")))
        .drop("last")
    )
    later = runs.join(first, ["hash", "check"]).where(~place.eqNullSafe(F.col("first")))
    ranges = later.select("doc_id", "start", "length").groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "length")).alias("ranges")
    )
    places = F.flatten(
        F.transform("ranges", lambda r: F.sequence(r["start"], r["start"] + r["length"] - 1))
    )
    return ranges.select("doc_id", F.array_distinct(places).alias("covered"))


def remove_repeats(docs: DataFrame, **runs: int) -> DataFrame:
    """``docs`` with repeated sentences cut from ``text``, plus ``n_sentences`` and ``n_removed``."""
    covered = repeated_sentences(sentence_runs(docs.select("doc_id", "text"), **runs)).select(
        F.col("doc_id").alias("_id"), F.col("covered").alias("_covered")
    )
    sentences = F.split("text", SENTENCE_END, -1)
    # the kept sentences are the stretches between covered positions: linear, however many are covered
    kept = F.expr("""
        aggregate(array_append(array_sort(_covered), size(_sentences)),
          struct(0 AS next, cast(array() AS array<string>) AS parts),
          (a, p) -> struct(p + 1 AS next, CASE WHEN p = a.next THEN a.parts
            ELSE array_append(a.parts, array_join(slice(_sentences, a.next + 1, p - a.next), '')) END AS parts),
          a -> array_join(a.parts, ''))""")
    joined = docs.join(covered, docs["doc_id"].eqNullSafe(covered["_id"]), "left").withColumn("_sentences", sentences)
    return joined.select(
        *(docs[c] for c in docs.columns if c != "text"),
        F.when(F.col("_covered").isNull(), docs["text"]).otherwise(kept).alias("text"),
        F.coalesce(F.size("_sentences"), F.lit(0)).cast("long").alias("n_sentences"),
        F.coalesce(F.size("_covered"), F.lit(0)).cast("long").alias("n_removed"),
    )


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier document or place already has."""
    return remove_repeats(read(spark, root, "documents", "doc_id", "text"))
