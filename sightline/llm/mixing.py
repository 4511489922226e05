"""Interleaving sources so that every prefix of the corpus holds the target mix.

Documents of a source are dealt into blocks of equal size. Block ``i`` of a
source with weight ``w`` may take a slot from its release ``floor(i / w)`` on
and before its deadline ``ceil((i + 1) / w)``; each slot goes to the released
block with the earliest deadline. At every slot, each source is then less than
one block away from its target share. Weights are whole parts of a period, so
one period's schedule, whose length is a parameter, serves all blocks.

No document is dropped or repeated. When a source runs out, the others go on in
their proportions; ``on_target`` marks the documents before that point.

A null source counts as a source of its own, apart from the empty one. Documents with a
null id and repeated rows keep one place each. An empty table gives an empty result. Columns
of the input that are named like those used here stay as they are.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.tables import read

BLOCK_DOCUMENTS = 16
PERIOD_SLOTS = 1000


def tempered_weights(counts: Mapping[str, int], exponent: float = 0.7) -> dict[str, float]:
    """Weights that shrink the lead of large sources: size to the power ``exponent``."""
    return {source: n**exponent for source, n in counts.items() if n > 0}


def whole_parts(weights: Mapping[str, float], slots: int = PERIOD_SLOTS) -> dict[str, int]:
    """Weights as whole parts, at least one each, of a period of about ``slots``."""
    total = sum(weights.values())
    if any(not w > 0 for w in weights.values()):
        raise ValueError("every source needs a weight above zero")
    return {source: max(1, round(slots * w / total)) for source, w in weights.items()}


def period_schedule(parts: Mapping[str, int]) -> list[tuple[str, int, int]]:
    """``(source, block of the period, slot)`` by earliest deadline among the released blocks."""
    length = sum(parts.values())
    done = dict.fromkeys(parts, 0)
    schedule = []
    for slot in range(length):
        released = [s for s, i in done.items() if i < parts[s] and i * length // parts[s] <= slot]
        source = min(released, key=lambda s: (-(-(done[s] + 1) * length // parts[s]), s))
        schedule.append((source, done[source], slot))
        done[source] += 1
    return schedule


def _name(source: str | None) -> str:
    """A name for each source that tells null from the empty text."""
    return "" if source is None else f"={source}"


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None, block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """``docs`` plus a struct ``_place``: source, block, slot, place (order in the mix), on_target.

    ``weights`` gives every source's target; by default :func:`tempered_weights`. The
    number of sources is taken to be small enough to list (one schedule row per part).
    """
    spark = docs.sparkSession
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    counts = {r[0]: r[1] for r in docs.groupBy(source.alias("s")).count().collect()}
    weights = tempered_weights(counts) if weights is None else {_name(s): w for s, w in weights.items()}
    if missing := set(counts) - set(weights):
        raise ValueError(f"no target weight for sources {sorted(missing)[:5]}")
    parts = whole_parts({s: weights[s] for s in counts}) if counts else {}
    schedule = period_schedule(parts)
    slots = {(s, k): slot for s, k, slot in schedule}
    length = len(schedule)
    ends = [(n // block // parts[s]) * length + slots[s, n // block % parts[s]] for s, n in counts.items()]
    plan = spark.createDataFrame(
        [(s, k, slot, parts[s]) for s, k, slot in schedule], "_source string, _k long, _slot long, _parts long"
    )
    rows = docs.select("doc_id", source.alias("_source"), F.struct("*").alias("_document"))
    numbered = _numbered(rows, math.isqrt(max(counts.values(), default=0)) + 1)
    sizes = F.broadcast(plan.select("_source", "_parts").distinct())
    at = F.col("_period") * length + F.col("_slot")
    return (
        numbered.withColumn("_block", F.floor(F.col("_n") / block))
        .join(sizes, "_source")
        .withColumn("_period", F.floor(F.col("_block") / F.col("_parts")))
        .withColumn("_k", F.col("_block") % F.col("_parts"))
        .join(F.broadcast(plan.drop("_parts")), ["_source", "_k"])
        .withColumn(
            "_place",
            F.struct(
                F.col("_document.source").alias("source"),
                F.col("_block").alias("block"),
                at.alias("slot"),
                (at * block + F.col("_n") % block).alias("place"),
                (at < min(ends, default=0)).alias("on_target"),
            ),
        )
        .select("_document.*", "_place")
    )


def _numbered(docs: DataFrame, groups: int) -> DataFrame:
    """Number the rows of each ``_source`` from 0 as ``_n``, in an order shuffled by hash.

    A source is numbered in ``groups`` ranges of its hash at once, each from the
    count of the ranges before it, so that no task holds a whole source.
    """
    order: Column = F.xxhash64(F.col("doc_id"), F.lit("mix"))
    keyed = docs.withColumn("_order", order).withColumn("_group", F.pmod("_order", F.lit(groups)))
    before = Window.partitionBy("_source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy("_source", "_group")
        .count()
        .select("_source", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("_source", "_group").orderBy("_order", "doc_id")
    return (
        keyed.withColumn("_row", F.row_number().over(within))
        .join(starts, ["_source", "_group"])
        .withColumn("_n", F.col("_start") + F.col("_row") - 1)
        .drop("_order", "_group", "_row", "_start")
    )


def in_mixed_order(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """The same documents and columns, sorted into the mix."""
    rows = docs.select("doc_id", "source", F.struct("*").alias("_row"))
    return mix(rows, weights).orderBy("_place.place").select("_row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in a corpus mixed by tempered source sizes."""
    return mix(read(spark, root, "documents", "doc_id", "source")).select("doc_id", "_place.*")
