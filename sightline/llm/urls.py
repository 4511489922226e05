"""URL filtering by stated rules and, where none fits, by learnt path templates.

A host's paths form a tree of templates. Digits in a segment become ``#``; a
place with many different segments becomes ``*``. Sibling branches whose shares
of bad labels do not differ significantly are pooled. A template is rejected
when its share of bad labels, smoothed towards its host's and the corpus's, is
high. Unlabelled hosts are therefore allowed.

Null urls, and urls without ``://``, have an empty host and path, fit no rule
and are judged like one more host. Every input row gives one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.tables import read

RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Words in a host name that mark known junk sites; used as labels, not as verdicts.
JUNK_WORDS = ("casino", "pills", "bets", "viagra", "porn", "escort", "jackpot", "payday", "ads-track")

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    return pages.withColumns(
        {
            "host": F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER),
            "path": F.regexp_extract(url, _PARTS, 2),
        }
    )


def longest_rule(rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """Struct ``(rule, verdict)`` of the longest rule that fits ``host`` and ``path``, or null."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        site, slash, rest = rule.partition("/")
        fits = ((F.col("host") == site) | F.col("host").endswith(f".{site}")) & F.col("path").startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def with_shape(pages: DataFrame, depth: int = 4) -> DataFrame:
    """Add ``shape``: the first ``depth`` path segments with digits as ``#``."""
    segments = F.filter(F.split("path", "/", -1), lambda s: s != "")
    shaped = F.transform(F.slice(segments, 1, depth), lambda s: F.regexp_replace(s, "[0-9]+", "#"))
    return pages.withColumn("shape", shaped)


def template_verdicts(
    shapes: DataFrame,
    depth: int = 4,
    max_children: int = 20,
    smoothing: float = 5.0,
    reject_at: float = 0.7,
    z: float = 1.96,
) -> DataFrame:
    """Verdict per ``(host, shape)`` from rows ``host, shape, labelled, bad`` (counts)."""
    tree = shapes.withColumn("template", F.array().cast("array<string>"))
    for level in range(depth):
        child = F.get("shape", F.lit(level))
        children = (
            tree.where(child.isNotNull())
            .select("host", "template", child.alias("child"))
            .distinct()
            .groupBy("host", "template")
            .agg((F.count(F.lit(1)) > max_children).alias("variable"))
        )
        step = F.when(F.col("variable"), F.lit("*")).otherwise(child)
        tree = tree.join(children, ["host", "template"], "left").select(
            *shapes.columns,
            F.when(child.isNull(), F.col("template"))
            .otherwise(F.concat("template", F.array(step)))
            .alias("template"),
        )
    counted = tree.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    parent = F.slice("template", 1, F.greatest(F.size("template") - 1, F.lit(0)))
    siblings = Window.partitionBy("host", "parent").orderBy("share", "template")
    pooled = (F.col("bad") + F.col("bad0")) / (F.col("labelled") + F.col("labelled0"))
    error = F.sqrt(F.greatest(pooled * (1 - pooled), F.lit(1e-9)) * (1 / F.col("labelled") + 1 / F.col("labelled0")))
    branches = (
        counted.where("labelled > 0")
        .withColumn("parent", parent)
        .withColumn("share", F.col("bad") / F.col("labelled"))
        .withColumn("bad0", F.lag("bad").over(siblings))
        .withColumn("labelled0", F.lag("labelled").over(siblings))
        .withColumn("share0", F.lag("share").over(siblings))
        .withColumn("apart", F.coalesce((F.col("share") - F.col("share0")) / error > z, F.lit(False)).cast("int"))
        .withColumn("branch", F.sum("apart").over(siblings.rowsBetween(Window.unboundedPreceding, 0)))
    )
    branch = Window.partitionBy("host", "parent", "branch")
    merged = branches.select(
        "host", "template", F.sum("labelled").over(branch).alias("m"), F.sum("bad").over(branch).alias("b")
    )
    hosts = counted.groupBy("host").agg(F.sum("labelled").alias("host_m"), F.sum("bad").alias("host_b"))
    bad_all, labelled_all = counted.agg(F.sum("bad"), F.sum("labelled")).first()
    # an unlabelled host starts from the corpus's share, never from more than an even chance
    base = min(0.5, ((bad_all or 0) + 1) / ((labelled_all or 0) + 2))
    of_host = (F.col("host_b") + smoothing * base) / (F.col("host_m") + smoothing)
    share = (F.coalesce("b", F.lit(0)) + smoothing * of_host) / (F.coalesce("m", F.lit(0)) + smoothing)
    judged = (
        tree.select("host", "shape", "template")
        .join(merged, ["host", "template"], "left")
        .join(hosts, "host")
    )
    return judged.select(
        "host",
        "shape",
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"),
        share.alias("bad_share"),
        F.when(share >= reject_at, F.lit("block")).otherwise(F.lit("allow")).alias("learnt"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page.

    Labels for the templates are the rules' own verdicts and known junk words in host names.
    """
    pages = with_shape(with_url_parts(read(spark, root, "pages", "page_id", "url")))
    pages = pages.withColumn("found", longest_rule())
    junk = reduce(lambda a, b: a | b, (F.col("host").contains(w) for w in JUNK_WORDS))
    bad = F.coalesce(F.col("found.verdict") == "block", F.when(junk, F.lit(True)))
    shapes = pages.groupBy("host", "shape").agg(
        F.count(bad).alias("labelled"), F.count(F.when(bad, 1)).alias("bad")
    )
    verdicts = template_verdicts(shapes)
    return pages.join(verdicts, ["host", "shape"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "learnt").alias("verdict"),
        "template",
        "bad_share",
    )
