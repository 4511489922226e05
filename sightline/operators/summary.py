"""Maintenance of the stored hourly summary.

A refresh keeps the stored rows of hours before a boundary unchanged and
recomputes everything from the boundary on. With ``align`` the boundary is
the start of the hour containing ``as_of - lookback``, so both sides of the
refresh agree on whole hours and a rerun replaces what the previous run
wrote; without it the boundary is ``as_of - lookback`` exactly, which leaves
a partial row for the straddling hour next to the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.timefns import interval_micros, to_micros, truncate_hour_micros, ts_lit
from sightline.operators.keys import assign_ids, next_id
from sightline.operators.reports import facts_since, hourly_summary
from sightline.schemas import SUMMARY_COLUMNS
from sightline.session import new_work_dir
from sightline.sources.tables import bounded_broadcast


def refresh_boundary(as_of, lookback="1 hour", align: bool = True) -> int:
    """Microseconds of the first instant the refresh recomputes."""
    bound = to_micros(as_of) - interval_micros(lookback)
    return truncate_hour_micros(bound) if align else bound


def _keyed(fresh: DataFrame, start: int, as_of) -> DataFrame:
    keyed = assign_ids(fresh, [F.col("hour_bucket"), F.col("class_name")], start, "summary_id")
    return keyed.select(
        "summary_id",
        "hour_bucket",
        "class_name",
        F.col("total_count").cast("long"),
        "avg_confidence",
        ts_lit(to_micros(as_of)).alias("computed_at"),
    )


def rebuilt_summary(facts: DataFrame, classes: DataFrame, as_of) -> DataFrame:
    """The whole summary recomputed from all facts, ids from 1, ``computed_at = as_of``."""
    return _keyed(hourly_summary(facts, classes), 0, as_of)


def refreshed_hours(
    history: DataFrame, facts: DataFrame, classes: DataFrame, as_of, lookback="1 hour", align=True
) -> DataFrame:
    """The hours from the boundary on, recomputed, with ids above the stored maximum."""
    fresh = hourly_summary(facts_since(facts, refresh_boundary(as_of, lookback, align)), classes)
    return _keyed(fresh, next_id(history, "summary_id"), as_of)


def refreshed_summary(
    history: DataFrame, facts: DataFrame, classes: DataFrame, as_of, lookback="1 hour", align=True
) -> DataFrame:
    """Stored rows before the boundary, plus hours from the boundary on recomputed.

    Hours at or after the boundary that come out empty disappear with their
    old rows.
    """
    bound = ts_lit(refresh_boundary(as_of, lookback, align))
    kept = _stored_rows(history.filter(F.col("hour_bucket") < bound))
    return kept.unionByName(refreshed_hours(history, facts, classes, as_of, lookback, align))


def _stored_rows(history: DataFrame) -> DataFrame:
    return history.select(*[F.col(c).cast("long") if c == "total_count" else F.col(c) for c in SUMMARY_COLUMNS])


def caught_up_summary(
    history: DataFrame, facts: DataFrame, classes: DataFrame, as_of, after_id: int | None
) -> DataFrame:
    """The stored summary with every hour recomputed that has a fact with an id above ``after_id``.

    With ``after_id`` None every fact is new. Rows of other hours stay as they are.
    """
    spark = facts.sparkSession
    hour = F.date_trunc("hour", "detected_at").alias("hour_bucket")
    new = facts if after_id is None else facts.where(F.col("detection_id") > after_id)
    path = new_work_dir(spark, "affected-hours")
    new.where("detected_at IS NOT NULL").select(hour).distinct().write.parquet(path)
    hours = spark.read.schema("hour_bucket timestamp").parquet(path)
    low, high = hours.agg(F.unix_micros(F.min("hour_bucket")), F.unix_micros(F.max("hour_bucket"))).first()
    if low is None:
        return _stored_rows(history)
    hours = bounded_broadcast(hours)
    # the span lets the scan skip other row groups; the join then picks the hours
    within = (F.col("detected_at") >= ts_lit(low)) & (F.col("detected_at") < ts_lit(high + 3_600_000_000))
    affected = facts.where(within).withColumn("hour_bucket", hour).join(hours, "hour_bucket", "left_semi")
    fresh = hourly_summary(affected, classes)
    kept = _stored_rows(history.join(hours, "hour_bucket", "left_anti"))
    return kept.unionByName(_keyed(fresh, next_id(history, "summary_id"), as_of))


def reconcile(history: DataFrame, facts: DataFrame, classes: DataFrame) -> DataFrame:
    """Label each (hour, class) of the stored or recomputed summary.

    Status, first that applies: extra (no fresh row), missing (no stored
    row), duplicated (several stored rows), differs (counts differ), match.
    """
    stored = history.groupBy("hour_bucket", "class_name").agg(
        F.count(F.lit(1)).alias("stored_rows"), F.sum("total_count").cast("long").alias("stored_count")
    ).withColumn("_stored", F.lit(True))
    fresh = hourly_summary(facts, classes).select(
        "hour_bucket", "class_name", F.col("total_count").alias("fresh_count"), F.lit(True).alias("_fresh")
    )
    both = stored.join(fresh, ["hour_bucket", "class_name"], "full_outer")
    status = (
        F.when(F.col("_fresh").isNull(), "extra")
        .when(F.col("_stored").isNull(), "missing")
        .when(F.col("stored_rows") > 1, "duplicated")
        .when(~F.col("stored_count").eqNullSafe(F.col("fresh_count")), "differs")
        .otherwise("match")
    )
    return both.select(
        "hour_bucket",
        "class_name",
        F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long").alias("stored_rows"),
        "stored_count",
        "fresh_count",
        status.alias("status"),
    )


def dedupe_summary_rows(history: DataFrame) -> DataFrame:
    """Keep the latest row per (hour, class): latest ``computed_at``, then larger id.

    NULL ``computed_at`` counts as earliest. ``max`` over a struct compares
    field by field and aggregates partially, so a hot group costs nothing extra.
    """
    latest = history.groupBy("hour_bucket", "class_name").agg(
        F.max(
            F.struct("computed_at", "summary_id", "total_count", "avg_confidence")
        ).alias("_row")
    )
    return latest.select(
        "_row.summary_id", "hour_bucket", "class_name", "_row.total_count", "_row.avg_confidence", "_row.computed_at"
    )
