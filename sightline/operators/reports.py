"""Reports over the detection fact table and the stored hourly summary.

All of them are declarative DataFrame plans: filters reach the Parquet scan,
dimension joins broadcast a size-checked dimension, and every grouping is a
hash aggregate with a map-side partial step, so a hot class, source or frame
is combined before the shuffle instead of landing whole on one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.rounding import exact_mean_half_up
from sightline.functions.timefns import interval_micros, ts_lit, to_micros
from sightline.sources.tables import bounded_broadcast


def join_classes(facts: DataFrame, classes: DataFrame) -> DataFrame:
    """Facts whose class is known to the warehouse, with class name and category.

    Inner equi-join on ``class_id``: a NULL id or one missing from the
    dimension drops the fact. The dimension's ids are unique, so no fact is
    repeated.
    """
    dim = bounded_broadcast(classes.select("class_id", "class_name", "category"))
    return facts.join(dim, "class_id", "inner")


def hourly_summary(facts: DataFrame, classes: DataFrame) -> DataFrame:
    """Per hour and warehouse class: detections and their mean confidence.

    Sources are pooled; every fact counts, NULL confidences included, and the
    mean is the exact half-up mean of the non-NULL confidences to 4 places.
    """
    return (
        join_classes(facts.select("class_id", "detected_at", "confidence"), classes)
        .groupBy(F.date_trunc("hour", "detected_at").alias("hour_bucket"), "class_name")
        .agg(
            F.count(F.lit(1)).alias("total_count"),
            exact_mean_half_up("confidence", 4).alias("avg_confidence"),
        )
    )


def hourly_summary_by_source(facts: DataFrame, classes: DataFrame) -> DataFrame:
    """As :func:`hourly_summary`, grouped also by ``source_id`` (NULL is a group)."""
    return (
        join_classes(facts.select("class_id", "source_id", "detected_at", "confidence"), classes)
        .groupBy(
            F.date_trunc("hour", "detected_at").alias("hour_bucket"), "source_id", "class_name"
        )
        .agg(
            F.count(F.lit(1)).alias("total_count"),
            exact_mean_half_up("confidence", 4).alias("avg_confidence"),
        )
    )


def class_report(facts: DataFrame, classes: DataFrame) -> DataFrame:
    """Analyst report: detections and mean confidence (3 places) per class, largest first."""
    return (
        join_classes(facts.select("class_id", "confidence"), classes)
        .groupBy("class_name")
        .agg(
            F.count(F.lit(1)).alias("total"),
            exact_mean_half_up("confidence", 3).alias("avg_conf"),
        )
        .orderBy(F.desc("total"), F.asc("class_name"))
    )


def category_report(facts: DataFrame, classes: DataFrame) -> DataFrame:
    """Detections, distinct classes and mean confidence per class category."""
    return (
        join_classes(facts.select("class_id", "confidence"), classes)
        .groupBy("category")
        .agg(
            F.countDistinct("class_name").alias("classes"),
            F.count(F.lit(1)).alias("total"),
            exact_mean_half_up("confidence", 3).alias("avg_conf"),
        )
    )


def facts_since(facts: DataFrame, bound_micros: int) -> DataFrame:
    """Facts with ``detected_at`` at or after the bound.

    When the facts are stored partitioned by ``event_date``, the same bound on
    the date prunes whole partitions before any file is opened.
    """
    kept = facts.filter(F.col("detected_at") >= ts_lit(bound_micros))
    if "event_date" in facts.columns:
        kept = kept.filter(F.col("event_date") >= F.to_date(ts_lit(bound_micros)))
    return kept


def trailing_window(facts: DataFrame, as_of, lookback="1 hour") -> DataFrame:
    """Facts with ``detected_at >= as_of - lookback``; inclusive, no upper bound."""
    return facts_since(facts, to_micros(as_of) - interval_micros(lookback))


def preview_detections(facts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` facts with the smallest ``detection_id``, ordered by it (a top-k)."""
    return facts.orderBy("detection_id").limit(n)


def summary_row_count(summary: DataFrame) -> DataFrame:
    """One row: the number of rows of the stored summary."""
    return summary.agg(F.count(F.lit(1)).alias("row_count"))


def count_in_range(summary: DataFrame, class_names, start, end) -> DataFrame:
    """Detections of each given class with ``start <= hour_bucket < end``, from the summary.

    ``class_names`` is one name or a DataFrame/list of names; a class without
    matching rows gets 0. Repeated rows for an hour are summed as stored.
    """
    spark = summary.sparkSession
    if isinstance(class_names, str):
        class_names = [class_names]
    if isinstance(class_names, DataFrame):
        names = class_names.select("class_name").distinct()
    else:
        names = spark.createDataFrame([(n,) for n in class_names], "class_name string")
    in_range = summary.filter(
        (F.col("hour_bucket") >= ts_lit(to_micros(start)))
        & (F.col("hour_bucket") < ts_lit(to_micros(end)))
    )
    sums = in_range.groupBy("class_name").agg(F.sum("total_count").alias("detections"))
    return names.join(sums, "class_name", "left").select(
        "class_name", F.coalesce(F.col("detections"), F.lit(0)).cast("long").alias("detections")
    )


def top_classes_per_source(facts: DataFrame, classes: DataFrame, k: int = 3) -> DataFrame:
    """For each source, its ``k`` most frequent warehouse classes (count desc, name asc)."""
    counts = (
        join_classes(facts.select("class_id", "source_id"), classes)
        .groupBy("source_id", "class_name")
        .agg(F.count(F.lit(1)).alias("total"))
    )
    # the window sorts the aggregated counts: at most one row per source and class
    order = Window.partitionBy("source_id").orderBy(F.desc("total"), F.asc("class_name"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("source_id", "rank", "class_name", "total")
    )


def boxes_per_frame_histogram(facts: DataFrame) -> DataFrame:
    """How many frames hold exactly ``boxes`` stored detections."""
    per_frame = facts.groupBy("frame_id").agg(F.count(F.lit(1)).alias("boxes"))
    return per_frame.groupBy("boxes").agg(F.count(F.lit(1)).alias("frames"))


def unknown_class_share(facts: DataFrame, classes: DataFrame) -> DataFrame:
    """Per source: facts, those without a usable warehouse class, and their share."""
    known = bounded_broadcast(classes.select("class_id", F.lit(True).alias("_known")))
    flagged = facts.select("source_id", "class_id").join(known, "class_id", "left")
    unknown = F.sum(F.when(F.col("_known").isNull(), 1).otherwise(0)).cast("long")
    return (
        flagged.groupBy("source_id")
        .agg(F.count(F.lit(1)).alias("facts"), unknown.alias("unknown"))
        .withColumn("share", F.col("unknown").cast("double") / F.col("facts"))
    )


def approx_distinct_frames_per_hour(
    facts: DataFrame, classes: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Approximate distinct frames and exact detections per hour and class.

    HyperLogLog++ sketches merge across partitions, so the estimate costs one
    partial aggregate per task and no shuffle of frame ids. A 2% relative
    standard error keeps about 95% of groups within 4% (two standard errors)
    with 4,096 registers per group; small groups are counted almost exactly.
    """
    return (
        join_classes(facts.select("class_id", "frame_id", "detected_at"), classes)
        .groupBy(F.date_trunc("hour", "detected_at").alias("hour_bucket"), "class_name")
        .agg(
            F.greatest(F.approx_count_distinct("frame_id", relative_error), F.lit(1))
            .cast("long")
            .alias("frames"),
            F.count(F.lit(1)).alias("detections"),
        )
    )


def latency_percentiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 model latency per detector version.

    ``percentile_approx`` keeps a mergeable quantile sketch per task; its rank
    error is at most ``n / accuracy``.
    """
    timed = runs.filter(F.col("latency_ms").isNotNull())
    quantiles = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        timed.groupBy("model_name")
        .agg(F.count(F.lit(1)).alias("runs"), quantiles.alias("_q"))
        .select(
            "model_name",
            "runs",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
        )
    )


def order_report(report: DataFrame) -> DataFrame:
    """Display order of a report: by hour when it has one, then count descending, then name.

    Ties on the count are broken by class name so the order is repeatable.
    """
    count = "total_count" if "total_count" in report.columns else "total"
    keys = [F.asc("hour_bucket")] if "hour_bucket" in report.columns else []
    return report.orderBy(*keys, F.desc(count), F.asc("class_name"))


def detection_heatmap(facts: DataFrame, classes: DataFrame, cell: int = 64, frame: int = 640) -> DataFrame:
    """Per source and class, how many box centres lie in each square cell of the picture.

    ``cell`` is the side of a cell in pixels; ``cell_x`` and ``cell_y`` count from 0 at the
    top left. Centres that are missing or outside the picture are left out. ``share`` is the
    cell's part of the source's and class's detections.
    """
    boxes = facts.select("source_id", "class_id", "bbox_x", "bbox_y", "bbox_w", "bbox_h")
    centres = join_classes(boxes, classes).withColumns(
        {"cx": F.col("bbox_x") + F.col("bbox_w") / 2, "cy": F.col("bbox_y") + F.col("bbox_h") / 2}
    )
    inside = (F.col("cx") >= 0) & (F.col("cx") < frame) & (F.col("cy") >= 0) & (F.col("cy") < frame)
    counted = (
        centres.where(inside)
        .groupBy(
            "source_id",
            "class_name",
            F.floor(F.col("cx") / cell).cast("int").alias("cell_x"),
            F.floor(F.col("cy") / cell).cast("int").alias("cell_y"),
        )
        .agg(F.count(F.lit(1)).alias("detections"))
    )
    together = Window.partitionBy("source_id", "class_name")
    return counted.withColumn("share", F.col("detections") / F.sum("detections").over(together))


def unusual_hours(facts: DataFrame, classes: DataFrame, k: float = 3) -> DataFrame:
    """Hours in which a source saw far more or fewer objects of a class than usual at that time of day.

    ``usual`` is the mean over all hours of the table's span with the same hour of day, hours
    without detections included. An hour is unusual when it is more than ``k`` standard
    deviations away; the comparison is made in whole numbers, so rounding decides nothing.
    """
    hour_of = F.floor(F.unix_seconds("detected_at") / 3600)
    low, high = facts.agg(F.min(hour_of), F.max(hour_of)).first()
    low, high = (0, -1) if low is None else (low, high)
    counts = (
        join_classes(facts.select("source_id", "class_id", "detected_at").where("detected_at IS NOT NULL"), classes)
        .groupBy("source_id", "class_name", hour_of.alias("hour"))
        .agg(F.count(F.lit(1)).alias("detections"))
    )

    def whole(x: Column | int) -> Column:
        return (x if isinstance(x, Column) else F.lit(x)).cast("decimal(38,0)")

    # a group has one entry per day at most
    days = counts.groupBy("source_id", "class_name", (F.col("hour") % 24).alias("of_day")).agg(
        F.collect_list(F.struct("hour", "detections")).alias("seen"),
        whole(F.sum("detections")).alias("total"),
        whole(F.sum(whole(F.col("detections")) * F.col("detections"))).alias("squares"),
    )
    first = low + F.pmod(F.col("of_day") - low, F.lit(24))
    days = days.withColumns({"first": first, "n": F.floor((high - first) / 24) + 1})
    limit = Fraction(str(k)) ** 2

    def unusual(detections: Column) -> Column:
        apart = whole(F.col("n")) * whole(detections) - F.col("total")
        spread = whole(F.col("n")) * F.col("squares") - F.col("total") * F.col("total")
        return whole(limit.denominator) * apart * apart > whole(limit.numerator) * spread

    silent = F.array_except(F.sequence("first", F.lit(high), F.lit(24).cast("long")), F.col("seen.hour"))
    silent = F.transform(silent, lambda h: F.struct(h.alias("hour"), F.lit(0).cast("long").alias("detections")))
    found = F.concat(
        F.filter("seen", lambda x: unusual(x["detections"])),
        F.when(unusual(F.lit(0)), silent).otherwise(F.filter("seen", lambda x: F.lit(False))),
    )
    usual = (F.col("total").cast("double") / F.col("n")).alias("usual")
    return days.select("source_id", "class_name", usual, F.inline(found)).select(
        "source_id", "class_name", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_bucket"), "detections", "usual"
    )
