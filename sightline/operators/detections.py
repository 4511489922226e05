"""Detector output post-processing: threshold, suppression, labels and rounding.

A detector run holds one frame's candidate boxes as an array. Per-frame work
stays on that array with Spark's higher-order functions (``filter``,
``array_sort``, ``aggregate``), so there is no shuffle and no Python: a frame
is naturally one unit of work, bounded by what a detector returns for one
image. Boxes become rows only when they leave the frame (``inline``/``posexplode``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.rounding import round_half_even
from sightline.sources.tables import bounded_broadcast

BOX_FIELDS = ["x1", "y1", "x2", "y2", "confidence", "class_idx"]
CANDIDATE_COLUMNS = ["run_id", "cand_idx", "class_idx", "confidence", "x1", "y1", "x2", "y2"]


def indexed_boxes(boxes: Column) -> Column:
    """Each box with its 0-based position in the detector output as ``cand_idx``."""
    return F.transform(
        boxes,
        lambda b, i: F.struct(*[b[f].alias(f) for f in BOX_FIELDS], i.alias("cand_idx")),
    )


def confident(boxes: Column, threshold: float = 0.4) -> Column:
    """Boxes scoring at least ``threshold``; NULL and NaN scores are dropped.

    Spark orders NaN above every number, so NaN is excluded explicitly.
    """
    return F.filter(
        boxes,
        lambda b: (b["confidence"] >= F.lit(threshold)) & ~F.isnan(b["confidence"]),
    )


def overlap(a: Column, b: Column) -> Column:
    """Intersection over union of two corner boxes; 0 where the union is empty."""
    inter_w = F.greatest(F.lit(0.0), F.least(a["x2"], b["x2"]) - F.greatest(a["x1"], b["x1"]))
    inter_h = F.greatest(F.lit(0.0), F.least(a["y2"], b["y2"]) - F.greatest(a["y1"], b["y1"]))
    inter = inter_w * inter_h
    area_a = (a["x2"] - a["x1"]) * (a["y2"] - a["y1"])
    area_b = (b["x2"] - b["x1"]) * (b["y2"] - b["y1"])
    union = area_a + area_b - inter
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))


def suppressed(boxes: Column, iou: float = 0.45) -> Column:
    """Greedy per-class non-maximum suppression over one frame's boxes.

    Boxes are visited by confidence descending, then ``cand_idx`` ascending; a
    box is kept unless it overlaps an already kept box of the same class
    (NULL is its own class) by more than ``iou``. A dropped box never
    suppresses another, which is why this is a fold and not a join. Input
    boxes need ``cand_idx`` and non-NaN scores (see :func:`confident`).
    """
    order = F.array_sort(
        F.transform(
            boxes,
            lambda b: F.struct((-b["confidence"]).alias("k1"), b["cand_idx"].alias("k2"), b.alias("box")),
        )
    )
    ordered = F.transform(order, lambda s: s["box"])
    empty = F.filter(ordered, lambda b: F.lit(False))
    fold = F.aggregate(
        ordered,
        empty,
        lambda kept, b: F.when(
            F.exists(
                kept,
                lambda k: k["class_idx"].eqNullSafe(b["class_idx"]) & (overlap(k, b) > F.lit(iou)),
            ),
            kept,
        ).otherwise(F.concat(kept, F.array(b))),
    )
    return fold


def with_kept_boxes(runs: DataFrame, threshold: float = 0.4, iou: float = 0.45) -> DataFrame:
    """Add ``kept``: the run's boxes that pass the threshold and suppression, with ``cand_idx``."""
    return runs.withColumn("kept", suppressed(confident(indexed_boxes(F.col("boxes")), threshold), iou))


def explode_detections(runs: DataFrame) -> DataFrame:
    """One row per element of every run's box array, with ``cand_idx``; NULL/empty give none."""
    return runs.select(
        "run_id",
        "consumer_id",
        "batch_id",
        "topic",
        "record_partition",
        "record_offset",
        F.posexplode("boxes").alias("cand_idx", "box"),
    ).select(
        "run_id",
        "consumer_id",
        "batch_id",
        "topic",
        "record_partition",
        "record_offset",
        F.col("cand_idx").cast("int").alias("cand_idx"),
        *[F.col("box")[f].alias(f) for f in ["x1", "y1", "x2", "y2", "confidence", "class_idx"]],
    )


def filter_confidence(runs: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Candidate boxes scoring at least ``threshold``, one row each."""
    return runs.select(
        "run_id", F.inline(confident(indexed_boxes(F.col("boxes")), threshold))
    ).select(*CANDIDATE_COLUMNS)


def suppress_overlaps(runs: DataFrame, threshold: float = 0.4, iou: float = 0.45) -> DataFrame:
    """Boxes kept by the threshold and greedy per-class suppression, one row each."""
    return (
        with_kept_boxes(runs.select("run_id", "boxes"), threshold, iou)
        # an outer generator: Spark adds no filter on the array, which would suppress again
        .select("run_id", F.inline_outer("kept"))
        .filter("cand_idx IS NOT NULL")
        .select(*CANDIDATE_COLUMNS)
    )


def label_boxes(boxes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the model's ``class_name`` for each box's ``class_idx`` (NULL when unknown)."""
    names = bounded_broadcast(labels.select("class_idx", "class_name"))
    return boxes.join(names, "class_idx", "left")


def label_detections(runs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every box of every run with the model's class name for its index."""
    boxes = explode_detections(runs).select("run_id", "cand_idx", "class_idx")
    return label_boxes(boxes, labels).select("run_id", "cand_idx", "class_idx", "class_name")


def rounded_box_columns(prefix: str = "") -> list[Column]:
    """Corners to top-left, width and height rounded to 2 places; confidence to 4.

    Width and height are subtracted in double precision first, then rounded.
    """
    c = (lambda name: F.col(f"{prefix}{name}"))
    return [
        round_half_even(c("confidence"), 4).alias("confidence"),
        round_half_even(c("x1"), 2).alias("bbox_x"),
        round_half_even(c("y1"), 2).alias("bbox_y"),
        round_half_even(c("x2") - c("x1"), 2).alias("bbox_w"),
        round_half_even(c("y2") - c("y1"), 2).alias("bbox_h"),
    ]


def format_boxes(runs: DataFrame) -> DataFrame:
    """Every box of every run in the fact table's rounded form."""
    return explode_detections(runs).select("run_id", "cand_idx", *rounded_box_columns())


def class_keys(classes: DataFrame) -> DataFrame:
    """Warehouse class id per exact class name; one row per name."""
    return classes.groupBy("class_name").agg(F.min("class_id").alias("class_id"))


def lookup_class_key(labelled: DataFrame, classes: DataFrame) -> DataFrame:
    """Add the warehouse ``class_id`` whose name equals the model label exactly.

    No match (case and blanks matter) or a NULL label gives NULL and the row
    is kept.
    """
    return labelled.join(bounded_broadcast(class_keys(classes)), "class_name", "left")
