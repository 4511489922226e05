"""How well cameras and the detector do: picture health, precision and recall."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sightline.functions.imagecodec import ImageDecodeError, decode_rgb
from sightline.operators.detections import confident, indexed_boxes, overlap, suppressed
from sightline.operators.frames import clean_base64
from sightline.schemas import POSITION

FRAME_PIXELS = 640.0


@F.pandas_udf(DoubleType())
def mean_brightness(payloads: pd.Series) -> pd.Series:
    """The mean over all pixels and channels of each image, 0 to 255; NULL if it does not decode."""

    def mean(data: bytes | None) -> float | None:
        try:
            return float(np.frombuffer(decode_rgb(data or b"")[2], dtype=np.uint8).mean())
        except ImageDecodeError:
            return None

    return payloads.map(mean).astype("float64")


def camera_health(accepted: DataFrame) -> DataFrame:
    """Per stream and hour: frames, repeated pictures, the longest gap before a frame, and brightness.

    ``accepted`` holds accepted frame records. A frame is compared with the stream's previous
    one. Only frames of one hour are sorted together; hours then meet through their first and
    last frames, so that no task holds all frames of a busy camera.
    """
    payload = F.try_to_binary(clean_base64(F.col("image_b64")), F.lit("base64"))
    position = F.struct("record_partition", "record_offset")
    measured = accepted.select(
        "stream",
        "frame_id",
        F.struct("detected_at", position.alias("position")).alias("at"),
        F.sha2(payload, 256).alias("picture"),
        mean_brightness(payload).alias("brightness"),
    )
    # a frame that was sent again counts once, as its first record
    frames = measured.groupBy("stream", "frame_id").agg(
        F.min_by(F.struct("at", "picture", "brightness"), F.col("at.position")).alias("frame")
    )
    frames = frames.select("stream", F.date_trunc("hour", "frame.at.detected_at").alias("hour_bucket"), "frame")
    in_hour = Window.partitionBy("stream", "hour_bucket").orderBy("frame.at")
    before = F.lag("frame").over(in_hour)
    hours = (
        frames.withColumn("before", before)
        .groupBy("stream", "hour_bucket")
        .agg(
            F.count(F.lit(1)).alias("frames"),
            F.count_if(F.col("frame.picture") == F.col("before.picture")).alias("frozen"),
            F.max(_seconds("before", "frame")).alias("gap"),
            F.avg("frame.brightness").alias("brightness"),
            F.min_by("frame", "frame.at").alias("first"),
            F.max_by("frame", "frame.at").alias("last"),
        )
        .withColumn("before", F.lag("last").over(Window.partitionBy("stream").orderBy("hour_bucket")))
    )
    frozen_since = F.coalesce(F.col("first.picture") == F.col("before.picture"), F.lit(False)).cast("long")
    return hours.select(
        "stream",
        "hour_bucket",
        "frames",
        (F.col("frozen") + frozen_since).alias("frozen_frames"),
        F.greatest("gap", _seconds("before", "first")).alias("longest_gap_s"),
        "brightness",
    )


def _seconds(earlier: str, later: str) -> Column:
    return (F.unix_micros(F.col(f"{later}.at.detected_at")) - F.unix_micros(F.col(f"{earlier}.at.detected_at"))) / 1e6


def labelled_objects(content: Column) -> Column:
    """The objects of a label file: line number, class and corners in pixels.

    A line is ``class x y w h``, the last four as fractions of the frame; other lines are ignored.
    """
    lines = F.transform(
        F.split(content, "\n"),
        lambda line, i: F.struct(
            i.alias("line"),
            F.transform(F.split(F.trim(F.translate(line, "\r\t", "  ")), " +"), lambda x: x.try_cast("double")).alias("v"),
        ),
    )
    whole = F.filter(lines, lambda x: (F.size(x["v"]) == 5) & ~F.exists(x["v"], lambda n: n.isNull()))

    def box(x: Column) -> Column:
        side = {
            name: (x["v"][centre] + sign * x["v"][centre + 2] / 2) * FRAME_PIXELS
            for name, centre, sign in (("x1", 1, -1), ("y1", 2, -1), ("x2", 1, 1), ("y2", 2, 1))
        }
        return F.struct(x["line"].alias("line"), x["v"][0].cast("int").alias("class_idx"), *(c.alias(n) for n, c in side.items()))

    return F.transform(whole, box)


def taken_labels(labels: Column, found: Column, least: float = 0.5) -> Column:
    """Line numbers of the labels that boxes take, the most confident box first.

    A box takes the untaken label of its class that it overlaps most (of equal ones the
    earlier), if by at least ``least``.
    """
    ordered = F.array_sort(
        F.transform(found, lambda b: F.struct((-b["confidence"]).alias("k1"), b["cand_idx"].alias("k2"), b.alias("box")))
    )

    def take(taken: Column, entry: Column) -> Column:
        box = entry["box"]
        free = F.filter(labels, lambda x: (x["class_idx"] == box["class_idx"]) & ~F.array_contains(taken, x["line"]))
        ranked = F.transform(free, lambda x: F.struct((-overlap(box, x)).alias("k"), x["line"].alias("line")))
        best = F.array_min(F.filter(ranked, lambda x: x["k"] <= -least))
        return F.when(best.isNull(), taken).otherwise(F.concat(taken, F.array(best["line"])))

    return F.aggregate(ordered, F.array().cast("array<int>"), take)


def evaluate_detector(runs: DataFrame, labels: DataFrame, names: DataFrame, percents: Sequence[int] = range(10, 100, 10)) -> DataFrame:
    """Precision and recall per class at several confidence thresholds, over the labelled frames.

    A frame's boxes are those of its latest run without an error; without such a run it has none.
    """
    good = runs.where("error IS NULL").groupBy(*POSITION).agg(F.max_by("boxes", F.struct("ran_at", "run_id")).alias("boxes"))
    frames = (
        labels.groupBy(*POSITION)
        .agg(F.first("content").alias("content"))
        .join(good, POSITION, "left")
        .select(labelled_objects(F.col("content")).alias("labels"), "boxes")
        .withColumn("threshold_pct", F.explode(F.array(*map(F.lit, percents))))
    )
    kept = suppressed(confident(indexed_boxes(F.coalesce("boxes", F.array())), F.col("threshold_pct") / 100))
    frames = frames.withColumn("found", F.filter(kept, lambda b: b["class_idx"].isNotNull()))
    frames = frames.withColumn("taken", taken_labels(F.col("labels"), F.col("found")))

    def entry(class_idx: Column, *counts: Column | int) -> Column:
        named = zip(("labels", "found", "matched"), counts, strict=True)
        return F.struct(class_idx.alias("class_idx"), *((c if isinstance(c, Column) else F.lit(c)).alias(n) for n, c in named))

    labelled = F.transform("labels", lambda x: entry(x["class_idx"], 1, 0, F.array_contains("taken", x["line"]).cast("int")))
    detected = F.transform("found", lambda b: entry(b["class_idx"], 0, 1, 0))
    totals = (
        frames.select("threshold_pct", F.inline(F.concat(labelled, detected)))
        .groupBy("class_idx", "threshold_pct")
        .agg(*(F.sum(c).alias(c) for c in ("labels", "found", "matched")))
    )
    # classes without a label or box at some threshold have a row there too
    every = totals.select("class_idx").distinct().withColumn("threshold_pct", F.explode(F.array(*map(F.lit, percents))))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("labels", "found", "matched")]
    full = every.join(totals, ["class_idx", "threshold_pct"], "left").select("threshold_pct", "class_idx", *counts)
    return full.join(names.select("class_idx", "class_name"), "class_idx", "left").select(
        "threshold_pct",
        "class_idx",
        "class_name",
        "labels",
        "found",
        "matched",
        F.try_divide("matched", "found").alias("precision"),
        F.try_divide("matched", "labels").alias("recall"),
    )
