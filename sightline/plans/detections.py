"""Detector-output jobs over a warehouse folder.

The detector's raw output per frame is stored in ``detector_runs``; these
jobs threshold, suppress, label, round and count it exactly as the detection
stream does, so batch reports and the stream agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import detections as ops
from sightline.operators import evaluation
from sightline.operators import frames
from sightline.schemas import POSITION
from sightline.session import new_work_dir
from sightline.sources.tables import read_table

CONFIDENCE_THRESHOLD = 0.4
IOU_THRESHOLD = 0.45


def _runs(spark, root):
    return read_table(spark, root, "detector_runs")


EXPLODE_DETECTIONS_SQL = """
SELECT run_id, consumer_id, batch_id, topic, record_partition, record_offset,
       CAST(i - 1 AS INTEGER) AS cand_idx, b.x1, b.y1, b.x2, b.y2, b.confidence, b.class_idx
FROM (SELECT *, unnest(boxes) AS b, generate_subscripts(boxes, 1) AS i FROM detector_runs)
"""

FILTER_CONFIDENCE_SQL = """
SELECT run_id, CAST(i - 1 AS INTEGER) AS cand_idx, b.class_idx, b.confidence, b.x1, b.y1, b.x2, b.y2
FROM (SELECT run_id, unnest(boxes) AS b, generate_subscripts(boxes, 1) AS i FROM detector_runs)
WHERE b.confidence >= 0.4 AND NOT isnan(b.confidence)
"""

LABEL_DETECTIONS_SQL = """
SELECT r.run_id, CAST(r.i - 1 AS INTEGER) AS cand_idx, r.b.class_idx, l.class_name
FROM (SELECT run_id, unnest(boxes) AS b, generate_subscripts(boxes, 1) AS i FROM detector_runs) r
LEFT JOIN model_labels l ON l.class_idx = r.b.class_idx
"""


def explode_detections(spark: SparkSession, root: str) -> DataFrame:
    """One row per candidate box of every detector run, with its position in the run."""
    return ops.explode_detections(_runs(spark, root))


def filter_confidence(spark: SparkSession, root: str, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Candidate boxes scoring at least the threshold; NaN and NULL scores dropped."""
    return ops.filter_confidence(_runs(spark, root), threshold)


def suppress_overlaps(spark: SparkSession, root: str, iou: float = IOU_THRESHOLD) -> DataFrame:
    """Boxes kept by the threshold and greedy per-class suppression."""
    return ops.suppress_overlaps(_runs(spark, root), CONFIDENCE_THRESHOLD, iou)


def label_detections(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate box with the model's class name for its index."""
    return ops.label_detections(_runs(spark, root), read_table(spark, root, "model_labels"))


def format_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate box rounded as the fact table stores it."""
    return ops.format_boxes(_runs(spark, root))


def lookup_class_key(spark: SparkSession, root: str) -> DataFrame:
    """Kept boxes with their model label and the warehouse class id of that label."""
    kept = ops.suppress_overlaps(_runs(spark, root), CONFIDENCE_THRESHOLD, IOU_THRESHOLD)
    labelled = ops.label_boxes(kept, read_table(spark, root, "model_labels"))
    return ops.lookup_class_key(labelled, read_table(spark, root, "class_dim")).select(
        "run_id", "cand_idx", "class_name", "class_id"
    )


def latest_runs(runs: DataFrame) -> DataFrame:
    """Per consumer, batch and record: the error-free run that finished last (ties: larger id).

    ``max_by`` aggregates partially on the map side, so a record processed
    many times is reduced before the shuffle.
    """
    ok = runs.filter(F.col("error").isNull())
    latest = ok.groupBy("consumer_id", "batch_id", *POSITION).agg(
        F.max_by(
            F.struct("run_id", "model_name", "latency_ms", "boxes"), F.struct("ran_at", "run_id")
        ).alias("_run")
    )
    return latest.select("consumer_id", "batch_id", *POSITION, "_run.*")


def frame_statistics(runs: DataFrame, accepted: DataFrame, threshold: float, iou: float) -> DataFrame:
    """Per processed frame: kept boxes, model latency and model name."""
    processed = latest_runs(runs).join(accepted.select(*POSITION), POSITION, "left_semi")
    kept = F.size(ops.suppressed(ops.confident(ops.indexed_boxes(F.col("boxes")), threshold), iou))
    return processed.select(
        "consumer_id",
        "batch_id",
        *POSITION,
        F.coalesce(kept, F.lit(0)).cast("int").alias("detections"),
        "latency_ms",
        "model_name",
    )


def batch_metric_rows(stats: DataFrame, threshold: float) -> DataFrame:
    """One metrics row per micro-batch: frames, rows written, true mean latency, model."""
    rows = F.sum("detections").cast("long")
    return stats.groupBy("consumer_id", "batch_id").agg(
        F.concat(F.lit("batch_"), F.col("batch_id").cast("string")).alias("run_name"),
        F.count(F.lit(1)).alias("frames"),
        rows.alias("rows_written"),
        F.when(rows > 0, F.avg("latency_ms")).alias("avg_latency_ms"),
        F.max("model_name").alias("model"),
        F.lit(float(threshold)).alias("confidence_threshold"),
    )


def _accepted(spark, root):
    return frames.parse_frame_messages(read_table(spark, root, "frame_messages"))


def frame_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per processed frame: boxes kept and model latency, empty frames included."""
    stats = frame_statistics(_runs(spark, root), _accepted(spark, root), CONFIDENCE_THRESHOLD, IOU_THRESHOLD)
    return stats.drop("model_name")


def batch_metrics(spark: SparkSession, root: str, metrics_path: str | None = None) -> DataFrame:
    """Write one metrics row per micro-batch to a metrics table and return it."""
    stats = frame_statistics(_runs(spark, root), _accepted(spark, root), CONFIDENCE_THRESHOLD, IOU_THRESHOLD)
    metrics = batch_metric_rows(stats, CONFIDENCE_THRESHOLD)
    target = metrics_path or new_work_dir(spark, "batch-metrics")
    metrics.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def detect_objects(spark: SparkSession, root: str, factory=None) -> DataFrame:
    """Run a detector on every accepted frame on the executors: boxes, latency, error.

    ``factory`` builds the model once per worker (default: the deterministic
    :class:`~sightline.operators.inference.BrightRegionDetector`).
    """
    from sightline.operators.inference import BrightRegionDetector
    from sightline.operators.inference import detect_objects as run_detector

    accepted = _accepted(spark, root).select(*POSITION, "image_b64")
    return run_detector(accepted, factory or BrightRegionDetector(), POSITION)


def version_comparison(runs: DataFrame, labels: DataFrame, threshold: float, iou: float) -> DataFrame:
    """Per model label and detector version: kept boxes, boxes per frame and mean score.

    Each version counts the frames it processed, each with its latest
    error-free run, so versions that saw different traffic are compared by
    rates (boxes per frame) rather than totals.
    """
    latest = (
        runs.filter(F.col("error").isNull())
        .groupBy(*POSITION, "model_name")
        .agg(F.max_by("boxes", F.struct("ran_at", "run_id")).alias("boxes"))
        .withColumn("kept", ops.suppressed(ops.confident(ops.indexed_boxes(F.col("boxes")), threshold), iou))
    )
    frames_per_version = latest.groupBy("model_name").agg(F.count(F.lit(1)).alias("frames"))
    boxes = latest.select("model_name", F.inline("kept"))
    per_class = ops.label_boxes(boxes, labels).groupBy("class_name", "model_name").agg(
        F.count(F.lit(1)).alias("boxes"), F.avg("confidence").alias("avg_confidence")
    )
    # one row per detector version: bounded by the number of versions
    return per_class.join(F.broadcast(frames_per_version), "model_name").select(
        "class_name",
        "model_name",
        "frames",
        "boxes",
        (F.col("boxes") / F.col("frames")).alias("boxes_per_frame"),
        "avg_confidence",
    )


def detector_version_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Kept boxes, boxes per frame and mean score per label and detector version."""
    return version_comparison(
        _runs(spark, root), read_table(spark, root, "model_labels"), CONFIDENCE_THRESHOLD, IOU_THRESHOLD
    )


def evaluate_detector(spark: SparkSession, root: str, runs: str = "feed_runs", labels: str = "frame_labels") -> DataFrame:
    """Precision and recall per class at thresholds from 10 to 90 %, against frames labelled by people."""
    names = read_table(spark, root, "model_labels")
    return evaluation.evaluate_detector(read_table(spark, root, runs), read_table(spark, root, labels), names)
