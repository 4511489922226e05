"""Explicit schemas of every table and message the jobs read or write.

Nothing is inferred: readers pass these schemas, so a changed upstream file
fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_BOX = _struct(
    ("x1", DoubleType()),
    ("y1", DoubleType()),
    ("x2", DoubleType()),
    ("y2", DoubleType()),
    ("confidence", DoubleType()),
    ("class_idx", IntegerType()),
)

# Records of the frame topic as a log source delivers them.
FRAME_MESSAGES = _struct(
    ("topic", StringType()),
    ("record_partition", IntegerType()),
    ("record_offset", LongType()),
    ("record_ts", TimestampType()),
    ("record_key", BinaryType()),
    ("value", StringType()),
)

# What the detector returned for each frame it was given.
DETECTOR_RUNS = _struct(
    ("run_id", LongType()),
    ("consumer_id", StringType()),
    ("batch_id", LongType()),
    ("topic", StringType()),
    ("record_partition", IntegerType()),
    ("record_offset", LongType()),
    ("model_name", StringType()),
    ("ran_at", TimestampType()),
    ("latency_ms", DoubleType()),
    ("boxes", ArrayType(RAW_BOX)),
    ("error", StringType()),
)

MODEL_LABELS = _struct(("class_idx", IntegerType()), ("class_name", StringType()))

CLASS_DIM = _struct(
    ("class_id", IntegerType()),
    ("class_name", StringType()),
    ("category", StringType()),
)

SOURCE_DIM = _struct(
    ("source_id", IntegerType()),
    ("stream_name", StringType()),
    ("created_at", TimestampType()),
)

DETECTION_FACTS = _struct(
    ("detection_id", LongType()),
    ("frame_id", StringType()),
    ("detected_at", TimestampType()),
    ("class_id", IntegerType()),
    ("source_id", IntegerType()),
    ("confidence", DoubleType()),
    ("bbox_x", DoubleType()),
    ("bbox_y", DoubleType()),
    ("bbox_w", DoubleType()),
    ("bbox_h", DoubleType()),
)
FACT_COLUMNS = [f.name for f in DETECTION_FACTS.fields]

SUMMARY = _struct(
    ("summary_id", LongType()),
    ("hour_bucket", TimestampType()),
    ("class_name", StringType()),
    ("total_count", IntegerType()),
    ("avg_confidence", DoubleType()),
    ("computed_at", TimestampType()),
)
SUMMARY_COLUMNS = [f.name for f in SUMMARY.fields]

IMAGE_FILES = _struct(
    ("path", StringType()),
    ("modification_time", TimestampType()),
    ("length", LongType()),
    ("content", BinaryType()),
)

TIME_DIM = _struct(
    ("time_id", IntegerType()),
    ("full_ts", TimestampType()),
    ("hour", IntegerType()),
    ("day", IntegerType()),
    ("month", IntegerType()),
    ("year", IntegerType()),
    ("day_of_week", StringType()),
)

# Position of a record in the log: (topic, partition, offset) names it.
POSITION = ["topic", "record_partition", "record_offset"]

# Fact rows written by the detection job carry their record position and the
# box's place in the detector output, so replays and backfills can replace them.
STREAM_FACTS = _struct(
    ("topic", StringType()),
    ("record_partition", IntegerType()),
    ("record_offset", LongType()),
    ("det_idx", IntegerType()),
    ("detection_id", LongType()),
    ("frame_id", StringType()),
    ("detected_at", TimestampType()),
    ("class_id", IntegerType()),
    ("source_id", IntegerType()),
    ("confidence", DoubleType()),
    ("bbox_x", DoubleType()),
    ("bbox_y", DoubleType()),
    ("bbox_w", DoubleType()),
    ("bbox_h", DoubleType()),
)
STREAM_FACT_COLUMNS = [f.name for f in STREAM_FACTS.fields]

FRAME_STATS = _struct(
    ("consumer_id", StringType()),
    ("batch_id", LongType()),
    ("topic", StringType()),
    ("record_partition", IntegerType()),
    ("record_offset", LongType()),
    ("detections", IntegerType()),
    ("latency_ms", DoubleType()),
)

BATCH_METRICS = _struct(
    ("consumer_id", StringType()),
    ("batch_id", LongType()),
    ("run_name", StringType()),
    ("frames", LongType()),
    ("rows_written", LongType()),
    ("avg_latency_ms", DoubleType()),
    ("model", StringType()),
    ("confidence_threshold", DoubleType()),
)

REJECTS = _struct(
    ("topic", StringType()),
    ("record_partition", IntegerType()),
    ("record_offset", LongType()),
    ("reason", StringType()),
    ("value", StringType()),
)

GATE_REPORT = _struct(
    ("null_confidence", LongType()),
    ("future_events", LongType()),
    ("passed", BooleanType()),
)

# The highest detection_id whose hours the stored summary covers.
SUMMARY_PROGRESS = _struct(("covered_id", LongType()))

TABLE_SCHEMAS = {
    "frame_messages": FRAME_MESSAGES,
    "detector_runs": DETECTOR_RUNS,
    "camera_feed": FRAME_MESSAGES,
    "feed_runs": DETECTOR_RUNS,
    "model_labels": MODEL_LABELS,
    "class_dim": CLASS_DIM,
    "source_dim": SOURCE_DIM,
    "detection_facts": DETECTION_FACTS,
    "summary_history": SUMMARY,
    "summary_progress": SUMMARY_PROGRESS,
    "image_files": IMAGE_FILES,
}
