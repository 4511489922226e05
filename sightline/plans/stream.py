"""Detection-stream jobs over a warehouse folder.

The frame log of the folder is read as a stream and drained to the end
(``availableNow``), with the detector output replayed from the folder's
``detector_runs``. Each job returns one of the tables the stream keeps.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import warehouse
from sightline.operators.frames import parse_frame_messages
from sightline.operators.warehouse import check_unique_names
from sightline.plans.clock import resolve_clock
from sightline.schemas import POSITION, STREAM_FACT_COLUMNS
from sightline.session import configure, new_work_dir
from sightline.sources.messages import read_frame_stream
from sightline.sources.tables import bounded_broadcast, read_table, store_table, table_path
from sightline.streaming.detection import (
    DetectionJob,
    RecordedDetector,
    WarehouseLayout,
    backfill,
    hourly_class_counts,
    read_facts,
    read_optional,
    start_detection_stream,
)
from sightline.streaming.repair import repair_unknown_keys as fill_unknown_keys

BATCH_BYTES = 512 << 20  # of log files in a micro-batch


def log_source(spark: SparkSession, root: str) -> tuple[str, str | None]:
    """Folder and file-name pattern of the frame log stored in ``root``.

    The log is either a folder of part files or one Parquet file; a stream
    source reads folders, so a single file is selected by name.
    """
    path = table_path(root, "frame_messages")
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rsplit("/", 1)[-1]):
        return root, path.rsplit("/", 1)[-1]
    return path, None


def detection_job(
    spark: SparkSession, root: str, layout: WarehouseLayout, ingest_id: str, detector=None
) -> DetectionJob:
    """The batch body, with the recorded runs of ``root`` as detector unless one is given."""
    sources = read_table(spark, root, "source_dim")
    check_unique_names(sources, "stream_name")
    return DetectionJob(
        layout=layout,
        detector=detector or RecordedDetector(read_table(spark, root, "detector_runs")),
        labels=read_table(spark, root, "model_labels"),
        classes=read_table(spark, root, "class_dim"),
        sources=sources,
        ingest_id=ingest_id,
    )


def run_detection_stream(
    spark: SparkSession,
    root: str,
    layout: WarehouseLayout | None = None,
    checkpoint: str | None = None,
    files_per_trigger: int | None = None,
    log_root: str | None = None,
    detector=None,
) -> WarehouseLayout:
    """Drain the frame log through the detection stream; returns the layout written.

    The log is ``frame_messages`` of ``log_root`` (default ``root``); the
    detector runs and dimensions come from ``root``. Calling it again with
    the same ``layout`` and ``checkpoint`` continues where the last run stopped.
    A micro-batch takes ``files_per_trigger`` files, or by default as many as fit in
    ``BATCH_BYTES``: a batch has a fixed cost, which many small files must not repeat.
    """
    configure(spark)
    layout = layout or WarehouseLayout(new_work_dir(spark, "detection-warehouse"))
    checkpoint = checkpoint or new_work_dir(spark, "detection-checkpoint")
    ingest_id = checkpoint.rstrip("/").rsplit("/", 1)[-1]
    job = detection_job(spark, root, layout, ingest_id, detector)
    folder, pattern = log_source(spark, log_root or root)
    records = read_frame_stream(spark, folder, file_pattern=pattern, max_per_trigger=files_per_trigger, max_bytes=BATCH_BYTES)
    query = start_detection_stream(records, job, checkpoint, trigger={"availableNow": True})
    query.awaitTermination()
    return layout


def stream_facts(spark: SparkSession, layout: WarehouseLayout) -> DataFrame:
    """The fact table written by the stream, with record positions."""
    return read_facts(spark, layout)


def detection_stream(spark: SparkSession, root: str) -> DataFrame:
    """Facts appended by the detection stream over the whole frame log."""
    return stream_facts(spark, run_detection_stream(spark, root))


def stream_frame_stats(spark: SparkSession, root: str) -> DataFrame:
    """Frame statistics written by the stream over the whole log."""
    layout = run_detection_stream(spark, root)
    return spark.read.parquet(layout.frame_stats).select(*POSITION, "detections", "latency_ms")


def stream_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records written by the stream over the whole log."""
    layout = run_detection_stream(spark, root)
    return spark.read.parquet(layout.rejects).select(*POSITION, "reason")


def stream_hourly_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly class counts the stream keeps, over the whole log."""
    return hourly_class_counts(spark, run_detection_stream(spark, root))


def stream_batch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One metrics row per non-empty micro-batch of the stream."""
    layout = run_detection_stream(spark, root)
    return spark.read.parquet(layout.metrics).select(
        "consumer_id",
        F.col("batch_id"),
        "run_name",
        "frames",
        "rows_written",
        "avg_latency_ms",
        "model",
        "confidence_threshold",
    )


def backfill_detections(
    spark: SparkSession, root: str, layout: WarehouseLayout, start, end, detector=None
) -> DataFrame:
    """Reprocess the log records of ``[start, end)`` into the warehouse ``layout``.

    Facts earlier runs wrote from those records are replaced, rejects of the
    range are rewritten, and the range's facts are returned.
    """
    records = read_table(spark, root, "frame_messages")
    return backfill(
        spark,
        lambda ingest_id: detection_job(spark, root, layout, ingest_id, detector),
        records,
        layout,
        start,
        end,
    )


def register_and_repair(spark: SparkSession, root: str, layout: WarehouseLayout, ingest_id: str = "repair", as_of=None) -> int:
    """Store the class and stream names that the dimensions of ``layout`` lack, then fill the ids of its facts.

    Dimensions come from ``layout`` once they are stored there, before that from ``root``.
    Returns the number of facts changed.
    """
    clock = resolve_clock(spark, root, as_of)
    job = detection_job(spark, root, layout, ingest_id)
    # checked once, for the new names and for the repair
    accepted = parse_frame_messages(read_table(spark, root, "frame_messages"))
    accepted = accepted.drop(*([] if job.detector.reads_images else ["image_b64"])).persist()
    classes, sources = (stored_dimension(spark, root, layout, name) for name in ("class_dim", "source_dim"))
    job.classes = store_table(warehouse.register_new_classes(classes, job.labels), layout.root, "class_dim")
    try:
        known = warehouse.register_new_sources(sources, accepted, clock)
        job.sources = store_table(known, layout.root, "source_dim")
        return fill_unknown_keys(spark, job, accepted)
    finally:
        accepted.unpersist()


def stored_dimension(spark: SparkSession, root: str, layout: WarehouseLayout, name: str) -> DataFrame:
    """A dimension as stored with the stream's facts, or that of ``root`` while there is none."""
    try:
        return read_table(spark, layout.root, name)
    except AnalysisException:
        return read_table(spark, root, name)


def repair_unknown_keys(spark: SparkSession, root: str, layout: WarehouseLayout | None = None) -> DataFrame:
    """The stream's facts with class and stream names, after missing names were registered and ids filled.

    Without a ``layout``, the stream first loads the frame log into a new one.
    """
    layout = layout or run_detection_stream(spark, root)
    register_and_repair(spark, root, layout)
    classes = stored_dimension(spark, root, layout, "class_dim").select("class_id", "class_name")
    sources = stored_dimension(spark, root, layout, "source_dim").select("source_id", "stream_name")
    named = stream_facts(spark, layout).join(bounded_broadcast(classes), "class_id", "left")
    return named.join(bounded_broadcast(sources), "source_id", "left").select(
        *POSITION, "det_idx", "detection_id", "frame_id", "detected_at", "confidence", "class_name", "stream_name"
    )
