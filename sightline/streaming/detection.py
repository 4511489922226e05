"""The detection stream: frame messages in, warehouse facts out.

Each micro-batch of log records goes through one ``foreachBatch`` call:

1. copies of a record position are dropped, and so are positions that another
   batch has handled, however late a record arrives;
2. messages are validated (``operators.frames``); rejects are written with
   their reason;
3. the detector runs on the accepted frames; frames without a run or with a
   detector error are rejected too;
4. boxes pass the confidence threshold and greedy suppression, are labelled,
   keyed against the class and source dimensions, and rounded;
5. frame statistics, hourly partial aggregates, facts and, last, one
   metrics row are written.

Every table has one folder per ``ingest_id`` (the checkpoint's name) and
``batch_id``, overwritten as a whole. When Spark replays a batch after a failure
(same id, same offsets) it replaces all of its own earlier output, also where the
new output has no rows, instead of adding copies. The metrics row, written last,
records the batch's range of detection ids; a replay reuses the range, so
ids stay unique and rows keep their id across restarts.

No frame or image ever reaches the Spark driver: the driver only plans the
batch and reads a handful of scalars (emptiness, row count, id start).
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.rounding import mean_half_up_from_parts, mean_parts
from sightline.operators import detections as det
from sightline.operators import frames
from sightline.operators.inference import detect_objects
from sightline.operators.keys import ids_of_places, with_place
from sightline.operators.warehouse import check_unique_names
from sightline.schemas import POSITION, STREAM_FACT_COLUMNS
from sightline.session import checkpoint_root, configure, run_together
from sightline.sources.tables import bounded_broadcast, table_path

ROWS_PER_FILE = 250_000
TEXTS_PER_FILE = 20_000
FACTS_SCHEMA = (
    "topic string, record_partition int, record_offset long, det_idx int, detection_id long, frame_id string, "
    "detected_at timestamp, class_id int, source_id int, confidence double, "
    "bbox_x double, bbox_y double, bbox_w double, bbox_h double"
)
_HANDLED = "topic string, record_partition int, record_offset long, ingest_id string, batch_id long"


def offset_ranges(records: DataFrame, max_ranges: int = 1_000) -> Column:
    """A filter on the offset range that ``records`` span in each log partition.

    It reaches the Parquet scan, so files and row groups outside the batch are
    skipped. Beyond ``max_ranges`` log partitions one range of offsets covers them all.
    """
    ranges = (
        records.groupBy("topic", "record_partition")
        .agg(F.min("record_offset").alias("lo"), F.max("record_offset").alias("hi"))
        .limit(max_ranges + 1)
        .collect()
    )
    if len(ranges) > max_ranges:
        low, high = records.agg(F.min("record_offset"), F.max("record_offset")).first()
        return F.col("record_offset").between(low, high)
    found = F.lit(False)
    for r in ranges:
        found |= (
            (F.col("topic") == r["topic"])
            & (F.col("record_partition") == r["record_partition"])
            & F.col("record_offset").between(r["lo"], r["hi"])
        )
    return found


@dataclass(frozen=True)
class WarehouseLayout:
    """Folders of the tables the detection job writes, below one warehouse root.

    The names follow the warehouse convention (``<root>/<name>.parquet``), so
    the report jobs read the stream's fact table from the same root.
    """

    root: str

    @property
    def facts(self) -> str:
        return table_path(self.root, "detection_facts")

    @property
    def rejects(self) -> str:
        return table_path(self.root, "rejected_frames")

    @property
    def frame_stats(self) -> str:
        return table_path(self.root, "frame_stats")

    @property
    def metrics(self) -> str:
        return table_path(self.root, "batch_metrics")

    @property
    def hourly_parts(self) -> str:
        return table_path(self.root, "hourly_class_parts")


class RecordedDetector:
    """Detector output replayed from a table of earlier runs, keyed by record position.

    Stands in for a live model when the boxes for each record were already
    computed (a replay, a backfill, a test). When a record has several runs,
    the one that finished last (then the larger ``run_id``) is used.
    """

    reads_images = False

    def __init__(self, runs: DataFrame, max_broadcast_rows: int = 1_000_000):
        self.runs = runs
        self.max_broadcast_rows = max_broadcast_rows

    def detect(self, accepted: DataFrame) -> DataFrame:
        wanted = bounded_broadcast(accepted.select(*POSITION), self.max_broadcast_rows)
        chosen = (
            self.runs.filter(offset_ranges(accepted))
            .join(wanted, POSITION, "left_semi")
            .groupBy(*POSITION)
            .agg(
                F.max_by(
                    F.struct("boxes", "latency_ms", "error", "model_name"), F.struct("ran_at", "run_id")
                ).alias("_run")
            )
        )
        # one row per frame of the micro-batch, each with its box array: the
        # join strategy is left to adaptive execution, which broadcasts by the
        # measured size in bytes rather than by a row count
        joined = accepted.join(chosen, POSITION, "left")
        return joined.select(
            *accepted.columns, F.col("_run").isNotNull().alias("has_run"), "_run.*"
        )


class ModelDetector:
    """Runs a live model, built on the executors by ``factory``, on each accepted frame.

    See :mod:`sightline.operators.inference` for what a factory returns.
    """

    reads_images = True

    def __init__(self, factory):
        self.factory = factory

    def detect(self, accepted: DataFrame) -> DataFrame:
        keys = [c for c in accepted.columns if c != "image_b64"]
        return detect_objects(accepted, self.factory, keys).withColumn("has_run", F.lit(True))


@dataclass
class DetectionJob:
    """The per-batch body of the detection stream, also usable on a static batch."""

    layout: WarehouseLayout
    detector: object
    labels: DataFrame
    classes: DataFrame
    sources: DataFrame
    ingest_id: str
    threshold: float = 0.4
    iou: float = 0.45
    first_id: int = 0

    # ---- helpers -------------------------------------------------------------

    def _overwrite_batch(
        self, df: DataFrame, path: str, batch_id: int, rows: int, by: tuple = (), per_file: int = ROWS_PER_FILE
    ) -> None:
        """Replace this batch's folder of a table with the ``rows`` rows of ``df``.

        Few, larger files keep the table cheap to list and read; their number grows
        with the rows, so no task writes an unbounded share.
        """
        folder = f"{path}/ingest_id={quote(self.ingest_id, safe='')}/batch_id={int(batch_id)}"
        writer = df.repartition(rows // per_file + 1).write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy(*by) if by else writer).parquet(folder)

    def _id_start(self, spark: SparkSession, batch_id: int, rows: int) -> int:
        """Ids of this batch start after the returned value.

        A batch that already recorded a range of at least ``rows`` ids (a replay)
        reuses it; otherwise the range follows the largest id any batch handed out.
        Within one run of the job, batches come in order and are not replayed
        (Spark replays only after a restart, with a new job), so after its
        first batch the job carries the next start forward instead of reading
        the metrics table again.
        """
        carried = getattr(self, "_carried", None)
        if carried is not None and batch_id > carried[0]:
            return carried[1]
        try:
            metrics = spark.read.parquet(self.layout.metrics)
        except AnalysisException:
            return self.first_id
        this_batch = (F.col("ingest_id") == self.ingest_id) & (F.col("batch_id") == int(batch_id))
        first, last, highest = metrics.agg(
            F.min(F.when(this_batch, F.col("first_detection_id"))),
            F.max(F.when(this_batch, F.col("last_detection_id"))),
            F.max("last_detection_id"),
        ).first()
        if first is not None and last - first + 1 >= rows:
            return int(first) - 1
        return max(self.first_id, int(highest)) if highest is not None else self.first_id

    def _unhandled(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The distinct records of ``batch`` without those that another batch has stored or rejected."""
        spark = batch.sparkSession
        own = (F.col("ingest_id") == self.ingest_id) & (F.col("batch_id") == int(batch_id))
        earlier = handled_records(spark, self.layout).filter(~own)
        records = frames.distinct_records(batch)
        if earlier.isEmpty():
            return records
        checkpoint_root(spark)
        # positions only, written once: this batch's own writes cannot change them
        again = earlier.filter(offset_ranges(batch)).join(batch.select(*POSITION), POSITION, "left_semi")
        again = again.select(*POSITION).checkpoint()
        return records if again.isEmpty() else records.join(bounded_broadcast(again), POSITION, "left_anti")

    def _dimensions(self):
        """Size-checked (and so broadcastable) dimensions, decided once per job.

        The source names are checked for uniqueness here, before the job's
        first write: an ambiguous name would repeat facts.
        """
        if not hasattr(self, "_dims"):
            check_unique_names(self.sources, "stream_name")
            self._dims = (
                bounded_broadcast(self.labels.select("class_idx", "class_name")),
                bounded_broadcast(det.class_keys(self.classes)),
                bounded_broadcast(self.sources.select(F.col("stream_name").alias("stream"), "source_id")),
            )
        return self._dims

    def _frame_facts(self, kept: DataFrame) -> DataFrame:
        """One fact per kept box, marked with its place by time, record and position in the run."""
        labels, class_keys, source_keys = self._dimensions()
        # frames are sorted, not their boxes: fewer rows, and the look-ups are not repeated to sample the order
        by_place = F.array_sort(F.transform("kept", lambda b: F.struct(b["cand_idx"].alias("det_idx"), b.alias("box"))))
        boxes = (
            kept.orderBy("detected_at", *POSITION)
            .select(*POSITION, "frame_id", "detected_at", "stream", F.inline_outer(by_place))
            .filter("det_idx IS NOT NULL")
        )
        boxes = with_place(boxes).select("*", "box.*").drop("box", "cand_idx")
        labelled = boxes.join(labels, "class_idx", "left")
        keyed = labelled.join(class_keys, "class_name", "left")
        return keyed.join(source_keys, "stream", "left").select(
            *POSITION,
            F.col("det_idx").cast("int"),
            "frame_id",
            "detected_at",
            "class_id",
            "source_id",
            "class_name",
            *det.rounded_box_columns(),
            "_row_tag",
        )

    # ---- the batch -----------------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Validate, detect, filter and load one micro-batch of log records."""
        spark = batch.sparkSession
        configure(spark)
        # several actions read the micro-batch: keep it instead of re-reading the source. By position, because
        # a few large files would keep a few cores busy, and copies, runs and records are matched by it
        batch = batch.repartition(2 * spark.sparkContext.defaultParallelism, *POSITION).persist()
        try:
            if batch.isEmpty():
                return
            self._dimensions()
            records = self._unhandled(batch, batch_id)
            rejected = F.col("reason").isNotNull()
            unread = [] if self.detector.reads_images else ["image_b64"]
            classified = (
                frames.classify_messages(records)
                .select(*POSITION, F.when(rejected, F.col("value")).alias("value"), "reason", *frames.frame_fields())
                .drop(*unread)
                .persist()
            )
            try:
                self._load(spark, records, classified, batch_id)
            finally:
                classified.unpersist()
        finally:
            batch.unpersist()

    def _load(self, spark: SparkSession, records: DataFrame, classified: DataFrame, batch_id: int) -> None:
        detected = self.detector.detect(classified.filter(F.col("reason").isNull()).drop("reason", "value"))
        failure = F.when(~F.col("has_run"), F.lit("no_run")).when(F.col("error").isNotNull(), F.lit("detector_error"))
        boxes = det.suppressed(det.confident(det.indexed_boxes(F.col("boxes")), self.threshold), self.iou)
        frame_columns = ["frame_id", "detected_at", "stream", "latency_ms", "model_name"]
        # the model runs once and boxes are suppressed once; no image or text is kept. Every later step reads this, so
        # it has as many partitions as the batch, not one per shuffle partition of the search for runs
        outcome = (
            detected.select(*POSITION, *frame_columns, failure.alias("reason"), "boxes")
            .select(*POSITION, *frame_columns, "reason", F.when(F.col("reason").isNull(), boxes).alias("kept"))
            .coalesce(2 * spark.sparkContext.defaultParallelism)
            .persist()
        )
        try:
            kept = outcome.filter(F.col("reason").isNull())
            failed = outcome.filter(F.col("reason").isNotNull()).select(*POSITION, "reason")
            stats = kept.select(
                *POSITION,
                F.coalesce(F.size("kept"), F.lit(0)).cast("int").alias("detections"),
                "latency_ms",
                "model_name",
            )
            summary = stats.agg(
                F.count(F.lit(1)).alias("frames"),
                F.coalesce(F.sum("detections"), F.lit(0)).cast("long").alias("rows_written"),
                F.avg("latency_ms").alias("_latency"),
                F.max("model_name").alias("model"),
            ).first()
            rows = summary["rows_written"]
            start = self._id_start(spark, batch_id, rows)

            def store_rejects() -> None:
                rejects = (
                    classified.filter(F.col("reason").isNotNull())
                    .select(*POSITION, "reason", "value")
                    .unionByName(with_texts(failed, records))
                )
                self._overwrite_batch(rejects, self.layout.rejects, batch_id, rejects.count(), per_file=TEXTS_PER_FILE)

            # facts are stored once their records are marked as handled; their ids are worked out meanwhile
            keyed, *_ = run_together(
                spark,
                lambda: ids_of_places(self._frame_facts(kept), start, "detection_id"),
                store_rejects,
                lambda: self._overwrite_batch(stats, self.layout.frame_stats, batch_id, summary["frames"]),
            )
            run_together(
                spark,
                lambda: self._overwrite_batch(self.hourly_parts(keyed), self.layout.hourly_parts, batch_id, 1),
                lambda: self._store_facts(keyed, batch_id, rows),
            )
            self._carried = (int(batch_id), start + rows)
            if summary["frames"] > 0:
                metrics = spark.createDataFrame(
                    [
                        (
                            self.ingest_id,
                            f"batch_{batch_id}",
                            summary["frames"],
                            rows,
                            summary["_latency"] if rows > 0 else None,
                            summary["model"],
                            float(self.threshold),
                            start + 1,
                            start + rows,
                        )
                    ],
                    "consumer_id string, run_name string, frames long, rows_written long, "
                    "avg_latency_ms double, model string, confidence_threshold double, "
                    "first_detection_id long, last_detection_id long",
                )
                self._overwrite_batch(metrics, self.layout.metrics, batch_id, 1)
        finally:
            outcome.unpersist()

    def hourly_parts(self, facts: DataFrame, *by: str) -> DataFrame:
        """Mergeable counts and sums per hour and class (and ``by``): few rows, however many facts."""
        return (
            facts.filter(F.col("class_id").isNotNull())
            .groupBy(F.date_trunc("hour", "detected_at").alias("hour_bucket"), "class_name", *by)
            .agg(F.count(F.lit(1)).alias("rows"), *mean_parts("confidence"))
        )

    def _store_facts(self, facts: DataFrame, batch_id: int, rows: int) -> None:
        stored = facts.select(*STREAM_FACT_COLUMNS).withColumn("event_date", F.to_date("detected_at"))
        self._overwrite_batch(stored, self.layout.facts, batch_id, rows, by=("event_date",))

    def forget(self, positions: DataFrame, batch_id: int) -> None:
        """Take the records at ``positions`` out of a stored batch; its other rows keep their ids."""
        spark = positions.sparkSession
        own = (F.col("ingest_id") == self.ingest_id) & (F.col("batch_id") == int(batch_id))

        def rest(path: str) -> DataFrame | None:
            try:
                table = spark.read.parquet(path)
            except AnalysisException:
                return None
            # written elsewhere first: the batch's folder is about to be replaced
            return table.filter(own).drop("ingest_id", "batch_id").join(positions, POSITION, "left_anti").checkpoint()

        def store_facts() -> None:
            facts = rest(self.layout.facts)
            if facts is not None:
                names = self.classes.groupBy("class_id").agg(F.min("class_name").alias("class_name"))
                parts = self.hourly_parts(facts.join(bounded_broadcast(names), "class_id", "left"))
                self._overwrite_batch(parts, self.layout.hourly_parts, batch_id, 1)
                self._store_facts(facts, batch_id, facts.count())

        def store_rest(path: str, per_file: int) -> None:
            table = rest(path)
            if table is not None:
                self._overwrite_batch(table, path, batch_id, table.count(), per_file=per_file)

        checkpoint_root(spark)
        # the record of what was handled goes last: until then a run that stopped half-way finds the batch again
        run_together(spark, store_facts, lambda: store_rest(self.layout.rejects, TEXTS_PER_FILE))
        store_rest(self.layout.frame_stats, ROWS_PER_FILE)


def with_texts(failed: DataFrame, records: DataFrame) -> DataFrame:
    """``failed`` frames with their message texts; the other texts, the bulk of the log, are not shuffled."""
    return records.select(*POSITION, "value").join(bounded_broadcast(failed), POSITION)


def start_detection_stream(
    records: DataFrame,
    job: DetectionJob,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Start the stream; returns the ``StreamingQuery``.

    ``records`` is a streaming DataFrame of log records (see
    :func:`sightline.sources.messages.read_frame_stream`). Source positions
    live in ``checkpoint``, so a restart continues where the previous run
    stopped. ``trigger`` defaults to micro-batches every 10 seconds; pass
    ``{"availableNow": True}`` to drain the backlog and stop.
    """
    writer = (
        records.writeStream.foreachBatch(job.process_batch)
        .option("checkpointLocation", checkpoint)
        .queryName(f"detections-{job.ingest_id}")
    )
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.start()


def read_facts(spark: SparkSession, layout: WarehouseLayout) -> DataFrame:
    """The fact table written by the detection job; empty when no batch stored a fact yet."""
    return read_optional(spark, layout.facts, FACTS_SCHEMA).select(*STREAM_FACT_COLUMNS)


def read_optional(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written by the job, or an empty frame when no batch wrote to it yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def handled_records(spark: SparkSession, layout: WarehouseLayout) -> DataFrame:
    """Position, ingest and batch of every record stored or rejected so far."""
    columns = [*POSITION, "ingest_id", "batch_id"]
    stored, rejected = (read_optional(spark, path, _HANDLED) for path in (layout.frame_stats, layout.rejects))
    return stored.select(*columns).unionByName(rejected.select(*columns))


def hourly_class_counts(spark: SparkSession, layout: WarehouseLayout) -> DataFrame:
    """Hourly detections and exact mean confidence per class, from the per-batch parts.

    The parts are mergeable (row count, integer sum, count, NaN flag), so a
    late frame simply adds to its own hour, and a replayed batch replaces its
    own parts.
    """
    parts = read_optional(
        spark,
        layout.hourly_parts,
        "hour_bucket timestamp, class_name string, rows long, units long, n_finite long, "
        "has_nan boolean, ingest_id string, batch_id long",
    )
    merged = parts.groupBy("hour_bucket", "class_name").agg(
        F.sum("rows").alias("total_count"),
        F.sum("units").alias("units"),
        F.sum("n_finite").alias("n_finite"),
        F.bool_or("has_nan").alias("has_nan"),
    )
    return merged.select(
        "hour_bucket",
        "class_name",
        F.col("total_count").cast("long"),
        mean_half_up_from_parts(F.col("units"), F.col("n_finite"), F.col("has_nan")).alias("avg_confidence"),
    )


def backfill(
    spark: SparkSession,
    job_for_ingest,
    records: DataFrame,
    layout: WarehouseLayout,
    start,
    end,
    backfill_ingest: str = "backfill",
) -> DataFrame:
    """Reprocess the log records with ``start <= record_ts < end``; returns their facts.

    ``job_for_ingest(ingest_id)`` builds the :class:`DetectionJob` of an ingest on
    ``layout``. Earlier batches that handled one of the records (found through the
    frame-stats and reject tables, which hold one row per record handled) lose those
    records only; their other rows stay as they are, ids included. The records of the
    range then form one batch of ``backfill_ingest``, with ids no batch has used. A second
    run over the range replaces that batch. If a run stops half-way, run it again.
    """
    from sightline.functions.timefns import to_micros, ts_lit

    configure(spark)
    in_range = records.filter(
        (F.col("record_ts") >= ts_lit(to_micros(start))) & (F.col("record_ts") < ts_lit(to_micros(end)))
    )
    checkpoint_root(spark)
    positions = in_range.select(*POSITION).distinct().checkpoint()
    if positions.isEmpty():
        return read_facts(spark, layout).limit(0)
    # the stored tables, texts of rejects included, are then not shuffled to find the range's rows
    positions = bounded_broadcast(positions)
    inside = positions.withColumn("inside", F.lit(True))
    touched = (
        handled_records(spark, layout)
        .join(inside, POSITION, "left")
        .groupBy("ingest_id", "batch_id")
        .agg(F.count("inside").alias("inside"), F.count(F.lit(1)).alias("records"))
        .filter("inside > 0")
        .orderBy("ingest_id", "batch_id")
        .collect()  # one row per earlier batch that the range reaches
    )
    own = [r["batch_id"] for r in touched if r["ingest_id"] == backfill_ingest and r["inside"] == r["records"]]
    used = handled_records(spark, layout).filter(F.col("ingest_id") == backfill_ingest).agg(F.max("batch_id")).first()[0]
    batch_id = own[0] if own else 0 if used is None else used + 1
    earlier = [(r["ingest_id"], r["batch_id"]) for r in touched]
    # each batch has folders of its own, so several can be rewritten at once
    run_together(
        spark,
        *[
            lambda ingest=ingest, batch=batch: job_for_ingest(ingest).forget(positions, batch)
            for ingest, batch in earlier
            if (ingest, batch) != (backfill_ingest, batch_id)
        ],
    )
    job_for_ingest(backfill_ingest).process_batch(in_range, batch_id)
    return read_facts(spark, layout).join(positions, POSITION, "left_semi")


def stream_lag(spark: SparkSession, layout: WarehouseLayout, records: DataFrame) -> DataFrame:
    """Per log partition: how far the records handled by the stream trail the log.

    A record is handled once it has a frame-stats or reject row. For each
    ``(topic, record_partition)`` of ``records``: the newest offset and record
    time in the log, the newest handled ones, the distinct records after the
    newest handled offset, and the lag in seconds between the two times.
    """
    position_schema = "topic string, record_partition int, record_offset long"
    handled = (
        read_optional(spark, layout.frame_stats, position_schema)
        .select(*POSITION)
        .unionByName(read_optional(spark, layout.rejects, position_schema).select(*POSITION))
        .groupBy("topic", "record_partition")
        .agg(F.max("record_offset").alias("handled_offset"))
    )
    # one row per log partition: bounded by the topic's partition count
    marks = F.broadcast(handled)
    keyed = records.select(*POSITION, "record_ts").join(marks, ["topic", "record_partition"], "left")
    after = F.col("handled_offset").isNull() | (F.col("record_offset") > F.col("handled_offset"))
    per_partition = keyed.groupBy("topic", "record_partition").agg(
        F.max("record_offset").alias("log_offset"),
        F.max("record_ts").alias("log_ts"),
        F.max("handled_offset").alias("handled_offset"),
        F.max(F.when(F.col("record_offset") == F.col("handled_offset"), F.col("record_ts"))).alias("handled_ts"),
        F.count_distinct(F.when(after, F.col("record_offset"))).alias("pending_records"),
    )
    return per_partition.withColumn(
        "lag_seconds", (F.unix_micros("log_ts") - F.unix_micros("handled_ts")) / 1e6
    )
