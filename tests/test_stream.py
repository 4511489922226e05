"""The detection stream equals a batch run, replays change nothing, empty batches write nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sightline.operators import detections as det
from sightline.operators import frames
from sightline.operators.warehouse import lookup_source_key
from sightline.plans import stream
from sightline.schemas import POSITION, STREAM_FACT_COLUMNS
from sightline.session import new_work_dir
from sightline.sources.tables import read_table
from sightline.streaming.detection import RecordedDetector, WarehouseLayout, hourly_class_counts, with_texts
from tests.conftest import data_root

VALUE_COLUMNS = [c for c in STREAM_FACT_COLUMNS if c != "detection_id"]


def batch_facts(spark, root):
    """The same facts composed from the batch operators, one run per record."""
    accepted = frames.parse_frame_messages(read_table(spark, root, "frame_messages"))
    runs = read_table(spark, root, "detector_runs")
    one_run = (
        runs.groupBy(*POSITION)
        .agg(F.max_by(F.struct("boxes", "error"), F.struct("ran_at", "run_id")).alias("r"))
        .filter("r.error IS NULL")
        .select(*POSITION, "r.boxes")
    )
    framed = accepted.join(one_run, POSITION).withColumn(
        "kept", det.suppressed(det.confident(det.indexed_boxes(F.col("boxes")))))
    boxes = framed.select(*POSITION, "frame_id", "detected_at", "stream", F.inline("kept"))
    labelled = det.label_boxes(boxes, read_table(spark, root, "model_labels"))
    keyed = det.lookup_class_key(labelled, read_table(spark, root, "class_dim"))
    sourced = lookup_source_key(keyed, read_table(spark, root, "source_dim"))
    return sourced.select(
        *POSITION, F.col("cand_idx").alias("det_idx"), "frame_id", "detected_at", "class_id", "source_id",
        *det.rounded_box_columns(),
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_equals_batch(spark, scale):
    root = data_root(scale)
    layout = stream.run_detection_stream(spark, root)
    got = stream.stream_facts(spark, layout)
    assert got.count() == got.select("detection_id").distinct().count()
    want = batch_facts(spark, root)
    diff_a = got.select(*VALUE_COLUMNS).exceptAll(want.select(*VALUE_COLUMNS)).count()
    diff_b = want.select(*VALUE_COLUMNS).exceptAll(got.select(*VALUE_COLUMNS)).count()
    assert (diff_a, diff_b) == (0, 0)
    # the hourly table kept by the stream equals the summary of its facts
    from sightline.operators.reports import hourly_summary

    fresh = hourly_summary(got, read_table(spark, root, "class_dim"))
    kept = hourly_class_counts(spark, layout)
    assert kept.exceptAll(fresh).count() == 0 and fresh.exceptAll(kept).count() == 0
    # every distinct record is either a frame-stats row or a reject
    records = read_table(spark, root, "frame_messages").select(*POSITION).distinct().count()
    stats = spark.read.parquet(layout.frame_stats).count()
    rejects = spark.read.parquet(layout.rejects).count()
    assert stats + rejects == records


def test_replayed_batch_changes_nothing(spark):
    root = data_root("sf0.001")
    layout = WarehouseLayout(new_work_dir(spark, "replay-test"))
    job = stream.detection_job(spark, root, layout, "replay")
    log = read_table(spark, root, "frame_messages")
    first, second = log.randomSplit([0.5, 0.5], seed=7)
    job.process_batch(first, 0)
    job.process_batch(second, 1)
    before = sorted(spark.read.parquet(layout.facts).collect())
    job.process_batch(second, 1)
    job.process_batch(first, 0)
    after = sorted(spark.read.parquet(layout.facts).collect())
    assert before == after
    metrics = spark.read.parquet(layout.metrics)
    assert metrics.count() == 2
    job.process_batch(log.filter(F.lit(False)), 2)
    assert spark.read.parquet(layout.metrics).count() == 2


def test_stream_with_a_live_model(spark):
    from sightline.operators.inference import BrightRegionDetector
    from sightline.streaming.detection import ModelDetector

    root = data_root("sf0.001")
    layout = stream.run_detection_stream(spark, root, detector=ModelDetector(BrightRegionDetector()))
    facts = stream.stream_facts(spark, layout)
    metrics = spark.read.parquet(layout.metrics).collect()
    assert len(metrics) == 1 and metrics[0].model == BrightRegionDetector.name
    assert metrics[0].rows_written == facts.count() > 0
    stats = spark.read.parquet(layout.frame_stats)
    assert stats.agg(F.sum("detections")).first()[0] == facts.count()


def test_small_log_files_share_a_micro_batch(spark):
    root = data_root("sf0.001")
    log_root = new_work_dir(spark, "small-files")
    log = read_table(spark, root, "frame_messages")
    log.repartition(6).write.parquet(f"{log_root}/frame_messages.parquet")
    layout = stream.run_detection_stream(spark, root, log_root=log_root)
    assert spark.read.parquet(layout.metrics).count() == 1
    handled = spark.read.parquet(layout.frame_stats).count() + spark.read.parquet(layout.rejects).count()
    assert handled == log.select(*POSITION).distinct().count()


def test_crash_between_facts_and_metrics_then_restart(spark):
    from sightline.sources.messages import read_frame_stream
    from sightline.streaming.detection import start_detection_stream

    root = data_root("sf0.001")
    # the test's own log folder: the records arrive as three files
    log_root = new_work_dir(spark, "crash-log")
    log = read_table(spark, root, "frame_messages")
    for piece in log.randomSplit([1.0, 1.0, 1.0], seed=3):
        piece.coalesce(1).write.mode("append").parquet(f"{log_root}/frame_messages.parquet")

    def run(layout, checkpoint, crash_on_batch=None):
        job = stream.detection_job(spark, root, layout, checkpoint.rsplit("/", 1)[-1])
        if crash_on_batch is not None:
            write = job._overwrite_batch

            def crashing(df, path, batch_id, *args, **options):
                if path == layout.metrics and batch_id == crash_on_batch:
                    raise RuntimeError("stopped between facts and metrics")
                write(df, path, batch_id, *args, **options)

            job._overwrite_batch = crashing
        records = read_frame_stream(spark, f"{log_root}/frame_messages.parquet", max_per_trigger=1)
        query = start_detection_stream(records, job, checkpoint, trigger={"availableNow": True})
        try:
            query.awaitTermination()
        except Exception:
            return False
        return True

    crashed = WarehouseLayout(new_work_dir(spark, "crash-warehouse"))
    checkpoint = new_work_dir(spark, "crash-checkpoint")
    assert run(crashed, checkpoint, crash_on_batch=1) is False
    assert run(crashed, checkpoint) is True

    # the files are not in time order: no record may be lost for being late
    got, want = stream.stream_facts(spark, crashed), batch_facts(spark, root)
    assert got.count() == got.select("detection_id").distinct().count()
    assert got.select(*VALUE_COLUMNS).exceptAll(want.select(*VALUE_COLUMNS)).count() == 0
    assert want.select(*VALUE_COLUMNS).exceptAll(got.select(*VALUE_COLUMNS)).count() == 0
    handled = spark.read.parquet(crashed.frame_stats).count() + spark.read.parquet(crashed.rejects).count()
    assert handled == log.select(*POSITION).distinct().count()
    metrics = spark.read.parquet(crashed.metrics)
    assert metrics.count() == metrics.select("batch_id").distinct().count() == 3


def test_ambiguous_sources_stop_the_batch_before_any_write(spark):
    import os

    from sightline.operators.warehouse import AmbiguousDimensionError
    from sightline.streaming.detection import DetectionJob, RecordedDetector

    root = data_root("sf0.001")
    layout = WarehouseLayout(new_work_dir(spark, "ambiguous"))
    # made-up source dimension for the test: one stream name twice
    sources = spark.createDataFrame(
        [(1, "gate-north-01", None), (2, "gate-north-01", None)], "source_id int, stream_name string, created_at timestamp"
    )
    job = DetectionJob(
        layout=layout,
        detector=RecordedDetector(read_table(spark, root, "detector_runs")),
        labels=read_table(spark, root, "model_labels"),
        classes=read_table(spark, root, "class_dim"),
        sources=sources,
        ingest_id="ambiguous",
    )
    with pytest.raises(AmbiguousDimensionError):
        job.process_batch(read_table(spark, root, "frame_messages"), 0)
    assert not os.path.exists(layout.root.replace("file:", ""))


def test_frames_without_a_run_or_with_a_failed_run_are_rejected(spark):
    from sightline.streaming.detection import DetectionJob, RecordedDetector

    root = data_root("sf0.001")
    accepted = frames.parse_frame_messages(read_table(spark, root, "frame_messages")).select(*POSITION)
    first, second = [tuple(r) for r in accepted.orderBy(*POSITION).limit(2).collect()]
    runs = read_table(spark, root, "detector_runs")

    def at(position):
        return (
            (F.col("topic") == position[0])
            & (F.col("record_partition") == position[1])
            & (F.col("record_offset") == position[2])
        )

    # made-up detector output for the test: one frame loses its runs, another's runs fail
    altered = runs.filter(~at(first)).withColumn(
        "error", F.when(at(second), F.lit("detector crashed")).otherwise(F.col("error"))
    )
    layout = WarehouseLayout(new_work_dir(spark, "missing-runs"))
    job = DetectionJob(
        layout=layout,
        detector=RecordedDetector(altered),
        labels=read_table(spark, root, "model_labels"),
        classes=read_table(spark, root, "class_dim"),
        sources=read_table(spark, root, "source_dim"),
        ingest_id="missing-runs",
    )
    job.process_batch(read_table(spark, root, "frame_messages"), 0)
    reasons = {tuple(r[:3]): r.reason for r in spark.read.parquet(layout.rejects).select(*POSITION, "reason").collect()}
    assert reasons[first] == "no_run" and reasons[second] == "detector_error"
    facts = spark.read.parquet(layout.facts).select(*POSITION).distinct().collect()
    assert first not in {tuple(r) for r in facts} and second not in {tuple(r) for r in facts}


def fixed_boxes(n):
    """Factory of a made-up detector for tests: ``n`` boxes in every frame."""

    def factory():
        boxes = [(40 * i, 0, 40 * i + 20, 20, 0.9, 0) for i in range(n)]
        return lambda images: [boxes for _ in images]

    return factory


def test_backfill_with_another_detector_replaces_only_its_records(spark):
    from sightline.streaming.detection import ModelDetector, backfill

    root = data_root("sf0.001")
    layout = WarehouseLayout(new_work_dir(spark, "backfill-test"))
    log = read_table(spark, root, "frame_messages")

    def job(n):
        return lambda ingest: stream.detection_job(spark, root, layout, ingest, ModelDetector(fixed_boxes(n)))

    middle = log.agg(F.percentile(F.unix_micros("record_ts"), 0.5)).first()[0]
    low, high = (int(middle) + d for d in (-6 * 3600 * 10**6, 6 * 3600 * 10**6))
    odd = F.col("record_offset") % 2 == 1
    job(1)("live").process_batch(log.filter(odd), 0)
    job(1)("live").process_batch(log.filter(~odd), 1)
    inside = F.unix_micros("record_ts").between(low, high - 1)
    positions = log.filter(inside).select(*POSITION).distinct()
    others = sorted(stream.stream_facts(spark, layout).join(positions, POSITION, "left_anti").collect())
    frames_inside = stream.stream_facts(spark, layout).join(positions, POSITION, "left_semi").count()
    assert others and frames_inside
    for n in (3, 0, 2, 2):
        found = backfill(spark, job(n), log, layout, low, high)
        facts = stream.stream_facts(spark, layout)
        assert found.count() == n * frames_inside
        assert facts.count() == facts.select("detection_id").distinct().count() == len(others) + n * frames_inside
        assert sorted(facts.join(positions, POSITION, "left_anti").collect()) == others
        counted = hourly_class_counts(spark, layout).agg(F.sum("total_count")).first()[0] or 0
        assert counted == facts.filter("class_id IS NOT NULL").count()


def test_texts_of_failed_frames_are_found_without_shuffling_the_log(spark, capsys):
    records = spark.range(100).selectExpr(
        "'frames' topic", "0 record_partition", "id record_offset", "concat('text ', id) value"
    )
    failed = records.where("record_offset % 40 = 7").select(*POSITION, F.lit("no_run").alias("reason")).persist()
    automatic = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a log too large to broadcast
    try:
        found = with_texts(failed, records)
        found.explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
        assert {(r["record_offset"], r["value"], r["reason"]) for r in found.collect()} == {
            (7, "text 7", "no_run"), (47, "text 47", "no_run"), (87, "text 87", "no_run")
        }
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", automatic)
        failed.unpersist()


def test_a_batch_in_one_partition_is_spread_and_ids_follow_time(spark):
    class Watching(RecordedDetector):
        def detect(self, accepted):
            place = accepted.select(F.spark_partition_id().alias("place"))
            self.shares = [r["count"] for r in place.groupBy("place").count().collect()]
            return super().detect(accepted)

    root = data_root("sf0.001")
    layout = WarehouseLayout(new_work_dir(spark, "spread-test"))
    detector = Watching(read_table(spark, root, "detector_runs"))
    # all records lie in one of many partitions, as those of a large file may
    log = read_table(spark, root, "frame_messages").repartition(64, "topic")
    stream.detection_job(spark, root, layout, "spread", detector).process_batch(log, 0)
    assert max(detector.shares) < sum(detector.shares) / 2
    facts = stream.stream_facts(spark, layout).orderBy("detected_at", *POSITION, "det_idx").collect()
    assert facts and [r["detection_id"] for r in facts] == list(range(1, len(facts) + 1))


def test_a_batch_keeps_its_partitions_when_shuffles_have_many(spark):
    root = data_root("sf0.001")
    job = stream.detection_job(spark, root, WarehouseLayout(new_work_dir(spark, "partitions-test")), "partitions")
    seen, facts_of = [], job._frame_facts

    def watched(kept):
        seen.append(kept.rdd.getNumPartitions())
        return facts_of(kept)

    job._frame_facts = watched
    names = ["spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold"]
    settings = {name: spark.conf.get(name) for name in names}
    for name, value in zip(names, ["90", "-1"]):  # as for runs too large to broadcast
        spark.conf.set(name, value)
    try:
        job.process_batch(read_table(spark, root, "frame_messages"), 0)
    finally:
        for name, value in settings.items():
            spark.conf.set(name, value)
    assert seen and max(seen) <= 2 * spark.sparkContext.defaultParallelism


def test_backfill_rewrites_earlier_batches_at_the_same_time(spark):
    import threading

    from sightline.streaming.detection import backfill

    root = data_root("sf0.001")
    layout = WarehouseLayout(new_work_dir(spark, "together-test"))
    log = read_table(spark, root, "frame_messages")
    both = threading.Barrier(2, timeout=60)  # breaks if one batch waits for the other

    def job(ingest):
        found = stream.detection_job(spark, root, layout, ingest)
        forget = found.forget

        def watched(positions, batch_id):
            both.wait()
            forget(positions, batch_id)

        found.forget = watched
        return found

    odd = F.col("record_offset") % 2 == 1
    job("live").process_batch(log.filter(odd), 0)
    job("live").process_batch(log.filter(~odd), 1)
    before = stream.stream_facts(spark, layout).select(*VALUE_COLUMNS).collect()
    low, high = log.agg(F.unix_micros(F.min("record_ts")), F.unix_micros(F.max("record_ts"))).first()
    backfill(spark, job, log, layout, low + (high - low) // 3, high)
    after = stream.stream_facts(spark, layout)
    assert sorted(after.select(*VALUE_COLUMNS).collect()) == sorted(before)
    assert after.count() == after.select("detection_id").distinct().count()
