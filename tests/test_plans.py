"""Physical plans: broadcast dimensions, pruned scans, single parse, no needless shuffles."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sightline.operators import detections as ops
from sightline.operators import frames, images
from sightline.operators.reports import hourly_summary, trailing_window
from sightline.plans import reports
from sightline.schemas import DETECTOR_RUNS
from sightline.sources.tables import read_table
from tests.conftest import data_root
from tests.test_detections import greedy_nms


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_broadcasts_the_dimension_and_prunes_columns(spark):
    plan = _plan(reports.hourly_summary(spark, data_root("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<detected_at:timestamp,class_id:int,confidence:double>" in plan
    assert "PushedFilters: [IsNotNull(class_id)]" in plan
    # partial aggregation on the map side, then one shuffle of the partial states
    assert "partial_count" in plan and plan.count("Exchange hashpartitioning") == 1


def test_messages_are_parsed_once(spark):
    plan = _plan(frames.parse_frame_messages(read_table(spark, data_root("sf0.01"), "frame_messages")))
    assert plan.count("parseJson(") == 1


def test_suppression_needs_no_shuffle(spark):
    plan = _plan(ops.suppress_overlaps(read_table(spark, data_root("sf0.01"), "detector_runs")))
    assert "Exchange" not in plan


def test_look_back_prunes_date_partitions(spark, scratch_dir):
    facts = read_table(spark, data_root("sf0.01"), "detection_facts").withColumn("event_date", F.to_date("detected_at"))
    facts.write.partitionBy("event_date").parquet(f"{scratch_dir}/facts")
    stored = spark.read.parquet(f"{scratch_dir}/facts")
    plan = _plan(trailing_window(stored, "2025-03-20 00:00:00", "2 hours"))
    assert "PartitionFilters: [isnotnull(event_date" in plan and "event_date" in plan.split("PartitionFilters")[1][:120]


def test_results_do_not_depend_on_partitioning(spark):
    root = data_root("sf0.01")
    facts = read_table(spark, root, "detection_facts")
    classes = read_table(spark, root, "class_dim")
    one = sorted(hourly_summary(facts.coalesce(1), classes).collect())
    many = sorted(hourly_summary(facts.repartition(13), classes).collect())
    assert one == many
    from sightline.operators.warehouse import assign_detection_ids

    ids_one = sorted(assign_detection_ids(facts.coalesce(1)).collect())
    ids_many = sorted(assign_detection_ids(facts.repartition(11, "frame_id")).collect())
    assert ids_one == ids_many
    assert sorted(r.new_id for r in ids_one) == list(range(1, facts.count() + 1))


def test_suppression_equals_greedy_on_random_runs(spark):
    rng = random.Random(11)
    runs = []
    for run_id in range(400):
        boxes = []
        for _ in range(rng.randint(0, 25)):
            x1, y1 = rng.choice([0.0, 10.0, 20.0, rng.uniform(0, 100)]), rng.choice([0.0, 5.0, rng.uniform(0, 100)])
            w, h = rng.choice([0.0, 10.0, 30.0, rng.uniform(0, 60)]), rng.choice([0.0, 10.0, rng.uniform(0, 60)])
            score = rng.choice([0.4, 0.3999, 0.5, 0.9, float("nan"), None, round(rng.uniform(0, 1), 4)])
            cls = rng.choice([0, 1, None])
            boxes.append({"x1": x1, "y1": y1, "x2": x1 + w, "y2": y1 + h, "confidence": score, "class_idx": cls})
        runs.append((run_id, "c", 0, "t", 0, run_id, "m", None, 1.0, boxes, None))
    df = spark.createDataFrame(runs, DETECTOR_RUNS)
    got = {}
    for r in ops.suppress_overlaps(df).collect():
        got.setdefault(r.run_id, set()).add(r.cand_idx)
    for run_id, *_rest in runs:
        assert got.get(run_id, set()) == greedy_nms(runs[run_id][9]), run_id


def test_encoded_messages_parse_back(spark):
    root = data_root("sf0.01")
    listing = read_table(spark, root, "image_files")
    messages = images.encode_frames(listing, "dock-1", "2025-03-31 12:00:00")
    records = messages.select(
        F.lit("t").alias("topic"),
        F.lit(0).alias("record_partition"),
        F.monotonically_increasing_id().alias("record_offset"),
        F.lit(None).cast("timestamp").alias("record_ts"),
        F.lit(None).cast("binary").alias("record_key"),
        "value",
        "path",
    )
    parsed = frames.parse_frame_messages(records.drop("path"))
    joined = parsed.join(records.select("record_offset", "path"), "record_offset")
    decodable = images.normalize_images(listing)[0].count()
    rows = joined.collect()
    assert len(rows) == decodable
    for r in rows:
        assert r.filename == r.path.rsplit("/", 1)[-1] and r.stream == "dock-1"
        assert str(r.detected_at) == "2025-03-31 12:00:00"
