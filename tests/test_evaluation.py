"""Camera health and detector evaluation against plain loops over the same records."""

from __future__ import annotations

import base64
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from sightline.functions.imagecodec import decode_rgb
from sightline.operators import evaluation
from sightline.operators.frames import parse_frame_messages
from sightline.plans import detections
from sightline.sources.tables import read_table
from tests.conftest import data_root
from tests.test_detections import _iou, greedy_nms


def plain_evaluation(runs, labels, percents):
    """(threshold, class) -> labels, found, matched, by visiting boxes one at a time."""
    latest = {}
    for r in runs:
        at = r["topic"], r["record_partition"], r["record_offset"]
        if r["error"] is None and (at not in latest or (r["ran_at"], r["run_id"]) > latest[at][:2]):
            latest[at] = (r["ran_at"], r["run_id"], [b.asDict() for b in r["boxes"] or []])
    totals = Counter()
    for at, content in {(x["topic"], x["record_partition"], x["record_offset"]): x["content"] for x in labels}.items():
        objects = []
        for line in content.split("\n"):
            try:
                c, x, y, w, h = map(float, line.split())
            except ValueError:
                continue
            objects.append({"class_idx": int(c), "x1": (x - w / 2) * 640, "x2": (x + w / 2) * 640, "y1": (y - h / 2) * 640, "y2": (y + h / 2) * 640})
        boxes = latest[at][2] if at in latest else []
        for percent in percents:
            kept = greedy_nms(boxes, percent / 100)
            found = sorted((i for i in kept if boxes[i]["class_idx"] is not None), key=lambda i: (-boxes[i]["confidence"], i))
            totals.update((percent, x["class_idx"], "labels") for x in objects)
            taken = set()
            for i in found:
                totals[percent, boxes[i]["class_idx"], "found"] += 1
                free = [k for k, x in enumerate(objects) if k not in taken and x["class_idx"] == boxes[i]["class_idx"]]
                best = max(free, key=lambda k: (_iou(boxes[i], objects[k]), -k), default=None)
                if best is not None and _iou(boxes[i], objects[best]) >= 0.5:
                    taken.add(best)
                    totals[percent, boxes[i]["class_idx"], "matched"] += 1
    return {(p, c): tuple(totals[p, c, x] for x in ("labels", "found", "matched")) for p in percents for c in {k[1] for k in totals}}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_evaluation_equals_a_loop(spark, scale):
    root = data_root(scale)
    runs, labels = read_table(spark, root, "feed_runs").collect(), read_table(spark, root, "frame_labels").collect()
    rows = detections.evaluate_detector(spark, root).collect()
    assert {(r.threshold_pct, r.class_idx): (r.labels, r.found, r.matched) for r in rows} == plain_evaluation(runs, labels, range(10, 100, 10))
    assert all(r.precision == (r.matched / r.found if r.found else None) for r in rows)
    assert all(r.recall == (r.matched / r.labels if r.labels else None) for r in rows)


def test_crowded_random_boxes(spark):
    rng = random.Random(4)
    runs, labels = [], []
    for i in range(60):  # made-up frames where boxes compete for labels
        places = [[rng.randrange(0, 60, 4) for _ in range(2)] for _ in range(12)]
        boxes = [(float(x), float(y), x + 30.0, y + 30.0 + rng.randrange(9), rng.choice([0.2, 0.5, 0.9]), rng.choice([0, 1, None])) for x, y in places]
        runs.append((i, "t", 0, i % 50, datetime(2025, 3, 1, i // 50), boxes, None if i % 7 else "detector timeout"))
        lines = [f"{rng.randrange(2)} {(x + 15) / 640} {(y + 16) / 640} {30 / 640} {32 / 640}" for x, y in places[::2]]
        labels.append(("t", 0, i, "\r\n".join([*lines, "1 2 3", "a b c d e"])))
    box = "array<struct<x1: double, y1: double, x2: double, y2: double, confidence: double, class_idx: int>>"
    run_rows = spark.createDataFrame(
        runs, f"run_id long, topic string, record_partition int, record_offset long, ran_at timestamp, boxes {box}, error string"
    )
    label_rows = spark.createDataFrame(labels, "topic string, record_partition int, record_offset long, content string")
    names = spark.createDataFrame([(0, "car")], "class_idx int, class_name string")
    rows = evaluation.evaluate_detector(run_rows, label_rows.union(label_rows), names).collect()
    got = {(r.threshold_pct, r.class_idx): (r.labels, r.found, r.matched) for r in rows}
    assert got == plain_evaluation(run_rows.collect(), label_rows.collect(), range(10, 100, 10))
    assert {r.class_name for r in rows} == {"car", None}
    assert evaluation.evaluate_detector(run_rows.limit(0), label_rows.limit(0), names).count() == 0
