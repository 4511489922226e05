"""Detector-output post-processing: SQL where it is plain, brute force where it is not."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from sightline.operators import detections as ops
from sightline.plans import detections as jobs
from tests.conftest import data_root
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.explode_detections, jobs.EXPLODE_DETECTIONS_SQL),
        (jobs.filter_confidence, jobs.FILTER_CONFIDENCE_SQL),
        (jobs.label_detections, jobs.LABEL_DETECTIONS_SQL),
    ],
    ids=["explode", "filter", "label"],
)
def test_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same_rows(job(spark, root), root, sql)


def _iou(a, b):
    iw = max(0.0, min(a["x2"], b["x2"]) - max(a["x1"], b["x1"]))
    ih = max(0.0, min(a["y2"], b["y2"]) - max(a["y1"], b["y1"]))
    inter = iw * ih
    union = (a["x2"] - a["x1"]) * (a["y2"] - a["y1"]) + (b["x2"] - b["x1"]) * (b["y2"] - b["y1"]) - inter
    return inter / union if union > 0 else 0.0


def greedy_nms(boxes, threshold=0.4, iou=0.45):
    """Plain greedy suppression: the definition, one box at a time."""
    cands = [
        dict(b, cand_idx=i)
        for i, b in enumerate(boxes or [])
        if b["confidence"] is not None and not math.isnan(b["confidence"]) and b["confidence"] >= threshold
    ]
    cands.sort(key=lambda b: (-b["confidence"], b["cand_idx"]))
    kept = []
    for b in cands:
        if not any(k["class_idx"] == b["class_idx"] and _iou(k, b) > iou for k in kept):
            kept.append(b)
    return {b["cand_idx"] for b in kept}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suppression_equals_greedy_loop(spark, scale):
    root = data_root(scale)
    con = duckdb.connect()
    want = set()
    for run_id, boxes in con.execute(
        f"SELECT run_id, boxes FROM read_parquet('{root}/detector_runs.parquet')"
    ).fetchall():
        want |= {(run_id, i) for i in greedy_nms(boxes)}
    got = {(r.run_id, r.cand_idx) for r in jobs.suppress_overlaps(spark, root).collect()}
    assert got == want


def _box(x1, y1, x2, y2, conf, cls=0):
    return {"x1": float(x1), "y1": float(y1), "x2": float(x2), "y2": float(y2), "confidence": conf, "class_idx": cls}


# Made-up boxes for the test, worked out by hand.
HAND_CASES = [
    # a dropped box cannot suppress another: A keeps, B goes, C stays
    ([_box(0, 0, 100, 100, 0.9), _box(30, 0, 130, 100, 0.8), _box(60, 0, 160, 100, 0.7)], {0, 2}),
    # overlap exactly at the limit is kept
    ([_box(0, 0, 100, 100, 0.9), _box(0, 0, 45, 100, 0.8)], {0, 1}),
    # one box under two classes, and two zero-area boxes
    ([_box(0, 0, 10, 10, 0.9, 1), _box(0, 0, 10, 10, 0.9, 2), _box(5, 5, 5, 5, 0.8), _box(5, 5, 5, 5, 0.7)], {0, 1, 2, 3}),
    # threshold: 0.3999, 0.4, NaN and NULL scores
    ([_box(0, 0, 1, 1, 0.3999), _box(50, 50, 60, 60, 0.4), _box(0, 0, 1, 1, float("nan")), _box(0, 0, 1, 1, None)], {1}),
    # NULL class is its own class; ties go to the lower index
    ([_box(0, 0, 10, 10, 0.5, None), _box(0, 0, 10, 10, 0.5, None), _box(0, 0, 10, 10, 0.5, 3)], {0, 2}),
    ([], set()),
    (None, set()),
]


@pytest.mark.parametrize("boxes,kept", HAND_CASES)
def test_suppression_hand_cases(spark, boxes, kept):
    from sightline.schemas import DETECTOR_RUNS

    row = (1, "c", 0, "t", 0, 0, "m", None, 1.0, boxes, None)
    runs = spark.createDataFrame([row], DETECTOR_RUNS)
    got = {r.cand_idx for r in ops.suppress_overlaps(runs).collect()}
    assert got == kept == greedy_nms(boxes)


def test_rounding_follows_python(spark):
    values = [0.125, 2.675, 1.005, -2.5, 0.5, 1.0, 10.38, 20.0, 0.40005, 123.456789, -0.125, 1e-9, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    from sightline.functions.rounding import round_half_even

    got = df.select(round_half_even(F.col("x"), 2).alias("r2"), round_half_even(F.col("x"), 4).alias("r4")).collect()
    for v, row in zip(values, got):
        if v is None:
            assert row.r2 is None and row.r4 is None
        elif math.isnan(v):
            assert math.isnan(row.r2) and math.isnan(row.r4)
        else:
            assert row.r2 == round(v, 2) and row.r4 == round(v, 4), v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_format_boxes_matches_python_round(spark, scale):
    root = data_root(scale)
    con = duckdb.connect()
    want = {}
    for run_id, boxes in con.execute(
        f"SELECT run_id, boxes FROM read_parquet('{root}/detector_runs.parquet')"
    ).fetchall():
        for i, b in enumerate(boxes or []):
            def r(v, p):
                return None if v is None else (v if math.isnan(v) else round(v, p))
            sub = lambda a, c: None if a is None or c is None else a - c
            want[(run_id, i)] = (r(b["confidence"], 4), r(b["x1"], 2), r(b["y1"], 2),
                                 r(sub(b["x2"], b["x1"]), 2), r(sub(b["y2"], b["y1"]), 2))
    got = {(r.run_id, r.cand_idx): (r.confidence, r.bbox_x, r.bbox_y, r.bbox_w, r.bbox_h)
           for r in jobs.format_boxes(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, w in want.items():
        g = got[key]
        assert all((a is None and b is None) or (a == b) or (isinstance(a, float) and math.isnan(a) and math.isnan(b))
                   for a, b in zip(g, w)), (key, g, w)


def test_version_comparison_counts(spark):
    import collections

    root = data_root("sf0.01")
    con = duckdb.connect()
    labels = dict(con.execute(f"SELECT class_idx, class_name FROM '{root}/model_labels.parquet'").fetchall())
    latest = {}
    for pos0, pos1, pos2, model, ran_at, run_id, boxes in con.execute(
        f"SELECT topic, record_partition, record_offset, model_name, ran_at, run_id, boxes "
        f"FROM '{root}/detector_runs.parquet' WHERE error IS NULL"
    ).fetchall():
        key = ((pos0, pos1, pos2), model)
        if key not in latest or (ran_at, run_id) > latest[key][0]:
            latest[key] = ((ran_at, run_id), boxes)
    frames = collections.Counter(model for _, model in latest)
    want = collections.Counter()
    for (pos, model), (_, boxes) in latest.items():
        for i in greedy_nms(boxes):
            want[(labels.get(boxes[i]["class_idx"]), model)] += 1
    got = {(r.class_name, r.model_name): (r.boxes, r.frames) for r in jobs.detector_version_comparison(spark, root).collect()}
    assert got and got == {k: (n, frames[k[1]]) for k, n in want.items()}
