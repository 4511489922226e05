"""Report and quality jobs agree with their SQL statements, on clean and odd tables."""

from __future__ import annotations

import pytest

from sightline.plans import reports as jobs
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (jobs.hourly_summary, jobs.HOURLY_SUMMARY_SQL),
    (jobs.hourly_summary_by_source, jobs.HOURLY_SUMMARY_BY_SOURCE_SQL),
    (jobs.join_classes, jobs.JOIN_CLASSES_SQL),
    (jobs.category_report, jobs.CATEGORY_REPORT_SQL),
    (jobs.trailing_window, jobs.TRAILING_WINDOW_SQL),
    (jobs.count_null_confidence, jobs.COUNT_NULL_CONFIDENCE_SQL),
    (jobs.count_future_events, jobs.COUNT_FUTURE_EVENTS_SQL),
    (jobs.quality_gate, jobs.QUALITY_GATE_SQL),
    (jobs.summary_row_count, jobs.SUMMARY_ROW_COUNT_SQL),
    (jobs.count_in_range, jobs.COUNT_IN_RANGE_SQL),
    (jobs.top_classes_per_source, jobs.TOP_CLASSES_PER_SOURCE_SQL),
    (jobs.boxes_per_frame_histogram, jobs.BOXES_PER_FRAME_HISTOGRAM_SQL),
    (jobs.unknown_class_share, jobs.UNKNOWN_CLASS_SHARE_SQL),
    (jobs.find_duplicate_facts, jobs.FIND_DUPLICATE_FACTS_SQL),
    (jobs.dedupe_facts, jobs.DEDUPE_FACTS_SQL),
    (jobs.check_constraints, jobs.CHECK_CONSTRAINTS_SQL),
    (jobs.detection_heatmap, jobs.DETECTION_HEATMAP_SQL),
    (jobs.unusual_hours, jobs.UNUSUAL_HOURS_SQL),
    (jobs.people_near_vehicles, jobs.PEOPLE_NEAR_VEHICLES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ordered_reports(spark, scale):
    root = data_root(scale)
    assert_same_rows(jobs.class_report(spark, root), root, jobs.CLASS_REPORT_SQL, ordered=True)
    assert_same_rows(jobs.preview_detections(spark, root), root, jobs.PREVIEW_DETECTIONS_SQL, ordered=True)


def test_exact_mean_matches_decimal_arithmetic(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    from sightline.functions.rounding import exact_mean_half_up

    rng = random.Random(5)
    rows, want = [], {}
    for group in range(300):
        size = rng.randint(1, 12)
        values = [rng.choice([None, rng.randint(0, 10000) / 1e4, 0.4001, 0.4002, 0.5, 0.9999]) for _ in range(size)]
        if group % 50 == 0:
            values.append(float("nan"))
        rows += [(group, v) for v in values]
        finite = [Decimal(str(v)) for v in values if v is not None and v == v]
        if any(v != v for v in values if v is not None):
            want[group] = ("nan", "nan")
        elif not finite:
            want[group] = (None, None)
        else:
            mean = sum(finite) / len(finite)
            want[group] = (
                float(mean.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)),
                float(mean.quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)),
            )
    df = spark.createDataFrame(rows, "g int, c double")
    got = df.groupBy("g").agg(
        exact_mean_half_up("c", 4).alias("m4"), exact_mean_half_up("c", 3).alias("m3")
    ).collect()
    assert len(got) == len(want)
    for r in got:
        expected = want[r.g]
        if expected[0] == "nan":
            assert r.m4 != r.m4 and r.m3 != r.m3
        else:
            assert (r.m4, r.m3) == expected, r.g
