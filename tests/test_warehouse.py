"""Summary maintenance and warehouse loading against their SQL statements and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sightline.operators import quality as qc
from sightline.operators import summary as summary_ops
from sightline.operators import warehouse as wh
from sightline.plans import summary as summary_jobs
from sightline.plans import warehouse as jobs
from sightline.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (summary_jobs.reconcile_summary, summary_jobs.RECONCILE_SUMMARY_SQL),
    (summary_jobs.dedupe_summary_rows, summary_jobs.DEDUPE_SUMMARY_ROWS_SQL),
    (summary_jobs.rebuild_summary, summary_jobs.REBUILD_SUMMARY_SQL),
    (summary_jobs.summary_refresh, summary_jobs.SUMMARY_REFRESH_SQL),
    (jobs.seed_dimensions, jobs.SEED_DIMENSIONS_SQL),
    (jobs.register_new_classes, jobs.REGISTER_NEW_CLASSES_SQL),
    (jobs.build_time_dimension, jobs.BUILD_TIME_DIMENSION_SQL),
    (jobs.assign_detection_ids, jobs.ASSIGN_DETECTION_IDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same_rows(job(spark, root), root, sql)


def test_seeding_twice_changes_nothing(spark):
    classes = read_table(spark, data_root("sf0.01"), "class_dim")
    once = wh.seed_dimension(classes, wh.DEFAULT_CLASS_SEEDS)
    twice = wh.seed_dimension(once, wh.DEFAULT_CLASS_SEEDS + [("person", "other")])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_gated_refresh_blocks_on_bad_facts(spark):
    root = data_root("sf0.01")
    with pytest.raises(qc.QualityGateError) as failure:
        summary_jobs.run_gated_refresh(spark, root)
    assert failure.value.check == "null_confidence" and failure.value.count > 0


def _facts(spark, rows):
    from sightline.schemas import DETECTION_FACTS

    return spark.createDataFrame(
        [(i + 1, "f", ts, 1, 1, conf, 0.0, 0.0, 1.0, 1.0) for i, (ts, conf) in enumerate(rows)], DETECTION_FACTS
    )


def test_refresh_alignment(spark):
    """person at 14:00:02, 14:30:00, 15:00:01; refreshes at 14:00:05, 15:00:05, 15:05:05."""
    import datetime as dt

    from sightline.schemas import SUMMARY

    classes = spark.createDataFrame([(1, "person", "human")], "class_id int, class_name string, category string")
    day = dt.datetime(2025, 3, 10)
    events = [day.replace(hour=14, second=2), day.replace(hour=14, minute=30), day.replace(hour=15, second=1)]
    clocks = [day.replace(hour=14, second=5), day.replace(hour=15, second=5), day.replace(hour=15, minute=5, second=5)]

    def run(align):
        summary = spark.createDataFrame([], SUMMARY)
        for clock in clocks:
            facts = _facts(spark, [(e, 0.5) for e in events if e <= clock])
            refreshed = summary_ops.refreshed_summary(summary, facts, classes, clock, "1 hour", align)
            # each refresh starts from what the previous one stored
            summary = spark.createDataFrame(refreshed.collect(), refreshed.schema)
        return sorted((r.hour_bucket.hour, r.total_count) for r in summary.collect())

    assert run(True) == [(14, 2), (15, 1)]
    assert run(False) == [(14, 1), (14, 1), (14, 1), (15, 1)]


def test_gate_boundary(spark):
    import datetime as dt

    clock = dt.datetime(2024, 1, 30)
    at_clock = _facts(spark, [(clock, 0.5)])
    assert qc.enforce_quality_gate(at_clock, clock)["future_events"] == 0
    later = _facts(spark, [(clock + dt.timedelta(microseconds=1), 0.5)])
    with pytest.raises(qc.QualityGateError):
        qc.enforce_quality_gate(later, clock)


def test_create_star_schema_is_idempotent(spark, scratch_dir):
    from sightline.sources.tables import STAR_SCHEMA, create_star_schema

    root = f"{scratch_dir}/warehouse"
    assert sorted(create_star_schema(spark, root)) == sorted(STAR_SCHEMA)
    assert create_star_schema(spark, root) == []
    facts = read_table(spark, root, "detection_facts")
    assert facts.count() == 0 and facts.schema == STAR_SCHEMA["detection_facts"]


def test_order_report(spark):
    from sightline.operators.reports import order_report

    rows = [("2025-03-01 01:00:00", "b", 2), ("2025-03-01 00:00:00", "a", 1), ("2025-03-01 01:00:00", "a", 2),
            ("2025-03-01 01:00:00", "c", 5)]
    df = spark.createDataFrame(rows, "hour_bucket string, class_name string, total_count long")
    got = [(r.hour_bucket[11:13], r.class_name) for r in order_report(df).collect()]
    assert got == [("00", "a"), ("01", "c"), ("01", "a"), ("01", "b")]


def test_a_third_of_the_rows_in_one_group(spark):
    """One group of copies holds a third of all rows: results stay exact and whole."""
    from sightline.operators.reports import boxes_per_frame_histogram

    base = read_table(spark, data_root("sf0.01"), "detection_facts")
    n = base.count()
    top = base.agg(F.max("detection_id")).first()[0]
    original = base.orderBy("detection_id").first()
    copies = spark.range(n // 2).select(
        (F.col("id") + top + 1).alias("detection_id"),
        *[F.lit(original[f.name]).cast(f.dataType).alias(f.name) for f in base.schema.fields if f.name != "detection_id"],
    )
    facts = base.unionByName(copies).repartition(16)
    total = facts.count()
    assert n // 2 >= total // 3
    dupes = qc.find_duplicate_facts(facts).filter(F.col("original_id") == original.detection_id)
    assert dupes.count() >= n // 2 and dupes.agg(F.min("copies")).first()[0] >= n // 2 + 1
    kept = qc.dedupe_facts(facts)
    assert kept.filter(F.col("frame_id") == original.frame_id).filter(
        F.col("detection_id") == original.detection_id).count() == 1
    hist = {r.boxes: r.frames for r in boxes_per_frame_histogram(facts).collect()}
    assert sum(b * f for b, f in hist.items()) == total
    ids = wh.assign_detection_ids(facts)
    assert ids.agg(F.min("new_id"), F.max("new_id"), F.countDistinct("new_id")).first() == (1, total, total)


def test_count_in_range_for_one_class(spark):
    from sightline.operators.reports import count_in_range

    # made-up summary rows for the test, two of them for the same hour
    summary = spark.createDataFrame(
        [("2025-03-01 10:00:00", "van", 3), ("2025-03-01 10:00:00", "van", 2), ("2025-03-01 11:00:00", "van", 4),
         ("2025-03-01 09:00:00", "van", 7), ("2025-03-01 10:00:00", "Van", 9)],
        "hour_bucket string, class_name string, total_count int",
    ).withColumn("hour_bucket", F.to_timestamp("hour_bucket"))
    got = count_in_range(summary, "van", "2025-03-01 10:00:00", "2025-03-01 12:00:00").collect()
    assert [(r.class_name, r.detections) for r in got] == [("van", 9)]
    none = count_in_range(summary, "tram", "2025-03-01 10:00:00", "2025-03-01 12:00:00").collect()
    assert [(r.class_name, r.detections) for r in none] == [("tram", 0)]


def test_register_new_classes_skips_long_names(spark):
    classes = spark.createDataFrame([(1, "van", "vehicle")], "class_id int, class_name string, category string")
    # made-up labels for the test: a known name, a new one, a repeat and one over 100 characters
    labels = spark.createDataFrame(
        [(0, "van"), (1, "tram"), (2, "tram"), (3, "x" * 101)], "class_idx int, class_name string"
    )
    got = sorted((r.class_id, r.class_name, r.category) for r in wh.register_new_classes(classes, labels).collect())
    assert got == [(1, "van", "vehicle"), (2, "tram", None)]
