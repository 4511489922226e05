"""Refreshing the stored summary and the dimensions, run after run, from an empty warehouse."""

from __future__ import annotations

from datetime import datetime

import pytest

from sightline.operators.quality import QualityGateError
from sightline.plans import summary, warehouse
from sightline.schemas import DETECTION_FACTS
from sightline.sources import tables
from sightline.sources.tables import create_star_schema, read_table, store_table, table_path


@pytest.fixture()
def site(spark, scratch_dir):
    """An empty warehouse that knows two classes."""
    create_star_schema(spark, scratch_dir)
    warehouse.seed_dimensions(spark, scratch_dir, [("car", "vehicle"), ("dog", "animal")], into=scratch_dir)
    return scratch_dir


def add_facts(spark, root, *facts):
    """Append facts made up for the test: id, hour, class id, confidence."""
    rows = [
        {"detection_id": i, "frame_id": f"f{i}", "detected_at": datetime(2025, 3, 1, h, 30), "class_id": c, "confidence": p}
        for i, h, c, p in facts
    ]
    full = [tuple(r.get(f.name) for f in DETECTION_FACTS.fields) for r in rows]
    spark.createDataFrame(full, DETECTION_FACTS).write.mode("append").parquet(table_path(root, "detection_facts"))


def stored(spark, root):
    rows = read_table(spark, root, "summary_history").collect()
    assert len({r.summary_id for r in rows}) == len(rows)
    return sorted((r.hour_bucket.hour, r.class_name, r.total_count, r.computed_at.hour) for r in rows)


def test_refreshes_build_on_each_other(spark, site):
    cars, dogs = (r.class_id for r in read_table(spark, site, "class_dim").orderBy("class_name").collect())
    add_facts(spark, site, (1, 8, cars, 0.5), (2, 8, cars, 0.7), (3, 9, dogs, 0.9))
    with pytest.raises(QualityGateError):  # the fact of half past nine lies in the future
        summary.run_gated_refresh(spark, site, datetime(2025, 3, 1, 9), into=site)
    assert stored(spark, site) == []
    result = summary.run_gated_refresh(spark, site, datetime(2025, 3, 1, 10), "2 hours", into=site)
    assert result.row_count == 2
    assert stored(spark, site) == [(8, "car", 2, 10), (9, "dog", 1, 10)]
    add_facts(spark, site, (4, 10, dogs, 0.9), (5, 8, dogs, 0.6))
    summary.run_gated_refresh(spark, site, datetime(2025, 3, 1, 11), into=site)
    assert stored(spark, site) == [(8, "car", 2, 10), (9, "dog", 1, 10), (10, "dog", 1, 11)]


def test_catching_up_recomputes_only_hours_with_new_facts(spark, site):
    cars, dogs = (r.class_id for r in read_table(spark, site, "class_dim").orderBy("class_name").collect())
    add_facts(spark, site, (1, 8, cars, 0.5), (2, 9, dogs, 0.9))
    summary.catch_up_late_hours(spark, site, datetime(2025, 3, 1, 10), into=site)
    assert stored(spark, site) == [(8, "car", 1, 10), (9, "dog", 1, 10)]
    add_facts(spark, site, (3, 8, dogs, 0.9))
    for _ in range(2):  # the second run finds nothing new
        summary.catch_up_late_hours(spark, site, datetime(2025, 3, 1, 12), into=site)
        assert stored(spark, site) == [(8, "car", 1, 12), (8, "dog", 1, 12), (9, "dog", 1, 10)]


def test_an_hour_that_becomes_empty_disappears(spark, site):
    cars = read_table(spark, site, "class_dim").where("class_name = 'car'").first().class_id
    add_facts(spark, site, (1, 8, cars, 0.5))
    summary.summary_refresh(spark, site, datetime(2025, 3, 1, 9), into=site)
    assert len(stored(spark, site)) == 1
    store_table(read_table(spark, site, "class_dim").where("class_name <> 'car'"), site, "class_dim")
    summary.summary_refresh(spark, site, datetime(2025, 3, 1, 9), into=site)
    assert stored(spark, site) == []


def test_a_registered_class_is_found_by_the_next_run(spark, site):
    labels = spark.createDataFrame([(0, "car"), (1, "tram")], "class_idx int, class_name string")
    labels.write.parquet(table_path(site, "model_labels"))
    warehouse.register_new_classes(spark, site, into=site)
    known = {r.class_name: r.class_id for r in read_table(spark, site, "class_dim").collect()}
    assert set(known) == {"car", "dog", "tram"}
    warehouse.register_new_classes(spark, site, into=site)
    assert {r.class_name: r.class_id for r in read_table(spark, site, "class_dim").collect()} == known


def test_a_refresh_writes_only_its_hours(spark, site, monkeypatch):
    monkeypatch.setattr(tables, "LAYERS", 3)
    cars = read_table(spark, site, "class_dim").where("class_name = 'car'").first().class_id
    expected = []
    for hour in range(1, 9):  # over more runs than single hours may pile up
        add_facts(spark, site, (hour, hour, cars, 0.5))
        summary.summary_refresh(spark, site, datetime(2025, 3, 1, hour + 1), "1 hour", into=site)
        expected.append((hour, "car", 1, hour + 1))
        assert stored(spark, site) == expected
        newest = tables._versions(spark, site, "summary_history")[0]
        rows = spark.read.parquet(f"{site}/summary_history.versions/{newest['folder']}").count()
        assert rows == (1 if newest["since"] is not None else hour)
    # a longer look-back replaces several earlier runs at once
    add_facts(spark, site, (20, 3, cars, 0.5))
    summary.summary_refresh(spark, site, datetime(2025, 3, 1, 9), "6 hours", into=site)
    assert stored(spark, site) == [*expected[:2], (3, "car", 2, 9), *((h, "car", 1, 9) for h in range(4, 9))]


def test_failing_facts_go_to_quarantine_and_the_rest_is_summarised(spark, site):
    cars = read_table(spark, site, "class_dim").where("class_name = 'car'").first().class_id
    add_facts(spark, site, (1, 8, cars, 0.5), (2, 8, cars, None), (3, 11, cars, 0.7), (4, 8, cars, float("nan")))
    clock = datetime(2025, 3, 1, 9)
    with pytest.raises(QualityGateError, match="null_confidence.*1 rows"):
        summary.run_gated_refresh(spark, site, clock, into=site)
    assert stored(spark, site) == []
    summary.gated_summary_refresh(spark, site, clock, into=site)
    assert stored(spark, site) == [(8, "car", 2, 9)]
    assert {r.detection_id for r in read_table(spark, site, "quarantined_facts").collect()} == {2, 3}
    add_facts(spark, site, (5, 9, cars, None), (6, 9, cars, 0.5))
    summary.gated_summary_refresh(spark, site, datetime(2025, 3, 1, 10), into=site)
    assert stored(spark, site) == [(8, "car", 2, 9), (9, "car", 1, 10)]
    assert sorted(r.detection_id for r in read_table(spark, site, "quarantined_facts").collect()) == [2, 3, 5]
