"""Warehouse loading jobs: dimensions, keys and the time dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import warehouse as ops
from sightline.sources.tables import read_table, store_table

SEED_DIMENSIONS_SQL = """
WITH seeds(seed_order, class_name, category) AS (VALUES
  (0, 'person', 'human'), (1, 'car', 'vehicle'), (2, 'truck', 'vehicle'),
  (3, 'bicycle', 'vehicle'), (4, 'motorcycle', 'vehicle'), (5, 'bus', 'vehicle'),
  (6, 'dog', 'animal'), (7, 'cat', 'animal'), (8, 'chair', 'furniture'),
  (9, 'laptop', 'electronics')),
new AS (
  SELECT class_name, category, seed_order FROM seeds
  WHERE class_name NOT IN (SELECT class_name FROM class_dim))
SELECT class_id, class_name, category FROM class_dim
UNION ALL
SELECT CAST((SELECT max(class_id) FROM class_dim) + row_number() OVER (ORDER BY seed_order) AS INTEGER),
       class_name, category
FROM new
"""

REGISTER_NEW_CLASSES_SQL = """
WITH new AS (
  SELECT DISTINCT class_name FROM model_labels
  WHERE class_name NOT IN (SELECT class_name FROM class_dim) AND length(class_name) <= 100)
SELECT class_id, class_name, category FROM class_dim
UNION ALL
SELECT CAST((SELECT max(class_id) FROM class_dim) + row_number() OVER (ORDER BY class_name) AS INTEGER),
       class_name, CAST(NULL AS VARCHAR)
FROM new
"""

BUILD_TIME_DIMENSION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY full_ts) AS INTEGER) AS time_id, full_ts,
       CAST(hour(full_ts) AS INTEGER) AS hour, CAST(day(full_ts) AS INTEGER) AS day,
       CAST(month(full_ts) AS INTEGER) AS month, CAST(year(full_ts) AS INTEGER) AS year,
       strftime(full_ts, '%A') AS day_of_week
FROM (SELECT DISTINCT detected_at AS full_ts FROM detection_facts)
"""

ASSIGN_DETECTION_IDS_SQL = """
SELECT detection_id, row_number() OVER (ORDER BY detected_at, frame_id, detection_id) AS new_id
FROM detection_facts
"""


def seed_dimensions(spark: SparkSession, root: str, seeds=None, into: str | None = None) -> DataFrame:
    """The class dimension after inserting the seed classes it lacks (default: the ten seeds).

    With ``into``, a warehouse folder, the dimension is stored there.
    """
    seeded = ops.seed_dimension(read_table(spark, root, "class_dim"), seeds or ops.DEFAULT_CLASS_SEEDS)
    return store_table(seeded, into, "class_dim") if into else seeded


def register_new_classes(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """The class dimension plus the model's class names it lacks, stored below ``into`` if given."""
    known = ops.register_new_classes(read_table(spark, root, "class_dim"), read_table(spark, root, "model_labels"))
    return store_table(known, into, "class_dim") if into else known


def build_time_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct fact timestamp with its calendar parts."""
    return ops.build_time_dimension(read_table(spark, root, "detection_facts"))


def assign_detection_ids(spark: SparkSession, root: str, start: int = 0) -> DataFrame:
    """Dense new detection ids in event order."""
    return ops.assign_detection_ids(read_table(spark, root, "detection_facts"), start)
