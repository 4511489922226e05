"""Report and quality jobs over a warehouse folder.

Each job takes ``(spark, root)`` plus keyword parameters, reads the tables it
needs from ``root`` and returns a DataFrame. The ``*_SQL`` constants state the
same results in plain SQL over the tables, for cross-checking the Spark plans
with an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import quality as qc
from sightline.operators import proximity
from sightline.operators import reports as ops
from sightline.plans.clock import LOG_CLOCK_SQL, resolve_clock
from sightline.session import new_work_dir
from sightline.sources.tables import read_table


def _facts(spark, root):
    return read_table(spark, root, "detection_facts")


def _classes(spark, root):
    return read_table(spark, root, "class_dim")


def _exact_mean_sql(column: str, places: int) -> str:
    """SQL for the exact half-up mean of four-decimal values."""
    step = 10 ** (4 - places)
    finite = f"CASE WHEN NOT isnan({column}) THEN {column} END"
    units = f"sum(CAST(round({finite} * 1e4) AS BIGINT))"
    n = f"count({finite})"
    return (
        f"CASE WHEN bool_or(isnan({column})) THEN CAST('NaN' AS DOUBLE) "
        f"WHEN {n} = 0 THEN NULL "
        f"ELSE floor((2 * {units} + {step} * {n}) / ({2 * step}e0 * {n})) / 1e{places} END"
    )


HOURLY_SUMMARY_SQL = f"""
SELECT date_trunc('hour', f.detected_at) AS hour_bucket, c.class_name,
       count(*) AS total_count, {_exact_mean_sql('f.confidence', 4)} AS avg_confidence
FROM detection_facts f JOIN class_dim c ON c.class_id = f.class_id
GROUP BY 1, 2
"""

HOURLY_SUMMARY_BY_SOURCE_SQL = f"""
SELECT date_trunc('hour', f.detected_at) AS hour_bucket, f.source_id, c.class_name,
       count(*) AS total_count, {_exact_mean_sql('f.confidence', 4)} AS avg_confidence
FROM detection_facts f JOIN class_dim c ON c.class_id = f.class_id
GROUP BY 1, 2, 3
"""

DETECTION_HEATMAP_SQL = """
WITH centres AS (
  SELECT f.source_id, c.class_name, f.bbox_x + f.bbox_w / 2 AS cx, f.bbox_y + f.bbox_h / 2 AS cy
  FROM detection_facts f JOIN class_dim c ON c.class_id = f.class_id),
cells AS (
  SELECT source_id, class_name, CAST(floor(cx / 64) AS INTEGER) AS cell_x,
         CAST(floor(cy / 64) AS INTEGER) AS cell_y, count(*) AS detections
  FROM centres WHERE cx >= 0 AND cx < 640 AND cy >= 0 AND cy < 640 GROUP BY 1, 2, 3, 4)
SELECT *, detections / sum(detections) OVER (PARTITION BY source_id, class_name) AS share FROM cells
"""

UNUSUAL_HOURS_SQL = """
WITH hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min(detected_at)), date_trunc('hour', max(detected_at)),
                                INTERVAL 1 HOUR)) AS hour_bucket FROM detection_facts),
counts AS (
  SELECT f.source_id, c.class_name, date_trunc('hour', f.detected_at) AS hour_bucket, count(*) AS detections
  FROM detection_facts f JOIN class_dim c ON c.class_id = f.class_id GROUP BY 1, 2, 3),
grid AS (
  SELECT g.source_id, g.class_name, h.hour_bucket, coalesce(c.detections, 0) AS detections
  FROM (SELECT DISTINCT source_id, class_name FROM counts) g CROSS JOIN hours h
  LEFT JOIN counts c ON c.source_id IS NOT DISTINCT FROM g.source_id
    AND c.class_name = g.class_name AND c.hour_bucket = h.hour_bucket),
sums AS (
  SELECT *, count(*) OVER w AS n, sum(detections) OVER w AS s1, sum(detections * detections) OVER w AS s2
  FROM grid WINDOW w AS (PARTITION BY source_id, class_name, hour(hour_bucket)))
SELECT source_id, class_name, hour_bucket, CAST(detections AS BIGINT) AS detections, s1 / n AS usual
FROM sums WHERE (n * detections - s1) * (n * detections - s1) > 9 * (n * s2 - s1 * s1)
"""

JOIN_CLASSES_SQL = """
SELECT f.detection_id, f.class_id, c.class_name, c.category, f.detected_at, f.confidence
FROM detection_facts f JOIN class_dim c ON c.class_id = f.class_id
"""

CLASS_REPORT_SQL = f"""
SELECT c.class_name, count(*) AS total, {_exact_mean_sql('f.confidence', 3)} AS avg_conf
FROM detection_facts f JOIN class_dim c ON c.class_id = f.class_id
GROUP BY 1 ORDER BY total DESC, class_name
"""

CATEGORY_REPORT_SQL = f"""
SELECT c.category, count(DISTINCT c.class_name) AS classes, count(*) AS total,
       {_exact_mean_sql('f.confidence', 3)} AS avg_conf
FROM detection_facts f JOIN class_dim c ON c.class_id = f.class_id
GROUP BY 1
"""

TRAILING_WINDOW_SQL = f"""
SELECT * FROM detection_facts
WHERE detected_at >= {LOG_CLOCK_SQL} - INTERVAL 1 HOUR
"""

PREVIEW_DETECTIONS_SQL = "SELECT * FROM detection_facts ORDER BY detection_id LIMIT 5"

COUNT_NULL_CONFIDENCE_SQL = """
SELECT count(*) FILTER (WHERE confidence IS NULL) AS null_confidence FROM detection_facts
"""

COUNT_FUTURE_EVENTS_SQL = f"""
SELECT count(*) FILTER (WHERE detected_at > {LOG_CLOCK_SQL}) AS future_events FROM detection_facts
"""

QUALITY_GATE_SQL = f"""
SELECT n1 AS null_confidence, n2 AS future_events, (n1 = 0 AND n2 = 0) AS passed
FROM (SELECT count(*) FILTER (WHERE confidence IS NULL) AS n1,
             count(*) FILTER (WHERE detected_at > {LOG_CLOCK_SQL}) AS n2
      FROM detection_facts)
"""

SUMMARY_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM summary_history"

COUNT_IN_RANGE_SQL = """
WITH bounds AS (
  SELECT min(hour_bucket) AS start_at, max(hour_bucket) + INTERVAL 1 HOUR AS end_at FROM summary_history
)
SELECT n.class_name, CAST(coalesce(sum(s.total_count), 0) AS BIGINT) AS detections
FROM (SELECT DISTINCT class_name FROM class_dim) n
LEFT JOIN (summary_history s JOIN bounds b
           ON s.hour_bucket >= b.start_at AND s.hour_bucket < b.end_at)
  ON s.class_name = n.class_name
GROUP BY n.class_name
"""

TOP_CLASSES_PER_SOURCE_SQL = """
SELECT source_id, rank, class_name, total FROM (
  SELECT f.source_id, c.class_name, count(*) AS total,
         row_number() OVER (PARTITION BY f.source_id ORDER BY count(*) DESC, c.class_name) AS rank
  FROM detection_facts f JOIN class_dim c ON c.class_id = f.class_id
  GROUP BY 1, 2)
WHERE rank <= 3
"""

BOXES_PER_FRAME_HISTOGRAM_SQL = """
SELECT boxes, count(*) AS frames
FROM (SELECT frame_id, count(*) AS boxes FROM detection_facts GROUP BY frame_id)
GROUP BY boxes
"""

UNKNOWN_CLASS_SHARE_SQL = """
SELECT f.source_id, count(*) AS facts,
       count(*) FILTER (WHERE c.class_id IS NULL) AS unknown,
       CAST(count(*) FILTER (WHERE c.class_id IS NULL) AS DOUBLE) / count(*) AS share
FROM detection_facts f LEFT JOIN class_dim c ON c.class_id = f.class_id
GROUP BY f.source_id
"""

FIND_DUPLICATE_FACTS_SQL = """
SELECT detection_id, original_id, copies FROM (
  SELECT detection_id,
         min(detection_id) OVER g AS original_id,
         count(*) OVER g AS copies
  FROM detection_facts
  WINDOW g AS (PARTITION BY frame_id, detected_at, class_id, source_id, confidence,
                            bbox_x, bbox_y, bbox_w, bbox_h))
WHERE detection_id <> original_id
"""

DEDUPE_FACTS_SQL = """
SELECT min(detection_id) AS detection_id, frame_id, detected_at, class_id, source_id,
       confidence, bbox_x, bbox_y, bbox_w, bbox_h
FROM detection_facts
GROUP BY frame_id, detected_at, class_id, source_id, confidence, bbox_x, bbox_y, bbox_w, bbox_h
"""

PEOPLE_NEAR_VEHICLES_SQL = """
WITH once AS (
  SELECT min(detection_id) AS id, frame_id, detected_at, class_id, source_id,
         bbox_x AS l, bbox_y AS t, bbox_x + bbox_w AS r, bbox_y + bbox_h AS b, bbox_w * bbox_h AS area
  FROM detection_facts
  WHERE NOT isnan(bbox_x) AND NOT isnan(bbox_y) AND NOT isnan(bbox_w) AND NOT isnan(bbox_h)
  GROUP BY frame_id, detected_at, class_id, source_id, confidence, bbox_x, bbox_y, bbox_w, bbox_h),
known AS (SELECT * FROM once JOIN class_dim USING (class_id))
SELECT p.id AS person_id, v.id AS vehicle_id, p.frame_id, p.source_id, p.detected_at, v.class_name AS vehicle,
       (least(p.r, v.r) - greatest(p.l, v.l)) * (least(p.b, v.b) - greatest(p.t, v.t)) / p.area AS covered
FROM known p JOIN known v ON p.frame_id = v.frame_id AND p.category = 'human' AND v.category = 'vehicle'
WHERE least(p.r, v.r) - greatest(p.l, v.l) > 0 AND least(p.b, v.b) - greatest(p.t, v.t) > 0
"""

CHECK_CONSTRAINTS_SQL = """
SELECT detection_id, 'detection_id_unique' AS rule FROM detection_facts
WHERE detection_id IN (SELECT detection_id FROM detection_facts GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT detection_id, 'frame_id_not_null' FROM detection_facts WHERE frame_id IS NULL
UNION ALL SELECT detection_id, 'frame_id_length' FROM detection_facts WHERE length(frame_id) > 100
UNION ALL SELECT detection_id, 'detected_at_not_null' FROM detection_facts WHERE detected_at IS NULL
UNION ALL SELECT detection_id, 'confidence_not_null' FROM detection_facts WHERE confidence IS NULL
UNION ALL SELECT detection_id, 'class_fk' FROM detection_facts
  WHERE class_id IS NOT NULL AND class_id NOT IN (SELECT class_id FROM class_dim)
UNION ALL SELECT detection_id, 'source_fk' FROM detection_facts
  WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM source_dim)
"""


def hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: detections and exact mean confidence per hour and warehouse class."""
    return ops.hourly_summary(_facts(spark, root), _classes(spark, root))


def order_report(spark: SparkSession, root: str) -> DataFrame:
    """The hourly summary in reading order: hour by hour, the most frequent class first."""
    return ops.order_report(hourly_summary(spark, root))


def hourly_summary_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Hourly detections and exact mean confidence per source and class."""
    return ops.hourly_summary_by_source(_facts(spark, root), _classes(spark, root))


def join_classes(spark: SparkSession, root: str) -> DataFrame:
    """Facts of known classes with class name and category."""
    return ops.join_classes(_facts(spark, root), _classes(spark, root)).select(
        "detection_id", "class_id", "class_name", "category", "detected_at", "confidence"
    )


def class_report(spark: SparkSession, root: str) -> DataFrame:
    """Detections and mean confidence per class over all time, largest first."""
    return ops.class_report(_facts(spark, root), _classes(spark, root))


def category_report(spark: SparkSession, root: str) -> DataFrame:
    """Detections, classes and mean confidence per class category."""
    return ops.category_report(_facts(spark, root), _classes(spark, root))


def trailing_window(spark: SparkSession, root: str, as_of=None, lookback="1 hour") -> DataFrame:
    """Facts of the look-back window before the clock, with no upper bound."""
    clock = resolve_clock(spark, root, as_of)
    return ops.trailing_window(_facts(spark, root), clock, lookback)


def preview_detections(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` facts by id, all columns."""
    return ops.preview_detections(_facts(spark, root), n)


def count_null_confidence(spark: SparkSession, root: str) -> DataFrame:
    """One row: facts without a confidence."""
    return qc.count_null_confidence(_facts(spark, root))


def count_future_events(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One row: facts stamped after the clock."""
    return qc.count_future_events(_facts(spark, root), resolve_clock(spark, root, as_of))


def quality_gate(spark: SparkSession, root: str, as_of=None, enforce: bool = False) -> DataFrame:
    """The gate's one-row report. With ``enforce`` a failing gate raises instead."""
    facts = _facts(spark, root)
    clock = resolve_clock(spark, root, as_of)
    if enforce:
        qc.enforce_quality_gate(facts, clock)
    return qc.quality_report(facts, clock)


def summary_row_count(spark: SparkSession, root: str) -> DataFrame:
    """One row: rows of the stored summary."""
    return ops.summary_row_count(read_table(spark, root, "summary_history"))


def count_in_range(
    spark: SparkSession, root: str, class_name=None, start=None, end=None
) -> DataFrame:
    """Detections per class between two hours, answered from the stored summary.

    Defaults: every warehouse class, over the whole span of the stored summary
    (its first hour up to the end of its last hour).
    """
    summary = read_table(spark, root, "summary_history")
    if start is None or end is None:
        first, last = summary.agg(F.unix_micros(F.min("hour_bucket")), F.unix_micros(F.max("hour_bucket"))).first()
        if first is None:
            raise ValueError("the stored summary is empty; pass start and end")
        start = first if start is None else start
        end = last + 3_600_000_000 if end is None else end
    names = class_name if class_name is not None else _classes(spark, root)
    return ops.count_in_range(summary, names, start, end)


def top_classes_per_source(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Each source's ``k`` most frequent warehouse classes."""
    return ops.top_classes_per_source(_facts(spark, root), _classes(spark, root), k)


def boxes_per_frame_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many frames hold each number of stored detections."""
    return ops.boxes_per_frame_histogram(_facts(spark, root))


def unknown_class_share(spark: SparkSession, root: str) -> DataFrame:
    """Per source: facts without a usable class, and their share."""
    return ops.unknown_class_share(_facts(spark, root), _classes(spark, root))


def approx_distinct_frames_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct frames and exact detections per hour and class."""
    return ops.approx_distinct_frames_per_hour(_facts(spark, root), _classes(spark, root))


def latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p95 and p99 model latency per detector version."""
    return ops.latency_percentiles(read_table(spark, root, "detector_runs"))


def find_duplicate_facts(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows that repeat an earlier row but for their id."""
    return qc.find_duplicate_facts(_facts(spark, root))


def dedupe_facts(spark: SparkSession, root: str) -> DataFrame:
    """The facts without repeated rows, keeping the first-loaded copy."""
    return qc.dedupe_facts(_facts(spark, root))


def check_constraints(spark: SparkSession, root: str, violations_path: str | None = None) -> DataFrame:
    """Write every constraint violation of the facts to a table and return it.

    The violations land in ``violations_path`` (by default a new folder below
    the checkpoint root) before anything is loaded, so a loader can refuse or
    quarantine the offending rows.
    """
    violations = qc.check_constraints(
        _facts(spark, root), _classes(spark, root), read_table(spark, root, "source_dim")
    )
    target = violations_path or new_work_dir(spark, "constraint-violations")
    violations.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def detection_heatmap(spark: SparkSession, root: str, cell: int = 64) -> DataFrame:
    """Where in each camera's picture objects of each class appear."""
    return ops.detection_heatmap(_facts(spark, root), _classes(spark, root), cell)


def unusual_hours(spark: SparkSession, root: str, k: float = 3) -> DataFrame:
    """Hours in which a camera saw far more or fewer objects of a class than usual."""
    return ops.unusual_hours(_facts(spark, root), _classes(spark, root), k)


def people_near_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """People and vehicles whose boxes overlap in a camera's picture."""
    return proximity.people_near_vehicles(_facts(spark, root), _classes(spark, root))
