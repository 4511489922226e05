"""Summary maintenance jobs: rebuild, refresh, catch up, reconcile, repair.

Jobs that write take ``into``, the warehouse whose summary they replace. With
``into=root`` the next run starts from what this one stored. Without it the new
summary goes to a fresh work folder and the warehouse stays as it is.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import quality as qc
from sightline.operators import summary as ops
from sightline.plans.clock import LOG_CLOCK_SQL, resolve_clock
from sightline.schemas import SUMMARY_PROGRESS
from sightline.session import new_work_dir
from sightline.sources.tables import bounded_broadcast, read_table, store_table

log = logging.getLogger(__name__)

RECONCILE_SUMMARY_SQL = f"""
WITH fresh AS (
  SELECT date_trunc('hour', f.detected_at) AS hour_bucket, c.class_name, count(*) AS fresh_count
  FROM detection_facts f JOIN class_dim c ON c.class_id = f.class_id GROUP BY 1, 2),
stored AS (
  SELECT hour_bucket, class_name, count(*) AS stored_rows, CAST(sum(total_count) AS BIGINT) AS stored_count
  FROM summary_history GROUP BY 1, 2)
SELECT coalesce(s.hour_bucket, f.hour_bucket) AS hour_bucket,
       coalesce(s.class_name, f.class_name) AS class_name,
       coalesce(s.stored_rows, 0) AS stored_rows, s.stored_count, f.fresh_count,
       CASE WHEN f.hour_bucket IS NULL THEN 'extra'
            WHEN s.hour_bucket IS NULL THEN 'missing'
            WHEN s.stored_rows > 1 THEN 'duplicated'
            WHEN s.stored_count IS DISTINCT FROM f.fresh_count THEN 'differs'
            ELSE 'match' END AS status
FROM stored s FULL OUTER JOIN fresh f
  ON s.hour_bucket = f.hour_bucket AND s.class_name = f.class_name
"""

DEDUPE_SUMMARY_ROWS_SQL = """
SELECT summary_id, hour_bucket, class_name, total_count, avg_confidence, computed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_bucket, class_name
                               ORDER BY computed_at DESC NULLS LAST, summary_id DESC) AS rn
  FROM summary_history)
WHERE rn = 1
"""

# The hourly summary with the same exact half-up mean as the reports.
_FRESH_SQL = """
SELECT date_trunc('hour', f.detected_at) AS hour_bucket, c.class_name, count(*) AS total_count,
       CASE WHEN bool_or(isnan(f.confidence)) THEN CAST('NaN' AS DOUBLE)
            WHEN count(CASE WHEN NOT isnan(f.confidence) THEN f.confidence END) = 0 THEN NULL
            ELSE floor((2 * sum(CAST(round(CASE WHEN NOT isnan(f.confidence) THEN f.confidence END * 1e4) AS BIGINT))
                        + count(CASE WHEN NOT isnan(f.confidence) THEN f.confidence END))
                       / (2e0 * count(CASE WHEN NOT isnan(f.confidence) THEN f.confidence END))) / 1e4
       END AS avg_confidence
FROM detection_facts f JOIN class_dim c ON c.class_id = f.class_id
"""

REBUILD_SUMMARY_SQL = f"""
SELECT row_number() OVER (ORDER BY hour_bucket, class_name) AS summary_id, hour_bucket, class_name,
       total_count, avg_confidence, {LOG_CLOCK_SQL} AS computed_at
FROM ({_FRESH_SQL} GROUP BY 1, 2)
"""

SUMMARY_REFRESH_SQL = f"""
WITH b AS (SELECT date_trunc('hour', {LOG_CLOCK_SQL} - INTERVAL 1 HOUR) AS bound)
SELECT summary_id, hour_bucket, class_name, CAST(total_count AS BIGINT) AS total_count,
       avg_confidence, computed_at
FROM summary_history WHERE hour_bucket < (SELECT bound FROM b)
UNION ALL
SELECT (SELECT coalesce(max(summary_id), 0) FROM summary_history)
         + row_number() OVER (ORDER BY hour_bucket, class_name) AS summary_id,
       hour_bucket, class_name, total_count, avg_confidence, {LOG_CLOCK_SQL} AS computed_at
FROM ({_FRESH_SQL} WHERE f.detected_at >= (SELECT bound FROM b) GROUP BY 1, 2)
"""


def _inputs(spark, root):
    return (
        read_table(spark, root, "summary_history"),
        accepted_facts(spark, root, root),
        read_table(spark, root, "class_dim"),
    )


def _quarantined(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return read_table(spark, root, "quarantined_facts")
    except AnalysisException:  # nothing so far
        return None


def accepted_facts(spark: SparkSession, root: str, into: str) -> DataFrame:
    """The facts of the warehouse ``root`` without those that the warehouse ``into`` holds in quarantine."""
    facts, held = read_table(spark, root, "detection_facts"), _quarantined(spark, into)
    return facts if held is None else facts.join(bounded_broadcast(held.select("detection_id")), "detection_id", "left_anti")


def quarantine_facts(spark: SparkSession, root: str, as_of=None, into: str | None = None) -> DataFrame:
    """Move the facts that fail the quality gate to the quarantine table of ``into``, and return that table.

    A fact counts as moved once the quarantine table has it: summary jobs leave such facts out.
    The large fact table is not rewritten, and the move happens in one step.
    """
    into = into or root
    failing = qc.gate_failures(accepted_facts(spark, root, into), resolve_clock(spark, root, as_of))
    held = _quarantined(spark, into)
    return store_table(failing if held is None else held.unionByName(failing), into, "quarantined_facts")


def _refresh(spark: SparkSession, root: str, facts: DataFrame, clock, lookback, align: bool, into: str | None) -> DataFrame:
    """Store the refreshed summary: only its new hours where ``into`` is the warehouse itself."""
    history, classes = read_table(spark, root, "summary_history"), read_table(spark, root, "class_dim")
    if into != root:
        return _store(spark, ops.refreshed_summary(history, facts, classes, clock, lookback, align), into)
    hours = ops.refreshed_hours(history, facts, classes, clock, lookback, align)
    return store_table(hours, root, "summary_history", ops.refresh_boundary(clock, lookback, align))


def _store(spark: SparkSession, summary: DataFrame, into: str | None) -> DataFrame:
    return store_table(summary, into or new_work_dir(spark, "summary"), "summary_history")


def rebuild_summary(spark: SparkSession, root: str, as_of=None, into: str | None = None) -> DataFrame:
    """Recompute the whole summary from all facts and store it."""
    _, facts, classes = _inputs(spark, root)
    clock = resolve_clock(spark, root, as_of)
    return _store(spark, ops.rebuilt_summary(facts, classes, clock), into)


def summary_refresh(
    spark: SparkSession, root: str, as_of=None, lookback="1 hour", align=True, into: str | None = None
) -> DataFrame:
    """Recompute the look-back hours and merge them into the stored summary (no gate)."""
    facts = accepted_facts(spark, root, into or root)
    return _refresh(spark, root, facts, resolve_clock(spark, root, as_of), lookback, align, into)


def catch_up_late_hours(
    spark: SparkSession, root: str, as_of=None, after_id: int | None = None, into: str | None = None
) -> DataFrame:
    """Recompute every hour that gained facts since the last run, however old.

    New facts are those with an id above ``after_id``, by default the highest id that
    the last run stored; before the first run every fact is new. No quality gate.
    """
    history, facts, classes = _inputs(spark, root)
    clock = resolve_clock(spark, root, as_of)
    if after_id is None:
        after_id = _covered_id(spark, root)
    into = into or new_work_dir(spark, "summary")
    highest = facts.agg(F.max("detection_id")).first()[0]
    stored = _store(spark, ops.caught_up_summary(history, facts, classes, clock, after_id), into)
    covered = max((x for x in (highest, after_id) if x is not None), default=None)
    # last, so that a failure before repeats hours rather than skipping them
    store_table(spark.createDataFrame([(covered,)], SUMMARY_PROGRESS), into, "summary_progress")
    return stored


def _covered_id(spark: SparkSession, root: str) -> int | None:
    try:
        return read_table(spark, root, "summary_progress").first()[0]
    except AnalysisException:  # no run so far
        return None


@dataclass
class RefreshResult:
    summary: DataFrame
    row_count: int
    gate: dict


def run_gated_refresh(
    spark: SparkSession, root: str, as_of=None, lookback="1 hour", into: str | None = None
) -> RefreshResult:
    """Gate, then refresh, then count: the scheduled hourly job.

    The gate runs over all facts before anything is written and raises
    :class:`~sightline.operators.quality.QualityGateError` naming the failed
    check and its count; the stored summary is then left as it was.
    """
    facts = accepted_facts(spark, root, into or root)
    clock = resolve_clock(spark, root, as_of)
    gate = qc.enforce_quality_gate(facts, clock)
    written = _refresh(spark, root, facts, clock, lookback, True, into)
    return RefreshResult(written, written.count(), gate)


def gated_summary_refresh(
    spark: SparkSession, root: str, as_of=None, lookback="1 hour", into: str | None = None
) -> DataFrame:
    """The new summary. If facts fail the gate, they go to quarantine and the job runs again on the rest."""
    clock = resolve_clock(spark, root, as_of)
    into = into or new_work_dir(spark, "summary")
    try:
        return run_gated_refresh(spark, root, clock, lookback, into).summary
    except qc.QualityGateError as failure:
        log.warning("%s; moving the failing facts to quarantine in %s", failure, into)
    quarantine_facts(spark, root, clock, into)
    return run_gated_refresh(spark, root, clock, lookback, into).summary


def reconcile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stored summary against a fresh computation, labelled per hour and class."""
    history, facts, classes = _inputs(spark, root)
    return ops.reconcile(history, facts, classes)


def dedupe_summary_rows(spark: SparkSession, root: str) -> DataFrame:
    """The stored summary with only the latest row per hour and class."""
    return ops.dedupe_summary_rows(read_table(spark, root, "summary_history"))
