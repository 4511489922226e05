"""Data-quality checks on the fact table.

The gate counts NULL confidences and future timestamps in one scan. Replayed
batches leave exact copies of fact rows apart from their id; copies are found
with one grouping (partial aggregation absorbs a hot group) and matched back
with a null-safe equi-join that adaptive execution may split when skewed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.timefns import micros_to_iso, to_micros, ts_lit
from sightline.schemas import FACT_COLUMNS
from sightline.sources.tables import bounded_broadcast

COPY_COLUMNS = [c for c in FACT_COLUMNS if c != "detection_id"]


class QualityGateError(ValueError):
    """Raised when the facts fail the quality gate; carries the failing count."""

    def __init__(self, check: str, count: int):
        super().__init__(f"data quality check '{check}' failed: {count} rows")
        self.check = check
        self.count = count


def count_null_confidence(facts: DataFrame) -> DataFrame:
    """One row: facts whose confidence is NULL (NaN is not NULL)."""
    return facts.agg(F.count_if(F.col("confidence").isNull()).alias("null_confidence"))


def count_future_events(facts: DataFrame, as_of) -> DataFrame:
    """One row: facts stamped strictly later than ``as_of``."""
    clock = ts_lit(to_micros(as_of))
    return facts.agg(F.count_if(F.col("detected_at") > clock).alias("future_events"))


def quality_report(facts: DataFrame, as_of) -> DataFrame:
    """One row with both gate counts, computed in a single scan, and ``passed``."""
    clock = ts_lit(to_micros(as_of))
    return facts.agg(
        F.count_if(F.col("confidence").isNull()).alias("null_confidence"),
        F.count_if(F.col("detected_at") > clock).alias("future_events"),
    ).withColumn("passed", (F.col("null_confidence") == 0) & (F.col("future_events") == 0))


def enforce_quality_gate(facts: DataFrame, as_of) -> dict:
    """Run the gate; raise :class:`QualityGateError` when it fails.

    NULL confidences are reported first when both checks fail.
    """
    row = quality_report(facts, as_of).first()
    if row["null_confidence"] > 0:
        raise QualityGateError("null_confidence", row["null_confidence"])
    if row["future_events"] > 0:
        raise QualityGateError(f"future_events after {micros_to_iso(to_micros(as_of))}", row["future_events"])
    return row.asDict()


def gate_failures(facts: DataFrame, as_of) -> DataFrame:
    """The facts that the gate counts: without a confidence, or later than ``as_of``."""
    return facts.where(F.col("confidence").isNull() | (F.col("detected_at") > ts_lit(to_micros(as_of))))


def _copy_groups(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*COPY_COLUMNS).agg(
        F.min("detection_id").alias("original_id"), F.count(F.lit(1)).alias("copies")
    )


def find_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Facts repeating an earlier fact in every column but the id.

    NULL equals NULL and NaN equals NaN. The smallest id of a group is the
    original; every other member is listed with it and the group size.
    """
    groups = _copy_groups(facts).filter(F.col("copies") > 1)
    members = facts.alias("f").join(
        groups.alias("g"),
        reduce(
            lambda acc, c: acc & F.col(f"f.{c}").eqNullSafe(F.col(f"g.{c}")),
            COPY_COLUMNS[1:],
            F.col(f"f.{COPY_COLUMNS[0]}").eqNullSafe(F.col(f"g.{COPY_COLUMNS[0]}")),
        ),
        "inner",
    )
    return members.filter(F.col("f.detection_id") != F.col("g.original_id")).select(
        F.col("f.detection_id").alias("detection_id"),
        F.col("g.original_id").alias("original_id"),
        F.col("g.copies").alias("copies"),
    )


def dedupe_facts(facts: DataFrame) -> DataFrame:
    """One fact per group of copies: the one with the smallest id. Idempotent."""
    kept = facts.groupBy(*COPY_COLUMNS).agg(F.min("detection_id").alias("detection_id"))
    return kept.select(*FACT_COLUMNS)


# Rules of the fact table's declared constraints, in the order they are listed.
CONSTRAINT_RULES = [
    "detection_id_unique",
    "frame_id_not_null",
    "frame_id_length",
    "detected_at_not_null",
    "confidence_not_null",
    "class_fk",
    "source_fk",
]


def check_constraints(
    facts: DataFrame, classes: DataFrame, sources: DataFrame, frame_id_max: int = 100
) -> DataFrame:
    """One row per fact and broken constraint: ``(detection_id, rule)``.

    A NULL foreign key is valid; lengths count code points.
    """
    class_ids = bounded_broadcast(classes.select("class_id", F.lit(True).alias("_class_ok")).distinct())
    source_ids = bounded_broadcast(sources.select("source_id", F.lit(True).alias("_source_ok")).distinct())
    checked = (
        facts.select("detection_id", "frame_id", "detected_at", "confidence", "class_id", "source_id")
        .join(class_ids, "class_id", "left")
        .join(source_ids, "source_id", "left")
    )
    row_rules = F.array(
        F.when(F.col("frame_id").isNull(), F.lit("frame_id_not_null")),
        F.when(F.char_length("frame_id") > frame_id_max, F.lit("frame_id_length")),
        F.when(F.col("detected_at").isNull(), F.lit("detected_at_not_null")),
        F.when(F.col("confidence").isNull(), F.lit("confidence_not_null")),
        F.when(F.col("class_id").isNotNull() & F.col("_class_ok").isNull(), F.lit("class_fk")),
        F.when(F.col("source_id").isNotNull() & F.col("_source_ok").isNull(), F.lit("source_fk")),
    )
    per_row = checked.select(
        "detection_id", F.explode(F.filter(row_rules, lambda r: r.isNotNull())).alias("rule")
    )
    repeated_ids = (
        facts.filter(F.col("detection_id").isNotNull())
        .groupBy("detection_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )
    not_unique = facts.select("detection_id").join(repeated_ids, "detection_id", "left_semi")
    return not_unique.select("detection_id", F.lit("detection_id_unique").alias("rule")).unionByName(
        per_row
    )
