"""Giving stored facts the class and source ids that the warehouse lacked when they were written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import detections as det
from sightline.operators.warehouse import lookup_source_key
from sightline.schemas import POSITION, STREAM_FACT_COLUMNS
from sightline.session import checkpoint_root, configure
from sightline.sources.tables import bounded_broadcast
from sightline.streaming.detection import DetectionJob, read_optional

BATCH = ["ingest_id", "batch_id"]
PARTITIONS = [*BATCH, "event_date"]


def _found_ids(job: DetectionJob, accepted: DataFrame, positions: DataFrame) -> DataFrame:
    """Per box of the records at ``positions``: the ids that the dimensions of ``job`` give now."""
    lacking = accepted.join(bounded_broadcast(positions), POSITION, "left_semi")
    boxes = job.detector.detect(lacking).select(*POSITION, "stream", F.inline(det.indexed_boxes(F.col("boxes"))))
    keyed = det.lookup_class_key(det.label_boxes(boxes, job.labels), job.classes)
    return lookup_source_key(keyed, job.sources).select(
        *POSITION,
        F.col("cand_idx").cast("int").alias("det_idx"),
        F.col("class_id").alias("new_class_id"),
        F.col("source_id").alias("new_source_id"),
    )


def repair_unknown_keys(spark: SparkSession, job: DetectionJob, accepted: DataFrame) -> int:
    """Fill NULL class and source ids of the facts stored by ``job``; returns the number of facts changed.

    A fact's label comes from its detector run and its stream name from its frame among the
    ``accepted`` ones, as when it was first stored. Ids that are still unknown stay NULL; nothing else in a fact changes. Only
    the partitions that hold a changed fact are written again, all of them by one job, so a
    second call writes nothing. The hourly counts of the batches concerned are renewed as well.
    """
    configure(spark)
    checkpoint_root(spark)
    facts = read_optional(spark, job.layout.facts, "")
    if not facts.columns:  # no batch has stored a fact yet
        return 0
    lacking = facts.where("class_id IS NULL OR source_id IS NULL")
    ids = _found_ids(job, accepted, lacking.select(*POSITION).distinct())
    key = [*POSITION, "det_idx"]
    changed = (
        lacking.join(ids, key)
        .where("(class_id IS NULL AND new_class_id IS NOT NULL) OR (source_id IS NULL AND new_source_id IS NOT NULL)")
        .select(*key, *PARTITIONS, "new_class_id", "new_source_id")
        .checkpoint()
    )
    n = changed.count()
    if not n:
        return 0
    touched = bounded_broadcast(changed.select(*PARTITIONS).distinct())
    repaired = (
        facts.join(touched, PARTITIONS, "left_semi")
        .join(changed.drop(*PARTITIONS), key, "left")
        .withColumns({c: F.coalesce(c, f"new_{c}") for c in ("class_id", "source_id")})
        .select(*STREAM_FACT_COLUMNS, *PARTITIONS)
        .checkpoint()  # written elsewhere first: its partitions are about to be replaced
    )
    _replace(repaired, job.layout.facts, PARTITIONS)
    names = job.classes.groupBy("class_id").agg(F.min("class_name").alias("class_name"))
    batches = spark.read.parquet(job.layout.facts).join(touched.select(*BATCH).distinct(), BATCH, "left_semi")
    named = batches.join(bounded_broadcast(names), "class_id", "left")
    _replace(job.hourly_parts(named, *BATCH), job.layout.hourly_parts, BATCH)
    return n


def _replace(rows: DataFrame, path: str, by: list[str]) -> None:
    """Write ``rows`` over the partitions that they belong to; other partitions stay."""
    writer = rows.repartition(*by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*by).parquet(path)
