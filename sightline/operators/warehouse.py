"""Star-schema loading: dimension lookups and registration, keys, fact appends.

Dimensions are small and broadcast after a size check. New dimension rows
get ids above the current maximum from :func:`assign_ids`, ordered by name,
so a rerun with the same input assigns the same ids and adds nothing twice.
Facts are appended per micro-batch into Parquet partitions named by event
date, ingest and batch; replaying a batch overwrites exactly its own
partitions instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.timefns import to_micros, ts_lit
from sightline.operators.keys import assign_ids, next_id
from sightline.sources.tables import bounded_broadcast

NAME_MAX_CHARS = 100

# Default seed classes of the warehouse: (class_name, category), in insert order.
DEFAULT_CLASS_SEEDS = [
    ("person", "human"),
    ("car", "vehicle"),
    ("truck", "vehicle"),
    ("bicycle", "vehicle"),
    ("motorcycle", "vehicle"),
    ("bus", "vehicle"),
    ("dog", "animal"),
    ("cat", "animal"),
    ("chair", "furniture"),
    ("laptop", "electronics"),
]


class AmbiguousDimensionError(ValueError):
    """A dimension name that should identify one row identifies several."""


def check_unique_names(dim: DataFrame, column: str, sample: int = 5) -> None:
    """Raise when any ``column`` value occurs in more than one row."""
    repeated = (
        dim.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").limit(sample).collect()
    )
    if repeated:
        names = ", ".join(repr(r[column]) for r in repeated)
        raise AmbiguousDimensionError(f"{column} is not unique: {names}")


def lookup_source_key(frames: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``source_id`` of the source whose name equals ``stream`` exactly.

    Fails before joining when a name occurs twice, since a plain left join
    would silently repeat every frame of that stream. No match or a NULL
    stream gives NULL and the frame is kept.
    """
    check_unique_names(sources, "stream_name")
    keys = bounded_broadcast(sources.select(F.col("stream_name").alias("stream"), "source_id"))
    return frames.join(keys, "stream", "left")


def source_activity(frames: DataFrame, sources: DataFrame) -> DataFrame:
    """Per stream name as sent: frames, distinct frames, first and last time, registered."""
    registered = bounded_broadcast(
        sources.select(F.col("stream_name").alias("stream")).distinct().withColumn("_known", F.lit(True))
    )
    activity = frames.groupBy("stream").agg(
        F.count(F.lit(1)).alias("frames"),
        F.countDistinct("frame_id").alias("distinct_frames"),
        F.min("detected_at").alias("first_at"),
        F.max("detected_at").alias("last_at"),
    )
    return activity.join(registered, "stream", "left").select(
        "stream",
        "frames",
        "distinct_frames",
        "first_at",
        "last_at",
        F.coalesce(F.col("_known"), F.lit(False)).alias("registered"),
    )


def _new_names(candidates: DataFrame, existing: DataFrame, column: str) -> DataFrame:
    fits = F.col(column).isNotNull() & (F.char_length(column) <= NAME_MAX_CHARS)
    return (
        candidates.select(column)
        .filter(fits)
        .distinct()
        .join(existing.select(column), column, "left_anti")
    )


def register_new_sources(sources: DataFrame, frames: DataFrame, as_of) -> DataFrame:
    """The source dimension plus every stream name of ``frames`` it lacks.

    New names (exact text, at most 100 code points) get ids above the current
    maximum, in name order, and ``created_at = as_of``.
    """
    seen = frames.select(F.col("stream").alias("stream_name"))
    new = _new_names(seen, sources, "stream_name")
    added = assign_ids(new, [F.col("stream_name")], next_id(sources, "source_id"), "source_id")
    return sources.select("source_id", "stream_name", "created_at").unionByName(
        added.select(
            F.col("source_id").cast("int"),
            "stream_name",
            ts_lit(to_micros(as_of)).alias("created_at"),
        )
    )


def register_new_classes(classes: DataFrame, labels: DataFrame) -> DataFrame:
    """The class dimension plus every model label name it lacks, with NULL category."""
    new = _new_names(labels.select("class_name"), classes, "class_name")
    added = assign_ids(new, [F.col("class_name")], next_id(classes, "class_id"), "class_id")
    return classes.select("class_id", "class_name", "category").unionByName(
        added.select(
            F.col("class_id").cast("int"), "class_name", F.lit(None).cast("string").alias("category")
        )
    )


def seed_dimension(classes: DataFrame, seeds) -> DataFrame:
    """Insert seed ``(class_name, category)`` rows whose name is not present yet.

    Names compare exactly; among seeds sharing a name the first counts.
    Existing rows keep id and category; new names get ids above the maximum
    in seed order. Running it again with the same seeds adds nothing.
    """
    spark = classes.sparkSession
    if not isinstance(seeds, DataFrame):
        seeds = spark.createDataFrame(
            [(i, name, category) for i, (name, category) in enumerate(seeds)],
            "seed_order long, class_name string, category string",
        )
    first = seeds.groupBy("class_name").agg(
        F.min_by(F.struct("seed_order", "category"), "seed_order").alias("_seed")
    )
    new = first.join(classes.select("class_name"), "class_name", "left_anti").select(
        "class_name", "_seed.seed_order", "_seed.category"
    )
    added = assign_ids(new, [F.col("seed_order")], next_id(classes, "class_id"), "class_id")
    return classes.select("class_id", "class_name", "category").unionByName(
        added.select(F.col("class_id").cast("int"), "class_name", "category")
    )


def build_time_dimension(facts: DataFrame) -> DataFrame:
    """One row per distinct fact timestamp with its UTC calendar parts."""
    stamps = facts.select(F.col("detected_at").alias("full_ts")).filter("full_ts IS NOT NULL").distinct()
    keyed = assign_ids(stamps, [F.col("full_ts")], 0, "time_id")
    return keyed.select(
        F.col("time_id").cast("int"),
        "full_ts",
        F.hour("full_ts").alias("hour"),
        F.dayofmonth("full_ts").alias("day"),
        F.month("full_ts").alias("month"),
        F.year("full_ts").alias("year"),
        F.date_format("full_ts", "EEEE").alias("day_of_week"),
    )


def assign_detection_ids(facts: DataFrame, start: int = 0) -> DataFrame:
    """Dense new ids in event order (time, frame, old id), starting after ``start``."""
    keys = facts.select("detection_id", "detected_at", "frame_id")
    order = [F.col("detected_at").asc_nulls_first(), F.col("frame_id").asc_nulls_first(), F.col("detection_id")]
    return assign_ids(keys, order, start, "new_id").select("detection_id", "new_id")


def append_detections(batch: DataFrame, table_path: str, ingest_id: str, batch_id: int) -> None:
    """Append one batch of facts; replaying the batch replaces its earlier rows.

    Facts are stored partitioned by ``event_date``, ``ingest_id`` and
    ``batch_id`` and written with dynamic partition overwrite, so only the
    partitions of this batch are replaced. A batch without rows leaves the
    table unchanged.
    """
    base = batch.drop("event_date", "ingest_id", "batch_id")
    rows = base.select(
        *base.columns,
        F.to_date("detected_at").alias("event_date"),
        F.lit(ingest_id).alias("ingest_id"),
        F.lit(int(batch_id)).cast("long").alias("batch_id"),
    )
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date", "ingest_id", "batch_id")
        .parquet(table_path)
    )


def with_audit_time(df: DataFrame, column: str, as_of) -> DataFrame:
    """Set an audit column (``created_at``, ``computed_at``) to the job's clock."""
    return df.withColumn(column, ts_lit(to_micros(as_of)))
