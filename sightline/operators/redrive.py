"""Sending frames that the detector never finished back for detection."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators import frames
from sightline.schemas import FRAME_MESSAGES, POSITION
from sightline.sources.tables import bounded_broadcast

REDRIVEN = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in FRAME_MESSAGES)}, attempts long, last_error string"


def unfinished_frames(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Accepted log records without a successful run, with ``attempts`` and ``last_error``.

    Which records are unfinished follows from the key columns alone; only their messages are
    parsed. ``attempts`` is 0 and ``last_error`` NULL for a record that never ran.
    """
    outcome = runs.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(F.col("error").isNull()).alias("finished"),
        F.max_by("error", F.struct("ran_at", "run_id")).alias("last_error"),
    )
    open_positions = (
        messages.select(*POSITION)
        .distinct()
        .join(outcome, POSITION, "left")
        .where("finished IS NULL OR NOT finished")
        .select(*POSITION, F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_error")
    )
    records = frames.distinct_records(messages.join(bounded_broadcast(open_positions.select(*POSITION)), POSITION, "left_semi"))
    accepted = frames.classify_messages(records).where("reason IS NULL").select(*FRAME_MESSAGES.names)
    return accepted.join(open_positions, POSITION)


def redrive(messages: DataFrame, runs: DataFrame, target: str) -> DataFrame:
    """Publish every unfinished record of the log to the folder ``target``; returns those records as stored there.

    The folder holds log records, so the detection stream can read it as a source. It is also
    the record of what was sent: a repeated or resumed call sends nothing twice. A record is
    sent again only after another run of it has failed.
    """
    spark = messages.sparkSession
    sent_key = [*POSITION, "attempts"]
    unfinished = unfinished_frames(messages, runs)
    try:
        spark.read.parquet(target)
        new = unfinished.join(spark.read.schema(REDRIVEN).parquet(target).select(*sent_key), sent_key, "left_anti")
    except AnalysisException:  # nothing sent yet
        new = unfinished
    new.write.mode("append").parquet(target)
    state = runs.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("runs"), F.bool_or(F.col("error").isNull()).alias("finished"))
    sent = spark.read.schema(REDRIVEN).parquet(target).join(state, POSITION, "left")
    return sent.where("attempts = coalesce(runs, 0) AND NOT coalesce(finished, false)").drop("runs", "finished")
