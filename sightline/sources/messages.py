"""Frame-message sources and sinks: a Kafka topic, or a folder of files.

Both give the same record columns (``topic, record_partition,
record_offset, record_ts, record_key, value``), so every downstream operator
is the same for a topic, a folder of log exports, or a JSON-lines folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.schemas import FRAME_MESSAGES

# Producer-side request limit for one frame message, in bytes.
MAX_REQUEST_BYTES = 10_485_760


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("topic"),
        F.col("partition").alias("record_partition"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("key").alias("record_key"),
        F.col("value").cast("string").alias("value"),
    )


def read_frame_stream(
    spark: SparkSession,
    source: str,
    kind: str = "parquet",
    starting_offsets: str = "earliest",
    max_per_trigger: int | None = None,
    file_pattern: str | None = None,
    kafka_options: dict | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Subscribe to frame messages as a streaming DataFrame of log records.

    ``kind='kafka'``: ``source`` is the topic; ``kafka_options`` must hold
    ``kafka.bootstrap.servers``. ``max_per_trigger`` bounds a micro-batch
    (``maxOffsetsPerTrigger``) so its size, not the backlog, sets memory use.

    ``kind='parquet'``: ``source`` is a folder of exported log records with
    the frame-message schema; ``file_pattern`` selects files by name and
    ``max_per_trigger`` bounds files per micro-batch; without it, ``max_bytes`` bounds
    their size together (one file is always taken).
    """
    if kind == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("subscribe", source)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", "true")
        )
        for key, value in (kafka_options or {}).items():
            reader = reader.option(key, value)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return _from_kafka(reader.load())
    reader = spark.readStream.schema(FRAME_MESSAGES)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    elif max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(source).select(*FRAME_MESSAGES.fieldNames())


def write_frame_messages(
    messages: DataFrame, target: str, kind: str = "text", kafka_options: dict | None = None
) -> None:
    """Publish message texts without a record key: to a topic or as JSON lines.

    ``kind='kafka'`` sends every value to topic ``target`` with the
    producer's request limit; the write job ends only after the producer has
    flushed. ``kind='text'`` writes one UTF-8 line per message to folder
    ``target``. Messages are written as they are, bad texts included.
    """
    values = messages.select(F.col("value").cast("string").alias("value"))
    if kind == "kafka":
        writer = (
            values.write.format("kafka")
            .option("topic", target)
            .option("kafka.max.request.size", MAX_REQUEST_BYTES)
        )
        for key, value in (kafka_options or {}).items():
            writer = writer.option(key, value)
        writer.save()
        return
    # One message per LF-terminated line. Compact JSON never holds a raw line
    # break; a text that does would come back as several lines, so use a
    # topic for such producers.
    values.write.mode("append").option("lineSep", "\n").text(target)


def read_frame_messages_text(spark: SparkSession, folder: str) -> DataFrame:
    """Messages written by :func:`write_frame_messages` to a folder, one row per line."""
    return spark.read.option("lineSep", "\n").text(folder)
