"""Image-folder jobs: list, normalise, wrap as messages, publish to a topic or folder."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.timefns import to_micros
from sightline.operators import images as ops
from sightline.plans.clock import resolve_clock
from sightline.session import new_work_dir
from sightline.sources.messages import read_frame_messages_text, write_frame_messages as write_messages
from sightline.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_STREAM = "images"


def _listing(spark, root):
    return read_table(spark, root, "image_files")


def busiest_folder(listing: DataFrame) -> str:
    """The folder holding the most files of a listing (ties: first by name)."""
    parent = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    row = (
        listing.groupBy(parent.alias("folder"))
        .agg(F.count(F.lit(1)).alias("files"))
        .orderBy(F.desc("files"), "folder")
        .first()
    )
    if row is None:
        raise ValueError("the image listing is empty")
    return row["folder"]


def scan_images(spark: SparkSession, root: str, folder: str | None = None, glob: str = "*.png") -> DataFrame:
    """Files directly inside ``folder`` (default: the busiest folder) matching ``glob``."""
    listing = _listing(spark, root)
    return ops.scan_images(listing, folder or busiest_folder(listing), glob).select(
        "path", "filename", "length", "modification_time"
    )


def normalize_images(spark: SparkSession, root: str, failures_path: str | None = None) -> DataFrame:
    """640x640 JPEG re-encodings of every decodable file; failures go to a new folder below ``failures_path``."""
    normalized, failed = ops.normalize_images(_listing(spark, root))
    target = new_work_dir(spark, "undecodable-images", failures_path)
    failed.write.parquet(target)
    count = spark.read.parquet(target).count()
    if count:
        log.warning("%d image files could not be decoded; listed in %s", count, target)
    return normalized


def encode_frames(spark: SparkSession, root: str, stream: str = DEFAULT_STREAM, as_of=None) -> DataFrame:
    """Every file of the listing as a JSON frame message, with its fields read back."""
    clock = resolve_clock(spark, root, as_of)
    messages = ops.encode_frames(_listing(spark, root), stream, clock)
    return ops.read_message_fields(messages)


def write_frame_messages(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish every stored message text to a folder as JSON lines, and read them back."""
    folder = target or new_work_dir(spark, "published-messages")
    write_messages(read_table(spark, root, "frame_messages"), folder, kind="text")
    return read_frame_messages_text(spark, folder)


def publish_image_folder(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    glob: str = "*.png",
    stream: str = DEFAULT_STREAM,
    target: str | None = None,
    as_of=None,
) -> DataFrame:
    """List a folder, normalise each image to 640x640, publish one message per image.

    Files that do not decode are logged and skipped. Returns the written
    messages read back, with the source path and the decoded payload size.
    """
    listing = _listing(spark, root)
    files = ops.scan_images(listing, folder or busiest_folder(listing), glob)
    normalized, failed = ops.normalize_images(files)
    skipped = failed.count()
    if skipped:
        log.warning("skipped %d files that could not be decoded", skipped)
    clock = to_micros(as_of) if as_of is not None else to_micros(dt.datetime.now(dt.timezone.utc))
    messages = ops.encode_frames(normalized, stream, clock)
    out = target or new_work_dir(spark, "published-frames")
    write_messages(messages, out, kind="text")
    sent = ops.read_message_fields(read_frame_messages_text(spark, out))
    origin = files.select("path", ops.new_frame_id(stream, clock).alias("frame_id"))
    size = ops.payload_size(F.col("image_b64"))
    return sent.join(origin, "frame_id").select(
        "path", "filename", "stream", "frame_id", "timestamp", size["width"].alias("width"), size["height"].alias("height")
    )


def publish_folder(
    spark: SparkSession,
    folder: str,
    target: str,
    glob: str = "*.jpg",
    stream: str = DEFAULT_STREAM,
    kind: str = "text",
    kafka_options: dict | None = None,
    as_of=None,
) -> int:
    """Publish every image file directly inside a real folder as one frame message.

    Files are decoded by Spark's image source, so JPEG needs no Python codec;
    files that do not decode are logged and skipped. ``kind`` is ``text``
    (a JSON-lines folder) or ``kafka`` (``target`` is the topic). Returns the
    number of messages written.
    """
    decoded, failed = ops.read_image_folder(spark, folder, glob)
    skipped = failed.count()
    if skipped:
        log.warning("skipped %d files of %s that could not be decoded", skipped, folder)
    clock = to_micros(as_of) if as_of is not None else to_micros(dt.datetime.now(dt.timezone.utc))
    messages = ops.encode_frames(ops.normalize_pixels(decoded), stream, clock)
    written = messages.persist()
    try:
        write_messages(written, target, kind=kind, kafka_options=kafka_options)
        return written.count()
    finally:
        written.unpersist()
