"""Image folders to frame messages: list, normalise, wrap, publish.

A folder listing has ``path, modification_time, length, content`` per file,
as Spark's ``binaryFile`` source gives it. Normalising decodes each image in
Arrow batches, stretches it to 640x640 and re-encodes it; the
JSON message is then built with column expressions only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType

from sightline.functions import imagecodec
from sightline.functions.timefns import to_micros

FRAME_SIZE = (640, 640)
JPEG_QUALITY = 85


def glob_to_regex(glob: str) -> str:
    """A case-sensitive Java regex for a file-name glob (``*``, ``?``, ``[...]``)."""
    out, i = [], 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            end = glob.find("]", i + 1)
            if end == -1:
                out.append(re.escape(ch))
            else:
                body = glob[i + 1 : end].replace("\\", "\\\\")
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append(f"[{body}]")
                i = end
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + "$"


def base_name(path: Column) -> Column:
    """The file name after the last ``/`` of a path."""
    return F.substring_index(path, "/", -1)


def list_image_folder(spark: SparkSession, folder: str, glob: str = "*.png") -> DataFrame:
    """The files directly inside ``folder`` whose names match ``glob``, with content."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "false")
        .load(folder)
    )
    return files.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def scan_images(listing: DataFrame, folder: str, glob: str = "*.png") -> DataFrame:
    """Files of a listing directly inside ``folder`` whose base name matches ``glob``.

    Subfolders are not included; matching is case-sensitive. Empty or
    undecodable files are listed too.
    """
    parent = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    name = base_name(F.col("path"))
    return listing.filter((parent == folder.rstrip("/")) & name.rlike(glob_to_regex(glob))).select(
        "path", name.alias("filename"), "length", "modification_time", *(
            ["content"] if "content" in listing.columns else []
        )
    )


def _decoded(data: bytes | None) -> tuple[int, int, bytes]:
    if data is None:
        raise imagecodec.ImageDecodeError("no content")
    return imagecodec.decode_rgb(bytes(data))


def _normalized(batches: Iterator[pd.DataFrame], images: int = 100) -> Iterator[pd.DataFrame]:
    """Every image that decodes as RGB, stretched to 640x640 and re-encoded, few at a time."""
    width, height = FRAME_SIZE
    for batch in batches:
        for at in range(0, len(batch), images):
            rows = []
            for path, data in batch[["path", "content"]].iloc[at : at + images].itertuples(index=False):
                try:
                    resized = imagecodec.resize_nearest(*_decoded(data), width, height)
                except imagecodec.ImageDecodeError:
                    continue
                rows.append((path, width, height, 3, imagecodec.encode_jpeg(width, height, resized, JPEG_QUALITY)))
            yield pd.DataFrame(rows, columns=["path", "width", "height", "channels", "content"])


def _undecodable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, data in batch[["path", "content"]].itertuples(index=False):
            try:
                _decoded(data)
            except imagecodec.ImageDecodeError as exc:
                rows.append((path, f"cannot decode image: {exc}"))
        yield pd.DataFrame(rows, columns=["path", "error"])


def normalize_images(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(normalized, failed)``: 640x640 JPEG re-encodings, and files that do not decode.

    Only the first of them encodes images, which takes most of the time.
    """
    files = files.select("path", "content")
    # an image takes far longer to encode than to send, and small files make few input splits
    tasks = 4 * files.sparkSession.sparkContext.defaultParallelism
    spread = files.repartition(tasks) if files.rdd.getNumPartitions() < tasks else files
    normalized = spread.mapInPandas(_normalized, "path string, width int, height int, channels int, content binary")
    return normalized, files.mapInPandas(_undecodable, "path string, error string")


def name_based_uuid(*parts: Column) -> Column:
    """A UUID text derived from the given values (SHA-256, version 5 layout).

    Unlike a random UUID it is the same when a task is retried or a job is
    replayed, so a re-published frame keeps its id.
    """
    digest = F.sha2(F.concat_ws("\u0001", *parts), 256)
    variant = F.lower(F.hex((F.conv(F.substring(digest, 17, 1), 16, 10).cast("int") % 4) + 8))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )


def new_frame_id(stream: str, as_of) -> Column:
    """The id of the frame message that is made at ``as_of`` from the image at ``path``."""
    return name_based_uuid(F.col("path"), F.lit(stream), F.lit(str(to_micros(as_of))))


def encode_frames(images: DataFrame, stream: str, as_of, content_column: str = "content") -> DataFrame:
    """Wrap each image into the JSON frame message, keyed by the file's path.

    Keys, in order: ``frame_id`` (a UUID derived from path, stream and clock),
    ``filename`` (base name of the path), ``timestamp`` (``as_of`` in epoch
    seconds), ``stream`` and ``image_b64`` (standard base64 with padding and
    no line breaks).
    """
    seconds = to_micros(as_of) / 1_000_000
    fields = F.struct(
        new_frame_id(stream, as_of).alias("frame_id"),
        base_name(F.col("path")).alias("filename"),
        F.lit(seconds).cast("double").alias("timestamp"),
        F.lit(stream).alias("stream"),
        F.translate(F.base64(F.col(content_column)), "\r\n", "").alias("image_b64"),
    )
    return images.select("path", F.to_json(fields).alias("value"))


MESSAGE_FIELDS = "frame_id string, filename string, timestamp double, stream string, image_b64 string"


def read_message_fields(messages: DataFrame) -> DataFrame:
    """The five message fields read back from ``value``."""
    return messages.withColumn("_m", F.from_json("value", MESSAGE_FIELDS)).select(
        *[c for c in messages.columns], "_m.*"
    )


def payload_size(image_b64: Column) -> Column:
    """Width and height of a base64 image, decoded on the executors."""
    from sightline.operators.frames import image_size

    return image_size(F.try_to_binary(F.translate(image_b64, "\r\n", ""), F.lit("base64")))


DECODED = StructType(
    [
        StructField("width", IntegerType()),
        StructField("height", IntegerType()),
        StructField("data", BinaryType()),
    ]
)


@F.pandas_udf(BinaryType())
def _bgr_to_rgb(data: pd.Series, channels: pd.Series, mode: pd.Series) -> pd.Series:
    """RGB bytes from the image source's row-major BGR, BGRA or grey pixels."""
    import numpy as np

    out = []
    for pixels, n, kind in zip(data, channels, mode):
        if pixels is None or n is None or n < 1:
            out.append(None)
            continue
        arr = np.frombuffer(bytes(pixels), dtype=np.uint8).reshape(-1, int(n))
        if n == 1:
            rgb = np.repeat(arr, 3, axis=1)
        else:
            rgb = arr[:, [2, 1, 0]]
        out.append(np.ascontiguousarray(rgb).tobytes())
    return pd.Series(out)


def read_image_folder(spark: SparkSession, folder: str, glob: str = "*.jpg") -> tuple[DataFrame, DataFrame]:
    """``(decoded, failed)`` images directly inside ``folder`` whose names match ``glob``.

    Decoding uses Spark's ``image`` source (the JVM's JPEG and PNG readers),
    so no Python codec is needed. Its BGR pixels are turned into RGB.
    ``decoded`` has ``path, width, height, channels, data``; ``failed`` lists
    files the source could not decode.
    """
    images = (
        spark.read.format("image")
        .option("dropInvalid", False)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select(F.col("image.*"))
    )
    ok = F.col("width") > 0
    decoded = images.filter(ok).select(
        F.col("origin").alias("path"),
        F.col("width").cast("int").alias("width"),
        F.col("height").cast("int").alias("height"),
        F.lit(3).alias("channels"),
        _bgr_to_rgb("data", "nChannels", "mode").alias("data"),
    )
    failed = images.filter(~ok).select(F.col("origin").alias("path"), F.lit("cannot decode image").alias("error"))
    return decoded, failed


@F.pandas_udf(BinaryType())
def _resize_and_encode(width: pd.Series, height: pd.Series, data: pd.Series) -> pd.Series:
    """Stretch RGB pixels to the frame size and re-encode them."""
    out_w, out_h = FRAME_SIZE
    return pd.Series(
        [
            imagecodec.encode_jpeg(
                out_w, out_h, imagecodec.resize_nearest(int(w), int(h), bytes(d), out_w, out_h), JPEG_QUALITY
            )
            for w, h, d in zip(width, height, data)
        ]
    )


def normalize_pixels(decoded: DataFrame) -> DataFrame:
    """Decoded RGB images stretched to 640x640 and re-encoded: ``path, width, height, channels, content``."""
    width, height = FRAME_SIZE
    return decoded.select(
        "path",
        F.lit(width).alias("width"),
        F.lit(height).alias("height"),
        F.lit(3).alias("channels"),
        _resize_and_encode("width", "height", "data").alias("content"),
    )
