"""Image codec, folder scans and message building."""

from __future__ import annotations

import base64
import json
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sightline.functions import imagecodec, jpeg
from sightline.operators import images as ops
from sightline.operators.inference import BrightRegionDetector, detect_objects
from sightline.plans import images as jobs
from tests.conftest import data_root


def _rgb(height, width, seed):
    return np.random.default_rng(seed).integers(0, 256, (height, width, 3), dtype=np.uint8)


def _png_with_filter(pixels: np.ndarray, kind: int) -> bytes:
    """A PNG whose rows all use one filter type, written here independently."""
    height, width, _ = pixels.shape
    raw = pixels.reshape(height, width * 3).astype(np.int32)
    rows = []
    prior = np.zeros(width * 3, dtype=np.int32)
    for y in range(height):
        line = raw[y]
        left = np.concatenate([[0, 0, 0], line[:-3]])
        upper_left = np.concatenate([[0, 0, 0], prior[:-3]])
        if kind == 0:
            pred = np.zeros_like(line)
        elif kind == 1:
            pred = left
        elif kind == 2:
            pred = prior
        elif kind == 3:
            pred = (left + prior) // 2
        else:
            p = left + prior - upper_left
            pa, pb, pc = abs(p - left), abs(p - prior), abs(p - upper_left)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prior, upper_left))
        rows.append(bytes([kind]) + ((line - pred) % 256).astype(np.uint8).tobytes())
        prior = line
    import struct

    def chunk(tag, body):
        return struct.pack(">I", len(body)) + tag + body + struct.pack(">I", zlib.crc32(tag + body))

    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(b"".join(rows))) + chunk(b"IEND", b"")


@pytest.mark.parametrize("kind", [0, 1, 2, 3, 4])
def test_png_filters_decode_exactly(kind):
    pixels = _rgb(7, 9, kind)
    width, height, rgb = imagecodec.decode_rgb(_png_with_filter(pixels, kind))
    assert (width, height) == (9, 7)
    assert np.array_equal(np.frombuffer(rgb, dtype=np.uint8).reshape(7, 9, 3), pixels)


def test_png_round_trip_and_bad_payloads():
    pixels = _rgb(5, 4, 1)
    data = imagecodec.encode_png(4, 5, pixels.tobytes())
    assert imagecodec.decode_rgb(data) == (4, 5, pixels.tobytes())
    # made-up broken payloads: empty, cut short, plain text, a bare JPEG marker
    for bad in [b"", data[:30], data[:-20], b"not an image", b"\xff\xd8\xff" + b"\x00" * 10]:
        with pytest.raises(imagecodec.ImageDecodeError):
            imagecodec.decode_rgb(bad)


@pytest.mark.parametrize(("height", "width"), [(1, 1), (8, 8), (37, 50)])
def test_jpeg_round_trip(height, width):
    y, x = np.mgrid[:height, :width]
    pixels = np.stack([4 * x, 5 * y, 3 * x + y], axis=2).astype(np.uint8)
    data = jpeg.encode(width, height, pixels.tobytes(), 85)
    assert jpeg.decode(data, pixels=False) == (width, height, b"")
    decoded = jpeg.decode(data)
    assert decoded[:2] == (width, height)
    assert np.abs(np.frombuffer(decoded[2], dtype=np.uint8).reshape(pixels.shape).astype(int) - pixels).max() < 12
    for cut in range(2, len(data) - 2, 7):
        with pytest.raises(jpeg.JpegError):
            jpeg.decode(data[:cut])


def test_jpeg_matches_the_jvm_reader(spark, scratch_dir):
    """Camera pictures (colour at half resolution) and own ones, against Spark's image source."""
    feed = spark.read.parquet(f"{data_root('sf0.01')}/camera_feed.parquet").selectExpr("get_json_object(value, '$.image_b64') AS b")
    payloads = [base64.b64decode(r.b) for r in feed.where("length(b) % 4 = 0 AND b LIKE '%2Q=='").limit(20).collect()]
    payloads.append(jpeg.encode(33, 20, _rgb(20, 33, 2).tobytes(), 85))
    for i, data in enumerate(payloads):
        with open(os.path.join(scratch_dir, f"{i}.jpg"), "wb") as out:
            out.write(data)
    decoded, failed = ops.read_image_folder(spark, scratch_dir, "*.jpg")
    assert failed.count() == 0
    for row in decoded.collect():
        width, height, rgb = jpeg.decode(payloads[int(row.path.rsplit("/", 1)[-1][:-4])])
        assert (width, height) == (row.width, row.height)
        apart = np.frombuffer(rgb, dtype=np.uint8).astype(int) - np.frombuffer(row.data, dtype=np.uint8)
        assert np.abs(apart).mean() < 3


def test_normalised_images_are_jpeg_of_the_frame_size(spark):
    normalized = jobs.normalize_images(spark, data_root("sf0.001")).collect()
    assert normalized
    for row in normalized[:3]:
        assert bytes(row.content[:3]) == imagecodec.JPEG_SIGNATURE
        assert imagecodec.probe_size(bytes(row.content)) == (640, 640) == (row.width, row.height)


def test_resize_keeps_one_colour():
    one = bytes([10, 200, 30]) * (3 * 2)
    out = imagecodec.resize_nearest(3, 2, one, 640, 640)
    assert out == bytes([10, 200, 30]) * (640 * 640)


def test_glob_matching():
    import re

    regex = re.compile(ops.glob_to_regex("*.png"))
    assert regex.match("a.png") and not regex.match("a.PNG") and not regex.match("a.png.txt")
    assert re.match(ops.glob_to_regex("img_?[0-9].png"), "img_a7.png")


def test_scan_skips_subfolders_and_other_names(spark):
    # made-up listing rows for the test
    rows = [
        ("file:/srv/f/cam/a.png", 1), ("file:/srv/f/cam/b.PNG", 1), ("file:/srv/f/cam/c.txt", 1),
        ("file:/srv/f/cam/thumbs/d.png", 1), ("file:/srv/f/cam2/e.png", 1),
    ]
    listing = spark.createDataFrame(rows, "path string, length long").withColumn(
        "modification_time", F.current_timestamp()
    )
    got = {r.filename for r in ops.scan_images(listing, "file:/srv/f/cam/", "*.png").collect()}
    assert got == {"a.png"}


def test_encoded_messages_read_back(spark):
    root = data_root("sf0.01")
    got = jobs.encode_frames(spark, root, stream="dock", as_of="2025-03-31 00:00:00")
    listing = {r.path: bytes(r.content) for r in spark.read.parquet(f"{root}/image_files.parquet").collect()}
    rows = got.collect()
    assert len(rows) == len(listing) == len({r.frame_id for r in rows})
    for r in rows:
        message = json.loads(r.value)
        assert list(message) == ["frame_id", "filename", "timestamp", "stream", "image_b64"]
        assert base64.b64decode(message["image_b64"], validate=True) == listing[r.path]
        assert message["timestamp"] == 1743379200.0 and message["stream"] == "dock"
        assert message["filename"] == r.path.rsplit("/", 1)[-1]


def test_normalize_reports_bad_files(spark):
    good = imagecodec.encode_png(2, 2, bytes([255, 0, 0]) * 4)
    # made-up files for the test: one image, then empty, cut-short and non-image content
    files = spark.createDataFrame(
        [("a", good), ("b", b""), ("c", good[:20]), ("d", b"hello")], "path string, content binary"
    )
    normalized, failed = ops.normalize_images(files)
    out = normalized.collect()
    assert [(r.path, r.width, r.height, r.channels) for r in out] == [("a", 640, 640, 3)]
    w, h, rgb = imagecodec.decode_rgb(bytes(out[0].content))
    assert (w, h) == (640, 640) and set(np.frombuffer(rgb, np.uint8).reshape(-1, 3).tolist()[0]) == {255, 0}
    assert {r.path for r in failed.collect()} == {"b", "c", "d"}


def test_detector_runs_on_executors(spark):
    frame = imagecodec.encode_png(8, 8, bytes([250, 250, 250]) * 64)
    # made-up frames for the test: one bright image and one payload that is not an image
    frames = spark.createDataFrame(
        [(1, base64.b64encode(frame).decode()), (2, "bm90IGFuIGltYWdl")], "k long, image_b64 string"
    )
    out = {r.k: r for r in detect_objects(frames, BrightRegionDetector(grid=2), ["k"]).collect()}
    assert len(out[1].boxes) == 4 and out[1].error is None and out[1].latency_ms >= 0
    assert out[2].boxes is None and out[2].error == "cannot decode image"


@pytest.mark.parametrize("kind", [0, 1, 2, 3, 4])
def test_probe_agrees_with_decode(kind):
    data = _png_with_filter(_rgb(6, 5, kind), kind)
    assert imagecodec.probe_size(data) == (5, 6)
    for cut in (len(data) - 13, 40, 20):
        with pytest.raises(imagecodec.ImageDecodeError):
            imagecodec.probe_size(data[:cut])


def test_real_folder_through_the_image_source(spark, scratch_dir):

    from sightline.plans.images import publish_folder
    from sightline.sources.messages import read_frame_messages_text

    folder = os.path.join(scratch_dir, "frames")
    os.makedirs(os.path.join(folder, "thumbs"))
    pictures = {name: _rgb(6, 4 + i, i) for i, name in enumerate(["a.png", "b.png"])}
    for name, pixels in pictures.items():
        with open(os.path.join(folder, name), "wb") as out:
            out.write(imagecodec.encode_png(pixels.shape[1], pixels.shape[0], pixels.tobytes()))
    # made-up files for the test: a broken image, a note, and a file in a subfolder
    with open(os.path.join(folder, "broken.png"), "wb") as out:
        out.write(b"\x89PNG\r\n\x1a\n broken")
    with open(os.path.join(folder, "notes.txt"), "w") as out:
        out.write("not an image")
    with open(os.path.join(folder, "thumbs", "c.png"), "wb") as out:
        out.write(imagecodec.encode_png(1, 1, b"\x00\x00\x00"))

    decoded, failed = ops.read_image_folder(spark, folder, "*.png")
    got = {r.path.rsplit("/", 1)[-1]: r for r in decoded.collect()}
    assert set(got) == {"a.png", "b.png"}
    for name, pixels in pictures.items():
        assert (got[name].width, got[name].height) == (pixels.shape[1], pixels.shape[0])
        assert bytes(got[name].data) == pixels.tobytes()
    assert [r.path.rsplit("/", 1)[-1] for r in failed.collect()] == ["broken.png"]

    target = os.path.join(scratch_dir, "messages")
    assert publish_folder(spark, folder, target, glob="*.png", stream="dock", as_of="2025-03-31 00:00:00") == 2
    sent = [json.loads(r.value) for r in read_frame_messages_text(spark, target).collect()]
    assert sorted(m["filename"] for m in sent) == ["a.png", "b.png"]
    sizes = {imagecodec.decode_rgb(base64.b64decode(m["image_b64"]))[:2] for m in sent}
    assert sizes == {(640, 640)}


def test_message_folder_round_trip(spark, scratch_dir):
    from sightline.sources.messages import read_frame_messages_text, write_frame_messages

    root = data_root("odd")
    values = spark.read.parquet(f"{root}/frame_messages.parquet").select("value")
    target = f"{scratch_dir}/messages"
    write_frame_messages(values, target)
    back = read_frame_messages_text(spark, target)
    assert back.count() == values.count()
    assert back.exceptAll(values).count() == 0 and values.exceptAll(back).count() == 0


def test_images_of_one_file_are_encoded_by_all_cores_a_few_at_a_time(spark):
    import pandas as pd

    # made-up files for the test
    good = imagecodec.encode_png(2, 2, bytes([0, 0, 255]) * 4)
    files = spark.createDataFrame([(str(i), good) for i in range(12)], "path string, content binary").coalesce(1)
    normalized, failed = ops.normalize_images(files)
    assert normalized.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert normalized.count() == 12 and failed.count() == 0
    pieces = list(ops._normalized(iter([pd.DataFrame({"path": list("abcde"), "content": [good] * 5})]), images=2))
    assert [len(p) for p in pieces] == [2, 2, 1]
