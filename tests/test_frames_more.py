"""Message-derived jobs checked against plain Python over the same records."""

from __future__ import annotations

import base64
import collections
import datetime as dt
import json
import math

import duckdb
import pytest

from sightline.operators import frames, warehouse
from sightline.plans import reports
from sightline.sources.tables import read_table
from tests.conftest import data_root


def _key(r):
    return (r.topic, r.record_partition, r.record_offset)


def test_ambiguous_source_dimension_fails(spark):
    # made-up dimension rows for the test: one name twice
    sources = spark.createDataFrame([(1, "cam"), (2, "cam")], "source_id int, stream_name string")
    frames = spark.createDataFrame([("cam",)], "stream string")
    with pytest.raises(warehouse.AmbiguousDimensionError):
        warehouse.lookup_source_key(frames, sources)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximations_within_bounds(spark, scale):
    root = data_root(scale)
    con = duckdb.connect()
    lat = collections.defaultdict(list)
    for model, value in con.execute(
        f"SELECT model_name, latency_ms FROM '{root}/detector_runs.parquet' WHERE latency_ms IS NOT NULL"
    ).fetchall():
        lat[model].append(value)
    for r in reports.latency_percentiles(spark, root).collect():
        values = sorted(lat[r.model_name])
        n = len(values)
        assert r.runs == n
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (r.model_name, q)
    exact = {(h, c): (f, d) for h, c, f, d in con.execute(
        f"SELECT date_trunc('hour', f.detected_at AT TIME ZONE 'UTC'), c.class_name, count(DISTINCT frame_id), count(*) "
        f"FROM '{root}/detection_facts.parquet' f JOIN '{root}/class_dim.parquet' c USING (class_id) GROUP BY 1, 2"
    ).fetchall()}
    got = {(r.hour_bucket, r.class_name): (r.frames, r.detections)
           for r in reports.approx_distinct_frames_per_hour(spark, root).collect()}
    assert got.keys() == exact.keys()
    close = sum(abs(got[k][0] - exact[k][0]) <= 0.05 * exact[k][0] for k in exact)
    assert close >= 0.95 * len(exact) and all(got[k][1] == exact[k][1] and got[k][0] >= 1 for k in exact)


def test_text_after_a_json_value_is_not_json(spark):
    from sightline.operators.frames import inspect_messages

    # made-up texts: only the first three are one JSON value from end to end
    texts = ['{"a":1}', ' {"a":1}\n', "[1]", '{"a":1}{"b":2}', '{"a":1} x}', "5 abc", '1,"v":2', "1],[2", "", '{"a":1}}', "{'a':1}"]
    rows = spark.createDataFrame([("t", 0, i, x) for i, x in enumerate(texts)], "topic string, record_partition int, record_offset long, value string")
    found = {r["record_offset"]: r["_reason"] for r in inspect_messages(rows).collect()}
    assert [found[i] for i in range(3)] == ["no_image", "no_image", "not_object"]
    assert {found[i] for i in range(3, len(texts))} == {"not_json"}


def test_malformed_palettes_are_decode_errors():
    import struct
    import zlib

    from sightline.functions import imagecodec as codec

    def png(palette, index):
        header = codec._chunk(b"IHDR", struct.pack(">IIBBBBB", 1, 1, 8, 3, 0, 0, 0))
        pixels = codec._chunk(b"IDAT", zlib.compress(bytes([0, index])))
        return codec.PNG_SIGNATURE + header + codec._chunk(b"PLTE", palette) + pixels + codec._chunk(b"IEND", b"")

    assert codec.probe_size(png(b"abc", 0)) == (1, 1)
    for broken in (png(b"abcd", 0), png(b"abc", 1)):
        for read in (codec.probe_size, codec.decode_rgb):
            with pytest.raises(codec.ImageDecodeError):
                read(broken)


def test_jpeg_cameras_parse_and_broken_images_are_rejected(spark):
    feed = read_table(spark, data_root("sf0.01"), "camera_feed")
    values = {(r.record_partition, r.record_offset): r.value for r in feed.collect()}

    def whole_jpeg(value):
        try:
            image = base64.b64decode(json.loads(value)["image_b64"])
        except (ValueError, KeyError, TypeError):
            return False
        return image[:3] == b"\xff\xd8\xff" and image[-2:] == b"\xff\xd9"

    accepted = {(r.record_partition, r.record_offset) for r in frames.parse_frame_messages(feed).collect()}
    rejected = {(r.record_partition, r.record_offset): r.reason for r in frames.quarantine_bad_messages(feed).collect()}
    assert accepted | set(rejected) == set(values) and not accepted & set(rejected)
    assert len(accepted) > 100 and all(whole_jpeg(values[at]) for at in accepted)
    assert not any(whole_jpeg(values[at]) for at, reason in rejected.items() if reason == "bad_image")
    decoded = frames.decode_frames(feed).selectExpr("count(*) AS n", "min(length(data) = 3 * width * height) AS fits").first()
    assert decoded["fits"] and decoded["n"] >= len(accepted)


def test_a_payload_that_only_begins_like_a_jpeg_affects_no_other_record(spark):
    from sightline.functions.imagecodec import encode_jpeg

    images = [encode_jpeg(9, 5, bytes(135), 85), b"\xff\xd8\xff" + b"made-up rest", encode_jpeg(9, 5, bytes(135), 85)[:-40]]
    rows = [("t", 0, i, dt.datetime(2025, 3, 1), json.dumps({"image_b64": base64.b64encode(x).decode()})) for i, x in enumerate(images)]
    records = spark.createDataFrame(rows, "topic string, record_partition int, record_offset long, record_ts timestamp, value string")
    assert [r.record_offset for r in frames.parse_frame_messages(records).collect()] == [0]
    assert {r.record_offset: r.reason for r in frames.quarantine_bad_messages(records).collect()} == {1: "bad_image", 2: "bad_image"}


def test_text_after_the_message_is_not_json(spark):
    # made-up texts that close the enclosing value early or add another
    texts = ['{"a": 1}', ' {"a": 1}\n', '{"a": 1} x', '{"a": 1}, 2', '{"a": 1}] [', "1] 2", "", "[1, 2]", '{"a": 1}}', "{'a': 1}"]
    rows = [("t", 0, i, dt.datetime(2025, 3, 1), x) for i, x in enumerate(texts)]
    records = spark.createDataFrame(rows, "topic string, record_partition int, record_offset long, record_ts timestamp, value string")
    found = {r.record_offset: r.reason for r in frames.quarantine_bad_messages(records).collect()}
    assert found == {i: {0: "no_image", 1: "no_image", 7: "not_object"}.get(i, "not_json") for i in range(len(texts))}


def test_each_detector_gives_its_own_boxes(spark):
    from sightline.functions.imagecodec import encode_png
    from sightline.operators.inference import detect_objects

    image = base64.b64encode(encode_png(1, 1, b"abc")).decode()
    frames = spark.createDataFrame([(1, image)], "id int, image_b64 string")
    for score in (0.1, 0.2, 0.3, 0.4):  # made-up detectors that share a type and differ in their score
        found = detect_objects(frames, lambda score=score: lambda images: [[(0, 0, 1, 1, score, 0)]], ["id"])
        assert found.first()["boxes"][0]["confidence"] == score
