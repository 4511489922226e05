"""Frame messages: validation, defaults, event time, image decoding.

A message is one JSON object per log record::

    {"frame_id": ..., "filename": ..., "timestamp": <epoch seconds>,
     "stream": ..., "image_b64": ...}

Parsing is strict JSON (no single quotes, NaN or comments) through Spark's
variant type, which keeps what ``from_json`` loses: whether a key was absent
or explicitly ``null``, and whether a value was a string or a number.
Defaults apply only to absent keys. Every check but the image decode runs in
the JVM; the decode runs in Arrow batches of a pandas UDF and only for
records that passed everything else.

Each record position ``(topic, record_partition, record_offset)`` counts
once: re-reads repeat a record whole, so any copy stands for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from sightline.functions.imagecodec import ImageDecodeError, decode_rgb, probe_size
from sightline.functions.timefns import (
    MAX_EPOCH_SECONDS,
    epoch_seconds_to_timestamp,
    interval_micros,
)
from sightline.schemas import POSITION

MESSAGE_KEYS = ["frame_id", "filename", "timestamp", "stream", "image_b64"]
FRAME_ID_MAX_CHARS = 100

# Rejection reasons, in the order the checks are applied.
REASONS = ["not_json", "not_object", "bad_frame_id", "bad_timestamp", "no_image", "bad_image"]

_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_BASE64_TEXT = r"^[A-Za-z0-9+/]*={0,2}$"

IMAGE_SIZE = StructType(
    [StructField("width", IntegerType()), StructField("height", IntegerType())]
)


def distinct_records(messages: DataFrame, max_repeated: int = 1_000_000) -> DataFrame:
    """One row per record position (copies of a record are identical).

    Positions are counted on the key columns alone, a small hash aggregate.
    When the repeated positions are few (at most ``max_repeated``), rows at
    a position seen once pass through a broadcast anti-join without any
    shuffle, and only the repeated positions are deduplicated; the message
    texts, the bulk of the bytes, are then never shuffled or sorted. With
    many repeats it falls back to deduplicating every position.
    """
    counts = messages.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("_copies"))
    repeated = counts.filter(F.col("_copies") > 1).select(*POSITION)
    if repeated.limit(max_repeated + 1).count() > max_repeated:
        return messages.dropDuplicates(POSITION)
    repeated = F.broadcast(repeated)
    once = messages.join(repeated, POSITION, "left_anti")
    copies = messages.join(repeated, POSITION, "left_semi").dropDuplicates(POSITION)
    records = once.unionByName(copies)
    cores = messages.sparkSession.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() < cores:
        # fewer input splits than cores means a small input: spread it so the
        # per-record parsing and image checks use every core
        records = records.repartition(cores)
    return records


def _present(key: str) -> Column:
    return F.col(f"_has_{key}")


def _is_null(key: str) -> Column:
    return F.col(f"_null_{key}")


def _is_string(key: str) -> Column:
    return F.col(f"_isstr_{key}")


def _is_number(key: str) -> Column:
    return F.col(f"_isnum_{key}")


def _string(key: str) -> Column:
    return F.col(f"_str_{key}")


def _number(key: str) -> Column:
    return F.col(f"_num_{key}")


def clean_base64(text: Column) -> Column:
    """The image text without CR and LF line breaks."""
    for line_break in ("\r", "\n"):  # a byte search each; F.translate would look at every character
        text = F.replace(text, F.lit(line_break), F.lit(""))
    return text


def _with(bound: Column, names: list[str], **more: Column) -> Column:
    """A struct of the fields ``names`` of ``bound``, and ``more``."""
    return F.struct(*[bound[n].alias(n) for n in names], *[expr.alias(n) for n, expr in more.items()])


def _inspection(messages: Column) -> Column:
    """All typed fields of each of the parsed ``messages``, and its first structural failure.

    Each step is a ``transform`` of its own, so that what it finds is a bound variable for the
    next one. An expression that is used several times would be computed several times instead:
    the message would be searched dozens of times for the same key.
    """

    def kind_of_message(message: Column) -> Column:
        is_json = message.isNotNull()
        is_object = is_json & F.schema_of_variant(message).startswith("OBJECT")
        return F.struct(message.alias("message"), is_json.alias("_is_json"), is_object.alias("_is_object"))

    def fields(m: Column) -> Column:
        found = {k: F.when(m["_is_object"], F.variant_get(m["message"], f"$.{k}", "variant")) for k in MESSAGE_KEYS}
        return _with(m, names, **found)

    def kinds(m: Column) -> Column:
        return _with(m, names + MESSAGE_KEYS, **{f"kind_{k}": F.schema_of_variant(m[k]) for k in MESSAGE_KEYS})

    def values(m: Column) -> Column:
        out = {}
        for key in MESSAGE_KEYS:
            field, kind = m[key], m[f"kind_{key}"]
            out[f"_has_{key}"] = field.isNotNull()
            out[f"_null_{key}"] = F.coalesce(F.is_variant_null(field), F.lit(False))
            out[f"_isstr_{key}"] = F.coalesce(kind == "STRING", F.lit(False))
            if key == "timestamp":
                is_number = F.coalesce(kind.rlike(_NUMBER_TYPE), F.lit(False))
                out[f"_isnum_{key}"] = is_number
                out[f"_num_{key}"] = F.when(is_number, F.variant_get(field, "$", "double"))
            else:
                out[f"_str_{key}"] = F.when(kind == "STRING", F.variant_get(field, "$", "string"))
        typed.extend(out)
        return _with(m, names, **out)

    def image(m: Column) -> Column:
        return _with(m, names + typed, image=clean_base64(m["_str_image_b64"]))

    def image_check(m: Column) -> Column:
        text = m["image"]
        fits = (F.length(text) > 0) & (F.length(text) % 4 == 0) & text.rlike(_BASE64_TEXT)
        return _with(m, names + typed, _b64ok_image_b64=F.coalesce(fits, F.lit(False)))

    def reason(m: Column) -> Column:
        frame_id_bad = m["_has_frame_id"] & (
            ~m["_isstr_frame_id"] | (F.char_length(m["_str_frame_id"]) > FRAME_ID_MAX_CHARS)
        )
        seconds = m["_num_timestamp"]
        timestamp_bad = m["_has_timestamp"] & (
            ~m["_isnum_timestamp"] | F.isnan(seconds) | (seconds < 0) | (seconds >= MAX_EPOCH_SECONDS)
        )
        first = (
            F.when(~m["_is_json"], F.lit("not_json"))
            .when(~m["_is_object"], F.lit("not_object"))
            .when(frame_id_bad, F.lit("bad_frame_id"))
            .when(timestamp_bad, F.lit("bad_timestamp"))
            .when(~m["_has_image_b64"] | m["_null_image_b64"], F.lit("no_image"))
            .when(~m["_isstr_image_b64"] | ~m["_b64ok_image_b64"], F.lit("bad_image"))
        )
        return _with(m, [*names, *typed, "_b64ok_image_b64"], _reason=first)

    names, typed = ["_is_json", "_is_object"], []
    for step in (kind_of_message, fields, kinds, values, image, image_check, reason):
        messages = F.transform(messages, step)
    return messages


def _strict_json(text: Column) -> Column:
    """An array of one element: the parsed text, or NULL if it is not one JSON value from end to end.

    The parser stops after the first value. Here that is an array of the text and a number
    made from it, which comes second only if the text is exactly one value.
    """
    check = F.xxhash64(text)
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), check.cast("string"), F.lit("]")))
    return F.transform(
        F.array(parsed),
        lambda both: F.when(F.try_variant_get(both, "$[1]", "long") == check, F.variant_get(both, "$[0]", "variant")),
    )


def inspect_messages(records: DataFrame) -> DataFrame:
    """Add, per message key, whether it is present, JSON null, a string or a number, and its value.

    ``_is_json`` is strict JSON with nothing after the value but white space;
    ``_is_object`` that the value is an object; ``_reason`` the first failing
    check that needs no image decoding. The parsed message itself is not
    kept: only small typed columns leave this step.
    """
    bound = _inspection(_strict_json(F.col("value")))
    # a generator is an optimisation barrier: the fields are computed once
    # here and never re-inlined into later filters or projections
    return records.select(*records.columns, F.inline(bound))


@F.pandas_udf(IMAGE_SIZE)
def image_size(payloads: pd.Series) -> pd.DataFrame:
    """Width and height of each decodable PNG/JPEG payload; NULLs otherwise."""
    widths, heights = [], []
    for data in payloads:
        size = (None, None)
        if data is not None:
            try:
                size = probe_size(bytes(data))
            except ImageDecodeError:
                pass
        widths.append(size[0])
        heights.append(size[1])
    return pd.DataFrame(
        {"width": pd.array(widths, dtype="Int32"), "height": pd.array(heights, dtype="Int32")}
    )


def _decoded(batches: Iterator[pd.DataFrame], piece_bytes: int = 16_000_000) -> Iterator[pd.DataFrame]:
    """RGB pixels (row-major, 3 bytes per pixel) of each decodable ``payload``, a few images at a time."""
    for batch in batches:
        rows, waiting = [], 0
        for *position, payload in batch.itertuples(index=False):
            try:
                width, height, data = decode_rgb(bytes(payload))
            except ImageDecodeError:
                continue
            rows.append((*position, width, height, 3, data))
            waiting += len(data)
            if waiting > piece_bytes:
                yield pd.DataFrame(rows, columns=[*POSITION, "width", "height", "channels", "data"])
                rows, waiting = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=[*POSITION, "width", "height", "channels", "data"])


def image_bytes() -> Column:
    """The decoded base64 image of a message; NULL unless it is strict, padded base64."""
    return F.when(
        F.col("_b64ok_image_b64"), F.try_to_binary(clean_base64(_string("image_b64")), F.lit("base64"))
    )


def classify_messages(records: DataFrame) -> DataFrame:
    """Inspect each record and add ``reason``: the first failing check, NULL if accepted.

    The image is decoded only for records that pass every other check.
    """
    inspected = inspect_messages(records)
    payload = F.when(F.col("_reason").isNull(), image_bytes())
    return inspected.withColumn("_size", image_size(payload)).withColumn(
        "reason",
        F.coalesce(
            F.col("_reason"), F.when(F.col("_size.width").isNull(), F.lit("bad_image"))
        ),
    )


def frame_fields(record_ts: str = "record_ts") -> list[Column]:
    """Message fields with defaults for absent keys, for classified records."""
    position = F.concat_ws(
        "/", F.col("topic"), F.col("record_partition").cast("string"), F.col("record_offset").cast("string")
    )
    return [
        F.when(_present("frame_id"), _string("frame_id")).otherwise(position).alias("frame_id"),
        _string("filename").alias("filename"),
        F.when(_present("timestamp"), epoch_seconds_to_timestamp(_number("timestamp")))
        .otherwise(F.col(record_ts))
        .alias("detected_at"),
        F.when(_present("stream"), _string("stream")).otherwise(F.lit("unknown")).alias("stream"),
        _string("image_b64").alias("image_b64"),
    ]


def accepted_frames(classified: DataFrame) -> DataFrame:
    """Accepted records with defaults applied, their event time and log time."""
    return classified.filter(F.col("reason").isNull()).select(*POSITION, "record_ts", *frame_fields())


def rejected_frames(classified: DataFrame) -> DataFrame:
    """Rejected records with their first failing check."""
    return classified.filter(F.col("reason").isNotNull()).select(*POSITION, "reason", "value")


def parse_frame_messages(messages: DataFrame) -> DataFrame:
    """Accepted frame records: position, frame_id, filename, detected_at, stream, image_b64."""
    return accepted_frames(classify_messages(distinct_records(messages)))


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Every distinct record that cannot be ingested, with its first failing check."""
    return rejected_frames(classify_messages(distinct_records(messages)))


def apply_frame_defaults(messages: DataFrame) -> DataFrame:
    """Message fields of every JSON-object record, defaults for absent keys only.

    Explicit JSON nulls (and values of the wrong JSON type) stay NULL.
    """
    inspected = inspect_messages(distinct_records(messages)).filter("_is_object")
    position = F.concat_ws(
        "/", F.col("topic"), F.col("record_partition").cast("string"), F.col("record_offset").cast("string")
    )
    return inspected.select(
        *POSITION,
        F.when(_present("frame_id"), _string("frame_id")).otherwise(position).alias("frame_id"),
        F.when(_present("stream"), _string("stream")).otherwise(F.lit("unknown")).alias("stream"),
        F.when(_present("timestamp"), _number("timestamp"))
        .otherwise(F.unix_micros("record_ts") / 1e6)
        .alias("timestamp"),
        F.when(_present("image_b64"), _string("image_b64")).otherwise(F.lit("")).alias("image_b64"),
    )


def frame_event_time(messages: DataFrame) -> DataFrame:
    """Event time of every JSON-object record with a numeric timestamp.

    ``detected_at`` is NULL for values that are not valid times.
    """
    inspected = inspect_messages(distinct_records(messages)).filter(
        F.col("_is_object") & _is_number("timestamp")
    )
    seconds = _number("timestamp")
    return inspected.select(
        *POSITION,
        seconds.alias("timestamp"),
        epoch_seconds_to_timestamp(seconds).alias("detected_at"),
    )


def decode_frames(messages: DataFrame) -> DataFrame:
    """RGB pixels of every record whose image decodes; other records give no row."""
    inspected = inspect_messages(distinct_records(messages)).filter(
        F.col("_is_object") & _is_string("image_b64")
    )
    payloads = inspected.select(*POSITION, image_bytes().alias("payload")).filter("payload IS NOT NULL")
    return payloads.mapInPandas(
        _decoded,
        "topic string, record_partition int, record_offset long, width int, height int, channels int, data binary",
    )


def late_frames(accepted: DataFrame, lag="1 hour") -> DataFrame:
    """Accepted frames whose record reached the log more than ``lag`` after their time.

    Frames stamped after their record time have a negative lag and are not late.
    """
    lag_micros = F.unix_micros("record_ts") - F.unix_micros("detected_at")
    return accepted.filter(lag_micros > interval_micros(lag)).select(
        *POSITION,
        "frame_id",
        "stream",
        "detected_at",
        "record_ts",
        (lag_micros / 1e6).alias("lag_seconds"),
    )


def late_share_by_stream(accepted: DataFrame, lag="1 hour") -> DataFrame:
    """Per stream name: frames, frames later than ``lag``, their share and the largest lag.

    Frames later than the look-back never reach an hourly summary refreshed on
    time, so the share says how much of each camera such a summary misses.
    """
    lag_micros = F.unix_micros("record_ts") - F.unix_micros("detected_at")
    is_late = lag_micros > interval_micros(lag)
    return accepted.groupBy("stream").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(is_late).alias("late_frames"),
        (F.count_if(is_late) / F.count(F.lit(1))).alias("late_share"),
        (F.max(lag_micros) / 1e6).alias("max_lag_seconds"),
    )
