"""Per-image codec helpers, called inside Arrow-batched pandas UDFs.

``decode_rgb`` turns PNG or JPEG bytes into 3-channel RGB pixels. Pillow is
used when it is installed. Without it, PNG is decoded here with zlib and
NumPy (all colour types, bit depths and Adam7 interlacing), and sequential
JPEG by :mod:`sightline.functions.jpeg`. ``encode_png`` and ``encode_jpeg``
write RGB pixels back out; ``resize_nearest`` stretches an image.

These functions work on one image; Spark supplies the parallelism.
"""

from __future__ import annotations

import io
import struct
import zlib

import numpy as np

from sightline.functions import jpeg

try:
    from PIL import Image as _PIL_IMAGE
except ImportError:
    _PIL_IMAGE = None

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
JPEG_SIGNATURE = b"\xff\xd8\xff"

# Adam7 passes: (first column, first row, column step, row step)
_ADAM7 = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}


class ImageDecodeError(ValueError):
    """The bytes are not a decodable PNG or JPEG image."""


def image_format(data: bytes) -> str | None:
    """``png``, ``jpeg`` or None, from the file signature."""
    if data[:8] == PNG_SIGNATURE:
        return "png"
    if data[:3] == JPEG_SIGNATURE:
        return "jpeg"
    return None


def decode_rgb(data: bytes) -> tuple[int, int, bytes]:
    """Decode PNG or JPEG bytes to ``(width, height, rgb)``, rgb row-major, 3 bytes per pixel."""
    if not data:
        raise ImageDecodeError("empty payload")
    kind = image_format(data)
    if kind == "png" and _PIL_IMAGE is None:
        pixels = _checked_png(bytes(data))
        return pixels.shape[1], pixels.shape[0], pixels.tobytes()
    if kind is None:
        raise ImageDecodeError("not a PNG or JPEG image")
    if _PIL_IMAGE is None:
        return _checked_jpeg(bytes(data))
    try:
        with _PIL_IMAGE.open(io.BytesIO(data)) as img:
            img.load()
            rgb = img.convert("RGB")
            return rgb.width, rgb.height, rgb.tobytes()
    except Exception as exc:
        raise ImageDecodeError(str(exc)) from exc


def probe_size(data: bytes) -> tuple[int, int]:
    """``(width, height)`` of a decodable PNG or JPEG; raises like :func:`decode_rgb`.

    For PNG every structural check of a full decode is made (chunks, header,
    a complete image-data stream of exactly the right size, valid row
    filters) but the rows are not unfiltered, which is where decoding spends
    its time; no PNG passes this check and then fails to decode. Likewise the
    coefficients of a JPEG are decoded, but not turned into pixels.
    """
    kind = image_format(data) if data and _PIL_IMAGE is None else None
    if kind == "png":
        return _checked_png(bytes(data), pixels=False)
    if kind == "jpeg":
        return _checked_jpeg(bytes(data), pixels=False)[:2]
    width, height, _ = decode_rgb(data)
    return width, height


def _checked_jpeg(data: bytes, pixels: bool = True) -> tuple[int, int, bytes]:
    try:
        return jpeg.decode(data, pixels)
    except jpeg.JpegError as exc:
        raise ImageDecodeError(str(exc)) from exc


def _checked_png(data: bytes, pixels: bool = True):
    try:
        return _decode_png(data, pixels)
    except ImageDecodeError:
        raise
    except (ValueError, IndexError, OverflowError, struct.error, MemoryError) as exc:
        raise ImageDecodeError(f"malformed PNG: {exc}") from exc


def _decode_png(data: bytes, pixels: bool = True):
    pos, header, palette, idat, ended = 8, None, None, [], False
    while pos + 8 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos : pos + 8])
        body = data[pos + 8 : pos + 8 + length]
        if len(body) < length or pos + 12 + length > len(data):
            raise ImageDecodeError("truncated chunk")
        if header is None and kind != b"IHDR":
            raise ImageDecodeError("IHDR is not the first chunk")
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body[:13]) if length == 13 else None
            if header is None:
                raise ImageDecodeError("bad IHDR")
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
        pos += 12 + length
    if header is None or not ended or not idat:
        raise ImageDecodeError("missing IHDR, IDAT or IEND")
    width, height, depth, color, compression, filtering, interlace = header
    if width == 0 or height == 0 or compression or filtering or interlace > 1:
        raise ImageDecodeError("unsupported PNG header")
    if color not in _CHANNELS or depth not in _DEPTHS[color]:
        raise ImageDecodeError("bad colour type or bit depth")
    if color == 3 and palette is None:
        raise ImageDecodeError("palette image without PLTE")
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(idat))
    except zlib.error as exc:
        raise ImageDecodeError(f"bad image data: {exc}") from exc
    if not inflater.eof:
        raise ImageDecodeError("image data ends early")
    channels = _CHANNELS[color]
    bits = depth * channels
    if not pixels and color != 3:  # palette indexes show only in unfiltered rows
        _check_rows(raw, width, height, bits, interlace)
        return width, height
    if interlace == 0:
        samples, used = _unfilter(raw, width, height, bits)
        if used != len(raw):
            raise ImageDecodeError("image data has the wrong size")
        image = _to_samples(samples, width, height, depth, channels)
    else:
        image = np.zeros((height, width, channels), dtype=np.uint16 if depth == 16 else np.uint8)
        offset = 0
        for x0, y0, dx, dy in _ADAM7:
            pw, ph = (width - x0 + dx - 1) // dx, (height - y0 + dy - 1) // dy
            if pw <= 0 or ph <= 0:
                continue
            rows, used = _unfilter(raw[offset:], pw, ph, bits)
            offset += used
            image[y0::dy, x0::dx] = _to_samples(rows, pw, ph, depth, channels)
        if offset != len(raw):
            raise ImageDecodeError("image data has the wrong size")
    rgb = _to_rgb(image, color, depth, palette)
    return rgb if pixels else (width, height)


def _check_rows(raw: bytes, width: int, height: int, bits: int, interlace: int) -> None:
    """Size and filter-type checks of the image data, without unfiltering."""
    passes = _ADAM7 if interlace else [(0, 0, 1, 1)]
    offset = 0
    for x0, y0, dx, dy in passes:
        pw, ph = (width - x0 + dx - 1) // dx, (height - y0 + dy - 1) // dy
        if pw <= 0 or ph <= 0:
            continue
        stride = (pw * bits + 7) // 8 + 1
        rows = np.frombuffer(raw, dtype=np.uint8, count=min(len(raw) - offset, ph * stride), offset=offset)
        if rows.size != ph * stride:
            raise ImageDecodeError("image data is too short")
        if rows[::stride].max(initial=0) > 4:
            raise ImageDecodeError("bad filter type")
        offset += ph * stride
    if offset != len(raw):
        raise ImageDecodeError("image data has the wrong size")


def _unfilter(raw: bytes, width: int, height: int, bits: int) -> tuple[np.ndarray, int]:
    """Undo the per-row PNG filters; returns the rows and the bytes consumed."""
    stride = (width * bits + 7) // 8
    bpp = max(1, bits // 8)
    needed = height * (stride + 1)
    if len(raw) < needed:
        raise ImageDecodeError("image data is too short")
    data = np.frombuffer(raw, dtype=np.uint8, count=needed).reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.uint8)
    prior = np.zeros(stride, dtype=np.uint8)
    for y in range(height):
        kind, line = data[y, 0], data[y, 1:]
        if kind == 0:
            row = line.copy()
        elif kind == 1:
            row = np.zeros(stride, dtype=np.uint8)
            for c in range(bpp):
                row[c::bpp] = np.cumsum(line[c::bpp], dtype=np.uint64).astype(np.uint8)
        elif kind == 2:
            row = line + prior
        elif kind in (3, 4):
            row = _unfilter_sequential(line, prior, bpp, kind)
        else:
            raise ImageDecodeError(f"bad filter type {kind}")
        out[y] = row
        prior = row
    return out, needed


def _unfilter_sequential(line: np.ndarray, prior: np.ndarray, bpp: int, kind: int) -> np.ndarray:
    row = [0] * len(line)
    src, up = line.tolist(), prior.tolist()
    for i, value in enumerate(src):
        left = row[i - bpp] if i >= bpp else 0
        if kind == 3:
            pred = (left + up[i]) >> 1
        else:
            upper_left = up[i - bpp] if i >= bpp else 0
            p = left + up[i] - upper_left
            pa, pb, pc = abs(p - left), abs(p - up[i]), abs(p - upper_left)
            pred = left if pa <= pb and pa <= pc else (up[i] if pb <= pc else upper_left)
        row[i] = (value + pred) & 0xFF
    return np.array(row, dtype=np.uint8)


def _to_samples(rows: np.ndarray, width: int, height: int, depth: int, channels: int) -> np.ndarray:
    if depth == 16:
        return rows.view(">u2").reshape(height, width, channels).astype(np.uint16)
    if depth == 8:
        return rows.reshape(height, width, channels)
    unpacked = np.unpackbits(rows, axis=1)
    per_pixel = unpacked[:, : width * depth].reshape(height, width, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
    return (per_pixel * weights).sum(axis=2, dtype=np.uint16).astype(np.uint8)[:, :, None]


def _to_rgb(image: np.ndarray, color: int, depth: int, palette) -> np.ndarray:
    if color == 3:
        index = image[:, :, 0]
        if index.max() >= len(palette):
            raise ImageDecodeError("palette index out of range")
        return palette[index]
    if depth == 16:
        image = (image >> 8).astype(np.uint8)
    elif depth < 8:
        image = (image * (255 // ((1 << depth) - 1))).astype(np.uint8)
    if color in (0, 4):
        return np.repeat(image[:, :, :1], 3, axis=2)
    return np.ascontiguousarray(image[:, :, :3])


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def encode_png(width: int, height: int, rgb: bytes) -> bytes:
    """Encode 8-bit RGB pixels as a PNG file."""
    rows = np.frombuffer(rgb, dtype=np.uint8).reshape(height, width * 3)
    filtered = np.hstack([np.zeros((height, 1), dtype=np.uint8), rows]).tobytes()
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return (
        PNG_SIGNATURE
        + _chunk(b"IHDR", header)
        + _chunk(b"IDAT", zlib.compress(filtered, 6))
        + _chunk(b"IEND", b"")
    )


def resize_nearest(width: int, height: int, rgb: bytes, new_width: int, new_height: int) -> bytes:
    """Stretch an RGB image to a new size, ignoring its aspect ratio."""
    if _PIL_IMAGE is not None:
        img = _PIL_IMAGE.frombytes("RGB", (width, height), rgb)
        return img.resize((new_width, new_height)).tobytes()
    pixels = np.frombuffer(rgb, dtype=np.uint8).reshape(height, width, 3)
    ys = np.minimum(((np.arange(new_height) + 0.5) * height / new_height).astype(int), height - 1)
    xs = np.minimum(((np.arange(new_width) + 0.5) * width / new_width).astype(int), width - 1)
    if new_height > height:  # whole rows are copied fast, so the fewer rows are stretched
        return pixels.take(xs, axis=1).take(ys, axis=0).tobytes()
    return pixels.take(ys, axis=0).take(xs, axis=1).tobytes()


def encode_jpeg(width: int, height: int, rgb: bytes, quality: int) -> bytes:
    """Encode 8-bit RGB pixels as a JPEG file."""
    if _PIL_IMAGE is None:
        return jpeg.encode(width, height, rgb, quality)
    buffer = io.BytesIO()
    _PIL_IMAGE.frombytes("RGB", (width, height), rgb).save(buffer, format="JPEG", quality=quality)
    return buffer.getvalue()
