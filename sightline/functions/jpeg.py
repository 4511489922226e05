"""Sequential JPEG images with NumPy, for executors without an image library.

Cameras send sequential ("baseline") files; progressive ones are refused as undecodable.
Entropy decoding walks the bits of one image; the cosine transform, colours and all of
encoding work on whole arrays.
"""

from __future__ import annotations

import heapq
import re
import struct
from functools import lru_cache

import numpy as np


class JpegError(ValueError):
    """The bytes are not a whole sequential JPEG image."""


# Quantisation of brightness and colour at quality 50, row by row, as the standard's annex suggests.
LUMINANCE = [
    16, 11, 10, 16, 24, 40, 51, 61,
    12, 12, 14, 19, 26, 58, 60, 55,
    14, 13, 16, 24, 40, 57, 69, 56,
    14, 17, 22, 29, 51, 87, 80, 62,
    18, 22, 37, 56, 68, 109, 103, 77,
    24, 35, 55, 64, 81, 104, 113, 92,
    49, 64, 78, 87, 103, 121, 120, 101,
    72, 92, 95, 98, 112, 100, 103, 99,
]
CHROMINANCE = [
    17, 18, 24, 47, 99, 99, 99, 99,
    18, 21, 26, 66, 99, 99, 99, 99,
    24, 26, 56, 99, 99, 99, 99, 99,
    47, 66, 99, 99, 99, 99, 99, 99,
    99, 99, 99, 99, 99, 99, 99, 99,
    99, 99, 99, 99, 99, 99, 99, 99,
    99, 99, 99, 99, 99, 99, 99, 99,
    99, 99, 99, 99, 99, 99, 99, 99,
]

# places of an 8 x 8 block by diagonals, every other one upwards
ZIGZAG = np.array(sorted(range(64), key=lambda i: (i // 8 + i % 8, (i // 8 if (i // 8 + i % 8) % 2 else i % 8))))
_PLACES = ZIGZAG.tolist()
_WAVES = np.cos((2 * np.arange(8)[None] + 1) * np.arange(8)[:, None] * np.pi / 16) / 2
_WAVES[0] /= np.sqrt(2)
_TO_RGB = np.array([[1, 0, 1.402], [1, -0.344136, -0.714136], [1, 1.772, 0]])
_FROM_RGB = np.linalg.inv(_TO_RGB).astype(np.float32)


@lru_cache(maxsize=64)
def _code_table(counts: bytes, symbols: bytes) -> tuple[list[int], list[int]]:
    """Length and symbol of the code that each 16 bits begin with; length 0 for none."""
    lengths = np.repeat(np.arange(1, 17), np.frombuffer(counts, dtype=np.uint8))
    spans = 1 << (16 - lengths)
    if len(lengths) != len(symbols) or spans.sum() > 1 << 16:
        raise JpegError("bad code table")
    rest = (1 << 16) - int(spans.sum())
    sizes = np.append(np.repeat(lengths, spans), np.zeros(rest, dtype=np.int64))
    return sizes.tolist(), np.append(np.repeat(np.frombuffer(symbols, dtype=np.uint8), spans), np.zeros(rest, np.uint8)).tolist()


class _Component:
    def __init__(self, name: int, across: int, down: int, table: int) -> None:
        self.name, self.across, self.down, self.table = name, across, down, table


def _read_blocks(data: bytes, layout: list, coefficients: list[np.ndarray]) -> None:
    """Decode one stretch of entropy-coded data; ``layout`` has component, block and code tables in order."""
    padded = np.frombuffer(data + b"\0\0\0\0", dtype=np.uint8).astype(np.int64)
    windows = ((padded[:-2] << 16) | (padded[1:-1] << 8) | padded[2:]).tolist()
    at, last = 0, 8 * len(data)
    before = [0] * len(coefficients)
    places: list[list[int]] = [[] for _ in coefficients]
    values: list[list[int]] = [[] for _ in coefficients]
    for which, block, (dc_sizes, dc_symbols), (ac_sizes, ac_symbols) in layout:
        where, found = places[which], values[which]
        base, k = 64 * block, 0
        sizes, symbols = dc_sizes, dc_symbols
        while k < 64:
            code = (windows[at >> 3] >> (8 - (at & 7))) & 0xFFFF
            if not sizes[code]:
                raise JpegError("bad code")
            at += sizes[code]
            symbol = symbols[code]
            bits = symbol & 15
            value = 0
            if bits:
                value = ((windows[at >> 3] >> (8 - (at & 7))) & 0xFFFF) >> (16 - bits)
                at += bits
                if not value >> (bits - 1):
                    value -= (1 << bits) - 1
            if at > last:
                raise JpegError("image data ends early")
            if k == 0:
                before[which] += value
                where.append(base)
                found.append(before[which])
                sizes, symbols = ac_sizes, ac_symbols
            elif bits:
                k += symbol >> 4
                if k > 63:
                    raise JpegError("too many coefficients")
                where.append(base + _PLACES[k])
                found.append(value)
            elif symbol == 0xF0:  # sixteen zeros
                k += 15
            else:
                break
            k += 1
    for target, where, found in zip(coefficients, places, values, strict=True):
        target[where] = found


def _scan(data: bytes, chosen: list, components: list[_Component], size: tuple[int, int], grid: tuple[int, int], every: int, coefficients) -> None:
    """Decode one scan: ``chosen`` lists component number and code tables."""
    width, height = size
    most_across, most_down = max(c.across for c in components), max(c.down for c in components)
    layout, units = [], []
    if len(chosen) == 1:  # a component of its own has no padding blocks
        which, dc, ac = chosen[0]
        part = components[which]
        columns = -(-(-(-width * part.across // most_across)) // 8)
        rows = -(-(-(-height * part.down // most_down)) // 8)
        units = [[(which, y * grid[0] * part.across + x, dc, ac)] for y in range(rows) for x in range(columns)]
    else:
        for y in range(grid[1]):
            for x in range(grid[0]):
                unit = []
                for which, dc, ac in chosen:
                    part = components[which]
                    for v in range(part.down):
                        row = (y * part.down + v) * grid[0] * part.across + x * part.across
                        unit += [(which, row + h, dc, ac) for h in range(part.across)]
                units.append(unit)
    pieces = re.split(rb"\xff[\xd0-\xd7]", data) if every else [data]
    every = every or len(units)
    if len(pieces) < -(-len(units) // every):
        raise JpegError("image data ends early")
    for i in range(0, len(units), every):
        layout = [block for unit in units[i : i + every] for block in unit]
        _read_blocks(pieces[i // every].replace(b"\xff\0", b"\xff"), layout, coefficients)


def decode(data: bytes, pixels: bool = True) -> tuple[int, int, bytes]:
    """``(width, height, rgb)`` of a JPEG file; without ``pixels`` it is checked as thoroughly, but rgb is empty."""
    try:
        return _decode(data, pixels)
    except (IndexError, KeyError, struct.error, ValueError, MemoryError) as exc:
        raise exc if isinstance(exc, JpegError) else JpegError(f"malformed JPEG: {exc}") from exc


def _decode(data: bytes, pixels: bool) -> tuple[int, int, bytes]:
    at, every, transform = 2, 0, None
    quantisers: dict[int, np.ndarray] = {}
    codes: dict[int, tuple[list[int], list[int]]] = {}
    components: list[_Component] = []
    coefficients: list[np.ndarray] = []
    seen: set[int] = set()
    while len(seen) < max(len(components), 1):
        if at + 4 > len(data) or data[at] != 0xFF:
            raise JpegError("segment expected")
        kind = data[at + 1]
        if kind == 0xFF:  # fill byte
            at += 1
            continue
        (length,) = struct.unpack(">H", data[at + 2 : at + 4])
        body = data[at + 4 : at + 2 + length]
        if len(body) != length - 2:
            raise JpegError("segment ends early")
        at += 2 + length
        if kind == 0xDB:
            while body:
                wide = body[0] >> 4
                table = np.frombuffer(body[1 : 65 + 64 * wide], dtype=">u2" if wide else np.uint8)
                quantisers[body[0] & 15] = np.zeros(64)
                quantisers[body[0] & 15][ZIGZAG] = table
                body = body[65 + 64 * wide :]
        elif kind == 0xC4:
            while body:
                total = sum(body[1:17])
                codes[body[0]] = _code_table(body[1:17], body[17 : 17 + total])
                body = body[17 + total :]
        elif kind == 0xDD:
            (every,) = struct.unpack(">H", body)
        elif kind == 0xEE and body[:5] == b"Adobe":
            transform = body[11]
        elif kind in (0xC0, 0xC1):
            depth, height, width, parts = struct.unpack(">BHHB", body[:6])
            if depth != 8 or not width or not height or parts not in (1, 3) or components:
                raise JpegError("unsupported header")
            components = [_Component(n, s >> 4, s & 15, q) for n, s, q in zip(body[6::3], body[7::3], body[8::3], strict=True)]
            if len(components) != parts or any(not 1 <= x <= 4 for c in components for x in (c.across, c.down)):
                raise JpegError("bad header")
            if parts == 1:
                components[0].across = components[0].down = 1
            across, down = max(c.across for c in components), max(c.down for c in components)
            grid = -(-width // (8 * across)), -(-height // (8 * down))
            if grid[0] * grid[1] > 8 * len(data):  # every unit takes at least a bit
                raise JpegError("image data ends early")
            coefficients = [np.zeros(64 * grid[0] * grid[1] * c.across * c.down) for c in components]
        elif 0xC2 <= kind <= 0xCF and kind != 0xCC:
            raise JpegError("only sequential JPEG images are supported")
        elif kind == 0xDA:
            names = [c.name for c in components]
            chosen = [(names.index(n), codes[t >> 4], codes[16 + (t & 15)]) for n, t in zip(body[1:-3:2], body[2:-3:2], strict=True)]
            end = re.compile(rb"\xff[^\0\xd0-\xd7\xff]").search(data, at)
            stop = end.start() if end else len(data)
            _scan(data[at:stop], chosen, components, (width, height), grid, every, coefficients)
            seen.update(which for which, _, _ in chosen)
            at = stop
    if not pixels:
        return width, height, b""
    planes = []
    for part, found in zip(components, coefficients, strict=True):
        blocks = found.reshape(-1, 8, 8) * quantisers[part.table].reshape(8, 8)
        blocks = _WAVES.T @ blocks @ _WAVES + 128
        plane = blocks.reshape(grid[1] * part.down, grid[0] * part.across, 8, 8).swapaxes(1, 2)
        plane = plane.reshape(8 * grid[1] * part.down, 8 * grid[0] * part.across)
        rows = np.arange(height) * part.down // down
        columns = np.arange(width) * part.across // across
        planes.append(plane[rows][:, columns])
    image = np.stack(planes * (3 // len(planes)), axis=2)
    if len(planes) == 3 and transform != 0 and bytes(c.name for c in components) != b"RGB":
        image = (image - [0, 128, 128]) @ _TO_RGB.T
    return width, height, np.clip(np.rint(image), 0, 255).astype(np.uint8).tobytes()


def _code_lengths(counts: np.ndarray) -> np.ndarray:
    """Code lengths of up to 16 bits for symbols that occur ``counts`` times; 0 where unused."""
    while True:
        # one more symbol takes the code of all ones, which a file may not use
        heap = [(int(n), i, [i]) for i, n in enumerate(counts) if n] + [(0, 256, [256])]
        heapq.heapify(heap)
        lengths = np.zeros(257, dtype=np.int64)
        while len(heap) > 1:
            (n, _, a), (m, i, b) = heapq.heappop(heap), heapq.heappop(heap)
            lengths[a + b] += 1
            heapq.heappush(heap, (n + m, i, a + b))
        if lengths.max() <= 16:
            return lengths[:256]
        counts = (counts + 1) // 2


def _segment(kind: int, body: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, kind, len(body) + 2) + body


def encode(width: int, height: int, rgb: bytes, quality: int = 85) -> bytes:
    """Encode 8-bit RGB pixels as a JPEG file with full colour resolution."""
    scale = 5000 // quality if quality < 50 else 200 - 2 * quality
    tables = [np.clip((np.array(t) * scale + 50) // 100, 1, 255) for t in (LUMINANCE, CHROMINANCE)]
    image = np.frombuffer(rgb, dtype=np.uint8).reshape(height, width, 3)
    if height % 8 or width % 8:
        image = np.pad(image, ((0, -height % 8), (0, -width % 8), (0, 0)), mode="edge")
    blocks = image.reshape(image.shape[0] // 8, 8, image.shape[1] // 8, 8, 3).transpose(4, 0, 2, 1, 3)
    blocks = blocks.astype(np.float32, order="C").reshape(3, -1, 64)
    # one large product for all blocks of a plane, not a small one for each
    waves = np.kron(_WAVES, _WAVES)[ZIGZAG].T
    found = np.empty((blocks.shape[1], 3, 64), dtype=np.int32)
    for plane, (weights, table) in enumerate(zip(_FROM_RGB, (tables[0], tables[1], tables[1]), strict=True)):
        values = (weights @ blocks.reshape(3, -1)).reshape(-1, 64)
        if not plane:
            values -= 128
        found[:, plane] = np.rint(values @ (waves / table[ZIGZAG]).astype(np.float32))
    found[1:, :, 0] -= found[:-1, :, 0].copy()
    found = found.reshape(-1, 64)

    place = np.flatnonzero(found != 0)
    place = place[(place & 63) > 0]
    block, k = place >> 6, place & 63
    new = np.append(True, block[1:] != block[:-1])[: len(k)]
    zeros = k - np.where(new, 0, np.append(0, k[:-1])[: len(k)]) - 1
    fills = np.repeat(np.arange(len(k)), zeros >> 4)
    ends = np.flatnonzero(found[:, 63] == 0)
    value = np.concatenate([found[:, 0], found.ravel()[place], np.zeros(len(fills) + len(ends), dtype=np.int64)])
    bits = np.frexp(np.abs(value))[1].astype(np.int64)
    run = np.concatenate([np.zeros(len(found), dtype=np.int64), zeros & 15, np.full(len(fills), 15), np.zeros(len(ends), dtype=np.int64)])
    place = np.concatenate([np.arange(len(found)) * 256, block * 256 + 2 * k + 1, block[fills] * 256 + 2 * k[fills], ends * 256 + 255])
    is_ac = np.arange(len(value)) >= len(found)
    order = np.argsort(place, kind="stable")
    value, bits, symbol, is_ac = value[order], bits[order], (16 * run + bits)[order], is_ac[order]

    headers, code, size = b"", np.zeros(len(value), dtype=np.int64), np.zeros(len(value), dtype=np.int64)
    for number, mine in ((0, ~is_ac), (16, is_ac)):
        lengths = _code_lengths(np.bincount(symbol[mine], minlength=256))
        symbols = np.array(sorted(np.flatnonzero(lengths), key=lambda s: (lengths[s], s)), dtype=np.int64)
        starts = np.cumsum(1 << (16 - lengths[symbols])) - (1 << (16 - lengths[symbols]))
        own = np.zeros(256, dtype=np.int64)
        own[symbols] = starts >> (16 - lengths[symbols])
        code[mine], size[mine] = own[symbol[mine]], lengths[symbol[mine]]
        headers += _segment(0xC4, bytes([number, *np.bincount(lengths[symbols], minlength=17)[1:17], *symbols]))
    code = (code << bits) | np.where(value < 0, value + (1 << bits) - 1, value)
    size += bits
    stop = np.cumsum(size)
    stream = (np.repeat(code, size) >> (np.repeat(stop, size) - 1 - np.arange(stop[-1]))) & 1
    stream = np.append(stream, np.ones(-len(stream) % 8, dtype=np.int64)).astype(np.uint8)
    quantisers = b"".join(bytes([i, *t[ZIGZAG]]) for i, t in enumerate(tables))
    return b"".join(
        [
            b"\xff\xd8",
            _segment(0xE0, b"JFIF\0\x01\x01\0\0\x01\0\x01\0\0"),
            _segment(0xDB, quantisers),
            _segment(0xC0, struct.pack(">BHHB", 8, height, width, 3) + bytes([1, 0x11, 0, 2, 0x11, 1, 3, 0x11, 1])),
            headers,
            _segment(0xDA, bytes([3, 1, 0, 2, 0, 3, 0, 0, 63, 0])),
            np.packbits(stream).tobytes().replace(b"\xff", b"\xff\0"),
            b"\xff\xd9",
        ]
    )
