"""A narrow PNG codec: 8-bit, non-interlaced images, decoded with zlib and NumPy.

Decoding supports grey, grey+alpha, RGB, RGBA and palette images with all
five row filters and widens every pixel to RGBA. Encoding writes 8-bit RGBA
with filter type 0. Anything else is reported as an error, never raised.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


class PngError(ValueError):
    pass


def _chunks(data: bytes):
    if not data.startswith(SIGNATURE):
        raise PngError("not a PNG")
    pos = len(SIGNATURE)
    while pos + 8 <= len(data):
        length, ctype = struct.unpack(">I4s", data[pos:pos + 8])
        body = data[pos + 8:pos + 8 + length]
        if len(body) < length or pos + 12 + length > len(data):
            raise PngError("truncated chunk")
        yield ctype, body
        if ctype == b"IEND":
            return
        pos += 12 + length
    raise PngError("no IEND chunk")


def parse(data: bytes) -> dict:
    """Header, palette and inflated scanlines of an 8-bit non-interlaced PNG."""
    header = None
    palette = None
    trns = None
    idat = []
    for ctype, body in _chunks(data):
        if ctype == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"tRNS":
            trns = body
        elif ctype == b"IDAT":
            idat.append(body)
    if header is None:
        raise PngError("no IHDR chunk")
    width, height, depth, ctype, _comp, _filt, interlace = header
    if depth != 8 or interlace != 0 or ctype not in _CHANNELS:
        raise PngError("only 8-bit non-interlaced PNG is supported")
    if width == 0 or height == 0:
        raise PngError("empty image")
    bpp = _CHANNELS[ctype]
    stride = width * bpp
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as exc:
        raise PngError(f"bad image data: {exc}") from None
    if len(raw) < height * (stride + 1):
        raise PngError("image data too short")
    rows = np.frombuffer(raw[:height * (stride + 1)], dtype=np.uint8).reshape(height, stride + 1)
    if rows[:, 0].max(initial=0) > 4:
        raise PngError("bad filter type")
    return {"width": width, "height": height, "ctype": ctype, "bpp": bpp, "rows": rows,
            "palette": palette, "trns": trns}


# Bytes of the largest image size times the number of images that are unfiltered together.
GROUP_BYTES = 8_000_000


def unfilter_many(images: list[dict]) -> list[np.ndarray]:
    """Undo the row filters of images with one bytes-per-pixel count, in groups of similar size.

    A group is padded to its largest image, so it is closed before that exceeds
    ``GROUP_BYTES``; a larger image stands alone.
    """
    out: list[np.ndarray] = [None] * len(images)
    group: list[int] = []
    height = width = 0
    for k in sorted(range(len(images)), key=lambda k: (images[k]["width"] * images[k]["height"], k)):
        tall, wide = max(height, images[k]["height"]), max(width, images[k]["width"])
        if group and (len(group) + 1) * tall * wide * images[k]["bpp"] > GROUP_BYTES:
            for place, pixels in zip(group, _unfilter_group([images[g] for g in group])):
                out[place] = pixels
            group, tall, wide = [], images[k]["height"], images[k]["width"]
        group.append(k)
        height, width = tall, wide
    for place, pixels in zip(group, _unfilter_group([images[g] for g in group])):
        out[place] = pixels
    return out


# Rows of an image that are unfiltered together.
STRIP_ROWS = 64


def _unfilter_group(images: list[dict]) -> list[np.ndarray]:
    """Undo the row filters of several images at once.

    A pixel depends on those to its left, above and above left, so all pixels on
    one diagonal can be decoded together. Each strip of rows takes one NumPy step
    a diagonal, for all images and filter types.
    """
    if not images:
        return []
    bpp, n = images[0]["bpp"], len(images)
    height, width = max(im["height"] for im in images), max(im["width"] for im in images)
    data = np.zeros((height, width, n, bpp), dtype=np.uint8)
    filters = np.zeros((height, n), dtype=np.uint8)
    for k, im in enumerate(images):
        data[:im["height"], :im["width"], k] = im["rows"][:, 1:].reshape(im["height"], im["width"], bpp)
        filters[:im["height"], k] = im["rows"][:, 0]
    data, filters = data.reshape(height, width, n * bpp), np.repeat(filters, bpp, axis=1)
    # No more rows than columns, or the diagonals would take much more room than the pixels.
    tall = min(STRIP_ROWS, height, width)
    above = np.zeros((width, n * bpp), dtype=np.uint8)
    for top in range(0, height, tall):
        strip = data[top:top + tall]
        _unfilter_strip(strip, above, filters[top:top + tall])
        above = strip[-1]
    return [data[:im["height"], :im["width"], k * bpp:(k + 1) * bpp].reshape(im["height"], -1)
            for k, im in enumerate(images)]


def _unfilter_strip(strip: np.ndarray, above: np.ndarray, filters: np.ndarray) -> None:
    """Decode rows in place; ``above`` is the decoded row before them, ``filters`` the type of each row and byte."""
    rows, width, size = strip.shape
    # Row j (0 for the row above) and column x lie on diagonal x + j + 1, so all neighbours are on earlier ones.
    diagonals = np.zeros((width + rows + 1, rows + 1, size), dtype=np.int16)
    step, row, byte = diagonals.strides
    pixels = np.lib.stride_tricks.as_strided(diagonals[1:], (rows + 1, width, size), (step + row, step, byte))
    pixels[0], pixels[1:] = above, strip
    # All bits set where a row has the filter type; types that no row has are left out.
    sub, up, average, paeth = (-(filters == kind).astype(np.int16) if (filters == kind).any() else None
                               for kind in (1, 2, 3, 4))
    for d in range(2, width + rows + 1):
        first, after = max(1, d - width), min(rows, d - 1) + 1
        now, rule = diagonals[d, first:after], slice(first - 1, after - 1)
        a, b, c = diagonals[d - 1, first:after], diagonals[d - 1, rule], diagonals[d - 2, rule]
        added = np.zeros_like(now)
        if sub is not None:
            added |= a & sub[rule]
        if up is not None:
            added |= b & up[rule]
        if average is not None:
            added |= ((a + b) >> 1) & average[rule]
        if paeth is not None:
            to_a, to_b = b - c, a - c
            to_c = np.abs(to_a + to_b)
            to_a, to_b = np.abs(to_a), np.abs(to_b)
            nearest = np.where((to_a <= to_b) & (to_a <= to_c), a, np.where(to_b <= to_c, b, c))
            added |= nearest & paeth[rule]
        now += added
        now &= 0xFF
    strip[:] = pixels[1:]


def to_rgba(im: dict, px: np.ndarray) -> np.ndarray:
    """Widen unfiltered pixels of any supported colour type to (height, width, 4) RGBA."""
    height, width, ctype = im["height"], im["width"], im["ctype"]
    px = px.reshape(height, width, im["bpp"])
    rgba = np.empty((height, width, 4), dtype=np.uint8)
    if ctype == 0:
        rgba[..., 0:3] = px[..., 0:1]
        rgba[..., 3] = 255
    elif ctype == 4:
        rgba[..., 0:3] = px[..., 0:1]
        rgba[..., 3] = px[..., 1]
    elif ctype == 2:
        rgba[..., 0:3] = px
        rgba[..., 3] = 255
    elif ctype == 6:
        rgba[:] = px
    else:
        palette = im["palette"]
        if palette is None:
            raise PngError("palette image without PLTE")
        idx = px[..., 0]
        if idx.max(initial=0) >= len(palette):
            raise PngError("palette index out of range")
        rgba[..., 0:3] = palette[idx]
        alpha = np.full(len(palette), 255, dtype=np.uint8)
        if im["trns"] is not None:
            t = np.frombuffer(im["trns"], dtype=np.uint8)[:len(palette)]
            alpha[:len(t)] = t
        rgba[..., 3] = alpha[idx]
    return rgba


def decode_rgba(data: bytes) -> np.ndarray:
    """Pixels of an 8-bit PNG as an (height, width, 4) uint8 RGBA array."""
    im = parse(data)
    return to_rgba(im, unfilter_many([im])[0])


def decode_many(blobs: list[bytes | None]) -> list[np.ndarray | PngError | None]:
    """RGBA arrays of many PNGs (None in, None out; a PngError for a bad one)."""
    out: list = [None] * len(blobs)
    groups: dict[int, list[tuple[int, dict]]] = {}
    for i, blob in enumerate(blobs):
        if blob is None:
            continue
        try:
            im = parse(blob)
        except (PngError, ValueError, struct.error) as exc:
            out[i] = exc if isinstance(exc, PngError) else PngError(str(exc))
            continue
        groups.setdefault(im["bpp"], []).append((i, im))
    for members in groups.values():
        pixels = unfilter_many([im for _, im in members])
        for (i, im), px in zip(members, pixels):
            try:
                out[i] = to_rgba(im, px)
            except PngError as exc:
                out[i] = exc
    return out


def color_counts(rgba: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct RGBA colours (n, 4) and their pixel counts."""
    packed = rgba.reshape(-1, 4).view(">u4").reshape(-1)
    colors, counts = np.unique(packed, return_counts=True)
    return colors.astype(">u4").view(np.uint8).reshape(-1, 4), counts


def _chunk(ctype: bytes, body: bytes) -> bytes:
    return (struct.pack(">I", len(body)) + ctype + body
            + struct.pack(">I", zlib.crc32(ctype + body) & 0xFFFFFFFF))


def encode_rgba(rgba: np.ndarray) -> bytes:
    """An 8-bit RGBA PNG of an (height, width, 4) uint8 array, filter type 0."""
    height, width, _ = rgba.shape
    rows = np.zeros((height, width * 4 + 1), dtype=np.uint8)
    rows[:, 1:] = rgba.reshape(height, width * 4)
    ihdr = struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0)
    return (SIGNATURE + _chunk(b"IHDR", ihdr)
            + _chunk(b"IDAT", zlib.compress(rows.tobytes(), 6)) + _chunk(b"IEND", b""))
