"""A narrow GeoTIFF codec: one band, one strip per image, raw or deflate.

Supported sample types are 16-bit unsigned and 32-bit float. The
georeferencing is a tie point at the upper-left corner, a pixel scale and
a projected coordinate system code (EPSG), as in the baseline GeoTIFF.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

# TIFF tags.
IMAGE_WIDTH, IMAGE_LENGTH, BITS_PER_SAMPLE, COMPRESSION = 256, 257, 258, 259
PHOTOMETRIC, STRIP_OFFSETS, SAMPLES_PER_PIXEL, ROWS_PER_STRIP = 262, 273, 277, 278
STRIP_BYTE_COUNTS, PLANAR_CONFIG, PREDICTOR, SAMPLE_FORMAT = 279, 284, 317, 339
MODEL_PIXEL_SCALE, MODEL_TIEPOINT, GEO_KEY_DIRECTORY = 33550, 33922, 34735
# GeoKeys: model type, raster type, projected coordinate system.
GT_MODEL_TYPE, GT_RASTER_TYPE, PROJECTED_CS_TYPE = 1024, 1025, 3072
NO_COMPRESSION, DEFLATE, DEFLATE_OLD = 1, 8, 32946
NO_PREDICTOR, ROW_DIFFERENCES = 1, 2
_SHORT, _LONG, _DOUBLE = 3, 4, 12
_TYPE_SIZE = {1: 1, 2: 1, 3: 2, 4: 4, 5: 8, 11: 4, 12: 8, 16: 8}
_TYPE_CODE = {1: "B", 2: "c", 3: "H", 4: "I", 5: "II", 11: "f", 12: "d", 16: "Q"}


class TiffError(ValueError):
    pass


def encode(values: np.ndarray, x0: float, y0: float, dx: float, dy: float, epsg: int,
           deflate: bool = False) -> bytes:
    """A GeoTIFF of a 2-D uint16 or float32 array with origin (x0, y0) and cells dx, dy."""
    height, width = values.shape
    if values.dtype == np.uint16:
        bits, fmt = 16, 1
    elif values.dtype == np.float32:
        bits, fmt = 32, 3
    else:
        raise TiffError("only uint16 and float32 rasters are written")
    data = values.astype(values.dtype.newbyteorder("<")).tobytes()
    if deflate:
        data = zlib.compress(data, 6)
    geokeys = [1, 1, 0, 3, GT_MODEL_TYPE, 0, 1, 1, GT_RASTER_TYPE, 0, 1, 1,
               PROJECTED_CS_TYPE, 0, 1, int(epsg)]
    entries = [
        (IMAGE_WIDTH, _LONG, [width]), (IMAGE_LENGTH, _LONG, [height]),
        (BITS_PER_SAMPLE, _SHORT, [bits]), (COMPRESSION, _SHORT, [DEFLATE if deflate else NO_COMPRESSION]),
        (PHOTOMETRIC, _SHORT, [1]), (STRIP_OFFSETS, _LONG, [0]), (SAMPLES_PER_PIXEL, _SHORT, [1]),
        (ROWS_PER_STRIP, _LONG, [height]), (STRIP_BYTE_COUNTS, _LONG, [len(data)]),
        (PLANAR_CONFIG, _SHORT, [1]), (SAMPLE_FORMAT, _SHORT, [fmt]),
        (MODEL_PIXEL_SCALE, _DOUBLE, [float(dx), float(abs(dy)), 0.0]),
        (MODEL_TIEPOINT, _DOUBLE, [0.0, 0.0, 0.0, float(x0), float(y0), 0.0]),
        (GEO_KEY_DIRECTORY, _SHORT, geokeys),
    ]
    ifd_offset = 8
    ifd_size = 2 + 12 * len(entries) + 4
    extra_offset = ifd_offset + ifd_size
    extra = b""
    packed = []
    for tag, typ, vals in entries:
        raw = struct.pack("<" + _TYPE_CODE[typ] * len(vals), *vals)
        packed.append([tag, typ, len(vals), raw])
    data_offset = extra_offset + sum(len(r) for *_, r in packed if len(r) > 4)
    out_entries = b""
    for tag, typ, count, raw in packed:
        if tag == STRIP_OFFSETS:
            raw = struct.pack("<I", data_offset)
        if len(raw) <= 4:
            field = raw.ljust(4, b"\0")
        else:
            field = struct.pack("<I", extra_offset + len(extra))
            extra += raw
        out_entries += struct.pack("<HHI", tag, typ, count) + field
    header = b"II" + struct.pack("<HI", 42, ifd_offset)
    ifd = struct.pack("<H", len(entries)) + out_entries + struct.pack("<I", 0)
    return header + ifd + extra + data


def decode(blob: bytes) -> dict:
    """Array and georeferencing of a one-band strip GeoTIFF; raises TiffError."""
    if len(blob) < 8 or blob[:2] not in (b"II", b"MM"):
        raise TiffError("not a TIFF")
    bo = "<" if blob[:2] == b"II" else ">"
    magic, ifd = struct.unpack(bo + "HI", blob[2:8])
    if magic != 42:
        raise TiffError("not a classic TIFF")
    if ifd + 2 > len(blob):
        raise TiffError("truncated directory")
    (count,) = struct.unpack(bo + "H", blob[ifd:ifd + 2])
    tags: dict[int, tuple] = {}
    for i in range(count):
        pos = ifd + 2 + 12 * i
        if pos + 12 > len(blob):
            raise TiffError("truncated directory")
        tag, typ, n = struct.unpack(bo + "HHI", blob[pos:pos + 8])
        if typ not in _TYPE_SIZE:
            continue
        size = _TYPE_SIZE[typ] * n
        if size <= 4:
            raw = blob[pos + 8:pos + 8 + size]
        else:
            (off,) = struct.unpack(bo + "I", blob[pos + 8:pos + 12])
            raw = blob[off:off + size]
            if len(raw) < size:
                raise TiffError("truncated tag")
        code = _TYPE_CODE[typ]
        tags[tag] = struct.unpack(bo + code * n, raw) if typ != 2 else (raw,)
    try:
        width, height = tags[IMAGE_WIDTH][0], tags[IMAGE_LENGTH][0]
        bits = tags.get(BITS_PER_SAMPLE, (1,))[0]
        comp = tags.get(COMPRESSION, (1,))[0]
        fmt = tags.get(SAMPLE_FORMAT, (1,))[0]
        offsets, counts = tags[STRIP_OFFSETS], tags[STRIP_BYTE_COUNTS]
        scale, tie = tags[MODEL_PIXEL_SCALE], tags[MODEL_TIEPOINT]
    except KeyError as exc:
        raise TiffError(f"missing tag {exc}") from None
    if tags.get(SAMPLES_PER_PIXEL, (1,))[0] != 1:
        raise TiffError("only one band is supported")
    if (bits, fmt) == (16, 1):
        dtype = np.dtype(bo + "u2")
    elif (bits, fmt) == (32, 3):
        dtype = np.dtype(bo + "f4")
    else:
        raise TiffError("unsupported sample type")
    parts = []
    for off, n in zip(offsets, counts):
        chunk = blob[off:off + n]
        if len(chunk) < n:
            raise TiffError("truncated strip")
        if comp in (DEFLATE, DEFLATE_OLD):
            try:
                chunk = zlib.decompress(chunk)
            except zlib.error as exc:
                raise TiffError(f"bad deflate data: {exc}") from None
        elif comp != NO_COMPRESSION:
            raise TiffError("unsupported compression")
        parts.append(chunk)
    data = b"".join(parts)
    need = width * height * dtype.itemsize
    if len(data) < need:
        raise TiffError("image data too short")
    arr = np.frombuffer(data[:need], dtype=dtype).reshape(height, width)
    predictor = tags.get(PREDICTOR, (NO_PREDICTOR,))[0] if comp != NO_COMPRESSION else NO_PREDICTOR
    if predictor == ROW_DIFFERENCES:
        # Each cell is stored as its difference from the one before, as whole numbers that wrap around.
        whole = np.dtype(f"u{dtype.itemsize}")
        steps = arr.view(whole.newbyteorder(bo)).astype(whole)
        arr = np.cumsum(steps, axis=1, dtype=whole).view(dtype.newbyteorder("="))
    elif predictor != NO_PREDICTOR:
        raise TiffError("unsupported predictor")
    epsg = None
    keys = tags.get(GEO_KEY_DIRECTORY)
    if keys and len(keys) >= 4:
        for k in range(keys[3]):
            key_id, loc, _n, val = keys[4 + 4 * k: 8 + 4 * k]
            if key_id == PROJECTED_CS_TYPE and loc == 0:
                epsg = int(val)
    return {"values": arr, "width": int(width), "height": int(height),
            "x0": float(tie[3] - tie[0] * scale[0]), "y0": float(tie[4] + tie[1] * scale[1]),
            "dx": float(scale[0]), "dy": -float(scale[1]), "epsg": epsg}
