import base64
import json
import struct
import time
import zlib

import numpy as np
import pytest

from littoral.functions import png
from littoral.operators import messages as M


def filtered_png(rgba: np.ndarray, filters) -> bytes:
    """A PNG whose rows use the given filter types (a test-side encoder)."""
    h, w, _ = rgba.shape
    bpp, stride = 4, w * 4
    raw = rgba.reshape(h, stride).astype(np.int32)
    out = bytearray()
    prev = np.zeros(stride, dtype=np.int32)
    for y in range(h):
        f = filters[y % len(filters)]
        line = raw[y]
        left = np.concatenate([np.zeros(bpp, dtype=np.int32), line[:-bpp]])
        upleft = np.concatenate([np.zeros(bpp, dtype=np.int32), prev[:-bpp]])
        if f == 0:
            pred = np.zeros(stride, dtype=np.int32)
        elif f == 1:
            pred = left
        elif f == 2:
            pred = prev
        elif f == 3:
            pred = (left + prev) >> 1
        else:
            p = left + prev - upleft
            pa, pb, pc = np.abs(p - left), np.abs(p - prev), np.abs(p - upleft)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, upleft))
        out.append(f)
        out.extend(((line - pred) & 0xFF).astype(np.uint8).tobytes())
        prev = line

    def chunk(t, b):
        return struct.pack(">I", len(b)) + t + b + struct.pack(">I", zlib.crc32(t + b) & 0xFFFFFFFF)
    ihdr = struct.pack(">IIBBBBB", w, h, 8, 6, 0, 0, 0)
    return png.SIGNATURE + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(bytes(out))) + chunk(b"IEND", b"")


def test_all_row_filters_round_trip():
    rng = np.random.default_rng(3)
    img = rng.integers(0, 256, size=(9, 7, 4), dtype=np.uint8)
    for filters in ([0], [1], [2], [3], [4], [0, 1, 2, 3, 4]):
        assert np.array_equal(png.decode_rgba(filtered_png(img, filters)), img)
    assert np.array_equal(png.decode_rgba(png.encode_rgba(img)), img)


def test_batch_decode_equals_single_decode():
    rng = np.random.default_rng(5)
    imgs = [rng.integers(0, 256, size=(rng.integers(2, 9), rng.integers(2, 9), 4), dtype=np.uint8)
            for _ in range(12)]
    blobs = [filtered_png(im, [3, 4, 1, 2, 0][i % 5:] + [4]) for i, im in enumerate(imgs)]
    for im, out in zip(imgs, png.decode_many(blobs + [b"junk"])[:-1]):
        assert np.array_equal(out, im)
    assert isinstance(png.decode_many([b"junk"])[0], png.PngError)


def _b64(img):
    return base64.b64encode(png.encode_rgba(img)).decode()


def test_land_water_shares_worked_case(spark):
    img = np.zeros((2, 4, 4), dtype=np.uint8)
    img[..., 3] = 255
    img[0, 0:3] = 255
    img[1, 3] = 0  # transparent
    value = json.dumps({"countryCode": "DK", "locationName": "A", "geoPosition": {"lon": 1.0, "lat": 2.0},
                        "date": "2021-05-01", "image_bytes": _b64(img)}).encode()
    df = spark.createDataFrame([(0, 0, value)], "partition int, offset bigint, value binary")
    r = M.observations(M.analyze(df)).collect()[0]
    assert (r.land_squareMeters, r.water_squareMeters) == (40, 30)
    assert (r.land_percentage, r.water_percentage) == (0.5, 0.375)
    hist = {tuple(h.color): h.pixels for h in M.color_histogram(M.message_parse(df)).collect()}
    assert hist == {(0, 0, 0, 255): 4, (255, 255, 255, 255): 3, (0, 0, 0, 0): 1}


def test_bad_records_are_rejected_with_reasons(spark):
    good = {"countryCode": "DK", "locationName": "A", "geoPosition": {"lon": 1.0, "lat": 2.0},
            "date": "2021-05-01"}
    # made up for the test: malformed messages of each kind
    values = [b"{bad", json.dumps(good).encode(), json.dumps({**good, "image_bytes": "@@@"}).encode(),
              json.dumps({**good, "date": "2021-13-40", "image_bytes": "AAAA"}).encode(),
              json.dumps({**good, "image_bytes": base64.b64encode(b"not a png").decode()}).encode()]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset bigint, value binary")
    reasons = {r.offset: r.reason for r in M.rejects(M.analyze(df)).collect()}
    assert reasons == {0: "bad_json", 1: "missing_field", 2: "bad_base64", 3: "bad_date", 4: "bad_image"}


def test_grey_and_rgb_are_widened():
    grey = np.array([[0, 255]], dtype=np.uint8)
    rows = b"".join(b"\x00" + r.tobytes() for r in grey)

    def chunk(t, b):
        return struct.pack(">I", len(b)) + t + b + struct.pack(">I", zlib.crc32(t + b) & 0xFFFFFFFF)
    blob = (png.SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", 2, 1, 8, 0, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b""))
    out = png.decode_rgba(blob)
    assert out.tolist() == [[[0, 0, 0, 255], [255, 255, 255, 255]]]


def test_decoder_agrees_with_spark_image_source(spark, tmp_path):
    rng = np.random.default_rng(11)
    img = rng.integers(0, 256, size=(6, 5, 4), dtype=np.uint8)
    img[..., 3] = 255
    path = tmp_path / "m.png"
    path.write_bytes(filtered_png(img, [0, 1, 2, 3, 4]))
    row = spark.read.format("image").load(str(path)).select("image.*").collect()[0]
    jvm = np.frombuffer(row.data, dtype=np.uint8).reshape(row.height, row.width, row.nChannels)
    bgr = png.decode_rgba(path.read_bytes())[..., [2, 1, 0]]
    assert np.array_equal(jvm[..., :3], bgr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_keeps_every_record(spark, data_root, folder):
    import os
    root = os.path.join(data_root, folder)
    parsed = M.message_parse_job(spark, root)
    assert parsed.count() == M.read_messages(spark, root).count()
    measured = M.analyzed_observations_job(spark, root).count()
    rejected = M.message_rejects_job(spark, root).count()
    assert measured + rejected == parsed.count()


def test_shares_add_up_for_random_masks(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=15, deadline=None)
    @given(st.integers(1, 12), st.integers(1, 12), st.integers(0, 10_000))
    def check(w, h, seed):
        rng = np.random.default_rng(seed)
        img = np.zeros((h, w, 4), dtype=np.uint8)
        kind = rng.integers(0, 3, size=(h, w))
        img[kind == 1] = (255, 255, 255, 255)
        img[kind == 0] = (0, 0, 0, 255)
        blob = filtered_png(img, [int(rng.integers(0, 5))])
        summary = M.decode_histogram(base64.b64encode(blob).decode())
        counts = {tuple(c["color"]): c["pixels"] for c in summary["colors"]}
        land = counts.get((0, 0, 0, 255), 0)
        water = counts.get((255, 255, 255, 255), 0)
        assert land == int((kind == 0).sum()) and water == int((kind == 1).sum())
        assert sum(counts.values()) == w * h
    check()


def test_large_filtered_image_is_decoded_in_seconds():
    pixels = np.random.default_rng(5).integers(0, 256, (1200, 1200, 4))
    known = np.pad(pixels, ((1, 0), (1, 0), (0, 0)))
    left, up, corner = known[1:, :-1], known[:-1, 1:], known[:-1, :-1]
    to_left, to_up, to_corner = (np.abs(left + up - corner - p) for p in (left, up, corner))
    nearest = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
    rows = np.full((1200, 4801), 4, dtype=np.uint8)
    rows[:, 1:] = ((pixels - nearest) & 0xFF).reshape(1200, -1)
    start = time.process_time()
    decoded, = png.unfilter_many([{"width": 1200, "height": 1200, "bpp": 4, "rows": rows}])
    assert time.process_time() - start < 5
    assert np.array_equal(decoded, pixels.reshape(1200, -1))
