"""Queries over image files and stored collections against values worked out in NumPy, on pictures made up here."""

import hashlib
import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_exports import _png
from imageframe.plans import collections, rasters

BAD = bytearray(b"no image")  # made up for the test
S = "hdfs://store/cam/"


def _ppm(pixels):
    return bytearray(b"P6 %d %d 255\n" % (pixels.shape[1], pixels.shape[0]) + pixels.tobytes())


@pytest.fixture(scope="module")
def pictures():
    """Path to (samples as stored, file bytes): colour, grey, transparent, small and repeated pictures."""
    rng = np.random.default_rng(4)
    smooth = lambda h, w, bands: np.clip(np.add.outer(np.arange(h), np.arange(w))[:, :, None] * 2 % 256 // rng.integers(1, 5, bands)
                                         + rng.integers(0, 6, (h, w, bands)), 0, 255).astype(np.uint8)
    made = {f"{S}a/x.png": smooth(40, 50, 3), f"{S}b/x.png": smooth(40, 50, 3), f"{S}c/x.png": smooth(9, 3, 3), f"{S}a/grey.jpg": smooth(64, 70, 1),
            f"{S}a/clear.png": smooth(66, 65, 4), f"{S}b/wide.PNG": smooth(70, 90, 3)}
    files = {path: (pixels, _png(pixels)) for path, pixels in made.items()}
    files[f"{S}a/y.ppm"] = made[f"{S}a/x.png"], _ppm(made[f"{S}a/x.png"])
    files[f"{S}c/copy"] = files[f"{S}b/wide.PNG"]
    return files


@pytest.fixture(scope="module")
def data(spark, pictures, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    files = [(p, b) for p, (_, b) in pictures.items()] + [("bad.jpg", BAD), ("empty.png", bytearray())]
    spark.createDataFrame(files, "path string, content binary").repartition(3).write.parquet(f"{root}/image_files.parquet")
    names = [("x.png", 1), (" y.ppm ", 2), ("y.ppm", 2), ("grey.jpg", 1), ("clear.png", 1), ("clear.png", 2), ("wide.PNG", 2), ("wide.PNG", None), ("gone", 1)]
    spark.createDataFrame(names, "name string, class_id int").write.parquet(f"{root}/image_classes.parquet")
    meta = ['{"source":"s 1","owner":"me"}', None, '{"source":', '{"owner":"é\\"","a":"1"}', '{"source":"http://h/q.jpg"}', "{}", '{"source":"s 1"}', '{"source":null}']
    rows = [(f"c#{i}", "odd" if i % 2 else "even", i // 2, None if i == 1 else f"src{i}", ["JPEG", "PNG", "PPM", "UNDEFINED"][i % 4], "RGB",
             p.shape[1] + (i == 5), p.shape[0], 3, m, {"Model": "Cam "} if i % 3 else None, b)
            for i, ((p, b), m) in enumerate(zip(pictures.values(), meta))]
    rows += [("c#8", "odd", 9, "s", "PNG", "RGB", 4000, 70, 3, None, None, BAD), ("c#9", "bad", 0, None, "PNG", "RGB", 70, 70, 3, "{}", {}, BAD)]
    spark.createDataFrame(rows, "image_id string, collection string, ordinal long, source string, format string, color_space string, width int, "
                          "height int, bands int, meta_json string, exif map<string,string>, content binary").write.parquet(f"{root}/stored_images.parquet")
    rng = np.random.default_rng(9)
    vectors = [(f"v{i:02}", v.tolist()) for i, v in enumerate(rng.random((40, 32)) * np.linspace(1, 3, 32))]
    vectors += [("w0", None), ("w1", []), ("w2", [1.0] * 16), ("w3", vectors[3][1]), ("a0", [0.0] * 16)]
    spark.createDataFrame(vectors, "image_id string, descriptor array<double>").write.parquet(f"{root}/image_descriptors.parquet")
    return str(root)


def _rgb(pixels):
    return np.repeat(pixels[:, :, :1], 3, 2) if pixels.shape[2] < 3 else pixels[:, :, :3]


def _grey(pixels):
    if pixels.shape[2] < 3:
        return pixels[:, :, 0].astype(int)
    r, g, b = np.moveaxis(pixels.astype(int), 2, 0)[:3]
    return (299 * r + 587 * g + 114 * b + 500) // 1000


def _histogram(pixels, bins):
    grey = _grey(pixels).ravel()
    return np.bincount(grey * bins // 256, minlength=bins) / grey.size


def _by_path(rows):
    return {r.path: r for r in rows.collect()}


def test_rasters_match_numpy(spark, data, pictures):
    jobs = {
        rasters.srgb_to_linear: lambda p: np.where(_rgb(p) / 255 <= 0.04045, _rgb(p) / 255 / 12.92, ((_rgb(p) / 255 + 0.055) / 1.055) ** 2.4),
        rasters.offset_images: lambda p: _rgb(p) / 255 + 0.1,
        rasters.scale_images: lambda p: _rgb(p) / 255 * 0.5,
        rasters.to_luminance: lambda p: _rgb(p) @ [0.30, 0.59, 0.11] if p.shape[2] > 2 else p[:, :, 0],
    }
    for job, expected in jobs.items():
        got = _by_path(job(spark, data))
        assert set(got) == set(pictures)
        for path, (pixels, _) in pictures.items():
            assert np.allclose(got[path].pixels, expected(pixels).ravel(), atol=2e-5 * (255 if job is rasters.to_luminance else 1)), job.__name__


def test_grey_and_bytes_match_numpy(spark, data, pictures):
    grey, converted = _by_path(rasters.decode_gray(spark, data)), _by_path(rasters.convert_pixels(spark, data))
    prints, heads = _by_path(rasters.fingerprint_images(spark, data)), _by_path(rasters.probe_headers(spark, data))
    previews = _by_path(rasters.preview_images(spark, data))
    assert len(grey) == len(prints) == len(heads) == len(pictures) + 2 and set(previews) == set(converted) == set(pictures)
    for path in ("bad.jpg", "empty.png"):
        assert grey[path].error and grey[path].pixels is prints[path].sha1_samples is heads[path].format is heads[path].bands is None
    for path, (pixels, content) in pictures.items():
        h, w, _ = pixels.shape
        assert (grey[path].width, grey[path].height) == (w, h)
        # Weighted sums are double-precision numbers, so one that is exactly a half may round either way.
        differ = np.array(grey[path].pixels) != _grey(pixels).ravel()
        assert not differ.any() or set(_rgb(pixels).reshape(-1, 3)[differ].astype(int) @ [299, 587, 114] % 1000) == {500}
        assert prints[path].sha1_bytes == hashlib.sha1(content).hexdigest()
        assert prints[path].sha1_samples == hashlib.sha1(_rgb(pixels).tobytes()).hexdigest()
        assert heads[path][1:] == ("PPM" if path.endswith("ppm") else "PNG", w, h, 3)
        first = " ".join("(%d %d %d)" % tuple(p) for p in _rgb(pixels).reshape(-1, 3)[:10])
        assert previews[path].preview == f"ByteImage: {w} x {h} x 3 [{first}]"
        floats = (_rgb(pixels).ravel() / 255).astype(np.float32)
        assert np.allclose(converted[path].as_float, floats) and np.abs(np.array(converted[path].as_byte) - _rgb(pixels).ravel()).max() <= 1


def test_crops_and_encoded_copies(spark, data, pictures):
    crops = _by_path(rasters.crop_images(spark, data))
    for path, (pixels, _) in pictures.items():
        if min(pixels.shape[:2]) >= 40:
            assert crops[path].pixels == _rgb(pixels)[8:40, 8:40].ravel().tolist() and not crops[path].error
        else:
            assert crops[path].pixels is None and crops[path].error
    rasters.transcode_png(spark, data).write.parquet(f"{data}/again/image_files.parquet")
    assert {p: r.pixels for p, r in _by_path(rasters.decode_images(spark, f"{data}/again")).items()} == {
        p: _rgb(pixels).ravel().tolist() for p, (pixels, _) in pictures.items()}
    audit = rasters.jpeg_export_audit(spark, data).collect()
    assert len(audit) == len(pictures) and all(r.passed and (r.psnr is None or r.psnr >= 30) for r in audit)


def test_pairs_by_name(spark, data, pictures):
    a, b, c = (pictures[f"{S}{d}/x.png"][0].astype(float) for d in "abc")
    noise = {(r.left_path[-7], r.right_path[-7]): r for r in rasters.image_psnr(spark, data).collect()}
    assert math.isclose(noise["a", "b"].psnr, 10 * math.log10(255**2 / ((a - b) ** 2).mean()), rel_tol=1e-9)
    assert set(noise) == {("a", "b"), ("a", "c"), ("b", "c")} and noise["a", "c"].psnr is None and noise["a", "c"].passed is False
    product = {(r.left_path[-7], r.right_path[-7]): r for r in rasters.multiply_images(spark, data).collect()}
    assert np.allclose(product["a", "b"].pixels, (a / 255 * b / 255).ravel(), atol=1e-6)
    assert product["b", "c"].pixels is None and product["b", "c"].error


def _meta(text):
    try:
        return json.loads(text) if text else None
    except ValueError:
        return None


def _line(r, decodes):
    show = lambda v: "null" if v is None else v
    return (f"{r.width}x{r.height}\t({show((_meta(r.meta_json) or {}).get('source'))})\t  {show((r.exif or {}).get('Model'))}" if decodes
            else "Failed to decode image data.")


def test_reports_and_metadata(spark, data, tmp_path):
    stored = {r.image_id: r for r in spark.read.parquet(f"{data}/stored_images.parquet").collect()}
    good = {i for i in stored if i not in ("c#5", "c#8", "c#9")}  # c#5 is stored with another width
    lines = {i: _line(r, i in good) for i, r in stored.items()}
    text = lambda folder: sorted(line.removesuffix("\n") for n in os.listdir(folder) if n.startswith("part-") for line in open(f"{folder}/{n}", encoding="utf-8"))
    assert dict(map(tuple, collections.dump_report(spark, data, f"{tmp_path}/report").collect())) == lines
    assert text(f"{tmp_path}/report") == sorted(f"1\t{line}" for line in lines.values())
    culled = dict(map(tuple, collections.cull_and_dump(spark, data, source="s 1", out_path=f"{tmp_path}/culled").collect()))
    assert culled == {i: line for i, line in lines.items() if i not in ("c#0", "c#6", "c#8")}
    assert {r.image_id: r.status == "good" for r in collections.split_corrupt(spark, data, f"{tmp_path}/split").collect()} == {i: i in good for i in stored}
    assert {r.image_id for r in spark.read.parquet(f"{tmp_path}/split/good").collect()} == good
    counts = {r.collection: (r.records, r.decodable) for r in collections.count_images(spark, data).collect()}
    assert counts == {"even": (4, 4), "odd": (5, 3), "bad": (1, 0)}
    codes = {"UNDEFINED": 0, "JPEG": 1, "PNG": 2, "PPM": 3}
    for r in collections.collection_info(spark, data).collect():
        s = stored[r.image_id]
        assert tuple(r)[1:] == (s.collection, s.ordinal, s.width, s.height, codes[s.format], _meta(s.meta_json), s.exif)
    for r in collections.lookup_metadata(spark, data).collect():
        m, s = _meta(stored[r.image_id].meta_json) or {}, stored[r.image_id]
        assert tuple(r)[1:] == (m.get("source"), m.get("owner"), (s.exif or {}).get("Model"))
    for r in collections.tag_images(spark, data).collect():
        assert r.meta == {**(_meta(stored[r.image_id].meta_json) or {}), "reviewed": "yes", "owner": "archive"}
    assert {json.dumps(r.meta) for r in collections.tag_images(spark, data, {"k": "v"}, replace=True).collect()} == {'{"k": "v"}'}
    for r in collections.metadata_json(spark, data).collect():
        m = _meta(stored[r.image_id].meta_json)
        assert r.meta == m and r.json == (None if m is None else json.dumps(m, sort_keys=True, ensure_ascii=False, separators=(",", ":")))


def test_stored_tables_come_back_unchanged(spark, data, tmp_path):
    stored = spark.read.parquet(f"{data}/stored_images.parquet")
    key = lambda r: r.image_id
    rows = sorted(collections.write_image_table(spark, data, f"{tmp_path}/copy").collect(), key=key)
    assert rows == sorted(stored.collect(), key=key)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        collections.write_image_table(spark, data, f"{tmp_path}/copy")
    assert collections.write_image_table(spark, data, f"{tmp_path}/copy", overwrite=True).count() == len(rows)
