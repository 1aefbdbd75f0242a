"""Exported files and stored channels against pixels worked out in NumPy."""

import os
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from imageframe.plans import collections, rasters
from imageframe.sources.filesink import write_files

CHANNELS = {1: 0, 2: 4, 3: 2, 4: 6}  # PNG colour type by number of channels


def _png(pixels: np.ndarray, extra: bytes = b"") -> bytearray:
    height, width, bands = pixels.shape
    chunk = lambda kind, data: struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    header = struct.pack(">IIBBBBB", width, height, 8, CHANNELS[bands], 0, 0, 0)
    rows = b"".join(b"\0" + row.tobytes() for row in pixels)
    return bytearray(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + (chunk(b"tRNS", extra) if extra else b"")
                     + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b""))


def _image(bands: int) -> np.ndarray:
    return np.random.default_rng(bands).integers(0, 256, (5, 7, bands)).astype(np.uint8)


def test_stored_channels_are_kept(spark, tmp_path):
    rows = [(f"{n}.png", _png(_image(n))) for n in CHANNELS]
    rows += [("key.png", _png(_image(3), b"\0\1\0\2\0\3")), ("grey.ppm", bytearray(b"P6 1 1 255\nabc")), ("bad", bytearray(b"no image"))]
    spark.createDataFrame(rows, "path string, content binary").write.parquet(f"{tmp_path}/image_files.parquet")
    got = {r.path: r for r in rasters.decode_unchanged(spark, str(tmp_path)).collect()}
    for n in CHANNELS:
        assert (got[f"{n}.png"].bands, got[f"{n}.png"].pixels) == (n, _image(n).ravel().tolist())
    assert (got["key.png"].bands, got["key.png"].pixels) == (3, _image(3).ravel().tolist())
    assert (got["grey.ppm"].bands, got["grey.ppm"].pixels) == (3, [97, 98, 99])
    assert got["bad"].error and got["bad"].bands is got["bad"].pixels is None
    rgb = {r.path: r.pixels for r in rasters.decode_images(spark, str(tmp_path)).collect()}
    assert rgb["2.png"] == np.repeat(_image(2)[:, :, :1], 3, 2).ravel().tolist()
    assert rgb["4.png"] == _image(4)[:, :, :3].ravel().tolist()


def test_exported_files_hold_the_stored_pixels(spark, tmp_path):
    sources = ["http://h/a.b.png", "x\\a.b.jpg", "/one", "/.hidden", None]
    rows = [(f"i{k}", 7, 5, None if s is None else '{"source": "%s"}' % s.replace("\\", "\\\\"), _png(_image(3))) for k, s in enumerate(sources)]
    spark.createDataFrame(rows, "image_id string, width int, height int, meta_json string, content binary").write.parquet(
        f"{tmp_path}/stored_images.parquet")
    out = f"{tmp_path}/out"
    got = {r.image_id: r for r in collections.export_images(spark, str(tmp_path), "ppm", out).collect()}
    assert set(got) == {"i0", "i1", "i2"} and got["i2"].file_name == "one.ppm"
    assert got["i0"].file_name.startswith("a.b-") and got["i0"].file_name != got["i1"].file_name
    assert sorted(os.listdir(out)) == sorted(r.file_name for r in got.values())
    for r in got.values():
        with open(f"{out}/{r.file_name}", "rb") as written:
            assert written.read() == bytes(r.content) == b"P6\r7 5\r255\r" + _image(3).tobytes()
    with pytest.raises(FileExistsError):
        collections.export_images(spark, str(tmp_path), "png", out)
    with pytest.raises(ValueError):
        collections.export_images(spark, str(tmp_path), "gif")


def test_pairs_of_one_name(spark, tmp_path):
    rows = [("a/x", _png(_image(3))), ("b/x", _png(_image(3))), ("c/x", bytearray(b"no image")), ("c/y", _png(_image(3))), ("d/x", _png(_image(1)))]
    spark.createDataFrame(rows, "path string, content binary").write.parquet(f"{tmp_path}/image_files.parquet")
    got = {(r.left_path, r.right_path): r.equal for r in rasters.compare_images(spark, str(tmp_path)).collect()}
    assert got == {("a/x", "b/x"): True, ("a/x", "d/x"): False, ("b/x", "d/x"): False}
    total = rasters.add_images(spark, str(tmp_path)).filter(F.col("right_path") == "b/x").first().pixels
    assert np.allclose(total, _image(3).ravel() / 255 * 2, atol=1e-6)


def test_failed_exports_leave_nothing_and_overwriting_leaves_no_old_files(spark, tmp_path):
    rows = lambda names: spark.createDataFrame([(n, bytearray(n.encode())) for n in names], "file_name string, content binary").repartition(3)
    out = f"{tmp_path}/out"
    with pytest.raises(Exception, match="not a file name"):
        write_files(rows([f"f{i}" for i in range(20)] + ["a/b"]), out)
    assert os.listdir(tmp_path) == []
    write_files(rows(["a", "b"]), out)
    with pytest.raises(Exception, match="export folder exists"):
        write_files(rows(["c"]), out)
    with pytest.raises(Exception, match="not a file name"):
        write_files(rows(["c", ".."]), out, overwrite=True)
    assert sorted(os.listdir(out)) == ["a", "b"]
    write_files(rows(["c"]), out, overwrite=True)
    assert os.listdir(out) == ["c"]
    kept = [n for n in os.listdir(tmp_path) if n != "out"]
    assert len(kept) == 1 and sorted(os.listdir(tmp_path / kept[0])) == ["a", "b"]
    write_files(rows(["c"]).limit(0), f"{tmp_path}/none")
    assert os.listdir(f"{tmp_path}/none") == []


def test_image_bytes_stay_in_place_while_names_are_settled(spark, small_dir):
    files = collections.export_files(spark.read.parquet(f"{small_dir}/stored_images.parquet"), "jpeg")
    plan = files._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert files.select("file_name").distinct().count() == files.count() > 0
