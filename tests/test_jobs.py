"""Spark jobs on small rows built by the tests, including broken and repeated rows."""

import os
import struct
import tempfile
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from imageframe.functions import codec
from imageframe.operators.ordinals import number_rows, number_within
from imageframe.sources import containers
from imageframe.streaming import jobs


def _png(spark, rgb: np.ndarray) -> bytes:
    h, w, _ = rgb.shape
    df = spark.createDataFrame([(bytearray(rgb.tobytes()), w, h)], "p binary, w int, h int")
    return bytes(df.select(codec.encode_png(F.col("p"), F.col("w"), F.col("h"))).first()[0])


def _stored_rows(spark):
    rng = np.random.default_rng(7)
    images = [rng.integers(0, 256, size=(h, w, 3)).astype(np.uint8) for h, w in [(64, 64), (80, 97), (130, 70)]]
    rows = []
    for k, img in enumerate(images):
        rows.append((f"c#{k}", img.shape[1], img.shape[0], _png(spark, img)))
    small = rng.integers(0, 256, size=(20, 90, 3)).astype(np.uint8)
    rows.append(("c#3", 90, 20, _png(spark, small)))  # too small
    rows.append(("c#4", 64, 64, b"\x89PNG\r\n\x1a\nbroken"))  # corrupt, made up for the test
    rows.append(("c#5", 65, 64, _png(spark, images[0])))  # stored size disagrees with the bytes
    df = spark.createDataFrame(rows, "image_id string, width int, height int, content binary")
    return df, images


def test_number_rows_is_gap_free_and_ordered(spark):
    keys = ["b", "a", "é", "B", "a2", "", "z", "Z"] * 3
    df = spark.createDataFrame([(k + str(i),) for i, k in enumerate(keys)], "path string")
    got = sorted((r["ordinal"], r["path"]) for r in number_rows(df, ["path"], partitions=3).collect())
    assert [o for o, _ in got] == list(range(len(keys)))
    assert [p for _, p in got] == sorted(p for p, in [(k + str(i),) for i, k in enumerate(keys)])


def test_number_within_restarts_per_group(spark):
    rows = [("f1", "b"), ("f1", "a"), ("f2", "c"), ("f1", "c"), ("f2", "a")]
    df = spark.createDataFrame(rows, "folder string, path string")
    got = {(r["folder"], r["path"]): r["pos"] for r in number_within(df, ["folder"], ["path"], "pos").collect()}
    assert got == {("f1", "a"): 0, ("f1", "b"): 1, ("f1", "c"): 2, ("f2", "a"): 0, ("f2", "c"): 1}


def test_scan_bundle_reads_every_record(spark):
    root = tempfile.mkdtemp(prefix="bundle-")
    path = os.path.join(root, "trip")
    images = [b"\xff\xd8\xff" + bytes([i]) * (i + 1) for i in range(7)]
    with open(path + ".dat", "wb") as data, open(path, "wb") as index:
        index.write(struct.pack(">Iqqi", containers.BUNDLE_SIGNATURE, 0, 0, 0))
        end = 0
        for i, img in enumerate(images):
            meta = ('{"source":"s%d"}' % i).encode() if i % 2 == 0 else b""
            header = struct.pack(">iiiiii", 1, 2, i + 1, 2, 1, len(meta)) + meta
            rec = struct.pack(">iii", len(header), len(img), 1) + header + img
            data.write(rec)
            end += len(rec)
            index.write(struct.pack(">q", end))
    got = {r["ordinal"]: r for r in containers.scan_bundle(spark, ["file://" + path], partitions=3).collect()}
    assert sorted(got) == list(range(7))
    for i, img in enumerate(images):
        r = got[i]
        assert bytes(r["content"]) == img and r["width"] == i + 1 and r["color_space"] == "LUM"
        assert r["image_id"] == f"trip#{i}" and r["source"] == (f"s{i}" if i % 2 == 0 else None)


def test_sequence_files_round_trip_exact_bytes(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="seq-"), "out")
    rows = [("a.jpg", b""), ("a.jpg", b"\x00\x01"), ("b", b"x" * 1000)]
    containers.write_sequence_images(spark.createDataFrame(rows, "name string, content binary"), target)
    back = sorted((r["name"], bytes(r["content"])) for r in containers.read_sequence_images(spark, target).collect())
    assert back == sorted(rows)


def test_descriptor_stream_restarts_without_repeats(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, target, ck = (os.path.join(root, n) for n in ("landing", "index", "ck"))
    png = _png(spark, np.full((4, 4, 3), 200, dtype=np.uint8))
    schema = "path string, modification_time timestamp, length long, content binary"
    t = datetime(2024, 1, 1)
    for wave in range(2):
        spark.createDataFrame([(f"/d/f{wave}-{i}.png", t, len(png), png) for i in range(3)] +
                              [(f"/d/bad{wave}.png", t, 3, b"abc")], schema).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).parquet(landing)
        q = jobs.descriptor_index_stream(stream, target, ck, available_now=True)
        q.awaitTermination()
    rows = spark.read.parquet(target).collect()
    assert sorted(r["path"] for r in rows) == sorted(f"/d/f{w}-{i}.png" for w in range(2) for i in range(3))
    assert all(abs(sum(r["descriptor"]) - 1) < 1e-12 and len(r["descriptor"]) == 16 for r in rows)
