"""Groups of descriptors and contact sheets, against plain versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from imageframe.operators import grouping
from imageframe.plans import sheets
from imageframe.session import read_table
from imageframe.sources.images import decodable_stored, usable


def plain_cost(vectors: np.ndarray, k: int, seed: int) -> float:
    """Sum of squared distances that k-means reaches from random vectors."""
    centres = vectors[np.random.default_rng(seed).choice(len(vectors), k, replace=False)]
    for _ in range(100):
        nearest = ((vectors[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([vectors[nearest == i].mean(0) if (nearest == i).any() else centres[i] for i in range(k)])
    return ((vectors[:, None] - centres) ** 2).sum(2).min(1).sum()


def test_centres_beyond_the_sample_and_of_few_vectors(spark, monkeypatch):
    monkeypatch.setattr(grouping, "SAMPLE", 12)
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.normal(at, 0.1, (60, 2)) for at in ((0, 0), (9, 0), (0, 9), (9, 9))])
    rows = lambda v: spark.createDataFrame([(x.tolist(),) for x in v], "descriptor array<double>").repartition(3)
    found = grouping.find_centres(rows(vectors), 4)
    assert np.allclose(found, sorted(vectors.reshape(4, 60, 2).mean(1).tolist()))
    assert grouping.find_centres(rows(np.array([[2.0], [1.0], [2.0]])), 4).tolist() == [[1.0], [2.0]]
    assert len(grouping.find_centres(rows(vectors).limit(0), 4)) == 0


def shrunk(picture: np.ndarray, wide: int, high: int) -> np.ndarray:
    """Means over areas, by repeating each pixel until the parts are whole."""
    rows = np.repeat(picture.astype(float), high, 0).reshape(high, len(picture), *picture.shape[1:]).mean(1)
    return np.repeat(rows, wide, 1).reshape(high, wide, picture.shape[1], 3).mean(2)


def test_sheets_hold_every_picture_in_order(spark, small_dir, tmp_path):
    stored = read_table(spark, small_dir, "stored_images")
    rows = sheets.contact_sheets(spark, small_dir, str(tmp_path / "out")).collect()
    pictures = {}
    for r in decodable_stored(stored).orderBy("collection", "ordinal", "image_id").toLocalIterator():
        pictures.setdefault(r.collection, []).append((r.image_id, np.frombuffer(r.dec_pixels, np.uint8).reshape(r.height, r.width, 3)))
    drawn = {(r.path, r.width, r.height): r.pixels for r in usable(
        spark.createDataFrame([(f"{r.collection}/{r.sheet}", r.content) for r in rows], "path string, content binary")).collect()}
    assert {(r.collection, r.sheet) for r in rows} == {(c, i // 100) for c, all_ in pictures.items() for i in range(len(all_))}
    for r in rows:
        expected, sheet = pictures[r.collection][100 * r.sheet :][:100], np.zeros((640, 640, 3))
        assert r.image_ids == [image_id for image_id, _ in expected]
        for i, (_, picture) in enumerate(expected):
            high, wide = picture.shape[:2]
            if max(high, wide) > 64:
                wide, high = (max(1, 64 * side // max(picture.shape[:2])) for side in (wide, high))
                picture = shrunk(picture, wide, high)
            top, left = 64 * (i // 10), 64 * (i % 10)
            sheet[top : top + high, left : left + wide] = picture
        got = np.frombuffer(drawn[f"{r.collection}/{r.sheet}", 640, 640], np.uint8).reshape(640, 640, 3)
        assert np.abs(got - sheet).max() <= 0.5 + 1e-9
    assert len(list((tmp_path / "out").iterdir())) == len(rows)
    with pytest.raises(FileExistsError):
        sheets.contact_sheets(spark, small_dir, str(tmp_path / "out"))


def test_a_collection_fills_several_sheets(spark, small_dir):
    one = decodable_stored(read_table(spark, small_dir, "stored_images")).limit(1).select("width", "height", "content")
    many = one.crossJoin(spark.range(205)).select(
        F.lit("many").alias("collection"), F.col("id").alias("ordinal"), F.format_string("i%03d", "id").alias("image_id"), "width", "height", "content")
    found = {r.sheet: r.image_ids for r in sheets.make_sheets(many).collect()}
    assert found == {n: [f"i{i:03d}" for i in range(100 * n, min(100 * n + 100, 205))] for n in range(3)}
