"""Look-alikes of other users and near copies, against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from imageframe.plans import lookalikes
from imageframe.session import read_table, scratch_path
from imageframe.sources.images import usable


def nearest_other(owners: list[tuple], users: list, vectors: np.ndarray, decimals: int) -> dict:
    """owner -> (owner of the nearest row of another user, distance); ties to the smaller owner."""
    out = {}
    for i, owner in enumerate(owners):
        far = np.round(np.abs(vectors - vectors[i]).sum(1), decimals)
        others = [(far[j], owners[j]) for j in range(len(owners)) if users[j] != users[i]]
        if others:
            distance, found = min(others)
            out[owner] = (found, round(float(distance), decimals))
    return out


def groups_of(close: np.ndarray) -> list[int]:
    """The smallest row that each row reaches over true entries of a symmetric matrix."""
    label = np.arange(len(close))
    while True:
        new = np.where(close, label, len(label)).min(1)
        if (new == label).all():
            return label.tolist()
        label = new


def test_photo_lookalikes_match_brute_force(spark, small_dir, tmp_path):
    pictures = usable(read_table(spark, small_dir, "image_files").select("path", "content")).filter("format in ('JPEG', 'PNG')").orderBy("path").collect()
    histograms, responses, lines = {}, [], []

    def line(photo: str, user: str, source: str, marker: str = "0") -> str:
        return "\t".join([photo, user, *[""] * 12, source, *[""] * 7, marker])

    # Made-up photos: every picture under one URL, listed by one to three users, one of them with many.
    for i, r in enumerate(pictures):
        url, kind = f"http://photos.example/{i}", {"JPEG": "image/jpeg", "PNG": "image/png"}[r.format]
        rgb = np.frombuffer(r.pixels, np.uint8).reshape(-1, 3).astype(float)
        grey = rgb[:, 0] if r.gray else np.floor(rgb @ [0.299, 0.587, 0.114] + 0.5)
        histograms[url] = np.bincount(grey.astype(int) // 16, minlength=16) / len(grey)
        responses += [(url, 2, kind, r.content), (url, 1, kind, b"older and broken")]
        lines += [line(f"p{i}", "crowd" if i % 3 else f"u{i % 4}", url)] + [line(f"q{i}", f"u{j}", url) for j in range(i % 3)]
    good = [text.split("\t") for text in lines]
    url, content = "http://photos.example/0", bytes(pictures[0].content)
    other = "image/png" if pictures[0].format == "JPEG" else "image/jpeg"
    responses += [("ftp://photos.example/a", 1, other, content), ("http://photos.example/wrong-type", 1, other, content),
                  ("http://photos.example/cut", 1, "image/png", content[:40]), ("http://photos.example/none", 1, "image/png", None)]
    lines += [lines[0], lines[1] + "\r", line("video", "u1", url, "1"), "too\tshort"] + [line("bad", "u2", r[0]) for r in responses[-4:]]
    spark.createDataFrame([("f", i, text) for i, text in enumerate(lines)], "file string, line_no long, line string").write.parquet(f"{tmp_path}/manifest_lines.parquet")
    spark.createDataFrame(responses, "url string, at long, content_type string, body binary").selectExpr(
        "url", "timestamp_seconds(at) AS fetched_at", "200 AS status", "content_type", "body", "CAST(NULL AS string) AS error",
    ).write.parquet(f"{tmp_path}/url_responses.parquet")

    found = lookalikes.photo_lookalikes(spark, str(tmp_path)).collect()
    owners = [(f[0], f[14], f[1]) for f in good]
    want = nearest_other(owners, [f[1] for f in good], np.array([histograms[f[14]] for f in good]), 9)
    assert len(found) == len(good)
    assert {(r.photo_id, r.source, r.user): ((r.neighbour_id, r.neighbour_source, r.neighbour_user), r.distance) for r in found} == want


def test_near_copies_keep_the_largest_picture(spark, small_dir):
    root = scratch_path(spark, "near-copies-test")
    files = read_table(spark, small_dir, "image_files")
    found = {r.path: r for r in lookalikes.near_copies(files, root).collect()}
    paths, sizes, signatures = [], [], []
    for r in usable(files.select("path", "content")).orderBy("path").toLocalIterator():
        rgb = np.frombuffer(r.pixels, np.uint8).reshape(r.height, r.width, 3).astype(float)
        grey = rgb[..., 0] if r.gray else np.floor(rgb @ [0.299, 0.587, 0.114] + 0.5)
        # Eight copies of each pixel in both directions make all cells whole.
        cells = np.repeat(np.repeat(grey, 8, 0), 8, 1).reshape(8, r.height, 8, r.width).mean((1, 3))
        paths.append(r.path), sizes.append(r.width * r.height), signatures.append(cells.ravel())
    signatures = np.array(signatures)
    label = groups_of(np.round(np.abs(signatures[:, None] - signatures).mean(2), 9) <= 5)
    assert sorted(found) == paths
    for i, path in enumerate(paths):
        members = [j for j in range(len(paths)) if label[j] == label[i]]
        kept = min(members, key=lambda j: (-sizes[j], paths[j]))
        assert (found[path].kept_path, found[path].group_size) == (paths[kept], len(members))
    kept = {r.source for r in spark.read.parquet(f"{root}/kept").select("source").collect()}
    removed = {r.path for r in spark.read.parquet(f"{root}/removed").collect()}
    assert kept == {r.kept_path for r in found.values()} and removed == set(paths) - kept
