"""Crawls against a made-up network that writes down when it was asked what."""

import os
import sys
import time
import uuid
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark import cloudpickle
from imageframe.sources import crawl

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers cannot import a test module
PNG = b"\x89PNG\r\n\x1a\n\0\0\0\rIHDR\0\0\0\x02\0\0\0\x03\x08\x02\0\0\0" + bytes(4)


class MadeUpNetwork:
    """Notes each request in a folder. A URL that ends in -n fails n times; /lost never answers."""

    live = True

    def __init__(self, folder: str, stop_at: str = "nowhere"):
        self.folder, self.stop_at = folder, stop_at

    def prepare(self, requests):
        return requests

    def open(self, request):
        url, begun = request["url"], time.time()
        if self.stop_at in url:
            os._exit(1)  # as if the executor were lost
        time.sleep(0.02)
        with open(f"{self.folder}/{uuid.uuid4().hex}", "w") as note:
            note.write(f"{url} {begun} {time.time()}")
        if "/lost" in url:
            raise OSError("unreachable")
        if "-" in url and request["request"] <= int(url.rsplit("-", 1)[1]):
            return 503, "text/html", b"busy", None
        return 200, "image/png", PNG, None

    def notes(self) -> list[tuple[str, float, float]]:
        rows = [open(f"{self.folder}/{name}").read().split(" ") for name in os.listdir(self.folder)]
        return [(url, float(a), float(b)) for url, a, b in rows]


def _hosts_were_spared(notes, pause):
    by_host = defaultdict(list)
    for url, begun, ended in notes:
        by_host[url.split("/")[2]].append((begun, ended))
    for spans in by_host.values():
        spans.sort()
        assert all(later[0] - earlier[1] >= pause * 0.99 for earlier, later in zip(spans, spans[1:]))


def test_recorded_responses_are_looked_up_once_for_all_waves(spark, tmp_path):
    class Counted(crawl.RecordedClient):
        lookups = 0

        def prepare(self, requests):
            self.lookups += 1
            return super().prepare(requests)

    # Made-up responses for the test.
    rows = [(f"http://a/{i}", datetime(2024, 1, 1), 200, "image/png", PNG, None) for i in range(6)]
    client = Counted(spark.createDataFrame(rows, "url string, fetched_at timestamp, status int, content_type string, body binary, error string"))
    listed = spark.createDataFrame([(r[0],) for r in rows], "url string")
    answers = crawl.crawl(listed, client, str(tmp_path / "requests"), pause=0, per_host=1).collect()
    assert sorted((r.url, r.request, r.status) for r in answers) == [(r[0], 1, 200) for r in rows]
    assert len([name for name in os.listdir(tmp_path / "requests") if name.startswith("wave-")]) == 6
    assert client.lookups <= 2  # for the round, and to see that nothing is left


def test_hosts_are_told_apart(spark):
    urls = {"HTTP://A.Example:80/x": "a.example", "https://me:pw@b/?q=@c": "b", "http://[::1]:8/": "[::1]", "http://c#f/": "c", "x": ""}
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.host for r in rows.select("url", crawl.host_of("url").alias("host")).collect()} == urls


def test_the_http_client_reads_type_and_bytes():
    assert crawl.HttpClient().open({"url": "data:image/png;base64,iVBORw=="}) == (None, "image/png", PNG[:4], None)
