"""Crawling listed URLs politely, with every request in a log that a stopped crawl goes on from.

A crawl runs in rounds. A round takes the URLs that the log does not settle yet and deals them into waves, at
most ``per_host`` of a host in each. Its requests are worked out and stored once, so a wave reads only its own.
Each wave appends its requests and answers to the log as one committed write. A URL is settled once an
answer has a status below 500, or after ``attempts`` requests. So failed URLs are asked again a round later,
and a stopped crawl repeats only requests that no finished write had logged.

All URLs of a host go to one task, which asks for one after the other and takes turns between its hosts, so
the pause that one host is owed is spent on the others. That holds for each wave, so no host ever
gets two requests at once. Speculative execution would break it and is refused for live clients.

The network is a client object: ``HttpClient`` asks it, ``RecordedClient`` answers from a stored log of
earlier fetches. A client may add columns to the requests and opens them one at a time.
"""

from __future__ import annotations

import datetime
import logging
import time
from collections.abc import Iterator
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from imageframe.session import folder_names, scratch_path, ship_package

log = logging.getLogger(__name__)

ATTEMPTS = 3
PAUSE = 1.0
PER_HOST = 5000
# Bytes of answers that a task holds before it hands them on.
HELD_BYTES = 8 << 20
LOG_SCHEMA = ("url string, request int, fetched_at timestamp, status int, content_type string, body binary, "
              "error string")
_ANSWER = pa.schema([("url", pa.string()), ("request", pa.int32()), ("fetched_at", pa.timestamp("us", "UTC")), ("status", pa.int32()),
                     ("content_type", pa.string()), ("body", pa.binary()), ("error", pa.string())])

# status, content type, body, error text
Answer = tuple[int | None, str | None, bytes | None, str | None]


class Client(Protocol):
    live: bool

    def prepare(self, requests: DataFrame) -> DataFrame:
        """``requests`` (url, request, ...) with the columns that ``open`` needs."""

    def open(self, request: dict[str, Any]) -> Answer:
        """The answer to one request; an exception counts as no answer."""


class HttpClient:
    """Asks the network with urllib. Redirects are followed, and an error status is an answer."""

    live = True

    def __init__(self, timeout: float = 30.0, agent: str = "imageframe"):
        self.timeout, self.agent = timeout, agent

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests

    def open(self, request: dict[str, Any]) -> Answer:
        import urllib.error
        import urllib.request

        asked = urllib.request.Request(request["url"], headers={"User-Agent": self.agent})
        try:
            with urllib.request.urlopen(asked, timeout=self.timeout) as answer:
                return answer.status, answer.headers.get("Content-Type"), answer.read(), None
        except urllib.error.HTTPError as answer:
            return answer.code, answer.headers.get("Content-Type"), answer.read(), None


class RecordedClient:
    """Answers the n-th request for a URL with its n-th recorded response by time, then no more."""

    live = False

    def __init__(self, responses: DataFrame):
        order = Window.partitionBy("url").orderBy("fetched_at")
        self.answers = responses.select(
            "url", F.row_number().over(order).alias("request"),
            F.struct("status", "content_type", "body", "error").alias("answer"))

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests.join(self.answers, ["url", "request"], "left")

    def open(self, request: dict[str, Any]) -> Answer:
        answer = request["answer"]
        return (None, None, None, "no recorded answer") if answer is None else (
            answer["status"], answer["content_type"], answer["body"], answer["error"])

    def __getstate__(self) -> dict:
        return {}  # tasks read the answers from their rows


def host_of(url: str | Column) -> Column:
    """A URL's host in lower case, without user and port."""
    u = F.col(url) if isinstance(url, str) else url
    return F.lower(F.regexp_extract(u, r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:]*)", 1))


def _ask(client: Client, pause: float, first_wave: bool):
    """Open each request in turn, never sooner than ``pause`` seconds after the host's last answer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun = time.monotonic()
        free: dict[str, float] = {}  # when each host may be asked again
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for i in range(len(batch)):  # one at a time: a request may carry its recorded answer
                request = batch.slice(i, 1).to_pylist()[0]
                host = request["host"]
                wait = free.get(host, begun if first_wave else begun + pause) - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                asked = datetime.datetime.now(datetime.timezone.utc)
                try:
                    answer = client.open(request)
                except Exception as failure:
                    answer = None, None, None, f"{type(failure).__name__}: {failure}"
                free[host] = time.monotonic() + pause
                held.append((request["url"], request["request"], asked, *answer))
                size += len(answer[2] or b"")
                if size > HELD_BYTES or len(held) == 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), _ANSWER.types)], schema=_ANSWER)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), _ANSWER.types)], schema=_ANSWER)

    return run


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Every logged request with its answer; empty if there is no log yet."""
    waves = [f"{path.rstrip('/')}/{name}" for name in folder_names(spark, path) if name.startswith("wave-")]
    return spark.read.schema(LOG_SCHEMA).parquet(*waves) if waves else spark.createDataFrame([], LOG_SCHEMA)


def settled(attempts: int = ATTEMPTS) -> Column:
    """Is this logged request the last one for its URL?"""
    return F.coalesce(F.col("status") < 500, F.lit(False)) | (F.col("request") >= attempts)


def pending_requests(urls: DataFrame, logged: DataFrame, attempts: int = ATTEMPTS) -> DataFrame:
    """(url, request): the next request for each distinct URL that ``logged`` does not settle."""
    made = logged.groupBy("url").agg(F.max("request").alias("made"), F.bool_or(settled(attempts)).alias("done"))
    return urls.select("url").distinct().join(made, "url", "left").filter("done IS NULL OR NOT done").select(
        "url", (F.coalesce("made", F.lit(0)) + 1).alias("request"))


def _plan_round(pending: DataFrame, client: Client, per_host: int, tasks: int) -> list[DataFrame]:
    """The requests of each wave of a round, as ``client`` prepared them, with their host and turn."""
    spark = pending.sparkSession
    turns = Window.partitionBy("host").orderBy("request", "url")
    pending = pending.withColumn("host", host_of("url")).withColumn("turn", F.row_number().over(turns))
    requests = client.prepare(pending)
    path = scratch_path(spark, "crawl-round")
    wave = F.floor((F.col("turn") - 1) / per_host)
    requests.withColumn("wave", wave).repartition(tasks, "wave", "host").write.partitionBy("wave").parquet(path)
    waves = sum(name.startswith("wave=") for name in folder_names(spark, path))
    return [spark.read.schema(requests.schema).parquet(f"{path}/wave={i}") for i in range(waves)]


def crawl(urls: DataFrame, client: Client, log_path: str, attempts: int = ATTEMPTS, pause: float = PAUSE,
          per_host: int = PER_HOST, parallelism: int | None = None, waves: int | None = None) -> DataFrame:
    """Request every URL of ``urls`` until it is settled; returns the log at ``log_path``.

    ``pause`` is the least number of seconds between an answer and the next request to the same host.
    ``parallelism`` is the number of tasks, by default as many as a shuffle has. ``waves`` stops the crawl
    early; run it again with the same log to go on.
    """
    spark = urls.sparkSession
    ship_package(spark)
    if client.live and spark.sparkContext.getConf().get("spark.speculation", "false").lower() == "true":
        raise ValueError("speculative execution would send requests twice; set spark.speculation to false")
    tasks = parallelism or int(spark.conf.get("spark.sql.shuffle.partitions"))
    number = max((int(n.split("-")[1]) for n in folder_names(spark, log_path) if n.startswith("wave-")), default=0)
    begun, last = number, number + waves if waves else None
    while last is None or number < last:
        planned = _plan_round(pending_requests(urls, read_log(spark, log_path), attempts), client, per_host, tasks)
        if not planned:
            break
        for requests in planned[: None if last is None else last - number]:
            number += 1
            wave = f"{log_path.rstrip('/')}/wave-{number:06d}"
            # Spark keeps a set number of partitions, however few bytes the URLs have.
            requests.repartition(tasks, "host").sortWithinPartitions("turn", "host").mapInArrow(
                _ask(client, pause, number == 1), LOG_SCHEMA).write.parquet(wave)
            log.info("crawl: wave %d made %d requests", number - begun, spark.read.schema(LOG_SCHEMA).parquet(wave).count())
    return read_log(spark, log_path)
