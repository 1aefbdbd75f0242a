"""URL allow and block rules as a sort-merge range join.

A rule names a host and a path prefix and covers the host with all its subdomains. Hosts are written
with their labels reversed (``org.example``), so a rule's urls form one interval of the sorted keys.
Urls and rules are dealt into key ranges, sorted, and swept once; a stack holds the rules whose
interval is open, and its top is the longest rule that covers the current url.

A url is looked up once for each number of labels that occurs among the rules' hosts, because a rule
``org`` covers ``a.example.org`` too. Equal (host, path) pairs are looked up once however many rows
carry them. A key so frequent that it fills several ranges is spread over all of them, with its rules
copied to each.

Defined results: null urls and urls without ``://`` have an empty host and path and get the default
verdict. The rule with the most characters wins, then the one with the longer host; a rule listed as
both ``allow`` and ``block`` blocks. Rules with a null host, path or verdict are ignored. Input columns
named ``host``, ``path``, ``rule`` or ``verdict`` are replaced.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from imageframe.session import ship_package

#: Keys drawn to place the range boundaries; they affect only the balance of the ranges.
BOUNDARY_SAMPLE = 4096

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    """Sortable key. A host holds no ``/``, so the first one ends it."""
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("/"), path)


def _range_of(boundaries: list[str], ranges: int):
    @F.pandas_udf(T.IntegerType())
    def of(key, spread):
        low = [bisect_left(boundaries, k) for k in key]
        width = [bisect_right(boundaries, k) - lo + 1 for k, lo in zip(key, low)]
        return spread.__class__([lo + s % w for lo, w, s in zip(low, width, spread)], dtype="int32")

    return of


def _ranges_of(boundaries: list[str]):
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def of(key):
        out = []
        for k in key:
            low = high = bisect_left(boundaries, k)
            while high < len(boundaries) and (boundaries[high] == k or boundaries[high].startswith(k)):
                high += 1
            out.append(list(range(low, high + 1)))
        return key.__class__(out)

    return of


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each url key, in (range, key) order with rules first, the innermost open rule."""
    stack: list[tuple[str, str, str, int]] = []
    at = None
    for batch in batches:
        found: list[tuple] = []
        for part, key, host, path, rule, verdict in zip(*(c.to_pylist() for c in batch.columns)):
            if part != at:
                stack, at = [], part
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                stack.append((key, rule, verdict, rule.index("/") if "/" in rule else len(rule)))
            elif stack:
                found.append((host, path, *stack[-1][1:]))
        if found:
            names = ["host", "path", "rule", "verdict", "host_length"]
            kinds = [pa.string()] * 4 + [pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=names)


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) of each distinct (host, path) of ``addresses`` that a rule covers."""
    ship_package(addresses.sparkSession)
    spark = addresses.sparkSession
    rules = rules.select("host", "path", "verdict").dropna().distinct().select(
        F.split("host", r"\.").alias("labels"), "path", F.concat("host", "path").alias("rule"), "verdict")
    depths = sorted(r[0] for r in rules.select(F.size("labels")).distinct().collect())
    labels = F.split("host", r"\.")
    suffixes = F.array(*[F.when(F.size(labels) >= d, F.slice(labels, -d, d)) for d in depths]) if depths else F.array()
    keys = addresses.select("host", "path").distinct().select(
        "host", "path", F.explode(suffixes.cast("array<array<string>>")).alias("suffix")
    ).filter("suffix IS NOT NULL").select(_key(F.col("suffix"), F.col("path")).alias("key"), "host", "path")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    drawn = sorted(r[0] for r in keys.select(F.substring("key", 1, 200).alias("key"))
                   .orderBy(F.rand(7)).limit(BOUNDARY_SAMPLE).collect())
    boundaries = [drawn[i * len(drawn) // ranges] for i in range(1, ranges)] if drawn else []
    urls = keys.select(
        _range_of(boundaries, ranges)("key", F.abs(F.hash("host", "path") % 1_000_003)).alias("part"),
        "key", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    opened = rules.withColumn("key", _key(F.col("labels"), F.col("path"))).select(
        F.explode(_ranges_of(boundaries)("key")).alias("part"), "key",
        F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"), "rule", "verdict")
    merged = urls.unionByName(opened).repartition(ranges, "part").sortWithinPartitions(
        "part", "key", F.col("rule").asc_nulls_last(), "verdict")
    found = merged.mapInArrow(_sweep, "host string, path string, rule string, verdict string, host_length int")
    best = F.max(F.struct(F.length("rule").alias("n"), "host_length", "rule", "verdict")).alias("best")
    return found.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.verdict")


def judge_urls(rows: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``rows`` with ``host``, ``path``, ``rule`` and ``verdict``; ``rules`` has host, path, verdict."""
    own = [c for c in rows.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parsed = rows.select(*[F.col(f"`{c}`") for c in own], url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    matched = match_rules(parsed, rules)
    return parsed.join(matched, ["host", "path"], "left").select(
        *[F.col(f"`{c}`") for c in own], "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
