"""SimHash fingerprints and near copies by covering locality-sensitive hashing.

A fingerprint has 64 bits. To find all pairs within ``RADIUS`` differing bits, each bit position gets a
vector of ``RADIUS + 1`` bits, and each of the 31 non-zero vectors gives a mask: it keeps the positions
whose vector has an odd product with it. Up to four differing positions leave at least one mask that
keeps none of them, so such a pair always agrees under some mask. No pair is missed by chance.

Distinct fingerprints, not documents, go into the mask tables, so exact copies cost nothing. A table's
bucket is searched outward from one member at a time and yields a spanning forest, never all pairs. A
bucket with more than ``BUCKET`` fingerprints is not searched: its members go to a second exact step,
where two fingerprints within four bits share a value within two bits of each.

Defined results: null and blank texts have fingerprint 0, which links like any other. A text of fewer
words than a shingle is one shingle. Repeated rows share a component. Null ids take part and are
ignored by the smallest id; a group with only null ids has a null component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imageframe.operators.components import component_roots
from imageframe.session import scratch_path, ship_package

RADIUS = 4
SHINGLE = 4
BUCKET = 4096
SEED = 42


def covering_masks() -> list[int]:
    """The 31 masks, as signed 64-bit numbers."""
    vectors = [1 + i % 31 for i in range(64)]
    masks = [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, 2 ** (RADIUS + 1))]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash over the XXH64 values of word shingles; a bit is set if over half of them have it."""
    words = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())  # bytes.lower changes A-Z only
    if not words:
        return 0
    blanks = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts, ends = [0, *(blanks + 1).tolist()], [*blanks.tolist(), len(words)]
    count = np.zeros(64, np.int64)
    n = max(1, len(starts) - shingle + 1)
    for low in range(0, n, 65536):  # bounds the memory that a very long text takes
        if n == 1:
            values = [xxhash.xxh64_intdigest(words, SEED)]
        else:
            high = min(n, low + 65536)
            values = [xxhash.xxh64_intdigest(words[s:e], SEED)
                      for s, e in zip(starts[low:high], ends[low + shingle - 1 : high + shingle - 1])]
        bits = np.unpackbits(np.array(values, ">u8").view(np.uint8)).reshape(-1, 64)
        count += bits.sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * count > n).tobytes(), "big")


def with_fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(id, digest, fingerprint) of each row: a hash of the text as it is, and the fingerprint as a signed long."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(values.view(np.int64))], names=["id", "digest", "fingerprint"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("digest")).mapInArrow(
        run, f"id {kind}, digest long, fingerprint long")


def _forest(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Edges of a spanning forest of the members within ``radius`` of each other."""
    edges = []
    left = members
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= radius  # signed counts ignore the sign
            if near.any():
                found, left = left[near], left[~near]
                edges.extend((int(at), int(f)) for f in found)
                queue.extend(found)
    return edges


def _search(radius: int, most: int):
    """Edges within each (mask, bucket) of sorted rows; members of larger buckets come as (f, null)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        overfull = None  # the bucket whose members are passed on
        out: list[tuple[int, int | None]] = []

        def close(columns, last: bool):
            """Handle all complete buckets; the final one stays unless ``last``."""
            nonlocal overfull
            mask, key, value = columns
            cut = np.flatnonzero((mask[1:] != mask[:-1]) | (key[1:] != key[:-1])) + 1
            starts, ends = np.r_[0, cut], np.r_[cut, len(key)]
            if not last:
                starts, ends = starts[:-1], ends[:-1]
            size = ends - starts
            pairs = starts[size == 2]
            near = pairs[np.bitwise_count((value[pairs] ^ value[pairs + 1]).view(np.uint64)) <= radius]
            out.extend(zip(value[near].tolist(), value[near + 1].tolist()))
            for s, e in zip(starts[size > 2].tolist(), ends[size > 2].tolist()):
                if e - s > most:
                    out.extend((v, None) for v in value[s:e].tolist())
                else:
                    out.extend(_forest(value[s:e], radius))
            return [c[ends[-1] if len(ends) else 0:] for c in columns]

        for batch in batches:
            new = [c.to_numpy() for c in batch.columns]
            if overfull is not None:
                same = int(np.argmin(np.r_[(new[0] == overfull[0]) & (new[1] == overfull[1]), False]))
                out.extend((v, None) for v in new[2][:same].tolist())
                new = [c[same:] for c in new]
                overfull = overfull if not len(new[0]) else None
            held = [np.concatenate(c) for c in zip(held, new)]
            if len(held[0]):
                held = close(held, last=False)
            if len(held[0]) > most:  # one bucket fills all that is held
                overfull = (held[0][0], held[1][0])
                out.extend((v, None) for v in held[2].tolist())
                held = [c[:0] for c in held]
            if out:
                yield _edges(out)
                out.clear()
        if len(held[0]):
            close(held, last=True)
            if out:
                yield _edges(out)

    return run


def _edges(pairs: list[tuple[int, int | None]]) -> pa.RecordBatch:
    a, b = zip(*pairs)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _balls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each value's 2,081 neighbours within two bits, itself included."""
    one = [1 << i for i in range(64)]
    flips = np.array([0, *one, *(x | y for x, y in combinations(one, 2))], np.uint64).view(np.int64)
    for batch in batches:
        values = batch.column(0).to_numpy()
        for low in range(0, len(values), 500):
            part = values[low : low + 500]
            yield pa.RecordBatch.from_arrays(
                [pa.array((part[:, None] ^ flips).ravel()), pa.array(np.repeat(part, len(flips)))], names=["centre", "a"])


def near_links(values: DataFrame, most: int = BUCKET) -> DataFrame:
    """Edges (a, b) between the distinct longs in column ``fingerprint`` that join exactly those
    reachable from each other by steps of at most ``RADIUS`` bits."""
    ship_package(values.sparkSession)
    spark = values.sparkSession
    masks = F.array(*[F.struct(F.lit(i).cast("long").alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                      for i, m in enumerate(covering_masks())])
    tables = values.select("fingerprint").distinct().select(F.explode(masks).alias("t"), "fingerprint").select(
        "t.mask", "t.key", "fingerprint")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, "near-links")
    tables.repartition(parts, "mask", "key").sortWithinPartitions("mask", "key").mapInArrow(
        _search(RADIUS, most), "a long, b long").write.parquet(path)
    found = spark.read.parquet(path)
    crowded = found.filter("b IS NULL").select("a").distinct()
    shared = crowded.mapInArrow(_balls, "centre long, a long").groupBy("centre").agg(
        F.min("a").alias("b"), F.collect_list("a").alias("all"))  # a centre has 2,081 members at most
    return found.filter("b IS NOT NULL").distinct().union(shared.select(F.explode("all"), "b").filter("col <> b"))


def near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(id, digest, fingerprint, component) of each row; the component is its smallest id."""
    path = scratch_path(docs.sparkSession, "fingerprints")
    with_fingerprints(docs, id, text, shingle).write.parquet(path)
    prints = docs.sparkSession.read.parquet(path)
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = component_roots(near_links(firsts))
    placed = firsts.join(roots.withColumnRenamed("a", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("b", "fingerprint").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component"))
    return prints.join(placed.join(smallest, "root").select("fingerprint", "component"), "fingerprint").select(
        "id", "digest", "fingerprint", "component")


def hex_digits(value: Column) -> Column:
    """A signed long as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def keep_one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each group of near copies: the one with the smallest id.

    Different texts that share an id are told apart, so each group keeps a row whatever the ids are; if
    several texts of a group have its smallest id, they all stay. So do rows with a null id.
    """
    named = docs.filter(F.col(id).isNotNull())
    firsts = near_copies(named, id, text).filter("id = component").select("id", "digest").distinct()
    digest = "_".join([*docs.columns, "digest"])  # no column has this name
    kept = named.withColumn(digest, F.xxhash64(text)).join(firsts.toDF(id, digest), [id, digest], "left_semi").dropDuplicates([id, digest])
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns]).union(docs.filter(F.col(id).isNull()))
