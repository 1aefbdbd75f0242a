"""Fixity audit of WARC replicas with Merkle trees.

Each record is hashed. The hashes of a file's records, in order of offset, are combined by fixed offset
ranges, ranges by wider ranges, and so on up to one root for each file. Two replicas are compared root by
root; below a root that differs only the differing ranges are opened, level by level, down to the records
that are damaged, missing or extra. A replica's tree is small and can be kept with it, so later audits
need not read sound files again.

A range holds at most as many offsets as bytes, and a wider range ``FANOUT`` parts, so no node gathers
more than that. Records that claim the same offset are combined without order before they reach a range.

Defined results: null records count as empty ones. Rows with a null file or offset belong to the file or
offset null and are audited like the rest. Repeated rows count: a record stored twice differs from one
stored once. Empty replicas have no roots.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from imageframe.session import scratch_path

RANGE_BYTES = 1 << 16
FANOUT = 16
FILE_BYTES = 1 << 26


def warc_records(pages: DataFrame, file_bytes: int = FILE_BYTES, id: str = "page_id", url: str = "url",
                 html: str = "html") -> DataFrame:
    """(file, offset, record): ``pages`` as WARC response records, laid end to end in files of about
    ``file_bytes``. ``pages`` should be read from files, so that a repeated task sees the same order."""
    body = F.coalesce(F.col(html), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col(id).cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(F.col(url), F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n")).cast("binary")
    total = pages.agg(F.sum(F.octet_length(html))).first()[0] or 0
    files = 1 + total // file_bytes
    row = F.monotonically_increasing_id()
    placed = pages.select(record.alias("record"), row.alias("row")).withColumn(
        "file", F.format_string("part-%06d.warc", F.col("row") % files))
    before = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    # One task lays out one file, so it holds about ``file_bytes``.
    return placed.select("file", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"), "record")


def _digests(records: DataFrame) -> DataFrame:
    """(file, offset, digest) with one row for each offset."""
    each = records.select("file", F.col("offset").cast("long").alias("offset"),
                          F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("digest"))
    # Sums of digest parts tell apart any two bags of records; an exclusive or would lose pairs of copies.
    parts = [F.sum(F.conv(F.substring("digest", at, 15), 16, 10).cast("decimal(20,0)")) for at in (1, 16, 31, 46)]
    several = F.concat_ws(" ", F.count("*").cast("string"), *[p.cast("string") for p in parts])
    return each.groupBy("file", "offset").agg(F.when(F.count("*") == 1, F.min("digest")).otherwise(F.sha2(several, 256)).alias("digest"))


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """Nodes of the next level: the digest of ``width`` neighbouring children in order."""
    children = F.array_sort(F.collect_list(F.struct(F.coalesce("node", F.lit(-1)).alias("node"), "digest")))
    return nodes.groupBy("file", F.floor(F.col("node") / width).alias("parent")).agg(
        F.sha2(F.to_json(children), 256).alias("digest")).withColumnRenamed("parent", "node")


def merkle_tree(records: DataFrame) -> DataFrame:
    """(level, file, node, digest) of every node. Level 0 has the records themselves, with their offsets
    as node numbers; the highest level has a root for each file."""
    spark = records.sparkSession
    path = scratch_path(spark, "merkle-records")
    _digests(records).withColumnRenamed("offset", "node").write.parquet(path)
    levels = [spark.read.parquet(path)]
    last = levels[0].agg(F.max("node")).first()[0] or 0
    width = RANGE_BYTES
    while last > 0 or len(levels) == 1:
        path = scratch_path(spark, "merkle-level")
        _parents(levels[-1], width).write.parquet(path)
        levels.append(spark.read.parquet(path))
        last, width = last // width, FANOUT
    return reduce(DataFrame.unionByName, [n.select(F.lit(i).alias("level"), "file", "node", "digest") for i, n in enumerate(levels)])


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """(file, node, left digest, right digest) of the nodes that differ or exist once."""
    a, b = left.alias("a"), right.alias("b")
    same = F.col("a.file").eqNullSafe(F.col("b.file")) & F.col("a.node").eqNullSafe(F.col("b.node"))
    return a.join(b, same, "full").filter(~F.col("a.digest").eqNullSafe(F.col("b.digest"))).select(
        F.when(F.col("a.digest").isNull(), F.col("b.file")).otherwise(F.col("a.file")).alias("file"),
        F.when(F.col("a.digest").isNull(), F.col("b.node")).otherwise(F.col("a.node")).alias("node"),
        F.col("a.digest").alias("expected"), F.col("b.digest").alias("found"))


def compare_trees(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """(file, offset, status, expected, found) of each record in which the trees differ.

    ``status`` is ``damaged``, ``missing`` or ``extra``, as seen from the replica.
    """
    spark = primary.sparkSession
    top = max(t.agg(F.max("level")).first()[0] or 0 for t in (primary, replica))
    opened = None
    for level in range(top, -1, -1):
        sides = [t.filter(F.col("level") == level).drop("level") for t in (primary, replica)]
        if opened is not None:
            width = RANGE_BYTES if level == 0 else FANOUT
            parents = opened.select(F.col("file").alias("in_file"), F.col("node").alias("in_node"))
            sides = [s.join(parents, F.col("file").eqNullSafe(F.col("in_file"))
                            & F.floor(F.col("node") / width).eqNullSafe(F.col("in_node")), "left_semi") for s in sides]
        path = scratch_path(spark, "merkle-differences")
        _differing(*sides).write.parquet(path)
        opened = spark.read.parquet(path)
    status = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("damaged")
    return opened.select("file", F.col("node").alias("offset"), status.alias("status"), "expected", "found")


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which two replicas, each with columns file, offset and record, differ."""
    return compare_trees(merkle_tree(primary), merkle_tree(replica))
