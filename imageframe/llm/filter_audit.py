"""What each filter of a cleaning chain removes, for every order in which the filters could run.

A document fails or passes each filter whatever the others do, so a part of the corpus is described by
its counts of documents for each combination of failures: a tensor with one axis of length two (pass,
fail) for each filter. Any question about a chain is a contraction of that tensor: an axis is fixed to
*pass* for filters that have run, to *fail* for the one that runs now, and summed for those still to come.
No document is read again for another order.

Spark counts the combinations. Documents are judged where they are read, and only an id, a digest of the
text and the failures travel on. A document repeats another one if a smaller id has the same text; to find
these, each digest's smallest id is aggregated and joined back on digest and id together, so a text that
many documents share is no hot key.

Defined results: a null text counts as empty, a null part as an empty name. Documents without a label are
neither good nor toxic; if a label row is repeated, one that says yes is enough. Rows with a null id are
never repeats. Rows that share id and text do not repeat each other. Without documents there are no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imageframe.session import scratch_path, ship_package

#: The filters by name; a document fails one if the sentence is true.
FILTERS = {
    "A": "under 200 words",
    "B": "fewer than half of the words are distinct",
    "C": "over 2% of the characters are capitals A to Z",
    "D": "holds one of # $ % & * |",
    "E": "a smaller id has the same text",
}
MIN_WORDS = 200
CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
REPEAT = 1 << 4

#: Bytes of a text whose words are held at once.
PIECE = 1 << 20
_BLANK = re.compile(rb"[\x20\x09-\x0D]")

#: What an axis of the tensor is weighed with.
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(text: str) -> int:
    """The filters A to D that ``text`` fails, as bits 0 to 3."""
    data = text.encode("utf-8", "surrogatepass")
    n_words, distinct, start = 0, set(), 0
    while start < len(data):
        blank = _BLANK.search(data, start + PIECE)
        end = blank.start() if blank else len(data)
        words = data[start:end].split()
        n_words += len(words)
        distinct.update(words)
        start = end
    capitals = len(data) - len(data.translate(None, CAPITALS))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return ((n_words < MIN_WORDS) | (100 * len(distinct) < 50 * n_words) << 1
            | (100 * capitals > 2 * len(text)) << 2 | (symbols > 0) << 3)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fails, digests = [], []
        for value in batch.column(2):
            text = value.as_py() or ""
            fails.append(failures(text))
            digests.append(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(fails, pa.int32()), pa.array(digests, pa.binary())],
            names=["id", "part", "fails", "digest"])


def failure_counts(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """(part, fails, documents, good, toxic): one row for each combination of failures that occurs in a part."""
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[id].dataType.simpleString()
    judged = docs.select(F.col(id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).alias("text")
                         ).mapInArrow(_judge, f"id {kind}, part string, fails int, digest binary")
    known = labels.groupBy(F.col(id).alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).cast("long").alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).cast("long").alias("toxic"))
    path = scratch_path(spark, "judged-texts")
    judged.join(known, "id", "left").fillna(0, ["good", "toxic"]).write.parquet(path)
    rows = spark.read.parquet(path)
    firsts = rows.groupBy("digest").agg(F.min("id").alias("id"))
    originals = rows.join(firsts, ["digest", "id"], "left_semi").select(rows.columns).union(rows.filter("id IS NULL"))

    def count(table: DataFrame, fails: Column, sign: int) -> DataFrame:
        return table.groupBy("part", fails.alias("fails")).agg(
            (sign * F.count("*")).alias("documents"), (sign * F.sum("good")).alias("good"), (sign * F.sum("toxic")).alias("toxic"))

    # All rows as repeats, then the originals moved from the repeats to the rest.
    repeats = F.col("fails") + REPEAT
    moved = count(rows, repeats, 1).union(count(originals, repeats, -1)).union(count(originals, F.col("fails"), 1))
    return moved.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in ("documents", "good", "toxic")]).filter("documents > 0")


def contract(tensor: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``tensor`` (part, count, then an axis for each filter) contracted with each row of axis weights.

    ``weights`` has the shape (rows, filters, 2); the result is (part, count, row).
    """
    axes = "abcdefgh"[: weights.shape[1]]
    return np.einsum(f"xy{axes},{','.join('z' + a for a in axes)}->xyz", tensor, *np.moveaxis(weights, 1, 0), optimize=True)


def chain_counts(tensor: np.ndarray) -> tuple[list[tuple[int, ...]], dict[str, np.ndarray]]:
    """All orders of the filters, and each of ``COUNTS`` as an array (part, order, step).

    The tensor's second axis holds the counts of all, of good and of toxic documents.
    """
    n = tensor.ndim - 2
    orders = list(permutations(range(n)))

    def steps(now: tuple[int, int]) -> np.ndarray:
        weights = np.empty((len(orders), n, n, 2), np.int64)
        for o, order in enumerate(orders):
            for step, which in enumerate(order):
                weights[o, step] = ALL
                weights[o, step, list(order[:step])] = PASS
                weights[o, step, which] = now
        return contract(tensor, weights.reshape(-1, n, 2)).reshape(*tensor.shape[:2], len(orders), n)

    def each(others: tuple[int, int]) -> np.ndarray:
        """For each filter, documents that fail it while the others are weighed alike."""
        weights = np.array([[FAIL if i == j else others for j in range(n)] for i in range(n)])
        return contract(tensor[:, :1], weights)[:, 0]

    which = np.array(orders)
    kept, lost = steps(PASS)[:, 0], steps(FAIL)
    removed = lost[:, 0]
    shares = np.stack([removed[:, which == f].sum(1) for f in range(n)], 1)
    return orders, dict(zip(COUNTS, (
        kept, removed, each(ALL)[:, which] - removed, each(PASS)[:, which], lost[:, 1], lost[:, 2], shares[:, which])))


def _chains(filters: str):
    n = len(filters)
    size = factorial(n) * n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 50):
                part = batch.slice(low, 50)
                tensor = np.zeros((len(part), 3, 1 << n), np.int64)
                for i, cells in enumerate(part.column(1).to_pylist()):
                    for cell in cells:
                        tensor[i, :, cell["fails"]] = cell["documents"], cell["good"], cell["toxic"]
                # The lowest bit is the last axis of the reshaped tensor; turn the axes round.
                tensor = tensor.reshape(len(part), 3, *[2] * n).transpose(0, 1, *range(n + 1, 1, -1))
                orders, counts = chain_counts(tensor)
                names = np.repeat(["".join(filters[f] for f in order) for order in orders], n)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(np.repeat(np.arange(len(part)), size))),
                     pa.array(np.tile(names, len(part)), pa.string()),
                     pa.array(np.tile(np.arange(1, n + 1), len(part) * len(orders)), pa.int32()),
                     *[pa.array(counts[c].reshape(-1), pa.int64()) for c in COUNTS]],
                    names=["part", "filter_order", "step", *COUNTS])

    return run


def audit_chains(cells: DataFrame, filters: str = "".join(FILTERS)) -> DataFrame:
    """Per part, order and step of the chain: what the step's filter keeps and removes.

    ``cells`` are counts as ``failure_counts`` gives them, bit ``i`` of ``fails`` standing for the ``i``-th
    letter of ``filters``. Orders number the factorial of the filters, so keep them to about six.

    ``kept`` and ``removed`` count documents after and at this step, ``redundant`` those that fail this
    filter but were gone before, ``unique_fails`` those that fail no other filter. ``good_lost`` and
    ``toxic_lost`` are the labelled documents among the removed. ``shapley`` is what the filter removes,
    summed over all orders.
    """
    ship_package(cells.sparkSession)
    # At most 2 ** len(filters) cells for a part.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("fails", "documents", "good", "toxic")).alias("cells"))
    return parts.mapInArrow(_chains(filters), "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))
