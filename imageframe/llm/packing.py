"""Harmonic packing of token sequences.

Lengths fall into classes by their reciprocal share of the capacity: class ``k`` holds the pieces of
more than ``capacity / (k + 1)`` and at most ``capacity / k`` tokens, and each of its sequences takes
exactly ``k`` of them. So a piece's place follows from its rank in its class alone, and workers fill
their own sequences without looking at each other's.

Documents are cut where that leaves no gap: first into whole sequences, then into the longest piece of
``capacity // k`` tokens that fits, until at most ``capacity // SMALLEST`` tokens are left. These tails
form the last class. It has no fixed count: a sequence takes the tails that start within a fixed stretch
of their running total.

A class is dealt into shares of about ``SHARE`` pieces, which are ranked independently. Each share ends
with at most one unfilled sequence.

Defined results: a null text counts as empty and gives the end token alone. Repeated rows are packed
each for itself.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from imageframe.session import scratch_path, ship_package

CAPACITY = 2048
SMALLEST = 16
SHARE = 50_000
END = 1

#: How the vocabulary's byte-level tokenizer splits a text, and its one special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(1)
def tokenizer(folder: str) -> tiktoken.Encoding:
    """The 50k byte-level BPE of ``folder``, from its rank file: same ids as the .json, several times faster."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(1)
def _slow_tokenizer(folder: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str, folder: str) -> np.ndarray:
    """The ids of ``text``, as little-endian 32-bit numbers, with the end token."""
    try:
        ids = tokenizer(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # about a million blanks in a row are too much for the fast tokenizer's pattern
        ids = np.array(_slow_tokenizer(folder).encode(text, add_special_tokens=False).ids, "<u4")
    return np.append(ids, END).astype("<u4")


def cuts(length: int, capacity: int = CAPACITY) -> list[int]:
    """Piece lengths of a document of ``length`` tokens."""
    pieces = [capacity] * (length // capacity)
    left = length % capacity
    while left > capacity // SMALLEST:
        piece = capacity // -(-capacity // left)  # the longest capacity // k that fits
        pieces.append(piece)
        left -= piece
    return pieces + [left] * (left > 0)


def token_pieces(docs: DataFrame, folder: str | None = None, id: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY) -> DataFrame:
    """(id, start, length, doc_tokens, ids) of every piece; ``ids`` are little-endian 32-bit numbers.

    ``folder`` holds the tokenizer files on every worker; without it, the workers' TOKENIZER_DIR counts.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = folder or os.environ["TOKENIZER_DIR"]
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                rows: list[tuple] = []
                which = []
                for i, value in enumerate(part.column(1)):
                    ids = token_ids(value.as_py() or "", files)
                    start = 0
                    for length in cuts(len(ids), capacity):
                        rows.append((start, length, len(ids), ids[start : start + length].tobytes()))
                        which.append(i)
                        start += length
                if rows:
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(which)), *columns],
                                                     names=["id", "start", "length", "doc_tokens", "ids"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"id {kind}, start long, length long, doc_tokens long, ids binary")


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence each piece goes to, and where.

    The pieces are written to the shared checkpoint folder first, with a number each: their classes are
    counted, and a task that runs again must find them in the same order. Places are worked out on the
    lengths alone; the token ids join them at the end.
    """
    spark = pieces.sparkSession
    path = scratch_path(spark, "pieces")
    tail = F.col("length") <= capacity // SMALLEST
    kind = F.when(tail, SMALLEST).otherwise(F.floor(F.lit(capacity) / F.col("length"))).cast("long")
    pieces.withColumns({"class": kind, "row": F.monotonically_increasing_id()}).write.parquet(path)
    pieces = spark.read.parquet(path)
    shares = pieces.groupBy("class").agg(F.ceil(F.count("*") / SHARE).alias("shares"))  # SMALLEST rows
    dealt = pieces.select("row", "class", "length").join(F.broadcast(shares), "class").withColumn(
        "share", F.col("row") % F.col("shares"))
    ranked = Window.partitionBy("class", "share").orderBy("row")
    before = F.coalesce(F.sum("length").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.when(F.col("class") == SMALLEST, F.floor(F.col("before") / (capacity - capacity // SMALLEST))).otherwise(
        F.floor((F.col("rank") - 1) / F.col("class")))
    placed = dealt.withColumn("rank", F.row_number().over(ranked)).withColumn("before", before).withColumn(
        "sequence_id", F.col("class") * (1 << 56) + F.col("share") * (1 << 28) + place)
    first = F.min("before").over(Window.partitionBy("class", "share", "sequence_id"))
    places = placed.select("row", "sequence_id", (F.col("before") - first).alias("offset"))
    return pieces.drop("class").join(places, "row").drop("row")


def pack(docs: DataFrame, folder: str | None = None, id: str = "doc_id", text: str = "text",
         capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its token ids, sequence and offset."""
    return assign_sequences(token_pieces(docs, folder, id, text, capacity), capacity)
