"""Token ids as Parquet files: one row for each document, in id order, its ids as a list column.

The files are made for reading parts. Rows are sorted by id across files and within them, row groups and
pages have a set size, and Parquet's page index tells which pages hold a range of ids or of token positions.
So a reader that needs some documents, or some stretch of the token stream, skips the rest of the files,
and one that needs lengths alone never touches the token column. Ids are stored by dictionary or as deltas.

Each file knows the positions of its own tokens only. How many tokens all files before it hold is summed up
from the files' own columns, one row for each file, when they are read.

The tokenizer is slow on running text, because it normalizes and splits every word again. A word's ids
do not depend on its neighbours when the tokenizer drops white space, so each task encodes a word once and
looks it up from then on.

Defined results: a null text counts as empty and has the end token alone. Rows with a null id come first.
Rows that repeat an id follow each other, each with its own tokens. An empty table gives an empty file.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from imageframe.session import ship_package

VOCABULARY = "word_bpe_49k.json"
END = 1

ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 1 << 20
#: Writer settings of each way to store the ids.
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true"},
    "delta": {"parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "false"},
}

#: Words remembered by a Python worker, and the longest word that is.
REMEMBERED = 1_000_000
LONGEST = 64
#: Rows encoded at once.
ROWS = 500


class WordIds:
    """Token ids of texts, word by word, for a tokenizer that drops white space and never joins across it."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        names = [re.escape(t.content.lower().encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(names) or rb"(?!)")
        self.known: dict[bytes, bytes] = {}
        self.border = self._encode("\x01")

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words.

        Words of the letters a to z alone pass the tokenizer's normalizing and splitting unchanged, so they go
        straight to its model. The others are encoded as one text, with a mark between two words.
        """
        letters = [w for w in words if w.isalpha()]
        self.known.update((w, np.array([t.id for t in self.tokenizer.model.tokenize(w.decode())], "<u4").tobytes()) for w in letters)
        words = [w for w in words if not w.isalpha()]
        for low in range(0, len(words), 1000):
            some = words[low : low + 1000]
            ids = self._encode(" \x01 ".join([w.decode() for w in some]))
            cuts = np.flatnonzero(ids == self.border[0]) if len(self.border) == 1 else []
            if len(cuts) == len(some) - 1:
                parts = [ids[a:b] for a, b in zip([0, *(cuts + 1).tolist()], [*np.asarray(cuts).tolist(), len(ids)])]
            else:
                parts = [self._encode(w.decode()) for w in some]
            self.known.update(zip(some, [part.tobytes() for part in parts]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers."""
        # bytes.lower changes A-Z only, which the tokenizer does as well.
        lower = [text.encode("utf-8", "surrogatepass").lower() for text in texts]
        # A special token counts by its exact name, so texts that may hold one are encoded as they are.
        named = [i for i, data in enumerate(lower) if self.special.search(data)]
        for i in named:
            lower[i] = b""
        split = [data.split() for data in lower]
        new = set(chain.from_iterable(split)).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set(chain.from_iterable(split))
        # A comma or full stop after a letter is a token of its own.
        ended = {w for w in new if w[-1:] in (b",", b".") and w[-2:-1].isalpha()}
        plain = (new - ended) | {w[:-1] for w in ended} | {b",", b"."}
        own = {w for w in plain if len(w) > LONGEST or b"\x01" in w}
        self._learn(list((plain - own).difference(self.known)))
        for word in own:
            self.known[word] = self._encode(word.decode()).tobytes()
        for word in ended:
            self.known[word] = self.known[word[:-1]] + self.known[word[-1:]]
        out = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for i in named:
            out[i] = self._encode(texts[i]).tobytes()
        for word in own | {w for w in ended if len(w) > LONGEST}:
            self.known.pop(word, None)
        return out


@lru_cache(1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def write_tokens(docs: DataFrame, path: str, folder: str | None = None, id: str = "doc_id", text: str = "text",
                 encoding: str = "dictionary", row_group_bytes: int = ROW_GROUP_BYTES, page_bytes: int = PAGE_BYTES,
                 partitions: int | None = None) -> None:
    """Encode every text, end it with ``END``, and write the ids in ascending order of ``id`` to ``path``.

    Columns: id, file (number of the file), before (tokens in it before this row), n_tokens, tokens. The
    vocabulary is read from ``folder`` on every worker; without it, the workers' TOKENIZER_DIR counts.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))
        end = np.array([END], "<u4").tobytes()
        file, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for low in range(0, len(batch), ROWS):
                part = batch.slice(low, ROWS)
                ids = [i + end for i in known.encode([v.as_py() or "" for v in part.column(1)])]
                sizes = np.array([len(i) // 4 for i in ids], np.int64)
                borders = np.concatenate([[0], np.cumsum(sizes)])
                tokens = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.full(len(part), file), pa.int32()), pa.array(before + borders[:-1]), pa.array(sizes), tokens],
                    names=["id", "file", "before", "n_tokens", "tokens"])
                before += int(borders[-1])

    kind = docs.schema[id].dataType.simpleString()
    # The row number spreads rows that share an id.
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = rows.repartitionByRange(parts, "id", "row").sortWithinPartitions("id", "row").select("id", "text").mapInArrow(
        run, f"id {kind}, file int, before long, n_tokens long, tokens array<int>").write
    settings = {**ENCODINGS[encoding], "parquet.block.size": str(row_group_bytes), "parquet.page.size": str(page_bytes)}
    writer.options(**settings).parquet(path)


def file_starts(tokens: DataFrame) -> DataFrame:
    """(file, first): how many tokens all earlier files hold; one row for each file."""
    sizes = tokens.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, tokens) of every document; ``start`` counts the tokens of all earlier ones."""
    tokens = spark.read.parquet(path)
    return tokens.join(F.broadcast(file_starts(tokens)), "file").select("id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "tokens")


def read_stretch(spark: SparkSession, path: str, start: int, length: int) -> DataFrame:
    """(id, start, tokens): the documents' shares of the token stream from ``start`` on.

    The stretch is turned into conditions on each file's own positions, so Parquet skips other files' row
    groups and pages.
    """
    ship_package(spark)
    tokens, end = spark.read.parquet(path), start + length
    files = file_starts(tokens)
    place = F.struct("first", "file")
    head, last = files.agg(F.max(F.when(F.col("first") <= start, place)), F.max(F.when(F.col("first") < end, place))).first()
    if head is None or length <= 0:
        return read_tokens(spark, path).select("id", "start", "tokens").limit(0)
    file, before = F.col("file"), F.col("before")
    rows = tokens.filter(file.between(head["file"], last["file"])
                         & ((file > head["file"]) | (before + F.col("n_tokens") > start - head["first"]))
                         & ((file < last["file"]) | (before < end - last["first"])))
    placed = rows.join(F.broadcast(files), "file").withColumn("at", F.col("first") + before)
    skipped = F.greatest(F.lit(start) - F.col("at"), F.lit(0))
    shown = F.least(F.col("n_tokens"), F.lit(end) - F.col("at")) - skipped
    return placed.select("id", (F.col("at") + skipped).alias("start"),
                         F.slice("tokens", (skipped + 1).cast("int"), shown.cast("int")).alias("tokens"))


def checksum(tokens: str | Column) -> Column:
    """CRC-32 of a list of ids, each as a little-endian 32-bit number."""

    @arrow_udf("long")
    def crc(lists: pa.Array) -> pa.Array:
        values = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
        borders = lists.offsets.to_numpy().tolist()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(borders, borders[1:])], pa.int64())

    return crc(tokens)
