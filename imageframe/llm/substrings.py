"""Removal of word passages that occur more than once, found by difference-cover anchors.

A passage counts when a window of ``WINDOW`` words occurs again anywhere, in the same text too. Hashing
every window of a corpus would shuffle a row per word. Instead, shorter runs of ``ANCHOR`` words are
hashed at the positions of a difference cover modulo ``PERIOD``: for any two positions there is an offset
below the period that takes both into the cover, so two equal windows always share an anchor. Only
windows that hold a repeated anchor are then hashed in full and matched again, which extends the match to
the exact words.

Both steps ask the same question of (hash, text, position) rows: which hashes occur twice? Repeats
within one batch are answered on the spot and send on a single row, so a passage that a third of all
texts share does not pile up in one task. Texts are known by a hash of their content; copies of a text
share their answers.

Defined results: null and blank texts have no words. All occurrences go, the first one too. Repeated
rows remove each other wholly if they have ``WINDOW`` words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imageframe.llm.wordhash import BLANK, byte_table, chunks, hash_words, mix
from imageframe.session import ship_package

WINDOW = 35
PERIOD = 21
#: All differences modulo 21 occur between these five positions.
COVER = (0, 1, 4, 14, 16)
ANCHOR = WINDOW - PERIOD + 1

#: Marks a position that is known to repeat.
KNOWN = 1 << 30
_ROW = "route long, key long, position int"


def _rows(route: np.ndarray, key: np.ndarray, position: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(route.view(np.int64)), pa.array(key), pa.array(position.astype(np.int32))], names=["route", "key", "position"])


def _questions(hashes: np.ndarray, keys: np.ndarray, positions: np.ndarray) -> pa.RecordBatch:
    """One row for each hash of the batch, and a known row for each place of those that repeat in it."""
    order = np.lexsort((positions, keys, hashes))
    h, k, p = hashes[order], keys[order], positions[order]
    new = np.r_[True, h[1:] != h[:-1]] if len(h) else np.zeros(0, bool)
    group = np.cumsum(new) - 1
    known = np.bincount(group)[group] > 1 if len(h) else new
    once = new | np.r_[True, (k[1:] != k[:-1]) | (p[1:] != p[:-1])][: len(h)]
    known &= once
    # In the order of the texts, rows of one text stand together and compress well in the shuffle.
    ask, tell = np.sort(order[new]), np.sort(order[known])
    place = mix(keys[tell].view(np.uint64) + positions[tell].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return _rows(np.r_[hashes[ask], place], np.r_[keys[ask], keys[tell]], np.r_[positions[ask], positions[tell] + KNOWN])


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, position) of rows whose route occurs twice, and of those known to repeat; input is sorted."""
    held = None
    for batch in batches:
        route, key, position = (c.to_numpy() for c in batch.columns)
        told = np.zeros(len(route), bool)
        if held is not None:
            route, key, position, told = (np.r_[a, b] for a, b in zip(held, (route, key, position, told)))
        if not len(route):
            continue
        asks = position < KNOWN
        group = np.cumsum(np.r_[False, route[1:] != route[:-1]])
        count = np.bincount(group, asks)
        answered = ~asks | (count[group] > 1)
        again = np.r_[False, (key[1:] == key[:-1]) & (position[1:] == position[:-1]) & answered[:-1]]
        out = answered & ~told & ~again
        yield pa.RecordBatch.from_arrays([pa.array(key[out]), pa.array(position[out] & (KNOWN - 1))], names=["key", "position"])
        last = np.flatnonzero(asks & (group == group[-1]))[:1]  # may have more rows in the next batch
        held = (route[last], key[last], position[last], answered[last] | told[last])


def _repeated(questions: DataFrame) -> DataFrame:
    """(key, positions): the places of each text whose hash occurs twice."""
    parts = int(questions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = questions.repartition(parts, "route").sortWithinPartitions("route", "key", "position").mapInArrow(
        _answers, "key long, position int")
    return found.groupBy("key").agg(F.collect_list("position").alias("positions"))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, 1):
            words = hash_words(part.column(1), byte_table(BLANK))
            at, hashes = words.windows(ANCHOR)
            covered = np.isin(words.position[at] % PERIOD, COVER)
            at, hashes = at[covered], hashes[covered]
            yield _questions(hashes, part.column(0).to_numpy()[words.text[at]], words.position[at])


def _spread(words, positions: pa.Array, before: int, after: int) -> np.ndarray:
    """For each word, whether it lies from ``before`` words ahead of a position to ``after`` behind it."""
    rows = np.repeat(np.arange(len(positions)), positions.value_lengths().fill_null(0).to_numpy())
    at = words.first[rows] + positions.flatten().to_numpy()
    edges = np.zeros(len(words.text) + 1, np.int64)
    np.add.at(edges, np.maximum(at - before, words.first[rows]), 1)
    np.add.at(edges, np.minimum(at + after, words.first[rows + 1]), -1)
    return np.cumsum(edges)[:-1] > 0


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, 1):
            words = hash_words(part.column(1), byte_table(BLANK))
            at, hashes = words.windows(WINDOW)
            near = _spread(words, part.column(2), PERIOD - 1, 1)[at]
            at, hashes = at[near], hashes[near]
            yield _questions(hashes, part.column(0).to_numpy()[words.text[at]], words.position[at])


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_words, n_removed, kept) of each row; ``kept`` has the remaining words joined by a blank."""
    ship_package(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.xxhash64(body).alias("key"), body.alias("text"), F.col(id).alias("id"))
    anchors = _repeated(keyed.select("key", "text").mapInArrow(_anchors, _ROW))
    # Both joins take the same columns, so Spark shuffles the texts once and reads them twice.
    columns = ["key", "text", "positions", "id"]
    windows = _repeated(keyed.join(anchors, "key").select(columns).mapInArrow(_windows, _ROW))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, 1):
                words = hash_words(part.column(1), byte_table(BLANK))
                gone = _spread(words, part.column(2), 0, WINDOW)
                removed = np.diff(np.r_[0, np.cumsum(gone)][words.first])
                kept = []
                for i, value in enumerate(part.column(1)):
                    own = value.as_py().encode().split()  # splits at the same six blanks
                    if removed[i]:
                        stay = ~gone[words.first[i] : words.first[i + 1]]
                        own = [w for w, s in zip(own, stay.tolist()) if s]
                    kept.append(b" ".join(own).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column(3), pa.array(np.diff(words.first)), pa.array(removed), pa.array(kept, pa.string())],
                    names=["id", "n_words", "n_removed", "kept"])

    kind = docs.schema[id].dataType.simpleString()
    return keyed.join(windows, "key", "left").select(columns).mapInArrow(
        finish, f"id {kind}, n_words long, n_removed long, kept string")
