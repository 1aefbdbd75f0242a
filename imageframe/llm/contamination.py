"""Benchmark items that leaked into training texts, also as edited copies.

Runs of ``SEED`` words of each test item are looked up in all texts. Around the runs that a text shares
with an item, Smith-Waterman alignment scores how much of the item the passage holds, with words changed,
added or left out. How often a run stands in the corpus does not matter, so a copy is found however many
texts repeat it. A passage is aligned only if it has enough of the item's words to reach the score, which
spares most passages that share no more than a common phrase.

Words are runs of letters and digits with A-Z in lower case; bytes beyond ASCII count as letters. The
benchmark is handled in blocks of bounded size, each held against every text, so its size has no limit.

Defined results: null texts match nothing. Items of fewer than ``SHORTEST`` words are too short to tell a
leak from chance and match nothing. A copy without ``SEED``
unchanged words in a row is not found. Repeated items each get their own matches, and so do repeated texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imageframe.llm.wordhash import Words, byte_table, chunks, hash_words
from imageframe.session import ship_package

SEED = 3
#: Words of the shortest item that is looked for.
SHORTEST = 5
#: Share of the best possible alignment score from which a passage counts as a copy.
SCORE = 0.6
MATCH, MISMATCH, GAP = 2, -1, -1
#: Benchmark characters held against the texts in one pass.
BLOCK_CHARS = 16_000_000
#: Passages whose words are compared with their items' at once.
PASSAGES = 20_000

_SEPARATORS = bytes(i for i in range(128) if not chr(i).isalnum())


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Smith-Waterman score of two word sequences as a share of the item's own, and where it ends."""
    slope = np.arange(len(passage) + 1) * -GAP
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        step = np.maximum(row + GAP, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(step + slope) - slope  # gaps in the item
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best / (MATCH * len(item)), end


class Items:
    """One block of test items with their runs of ``SEED`` words."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids = ids
        table = byte_table(_SEPARATORS, lower=True)
        words = hash_words(pa.array(texts, pa.string()), table)
        self.words, self.first = words.hashes, words.first
        self.vocabulary, self.numbers = np.unique(words.hashes, return_inverse=True)
        at, runs = words.windows(SEED)
        long = np.diff(words.first)[words.text[at]] >= SHORTEST
        at, runs = at[long], runs[long]
        order = np.argsort(runs, kind="stable")
        self.runs, self.item, self.position = runs[order], words.text[at][order], words.position[at][order]

    def hits(self, texts: pa.Array):
        """The texts' words, and the first words and hashes of all runs that some item has."""
        words = hash_words(texts, byte_table(_SEPARATORS, lower=True))
        at, runs = words.windows(SEED)
        if not len(self.runs):
            return words, at[:0], runs[:0]
        place = np.minimum(np.searchsorted(self.runs, runs), len(self.runs) - 1)
        found = self.runs[place] == runs
        return words, at[found], runs[found]

    def passages(self, words: Words, at: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, ...]:
        """(text, item, first word, end) of all passages around shared runs.

        A passage reaches as far as a copy with the most added words that ``SCORE`` allows. Those that
        overlap are one.
        """
        low, high = np.searchsorted(self.runs, runs), np.searchsorted(self.runs, runs, side="right")
        n = high - low
        seed = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
        at = np.repeat(at, n)
        text, item, begin = words.text[at], self.item[seed], at - self.position[seed]
        order = np.lexsort((begin, item, text))
        text, item, begin = text[order], item[order], begin[order]
        size = self.first[item + 1] - self.first[item]
        slack = np.ceil(-MATCH / GAP * (1 - SCORE) * size).astype(np.int64)
        new = np.ones(len(text) + 1, bool)
        new[1:-1] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(begin) > size[1:] + 2 * slack[1:])
        a, z = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        return (text[a], item[a], np.maximum(words.first[text[a]], begin[a] - slack[a]),
                np.minimum(words.first[text[a] + 1], begin[z] + size[z] + slack[z]))

    def within_reach(self, words: Words, item: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Does each passage have so many of its item's words that their alignment can reach ``SCORE``?"""
        number = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[number] == words.hashes)
        span = len(words.hashes) + 1
        places = np.append(np.sort(number[known] * span + known), np.iinfo(np.int64).max)
        enough = np.zeros(len(item), bool)
        for i in range(0, len(item), PASSAGES):
            part = slice(i, i + PASSAGES)
            size = self.first[item[part] + 1] - self.first[item[part]]
            starts = np.cumsum(size) - size
            own = self.numbers[np.arange(size.sum()) + np.repeat(self.first[item[part]] - starts, size)] * span
            found = places[np.searchsorted(places, own + np.repeat(first[part], size))] < own + np.repeat(end[part], size)
            enough[part] = np.add.reduceat(found, starts, dtype=np.int64) >= SCORE * size
        return enough

    def matches(self, texts: pa.Array) -> list[tuple[int, int, float, int]]:
        """(text, item, score, position of the passage's last word) of each copied item."""
        words, at, runs = self.hits(texts)
        if not len(at):
            return []
        found = self.passages(words, at, runs)
        enough = self.within_reach(words, *found[1:])
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for text, item, first, end in zip(*(column[enough].tolist() for column in found)):
            score, last = align(self.words[self.first[item] : self.first[item + 1]], words.hashes[first:end])
            if score >= SCORE:
                best[text, item] = max(best.get((text, item), (0.0, 0)), (score, first + last - 1 - int(words.first[text])))
        return [(*pair, *copy) for pair, copy in best.items()]


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[Items]:
    """The benchmark in blocks of about ``BLOCK_CHARS``."""
    ship_package(benchmark.sparkSession)
    total = benchmark.agg(F.sum(F.length(text))).first()[0] or 0
    blocks = 1 + total // BLOCK_CHARS
    for block in range(blocks):
        rows = benchmark.filter(F.pmod(F.xxhash64(text), F.lit(blocks)) == block).select(item, text).collect()
        yield Items([r[0] for r in rows], [r[1] for r in rows])


def find_leaks(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(id, item, score, last_word) of every text that holds a copy of a test item."""
    pair = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kinds = docs.schema[id].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    found = None
    for items in _blocks(benchmark, item, item_text):

        def run(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in chunks(batch, 1):
                    rows = items.matches(part.column(1))
                    if rows:
                        texts, which, scores, ends = zip(*rows)
                        yield pa.RecordBatch.from_arrays(
                            [part.column(0).take(pa.array(texts)), pa.array([items.ids[i] for i in which]),
                             pa.array(scores, pa.float64()), pa.array(ends, pa.int64())],
                            names=["id", "item", "score", "last_word"])

        leaks = pair.mapInArrow(run, f"id {kinds[0]}, item {kinds[1]}, score double, last_word long")
        found = leaks if found is None else found.union(leaks)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no copy of a test item."""
    column = docs.columns.index(text)
    for items in _blocks(benchmark, item, item_text):

        def run(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in chunks(batch, column):
                    clean = np.ones(len(part), bool)
                    clean[[m[0] for m in items.matches(part.column(column))]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
