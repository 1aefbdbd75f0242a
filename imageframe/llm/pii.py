"""Personal data in texts: strict patterns, widened by a linear-chain conditional random field.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers in their plain forms.
The field labels words by their shapes, those of their neighbours and the previous label, and so finds
forms that the patterns leave out: national phone numbers, or two card numbers side by side. It is
trained on a small labelled table; ``example_rows`` makes one by rule. Its spans are added where no
pattern span lies.

No word without a digit or an ``@`` belongs to any kind, so such words are fixed as *outside*. They cut
the chain into short runs that Viterbi decodes exactly, many at a time.

Defined results: null texts count as empty. Repeated rows are each searched. Spans are in code points
with the end excluded.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from imageframe.session import ship_package

KINDS = ("email", "ip", "card", "phone")
LABELS = ("O", *(f"{side}-{kind}" for kind in KINDS for side in "BI"))
#: Most labelled rows that training reads; the table is meant to be small.
MAX_LABELLED = 20_000
ROW_TYPE = "text string, spans array<struct<kind: string, start: int, end: int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_EDGE = re.compile(r"(?:[^\w(+]|\((?!\d+\)))*")  # an opening bracket belongs to a word if it closes after digits
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")

Span = tuple[int, int, int]  # start, number of the kind, end


def luhn(digits: str) -> bool:
    """Does the last digit check the others, as on payment cards?"""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, by start and then by kind."""
    if not _HINT.search(text):
        return []
    found = [(s, 0, e) for s, e in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or "0") <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or ``@``, as trimmed (start, end) pairs."""
    if not _HINT.search(text):
        return
    run: list[tuple[int, int]] = []
    end = -9
    for m in _WORD.finditer(text):
        if run and not (m.start() - end <= 2 and text[end : m.start()].isspace()):
            yield run
            run = []
        end = m.end()
        trimmed = _EDGE.match(m[0]).end()
        core = m[0][trimmed:].rstrip("".join({c for c in m[0][-40:] if not c.isalnum()}) or " ")
        run.append((m.start() + trimmed, m.start() + trimmed + len(core)) if core else m.span())
    if run:
        yield run


def _shape(word: str) -> str:
    """Letters as ``x``, digits as their number, the rest as it stands."""
    return _DIGITS.sub(lambda m: f"<{min(len(m[0]), 20)}>", _LETTERS.sub("x", word[:80]))


def _features(words: list[str]) -> list[list[str]]:
    """Feature names of each word of a run."""
    shapes = ["edge", *map(_shape, words), "edge"]
    out = []
    for i, word in enumerate(words):
        digits = "".join(c for c in word if "0" <= c <= "9")[:21]
        checks = 14 <= len(digits) <= 19 and not re.search("[^0-9-]", word)
        parts = word.split(".")
        octets = len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts)
        out.append([
            "bias", f"is {shapes[i + 1]}", f"after {shapes[i]}", f"before {shapes[i + 2]}",
            f"digits {min(len(digits), 20)}", f"card {luhn(digits) if checks else '-'}", f"octets {octets}",
            f"address {bool(re.search('[^@][@][^@]+[.]', word))}", f"letters {any(c.isalpha() for c in word)}",
        ])
    return out


def _by_length(runs: list) -> dict[int, list[int]]:
    groups = defaultdict(list)
    for i, run in enumerate(runs):
        groups[len(run)].append(i)
    return groups


class Field:
    """A trained conditional random field: a weight per (feature, label) and per pair of labels."""

    def __init__(self, numbers: dict[str, int], weights: np.ndarray, steps: np.ndarray):
        self.numbers, self.weights, self.steps = numbers, weights, steps

    def scores(self, runs: list[list[list[str]]]) -> np.ndarray:
        """Label scores, by run and word, of runs of one length."""
        out = np.zeros((len(runs), len(runs[0]), len(LABELS)))
        for i, run in enumerate(runs):
            for t, names in enumerate(run):
                out[i, t] = self.weights[[self.numbers[n] for n in names if n in self.numbers]].sum(0)
        return out

    def decode(self, runs: list[list[list[str]]]) -> list[np.ndarray]:
        """The best label sequence of each run (Viterbi)."""
        labels: list = [None] * len(runs)
        for length, which in _by_length(runs).items():
            scores = self.scores([runs[i] for i in which])
            best, back = scores[:, 0] + self.steps[0], []
            for t in range(1, length):
                ways = best[:, :, None] + self.steps
                back.append(ways.argmax(1))
                best = ways.max(1) + scores[:, t]
            path = [best.argmax(1)]
            for step in reversed(back):
                path.append(step[np.arange(len(which)), path[-1]])
            for i, row in zip(which, np.stack(path[::-1], 1)):
                labels[i] = row
        return labels


def _forbidden() -> np.ndarray:
    """Large negative scores for steps into the inside of a kind that has not begun; row 0 also starts."""
    steps = np.zeros((len(LABELS), len(LABELS)))
    for i, a in enumerate(LABELS):
        for j, b in enumerate(LABELS):
            if b[0] == "I" and a[2:] != b[2:]:
                steps[i, j] = -1e4
    return steps


def train(labelled: DataFrame, rounds: int = 100, decay: float = 1e-3) -> Field:
    """Fit the field to ``labelled`` rows (see ``ROW_TYPE``) by gradient ascent on the likelihood."""
    runs, answers = [], []
    for row in labelled.limit(MAX_LABELLED).collect():
        text = row.text or ""
        spans = sorted((s.start, s.end, s.kind) for s in row.spans or [])
        for run in _runs(text):
            runs.append(_features([text[a:b] for a, b in run]))
            answer = []
            for a, b in run:
                inside = next((s for s in spans if s[0] < b and a < s[1]), None)
                answer.append(LABELS.index(("B-" if a <= inside[0] else "I-") + inside[2]) if inside else 0)
            answers.append(answer)
    numbers = {n: i for i, n in enumerate(sorted({n for run in runs for names in run for n in names}))}
    field = Field(numbers, np.zeros((len(numbers), len(LABELS))), np.zeros((len(LABELS),) * 2))
    fixed, width = _forbidden(), len(LABELS)
    groups = []
    for length, which in _by_length(runs).items():
        names = np.array([[[numbers[n] for n in word] for word in runs[r]] for r in which])
        groups.append((length, names, np.array([answers[r] for r in which])))
    sums = [np.full_like(field.weights, 1e-6), np.full_like(field.steps, 1e-6)]
    for _ in range(rounds if runs else 0):
        slopes = [-decay * len(runs) * field.weights, -decay * len(runs) * field.steps]
        steps = field.steps + fixed
        for length, names, answer in groups:
            n = len(answer)
            scores = field.weights[names].sum(2)
            ahead, behind = [scores[:, 0] + steps[0]], [np.zeros((n, width))]
            for t in range(1, length):
                ahead.append(np.logaddexp.reduce(ahead[-1][:, :, None] + steps, axis=1) + scores[:, t])
                behind.append(np.logaddexp.reduce(steps + (scores[:, length - t] + behind[-1])[:, None, :], axis=2))
            behind.reverse()
            whole = np.logaddexp.reduce(ahead[-1], axis=1)
            error = np.stack([-np.exp(a + b - whole[:, None]) for a, b in zip(ahead, behind)], 1)
            error[np.arange(n)[:, None], np.arange(length), answer] += 1
            for label in range(width):
                each = np.repeat(error[:, :, label].ravel(), names.shape[2])
                slopes[0][:, label] += np.bincount(names.ravel(), each, len(numbers))
            slopes[1][0] += error[:, 0].sum(0)
            for t in range(1, length):
                both = ahead[t - 1][:, :, None] + steps + (scores[:, t] + behind[t])[:, None, :] - whole[:, None, None]
                slopes[1] -= np.exp(both).sum(0)
                np.add.at(slopes[1], (answer[:, t - 1], answer[:, t]), 1)
        for value, slope, total in zip((field.weights, field.steps), slopes, sums):
            total += slope**2
            value += 0.5 * slope / np.sqrt(total)
    field.steps = field.steps + fixed
    return field


def field_spans(texts: list[str], field: Field) -> list[list[Span]]:
    """The field's spans in each text."""
    runs, owners = [], []
    for i, text in enumerate(texts):
        for run in _runs(text):
            runs.append(run)
            owners.append(i)
    out: list[list[Span]] = [[] for _ in texts]
    labels = field.decode([_features([texts[i][a:b] for a, b in run]) for run, i in zip(runs, owners)])
    for run, i, row in zip(runs, owners, labels):
        for (a, b), label in zip(run, row.tolist()):
            if label % 2:
                out[i].append((a, label // 2, b))
            elif label:
                out[i][-1] = (*out[i][-1][:2], b)
    return out


def all_spans(texts: list[str], field: Field) -> list[tuple[list[Span], list[Span]]]:
    """For each text its pattern spans, and these with the field's spans that overlap none of them."""
    out = []
    for text, added in zip(texts, field_spans(texts, field)):
        strict = pattern_spans(text)
        free = [s for s in added if not any(s[0] < e and b < s[2] for b, _, e in strict)]
        out.append((strict, sorted(strict + free)))
    return out


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def find_spans(docs: DataFrame, field: Field, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, pattern counts by kind, digest of the pattern spans, all spans) of each row."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                found = all_spans([t.as_py() or "" for t in part.column(1)], field)
                counts = [pa.array([sum(s[1] == k for s in strict) for strict, _ in found], pa.int64()) for k in range(len(KINDS))]
                digests = [hashlib.sha256(listed(strict).encode()).hexdigest() for strict, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *counts, pa.array(digests, pa.string()), pa.array([listed(s) for _, s in found], pa.string())],
                    names=["id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    kind = docs.schema[id].dataType.simpleString()
    columns = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select(docs[id].alias("id"), docs[text].alias("text")).mapInArrow(
        run, f"id {kind}, {columns}, base_sha256 string, spans string")


def redact(docs: DataFrame, field: Field, text: str = "text", length: str | None = None) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind, like ``<email>``.

    ``length`` names a column that holds the text's length and is kept in step.
    """
    ship_package(docs.sparkSession)
    column, size = docs.columns.index(text), docs.columns.index(length) if length else None

    def cleaned(value: str | None, spans: list[Span]) -> str | None:
        if not spans:
            return value
        out, at = [], 0
        for start, kind, end in spans:
            if start >= at:
                out += [value[at:start], f"<{KINDS[kind]}>"]
            at = max(at, end)
        return "".join([*out, value[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                values = part.column(column).to_pylist()
                found = all_spans([v or "" for v in values], field)
                new = [cleaned(v, spans) for v, (_, spans) in zip(values, found)]
                columns = list(part.columns)
                columns[column] = pa.array(new, columns[column].type)
                if size is not None:
                    old = columns[size].to_pylist()
                    columns[size] = pa.array([len(b) if b != a else n for a, b, n in zip(values, new, old)], columns[size].type)
                yield pa.RecordBatch.from_arrays(columns, schema=part.schema)

    return docs.mapInArrow(run, docs.schema)


def example_rows(spark: SparkSession, rows: int = 3000, seed: int = 5) -> DataFrame:
    """A labelled table made by rule: invented words around made-up personal data and look-alikes."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    name = lambda: "".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(2, 9)))

    def card() -> str:
        digits = rng.choice("3456") + number(14)
        digits += next(d for d in "0123456789" if luhn(digits + d))
        by = rng.choice(["", "", " ", "-"])
        return by.join(digits[i : i + 4] for i in range(0, 16, 4)) if by else digits

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return rng.choice([f"+{rng.randint(1, 99)} ({a}) {b}-{c}", f"+{rng.randint(1, 99)} {a} {b} {c}", f"({a}) {b}-{c}",
                           f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"+{rng.randint(1, 99)}-{a}-{b}-{c}"])

    def other() -> str:
        wrong = number(16)
        wrong = wrong if not luhn(wrong) else wrong[:-1] + str((int(wrong[-1]) + 1) % 10)
        digest = "".join(rng.choice("0123456789abcdef") for _ in range(rng.choice([8, 32, 40, 64])))
        secret = f"{name()}={digest[: rng.randint(8, 30)]}"
        return rng.choice([wrong, digest, secret, secret, f'key="{digest}"', number(rng.randint(1, 8)), f"{rng.randint(1900, 2100)}",
                           f"{rng.randint(1, 9)}.{rng.randint(0, 20)}.{rng.randint(0, 20)}", f"20{number(2)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}",
                           f"{rng.randint(1, 12)}:{rng.randint(10, 59)}", f"@{name()}", f"{number(2)},{number(3)}", f"{number(3)}%",
                           f"{rng.randint(300, 999)}.{number(1)}.{number(2)}.{rng.randint(256, 999)}", f"{name()}{number(2)}",
                           f"{number(3)} {number(4)}", f"{number(2)}-{number(2)}"])

    makers = {
        "email": lambda: f"{name()}{rng.choice(['', '.', '_'])}{rng.choice([name(), number(2)])}@{name()}{rng.choice(['', number(1)])}.{rng.choice(['example.com', 'example.org', 'test'])}",
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": card, "phone": phone,
    }
    table = []
    for _ in range(rows):
        text, spans = name(), []
        for _ in range(rng.randint(1, 4)):
            kind = rng.choice([*KINDS, "", ""])
            text += " " + rng.choice(["", "", name() + " ", f"{name()} {name()}, "]) + rng.choice(["", "", "", "(", '"'])
            value = makers[kind]() if kind else other()
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + rng.choice(["", "", "", ".", ",", "!!", "%%%", "###", '"'])
        table.append((f"{text} {name()}", spans))
    return spark.createDataFrame(table, ROW_TYPE)
