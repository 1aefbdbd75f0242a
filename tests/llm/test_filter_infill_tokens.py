"""Filter interactions, fill-in-middle texts and token files against plain versions, on small rows made up here."""

import glob
import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from imageframe.llm import filter_audit, infill, token_files

BLANKS = re.compile(r"[\x20\x09-\x0D]+")


def _words(text):
    return [w for w in BLANKS.split(text) if w]


def _plain_audit(docs, labels):
    """The five filters applied in every order, document by document."""
    docs = [(i, t or "", p or "") for i, t, p in docs]
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, x in labels if x == 1 and i is not None}
    fails = []
    for i, t, _ in docs:
        w = _words(t)
        fails.append({
            "A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)),
            "E": i is not None and any(j is not None and j < i and u == t for j, u, _ in docs)})
    out = {}
    for part in {p for *_, p in docs}:
        own = [k for k, d in enumerate(docs) if d[2] == part]
        shares = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone = [k for k in left if fails[k][f]]
                left = [k for k in left if not fails[k][f]]
                shares[f] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(fails[k][f] for k in own) - len(gone),
                    sum(fails[k][f] and sum(fails[k].values()) == 1 for k in own),
                    sum(docs[k][0] in good for k in gone), sum(docs[k][0] in toxic for k in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return out


def test_interactions_match_filters_applied_in_every_order(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "Ab " * 300, " ".join(words), " ".join(words) + " $", " ".join(words[:150]) + " | QQQQ", "ÄÖ " * 5,
             " ".join(w.upper() for w in words[:220]), " ".join(rng.choices(words[:60], k=260))]
    docs = [(i, rng.choice(texts), rng.choice(["web", "books", None, ""])) for i in range(150)]
    docs += [docs[7], docs[7], (None, texts[4], "web"), (None, None, "web")]  # repeated rows and null ids
    labels = [(i, i % 3 % 2, int(i % 5 == 0)) for i in range(0, 120, 2)] + [(4, 1, None), (4, None, 1), (None, 1, 1)]
    rows = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, source string, part string, fails int")
    known = spark.createDataFrame([(*r, "x") for r in labels], "doc_id long, quality int, toxic int, part string")
    got = filter_audit.audit_chains(filter_audit.failure_counts(rows, known)).collect()
    expected = _plain_audit(docs, labels)
    assert len(got) == len(expected) == 3 * 600
    assert {(r.part, r.filter_order, r.step): [r[c] for c in filter_audit.COUNTS] for r in got} == expected
    assert filter_audit.audit_chains(filter_audit.failure_counts(rows.limit(0), known)).count() == 0
    assert {r.good_lost for r in filter_audit.audit_chains(filter_audit.failure_counts(rows, known.limit(0))).collect()} == {0}


def test_words_of_long_texts_are_counted_across_pieces(monkeypatch):
    monkeypatch.setattr(filter_audit, "PIECE", 50)
    text = " ".join(f"é{i % 90}" for i in range(200))
    assert filter_audit.failures(text) == 0b0010
    assert filter_audit.failures("x" * 5000) == 0b0001


def _plain_infill(id, text):
    text = text or ""
    h = hashlib.sha256(f"1:{'' if id is None else id}".encode()).hexdigest()
    h = [int(h[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("window", [7, 1 << 20])
def test_middles_move_and_return(spark, monkeypatch, window):
    rng = random.Random(window)
    texts = [None, "", "a", "é", "<P>", "a<S>b", "<", "P>", "<M", "x<P", ">S>", "日本語テキスト" * 30, "👍🏽é", "<<P<S<M", "\n\t "]
    texts += ["".join(rng.choices("ab<>PSM é日👍", k=rng.randint(0, 60))) for _ in range(400)] + ["wörd " * 4000]
    docs = [(i, t) for i, t in enumerate(texts)] + [(5, "twice"), (5, "twice"), (None, "no name")]
    for name, value in (("WINDOW", window), ("SLICE", 200 * window), ("_BLOCK", min(window, 4096))):
        monkeypatch.setattr(infill, name, value)
    for id, text, part in ((i, t, k) for k in range(0, len(docs), 50) for i, t in docs[k : k + 1]):  # the kernel, with small windows
        some = docs[part : part + 50]
        column = infill.pa.array([t for _, t in some], "string")
        n, forms, prefix, middle, output = infill._rearrange([None if i is None else str(i) for i, _ in some], column, 1, 90, 20)
        assert list(zip(*(c.to_pylist() for c in (n, forms, prefix, middle, output)))) == [_plain_infill(*d) for d in some]
        back = infill._restore(output, np.array(forms.to_pylist(), object)).to_pylist()
        assert back == [t or "" for _, t in some]


def test_infill_table_is_restored_from_output_and_form(spark, odd_docs):
    rows = infill.move_middles(odd_docs)
    got = rows.select("*", infill.restored("output", "form").alias("text")).collect()
    assert len(got) == odd_docs.count()
    expected = Counter((d.doc_id, *_plain_infill(d.doc_id, d.text), d.text or "") for d in odd_docs.collect())
    assert Counter(map(tuple, got)) == expected
    assert infill.move_middles(odd_docs.limit(0)).select(infill.restored("output", "form")).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, token_files.VOCABULARY)


def test_word_by_word_ids_equal_those_of_whole_texts(vocabulary, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 500)
    rng = random.Random(2)
    direct = Tokenizer.from_file(vocabulary)
    known = token_files.WordIds(vocabulary)
    pieces = ["don't", "'S", "it's", ",", ".", "..", "word.", "ΣΑΣ", "İ", "é", "́", " ", " ", "\x01", "a\x01b", "\x1c", "\x85", "12,5.",
              "<|endoftext|>", "<|ENDoftext|>.", "é.", "日本", "👍🏽,", "x" * 80 + ".", "ﬁ", "​", "A.B,", "Tokens", "unbelievably", "s", " ", "\n", "\t", "-", "Ǆ"]
    texts = ["".join(rng.choices([*pieces, " ", " ", " "], k=rng.randint(0, 30))) for _ in range(3000)]
    for low in range(0, len(texts), 300):
        for text, ids in zip(texts[low : low + 300], known.encode(texts[low : low + 300])):
            assert np.frombuffer(ids, "<u4").tolist() == direct.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_hold_every_document_in_order(spark, tmp_path, odd_docs, vocabulary, encoding):
    path = str(tmp_path / "tokens")
    docs = odd_docs.unionByName(spark.range(20, 2000).selectExpr(
        "id AS doc_id", "repeat(concat('word ', id, ' '), 40) AS text", "'' AS n_words", "0L AS n_chars"))
    token_files.write_tokens(docs, path, encoding=encoding, row_group_bytes=20_000, page_bytes=1000, partitions=3)
    got = token_files.read_tokens(spark, path).select("*", token_files.checksum("tokens").alias("crc")).collect()
    got.sort(key=lambda r: r.start)
    direct = Tokenizer.from_file(vocabulary)
    expected = Counter((d.doc_id, tuple(direct.encode(d.text or "", add_special_tokens=False).ids) + (1,)) for d in docs.collect())
    assert Counter((r.id, tuple(r.tokens)) for r in got) == expected
    stream, ids = [], [-1 if r.id is None else r.id for r in got]
    assert ids == sorted(ids)
    for r in got:
        assert (r.start, r.n_tokens, r.crc) == (len(stream), len(r.tokens), zlib.crc32(np.array(r.tokens, "<u4").tobytes()))
        stream += r.tokens
    for start, length in ((0, 10), (4000, 5000), (len(stream) - 3, 50), (17, 1), (0, len(stream)), (5, 0)):
        part = sorted(token_files.read_stretch(spark, path, start, length).collect(), key=lambda r: r.start)
        assert [t for r in part for t in r.tokens] == stream[start : start + length]
        assert not part or part[0].start == start
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{path}/*.parquet")]
    assert len(files) == 3 and max(f.num_row_groups for f in files) > 1
    column = files[0].row_group(0).column(4)
    assert column.has_column_index and column.has_offset_index
    assert ("DELTA_BINARY_PACKED" in column.encodings) == (encoding == "delta")


def test_token_files_of_an_empty_table(spark, tmp_path, odd_docs):
    path = str(tmp_path / "none")
    token_files.write_tokens(odd_docs.limit(0), path)
    assert token_files.read_tokens(spark, path).count() == 0
    assert token_files.read_stretch(spark, path, 0, 5).count() == 0
