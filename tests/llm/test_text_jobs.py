"""Text operators against brute-force versions and exact round trips, on small rows made up here."""

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from imageframe.llm import chat, contamination, fixity, packing, page_text, pii, quality, simhash, substrings, url_rules, wordhash
from imageframe.operators import components

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/a", "allow"), ("com", "/x", "block"), ("com", "/x", "allow")]


def test_longest_rule_wins_for_a_host_and_its_subdomains(spark):
    urls = [None, "", "no scheme", "http://org/", "http://a.EXAMPLE.org/es/b?q=1", "https://example.org/es/abc#t", "http://example.org",
            "ftp://badexample.org/es/1", "http://x.com/xyz", "http://com/y", "http://organic/", "a://b://c/d"] * 3
    rows = spark.createDataFrame([(u, "mine") for u in urls], "url string, path string")
    rules = spark.createDataFrame(RULES + [(None, "/", "block")], "host string, path string, verdict string")
    got = url_rules.judge_urls(rows, rules).collect()
    assert len(got) == len(urls)
    for r in got:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r.url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, best[1], best[2])


def test_urls_without_rules_and_empty_tables(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    one = spark.createDataFrame([("http://a/b",)], "url string")
    assert url_rules.judge_urls(one, none).first().verdict == "allow"
    assert url_rules.judge_urls(one.limit(0), none).count() == 0


def test_quality_signals_match_plain_counts(spark, odd_docs):
    for r, words in [(r, (r.text or "").encode().split()) for r in quality.with_signals(odd_docs).collect()]:
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))
        assert r.word_chars == sum(len(w.decode()) for w in words)


def test_quality_votes_find_symbol_junk_without_labels(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8)))
    good = [" ".join(word() for _ in range(80)) + ". " + word() + "." for _ in range(90)]
    junk = [" ".join(word() + "%%%" for _ in range(80)) for _ in range(10)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(good + junk)], "doc_id long, text string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == set(range(90))
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_every_pair_in_the_radius_shares_a_mask():
    rng = np.random.default_rng(0)
    masks = [m & (2**64 - 1) for m in simhash.covering_masks()]
    for _ in range(3000):
        flips = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(m & flips == 0 for m in masks)


@pytest.mark.parametrize("most", [4096, 3])
def test_near_links_reach_what_all_pairs_reach(spark, most):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(5)]
    values = {c ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3))) & (2**64 - 1) for c in centres for _ in range(12)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), most)
    roots = {r.a: r.b for r in components.component_roots(links).collect()}
    group = {v: v for v in signed}
    for _ in signed:
        for a in signed:
            for b in signed:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= simhash.RADIUS:
                    group[a] = group[b] = min(group[a], group[b])
    assert {v: roots.get(v, v) for v in signed} == group


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {(r.a, r.b) for r in components.component_roots(edges).collect()} == {(i, 0) for i in range(1, 61)} | {(101, 100)}


def test_fingerprints_and_groups_of_odd_documents(spark, odd_docs):
    got = simhash.near_copies(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {r.component for r in got if r.id in (3, 4, 5)} == {3}  # texts without words are copies of each other
    one = xxhash.xxh64_intdigest(b"one", 42)
    assert next(r.fingerprint for r in got if r.id == 6) & (2**64 - 1) == one
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns and kept.filter("doc_id = 1").count() == 1


def test_packed_pieces_restore_every_document(spark, odd_docs):
    rows = packing.pack(odd_docs.filter("doc_id > 1")).collect()
    encoding = packing.tokenizer(__import__("os").environ["TOKENIZER_DIR"])
    for d in odd_docs.filter("doc_id > 1").collect():
        pieces = sorted((r.start, r.ids) for r in rows if r.id == d.doc_id)
        ids = np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist()
        assert ids == [*encoding.encode(d.text or "", allowed_special="all"), packing.END]
    at = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0)
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values()) <= packing.CAPACITY


def test_repeats_match_brute_force(spark, odd_docs):
    rng = random.Random(2)
    shared = [f"s{i}" for i in range(70)]
    texts = [" ".join([f"a{rng.random()}" for _ in range(rng.randint(0, 40))] + shared[rng.randint(0, 9) : rng.randint(30, 70)]
                      + [f"b{rng.random()}" for _ in range(9)]) for _ in range(30)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    rows = docs.collect()
    often = Counter(tuple(w[i : i + 35]) for w in ((r.text or "").split() for r in rows) for i in range(len(w) - 34))
    want = Counter()
    for r in rows:
        w = (r.text or "").split()
        gone = {i + k for i in range(len(w) - 34) if often[tuple(w[i : i + 35])] > 1 for k in range(35)}
        want[r.doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    assert Counter(map(tuple, substrings.remove_repeats(docs).collect())) == want


def test_word_hashes_do_not_depend_on_place():
    words = wordhash.hash_words(pa.array(["a bc  d", None, "", "bc", "xbc bc"]), wordhash.byte_table(wordhash.BLANK))
    assert words.text.tolist() == [0, 0, 0, 3, 4, 4]
    assert words.hashes[1] == words.hashes[3] == words.hashes[5] != words.hashes[4]


def test_edited_benchmark_copies_are_found_and_others_left(spark, odd_docs):
    rng = random.Random(4)
    words = lambda n: [f"{rng.choice('abcdefg')}{rng.randint(0, 999)}" for _ in range(n)]
    item, other = words(30), words(30)
    edited = item[:9] + ["new"] + item[10:20] + item[21:]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(
        [(50, " ".join(words(90) + edited + words(50))), (51, " ".join(words(200))), (52, " ".join(item[:8] + words(60)))], "doc_id long, text string"))
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "too short")], "item_id long, text string")
    assert [(r.id, r.item) for r in contamination.find_leaks(docs, bench).collect()] == [(50, 1)]
    assert contamination.drop_leaks(docs, bench).count() == docs.count() - 1
    assert contamination.drop_leaks(docs, bench.limit(0)).count() == docs.count()


@pytest.mark.parametrize("copies", [4, 50])
def test_edited_copies_are_found_however_many_there_are(spark, copies):
    item = [f"w{i}" for i in range(30)]
    edited = " ".join("changed" if i % 6 == 5 else w for i, w in enumerate(item))
    docs = spark.createDataFrame([(i, f"before {i} {edited} after {i}") for i in range(copies)] + [(99, " ".join(item[:9]))], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert sorted(r.id for r in contamination.find_leaks(docs, bench).collect()) == list(range(copies))
    assert [r.doc_id for r in contamination.drop_leaks(docs, bench).collect()] == [99]


def test_field_finds_unseen_examples(spark, odd_docs):
    field = pii.train(pii.example_rows(spark))
    right = wrong = missed = 0
    for r in pii.example_rows(spark, 300, seed=77).collect():
        want, got = {(s.start, pii.KINDS.index(s.kind), s.end) for s in r.spans}, set(pii.field_spans([r.text], field)[0])
        right, wrong, missed = right + len(want & got), wrong + len(got - want), missed + len(want - got)
    assert right > 0.95 * (right + missed) and right > 0.95 * (right + wrong)
    made_up = "mail a.b@example.com. or (212) 555-0100, from 10.0.0.1 not 999.1.1.1"
    row = spark.createDataFrame([(made_up, 3)], "text string, n int")
    assert pii.redact(row, field, length="n").first() == ("mail <email>. or <phone>, from <ip> not 999.1.1.1", 49)
    assert pii.find_spans(odd_docs, field).count() == odd_docs.count()


def test_audit_names_exactly_the_changed_records(spark):
    rows = [(f"f{i % 3}", i * 5000, bytearray(f"record {i}", "ascii")) for i in range(200)]
    primary = spark.createDataFrame(rows, "file string, offset long, record binary")
    changed = [(f, o, bytearray(b"?")) if o == 50_000 else (f, o, r) for f, o, r in rows if o != 75_000] + [("f9", 1, bytearray(b"new"))]
    got = fixity.audit(primary, spark.createDataFrame(changed, primary.schema)).collect()
    assert {(r.offset, r.status) for r in got} == {(50_000, "damaged"), (75_000, "missing"), (1, "extra")}
    assert fixity.audit(primary, primary).count() == 0 and fixity.audit(primary.limit(0), primary.limit(0)).count() == 0


def test_repaired_chats_are_legal_and_cheapest(spark):
    rng = random.Random(6)
    roles = ["user", "assistant", "system", None, "tool"]
    made_up = [(c, t, rng.choice(roles), f"text {t}") for c in range(12) for t in range(rng.randint(1, 5))] + [(99, t, "user", "again") for t in range(400)]
    got = chat.repair_roles(spark.createDataFrame(made_up, "conv_id long, turn long, role string, text string")).orderBy("position").collect()
    assert len(got) == len(made_up)
    for c in {r.conversation for r in got}:
        own = [r for r in got if r.conversation == c]
        tags = "".join(t[0] for t in re.findall(r"<\|(\w+)\|>", "".join(r.rendered for r in own)))
        assert re.fullmatch(r"s?(ua)+", tags)
        assert [chat.ROLES[x] for x in chat.repair([r.role for r in own])] == [r.new_role for r in own]


def test_page_text_drops_what_a_site_repeats(spark):
    page = "<html><body><nav><a>Menu</a></nav><div class=x><p>Site &amp; notice</p></div><div><p>Own <b>text</b> {0}</p><p>more\n {0}"
    pages = spark.createDataFrame([(i, "http://h/", page.format(i)) for i in range(20)] + [(20, None, None)], "page_id long, url string, html string")
    got = {r.id: r.text for r in page_text.extract_text(pages).collect()}
    assert got == {**{i: f"Own text {i}\nmore {i}" for i in range(20)}, 20: ""}
    article = "<header>Top</header><article><h1>T</h1>a<br>b<div class='comments'>c</div></article><p>out</p>"
    assert page_text.page_text(article) == "T\na b"


def test_copies_of_a_page_keep_their_text(spark):
    page = "<script>{0}</script><div><p>Only text</p><p>of this page</p></div>"
    rows = [(i, "http://copies/", page.format(i % 2)) for i in range(30)]
    rows += [(i, "http://mixed/", page.format(0) if i < 90 else f"<div><p>Other {i}</p></div>") for i in range(30, 95)]
    got = {r.id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "Only text\nof this page" if i < 90 else f"Other {i}" for i in range(95)}


def test_page_text_drops_what_each_layout_repeats(spark):
    own = "<p>This is the text of page {0}, {0}</p>"
    layouts = [f"<div class=a><p>Site words</p></div><div>{own}</div>", f"<section><p>Other words</p></section><div>{own}</div>"]
    rows = [(i, "http://two/", layouts[i % 2].format(i)) for i in range(40)] + [(i, "http://small/", layouts[0].format(i)) for i in range(40, 44)]
    shared = "<div class=press><p>A long text that some pages share word for word</p><p>{0}</p></div>"
    rows += [(i, "http://shared/", shared.format(i)) for i in range(50, 55)]
    got = {r.id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"This is the text of page {i}, {i}" for i in range(44)},
                   **{i: f"A long text that some pages share word for word\n{i}" for i in range(50, 55)}}


def test_copies_of_short_items_need_no_long_unchanged_run():
    item = [f"w{i}" for i in range(15)]
    edited = " ".join("changed" if i % 4 == 3 else w for i, w in enumerate(item))
    items = contamination.Items([1, 2], [" ".join(item), "w0 w1 w2 w4"])
    assert [m[:2] for m in items.matches(pa.array(["w0 w1 w2 w4", f"before {edited} after"]))] == [(1, 0)]


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar comments-open", "nav-open", "related-work", "market-share"])
def test_names_that_only_mention_a_part_close_nothing(name):
    assert page_text.page_text(f"<body class='{name}'><div class='{name}'><p>Text</p></div></body>") == "Text"


def test_buttons_and_named_parts_go():
    page = """<body><div class="site-footer">f</div><article><p>One<button class=x>Share</button> two</p>
        <div class="comment-list">c</div><div class="row share-buttons">s</div><a title="x > y">three</a> a < b</article>"""
    assert page_text.page_text(page) == "One two\nthree a < b"


def test_headings_that_every_article_has_stay(spark):
    page = "<article><p>Posted in food</p><h2>Ingredients</h2><p>Flour {0}</p><h2>Method</h2><p>Bake {0}</p></article>"
    rows = [(i, "http://recipes.example/x", page.format(f"w{i}")) for i in range(20)]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.id: r.text for r in got} == {i: f"Ingredients\nFlour w{i}\nMethod\nBake w{i}" for i in range(20)}


@pytest.mark.parametrize("broken", ["<script ", "<a href=\"", "<p class='", "<!-- ", "<", "<p", "<style>", "</", "<a =\"'"])
def test_broken_markup_takes_time_in_proportion(broken):
    start = time.process_time()
    assert page_text.page_text("<p>Text</p>" + broken * (1_000_000 // len(broken))).startswith("Text")
    assert time.process_time() - start < 5


def test_a_million_blanks_are_encoded(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string").selectExpr("doc_id", "concat(text, space(2000000), 'x') AS text")
    pieces = packing.token_pieces(docs, folder).groupBy("id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert [r.n for r in pieces] == [r["all"] for r in pieces] == [2_000_002] * 2


def test_different_texts_under_one_id_both_stay(spark):
    texts = [" ".join(f"{k}{i}" for i in range(60)) for k in "abc"]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[1]), (3, texts[2])], "doc_id long, text string")
    assert sorted(map(tuple, simhash.keep_one_of_each(docs).collect())) == [(1, texts[0]), (1, texts[1]), (3, texts[2])]


def test_good_votes_outweigh_an_unreliable_bad_one():
    # Made-up votes: the first rule blames 30% of good documents, the others 2%; bad ones are found by 50% and 80%.
    rng = random.Random(1)
    rules, truth = list("abcde"), {}
    for _ in range(5000):
        bad = rng.random() < 0.1
        blames = [0.5 if bad else 0.3] + [0.8 if bad else 0.02] * 4
        truth.setdefault(tuple(-1 if rng.random() < b else 1 for b in blames), [0, 0])[bad] += 1
    patterns = [(dict(zip(rules, votes)), sum(n)) for votes, n in truth.items()]
    model = quality.weigh(patterns, rules)
    assert abs(model.bad_share - 0.1) < 0.02 and all(abs(model.bad[r][-1] - 0.8) < 0.06 for r in "bcde")
    kept = {votes: model.badness(dict(zip(rules, votes))) < 0.5 for votes in truth}
    assert kept[(-1, 1, 1, 1, 1)] and not kept[(1, -1, -1, 1, -1)]
    right = lambda keep: sum(n[0] if keep(votes) else n[1] for votes, n in truth.items()) / 5000
    assert right(kept.get) > 0.98 > 0.7 > right(lambda votes: -1 not in votes)


def test_signals_of_symbols_lines_and_letters(spark):
    text = "One line!\n two # $ |\nOne line!\n\n \nÄB c.\nOne line!"  # made up for the test
    r = quality.with_signals(spark.createDataFrame([(text,)], "text string")).first()
    assert (r.n_words, r.n_symbols, r.n_dup_lines, r.n_lines, r.n_capitals, r.n_exclamations, r.n_stops) == (12, 3, 2, 5, 5, 3, 1)
