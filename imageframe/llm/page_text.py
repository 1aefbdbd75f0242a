"""The main text of web pages, without what each site repeats.

A page is read as text blocks in places (the path of enclosing containers). Blocks that stand in the same
place on nearly every page of a host are the site's own words, such as notices and menus. They are counted
over the host's different pages, while rows are grouped, so no task sees all pages of a host. A host may
have several layouts, and small hosts have few pages. So blocks on nearly all pages that have their place
are dropped as well, as long as most of a page's text remains.

Places inside navigation, headers, footers, sidebars, forms, adverts, notices and reader comments are
closed by their element or class name. If a page has an ``article`` or ``main`` element, text outside it
is closed too.

Defined results: null html gives an empty text. Pages with a null url form one host. Cut-off or unclosed
markup ends with the text. Repeated pages get the same text each.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imageframe.llm.url_rules import url_host
from imageframe.session import scratch_path, ship_package

#: A text block belongs to the template if it is on this share of a host's different pages, and on so many at least.
TEMPLATE_SHARE = 0.9
TEMPLATE_PAGES = 10
#: It belongs to a layout if it is on ``TEMPLATE_SHARE`` of the pages that have its place, on this share of
#: the host's pages, and on so many at least.
LAYOUT_SHARE = 0.1
LAYOUT_PAGES = 3

_NAME = re.compile(r"<(/?)([a-z][a-z0-9:-]*)", re.I)
#: From a tag's name to its end. Quotes count after an equals sign only.
_ATTRIBUTES = re.compile(r"""(?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?+)*+>""")
#: Elements whose content is no text of the page, with their closing tags.
_HIDDEN = {name: re.compile(rf"</{name}\b[^>]*>", re.I)
           for name in "script style noscript template svg title textarea select iframe button".split()}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_FRAME = frozenset("html body div section article main nav header footer aside form dialog menu ul ol dl table figure details fieldset".split())
_BLOCK = _FRAME | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody caption figcaption blockquote pre address hr summary legend head".split())
_CLOSED = frozenset("nav footer aside form dialog menu head".split())
_OWN_NAMES = frozenset("html body article main".split())  # never closed by name, as theirs describe the page
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Whole class names, ids and roles of what is no part of an article. ``related-work`` or ``has-sidebar`` are none of them.
_CLOSED_NAMES = re.compile(
    r"(?:(?:site|page|main|global|top|bottom|left|right|post|article|entry|blog|js)[_-]+)*"
    r"(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|side-?bar|menu|nav\w*|footer|masthead|notices?|cookies?|consent|"
    r"comments?|disqus|share|sharing|social|related|breadcrumbs?|login|subscri\w*|newsletter|popup|modal|widget)"
    r"(?:[_-]+(?:ads?|area|bar|block|box|buttons?|container|content|form|icons?|inner|items?|links?|list|menu|nav|notice|"
    r"overlay|panel|posts?|articles|stories|respond|section|slot|thread|unit|widgets?|wrap|wrapper|\d+))*", re.I)


def _markup(page: str) -> Iterator[tuple[str, str, str, str]]:
    """(text, "", "", "") or ("", slash, element, attributes) of each piece of a page, in one pass.

    A tag or comment that never ends reaches to the end of the page.
    """
    at = 0
    while at < len(page):
        start = page.find("<", at)
        if start != at:
            yield page[at : start if start > 0 else len(page)], "", "", ""
        if start < 0:
            return
        if page.startswith("<!--", start):
            at = page.find("-->", start + 4) + 3
            if at < 3:
                return
            continue
        named = _NAME.match(page, start)
        if not named:
            at = start + 1
            if not page.startswith(("!", "?", "/"), at):
                yield "<", "", "", ""
                continue
            at = page.find(">", at) + 1
            if not at:
                return
            continue
        rest = _ATTRIBUTES.match(page, named.end())
        if not rest:
            return
        at, name = rest.end(), named[2].lower()
        if name in _HIDDEN and not named[1]:
            close = _HIDDEN[name].search(page, at)
            if not close:
                return
            at = close.end()
        else:
            yield "", named[1], name, rest[0][:-1]


def blocks(page: str) -> list[tuple[str, bool, bool, bool, str]]:
    """(place, closed by name, inside an article, heading, text) of each text block of a page."""
    out: list[tuple[str, bool, bool, bool, str]] = []
    frame: list[tuple[str, str, bool, bool]] = [("", "", False, False)]  # element, path, closed, article
    held: list[str] = []
    heading = False

    def end_block() -> None:
        words = " ".join("".join(held).split())
        held.clear()
        if words:
            out.append((*frame[-1][1:], heading, words))

    for text, slash, name, attributes in _markup(page):
        if not name:
            held.append(entities.unescape(text))
            continue
        if name == "br":
            held.append(" ")
        if name not in _BLOCK:
            continue
        end_block()
        heading = name in _HEADINGS and not slash
        if name not in _FRAME:
            continue
        if slash:
            for depth in range(len(frame) - 1, 0, -1):
                if frame[depth][0] == name:
                    del frame[depth:]
                    break
        elif not attributes.endswith("/"):
            names = [n for found in _NAMES.findall(attributes) for group in found for n in group.split()]
            _, path, closed, article = frame[-1]
            closed = closed or name in _CLOSED or (name == "header" and not article) or (
                name not in _OWN_NAMES and any(map(_CLOSED_NAMES.fullmatch, names)))
            frame.append((name, f"{path}/{name}{'.' + ' '.join(names) if names else ''}", closed, article or name in ("article", "main")))
    end_block()
    return out


def _token(place: str, words: str) -> int:
    return xxhash.xxh64_intdigest(f"{place}\n{words}".encode("utf-8", "surrogatepass")) - (1 << 63)


def _open_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, page, tokens): the distinct text blocks in each page's open places, and a hash of them all.

    Each token is a pair of place and text block. Text block 0 stands for the place itself, place 0 for the page.
    """
    for batch in batches:
        pages, tokens = [], []
        for page in batch.column(1):
            own = [(_token(place, ""), _token(place, words)) for place, closed, _, _, words in blocks(page.as_py() or "") if not closed]
            pages.append(xxhash.xxh64_intdigest(repr(own)) - (1 << 63))
            tokens.append([{"place": p, "token": t} for p, t in {(0, 0), *own, *((p, 0) for p, _ in own)}])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(pages, pa.int64()),
             pa.array(tokens, pa.list_(pa.struct([("place", pa.int64()), ("token", pa.int64())])))], names=["host", "page", "tokens"])


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, template, layouts): the text blocks of each host's template, and those of its layouts only.

    ``pages`` has columns ``host`` and ``html``. Pages with the same open text count as one, so that copies
    of a page do not make its text a template. Each block is on a fixed share of the host's pages at least,
    so both lists are no longer than a few pages, however large the host is.
    """
    ship_package(pages.sparkSession)
    distinct = pages.mapInArrow(_open_blocks, "host string, page long, tokens array<struct<place: long, token: long>>").dropDuplicates(
        ["host", "page"])
    tokens = distinct.select("host", F.inline("tokens")).groupBy("host", "place", "token").agg(F.count("*").alias("pages")).filter(
        F.col("pages") >= LAYOUT_PAGES)
    places = tokens.filter("token = 0").select("host", "place", F.col("pages").alias("place_pages"))
    sizes = places.filter("place = 0").select("host", F.col("place_pages").alias("all_pages"))
    everywhere = (F.col("pages") >= TEMPLATE_PAGES) & (F.col("pages") >= TEMPLATE_SHARE * F.col("all_pages"))
    in_layout = (F.col("pages") >= TEMPLATE_SHARE * F.col("place_pages")) & (F.col("pages") >= LAYOUT_SHARE * F.col("all_pages"))
    return tokens.filter("token <> 0").join(places, ["host", "place"]).join(sizes, "host").filter(everywhere | in_layout).groupBy("host").agg(
        F.collect_list(F.when(everywhere, F.col("token"))).alias("template"),
        F.collect_list(F.when(~everywhere, F.col("token"))).alias("layouts"))


def page_text(page: str, template: frozenset[int] = frozenset(), layouts: frozenset[int] = frozenset()) -> str:
    """The blocks of ``page`` in its open places that the template does not hold, one to a line.

    A heading stays if the text under it stays, though every recipe of a site may have the same headings.
    Blocks of ``layouts`` go too, unless they are most of the text: then they are a text that several pages
    share, and stay.
    """
    found = blocks(page)
    articles = any(article and not closed for _, closed, article, _, _ in found)
    open_blocks = [(_token(place, words), heading, words) for place, closed, article, heading, words in found
                   if not closed and (article or not articles)]

    def without(repeated: frozenset[int], some: list[tuple[int, bool, str]]) -> list[tuple[int, bool, str]]:
        kept: list[tuple[int, bool, str]] = []
        for block in reversed(some):
            token, heading, _ = block
            if token not in repeated or (heading and kept and not kept[-1][1]):
                kept.append(block)
        return kept[::-1]

    kept = without(template, open_blocks)
    own = without(layouts, kept)
    size = lambda some: sum(len(words) for *_, words in some)
    return "\n".join(words for *_, words in (own if 2 * size(own) >= size(kept) else kept))


def extract_text(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(id, url, text) of each page."""
    ship_package(pages.sparkSession)
    spark = pages.sparkSession
    rows = pages.select(url_host(F.col(url)).alias("host"), F.col(html).alias("html"), F.col(id).alias("id"), F.col(url).alias("url"))
    path = scratch_path(spark, "site-templates")
    site_templates(rows.select("host", "html")).write.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates: dict[str, tuple[frozenset[int], frozenset[int]]] = {}
        for batch in batches:
            texts = []
            for host, page, template, layouts in zip(batch.column(0).to_pylist(), *(batch.column(i) for i in (1, 4, 5))):
                if host not in templates:
                    templates = {} if len(templates) > 10_000 else templates
                    templates[host] = frozenset(template.as_py() or ()), frozenset(layouts.as_py() or ())
                texts.append(page_text(page.as_py() or "", *templates[host]))
            yield pa.RecordBatch.from_arrays([batch.column(2), batch.column(3), pa.array(texts, pa.string())], names=["id", "url", "text"])

    kinds = pages.schema[id].dataType.simpleString(), pages.schema[url].dataType.simpleString()
    return rows.join(spark.read.parquet(path), "host", "left").mapInArrow(run, f"id {kinds[0]}, url {kinds[1]}, text string")
