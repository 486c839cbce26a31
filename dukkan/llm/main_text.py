"""Extract the main text of web pages by removing what a site repeats on its pages.

Each page is parsed into its elements. The subtrees of all elements are hashed, and Spark
counts for each host on how many pages a subtree recurs. Subtrees that recur on a large
part of the host's pages are its template and are deleted, wherever they stand. Elements that
name themselves as something else than the article (navigation, footers, forms, adverts,
comments and the like) go as well, since many sites vary these from page to page.

Pages that differ in nothing but a subtree count once for it. So an article that a site shows at
many addresses is no template of that site.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dukkan.functions.joins import broadcast_if_small
from dukkan.sources.sinks import materialize

TEMPLATE_PAGES = 8  # a template recurs on so many pages at least,
TEMPLATE_SHARE = 0.4  # and on this part of its host's pages

# Elements that never hold article text, and those whose content is no markup.
_OUTSIDE = set("nav footer aside form button select input dialog menu object canvas audio video map".split())
_RAW = {t: re.compile(rf"</{t}(?=[\s/>])[^>]*+>?", re.I) for t in "title script style noscript template textarea iframe svg math".split()}
_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert form menu".split())
# Words of class names and ids that say what an element is. Layout words count only where no article stands inside.
_LAYOUT = set(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar footer cookie cookies consent gdpr notice popup modal overlay newsletter subscribe signup login share sharing social "
    "pagination pager toolbar widget masthead".split()
)
_LISTS = set("comment comments respond disqus related recommended recommendations".split())
_MAIN = {"article", "main"}
_FRAME = {"", "html", "body"} | _MAIN
_HEADINGS = {f"h{i}" for i in range(1, 7)}  # their ids repeat their words
# Formatting inside a block. Such elements don't end a block; a line break and the cells of a table row only part words.
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub "
    "sup time tt u var wbr br td th".split()
)
_PARTING = {"br", "td", "th"}
_VOID = set("area base col embed hr link meta param source track".split())
# An item ends the open one of its list, a row that of its table.
_ITEMS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "option": {"select"}}
_SAME = {"dt": {"dt", "dd"}, "dd": {"dt", "dd"}}

# Comments, tags (the end of the page may cut them off) and declarations.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]++)(?:\s*+=\s*+(?:\"([^\"]*+)|'([^']*+)|([^\s\"'>]++)))?+")


class Element:
    """An element of a page: its child elements and text blocks, and whether it belongs to the article.

    ``outside`` is 0 for article text, 1 if a layout name speaks against it, 2 if it is surely something else.
    """

    __slots__ = ("digest", "in_main", "outside", "parent", "parts", "tag", "total")

    def __init__(self, parent: Element | None, tag: str, outside: int = 0):
        self.parent, self.tag, self.outside = parent, tag, outside
        self.in_main = tag in _MAIN or parent is not None and parent.in_main
        self.parts: list[Element | str] = []


def _judge(tag: str, attributes: str, in_main: bool) -> int:
    """Whether an element stands outside the article, as in ``Element.outside``."""
    if tag in _OUTSIDE or tag == "header" and not in_main:
        return 2
    if not attributes.strip() or tag in ("html", "body", "main"):
        return 0
    named = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)}
    hidden = "hidden" in named or named.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", named.get("style", ""))
    name = "" if tag in _INLINE | _HEADINGS else named.get("id", "")
    words = set(re.split(r"[^a-z0-9]+", f"{named.get('class', '')} {name}"))
    if hidden or named.get("role") in _ROLES or words & _LISTS:
        return 2
    return int(tag != "article" and not words.isdisjoint(_LAYOUT))


def parse(html: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """All elements of a page, parents before their children, and its text blocks in order with their elements."""
    here = Element(None, "")
    elements, blocks, opened, text = [here], [], Counter(), []
    muted, depth, at = "", 0, 0  # an inline element outside the article, and how often its tag is open

    def end_block():
        block = " ".join(unescape("".join(text)).split())
        text.clear()
        if block:
            here.parts.append(block)
            blocks.append((here, block))

    def close(tags: set[str], stop: set[str] = frozenset()):
        nonlocal here
        last = here if any(opened[t] for t in tags) else None
        while last is not None and last.tag not in tags:
            last = None if last.tag in stop else last.parent
        while last is not None and here is not last.parent:
            opened[here.tag] -= 1
            here = here.parent

    def start(tag: str, attributes: str):
        nonlocal here
        if here.tag == "p":
            close({"p"})
        if tag in _ITEMS:
            close(_SAME.get(tag, {tag}), _ITEMS[tag])
        if tag in _VOID:
            return
        outside = _judge(tag, attributes, here.in_main)
        above = here if tag in _MAIN and not outside else None
        while above is not None and above.outside < 2:
            above.outside, above = 0, above.parent
        here = Element(here, tag, outside)
        here.parent.parts.append(here)
        elements.append(here)
        opened[tag] += 1

    while found := _MARKUP.search(html, at):
        if not muted:
            text.append(html[at : found.start()])
        at = found.end()
        ends, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if tag in _RAW:
            closing = None if ends else _RAW[tag].search(html, at)
            at = at if ends else closing.end() if closing else len(html)
        elif tag in _INLINE:
            if muted:
                depth += (tag == muted) * (-1 if ends else 1)
                muted = muted if depth else ""
            elif tag in _PARTING:
                text.append(" ")
            elif not ends and attributes and tag not in ("img", "wbr") and _judge(tag, attributes, here.in_main):
                muted, depth = tag, 1
        elif tag:
            muted = ""
            end_block()
            if ends:
                close({tag})
            else:
                start(tag, attributes)
    text.append("" if muted else html[at:])
    end_block()
    return elements, blocks


def _number(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def article(elements: list[Element], least: int = 1) -> list[Element]:
    """The elements that may hold article text: those of the page's article or main part if it has text.

    Layout names are not trusted if they would leave nothing.
    """
    kept, out = [], set()
    for e in elements:
        if e.outside >= least or e.parent in out:
            out.add(e)
        else:
            kept.append(e)
    has_text = lambda some: any(isinstance(p, str) for e in some for p in e.parts)
    inner = [e for e in kept if e.in_main]
    if has_text(inner):
        return inner
    return kept if least > 1 or has_text(kept) else article(elements, least + 1)


def hash_subtrees(inside: list[Element]) -> None:
    """Set each element's ``digest``, a hash of its subtree, and ``total``, a sum over the texts in it."""
    chosen = set(inside)
    for e in reversed(inside):
        known = [(p.digest, p.total) if isinstance(p, Element) else (_number(p),) * 2 for p in e.parts if isinstance(p, str) or p in chosen]
        e.digest, e.total = _number(e.tag, *[str(digest) for digest, _ in known]), sum(total for _, total in known)


def subtrees(html: str) -> set[tuple[int, int]]:
    """Hashes of a page's subtrees, each with a hash of the article text around it; (0, hash of all text) is the page."""
    inside = article(parse(html)[0])
    hash_subtrees(inside)
    chosen = set(inside)
    whole = sum(e.total for e in inside if e.parent not in chosen)
    fold = lambda n: (n + 2**63) % 2**64 - 2**63
    return {(0, fold(whole))} | {(e.digest, fold(whole - e.total)) for e in inside if e.total and e.tag not in _FRAME}


def main_text(html: str, templates: set[int]) -> str:
    """The text blocks of a page's article that lie in none of the given subtrees, one per line."""
    elements, blocks = parse(html)
    inside = article(elements)
    if templates:
        hash_subtrees(inside)
    left, chosen = set(), set(inside)
    for e in inside:
        if (e.parent in left or e.parent not in chosen) and not (templates and e.tag not in _FRAME and e.digest in templates):
            left.add(e)
    return "\n".join(block for e, block in blocks if e in left)


def site_templates(pages: DataFrame) -> DataFrame:
    """The template subtrees of each host: (host, templates), from pages with ``host`` and ``html``.

    Each is on at least TEMPLATE_SHARE of its host's pages, so a list is a few times as long as a page at most.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(h, *s) for h, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True) for s in subtrees(html)]
            columns = zip(*rows, strict=True) if rows else [[]] * 3
            types = [pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["host", "subtree", "around"])

    found = pages.where("host is not null and html is not null").select("host", "html").mapInArrow(run, "host string, subtree long, around long")
    counted = found.distinct().groupBy("host", "subtree").count().where(F.col("count") >= TEMPLATE_PAGES)
    counted = materialize(counted, "subtrees")
    sizes = counted.where("subtree = 0").select("host", F.col("count").alias("pages"))
    often = counted.where("subtree <> 0").join(sizes, "host").where(F.col("count") >= TEMPLATE_SHARE * F.col("pages"))
    return materialize(often.groupBy("host").agg(F.collect_list("subtree").alias("templates")), "templates")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` to each page: its article without markup, boilerplate and the template of its site.

    ``pages`` has url and html. Blocks come in page order, one per line, with single
    spaces for white space and character references decoded. Null and empty pages have an
    empty text. Pages whose address names no host are cleaned without a template.
    Repeated rows are treated alike and count as one page. Other columns stay; a
    column named ``text`` is replaced.
    """
    pages = pages.drop("text")
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    templates = site_templates(pages.select(host.alias("host"), "html")).toDF("_host", "_templates")
    # Without a broadcast, adaptive execution splits the pages of a large host over several tasks.
    joined = pages.join(broadcast_if_small(templates), host == F.col("_host"), "left").select(*pages.columns, "_templates")
    names, at = pages.columns, pages.columns.index("html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [set(t or ()) for t in batch.column(len(names)).to_pylist()]
            texts = [main_text(html or "", t) for html, t in zip(batch.column(at).to_pylist(), known, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*names, "text"])

    return joined.mapInArrow(run, StructType([*pages.schema.fields]).add("text", "string"))
