"""Main text of web pages, with the template of each site removed.

A page is read as a tree of elements. Elements that are boilerplate by their nature (menus,
forms, scripts) or by their name (adverts, notices, comments) are left out. The rest of a
site's template is found by counting: every element's subtree is hashed, Spark counts in how
many different articles of a host each hash occurs, and subtrees that recur in many of them
are deleted. Copies of one article count once, so they can't make its paragraphs a template.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as t

from marketlens.llm import text as T

#: A subtree is part of a host's template if it is in this many different articles and this share of them.
TEMPLATE_ARTICLES, TEMPLATE_SHARE = 5, 0.3

#: Elements whose content is never article text; the first ones hold text that isn't markup.
RAW = frozenset("script style noscript template textarea title iframe".split())
BOILERPLATE = RAW | frozenset("head nav footer aside form button select svg canvas object audio video dialog menu".split())
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that begin and end a line of text.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr"
    " html legend li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Blocks that end an open paragraph.
_CLOSES_PARAGRAPH = BLOCK - {"caption", "tbody", "tfoot", "thead", "tr"}
#: A class, id or role made of these words alone names boilerplate: `cookie-notice` does, `has-sidebar` doesn't.
_NAMES = (
    "ad|ads|advert|adverts|advertisement|advertising|sponsor|sponsored|promo|banner|cookie|cookies|consent|gdpr|notice|alert|popup|modal|overlay"
    "|comment|comments|disqus|respond|replies|sidebar|menu|nav|navbar|navigation|breadcrumb|breadcrumbs|footer|masthead|related|share|sharing|social"
    "|newsletter|subscribe|signup|widget|toolbar|pagination|complementary|contentinfo|search"
)
_NAMED = re.compile(f"(?:{_NAMES})(?:[-_]+(?:{_NAMES}))*", re.I)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']\S*))""", re.I)
_TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>|<|[^<]+""", re.S)


@dataclass
class Element:
    """An element that may hold article text; `parts` are texts, elements and None for a line break."""

    tag: str
    skipped: bool
    parts: list = field(default_factory=list)

    def content(self) -> str:
        """All text inside, lines joined by line breaks."""
        return "\n".join(lines(self, frozenset()))


def parse(page: str) -> Element:
    """The tree of a page; unclosed elements end with the one around them."""
    root = Element("html", False)
    path, at, end = [root], 0, len(page)
    while at < end:
        token = _TOKEN.match(page, at)
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            if token[0] == "<" or not token[0].startswith("<"):
                path[-1].parts.append(token[0])
        elif token[1]:
            _close(path, tag)
        elif tag in VOID:
            path[-1].parts.append(None if tag == "hr" else " " if tag == "br" else "")
        elif tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = close.end() if close else end
        else:
            if tag in _CLOSES_PARAGRAPH:
                _close(path, "p")
            elif tag in ("li", "tr", "td", "th", "dt", "dd", "option"):
                _close(path, tag)
            inside = any(e.tag in ("article", "main") for e in path)
            skipped = tag in BOILERPLATE or (tag == "header" and not inside) or (tag not in ("html", "body") and _is_named(token[3]))
            element = Element(tag, skipped)
            path[-1].parts.append(element)
            path.append(element)
    return root


def _is_named(attributes: str) -> bool:
    """Whether a class, the id or the role names boilerplate."""
    return any(_NAMED.fullmatch(name) for found in _ATTRIBUTE.findall(attributes) for name in "".join(found).split())


#: Elements beyond which an end tag, given or implied, doesn't reach.
_SCOPES = frozenset("article aside div footer header main nav section table td th ul ol".split())


def _close(path: list[Element], tag: str) -> None:
    for i in range(len(path) - 1, 0, -1):
        if path[i].tag == tag:
            del path[i:]
            return
        if path[i].tag in _SCOPES and tag not in _SCOPES:
            return


def main_parts(root: Element) -> list[Element]:
    """The articles of a page, or else its main part, or else all of it."""
    for tag in ("article", "main"):
        if found := list(_outermost(root, tag)):
            return found
    return [root]


def _outermost(root: Element, tag: str) -> Iterator[Element]:
    stack = [root]
    while stack:
        element = stack.pop()
        if element.tag == tag and not element.skipped:
            yield element
        elif not element.skipped:
            stack.extend(p for p in reversed(element.parts) if isinstance(p, Element))


def lines(root: Element, template: frozenset[int]) -> list[str]:
    """The lines of text under an element, without boilerplate and subtrees of the template."""
    found, line, stack = [], [], [root]

    def finish() -> None:
        if text := " ".join(html.unescape("".join(line)).split()):
            found.append(text)
        line.clear()

    while stack:
        part = stack.pop()
        if part is None:
            finish()
        elif isinstance(part, str):
            line.append(part)
        elif not (part.skipped and part is not root) and not (template and fingerprint(part) in template):
            edge = [None] if part.tag in BLOCK else [" "] if part.tag in ("td", "th") else []
            stack += edge + part.parts[::-1] + edge
    finish()
    return found


def fingerprint(element: Element) -> int:
    """A 64-bit hash of an element's name and text."""
    return int.from_bytes(blake2b(f"{element.tag}\n{element.content()}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _subtrees(part: Element) -> set[int]:
    """Fingerprints of the block elements under an article, itself left out."""
    found, stack = set(), [p for p in part.parts if isinstance(p, Element)]
    while stack:
        element = stack.pop()
        if not element.skipped:
            if element.tag in BLOCK:
                found.add(fingerprint(element))
            stack.extend(p for p in element.parts if isinstance(p, Element))
    return found


def _article(parts: list[Element], subtrees: list[int]) -> int:
    """A 64-bit hash of an article's text and blocks, equal for its copies."""
    told = repr(([fingerprint(part) for part in parts], subtrees)).encode()
    return int.from_bytes(blake2b(told, digest_size=8).digest(), "big", signed=True)


def _batch(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [main_parts(parse(page or "")) for page in batch.column("html").to_pylist()]
        found = [sorted(set().union(*map(_subtrees, some))) for some in parts]
        articles = pa.array([_article(*both) for both in zip(parts, found, strict=True)], pa.int64())
        yield _batch({"host": batch.column("host"), "page": batch.column("page"), "article": articles, "subtrees": pa.array(found, pa.list_(pa.int64()))})


def extract_text(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """`pages` without `html` but with `text`, the main text of each page, blocks on lines of their own.

    A page without html, or with nothing but boilerplate, has an empty text. Pages whose
    url names no host share one. Repeated rows and copies of an article are extracted each; they count as one.
    """
    host = F.lower(F.regexp_extract(T.or_empty(F.col("url")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.drop("text").withColumns({"__host": host, "__page": F.xxhash64(F.col(key), "url", "html")})
    read = pages.select(F.col("__host").alias("host"), F.col("__page").alias("page"), "html")
    found = read.mapInArrow(_fingerprinted, "host string, page long, article long, subtrees array<long>").distinct().checkpoint()
    articles = found.dropDuplicates(["host", "article"])
    sizes = articles.groupBy("host").agg(F.count("*").alias("articles")).where(F.col("articles") >= TEMPLATE_ARTICLES)
    each = found.select("host", "page", F.explode("subtrees").alias("subtree"))
    counts = articles.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").agg(F.count("*").alias("in")).where(F.col("in") >= TEMPLATE_ARTICLES)
    template = counts.join(sizes, "host").where(F.col("in") >= TEMPLATE_SHARE * F.col("articles")).select("host", "subtree")
    template = each.join(template, ["host", "subtree"]).groupBy(F.col("page").alias("__page")).agg(F.collect_set("subtree").alias("__template"))
    marked = pages.join(template, "__page", "left").drop("__page", "__host")
    kept = [c for c in pages.columns if c not in ("html", "__page", "__host")]
    schema = t.StructType([*[pages.schema[c] for c in kept], t.StructField("text", t.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                "\n".join(line for part in main_parts(parse(page or "")) for line in lines(part, frozenset(known or ())))
                for page, known in zip(batch.column("html").to_pylist(), batch.column("__template").to_pylist(), strict=True)
            ]
            yield _batch({c: batch.column(c) for c in kept} | {"text": pa.array(texts, pa.string())})

    return marked.mapInArrow(run, schema)
