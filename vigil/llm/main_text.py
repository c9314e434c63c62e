"""The main text of web pages, by tag roles and a style tree for each site.

Elements with a role that is not content (menus, footers, forms, adverts, ...)
are left out, and where a page marks its article, only that counts. What is
left is judged by the site: the pages of a host are merged into one tree whose
nodes are element paths. A node's content importance falls with the entropy of
its text blocks over the pages (a block that stands on all pages tells nothing
about one of them); its presentation importance is the entropy of the numbers of
blocks that pages put there. Branches with little of both hold template text: the
blocks there that many pages share are removed from every page of the host.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.tables import stored

#: Weight of content against presentation, and the importance that a branch needs.
CONTENT_WEIGHT, MIN_IMPORTANCE = 0.9, 0.35
#: Pages with a branch, from which on their host can tell template from content.
MIN_PAGES = 5
#: Bytes of template blocks that are sent to every task; more are joined.
MAX_BROADCAST_BYTES = 32 << 20

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header html li main menu nav ol p pre section summary table tbody tfoot thead tr "
    "ul".split()
)
#: Elements whose start ends an open element of the second kind.
CLOSES = {"li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr", "option": "option"}
HIDDEN = frozenset("aside audio button canvas datalist dialog footer head map menu nav object select video".split())
HIDDEN_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer disqus footer header masthead menu modal nav navbar navigation newsletter "
    "notice notification pagination popup promo related replies search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: Words that names of furniture have beside the listed ones, as in "comment-list".
LAYOUT_WORDS = frozenset(
    "area bar block bottom box button buttons column container content fixed form global group inner item items left link "
    "links list main mobile outer page panel posts primary right row secondary section site sticky top wrap wrapper".split()
)
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|title|iframe|svg|math)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


@lru_cache(maxsize=1 << 14)
def furniture_words(names: str) -> frozenset[str]:
    """The listed words of those class, id and role names that have only listed and
    layout words: "top-menu" is a menu, but "share-price" and "related-work" are topics."""
    found = set[str]()
    for name in names.split():
        words = set(re.findall(r"[^\W\d_]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()))
        if words <= HIDDEN_WORDS | LAYOUT_WORDS:
            found |= words & HIDDEN_WORDS
    return frozenset(found)


class Block(NamedTuple):
    path: str
    text: str
    #: Whether it is a paragraph or heading of the page's marked article.
    article: bool


class _Element(NamedTuple):
    tag: str
    path: str
    hidden: bool
    landmark: bool
    #: Numbers of the forms and elements named like furniture around it, and its own.
    within: frozenset[int]


class _Found(NamedTuple):
    block: Block
    landmark: bool
    within: frozenset[int]


def _shown(found: list[_Found], parts: list[tuple[str, frozenset[int]]]) -> list[Block]:
    """The blocks to show, given the articles and main parts of the page.

    Forms and elements named like furniture are hidden unless they enclose the
    page's main part or article. If all articles are in such elements, those in
    the fewest are the page's, provided that they hold more text than is visible
    without them; else they are teasers or comments."""

    def seen(shown: frozenset[int]) -> list[_Found]:
        marked = any(within <= shown for _, within in parts)
        return [x for x in found if x.within <= shown and (x.landmark or not marked)]

    shown = frozenset[int]().union(*(within for tag, within in parts if tag == "main"))
    visible = seen(shown)
    articles = [within - shown for tag, within in parts if tag == "article"]
    fewest = min(map(len, articles), default=0)
    if fewest:
        wider = shown.union(*(within for within in articles if len(within) == fewest))
        more = seen(wider)
        if sum(len(x.block.text) for x in more if not x.within <= shown) > sum(len(x.block.text) for x in visible):
            visible = more
    return [x.block for x in visible]


def blocks(page: str) -> list[Block]:
    """The visible text blocks of a page in order. If the page marks an article
    or main part, blocks outside it are left out."""
    found: list[_Found] = []
    stack = [_Element("", "", False, False, frozenset())]
    text: list[str] = []
    parts: list[tuple[str, frozenset[int]]] = []

    def flush() -> None:
        joined = " ".join("".join(text).split())
        text.clear()
        top = stack[-1]
        if joined and not top.hidden:
            own = top.landmark and stack[-2].tag in ("article", "main") or top.tag in ("article", "main")
            found.append(_Found(Block(top.path, joined, own), top.landmark, top.within))

    at = 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            text.append(html.unescape(page[at : m.start()]))
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in ("td", "th"):
            text.append(" ")  # cells of a row are apart
        if m[2]:
            if any(e.tag == tag for e in stack):
                flush()
                while stack.pop().tag != tag:
                    pass
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                text.append(" ")
            continue
        names = " ".join(filter(None, (n for groups in _NAMES.findall(m[4]) for n in groups))) if m[4] else ""
        top = stack[-1]
        words = furniture_words(names)
        if top.landmark:
            words -= {"header"}  # an article's own, with its title
        furniture = tag == "form" or tag not in ("html", "body", "article", "main") and not words.isdisjoint(HIDDEN_WORDS)
        hides = tag in HIDDEN
        hides |= tag == "header" and not top.landmark
        hides |= tag == "article" and not words.isdisjoint({"comment", "comments", "reply", "ad", "sponsored"})
        if tag not in BLOCKS and not hides and not furniture:
            continue  # text runs on through inline elements
        flush()
        closed = "p" if tag in BLOCKS else ""
        closed += " " + CLOSES.get(tag, "")
        if stack[-1].tag in closed.split():
            stack.pop()
        top = stack[-1]
        part = tag in ("article", "main") and not hides and not top.hidden
        if part:
            parts.append((tag, top.within))
        within = top.within | {m.start()} if furniture else top.within
        label = f"{tag}.{names}" if names else tag
        stack.append(_Element(tag, f"{top.path}/{label}", top.hidden or hides, top.landmark or part, within))
    if at < len(page):
        text.append(html.unescape(page[at:]))
    flush()
    return _shown(found, parts)


def host() -> Column:
    """The host of ``url`` in lower case, or an empty string."""
    return F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1), F.lit("")))


def _hash(*texts: str) -> int:
    """64 bits, signed."""
    return int.from_bytes(hashlib.blake2b("\0".join(texts).encode(), digest_size=8).digest(), "little", signed=True)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for site, page in zip(*(batch.column(c).to_pylist() for c in ("host", "html"))):
            found, texts = blocks(page or ""), {}
            for block in found:
                if not block.article:
                    texts.setdefault(block.path, []).append(_hash(block.path, block.text))
            page_hash = _hash(*(block.text for block in found))
            rows += [(site, page_hash, path, len(t), sorted(set(t))) for path, t in texts.items()]
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.string(), pa.int64(), pa.string(), pa.int32(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["host", "page", "path", "n", "texts"]
        )


def template_blocks(pages: DataFrame) -> DataFrame:
    """``(host, blocks)``: hashes of the blocks that a host's pages have in common."""
    node = ["host", "path"]
    nodes = pages.select(host().alias("host"), "html").mapInArrow(
        _nodes, "host string, page long, path string, n int, texts array<long>"
    )
    # Pages with the same blocks count once; else an article would look like a template.
    nodes = stored(nodes.dropDuplicates([*node, "page"]), "page-nodes")
    # Shares of pages by number of blocks, and pages by text block.
    styles = nodes.groupBy(*node, "n").agg(F.count(F.lit(1)).alias("pages"))
    styles = styles.groupBy(*node).agg(
        F.sum("pages").alias("pages"), F.sum(F.col("pages") * F.log("pages")).alias("plogp")
    )
    styles = styles.where(F.col("pages") >= MIN_PAGES)
    texts = nodes.select(*node, F.explode("texts").alias("text"))
    texts = texts.groupBy(*node, "text").agg(F.count(F.lit(1)).alias("on"))
    spread = texts.groupBy(*node).agg((F.sum(F.col("on") * F.log("on")) / F.sum("on")).alias("spread"))
    size = F.log("pages")
    presentation = 1 - F.col("plogp") / F.col("pages") / size

    def importance(spread: Column) -> Column:
        return (1 - CONTENT_WEIGHT) * presentation + CONTENT_WEIGHT * (1 - spread / size)

    template = styles.join(spread, node).where(importance(F.col("spread")) < MIN_IMPORTANCE)
    # Within such a branch, a text that few pages have is their own.
    shared = texts.where("on > 1").join(template, node).where(importance(F.log("on")) < MIN_IMPORTANCE)
    return shared.groupBy("host").agg(F.collect_set("text").alias("blocks"))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for page, template in zip(batch.column("html").to_pylist(), batch.column("blocks").to_pylist()):
            drop = set(template or ())
            kept = (b.text for b in blocks(page or "") if b.article or not drop or _hash(b.path, b.text) not in drop)
            out.append("\n\n".join(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(out, pa.string())], ["page_id", "url", "text"]
        )


def main_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for each row of ``pages`` (``page_id``, ``url``,
    ``html``).

    Blocks are joined by an empty line; white space within a block becomes one
    space. NULL and empty pages, and pages without content, have an empty text.
    Pages whose URL has no host are judged together. Paragraphs and headings
    directly in a marked article are never taken for a template. A host with fewer
    than ``MIN_PAGES`` different pages keeps its template text, since nothing tells
    it from content there.
    """
    pages = pages.select("page_id", "url", "html")
    template = stored(template_blocks(pages), "templates")
    # Eight bytes a block, and some hundred for each host.
    size = template.agg(F.sum(8 * F.size("blocks") + F.length("host") + 100)).first()[0] or 0
    if size <= MAX_BROADCAST_BYTES:
        template = F.broadcast(template)
    marked = pages.withColumn("host", host()).join(template, "host", "left")
    return marked.select("page_id", "url", "html", "blocks").mapInArrow(_texts, "page_id long, url string, text string")
