"""Main text of web pages by a minimum cut between content and boilerplate.

A page is read into blocks of text.  A small linear classifier scores each block by
where it stands in the page, the names of the elements around it, its length and its
links.  The scores become capacities from the source (content) or to the sink
(boilerplate); blocks next to each other, and blocks with one parent, are joined by
edges that are costly to cut.  The cheapest cut labels all blocks at once, so a block
that could be either follows its surroundings.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A tag that never closes ends at the next one, so broken pages take no longer to read.
ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^<>"']++)*+"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|textarea|title|svg|iframe|object|select)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/<>]*+)({ATTRIBUTES})>"
    r"|<[!?/][^<>]*+>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(class|id|role|aria-label|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

#: Elements that do not end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold boilerplate, and words in class, id or role that say so.
ASIDE_TAGS = frozenset("nav footer aside form button menu dialog head fieldset".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies disclaimer discussion disqus feedback footer form gdpr login"
    " menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promotion"
    " recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored"
    " subscribe subscription tags teaser toolbar topbar widget widgets".split()
)
#: Words that may stand beside those in the name of boilerplate; any other word makes the name a hint only.
PLAIN_WORDS = frozenset(
    "area article articles bar blog body bottom box btn button buttons col column container content entry foot global group"
    " head heading holder icons inner inline item items left link links list main module news outer page panel post posts"
    " primary reader right row secondary section site slot stories story text thread title top unit user wrap wrapper x".split()
)
#: Elements whose ids are often made from a heading's text, and the words that mark them all the same.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
READER_WORDS = frozenset("comment comments disqus replies reply respond".split())
#: Words for adverts, which are also left out in the middle of a line.
ADVERT_WORDS = frozenset("ad ads advert adverts advertisement advertising adsense promo sponsor sponsored".split())
#: Those of them that some pages put around everything.
WRAPPER_TAGS = frozenset("form fieldset".split())
MAIN_TAGS = frozenset("article main".split())
MAIN_WORDS = frozenset("article body content entry main post story text".split())
#: Elements that a new one of the same kind closes.
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())

#: Weights of the classifier; positive speaks for content.
BIAS, ASIDE, HEADER, HINT, IN_MAIN, MAIN_NAME, PARAGRAPH, LINKS, LONG = 0.5, -12.0, -8.0, -3.0, 3.0, 1.5, 1.5, -4.0, 2.0
#: Cost of telling neighbours apart, and blocks with one parent.
NEXT, SIBLING = 0.5, 0.75
#: Characters from which an article elsewhere on the page counts as its content.
ARTICLE_SIZE = 200


@dataclass
class Block:
    text: str
    parent: int
    score: float


@dataclass
class _Element:
    tag: str
    number: int
    parent: int
    names: set[str]
    #: Whether its names say that it holds boilerplate, or only hint at it.
    marked: bool
    hinted: bool
    hidden: bool
    #: Number of the last element inside, characters outside links, and whether a main element is inside.
    end: int
    size: int = 0
    holds_main: bool = False


def _judge_names(tag: str, attributes: str) -> tuple[set[str], bool, bool]:
    """All words in an element's names, whether one of them marks boilerplate, and whether one hints at it."""
    found, marked, hinted = set(), False, False
    for m in NAMES.finditer(attributes):
        from_heading = m[1].lower() == "id" and (tag in HEADINGS or tag == "section")
        for name in (m[2] or m[3] or m[4] or "").split():
            words = {w.lower() for w in WORDS.findall(name)}
            found |= words
            if words & ASIDE_WORDS:
                sure = words <= ASIDE_WORDS | PLAIN_WORDS and not (from_heading and (tag in HEADINGS or not words & READER_WORDS))
                marked, hinted = marked or sure, hinted or not sure
    return found, marked, hinted


def _element(tag: str, attributes: str, number: int, parent: int) -> _Element:
    judged = (set(), False, False) if tag in ("html", "body") else _judge_names(tag, attributes)
    return _Element(tag, number, parent, *judged, bool(HIDDEN.search(attributes)), number)


def is_advert(tag: str, attributes: str) -> bool:
    """Whether an element within a line is an advert by its names."""
    names, marked, _ = _judge_names(tag, attributes)
    return marked and bool(names & ADVERT_WORDS)


def _priors(elements: list[_Element]) -> list[float]:
    """What each element says about the text in it; positive speaks for content.

    Elements are in the page's order.  A form, or a name such as "has-sidebar", says nothing
    if it stands around the page's main element, or around most of its text while no article
    stands elsewhere.
    """
    for e in reversed(elements[1:]):
        above = elements[e.parent]
        above.end, above.size = max(above.end, e.end), above.size + e.size
        above.holds_main |= e.holds_main or e.tag == "main"
    fixed = [e.hidden or e.tag in ASIDE_TAGS - WRAPPER_TAGS for e in elements]
    marked = [e.tag in WRAPPER_TAGS or e.marked or "header" in e.names for e in elements]
    most = [2 * e.size > elements[0].size for e in elements]
    aside, articles = [False] * len(elements), []
    for i, e in enumerate(elements[1:], 1):
        aside[i] = aside[e.parent] or fixed[i] or marked[i] and not most[i]
        if not aside[i] and not marked[i] and e.size >= ARTICLE_SIZE and (e.tag in MAIN_TAGS or e.names & MAIN_WORDS):
            articles.append(e)
    first_end = min((e.end for e in articles), default=len(elements))
    last_start = max((e.number for e in articles), default=0)
    priors, mains = [0.0] * len(elements), [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        prior, main = priors[e.parent], mains[e.parent]
        around = e.holds_main or most[i] and first_end >= i and last_start <= e.end
        if fixed[i] or not around and (e.tag in WRAPPER_TAGS or e.marked):
            prior = min(prior, ASIDE)
        elif not main and (e.tag == "header" or "header" in e.names and not around):
            prior = min(prior, HEADER)
        elif prior >= 0:
            if e.tag in MAIN_TAGS or "main" in e.names:
                prior, main = max(prior, IN_MAIN), True
            elif e.names & MAIN_WORDS:
                prior = max(prior, MAIN_NAME)
            if e.hinted and not around:
                # Its surroundings and its own text can outvote this.
                prior += HINT
        priors[i], mains[i] = prior, main
    return priors


def read_blocks(html: str) -> list[Block]:
    """The page's blocks of text in order, references decoded and white space made single."""
    elements = [_Element("", 0, 0, set(), False, False, False, 0)]
    stack, blocks, holders = elements[:], [], []
    pieces: list[str] = []
    linked: list[str] = []
    link = False
    opened: Counter[str] = Counter()
    #: The advert within a line that is being read, and how many elements of its kind are open in it.
    advert, depth = "", 0

    def end_block() -> None:
        nonlocal link, advert
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            top = stack[-1]
            in_links = len("".join(" ".join(linked).split()))
            length = len(text.replace(" ", ""))
            top.size += max(0, length - in_links)
            share = min(1.0, in_links / max(1, length))
            score = BIAS + LINKS * share + LONG * min(1.0, len(text) / 200)
            if top.tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption"):
                score += PARAGRAPH
            blocks.append(Block(text, stack[-2].number if len(stack) > 1 else 0, score))
            holders.append(top.number)
        pieces.clear()
        linked.clear()
        link, advert = False, ""

    def put(text: str) -> None:
        if advert:
            return
        pieces.append(text)
        if link:
            linked.append(text)

    at = 0
    for token in TOKEN.finditer(html):
        if token.start() > at:
            put(html[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            if token[1]:
                put(" ")
            continue
        if tag in INLINE:
            if tag == advert:
                depth += -1 if token[2] else 1
                advert = advert if depth else ""
            elif not advert and not token[2] and tag not in VOID and is_advert(tag, token[4]):
                advert, depth = tag, 1
            if tag == "a":
                link = not token[2]
            elif tag == "br":
                put(" ")
            continue
        end_block()
        if token[2]:
            if opened[tag]:
                while (last := stack.pop().tag) != tag:
                    opened[last] -= 1
                opened[tag] -= 1
        elif tag not in VOID and not token[4].rstrip().endswith("/"):
            if tag in CLOSES_ITSELF and stack[-1].tag == tag or stack[-1].tag == "p":
                opened[stack.pop().tag] -= 1
            elements.append(_element(tag, token[4], len(elements), stack[-1].number))
            stack.append(elements[-1])
            opened[tag] += 1
    put(html[at:])
    end_block()
    priors = _priors(elements)
    for block, holder in zip(blocks, holders):
        block.score += priors[holder]
    return blocks


def source_side(supply: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes by a minimum cut: positive supply ties a node to the source, negative to the sink.

    ``edges`` (u, v, cost) cost their amount when cut.  Augments along shortest paths,
    level graph by level graph; True is the source's side.
    """
    n = len(supply)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def join(u: int, v: int, forth: float, back: float) -> None:
        out[u].append(len(to))
        out[v].append(len(to) + 1)
        to.extend((v, u))
        room.extend((forth, back))

    for i, s in enumerate(supply):
        if s > 0:
            join(source, i, s, 0.0)
        elif s < 0:
            join(i, sink, -s, 0.0)
    for u, v, cost in edges:
        join(u, v, cost, cost)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            u = queue.popleft()
            for e in out[u]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[u] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        tried = [0] * (n + 2)
        path: list[int] = []
        u = source
        while True:
            if u == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                cut = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                u = to[path[cut] ^ 1]
                del path[cut:]
            while tried[u] < len(out[u]):
                e = out[u][tried[u]]
                if room[e] > 1e-9 and level[to[e]] == level[u] + 1:
                    path.append(e)
                    u = to[e]
                    break
                tried[u] += 1
            else:
                if u == source:
                    break
                u = to[path.pop() ^ 1]
                tried[u] += 1


def main_text(html: str | None) -> str:
    """The page's content blocks, one per line; empty for a null or empty page."""
    blocks = read_blocks(html or "")
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT))
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLING))
        last[block.parent] = i
    content = source_side([b.score for b in blocks], edges)
    return "\n".join(b.text for b, kept in zip(blocks, content) if kept)


def extract_text(rows: DataFrame, html: str = "html") -> DataFrame:
    """Replace the column ``html`` by ``text``, the page's main text.

    Every page gives a row; one without content, or null, has an empty text.  An input
    column named ``text`` is replaced.
    """
    kept = [c for c in rows.columns if c not in (html, "text")]
    source = rows.select(*kept, html)
    schema = source.drop(html).withColumn("text", F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(v.as_py()) for v in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*kept, "text"])

    return source.mapInArrow(run, schema)
