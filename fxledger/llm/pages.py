"""Main text of web pages, from the container that the pages of a host agree on.

Every page is read once to find the innermost container that holds all its running
text, or the article or main element around it; its path of tags and classes, without numbers, is a vote.  Spark counts the votes by
host.  The pages are then read again, and each gives the text of the container that
its host's pages chose most often among those that it has; a page that has none of
them gives that of its own choice.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxledger.llm import tables

#: Elements whose content is never text of the page.
UNREAD = ("script", "style", "noscript", "template", "title", "textarea", "select", "iframe", "svg", "object")
#: Elements that hold others; their path places a text on the page.
CONTAINERS = frozenset("html head body div section article main aside nav header footer form table tbody thead tr td th ul ol dl menu dialog figure details fieldset center button".split())
#: Elements that end no word.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
    "math mi mn mo ms mtext mrow msub msup msubsup mfrac msqrt mroot munder mover".split()
)
#: Elements that end where one of these begins, as their end tags may be left out.
_ROW_ENDS = ("tr", "td", "th")
ENDED_BY = {"td": ("td", "th"), "th": ("td", "th"), "tr": _ROW_ENDS, **dict.fromkeys(("tbody", "thead", "tfoot"), ("tbody", "thead", "tfoot", *_ROW_ENDS)), "li": ("li",)}
#: Containers around the article, by tag, and by a word of their class, id or role.
AROUND_TAGS = frozenset("head nav aside footer form menu dialog button".split())
AROUND_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header masthead comment comments respond disqus reply replies "
    "share sharing social related recommended newsletter subscribe signup login search popup modal overlay widget toolbar pagination".split()
)
#: Words for what readers wrote below an article, which is often longer than the article.
COMMENT_WORDS = frozenset("comment comments commentlist commentarea respond disqus reply replies reviews".split())
#: A class with one of these words tells a state of the page, not what the element is.
STATE_WORDS = frozenset("has no open closed enabled disabled with without".split())
#: Words that are usual for parts of an article where they don't mark a container.
CONTAINER_WORDS = frozenset("header masthead banner menu nav".split())
#: A container with more than this share of the running text is not around the article but
#: wraps it, whatever its tag and words say.  Comments do only where nothing else is left,
#: and then with the second share.
WRAPPER_SHARE, COMMENT_WRAPPER_SHARE = 0.5, 0.9
#: Paths with fewer of a host's votes don't count.
LEAST_VOTES = 0.1

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?:\s[^>]*)?/>|<({'|'.join(UNREAD)})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""",
    re.IGNORECASE | re.DOTALL,
)
_WORD = re.compile(r"\w")
_MAYBE_MARKED = re.compile(rf"hidden|display|{'|'.join(sorted(AROUND_WORDS | COMMENT_WORDS))}", re.IGNORECASE)
#: Headings belong to what follows them, and void elements hold nothing.
_UNMARKED = re.compile(r"(?:h[1-6]|br|hr|img|input|link|meta|wbr|source|col|embed|area|base|track|param)\Z")
_ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")


@dataclass
class Container:
    """`step` is its part of the path and `path` a hash of the whole, so that nesting costs
    no memory.  `size` is the length of its own running text, `comments` whether it is
    marked as readers' text, `in_article` whether an article or main element holds it."""

    parent: int
    step: str
    path: int
    around: bool
    tag: str
    comments: bool = False
    in_article: bool = False
    size: int = 0


@dataclass
class Page:
    """Containers in page order, the page itself first, and texts with their container.
    A text of None parts two blocks."""

    containers: list[Container] = field(default_factory=lambda: [Container(-1, "", 0, False, "")])
    texts: list[tuple[int, str | None]] = field(default_factory=list)


def _described(tag: str, attributes: str, in_article: bool) -> tuple[str, bool, bool]:
    """An element's step in a path, whether it is marked as around the article, and whether
    as readers' comments."""
    found: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(attributes) if attributes.strip() else ():
        found.setdefault(name.lower(), value.strip("\"'").lower())
    classes = sorted({re.sub(r"[\d>]+", "", c) for c in found.get("class", "").split()})
    around = tag in AROUND_TAGS or "hidden" in found or "display:none" in found.get("style", "").replace(" ", "")
    around |= tag == "header" and not in_article
    words: set[str] = set()
    for name in " ".join(found.get(k, "") for k in ("class", "id", "role")).split():
        parts = set(re.split(r"[^a-z]+", name))
        words |= parts if STATE_WORDS.isdisjoint(parts) else set()
    if tag == "article":
        words &= {"comment", "comments", "reply"}
    elif tag in ("html", "body", "main"):
        words = set()
    elif tag not in CONTAINERS:
        words -= CONTAINER_WORDS
    comments = not COMMENT_WORDS.isdisjoint(words)
    return ".".join([tag, *filter(None, classes)]), around or comments or not AROUND_WORDS.isdisjoint(words), comments


def _path(steps: Iterable[str]) -> int:
    """The hash by which this process knows a path."""
    path = 0
    for step in steps:
        path = hash((path, step))
    return path


def _totals(page: Page, sizes: list[int]) -> list[int]:
    """The sums of `sizes` over each container and all inside it."""
    total = list(sizes)
    for k in range(len(total) - 1, 0, -1):
        total[page.containers[k].parent] += total[k]
    return total


def _settle(page: Page) -> None:
    """Take the marks from containers that wrap the article, and hand the others down.

    The longest article or main element that isn't marked itself is taken for the article:
    what holds it wraps it.  Wrappers by their share of text are looked for inside it only,
    but on the whole page if something marked holds it."""
    containers = page.containers
    if not any(c.around for c in containers):
        return
    total = _totals(page, [c.size for c in containers])
    named = [k for k, c in enumerate(containers) if c.tag in ("article", "main") and not c.around and total[k]]
    scope = 0
    if named:
        scope = up = max(named, key=lambda k: total[k])
        while up:
            up = containers[up].parent
            if containers[up].around:
                containers[up].around, scope = False, 0
    inside, marked = [k == scope for k in range(len(containers))], [c.around for c in containers]
    for k, c in enumerate(containers[1:], 1):
        inside[k] |= inside[c.parent]
        marked[k] |= marked[c.parent] and k != scope
    unmarked = any(c.size and inside[k] and not marked[k] for k, c in enumerate(containers))
    for k, c in enumerate(containers[1:], 1):
        share = WRAPPER_SHARE if not c.comments else 1.0 if unmarked else COMMENT_WRAPPER_SHARE
        if c.around and inside[k] and total[k] > share * total[scope]:
            c.around = False
        c.around |= containers[c.parent].around


def _ended(page: Page, open_: int, tag: str) -> int:
    """The container that is open once the elements have ended that `tag` ends."""
    if tag not in INLINE and page.containers[open_].tag == "p":
        open_ = page.containers[open_].parent
    ends, up = ENDED_BY.get(tag, ()), open_
    while ends and up and page.containers[up].tag not in ("table", "ul", "ol", "menu"):
        if page.containers[up].tag in ends:
            open_ = page.containers[up].parent
        up = page.containers[up].parent
    return open_


def read_page(source: str) -> Page:
    """The page's containers and texts.  Unclosed elements end with what holds them."""
    page, open_, at, link = Page(), 0, 0, 0
    extra: set[str] = set()  # tags of marked elements that are no containers by themselves
    for match in _MARKUP.finditer(source):
        _text(page, open_, source[at : match.start()], link)
        at = match.end()
        closing, tag = match.group(2), (match.group(3) or "").lower()
        if not tag:
            continue
        if tag == "a":
            link = 0 if closing else 1
        if tag not in INLINE:
            page.texts.append((open_, None))
        if tag in CONTAINERS:
            link = 0
        if closing:
            if tag in CONTAINERS or tag in extra:
                up = open_
                while up and page.containers[up].tag != tag and not (tag in extra and page.containers[up].tag in CONTAINERS):
                    up = page.containers[up].parent
                open_ = page.containers[up].parent if up and page.containers[up].tag == tag else open_
            continue
        open_ = _ended(page, open_, tag)
        parent = page.containers[open_]
        attributes = match.group(4)
        if tag in CONTAINERS or _MAYBE_MARKED.search(attributes) and not _UNMARKED.match(tag):
            step, around, comments = _described(tag, attributes, parent.in_article)
            if tag not in CONTAINERS:
                if not around:
                    continue
                extra.add(tag)
            in_article = parent.in_article or tag in ("article", "main")
            page.containers.append(Container(open_, step, hash((parent.path, step)), around, tag, comments, in_article))
            open_ = len(page.containers) - 1
    _text(page, open_, source[at:], link)
    _settle(page)
    return page


def _text(page: Page, container: int, text: str, link: int) -> None:
    if text:
        page.texts.append((container, html.unescape(text)))
        if not link and _WORD.search(text):
            page.containers[container].size += len(text.strip())


def chosen_path(page: Page) -> str:
    """The path of the innermost container with all of the page's running text, or of the
    article or main element that is met before it.  Only links and what stands around the
    article are left outside."""
    total = _totals(page, [0 if c.around else c.size for c in page.containers])
    best = 0
    for k in range(1, len(total)):
        if page.containers[k].parent == best and total[k] and total[k] == total[best] and page.containers[best].tag not in ("article", "main"):
            best = k
    steps = []
    while best:
        steps.append(page.containers[best].step)
        best = page.containers[best].parent
    return ">".join(reversed(steps))


def text_at(page: Page, path: str) -> str:
    """The text of all containers with this path, without what stands around articles."""
    wanted, inside = _path(path.split(">") if path else ()), []
    for c in page.containers:
        inside.append(not c.around and (c.path == wanted or (c.parent >= 0 and inside[c.parent])))
    return " ".join("".join(" " if text is None else text for k, text in page.texts if inside[k]).split())


def extracted(pages: DataFrame) -> DataFrame:
    """The main text of every row of `pages` (page_id, url, html).

    Character references are decoded and white space becomes single blanks.  Returns
    page_id, url, text, n_chars and path (of the container used).  A null or empty page
    gives an empty text; pages without a url vote together."""
    rows = pages.select("page_id", "url", "html", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)).alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [chosen_path(read_page(source or "")) for source in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], names=["host", "path"])

    votes = rows.select("host", "html").mapInArrow(vote, "host string, path string").groupBy("host", "path").count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy("host"))
    ranked = votes.where("path != ''").withColumn("share", share).where(F.col("share") >= LEAST_VOTES)
    winners = ranked.groupBy("host").agg(F.array_sort(F.collect_list(F.struct((-F.col("share")).alias("order"), "path"))).alias("ranked"))
    # Written first, so that its known size decides how it is joined.
    winners = tables.stored(winners.select("host", F.col("ranked.path").alias("paths")), "host-paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, used = [], []
            for source, paths in zip(batch.column("html").to_pylist(), batch.column("paths").to_pylist(), strict=True):
                page = read_page(source or "")
                has = {c.path for c in page.containers if not c.around}
                used.append(next((p for p in paths or () if _path(p.split(">")) in has), None) or chosen_path(page))
                texts.append(text_at(page, used[-1]))
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64()), pa.array(used, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars", "path"])

    return (
        rows.join(winners, "host", "left")
        .select(F.col("page_id").cast("bigint"), "url", "html", "paths")
        .mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint, path string")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of the folder's pages."""
    return extracted(tables.read(spark, folder, "pages"))
