"""Extract the main text of web pages by comparing each page with its nearest one.

Pages are sorted by host and URL path, so that the pages most alike in their frame stand
next to each other, however many pages a host has. Each page is cut into text blocks. The
blocks of a page and of its nearest neighbour by path are aligned by their longest common
subsequence; shared blocks belong to the site's frame and are deleted. Blocks that the page
itself marks as its article are its own, even if another page repeats them, and blocks
marked as menus, adverts and the like never count.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwork.llm.urls import host_of, path_of
from pedalwork.session import read_table

#: The inside of a tag up to its ``>``. As in HTML, a quote opens a value only right after ``=``
#: and may run to the end of the page. Nothing is ever tried twice, so time grows with the page.
INSIDE_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>"'][^\s>]*+)?+)*+"""
#: Markup in the order in which it is looked for: comments, other declarations, tags.
MARKUP = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({INSIDE_TAG})(?:>|\Z)", re.DOTALL
)
SPACE = re.compile(r"\s+")
ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"?+|'([^']*+)'?+|([^\s>]++)))?+""")
TELLING = re.compile("class|id|role|style", re.IGNORECASE)  # part of every attribute name that matters here
NO_DISPLAY = re.compile(r"display\s*:\s*none")

#: Elements whose content is text in another language than HTML, up to their own end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "object", "canvas", "select", "annotation", "annotation-xml"}
#: Elements that never hold an article's text.
FRAME = {"nav", "aside", "footer", "form", "button", "dialog", "menu", "head"} | RAW
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr", "param"}
#: Elements that stand inside a line of text; all others begin a new block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
    "math", "mi", "mn", "mo", "ms", "mtext", "mspace", "mrow", "mfrac", "msqrt", "mroot", "mstyle", "mpadded", "msub", "msup", "msubsup",
    "munder", "mover", "munderover", "mmultiscripts", "mtable", "mtr", "mtd", "semantics", "annotation", "annotation-xml",
}
#: Elements that hold text itself: inside an article their names tell its subject, not a part of the site.
TEXTS = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "blockquote", "pre", "code", "dt", "dd", "td", "th"}
#: Names that sites give to what surrounds an article.
FRAME_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|search|share|sharing|sidebar|site-header|"
    r"social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
FRAME_SHARE = 0.9  # a neighbour that shares more of a page's unmarked blocks is a copy, not a frame


class Block(NamedTuple):
    text: str
    own: bool  # inside the page's article


def attributes_of(inside: str) -> dict[str, str]:
    """The attributes inside a tag by lower-case name; of repeated ones the first counts."""
    return {name.lower(): a or b or c for name, a, b, c in reversed(ATTRIBUTE.findall(inside))}


def is_hidden(attributes: dict[str, str]) -> bool:
    """Whether a tag's attributes hide its element; the word in other values doesn't count."""
    style = attributes.get("style", "").lower()
    return "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true" or bool(NO_DISPLAY.search(style))


def blocks_of(html: str) -> list[Block]:
    """The visible text blocks of a page outside elements that are frame by name."""
    found: list[Block] = []
    line: list[str] = []
    open_: list[tuple[str, bool, bool]] = []  # element, whether frame, whether article
    depth: Counter[str] = Counter()  # open elements by name
    frame = own = False
    at, end = 0, len(html)

    def close_line() -> None:
        text = SPACE.sub(" ", unescape("".join(line))).strip()
        line.clear()
        if text:
            found.append(Block(text, own))

    def close_last() -> str:
        nonlocal frame, own
        name = open_.pop()[0]
        depth[name] -= 1
        frame, own = (open_[-1][1], open_[-1][2]) if open_ else (False, False)
        return name

    while at < end:
        match = MARKUP.search(html, at)
        if match is None:
            if not frame:
                line.append(html[at:])
            break
        if not frame and match.start() > at:
            line.append(html[at : match.start()])
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close_line()
        elif name in ("br", "img"):
            line.append(" ")
        if match[1]:  # an end tag closes what is still open inside its element
            if depth[name]:
                while close_last() != name:
                    pass
            continue
        if name in RAW:
            close = re.compile(rf"</{name}(?=[\s/>])[^>]*+(?:>|\Z)", re.IGNORECASE).search(html, at)
            at = close.end() if close else end
            continue
        if name in VOID or match[3].endswith("/") and name in INLINE:
            continue
        if name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and open_ and open_[-1][0] == name:
            close_last()
        attributes = attributes_of(match[3]) if TELLING.search(match[3]) else {}
        names = " ".join(attributes[key] for key in ("class", "id", "role") if key in attributes)
        inside = frame or name in FRAME or (name == "header" and not own)
        named = bool(names and FRAME_NAMES.search(names)) and not (own and name in TEXTS)
        inside = inside or (name not in ("html", "body") and (named or is_hidden(attributes)))
        frame, own = inside, own or name in ("article", "main") or names == "main"
        open_.append((name, frame, own))
        depth[name] += 1
    close_line()
    return found


def common_lines(a: list[str], b: list[str]) -> list[int]:
    """Positions in ``a`` of a longest common subsequence of two lists of lines."""
    start = len(commonprefix([a, b]))
    stop = 0
    while stop < min(len(a), len(b)) - start and a[-1 - stop] == b[-1 - stop]:
        stop += 1
    places: dict[str, list[int]] = {}
    for j in range(len(b) - stop - 1, start - 1, -1):
        places.setdefault(b[j], []).append(j)
    tails: list[int] = []  # the least end in b of a common subsequence of each length
    last: list[tuple] = []
    for i in range(start, len(a) - stop):
        for j in places.get(a[i], ()):
            k = bisect_left(tails, j)
            link = (i, last[k - 1] if k else None)
            tails[k : k + 1], last[k : k + 1] = [j], [link]
    middle, link = [], last[-1] if last else None
    while link:
        middle.append(link[0])
        link = link[1]
    return [*range(start), *reversed(middle), *range(len(a) - stop, len(a))]


class Page(NamedTuple):
    page_id: int | None
    url: str | None
    place: tuple[str, str]  # host and path
    blocks: list[Block]


def without_frame(page: Page, others: list[Page | None]) -> str:
    """The page's blocks that its nearest neighbour on the same host doesn't share."""
    own = [block.text for block in page.blocks if block.own]
    if own:
        return "\n".join(own)  # the page says which text is its own
    lines = [block.text for block in page.blocks]
    near = [other for other in others if other and other.place[0] == page.place[0]]
    near.sort(key=lambda other: -len(commonprefix([other.place[1], page.place[1]])))
    for other in near:
        shared = common_lines(lines, [block.text for block in other.blocks])
        if len(shared) <= FRAME_SHARE * len(lines):
            dropped = set(shared)
            return "\n".join(line for i, line in enumerate(lines) if i not in dropped)
    return "\n".join(lines)


def main_texts(pages: DataFrame) -> DataFrame:
    """Per row of ``pages``: ``page_id, url, text, n_chars``.

    ``text`` is the page's article, one block per line, with character references decoded
    and white space inside a block made one blank; it is empty if there is none, as for NULL
    and empty pages. ``n_chars`` counts its characters. Repeated rows give repeated results;
    pages without a host are compared with nothing. Other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: Page | None = None
        page: Page | None = None
        rows: list[tuple] = []

        def settle(after: Page | None) -> None:
            if page:
                text = without_frame(page, [before, after] if page.place[0] else [])
                rows.append((page.page_id, page.url, text, len(text)))

        def written() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            rows.clear()
            types = [pa.int64(), pa.string(), pa.string(), pa.int64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, names=["page_id", "url", "text", "n_chars"])

        for batch in batches:
            ids, urls, hosts, paths, htmls = (batch.column(c) for c in ("page_id", "url", "host", "path", "html"))
            for i in range(len(batch)):
                place = (hosts[i].as_py(), paths[i].as_py())
                after = Page(ids[i].as_py(), urls[i].as_py(), place, blocks_of(htmls[i].as_py() or ""))
                settle(after)
                before, page = page, after
            yield written()
        settle(None)
        yield written()

    placed = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    by_place = ["host", "path", "page_id"]
    return (
        placed.repartitionByRange(*by_place).sortWithinPartitions(*by_place)
        .mapInArrow(extract, "page_id long, url string, text string, n_chars long")
    )


def run_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(read_table(spark, data_dir, "pages"))
