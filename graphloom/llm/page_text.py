"""Main text of web pages, with the help of the page next door.

Pages that lie side by side on a host come from one template. Each page is
paired with the page nearest to it by URL path, their text lines are aligned by
longest common subsequence, and what both share is the template's: menus,
notices, footers. Lines that the markup itself places in an article stay even
when a neighbour has them too, since copies of an article are still articles,
and lines in parts that are never content go without any comparison.

Pages are range-partitioned by host and path, so the pages of a large host are
spread over many tasks and still lie next to their neighbours.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown or never content.
UNSEEN = {"script", "style", "head", "title", "template", "noscript", "svg", "math", "iframe", "object", "canvas", "audio", "video", "select", "textarea"}
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu"}
#: Elements that hold the article.
CONTENT = {"article", "main"}
PARTS = ASIDE | CONTENT
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "menu",
    "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Words in a class, id or role that mark an element as no part of the article. Behind
#: "has", "with" or "no" they describe the layout of what is around the article.
MARKS = re.compile(
    r"(?:^|(?<!\bhas)(?<!\bwith)(?<!\bno)[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|comments?|disqus|repl(?:y|ies)|sidebar|widget"
    r"|menu|nav\w*|breadcrumbs?|footer|header|masthead|share|sharing|social|related|newsletter|subscribe|popup|modal|login|search"
    r"|complementary|contentinfo|dialog)(?:$|[\s_-])",
    re.I,
)
#: An article's own header holds its title.
OWN_HEADER = re.compile(r"(?:^|(?<=[\s_-]))(?:header|masthead)(?=$|[\s_-])", re.I)
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
#: Attributes whose words say what an element is for.
TELLING = {"class", "id", "role", "aria-label"}
#: Within an article only their ids count; those of headings and text are anchors, made of the text's own words.
WRAPPERS = {"div", "section", "ul", "ol", "dl", "table", "details", "figure", "fieldset"}
#: Their text runs to their own end tag, whatever tags it holds.
RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "title", "noscript", "iframe")}


@dataclass
class Line:
    """A block of text, and whether the markup places it in an article."""

    text: str
    content: bool


@dataclass
class _Reader:
    """Turns markup into lines; remembers which open elements leave text out."""

    lines: list[Line] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    opened: list[tuple[str, bool, bool]] = field(default_factory=list)  # name, left out, content

    def state(self) -> tuple[bool, bool]:
        return self.opened[-1][1:] if self.opened else (False, False)

    def close_line(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            self.lines.append(Line(text, self.state()[1]))
        self.parts.clear()

    def start(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            self.close_line()
        elif name == "br":
            self.parts.append(" ")
        if name in VOID:
            return
        out, content = self.state()
        if not out:
            # An article may have a header of its own, with its title.
            own_header = name == "header" and content
            out = name in UNSEEN or name in ASIDE and not own_header
            if not out and attributes and name not in ("html", "body", *CONTENT):
                for key, value in ATTRIBUTE.findall(attributes):
                    key = key.lower()
                    anchor = key == "id" and content and name not in WRAPPERS
                    words = value.strip("\"'")
                    if content:
                        words = OWN_HEADER.sub("", words)
                    out |= key == "hidden" or key in TELLING and not anchor and bool(MARKS.search(words))
        self.opened.append((name, out, content or name in CONTENT))

    def end(self, name: str) -> None:
        if name in BLOCKS:
            self.close_line()
        for i in range(len(self.opened) - 1, -1, -1):
            if self.opened[i][0] == name:
                del self.opened[i:]
                return
            if self.opened[i][0] in PARTS and name not in PARTS and name not in ("body", "html"):
                return  # a stray end tag does not close the part around it


def page_lines(markup: str) -> list[Line]:
    """Text lines of a page in order, without parts that are never content."""
    reader, at = _Reader(), 0
    while match := TAG.search(markup, at):
        if not reader.state()[0]:
            reader.parts.append(markup[at : match.start()])
        at = match.end()
        if match[2] is None:
            continue
        name = match[2].lower()
        if match[1]:
            reader.end(name)
        elif name in RAW:
            closing = RAW[name].search(markup, at)
            at = closing.end() if closing else len(markup)
        else:
            reader.start(name, match[3])
    if not reader.state()[0]:
        reader.parts.append(markup[at:])
    reader.close_line()
    return reader.lines


def shared_lines(one: list[str], other: list[str]) -> set[int]:
    """Positions in ``one`` of a longest common subsequence with ``other``."""
    start = 0
    while start < min(len(one), len(other)) and one[start] == other[start]:
        start += 1
    end = 0
    while end < min(len(one), len(other)) - start and one[-1 - end] == other[-1 - end]:
        end += 1
    shared = {*range(start), *range(len(one) - end, len(one))}
    known = set(other[start : len(other) - end])
    a = [i for i in range(start, len(one) - end) if one[i] in known]
    known = {one[i] for i in a}
    b = [x for x in other[start : len(other) - end] if x in known]
    # Hunt and Szymanski: only equal lines are looked at, each by one binary search.
    places: dict[str, list[int]] = {}
    for j, x in enumerate(b):
        places.setdefault(x, []).append(j)
    ends: list[int] = []
    links: list[tuple] = []
    for i in a:
        for j in reversed(places[one[i]]):
            k = bisect_left(ends, j)
            link = (i, links[k - 1] if k else None)
            ends[k : k + 1], links[k : k + 1] = [j], [link]
    link = links[-1] if links else None
    while link:
        shared.add(link[0])
        link = link[1]
    return shared


def main_text(page: list[Line], neighbour: list[Line] | None) -> str:
    """The article of a page: its content lines, or all lines that its neighbour lacks."""
    marked = any(line.content for line in page)
    shared = shared_lines([x.text for x in page], [x.text for x in neighbour]) if neighbour else set()
    kept = [x.text for i, x in enumerate(page) if x.content or not marked and i not in shared]
    return "\n\n".join(kept)


def _place(url: Column) -> list[Column]:
    """Host and the rest of a URL, for sorting; both empty where there are none."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    return [host.alias("host"), F.regexp_extract(rest, r"^[^/?#]*([^#]*)", 1).alias("path")]


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (page_id, url, html).

    Blocks are joined by an empty line. Null, empty and text-free pages give
    the empty text. A page without a neighbour on its host is judged by its
    markup alone. Repeated rows stay, and do not serve as each other's neighbour.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closeness(a: str, b: str) -> int:
            return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))

        def finished(same: list[dict], before: dict | None, after: dict | None) -> Iterator[tuple]:
            page = same[0]
            sides = [s for s in (before, after) if s and s["host"] == page["host"] and s["path"] != page["path"]]
            nearest = max(sides, key=lambda s: closeness(s["path"], page["path"]), default=None)
            for page in same:
                yield page["page_id"], page["url"], main_text(page["lines"], nearest and nearest["lines"])

        before, same, done = None, [], []  # the last page of another URL, and all so far of this one
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                page = row | {"lines": page_lines(row.pop("html") or "")}
                if same and (same[0]["host"], same[0]["path"]) != (page["host"], page["path"]):
                    done += finished(same, before, page)
                    before, same = same[-1], []
                elif same and page["lines"] == same[-1]["lines"]:
                    page["lines"] = same[-1]["lines"]  # copies take no memory of their own
                same.append(page)
            if len(done) >= 500:
                yield _rows(done)
                done = []
        yield _rows(done + (list(finished(same, before, None)) if same else []))

    placed = pages.select("page_id", "url", "html", *_place(F.col("url")))
    ordered = placed.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return ordered.mapInArrow(extract, "page_id long, url string, text string")


def _rows(done: list[tuple]) -> pa.RecordBatch:
    ids, urls, texts = zip(*done, strict=True) if done else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string())], ["page_id", "url", "text"])
