"""Main text of web pages, without the templates of their sites."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.llm.storage import materialize

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var".split()
)
NEVER = frozenset(
    "aside button canvas dialog footer form head header iframe input label menu nav noscript object script select style svg "
    "template textarea title".split()
)
NEVER_NAMED = re.compile(
    r"(?i)(^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|nav|"
    r"navbar|newsletter|notice|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"widget)($|[\s_-])"
)
COMMENT = re.compile(r"(?i)(^|[\s_-])(comments?|replies|reply)($|[\s_-])")
# Classes such as has-sidebar tell what lies inside an element, not what it is.
ABOUT_INSIDE = re.compile(r"(?i)(^|\s)(has|with|no)[_-]\S+")
HEADING = re.compile(r"(?i)(^|\s)\S*header\S*")
NEVER_ROLES = frozenset("banner complementary contentinfo dialog form navigation search".split())
MAIN = frozenset(["article", "main"])
ENDED_BY = {
    "p": frozenset(
        "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section "
        "table ul".split()
    ),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "option": frozenset(["option"]),
    "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
}
WHITE = re.compile(r"\s+")


@dataclass
class Element:
    """An element of a page; ``parts`` holds its texts and elements in order."""

    tag: str
    unwanted: bool = False
    main: bool = False
    holds_main: bool = False
    parts: list = field(default_factory=list)
    name: int = 0
    words: int = 0
    linked: int = 0


class _Tree(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("page")]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("br", "wbr"):  # a line break does not end a block
            self.open[-1].parts.append(" " if tag == "br" else "")
            return
        while len(self.open) > 1 and tag in ENDED_BY.get(self._block(), ()):
            self._close(self._block())
        given = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden", "aria-hidden")}
        named = ABOUT_INSIDE.sub(" ", f"{given.get('class', '')} {given.get('id', '')}")
        main = (tag in MAIN or given.get("role") in MAIN) and not COMMENT.search(named)
        headed = tag == "header" and any(e.main for e in self.open)  # an article's own header, with its title
        if headed:
            named = HEADING.sub(" ", named)
        unwanted = (
            (tag in NEVER and not headed)
            or given.get("role") in NEVER_ROLES
            or "hidden" in given
            or given.get("aria-hidden") == "true"
            or (not main and tag != "body" and bool(NEVER_NAMED.search(named)))
        )
        element = Element(tag, unwanted, main)
        self.open[-1].parts.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self._close(tag)

    def handle_endtag(self, tag: str) -> None:
        if any(e.tag == tag for e in self.open[1:]):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)

    def _block(self) -> str:
        """The innermost open element that is not inline."""
        return next((e.tag for e in reversed(self.open) if e.tag not in INLINE), "page")

    def _close(self, tag: str) -> None:
        while self.open.pop().tag != tag:
            pass


def parse(html: str | None) -> Element:
    """The page's tree; every element has the hash of its subtree and its numbers of words."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    root = tree.open[0]
    order, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        order.append(element)
        waiting.extend(p for p in element.parts if isinstance(p, Element))
    for element in reversed(order):  # children first
        name = blake2b(element.tag.encode(), digest_size=8)
        for part in element.parts:
            if isinstance(part, Element):
                name.update(part.name.to_bytes(8, "big", signed=True))
                element.words += part.words
                element.linked += part.words if part.tag == "a" else part.linked
                if element.tag == "form" and (part.main or part.holds_main):
                    element.unwanted = False  # some sites wrap the whole page in a form
                element.holds_main |= not part.unwanted and (part.main or part.holds_main)
            elif text := " ".join(part.split()):
                name.update(text.encode("utf-8", "replace"))
                element.words += text.count(" ") + 1
        element.name = int.from_bytes(name.digest(), "big", signed=True)
    return root


def subtrees(root: Element) -> set[int]:
    """Hashes of the elements that may belong to a template.

    Inside the main part of a page only elements made mostly of links count: the same
    paragraph in several articles is quoted text, not a template.
    """
    found, waiting = set(), [(root, False)]
    while waiting:
        element, inside = waiting.pop()
        if element is not root and element.words and element.tag not in INLINE and not element.main:
            if not inside or 2 * element.linked > element.words:
                found.add(element.name)
        waiting.extend((p, inside or element.main) for p in element.parts if isinstance(p, Element) and not p.unwanted)
    return found


def main_text(root: Element, templates: frozenset[int] | set[int]) -> str:
    """The blocks of the main part, or of the whole page if none is marked, one to a line."""
    marked, waiting = False, [root]
    while waiting and not marked:
        element = waiting.pop()
        marked = element.main and element.words > 0
        waiting.extend(p for p in element.parts if isinstance(p, Element) and not p.unwanted)
    blocks: list[list[str]] = [[]]
    steps: list = [(root, not marked, False)]
    while steps:
        part, wanted, inside = steps.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            if wanted:
                blocks[-1].append(part)
        elif not part.unwanted:
            inside = inside or part.main
            if part.name in templates and not part.main and (not inside or 2 * part.linked > part.words):
                continue
            edge = part.tag not in INLINE
            if edge:
                blocks.append([])
                steps.append((None, False, False))
            steps.extend((p, wanted or part.main, inside) for p in reversed(part.parts))
    lines = (WHITE.sub(" ", "".join(block)).strip() for block in blocks)
    return "\n".join(line for line in lines if line)


def _subtrees(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        frame["names"] = [list(subtrees(parse(html))) for html in frame["html"]]
        yield frame[["host", "page", "names"]]


def _extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        known = [frozenset() if names is None else frozenset(names) for names in frame["templates"]]
        trees = map(parse, frame["html"])
        # Where templates are all that a page has, they are its text.
        frame["text"] = [main_text(tree, names) or main_text(tree, frozenset()) for tree, names in zip(trees, known)]
        frame["n_chars"] = frame["text"].str.len().astype("int64")
        yield frame[["id", "url", "text", "n_chars"]]


def extract_pages(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    least_pages: int = 10,
) -> DataFrame:
    """One row per page: (id, url, text, n_chars), the main text with a line for each block.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments go by their tag, role or class. So does each element whose whole subtree recurs
    on at least ``least_pages`` different pages of its host, however many pages that has. Pages
    with equal html count as one, and a page that consists of templates alone keeps them.

    Each page is given only the templates that it holds. Null, empty and broken pages give what text they have; pages
    without a host in their address share one. Repeated rows get equal texts.
    Other columns are not used.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_column).cast("string"), r"^[a-zA-Z][\w+.-]*://([^/?#]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), host.alias("host"), F.col(html_column).cast("string").alias("html"))
    rows = rows.withColumn("page", F.xxhash64("host", "html"))
    found = rows.select("host", "page", "html").mapInPandas(_subtrees, "host string, page bigint, names array<bigint>")
    found = materialize(found.dropDuplicates(["page"]), "subtrees").select("host", "page", F.explode("names").alias("name"))
    common = found.groupBy("host", "name").agg(F.count("*").alias("pages")).where(F.col("pages") >= least_pages)
    common = materialize(common.select("host", "name"), "templates")
    held = found.join(common, ["host", "name"]).groupBy("page").agg(F.collect_set("name").alias("templates"))
    held = materialize(held, "held_templates")
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.join(held, "page", "left").select("id", "url", "html", "templates").mapInPandas(
        _extract, f"id {kinds['id']}, url {kinds['url']}, text string, n_chars bigint"
    )
