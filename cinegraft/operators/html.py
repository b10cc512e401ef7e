"""HTML extraction from a page table.

Pages arrive as rows ``(page_id, html)``.  Python only tokenises: each Arrow
batch of pages is parsed with the standard library's ``html.parser`` into a
small element tree that repairs the markup the way browsers do (implied end
tags for ``td``, ``th``, ``tr``, ``li`` and ``p``; void elements; script,
style and comments carry no text).  The extractors return raw text; cleaning,
filtering, de-duplication and numbering stay in Spark expressions.

Supported selection is what the jobs need: a tag, a tag with a class in its
class list, and a tag with an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinegraft.session import ship_package

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr basefont frame keygen".split()
)
NO_TEXT = frozenset(["script", "style", "template"])
# Elements whose start closes an open <p> (HTML "close a p element" rule).
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
P_SCOPE = frozenset("td th table caption button html object marquee applet template".split())


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self) -> Iterator["Element"]:
        """Descendant elements in document order (self excluded)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            el = stack.pop()
            yield el
            stack.extend(reversed([c for c in el.children if isinstance(c, Element)]))

    def find_all(self, tag: str, cls: str | None = None, id_: str | None = None):
        for el in self.iter():
            if el.tag != tag:
                continue
            if cls is not None and cls not in el.classes():
                continue
            if id_ is not None and el.attrs.get("id") != id_:
                continue
            yield el

    def find(self, tag: str, cls: str | None = None, id_: str | None = None):
        return next(self.find_all(tag, cls, id_), None)

    def texts(self) -> list[str]:
        out: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return out

    def text(self, sep: str = "") -> str:
        return sep.join(self.texts())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def _close_to(self, names, boundaries) -> bool:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in names:
                del self.stack[i:]
                return True
            if tag in boundaries:
                return False
        return False

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th"):
            self._close_to(("td", "th"), ("tr", "table"))
        elif tag == "tr":
            self._close_to(("tr",), ("table",))
        elif tag in ("thead", "tbody", "tfoot"):
            self._close_to(("thead", "tbody", "tfoot"), ("table",))
        elif tag == "li":
            self._close_to(("li",), ("ul", "ol"))
        elif tag in ("dt", "dd"):
            self._close_to(("dt", "dd"), ("dl",))
        elif tag == "a":
            self._close_to(("a",), ("td", "th", "table", "html"))
        if tag in CLOSES_P:
            self._close_to(("p",), P_SCOPE)
        el = Element(tag, {k: (v or "") for k, v in attrs})
        self.stack[-1].children.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        if tag in ("td", "th", "tr", "thead", "tbody", "tfoot"):
            self._close_to((tag,), ("table",))
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        top = self.stack[-1]
        if top.tag in NO_TEXT:
            return
        if top.children and isinstance(top.children[-1], str):  # a bare "<" comes as a piece of its own
            top.children[-1] += data
        else:
            top.children.append(data)

    def parse_marked_section(self, i, report=1):
        """Any ``<![...`` is a comment up to the next ``>``, also one of an unknown kind."""
        return self.parse_bogus_comment(i)


def parse_document(html: str | None) -> Element:
    """Parse markup into an element tree; broken markup is repaired, never rejected."""
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


# ---------------------------------------------------------------- per-page extractors


def page_links(root: Element, container_id: str = "mw-content-text",
               table_class: str = "wikitable", list_tag: str = "ul") -> list[tuple[int, str | None, str]]:
    """Anchors inside the first ``div#container_id``: those under ``table.table_class``
    (scope 1), then those under ``list_tag`` (scope 2), each in document order.
    Returns ``(scope_rank, href, text)`` with text nodes joined by nothing."""
    container = root.find("div", id_=container_id)
    if container is None:
        return []
    in_table: list[tuple[str | None, str]] = []
    in_list: list[tuple[str | None, str]] = []
    # depth-first walk carrying whether a wikitable / list ancestor has been seen
    stack = [(c, False, False) for c in reversed(container.children) if isinstance(c, Element)]
    while stack:
        el, under_table, under_list = stack.pop()
        if el.tag == "a":
            item = (el.attrs.get("href"), el.text(""))
            if under_table:
                in_table.append(item)
            if under_list:
                in_list.append(item)
        t = under_table or (el.tag == "table" and table_class in el.classes())
        u = under_list or el.tag == list_tag
        stack.extend((c, t, u) for c in reversed(el.children) if isinstance(c, Element))
    return [(1, h, t) for h, t in in_table] + [(2, h, t) for h, t in in_list]


def heading_text(root: Element, tag: str = "h1", id_: str = "firstHeading") -> str | None:
    """Raw text of the first ``tag#id_``; text nodes joined with no separator."""
    el = root.find(tag, id_=id_)
    return None if el is None else el.text("")


def infobox_rows(root: Element, cls: str = "infobox") -> list[tuple[int, str, str]]:
    """Rows of the first ``table.cls`` having both a th and a td: ``(pos, th text, td text)``,
    text nodes joined by one space."""
    table = root.find("table", cls=cls)
    if table is None:
        return []
    out = []
    for tr in table.find_all("tr"):
        th = tr.find("th")
        td = tr.find("td")
        if th is None or td is None:
            continue
        out.append((len(out) + 1, th.text(" "), td.text(" ")))
    return out


def table_rows(root: Element, cls: str = "wikitable") -> list[tuple]:
    """Every ``table.cls`` (nested included) in document order.

    One tuple per row: ``(table_pos, row_pos, headers, td_texts, cell_texts, lead_th)``
    where headers are the th texts of the table's first row, ``td_texts`` the row's td
    texts and ``cell_texts`` all its th and td texts in document order.
    """
    out = []
    for table_pos, table in enumerate(root.find_all("table", cls=cls), start=1):
        rows = list(table.find_all("tr"))
        if not rows:
            continue
        headers = [th.text(" ") for th in rows[0].find_all("th")]
        for row_pos, tr in enumerate(rows, start=1):
            cells = [el for el in tr.iter() if el.tag in ("td", "th")]
            tds = [c.text(" ") for c in cells if c.tag == "td"]
            out.append((
                table_pos, row_pos, headers, tds, [c.text(" ") for c in cells],
                bool(cells) and cells[0].tag == "th",
            ))
    return out


# ---------------------------------------------------------------- DataFrame operators

HEADING_SCHEMA = "page_id long, raw_heading string"
INFOBOX_SCHEMA = "page_id long, pos int, raw_label string, raw_value string"


def _pages(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    ship_package(pages.sparkSession)
    return pages.select(F.col("page_id").cast("long").alias("page_id"), *keep, F.col("html"))


def _kept_schema(pages: DataFrame, keep: tuple[str, ...]) -> str:
    """DDL of pass-through columns, carried beside the extracted ones so no join is needed later."""
    return "".join(f", {c} {pages.schema[c].dataType.simpleString()}" for c in keep)


def extract_links(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Anchors of each page: ``(page_id, *keep, scope_rank, anchor_pos, href, raw_text)``."""
    keep = tuple(keep)
    names = ["page_id", *keep, "scope_rank", "anchor_pos", "href", "raw_text"]

    def run(batches):
        for pdf in batches:
            rows = []
            cols = [pdf["page_id"], *[pdf[c] for c in keep], pdf["html"]]
            for values in zip(*cols):
                pid, kept, html = values[0], values[1:-1], values[-1]
                for i, (scope, href, text) in enumerate(page_links(parse_document(html)), start=1):
                    rows.append((int(pid), *kept, scope, i, href, text))
            yield pd.DataFrame(rows, columns=names)

    schema = "page_id long" + _kept_schema(pages, keep) + ", scope_rank int, anchor_pos int, href string, raw_text string"
    return _pages(pages, keep).mapInPandas(run, schema)


def extract_headings(pages: DataFrame) -> DataFrame:
    """First ``h1#firstHeading`` text per page (NULL when absent)."""

    def run(batches):
        for pdf in batches:
            yield pd.DataFrame({
                "page_id": pdf["page_id"].astype("int64"),
                "raw_heading": [heading_text(parse_document(h)) for h in pdf["html"]],
            })

    return _pages(pages).mapInPandas(run, HEADING_SCHEMA)


def extract_infobox(pages: DataFrame) -> DataFrame:
    """Label/value rows of each page's first infobox table."""

    def run(batches):
        for pdf in batches:
            rows = []
            for pid, html in zip(pdf["page_id"], pdf["html"]):
                for pos, label, value in infobox_rows(parse_document(html)):
                    rows.append((int(pid), pos, label, value))
            yield pd.DataFrame(rows, columns=["page_id", "pos", "raw_label", "raw_value"])

    return _pages(pages).mapInPandas(run, INFOBOX_SCHEMA)


def extract_detail(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Heading and infobox rows in one parse per page (for building entity rows);
    ``keep`` names page columns carried through unchanged."""
    keep = tuple(keep)

    def run(batches):
        for pdf in batches:
            headings, boxes = [], []
            for html in pdf["html"]:
                root = parse_document(html)
                headings.append(heading_text(root))
                boxes.append([
                    {"pos": p, "raw_label": lab, "raw_value": val} for p, lab, val in infobox_rows(root)
                ])
            out = {"page_id": pdf["page_id"].astype("int64")}
            out.update({c: pdf[c] for c in keep})
            out.update({"raw_heading": headings, "infobox": boxes})
            yield pd.DataFrame(out)

    schema = ("page_id long" + _kept_schema(pages, keep) + ", raw_heading string, "
              "infobox array<struct<pos:int,raw_label:string,raw_value:string>>")
    return _pages(pages, keep).mapInPandas(run, schema)


def extract_table_rows(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every row of every wikitable of each page (see :func:`table_rows`);
    ``keep`` names page columns carried through unchanged."""
    keep = tuple(keep)
    names = ["page_id", *keep, "table_pos", "row_pos", "raw_headers", "raw_tds", "raw_cells", "lead_th"]

    def run(batches):
        for pdf in batches:
            rows = []
            cols = [pdf["page_id"], *[pdf[c] for c in keep], pdf["html"]]
            for values in zip(*cols):
                pid, kept, html = values[0], values[1:-1], values[-1]
                for r in table_rows(parse_document(html)):
                    rows.append((int(pid), *kept) + r)
            yield pd.DataFrame(rows, columns=names)

    schema = (
        "page_id long" + _kept_schema(pages, keep) + ", table_pos int, row_pos int, raw_headers array<string>, "
        "raw_tds array<string>, raw_cells array<string>, lead_th boolean"
    )
    return _pages(pages, keep).mapInPandas(run, schema)
