"""Main text of web pages, with page templates learned from the pages of each host.

Pages of one host are aligned with a reference page by simple tree matching.  Aligned
nodes whose text stays the same, or takes few values over many different pages, belong
to the host's template; slots whose text varies with the page hold its content.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.frames import map_batches, packed, saved, unpacked
from trendlens.llm.url_filter import split_url

# A slot is template if the distinct texts in it are at most this share of the distinct
# pages that have it, or if there is only one.  It takes so many pages to tell.  Above the
# last number it is not: on a large host, authors, dates and subheadings have few values
# for its size.
MAX_TEMPLATE_VARIETY = 0.2
MIN_SLOT_PAGES = 3
MAX_TEMPLATE_TEXTS = 10
_ALIGNED_LEVELS = 150    # elements nested deeper have no slot

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
                    "footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td "
                    "tfoot th thead tr ul".split())
# Elements whose text is never part of an article, and parts of a page around it.
_NO_TEXT = frozenset("audio button canvas datalist iframe noscript object script select style svg template textarea title "
                     "video".split())
_AROUND = frozenset("aside footer menu nav".split())
# Whole names (a class, the id or the role) of elements that hold no part of the article.
_NO_ARTICLE = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu nav "
                        "navbar navigation newsletter notice pagination popup promo search share sharing social sponsor sponsored "
                        "subscribe toolbar widget ad-banner ad-container ad-slot ad-unit ad-wrapper cookie-banner cookie-consent "
                        "cookie-notice main-menu main-nav main-navigation nav-menu newsletter-signup page-footer search-form "
                        "share-buttons site-footer site-header site-navigation social-links social-share".split())
# The same for parts that may hold articles of their own, such as comments and teasers.
_OTHER_ARTICLES = frozenset("comment comments complementary disqus related sidebar comment-list comments-area comments-section "
                            "related-articles related-posts widget-area".split())
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
              "option": {"option"}}
_SCOPES = frozenset("article body div main section table ul ol dl blockquote td th".split())


@dataclass(eq=False)
class Mark:
    """An element that seems to hold no part of the article; judged once the whole page is read."""

    textless: bool = False      # nothing in it is ever text of the page
    certain: bool = False       # no amount of text in it speaks against that
    others: bool = False        # articles in it need not be the page's own
    block: int | None = None    # the only block covered, for an inline element without an end tag
    size: int = 0
    needed: bool = False

    def covers(self, block: int) -> bool:
        return self.block is None or self.block == block


@dataclass
class Node:
    """A block element: label, own blocks of text between its children, and children.
    ``part`` says whether it lies in an ``article`` or else in the ``main`` part."""

    label: str
    tag: str
    part: str
    marks: tuple[Mark, ...] = ()
    children: list[Node] = field(default_factory=list)
    texts: list[tuple[int, list]] = field(default_factory=list)


class _Tree(HTMLParser):
    """Builds the tree of block elements; inline markup only adds text to its block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("", "", "")
        self.open = [self.root]
        # open inline elements that are marked, and those of the same tag inside them, with the number of blocks open around them
        self.inline: list[tuple[int, str, Mark | None]] = []
        self.marks: list[Mark] = []
        self.now: tuple[Mark, ...] = ()
        self.wrapped: list[tuple[str, tuple[Mark, ...]]] = []
        self.count = 0
        self.fresh = True

    def handle_starttag(self, tag: str, attrs: list) -> None:
        names = [(key, value.lower()) for key, value in attrs if key in ("class", "id", "role") and value]
        mark = self._mark(tag, {name for key, value in names for name in (value.split() if key == "class" else [value.strip()])})
        if tag not in _BLOCKS:
            if tag == "br":
                self.handle_data("\n")
            elif tag not in _VOID and (mark or any(tag == t for _, t, _ in self.inline)):
                if mark:
                    mark.block = self.count - (not self.fresh)
                    self.marks.append(mark)
                self.inline.append((len(self.open), tag, mark))
                self._update()
            return
        self.fresh = True
        if tag == "body":
            self.inline.clear()
            self._update()
        inside = self.inline and self.inline[-1][0] == len(self.open)
        if self.open[-1].tag == "p" and (tag == "p" or not inside and tag in (
                "h1", "h2", "h3", "h4", "h5", "h6", "div", "ul", "ol", "table", "section", "article")):
            self._end(len(self.open) - 1)
        self._close(_CLOSED_BY.get(tag, frozenset()))
        if tag in ("main", "article"):
            self.wrapped.append((tag, self.now))
        words = {w for _, value in names for w in re.split(r"[^a-z0-9]+", value)}
        label = tag + "".join(sorted(f".{w}" for w in words if w.isalpha()))
        parent = self.open[-1]
        part = tag if tag == "article" or tag == "main" and not parent.part else parent.part
        node = Node(label, tag, part, (*self.now, mark) if mark else self.now)
        parent.children.append(node)
        self.open.append(node)
        if mark:
            self.marks.append(mark)
        self._update()

    def _mark(self, tag: str, names: set[str]) -> Mark | None:
        if tag in _NO_TEXT:
            return Mark(textless=True, certain=True)
        if tag in _AROUND or tag == "header" and not any(n.tag in ("article", "main") for n in self.open):
            return Mark(certain=True, others=tag != "header")
        if tag in ("html", "body", "main", "article"):
            return None
        if names & _OTHER_ARTICLES:
            return Mark(others=True)
        return Mark() if tag == "form" or names & _NO_ARTICLE else None

    def _update(self) -> None:
        self.now = (*self.open[-1].marks, *(m for depth, _, m in self.inline if m and depth == len(self.open)))

    def _end(self, at: int) -> None:
        """End the open blocks from a place on, with the inline elements in them."""
        del self.open[at:]
        while self.inline and self.inline[-1][0] > at:
            self.inline.pop()
        self._update()

    def _close(self, tags: frozenset | set) -> None:
        """End the last open element with one of the tags, unless a container began since."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                self._end(i)
                return
            if self.open[i].tag in _SCOPES:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.fresh = True
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag == tag:
                    self._end(i)
                    return
            return
        for i in range(len(self.inline) - 1, -1, -1):
            depth, name, mark = self.inline[i]
            if name == tag:
                if mark:
                    mark.block = None
                del self.inline[i:]
                if len(self.open) > depth:
                    self.fresh = True
                    self._end(depth)
                self._update()
                return

    def handle_data(self, data: str) -> None:
        node = self.open[-1]
        if self.fresh:
            if not data.strip():
                return
            node.texts.append((self.count, []))
            self.count += 1
            self.fresh = False
        node.texts[-1][1].append((data, self.now))

    def judge(self) -> None:
        """Drop the text of marked elements, but of none that holds the page's main part or
        article or, if no article is marked, most of its text."""
        has_article = False
        for tag, around in self.wrapped:
            around = [m for m in around if m.block is None]
            if any(m.textless for m in around) or tag == "article" and any(m.others for m in around):
                continue
            has_article |= tag == "article"
            for mark in around:
                mark.needed = True
        nodes, total = [self.root], 0
        for node in nodes:
            nodes += node.children
            for at, parts in node.texts:
                for data, marks in parts:
                    around = [m for m in marks if m.covers(at)]
                    if not any(m.certain for m in around):
                        total += len(data)
                        for mark in around:
                            mark.size += len(data)
        for mark in self.marks:
            mark.needed |= not mark.certain and not has_article and mark.block is None and 2 * mark.size > total
        for node in nodes:
            node.texts = [(at, [data for data, marks in parts if all(m.needed or not m.covers(at) for m in marks)])
                          for at, parts in node.texts]


def parse(html: str | None) -> Node:
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    tree.judge()
    return tree.root


def outline(node: Node, levels: int = _ALIGNED_LEVELS) -> list:
    """Labels only; neighbours of one label are one entry, so that the number of
    paragraphs on a page plays no part in its alignment.  Elements nested deeper than
    ``levels`` are left out: they are not aligned, and their text counts as content."""
    merged: list[list] = []
    for child in node.children if levels else ():
        shape = outline(child, levels - 1)
        if merged and merged[-1][0] == shape[0]:
            merged[-1][1] = _joined(merged[-1][1], shape[1])
        else:
            merged.append(shape)
    return [node.label, merged]


def _joined(first: list, second: list) -> list:
    known = {child[0] for child in first}
    return first + [child for child in second if child[0] not in known]


def match(a: list, b: list) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of two outlines with equal labels at the top: the number of
    nodes matched, and the pairs of children that take part, in order."""
    rows, columns = len(a[1]), len(b[1])
    best = [[0] * (columns + 1) for _ in range(rows + 1)]
    pair = {}
    for i in range(rows):
        for j in range(columns):
            if a[1][i][0] == b[1][j][0]:
                pair[i, j] = match(a[1][i], b[1][j])[0]
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + pair.get((i, j), 0))
    found, i, j = [], rows, columns
    while i and j:
        if (i - 1, j - 1) in pair and best[i][j] == best[i - 1][j - 1] + pair[i - 1, j - 1]:
            i, j = i - 1, j - 1
            found.append((i, j))
        elif best[i][j] == best[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return best[rows][columns] + 1, found[::-1]


def slots(page: Node, reference: list) -> dict[int, str]:
    """For every node of a page that aligns with the reference: the path of its slot there."""
    found: dict[int, str] = {}

    def align(nodes: list[Node], shape: list, path: str) -> None:
        for node in nodes:
            found[id(node)] = path
        # the children of neighbours that share a slot are aligned together
        children = [child for node in nodes for child in node.children]
        groups: list[list[Node]] = []
        for child in children:
            if groups and groups[-1][0].label == child.label:
                groups[-1].append(child)
            else:
                groups.append([child])
        own = [outline(group[0]) for group in groups]
        for i, j in match(["", own], ["", shape[1]])[1]:
            align(groups[i], shape[1][j], f"{path}/{j}")

    align([page], reference, "")
    return found


def _clean(parts: list[str]) -> str:
    return " ".join("".join(parts).split())


def _blocks(page: Node) -> list[tuple[int, str, Node]]:
    """The visible blocks of text of a page in order, with their nodes."""
    found, stack = [], [page]
    while stack:
        node = stack.pop()
        stack += node.children
        found += [(at, text, node) for at, parts in node.texts if (text := _clean(parts))]
    return sorted(found, key=lambda x: x[0])


def _body(page: Node) -> list[tuple[str, Node]]:
    """The blocks that may belong to the article: only marked ones if there are any."""
    blocks = [(text, node) for _, text, node in _blocks(page)]
    return [(text, node) for text, node in blocks if node.part] or blocks


def main_text(page: Node, reference: list | None, template: set[str]) -> str:
    """The text of a page without what lies in template slots; a marked article stays whole."""
    place = slots(page, reference) if reference and template else {}
    return "\n".join(text for text, node in _body(page) if node.part == "article" or place.get(id(node)) not in template)


def _pack(shape: list) -> str:
    return f"{shape[0]}({''.join(map(_pack, shape[1]))})"


def _unpack(packed_shape: str) -> list:
    stack: list[list] = [["", []]]
    for label, bracket in re.findall(r"([^()]*)([()])", packed_shape):
        if bracket == "(":
            node = [label, []]
            stack[-1][1].append(node)
            stack.append(node)
        else:
            stack.pop()
    return stack[0][1][0]


def _digest(texts: list[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(texts)) - 2**63


def _outlines(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Outline and digest of the visible text of each page that has text outside a marked article."""
    hosts, shapes, digests = [], [], []
    for host, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
        page = parse(html.as_py())
        body = _body(page)
        if any(node.part != "article" for _, node in body):
            hosts.append(host)
            shapes.append(_pack(outline(page)))
            digests.append(_digest([text for text, _ in body]))
    return pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(shapes, pa.string()), pa.array(digests, pa.int64())],
                                      ["host", "shape", "page"])


def _slot_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row per page and slot that has text outside a marked article, with a digest of all that text."""
    rows = []
    for host, html, shape in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "shape")), strict=True):
        page = parse(html)
        body = _body(page)
        if all(node.part == "article" for _, node in body):
            continue
        place, found = slots(page, _unpack(shape)), {}
        for text, node in body:
            if node.part != "article" and id(node) in place:
                found.setdefault(place[id(node)], []).append(text)
        name = _digest([text for text, _ in body])
        rows += [(host, path, name, _digest(texts)) for path, texts in found.items()]
    columns = zip(*rows, strict=True) if rows else ((),) * 4
    types = (pa.string(), pa.string(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["host", "slot", "page", "text"])


def _texts(batch: pa.RecordBatch) -> pa.RecordBatch:
    found = []
    known: dict[str, list] = {}
    row = batch.column("row")
    for html, shape, template in zip(row.field("html"), batch.column("shape").to_pylist(), batch.column("template").to_pylist(), strict=True):
        if shape and shape not in known:
            known[shape] = _unpack(shape)
        found.append(main_text(parse(html.as_py()), known.get(shape), set(template or ())))
    return pa.RecordBatch.from_arrays([row, pa.array(found, pa.string())], ["row", "text"])


def learn_templates(pages: DataFrame) -> DataFrame:
    """The template of every ``host`` with enough different pages: the outline of its
    reference page (``shape``, the most frequent one) and the slots that belong to the
    ``template``.  Pages of equal visible text count once, and those whose text is all in
    a marked article not at all."""
    outlines = saved(map_batches(pages.select("host", "html"), _outlines, "host string, shape string, page long"))
    hosts = outlines.groupBy("host").agg(F.count_distinct("page").alias("pages")).filter(F.col("pages") >= MIN_SLOT_PAGES)
    shapes = outlines.groupBy("host", "shape").count().groupBy("host").agg(
        F.max_by("shape", F.struct("count", "shape")).alias("shape"))
    hosts = saved(hosts.join(shapes, "host"))
    texts = map_batches(pages.select("host", "html").join(hosts.select("host", "shape"), "host"), _slot_texts,
                        "host string, slot string, page long, text long")
    variety = texts.groupBy("host", "slot").agg(F.count_distinct("text").alias("texts"), F.count_distinct("page").alias("pages"))
    few = F.greatest(F.lit(1), F.least(F.col("pages") * MAX_TEMPLATE_VARIETY, F.lit(MAX_TEMPLATE_TEXTS)))
    constant = variety.filter((F.col("pages") >= MIN_SLOT_PAGES) & (F.col("texts") <= few))
    return saved(hosts.select("host", "shape").join(constant.groupBy("host").agg(F.collect_list("slot").alias("template")), "host"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page (``url``, ``html``).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    comments are left out by what their elements say they are, and any other part by
    the host's template.  An element stays whatever its name if it holds the page's main
    part or article or, where no article is marked, most of the text.
    A template takes three different pages; hosts with one or two have none, and what
    their elements do not name stays in the text.  If a page marks an article, only that counts.  Character
    references are decoded, white space inside a block becomes one space, and blocks
    are joined in page order by a line break.

    New columns, which replace any of the same name: ``text`` (empty if there is none)
    and ``n_chars``.  A null ``html`` has an empty text; pages without a host share one.
    """
    hosted = pages.select(split_url(F.col("url"))[0].alias("host"), "html")
    templates = learn_templates(hosted).withColumnRenamed("host", "t_host")
    rows = packed(pages)
    joined = rows.join(templates, split_url(F.col("row.url"))[0] == F.col("t_host"), "left").select("row", "shape", "template")
    read = map_batches(joined, _texts, f"row {rows.schema[0].dataType.simpleString()}, text string")
    return unpacked(read, pages.columns, text=F.col("text"), n_chars=F.length("text").cast("long"))


def page_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text for every row of ``pages``."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", "n_chars")
