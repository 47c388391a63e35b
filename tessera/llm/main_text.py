"""Main text of web pages by wrapper induction.

Pages of one host are filled into the same template.  Each page's tree is aligned with a
reference page of its host by simple tree matching: the largest set of node pairs that
keeps order and parents.  A text that is the same on nearly all pages of the host belongs
to the template; a text that varies fills a slot.  Slots in menus, headers, footers,
sidebars, notices, adverts, forms and comments are told by their elements, and the rest is
the main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import stored
from tessera.llm.url_filter import parts
from tessera.session import read_table

#: Share of a host's different pages on which a template text is the same, and the fewest pages that show it.
CONSTANT, MIN_PAGES = 0.8, 10

#: Levels of a page's tree that are aligned.
MAX_DEPTH = 100

#: Elements whose text is never shown or never main text; forms are told by what they hold.
SKIPPED = frozenset("aside button dialog footer head iframe menu nav noscript object script select style svg template textarea title".split())
#: Elements that don't end a block of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output picture q rp rt
    ruby s samp small source span strike strong sub sup time track tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that mark what isn't main text.
MARKS = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies
    consent disqus footer masthead menu nav navbar navigation newsletter notice popup promo promoted related replies search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Parts of a page that a form holds only when it wraps the whole page.
LANDMARKS = frozenset("article footer main nav".split())
#: Class words that only say how a page is laid out, such as ``no-sidebar``.
LAYOUT = re.compile(r"\b(?:no|has|with|without)[-_][a-z]+")
#: Elements that end when another of their group starts.
SIBLINGS = [frozenset({"p"}), frozenset({"li"}), frozenset({"dt", "dd"}), frozenset({"tr"}), frozenset({"td", "th"}), frozenset({"option"})]


class Node:
    """An element that holds blocks of text, or, without children, such a text."""

    __slots__ = ("key", "children", "text", "number", "skipped", "main", "form")

    def __init__(self, key: str, text: str = "", skipped: bool = False, main: bool = False, form: list[bool] | None = None):
        self.key, self.text, self.skipped, self.main = key, text, skipped, main
        # Shared by all that a form holds: whether it is an ordinary form, whose text doesn't count.
        self.form = form
        self.children: list[Node] = []
        self.number = -1


class _Tree(HTMLParser):
    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("")
        self.open: list[tuple[str, Node]] = [("", self.root)]
        self.words: list[str] = []
        self.texts: list[Node] = []
        self.feed(html)
        self.close()
        self.end_block()
        for text in self.texts:
            text.skipped = text.skipped or text.form is not None and text.form[0]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """As browsers do, take ``<![...`` for a comment that ends at the next ``>``."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        if text:
            parent = self.open[-1][1]
            node = Node("#text", text, parent.skipped, parent.main, parent.form)
            node.number = len(self.texts)
            self.texts.append(node)
            parent.children.append(node)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        parent = self.open[-1][1]
        marked = bool(marks) and tag not in ("html", "body") and not MARKS.isdisjoint(re.split(r"[^a-z]+", LAYOUT.sub("", marks.lower())))
        skipped = tag in SKIPPED or marked or any(k == "hidden" for k, _ in attrs) or tag == "header" and not parent.main
        if tag in INLINE and not skipped:
            if tag == "br":
                self.words.append(" ")
            return
        self.end_block()
        for group in SIBLINGS:
            if tag in group:
                self.end_open(group, stop=("article", "body", "div", "dl", "main", "ol", "section", "table", "ul"))
        if tag not in VOID:
            parent = self.open[-1][1]
            form = [True] if tag == "form" else parent.form
            if form and tag in LANDMARKS:
                form[0] = False
            main = tag in ("article", "main") or "main" in marks.split() or parent.main
            node = Node(f"{tag} {marks}", "", skipped or parent.skipped, main, form)
            # What lies deeper takes no part in the alignment.
            if len(self.open) < MAX_DEPTH:
                parent.children.append(node)
            self.open.append((tag, node))

    def end_open(self, tags: frozenset[str], stop: tuple[str, ...] = ()) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                self.end_block()
                del self.open[i:]
                return
            if self.open[i][0] in stop:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE or any(tag == name for name, _ in self.open):
            self.end_block()
            self.end_open(frozenset({tag}))

    def handle_data(self, data: str) -> None:
        self.words.append(data)


def aligned(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Pairs of texts in the largest order-keeping match of two trees with the same root.

    Texts match each other; equal ones count more, so that they find each other.
    """
    return _match(a, b)[1]


def _match(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    if a.key == "#text":
        return (3 if a.text == b.text else 1), [(a, b)]
    # Row by row, the best match of the first children of both with its pairs as a chain.
    row: list[tuple[int, tuple | None]] = [(0, None)] * (len(b.children) + 1)
    for x in a.children:
        above, row = row, [(0, None)]
        for j, y in enumerate(b.children):
            best = above[j + 1] if above[j + 1][0] >= row[j][0] else row[j]
            if x.key == y.key:
                score, pairs = _match(x, y)
                if above[j][0] + score > best[0]:
                    best = (above[j][0] + score, (above[j][1], pairs))
            row.append(best)
    total, chain = row[-1]
    found: list[tuple[Node, Node]] = []
    while chain:
        chain, pairs = chain
        found += pairs
    return total + 1, found


@lru_cache(maxsize=500)
def _reference(html: str) -> _Tree:
    return _Tree(html)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every different page, which texts of its host's reference page are the same on it, and -1."""
    for batch in batches:
        same: dict[tuple[str, int], list[int]] = {}
        for host, page, html, reference in zip(*(batch[c].to_pylist() for c in ("host", "page", "html", "reference"))):
            if (host, page) not in same:
                pairs = aligned(_reference(reference).root, _Tree(html).root)
                same[host, page] = [-1, *(theirs.number for theirs, ours in pairs if theirs.text == ours.text)]
        yield pa.RecordBatch.from_arrays([
            pa.array([h for h, _ in same], pa.string()), pa.array([p for _, p in same], pa.int64()), pa.array(same.values(), pa.list_(pa.int32()))], ["host", "page", "texts"])


def extract(html: str, reference: str = "", constant: tuple[int, ...] = ()) -> str:
    """Main text of a page, given its host's reference page and the template texts in it.

    Blocks are joined by a space.  If the page has an article or main element, only that counts.
    """
    tree = _Tree(html)
    template = set()
    if constant:
        template = {ours.number for theirs, ours in aligned(_reference(reference).root, tree.root)
                    if theirs.number in constant and theirs.text == ours.text}
    texts = [t for t in tree.texts if not t.skipped and t.number not in template]
    return " ".join(t.text for t in texts if t.main) or " ".join(t.text for t in texts)


def templates(pages: DataFrame) -> DataFrame:
    """``host``, its ``reference`` page and ``constant``, the template texts by number.

    The reference is the shortest page with a whole body: it has the template and little else.
    """
    whole = F.when(F.col("html").contains("</body>"), 0).otherwise(1)
    order = F.shiftleft(whole.cast("long"), 62) + F.shiftleft(F.length("html").cast("long"), 30) + F.pmod(F.xxhash64("html"), F.lit(1 << 30))
    pages = pages.where("html != ''")
    shortest = stored(pages.groupBy("host").agg(F.min(order).alias("order")), "shortest-pages")
    references = pages.withColumn("order", order).join(shortest, ["host", "order"]).groupBy("host").agg(F.first("html").alias("reference"))
    references = stored(references, "reference-pages")
    same = pages.join(references, "host").select("host", F.xxhash64("html").alias("page"), "html", "reference").mapInArrow(
        _compare, "host string, page long, texts array<int>")
    # Copies of one page say nothing on what the pages of its host have in common.
    same = same.dropDuplicates(["host", "page"]).select("host", F.explode("texts").alias("text"))
    same = stored(same.groupBy("host", "text").agg(F.count("*").alias("pages")), "same-texts")
    total = same.where("text = -1").select("host", F.col("pages").alias("total"))
    constant = same.where("text >= 0").join(total, "host").where(
        (F.col("total") >= MIN_PAGES) & (F.col("pages") >= CONSTANT * F.col("total"))).groupBy("host").agg(F.collect_list("text").alias("constant"))
    return references.join(constant, "host")


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; null or empty html has an empty text."""
    @F.arrow_udf("string")
    def text(html: pa.Array, reference: pa.Array, constant: pa.Array) -> pa.Array:
        return pa.array([extract(h, r or "", tuple(c or ())) for h, r, c in zip(html.to_pylist(), reference.to_pylist(), constant.to_pylist())], pa.string())

    rows = pages.select("page_id", "url", parts(F.col("url"))[0].alias("host"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    found = stored(templates(rows), "templates")
    return rows.join(found, "host", "left").select("page_id", "url", text("html", "reference", "constant").alias("text"))


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
