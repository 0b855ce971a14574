"""Main text of web pages by wrapper induction.

Pages of one host come from one template.  Their trees are aligned by simple tree
matching and merged into the host's *wrapper*.  Every text is then counted at its node of
the wrapper: one that nearly all pages with text at that node have in common belongs to
the template, every other one is content.  Pages with the same texts count once, so copies
of an article do not make it a template.

Where markup states its purpose, that counts as well: an ``article`` or ``main`` element is
where the content stands, and menus, footers, adverts, forms, reader comments and the like
never are content.  Where no markup says where the content stands, the wrapper does: the
slot that holds most words over all pages of the host is the content, and the slots beside
it, such as menus whose words change from page to page, are not.  Headings of an article
always stay.

Wrappers are merged inside each batch of pages, then by host and salt, then by host, so
a host with most of the pages costs one small wrapper per batch.  Repeated siblings
(paragraphs, list items, table rows, and any others from the sixteenth on) share one node,
and names with digits, such as ``post-123``, do not tell nodes apart.  That keeps wrappers
as small as the template they describe; texts are told apart by their hashes, not by nodes.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from functools import cache
from html import unescape
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.session import written

SALTS = 32
DEEPEST = 60  # elements nested deeper share the node of the one at this depth
MOST_ALIKE = 16  # siblings with one label that have nodes of their own; later ones share the last
TEMPLATE_SHARE = 0.9  # of the pages with text at a node, those that have a template's text there
ARTICLE_PAGES = 3  # distinct pages that must share a text before it is a template's inside an article
SLOT_PAGES = 3  # distinct pages that show where the content of a host without telling markup stands
SLOT_SHARE = 0.5  # of an element's words, those that its content slot holds

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|(?P<open>\Z))|<(?:script|style|title|textarea|template|svg|iframe|select)\b(?P<raw>)|<[!?][^>]*>
    |<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""",
    re.S | re.X | re.I,
)
_RAW_NAME = re.compile(r"<([a-z]+)", re.I)
_HIDES_REST = re.compile(r"<!--|<(?:script|style|title|textarea|template|svg|iframe|select)\b", re.I)
_NUMBERED = re.compile(r"\S*\d\S*")
_BLOCK = frozenset(
    "html body div section article main aside nav header footer ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "h1 h2 h3 h4 h5 h6 p pre blockquote figure figcaption form fieldset address details summary center button noscript dialog".split()
)
_REPEATED = frozenset("li dt dd tr h1 h2 h3 h4 h5 h6 p pre blockquote figure".split())
_ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
_VOID = frozenset("area base basefont bgsound col embed frame img input keygen link meta param source track wbr".split())  # have no end tag
_NEVER = frozenset("nav footer aside button dialog head".split())
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Words in class names, ids and roles that say an element is not part of the article, and
# words that may stand beside them in one name: ``ad-box`` is an advert, ``related-work`` is not.
_NEVER_NAMED = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsors sponsored promo promos promotion menu nav navbar navigation "
    "sidebar complementary footer contentinfo cookie cookies consent notice notices comment comments disqus popup modal breadcrumb "
    "breadcrumbs share sharing social related newsletter subscribe search".split()
)
_BESIDE = frozenset(
    "area articles bar block bottom box buttons center column container content form global group header icon icons inner item items left "
    "links list main outer overlay page panel policy posts primary right secondary section site slot stories thread top unit widget wrap "
    "wrapper".split()
)
_HEADER_NAMED = frozenset("header masthead".split())
_CONTENT_NAMED = re.compile(r"(?:^|[^a-z])(?:main|articlebody|article-body)(?![a-z])", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HEADING = re.compile(r"\d+ \S?:h[1-6]\b")


@cache
def _says(name: str, telling: frozenset) -> bool:
    """A class name, id or role holds a telling word and nothing that gives it another sense."""
    parts = {w.lower() for w in _WORDS.findall(name)}
    return bool(parts & telling) and parts <= telling | _BESIDE


class Node:
    __slots__ = ("label", "children", "number")

    def __init__(self, label: str):
        self.label, self.children, self.number = label, [], 0


class Page(NamedTuple):
    shape: str  # one line per node in reading order: depth and label
    blocks: list[tuple[int, str]]  # node number and text, in reading order
    places: list[str]  # what each block stands in, as ``_purpose`` has it


def _purpose(tag: str, attributes: str) -> tuple[str, str]:
    """What an element is for (c: content, n: never content, h: a header, f: a form, or nothing), and its names."""
    named = " ".join(x.strip("\"'") for x in _NAMED.findall(attributes)) if "=" in attributes else ""
    if tag in ("html", "body", "main"):  # their names tell of the page, such as "with-sidebar"
        return "c" if tag == "main" else "", named
    if tag in _NEVER or any(_says(name, _NEVER_NAMED) for name in named.split()):
        return "n", named
    if tag == "form":
        return "f", named
    if tag == "article" or named and _CONTENT_NAMED.search(named):
        return "c", named
    return "h" if tag == "header" or any(_says(name, _HEADER_NAMED) for name in named.split()) else "", named


def _place(above: str, own: str) -> str:
    """What the text of an element stands in, given what the element itself stands in.

    Nothing inside an element that is never content is content, such as a reader comment
    marked as an article.  A form may hold a whole page, so an article in one is.
    """
    return above if not own or above == "n" or own == "h" and above == "c" else own


def parse_page(html: str) -> Page:
    """The page's tree of block elements, and its texts with white space folded."""
    root = Node("#")
    open_nodes: list[list] = [[root, "#", 0, ""]]  # node, tag, children passed, place
    blocks: list[tuple[Node, str]] = []
    places: list[str] = []
    pending: list[str] = []

    def flush() -> None:
        if pending and (text := " ".join(unescape("".join(pending)).split())):
            blocks.append((open_nodes[-1][0], text))
            places.append(open_nodes[-1][3])
        pending.clear()

    # No tag ends behind the last ">", so none is looked for there.
    at, last = 0, html.rfind(">") + 1
    while at < len(html):
        token = _TOKEN.search(html, at, last) if at < last else None
        if not token:
            hidden = _HIDES_REST.search(html, at)
            pending.append(html[at : hidden.start() if hidden else len(html)])
            break
        pending.append(html[at : token.start()])
        if token["open"] is not None:
            break
        at = token.end()
        if token["raw"] is not None:
            name = _RAW_NAME.match(token[0])[1]
            end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if token["close"]:
            if tag in _BLOCK:
                flush()
            depth = next((i for i in range(len(open_nodes) - 1, 0, -1) if open_nodes[i][1] == tag), 0)
            if depth:
                flush()
                del open_nodes[depth:]
            continue
        if tag in ("br", "hr"):
            flush()
            continue
        if tag in _VOID:
            continue
        purpose, named = _purpose(tag, token["attributes"])
        if tag not in _BLOCK and purpose != "n" and open_nodes[-1][1] != tag:
            continue
        flush()
        if tag in _BLOCK:
            ends = _ENDS.get(tag, {"p"})
            while open_nodes[-1][1] in ends:
                open_nodes.pop()
        above = open_nodes[-1]
        # No menu, comment or the like can hold a main element: a name around it that says so is wrong.
        standing = "c" if tag == "main" else _place(above[3], purpose)
        if len(open_nodes) > DEEPEST:
            open_nodes.append([above[0], tag, 0, standing])
            continue
        label = f"{purpose}:{tag} {' '.join(_NUMBERED.sub('', named).split())}".strip()
        siblings = above[0].children
        start = 0 if tag in _REPEATED else max(0, above[2] - 1) if named else above[2]
        place = next((i for i in range(start, len(siblings)) if siblings[i].label == label), len(siblings))
        if place == len(siblings):
            alike = [i for i, s in enumerate(siblings) if s.label == label]
            if len(alike) < MOST_ALIKE:
                siblings.append(Node(label))
            else:
                place = alike[-1]
        above[2] = max(above[2], place + 1)
        open_nodes.append([siblings[place], tag, 0, standing])
    flush()
    lines, stack = [], [(root, 0)]
    while stack:
        node, depth = stack.pop()
        node.number = len(lines)
        lines.append(f"{depth} {node.label}")
        stack += [(c, depth + 1) for c in reversed(node.children)]
    return Page("\n".join(lines), [(node.number, text) for node, text in blocks], places)


def tree(shape: str) -> Node:
    """The tree that a shape describes."""
    path: list[Node] = []
    for number, line in enumerate(shape.split("\n")):
        depth, _, label = line.partition(" ")
        node = Node(label)
        node.number = number
        del path[int(depth):]
        if path:
            path[-1].children.append(node)
        path.append(node)
    return path[0]


def match_trees(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Simple tree matching: the largest set of node pairs with equal labels that keeps
    ancestors and the order of siblings."""
    if a.label != b.label:
        return []
    rows, columns = len(a.children), len(b.children)
    pairs = [[match_trees(x, y) for y in b.children] for x in a.children]
    best = [[0] * (columns + 1) for _ in range(rows + 1)]
    for i in range(rows):
        for j in range(columns):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + len(pairs[i][j]))
    out, i, j = [(a, b)], rows, columns
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            out += pairs[i][j]
    return out


class Wrapper(NamedTuple):
    """A host's tree."""

    shape: str


def page_wrapper(page: Page) -> Wrapper:
    """The wrapper of a single page."""
    return Wrapper(page.shape)


def merge_wrappers(a: Wrapper, b: Wrapper) -> Wrapper:
    """One wrapper for the pages of both."""
    if a.shape == b.shape:
        return a
    first, second = tree(a.shape), tree(b.shape)
    partner = {y: x for x, y in match_trees(first, second)}
    for y in _walk(second):
        if y in partner:
            x, after = partner[y], 0
            for child in y.children:  # nodes that only the second tree has go behind their aligned neighbour
                if child in partner:
                    after = x.children.index(partner[child]) + 1
                else:
                    x.children.insert(after, child)
                    after += 1
    lines, stack = [], [(first, 0)]
    while stack:
        node, depth = stack.pop()
        lines.append(f"{depth} {node.label}")
        stack += [(c, depth + 1) for c in reversed(node.children)]
    return Wrapper("\n".join(lines))


def _walk(node: Node) -> list[Node]:
    out, stack = [], [node]
    while stack:
        out.append(stack.pop())
        stack += reversed(out[-1].children)
    return out


class Aligner:
    """Finds the nodes of pages in their hosts' wrappers, once for each pair of trees."""

    def __init__(self):
        self.known: dict[tuple[str, str], dict[int, int]] = {}

    def texts(self, page: Page, wrapper: str, slot: tuple[int, int] | None = None) -> list[tuple[str, int, int]]:
        """Text, wrapper node (-1: none) and text hash of the blocks that may be content.

        ``slot`` has the first and the last node of the host's content; it counts for pages
        whose markup doesn't tell.
        """
        key = page.shape, wrapper
        if key not in self.known:
            self.known[key] = {a.number: b.number for a, b in match_trees(tree(page.shape), tree(wrapper))}
        nodes = self.known[key]
        place = "c" if "c" in page.places else ""
        kept = [(text, n, xxhash.xxh64_intdigest(text) >> 1) for (n, text), p in zip(page.blocks, page.places) if p == place]
        if place:
            headings = {n for n, line in enumerate(page.shape.split("\n")) if _HEADING.match(line)}
            return [(text, -1 if n in headings else nodes.get(n, -1), digest) for text, n, digest in kept]
        found = [(text, nodes.get(n, -1), digest) for text, n, digest in kept]
        return slot and [t for t in found if slot[0] <= t[1] <= slot[1]] or found


def content_slot(shape: str, words: dict[int, int]) -> tuple[int, int]:
    """The first and the last node of the subtree that holds the content, given each node's words over all pages.

    From the root on, it is the child that holds most of its parent's words; an element
    with headings of its own, or only paragraphs and the like, is not divided.
    """
    def size(node: Node) -> int:
        return sum(words.get(n.number, 0) for n in _walk(node))

    slot = tree(shape)
    while not any(re.search(r":h[1-6]\b", c.label) for c in slot.children):
        slots = [c for c in slot.children if c.label.partition(":")[2].partition(" ")[0] not in _REPEATED]
        largest = max(slots, key=size, default=None)
        if largest is None or size(largest) <= SLOT_SHARE * size(slot):
            break
        slot = largest
    return slot.number, _walk(slot)[-1].number


def content(texts: list[tuple[str, int, int]], template: Collection[str]) -> str:
    """The texts that are not the template's; a page of nothing else keeps them."""
    return " ".join([text for text, node, digest in texts if f"{node} {digest}" not in template] or [text for text, _, _ in texts])


def _host(url: str | None) -> str:
    found = re.match(r"[a-z][a-z0-9+.-]*://([^/?#]*)", url or "", re.I)
    return found[1].lower() if found else ""


WRAPPER = "host string, salt int, shape string"


def _merged(rows: Iterator[tuple], salt: int = 0) -> pd.DataFrame:
    wrappers: dict[str, Wrapper] = {}
    for host, wrapper in rows:
        wrappers[host] = merge_wrappers(wrappers[host], wrapper) if host in wrappers else wrapper
    return pd.DataFrame([(h, salt, *w) for h, w in wrappers.items()], columns=["host", "salt", "shape"])


def induce_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One wrapper per host of ``pages``: ``host, shape``."""

    def by_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for n, batch in enumerate(batches):
            rows = ((_host(url), page_wrapper(parse_page(html or ""))) for url, html in zip(batch["url"], batch["html"]))
            out = _merged(rows)
            out["salt"] = [xxhash.xxh32_intdigest(f"{n} {shape}") % SALTS for shape in out["shape"]]
            yield out

    def together(group: pd.DataFrame) -> pd.DataFrame:
        return _merged((host, Wrapper(shape)) for host, shape in zip(group["host"], group["shape"]))

    rows = pages.select(F.col(f"`{url_col}`").alias("url"), F.col(f"`{html_col}`").alias("html")).mapInPandas(by_batch, WRAPPER)
    return rows.groupBy("host", "salt").applyInPandas(together, WRAPPER).groupBy("host").applyInPandas(together, WRAPPER).drop("salt")


def templates(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """What the pages of a host (``host, html, shape``) have in common: ``host, template, first, last``.

    ``template`` lists the template's texts, each as wrapper node and text hash; ``first``
    and ``last`` bound the content slot, null where too few pages show it.
    """

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            aligner, rows = Aligner(), []
            for host, html, shape in zip(batch["host"], batch["html"], batch["shape"]):
                parsed = parse_page(html or "")
                texts, declared = aligner.texts(parsed, shape), "c" in parsed.places
                page = xxhash.xxh64_intdigest("\n".join(text for text, _, _ in texts)) >> 1
                sizes: dict[int, int] = {}
                for text, node, _ in texts:
                    sizes[node] = sizes.get(node, 0) + text.count(" ") + 1
                rows += [(host, node, digest, page, 0, declared) for node, digest in {(node, digest) for _, node, digest in texts if node >= 0}]
                rows += [(host, node, 0, page, size, declared) for node, size in sizes.items() if node >= 0]  # 0: any text
            yield pd.DataFrame(rows, columns=["host", "node", "digest", "page", "words", "declared"])

    each = pages.mapInPandas(placed, "host string, node int, digest long, page long, words long, declared boolean")
    counts = written(
        each.groupBy("host", "node", "digest").agg(
            F.countDistinct("page").alias("pages"), F.sum("words").alias("words"), F.bool_or("declared").alias("declared")
        ).where("pages > 1 or digest = 0"),
        "page_text_counts",
    )
    any_text = counts.where("digest = 0").select("host", "node", F.col("pages").alias("of"))
    least = F.when(F.col("declared"), ARTICLE_PAGES).otherwise(2)
    shared = counts.where("digest <> 0").join(any_text, ["host", "node"]).where(
        (F.col("pages") >= TEMPLATE_SHARE * F.col("of")) & (F.col("pages") >= least)
    )
    texts = shared.groupBy("host").agg(F.collect_list(F.concat_ws(" ", "node", "digest")).alias("template"))
    # One entry per node of the wrapper, so a host's map is as small as its template.
    sizes = counts.where("digest = 0").groupBy("host").agg(
        F.map_from_entries(F.collect_list(F.struct("node", "words"))).alias("words"), F.max("pages").alias("pages")
    ).where(F.col("pages") >= SLOT_PAGES)

    @F.pandas_udf("first int, last int")
    def slots(shapes: pd.Series, words: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([content_slot(shape, dict(w)) for shape, w in zip(shapes, words)], columns=["first", "last"])

    found = wrappers.join(sizes, "host").select("host", slots("shape", "words").alias("slot")).select("host", "slot.*")
    return found.join(texts, "host", "full")


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Each row of ``pages`` as ``row`` (without its html) with its main ``text``.

    A null html is an empty page and gives an empty text.  Pages without a host in
    their address share one wrapper.
    """
    wrappers = written(induce_wrappers(pages, url_col, html_col), "page_wrappers")

    @F.pandas_udf("string")
    def extract(htmls: pd.Series, shapes: pd.Series, templates: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        aligner, texts = Aligner(), []
        for html, shape, template, *slot in zip(htmls, shapes, templates, first, last):
            texts.append(content(aligner.texts(parse_page(html or ""), shape, slot if slot[0] >= 0 else None), set(template)))
        return pd.Series(texts, dtype=object)

    kept = [F.col(f"`{c}`") for c in pages.columns if c != html_col]
    host = F.lower(F.regexp_extract(F.coalesce(F.col(f"`{url_col}`"), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.struct(*kept).alias("row"), F.col(f"`{html_col}`").alias("html"), host.alias("host"))
    common = templates(rows.join(wrappers, "host").select("host", "html", "shape"), wrappers)
    known = written(
        wrappers.join(common, "host", "left").select(
            "host", "shape", F.coalesce("template", F.array().cast("array<string>")).alias("template"),
            *[F.coalesce(c, F.lit(-1)).alias(c) for c in ("first", "last")],
        ),
        "page_templates",
    )
    return rows.join(known, "host", "left").select("row", extract("html", "shape", "template", "first", "last").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.select(F.col("row.page_id").alias("page_id"), F.col("row.url").alias("url"), "text", F.char_length("text").cast("long").alias("n_chars"))
