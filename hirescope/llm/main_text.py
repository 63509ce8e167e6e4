"""The article text of web pages, by the text that their tag paths carry.

Text of one kind stands under one path of tags. For every root-to-leaf path of
a page, the text length and the punctuation per occurrence say how likely it
carries prose; both are smoothed in page order, multiplied, and held against
their mean. The element around the paths above it, with the heading and text
next to it, is the article, of which every block is kept but those of menus,
adverts, forms, comments and the like. Names of elements only hint at these:
what holds the article is none of them, and a name that merely contains such a
word ("share-price") counts for nothing where the path carries prose. Text that
stands bare in a container, on a path without prose, is no part of an article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements whose text is no part of what a page says.
SILENT = frozenset("button canvas iframe noscript object script select style svg template textarea "
                   "title".split())
# Elements that stand beside an article, unless they are wrapped around it.
APART = frozenset("aside dialog footer form menu nav".split())
# Words in a class, id or role that mark page furniture.
FURNITURE = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie "
    "cookies consent disqus footer masthead menu modal nav navbar navigation newsletter notice "
    "notices popup promo promoted related respond share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split())
# Words at the end of a name that say only how an element is laid out.
LAYOUT = frozenset("area bar block box button buttons container form group icons inner item items "
                   "left link links list panel right row section slot top wrap wrapper".split())
# Names and elements whose text may well be longer than the article it goes with.
BESIDE = frozenset("aside comment comments consent cookie cookies dialog disqus footer menu nav "
                   "related respond".split())
ARTICLES = ("article", "main")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article body div html main section td".split())
PROSE_MARKS = re.compile(r"[.,;:!?]")
HINTS = re.compile(r"[a-z]+")
WORD = re.compile(r"\w")
RIGHTS = re.compile(r"(copyright|©|\(c\))( ?(©|\(c\)))? ?\d{4}\b", re.IGNORECASE)


def _names_furniture(name: str) -> bool:
    """Whether a name means page furniture, not just something called after it."""
    words = HINTS.findall(name)
    while words and words[-1] in LAYOUT:
        words.pop()
    return bool(words) and words[-1] in FURNITURE


class _Page(HTMLParser):
    """Elements of a page with their text leaves, closing paragraphs as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.silent = [-1], ["#page"], [False]
        # Elements under the same tags have the same path number.
        self.paths, self.path_numbers = [0], {}
        # The words that mark an element as furniture, and whether it is one of BESIDE.
        self.marks, self.beside = [frozenset()], [False]
        # Whether an element's marks are only parts of other names.
        self.vague = [False]
        self.open, self.block, self.leaves = [0], 0, []

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            self.block += tag not in INLINE and tag != "br"
            return
        if tag not in INLINE:
            self.block += 1
            self._close_before(tag)
        parent = self.open[-1]
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        inner = any(self.tags[n] in ARTICLES for n in self.open)
        marks = FURNITURE.intersection(HINTS.findall(named))
        vague = tag not in APART and not any(map(_names_furniture, named.split()))
        if vague and inner:
            marks = frozenset()
        self.vague.append(vague)
        if tag in APART or tag == "header" and not inner:
            marks |= {tag}
        self.parents.append(parent)
        self.tags.append(tag)
        self.paths.append(self.path_numbers.setdefault((self.paths[parent], tag),
                                                       len(self.path_numbers) + 1))
        self.silent.append(self.silent[parent] or tag in SILENT)
        self.marks.append(frozenset() if tag in ("html", "body", *ARTICLES) else marks)
        self.beside.append(not BESIDE.isdisjoint([tag, *named.split()]))
        self.open.append(len(self.tags) - 1)

    def _close_before(self, tag):
        """End an open paragraph, or an open item before the next one."""
        for depth in range(len(self.open) - 1, 0, -1):
            found = self.tags[self.open[depth]]
            if found == "p" or found == tag and tag in ("li", "dt", "dd", "tr", "td", "th"):
                del self.open[depth:]
                return
            if found not in INLINE:
                return

    def handle_endtag(self, tag):
        self.block += tag not in INLINE
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                del self.open[depth:]
                return
            if tag in INLINE and self.tags[self.open[depth]] not in INLINE:
                return

    def handle_data(self, data):
        if not self.silent[self.open[-1]]:
            self.leaves.append((self.open[-1], self.block, data))


def _smoothed(values: np.ndarray) -> np.ndarray:
    return np.convolve(np.pad(values, 1, mode="edge"), [0.25, 0.5, 0.25], "valid")


def _inherited(page: _Page, own: list[bool]) -> list[bool]:
    """Whether each element or one around it is in ``own``."""
    found = own[:1]
    for parent, value in zip(page.parents[1:], own[1:]):
        found.append(value or found[parent])
    return found


def _drop_furniture(page: _Page) -> None:
    """Leave out the leaves of menus, adverts, comments and the like.

    An element marked as such stays if it holds an article, or if most of the
    prose is in elements of its path and marks. Comments, footers and others that
    can outgrow an article stay only if they hold every article, or if no
    sentence is left without them.
    """
    if not any(page.marks):
        return
    prose, nodes = _prose(page), range(len(page.tags))
    articles = [n for n in nodes if page.tags[n] in ARTICLES and not page.beside[n]]
    articles = [n for n in articles if n in prose] or articles
    held, alike = [0] * len(nodes), defaultdict(int)
    for node in articles:
        held[node] = 1
    for node in reversed(nodes[1:]):
        held[page.parents[node]] += held[node]
    for node in nodes:
        alike[page.paths[node], page.marks[node]] += prose.get(node, 0)
    large = [2 * alike[page.paths[n], page.marks[n]] > prose.get(0, 0) for n in nodes]
    wraps = [held[n] > 0 and (not page.beside[n] or held[n] == len(articles)) for n in nodes]
    for spared in (False, True):
        apart = _inherited(page, [
            bool(page.marks[n]) and not wraps[n] and not (page.vague[n] and n in prose)
            and not (large[n] and (spared or not page.beside[n])) for n in nodes])
        kept = [leaf for leaf in page.leaves if not apart[leaf[0]]]
        if any(PROSE_MARKS.search(text) for _, _, text in kept):
            break
    page.leaves = kept


def _prose(page: _Page) -> dict[int, int]:
    """Text length by element, of the leaves whose path is likely to carry prose."""
    leaves = [(node, text) for node, _, text in page.leaves if text.strip()]
    sums = defaultdict(lambda: np.zeros(3))
    for node, text in leaves:
        sums[page.paths[node]] += (1, len(text.strip()), len(PROSE_MARKS.findall(text)))
    if not leaves:
        return {}
    ratios = np.array([sums[page.paths[node]] for node, _ in leaves])
    length, marks = ratios[:, 1] / ratios[:, 0], 1 + ratios[:, 2] / ratios[:, 0]
    fused = _smoothed(length) * _smoothed(marks)
    found: dict[int, int] = defaultdict(int)
    for (node, text), value in zip(leaves, fused):
        if value >= fused.mean() * (1 - 1e-9):
            while node > 0:
                found[node] += len(text)
                node = page.parents[node]
            found[0] += len(text)
    return found


def _around(page: _Page, core: int) -> list[tuple[int, int, str]]:
    """The leaves of the element ``core``, and of the headings and text next to it.

    Next to it is what shares the closest element that has other text and a
    heading of the page's highest level. Blocks of nothing but links are left out.
    """
    linked, headed = (_inherited(page, [tag in tags for tag in page.tags])
                      for tags in (("a",), HEADINGS))
    texts, titles = [0] * len(page.tags), [0] * len(page.tags)
    said = set()
    for node, block, text in page.leaves:
        if (headed[node] or not linked[node]) and WORD.search(text):
            said.add(block)
            texts[node] += 1
    for node in range(len(page.tags) - 1, 0, -1):
        texts[page.parents[node]] += texts[node]
    top = min((tag for tag, size in zip(page.tags, texts) if size and tag in HEADINGS), default="")
    for node in range(len(page.tags) - 1, 0, -1):
        titles[node] += page.tags[node] == top and texts[node] > 0
        titles[page.parents[node]] += titles[node]
    whole = core
    while whole > 0 and (texts[whole] == texts[core] or titles[0] and not titles[whole]):
        whole = page.parents[whole]
    inside, kept = (_inherited(page, [n == around for n in range(len(page.tags))])
                    for around in (whole, core))
    return [leaf for leaf in page.leaves
            if kept[leaf[0]] or inside[leaf[0]] and leaf[1] in said]


def _without_asides(page: _Page, leaves: list[tuple[int, int, str]], prose: dict[int, int],
                    article: bool) -> list[tuple[int, int, str]]:
    """``leaves`` without unnamed adverts and copyright lines.

    Only what comes after the first prose can be one, so titles and leads stay. In
    an article element, an advert is text that no paragraph, heading or list
    holds, on a path without prose; a copyright line is the last text of all.
    """
    said = [i for i, (node, _, _) in enumerate(leaves) if node in prose]
    if not said:
        return leaves
    texts: dict[int, str] = defaultdict(str)
    for _, block, text in leaves:
        texts[block] += text

    last = max((block for block, text in texts.items() if text.strip()), default=0)
    rights = bool(RIGHTS.match(" ".join(texts[last].split())))

    def apart(place: int, node: int, block: int) -> bool:
        while page.tags[node] in INLINE:
            node = page.parents[node]
        bare = article and page.tags[node] in CONTAINERS and page.tags[node] != "td"
        return place > said[0] and (bare and node not in prose
                                    or block == last and rights)

    return [leaf for i, leaf in enumerate(leaves) if not apart(i, leaf[0], leaf[1])]


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty for a page without text, or null.

    White space inside a block becomes one space, and character references are
    decoded. The whole page is read, and no block of the article is left out
    for its length.
    """
    html = html or ""
    cut = html.rfind("<")
    if cut > html.rfind(">") and re.match("<[a-zA-Z/!]", html[cut:cut + 2]):
        html = html[:cut]  # a tag that the end of the page cuts off
    page = _Page()
    page.feed(html)
    page.close()
    _drop_furniture(page)
    prose = _prose(page)
    if not prose:
        return ""
    # The outermost article with most of the prose, else what is around all of it.
    articles = [n for n, size in prose.items() if page.tags[n] in ARTICLES and 2 * size > prose[0]]
    if articles:
        inside = _inherited(page, [n == min(articles) for n in range(len(page.tags))])
        leaves = [leaf for leaf in page.leaves if inside[leaf[0]]]
    else:
        leaves = _around(page, max((n for n, size in prose.items() if page.tags[n] in CONTAINERS
                                    and size == prose[0]), default=0))
    leaves = _without_asides(page, leaves, prose, bool(articles))
    blocks: dict[int, list[str]] = defaultdict(list)
    for _, block, text in leaves:
        blocks[block].append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without its html column, and with ``text``: the main text of each page.

    A column named ``text`` is replaced. Repeated rows are extracted alike.
    """

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.withColumn("text", extracted(html_col)).drop(html_col)


def main_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every stored page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_pages(pages).withColumn("n_chars", F.length("text").cast("long"))
