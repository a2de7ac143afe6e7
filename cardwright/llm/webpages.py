"""The main text of web pages, found by how much text the page's tag paths carry.

Every block of text has a path of tags from the page's root. Paths of articles hold long texts with much punctuation,
paths of menus and notices many short ones. Both are summed per path, fused into one score and smoothed along the
page. Blocks above the page's mean are content. The article is the element that holds nearly all of it, with the content
around that element unless the page marks its article itself.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that are never part of an article. A header is one too, unless it stands inside the article.
ASIDE = frozenset("head nav footer aside form button select menu dialog noscript template svg object iframe canvas "
                  "audio video".split())
#: Names in an element's class, id or role that mark menus, notices, adverts, forms and reader comments. Wrappers of the
#: main text can have such names too, see PageTree.
ASIDE_NAMES = re.compile(
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|login|masthead|menu|modal|nav\w*|newsletter|"
    r"notices?|popup|promo\w*|related|replies|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|"
    r"widget)(?![a-z])", re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*[\"']?([^\"'>]*)", re.I)
#: A page says with such names what it has or lacks elsewhere.
ABOUT_PAGE = re.compile(r"(?:has|with|no)[-_]", re.I)
COMMENTS = re.compile("comment|disqus|replies", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that can hold an article, and those that separate blocks of text.
HOLDERS = frozenset("body article main section div td".split())
BLOCKS = HOLDERS | frozenset(
    "address aside blockquote dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li "
    "nav ol p pre summary table tbody tfoot th thead tr ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>|<[!?/][^>]*>", re.I | re.S)
MARKS = re.compile(r"[.,;:!?¿¡…。，、；：！？]")

#: Weights of a block and its neighbours in a smoothed score; the part of all content that the article must hold.
SMOOTHING = (0.1, 0.2, 0.4, 0.2, 0.1)
ARTICLE_PART = 0.8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    The text is the article's blocks in page order, joined by two newlines. Character references are decoded and white
    space within a block becomes one space. A null or empty page, or one without text, has an empty text. Unclosed and
    wrongly nested tags are accepted.
    """
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py() or "") for page in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts],
                                             ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")) \
        .mapInArrow(extracted, "page_id long, url string, text string")


def main_text(page: str) -> str:
    tree = PageTree(page)
    if not tree.blocks:
        return ""
    owners = np.array([owner for owner, _ in tree.blocks])
    paths = np.unique(np.array(tree.paths)[owners], return_inverse=True)[1]
    sizes = np.array([len(text) for _, text in tree.blocks], float)
    marks = np.array([len(MARKS.findall(text)) for _, text in tree.blocks], float)
    count = np.bincount(paths)
    fused = np.log1p(np.bincount(paths, sizes) / count) * (1 + np.log1p(np.bincount(paths, marks) / count))
    around = len(SMOOTHING) // 2
    smooth = np.convolve(np.pad(fused[paths], around, mode="edge"), SMOOTHING, "valid")
    least = smooth.mean() - 1e-9
    first, last = tree.article(owners, np.where(smooth >= least, sizes, 0))
    kept = (first <= owners) & (owners <= last)
    if tree.tags[first] not in ("article", "main"):
        kept |= fused[paths] >= least
        for block in range(len(kept) - 2, -1, -1):  # a heading belongs to the text below it
            kept[block] |= kept[block + 1] and tree.tags[owners[block]] in HEADINGS
    return "\n\n".join(text for (_, text), keep in zip(tree.blocks, kept) if keep)


def aside_name(attributes: str) -> str | None:
    """The word of ASIDE_NAMES that a part of an element's names (cut at - and _) starts with."""
    for names in NAMED.findall(attributes):
        for name in reversed(names.split()):
            if not ABOUT_PAGE.match(name):
                for part in re.split("[-_]", name):
                    if word := ASIDE_NAMES.match(part):
                        return word[0].lower()
    return None


class PageTree:
    """Elements of a page in the order in which they open, and its blocks of text as (element, text).

    Text in menus, forms, scripts and the like is left out. So is text in elements with one of ASIDE_NAMES, except where
    the name can't mean that: on an element around the page's main or longest article element, and on elements that hold
    most of the text, alone or together with others of that name. Reader comments can be longer than the article, so
    their names only count for nothing if the page has no other text.
    """

    def __init__(self, page: str):
        self.tags, self.parents, self.paths, self.aside, self.blocks = ["#page"], [0], [0], [False], []
        self._known_paths: dict[tuple[int, str], int] = {}
        self._open, self._pieces, self._texts, self._named = [0], [], [], {}
        at = 0
        for markup in MARKUP.finditer(page):
            self._text(page[at: markup.start()])
            at = markup.end()
            if tag := markup["tag"]:
                tag = tag.lower()
                if tag in BLOCKS:
                    self._end_block()
                elif tag == "br":
                    self._text(" ")
                if markup["end"]:
                    self._close(tag)
                elif tag not in EMPTY:
                    self._start(tag, markup["attributes"])
        self._text(page[at:])
        self._end_block()
        left_out = self._left_out() if self._named else np.zeros(len(self.tags), bool)
        for pieces in self._texts:
            pieces = [(element, text) for element, text in pieces if not left_out[element]]
            if text := " ".join(html.unescape("".join(text for _, text in pieces)).split()):
                self.blocks.append((next(element for element, text in pieces if text.strip()), text))

    def article(self, owners: np.ndarray, content: np.ndarray) -> tuple[int, int]:
        """First and last element of the innermost holder of nearly all content, or of the article around it."""
        held = np.bincount(owners, content, len(self.tags))
        last = np.arange(len(self.tags))
        for element in range(len(self.tags) - 1, 0, -1):
            held[self.parents[element]] += held[element]
            last[self.parents[element]] = max(last[self.parents[element]], last[element])
        found = max((e for e, tag in enumerate(self.tags) if tag in HOLDERS and held[e] >= ARTICLE_PART * held[0]), default=0)
        outer = found
        while outer and self.tags[outer] not in ("article", "main"):
            outer = self.parents[outer]
        return (outer or found), int(last[outer or found])

    def _left_out(self) -> np.ndarray:
        """Which elements stand in one whose name marks it as no part of the article."""
        sizes = np.zeros(len(self.tags) + 1, np.int64)
        for pieces in self._texts:
            for element, text in pieces:
                sizes[element + 1] += len(text.strip())
        before = np.cumsum(sizes)
        ends = np.arange(1, len(self.tags) + 1)  # an element's descendants follow it directly
        for element in range(len(self.tags) - 1, 0, -1):
            ends[self.parents[element]] = max(ends[self.parents[element]], ends[element])
        held = before[ends] - before[:-1]
        named, comments = np.zeros(len(self.tags), bool), np.zeros(len(self.tags), bool)
        for e, word in self._named.items():
            named[e: ends[e]] = True
            comments[e: ends[e]] |= bool(COMMENTS.match(word))
        article = max((e for e, tag in enumerate(self.tags) if tag in ("article", "main") and not comments[e]),
                      key=lambda e: (self.tags[e] == "main", held[e]), default=0)
        if named[article] and held[article] < sizes[1:][~named].sum():
            article = 0  # a teaser of another page
        inside = lambda e: max(0, before[min(ends[e], ends[article])] - before[max(e, article)])

        def wraps(element: int, word: str, size: int) -> bool:
            return size >= held[0] if COMMENTS.match(word) else 2 * size > held[article]

        marked = {e: word for e, word in self._named.items()
                  if not (e <= article < ends[e] and article) and not wraps(e, word, inside(e))}
        together, reached = dict.fromkeys(marked.values(), 0), dict.fromkeys(marked.values(), 0)
        for e, word in marked.items():
            if e >= reached[word]:  # not within another one of that name
                together[word] += inside(e)
                reached[word] = ends[e]
        out = np.zeros(len(self.tags), bool)
        for e, word in marked.items():
            if not wraps(e, word, together[word]):
                out[e: ends[e]] = True
        return out

    def _text(self, text: str) -> None:
        if text and not self.aside[self._open[-1]]:
            self._pieces.append((self._open[-1], text))

    def _end_block(self) -> None:
        if self._pieces:
            self._texts.append(self._pieces)
            self._pieces = []

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "body":
            self._close("head")
        if tag in BLOCKS:
            self._close("p")
        if tag in ("li", "tr", "td", "dd", "dt") and self.tags[self._open[-1]] == tag:
            self._open.pop()
        parent = self._open[-1]
        aside = self.aside[parent] or tag in ASIDE or tag == "header" and not self._inside_article()
        if attributes and not aside and tag not in ("html", "body", "main", "article"):
            if name := aside_name(attributes):
                self._named[len(self.tags)] = name
        self._open.append(len(self.tags))
        self.tags.append(tag)
        self.parents.append(parent)
        self.aside.append(aside)
        self.paths.append(self._known_paths.setdefault((self.paths[parent], tag), len(self._known_paths) + 1))

    def _inside_article(self) -> bool:
        return any(self.tags[element] in ("article", "main") for element in self._open)

    def _close(self, tag: str) -> None:
        """Close the innermost open element of this name with all it holds. A block isn't closed from inside a nested one
        of another kind that can hold paragraphs, unless it is named by its own end tag."""
        for place in range(len(self._open) - 1, 0, -1):
            name = self.tags[self._open[place]]
            if name == tag:
                del self._open[place:]
                return
            if tag == "p" and name in HOLDERS:
                return
