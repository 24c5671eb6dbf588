"""Extract the main text of web pages by tag-path ratios.

Every piece of text has a path of open tags from the root. Per path, the text
outside links is summed and weighted with its punctuation: prose has much of
both, menus and captions have little. The innermost container with most of the
page's weight, or the article around it, lends it to all paths inside, so that a short
heading or list counts like the paragraphs around it. The paths above a threshold are
the main text, with the headings and prose that stand beside that container.

Elements named like a sidebar or a share box are left out, and so are forms, unless
they wrap the page: layouts name their wrappers after what they have room for.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_RATIO = 0.25  # of the best path's weight
MOST_LINKED = 0.6  # share of a path's text inside links
NEVER = frozenset(
    "head script style noscript template svg iframe object nav header footer aside button select textarea dialog menu".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# a start tag of a key ends an open element of its values
ENDS = {
    **dict.fromkeys("li".split(), {"li"}),
    **dict.fromkeys("dt dd".split(), {"dt", "dd"}),
    **dict.fromkeys("td th".split(), {"td", "th"}),
    "tr": {"tr", "td", "th"},
    **dict.fromkeys("p div ul ol dl table section article aside footer header nav form h1 h2 h3 h4 h5 h6 hr pre blockquote".split(), {"p"}),
}
CONTAINERS = frozenset("div section article main body table ul ol dl td".split())  # these are not closed from inside
# Words that name what is no part of an article, and those that may stand with them in a
# name: related-links is such a name, related-work and has-sidebar are not.
UNWANTED = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banners?|menus?|nav\w*|breadcrumbs?|sidebars?|footer|header|cookies?|consent|notices?|popup|modal|"
    r"newsletter|subscribe|share|sharing|social|related|recommended|comments?|disqus|respond|replies",
)
BESIDE_UNWANTED = frozenset(
    "site page main top bottom left right post article entry global primary secondary mobile user reader box bar list links link wrapper wrap "
    "block section area content contents posts articles items item widget buttons button container inner outer form slot unit text thread".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")


def unwanted(names: str) -> bool:
    """Whether one of an element's names (classes, id or role) marks it as no part of an article."""
    for name in names.lower().split():
        words = [w for w in re.split(r"[-_\d]+", name) if w]
        marked = [bool(UNWANTED.fullmatch(w)) for w in words]
        if any(marked) and all(m or w in BESIDE_UNWANTED for w, m in zip(words, marked)):
            return True
    return False


@dataclass(slots=True)
class Open:
    """An open element: its tag, the number of its path, whether it or one above it is
    never text or a link, and the doubtful ones among them by number."""

    tag: str
    path: int = 0
    never: bool = False
    linked: bool = False
    doubtful: tuple[int, ...] = ()


class Blocks(HTMLParser):
    """Collects the page's blocks of text in order: (path, parts), each part with its
    text, whether it is in a link, and the doubtful elements around it, outermost first.

    Paths are numbered from 0, the root, so that a path comes after the one above it;
    ``above`` and ``tags`` have each path's upper path and last tag."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Open("")]
        self.above, self.tags, self.numbers = [0], [""], {}
        self.blocks: list[tuple[int, list[tuple[str, bool, tuple[int, ...]]]]] = []
        self.parts: list[tuple[str, bool, tuple[int, ...]]] = []
        self.path = 0
        self.doubtful = 0

    def end_block(self) -> None:
        if self.parts:
            self.blocks.append((self.path, self.parts))
        self.parts = []

    def path_below(self, path: int, tag: str) -> int:
        if tag in INLINE:
            return path
        number = self.numbers.setdefault((path, tag), len(self.tags))
        if number == len(self.tags):
            self.above.append(path)
            self.tags.append(tag)
        return number

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag in EMPTY:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in ENDS.get(tag, ()):
                del self.open[at:]
                break
            if self.open[at].tag in CONTAINERS:
                break
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        outer = self.open[-1]
        doubtful = outer.doubtful
        page = tag in ("html", "body", "main", "article")
        if tag == "form" or (not page and names and unwanted(names)):
            self.doubtful += 1
            doubtful = (*doubtful, self.doubtful)
        self.open.append(Open(tag, self.path_below(outer.path, tag), outer.never or tag in NEVER, outer.linked or tag == "a", doubtful))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                break
            if tag in INLINE and self.open[at].tag in CONTAINERS:
                break

    def handle_data(self, data: str) -> None:
        inner = self.open[-1]
        if inner.never:
            return
        if not self.parts:
            self.path = inner.path
        self.parts.append((data, inner.linked, inner.doubtful))

    def wrappers(self) -> set[int]:
        """The doubtful elements that hold most of the page's text and leave too little
        outside for a main text of its own."""
        sizes: dict[tuple[int, ...], int] = defaultdict(int)
        for _, parts in self.blocks:
            for data, linked, doubtful in parts:
                sizes[doubtful] += 0 if linked else len(data.strip())
        inside: dict[int, int] = defaultdict(int)
        for doubtful, size in sizes.items():
            for element in doubtful:
                inside[element] += size
        found: set[int] = set()
        for element in sorted(e for e, size in inside.items() if 2 * size > sum(sizes.values())):
            outside = sum(size for d, size in sizes.items() if element not in d and found.issuperset(d))
            if outside < LEAST_RATIO * inside[element]:
                found.add(element)
        return found

    def wanted(self) -> list[tuple[int, str, int]]:
        """The blocks without unwanted parts: (path, text, characters in links)."""
        wrappers, found = self.wrappers(), []
        for path, parts in self.blocks:
            kept = [(data, linked) for data, linked, doubtful in parts if wrappers.issuperset(doubtful)]
            text = " ".join("".join(data for data, _ in kept).split())
            if text:
                found.append((path, text, sum(len(data) for data, linked in kept if linked)))
        return found


def _article(main: int, above: list[int], tags: list[str]) -> int:
    """The path of the innermost article around a container, else of the main element, else its own."""
    for tag in ("article", "main"):
        path = main
        while path and tags[path] != tag:
            path = above[path]
        if path:
            return path
    return main


def _within(top: int, above: list[int]) -> list[bool]:
    """Which paths are ``top`` or below it."""
    found = [top == 0]
    for path in range(1, len(above)):
        found.append(path == top or found[above[path]])
    return found


def main_text(html: str | None) -> str:
    """The page's main text: its blocks joined by blanks, empty if there is none."""
    if not html:
        return ""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    blocks, above, tags = parser.wanted(), parser.above, parser.tags
    weight, total, linked, marks = ([0] * len(tags) for _ in range(4))
    for path, text, in_links in blocks:
        found = len(PUNCTUATION.findall(text))
        weight[path] += max(0, len(text) - in_links) * (1 + found)
        total[path] += len(text)
        linked[path] += in_links
        marks[path] += found
    inside = [0] * len(tags)  # weight below each path
    for path in range(len(tags) - 1, 0, -1):
        inside[above[path]] += weight[path] + inside[path]
    # the innermost path with most of the weight below it; there is one such path per depth
    main = max((path for path in range(1, len(tags)) if 2 * inside[path] > sum(weight)), default=0)
    article = _article(main, above, tags)
    in_article = _within(article, above) if main else [False] * len(tags)
    density = sum(m for m, x in zip(marks, in_article) if x) / max(1, sum(t for t, x in zip(total, in_article) if x))
    near = _within(above[main], above) if main and article == main and above[main] else [False] * len(tags)

    def fused(path: int) -> int:
        """A path's weight, or that of the article it belongs to. Next to the main
        container, headings and what is as dense as prose belong to it, too."""
        prose = marks[path] >= LEAST_RATIO * density * total[path] > 0
        return inside[article] if in_article[path] or (near[path] and (tags[path] in HEADINGS or prose)) else weight[path]

    ratio = {path: fused(path) for path, *_ in blocks}
    least = LEAST_RATIO * max(ratio.values(), default=0)
    return " ".join(text for path, text, _ in blocks if ratio[path] >= least and linked[path] <= MOST_LINKED * total[path])


def page_texts(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per page: its key and url, ``text`` (its main text, empty if none) and
    ``n_chars`` (code points of it).

    Null pages count as empty. Repeated rows give repeated results; other columns
    are ignored.
    """

    @F.pandas_udf("string")
    def extract(found: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in found], dtype=object)

    text: Column = extract(F.col(html))
    return pages.select(F.col(key), F.col(url), text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
