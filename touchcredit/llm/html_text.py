"""Main text of web pages: the best-scoring run of words and tags.

A page is read as a sequence of words and tags. Tags score negative; words score
by the elements around them, as often as labelled pages have their article there.
One scan finds the contiguous region with the highest total. Words in elements that
clearly hold something else (menus, adverts, comments) take no part: they neither
end the region nor enter the text.

Weights are log odds against those of a word anywhere on a page, so elements around
everything, like the body, say nothing. An element that holds the content and most of
the page is never taken for something else, whatever its name.

Pages that mark their own article (``<article>``, ``<main>``) are the labelled
ones. The clues below stand for structure that every site shares.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.pieces import map_text

#: Pages whose own markup the weights are learned from, those of smallest id hash.
TRAINING_PAGES = 2_000

#: Elements and class words that mark content (first) and everything else (second). Class names count whole and in their parts.
CONTENT_CLUES = frozenset(("article", "main", "articlebody", "post-content", "entry-content", "article-body"))
OTHER_CLUES = frozenset(
    (
        *("nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea", "page-header"),
        *("ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies"),
        *("consent", "disclaimer", "header", "login", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo"),
        *("related", "respond", "search", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "widget"),
    )
)
#: How many words of evidence a clue counts for, and how many a feature needs to speak for itself.
CLUE_WORDS, PRIOR_WORDS = 1_000, 50
TAG_SCORE = -0.2
#: Features below this weight mark something else than content.
ASIDE = -3.0

#: Elements whose text is never shown as part of the page. The head is none of them, as its end tag may be
#: left out: all that can stand in it is hidden or empty by itself, and whatever else follows is the page's body.
_HIDDEN = "script|style|noscript|noframes|template|svg|iframe|title|object|canvas"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{_HIDDEN})\b[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements inside a line of text; all others end a block.
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end where the next of their kind begins, and the elements in which they do.
_ENDS_ITSELF = {
    **dict.fromkeys(("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), ("dl",)),
    **dict.fromkeys(("tr", "td", "th", "thead", "tbody"), ("table",)),
}
#: Features of every element of a page that say nothing about its parts.
_WHOLE_PAGE = ("", "html", "body")


class Element:
    """An open element of a page: its features, the words in it, and whether it holds marked content."""

    __slots__ = ("content", "features", "name", "parent", "words")

    def __init__(self, name: str, features: tuple[str, ...], parent: Element | None):
        self.name, self.features, self.parent, self.words = name, features, parent, 0
        self.content = not CONTENT_CLUES.isdisjoint(features) and OTHER_CLUES.isdisjoint(features)

    def encloses(self, total: int) -> bool:
        """Whether this is the whole page or a frame around its content and at least half of its ``total`` words."""
        return self.name in _WHOLE_PAGE or (self.content and 2 * self.words >= total)


def _features(name: str, rest: str, parent: Element) -> tuple[str, ...]:
    if name in _WHOLE_PAGE:
        return (name,)
    if name == "header":
        above: Element | None = parent
        while above is not None and CONTENT_CLUES.isdisjoint(above.features):
            above = above.parent
        name = "page-header" if above is None else "content-header"
    classes = " ".join("".join(found) for found in _NAMES.findall(rest)).lower().split()
    parts = (part for word in classes if word not in CONTENT_CLUES for part in re.split(r"[-_]+", word))
    return tuple(dict.fromkeys((name, *classes, *parts)))


def _end_before(name: str, opened: list[Element]) -> None:
    """Close what ends by itself where an element ``name`` begins."""
    if name not in _INLINE:
        at = len(opened) - 1
        while at and opened[at].name in _INLINE:
            at -= 1
        if opened[at].name == "p":
            del opened[at:]
    if frame := _ENDS_ITSELF.get(name):
        for at in range(len(opened) - 1, 0, -1):
            if opened[at].name in frame:
                break
            if _ENDS_ITSELF.get(opened[at].name) == frame and (name != "td" or opened[at].name != "tr"):
                del opened[at:]
                break


def parse(page: str) -> tuple[list[tuple[str, int, Element]], list[Element]]:
    """The page as (text, number of words, element) for each run of text and each tag, and all its elements.

    A tag is given as an empty text, at the edge of a block as the text ``"\\n"``.
    """
    root = Element("", ("",), None)
    opened, elements, runs = [root], [root], []

    def add(text: str) -> None:
        if text:
            n = len(text.split())
            opened[-1].words += n
            runs.append((text, n, opened[-1]))

    at = 0
    for tag in _TOKEN.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if tag["close"]:
            depth = next((i for i in range(len(opened) - 1, 0, -1) if opened[i].name == name), 0)
            if depth:
                del opened[depth:]
        elif name not in _VOID and name != "head":
            _end_before(name, opened)
            if not tag["rest"].rstrip().endswith("/"):
                opened.append(Element(name, _features(name, tag["rest"], opened[-1]), opened[-1]))
                elements.append(opened[-1])
        runs.append(("" if name in _INLINE else "\n", 0, opened[-1]))
    add(page[at:])
    for element in reversed(elements[1:]):  # an element comes after those around it
        element.parent.words += element.words
        element.parent.content |= element.content
    return runs, elements


def count_words(page: str | None) -> Counter:
    """Words under each feature, inside (name, True) and outside (name, False) the article a page marks.

    The feature ``""`` stands for all words. Inside a menu or the like only that
    itself and what is around it counts: a list in a menu says nothing against lists.
    """
    runs, elements = parse(page or "")
    total = elements[0].words
    above: dict[Element, tuple[frozenset[str], bool, bool]] = {}
    for element in elements:
        features, marked, aside = above.get(element.parent, (frozenset(), False, False))
        if not aside:
            aside = not element.encloses(total) and not OTHER_CLUES.isdisjoint(element.features)
            marked |= not CONTENT_CLUES.isdisjoint(element.features)
            features |= frozenset(element.features)
        above[element] = features, marked, aside
    counts: Counter = Counter()
    for _, n, element in runs:
        if n:
            features, marked, aside = above[element]
            for feature in features:
                counts[feature, marked and not aside] += n
    return counts if counts["", True] else Counter()


def weights(counts: dict[tuple[str, bool], int]) -> dict[str, float]:
    """Log odds of each feature's words to be article text, against the odds of all words."""
    total = Counter(counts)
    share = (total["", True] + PRIOR_WORDS) / (total["", True] + total["", False] + 2 * PRIOR_WORDS)
    for clue in CONTENT_CLUES:
        total[clue, True] += CLUE_WORDS
    for clue in OTHER_CLUES:
        total[clue, False] += CLUE_WORDS
    odds = math.log(share / (1 - share))
    return {
        name: math.log((total[name, True] + PRIOR_WORDS * share) / (total[name, False] + PRIOR_WORDS * (1 - share))) - odds
        for name in {name for name, _ in total}
    }


def learn(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> dict[str, float]:
    """Weights from at most ``max_pages`` pages. Of features with fewer than 20 words nothing is learned."""
    chosen = pages.where("html IS NOT NULL").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages)
    sample = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id", "left_semi")

    def transform(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = [[(name, inside, n) for (name, inside), n in count_words(page).items()] for page in batch.column("html").to_pylist()]
        rows = [[{"name": name, "inside": inside, "n": n} for name, inside, n in page] for page in found]
        kind = pa.list_(pa.struct([("name", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))
        return {"counts": pa.array(rows, kind)}

    counted = map_text(sample, "html", "counts array<struct<name: string, inside: boolean, n: bigint>>", transform)
    summed = counted.select(F.inline("counts")).groupBy("name", "inside").agg(F.sum("n").alias("n")).where("n >= 20")
    return weights({(row["name"], row["inside"]): row["n"] for row in summed.collect()})


def main_text(page: str | None, weight: dict[str, float]) -> str:
    """The page's main text: white space inside it as single spaces, references decoded; empty if there is none."""
    runs, elements = parse(page or "")
    total = elements[0].words
    text = _best_region(runs, elements, weight, lambda element: element.encloses(total))
    if total and not text:  # a frame around everything has a misleading name
        text = _best_region(runs, elements, weight, lambda element: 2 * element.words >= total)
    return text


def _best_region(
    runs: list[tuple[str, int, Element]], elements: list[Element], weight: dict[str, float], is_frame: Callable[[Element], bool]
) -> str:
    """Text of the highest-scoring region; an element for which ``is_frame`` holds is never left out as something else."""
    value: dict[Element, float | None] = {}  # None: left out
    for element in elements:
        around = value[element.parent] if element.parent else 0.0
        own = [weight.get(feature, 0.0) for feature in element.features if feature not in _WHOLE_PAGE]
        lowest, highest = min(own, default=0.0), max(own, default=0.0)
        if around is None or (lowest < ASIDE and not is_frame(element)):
            value[element] = None
        else:
            value[element] = max(around, highest) if highest > 0 else around + max(lowest, ASIDE)
    # Words count against what a quarter of the page's words reach, so that others fall behind a marked article.
    ranked = sorted(((value[element], n) for _, n, element in runs if n and value[element] is not None), reverse=True)
    words, top = sum(n for _, n in ranked), 0.0
    seen = 0
    for top, n in ranked:
        seen += n
        if 4 * seen >= words:
            break
    level = 0.5 - max(top, 0.0) / 2
    best = total = 0.0
    start = first = last = 0
    for i, (_, n, element) in enumerate(runs):
        if total <= 0:
            total, start = 0.0, i
        own_value = value[element]
        total += TAG_SCORE if not n else 0.0 if own_value is None else n * max(-4.0, min(4.0, own_value + level))
        if total > best:
            best, first, last = total, start, i + 1
    kept = ("\n" if value[element] is None else text for text, _, element in runs[first:last])
    return " ".join(html.unescape("".join(kept)).split())


def extract(pages: DataFrame, weight: dict[str, float]) -> DataFrame:
    """Add ``text``, the main text of each page's whole ``html``; empty for null, empty and text-free pages."""
    return map_text(
        pages, "html", "text string", lambda batch: {"text": pa.array([main_text(p, weight) for p in batch.column("html").to_pylist()], pa.string())}
    )
