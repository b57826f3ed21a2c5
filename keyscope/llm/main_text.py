"""The main text of web pages: the article without what surrounds it.

A page is cut into flat blocks of text. Each block is described by its word
count and the share of its words inside links, the same of the blocks before
and after it, and whether it lies in an article, in a part that frames pages
(menu, footer, advert, comments), or in one whose name leaves that open. A
small decision tree, trained on the labelled blocks of
``main_text_labels.csv``, says which blocks are main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from importlib import resources

import numpy as np
from pyspark.sql import DataFrame

from keyscope.llm.common import by_bytes, map_texts, texts

#: Elements whose content is never shown as text of the page.
HIDDEN = "script|style|head|title|noscript|template|textarea|select|button|svg|math|iframe|object|canvas|audio|video"
ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+"""


def _markup(attributes: str) -> re.Pattern:
    """Comments, hidden elements and tags; the last group marks one that never ends."""
    return re.compile(
        rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<({HIDDEN})(?=[\s/>]){attributes}>|<(/?)([a-zA-Z][^\s/>]*+)({attributes})>|(<)(?=[!?/a-zA-Z])", re.S | re.I
    )


#: Where a quote leaves a tag without an end, quotes are no longer heeded.
MARKUP, PLAIN_MARKUP = _markup(ATTRIBUTES), _markup("[^>]*+")
#: Elements that stay within a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next of their kind begins.
UNCLOSED = frozenset("li dt dd tr td th".split())
#: Elements, and words in class, id or role, that mark the frame of a page.
FRAME_TAGS = frozenset("nav footer aside form label legend menu dialog".split())
#: Those that can surround a whole page.
AROUND = frozenset("form dialog header".split())
#: Parts that can hold articles of their own, such as comments.
SIDE = (
    r"ads?|adverts?|advertisements?|sponsor(?:ed)?|promo(?:tion)?s?|complementary|navigation|contentinfo|comments?|comment-?list|disqus|replies"
)
FRAME = (
    rf"{SIDE}|cookies?|consent|gdpr|popups?|modals?|overlays?|paywall|newsletters?|subscribe|subscription|signup|login|share|sharing|social|"
    r"widgets?|side-?bars?|nav|navbar|menus?|menubar|breadcrumbs?|pagination|pager|footer|masthead|site-?header|page-?header|top-?bar|"
    r"skip-?link|copyright"
)
#: Words that also name parts of an article, such as its discussion of related work.
OPEN_SIDE = r"related|recommended|trending|discussion|reply|responses"
OPEN = rf"{OPEN_SIDE}|banners?|notices?|alerts?|search|foot|legal|disclaimer|tags"


def _marked_by(words: str) -> re.Pattern:
    """Any of the words in class, id or role, but not what says whether a page has such a part (no-sidebar, comments-open)."""
    return re.compile(
        r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"[^"]*?|'[^']*?|)(?<![a-z])(?<!\bno[-_])(?<!\bhas[-_])(?<!\bwith[-_])"""
        rf"(?<!\bwithout[-_])(?:{words})(?![a-z])(?![-_](?:open|closed|enabled|disabled|on|off)(?![a-z]))",
        re.I,
    )


FRAME_WORDS, SIDE_WORDS, OPEN_WORDS = _marked_by(FRAME), _marked_by(f"{SIDE}|{OPEN_SIDE}"), _marked_by(OPEN)
ARTICLE_WORDS = re.compile(r"""\b(?:role\s*=\s*["']?(?:main|article)|itemprop\s*=\s*["']?articleBody)\b""", re.I)
FEATURES = 9


def extract_main_text(pages: DataFrame, *, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page: its id, ``text`` (the main text) and ``n_chars`` (its code points).

    White space inside a block becomes one space and blocks are joined by one
    space. Character references are decoded. A null or empty page, and one
    without main text, gives an empty text; repeated rows are extracted each.
    """
    tree = train_tree()

    def task(batches: Iterator) -> Iterator[list]:
        for batch in by_bytes(batches):
            pages_blocks = [blocks(html) for html in batch.column(1).to_pylist()]
            facts = np.concatenate([neighbours(page) for page in pages_blocks])
            main = iter(classify(tree, facts).tolist())
            found = [" ".join([block[0] for block in page if next(main)]) for page in pages_blocks]
            yield [batch.column(0), found, np.array([len(x) for x in found], np.int64)]

    return map_texts(texts(pages, id_col, html_col), task, "text string, n_chars long")


def blocks(html: str) -> list[tuple[str, int, float, bool, bool, bool]]:
    """The text blocks of a page in order: text, words, share of linked words, in an article, in the frame, in a part named ambiguously."""
    found, parts, linked, links = [], [], [], 0
    within: list[tuple[str, int]] = []  # open elements: tag and number
    opened: Counter[str] = Counter()
    elements = Elements()
    owners: list[int] = []  # the element of each block
    paragraph = (False, False)  # marks of the paragraph itself

    def end_block() -> None:
        text = unescape("".join(parts)).split()
        if text:
            n_linked = min(len(text), len(unescape(" ".join(linked)).split()))
            element = within[-1][1] if within else 0
            found.append((" ".join(text), len(text), n_linked / len(text), *paragraph))
            owners.append(element)
            elements.words[element] += len(text) - n_linked
        parts.clear()
        linked.clear()

    position, markup = 0, MARKUP
    while True:
        mark = markup.search(html, position)
        if mark and mark[5]:  # a tag without end
            if markup is MARKUP:
                markup = PLAIN_MARKUP
                continue
            mark = None
        text = html[position : mark.start() if mark else len(html)]
        if text:
            parts.append(text)
            if links:
                linked.append(text)
        if not mark:
            break
        position = mark.end()
        hidden, closing, tag, attributes = mark.groups()[:4]
        if hidden:
            end = _end_of(hidden.lower()).search(html, position)
            position = end.end() if end else len(html)
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if closing else 1
        if tag in INLINE:
            continue
        end_block()
        if tag == "br":  # the paragraph goes on
            continue
        paragraph = (False, False)
        if closing:
            while opened[tag]:
                last, _ = within.pop()
                opened[last] -= 1
                links = 0
                if last == tag:
                    break
            continue
        marked = bool(FRAME_WORDS.search(attributes))
        ambiguous = not marked and bool(OPEN_WORDS.search(attributes))
        if tag == "p":  # its end tag may be missing
            paragraph = (marked, ambiguous)
        elif tag not in VOID:
            if tag in UNCLOSED and within and within[-1][0] == tag:
                opened[within.pop()[0]] -= 1
            parent = within[-1][1] if within else 0
            article = tag in ("article", "main") or bool(ARTICLE_WORDS.search(attributes))
            framing = tag in FRAME_TAGS or tag == "header" and not elements.article[parent]
            whole = tag in ("html", "body", "main")
            framing = framing and (2 if tag in AROUND else 1)
            within.append((tag, elements.add(parent, framing, marked and not whole, ambiguous and not whole, bool(SIDE_WORDS.search(attributes)), article)))
            opened[tag] += 1
    end_block()
    elements.judge()
    return [
        (*block[:3], elements.article[x], block[3] or elements.framed[x], block[4] or elements.ambiguous[x])
        for block, x in zip(found, owners, strict=True)
    ]


class Elements:
    """The elements of a page by number, to tell which of them belong to its frame.

    Tags such as form, and words in class, id or role, often stand on what
    surrounds the whole article. So an article and what contains one is no
    frame, nor is an element with most of the page's text outside links, unless
    there are articles of some length beside it. Comments
    and other parts with articles of their own stay in the frame, unless the
    page has hardly any other text. Words that can also name a part of an
    article say nothing certain within one, or on a page that has none.
    """

    def __init__(self):
        self.parents, self.words = [0], [0]
        self.tagged = [0]  # by tag: 1 for a frame, 2 for one that can surround the whole page
        self.marked, self.ambiguous, self.side, self.article = [False], [False], [False], [False]
        self.own_article: list[int] = []
        self.framed: list[bool] = []

    def add(self, parent: int, tagged: int, marked: bool, ambiguous: bool, side: bool, article: bool) -> int:
        number = len(self.parents)
        self.parents.append(parent)
        self.words.append(0)
        self.tagged.append(tagged)
        self.marked.append(marked)
        self.ambiguous.append(ambiguous)
        self.side.append(side and (marked or ambiguous))
        self.article.append(article or self.article[parent])
        if article:
            self.own_article.append(number)
        return number

    def judge(self) -> None:
        """Settle ``framed`` and ``ambiguous`` for every element, once all are known."""
        numbers, total = range(1, len(self.parents)), self.words[:]
        for x in reversed(numbers):
            total[self.parents[x]] += total[x]
        most = [2 * n > total[0] for n in total]
        beside = [False]  # within comments and the like, or in a part that is framed by its tag
        for x in numbers:
            beside.append(beside[self.parents[x]] or self.side[x] or self.tagged[x] == 1 or self.tagged[x] and not most[x])
        free = [x for x in self.own_article if not beside[x]]
        if not free and self.own_article:
            longest = max(self.own_article, key=total.__getitem__)
            free = [longest] if most[longest] else []
        articles = sum(total[x] for x in free)
        holds = [False] * len(total)
        for x in free:
            while not holds[x]:
                holds[x] = True
                x = self.parents[x]
        self.framed = [False]
        for x in numbers:
            parent = self.parents[x]
            nearly_all = not free and 10 * total[x] > 9 * total[0]
            whole = holds[x] or most[x] and total[x] > 4 * articles and (not self.side[x] or nearly_all)
            certain = self.marked[x] or self.ambiguous[x] and free and not self.article[parent]
            self.framed.append(self.framed[parent] or self.tagged[x] == 1 or bool(self.tagged[x] or certain) and not whole)
            self.ambiguous[x] = self.ambiguous[parent] or self.ambiguous[x] and not whole


_ENDS: dict[str, re.Pattern] = {}


def _end_of(tag: str) -> re.Pattern:
    """The end of a hidden element; a head without end tag ends where the body begins."""
    if tag not in _ENDS:
        _ENDS[tag] = re.compile(rf"</{tag}\s*+>" + (r"|(?=<body[\s>])" if tag == "head" else ""), re.I)
    return _ENDS[tag]


def neighbours(page: list[tuple]) -> np.ndarray:
    """One row of features per block, in the order of the columns of the labelled table."""
    facts = np.zeros((len(page), FEATURES))
    if page:
        own = np.array([block[1:] for block in page], float)
        facts[:, 2:4] = own[:, :2]
        facts[1:, 0:2] = own[:-1, :2]
        facts[:-1, 4:6] = own[1:, :2]
        facts[:, 6:] = own[:, 2:]
    return facts


def train_tree(depth: int = 6) -> tuple:
    """A decision tree over the labelled blocks that ship with this module."""
    file = resources.files("keyscope.llm").joinpath("main_text_labels.csv")
    table = np.array([line.split(",") for line in file.read_text().split()[1:]], float)
    return _grow(table[:, :-1], table[:, -1], depth)


def _grow(facts: np.ndarray, labels: np.ndarray, depth: int) -> tuple:
    """Split where the Gini impurity falls most; a leaf is (share of main text,)."""
    share = labels.mean()
    best = (share * (1 - share) * len(labels) - 1e-9, None, None)
    for k in range(facts.shape[1]) if depth and 0 < share < 1 else ():
        values = np.unique(facts[:, k])
        for cut in (values[1:] + values[:-1]) / 2:
            left = facts[:, k] < cut
            impurity = sum(len(y) * y.mean() * (1 - y.mean()) for y in (labels[left], labels[~left]))
            if impurity < best[0]:
                best = (impurity, k, cut)
    _, k, cut = best
    if k is None:
        return (share,)
    left = facts[:, k] < cut
    return k, cut, _grow(facts[left], labels[left], depth - 1), _grow(facts[~left], labels[~left], depth - 1)


def classify(tree: tuple, facts: np.ndarray) -> np.ndarray:
    """Whether each row of features is main text."""
    if len(tree) == 1:
        return np.full(len(facts), tree[0] > 0.5)
    k, cut, below, above = tree
    return np.where(facts[:, k] < cut, classify(below, facts), classify(above, facts))
