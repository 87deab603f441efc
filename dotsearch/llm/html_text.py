"""The main text of web pages by tag-path ratios.

A page's text nodes are grouped by the path of tags from the root to them.  The
paragraphs of an article share a path and carry long, punctuated text; menus,
footers and lists of links have many short nodes on theirs.  Per path, text length
per node and punctuation per node are taken in page order, smoothed over the
neighbouring paths and multiplied; the paths that score above a share of the
page's mean hold the content.  Headings, lists, quotations and tables that stand
next to content blocks belong to the article too, with all that they hold.

Elements that seldom hold an article (forms, menus, footers, elements named as
adverts, comments, sidebars or notices) are left out, unless the article lies in
them: a wrapper named ``content-sidebar-wrap`` or a form around the whole page stays.

Defined results for odd rows: a null, empty or text-free page gives an empty text;
broken markup is read as far as it goes; repeated rows are read each for itself;
extra columns are ignored; pages of any length and nesting are read whole, in time proportional
to their length.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dotsearch.session import ship_package

#: Elements whose text is no part of an article.
NO_CONTENT = frozenset((
    "head title script style noscript template svg math iframe object canvas nav footer aside form button select "
    "option textarea label input dialog menu audio video").split())
#: Words of an element's class, id or role that mark it as no part of an article.
NO_CONTENT_NAMES = frozenset((
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification "
    "overlay pagination pager popup promo promoted promotion related replies reply respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget").split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset((
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time "
    "tt u var wbr").split())
#: Blocks that belong to an article when they stand beside its paragraphs.
COMPANIONS = frozenset("h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th figcaption caption".split())
#: Elements that hold several companions.
COLLECTIONS = frozenset("ul ol dl table blockquote figure".split())
#: Left-out elements whose articles are teasers.
ASIDES = frozenset("nav footer aside menu dialog".split())
#: Blocks whose own text outside links counts as paragraph text.
PARAGRAPHS = frozenset("p div section td article main body".split())
#: An element that starts closes an open one of its group.
CLOSED_BY = {t: group for group in (frozenset(["p"]), frozenset(["li"]), frozenset(["dt", "dd"]), frozenset(["td", "th"]),
                                    frozenset(["tr"]), frozenset(["option"])) for t in group}
#: A path holds content when it scores above this share of the page's mean score.
LEAST_SHARE = 0.3

#: A tag's attributes end before the next tag at the latest, so that no tag is read twice.
_ATTRIBUTES = r"(?:\"[^\"]*\"|'[^']*'|[^<>\"'])*+"
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/<>]*+)({_ATTRIBUTES})>|<[!?][^<>]*>", re.S | re.I)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_MARKS = re.compile(r"[.,;:!?。、,;:!?]")


def _names(attributes: str) -> str:
    return " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower() if attributes else ""


def _left_out(tag: str, names: str, in_article: bool) -> bool:
    if tag in NO_CONTENT or tag == "header" and not in_article:
        return True
    return bool(names) and not NO_CONTENT_NAMES.isdisjoint(re.split(r"[^a-z]+", names))


def _is_comment_or_teaser(names: str) -> bool:
    """Whether an article element is named as no content itself: ``comment-body``, but not ``has-comments``."""
    return any(re.split(r"[^a-z]+", name)[0] in NO_CONTENT_NAMES for name in names.split())


class _Suspect:
    """An element that is left out unless the page's article lies in it."""

    def __init__(self, tag: str, outer: _Suspect | None, before: int):
        self.tag, self.outer, self.before = tag, outer, before
        self.paragraphs = 0
        self.holds: set[str] = set()  # of article and main
        self.hidden = False


class _Block:
    """An open element that is no inline one, with what its text nodes need to know of those around it."""

    __slots__ = ("tag", "number", "outer", "path", "companion", "holder")

    def __init__(self, tag: str, number: int, outer: _Block | None, paths: dict[tuple[int, str], int]):
        self.tag, self.number, self.outer = tag, number, outer
        above = outer.path if outer else 0
        #: Number of the tag path from the page's root; 0 is the page itself.
        self.path = paths.setdefault((above, tag), len(paths) + 1)
        #: The innermost heading, list item, quotation or the like.
        self.companion = self if tag in COMPANIONS else outer and outer.companion
        #: The path that holds the outermost list, table or quotation.
        self.holder = outer and (outer.path if outer.holder is None and tag in COLLECTIONS else outer.holder)


class _Node(NamedTuple):
    """A text node: the block around it, the number of its own stretch of text, its text."""

    around: _Block | None
    block: int
    text: str

    @property
    def path(self) -> int:
        return self.around.path if self.around else 0

    @property
    def outer(self) -> _Block | None:
        """The block around the node's own."""
        return self.around and self.around.outer


def _nodes(page: str) -> list[_Node]:
    """The page's text nodes in page order, without those in elements that are left out."""
    stack: list[tuple[str, _Block | None]] = []  # open tags with the block they open or lie in
    is_open: Counter[str] = Counter()
    paths: dict[tuple[int, str], int] = {}
    open_suspects: list[tuple[int, _Suspect]] = []  # with their depth
    suspects: list[_Suspect] = []
    out: list[tuple[_Node, _Suspect | None]] = []
    blocks = at = paragraphs = open_asides = 0  # paragraphs: characters of paragraph text so far
    article_found = False

    def text(raw: str) -> None:
        nonlocal paragraphs
        if not raw:
            return
        around = stack[-1][1] if stack else None
        if (around is None or around.tag in PARAGRAPHS) and not is_open["a"]:
            paragraphs += len(raw.strip())
        out.append((_Node(around, blocks, raw), open_suspects[-1][1] if open_suspects else None))

    def close(depth: int) -> None:
        nonlocal blocks, open_asides
        closed = [t for t, _ in stack[depth:]]
        blocks += any(t not in INLINE for t in closed)
        is_open.subtract(closed)
        del stack[depth:]
        while open_suspects and open_suspects[-1][0] > depth:
            suspect = open_suspects.pop()[1]
            suspect.paragraphs = paragraphs - suspect.before
            open_asides -= suspect.tag in ASIDES

    def innermost(tags: frozenset[str], within: frozenset[str] = frozenset()) -> int | None:
        """Depth of the innermost open element of ``tags``, if no element of ``within`` lies between."""
        if any(is_open[t] for t in tags):
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in tags:
                    return i
                if stack[i][0] in within:
                    break
        return None

    for m in _TAG.finditer(page):
        text(page[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if m[2]:
            depth = innermost(frozenset([tag]))
            if depth is not None:
                close(depth)
        elif tag in VOID:
            blocks += tag not in INLINE
        else:
            depth = innermost(CLOSED_BY.get(tag, frozenset()), frozenset(["ul", "ol", "dl", "table"]))
            if depth is not None:
                close(depth)
            in_article = is_open["article"] or is_open["main"]
            around = stack[-1][1] if stack else None
            if tag not in INLINE:
                blocks += 1
                around = _Block(tag, blocks, around, paths)
            stack.append((tag, around))
            is_open[tag] += 1
            names = _names(m[4])
            if tag in ("article", "main"):
                if tag == "main" or not _is_comment_or_teaser(names):
                    for _, suspect in reversed(open_suspects):
                        if tag == "article" and suspect.tag in ASIDES or not suspect.holds.isdisjoint((tag, "main")):
                            break  # an article does not count beyond an aside; those further out are marked already
                        suspect.holds.add(tag)
                    article_found |= tag == "main" or not open_asides
            elif tag not in ("html", "body") and _left_out(tag, names, bool(in_article)):
                suspects.append(_Suspect(tag, open_suspects[-1][1] if open_suspects else None, paragraphs))
                open_suspects.append((len(stack), suspects[-1]))
                open_asides += tag in ASIDES
    text(page[at:])
    close(0)
    for s in suspects:  # outer ones come first
        # long comments beside an article are no article
        holds_most = not article_found and 2 * s.paragraphs > paragraphs
        s.hidden = s.outer is not None and s.outer.hidden or not (s.holds or holds_most)
    return [node._replace(text=html.unescape(node.text)) for node, s in out if s is None or not s.hidden]


def _content_paths(nodes: list[tuple[int, str]]) -> set[int]:
    length: dict[int, float] = {}
    marks: dict[int, float] = {}
    count: dict[int, int] = {}
    for path, text in nodes:
        n = len(text.split())
        if n:
            length[path] = length.get(path, 0) + len(text.strip())
            marks[path] = marks.get(path, 0) + len(_MARKS.findall(text))
            count[path] = count.get(path, 0) + 1
    if not count:
        return set()
    paths = list(count)
    per_node = np.array([[length[p] / count[p], 1 + marks[p] / count[p]] for p in paths])
    padded = np.pad(per_node, ((1, 1), (0, 0)), mode="edge")
    smooth = 0.1 * padded[:-2] + 0.8 * padded[1:-1] + 0.1 * padded[2:]
    score = smooth[:, 0] * smooth[:, 1]
    least = LEAST_SHARE * score.mean()
    return {p for p, s in zip(paths, score) if s >= least}


def main_text(page: str | None) -> str:
    """The article's blocks in page order, joined by one space, white space reduced to one space."""
    nodes = _nodes(page or "")
    paths = _content_paths([(node.path, node.text) for node in nodes])
    content = [node for node in nodes if node.path in paths]
    beside = {node.outer for node in content}
    holders = {node.outer.path if node.outer else 0 for node in content}
    below: dict[_Block | None, bool] = {None: None in beside}  # whether a block lies in one beside content, or is one

    def accompanies(node: _Node) -> bool:
        """Whether the node lies in a heading, list, quotation or table below an element that holds content."""
        companion = node.around and node.around.companion
        if not companion:
            return False
        block, passed = companion.outer, []
        while block not in below:
            passed.append(block)
            if block in beside:
                break
            block = block.outer
        found = block in beside or below[block]
        below.update(dict.fromkeys(passed, found))
        # an article may be cut into several elements of one path
        return found or node.around.holder in holders

    out: list[str] = []
    last = None
    for node in nodes:
        if node.path in paths or accompanies(node):
            if node.block != last:
                out.append(" ")
            out.append(node.text)
            last = node.block
    return " ".join("".join(out).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page: its article without the page around it."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def article(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return pages.select("page_id", "url", article(F.col("html")).alias("text"))
