"""Extracting the main text of web pages with a tree-structured graphical model.

A page is a tree of block elements whose leaves are runs of text. Every node belongs to
one of three parts: ``page`` (a container), ``text`` (the main text) or ``other``. Its
parent's part constrains its own, and its tag, class names and share of linked text say
where a part begins or goes on. Sum-product message passing, once up and once down the tree,
gives each node's exact marginal probabilities; text is kept unless ``other`` is its most
likely part. The potentials are counted on labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from formcast.llm.labelled_pages import LABELLED_PAGES

# A container may hold every part, the main text may hold others, and others nothing else.
PARTS = ("page", "text", "other")
NESTS = np.triu(np.ones((len(PARTS), len(PARTS)), dtype=bool))
SMOOTHING = 0.02
# Probabilities below this are taken for it, so that long pages do not underflow.
FLOOR = 1e-200

# Elements that never hold readable text, and those that flow within a line.
HIDDEN = "script|style|title|noscript|template|textarea|iframe|object|svg|select|canvas|audio|video"
CODE = frozenset(("script", "style"))
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta q s samp small span"
    " strike strong sub sup time tt u var wbr"
    " math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle"
    " msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
# Elements of single texts: parts of their class names say nothing about the page's layout.
SINGLE = frozenset("p li dt dd td th tr h1 h2 h3 h4 h5 h6 pre figcaption".split())
VOID = frozenset("area base col embed hr param source track".split())
# An element of each kind ends an open one of the same kind.
SIBLINGS = {tag: frozenset(kind) for kind in (["li"], ["dt", "dd"], ["tr"], ["td", "th"]) for tag in kind}

# Where a hidden element without its closing tag ends.
BLOCK = (
    "body|address|article|aside|blockquote|center|dd|details|div|dl|dt|fieldset|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section"
    "|table|tbody|td|th|tr|ul"
)

_QUOTED = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+"
_HIDDEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)({HIDDEN})(?=[\s/>])(?:{_QUOTED}>|[^>]*(?:>|\Z))", re.IGNORECASE | re.DOTALL)
_CODE_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*(?:>|\Z)", re.IGNORECASE) for tag in CODE}
_BLOCK = re.compile(rf"</?(?:{BLOCK})(?=[\s/>])", re.IGNORECASE)
_MARKUP = re.compile(rf"<(/?)([a-z][^\s/>]*)({_QUOTED})>|<[!?/a-z][^>]*(?:>|\Z)", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|data-part)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_WORD = re.compile(r"[a-z]+")


@dataclass
class Node:
    """A block element or (``tag`` ``#text``) a run of text, with its parent's position in the page."""

    tag: str
    parent: int
    clues: list[str]
    part: str | None = None
    text: list[str] = field(default_factory=list)
    linked: int = 0


def _is_empty_element(tag: str) -> bool:
    """Whether a tag closes itself; a slash that ends an unquoted value does not."""
    last = tag.split()[-1]
    return last.endswith("/>") and ("=" not in last or last[-3] in "\"'")


def _without_hidden(html: str) -> str:
    """``html`` with an empty comment for each comment and hidden element.

    Code without its closing tag goes on to the end of the page, other hidden elements
    without theirs to the next block.
    """
    cuts: list[list[int]] = []
    unclosed: list[tuple[str, int]] = []
    end = 0
    while markup := _HIDDEN.search(html, end):
        end = markup.end()
        closing, tag = markup.group(1), (markup.group(2) or "").lower()
        if closing:
            depth = next((i for i in range(len(unclosed) - 1, -1, -1) if unclosed[i][0] == tag), None)
            if depth is not None:
                cuts[unclosed[depth][1]][1] = end
                del unclosed[depth:]
                continue
        elif tag and not _is_empty_element(markup.group()):
            if tag in CODE:
                code_end = _CODE_END[tag].search(html, end)
                end = code_end.end() if code_end else len(html)
            else:
                unclosed.append((tag, len(cuts)))
        cuts.append([markup.start(), end])
    # From the last one on, so that no part of the page is searched twice.
    limit = stop = len(html)
    for _, i in reversed(unclosed):
        block = _BLOCK.search(html, cuts[i][1], limit)
        stop = block.start() if block else stop
        limit, cuts[i][1] = cuts[i][0], stop
    shown, end = [], 0
    for start, stop in cuts:
        if start >= end:
            shown.append(html[end:start])
        end = max(end, stop)
    return "<!---->".join([*shown, html[end:]])


def parse_page(html: str | None) -> list[Node]:
    """The page's nodes in page order, each after its parent. Broken and cut markup is tolerated."""
    nodes = [Node("#root", -1, [], "page")]
    open_nodes = [0]
    open_tags: Counter[str] = Counter()
    run: Node | None = None
    in_link = False

    def add_text(raw: str) -> None:
        nonlocal run
        if run is None:
            if not raw.strip():
                return
            run = Node("#text", open_nodes[-1], [])
            nodes.append(run)
        run.text.append(unescape(raw))
        run.linked += len(raw) * in_link

    def close(tags: frozenset[str], limits: frozenset[str] = frozenset()) -> None:
        if not any(open_tags[tag] for tag in tags):
            return
        for depth in range(len(open_nodes) - 1, 0, -1):
            tag = nodes[open_nodes[depth]].tag
            if tag in tags:
                open_tags.subtract(nodes[i].tag for i in open_nodes[depth:])
                del open_nodes[depth:]
                return
            if tag in limits:
                return

    html = _without_hidden(html or "")
    end = 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > end:
            add_text(html[end : markup.start()])
        end = markup.end()
        closing, tag, attributes = markup.group(1), (markup.group(2) or "").lower(), markup.group(3)
        # The head holds hidden elements only, and its tags may be left out.
        if not tag or tag == "head":
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                add_text(" ")
            continue
        run, in_link = None, False
        if closing:
            close(frozenset((tag,)))
            continue
        # A paragraph cannot hold blocks, so the next block ends it.
        close(frozenset(("p",)), frozenset(("div", "section", "article", "td", "li", "blockquote")))
        if tag in SIBLINGS:
            close(SIBLINGS[tag], frozenset(("ul", "ol", "dl", "table")))
        values = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
        part = values.pop("data-part", None)
        names = {word for value in values.values() for word in (value.split() if tag in SINGLE else _NAME_WORD.findall(value))}
        # A tag without names is a clue of its own.
        if tag not in VOID:
            nodes.append(Node(tag, open_nodes[-1], [f"<{tag}{'' if names else '/'}>", *sorted(names)], part))
            open_nodes.append(len(nodes) - 1)
            open_tags[tag] += 1
    if end < len(html):
        add_text(html[end:])
    for node in nodes:
        if node.tag == "#text":
            share = node.linked / max(1, sum(map(len, node.text)))
            node.clues = ["linked" if share > 0.5 else "unlinked"]
    return nodes


@dataclass
class PageModel:
    """Log potentials of a parent's part (row) and its child's (column), alone and for each clue of the child."""

    edges: np.ndarray
    clues: dict[str, np.ndarray]
    combined: dict[tuple[str, ...], np.ndarray] = field(default_factory=dict)

    def potential(self, clues: list[str]) -> np.ndarray:
        """The potential of an edge to a child with these clues; clues never seen in training say nothing."""
        known = tuple(c for c in clues if c in self.clues)
        if known not in self.combined:
            total = self.edges + sum(self.clues[c] for c in known)
            self.combined[known] = np.where(NESTS, np.exp(total - total[NESTS].max()), 0)
        return self.combined[known]


def _begin_or_go_on(counts: np.ndarray) -> np.ndarray:
    """Pool the edges on which a part begins, whatever part is around it; those on which it goes on stay."""
    begins = counts.sum(axis=0) - counts.diagonal()
    return np.where(np.eye(len(PARTS), dtype=bool), counts, begins) + SMOOTHING


def learn_pages(pages: list[str]) -> PageModel:
    """Count potentials on pages whose elements carry ``data-part`` labels."""
    edges = np.full((len(PARTS), len(PARTS)), SMOOTHING)
    clues: dict[str, np.ndarray] = defaultdict(lambda: np.full_like(edges, SMOOTHING))
    for page in pages:
        nodes = parse_page(page)
        for node in nodes[1:]:
            above = nodes[node.parent].part
            node.part = node.part or above
            edge = PARTS.index(above), PARTS.index(node.part)
            edges[edge] += 1
            for clue in node.clues:
                clues[clue][edge] += 1
    given_edge = {clue: np.log(_begin_or_go_on(counts) / _begin_or_go_on(edges)) for clue, counts in clues.items()}
    return PageModel(np.log(edges / edges.sum(axis=1, keepdims=True)), given_edge)


def marginals(nodes: list[Node], model: PageModel) -> np.ndarray:
    """The probability of each part for each node, by one upward and one downward pass."""
    potentials = [model.potential(n.clues) for n in nodes]
    belief = np.ones((len(nodes), len(PARTS)))
    belief[0] = np.array(PARTS) == "page"
    upward = np.ones_like(belief)
    for i in range(len(nodes) - 1, 0, -1):
        message = potentials[i] @ belief[i]
        upward[i] = np.maximum(message / message.max(), FLOOR)
        above = belief[nodes[i].parent]
        above *= upward[i]
        np.maximum(above / above.max(), FLOOR, out=above)
    for i in range(1, len(nodes)):
        # What the parent believes without this child's own message.
        belief[i] *= (belief[nodes[i].parent] / upward[i]) @ potentials[i]
        belief[i] /= belief[i].sum()
    return belief


def main_text(html: str | None, model: PageModel) -> str:
    """The blocks of main text in page order, joined by blank lines; empty if there are none."""
    nodes = parse_page(html)
    likely = marginals(nodes, model).argmax(axis=1)
    blocks = (" ".join("".join(n.text).split()) for n, part in zip(nodes, likely) if n.tag == "#text" and PARTS[part] != "other")
    return "\n\n".join(filter(None, blocks))


@cache
def default_model() -> PageModel:
    return learn_pages(LABELLED_PAGES)


@F.pandas_udf(StringType())
def _main_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    model = default_model()
    for pages in batches:
        yield pd.Series([main_text(page, model) for page in pages], dtype=object)


def extract_text(html: Column) -> Column:
    """The main text of the page in ``html``; empty for null, empty and textless pages."""
    return _main_texts(html)
