"""Block structure of an HTML page and the features of its nodes."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

CONTAINERS = frozenset("html head body div section article main header footer nav aside form menu dialog figure fieldset "
                       "ul ol dl table thead tbody tfoot tr details center".split())
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre figcaption caption address summary legend hr".split())
UNREAD = frozenset("script style template noscript iframe object svg title select textarea button".split())
#: An opening tag ends these open elements, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SIDE_TAGS = frozenset("nav header footer aside form menu dialog".split())
MAIN_TAGS = frozenset("article main".split())
SIDE_NAMES = frozenset("ad ads advert advertisement banner sponsor sponsored promo nav navigation navbar menu breadcrumb "
                       "breadcrumbs header masthead footer sidebar side aside widget notice cookie cookies consent alert popup "
                       "modal newsletter subscribe signup login search share social related recommended comment comments "
                       "reply replies respond toolbar pagination hidden copyright".split())
MAIN_NAMES = frozenset("article content main post entry body story text".split())
#: Marks main text in labelled example pages.
LABEL = "data-main"


@dataclass
class Node:
    """A block element, or a run of text directly in a container."""

    tag: str
    parent: int
    depth: int
    names: frozenset[str] = frozenset()
    label: bool = False
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0

    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


class Tree(HTMLParser):
    """Nodes of a page, parents before children; a node's own text has no block inside."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("page", -1, 0)]
        self.at, self.unread, self.link, self.run = 0, "", False, -1
        self.feed(html)
        self.close()

    def _open(self, tag: str, names: frozenset[str] = frozenset(), label: bool = False) -> int:
        parent = self.nodes[self.at]
        self.nodes.append(Node(tag, self.at, parent.depth + 1, names, label or parent.label))
        return len(self.nodes) - 1

    def _leave(self, tags: set[str] | frozenset[str], within: frozenset[str] = frozenset()) -> None:
        """Close the nearest open element of these tags, unless one of ``within`` comes first."""
        at = self.at
        while at > 0 and self.nodes[at].tag not in tags:
            if self.nodes[at].tag in within:
                return
            at = self.nodes[at].parent
        if at > 0:
            self.at = self.nodes[at].parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unread:
            return
        if tag in UNREAD:
            self.unread = tag
        elif tag == "a":
            self.link = True
        elif tag == "br":
            self.handle_data(" ")
        elif tag in CONTAINERS or tag in LEAVES:
            self._leave({"p", *HEADINGS}, CONTAINERS)
            self._leave(ENDS.get(tag, frozenset()), frozenset({"ul", "ol", "dl", "table"}))
            known = dict(attrs)
            names = " ".join(known.get(a) or "" for a in ("class", "id", "role")).lower()
            hidden = {"hidden"} if "hidden" in known or "display:none" in (known.get("style") or "").replace(" ", "") else set()
            self.at, self.run = self._open(tag, frozenset(re.findall("[a-z]+", names)) | hidden, LABEL in known), -1
            if tag == "hr":
                self.at = self.nodes[self.at].parent

    def handle_endtag(self, tag: str) -> None:
        if self.unread:
            self.unread = "" if tag == self.unread else self.unread
        elif tag == "a":
            self.link = False
        elif tag in CONTAINERS or tag in LEAVES:
            self._leave({tag})
            self.run = -1

    def handle_data(self, data: str) -> None:
        if self.unread:
            return
        at = self.at
        # Text after a nested block, or directly in a container, is a node of its own.
        if self.nodes[at].tag in CONTAINERS or at == 0 or at != len(self.nodes) - 1:
            if self.run < 0:
                if data.isspace():
                    return
                self.run = self._open("text")
            at = self.run
        self.nodes[at].pieces.append(data)
        if self.link:
            self.nodes[at].link_chars += len(data.strip())


FEATURES = ("depth", "text", "link_share", "own_text", "text_per_node", "place", "alike", "paragraph_share", "tag",
            "side_names", "main_names", "side_above", "main_above", "heading", "stops", "page_share", "main_below", "children")


def features(nodes: list[Node]) -> list[list[float]]:
    """One row of ``FEATURES`` per node."""
    n = len(nodes)
    own = [len(x.text()) for x in nodes]
    stops = [sum(map("".join(x.pieces).count, ".!?")) for x in nodes]
    total, links, size, ends = own[:], [x.link_chars for x in nodes], [1] * n, stops[:]
    paragraph = [own[i] if x.tag in ("p", "pre", "blockquote") else 0 for i, x in enumerate(nodes)]
    below, children = [x.tag in MAIN_TAGS for x in nodes], [[] for _ in nodes]
    for i in range(n - 1, 0, -1):
        up = nodes[i].parent
        for sums in (total, links, size, ends, paragraph):
            sums[up] += sums[i]
        below[up] = below[up] or below[i]
        children[up].append(i)
    tags = [Counter(nodes[b].tag for b in c) for c in children]
    rows, side, main = [], [0] * n, [0] * n
    for i, x in enumerate(nodes):
        side_names, main_names = len(x.names & SIDE_NAMES), len(x.names & MAIN_NAMES)
        kind = -1 if x.tag in SIDE_TAGS else 2 if x.tag in MAIN_TAGS else 1 if x.tag in LEAVES else 0
        up = x.parent
        above = (side[up], main[up]) if i else (0, 0)
        side[i] = above[0] + (kind == -1 or side_names > 0)
        main[i] = above[1] + (kind == 2 or main_names > 0)
        brothers = children[up] if i else [0]
        rows.append([
            x.depth, math.log1p(total[i]), links[i] / max(1, total[i]), math.log1p(own[i]), math.log1p(total[i] / size[i]),
            (brothers[0] - i) / max(1, brothers[0] - brothers[-1]), tags[up][x.tag] if i else 1,
            paragraph[i] / max(1, total[i]), kind, side_names, main_names, *above, x.tag in HEADINGS,
            ends[i] / max(1, total[i]) * 100, total[i] / max(1, total[0]), below[i], len(children[i])])
    return rows
