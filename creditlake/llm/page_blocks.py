"""Splitting web pages into blocks of text, and composing labelled pages to learn from."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np

#: Elements within a line of text; any other tag ends a block.
INLINE = frozenset("a abbr b bdi bdo cite code del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that never hold others.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text isn't read on the page.
UNREAD = frozenset("script style title template noscript select option button textarea svg iframe object".split())

#: Elements that a new one ends, as their end tags may be left out.
ENDED_BY = {
    "li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "tbody": {"thead", "tbody", "tr", "td", "th"},
}


@dataclass
class Block:
    """A leaf of the page: the names, classes and ids on the way to it, and its text."""

    path: list[str]
    text: str
    linked: int = 0
    main: bool = False


@dataclass
class _Open:
    tag: str
    names: list[str] = field(default_factory=list)


class BlockParser(HTMLParser):
    """Collects the blocks of one page; tags that are left open or closed twice do no harm."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[_Open] = []
        self.pieces: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block([n for element in self.open for n in element.names], text, self.linked))
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        self.end_left_open(tag)
        if tag not in VOID:
            given = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            words = re.findall("[a-z]+", re.sub("([A-Z])", r" \1", given).lower()) if given else []
            self.open.append(_Open(tag, [tag, *("." + w for w in words)]))

    def end_left_open(self, tag: str) -> None:
        """End what can't hold ``tag``, so that items without end tags aren't nested in each other."""
        ended = ENDED_BY.get(tag, ())
        end = len(self.open)
        for depth in range(len(self.open) - 1, -1, -1) if ended else ():
            if self.open[depth].tag in ended:
                end = depth
            elif self.open[depth].tag not in INLINE and self.open[depth].tag != "p":
                break
        del self.open[end:]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                break

    def handle_data(self, data: str) -> None:
        if not any(element.tag in UNREAD for element in self.open):
            self.pieces.append(data)
            if any(element.tag == "a" for element in self.open):
                self.linked += len(data)


def blocks_of(html: str | None) -> list[Block]:
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


#: Where main text lies: element and class words, one choice for each page.
MAIN = (
    "article", "main", "article .post", "main article", "div .content", "div .article .body", "div .entry .content",
    "div .post .content", "div .story", "section .text", "div .main", "div .page .content", "td .content", "div .article",
)
#: Everything else on a page: where it lies, and words that are typical of it.
REST = {
    "nav": "Home News About Contact", "header": "Menu Login Search", "footer": "Copyright Privacy Terms Imprint ©",
    "aside": "Related Popular More", "div .menu": "Home Products", "div .nav .bar": "Home Blog", "div .sidebar": "Archive Tags Categories",
    "div .ad": "Advertisement", "div .ads .banner": "Sponsored Buy now", "div .advert": "Offer", "div .promo": "Save today",
    "div .sponsored": "Sponsored", "div .cookie .notice": "We use cookies Accept", "div .consent .banner": "Accept all",
    "div .notice": "Notice", "div .alert": "Notice", "form": "Email Subscribe Name", "div .newsletter": "Sign up newsletter",
    "div .subscribe": "Subscribe", "div .comments": "Reply Comments says", "section .comments": "Comments", "ol .comment .list": "Reply",
    "div .comment": "says Reply", "div .related": "Read more", "div .breadcrumb": "Home »", "div .share": "Share Tweet",
    "div .social": "Follow us", "ul .pagination": "Next Previous", "div .footer": "©", "div .header": "Menu", "div .widget": "Recent posts",
    "div .popup": "Close", "div .modal": "Close", "div .search": "Search",
}
BEFORE = ("nav", "header", "div .menu", "div .nav .bar", "div .ad", "div .ads .banner", "div .breadcrumb", "div .cookie .notice", "div .header", "div .search", "div .notice", "div .alert")


def composed_page(words: list[str], rng: np.random.Generator) -> list[Block]:
    """The labelled blocks of an invented page, filled with ``words``.

    Words are dealt alike to main text and the rest, so only places, lengths, links and
    the few typical words tell them apart.
    """

    def said(most: int, typical: str = "") -> str:
        text = [words[i] for i in rng.integers(0, len(words), rng.integers(1, most + 1))]
        own = typical.split()
        return " ".join(text + own[: rng.integers(0, len(own) + 1)] if own and rng.random() < 0.5 else text)

    def rest(kind: str, around: list[str]) -> list[Block]:
        inner = [["ul", "li", "a"], ["a"], ["p"], [], ["div"], ["h3"]][rng.integers(0, 6)]
        count = rng.integers(2, 9) if "li" in inner else rng.integers(1, 4)
        texts = [said(4 if "a" in inner else 40, REST[kind]) for _ in range(count)]
        return [Block([*around, *kind.split(), *inner], t, len(t) if "a" in inner else 0) for t in texts]

    kinds, root = list(REST), ["html", "body"] + (["div", ".wrapper"] if rng.random() < 0.3 else [])
    page = [b for _ in range(rng.integers(0, 4)) for b in rest(BEFORE[rng.integers(0, len(BEFORE))], root)]
    main = [*root, *MAIN[rng.integers(0, len(MAIN))].split()]
    for n in range(rng.integers(1, 12)):
        inner = ["h1"] if n == 0 and rng.random() < 0.7 else [["p"], ["p"], ["p", "b"], [], ["h2"], ["ul", "li"], ["blockquote"], ["p", "b", "p"], ["pre"], ["table", "tr", "td"]][rng.integers(0, 10)]
        text = said(12 if inner in (["h1"], ["h2"]) else 90)
        page.append(Block([*main, *inner], text, len(text) // 4 if rng.random() < 0.1 else 0, main=True))
        if rng.random() < 0.08:
            page += rest(kinds[rng.integers(0, len(kinds))], main)
    return page + [b for _ in range(rng.integers(0, 5)) for b in rest(kinds[rng.integers(0, len(kinds))], root)]
