"""Web pages as sequences of text blocks, each with the path of tags around it."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var br wbr img".split())
UNSEEN = frozenset("script style noscript template title head svg iframe object canvas".split())
#: Tags whose start ends an open element of the same kind.
ALONE = frozenset("p li dt dd tr td th option".split())
NAMES = re.compile(r"[a-z]+")


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: int  # signs inside links


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Declarations in brackets; a malformed one is a comment."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if not self.parts:
            return
        text = " ".join("".join(self.parts).split())
        if text:
            path = tuple(word for tag, words in self.open if tag not in INLINE for word in words)
            self.blocks.append(Block(path, text, self.linked))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        if tag in ALONE:
            self.leave(tag, within=("ul", "ol", "table", "dl", "article", "section", "div", "body"))
        if tag == "body":
            self.open.clear()
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        self.open.append((tag, (tag, *(f".{w}" for w in NAMES.findall(named)))))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.leave(tag)

    def leave(self, tag: str, within: tuple[str, ...] = ()) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if self.open[at][0] in within:
                return

    def handle_data(self, data: str) -> None:
        if not any(tag in UNSEEN for tag, _ in self.open):
            self.parts.append(data)
            if any(tag == "a" for tag, _ in self.open):
                self.linked += len(data)


def blocks_of(html: str | None) -> list[Block]:
    """The page's text blocks in order; white space inside a block is one space. Null and empty pages have none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks
