"""Parse an HTML page into visible text blocks, each with its position in the element tree.

Unclosed markup is closed at the end of the page, so parsing takes linear time and accepts any input.
"""

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple, Self

# HTML tags grouped by layout, and the open elements that each start tag implicitly closes, innermost first.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = frozenset(["blockquote", "p", "pre"])
TEXT_LEVEL_TAGS = PARAGRAPH_TAGS | HEADING_TAGS | {"dd", "dt", "figcaption", "li"}
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
_IMPLIED_END_TAGS["tr"] = ["td", "th", "tr"]
# Class and id tokens that commonly identify an advertisement.
ADVERT_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsor sponsored".split()
)

_MARKUP = re.compile(
    r"""<(?: !-- (?: -?> | .*? (?: --!?> | \Z) )
           | (?P<raw>iframe|noscript|script|style|textarea|title) (?=[\s>]) [^>]*+
             (?: (?<=/)> | .*? (?: </(?P=raw) (?=[\s/>]) [^>]*+ >? | \Z) )
           | (?P<slash>/)? (?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?: [^>=]++ | =\s*+ (?:"[^"]*+"?|'[^']*+'?)?+ )*+) >?
           | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier and taxonomy classes describe an element's contents or topic rather than its role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_A-Z]\S*+"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Python rejects integer strings with thousands of digits, and eight digits already exceed the maximum code point.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element.

    `names` holds its class, id and role tokens. `box` is the nearest block-level element, which may be itself.
    """

    tag: str
    parent: Self | None = None
    names: frozenset[str] = frozenset()
    is_link: bool = False
    is_unseen: bool = False
    depth: int = 0
    box: Self | None = None


class Block(NamedTuple):
    """A visible text block. `distance` is the tree distance, in block-level elements, from the previous block's box."""

    text: str
    box: Element
    link_share: float
    distance: int

    @property
    def ends_sentence(self) -> bool:
        return self.text[-1] in ".!?…。"


class _BlockParser:
    def __init__(self):
        self.top = Element("")
        self.top.box = self.top
        self.boxes = [self.top]
        self.blocks = []
        self.open = defaultdict(list)
        self.parts = []
        self.link_parts = []
        self.last_depth = 0
        self.fork_depth = 0

    def add_text(self, text: str) -> None:
        if text and not self.top.is_unseen:
            self.parts.append(
                html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if self.top.is_link:
                self.link_parts.append(self.parts[-1])

    def end_block(self) -> None:
        if words := "".join(self.parts).split():
            text = " ".join(words)
            n_link_chars = sum(map(len, "".join(self.link_parts).split()))
            distance = self.last_depth + self.top.depth - 2 * self.fork_depth
            self.blocks.append(
                Block(
                    text,
                    self.top.box,
                    n_link_chars / (len(text) - len(words) + 1),
                    distance,
                )
            )
            self.last_depth = self.fork_depth = self.top.depth
        self.parts, self.link_parts = [], []

    def _close(self, element: Element) -> None:
        if self.top.box is not element.parent.box and not element.is_unseen:
            self.end_block()
        while self.top is not element.parent:
            self.top = self.open[self.top.tag].pop().parent
        self.fork_depth = min(self.fork_depth, self.top.depth)

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self.top.box.tag == implied_end_tag:
                    self._close(self.top.box)
        element = Element(
            tag,
            self.top,
            frozenset(),
            self.top.is_link,
            self.top.is_unseen or tag in _IGNORED_TAGS,
        )
        # Ignore attributes on body and html: a page may hide its whole body until its scripts have run.
        if raw_attrs and tag not in ("body", "html"):
            attrs = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(raw_attrs)
            }
            labels = " ".join(
                [attrs.get(name, "") for name in ("class", "id", "itemprop", "role")]
            )
            element.names = frozenset(
                map(str.lower, _NAME_PART.findall(_DESCRIPTIVE_CLASS.sub("", labels)))
            )
            element.is_link |= tag == "a" and "href" in attrs
            element.is_unseen |= "hidden" in attrs or bool(
                _HIDING_STYLE.search(attrs.get("style", ""))
            )
        # A custom element's tag describes its role. Treat it as block-level unless it is inside running text.
        is_block_level = tag in _BLOCK_TAGS or (
            "-" in tag and self.top.box.tag not in TEXT_LEVEL_TAGS
        )
        if "-" in tag:
            element.names |= frozenset(tag.split("-"))
        element.is_unseen |= not is_block_level and not element.names.isdisjoint(
            ADVERT_NAMES
        )
        if (is_block_level or tag in ("br", "hr")) and not element.is_unseen:
            self.end_block()
        if is_block_level:
            element.depth, element.box = self.top.depth + 1, element
            self.boxes.append(element)
        elif tag in _VOID_TAGS or (raw_attrs.endswith("/") and tag != "a"):
            return
        else:
            element.depth, element.box = self.top.depth, self.top.box
        self.top = element
        self.open[tag].append(element)

    def end(self, tag: str) -> None:
        if self.open[tag]:
            element = self.open[tag][-1]
            # A misnested formatting tag that closes inside a later block does not end that block.
            if (
                element.box in (element, self.top.box)
                or element.is_link
                or element.is_unseen
            ):
                self._close(element)
        elif tag in ("br", "p"):
            self.end_block()


def parse_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Return the text blocks in document order and all block-level elements, parents before children.

    A block ends at a line break and at the start or end of any block-level element. Character references are decoded
    once, and whitespace (including Unicode whitespace) is trimmed and collapsed to single spaces. Comments, scripts,
    styles, controls, hidden elements and inline ads produce no text.
    """
    parser = _BlockParser()
    position = int(page.startswith("\ufeff"))
    for markup in _MARKUP.finditer(page):
        parser.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["slash"]:
            parser.end(markup["tag"].lower())
        elif markup["tag"]:
            parser.start(markup["tag"].lower(), markup["attributes"])
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks, parser.boxes
