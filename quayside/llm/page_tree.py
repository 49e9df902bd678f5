"""A lenient HTML parser that extracts text blocks and their enclosing element tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tag names, grouped by their role in the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | set(
    "address caption dd dt figcaption legend li p pre summary".split()
)
_BLOCK_TAGS = PARAGRAPHS | set(
    "article aside blockquote center details dialog div dl fieldset figure footer form header "
    "hgroup hr main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes when they are the innermost block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Common boilerplate markers: tag names, and keywords in a class, id or role attribute.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus "
    "footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Class names that describe an element's layout or topic, such as has-sidebar or tag-cookies.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTMLParser fails on very long numeric character references and unknown sections like <![name]>.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MARKED_SECTION = "<!["


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element; ``is_furniture`` is true if its own markup identifies it as boilerplate."""

    tag: str
    parent: "Element | None"
    is_furniture: bool = False
    is_unseen: bool = False
    is_link: bool = False


@dataclass(slots=True)
class Block:
    """A run of text between block tags, with whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the block elements (parents before children) and text blocks in document order."""
    builder = _TreeBuilder()
    builder.feed(
        _LONG_CHAR_REFERENCE.sub(r"&#\1", html).replace(_MARKED_SECTION, "<! [")
    )
    builder.close()
    builder.end_block()
    return builder.elements, builder.blocks


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("body", None)
        self.elements, self.blocks = [root], []
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._pieces, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._in_unseen_inline():
            self.end_block()
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a" and self._open[-1].tag == "a":
            self.handle_endtag("a")
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            return

        enclosing = self._open[-1]
        attributes = dict(attrs)
        element = Element(tag, self._open_blocks[-1], _is_boilerplate(tag, attributes))
        element.is_link = enclosing.is_link or (tag == "a" and "href" in attributes)
        element.is_unseen = (
            enclosing.is_unseen or tag in _INVISIBLE_TAGS or _is_hidden(attributes)
        )
        if tag in _BLOCK_TAGS:
            self.elements.append(element)
            self._open_blocks.append(element)
        elif element.is_furniture and not (
            self._open_tags["pre"] or self._open_tags["code"]
        ):
            element.is_unseen |= tag != "a"
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            element = self._open.pop()
            closed_tag = element.tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                if not element.is_unseen:
                    self.end_block()
                self._open_blocks.pop()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._pieces.append(data)
            if element.is_link:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        """Flush the text buffered since the last block tag into a block."""
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(Block(self._open_blocks[-1], text, link_chars))
            self._pieces, self._link_chars = [], 0

    def _in_unseen_inline(self) -> bool:
        return self._open[-1].is_unseen and not self._open_blocks[-1].is_unseen


def _is_boilerplate(tag: str, attributes: dict[str, str | None]) -> bool:
    if tag in _BOILERPLATE_TAGS or not attributes:
        return tag in _BOILERPLATE_TAGS
    # Heading ids are generated from the heading text, so they do not indicate boilerplate.
    keys = ("role",) if tag in HEADINGS else ("class", "id", "role")
    names = _MODIFIER_CLASS.sub("", " ".join(attributes.get(key) or "" for key in keys))
    return any(part.lower() in _BOILERPLATE_WORDS for part in _NAME_PART.findall(names))


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDING_STYLE.search(attributes.get("style") or ""))
    )
