"""Parse HTML pages into text blocks annotated with markup metadata."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Zone labels, inferred from a block's enclosing markup.
UNMARKED, CONTENT, BOILERPLATE, FORM = 0, 1, 2, 3

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML element categories: void, not rendered as text, and block-level.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Open elements implicitly closed by each start tag. Any block-level tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles, and class or id keywords that indicate boilerplate or content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies dialog footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
# Class names such as "has-sidebar" or "tag-social" describe a page, not the element.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """A text block. ``ancestry`` identifies its element and two nearest block-level ancestors."""

    text: str
    tag: str
    zone: int
    link_share: float
    ancestry: tuple[int, int, int]


class _Element(NamedTuple):
    """An open element, storing its inherited state to avoid walking up the tree.

    ``unshown`` is set within non-rendered tags. ``hidden`` is set if text is excluded for any reason.
    """

    tag: str
    block_tag: str
    ancestry: tuple[int, int, int]
    zone: int
    number: int = 0
    hidden: bool = False
    unshown: bool = False
    in_link: bool = False

    @property
    def is_block(self) -> bool:
        return self.number == self.ancestry[0]


def read_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed.

    A class such as "content-sidebar-wrap" can make a whole page look like boilerplate. If no content
    is found, the page is parsed again, ignoring the class, id and itemprop attributes of the elements
    enclosing its first article title.
    """
    parser = _BlockParser().read(html)
    if parser.around_title and all(block.zone != CONTENT for block in parser.blocks):
        parser = _BlockParser(wrappers=parser.around_title).read(html)
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self, wrappers: frozenset[int] = frozenset()):
        super().__init__()
        self.blocks: list[Block] = []
        self.around_title: frozenset[int] = frozenset()
        self._wrappers = wrappers
        self._open = [_Element("", "", (0, 0, 0), UNMARKED)]
        self._open_tags: Counter[str] = Counter()
        self._elements = 0
        self._parts: list[str] = []
        self._link_characters = 0

    def read(self, html: str) -> _BlockParser:
        # Browsers treat marked sections as comments, but some HTMLParser versions reject them.
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! ["))
        self.close()
        return self

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        starts_block = self._starts_block(tag)
        if starts_block:
            self._end_block()
            while (open_tag := self._open[-1].block_tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(open_tag)
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            return
        parent, attributes = self._open[-1], dict(attrs)
        self._elements += 1
        zone = _classify_zone(tag, self._believed(tag, attributes), parent.zone)
        non_rendered = parent.unshown or tag in _NON_RENDERED_TAGS
        hidden = parent.hidden or non_rendered or _is_hidden(attributes)
        if starts_block:
            block_tag = tag
            ancestry = (self._elements, *parent.ancestry[:2])
        else:
            block_tag = parent.block_tag
            ancestry = parent.ancestry
            # Drop inline boilerplate, such as an ad, without splitting the surrounding sentence.
            hidden |= zone == BOILERPLATE and parent.zone != BOILERPLATE
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element = _Element(
            tag,
            block_tag,
            ancestry,
            zone,
            self._elements,
            hidden,
            non_rendered,
            in_link,
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if (
            tag == "h1"
            and self._open_tags["article"]
            and not (hidden or self.around_title)
        ):
            self.around_title = frozenset(element.number for element in self._open)

    def handle_endtag(self, tag: str) -> None:
        # Browsers insert the missing start tag for an unmatched </br> or </p>.
        if tag in ("br", "p") and not self._open_tags[tag]:
            self.handle_starttag(tag, [])
        closed = not self._open_tags[tag]
        while not closed:
            if self._open[-1].is_block:
                self._end_block()
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            closed = element.tag == tag

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.hidden:
            self._parts.append(data)
            if element.in_link:
                self._link_characters += len(data.strip())

    def close(self) -> None:
        """Finish parsing, discarding any unterminated tag or comment as browsers do.

        The base implementation retries at every ``<``, which takes quadratic time.
        """
        self.feed("<br>")
        self._end_block()

    def _starts_block(self, tag: str) -> bool:
        """Return whether ``tag`` starts a new block in the current context.

        Excluded content must not close its enclosing paragraph, which would also make it visible.
        Only a ``div`` may nest in a hidden span, so an unclosed span cannot hide later paragraphs.
        """
        parent = self._open[-1]
        in_hidden_span = parent.hidden and not parent.is_block
        return tag in _BLOCK_TAGS and not (
            parent.unshown or (in_hidden_span and tag == "div")
        )

    def _believed(
        self, tag: str, attributes: dict[str, str | None]
    ) -> dict[str, str | None]:
        """Return the attributes that are reliable for zone classification.

        In code blocks, "comment" is a syntax highlighting class. Heading ids such as "related-work"
        are slugs of the heading text, so they are used only if all their words indicate boilerplate.
        """
        in_code_block = self._open_tags["pre"] or self._open_tags["code"]
        if self._elements in self._wrappers or (
            in_code_block and tag not in _BLOCK_TAGS
        ):
            return {"role": attributes.get("role")}
        in_heading = (
            tag if tag in _BLOCK_TAGS else self._open[-1].block_tag
        ) in HEADINGS
        if (
            in_heading
            and _extract_name_words({"id": attributes.get("id")}) - _BOILERPLATE_WORDS
        ):
            return {**attributes, "id": None}
        return attributes

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            element = next(
                element for element in reversed(self._open) if not element.hidden
            )
            link_density = min(self._link_characters / len(text), 1.0)
            block = Block(
                text, element.block_tag, element.zone, link_density, element.ancestry
            )
            self.blocks.append(block)
        self._parts, self._link_characters = [], 0


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: int
) -> int:
    """Determine an element's zone from its tag, attributes and parent zone.

    All descendants of boilerplate inherit that zone (e.g. an article in a comment), except the main
    element. An article overrides the form zone, since some sites wrap the whole page in a form.
    """
    if tag == "main" or attributes.get("role") == "main":
        return CONTENT
    if parent_zone == BOILERPLATE or tag in ("html", "body"):
        return parent_zone
    words = _extract_name_words(attributes) if attributes else set()
    # An article's header contains its title, so it is not boilerplate.
    is_page_header = (tag == "header" or "header" in words) and parent_zone != CONTENT
    if is_page_header or tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return BOILERPLATE
    if tag == "form":
        return FORM
    return (
        CONTENT
        if tag == "article" or (parent_zone != FORM and words & _CONTENT_WORDS)
        else parent_zone
    )


def _extract_name_words(attributes: dict[str, str | None]) -> set[str]:
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    return {
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names))
    }


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDING_STYLE.search(style))
