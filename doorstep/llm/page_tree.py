"""Parse HTML into an element tree with text statistics and boilerplate flags."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = HEADINGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = {"html", "head", "body"}
_IGNORED_TAGS = set(
    "audio button canvas iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
# Open elements that each start tag implicitly closes, just as any block closes a paragraph.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

# Tags, and words in a class, id or role, that typically indicate boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice popup promo related replies share sidebar social sponsor "
    "sponsored subscribe".split()
)
# Headings that typically start a boilerplate container.
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ |reader(s['’]?)? )?comments?( \(\d+\))?|\d+ (replies|responses)"
    r"|leave a (comment|reply)|related (articles|posts|stories)|advertisement|sponsored",
    re.IGNORECASE,
)
_ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python raises on integers with thousands of digits, and no valid code point is that long.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with counts over its subtree; ``inline_chars`` excludes nested blocks."""

    tag: str
    parent: "Element | None" = None
    names: str = ""
    unread: bool = False
    furniture: bool = False
    in_link: bool = False
    in_article: bool = False
    has_blocks: bool = False
    has_title: bool = False
    chars: int = 0
    inline_chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0


@dataclass(frozen=True)
class Page:
    """Elements in document order, body first, and text fragments with None at block boundaries."""

    elements: list[Element]
    pieces: list[tuple[Element, str] | None]

    @classmethod
    def parse(cls, html: str) -> "Page":
        """Parse HTML, even if malformed. Parsing is iterative, so nesting depth is unlimited."""
        builder = _TreeBuilder()
        # The parser raises on an unknown <![section]>, which a browser skips like a comment.
        sanitized = _OVERSIZED_CHAR_REFERENCE.sub(
            "\N{REPLACEMENT CHARACTER}", html
        ).replace("<![", "<! [")
        # The trailing space flushes buffered text. close() would also emit a truncated tag as text.
        builder.feed(f"{sanitized} ")
        for element in reversed(builder.elements[1:]):
            if not element.unread:
                parent = element.parent
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.tags += element.tags + 1
                parent.links += element.links + (element.tag == "a" and element.in_link)
                if element.has_blocks or element.tag in BLOCK_TAGS:
                    parent.has_blocks = True
                else:
                    parent.inline_chars += element.chars
                parent.has_title |= element.has_title
        return cls(builder.elements, builder.pieces)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body")]
        self.pieces: list[tuple[Element, str] | None] = []
        self.current = self.elements[0]
        self.open_tags: Counter[str] = Counter()
        self.open_blocks = ["body"]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            while (
                block := self.open_blocks[-1]
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block)
            self.open_blocks.append(tag)
        elif tag in _IMPLIED_END_TAGS:
            self.handle_endtag(tag)
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self.pieces.append(None)
        if tag in _VOID_TAGS:
            self.current.tags += 1
        elif tag not in _IMPLIED_TAGS:
            self.current = _create_child_element(self.current, tag, dict(attrs))
            self.elements.append(self.current)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        open_count = self.open_tags[tag]
        while open_count and self.open_tags[tag] == open_count:
            self.open_tags[self.current.tag] -= 1
            if self.current.tag in BLOCK_TAGS:
                self.open_blocks.pop()
                self.pieces.append(None)
            self.current = self.current.parent

    def handle_data(self, data: str) -> None:
        if not self.current.unread:
            self.pieces.append((self.current, data))
            self.current.chars += (chars := len(data.strip()))
            self.current.inline_chars += chars
            self.current.link_chars += chars * self.current.in_link
            if self.current.tag in HEADINGS and _BOILERPLATE_HEADING.fullmatch(
                data.strip()
            ):
                container = self.current.parent
                container.furniture |= (
                    self.elements[-2] is container and not container.chars
                )


def _create_child_element(
    parent: Element, tag: str, attributes: dict[str, str | None]
) -> Element:
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
    # An article header holds the title, whereas a page header is boilerplate.
    is_page_header = "header" in (tag, *words) and not parent.in_article
    return Element(
        tag,
        parent,
        names,
        unread=parent.unread or is_hidden or tag in _IGNORED_TAGS,
        furniture=is_page_header
        or tag in _BOILERPLATE_TAGS
        or bool(words & _BOILERPLATE_WORDS),
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        in_article=parent.in_article or bool({tag, *words} & _ARTICLE_WORDS),
        has_title=tag in ("h1", "main"),
    )
