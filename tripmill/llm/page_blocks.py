"""Split an HTML page into text blocks, each with its position in the element tree."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# Tag names from the HTML standard, grouped by how they are parsed and rendered.
VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
BLOCK_TAGS = set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open <p>.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in class, id or role attributes, used to classify the sections of a page.
BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
BOILERPLATE_NAMES = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog discussion disqus foot footer gdpr legal login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond responses search share sharing side sidebar signup social sponsor sponsored subscribe "
    "tags teaser toolbar topbar widget".split()
)
HEADER_NAMES = set("head header".split())
CONTENT_NAMES = set("article content entry main post story".split())
STATE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

CONTENT = "content"
BOILERPLATE = "boilerplate"
HEADER = "header"

_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A block element, with the role inferred from its markup and text totals for its subtree."""

    tag: str
    parent: "Element | None"
    depth: int
    names: str
    role: str | None
    blocks: int = 0
    plain_chars: int = 0
    holds_title: bool = False


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, with its link density (fraction of text in links)."""

    text: str
    link_share: float
    element: Element


def parse_html(html: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into its block elements and non-blank text blocks, both in document order.

    As in a browser, missing end tags are implied and unmatched ones are ignored.
    """
    parser = _BlockParser()
    # HTMLParser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    for element in reversed(parser.elements[1:]):
        element.parent.blocks += element.blocks
        element.parent.plain_chars += element.plain_chars
        element.parent.holds_title |= element.holds_title
    return parser.elements, parser.blocks


@lru_cache(maxsize=4096)
def _classify_role(tag: str, names: str) -> str | None:
    if tag in ("html", "body"):
        return None
    if tag in BOILERPLATE_TAGS:
        return BOILERPLATE
    filtered_names = " ".join(
        name for name in names.split() if not name.startswith(STATE_PREFIXES)
    )
    words = {tag, *map(str.lower, _NAME_WORD_PATTERN.findall(filtered_names))}
    if words & BOILERPLATE_NAMES and tag != "main":
        return BOILERPLATE
    if words & HEADER_NAMES:
        return HEADER
    return CONTENT if words & CONTENT_NAMES else None


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._element = Element("html", None, 0, "", None)
        self.elements = [self._element]
        self.blocks: list[Block] = []
        self._open: list[tuple[str, bool]] = []
        self._open_count = Counter()
        self._hiding = 0
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                self._element.tag == "p"
                or self._element.tag in IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self.handle_endtag(self._element.tag)
        elif tag == "a":
            self.handle_endtag(tag)
        if tag in VOID:
            return
        attributes = {name: value or "" for name, value in attrs}
        hidden = tag in NON_RENDERED_TAGS or "hidden" in attributes
        hidden = hidden or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        self._open.append((tag, hidden))
        self._open_count[tag] += 1
        self._hiding += hidden
        if tag in BLOCK_TAGS:
            names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            parent = self._element
            self._element = Element(
                tag, parent, parent.depth + 1, names.strip(), _classify_role(tag, names)
            )
            self._element.holds_title = tag in ("h1", "main")
            self.elements.append(self._element)

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        # An inline end tag never closes a block element that was opened inside it.
        while closed_tag != tag and self._open_count[tag]:
            if (
                tag not in BLOCK_TAGS
                and tag not in NON_RENDERED_TAGS
                and self._open[-1][0] in BLOCK_TAGS
            ):
                return
            closed_tag, hidden = self._open.pop()
            self._open_count[closed_tag] -= 1
            self._hiding -= hidden
            if closed_tag in BLOCK_TAGS:
                self.end_block()
                self._element = self._element.parent

    def handle_data(self, data):
        if not self._hiding:
            self._parts.append(data)
            if self._open_count["a"]:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        """Flush the text buffered since the last boundary into a block."""
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(Block(text, link_chars / len(text), self._element))
            self._element.blocks += 1
            self._element.plain_chars += len(text) - link_chars
        self._parts, self._link_chars = [], 0
