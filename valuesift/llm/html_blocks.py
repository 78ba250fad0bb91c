"""Parse an HTML page into text blocks, each with the hash of its enclosing subtree."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile

import xxhash

BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not rendered as body text.
HIDDEN_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Tags, ARIA roles, and words in a class or id that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    search share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
# Words after a qualifier, as in "has-sidebar" or "tag-social", do not describe the element itself.
QUALIFIER_WORDS = frozenset("category has no tag topic with without".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{20,}")


def _extract_attribute_words(tag: str, attributes: dict) -> set[str]:
    """Extract the words that describe an element from its class, role and id attributes.

    A multi-word id on a heading is ignored because it is an anchor generated from the heading text.
    """
    classes, role, element_id = (
        attributes.get(name) or "" for name in ("class", "role", "id")
    )
    if tag in HEADING_TAGS and len(_ATTRIBUTE_WORD_PATTERN.findall(element_id)) > 1:
        element_id = ""
    words = set()
    for name in f"{classes} {role} {element_id}".split():
        parts = map(str.lower, _ATTRIBUTE_WORD_PATTERN.findall(name))
        words.update(takewhile(lambda word: word not in QUALIFIER_WORDS, parts))
    return words


class Element:
    """An HTML element with content flags derived from its attributes and ancestors."""

    def __init__(
        self, tag: str, attributes: dict, parent: "Element | None", first_block: int
    ):
        self.tag, self.parent = tag, parent
        self.block = self if parent is None or tag in BLOCK_TAGS else parent.block
        self.blocks = range(first_block, first_block)
        self.is_hidden = (
            tag in HIDDEN_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
            or bool(parent and parent.is_hidden)
        )
        self.in_link = (tag == "a" and "href" in attributes) or bool(
            parent and parent.in_link
        )
        self.in_code = tag in ("code", "pre") or bool(parent and parent.in_code)
        self.in_article = tag == "article" or bool(parent and parent.in_article)
        self.is_main = tag in ("article", "main") or attributes.get("role") == "main"
        self.in_main = self.is_main or bool(parent and parent.in_main)
        self.is_chrome = self._looks_like_chrome(attributes)
        self.is_hidden |= self.is_chrome and self.block is not self
        self.shown_block = (
            self if self.block is self and not self.is_hidden else parent.shown_block
        )
        if self.block is self:
            self.path = xxhash.xxh64_intdigest(
                tag.encode(), parent.block.path if parent else 0
            )
            self.content = xxhash.xxh64(seed=self.path)

    def _looks_like_chrome(self, attributes: dict) -> bool:
        """Return whether the element looks like boilerplate.

        A nested article is treated as a comment. An article's own header is kept because it holds
        the title. Attributes inside source code are ignored, as they are for syntax highlighting.
        """
        words = (
            _extract_attribute_words(self.tag, attributes)
            if attributes and not self.in_code
            else set()
        )
        boilerplate_markers = (words & BOILERPLATE_WORDS) | (
            BOILERPLATE_TAGS & {self.tag}
        )
        if self.in_main or words & ARTICLE_WORDS:
            boilerplate_markers.discard("header")
        is_comment = self.tag == "article" and self.parent.in_article
        return is_comment or (
            bool(boilerplate_markers) and self.tag not in ("html", "body")
        )

    @property
    def subtree(self) -> int:
        """A hash of this block element's tag path and all the text and blocks it contains."""
        return int.from_bytes(self.content.digest(), signed=True)


@dataclass(frozen=True)
class Block:
    """A run of text between block boundaries, with its innermost enclosing block element."""

    text: str
    owner: Element
    is_mostly_links: bool


class Page(HTMLParser):
    """A page parsed into ``blocks`` and block ``elements``. Tolerates missing and stray end tags."""

    def __init__(self, html: str):
        super().__init__()
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._open = self.root = Element("", {}, None, 0)
        self._open_by_tag = defaultdict(list, {self.root.tag: [self.root]})
        self._pieces, self._link_chars = [], 0
        # The appended comment terminates any tag or comment left incomplete by a truncated page.
        self.feed(
            _OVERSIZED_CHARREF_PATTERN.sub("&#0", html.removeprefix("\ufeff"))
            + "<!-- -->"
        )
        self._close(self.root)

    def _end_block(self) -> None:
        raw_text = "".join(self._pieces)
        owner = self._open.block
        if text := " ".join(raw_text.split()):
            self.blocks.append(Block(text, owner, 2 * self._link_chars > len(text)))
            owner.content.update(f"{text}\n".encode())
        self._pieces, self._link_chars = [], 0

    def _close(self, element: Element) -> None:
        """Close an element and all of its open descendants."""
        while self._open is not element.parent:
            current = self._open
            self._open_by_tag[current.tag].pop()
            if current.block is current:
                self._end_block()
                current.blocks = range(current.blocks.start, len(self.blocks))
                self.elements.append(current)
                if current.parent and current.blocks:
                    current.parent.block.content.update(current.content.digest())
            self._open = current.parent

    def handle_starttag(self, tag: str, attrs: list) -> None:
        """Open an element, first closing any elements whose end tags it implies."""
        if not self._open.is_hidden and (tag in BLOCK_TAGS or tag in ("br", "hr")):
            self._end_block()
        if tag in BLOCK_TAGS and self._open.is_hidden == self._open.block.is_hidden:
            while (
                self._open.block.tag == "p"
                or self._open.block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._open.block)
        if tag not in VOID_TAGS:
            self._open = Element(tag, dict(attrs), self._open, len(self.blocks))
            self._open_by_tag[tag].append(self._open)
            if self._open.is_hidden and self._open.parent.is_hidden:
                self._open.block = self._open.parent.block

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open element with this tag. An inline end tag never closes a block."""
        if open_elements := self._open_by_tag.get(tag):
            if (
                tag in BLOCK_TAGS
                or open_elements[-1].shown_block is self._open.shown_block
            ):
                self._close(open_elements[-1])
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        """Append visible text to the current block. Character references are already decoded."""
        if not self._open.is_hidden:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on most of its forms."""
        return self.parse_bogus_comment(i, report)
