"""Lenient, browser-style parsing of a web page into a block structure that can be merged across a site's pages."""

import html
import re
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Elements that start a text block. Prose siblings merge into one node; containers are distinguished by position.
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary tr".split()
)
_CONTAINER_TAGS = frozenset(
    """address article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol
    section table td th ul""".split()
)
# Open elements that a start tag implicitly closes while they are at the top of the stack.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}
# Tags, and words in a class, id or role, that conventionally mark boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)
# Words that distinguish an article header from a site header.
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Elements whose content is excluded from the page text.
_IGNORED_TAGS = "script|style|title|textarea|noscript|template|iframe|svg|select|button"

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|({_IGNORED_TAGS})(?![\w-]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL,
)
_NAME_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_STATE_NAME = re.compile(r"\b(?:has|with|no|tag|category)-\S+")
_HIDDEN = re.compile(
    r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none""", re.IGNORECASE
)

# Elements nested deeper than this merge into their ancestor, keeping their text. Browsers apply a similar limit.
MAX_DEPTH = 128


class Element(NamedTuple):
    """A block element. `node` is a hash of its path, shared by matching elements across the site's pages.

    `furniture`, `article` and `main` are the nearest ancestor-or-self nodes marked as boilerplate, article and main
    content, respectively.
    """

    node: int
    tag: str
    ancestors: tuple[int, ...]
    children: dict[str, int]
    furniture: int | None = None
    article: int | None = None
    main: int | None = None
    is_article_prose: bool = False


class Block(NamedTuple):
    element: Element
    text: str
    n_link_chars: int


class Outline:
    """A page's block `elements` and text `blocks`, both in document order.

    HTML entities are decoded and whitespace is collapsed. Inline markup is dropped, and a line break ends a block.
    """

    def __init__(self, site: str, page_html: str):
        root = Element(xxh64_intdigest(site.encode()) >> 1, "", (), {})
        self.elements, self.blocks = [root], []
        self._open = [root]
        self._pieces = []
        self._in_link = False
        self._n_link_chars = 0
        parts = iter(["", "", "", "", *_MARKUP.split(page_html.removeprefix("\ufeff"))])
        for _, slash, tag, attributes, text in zip(*[parts] * 5):
            if tag:
                self._tag(tag.lower(), not slash, attributes)
            if text:
                self._pieces.append(html.unescape(text))
                self._n_link_chars += self._in_link * len(self._pieces[-1])
        self._end_block()

    def _tag(self, tag: str, is_start_tag: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = is_start_tag and "href" in attributes.lower()
        elif tag in _PROSE_TAGS or tag in _CONTAINER_TAGS:
            self._end_block()
            if is_start_tag:
                self._start(tag, attributes)
            else:
                self._end(tag)
        elif tag in ("br", "hr"):
            self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._open.pop()
        if len(self._open) > MAX_DEPTH:
            return
        parent = self._open[-1]
        names = _extract_name_words(attributes) if attributes else []
        label = " ".join([tag, *names])
        position = parent.children[label] = parent.children.get(label, 0) + 1
        is_hidden = bool(attributes and _HIDDEN.search(attributes))
        node = (
            xxh64_intdigest(
                f"{label} {0 if tag in _PROSE_TAGS else position} {is_hidden}".encode(),
                parent.node,
            )
            >> 1
        )
        is_in_content = parent.article or parent.main or _ARTICLE_WORDS & {*names}
        is_site_header = (tag == "header" or "header" in names) and not is_in_content
        is_boilerplate = (
            is_hidden
            or is_site_header
            or tag in _BOILERPLATE_TAGS
            or _BOILERPLATE_WORDS & {*names}
        )
        element = Element(
            node,
            tag,
            (*parent.ancestors, parent.node),
            children={},
            furniture=(
                None if tag == "main" else node if is_boilerplate else parent.furniture
            ),
            article=node if tag == "article" else parent.article,
            main=node if tag == "main" else parent.main,
            is_article_prose=tag == "article"
            or parent.is_article_prose
            and not names
            and tag != "div",
        )
        self._open.append(element)
        self.elements.append(element)

    def _end(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                self._in_link = False
                return

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._open[-1], text, min(self._n_link_chars, len(text)))
                )
            self._pieces, self._n_link_chars = [], 0


def _extract_name_words(attributes: str) -> list[str]:
    """Extract the words in a class, id or role, skipping numbers and uninformative names such as "has-sidebar"."""
    names = _STATE_NAME.sub("", " ".join(_NAME_ATTRIBUTES.findall(attributes)))
    return sorted({word.lower() for word in _NAME_WORD.findall(names)})
