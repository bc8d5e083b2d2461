"""Parse HTML pages into trees of block elements with inline text nodes as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

TEXT_NODE = "#text"

# Block elements end a line of text; the content of skipped elements is never extracted.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre search section summary table tbody td tfoot th thead tr ul""".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_INLINE_ASIDE_TAGS = frozenset(("a", "ins", "small", "span"))
# Open elements that each start tag implicitly closes. Any block closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_AD_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies copyright dialog discussion foot footer masthead menu modal nav navbar navigation
    newsletter notice pagination popup related replies reply share sharing side sidebar signup
    social subscribe toolbar topbar widget""".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Eight digits already exceed the Unicode range, and int() rejects inputs with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """An element or text node. Nodes are in document order, so a parent precedes its children."""

    tag: str
    parent: int
    depth: int
    is_landmark: bool = False
    is_furniture: bool = False
    text: str = ""
    link_chars: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse a page into nodes, root first. Malformed HTML is handled on a best-effort basis."""
    builder = _TreeBuilder()
    builder.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", parent=0, depth=0)]
        self._open = [0]
        self._open_tags = Counter()
        self._unread_tag, self._unread_depth = "", 0
        self._in_link = False
        self._pieces, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._is_unread(tag):
            self._unread_depth += tag == self._unread_tag
        elif tag in _SKIPPED_TAGS or (
            tag in _INLINE_ASIDE_TAGS and _is_inline_aside(dict(attrs))
        ):
            self._unread_tag, self._unread_depth = tag, 1
        elif tag in _BLOCK_TAGS:
            self._end_text()
            while self.nodes[self._open[-1]].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._end_element()
            if tag != "hr":
                self._begin_element(tag, dict(attrs))
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag == "br":
            self._pieces.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if self._is_unread(tag):
            self._unread_depth -= tag == self._unread_tag
        elif tag in _BLOCK_TAGS:
            self._end_text()
            self._in_link = False
            while self._open_tags[tag] and self._end_element() != tag:
                pass
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._unread_depth:
            self._pieces.append(data)
            self._link_chars += len(data) * self._in_link

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Discard a truncated tag or comment at the end of the page so it is not emitted as text.
        if re.match(r"<[!?/A-Za-z]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_text()

    def _is_unread(self, tag: str) -> bool:
        """Return whether content is being skipped. Block tags close a skipped inline element."""
        if tag in _BLOCK_TAGS and self._unread_tag in _INLINE_ASIDE_TAGS:
            self._unread_depth = 0
        return self._unread_depth > 0

    def _begin_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        words = _extract_attribute_words(attributes)
        in_landmark = self._open_tags["article"] or self._open_tags["main"]
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or not words.isdisjoint(_BOILERPLATE_KEYWORDS)
            or ("header" in (tag, *words) and not in_landmark)
            or _is_hidden(attributes)
        )
        is_landmark = tag in ("article", "main") or attributes.get("role") in (
            "article",
            "main",
        )
        self.nodes.append(
            Node(tag, self._open[-1], len(self._open), is_landmark, is_boilerplate)
        )
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def _end_element(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(
                    TEXT_NODE,
                    self._open[-1],
                    len(self._open),
                    text=text,
                    link_chars=link_chars,
                )
            )
        self._pieces, self._link_chars = [], 0


def _extract_attribute_words(attributes: dict[str, str | None]) -> set[str]:
    values = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    return set(map(str.lower, _NAME_WORD.findall(values)))


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _is_inline_aside(attributes: dict[str, str | None]) -> bool:
    return _is_hidden(attributes) or not _AD_KEYWORDS.isdisjoint(
        _extract_attribute_words(attributes)
    )
