"""Parse an HTML page into a tree of block elements and a list of text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh64_intdigest

# Element roles inferred from markup alone: unclassified, boilerplate (FURNITURE), main content or headline.
UNMARKED, FURNITURE, MAIN, HEADLINE = range(4)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# HTML tags grouped by their effect on page structure.
_PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead tr "
    "ul".split()
)
_CONTAINER_TAGS = frozenset(
    "address article center details div fieldset header hgroup main section summary".split()
)
_BOILERPLATE_BLOCK_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_INLINE_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_BLOCK_TAGS
_NON_NODE_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Keywords in a class, id or role that indicate boilerplate, and prefixes of names that only describe a state.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe toolbar".split()
)
_STATE_WORDS = frozenset("category has is no tag with without".split())
# Classes and ids treated as equivalent to the `article` and `header` elements.
_ARTICLE_NAME = re.compile(
    r"(?:id=(?:content|main)|=(?:article|entry|main|post|story)-(?:body|content|text))(?!\S)"
)
_HEADER_NAME = re.compile(r"=(?:page-|site-)?header(?!\S)")


@dataclass(slots=True)
class Node:
    """A group of page elements with the same DOM path. `key` identifies that path across all pages of the host."""

    key: int
    parent: int
    role: int
    chars: int = 0
    link_chars: int = 0
    children: list[str] = field(default_factory=list)


@dataclass(slots=True)
class _Element:
    tag: str
    node: int
    unnamed_children: int = 0


class Outline:
    """A parsed page: its `nodes`, parents first, and its text `blocks` in document order, each with its node index.

    Scripts, styles and comments are stripped, character references are decoded, and ASCII whitespace is collapsed.
    Missing and extra end tags are tolerated as in browsers. Parsing time is linear in the page length.
    """

    def __init__(self, host: str, html: str):
        self.nodes = [Node(signed_hash(host), -1, UNMARKED)]
        self.blocks: list[tuple[int, bytes]] = []
        self._numbers: dict[tuple[int, str], int] = {}
        self._open = [_Element("", 0)]
        self._open_tags = Counter()
        self._pending, self._in_link = [], False

        end = 0
        for match in _MARKUP.finditer(html):
            self._add_text(html[end : match.start()])
            end = match.end()
            _, slash, tag, attributes = match.groups()
            if tag and slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[end:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text:
            self._pending.append(_unescape_html(text))
            if self._in_link:
                self.nodes[self._open[-1].node].link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pending:
            if text := b" ".join("".join(self._pending).encode().split()):
                self.blocks.append((self._open[-1].node, text))
                self.nodes[self._open[-1].node].chars += len(text)
            self._pending.clear()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self._pending.append(" ")
            return
        if (
            tag in _NON_NODE_TAGS
            or tag not in _BLOCK_TAGS
            and attributes.endswith("/")
            and tag != "a"
        ):
            return
        self._in_link |= tag == "a"
        identifiers, is_furniture = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        # Syntax highlighting uses classes such as "comment", which do not indicate boilerplate.
        is_furniture &= not (self._open_tags["pre"] or self._open_tags["code"])
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, "").split():
                self._close(self._open[-1].tag)
            self._push(
                tag,
                self._node_for(
                    tag, identifiers, is_furniture or tag in _BOILERPLATE_BLOCK_TAGS
                ),
            )
        elif is_furniture or tag in _BOILERPLATE_INLINE_TAGS:
            self._end_block()
            self._push(tag, self._node_for(tag, identifiers, is_furniture=True))
        elif self._open_tags[tag] or tag == "code":
            self._push(tag, self._open[-1].node)

    def _end(self, tag: str) -> None:
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_block()
        self._close(tag)

    def _push(self, tag: str, node_index: int) -> None:
        self._open.append(_Element(tag, node_index))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            if self._open[-1].node != self._open[-2].node:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _node_for(self, tag: str, identifiers: str, is_furniture: bool) -> int:
        element = self._open[-1]
        parent = self.nodes[element.node]
        role = _classify_role(tag, identifiers, is_furniture, parent.role)
        path_segment = f"{tag} {role} {identifiers}"
        parent.children.append(path_segment)
        if role == parent.role == MAIN and tag in _PROSE_TAGS and not identifiers:
            return element.node
        if not identifiers and (tag in _CONTAINER_TAGS or tag in ("table", "td", "ul")):
            element.unnamed_children += 1
            path_segment += str(element.unnamed_children)
        if (element.node, path_segment) not in self._numbers:
            self._numbers[element.node, path_segment] = len(self.nodes)
            self.nodes.append(
                Node(signed_hash(f"{parent.key} {path_segment}"), element.node, role)
            )
        return self._numbers[element.node, path_segment]


def signed_hash(text: str | bytes) -> int:
    """Return a signed 64-bit hash that fits in a Spark long."""
    return xxh64_intdigest(text.encode() if isinstance(text, str) else text) - (1 << 63)


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Numeric references with thousands of digits exceed Python's int parsing limit and are invalid anyway.
        return unescape(re.sub(r"&#\d{100,};?", "�", text))


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's class, id and role without digits, and whether it is boilerplate (by keyword or hidden)."""
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    identifiers = [
        (attribute, [word.lower() for word in _WORD_PATTERN.findall(name)])
        for attribute in ("class", "id", "role")
        for name in values.get(attribute, "").split()
    ]
    has_boilerplate_word = any(
        _BOILERPLATE_WORDS.intersection(words) and words[0] not in _STATE_WORDS
        for _, words in identifiers
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        " ".join(f"{attribute}={'-'.join(words)}" for attribute, words in identifiers),
        has_boilerplate_word or is_hidden,
    )


def _classify_role(
    tag: str, identifiers: str, is_furniture: bool, parent_role: int
) -> int:
    if tag == "main" or "role=main" in identifiers:
        return MAIN
    is_site_header = parent_role != MAIN and (
        tag == "header" or _HEADER_NAME.search(identifiers)
    )
    if is_furniture or is_site_header or parent_role == FURNITURE:
        return FURNITURE
    if tag == "article" or _ARTICLE_NAME.search(identifiers):
        return MAIN
    return HEADLINE if tag == "h1" and parent_role == UNMARKED else parent_role
