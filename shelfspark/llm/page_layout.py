"""Parse a web page into a tree of layout nodes and their text blocks."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from shelfspark.functions.markup import (
    is_self_closing,
    tokenize_markup,
    parse_tag_attributes,
)
from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML elements grouped by their effect on text: layout containers, single text blocks, and non-content elements.
CONTAINER_TAGS = frozenset("""
    article aside center details dialog div dl fieldset figure footer form header main menu nav ol section table td th
    tr ul
    """.split())
BLOCK_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary".split()
)
NON_CONTENT_TAGS = frozenset("""
    audio button canvas iframe noscript object script select style svg template textarea title video
    """.split())

# Tag names, roles and class name keywords that mark an element as boilerplate rather than main content.
BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies dialog footer form header masthead menu nav navbar navigation newsletter notice pagination popup
    promo related replies reply share sidebar social sponsor sponsored subscribe
    """.split())
# Boilerplate keywords that could also be the topic of an article.
_AMBIGUOUS_KEYWORDS = frozenset(
    "banner consent cookie cookies dialog form menu newsletter notice related share social".split()
)
# Elements whose classes and ids describe their own text, such as heading anchors or syntax highlighting.
_TEXT_FORMATTING_TAGS = frozenset(
    "b code em h2 h3 h4 h5 h6 i mark small span strong".split()
)
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_BLOCK_LEVEL_TAGS = BLOCK_TAGS | CONTAINER_TAGS
_ITEM_TAGS = ("dd", "dt", "li", "td", "th")
_IGNORED_LABEL_PATTERN = re.compile(
    r"(?:has|with|no|tag|category)[-_].*|(?:article|entry|post|story)[-_]*header"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TAG_CACHE_SIZE = 10_000


class _TagInfo(NamedTuple):
    """A parsed opening tag: its signature (`presentation`), boilerplate keywords (`furniture`) and role in the tree."""

    presentation: str
    furniture: frozenset[str]
    is_certain: bool
    region: str | None
    is_node: bool
    is_hidden: bool
    is_whole: bool


@dataclass(slots=True)
class Node:
    """A layout element. Its `path` hash is stable across pages that have the same element in the same position.

    `region` is 'article' or 'main' inside such an element, `table` is the path of the enclosing table, and `style`
    lists its children's tag signatures. `is_furniture` marks boilerplate, for which `is_certain` is true unless only
    an ambiguous keyword matched.
    """

    path: int
    parent_path: int | None = None
    is_furniture: bool = False
    region: str | None = None
    presentation: str = ""
    is_certain: bool = False
    table: int | None = None
    style: list[str] = field(default_factory=list)
    children_alike: dict[str, int] = field(default_factory=dict)
    blocks: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    has_headline: bool = False

    @property
    def prose_chars(self) -> int:
        """The length of the node's own text, excluding link text."""
        return self.chars - self.link_chars

    def child(self, tag_info: _TagInfo) -> "Node":
        """Create the next child node. A header inside an article or main region is not treated as boilerplate."""
        position = self.children_alike[tag_info.presentation] = (
            self.children_alike.get(tag_info.presentation, 0) + 1
        )
        path = (
            xxh3_64_intdigest(f"{tag_info.presentation} {position}".encode(), self.path)
            >> 1
        )
        boilerplate_keywords = (
            tag_info.furniture - {"header"} if self.region else tag_info.furniture
        )
        region = (
            self.region if self.region == "article" else tag_info.region or self.region
        )
        table = (
            path if tag_info.presentation.partition(" ")[0] == "table" else self.table
        )
        return Node(
            path,
            self.path,
            bool(boilerplate_keywords),
            region,
            tag_info.presentation,
            tag_info.is_certain,
            table,
        )


def find_page_wrappers(
    nodes: list[Node], weight_fn: Callable[[Node], float]
) -> list[Node]:
    """Return the nodes whose subtree contains a headline and over half of the page's weight, outermost first."""
    subtree_weights, headline_paths = Counter(), set()
    for node in reversed(nodes):
        subtree_weights[node.path] += weight_fn(node)
        subtree_weights[node.parent_path] += subtree_weights[node.path]
        if node.has_headline or node.path in headline_paths:
            headline_paths |= {node.path, node.parent_path}
    return [
        node
        for node in nodes
        if node.path in headline_paths
        and 2 * subtree_weights[node.path] > subtree_weights[None]
    ]


def _propagate_boilerplate(nodes: list[Node]) -> None:
    """Propagate boilerplate flags to descendants, except from nodes with a headline and most of the page's prose.

    Those nodes are just page wrappers, such as a form around the whole page or one whose class mentions the sidebar.
    """
    wrapper_paths = {
        node.path for node in find_page_wrappers(nodes, lambda node: node.prose_chars)
    }
    boilerplate_certainty = {}
    for node in nodes:
        node.is_furniture = (
            node.parent_path in boilerplate_certainty
            or node.is_furniture
            and node.path not in wrapper_paths
        )
        if node.is_furniture:
            node.is_certain = boilerplate_certainty[node.path] = (
                node.is_certain or boilerplate_certainty.get(node.parent_path, False)
            )


def _parse_tag(name: str, raw_attributes: str) -> _TagInfo:
    attributes = parse_tag_attributes(raw_attributes)
    role = attributes.get("role", "").lower()
    labels = sorted(
        re.sub(
            r"\d+", "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        ).split()
    )
    relevant_labels = " ".join(
        label for label in labels if not _IGNORED_LABEL_PATTERN.fullmatch(label)
    )
    words = set(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", relevant_labels)))
    full_labels = relevant_labels.lower().split()
    if name in _TEXT_FORMATTING_TAGS:
        words = set(full_labels) - {"comment"}
    elif name == "section":
        words = (words - _AMBIGUOUS_KEYWORDS).union(full_labels)
    matched_keywords = (
        frozenset()
        if name in ("html", "body", "main", "h1")
        else BOILERPLATE_KEYWORDS & {name, role, *words}
    )
    return _TagInfo(
        presentation=" ".join([name, *labels]),
        furniture=matched_keywords,
        is_certain=bool(
            matched_keywords - _AMBIGUOUS_KEYWORDS or matched_keywords & {name, role}
        ),
        region=next(
            (region for region in ("article", "main") if region in (name, role)), None
        ),
        is_node=name in CONTAINER_TAGS
        or bool(matched_keywords)
        or (name in BLOCK_TAGS and name != "h1" and bool(labels)),
        is_hidden=name in NON_CONTENT_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))),
        is_whole=is_self_closing(name, raw_attributes),
    )


class _TextContext(NamedTuple):
    """The parser state at a position in the page: current node, enclosing block tag, and whether text is hidden."""

    node: Node
    block: str | None = None
    is_hidden: bool = False


class PageLayout:
    """A parsed page: its layout `nodes`, its `blocks` as (node, text) pairs in document order, and its `headings`.

    Plain paragraphs and headings are content of the enclosing node rather than nodes themselves. An unclosed element
    is closed with its parent; a paragraph is also closed by the next block, and an item or cell by the next one.
    `tag_cache` caches parsed opening tags across pages.
    """

    def __init__(self, html: str, tag_cache: dict[tuple[str, str], _TagInfo]):
        if len(tag_cache) > _TAG_CACHE_SIZE:
            tag_cache.clear()
        (first_text, *texts), *markup = tokenize_markup(html)
        self.nodes = [Node(path=0)]
        self.blocks = []
        self._pieces = [unescape(first_text)]
        self._place = _TextContext(self.nodes[0])
        self._stack = []
        self._open_count = defaultdict(int)
        self.headings = set()
        for closing_slash, name, raw_attributes, text in zip(*markup, texts):
            name = name and name.lower()
            if name == "br":
                self._pieces.append(" ")
            elif closing_slash:
                self._close(name)
            elif name:
                tag = (name, "" if name == "a" else raw_attributes)
                self._open(
                    name,
                    tag_cache.get(tag) or tag_cache.setdefault(tag, _parse_tag(*tag)),
                )
            if text and not self._place.is_hidden:
                self._pieces.append(unescape(text))
                self._place.node.link_chars += (
                    len(text.strip()) if self._open_count["a"] else 0
                )
        self._end_block()
        _propagate_boilerplate(self.nodes)

    def _open(self, name: str, tag_info: _TagInfo) -> None:
        is_block = name in _BLOCK_LEVEL_TAGS
        enclosing_block = self._place.block
        if (
            is_block
            and not self._place.is_hidden
            and (
                enclosing_block == "p" or enclosing_block == name and name in _ITEM_TAGS
            )
        ):
            self._close(enclosing_block)
        node = self._place.node
        is_hidden = self._place.is_hidden or tag_info.is_hidden
        is_node = tag_info.is_node and not tag_info.is_whole
        if (is_block or is_node) and not is_hidden:
            self._end_block()
            node.style.append(tag_info.presentation)
            node.has_headline |= name == "h1"
            if is_node:
                self.nodes.append(node := node.child(tag_info))
        if not tag_info.is_whole:
            self._stack.append((name, self._place))
            self._open_count[name] += 1
            self._place = _TextContext(
                node, name if is_block else self._place.block, is_hidden
            )

    def _close(self, name: str) -> None:
        closed_tag, outer_context = None, self._place
        while closed_tag != name and self._open_count[name]:
            closed_tag, outer_context = self._stack.pop()
            self._open_count[closed_tag] -= 1
        if (
            outer_context.node is not self._place.node
            or name in _BLOCK_LEVEL_TAGS
            and not outer_context.is_hidden
        ):
            self._end_block()
        self._place = outer_context

    def _end_block(self) -> None:
        if self._pieces and (block := " ".join("".join(self._pieces).split())):
            self._place.node.blocks.append(block)
            self._place.node.chars += len(block)
            self.blocks.append((self._place.node, block))
            if self._place.block in _HEADING_TAGS:
                self.headings.add(block)
        self._pieces.clear()
