"""HTML element selection.

Regular expressions cannot track nesting, so this is the only place where pages are processed in Python:
an Arrow UDF parses each page once for all selectors and returns only the selected text and attributes. All
further processing uses Spark expressions.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache
from html import unescape
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    get,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    substr,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The elements that the HTML standard defines as having no content and no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Matches everything between the tag name and its '>'. Valid in both Python and Java regex syntax.
_TAG_REST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])))*+"""
_MARKUP_RE = re.compile(
    rf"""<!--.*?(?:-->|\Z)                                                  # comment
       | <(?:(?=(script)[\s/>]))?(/?)([a-z][^\s/>]*+)({_TAG_REST_PATTERN})>         # tag ...
         (?(1).*?(?=</script[\s/>]|\Z))                                     # ... and a script's content
       | <[!?][^>]*+>?                                                      # declaration
       | </?[a-z].*                                                         # tag that the page ends in
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_RE = re.compile(r"&#?\w+;", re.ASCII)
_SCRIPT_OR_MARKUP_PATTERN = rf"(?is)<!--.*?(?:-->|\z)|<script(?=[\s/>]){_TAG_REST_PATTERN}(>.*?)(?=</script[\s/>]|\z)|<[a-z]{_TAG_REST_PATTERN}(?:>|.*)"


class Tag(NamedTuple):
    """An element predicate: a tag name (None matches any) and conditions on one attribute."""

    name: str | None = None
    token: str | None = None
    prefix: str | None = None
    contains: str | None = None
    equals: str | None = None
    attribute: str = "class"

    def accepts(self, attributes: Mapping[str, str]) -> bool:
        value = attributes.get(self.attribute, "")
        return (
            (self.token is None or self.token in value.split())
            and (self.prefix is None or value.startswith(self.prefix))
            and (self.contains is None or self.contains in value)
            and self.equals in (None, value)
        )


class Selector:
    """A descendant selector: each step of `path` matches at any depth inside a match of the previous step.

    Each match is a struct of `text` (null if `text` is False), the value of `attribute` as `value`, and a list
    of matches for each of `parts`, which are sub-selectors scoped to that match. With `exclusive`, a match excludes
    the parts and text of nested matches, which occur when an unclosed item ends up containing the items after it.
    """

    def __init__(
        self,
        *path: Tag,
        text: bool = True,
        attribute: str | None = None,
        exclusive: bool = False,
        **parts: Self,
    ):
        self.path = path
        self.text = text
        self.attribute = attribute
        self.exclusive = exclusive
        self.parts = parts

    def tags(self) -> set[Tag]:
        return set(self.path).union(*(part.tags() for part in self.parts.values()))

    def arrow_type(self) -> pa.DataType:
        part_fields = [(name, part.arrow_type()) for name, part in self.parts.items()]
        return pa.list_(
            pa.struct([("text", pa.string()), ("value", pa.string()), *part_fields])
        )


def tokenize_markup(
    html: str,
) -> tuple[list[str], list[str | None], list[str | None], list[str | None]]:
    """Return the text segments around markup tokens, and each token's closing slash, tag name and remainder.

    Comments and declarations have no name.
    """
    tokens = _MARKUP_RE.split(html)
    return tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]


def is_self_closing(name: str, tag_rest: str) -> bool:
    """Return whether an opening tag is self-closing or a void element."""
    return (
        name in _VOID_ELEMENTS
        or tag_rest == "/"
        or tag_rest.endswith((" /", '"/', "'/"))
    )


class _ParsedPage:
    """A parsed HTML page. Each element is identified by the token index of its opening tag."""

    def __init__(
        self, html: str, get_matching_predicates: Callable[[str, str], tuple[Tag, ...]]
    ):
        self.texts, closing_slashes, names, self.tag_rests = tokenize_markup(html)
        self.size = len(names)
        self.ends: dict[int, int] = {}
        self.passing: dict[Tag, list[int]] = defaultdict(list)
        stack, open_count = [], defaultdict(int)
        for index, (closing_slash, name, tag_rest) in enumerate(
            zip(closing_slashes, names, self.tag_rests)
        ):
            if name is None:
                continue
            name = name.lower()
            if not closing_slash:
                for predicate in get_matching_predicates(name, tag_rest):
                    self.passing[predicate].append(index)
                if is_self_closing(name, tag_rest):
                    self.ends[index] = index
                else:
                    stack.append((name, index))
                    open_count[name] += 1
            elif open_count[name]:
                closed_name = None
                while closed_name != name:
                    closed_name, open_index = stack.pop()
                    open_count[closed_name] -= 1
                    self.ends[open_index] = index

    def _inside(self, scopes: Sequence[int], predicate: Tag) -> Iterator[int]:
        candidates, end = self.passing[predicate], 0
        for scope in scopes:
            start = bisect_left(candidates, scope + 1, end)
            end = bisect_left(candidates, self.ends.get(scope, self.size), start)
            yield from candidates[start:end]

    def _text(self, element: int, excluded_scopes: Sequence[int]) -> str:
        next_excluded = bisect_left(excluded_scopes, element)
        end = min(
            [
                self.ends.get(element, self.size),
                *excluded_scopes[next_excluded : next_excluded + 1],
            ]
        )
        return "".join(map(unescape, self.texts[element + 1 : end + 1])).strip(
            " \t\r\n"
        )

    def _match(
        self, selector: Selector, element: int, excluded_scopes: Sequence[int]
    ) -> tuple:
        nested = (
            list(self._inside([element], selector.path[-1]))
            if selector.exclusive
            else excluded_scopes
        )
        return (
            self._text(element, nested) if selector.text else None,
            (
                parse_tag_attributes(self.tag_rests[element]).get(selector.attribute)
                if selector.attribute
                else None
            ),
            *[self.select(part, element, nested) for part in selector.parts.values()],
        )

    def select(
        self, selector: Selector, scope: int = -1, excluded_scopes: Sequence[int] = ()
    ) -> list[tuple]:
        elements = [scope]
        for predicate in selector.path:
            elements = list(self._inside(elements, predicate))
        excluded = (
            set(self._inside(excluded_scopes, selector.path[-1]))
            if excluded_scopes
            else ()
        )
        return [
            self._match(selector, element, excluded_scopes)
            for element in elements
            if element not in excluded
        ]


def parse_tag_attributes(tag_rest: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first of any duplicates. '&copy=1' in a URL is not decoded as an entity."""
    return {
        name.lower(): _ENTITY_RE.sub(lambda entity: unescape(entity[0]), "".join(value))
        for name, *value in reversed(_ATTRIBUTE_RE.findall(tag_rest))
    }


def select_elements(html: Column | str, selectors: Mapping[str, Selector]) -> Column:
    """Return a struct with an array of matches for each named selector, in document order.

    Comments and script content produce no elements or text. An unclosed element ends with its parent
    or the page. Text is entity-decoded and trimmed. A null page has no matches.
    """
    predicates = set().union(*(selector.tags() for selector in selectors.values()))
    result_type = pa.struct(
        [(name, selector.arrow_type()) for name, selector in selectors.items()]
    )

    def select(pages: pa.Array) -> pa.Array:
        @lru_cache(maxsize=4096)
        def get_matching_predicates(name: str, tag_rest: str) -> tuple[Tag, ...]:
            candidates = [
                predicate for predicate in predicates if predicate.name in (None, name)
            ]
            attributes = parse_tag_attributes(tag_rest) if candidates else {}
            return tuple(
                predicate for predicate in candidates if predicate.accepts(attributes)
            )

        parsed_pages = (
            _ParsedPage(page.as_py() or "", get_matching_predicates) for page in pages
        )
        return pa.array(
            [tuple(map(page.select, selectors.values())) for page in parsed_pages],
            result_type,
        )

    return arrow_udf(select, from_arrow_type(result_type))(make_valid_utf8(html))


def first(matches: Column | str) -> Column:
    """Return a selector's first match, or null if there is none."""
    return get(matches, 0)


def last(matches: Column | str) -> Column:
    """Return a selector's last match, or null if there is none."""
    return try_element_at(matches, lit(-1))


def first_text(matches: Column | str) -> Column:
    """Return the text of the first match, or null if there is none."""
    return first(matches)["text"]


def found(matches: Column | str) -> Column:
    """Return whether the selector matched any element."""
    return size(matches) > 0


def extract_script_content(html: Column | str, position: int) -> Column:
    """Extract the content of the script element at `position` (1-based), or null if the page has fewer scripts.

    Scripts do not nest, so no Python UDF is needed. Comments and other tags are matched only to be skipped. The
    capture includes the '>' of the opening tag to distinguish an empty script from those skipped matches.
    """
    captures = regexp_extract_all(html, lit(_SCRIPT_OR_MARKUP_PATTERN), 1)
    return substr(get(array_remove(captures, ""), position - 1), lit(2))
