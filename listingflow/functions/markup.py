"""HTML parser that matches start and end tags to extract product cards from a stored page.

Stored pages are often truncated or malformed, so parsing is lenient. Selectors support the CSS
subset that shop profiles need: ``*``, tags, classes, ``[a="v"]``, ``[a*="v"]`` and descendant
combinators. Each space-separated part of a selector is called a step.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from urllib.parse import urljoin

from listingflow.shops import CARD_CONTAINER, Field, Shop

_NON_TEXT_MARKUP = re.compile(
    r"""(<(?: /[a-z]++>
            | !--.*?(?:-->|\Z)
            | script(?=[\s/>]).*?(?:</script(?=[\s/>])[^>]*>|\Z)
            | style(?=[\s/>]).*?(?:</style(?=[\s/>])[^>]*>|\Z)
            | /?[a-z](?-i:[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|)[^>=]*+)*+>?)
            | [!?][^>]*+>?
         ))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
# Named entities require a semicolon: in a URL, "&copy=1" is a query parameter, not a copyright sign.
_ATTRIBUTE_ENTITY = re.compile(r"&(?:#\w{1,32};?|\w+;)")
# An absolute or root-relative URL that needs no normalization. Group 1 is its scheme and host, if any.
_PLAIN_LINK = re.compile(
    r"(https?://[\w.-]+)?/(?!/)(?:[\w-][\w.-]*+/?)*+(?:[?#][\w=&%+.-]+)?"
)
_SELECTOR_STEP = re.compile(r"(?:\[[^\]]*\]|[^\s\[])+")
_CONDITION = re.compile(r'^([\w-]+)|\.([\w-]+)|\[([\w-]+)(\*?=)"([^"]*)"\]')

# HTML elements that never have content.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Longer markup is a script, comment or inline image, which can be as large as the page itself.
_MAX_CACHED_TAG_LENGTH = 512


class Selector(NamedTuple):
    """A field selector, with its priority (``rank``) and its ancestor steps (``within``)."""

    field: str
    rank: int
    within: list[str]


@dataclass(slots=True)
class Tag:
    """A start or end tag, with the selector steps it matches."""

    name: str
    closing: bool
    attributes: dict[str, str]
    steps: list[str]


@dataclass(slots=True)
class Element:
    """An element that matches at least one selector step.

    ``parent`` is the nearest ancestor that also matches a step. The element's content is
    ``pieces[start:end]``, which alternates between text and tags.
    """

    tag: Tag
    parent: "Element | None"
    pieces: list[str]
    start: int
    end: int

    def value(self, field: Field, page_url: str) -> str | None:
        """Extract the value specified by ``field.read``, or ``None`` if missing or malformed."""
        try:
            if field.read == "text":
                text_nodes = self.pieces[self.start : self.end : 2]
                return " ".join("".join(map(unescape, text_nodes)).split())
            if field.read == "markup":
                return "".join(self.pieces[self.start : self.end])
            attribute_value = self.tag.attributes.get(field.attribute)
            if field.read == "attribute" or attribute_value is None:
                return attribute_value
            return _resolve_url(attribute_value.strip(), page_url)
        except ValueError:
            return None

    def lies_within(self, steps: list[str]) -> bool:
        """Check whether the element has ancestors matching ``steps``, ordered outermost first."""
        ancestor = self
        for step in reversed(steps):
            ancestor = ancestor.parent
            while ancestor and step not in ancestor.tag.steps:
                ancestor = ancestor.parent
            if not ancestor:
                return False
        return True


def _resolve_url(link: str, page_url: str) -> str | None:
    """Resolve a link against the page URL.

    Simple links bypass ``urljoin``, which would otherwise account for a third of the runtime.
    """
    if link_match := _PLAIN_LINK.fullmatch(link):
        if link_match[1]:
            return link
        if (page_match := _PLAIN_LINK.match(page_url)) and page_match[1]:
            return page_match[1] + link
    return urljoin(page_url, link) if link else None


def _parse_conditions(step: str) -> list[tuple[str, ...]]:
    if step != "*" and _CONDITION.sub("", step):
        raise ValueError(f"Unsupported selector: {step}")
    return _CONDITION.findall(step)


def _matches_conditions(
    name: str, attributes: dict[str, str], conditions: list[tuple[str, ...]]
) -> bool:
    for tag, css_class, attribute, operator, expected in conditions:
        if tag:
            is_match = name == tag.lower()
        elif css_class:
            is_match = css_class in attributes.get("class", "").split()
        elif operator == "=":
            is_match = attributes.get(attribute.lower()) == expected
        else:
            is_match = expected in attributes.get(attribute.lower(), "")
        if not is_match:
            return False
    return True


def _index_key(conditions: list[tuple[str, ...]]) -> tuple[str, str] | None:
    """Return an (attribute, value) or ("class", name) pair that a matching tag must have, if any."""
    for _, css_class, attribute, operator, expected in conditions:
        if css_class or operator == "=":
            return ("class", css_class) if css_class else (attribute.lower(), expected)
    return None


class CardParser:
    """Extracts product cards from a shop's pages using its selectors.

    Steps are indexed by class or attribute value. Each tag is tested only against the steps indexed
    under its own values and those with no index key, so parsing does not slow down as the list of
    learned selectors grows.
    """

    def __init__(self, shop: Shop):
        self._fields = shop.fields
        self._frames_ending_in: dict[str, list[Selector]] = defaultdict(list)
        self._selectors_ending_in: dict[str, list[Selector]] = defaultdict(list)
        self._steps_by_key: dict[tuple | None, dict[str, list]] = defaultdict(dict)
        selectors_by_field = {
            name: (field.selector, *field.fallbacks)
            for name, field in shop.fields.items()
        }
        for name, selectors in {
            **selectors_by_field,
            CARD_CONTAINER: (shop.card, *shop.card_fallbacks),
        }.items():
            selectors_by_last_step = (
                self._frames_ending_in
                if name == CARD_CONTAINER
                else self._selectors_ending_in
            )
            for rank, selector in enumerate(selectors):
                *ancestor_steps, last_step = _SELECTOR_STEP.findall(selector) or [""]
                selectors_by_last_step[last_step].append(
                    Selector(name, rank, ancestor_steps)
                )
                for step in filter(None, [*ancestor_steps, last_step]):
                    conditions = _parse_conditions(step)
                    self._steps_by_key[_index_key(conditions)][step] = conditions
        # Cache parsed tags, since a layout repeats the same few tags on every card.
        self._kept_tag = lru_cache(maxsize=4096)(self._read_tag)

    def _tags(self, tokens: list[str]) -> list[Tag | None]:
        return [
            (
                self._kept_tag(markup)
                if len(markup) <= _MAX_CACHED_TAG_LENGTH
                else self._read_tag(markup)
            )
            for markup in tokens[1::2]
        ]

    def _read_tag(self, markup: str) -> Tag | None:
        tag_match = _TAG_NAME.match(markup)
        if (
            not tag_match
            or markup[-1] != ">"
            or (name := tag_match[2].lower()) in ("script", "style")
        ):
            return None
        attributes = {}
        for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            markup, tag_match.end()
        ):
            value = double_quoted or single_quoted or unquoted
            if "&" in value:
                value = _ATTRIBUTE_ENTITY.sub(lambda entity: unescape(entity[0]), value)
            attributes.setdefault(key.lower(), value)
        class_keys = (
            ("class", css_class) for css_class in attributes.get("class", "").split()
        )
        index_keys = self._steps_by_key.keys() & {
            None,
            *attributes.items(),
            *class_keys,
        }
        candidates = (
            entry for key in index_keys for entry in self._steps_by_key[key].items()
        )
        steps = [
            step
            for step, conditions in candidates
            if _matches_conditions(name, attributes, conditions)
        ]
        return Tag(name, bool(tag_match[1]), attributes, steps)

    def card_elements(
        self, html: str | None
    ) -> Iterator[tuple[Element, list[Element]]]:
        """Yield each card on a page with its matching descendants, both in document order.

        An unclosed card contains all later cards, so the descendant lists are built lazily.
        """
        tokens = _NON_TEXT_MARKUP.split(html or "")
        elements_by_position: list[Element | None] = [None] * len(tokens)
        cards_by_rank: dict[int, list[Element]] = defaultdict(list)
        current = None
        open_tags: list[Tag] = []
        open_count: dict[str, int] = defaultdict(int)
        for position, tag in zip(
            range(1, len(tokens), 2), self._tags(tokens), strict=True
        ):
            if tag is None:
                continue
            if not tag.closing:
                if tag.steps:
                    element = elements_by_position[position] = Element(
                        tag, current, tokens, position + 1, position
                    )
                    for step in self._frames_ending_in.keys() & tag.steps:
                        for _, rank, ancestor_steps in self._frames_ending_in[step]:
                            if element.lies_within(ancestor_steps):
                                cards_by_rank[rank].append(element)
                    if tag.name not in _VOID_ELEMENTS:
                        element.end, current = len(tokens), element
                if tag.name not in _VOID_ELEMENTS:
                    open_tags.append(tag)
                    open_count[tag.name] += 1
                continue
            # An end tag implicitly closes any unclosed descendants of its element.
            while open_count[tag.name]:
                closed_tag = open_tags.pop()
                open_count[closed_tag.name] -= 1
                if closed_tag.steps:
                    current.end, current = position, current.parent
                if closed_tag.name == tag.name:
                    break
        cards = cards_by_rank[min(cards_by_rank, default=0)]
        return (
            (card, list(filter(None, elements_by_position[card.start : card.end])))
            for card in cards
        )

    def cards(self, html: str | None, page_url: str) -> list[dict[str, str | None]]:
        """Extract the fields of every card on a page. Fields with no matching element are omitted."""
        return [self.values(*card, page_url) for card in self.card_elements(html)]

    def values(
        self, card: Element, descendants: list[Element], page_url: str
    ) -> dict[str, str | None]:
        """Extract the fields of a single card returned by :meth:`card_elements`."""
        best_matches = {
            name: (rank, card) for name, rank, _ in self._selectors_ending_in[""]
        }
        for element in descendants:
            for step in element.tag.steps:
                for name, rank, ancestor_steps in self._selectors_ending_in[step]:
                    is_better = name not in best_matches or rank < best_matches[name][0]
                    if is_better and (
                        not ancestor_steps or element.lies_within(ancestor_steps)
                    ):
                        best_matches[name] = rank, element
        return {
            name: e.value(self._fields[name], page_url)
            for name, (_, e) in best_matches.items()
        }
