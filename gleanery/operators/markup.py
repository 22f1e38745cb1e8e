"""Per-page HTML parsing and extraction for `gleanery.operators.html`.

Tags nest as written. Void and self-closing tags have no content. An end tag closes everything up to
its nearest matching start tag, or is ignored if there is none. Anything else stays open until the end
of the page. Regular expressions skip everything outside the target containers, so Python processes
only their contents.

This module is pickled by value and sent to executors, so it imports nothing from the package.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from html import unescape
from typing import Any

# HTML elements that never have content, including obsolete ones.
VOID_TAGS = frozenset(
    "area base basefont bgsound br col command embed frame hr image img input isindex keygen link "
    "menuitem meta nextid param source spacer track wbr".split()
)
# Elements whose content is code, not markup.
RAW_TEXT_TAGS = ("script", "style")

_FLAGS = re.ASCII | re.DOTALL | re.VERBOSE
_TAG_NAME = r"[a-zA-Z][^\s/>]*+"
_ATTRIBUTES = r"""(?:[^>=/]++ | =\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+) | /(?!>))*+"""
_TEXT = r"[^<]*+(?:<(?![a-zA-Z!?/])[^<]*+)*+"
# Other markup that may follow '<': a comment, a declaration, or a tag truncated at the end of the page.
_NON_TAG_MARKUP = r"!--.*?(?:-->|\Z) | [!?/][^>]*+>? | [a-zA-Z].*"


def _raw_text_pattern(end_tag: str) -> str:
    return rf"[^<]*+(?:<(?!/(?i:{end_tag})[\s/>])[^<]*+)*+"


_RAW_TEXT_ELEMENT = "|".join(
    rf"(?i:{tag})(?=[\s/>]){_ATTRIBUTES}>{_raw_text_pattern(tag)}"
    for tag in RAW_TEXT_TAGS
)
# Matches one piece of markup and its trailing text. A text-only element is a single token.
_TOKEN = re.compile(
    rf"""<(?:
        (?: (?P<closes>/) | (?=(?i:(?P<code>{"|".join(RAW_TEXT_TAGS)}))[\s/>]) )?
        (?P<tag>{_TAG_NAME}) (?P<attributes>{_ATTRIBUTES})
        (?: >(?(code){_raw_text_pattern("(?P=code)")}) | (?P<self_closed>/)> )
      | {_NON_TAG_MARKUP}
    ) (?P<text>{_TEXT}) (?(closes)|(?(self_closed)|(?:</(?P=tag)>(?P<after_end>{_TEXT}))?))""",
    _FLAGS,
)
# Matches a text-only element, or else the rest of the page, capturing its leading end tag if any.
_LEAF_OR_REST = re.compile(
    rf"""[^<]*+(?:
        <(?!(?:{"|".join(sorted([*VOID_TAGS, *RAW_TEXT_TAGS]))})\b)
        ([a-z][a-z0-9]*+) (|\s{_ATTRIBUTES}) > ([^<]*+) </\1>
      | (?:</({_TAG_NAME})>)? .*
    )""",
    _FLAGS,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)

# (lowercase tag, raw attributes, content, parent ID shared by siblings)
Element = tuple[str, str, Any, Any]
# Converts an element's content to decoded text, excluding comments, scripts and styles.
TextGetter = Callable[[Any], str]


def _decode(text: str) -> str:
    """Decode HTML entities, or return the text unchanged if one exceeds Python's integer digit limit."""
    try:
        return unescape(text) if "&" in text else text
    except ValueError:
        return text


def _get_attribute(attributes: str, name: str) -> str | None:
    """Return the decoded value of the last attribute called `name`, or None if it is absent."""
    for key, double_quoted, single_quoted, unquoted in reversed(
        _ATTRIBUTE.findall(attributes)
    ):
        if key.lower() == name:
            return _decode(double_quoted or single_quoted or unquoted)
    return None


@dataclass(frozen=True)
class Selector:
    """Matches elements by lowercase tag and class, both optional.

    A single class matches any of an element's classes; several must equal its full class list, in order.
    """

    tag: str | None = None
    classes: str = ""

    @cached_property
    def _words(self) -> list[str]:
        return self.classes.split()

    def matches(self, tag: str, attributes: str) -> bool:
        expected = self._words
        if self.tag and tag != self.tag:
            return False
        if expected and expected[0] not in attributes and "&" not in attributes:
            return False
        if not expected or attributes == f' class="{self.classes}"':
            return True
        actual = (_get_attribute(attributes, "class") or "").split()
        return expected[0] in actual if len(expected) == 1 else expected == actual


@dataclass(frozen=True)
class Texts:
    """Extracts the text of every `tag` element in the container."""

    container: Selector
    tag: str
    data_type = "array<string>"

    def pick(self, elements: list[Element], get_text: TextGetter) -> list[str]:
        return [get_text(content) for tag, _, content, _ in elements if tag == self.tag]


@dataclass(frozen=True)
class Attributes:
    """Extracts the attribute `name`, where present, from every `tag` element in the container."""

    container: Selector
    tag: str
    name: str
    data_type = "array<string>"

    def pick(self, elements: list[Element], get_text: TextGetter) -> list[str]:
        values = (
            _get_attribute(attributes, self.name)
            for tag, attributes, _, _ in elements
            if tag == self.tag
        )
        return [value for value in values if value is not None]


@dataclass(frozen=True)
class Sections:
    """Pairs each heading in the container with the consecutive `value_tag` siblings right after it."""

    container: Selector
    heading: Selector
    value_tag: str
    data_type = "array<struct<heading:string,value:string>>"

    def pick(
        self, elements: list[Element], get_text: TextGetter
    ) -> list[tuple[str, str]]:
        sections, open_sections = [], {}
        for tag, attributes, content, parent in elements:
            if tag != self.value_tag:
                open_sections.pop(parent, None)
            else:
                for values in open_sections.get(parent, ()):
                    values.append(get_text(content))
            if self.heading.matches(tag, attributes):
                sections.append((get_text(content), []))
                open_sections.setdefault(parent, []).append(sections[-1][1])
        return [(heading, value) for heading, values in sections for value in values]


Part = Texts | Attributes | Sections


def make_extractor(parts: Sequence[Part]) -> Callable[[str | None], list[list | None]]:
    """Build a function that extracts each part from its first matching container (None if no match)."""
    tags = "|".join(
        {re.escape(part.container.tag or "") or _TAG_NAME for part in parts}
    )
    skip_pattern = rf"(?:[^<]++ | <(?!(?i:{tags})[\s/>]) (?:{_RAW_TEXT_ELEMENT} | /?{_TAG_NAME}{_ATTRIBUTES}/?> | {_NON_TAG_MARKUP})?)*+"
    candidate_pattern = re.compile(f"{skip_pattern}(?:{_TOKEN.pattern})?", _FLAGS)

    def extract_parts(html: str | None) -> list[list | None]:
        extracted = [None] * len(parts)
        for start_tag in candidate_pattern.finditer(html or ""):
            tag, attributes = start_tag.group("tag", "attributes")
            for i, part in enumerate(parts):
                if (
                    tag
                    and extracted[i] is None
                    and part.container.matches(tag.lower(), attributes)
                ):
                    extracted[i] = part.pick(*_parse_container(start_tag))
            if None not in extracted:
                break
        return extracted

    return extract_parts


def _parse_container(start_tag: re.Match) -> tuple[list[Element], TextGetter]:
    """Return a container's elements in document order, and a function to get their text.

    Most containers hold only text-only elements, so that case has a fast path.
    """
    if (
        start_tag["self_closed"]
        or start_tag["after_end"] is not None
        or start_tag["tag"].lower() in VOID_TAGS
    ):
        return [], _decode
    *leaves, _ = _LEAF_OR_REST.findall(start_tag.string, start_tag.start("text"))
    if leaves and leaves.pop()[-1] == start_tag["tag"]:
        return leaves, _decode
    start = start_tag.start("tag") - 1
    return _parse_nested_container(
        start_tag.string, start, start
    ) or _parse_nested_container(start_tag.string, start, 0)


def _parse_nested_container(
    html: str, start: int, scan_from: int
) -> tuple[list[Element], TextGetter] | None:
    """Parse the container at offset `start`, as the general fallback for `_parse_container`.

    Returns None if it contains an end tag that could close an element opened before `scan_from`.
    """
    elements = []
    texts = []
    stack = []
    open_tags = defaultdict(int)
    first_child_index = container_depth = 0
    for token in _TOKEN.finditer(html, scan_from):
        is_end_tag, _, tag, attributes, self_closed, text, tail_text = token.groups()
        tag = tag and tag.lower()
        if is_end_tag and open_tags[tag]:
            closed_tag = None
            while closed_tag != tag:
                closed_tag, _, span, _ = elements[stack.pop()]
                span[1] = len(texts)
                open_tags[closed_tag] -= 1
            if len(stack) < container_depth:
                break
        elif is_end_tag and scan_from:
            return None
        elif tag and not is_end_tag:
            span = [len(texts), None]
            elements.append((tag, attributes, span, stack[-1] if stack else None))
            if self_closed or tag in VOID_TAGS:
                span[1] = len(texts)
            elif tail_text is not None:
                span[1] = len(texts) + 1
            else:
                stack.append(len(elements) - 1)
                open_tags[tag] += 1
            if not container_depth and token.start() == start:
                first_child_index = len(elements)
                container_depth = len(stack)
        texts.append(text)
        if tail_text is not None:
            texts.append(tail_text)
    return elements[first_child_index:], lambda span: "".join(
        map(_decode, texts[slice(*span)])
    )
