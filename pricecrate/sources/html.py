"""HTML parser for record extraction: finds elements in a single page and extracts their text.

Spark's XPath functions require well-formed XML and regular expressions can't handle nesting, so
this step runs in Python. No DOM tree is built: an element is the index of its start tag, and its
content is the range of tags and text nodes up to its end. The parser never raises on any input.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from html import unescape

from pricecrate.markup import Selector

_START_TAG = re.compile(
    r"""[a-zA-Z][^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?[^>=]*+)*+>?""", re.ASCII
)
_MARKUP = re.compile(
    rf"""<(
        /[^>]*+>?
      | (?i:script)(?=[\s/>]).*?(?:</(?i:script)(?=[\s/>])[^>]*+>?|\Z)
      | (?i:style)(?=[\s/>]).*?(?:</(?i:style)(?=[\s/>])[^>]*+>?|\Z)
      | {_START_TAG.pattern}
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_NAME = re.compile(r"(/?)([a-zA-Z][^\s/>]*)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_CLASS_TOKEN = re.compile(r"[^ \t\n\f\r]+")
_HIDDEN_STYLE = re.compile(
    r"(?i)(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\s*(?:;|!|$)"
)
# In an attribute value, "&copy=1" is a URL query parameter rather than an entity.
_ATTRIBUTE_ENTITY = re.compile(r"&(?:#\w+;?|\w+;|(?:amp|lt|gt|quot|nbsp)(?![\w=]))")
_OVERLONG_ENTITY = re.compile(r"&#[0-9]{100,};?")

# Scripts and styles are tokenized as a single tag, so their content produces no elements or text.
_RAW_TEXT_TAGS = {"script", "style"}
_VOID_TAGS = _RAW_TEXT_TAGS | set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements with an optional end tag. The next element of the same kind closes them, unless it is in a nested container.
# Any block-level start tag also closes a paragraph.
_SCOPE_BOUNDARY_TAGS = {
    "li": ("ul", "ol", "menu"),
    "p": ("td", "th", "button", "object", "template"),
    "td": ("table",),
    "th": ("table",),
    "tr": ("table",),
}
_BLOCK_TAGS = """
    address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul
""".split()
_IMPLIED_END_TAGS = dict.fromkeys(_BLOCK_TAGS, ("p",)) | {
    "li": ("li", "p"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr",),
}
_START, _END, _EMPTY, _SKIP = range(4)
_HIDDEN, _BREAK = "hidden", "break"
_MAX_CACHED_TAGS = 2_000
_MAX_CACHED_CHARACTERS = 2**19

DOCUMENT_ROOT = -1


@dataclass(slots=True)
class Tag:
    """A parsed tag. ``marks`` holds the selectors it matches, ignoring their ancestor constraints."""

    role: int
    name: str = ""
    ends_unclosed: Sequence[str] = ()
    marks: Sequence[Selector | str] = ()
    attributes: dict[str, str] | None = None


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_ENTITY.sub("\N{REPLACEMENT CHARACTER}", text))


def _join_text(texts: list[str]) -> str:
    text = "".join(texts)
    return "".join(map(_decode_entities, texts)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    attributes = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(source):
        value = double_quoted or single_quoted or unquoted
        if "&" in value:
            value = _ATTRIBUTE_ENTITY.sub(
                lambda entity: _decode_entities(entity[0]), value
            )
        attributes.setdefault(name.lower(), value)
    if "class" in attributes:
        attributes["class"] = " ".join(_CLASS_TOKEN.findall(attributes["class"]))
    return attributes


def _is_self_closing(source: str) -> bool:
    """Return whether a start tag ends with a slash that isn't part of an unquoted value such as ``href=/veg/``."""
    return source.endswith("/>") and all(
        match.end() < len(source) - 1 for match in _ATTRIBUTE.finditer(source)
    )


def _matches_selector(selector: Selector, attributes: dict[str, str]) -> bool:
    return (
        (
            selector.has_class is None
            or selector.has_class in attributes.get("class", "").split(" ")
        )
        and (
            selector.class_list is None
            or selector.class_list == attributes.get("class")
        )
        and (selector.attribute is None or selector.attribute in attributes)
        and (
            selector.value is None
            or selector.value == attributes.get(selector.attribute)
        )
    )


class TagCache(dict):
    """Cache of parsed tags, since a site's pages repeat a small set of tags.

    Link and image tags rarely repeat and can be very long, so the cache is cleared when it reaches its tag or
    character limit. Evicted tags are parsed again on demand.
    """

    def __init__(self, selectors: Iterable[Selector]):
        super().__init__()
        self._characters = 0
        self.selectors = set()
        for selector in selectors:
            while selector:
                self.selectors.add(selector)
                selector = selector.inside
        # Most unique tags, such as images and links, can't match any selector, so skip parsing their attributes.
        relevant_attributes = {
            "class",
            "hidden",
            "style",
            *(sel.attribute for sel in self.selectors if sel.attribute),
        }
        self._telling = re.compile("|".join(map(re.escape, relevant_attributes)))
        name_only_tags = (
            sel.tag
            for sel in self.selectors
            if sel == Selector(sel.tag, inside=sel.inside)
        )
        self._always_wanted = {"br", *name_only_tags}

    def __missing__(self, source: str) -> Tag:
        match = _NAME.match(source)
        if not match or not source.endswith(">"):
            return Tag(_SKIP)
        name = match[2].lower()
        if (
            name in _RAW_TEXT_TAGS
            and not match[1]
            and (start_tag := _START_TAG.match(source)[0]) != source
        ):
            return self[start_tag]
        if len(self) >= _MAX_CACHED_TAGS or self._characters >= _MAX_CACHED_CHARACTERS:
            self.clear()
            self._characters = 0
        self._characters += len(source)
        tag = self[source] = (
            Tag(_END, name)
            if match[1]
            else self._start_tag(name, source[match.end() :])
        )
        return tag

    def _start_tag(self, name: str, attribute_text: str) -> Tag:
        role = (
            _EMPTY if name in _VOID_TAGS or _is_self_closing(attribute_text) else _START
        )
        if self._always_wanted.isdisjoint((name, None)) and not self._telling.search(
            attribute_text.lower()
        ):
            return Tag(role, name, _IMPLIED_END_TAGS.get(name, ()))
        attributes = _parse_attributes(attribute_text)
        marks = [
            sel
            for sel in self.selectors
            if sel.tag in (None, name) and _matches_selector(sel, attributes)
        ]
        if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
            marks.append(_HIDDEN)
        elif name == "br":
            marks.append(_BREAK)
        return Tag(role, name, _IMPLIED_END_TAGS.get(name, ()), marks, attributes)


class Page:
    """A parsed HTML page. Unmatched end tags are ignored, and unclosed elements extend to the end of the page."""

    def __init__(self, html: str, tag_cache: TagCache):
        tokens = _MARKUP.split(html)
        self.tags = list(map(tag_cache.__getitem__, tokens[1::2]))
        self.parents = parents = [DOCUMENT_ROOT] * len(self.tags)
        self.ends = ends = [len(self.tags)] * (len(self.tags) + 1)
        self._marked = elements_by_mark = defaultdict(list)
        self._texts = tokens[2::2]
        self._shown_texts = None

        # Stack of open elements, outermost first, plus one stack per tag name to avoid linear searches.
        stack = [DOCUMENT_ROOT]
        open_by_name = defaultdict(list)
        for index, tag in enumerate(self.tags):
            role = tag.role
            if role == _END:
                if same_name_stack := open_by_name[tag.name]:
                    if same_name_stack[-1] != stack[-1]:
                        self._close_from(
                            same_name_stack[-1] + 1, index, stack, open_by_name
                        )
                    ends[stack.pop()] = index
                    del same_name_stack[-1]
            elif role != _SKIP:
                for name in tag.ends_unclosed:
                    if open_by_name[name] and not _has_open_scope_boundary(
                        open_by_name[name][-1], _SCOPE_BOUNDARY_TAGS[name], open_by_name
                    ):
                        self._close_from(
                            open_by_name[name][-1], index, stack, open_by_name
                        )
                parents[index] = stack[-1]
                for mark in tag.marks:
                    elements_by_mark[mark].append(index)
                if role == _START:
                    stack.append(index)
                    open_by_name[tag.name].append(index)
                else:
                    ends[index] = index

    def _close_from(
        self,
        element: int,
        end: int,
        stack: list[int],
        open_by_name: dict[str, list[int]],
    ) -> None:
        while stack[-1] >= element:
            self.ends[open_by_name[self.tags[stack.pop()].name].pop()] = end

    def find(self, selector: Selector, within: int = DOCUMENT_ROOT) -> list[int]:
        """Return the descendants of ``within`` that match ``selector``, in document order."""
        candidates = self._marked[selector]
        matches = candidates[
            bisect_right(candidates, within) : bisect_left(
                candidates, self.ends[within]
            )
        ]
        return (
            [i for i in matches if self.enclosing(i, selector.inside) is not None]
            if selector.inside
            else matches
        )

    def enclosing(self, element: int, selector: Selector) -> int | None:
        """Return the nearest ancestor that matches ``selector``, or None."""
        while (element := self.parents[element]) != DOCUMENT_ROOT:
            if selector in self.tags[element].marks:
                return (
                    element
                    if not selector.inside
                    or self.enclosing(element, selector.inside) is not None
                    else None
                )
        return None

    def is_hidden(self, element: int) -> bool:
        """Return whether the element or an ancestor is hidden by an attribute or an inline style."""
        if not self._marked[_HIDDEN]:
            return False
        while element != DOCUMENT_ROOT and _HIDDEN not in self.tags[element].marks:
            element = self.parents[element]
        return element != DOCUMENT_ROOT

    def raw_text(self, element: int) -> str:
        """Return all text inside the element, with leading and trailing whitespace stripped."""
        return _join_text(self._texts[element : self.ends[element]]).strip()

    def shown_text(self, element: int) -> str:
        """Return the element's visible text, collapsing line breaks and whitespace runs to a single space."""
        if self._shown_texts is None:
            self._shown_texts = visible_texts = list(self._texts)
            for index in self._marked[_BREAK]:
                visible_texts[index] = " " + visible_texts[index]
            end = 0
            for index in self._marked[_HIDDEN]:
                if index >= end:
                    end = self.ends[index]
                    visible_texts[index:end] = [""] * (end - index)
        return " ".join(
            _join_text(self._shown_texts[element : self.ends[element]]).split()
        )


def has_match(html: str, selector: Selector, tag_cache: TagCache) -> bool:
    """Return whether any element matches. Nesting is only resolved if the selector has an ancestor constraint."""
    if selector.inside:
        return bool(Page(html, tag_cache).find(selector))
    return any(
        selector in tag_cache[match[1]].marks for match in _MARKUP.finditer(html)
    )


def _has_open_scope_boundary(
    element: int, boundary_tags: Iterable[str], open_by_name: dict[str, list[int]]
) -> bool:
    """Return whether any of ``boundary_tags`` is open inside the element, such as a nested list in an ``li``."""
    for name in boundary_tags:
        if open_by_name.get(name) and open_by_name[name][-1] > element:
            return True
    return False
