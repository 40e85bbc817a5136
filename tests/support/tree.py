"""A simple DOM tree built with the standard library's HTML parser, used as a reference for the fast extractor."""

import re
from html.parser import HTMLParser

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
BLOCK_TAGS = {
    "article",
    "aside",
    "div",
    "footer",
    "h1",
    "h2",
    "h3",
    "li",
    "main",
    "nav",
    "ol",
    "p",
    "table",
    "ul",
}


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.parent = parent
        self.content = []
        self.attributes = {name: value or "" for name, value in reversed(attributes)}
        self.classes = re.findall(r"[^ \t\n\f\r]+", self.attributes.get("class", ""))

    @property
    def children(self):
        return [child for child in self.content if isinstance(child, Node)]

    def ancestors(self):
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def descendants(self):
        return [
            node for child in self.children for node in (child, *child.descendants())
        ]

    def matches(self, tag=None, token=None, classes=None, **attributes):
        return (
            tag in (None, self.tag)
            and (token is None or token in self.classes)
            and (classes is None or classes.split() == self.classes)
            and all(
                self.attributes.get(name) == value for name, value in attributes.items()
            )
        )

    def all(self, *arguments, **conditions):
        return [
            node
            for node in self.descendants()
            if node.matches(*arguments, **conditions)
        ]

    def first(self, *arguments, **conditions):
        return next(iter(self.all(*arguments, **conditions)), None)

    @property
    def hidden(self):
        declarations = re.sub(
            r"\s", "", self.attributes.get("style", "").lower()
        ).split(";")
        is_directly_hidden = "hidden" in self.attributes or bool(
            {"display:none", "visibility:hidden"} & set(declarations)
        )
        return is_directly_hidden or (self.parent is not None and self.parent.hidden)

    def text(self, visible_only):
        if self.tag in ("script", "style") or (visible_only and self.hidden):
            return ""
        if self.tag == "br":
            return " " if visible_only else ""
        return "".join(
            child if isinstance(child, str) else child.text(visible_only)
            for child in self.content
        )


def raw(node):
    return None if node is None else node.text(False).strip()


def get_visible_text(node):
    return None if node is None else " ".join(node.text(True).split())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node(None, [], None)

    def _close(self, tag, boundary_tags=()):
        for node in (self.current, *self.current.ancestors()):
            if node.tag in boundary_tags:
                return
            if node.tag == tag:
                self.current = node.parent
                return

    def handle_starttag(self, tag, attributes):
        if tag == "li":
            self._close("li", ("ul", "ol"))
        if tag in BLOCK_TAGS:
            self._close("p", ("button",))
        node = Node(tag, attributes, self.current)
        self.current.content.append(node)
        if tag not in VOID_TAGS:
            self.current = node

    def handle_endtag(self, tag):
        self._close(tag)

    def handle_data(self, data):
        self.current.content.append(data)


def parse(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    # An unterminated comment runs to the end of the page; some parser versions would emit it as text on close().
    if not builder.rawdata.startswith("<!--"):
        builder.close()
    return builder.root
