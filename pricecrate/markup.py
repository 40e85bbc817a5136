"""Declarative specs for locating records in a page. They are plain data, so users can override them."""

from collections.abc import Mapping
from typing import Literal, NamedTuple


class Selector(NamedTuple):
    """Matches the elements that meet every given condition.

    ``has_class`` is one whole class token; ``class_list`` is all tokens, in order. ``attribute``
    must be present and, if ``value`` is given, equal to it. ``inside`` must match an ancestor.
    """

    tag: str | None = None
    has_class: str | None = None
    class_list: str | None = None
    attribute: str | None = None
    value: str | None = None
    inside: "Selector | None" = None

    def renamed(self, class_mapping: Mapping[str, str]) -> "Selector":
        """Return a copy with CSS classes renamed according to ``class_mapping`` (old name to new name)."""
        tokens = [
            class_mapping.get(token, token) for token in (self.class_list or "").split()
        ]
        return self._replace(
            has_class=class_mapping.get(self.has_class, self.has_class),
            class_list=" ".join(tokens) or None,
            inside=self.inside and self.inside.renamed(class_mapping),
        )


class Field(NamedTuple):
    """A value extracted from a record's descendants that match ``selector``, or from the record if it is unset.

    ``take`` selects the first match (null if there is none), all matches, or only a presence flag.
    Each match yields its ``attribute`` if one is set. Otherwise ``text`` selects the ``raw`` source text,
    the visible text with whitespace collapsed (``shown``), or the ``tag`` name.
    """

    selector: Selector | None = None
    text: Literal["raw", "shown", "tag"] = "raw"
    take: Literal["first", "all", "flag"] = "first"
    attribute: str | None = None


class RecordSpec(NamedTuple):
    """Repeated records, such as product cards. All are counted, but only the first ``limit`` are extracted."""

    selector: Selector
    fields: Mapping[str, Field]
    limit: int | None = None

    def renamed(self, class_mapping: Mapping[str, str]) -> "RecordSpec":
        """Return a copy with CSS classes renamed according to ``class_mapping`` (old name to new name)."""
        fields = {
            name: field._replace(
                selector=field.selector and field.selector.renamed(class_mapping)
            )
            for name, field in self.fields.items()
        }
        return self._replace(
            selector=self.selector.renamed(class_mapping), fields=fields
        )


class PageSpec(NamedTuple):
    """Page-level fields. The whole page is treated as a single record."""

    fields: Mapping[str, Field]


class DetailSpec(NamedTuple):
    """Expandable table rows whose details are a table nested in the following row.

    A row is expandable if it is inside a ``section`` table and one of its cells contains a
    ``toggle``. Its record has the section's title, the text of its second cell as ``label``, and
    the cell texts of the nested table as ``cells``.
    """

    section: Selector
    toggle: Selector

    def renamed(self, class_mapping: Mapping[str, str]) -> "DetailSpec":
        """Return a copy with CSS classes renamed according to ``class_mapping`` (old name to new name)."""
        return DetailSpec(
            self.section.renamed(class_mapping), self.toggle.renamed(class_mapping)
        )


class MarkerSpec(NamedTuple):
    """Checks only whether a page has a matching element, which is much cheaper than extracting records."""

    selector: Selector


Spec = RecordSpec | PageSpec | DetailSpec | MarkerSpec
