"""Extract a DataFrame of records from a DataFrame of HTML pages.

Pages are sent to Python once, in Arrow batches, directly from the scan. Only the extracted text is returned,
so downstream stages never shuffle HTML. Each batch is processed in small slices, because its pages and records
take several times as much memory as Python objects. Duplicate pages within a slice are parsed only once.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pricecrate.markup import (
    DetailSpec,
    Field,
    MarkerSpec,
    PageSpec,
    RecordSpec,
    Selector,
    Spec,
)
from pricecrate.sources.html import DOCUMENT_ROOT, Page, TagCache, has_match

_FIELD_TYPES = {"first": pa.string(), "all": pa.list_(pa.string()), "flag": pa.bool_()}
_DETAIL_TYPES = {
    "section": pa.string(),
    "label": pa.string(),
    "cells": pa.list_(pa.string()),
}
_TABLE = Selector("table")
_ROW = Selector("tr")
_CELL = Selector("td")
_PAGES_PER_SLICE = 500
_BYTES_PER_SLICE = 2**19
_BYTES_PER_BATCH = 2**21
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_records(
    pages: DataFrame,
    html: Column,
    layout: Column,
    specs: Mapping[str, Mapping[int, Spec]],
) -> DataFrame:
    """Parse each page with the versioned specs for its ``layout``, handling all layouts in one pass.

    Adds ``markup_version`` (the highest version whose spec finds a record, or null if none does), ``found`` (the
    number of records on the page) and ``records`` (an array of structs with the fields of all specs). Fields
    from other layouts are null. A page with a null ``html`` or ``layout`` has no records.
    """
    records_type = pa.list_(
        _record_type(spec for versions in specs.values() for spec in versions.values())
    )
    result_type = pa.struct(
        {"markup_version": pa.int32(), "found": pa.int32(), "records": records_type}
    )

    @F.arrow_udf(from_arrow_type(result_type))
    def read_records(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        parsers_by_layout = {
            layout_name: [
                (version, spec, TagCache(_get_selectors(spec)))
                for version, spec in sorted(versions.items(), reverse=True)
            ]
            for layout_name, versions in specs.items()
        }

        def parse_page(layout_name: str | None, html_bytes: bytes | None) -> tuple:
            for version, spec, tag_cache in (
                parsers_by_layout.get(layout_name, ()) if html_bytes else ()
            ):
                record_count, records = _read(
                    html_bytes.decode(errors="replace"), spec, tag_cache
                )
                if record_count:
                    return version, record_count, records
            return None, 0, []

        for page_slice in _iter_page_slices(batches):
            results_by_page = {
                page: parse_page(*page) for page in dict.fromkeys(page_slice)
            }
            yield pa.array([results_by_page[page] for page in page_slice], result_type)

    # Wrap the UDF in a generator so Spark cannot inline it into downstream filters and parse each page again.
    return pages.select(
        "*", F.inline(F.array(read_records(layout, html.cast("binary"))))
    )


def extract_records(
    pages: DataFrame, spec: Spec, html_col: str = "html", position: str = "record_pos"
) -> DataFrame:
    """Return one row per record: the page's columns except ``html_col``, the record's ``position`` and its fields."""
    page_cols = [name for name in pages.columns if name != html_col]
    parsed_df = with_records(pages, F.col(html_col), F.lit("page"), {"page": {1: spec}})
    return parsed_df.select(
        *page_cols, F.posexplode("records").alias(position, "record")
    ).select(*page_cols, position, "record.*")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about 2 MB for actions run in this block. A larger page is still sent whole.

    Spark's default batches grow to 64 MB, and a worker holds the previous one while receiving the next. Spark reads
    the limit from the session when an action runs, so it is set only for this block. A user-set limit is preserved.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(_MAX_BATCH_BYTES_KEY, _BYTES_PER_BATCH)
    try:
        yield
    finally:
        spark.conf.unset(_MAX_BATCH_BYTES_KEY)


def _iter_page_slices(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[list[tuple[str | None, bytes | None]]]:
    """Yield small slices of (layout, HTML) pairs in input order. A page is never split, regardless of its size."""
    for layouts, documents in batches:
        start, slice_bytes = 0, 0
        for end, length in enumerate(pc.binary_length(documents).to_pylist(), 1):
            slice_bytes += length or 0
            if (
                slice_bytes >= _BYTES_PER_SLICE
                or end - start == _PAGES_PER_SLICE
                or end == len(documents)
            ):
                yield list(
                    zip(
                        layouts[start:end].to_pylist(),
                        documents[start:end].to_pylist(),
                        strict=True,
                    )
                )
                start, slice_bytes = end, 0


def _field_types(spec: Spec) -> dict[str, pa.DataType]:
    match spec:
        case MarkerSpec():
            return {}
        case DetailSpec():
            return _DETAIL_TYPES
    return {name: _FIELD_TYPES[field.take] for name, field in spec.fields.items()}


def _record_type(specs: Iterable[Spec]) -> pa.StructType:
    merged_types = {"hidden": pa.bool_()}
    for spec in specs:
        for name, arrow_type in _field_types(spec).items():
            if merged_types.setdefault(name, arrow_type) != arrow_type:
                raise ValueError(
                    f"the field {name!r} has different types in different layouts"
                )
    return pa.struct(merged_types)


def _get_selectors(spec: Spec) -> list[Selector | None]:
    match spec:
        case MarkerSpec():
            return [spec.selector]
        case DetailSpec():
            return [spec.section, spec.toggle, _TABLE, _ROW, _CELL]
        case PageSpec():
            return [field.selector for field in spec.fields.values()]
    return [spec.selector, *(field.selector for field in spec.fields.values())]


def _read(html: str, spec: Spec, tag_cache: TagCache) -> tuple[int, list[dict]]:
    if isinstance(spec, MarkerSpec):
        return int(has_match(html, spec.selector, tag_cache)), []
    page = Page(html, tag_cache)
    if isinstance(spec, RecordSpec):
        elements = page.find(spec.selector)
        return len(elements), [
            _extract_record(page, element, spec.fields)
            for element in elements[: spec.limit]
        ]
    records = (
        _extract_detail_rows(page, spec)
        if isinstance(spec, DetailSpec)
        else [_extract_record(page, DOCUMENT_ROOT, spec.fields)]
    )
    return len(records), records


def _extract_record(page: Page, element: int, fields: Mapping[str, Field]) -> dict:
    record = {"hidden": page.is_hidden(element)}
    for name, field in fields.items():
        matches = page.find(field.selector, element) if field.selector else [element]
        if field.take == "flag":
            record[name] = bool(matches)
        elif field.take == "all":
            record[name] = [_value(page, match, field) for match in matches]
        elif matches:
            record[name] = _value(page, matches[0], field)
    return record


def _value(page: Page, element: int, field: Field) -> str | None:
    if field.attribute:
        return page.tags[element].attributes.get(field.attribute)
    if field.text == "tag":
        return page.tags[element].name
    return page.shown_text(element) if field.text == "shown" else page.raw_text(element)


def _extract_detail_rows(page: Page, spec: DetailSpec) -> list[dict]:
    toggle_parents = {page.parents[toggle] for toggle in page.find(spec.toggle)}
    expandable_rows = {
        page.parents[cell] for cell in page.find(_CELL) if cell in toggle_parents
    }
    records, next_row_by_parent = [], {}
    for row in reversed(page.find(_ROW)):
        next_row, next_row_by_parent[page.parents[row]] = (
            next_row_by_parent.get(page.parents[row]),
            row,
        )
        section = page.enclosing(row, spec.section) if row in expandable_rows else None
        if section is not None:
            row_cells = page.find(_CELL, row)
            tables = [] if next_row is None else page.find(_TABLE, next_row)
            records.append(
                {
                    "hidden": page.is_hidden(row),
                    "section": page.tags[section].attributes.get("title"),
                    "label": (
                        page.shown_text(row_cells[1]) if len(row_cells) > 1 else None
                    ),
                    "cells": (
                        [page.shown_text(cell) for cell in page.find(_CELL, tables[0])]
                        if tables
                        else None
                    ),
                }
            )
    return records[::-1]
