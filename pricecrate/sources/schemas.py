"""Declared schemas of the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from pricecrate.layout import ARCHIVE_TEXT_COLUMNS

SCHEMAS = {
    "sites": "site string, site_rank bigint, card_limit int, max_attempts int",
    "scrape_runs": "run_id bigint, started_at timestamp, selected_sites array<string>, stopped_at timestamp",
    "run_terms": "run_id bigint, term_pos bigint, search_term string",
    "captures": (
        "capture_id string, run_id bigint, site string, kind string, search_term string, attempt int, card_pos int,"
        " pack_pos int, url string, captured_at timestamp, html string, error string, delivered_at timestamp"
    ),
    "term_workbooks": (
        "workbook_id bigint, run_id bigint, file_name string, uploaded_at timestamp,"
        " selected_sites array<string>, xlsx binary"
    ),
    "saved_workbooks": "file_id bigint, file_name string, saved_at timestamp, xlsx binary",
    "master_archive": (
        "run_id bigint, row_pos bigint, scraped_at timestamp, "
        + ", ".join(f"{name} string" for name in ARCHIVE_TEXT_COLUMNS)
    ),
    "title_labels": (
        "label_id bigint, site string, search_term string, title string, relevant boolean, commodity string,"
        " labeled_at timestamp"
    ),
    "pages": "page_id bigint, url string, html string",
}


class SchemaMismatch(ValueError):
    """Raised when a DataFrame or file doesn't match the declared schema of its table."""


def column_types(schema: StructType) -> list[tuple[str, str]]:
    """Return sorted (name, type) pairs for comparing schemas regardless of column order and nullability."""
    return sorted((column.name, column.dataType.simpleString()) for column in schema)


def merge_record_fields(schema: StructType, other: StructType) -> StructType:
    """Return ``schema`` with each array-of-struct column extended by the fields that exist only in ``other``."""
    structs = _record_types(schema)
    other_structs = _record_types(other)
    new_fields = {
        name: [
            field
            for field in other_structs.get(name, ())
            if field.name not in structs[name].names
        ]
        for name in structs
    }
    return _replace_record_types(
        schema,
        {
            name: StructType([*structs[name], *fields])
            for name, fields in new_fields.items()
            if fields
        },
    )


def align_record_fields(df: DataFrame, schema: StructType) -> DataFrame:
    """Align array-of-struct columns with ``schema`` where that only reorders fields or adds null ones."""
    source = _record_types(df.schema)
    target = _record_types(schema)
    mismatched = [
        name
        for name in source
        if name in target and source[name].names != target[name].names
    ]
    compatible = [
        name
        for name in mismatched
        if set(column_types(source[name])) <= set(column_types(target[name]))
    ]
    return (
        df.to(
            _replace_record_types(
                df.schema, {name: target[name] for name in compatible}
            )
        )
        if compatible
        else df
    )


def _record_types(schema: StructType) -> dict[str, StructType]:
    element_types = {
        column.name: getattr(column.dataType, "elementType", None) for column in schema
    }
    return {
        name: element_type
        for name, element_type in element_types.items()
        if isinstance(element_type, StructType)
    }


def _replace_record_types(
    schema: StructType, structs: dict[str, StructType]
) -> StructType:
    array_fields = {
        name: StructField(name, ArrayType(struct.toNullable()))
        for name, struct in structs.items()
    }
    return StructType([array_fields.get(column.name, column) for column in schema])
