"""The fast path reads exported workbooks without building an XML tree and matches the general reader exactly."""

import io
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricecrate.sources import xlsx
from pricecrate.sources.workbooks import (
    _read_sheet_rows,
    read_exported_workbooks,
    write_workbooks,
)
from tests.support.compare import assert_rows_equal
from tests.support.sheets import COLUMN_LETTERS, read_first_sheet

# Synthetic cell markup, some of it deliberately malformed.
CHARACTERS = 'a \t\n\r\x00\x85\uffff<>&"₹🧅'
TEXT_FRAGMENTS = [
    *CHARACTERS,
    "&amp;",
    "lt;",
    "&lt;",
    "&gt;",
    "&#13;",
    "&#65;",
    "_x0041_",
    "_x005F",
    "]]>",
]


def row(row_number, *texts):
    cell_template = (
        '<c r="{}{}" t="inlineStr"><is><t xml:space="preserve">{}</t></is></c>'
    )
    cells = "".join(
        cell_template.format(letter, row_number, text)
        for letter, text in zip(COLUMN_LETTERS, texts)
        if text is not None
    )
    return f'<row r="{row_number}">{cells}</row>'.encode()


def zip_sheet_markup(*markup):
    return xlsx.zip_workbook(markup, sum(map(len, markup)))


def assert_readers_agree(content):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(xlsx, "plain_table", lambda _: None)
        expected = _read_sheet_rows(content, None)
    assert [
        (*metadata, cells and list(cells))
        for *metadata, cells in _read_sheet_rows(content, None)
    ] == expected


def test_small_workbook_round_trips_without_zipfile_or_elementtree(monkeypatch):
    monkeypatch.setattr(xlsx, "ZipFile", None)
    monkeypatch.setattr(xlsx, "ElementTree", None)
    content = zip_sheet_markup(row(1, "Title", "Price"), row(2, None, "&lt; ₹40"))
    assert _read_sheet_rows(content, None) == [
        ("ok", 1, ("Title", "Price")),
        ("ok", 2, ("", "< ₹40")),
    ]
    assert zipfile.ZipFile(io.BytesIO(content)).testzip() is None
    assert read_first_sheet(content) == {1: {0: "Title", 1: "Price"}, 2: {1: "< ₹40"}}


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(
            st.none()
            | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=3).map("".join),
            max_size=3,
        )
    )
)
def test_readers_agree_on_arbitrary_cells(table):
    assert_readers_agree(
        zip_sheet_markup(
            *(row(number, *texts) for number, texts in enumerate(table, 1))
        )
    )
    assert_readers_agree(
        zip_sheet_markup(
            row(1, "a", "b"),
            *(row(number, *texts) for number, texts in enumerate(table, 2)),
        )
    )


@pytest.mark.parametrize("numbers", [(1, 3), (2, 3), (1, 1), (1, 2, 1), (0, 1)])
def test_readers_agree_on_irregular_row_numbers(numbers):
    assert_readers_agree(
        zip_sheet_markup(*(row(number, "Onion") for number in numbers))
    )


def test_readers_agree_on_corrupt_files():
    valid_bytes = zip_sheet_markup(row(1, "Title"), row(2, "Onion"))
    # Simulate corruption with a bit flip and a truncation at each byte offset.
    for offset in range(len(valid_bytes)):
        assert_readers_agree(
            valid_bytes[:offset]
            + bytes([valid_bytes[offset] ^ 1])
            + valid_bytes[offset + 1 :]
        )
        assert_readers_agree(valid_bytes[:offset])


def test_sheet_larger_than_one_chunk_round_trips(spark, tmp_path):
    cells = F.array(F.col("id").cast("string"), F.lit("x" * 5_000)).alias("cells")
    sheet_df = spark.range(12_000).select(F.lit("Long").alias("output"), "id", cells)
    write_args = (
        F.lit(0),
        ["id"],
        {"Long": ["Number", "Text"]},
        F.lit("long.xlsx"),
        12_000,
        tmp_path.as_uri(),
    )
    manifest_df = write_workbooks(
        sheet_df, sheet_df.select("output").distinct(), *write_args
    )
    actual_df = read_exported_workbooks(
        manifest_df.withColumn(
            "location", F.concat(F.lit(f"{tmp_path.as_uri()}/"), "name")
        )
    )
    assert_rows_equal(
        actual_df.select("sheet_row", F.get("cells", 0), F.length(F.get("cells", 1))),
        [
            (1, "Number", 4),
            *((number + 2, str(number), 5_000) for number in range(12_000)),
        ],
    )
