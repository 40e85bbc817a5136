"""Tests for XLSX edge cases: cell types, corrupt files and text round-tripping."""

import os
import re
import zipfile
from random import Random

import pytest
from pyspark.sql import functions as F

from pricecrate.jobs.downloads import deliver_run_workbooks
from pricecrate.jobs.exports import export_workbooks
from pricecrate.jobs.uploads import price_workbook_files, upload_to_master_workbook
from pricecrate.sources.files import VersionedFileSet
from pricecrate.sources.table import Table
from pricecrate.sources.workbooks import read_sheets, scan_workbooks
from tests.support import pages
from tests.support.compare import assert_rows_equal, rows
from tests.support.model import HEADERS, SITE_NAMES, group_by
from tests.support.sheets import (
    read_first_sheet,
    build_workbook,
    build_workbook_from_markup,
)
from tests.support.tables import (
    make_capture_row,
    listing,
    run,
    make_upload_row,
    write_dataset,
)

HEADER_ROW_XML = (
    '<row r="1"><c r="A1" t="inlineStr"><is><t>Vegetables</t></is></c></row>'
)


def read_test_sheets(spark, *files):
    files_df = spark.createDataFrame(list(enumerate(files)), "file int, xlsx binary")
    return read_sheets(files_df, ["Vegetables"]).select(
        "file", "status", "sheet_row", F.get("cells", 0)
    )


def test_reads_each_cell_type(spark):
    cells = {
        '<c r="A2" t="s"><v>1</v></c>': "Red Onion",
        '<c r="A3"><v>1.50</v></c>': "1.50",
        '<c r="A4" t="str"><f>A2</f><v>Leek</v></c>': "Leek",
        '<c t="inlineStr"><is><t>a_x000D_b_x005F_x000D_</t></is></c><c><v>2</v></c>': "a\rb_x000D_",
        "<c/><c><v>2</v></c>": "",
    }
    shared_strings_xml = "<si><t/></si><si><r><rPr><b/></rPr><t>Red </t></r><r><t>Onion</t></r><rPh><t>hint</t></rPh></si>"
    file = build_workbook_from_markup(
        HEADER_ROW_XML + "".join(f"<row>{cell}</row>" for cell in cells),
        shared_strings_xml,
    )
    assert_rows_equal(
        read_test_sheets(spark, file),
        [
            (0, "ok", row_number, text)
            for row_number, text in enumerate(["Vegetables", *cells.values()], 1)
        ],
    )


def test_malformed_sheet_returns_no_partial_data(spark):
    valid_rows_xml = "".join(
        f'<row r="{row_number}"><c><v>1</v></c></row>' for row_number in range(2, 2000)
    )
    malformed_suffixes = [
        "<row>",
        '<row><c t="s"><v>5</v></c></row>',
        '<row r="x"/>',
        '<row r="99999999999"/>',
        "&nothing;",
    ]
    files = [
        build_workbook_from_markup(HEADER_ROW_XML + valid_rows_xml + suffix)
        for suffix in malformed_suffixes
    ]
    assert_rows_equal(
        read_test_sheets(spark, *files),
        [(file_id, "unreadable", 1, None) for file_id in range(len(files))],
    )


def test_single_byte_corruption_does_not_fail_job(spark):
    rng = Random(8)
    valid_xlsx = build_workbook(["Vegetables"], ["Onion"])
    # Simulate corruption by overwriting each byte of a valid file in turn.
    files = [
        valid_xlsx[:offset] + rng.randbytes(1) + valid_xlsx[offset + 1 :]
        for offset in range(len(valid_xlsx))
    ]
    rows_by_file = group_by(rows(read_test_sheets(spark, *files)), lambda row: row[0])
    assert len(rows_by_file) == len(files)
    assert {
        tuple(row[1:] for row in file_rows) for file_rows in rows_by_file.values()
    } == {
        (("unreadable", 1, None),),
        (("ok", 1, "Vegetables"), ("ok", 2, "Onion")),
    }


def test_export_splits_files_preserves_text_and_replaces_previous_export(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    titles = [
        "=SUM(A1)",
        " a\r\nb\t",
        "007",
        "N/A",
        "<&>]]>\"'",
        "_x0041_ _x005F__x0042_x0043_",
        "प्याज़ 🧅",
        "x" * 40_000,
        "a\x00\x0bb",
        None,
    ]
    data = write_dataset(
        tmp_path / "in",
        master_archive=[
            listing(title, "1", run_id=i // 3) for i, title in enumerate(titles)
        ][::-1],
    )
    export_workbooks(spark, data.folder, tmp_path, rows_per_workbook=2)
    exported_df = export_workbooks(
        spark, data.folder, tmp_path, rows_per_workbook=4
    ).filter(F.col("output") == "Hyperpure")
    assert_rows_equal(
        exported_df.select("file_no", "sheet_row", F.get("cells", 1)),
        [
            (i // 4, i % 4 + 2, title)
            for i, title in enumerate([*titles[:-2], "ab", ""])
        ],
    )

    files = dict(rows(VersionedFileSet(spark, tmp_path / "workbooks").read_latest()))
    file_counts = dict.fromkeys(SITE_NAMES, 1) | {"Hyperpure": 3, "Master": 3}
    assert set(files) == {
        f"{output}_data_{file_no:05d}.xlsx"
        for output, count in file_counts.items()
        for file_no in range(count)
    }
    assert list(read_first_sheet(files["DMart_data_00000.xlsx"])) == [1]
    master_sheet = read_first_sheet(files["Master_data_00000.xlsx"])
    assert list(master_sheet[1].values()) == HEADERS
    assert [
        master_sheet[row][HEADERS.index("Hyperpure_Product_Title")]
        for row in range(2, 6)
    ] == titles[:4]
    sheet_xml = (
        zipfile.ZipFile(next(tmp_path.rglob("Master_data_00000.xlsx")))
        .read("xl/worksheets/sheet1.xml")
        .decode()
    )
    assert (
        set(re.findall(r'<c r="\w+" t="(\w+)"', sheet_xml)) == {"inlineStr"}
        and "<f>" not in sheet_xml
    )


@pytest.mark.parametrize("size", [0, 1_048_576])
def test_export_rejects_out_of_range_rows_per_workbook(spark, tmp_path, size):
    with pytest.raises(ValueError, match="data rows"):
        export_workbooks(spark, write_dataset(tmp_path).folder, rows_per_workbook=size)


def test_output_over_row_limit_is_split_into_multiple_workbooks(spark, tmp_path):
    page = "".join(pages.render_hyperpure_card(f"Leek {i}") for i in range(5))
    data = write_dataset(
        tmp_path / "in",
        captures=[
            make_capture_row("Hyperpure", "Leek", page),
            make_capture_row("DMart", "Leek", pages.render_dmart_card()),
        ],
        term_workbooks=[
            make_upload_row(
                1, build_workbook(["Vegetables"], ["Leek"]), ["Hyperpure", "DMart"]
            )
        ],
    )
    master_df = upload_to_master_workbook(
        spark, data.folder, tmp_path, rows_per_workbook=4
    )
    assert_rows_equal(
        master_df.select("row_pos", "hyperpure_product_title"),
        enumerate(["", *(f"Leek {i}" for i in range(5))]),
    )
    assert len(list(tmp_path.rglob("*.xlsx"))) == 5


def test_reupload_replaces_only_files_with_same_workbook_id(spark, tmp_path):
    terms_xlsx = build_workbook(["Vegetables"], ["Leek"])
    upload_batches = {
        "first": [
            make_upload_row(workbook_id, terms_xlsx, ["DMart"])
            for workbook_id in (1, 2, 3)
        ],
        "second": [
            make_upload_row(2, terms_xlsx, ["JioMart"]),
            make_upload_row(3, None),
        ],
    }
    for name, uploads in upload_batches.items():
        upload_to_master_workbook(
            spark,
            write_dataset(tmp_path / name, term_workbooks=uploads).folder,
            tmp_path,
        )
    manifest_df = (
        VersionedFileSet(spark, tmp_path / "downloads")
        .listing.read()
        .select("workbook_id", "output")
    )
    assert_rows_equal(
        manifest_df, [(1, "DMart"), (1, "Master"), (2, "JioMart"), (2, "Master")]
    )
    superseded_df = VersionedFileSet(spark, tmp_path / "downloads").superseded.read()
    assert_rows_equal(
        superseded_df.select(F.substring_index("location", "/files/", -1)),
        [
            (f"1/0/{workbook_id}_{output}_data.xlsx",)
            for workbook_id in (2, 3)
            for output in ("DMart", "Master")
        ],
    )


def test_rerun_replaces_all_downloads_for_its_run_only(spark, tmp_path):
    for name, runs in (
        ("first", [run(1, ["DMart"]), run(2, ["DMart", "JioMart"])]),
        ("second", [run(2, ["JioMart"])]),
    ):
        deliver_run_workbooks(
            spark, write_dataset(tmp_path / name, scrape_runs=runs).folder, tmp_path
        )
    manifest_df = VersionedFileSet(spark, tmp_path / "run_downloads").listing.read()
    assert_rows_equal(
        manifest_df.select(F.substring_index("location", "/files/", -1)),
        [
            (f"{path}_data.xlsx",)
            for path in ("1/0/1/DMart", "1/0/1/Master", "2/0/2/JioMart", "2/0/2/Master")
        ],
    )


def test_workbooks_on_disk_are_priced(spark, tmp_path):
    data = write_dataset(
        tmp_path / "in",
        captures=[
            make_capture_row("JioMart", "Leek", pages.render_jiomart_card(), run_id=3)
        ],
    )
    (tmp_path / "lists").mkdir()
    (tmp_path / "lists" / "My List.xlsx").write_bytes(
        build_workbook(["Vegetables"], ["Leek"], ["Kale"], ["Leek"])
    )
    (tmp_path / "lists" / "broken.xlsx").write_bytes(b"no workbook")
    manifest_df = price_workbook_files(
        spark,
        data.folder,
        tmp_path / "out",
        workbooks=tmp_path / "lists",
        run_id=3,
        selected_sites=["JioMart"],
    )
    assert_rows_equal(
        manifest_df.select(
            F.substring_index("file_name", "/", -1), "output", "row_count"
        ),
        [("My List.xlsx", "JioMart", 2), ("My List.xlsx", "Master", 2)],
    )


def test_run_id_is_inferred_from_workbook_folder(spark, tmp_path):
    data = write_dataset(
        tmp_path / "in",
        captures=[
            make_capture_row("JioMart", "Leek", pages.render_jiomart_card(), run_id=3)
        ],
    )
    for folder in ("3", "4", "drafts"):
        (tmp_path / "lists" / folder).mkdir(parents=True)
        (tmp_path / "lists" / folder / "list.xlsx").write_bytes(
            build_workbook(["Vegetables"], ["Leek"])
        )
    manifest_df = price_workbook_files(
        spark, data.folder, tmp_path / "out", workbooks=tmp_path / "lists"
    )
    assert_rows_equal(
        manifest_df.filter("output = 'Master'").select("run_id", "row_count"),
        [(3, 1), (4, 0)],
    )
    rejected_df = Table(spark, tmp_path / "out" / "rejected_uploads").read()
    assert_rows_equal(
        rejected_df.select(F.substring_index("file_name", "/", -2), "status"),
        [("drafts/list.xlsx", "no_run")],
    )


def test_every_file_is_priced_or_rejected_with_a_reason(spark, tmp_path):
    valid_xlsx = build_workbook(["Vegetables"], ["Leek"])
    workbooks_dir = tmp_path / "my [lists] 100%"
    valid_paths = [
        "B.XLSX",
        "_c.xlsx",
        ".d.xlsx",
        "_drafts/प्याज़ #1?.xlsx",
        "a/b/c/d/e/f=1/x: y.xlsx",
        "f.xlsx/in.xlsx",
    ]
    # Synthetic invalid files, each with its expected rejection status.
    invalid_files = {
        "empty.xlsx": (b"", "unreadable"),
        "~$open.xlsx": (b"lock", "unreadable"),
        "a/fruit.xlsx": (build_workbook(["Fruit"]), "no_column"),
        "a/list.csv": (b"Vegetables", "not_xlsx"),
        "huge.xlsx": (valid_xlsx * 100, "too_large"),
    }
    for relative_path, (content, _) in (
        dict.fromkeys(valid_paths, (valid_xlsx, "ok")) | invalid_files
    ).items():
        (workbooks_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (workbooks_dir / relative_path).write_bytes(content)
    (workbooks_dir / "nothing").mkdir()
    os.mkfifo(workbooks_dir / "pipe.xlsx")

    data = write_dataset(tmp_path / "in")
    manifest_df = price_workbook_files(
        spark,
        data.folder,
        tmp_path,
        workbooks=workbooks_dir,
        run_id=1,
        max_bytes=2 * len(valid_xlsx),
    )
    relative_path = F.substring_index("file_name", "100%/", -1)
    assert_rows_equal(
        manifest_df.filter("output = 'Master'").select(relative_path),
        [(path,) for path in valid_paths],
    )
    assert_rows_equal(
        Table(spark, tmp_path / "rejected_uploads")
        .read()
        .select(relative_path, "status"),
        [
            ("pipe.xlsx", "inaccessible"),
            *((path, status) for path, (_, status) in invalid_files.items()),
        ],
    )


def test_scan_lists_workbooks_lazily_in_tasks(spark, tmp_path):
    workbooks_df = scan_workbooks(spark, tmp_path)
    (tmp_path / "later.xlsx").write_bytes(b"late")
    assert_rows_equal(workbooks_df.select("xlsx"), [(b"late",)])
    assert_rows_equal(
        scan_workbooks(spark, tmp_path / "later.xlsx").select("xlsx"), [(b"late",)]
    )
    with pytest.raises(FileNotFoundError):
        scan_workbooks(spark, tmp_path / "absent")
