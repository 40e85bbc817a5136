"""Tests that compare the workbook jobs with a pure-Python reference model and an independent XLSX reader."""

from pricecrate.jobs.exports import import_saved_workbooks
from pricecrate.jobs.uploads import (
    read_term_workbooks,
    upload_to_master_workbook,
    validate_term_workbooks,
)
from pricecrate.sources.table import Table
from pricecrate.streaming.master import stream_upload_requests
from tests.support.compare import assert_rows_equal
from tests.support.model import (
    HEADERS,
    SITE_NAMES,
    group_by,
    otherwise,
    build_search_requests,
)
from tests.support.sheets import read_first_sheet


def get_accepted_uploads(data):
    return [upload for upload in data.uploads if upload.status == "ok"]


def assert_rejected_uploads_stored(spark, data, path):
    rejected = [
        (upload.workbook_id, upload.xlsx, upload.status)
        for upload in data.uploads
        if upload.status != "ok"
    ]
    assert_rows_equal(
        Table(spark, path).read().select("workbook_id", "xlsx", "status"), rejected
    )


def test_terms_are_read_in_order(spark, data):
    expected = [
        (upload.workbook_id, *term) for upload in data.uploads for term in upload.terms
    ]
    assert_rows_equal(read_term_workbooks(spark, data.folder), expected)


def test_validation_reports_status_with_term_and_duplicate_counts(
    spark, data, tmp_path
):
    expected = []
    for upload in data.uploads:
        terms = [term for _, term in upload.terms]
        counts = (
            (len(terms), len(terms) - len(set(terms)))
            if upload.status == "ok"
            else (None, None)
        )
        expected.append((upload.workbook_id, upload.status, *counts))
    assert_rows_equal(validate_term_workbooks(spark, data.folder, tmp_path), expected)
    assert_rejected_uploads_stored(spark, data, tmp_path / "rejected_uploads")


def test_uploads_produce_site_and_master_workbooks(spark, data, tmp_path):
    expected_rows, expected_files = [], {}
    for upload in get_accepted_uploads(data):
        master_rows = [
            row[3:]
            for row in data.collection.sheet(
                upload.run_id, upload.selected_sites, upload.terms
            )
        ]
        expected_rows += [
            (upload.workbook_id, row_pos, *row)
            for row_pos, row in enumerate(master_rows)
        ]
        for site in set(SITE_NAMES) & set(upload.selected_sites):
            headers = [
                "Search Term",
                *(header for header in HEADERS if header.startswith(site)),
                "Source",
            ]
            projected_rows = [
                [row[HEADERS.index(header)] for header in headers]
                for row in master_rows
            ]
            expected_files[f"{upload.workbook_id}_{site}_data.xlsx"] = [
                headers,
                *(row for row in projected_rows if row[-1] == site),
            ]
            expected_files[f"{upload.workbook_id}_Master_data.xlsx"] = [
                HEADERS,
                *master_rows,
            ]

    assert_rows_equal(
        upload_to_master_workbook(spark, data.folder, tmp_path), expected_rows
    )
    assert_rejected_uploads_stored(spark, data, tmp_path / "rejected_uploads")
    assert {
        path.name: read_first_sheet(path.read_bytes())
        for path in tmp_path.rglob("*.xlsx")
    } == {
        name: {
            row_number: {col_index: text for col_index, text in enumerate(row) if text}
            for row_number, row in enumerate(rows, 1)
        }
        for name, rows in expected_files.items()
    }


def test_import_unions_saved_workbooks(spark, data, tmp_path):
    expected, unreadable_files = [], []
    for file in data.table("saved_workbooks"):
        sheet = read_first_sheet(file.xlsx)
        if sheet is None:
            unreadable_files.append((file.file_id, file.xlsx))
            continue
        index_by_header = {
            header: col_index
            for col_index, header in sorted(sheet.pop(1, {}).items(), reverse=True)
        }
        for row_number, cells in sheet.items():
            expected.append(
                (
                    file.file_id,
                    row_number - 2,
                    *(cells.get(index_by_header.get(header), "") for header in HEADERS),
                )
            )
    assert_rows_equal(import_saved_workbooks(spark, data.folder, tmp_path), expected)
    assert_rows_equal(
        Table(spark, tmp_path / "unreadable_workbooks")
        .read()
        .select("file_id", "xlsx"),
        unreadable_files,
    )


def test_streamed_uploads_populate_search_queue(spark, data, tmp_path):
    search_requests = {
        (upload.run_id, site, otherwise(term), upload.workbook_id, upload.uploaded_at)
        for upload in get_accepted_uploads(data)
        for site, _, term in build_search_requests(upload.selected_sites, upload.terms)
    }
    requests_by_key = group_by(search_requests, lambda request: request[:3])
    expected = [
        (*key, len(requests), min(request[4] for request in requests))
        for key, requests in requests_by_key.items()
    ]
    assert_rows_equal(stream_upload_requests(spark, data.folder, tmp_path), expected)
    assert_rejected_uploads_stored(spark, data, tmp_path / "rejected_arrivals")
