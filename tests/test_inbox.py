"""Repeated inbox sweeps record a status for every file and open only the files that need processing."""

import os

import pytest
from pyspark.sql import functions as F

from pricecrate.jobs.inbox import sweep_workbook_inbox
from pricecrate.jobs.uploads import read_written_master_rows
from pricecrate.sources.table import Table
from tests.support import pages
from tests.support.compare import assert_rows_equal, rows
from tests.support.sheets import build_workbook
from tests.support.tables import make_capture_row, write_dataset

ONION, LEEK = (
    make_capture_row("JioMart", term, pages.render_jiomart_card(f"Fresh {term}"))
    for term in ("Onion", "Leek")
)


def build_term_workbook(*terms):
    return build_workbook(["Vegetables"], *([term] for term in terms))


@pytest.fixture
def drop(tmp_path):
    def write_inbox_file(name, content):
        file = tmp_path / "inbox" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
        return file

    return write_inbox_file


@pytest.fixture
def sweep(spark, tmp_path):
    def run_sweep(*captures, **options):
        data = write_dataset(tmp_path / "in", captures=list(captures))
        ledger_df = sweep_workbook_inbox(
            spark,
            data.folder,
            tmp_path / "out",
            workbooks=str(tmp_path / "inbox"),
            **options,
        )
        relative_path = F.substring_index("file_name", "/inbox/", -1)
        return {
            row[0]: row[1:]
            for row in rows(
                ledger_df.select(
                    relative_path, "status", "master_rows", "cause", "sweep"
                )
            )
        }

    return run_sweep


def test_reprocesses_files_only_when_inputs_change(spark, tmp_path, drop, sweep):
    workbook_bytes = build_term_workbook("Onion", "Leek")
    complete_file = drop("1/whole.xlsx", workbook_bytes)
    drop("1/copying.xlsx", workbook_bytes[:100])
    drop("1/notes.txt", b"")
    drop("2/other.xlsx", workbook_bytes)
    expected_ledger = {
        "1/whole.xlsx": ("priced", 1, "new", 1),
        "1/copying.xlsx": ("unreadable", None, "new", 1),
        "1/notes.txt": ("not_xlsx", None, "new", 1),
        "2/other.xlsx": ("priced", 0, "new", 1),
    }
    assert sweep(ONION) == expected_ledger

    drop("1/copying.xlsx", workbook_bytes)
    expected_ledger |= {
        "1/whole.xlsx": ("priced", 2, "more_pages", 2),
        "1/copying.xlsx": ("priced", 2, "changed", 2),
    }
    assert sweep(ONION, LEEK) == expected_ledger
    assert_rows_equal(
        Table(spark, tmp_path / "out" / "rejected_uploads").read().select("status"),
        [("not_xlsx",)],
    )

    # Simulate corruption that preserves the file's size and mtime: rereading the file would reject it.
    original_stat = complete_file.stat()
    output_paths = set((tmp_path / "out").rglob("*"))
    complete_file.write_bytes(bytes(len(workbook_bytes)))
    os.utime(complete_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert sweep(ONION, ONION, ONION) == expected_ledger
    assert set((tmp_path / "out").rglob("*")) == output_paths
    master_df = read_written_master_rows(
        Table(spark, tmp_path / "out" / "downloads" / "listing").read()
    )
    assert_rows_equal(
        master_df.select("row_pos", "jiomart_title"),
        [(0, "Fresh Onion"), (1, "Fresh Leek")] * 2,
    )


def test_sweep_with_changed_settings_recovers_after_failure(
    tmp_path, monkeypatch, drop, sweep
):
    (tmp_path / "inbox").mkdir()
    assert sweep(ONION) == {}
    drop("list.xlsx", build_term_workbook("Onion"))
    assert sweep(ONION) == {"list.xlsx": ("no_run", None, "new", 1)}

    original_write = Table._write
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Table,
            "_write",
            lambda self, *args: (
                1 / 0 if "ledger" in self.path else original_write(self, *args)
            ),
        )
        sweep(ONION, run_id=1)
    assert sweep(ONION, run_id=1) == {"list.xlsx": ("priced", 1, "other_settings", 2)}
