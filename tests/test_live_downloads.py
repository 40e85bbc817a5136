"""The streaming job produces the same workbooks as the batch job and writes only those that changed."""

import pytest

from pricecrate.descriptions import parse_site_configs
from pricecrate.jobs.downloads import deliver_run_workbooks
from pricecrate.sources.files import VersionedFileSet
from pricecrate.sources.table import Table
from pricecrate.streaming.batch_log import BatchLog
from pricecrate.streaming.downloads import stream_run_workbooks
from pricecrate.streaming.feed import Feed
from tests.support import pages
from tests.support.compare import assert_rows_equal, rows
from tests.support.tables import (
    time_after_start,
    make_capture_row,
    menu,
    run,
    terms,
    write_dataset,
    write_rows,
)

SELECTED_SITES = ["DMart", "JioMart"]


class LiveDownloadsHarness:
    """Test harness that streams the captures of two scrape runs searching for onions."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.captures = []
        self.runs = [run(1, SELECTED_SITES), run(2, SELECTED_SITES)]
        self.terms = terms("Onion") + terms("Onion", run_id=2)
        self.files = VersionedFileSet(spark, folder / "live_downloads")
        cards = {
            "DMart": pages.render_dmart_card(),
            "JioMart": pages.render_jiomart_card("Red onion"),
        }
        self.land(
            *(
                make_capture_row(site, "Onion", cards[site], run_id=run_id)
                for site in SELECTED_SITES
                for run_id in (1, 2)
            )
        )

    def land(self, *captures):
        self.captures += captures
        write_rows(
            self.folder / "landing" / f"{len(self.captures)}.parquet",
            "captures",
            list(captures),
        )

    def data(self):
        tables = {
            "captures": self.captures,
            "scrape_runs": self.runs,
            "run_terms": self.terms,
        }
        return write_dataset(self.folder / "in", **tables).folder

    def start(self, **options):
        """Run the stream, assert that it matches the batch job, and return the names of the newly written sheets."""
        existing_files = set(self.folder.rglob("*.xlsx"))
        data_dir = self.data()
        streamed_df = stream_run_workbooks(
            self.spark,
            data_dir,
            self.folder,
            Feed(str(self.folder / "landing")),
            **options,
        )
        assert_rows_equal(
            streamed_df, rows(deliver_run_workbooks(self.spark, data_dir, **options))
        )
        return {
            f"{file.parent.name}/{file.name.split('_')[0]}"
            for file in set(self.folder.rglob("*.xlsx")) - existing_files
        }


def test_streamed_workbooks_match_batch_job(spark, data, tmp_path):
    streamed_df = stream_run_workbooks(
        spark, data.folder, tmp_path, rows_per_workbook=40
    )
    assert_rows_equal(streamed_df, rows(deliver_run_workbooks(spark, data.folder)))
    if captures := data.table("captures"):
        batches_df = BatchLog(spark, f"{tmp_path}/live_downloads_runs").read()
        assert_rows_equal(batches_df.groupBy().sum("row_count"), [(len(captures),)])


def test_only_changed_sheets_are_written(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pricecrate.streaming.downloads.MAX_BATCHES", 2)
    harness = LiveDownloadsHarness(spark, tmp_path)
    assert len(harness.start()) == 6

    late_menu = menu("DMart", "Onion", pages.dmart_menu(("1 kg", "₹38")))
    harness.land(
        *harness.captures,
        make_capture_row("DMart", "Onion", None, run_id=2, attempt=2),
        late_menu,
    )
    assert harness.start() == {"1/DMart", "1/Master"}
    assert harness.files.superseded.read().count() == 2

    harness.runs = [
        run(1, SELECTED_SITES, stopped_at=time_after_start(hours=1)),
        run(3, ["DMart"]),
    ]
    assert harness.start() == {"3/DMart", "3/Master"}


def test_site_config_change_rewrites_only_affected_sheets(spark, tmp_path):
    harness = LiveDownloadsHarness(spark, tmp_path)
    harness.runs[1] = run(2, [*SELECTED_SITES, "Stall"])
    harness.land(make_capture_row("Stall", "Onion", "<li><b>Nashik</b></li>", run_id=2))
    harness.start()
    # Fictional retailer for this test.
    site_config = {
        "name": "Stall",
        "card": {"tag": "li"},
        "fields": {"farm": {"tag": "b"}},
    }
    assert harness.start(sites=parse_site_configs([site_config])) == {
        "1/Master",
        "2/Master",
        "2/Stall",
    }


@pytest.mark.parametrize(
    ("table", "rewritten"), [("live_downloads/listing", 6), ("live_downloads_runs", 0)]
)
def test_interrupted_batch_completes_on_restart(
    spark, tmp_path, monkeypatch, table, rewritten
):
    harness = LiveDownloadsHarness(spark, tmp_path)
    original_write = Table._write
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(
            Table,
            "_write",
            lambda self, *args: (
                1 / 0 if self.path.endswith(table) else original_write(self, *args)
            ),
        )
        harness.start()
    assert len(harness.start()) == rewritten


def test_reverting_interrupted_term_change_restores_workbooks(
    spark, tmp_path, monkeypatch
):
    harness = LiveDownloadsHarness(spark, tmp_path)
    original_publish = VersionedFileSet.publish
    harness.start()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(harness, "terms", terms("Onion", "Onion"))
        patch.setattr(
            VersionedFileSet,
            "publish",
            lambda *args, **kwargs: (original_publish(*args, **kwargs), 1 / 0),
        )
        harness.start()
    assert len(harness.start()) == 6
