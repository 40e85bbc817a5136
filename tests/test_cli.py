"""Test the command-line interface."""

from datetime import timedelta
from fractions import Fraction

import pytest

from pricecrate.cli import build_parser, run
from pricecrate.registry import JOBS
from pricecrate.sources.table import Table
from tests.support import pages
from tests.support.compare import assert_rows_equal
from tests.support.tables import make_capture_row, write_dataset


def parse(command_line):
    return build_parser().parse_args(command_line.split())


def test_every_job_has_help(capsys):
    parser = build_parser()
    for arguments in ([], *([job.__name__] for job in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*arguments, "--help"])
    assert "--rows-per-workbook N" in capsys.readouterr().out


def test_options_are_converted_to_parameter_types():
    assert parse("cross_site_matches --data in --threshold 2/3").threshold == Fraction(
        2, 3
    )
    assert parse("stream_collector_sessions --data in --gap 90").gap == timedelta(
        seconds=90
    )
    options = parse(
        "price_workbook_files --data in --workbooks a.xlsx --run-id 3 --selected-sites DMart"
    )
    assert (options.run_id, options.selected_sites) == (3, ["DMart"])


def test_job_without_sink_writes_to_table_named_after_job(spark, tmp_path):
    data = write_dataset(
        tmp_path,
        captures=[
            make_capture_row(
                "JioMart",
                "Onion",
                pages.render_jiomart_card().replace(pages.JM_CARD, "tile"),
            )
        ],
    )
    run(
        spark,
        parse(
            f"product_cards --data {data.folder} --out {tmp_path} --renamed {pages.JM_CARD}=tile"
        ),
    )
    assert_rows_equal(
        Table(spark, tmp_path / "product_cards").read().select("title"),
        [("Onion 1 kg",)],
    )


def test_compaction_returns_obsolete_directories(spark, tmp_path):
    table = Table(spark, tmp_path / "log").append(spark.range(2)).append(spark.range(1))
    obsolete_dirs_df = run(spark, parse(f"compact_table --data {tmp_path} --table log"))
    assert_rows_equal(
        obsolete_dirs_df,
        [(f"{table.path}/rows/batch={batch_id}",) for batch_id in (1, 2)],
    )
    assert_rows_equal(table.read(), [(0,), (0,), (1,)])
