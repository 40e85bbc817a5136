"""Test shuffle behavior and edge-case rows in workbook exports."""

from pyspark.sql import functions as F

from pricecrate.jobs.exports import export_workbooks
from pricecrate.operators import ordered
from pricecrate.sources.workbooks import write_workbooks
from tests.support.compare import assert_rows_equal
from tests.support.tables import listing, write_dataset


def test_cells_are_concatenated_before_shuffle(spark, tmp_path, capsys):
    df = spark.range(10).selectExpr(
        "'Master' AS output", "id", "array(string(id), '') AS cells"
    )
    write_args = (
        F.shiftright("id", 3),
        ["id"],
        {"Master": ["A", "B"]},
        F.col("file_no").cast("string"),
        4,
        str(tmp_path),
    )
    write_workbooks(df, spark.sql("SELECT 'Master' AS output"), *write_args).explain()
    assert "array_join" in capsys.readouterr().out.partition("Exchange")[2]


def test_small_runs_share_ranges_and_special_characters_do_not_shift_cells(
    spark, tmp_path, monkeypatch
):
    staged_dfs, original_staged = [], ordered.staged
    monkeypatch.setattr(
        ordered,
        "staged",
        lambda df: staged_dfs.append(original_staged(df)) or staged_dfs[-1],
    )
    # Synthetic titles, including control characters that XML forbids.
    expected_titles = {
        "a\x1fb\x1e": "ab",
        "\x1f": "",
        None: "",
        "": "",
        " =1\n": " =1\n",
    }
    input_rows = [
        (run_id, title)
        for run_id in (None, *range(-50, 300))
        for title in expected_titles
    ]
    archive_rows = [listing(title, "7", run_id=run_id) for run_id, title in input_rows]
    data = write_dataset(
        tmp_path / "in", master_archive=[*archive_rows, archive_rows[-1]]
    )

    exported_df = export_workbooks(
        spark, data.folder, tmp_path, rows_per_workbook=402
    ).filter("output = 'Hyperpure'")
    assert_rows_equal(
        exported_df.select(
            "file_no", "sheet_row", F.get("cells", 1), F.get("cells", 2)
        ),
        [
            (index // 402, index % 402 + 2, expected_titles[title], "7")
            for index, (_, title) in enumerate([*input_rows, input_rows[-1]])
        ],
    )
    assert staged_dfs[-1].count() < 40
