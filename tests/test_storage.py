"""Tests for table storage, versioned output files and the shared staging folder."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricecrate.jobs.ingest import ingest_captures
from pricecrate.jobs.site_prices import hyperpure_prices
from pricecrate.operators.incremental import DerivedTable
from pricecrate.session import get_shared_folder, staged
from pricecrate.sources.files import VersionedFileSet, write_files
from pricecrate.sources.schemas import SchemaMismatch
from pricecrate.sources.table import Table
from tests.support import pages
from tests.support.compare import assert_rows_equal
from tests.support.tables import make_capture_row, terms, write_dataset, write_rows


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, "key string, value int").coalesce(
        1
    )


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(
    spark, tmp_path, frame
):
    table = (
        Table(spark, tmp_path)
        .append(frame(("a", 1)))
        .append(frame(("a", 1), (None, 2)).select("value", "key"))
    )
    valid_df = frame(("b", 3))
    for mismatched_df in (
        valid_df.drop("value"),
        valid_df.withColumn("more", F.lit(1)),
        valid_df.toDF("Key", "value"),
        valid_df.withColumn("value", F.lit("3")),
    ):
        with pytest.raises(SchemaMismatch):
            table.append(mismatched_df)
    assert_rows_equal(table.read(), [("a", 1), ("a", 1), (None, 2)])


def test_schema_evolution_is_opt_in_and_preserves_existing_files(
    spark, tmp_path, frame
):
    table = Table(spark, tmp_path).append(frame(("a", None)))
    original_files = set(table.read().inputFiles())
    evolved_df = frame(("b", 2), (None, 3)).withColumn("note", F.upper("key"))
    for mismatched_df, column_defaults in (
        (evolved_df, {}),
        (evolved_df.withColumn("value", F.lit("2")), {"note": ""}),
    ):
        with pytest.raises(SchemaMismatch):
            table.append(mismatched_df, column_defaults)
    assert table.read().columns == ["key", "value"]

    table.append(evolved_df, {"note": ""}).append(frame(("c", 4)))
    with pytest.raises(SchemaMismatch):
        table.append(evolved_df.withColumn("note", F.lit(1)), {"note": 0})
    expected = [("a", None, ""), ("b", 2, "B"), (None, 3, None), ("c", 4, "")]
    assert_rows_equal(table.read(), expected)
    assert original_files < set(table.read().inputFiles())
    assert_rows_equal(table.compact_recent().read(), expected)
    assert_rows_equal(
        table.compact().append(frame(("d", 5))).read(), [*expected, ("d", 5, "")]
    )


def test_overwrite_rejects_reserved_column_name(spark, tmp_path, frame):
    table = Table(spark, tmp_path).append(frame(("a", 1)))
    with pytest.raises(SchemaMismatch, match="rename"):
        table.overwrite(frame(("b", 2)).toDF("key", "Batch"))
    assert_rows_equal(table.read(), [("a", 1)])


def test_replace_by_key_is_idempotent_and_preserves_snapshots(spark, tmp_path, frame):
    table = Table(spark, tmp_path).append(
        frame(("a", 1), ("a", 2), ("b", 3), (None, 4), ("", 5))
    )
    snapshot_df = table.read()
    original_files = set(tmp_path.rglob("*.parquet"))
    for _ in range(2):
        table.replace(
            frame(("a", 6), ("c", 7)),
            frame(("a", 0), ("c", 0), (None, 0)).select("key"),
        )
    expected = [("a", 6), ("b", 3), ("c", 7), ("", 5)]
    assert_rows_equal(table.read(), expected)
    with pytest.raises(SchemaMismatch):
        table.replace(frame(), frame().select("value"))

    assert table.unused_folders() == []
    assert_rows_equal(table.compact().read(), expected)
    assert len(table.unused_folders()) == 5
    assert snapshot_df.count() == 5 and original_files < set(
        tmp_path.rglob("*.parquet")
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path, frame):
    table = Table(spark, tmp_path).append(frame(("a", 1)))
    with pytest.raises(Exception, match="cut off"):
        table.replace(
            frame(("a", 2)),
            frame(("a", 0)).select(
                F.raise_error("cut off").cast("string").alias("key")
            ),
        )
    assert_rows_equal(table.read(), [("a", 1)])
    assert_rows_equal(table.append(frame(("b", 3))).read(), [("a", 1), ("b", 3)])


def test_empty_table_preserves_schema(spark, tmp_path, frame):
    table = Table(spark, tmp_path / "a [b] {c}", partition_by=["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.overwrite(frame()).read().dtypes == [
        ("key", "string"),
        ("value", "int"),
    ]
    assert_rows_equal(table.append(frame(("007", 1))).read(), [("007", 1)])


def test_derived_table_updates_incrementally_and_auto_compacts(spark, tmp_path, frame):
    def get_max_per_key_if_odd(facts_df):
        return (
            facts_df.groupBy("key")
            .agg(F.max("value").alias("value"))
            .filter(F.col("value") % 2 == 1)
        )

    table = DerivedTable(
        spark, str(tmp_path / "odd"), ["key"], get_max_per_key_if_odd, max_batches=2
    )
    for batch in ([("a", 1), ("b", 1), ("c", 1)], [("a", 3), ("c", 2)], [], [("a", 2)]):
        table.merge(frame(*batch))
    assert_rows_equal(table.read(), [("a", 3), ("b", 1)])
    assert table.facts.batch_count() == table.result.batch_count() == 2


def test_compact_recent_skips_old_batches_and_preserves_updates_and_deletes(
    spark, tmp_path, frame
):
    table = (
        Table(spark, tmp_path)
        .append(frame(("a", 1)))
        .append(frame(("b", 2), ("c", 3)))
        .compact()
    )
    old_files = set(table.read().inputFiles())
    table.replace(frame(("a", 4)), frame(("a", 0)).select("key")).replace(
        frame(), frame(("b", 0)).select("key")
    )
    assert_rows_equal(table.compact_recent().read(), [("a", 4), ("c", 3)])
    assert table.batch_count() == 2 and old_files < set(table.read().inputFiles())


def test_publish_replaces_file_set_atomically(spark, tmp_path):
    def make_file_writer(*names):
        files_df = spark.createDataFrame(
            [(name, name.encode()) for name in names], "name string, content binary"
        )
        return lambda folder: write_files(files_df, folder)

    file_set = VersionedFileSet(spark, tmp_path / "out")
    file_set.publish(make_file_writer("a.txt", "old/b.txt"))
    file_set.publish(make_file_writer("a.txt"))
    with pytest.raises(Exception, match="inside its folder"):
        file_set.publish(make_file_writer("c.txt", "../../../escaped.txt"))
    assert_rows_equal(file_set.read_latest(), [("a.txt", b"a.txt")])
    assert_rows_equal(
        file_set.listing.read().select("location", "byte_count"),
        [(f"{file_set.latest_folder()}/a.txt", 5)],
    )
    assert not list(tmp_path.rglob("escaped.txt"))
    superseded_df = file_set.superseded.read().select(
        F.substring_index("location", "/files/", -1)
    )
    assert_rows_equal(superseded_df, [("1/a.txt",), ("1/old/b.txt",)])


def test_staged_rows_are_written_to_shared_folder(spark):
    (file,) = staged(spark.range(3, numPartitions=1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_stub_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_shared_folder(
            make_stub_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session({}))


def test_ingest_is_idempotent_and_output_is_readable_by_downstream_jobs(
    spark, tmp_path
):
    onion, leek = (
        make_capture_row("Hyperpure", term, pages.render_hyperpure_card(term))
        for term in ("Onion", "Leek")
    )
    invalid_capture = make_capture_row("Hyperpure", None, "")
    store_dir = tmp_path / "store"
    for batch_id, captures in enumerate(
        [[onion, onion, invalid_capture], [onion, leek, invalid_capture]]
    ):
        ingest_captures(
            spark,
            write_dataset(tmp_path / str(batch_id), captures=captures).folder,
            store_dir,
        )

    assert_rows_equal(
        Table(spark, store_dir / "captures").read().select(*onion), [onion, leek]
    )
    assert_rows_equal(
        Table(spark, store_dir / "rejected_captures")
        .read()
        .select(*invalid_capture, "status"),
        [invalid_capture | {"status": "no_term"}],
    )
    write_rows(store_dir / "run_terms.parquet", "run_terms", terms("Leek"))
    assert_rows_equal(
        hyperpure_prices(spark, store_dir).select("hyperpure_product_title"),
        [("Leek",)],
    )


@pytest.mark.parametrize(
    "damage",
    [
        lambda table: table.drop_columns("html"),
        lambda table: table.drop_columns("attempt").append_column(
            "attempt", pa.array(["1"])
        ),
    ],
    ids=["missing column", "other type"],
)
def test_ingest_fails_if_any_file_has_mismatched_schema(spark, tmp_path, damage):
    write_rows(
        tmp_path / "captures.parquet" / "good.parquet",
        "captures",
        [make_capture_row("DMart", "Onion", "")],
    )
    pq.write_table(
        damage(pq.read_table(tmp_path / "captures.parquet")),
        tmp_path / "captures.parquet" / "odd.parquet",
    )
    with pytest.raises(SchemaMismatch, match="odd.parquet"):
        ingest_captures(spark, tmp_path, tmp_path / "store")
    assert not (tmp_path / "store").exists()


def test_nested_structs_allow_new_fields_but_reject_type_changes(spark, tmp_path):
    def make_struct_array_df(fields, *values):
        return spark.createDataFrame([([values],)], f"records array<struct<{fields}>>")

    table = (
        Table(spark, tmp_path)
        .append(make_struct_array_df("a: int", 1))
        .append(make_struct_array_df("b: string, a: int", "x", 2))
    )
    assert_rows_equal(
        table.append(make_struct_array_df("b: string", "y")).read(),
        [([(1, None)],), ([(2, "x")],), ([(None, "y")],)],
    )
    with pytest.raises(SchemaMismatch):
        table.append(make_struct_array_df("b: boolean", True))
