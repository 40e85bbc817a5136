"""Convert between DataFrames of workbooks and DataFrames of sheet rows. Each task handles one workbook at a time."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, chain, groupby, pairwise, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricecrate.operators.ordered import with_part_number
from pricecrate.session import get_shuffle_partitions
from pricecrate.sources import xlsx
from pricecrate.sources.files import FileWriter, list_files, with_contents

OK = "ok"
MISSING = "missing"
UNREADABLE = "unreadable"
NO_COLUMN = "no_column"
NOT_XLSX = "not_xlsx"
TOO_LARGE = "too_large"
INACCESSIBLE = "inaccessible"
HEADER_ROW, FIRST_DATA_ROW = 1, 2
MAX_DATA_ROWS = xlsx.MAX_SHEET_ROWS - 1
MAX_WORKBOOK_BYTES = 256 * 2**20

_SHEET_SCHEMA = "status string, sheet_row int, cells array<string>"
_ROWS_PER_BATCH = 10_000
_FORBIDDEN_IN_XML = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]"
# Both characters are illegal in XML and never reach a workbook, so one can safely replace the other.
_CELL_SEPARATOR, _STAND_IN = "\x1f", "\x1e"


def scan_workbooks(
    spark: SparkSession, path: str, max_bytes: int = MAX_WORKBOOK_BYTES
) -> DataFrame:
    """Return one row per file at or under ``path``, with ``file_name``, ``modified_at`` and ``xlsx``.

    A skipped file has a reason in ``refusal`` instead of content: ``not_xlsx`` based on its case-insensitive extension,
    ``too_large`` if it exceeds ``max_bytes``, or ``inaccessible``, which can also apply to a directory.
    """
    return load_workbooks(list_files(spark, path), max_bytes)


def load_workbooks(
    listing_df: DataFrame, max_bytes: int = MAX_WORKBOOK_BYTES
) -> DataFrame:
    """Load the files in rows returned by ``list_files``. The output matches that of ``scan_workbooks``."""
    size = F.col("byte_count")
    refusal = F.col("refusal")
    listing_refusal = (
        F.when(size.isNull(), INACCESSIBLE)
        .when(~F.lower("location").endswith(".xlsx"), NOT_XLSX)
        .when(size > max_bytes, TOO_LARGE)
    )
    files_df = listing_df.withColumns(
        {"file_name": F.col("location"), "refusal": listing_refusal}
    )
    to_read_df = files_df.withColumn(
        "location", F.when(refusal.isNull(), F.col("location"))
    )
    final_refusal = F.coalesce(
        refusal, F.when(F.col("xlsx").isNull(), INACCESSIBLE)
    ).alias("refusal")
    return with_contents(to_read_df, "xlsx", may_fail=True).select(
        "file_name", "modified_at", "xlsx", final_refusal
    )


def read_sheets(
    workbooks_df: DataFrame, headers: Sequence[str] | None = None
) -> DataFrame:
    """Parse the first sheet of each workbook in the ``xlsx`` column, without failing on invalid content.

    Every file yields its header row with the file's ``status``. An ``ok`` file also yields each
    non-empty data row. ``cells`` follows ``headers``, using the leftmost column with each name, or
    the sheet's own header row by default; missing and empty cells are ``''``. The other columns of
    ``workbooks_df`` are copied to every row, but ``xlsx`` is kept only on a rejected file's header row.

    The status is ``missing`` if the content is null, ``unreadable`` if it isn't a valid workbook, and
    ``no_column`` if the sheet has none of the ``headers``. A ``no_column`` file still yields its rows.
    """
    schema = StructType(
        [*workbooks_df.schema.toNullable(), *StructType.fromDDL(_SHEET_SCHEMA)]
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = enumerate(batch["xlsx"])
            rows = (
                (index, *row)
                for index, content in files
                for row in _read_sheet_rows(content.as_py(), headers)
            )
            for chunk in batched(rows, _ROWS_PER_BATCH):
                indices, statuses, row_numbers, cells = zip(*chunk, strict=True)
                rejected_indices = [
                    i if status != OK and row_number == HEADER_ROW else None
                    for i, status, row_number, _ in chunk
                ]
                columns = {
                    name: batch[name].take(
                        pa.array(
                            rejected_indices if name == "xlsx" else indices, pa.int32()
                        )
                    )
                    for name in batch.column_names
                }
                columns["status"] = pa.array(statuses, pa.string())
                columns["sheet_row"] = pa.array(row_numbers, pa.int32())
                columns["cells"] = pa.array(cells, pa.list_(pa.string()))
                yield pa.RecordBatch.from_pydict(columns)

    return workbooks_df.mapInArrow(parse_batches, schema)


def _read_sheet_rows(
    content: bytes | None, headers: Sequence[str] | None
) -> list[tuple[str, int, Sequence[str] | None]]:
    """Parse the rows of one file. Rows are buffered because a corrupt file must not yield partial data."""
    if content is None:
        return [(MISSING, HEADER_ROW, None)]
    if headers is None and (table := xlsx.plain_table(content)):
        return [
            (OK, row_number, cells)
            for row_number, cells in enumerate(table, HEADER_ROW)
        ]
    try:
        header_cells, rows = {}, []
        columns = _match_header_columns(header_cells, headers)
        for row_number, cells in xlsx.iter_first_sheet_rows(content):
            if row_number == HEADER_ROW:
                header_cells, columns = cells, _match_header_columns(cells, headers)
            elif cells:
                rows.append((row_number, [cells.get(column, "") for column in columns]))
    except xlsx.READ_ERRORS:
        return [(UNREADABLE, HEADER_ROW, None)]
    status = OK if any(columns) else NO_COLUMN
    return [
        (status, *row)
        for row in [
            (HEADER_ROW, [header_cells.get(column, "") for column in columns]),
            *rows,
        ]
    ]


def _match_header_columns(
    header_cells: Mapping[str, str], headers: Sequence[str] | None
) -> list[str | None]:
    if headers is None:
        return [
            xlsx.column_letters(index)
            for index in range(
                max(map(xlsx.column_index, header_cells), default=-1) + 1
            )
        ]
    leftmost_by_header = {
        header_cells[column]: column
        for column in sorted(header_cells, key=xlsx.column_index, reverse=True)
    }
    return [leftmost_by_header.get(header) for header in headers]


def cells_to_columns(names: Sequence[str]) -> list[Column]:
    """Expand the ``cells`` array into one column per name."""
    return [F.col("cells")[index].alias(name) for index, name in enumerate(names)]


def write_workbooks(
    rows: DataFrame,
    expected: DataFrame,
    block: Column,
    order: Sequence[str],
    headers: Mapping[str, Sequence[str]],
    name: Column,
    rows_per_workbook: int,
    folder: str,
    bundle: Column | None = None,
) -> DataFrame:
    """Write sheets as workbooks and return a file listing. All values are stored as text to prevent formula injection.

    ``expected`` lists the sheets, which are written even if empty; its ``output`` column selects the ``headers``.
    ``rows`` has the same columns plus ``cells``. See ``with_part_number`` for ``block``, ``order`` and ``bundle``.
    A long sheet is split across several files, so ``name`` must depend on ``file_no``. The listing adds ``name``,
    ``row_count`` and ``byte_count``.

    The cells are serialized to one string per row and shuffled once, by file. The task that receives a file builds
    its XML and writes it.
    """
    if not 1 <= rows_per_workbook <= MAX_DATA_ROWS:
        raise ValueError(
            f"a workbook holds 1 to {MAX_DATA_ROWS} data rows, not {rows_per_workbook}"
        )
    file_key = [*expected.columns, "file_no"]
    serialized_df = rows.withColumn("cells", _serialize_cells("cells"))
    numbered_df = with_part_number(
        serialized_df,
        expected.columns,
        block,
        order,
        rows_per_workbook,
        "file_no",
        bundle,
    )
    sheets_df = numbered_df.unionByName(
        expected.withColumn("file_no", F.lit(0)), allowMissingColumns=True
    )
    sorted_df = sheets_df.repartition(
        get_shuffle_partitions(rows.sparkSession), *file_key
    ).sortWithinPartitions(*file_key, *order)

    metadata_schema = StructType.fromDDL(
        "name string, row_count bigint, byte_count bigint"
    )
    schema = StructType([*sheets_df.select(*file_key).schema, *metadata_schema])
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = FileWriter(folder)
        header_rows = _build_row_markup(
            pa.array(map(list, headers.values())), np.full(len(headers), HEADER_ROW)
        )
        header_markup = dict(zip(headers, header_rows.to_pylist(), strict=True))

        def write_file(file: dict, chunks: Iterator[tuple[dict, pa.Array]]) -> dict:
            # The ZIP format needs the size up front, so large sheets are buffered as compressed chunks until then.
            uncompressed = [header_markup[file["output"]]]
            compressed = []
            size = 0
            row_count = 0
            for _, xml_rows in chunks:
                markup = b"".join(xml_rows.to_numpy(zero_copy_only=False))
                size = size + len(markup)
                row_count = row_count + len(xml_rows)
                if size < xlsx.MAX_FAST_PATH_BYTES:
                    uncompressed.append(markup)
                else:
                    compressed.append((pa.compress(markup), len(markup)))
            content = xlsx.zip_workbook(
                chain(uncompressed, starmap(pa.decompress, compressed)), size
            )
            return file | {
                "row_count": row_count,
                "byte_count": writer.write(file["name"], content),
            }

        for files in batched(
            starmap(write_file, groupby(_iter_markup_chunks(batches), itemgetter(0))),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(list(files), arrow_schema)

    return sorted_df.select(*file_key, name.alias("name"), "cells").mapInArrow(
        write_partition, schema
    )


def _serialize_cells(cells_col: str) -> Column:
    """Join a row's cells into one string. An array costs eight extra bytes plus padding per cell, even if empty."""
    sanitized_cells = F.transform(
        cells_col,
        lambda cell: F.replace(cell, F.lit(_CELL_SEPARATOR), F.lit(_STAND_IN)),
    )
    return F.array_join(sanitized_cells, _CELL_SEPARATOR, null_replacement="")


def _iter_markup_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.Array]]:
    """Yield a file's key and name, paired with the row XML, for each chunk of consecutive rows from that file."""
    last_name, next_row = None, FIRST_DATA_ROW
    for batch in batches:
        name_runs = pc.run_end_encode(batch["name"])
        boundaries = np.append(0, name_runs.run_ends)
        has_cells = batch["cells"].is_valid().to_numpy(zero_copy_only=False)
        row_offsets = np.cumsum(has_cells) - has_cells
        row_numbers = (
            FIRST_DATA_ROW
            + row_offsets
            - np.repeat(row_offsets[boundaries[:-1]], np.diff(boundaries))
        )
        if name_runs.values[0] == last_name:
            row_numbers[: boundaries[1]] += next_row - FIRST_DATA_ROW
        last_name = name_runs.values[-1]
        next_row = row_numbers[-1] + has_cells[-1]

        markup = _build_row_markup(
            pc.split_pattern(batch["cells"].drop_null(), _CELL_SEPARATOR),
            row_numbers[has_cells],
        )
        files = batch.drop_columns("cells").take(boundaries[:-1]).to_pylist()
        for file, (start, end) in zip(
            files, pairwise([*row_offsets[boundaries[:-1]], len(markup)]), strict=True
        ):
            yield file, markup[start:end]


def read_exported_workbooks(listing_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Read ``sheet_row`` and ``cells`` for all rows of the listed workbooks, keeping ``passthrough_cols``."""
    files_df = with_contents(
        listing_df.select(*passthrough_cols, "location"), "xlsx"
    ).drop("location")
    return read_sheets(files_df).select(*passthrough_cols, "sheet_row", "cells")


def data_row_position(rows_per_workbook: int) -> Column:
    """Return a row's zero-based position across all files of its sheet, based on ``file_no`` and ``sheet_row``."""
    return (
        F.col("file_no").cast("bigint") * rows_per_workbook
        + F.col("sheet_row")
        - FIRST_DATA_ROW
    ).alias("row_pos")


def _build_row_markup(cells: pa.Array, sheet_rows: np.ndarray) -> pa.Array:
    """Build a ``<row>`` element for each list of cells, omitting empty cells."""
    texts = cells.flatten()
    row_lengths = cells.value_lengths().to_numpy()
    non_empty_indices = np.flatnonzero(pc.binary_length(texts).fill_null(0))
    row_indices = np.repeat(np.arange(len(cells)), row_lengths)[non_empty_indices]
    letters = pa.array(
        map(xlsx.column_letters, range(row_lengths.max(initial=0))), pa.string()
    )
    row_numbers = pa.array(sheet_rows).cast(pa.string())
    cell_refs = letters.take(
        non_empty_indices - (np.cumsum(row_lengths) - row_lengths)[row_indices]
    ), row_numbers.take(row_indices)

    prefix, infix, suffix = xlsx.TEXT_CELL_TEMPLATE.split("{}")
    cell_markup = pc.binary_join_element_wise(
        prefix,
        *cell_refs,
        infix,
        _escape_cell_text(texts.take(non_empty_indices)),
        suffix,
        "",
    )
    offsets = np.searchsorted(row_indices, np.arange(len(cells) + 1)).astype(np.int32)
    row_contents = pc.binary_join(pa.ListArray.from_arrays(offsets, cell_markup), "")
    return pc.binary_join_element_wise(
        '<row r="', row_numbers, '">', row_contents, "</row>", ""
    ).cast(pa.binary())


def _escape_cell_text(texts: pa.Array) -> pa.Array:
    """Escape XML special characters and literal text that looks like an XLSX escape sequence, such as ``_x000D_``.

    Adjacent sequences can share an underscore, so that pattern is applied twice. Each distinct value is escaped once.
    """
    encoded = pc.dictionary_encode(texts.cast(pa.string()))
    escaped = pc.replace_substring_regex(encoded.dictionary, _FORBIDDEN_IN_XML, "")
    for _ in range(2):
        escaped = pc.replace_substring_regex(
            escaped, r"_(x[0-9a-fA-F]{4}[_\x01])", "\x01\\1"
        )
    for character, entity in (
        ("\x01", "_x005F_"),
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ("\r", "&#13;"),
    ):
        escaped = pc.replace_substring(escaped, character, entity)
    return escaped.take(encoded.indices)
