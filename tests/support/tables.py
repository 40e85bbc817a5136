"""Build and write small synthetic input tables."""

from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricecrate.sources.schemas import SCHEMAS
from tests.support.model import (
    CARD_LIMITS,
    HEADERS,
    MAX_ATTEMPTS,
    SITE_NAMES,
    ReferenceDataset,
    build_master_cells,
)

START_TIME = datetime(2024, 11, 4, 23, 30, tzinfo=UTC)
ARCHIVE_TEXT_COLUMNS = [
    {"Search Term": "search_term", "Source": "site"}.get(header, header.lower())
    for header in HEADERS
]

_id_counter = count()


def time_after_start(**elapsed) -> datetime:
    return START_TIME + timedelta(**elapsed)


def make_capture_row(site, term, html, **overrides):
    row = {
        "capture_id": f"c{next(_id_counter):07d}",
        "run_id": 1,
        "site": site,
        "kind": "results",
        "search_term": term,
    }
    row |= {"attempt": 1, "captured_at": START_TIME, "html": html} | overrides
    return {"delivered_at": row["captured_at"]} | row


def menu(site, term, html, **overrides):
    return make_capture_row(
        site,
        term,
        html,
        **{"kind": "options", "card_pos": 0, "pack_pos": 0} | overrides,
    )


def run(run_id=1, sites=SITE_NAMES, started_at=START_TIME, stopped_at=None):
    return {
        "run_id": run_id,
        "started_at": started_at,
        "selected_sites": list(sites),
        "stopped_at": stopped_at,
    }


def terms(*search_terms, run_id=1):
    return [
        {"run_id": run_id, "term_pos": position, "search_term": term}
        for position, term in enumerate(search_terms)
    ]


def make_upload_row(
    workbook_id, xlsx, sites=SITE_NAMES, run_id=1, uploaded_at=START_TIME
):
    row = {
        "workbook_id": workbook_id,
        "run_id": run_id,
        "file_name": "list.xlsx",
        "uploaded_at": uploaded_at,
    }
    return row | {"selected_sites": list(sites), "xlsx": xlsx}


def make_archive_row(site, term, *site_cells, run_id=1, scraped_at=START_TIME):
    cells = build_master_cells(site, term, [*site_cells, *[""] * 6])
    return {
        "run_id": run_id,
        "row_pos": next(_id_counter),
        "scraped_at": scraped_at,
        **dict(zip(ARCHIVE_TEXT_COLUMNS, cells, strict=True)),
    }


def listing(title, price, site="Hyperpure", term="Onion", **overrides):
    cells_by_site = {
        "BigBasket": (title, price),
        "DMart": (title, "", price),
        "Hyperpure": (title, price),
        "JioMart": (title, "", price),
    }
    return make_archive_row(site, term, *cells_by_site[site], **overrides)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_dataset(folder: Path, **tables: list[dict]) -> ReferenceDataset:
    """Write all input tables. Unless provided, ``sites`` holds the five sites and the other tables are empty."""
    sites = [
        {
            "site": site,
            "site_rank": rank,
            "card_limit": CARD_LIMITS.get(site),
            "max_attempts": MAX_ATTEMPTS[site],
        }
        for rank, site in enumerate(SITE_NAMES)
    ]
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet",
            table_name,
            ({"sites": sites} | tables).get(table_name, []),
        )
    return ReferenceDataset(folder)
