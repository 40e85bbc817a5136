"""Headers and column order for the site sheets and the master sheet."""

from collections.abc import Sequence

from pricecrate.sites import (
    AGMARKNET,
    BIGBASKET,
    DMART,
    HYPERPURE,
    JIOMART,
    SITES,
    Site,
)

MASTER = "Master"
DOWNLOAD_SUFFIX = "_data.xlsx"
TERM_HEADER = "Search Term"
SOURCE_HEADER = "Source"

# The 26 headers of the master sheet, in sheet order.
MASTER_HEADERS = (
    TERM_HEADER,
    *JIOMART.columns,
    SOURCE_HEADER,
    *DMART.columns,
    *BIGBASKET.columns,
    *HYPERPURE.columns,
    *AGMARKNET.columns,
)

# Sort keys stored alongside the sheet columns, so that the sheet's row order can be restored.
POSITION_COLUMNS = ("term_pos", "card_pos", "item_pos")
MASTER_KEY = ("run_id", "source", *POSITION_COLUMNS)


def site_headers(site: Site) -> list[str]:
    """Return the headers of a site's sheet."""
    return [TERM_HEADER, *site.columns, SOURCE_HEADER]


def master_headers(sites: Sequence[Site] = SITES) -> list[str]:
    """Return the master sheet headers, with those of user-defined sites last."""
    return list(
        dict.fromkeys(
            [*MASTER_HEADERS, *(header for site in sites for header in site.columns)]
        )
    )


def column_names(headers: Sequence[str]) -> list[str]:
    """Convert sheet headers to snake_case column names."""
    return [header.lower().replace(" ", "_") for header in headers]


def custom_site_columns(sites: Sequence[Site]) -> dict[str, str]:
    """Map the master columns of user-defined sites to their default in other sites' rows, an empty string."""
    return dict.fromkeys(column_names(master_headers(sites)[len(MASTER_HEADERS) :]), "")


MASTER_COLUMNS = tuple(column_names(MASTER_HEADERS))
SHEET_HEADERS = {site.name: site_headers(site) for site in SITES} | {
    MASTER: MASTER_HEADERS
}

# The archive schema adds a row position and a scrape timestamp, and renames ``source`` to ``site``.
ARCHIVE_TEXT_COLUMNS = tuple(
    "site" if name == "source" else name for name in MASTER_COLUMNS
)
ARCHIVE_COLUMNS = ("run_id", "row_pos", "scraped_at", *ARCHIVE_TEXT_COLUMNS)
