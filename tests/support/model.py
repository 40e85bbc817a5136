"""Pure-Python reference implementation of the site table rules for small datasets, independent of the library."""

from collections import defaultdict
from functools import cached_property
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq

from tests.support import pages as markup
from tests.support.sheets import read_first_sheet
from tests.support.tree import parse, raw, get_visible_text

SITE_NAMES = ["Agmarknet", "BigBasket", "DMart", "Hyperpure", "JioMart"]
RETAILERS = SITE_NAMES[1:]
MAX_ATTEMPTS = {
    "Agmarknet": 3,
    "BigBasket": 1,
    "DMart": 3,
    "Hyperpure": 1,
    "JioMart": 1,
}
CARD_LIMITS = {"BigBasket": 4, "DMart": 1, "Hyperpure": None, "JioMart": 1}
REQUIRED_FIELDS = {
    "BigBasket": ["brand", "name", "price", "original_price", "discount"],
    "DMart": [],
    "Hyperpure": ["title", "price"],
    "JioMart": ["title", "price", "real_price"],
}
# The headers of the master sheet, in column order.
HEADERS = [
    "Search Term",
    "JioMart_Title",
    "JioMart_Offer",
    "JioMart_Price",
    "JioMart_Real_Price",
    "Source",
    "DMart_Title",
    "DMart_MRP",
    "DMart_Price",
    "DMart_Offer",
    "DMart_Dropdown_Options",
    "BigBasket_Title",
    "BigBasket_Price",
    "BigBasket_Original_Price",
    "BigBasket_Discount",
    "BigBasket_Pack_Size",
    "BigBasket_Dropdown_Prices",
    "Hyperpure_Product_Title",
    "Hyperpure_Price",
    "Hyperpure_Category",
    "Hyperpure_SUPERSAVER_Information",
    "Agmarknet_Commodity",
    "Agmarknet_Variety",
    "Agmarknet_MAX",
    "Agmarknet_MIN",
    "Agmarknet_Modal",
]


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def parse_commodity_rows(root, title=None):
    commodities = []
    for row in root.all("tr"):
        sections = [
            node.attributes["title"]
            for node in row.ancestors()
            if node.tag == "table" and "title" in node.attributes
        ]
        toggles = [
            node
            for cell in row.children
            if cell.tag == "td"
            for node in cell.children
            if node.matches("input", type="image")
        ]
        if toggles and sections and title in (None, *sections):
            siblings = [node for node in row.parent.children if node.tag == "tr"]
            following_rows = siblings[siblings.index(row) + 1 :]
            table = following_rows[0].first("table") if following_rows else None
            name = (
                get_visible_text(row.all("td")[1]) if len(row.all("td")) > 1 else None
            )
            commodities.append(
                {
                    "section": sections[0],
                    "name": name,
                    "cells": table and [get_visible_text(td) for td in table.all("td")],
                }
            )
    return commodities


def _parse_bigbasket_card(card):
    brand = get_visible_text(card.first("span", markup.BB_BRAND))
    name = get_visible_text(card.first("h3", "block"))
    original_price = get_visible_text(card.first("span", markup.BB_ORIGINAL))
    discount = get_visible_text(card.first("span", markup.BB_DISCOUNT))
    return {
        "brand": brand,
        "name": name,
        "title": None if None in (brand, name) else f"{brand} {name}",
        "price": get_visible_text(card.first("span", markup.BB_PRICE)),
        "original_price": original_price,
        "list_price": original_price,
        "discount": discount,
        "offer": discount,
        "packs": [
            get_visible_text(label) for label in card.all("span", markup.BB_PACK)
        ],
    }


def _parse_dmart_card(card):
    amounts = card.all("span", markup.DM_AMOUNT)
    return {
        "title": raw(card.first("div", markup.DM_TITLE)),
        "list_price": raw(card.first("span", style=markup.DM_STRIKETHROUGH_STYLE)),
        "price": raw(amounts[1]) if len(amounts) > 1 else None,
        "offer": raw(card.first("div", markup.DM_OFFER)),
        "has_menu": bool(card.all("div", markup.DM_MENU_FLAG)),
    }


def _parse_hyperpure_card(card):
    offers = " | ".join(raw(offer) for offer in card.all("div", markup.HP_OFFER))
    return {
        "title": raw(card.first("div", classes=markup.HP_TITLE)),
        "price": raw(card.first("span", classes=markup.HP_PRICE)),
        "bulk": offers if card.all("div", markup.HP_OFFER_TAG) else "N/A",
    }


def _parse_jiomart_card(card):
    real_price = raw(card.first("span", markup.JM_REAL_PRICE))
    return {
        "title": raw(card.first("div", markup.JM_TITLE)),
        "offer": raw(card.first("div", markup.JM_OFFER)),
        "price": raw(card.first("span", markup.JM_PRICE)),
        "real_price": real_price,
        "list_price": real_price,
        "hidden": card.hidden,
    }


def parse_cards(site, root):
    if site == "Agmarknet":
        return parse_commodity_rows(root, "Vegetables")
    parse_card, tag, card_class = {
        "BigBasket": (_parse_bigbasket_card, "div", markup.BB_CARD),
        "DMart": (_parse_dmart_card, "div", markup.DM_CARD),
        "Hyperpure": (_parse_hyperpure_card, "div", markup.HP_CARD),
        "JioMart": (_parse_jiomart_card, None, markup.JM_CARD),
    }[site]
    return [parse_card(card) for card in root.all(tag, card_class)]


def find_card_errors(site, card, required_fields=None):
    return [
        name for name in required_fields or REQUIRED_FIELDS[site] if card[name] is None
    ] + ["hidden"] * card.get("hidden", False)


def otherwise(value, default="N/A"):
    return default if value is None else value


def build_master_cells(site, term, site_cells):
    values = iter(site_cells)
    common_cells = {"Search Term": term, "Source": site}
    return [
        (
            common_cells[header]
            if header in common_cells
            else next(values) if header.startswith(site) else ""
        )
        for header in HEADERS
    ]


class Capture(SimpleNamespace):
    @property
    def fetched(self):
        return self.html is not None and self.error is None

    @property
    def is_results(self):
        return self.kind == "results" and self.site in SITE_NAMES

    @property
    def allowed(self):
        return self.is_results and 1 <= self.attempt <= MAX_ATTEMPTS[self.site]

    @property
    def late(self):
        return (self.delivered_at - self.captured_at).total_seconds() > 3600

    @property
    def reason(self):
        return (
            None
            if not self.is_results or self.cards
            else "no_cards" if self.fetched else "fetch_error"
        )

    @cached_property
    def root(self):
        return parse(self.html if self.fetched else "")

    @cached_property
    def cards(self):
        return parse_cards(self.site, self.root) if self.is_results else []

    @cached_property
    def items(self):
        """Return each menu item's label, price and whether it is included in the site table."""

        def find_ancestors(node, *args, **conditions):
            return [
                ancestor
                for ancestor in node.ancestors()
                if ancestor.matches(*args, **conditions)
            ]

        if self.site == "BigBasket":
            nodes = [
                node
                for node in self.root.all("div", markup.BB_ITEM)
                if any(
                    find_ancestors(li, "ul", role="listbox")
                    for li in find_ancestors(node, "li")
                )
            ]
            pairs = [
                (
                    get_visible_text(node.first("div", "w-3/4")),
                    get_visible_text(node.first("span", markup.BB_ITEM_PRICE)),
                )
                for node in nodes
            ]
            return [
                (*pair, all(None not in other for other in pairs)) for pair in pairs
            ]
        nodes = [
            node
            for node in self.root.all("li")
            if find_ancestors(node, "ul", markup.DM_MENU)
        ]
        pairs = [
            (
                get_visible_text(node.first("span", style=markup.DM_ITEM_LABEL)),
                get_visible_text(node.first("span", markup.DM_ITEM_PRICE)),
            )
            for node in nodes
        ]
        return [
            (*pair, all(None not in other for other in pairs[: index + 1]))
            for index, pair in enumerate(pairs)
        ]


class PriceCollection:
    """Expected price rows derived from a set of captures."""

    def __init__(self, captures):
        sorted_captures = sorted(
            captures, key=lambda capture: (capture.attempt, capture.capture_id)
        )
        self.tries = group_by(
            (capture for capture in sorted_captures if capture.allowed),
            lambda capture: (
                capture.run_id,
                capture.site,
                None if capture.site == "Agmarknet" else capture.search_term,
            ),
        )
        self._menus = group_by(
            (
                capture
                for capture in sorted_captures
                if capture.kind == "options" and capture.fetched
            ),
            lambda menu: (
                menu.run_id,
                menu.site,
                menu.search_term,
                menu.attempt,
                menu.card_pos,
                menu.pack_pos,
            ),
        )

    def winner(self, *search_key):
        return next(
            (capture for capture in self.tries.get(search_key, []) if capture.cards),
            None,
        )

    def _menu(self, page, card_pos, pack_pos):
        menus = self._menus.get(
            (page.run_id, page.site, page.search_term, page.attempt, card_pos, pack_pos)
        )
        return (
            ", ".join(
                f"{label}: {price}"
                for label, price, is_included in menus[0].items
                if is_included
            )
            if menus
            else ""
        )

    def _market(self, run_id):
        rows = [
            (index, row)
            for page in self.tries.get((run_id, "Agmarknet", None), [])
            for index, row in enumerate(page.cards)
        ]
        cells_by_commodity = {}
        for _, row in sorted(rows, key=lambda pair: pair[0]):
            if row["name"] is not None and row["cells"]:
                cells_by_commodity.setdefault(row["name"], row["cells"])
        for card_pos, (name, cells) in enumerate(cells_by_commodity.items()):
            for item_pos in range(len(cells) // 4):
                yield card_pos, item_pos, [
                    name,
                    *cells[4 * item_pos : 4 * item_pos + 4],
                ]

    def _retail(self, page, required_fields):
        for card_pos, card in enumerate(page.cards[: CARD_LIMITS[page.site]]):
            title, price, list_price, offer = (
                card.get(name) for name in ("title", "price", "list_price", "offer")
            )
            if find_card_errors(page.site, card, required_fields):
                continue
            if page.site == "BigBasket":
                for pack_pos, pack in enumerate(card["packs"] or ["N/A"]):
                    menu = self._menu(page, card_pos, pack_pos) if card["packs"] else ""
                    yield card_pos, pack_pos, [
                        title,
                        price,
                        otherwise(list_price),
                        otherwise(offer),
                        pack,
                        menu or "N/A",
                    ]
            elif page.site == "DMart":
                yield 0, 0, [
                    *map(otherwise, (title, list_price, price, offer)),
                    self._menu(page, 0, 0) * card["has_menu"],
                ]
            elif page.site == "Hyperpure":
                yield card_pos, 0, [title, price, title.partition(",")[0], card["bulk"]]
            else:
                yield 0, 0, [title, otherwise(offer, "No offer"), price, list_price]

    def answer(self, run_id, site, term, required_fields=None):
        """Return the card position, item position and site-specific cells for each result row of a search."""
        if site == "Agmarknet":
            return list(self._market(run_id))
        page = self.winner(run_id, site, term)
        return list(self._retail(page, required_fields)) if page else []

    def sheet(self, run_id, selected_sites, terms):
        """Return a run's master sheet rows in order, each with its term, card and item positions and 26 cells."""
        return [
            (
                term_pos,
                card_pos,
                item_pos,
                *build_master_cells(site, otherwise(term), site_cells),
            )
            for site, term_pos, term in build_search_requests(selected_sites, terms)
            for card_pos, item_pos, site_cells in self.answer(run_id, site, term)
        ]


def build_search_requests(selected_sites, terms):
    return [
        (site, *term)
        for site in SITE_NAMES
        if site in selected_sites
        for term in (terms if site in RETAILERS else [(-1, None)])
    ]


class ReferenceDataset:
    """A folder of input tables and the expected results computed by the reference implementation."""

    def __init__(self, folder):
        self.folder = str(folder)

    def table(self, name, row_type=SimpleNamespace):
        return [
            row_type(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    def sql(self, query):
        with duckdb.connect() as connection:
            for path in Path(self.folder).glob("*.parquet"):
                connection.read_parquet(str(path)).create_view(path.stem)
            return connection.sql(query).to_arrow_table()

    @cached_property
    def captures(self):
        return list(
            {
                capture.capture_id: capture
                for capture in self.table("captures", Capture)
            }.values()
        )

    @cached_property
    def collection(self):
        return PriceCollection(self.captures)

    @cached_property
    def runs(self):
        terms_by_run = group_by(self.table("run_terms"), lambda row: row.run_id)
        runs = self.table("scrape_runs")
        for run in runs:
            run.terms = sorted(
                (row.term_pos, row.search_term)
                for row in terms_by_run[run.run_id]
                if row.search_term is not None
            )
            run.requests = build_search_requests(run.selected_sites, run.terms)
        return runs

    @property
    def finished_runs(self):
        return [run for run in self.runs if run.stopped_at is None]

    def sheet(self, run, collection=None):
        return (collection or self.collection).sheet(
            run.run_id, run.selected_sites, run.terms
        )

    def master(self, collection=None):
        return [
            (run.run_id, *row)
            for run in self.finished_runs
            for row in self.sheet(run, collection)
        ]

    @cached_property
    def uploads(self):
        uploads = self.table("term_workbooks")
        for upload in uploads:
            sheet = read_first_sheet(upload.xlsx)
            term_columns = sorted(
                index
                for index, header in (sheet or {}).get(1, {}).items()
                if header == "Vegetables"
            )
            checks = (
                ("missing", upload.xlsx is None),
                ("unreadable", sheet is None),
                ("no_column", not term_columns),
            )
            upload.status = next(
                (status for status, applies in checks if applies), "ok"
            )
            rows = sorted(sheet.items()) if term_columns else []
            upload.terms = [
                (row_number - 2, cells[term_columns[0]])
                for row_number, cells in rows
                if row_number > 1 and term_columns[0] in cells
            ]
        return uploads
