"""Parsing rules for the five sites, tested on synthetic pages against hand-written expected values."""

import pytest

from pricecrate.plans.master import build_master_from_captures
from pricecrate.sources.inputs import read_scrape_inputs
from tests.support import pages
from tests.support.compare import collect_as_dicts
from tests.support.model import group_by
from tests.support.tables import make_capture_row, menu, run, terms, write_dataset

RED = ["Red", "2400", "1800", "2100"]
WHITE = ["White", "2600", "2000", "2300"]
FARMLY_ROW = ["Farmly Onion", "₹40", "₹50", "20% OFF"]
DMART_ROW = ["Onion : 1 kg", "₹50", "38", "₹12OFF"]
HYPERPURE_ROW = ["Onion, Large, 5 kg", "₹180", "Onion"]
SMALL = ("500 g", "₹20")
LARGE = ("1 kg", "₹38")
BROKEN = ("2 kg", None)


def make_market_capture(*commodities, **overrides):
    return make_capture_row(
        "Agmarknet",
        None,
        pages.section(
            *(pages.render_commodity(*commodity) for commodity in commodities)
        ),
        **overrides,
    )


def results(site):
    return lambda *cards, **overrides: make_capture_row(
        site, "Onion", "".join(cards), **overrides
    )


bigbasket, dmart, hyperpure, jiomart = map(
    results, ("BigBasket", "DMart", "Hyperpure", "JioMart")
)


def make_bigbasket_menu_capture(*items, **overrides):
    return menu("BigBasket", "Onion", pages.bigbasket_menu(*items), **overrides)


def make_dmart_menu_capture(*items, **overrides):
    return menu("DMart", "Onion", pages.dmart_menu(*items), **overrides)


CASES = {
    "market: one row per variety, equal ones too": (
        [make_market_capture(("Onion", RED + WHITE + RED))],
        [["Onion", *RED], ["Onion", *WHITE], ["Onion", *RED]],
    ),
    "market: only the first block of a commodity counts": (
        [make_market_capture(("Onion", RED), ("Onion", WHITE))],
        [["Onion", *RED]],
    ),
    "market: a higher place beats an earlier attempt": (
        [
            make_market_capture(("Leek", None), ("Onion", RED)),
            make_market_capture(("Onion", WHITE), attempt=3),
        ],
        [["Onion", *WHITE]],
    ),
    "market: an unopened or empty block doesn't count": (
        [make_market_capture(("Onion", None), ("Onion", []), ("Onion", RED))],
        [["Onion", *RED]],
    ),
    "market: a short block counts but gives no row": (
        [make_market_capture(("Onion", RED[:3]), ("Onion", WHITE))],
        [],
    ),
    "market: an incomplete rest is ignored": (
        [make_market_capture(("Lady's Finger", RED + WHITE[:2]))],
        [["Lady's Finger", *RED]],
    ),
    "bigbasket: each pack has its own menu and the card's price": (
        [
            bigbasket(pages.render_bigbasket_card(packs=["1 kg", "2 kg"])),
            make_bigbasket_menu_capture(SMALL, LARGE, pack_pos=1),
        ],
        [[*FARMLY_ROW, "1 kg", "N/A"], [*FARMLY_ROW, "2 kg", "500 g: ₹20, 1 kg: ₹38"]],
    ),
    "bigbasket: a card without packs has no menu": (
        [
            bigbasket(pages.render_bigbasket_card(packs=[])),
            make_bigbasket_menu_capture(SMALL),
        ],
        [[*FARMLY_ROW, "N/A", "N/A"]],
    ),
    "bigbasket: a broken item voids the menu": (
        [
            bigbasket(pages.render_bigbasket_card()),
            make_bigbasket_menu_capture(SMALL, BROKEN),
        ],
        [[*FARMLY_ROW, "1 kg", "N/A"]],
    ),
    "bigbasket: a dropped card isn't replaced by the fifth": (
        [
            bigbasket(
                pages.render_bigbasket_card(discount=None),
                *[pages.render_bigbasket_card()] * 4,
            )
        ],
        [[*FARMLY_ROW, "1 kg", "N/A"]] * 3,
    ),
    "bigbasket: an empty brand leaves a space": (
        [
            bigbasket(
                pages.render_bigbasket_card(
                    brand="", name="Red<br> Onion<i hidden>!</i>"
                )
            )
        ],
        [[" Red Onion", *FARMLY_ROW[1:], "1 kg", "N/A"]],
    ),
    "bigbasket: there is no second attempt": (
        [bigbasket(pages.render_bigbasket_card(), attempt=2)],
        [],
    ),
    "dmart: first card with its options": (
        [
            dmart(pages.render_dmart_card(), pages.render_dmart_card("Leek")),
            make_dmart_menu_capture(SMALL, LARGE),
        ],
        [[*DMART_ROW, "500 g: ₹20, 1 kg: ₹38"]],
    ),
    "dmart: a broken item cuts the menu": (
        [
            dmart(pages.render_dmart_card()),
            make_dmart_menu_capture(SMALL, BROKEN, LARGE),
        ],
        [[*DMART_ROW, "500 g: ₹20"]],
    ),
    "dmart: a menu needs the card's flag": (
        [dmart(pages.render_dmart_card(menu=False)), make_dmart_menu_capture(SMALL)],
        [[*DMART_ROW, ""]],
    ),
    "dmart: a single amount is no price": (
        [dmart(pages.render_dmart_card(mrp=None))],
        [[DMART_ROW[0], "N/A", "N/A", DMART_ROW[3], ""]],
    ),
    "dmart: the list price needs its exact style": (
        [dmart(pages.render_dmart_card(style="text-decoration: line-through"))],
        [[DMART_ROW[0], "N/A", *DMART_ROW[2:], ""]],
    ),
    "dmart: an empty card still gives a row": (
        [dmart(pages.render_dmart_card(None, None, None, None))],
        [["N/A"] * 4 + [""]],
    ),
    "dmart: the first attempt that worked wins, with its own menu": (
        [
            dmart(pages.render_dmart_card("Failed"), error="timeout"),
            dmart(pages.render_dmart_card("Third"), attempt=3),
            dmart(pages.render_dmart_card(), attempt=2),
            make_dmart_menu_capture(SMALL),
            make_dmart_menu_capture(LARGE, attempt=2),
        ],
        [[*DMART_ROW, "1 kg: ₹38"]],
    ),
    "dmart: a fourth attempt doesn't count": (
        [dmart(pages.render_dmart_card(), attempt=4)],
        [],
    ),
    "hyperpure: offers follow the offer tag": (
        [
            hyperpure(
                pages.render_hyperpure_card(offers=["a", " b "], tag=True),
                pages.render_hyperpure_card(offers=["a"]),
                pages.render_hyperpure_card(tag=True),
            )
        ],
        [[*HYPERPURE_ROW, "a | b"], [*HYPERPURE_ROW, "N/A"], [*HYPERPURE_ROW, ""]],
    ),
    "hyperpure: an empty price passes, an absent one doesn't": (
        [
            hyperpure(
                pages.render_hyperpure_card("Leek", ""),
                pages.render_hyperpure_card(price=None),
                pages.render_hyperpure_card(
                    price_classes=" ".join(reversed(pages.HP_PRICE.split()))
                ),
            )
        ],
        [["Leek", "", "Leek", "N/A"]],
    ),
    "hyperpure: equal cards stay, a repeated capture doesn't": (
        [hyperpure(pages.render_hyperpure_card(), pages.render_hyperpure_card())] * 3,
        [[*HYPERPURE_ROW, "N/A"]] * 2,
    ),
    "jiomart: no offer": (
        [jiomart(pages.render_jiomart_card(offer=None))],
        [["Onion 1 kg", "No offer", "₹36.00", "₹45.00"]],
    ),
    "jiomart: an incomplete first card isn't replaced": (
        [
            jiomart(
                pages.render_jiomart_card(real_price=None), pages.render_jiomart_card()
            )
        ],
        [],
    ),
    "jiomart: nor is a hidden one": (
        [
            jiomart(
                f"<div hidden>{pages.render_jiomart_card()}</div>",
                pages.render_jiomart_card(),
            )
        ],
        [],
    ),
}


@pytest.fixture(scope="module")
def master_by_case(spark, tmp_path_factory):
    """Build one master table with a separate run per test case and return its rows grouped by case."""
    run_ids = range(len(CASES))
    data = write_dataset(
        tmp_path_factory.mktemp("rules"),
        captures=[
            row | {"run_id": run_id}
            for run_id, (rows, _) in enumerate(CASES.values())
            for row in rows
        ],
        scrape_runs=[run(run_id) for run_id in run_ids],
        run_terms=[
            row for run_id in run_ids for row in terms("Onion", None, run_id=run_id)
        ],
    )
    master_df = build_master_from_captures(
        *read_scrape_inputs(spark, data.folder)
    ).orderBy("card_pos", "item_pos")
    return group_by(collect_as_dicts(master_df), lambda row: list(CASES)[row["run_id"]])


@pytest.mark.parametrize("case", CASES)
def test_site_parsing_rule(master_by_case, case):
    site_specific_values = [
        [value for name, value in row.items() if name.startswith(row["source"].lower())]
        for row in master_by_case[case]
    ]
    assert site_specific_values == CASES[case][1]
