"""A small synthetic dataset of edge cases: ties, nulls, duplicates and corrupt files."""

from datetime import UTC, datetime, timedelta
from random import Random

from tests.support import pages
from tests.support.model import HEADERS, RETAILERS, SITE_NAMES
from tests.support.sheets import build_workbook
from tests.support.tables import (
    make_archive_row,
    time_after_start,
    make_capture_row,
    menu,
    run,
    terms,
    make_upload_row,
)

NO_BREAK = "\N{NO-BREAK SPACE}"
ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"

TERMS = ["Onion", "onion ", "N/A", "", "प्याज़", "a/../b", "Red Onion", "42", None]
PAGE_TEXTS = [
    "Onion, Red",
    " Leek ,x ",
    "",
    "&nbsp;₹4&#48;\n",
    "a<br>b",
    "Kale<span hidden> promo</span>",
    "<i style='DISPLAY : None'>gone</i>",
    "=1+1 &lt;&amp;",
    f"9{ZERO_WIDTH}",
    "x<!-- </div> --><script>'</span>'</script>y",
    None,
]
TITLES = [
    "Onion",
    "Red Onion",
    "RED  onion",
    "Fresh Red Onion",
    "Fresh Big Red Onion",
    "Big Red Onion Loose",
    "प्याज़ लाल",
    "12",
]
PACK_SIZES = [
    "1 kg",
    "500 gm",
    "2 x 250 g",
    "1 pc (400-600 g)",
    "1 bunch",
    "0.0004 kg",
    "1001 KG",
    "3x1.5Kg",
    "5 grams",
    "N/A",
]
PRICES = [
    "₹40",
    "₹40",
    "36",
    "Rs. 1,240.5 - 1,300",
    "₹0.005",
    "0.004",
    "₹12.345",
    "9999999999.995",
    "121",
    "-44",
    "NR",
    "",
    None,
]
OFFERS = ["10% OFF", "₹4OFF", "90 %", "No offer", "N/A", None]
MENUS = [
    "500 g: ₹20, 1 kg: ₹40, 2 kg: ₹81",
    "a: b: 1 kg: 9,  broken, 1 pc: ₹5",
    "1 kg: , : ₹3",
    "N/A",
    "",
    None,
]
BULK_PRICE_TIERS = [
    "₹35/kg for 10 kg | ₹12/PC for 24 pcs",
    "Free crate | 1/2/kg for 3 for 4 | for 5/kg",
    "/ for x",
    "N/A",
    None,
]


def _generate_page(rng: Random, site: str) -> str:
    def random_text():
        return rng.choice(PAGE_TEXTS)

    def random_list(factory, max_size):
        return [factory() for _ in range(rng.randint(0, max_size))]

    def random_commodity():
        return pages.render_commodity(
            random_text(),
            rng.choice(
                [
                    None,
                    random_list(lambda: random_text() or "", 10),
                    random_list(lambda: "7", 10),
                ]
            ),
        )

    has_optional_element = rng.random() < 0.7
    render_card = {
        "Agmarknet": lambda: pages.section(
            *random_list(random_commodity, 4),
            title=rng.choice(["Vegetables", "Vegetables", "Fruits"]),
        ),
        "BigBasket": lambda: pages.render_bigbasket_card(
            random_text(),
            random_text(),
            random_text(),
            random_text(),
            random_text(),
            random_list(random_text, 3),
        ),
        "DMart": lambda: pages.render_dmart_card(
            random_text(),
            random_text(),
            random_text(),
            random_text(),
            menu=has_optional_element,
        ),
        "Hyperpure": lambda: pages.render_hyperpure_card(
            random_text(),
            random_text(),
            random_list(random_text, 2),
            tag=has_optional_element,
        ),
        "JioMart": lambda: pages.render_jiomart_card(
            random_text(), random_text(), random_text(), random_text()
        ),
    }[site]
    wrappers = ["{}"] * 8 + [
        "<div hidden>{}</div>",
        "<script>{}</script>",
        "<section>{}",
    ]
    html = "".join(random_list(lambda: rng.choice(wrappers).format(render_card()), 6))
    return (
        html[: html.rfind("<", 0, len(html) * 3 // 4)] if rng.random() < 0.1 else html
    )


def _captures(rng: Random) -> list[dict]:
    def random_metadata(run_id):
        captured_at = time_after_start(
            seconds=rng.choice([0, 1, 60, 120, 180.000001, 1800, 1801, 1800.005]),
            days=9 * (run_id == 3),
        )
        return {
            "capture_id": rng.choice(["", "A", "a", "../", "é%20", "_", "x" * 150])
            + f"{rng.getrandbits(32):x}",
            "run_id": run_id,
            "attempt": rng.choice([1, 1, 1, 1, 1, 0, 2, 3, 4]),
            "captured_at": captured_at,
            "delivered_at": captured_at
            + timedelta(seconds=rng.choice([0, 5, 3600, 3601, 200_000, 900_000])),
            "error": rng.choice([None] * 8 + ["timeout", ""]),
        }

    rows = []
    for run_id in (1, 2, 3, -4, 99):
        for site in SITE_NAMES:
            html = None
            for term in rng.choices(TERMS, k=14):
                html = rng.choice(
                    [html, None, *(_generate_page(rng, site) for _ in range(8))]
                )
                rows.append(
                    make_capture_row(site, term, html, **random_metadata(run_id))
                )
        for site, render_menu in (
            ("BigBasket", pages.bigbasket_menu),
            ("DMart", pages.dmart_menu),
        ):
            for term in rng.choices(TERMS, k=50):
                html = render_menu(
                    *(rng.choices(PAGE_TEXTS, k=2) for _ in range(rng.randint(0, 3)))
                )
                position = dict(
                    zip(
                        ("card_pos", "pack_pos"),
                        rng.choices([0, 0, 0, 0, 1, None, -1], k=2),
                        strict=True,
                    )
                )
                rows.append(
                    menu(site, term, html, **position, **random_metadata(run_id))
                )
        for area in rng.choices(
            ["Gurgaon 122001", "Pune<b hidden>122001</b>", "122<b>001</b>", None],
            k=run_id % 4,
        ):
            rows.append(
                make_capture_row(
                    "JioMart",
                    None,
                    pages.render_location(area),
                    kind="location",
                    **random_metadata(run_id),
                )
            )
        rows.append(
            make_capture_row(
                "dmart", "Onion", pages.render_dmart_card(), **random_metadata(run_id)
            )
        )
        rows.append(
            make_capture_row(
                "DMart",
                "Onion",
                pages.render_dmart_card(),
                kind="debug",
                **random_metadata(run_id),
            )
        )
    return rows + rng.choices(rows, k=60)


def _generate_archive_rows(rng: Random) -> list[dict]:
    pick, rows = rng.choice, []
    for run_id in (1, 3, 5, *range(100, 160)):
        day_offset = pick([0, 1, 7, 8, 14, 30, 31, 90, 91, 182, 280, 287, 294, 366])
        scraped_at = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(
            days=day_offset, microseconds=pick([0, 0, -1, 1])
        )
        for _ in range(rng.randint(1, 40)):
            site = pick([*SITE_NAMES, *RETAILERS, "Corner Shop"])
            name = pick(TITLES)
            pack = pick(PACK_SIZES[: pick([2, 10])])
            title = pick(
                [f"{name} {pack}"] * 8
                + [f"{NO_BREAK}{name}\t\x1f{pack}\r\n", "N/A", "", None]
            )
            site_values = {
                "Agmarknet": [
                    pick(["Onion", " ONION", "Red Onion", ""]),
                    pick(["Red", "N/A"]),
                    "2,400.00",
                    pick(PRICES),
                    pick(PRICES),
                ],
                "BigBasket": [
                    name,
                    pick(PRICES),
                    pick(PRICES),
                    pick(OFFERS),
                    pick([pack, pack, None]),
                    pick(MENUS),
                ],
                "DMart": [title, pick(PRICES), pick(PRICES), pick(OFFERS), pick(MENUS)],
                "Hyperpure": [
                    title,
                    pick(PRICES),
                    "=A1 <&> \x00",
                    pick(BULK_PRICE_TIERS),
                ],
                "JioMart": [title, pick(OFFERS), pick(PRICES), pick(PRICES)],
            }.get(site, [])
            rows.append(
                make_archive_row(
                    site,
                    pick(["Onion", "Onion", "Red Onion", *TERMS]),
                    *site_values,
                    run_id=run_id,
                    scraped_at=scraped_at,
                )
            )
    return rows


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    terms_workbook = build_workbook(
        ["Notes", "Vegetables", "Vegetables"],
        ["x", "Onion", "Leek"],
        [],
        ["y"],
        [None, 42],
        [None, "Onion"],
        ["", "N/A"],
    )
    uploaded_files = [
        terms_workbook,
        terms_workbook,
        build_workbook(["Vegetables"]),
        build_workbook(["vegetables"], ["Onion"]),
        build_workbook([], ["Vegetables"]),
    ]
    uploaded_files += [terms_workbook[:200], b"Vegetables\nOnion", b"", None]
    saved_workbooks = [
        build_workbook(
            HEADERS,
            *([f"{row} {col_index}" for col_index in range(26)] for row in "ab"),
        ),
        build_workbook(["Source"]),
        *uploaded_files[4:],
    ]
    saved_workbooks.append(
        build_workbook(
            ["Extra", "Source", "DMart_Price", "Source"],
            ["only"],
            [],
            [None, " DMart", 38.5, "no"],
            ["", ""],
        )
    )
    return {
        "captures": _captures(rng),
        "scrape_runs": [
            run(1),
            run(2, stopped_at=time_after_start(seconds=60)),
            run(
                3,
                ["JioMart", "BigBasket", "JioMart", "dmart", None],
                started_at=time_after_start(days=9),
            ),
            run(-4, started_at=time_after_start(minutes=30)),
            run(5, []),
            run(6, ["DMart", "Agmarknet"], stopped_at=time_after_start(seconds=1)),
        ],
        "run_terms": [
            row
            for run_id in (1, 2, 3, -4, 6, 99)
            for row in terms(*rng.choices(TERMS, k=12), run_id=run_id)
        ],
        "term_workbooks": [
            make_upload_row(
                index - 1,
                xlsx,
                [SITE_NAMES, ["DMart", "DMart", "x"], ["Agmarknet"], []][index % 4],
                uploaded_at=time_after_start(days=-index),
            )
            for index, xlsx in enumerate(
                [*uploaded_files, terms_workbook, terms_workbook, terms_workbook]
            )
        ],
        "saved_workbooks": [
            {
                "file_id": file_id,
                "file_name": "DMart_data.xlsx",
                "saved_at": time_after_start(),
                "xlsx": xlsx,
            }
            for file_id, xlsx in enumerate(saved_workbooks)
        ],
        "master_archive": _generate_archive_rows(rng),
        "pages": [
            {"page_id": page_id, "html": html}
            for page_id, html in enumerate(
                [
                    None,
                    "",
                    "<UL><LI><A HREF='/?a=1&amp;b'>x</A> <a>y</a><li>z<ol><li><a>in</ol>out</ul>after",
                    "<!-- <li> -->",
                ]
            )
        ],
    }
