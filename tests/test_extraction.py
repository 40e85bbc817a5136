"""Test the HTML helper and record extractor on synthetic, deliberately malformed markup."""

import time
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricecrate.jobs.master import master_prices
from pricecrate.jobs.records import page_link_records, product_cards
from pricecrate.markup import Field, RecordSpec, Selector
from pricecrate.operators.extraction import extract_records, with_records
from pricecrate.sites import JIOMART, SITES, Site
from pricecrate.sources.html import Page, TagCache, has_match
from tests.support import pages, tree
from tests.support.compare import assert_rows_equal
from tests.support.tables import make_capture_row, run, terms, write_dataset

CARD_SELECTOR = Selector(has_class="card")


def texts(html, selector=CARD_SELECTOR, mode="raw"):
    page = Page(html, TagCache([selector]))
    assert has_match(html, selector, TagCache([selector])) == bool(page.find(selector))
    return [getattr(page, f"{mode}_text")(element) for element in page.find(selector)]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<DIV data-x='a > b' CLASS='x card'>a</DIV>", ["a"]),
        ("<p class=card>a<p class=card>b", ["a", "b"]),
        ("<p class=card>a<b>b<div>c</div></p>d", ["ab"]),
        ("<a class=card href=/veg/>a</a><a class=card href=/>b</a>", ["a", "b"]),
        ('<path class=card d=x />a<path class=card d="x=y"/>b', ["", ""]),
        ('<i class="cards Card card-x" title="card">a</i>', []),
        ('<i class="c&#97;rd" class="other">a</i>', ["a"]),
        (
            '<!-- <i class="card">a</i> --><script>"<i class=card>"</script><STYLE><i class=card></STYLE >',
            [],
        ),
        ('<i class="card">a<script>"</i>"</script><!-- </i> -->b</i>c', ["ab"]),
        ('<i class="card">a<img src="x"><br/><path/>b</u>c</i>', ["abc"]),
        ('<div><i class="card">a<b>b</div>c', ["ab"]),
        ('<i class="card">1 < 2 &amp;&lt; &am<b></b>p;', ["1 < 2 &< &amp;"]),
        ('<i class="card">&nbsp;\x1f a \n b&#x2003;</i>', ["a \n b"]),
        ('<i class="card">a<b class="card', ["a"]),
        ('<i class="card">a<i class="card">b</i></i>', ["ab", "b"]),
        (
            "<ul><li class=card>a<ul><li class=card>b</ul>c<li class=card><b>d</ul>e",
            ["abc", "b", "d"],
        ),
        (
            "<table><tr><td class=card>a<td class=card>b<tr><td class=card>c</table>d",
            ["a", "b", "c"],
        ),
        ("<i class=card>&#" + "9" * 5000 + ";</i>", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=lambda value: str(value)[:40],
)
def test_raw_text(html, expected):
    assert texts(html) == expected


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<i class=card> a<br>b \n c</i>", "a b c"),
        ("<i class=card>a<b HIDDEN>x<br></b><br hidden>b</i>", "ab"),
        (
            '<i class=card>a<b style="color:red; DISPLAY : None">x</b><b style="visibility:hidden!important">y</b>',
            "a",
        ),
        ('<i class=card><b style="--display:none" aria-hidden="true">a</b></i>', "a"),
        ("<div hidden><p><i class=card>a</i></p></div>", ""),
        ("<p hidden>promo<div class=card>a</div>", "a"),
    ],
)
def test_visible_text(html, expected):
    assert texts(html, mode="shown") == [expected]


def test_selector_conditions():
    html = '<ul role="menu"><li><b class="a  b">1</b></li><b class="a b">2</b></ul><li><b class="b a" id>3</b>'
    assert texts(html, Selector("b", class_list="a b")) == ["1", "2"]
    assert texts(html, Selector(attribute="id")) == ["3"]
    assert texts(
        html,
        Selector(
            "b", inside=Selector("li", inside=Selector(attribute="role", value="menu"))
        ),
    ) == ["1"]


HTML_FRAGMENTS = [
    "<div class=card>",
    "<b hidden>",
    "<p hidden>",
    "<b>",
    "</b>",
    "</div>",
    "<br>",
    "<ul>",
    "<li>",
    "</ul>",
    "a ",
    "&amp;",
    "<!-- <b> -->",
]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_extracted_text_matches_reference_parser(html):
    cards = tree.parse(html).all(token="card")
    assert texts(html) == [tree.raw(card) for card in cards]
    assert texts(html, mode="shown") == [tree.get_visible_text(card) for card in cards]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, *"<>/='\"&#;!-", "<script", "</style"])
        | st.text(max_size=3)
    ).map("".join)
)
def test_arbitrary_input_does_not_raise(html):
    texts(html)
    texts(html, mode="shown")


@pytest.mark.parametrize(
    "piece",
    [
        "<div class=card>",
        "<b></i>",
        "<b hidden>",
        "<b><li></li>",
        "<a x='",
        "<!--",
        "<script>",
        "<",
    ],
)
def test_pathological_html_does_not_take_quadratic_time(piece):
    start_time = time.process_time()
    texts(piece * 50_000 + "<u>", Selector("u"), "shown")
    assert time.process_time() - start_time < 3


def test_invalid_utf8_does_not_fail_the_job(spark):
    invalid_utf8_df = spark.createDataFrame(
        [(b"<i class=card>a\xff</i>",)], "html binary"
    ).select(F.col("html").cast("string"))
    assert_rows_equal(
        extract_records(invalid_utf8_df, RecordSpec(CARD_SELECTOR, {"text": Field()})),
        [(0, False, "a\N{REPLACEMENT CHARACTER}")],
    )


def test_trailing_slash_in_unquoted_href_is_not_self_closing(spark, tmp_path):
    data = write_dataset(
        tmp_path, pages=[{"page_id": 1, "html": "<ul><li><a href=/veg/>Onion</a></ul>"}]
    )
    assert_rows_equal(
        page_link_records(spark, data.folder),
        [(1, 0, "Onion", "/veg/", ["Onion"], True)],
    )


def test_rejects_layouts_with_conflicting_field_types(spark):
    specs = {
        take: RecordSpec(CARD_SELECTOR, {"price": Field(take=take)})
        for take in ("first", "all")
    }
    with pytest.raises(ValueError, match="price"):
        with_records(
            spark.range(1),
            F.lit(""),
            F.lit("all"),
            {name: {1: spec} for name, spec in specs.items()},
        )


def test_new_site_requires_only_configuration(spark, tmp_path):
    new_site = Site(
        name="Corner",
        rank=5,
        results=RecordSpec(
            CARD_SELECTOR,
            {"title": Field(Selector("h2")), "price": Field(Selector("b"))},
        ),
        columns={"Corner_Title": "title", "Corner_Price": "price"},
        defaults={"price": "ask"},
    )
    data = write_dataset(
        tmp_path,
        captures=[
            make_capture_row("Corner", "Leek", "<li class=card><h2>Leek</h2>"),
            make_capture_row(
                "JioMart",
                "Leek",
                pages.render_jiomart_card().replace(pages.JM_CARD, "tile") * 3,
            ),
        ],
        scrape_runs=[run(sites=["Corner", "JioMart"])],
        run_terms=terms("Leek"),
    )
    master_df = master_prices(
        spark,
        data.folder,
        sites=[
            new_site,
            replace(JIOMART.renamed({pages.JM_CARD: "tile"}), card_limit=2),
        ],
    )
    assert_rows_equal(
        master_df.select(
            "source", "corner_title", "corner_price", "jiomart_price", "dmart_price"
        ),
        [("Corner", "Leek", "ask", "", ""), *[("JioMart", "", "", "₹36.00", "")] * 2],
    )
    assert_rows_equal(
        product_cards(spark, data.folder, [*SITES, new_site]).select(
            "title", "price_text"
        ),
        [("Leek", None)],
    )
