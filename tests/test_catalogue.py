"""Test product and term groups against a reference connected-components implementation."""

from collections import Counter, defaultdict
from itertools import combinations

from pricecrate.analytics.catalogue import product_groups, term_groups
from pricecrate.statements import load_statement
from tests.support.compare import assert_rows_equal
from tests.support.graphs import find_connected_components


def query_price_listings(data):
    return data.sql(load_statement("price_listings")).to_pylist()


def test_product_groups(spark, data):
    matches = data.sql(load_statement("cross_site_matches")).to_pylist()
    edges = [
        ((match["site_a"], match["title_a"]), (match["site_b"], match["title_b"]))
        for match in matches
    ]
    groups = find_connected_components(
        {(row["site"], row["title"]) for row in query_price_listings(data)}, edges
    )
    expected = [
        (*product, *min(group), len(group), len(dict(group)))
        for group in groups
        for product in group
    ]
    assert_rows_equal(product_groups(spark, data.folder), expected)


def test_term_groups(spark, data):
    products = defaultdict(set)
    listing_counts = Counter()
    for row in query_price_listings(data):
        products[row["term"]].add((row["site"], row["title"]))
        listing_counts[row["term"]] += 1
    edges = [
        (a, b)
        for a, b in combinations(products, 2)
        if len(products[a] & products[b]) >= max(3, len(products[a] | products[b]) / 2)
    ]
    expected = [
        (
            term,
            min(group, key=lambda candidate: (-listing_counts[candidate], candidate)),
            len(group),
        )
        for group in find_connected_components(products, edges)
        for term in group
    ]
    assert_rows_equal(term_groups(spark, data.folder), expected)
