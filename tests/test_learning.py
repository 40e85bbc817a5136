"""Tests for the ML jobs: holdout accuracy, no leakage of future data, and fallbacks without training data."""

from datetime import UTC, date, datetime, timedelta
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricecrate.analytics.comparison import relevant_cheapest_site_per_term
from pricecrate.learning.forecast import forecast_market_prices, forecast_weeks
from pricecrate.learning.imputation import estimate_missing_prices
from pricecrate.learning.seasons import cluster_price_seasons
from pricecrate.learning.selectors import (
    suggest_selector_repairs,
    trial_selector_repairs,
)
from pricecrate.learning.titles import (
    classify_listings,
    classify_titles,
    learn_title_commodity,
    learn_title_relevance,
    load_model,
    score_relevance,
    train_relevance,
)
from pricecrate.sites import HYPERPURE_REDESIGN
from pricecrate.sources.table import Table
from pricecrate.statements import load_statement
from tests.support import pages
from tests.support.compare import assert_rows_equal, collect_as_dicts, rows
from tests.support.model import group_by
from tests.support.tables import (
    time_after_start,
    make_capture_row,
    listing,
    menu,
    write_dataset,
)

OCTOBER_START = datetime(2024, 10, 1, tzinfo=UTC)


def read_stored_row(spark, path):
    (row,) = collect_as_dicts(Table(spark, path).read())
    return row


def get_labels_after_cutoff(data, column):
    return [
        (label.label_id, getattr(label, column))
        for label in data.table("title_labels")
        if label.labeled_at >= OCTOBER_START
    ]


def test_relevance_model_on_holdout_labels(spark, sample, tmp_path):
    scored_df = learn_title_relevance(spark, sample.folder, tmp_path)
    assert_rows_equal(
        scored_df.select("label_id", "relevant"),
        get_labels_after_cutoff(sample, "relevant"),
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in rows(scored_df)
    )
    pos_scores, neg_scores = (
        np.array([row[2] for row in rows(scored_df) if row[1] is label])
        for label in (True, False)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc >= 0.9
    assert read_stored_row(spark, tmp_path / "relevance_quality")[
        "auc"
    ] == pytest.approx(auc, abs=0.005)

    titles = [
        ("DMart", "Onion", "Zzz Onion 1 kg"),
        ("DMart", "Onion", "Zzz Onion Pickle"),
        ("DMart", "Onion", "Zzz Kale"),
    ]
    unseen_scored_df = score_relevance(
        load_model(spark, tmp_path / "relevance_model"),
        spark.createDataFrame(titles, ["site", "search_term", "title"]),
    )
    assert_rows_equal(
        unseen_scored_df.filter(F.col("score") >= 0.5).select("title"),
        [("Zzz Onion 1 kg",)],
    )


def test_relevance_model_uses_feature_from_single_title(spark):
    labeled_rows = [
        ("DMart", "Onion", f"Onion {word}", word != "Soap")
        for word in ("Red", "White", "Soap")
    ] * 50
    labels_df = spark.createDataFrame(
        labeled_rows, ["site", "search_term", "title", "relevant"]
    )
    scored_df = score_relevance(train_relevance(labels_df), labels_df.distinct())
    assert_rows_equal(
        scored_df.filter(F.col("score") < 0.5).select("title"), [("Onion Soap",)]
    )


def test_commodity_classifier_on_holdout_labels(spark, sample, tmp_path):
    classified_df = learn_title_commodity(spark, sample.folder, tmp_path)
    assert_rows_equal(
        classified_df.select("label_id", "commodity"),
        get_labels_after_cutoff(sample, "commodity"),
    )
    accuracy = fmean(
        commodity == predicted
        for _, commodity, predicted in rows(classified_df)
        if commodity is not None
    )
    assert accuracy >= 0.85
    assert read_stored_row(spark, tmp_path / "commodity_quality")[
        "accuracy"
    ] == pytest.approx(accuracy)

    titles_df = spark.createDataFrame(
        [("ZZZ ONION",), ("Onion Pickle",), ("123",)], ["title"]
    )
    predicted = dict(
        rows(
            classify_titles(
                Table(spark, tmp_path / "commodity_rules").read(), titles_df
            )
        )
    )
    assert (predicted["ZZZ ONION"], predicted["Onion Pickle"]) == (
        "Onion",
        "other",
    ) and predicted["123"] is not None


def test_classifies_archived_listings(spark, sample, tmp_path):
    classified_df = classify_listings(spark, sample.folder, tmp_path)
    assert_rows_equal(
        classify_listings(spark, sample.folder, models=tmp_path), rows(classified_df)
    )
    expected = sample.sql(
        f"SELECT site, term, title, count(*) FROM ({load_statement('price_listings')}) GROUP BY ALL"
    )
    assert_rows_equal(
        classified_df.drop("relevance", "commodity"), expected.to_pylist()
    )

    onion_rows = [
        row for row in collect_as_dicts(classified_df) if row["term"] == "onion"
    ]
    for word, commodity, is_relevant in (
        ("Onion, ", "Onion", True),
        ("Onion Slicer", "other", False),
    ):
        predictions = {
            (row["commodity"], row["relevance"] >= 0.5)
            for row in onion_rows
            if word in row["title"]
        }
        assert predictions == {(commodity, is_relevant)}


def test_cheapest_site_excludes_irrelevant_listings(spark, sample, tmp_path):
    archive = [
        listing("Onion 1 kg", "40", site="JioMart"),
        listing("Onion Pickle 1 kg", "30", site="DMart"),
        listing(
            "Onion Pickle 1 kg", "30", site="DMart", scraped_at=time_after_start(days=1)
        ),
    ]
    data = write_dataset(
        tmp_path,
        master_archive=archive,
        title_labels=list(map(vars, sample.table("title_labels"))),
    )
    excluded_listings = ["DMart: Onion Pickle 1 kg"]
    assert_rows_equal(
        relevant_cheapest_site_per_term(spark, data.folder),
        [
            (
                date(2024, 11, 4),
                "onion",
                None,
                None,
                None,
                40,
                1,
                "JioMart",
                "Onion 1 kg",
                40,
                excluded_listings,
            ),
            (
                date(2024, 11, 5),
                "onion",
                None,
                None,
                None,
                None,
                0,
                None,
                None,
                None,
                excluded_listings,
            ),
        ],
    )


def test_holdout_labels_are_excluded_from_training(spark, tmp_path):
    label = {
        "site": "DMart",
        "search_term": "",
        "title": "Onion",
        "relevant": True,
        "commodity": "Onion",
        "labeled_at": OCTOBER_START,
    }
    data = write_dataset(
        tmp_path, title_labels=[label | {"label_id": label_id} for label_id in range(2)]
    )
    assert_rows_equal(
        learn_title_relevance(spark, data.folder),
        [(label_id, True, 0.5, True) for label_id in range(2)],
    )
    assert_rows_equal(
        learn_title_commodity(spark, data.folder),
        [(label_id, "Onion", None) for label_id in range(2)],
    )


def test_forecasts(spark, data, tmp_path):
    def get_commodity_and_week(quote):
        day = quote["scraped_at"].date()
        return quote["commodity"], day - timedelta(days=day.weekday())

    quotes = (
        quote
        for quote in data.sql(load_statement("market_quotes")).to_pylist()
        if quote["status"] == "ok"
    )
    prices = {
        key: fmean(quote["modal_price"] for quote in group)
        for key, group in group_by(quotes, get_commodity_and_week).items()
    }
    prices |= {
        (commodity, max(week for _, week in prices) + timedelta(weeks=1)): None
        for commodity, _ in prices
    }
    expected, previous_prices = [], {}
    for (commodity, week), price in sorted(prices.items()):
        if commodity in previous_prices and (
            week >= date(2024, 10, 7) or price is None
        ):
            expected.append((commodity, week, price, previous_prices[commodity]))
        previous_prices[commodity] = price

    forecasts_df = forecast_market_prices(spark, data.folder, tmp_path)
    assert_rows_equal(forecasts_df.drop("forecast"), expected)
    assert all(0 < row[4] < np.inf for row in rows(forecasts_df))
    holdout = np.array([row[2:] for row in rows(forecasts_df) if row[2]])
    if len(holdout) >= 100:
        baseline_mape, model_mape = (
            abs(holdout[:, 1:] - holdout[:, :1]) / holdout[:, :1]
        ).mean(axis=0)
        assert model_mape <= 1.05 * baseline_mape
        metrics = read_stored_row(spark, tmp_path / "forecast_quality")
        assert list(metrics.values()) == pytest.approx(
            [len(holdout), model_mape, baseline_mape]
        )


def test_forecast_uses_only_prior_weeks(spark):
    def run_forecast(future_price):
        prices = [100, 104, 109, 113, 118, future_price, future_price]
        quotes = [
            (name, time_after_start(weeks=week), price)
            for name in ("leek", "kale")
            for week, price in enumerate(prices)
        ]
        forecasts_df = forecast_weeks(
            spark.createDataFrame(
                quotes, "commodity string, scraped_at timestamp, modal_price long"
            )
        )
        return forecasts_df.filter(
            F.col("week_start") == time_after_start(weeks=5).date()
        ).select("commodity", "forecast")

    assert all(forecast > 118 for _, forecast in rows(run_forecast(50)))
    assert_rows_equal(run_forecast(500), rows(run_forecast(50)))


def test_price_estimates(spark, data, tmp_path):
    listings = data.sql(load_statement("price_listings")).to_pylist()
    splits = group_by(
        listings,
        lambda row: row["price"] is not None and row["scraped_at"].weekday() != 6,
    )
    estimates_df = estimate_missing_prices(spark, data.folder, tmp_path)
    assert_rows_equal(
        estimates_df.drop("estimate"),
        [[row[name] for name in estimates_df.columns[:-1]] for row in splits[False]],
    )
    assert all(0 < row[-1] < np.inf for row in rows(estimates_df))
    if len(splits[True]) >= 5000:
        site_medians = {
            site: float(median(row["price"] for row in group))
            for site, group in group_by(splits[True], lambda row: row["site"]).items()
        }
        holdout = [
            (float(price), estimate, site_medians[site])
            for _, _, site, _, price, estimate in rows(estimates_df)
            if price
        ]
        model_error, baseline_error = (
            median(abs(row[index] - row[0]) / row[0] for row in holdout)
            for index in (1, 2)
        )
        assert model_error <= baseline_error / 4
        assert read_stored_row(spark, tmp_path / "estimate_quality")[
            "median_error"
        ] == pytest.approx(model_error, rel=0.05)


def test_imputes_unseen_products_and_sites_unless_training_set_is_empty(
    spark, tmp_path
):
    unpriced = [
        listing("Leek", ""),
        listing("Kale", "", term="Kale"),
        listing("Leek", "", site="DMart"),
    ]
    for name, priced, estimate in (
        ("some", [listing("Onion", "40")], 40.0),
        ("none", [], None),
    ):
        data = write_dataset(tmp_path / name, master_archive=unpriced + priced)
        assert_rows_equal(
            estimate_missing_prices(spark, data.folder).select("estimate"),
            [(estimate,)] * 3,
        )


def test_price_estimate_preserves_precision(spark, tmp_path):
    data = write_dataset(
        tmp_path,
        master_archive=[
            listing("Leek", "1240.57"),
            listing("Leek", ""),
            listing("Kale", ""),
        ],
    )
    assert_rows_equal(
        estimate_missing_prices(spark, data.folder).select("estimate"), [(1240.57,)] * 2
    )


def test_seasonal_clusters(spark, data, tmp_path):
    priced = (
        row
        for row in data.sql(load_statement("price_listings")).to_pylist()
        if row["price"]
    )
    expected = []
    for product, values in group_by(
        priced, lambda row: (row["site"], row["title"], row["pack"])
    ).items():
        quarters = group_by(values, lambda row: (row["scraped_at"].month - 1) // 3)
        if len(quarters) == 4:
            expected.append(
                (
                    *product,
                    *(
                        float(median(row["price"] for row in quarters[quarter]))
                        for quarter in range(4)
                    ),
                )
            )
    clustered_df = cluster_price_seasons(spark, data.folder, tmp_path)
    assert_rows_equal(clustered_df.drop("cluster"), expected)

    actual = rows(clustered_df)
    log_prices = np.log([row[3:7] for row in actual]).reshape(-1, 4)
    labels = np.array([row[7] for row in actual])
    profiles = log_prices - log_prices.mean(axis=1, keepdims=True)
    centroids = {
        label: profiles[labels == label].mean(axis=0) for label in set(labels.tolist())
    }
    assert set(centroids) <= {0, 1, 2, 3}
    assert_rows_equal(
        Table(spark, tmp_path / "season_centres").read(),
        [
            (label, int(sum(labels == label)), *centroid.tolist())
            for label, centroid in centroids.items()
        ],
    )
    values = [
        sum((profile - centroids[label]) ** 2)
        for profile, label in zip(profiles, labels, strict=True)
    ]
    min_sq_distances = [
        min(sum((profile - centroid) ** 2) for centroid in centroids.values())
        for profile in profiles
    ]
    assert np.isclose(values, min_sq_distances).sum() >= 0.95 * len(actual)
    if len(actual) >= 100:
        assert sum(values) <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_seasonal_clustering_is_scale_invariant(spark, tmp_path):
    profiles = {"flat": [1, 1, 1, 1], "peak": [1, 3, 1, 1]}
    archive = [
        listing(
            f"{name} {level}",
            str(level * factor),
            scraped_at=time_after_start(days=91 * quarter),
        )
        for name, factors in profiles.items()
        for level in (7, 13, 110, 999)
        for quarter, factor in enumerate(factors)
    ]
    clustered_df = cluster_price_seasons(
        spark, write_dataset(tmp_path, master_archive=archive).folder
    )
    pairs = rows(
        clustered_df.select(F.substring_index("title", " ", 1), "cluster").distinct()
    )
    assert len(pairs) == len({cluster for _, cluster in pairs}) == 2


def test_detects_renamed_css_classes_in_sample(spark, sample):
    assert_rows_equal(
        suggest_selector_repairs(spark, sample.folder).select("old_class", "new_class"),
        HYPERPURE_REDESIGN.items(),
    )


def test_matches_css_classes_with_unrelated_names_by_content(spark, tmp_path):
    class_renames = {pages.JM_CARD: "x1", pages.JM_TITLE: "x2", pages.JM_OFFER: "x3"}
    captures = [
        make_capture_row(
            "JioMart",
            "Yam",
            '<div class="empty">Nothing found</div>',
            captured_at=time_after_start(days=3),
        )
    ]
    for term in ("Onion", "Leek", "Kale"):
        old_html, new_html = (
            pages.render_jiomart_card(f"{term} 1 kg", price=price)
            for price in ("₹36.00", "₹41.50")
        )
        for old_class, new_class in class_renames.items():
            new_html = new_html.replace(old_class, new_class)
        captures += [
            make_capture_row("JioMart", term, old_html),
            make_capture_row(
                "JioMart",
                term,
                f'<p class="sale">Sale</p>{new_html}',
                captured_at=time_after_start(days=9),
            ),
        ]
    data = write_dataset(tmp_path, captures=captures + captures[:3])
    assert_rows_equal(
        suggest_selector_repairs(spark, data.folder).select("old_class", "new_class"),
        class_renames.items(),
    )
    counts_by_day = {0: (3, 0, 3, 0), 3: (1, 0, 0, 0), 9: (3, 3, 0, 3)}
    expected = [
        ("JioMart", time_after_start(days=day).date(), *counts)
        for day, counts in counts_by_day.items()
    ]
    assert_rows_equal(trial_selector_repairs(spark, data.folder), expected)


def test_detects_renamed_menu_class_when_one_page_has_both_names(spark, tmp_path):
    old_html = pages.dmart_menu(("1 kg", "₹38"))
    new_html = old_html.replace(pages.DM_ITEM_PRICE, "x1")
    later_captures = [
        menu("DMart", "Onion", html, captured_at=time_after_start(days=9))
        for html in [new_html] * 9 + [old_html + new_html]
    ]
    data = write_dataset(
        tmp_path, captures=[menu("DMart", "Onion", old_html), *later_captures]
    )
    repairs_df = suggest_selector_repairs(spark, data.folder).select(
        "role", "old_class", "new_class", "pages"
    )
    assert_rows_equal(repairs_df, [("menu_price", pages.DM_ITEM_PRICE, "x1", 10)])


def test_no_selector_repairs_without_redesign(spark, tmp_path):
    data = write_dataset(
        tmp_path,
        captures=[make_capture_row("JioMart", "Leek", pages.render_jiomart_card())],
    )
    assert_rows_equal(trial_selector_repairs(spark, data.folder), [])
