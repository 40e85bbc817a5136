"""Infer which new CSS class replaced each class that a selector requires after a site redesign."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.functions.times import DAY, exceeds_duration, utc_day
from pricecrate.markup import Field, RecordSpec, Selector
from pricecrate.operators.joins import lookup
from pricecrate.operators.ordered import first_per_key
from pricecrate.plans.pages import (
    OPTIONS,
    RESULTS,
    all_cards_layouts,
    is_fetched,
    menu_layouts,
    extract_page_classes,
    parse_pages,
)
from pricecrate.session import staged
from pricecrate.sites import SITES, Site, value_by_site, get_retailers
from pricecrate.sources.inputs import read_table

# Similarity weights, reflecting how strongly each feature of an element indicates its role.
FEATURE_WEIGHTS = {
    "wording": 0.35,
    "shape": 0.25,
    "stem": 0.2,
    "tag": 0.1,
    "companions": 0.1,
}
MIN_SCORE = 0.6
MAX_MIXED_SHARE = 0.5

_ELEMENTS = RecordSpec(
    Selector(attribute="class"),
    {"tag": Field(text="tag"), "classes": Field(attribute="class"), "text": Field()},
)


def _required_css_classes(sites: Sequence[Site]) -> dict[tuple[str, str, str], str]:
    """Map each (site, page kind, CSS class) that the selectors require to the record or field it identifies."""
    roles = {}
    for (site, kind), versions in (
        all_cards_layouts(sites) | menu_layouts(sites)
    ).items():
        spec = max(versions, key=lambda version: version.number).spec
        prefix, record_role = ("", "card") if kind == RESULTS else ("menu_", "item")
        selectors = {record_role: spec.selector} | {
            name: field.selector for name, field in spec.fields.items()
        }
        for role, selector in selectors.items():
            while selector:
                css_classes = (selector.has_class or selector.class_list or "").split()
                roles |= {
                    (site, kind, css_class): prefix + role for css_class in css_classes
                }
                selector = selector.inside
    return roles


def find_replacement_candidates(
    captures_df: DataFrame, sites: Sequence[Site], margin: timedelta
) -> DataFrame:
    """Pair each required class with the classes first seen more than ``margin`` later, mostly on pages without it.

    Some pages contain both classes, for example during the rollout of a redesign.
    """
    roles = _required_css_classes(sites)
    required_classes = sorted({css_class for _, _, css_class in roles})
    cooccurrence_counts = F.array(
        *(F.count_if(F.col("has")[i]) for i in range(len(required_classes)))
    )
    class_stats_df = staged(
        extract_page_classes(captures_df, sites, [RESULTS, OPTIONS])
        .withColumn(
            "has",
            F.array(
                *(
                    F.array_contains("classes", css_class)
                    for css_class in required_classes
                )
            ),
        )
        .withColumn("token", F.explode_outer("classes"))
        .groupBy("site", "kind", "token")
        .agg(
            F.count("*"),
            F.min("captured_at"),
            F.map_from_arrays(F.lit(required_classes), cooccurrence_counts),
        )
        .toDF("site", "kind", "new_class", "pages", "first_seen", "pages_with")
    )
    role_map = F.create_map(
        *(F.lit(item) for key, role in roles.items() for item in (" ".join(key), role))
    )
    role = role_map[F.concat_ws(" ", "site", "kind", "new_class")]
    with_role_df = class_stats_df.select(
        "site", "kind", role, "new_class", "first_seen"
    )
    one_row_per_needed_class = with_role_df.toDF(
        "site", "kind", "role", "old_class", "old_since"
    ).dropna()
    pairs_df = class_stats_df.filter(role.isNull()).join(
        F.broadcast(one_row_per_needed_class), ["site", "kind"]
    )
    has_low_cooccurrence = F.col("pages_with")[
        F.col("old_class")
    ] <= MAX_MIXED_SHARE * F.col("pages")
    return pairs_df.filter(
        exceeds_duration(margin, F.col("old_since"), F.col("first_seen"))
        & has_low_cooccurrence
    ).drop("pages_with")


def extract_class_features(captures_df: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Count the occurrences of each hashed feature ``value`` per site, CSS class (``token``) and feature (``trait``)."""
    pages_df = parse_pages(
        captures_df,
        dict.fromkeys(all_cards_layouts(sites) | menu_layouts(sites), _ELEMENTS),
    )
    text_features = {
        "wording": F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}\p{Sc}%]+", ""),
        "shape": F.regexp_replace(
            F.regexp_replace("text", r"[^0-9\p{Sc}%]+", "a"),
            r"[0-9]++(?:a[0-9]++)*+",
            "9",
        ),
    }
    css_classes = F.split("classes", " ")
    class_name_features = {
        "stem": F.regexp_extract("token", r"\A(.*?)(?:__[^_]+|-sc-.*)?\z", 1),
        "companions": F.array_remove(css_classes, F.col("token")),
    }
    return (
        pages_df.select("capture_id", "site", F.inline("records"))
        .withColumns(text_features)
        .withColumn("token", F.explode(css_classes))
        .withColumns(class_name_features)
        .select(
            "capture_id",
            "site",
            "token",
            *(F.xxhash64(feature).alias(feature) for feature in FEATURE_WEIGHTS)
        )
        .distinct()
        .unpivot(["site", "token"], list(FEATURE_WEIGHTS), "trait", "value")
        .groupBy("site", "token", "trait", "value")
        .count()
    )


def select_best_replacements(
    candidates_df: DataFrame, features_df: DataFrame, min_score: float
) -> DataFrame:
    """Select the best replacements. ``score`` is the weighted share of occurrences with the old class's features."""
    new_features_df = features_df.withColumnRenamed("token", "new_class")
    old_features_df = features_df.toDF(
        "site", "old_class", "trait", "value", "old_count"
    )
    weights = F.create_map(
        *(F.lit(item) for pair in FEATURE_WEIGHTS.items() for item in pair)
    )
    weighted_count = F.col("count") * weights[F.col("trait")]
    score = F.sum(F.when(F.col("old_count").isNotNull(), weighted_count)) / F.sum(
        weighted_count
    )
    scored_df = (
        lookup(
            lookup(new_features_df, candidates_df, ["site", "new_class"]),
            old_features_df,
            ["site", "old_class", "trait", "value"],
            "left",
        )
        .groupBy("site", "role", "old_class", "new_class", "pages", "first_seen")
        .agg(F.round(score, 4).alias("score"))
        .filter(F.col("score") >= min_score)
        .withColumn("doubt", -F.col("score"))
    )
    best_per_old_class_df = first_per_key(
        scored_df, ["site", "old_class"], ["doubt", "new_class"]
    )
    best_df = first_per_key(
        best_per_old_class_df, ["site", "new_class"], ["doubt", "old_class"]
    )
    return best_df.select(
        "site", "role", "old_class", "new_class", "score", "pages", "first_seen"
    )


def suggest_selector_repairs(
    spark: SparkSession,
    data_dir: str,
    sites: Sequence[Site] = SITES,
    min_score: float = MIN_SCORE,
    margin: timedelta = DAY,
) -> DataFrame:
    """Suggest a ``new_class`` for each ``old_class`` that a retailer appears to have renamed.

    The pairs can be passed directly to ``Site.renamed`` or to the page reprocessing job.
    Text is only compared for sites where a cheap class count finds replacement candidates.
    """
    captures_df = read_table(spark, data_dir, "captures")
    sites = get_retailers(sites)
    candidates_df = find_replacement_candidates(captures_df, sites, margin)
    has_candidates = F.col("site").isin(
        [row.site for row in candidates_df.select("site").distinct().collect()]
    )
    return select_best_replacements(
        candidates_df,
        staged(extract_class_features(captures_df.filter(has_candidates), sites)),
        min_score,
    )


def trial_selector_repairs(
    spark: SparkSession,
    data_dir: str,
    sites: Sequence[Site] = SITES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Dry-run the suggested repairs, counting complete cards per site and day with and without them.

    ``pages_won`` counts the pages that have complete cards only after the repair. Compare ``cards_now`` with
    ``cards_repaired`` to find the day from which the repaired selectors perform better.
    """
    # Safe to collect: there is at most one suggestion per class in the sites' selectors.
    renames_by_site = defaultdict(dict)
    for repair in suggest_selector_repairs(spark, data_dir, sites, min_score).collect():
        renames_by_site[repair.site][repair.old_class] = repair.new_class
    captures_df = read_table(spark, data_dir, "captures").filter(
        F.col("site").isin(*renames_by_site) & is_fetched()
    )

    def count_complete_cards(
        site_configs: Sequence[Site], output_col: str
    ) -> DataFrame:
        card_count = value_by_site(
            site_configs, lambda site: F.size(F.filter("records", site.keeps))
        ).alias(output_col)
        capture_date = utc_day(F.col("captured_at")).alias("capture_date")
        return (
            parse_pages(captures_df, all_cards_layouts(site_configs))
            .select("site", capture_date, "capture_id", card_count)
            .distinct()
        )

    repaired_sites = [
        site.renamed(renames_by_site[site.name]) for site in get_retailers(sites)
    ]
    return (
        count_complete_cards(get_retailers(sites), "now")
        .join(
            count_complete_cards(repaired_sites, "repaired"),
            ["site", "capture_date", "capture_id"],
        )
        .groupBy("site", "capture_date")
        .agg(
            F.count("*").alias("pages"),
            F.count_if((F.col("now") == 0) & (F.col("repaired") > 0)).alias(
                "pages_won"
            ),
            F.sum("now").alias("cards_now"),
            F.sum("repaired").alias("cards_repaired"),
        )
    )
