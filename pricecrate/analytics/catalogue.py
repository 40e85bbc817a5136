"""Match titles that refer to the same product, and group synonymous search terms.

Titles that differ only in pack size, case or word order have the same set of words, and terms often
return the same set of products. Identical sets are deduplicated by a 128-bit hash and compared once.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.analytics.listings import get_listings, read_archive
from pricecrate.functions.text import product_words
from pricecrate.operators.components import connected_components
from pricecrate.operators.joins import lookup
from pricecrate.operators.similarity import SimilarSets
from pricecrate.session import get_shuffle_partitions, staged
from pricecrate.sites import get_retailers

PRODUCT_MATCH_THRESHOLD = Fraction(3, 5)
NEAR_DUPLICATE_TITLE_THRESHOLD = Fraction(3, 4)
TERM_SIMILARITY_THRESHOLD = Fraction(1, 2)

_TITLES_PER_BLOCK = 200


def _hash_texts(*texts: Column | str) -> Column:
    """Return the MD5 hash of the texts. Cleaned texts contain no newlines, so a newline is a safe delimiter."""
    return F.unhex(F.md5(F.concat_ws("\n", *texts)))


def _with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    joined = nodes.join(connected_components(edges), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _expand_set_pairs(pairs: DataFrame, df: DataFrame, value: Column) -> DataFrame:
    """Expand pairs of sets into pairs of ``value`` from ``df``, as ``a`` (the smaller), ``b`` and ``similarity``.

    A group of similar titles produces a quadratic number of pairs, which Spark cannot estimate from the input size.
    To avoid skew, sets are split into blocks and the block pairs are repartitioned before they are exploded. Blocks
    with the same titles, for example under several search terms, are deduplicated and exploded only once.
    """
    large_set_sizes = (
        df.groupBy("set_id").count().filter(F.col("count") > _TITLES_PER_BLOCK)
    )
    block_id = F.pmod(F.xxhash64(value), F.ceil(F.col("count") / _TITLES_PER_BLOCK))
    with_sizes = lookup(df, large_set_sizes, ["set_id"], "left")
    blocks = with_sizes.groupBy("set_id", block_id).agg(
        F.sort_array(F.collect_list(value)).alias("values")
    )
    for side in ("left", "right"):
        pairs = lookup(
            pairs,
            blocks.select("set_id", "values").toDF(side, f"{side}_values"),
            [side],
        )

    num_partitions = get_shuffle_partitions(df.sparkSession)
    block_pairs = pairs.filter(
        (F.col("left") != F.col("right"))
        | (F.col("left_values") <= F.col("right_values"))
    )
    unique_pairs = (
        block_pairs.drop("left", "right")
        .repartition(num_partitions, "left_values", "right_values")
        .distinct()
    )
    pair_cols = F.col("left"), F.col("right")
    return (
        unique_pairs.withColumn(
            "is_one_block", F.col("left_values") == F.col("right_values")
        )
        .withColumn("left", F.explode("left_values"))
        .withColumn("right", F.explode("right_values"))
        .filter(~F.col("is_one_block") | (pair_cols[0] < pair_cols[1]))
        .select(
            F.least(*pair_cols).alias("a"),
            F.greatest(*pair_cols).alias("b"),
            "similarity",
        )
    )


def _build_title_buckets(
    listings: DataFrame, threshold: Fraction
) -> tuple[DataFrame, SimilarSets]:
    """Return the distinct titles per site and term, and a similarity join over their buckets.

    A bucket, identified by ``set_id``, holds one site's titles with the same term and the same words. Its
    members are those words tagged with the term, so buckets of different terms never overlap.
    """
    bucketed = staged(
        listings.select("site", "title", "term")
        .distinct()
        .withColumn("words", product_words(F.col("title")))
        .withColumn("set_id", _hash_texts("site", "term", "words"))
    )
    members = F.transform("words", lambda word: F.concat_ws("\n", word, "term"))
    sets = (
        bucketed.drop("title")
        .distinct()
        .select("set_id", F.col("site").alias("side"), members.alias("members"))
    )
    return bucketed, SimilarSets.of_arrays(
        sets, threshold, sides=[site.name for site in get_retailers()]
    )


def match_products(
    listings: DataFrame, threshold: Fraction = PRODUCT_MATCH_THRESHOLD
) -> DataFrame:
    """Return pairs of titles from different retailers that share a search term and have similar words."""
    bucketed, similar = _build_title_buckets(listings, threshold)
    matches = _expand_set_pairs(
        similar.pairs(), bucketed, F.struct("site", "title")
    ).select("a.*", "b.*", "similarity")
    return matches.toDF(
        "site_a", "title_a", "site_b", "title_b", "similarity"
    ).distinct()


def group_products(
    listings: DataFrame, threshold: Fraction = PRODUCT_MATCH_THRESHOLD
) -> DataFrame:
    """Assign each site and title to a product group. Titles are linked through buckets rather than pairwise."""
    bucketed, similar = _build_title_buckets(listings, threshold)
    titles = bucketed.withColumn("node", _hash_texts("site", F.lit(""), "title"))
    bucket_edges = staged(similar.links())
    matched_buckets = bucket_edges.select(
        F.explode(F.array("left", "right")).alias("set_id")
    ).distinct()
    title_edges = lookup(titles, matched_buckets, ["set_id"], "left_semi").select(
        "node", "set_id"
    )

    items = _with_component_id(
        titles.select("site", "title", "node").distinct(),
        bucket_edges.union(title_edges),
    )
    groups = items.groupBy("component").agg(
        F.min(F.struct("site", "title")).alias("first"),
        F.count("*").alias("group_size"),
        F.size(F.collect_set("site")).alias("site_count"),
    )
    return lookup(items, groups, ["component"], "left").select(
        "site",
        "title",
        F.col("first.site").alias("group_site"),
        F.col("first.title").alias("group_title"),
        "group_size",
        "site_count",
    )


def group_terms(
    listings: DataFrame,
    threshold: Fraction = TERM_SIMILARITY_THRESHOLD,
    min_shared: int = 3,
) -> DataFrame:
    """Assign each search term to a group, named after the group's term with the most listings."""
    term_products = staged(
        listings.groupBy("term", _hash_texts("site", "title").alias("member")).count()
    )
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "member")) for seed in range(2))
    can_link = F.col("size") >= min_shared
    terms = staged(
        term_products.groupBy("term")
        .agg(
            F.sum("count").alias("listings"),
            F.count("*").alias("size"),
            _hash_texts(*hashes).alias("set_id"),
        )
        .withColumn(
            "node", F.when(can_link, F.col("set_id")).otherwise(_hash_texts("term"))
        )
    )
    representatives = (
        terms.filter(can_link)
        .groupBy("set_id", "size")
        .agg(F.min("term").alias("term"))
    )
    members = staged(
        term_products.join(representatives, "term").select("set_id", "size", "member")
    )

    grouped = _with_component_id(
        terms, SimilarSets.of_members(members, threshold, min_shared).links()
    )
    groups = grouped.groupBy("component").agg(
        F.min(F.struct(-F.col("listings"), "term"))["term"].alias("group_term"),
        F.count("*").alias("group_size"),
    )
    return lookup(grouped, groups, ["component"], "left").select(
        "term", "group_term", "group_size"
    )


def cross_site_matches(
    spark: SparkSession, data_dir: str, threshold: Fraction = PRODUCT_MATCH_THRESHOLD
) -> DataFrame:
    """Match titles from different retailers that appear under the same search term and share most of their words."""
    return match_products(get_listings(read_archive(spark, data_dir)), threshold)


def product_groups(
    spark: SparkSession, data_dir: str, threshold: Fraction = PRODUCT_MATCH_THRESHOLD
) -> DataFrame:
    """Build a cross-retailer catalogue by grouping matched titles into connected components."""
    return group_products(get_listings(read_archive(spark, data_dir)), threshold)


def term_groups(
    spark: SparkSession,
    data_dir: str,
    threshold: Fraction = TERM_SIMILARITY_THRESHOLD,
    min_shared: int = 3,
) -> DataFrame:
    """Group search terms that return mostly the same products, such as local names, plurals and typos."""
    return group_terms(
        get_listings(read_archive(spark, data_dir)), threshold, min_shared
    )


def approx_similar_titles(
    spark: SparkSession,
    data_dir: str,
    threshold: Fraction = NEAR_DUPLICATE_TITLE_THRESHOLD,
) -> DataFrame:
    """Find near-duplicate titles across the whole catalogue, to detect relisted and renamed products.

    Titles are short enough for an exact similarity join to be affordable, so no pair is missed.
    """
    titles = staged(
        get_listings(read_archive(spark, data_dir))
        .select("title")
        .distinct()
        .withColumn("members", product_words(F.col("title")))
        .withColumn("set_id", _hash_texts("members"))
    )
    sets = titles.filter(F.size("members") > 0).select("set_id", "members").distinct()
    pairs = (
        SimilarSets.of_arrays(sets, threshold)
        .pairs()
        .union(sets.select("set_id", "set_id", F.lit(1.0)))
    )
    return _expand_set_pairs(pairs, titles, F.col("title")).toDF(
        "title_a", "title_b", "similarity"
    )
