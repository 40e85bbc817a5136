"""Train commodity and search relevance classifiers for product titles on labelled search results."""

from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.analytics.listings import get_listings, read_archive
from pricecrate.functions.text import (
    PACK_WORDS,
    product_words,
    tokenize_words,
    distinct_words,
)
from pricecrate.operators.joins import lookup
from pricecrate.session import resolve_output_folder, new_scratch_folder, staged
from pricecrate.sources.filesystem import Folder
from pricecrate.sources.inputs import read_table
from pricecrate.sources.table import Table, save

TEST_START_TIME = datetime(2024, 10, 1, tzinfo=UTC)
RELEVANCE_THRESHOLD = 0.5

_NUM_FEATURES = 2**18
_DEFAULT_PHRASE = ""


def split_labels(
    spark: SparkSession, data_dir: str, target_col: str, test_from: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split labels into a training set (before ``test_from``, non-null ``target_col``) and a test set (all later)."""
    labels_df = read_table(spark, data_dir, "title_labels")
    is_train = F.col("labeled_at") < F.lit(test_from)
    return labels_df.filter(is_train & F.col(target_col).isNotNull()), labels_df.filter(
        ~is_train
    )


def _with_relevance_features(df: DataFrame) -> DataFrame:
    """Add a ``clues`` column of feature tokens for each search result.

    The tokens encode how much of the search term the title matches, allowing for typos; the title's other words,
    such as "pickle"; and those words crossed with the term, which lets the model learn local names.
    """
    term_words = F.col("_term_words")
    title_words = F.col("_title_words")

    def has_fuzzy_match(word: Column, candidates: Column) -> Column:
        return F.exists(
            candidates,
            lambda candidate: F.levenshtein(word, candidate, 2).between(
                0, F.length(word) / 3
            ),
        )

    def add_prefix(prefix: Column | str, words: Column) -> Column:
        return F.transform(words, lambda word: F.concat_ws(":", F.lit(prefix), word))

    missing_words = F.filter(
        term_words, lambda word: ~has_fuzzy_match(word, title_words)
    )
    head_noun = F.try_element_at(term_words, F.lit(-1))
    match_type = (
        F.when(F.size(missing_words) == 0, "all")
        .when(has_fuzzy_match(head_noun, title_words), "noun")
        .otherwise("none")
    )
    extra_words = F.filter(title_words, lambda word: ~has_fuzzy_match(word, term_words))
    feature_tokens = F.concat(
        F.array("_match", "site"),
        add_prefix("unnamed", missing_words),
        add_prefix("other", extra_words),
        add_prefix(
            F.when(F.col("_match") == "none", "instead").otherwise("besides"),
            extra_words,
        ),
        add_prefix(F.xxhash64(term_words), extra_words),
    )
    return (
        df.withColumns(
            {
                "_term_words": distinct_words(F.col("search_term")),
                "_title_words": product_words(F.col("title")),
            }
        )
        .withColumn("_match", match_type)
        .select(*df.columns, feature_tokens.alias("clues"))
    )


def train_relevance(
    labels_df: DataFrame, num_features: int = _NUM_FEATURES
) -> PipelineModel:
    """Fit a logistic regression to rows of ``site``, ``search_term``, ``title`` and ``relevant``.

    Every token, however rare, is hashed into one of ``num_features`` buckets. Duplicate labels are merged into one
    example weighted by their count. A dummy example of each class is added so that training works without labels.
    """
    label_counts_df = labels_df.groupBy(
        "site", "search_term", "title", F.col("relevant").cast("double").alias("label")
    ).count()
    dummy_df = labels_df.sparkSession.range(2, numPartitions=1).select(
        F.lit([""]), F.col("id").cast("double"), F.lit(1)
    )
    train_df = staged(
        _with_relevance_features(label_counts_df)
        .select("clues", "label", "count")
        .union(dummy_df)
    )
    reg_param = 1 / train_df.agg(F.sum("count")).first()[0]
    stages = [
        HashingTF(
            inputCol="clues",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        LogisticRegression(
            weightCol="count",
            regParam=reg_param,
            standardization=False,
            maxIter=40,
            tol=1e-3,
        ),
    ]
    # Save and reload: a newly fitted model references its session, which isn't serializable after observing a metric.
    path = new_scratch_folder(labels_df.sparkSession, "model")
    Pipeline(stages=stages).fit(train_df).save(path)
    return PipelineModel.load(path)


def score_relevance(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``score``, the probability that a row's ``title`` is the produce that its ``search_term`` refers to."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(_with_relevance_features(df)).select(
        *df.columns, probability.alias("score")
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model as the next version at ``path``. It becomes visible once its completion marker is written."""
    folder = Folder(spark, path)
    version = max(folder.numbers("versions", r"(\d+)"), default=0) + 1
    model.save(f"{folder.path}/versions/{version}")
    folder.write_text(f"complete/{version}", "")


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest complete model version at ``path``."""
    folder = Folder(spark, path)
    versions = folder.numbers("complete", r"(\d+)")
    if not versions:
        raise FileNotFoundError(f"no model has been saved in {folder.path}")
    return PipelineModel.load(f"{folder.path}/versions/{versions[-1]}")


def relevance_quality(scored_df: DataFrame) -> DataFrame:
    """Compute accuracy and ROC AUC over the labelled rows."""
    labelled_df = scored_df.filter(F.col("relevant").isNotNull()).withColumn(
        "label", F.col("relevant").cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled_df)
    return labelled_df.agg(
        F.count("*").alias("judged"),
        F.avg((F.col("relevant") == F.col("predicted")).cast("int")).alias("accuracy"),
        F.when(F.min("label") < F.max("label"), auc).alias("auc"),
    )


def learn_title_relevance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: datetime = TEST_START_TIME,
) -> DataFrame:
    """Train a classifier to separate relevant produce from pickles, tools and sponsored items, and score the test set.

    Trains on the labels before ``test_from``. Writes ``relevance_model`` and ``relevance_quality``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    train_df, test_df = split_labels(spark, data_dir, "relevant", test_from)
    save_model(spark, train_relevance(train_df), f"{out_dir}/relevance_model")
    model = load_model(spark, f"{out_dir}/relevance_model")
    scored_df = score_relevance(model, test_df).select("label_id", "relevant", "score")
    saved_df = save(
        scored_df.withColumn("predicted", F.col("score") >= RELEVANCE_THRESHOLD),
        f"{out_dir}/relevance_scores",
    )
    save(relevance_quality(saved_df), f"{out_dir}/relevance_quality")
    return saved_df


def _extract_ngrams(title: Column) -> Column:
    """Return a title's unigrams and bigrams, plus the default phrase shared by all titles."""
    unigrams = F.filter(tokenize_words(title), lambda word: ~word.isin(*PACK_WORDS))
    previous_words = F.array_prepend(unigrams, F.lit(None))
    bigrams = F.zip_with(
        previous_words,
        unigrams,
        lambda first, second: F.concat(first, F.lit(" "), second),
    )
    return F.array_union(
        F.array_append(unigrams, _DEFAULT_PHRASE), F.array_compact(bigrams)
    )


def train_commodity_rules(labels_df: DataFrame) -> DataFrame:
    """Train a decision list (Yarowsky, 1994): each ``phrase``'s most frequent commodity and its ``confidence``.

    The model is a table, so there is no limit on the vocabulary size or the number of commodities.
    """
    title_counts_df = labels_df.groupBy(
        F.lower("title").alias("title"), "commodity"
    ).count()
    phrase_groups = title_counts_df.withColumn(
        "phrase", F.explode(_extract_ngrams(F.col("title")))
    ).groupBy("phrase", "commodity")
    count = F.col("count")
    rules_df = (
        phrase_groups.agg(F.sum(count).alias("count"))
        .groupBy("phrase")
        .agg(
            F.min(F.struct(-count, "commodity"))["commodity"].alias("predicted"),
            (F.max(count) / (F.sum(count) + 0.5)).alias("confidence"),
        )
    )
    return rules_df.withColumn(
        "confidence",
        F.when(F.col("phrase") == _DEFAULT_PHRASE, 0.0).otherwise(F.col("confidence")),
    )


def classify_titles(rules_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``predicted``, the commodity of the highest-confidence phrase in a row's ``title``."""
    phrases_df = (
        df.select("title")
        .distinct()
        .withColumn("phrase", F.explode(_extract_ngrams(F.col("title"))))
    )
    top_prediction = F.min(F.struct(-F.col("confidence"), "predicted"))["predicted"]
    predictions_df = (
        lookup(phrases_df, rules_df, ["phrase"])
        .groupBy("title")
        .agg(top_prediction.alias("predicted"))
    )
    return lookup(df, predictions_df, ["title"], "left")


def learn_title_commodity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: datetime = TEST_START_TIME,
) -> DataFrame:
    """Train a classifier that maps titles to market commodities, and classify the test set.

    Trains on the labels before ``test_from``. Writes the model ``commodity_rules`` and ``commodity_quality``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    train_df, test_df = split_labels(spark, data_dir, "commodity", test_from)
    rules_df = save(train_commodity_rules(train_df), f"{out_dir}/commodity_rules")
    saved_df = save(
        classify_titles(rules_df, test_df).select("label_id", "commodity", "predicted"),
        f"{out_dir}/commodities",
    )
    is_correct = (F.col("commodity") == F.col("predicted")).cast("int")
    metrics_df = saved_df.agg(
        F.count("commodity").alias("judged"), F.avg(is_correct).alias("accuracy")
    )
    save(metrics_df, f"{out_dir}/commodity_quality")
    return saved_df


def classify_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Predict the relevance and market commodity of every (site, term, title) in the archive.

    Join ``listing_classes`` to the listings to exclude pickles and tools from price comparisons.
    ``models`` is the output folder of the two training jobs; if omitted, both models are first trained on all labels.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    if models is None:
        labels_df = read_table(spark, data_dir, "title_labels")
        models = out_dir
        save_model(
            spark,
            train_relevance(labels_df.dropna(subset="relevant")),
            f"{models}/relevance_model",
        )
        save(
            train_commodity_rules(labels_df.dropna(subset="commodity")),
            f"{models}/commodity_rules",
        )

    listing_groups = get_listings(read_archive(spark, data_dir)).groupBy(
        "site", F.col("term").alias("search_term"), "title"
    )
    scored_df = staged(
        score_relevance(
            load_model(spark, f"{models}/relevance_model"), listing_groups.count()
        )
    )
    classified_df = classify_titles(
        Table(spark, f"{models}/commodity_rules").read(), scored_df
    )
    output_df = classified_df.toDF(
        "site", "term", "title", "listings", "relevance", "commodity"
    )
    return save(output_df, f"{out_dir}/listing_classes")
