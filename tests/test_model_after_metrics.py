"""Jobs that share a SparkSession do not interfere with each other."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from pricecrate.learning.titles import score_relevance, train_relevance
from tests.support.compare import assert_rows_equal


def test_new_model_scores_after_session_observes_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    labeled_rows = [
        ("DMart", "Onion", "Red Onion", True),
        ("DMart", "Onion", "Steel Chopper", False),
    ]
    labels_df = spark.createDataFrame(
        labeled_rows * 5,
        "site string, search_term string, title string, relevant boolean",
    )
    scored_df = score_relevance(train_relevance(labels_df), labels_df.distinct())
    assert_rows_equal(
        scored_df.select("title", F.col("score") > 0.5),
        [("Red Onion", True), ("Steel Chopper", False)],
    )
