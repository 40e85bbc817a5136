"""Filter URLs by rules, falling back to character-level language models. Uses only DataFrame operations.

One variable-order Markov model is trained on allowed URLs and one on blocked URLs, both with
Witten-Bell smoothing. Their mean per-character log-likelihood ratio is converted to a probability
by calibrating on held-out URLs.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecrate.llm.columns import (
    ascii_lower,
    null_to_empty,
    flatten_struct,
    unused_name,
)
from pricecrate.operators.joins import lookup
from pricecrate.session import staged

ALLOW, BLOCK = "allow", "block"

# Scores for 500,000 n-grams make a broadcast table of about 30 MB.
MAX_BROADCAST_NGRAMS = 500_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_BEGIN, _END = "\x02", "\x03"
_ALPHABET_SIZE = 96
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-4


class UrlRule(NamedTuple):
    """Assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Both Markov models in one table with a row per context, plus the linear calibration to log-odds."""

    contexts: DataFrame
    order: int
    slope: float = 0.0
    midpoint: float = 0.0


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    max_block_probability: float = 0.5,
    order: int = 4,
    url_col: str = "url",
) -> DataFrame:
    """Add the columns from ``apply_rules`` and ``score_urls``, with a ``verdict`` for every row.

    The models are trained on all URLs that match a rule. Any other URL is blocked if its probability exceeds
    ``max_block_probability``. Null and malformed URLs are scored like any other. Without examples of both
    verdicts, every probability is 0.5. Duplicate rows get identical results, and empty input gives empty output.
    """
    labeled_df = apply_rules(pages, rules, url_col)
    model = train_url_model(
        labeled_df.select(F.col(url_col).alias("url"), "verdict"), order
    )
    predicted_verdict = F.when(
        F.col("block_probability") > max_block_probability, BLOCK
    ).otherwise(ALLOW)
    return score_urls(labeled_df, model, url_col).withColumn(
        "verdict", F.coalesce("verdict", predicted_verdict)
    )


def apply_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` with its ``verdict`` (null if no rule matches).

    The host follows the first ``://`` and is ASCII-lowercased. Host and path are empty if the URL is null
    or has no ``://``. Blocking rules win ties between rules of equal length.
    """
    host, path = F.col("host"), F.col("path")
    url_parts = [
        F.regexp_extract(null_to_empty(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    ]
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    rule_col = unused_name(pages, "_rule")
    parsed_df = pages.withColumns(
        {"host": ascii_lower(url_parts[0]), "path": url_parts[1]}
    )
    return flatten_struct(
        parsed_df.withColumn(rule_col, F.coalesce(*rule_matches, no_match)), rule_col
    )


def train_url_model(examples: DataFrame, order: int = 4) -> UrlModel:
    """Train on ``url`` and ``verdict`` with contexts of up to ``order`` characters, ignoring null verdicts.

    URLs that differ only in scheme, case or digits are deduplicated so that no single URL can dominate.
    About a fifth of each class, and at least one URL, is held out for calibration. If a class has only one URL,
    it is used for both training and calibration. Class priors are assumed to be equal.
    """
    urls_df = staged(
        examples.dropna(subset="verdict")
        .select(_normalize_url("url").alias("shape"), "verdict")
        .distinct()
    )
    is_held_out, is_calibration = _calibration_split(urls_df)
    ngrams_df = urls_df.filter(~is_held_out).select(
        "verdict", F.explode(_char_ngrams(order)).alias("gram")
    )
    transition_counts_df = (
        ngrams_df.groupBy("gram")
        .agg(
            *(
                F.count_if(F.col("verdict") == verdict).alias(verdict)
                for verdict in (ALLOW, BLOCK)
            )
        )
        .select(
            F.explode(_ngram_contexts(order)).alias("context"),
            F.right("gram", F.lit(1)).alias("next"),
            ALLOW,
            BLOCK,
        )
        .groupBy("context", "next")
        .agg(*(F.sum(verdict).alias(verdict) for verdict in (ALLOW, BLOCK)))
    )

    def aggregate_counts(verdict: str) -> Column:
        entries = F.collect_list(F.when(F.col(verdict) > 0, F.struct("next", verdict)))
        return F.struct(
            F.sum(verdict).alias("total"), F.map_from_entries(entries).alias("counts")
        ).alias(verdict)

    model = UrlModel(
        staged(
            transition_counts_df.groupBy("context").agg(
                aggregate_counts(ALLOW), aggregate_counts(BLOCK)
            )
        ),
        order,
    )
    return _calibrate_model(
        model, _compute_log_ratios(urls_df.filter(is_calibration), model)
    )


def score_urls(pages: DataFrame, model: UrlModel, url_col: str = "url") -> DataFrame:
    """Add the per-character ``log_ratio`` (positive if blocking is more likely) and ``block_probability``."""
    key_col = unused_name(pages, "_shape")
    scores_col = unused_name(pages, "_scores")
    probability = 1 / (1 + F.exp(model.slope * (model.midpoint - F.col("log_ratio"))))
    scores_df = _compute_log_ratios(
        pages.select(_normalize_url(url_col).alias("shape")).distinct(), model
    ).select(
        F.col("key").alias(key_col),
        F.struct("log_ratio", probability.alias("block_probability")).alias(scores_col),
    )
    return flatten_struct(
        lookup(
            pages.withColumn(key_col, _key(_normalize_url(url_col))),
            scores_df,
            [key_col],
            "left",
        ).drop(key_col),
        scores_col,
    )


def _normalize_url(url_col: str) -> Column:
    """Strip the scheme, lowercase, and replace digits with 0 and anything but printable ASCII with a space."""
    printable = F.lower(F.regexp_replace(null_to_empty(url_col), "[^!-~]", " "))
    return F.translate(
        F.regexp_replace(printable, "^[a-z]+://", ""), "123456789", "0" * 9
    )


def _calibration_split(urls_df: DataFrame) -> tuple[Column, Column]:
    """Return the holdout and calibration predicates, which select the low end of each class's hash range."""
    url_hash = F.pmod(F.xxhash64("shape"), F.lit(2**30))
    is_held_out = F.lit(False)
    is_calibration = F.lit(False)
    hash_ranges_df = (
        urls_df.filter(F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy("verdict")
        .agg(F.min(url_hash), F.max(url_hash))
    )
    for verdict, min_hash, max_hash in hash_ranges_df.collect():
        has_verdict = F.col("verdict") == verdict
        cutoff = min_hash + (max_hash - min_hash) // _CALIBRATION_FOLDS
        is_held_out |= has_verdict & (url_hash < cutoff)
        is_calibration |= has_verdict & (url_hash <= cutoff)
    return is_held_out, is_calibration


def _key(normalized_url: Column) -> Column:
    return F.unhex(F.md5(normalized_url))


def _char_ngrams(order: int) -> Column:
    """Return the character n-grams of length ``order + 1`` in ``shape``, padded with start and end markers."""
    padded = F.concat(F.lit(_BEGIN * order), "shape", F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?=(.{{{order + 1}}}))"))


def _ngram_contexts(order: int) -> Column:
    """Return the contexts of an n-gram's last character, shortest first."""
    return F.array(
        *(
            F.substring("gram", order + 1 - length, length)
            for length in range(order + 1)
        )
    )


def _compute_log_ratios(urls_df: DataFrame, model: UrlModel) -> DataFrame:
    """Replace each normalized URL (``shape``) with its ``key`` and ``log_ratio``, scoring each distinct n-gram once."""
    keyed_df = urls_df.withColumn("key", _key(F.col("shape")))
    group_cols = [name for name in keyed_df.columns if name != "shape"]
    ngrams_df = keyed_df.select(
        *group_cols, F.explode(_char_ngrams(model.order)).alias("gram")
    )

    def log_probability(verdict: str) -> Column:
        def interpolate(lower_order_prob: Column, context: Column) -> Column:
            num_successors = F.size(context.counts)
            count = F.try_element_at(context.counts, F.right("gram", F.lit(1)))
            return F.coalesce(
                F.try_divide(
                    F.zeroifnull(count) + num_successors * lower_order_prob,
                    context.total + num_successors,
                ),
                lower_order_prob,
            )

        return F.log(
            F.aggregate(
                F.col("contexts")[verdict], F.lit(1 / _ALPHABET_SIZE), interpolate
            )
        )

    distinct_ngrams_df = ngrams_df.select("gram").distinct()
    contexts_df = distinct_ngrams_df.select(
        "gram", F.posexplode(_ngram_contexts(model.order)).alias("size", "context")
    )
    sorted_contexts = F.array_sort(
        F.collect_list(F.struct("size", ALLOW, BLOCK)),
        lambda a, b: a["size"] - b["size"],
    )
    scores_df = staged(
        contexts_df.join(model.contexts, "context", "left")
        .groupBy("gram")
        .agg(sorted_contexts.alias("contexts"))
        .select(
            "gram",
            (log_probability(BLOCK) - log_probability(ALLOW))
            .cast("decimal(18, 9)")
            .alias("score"),
        )
    )
    scored_df = ngrams_df.join(
        (
            F.broadcast(scores_df)
            if scores_df.count() <= MAX_BROADCAST_NGRAMS
            else scores_df
        ),
        "gram",
    )
    # Decimal sums are independent of row order, which keeps the average deterministic.
    return scored_df.groupBy(*group_cols).agg(
        F.avg("score").cast("double").alias("log_ratio")
    )


def _calibrate_model(model: UrlModel, calibration_df: DataFrame) -> UrlModel:
    """Fit linear log-odds, assuming each class's log ratios are normally distributed with a shared variance."""
    log_ratio = F.col("log_ratio")
    moments_df = calibration_df.groupBy("verdict").agg(
        F.avg(log_ratio).alias("mean"), F.var_pop(log_ratio).alias("variance")
    )
    stats_by_verdict = {
        row.verdict: row
        for row in moments_df.filter(F.col("verdict").isin(ALLOW, BLOCK)).collect()
    }
    if len(stats_by_verdict) < 2:
        return model
    allow_stats = stats_by_verdict[ALLOW]
    block_stats = stats_by_verdict[BLOCK]
    variance = max((allow_stats.variance + block_stats.variance) / 2, _MIN_VARIANCE)
    slope = max(block_stats.mean - allow_stats.mean, 0.0) / variance
    return replace(
        model,
        slope=round(slope, 9),
        midpoint=round((allow_stats.mean + block_stats.mean) / 2, 9),
    )
