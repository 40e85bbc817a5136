"""Score toxicity by compression distance.

One zstandard dictionary is trained on toxic texts and one on non-toxic texts. Every window of a text is
compressed with both; its gain is the number of bytes that the toxic dictionary saves. Held-out examples
calibrate the gain threshold for flagging a window, and the mapping from flagged windows to a probability.

Most of a toxic text is non-toxic, so dictionaries optimised for compression differ mainly by noise, which masks the
few informative words. The dictionaries are therefore trained discriminatively: each contains only the excerpts of its
class in which every byte n-gram (possible match) is much more frequent than in the other class.
"""

import re
from dataclasses import dataclass, replace
from math import log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecrate.llm.columns import ascii_lower
from pricecrate.llm.shards import with_shard_results
from pricecrate.llm.words import ASCII_NON_ALPHANUMERIC, counts_to_offsets
from pricecrate.session import run_in_parallel, staged

MATCH_BYTES = 6
# At 64 bytes or more, zstandard also entropy-codes literals, which adds noise to the gains.
WINDOW_BYTES = 62

_PUNCTUATION_TO_SPACES = bytes.maketrans(
    ASCII_NON_ALPHANUMERIC, b" " * len(ASCII_NON_ALPHANUMERIC)
)
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# This byte never occurs in UTF-8, so no match can span it.
_SEPARATOR = b"\xff"
# zstandard stores a window uncompressed unless it saves enough bytes. Trailing zeros guarantee that it does.
_COMPRESSIBLE_PADDING = bytes(40)

# Minimum frequency ratio between classes, and minimum log-likelihood ratio, for an n-gram to be discriminative.
_MIN_FREQUENCY_RATIO, _MIN_EVIDENCE = 10, 8

_CALIBRATION_FOLDS = 3
_NON_TOXIC_THRESHOLD_QUANTILE = 0.98
# Log-likelihood ratios beyond roughly this magnitude are damped, because the windows of a text aren't independent.
_EVIDENCE_DAMPING_SCALE = 4
_RIDGE_PENALTY = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Two raw zstandard dictionaries and their calibration parameters.

    Attributes:
        window_threshold: A window is flagged if its gain exceeds this value.
        flag_rates: The fraction of flagged windows in non-toxic and in toxic texts.
        weights: The intercept and slope that map a text's damped log-likelihood ratio to log-odds.
    """

    toxic: bytes
    ordinary: bytes
    window_threshold: int = 0
    flag_rates: tuple[float, float] = (0.5, 0.5)
    weights: tuple[float, float] = (0.0, 0.0)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train on the full texts of at most ``max_examples`` labelled ids per class, sampled by hash.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are dropped, and an id
    with conflicting labels is toxic. A third of the examples is held out to calibrate dictionaries built from the
    rest. The final dictionaries use all examples and have no other size limit. The class prior is the fraction of
    toxic ids among all labels; with no labels, every score is 0.5.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    class_counts = {False: 0, True: 0} | dict(
        doc_labels.groupBy("toxic").count().collect()
    )
    non_toxic_sample, toxic_sample = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        for label in (False, True)
    )
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sampled_texts = texts.join(
        F.broadcast(non_toxic_sample.union(toxic_sample)), "doc_id"
    )
    examples = staged(
        sampled_texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )

    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    spark = documents.sparkSession
    word_counts = staged(_count_word_usage(examples, is_holdout))
    calibrated_model, final_model = run_in_parallel(
        spark,
        lambda: _calibrate_model(
            _build_dictionaries(word_counts, "training_uses"),
            examples.filter(is_holdout),
            class_counts,
        ),
        lambda: _build_dictionaries(word_counts, "uses"),
    )
    return replace(
        calibrated_model, toxic=final_model.toxic, ordinary=final_model.ordinary
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``window_gains``, the flagged window count ``n_flagged``, and the probability ``score`` for each full text.

    The score compares the flagged window count with the count expected for each class at that text length. Length
    alone therefore doesn't make a text toxic, and one toxic line in a book shows in the gains but not in the score.
    A task needs memory of a few times the size of its longest text.

    A null or empty text has no windows and gets the baseline (zero evidence) score. Rows are scored independently,
    without a shuffle, so duplicate rows get the same result and empty input gives empty output.
    """
    flagged_df = _with_flagged_count(_with_window_gains(documents, model, text), model)
    intercept, slope = model.weights
    return flagged_df.withColumn(
        "score",
        1 / (1 + F.exp(-intercept - slope * _damped_log_likelihood_ratio(model))),
    )


def build_compressors(
    model: ToxicityModel,
) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
    """Return the non-toxic and toxic compressors.

    zstandard adapts its parameters to the dictionary size, so both dictionaries are padded to the same size.
    """
    size_bits = max(len(model.ordinary), len(model.toxic), 2**14).bit_length()
    table_bits = dict.fromkeys(("window_log", "hash_log", "chain_log"), size_bits + 2)
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        min_match=MATCH_BYTES,
        search_log=1,
        **table_bits
    )

    def build_compressor(content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(
            content.center(2**size_bits, _SEPARATOR), zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)

    return build_compressor(model.ordinary), build_compressor(model.toxic)


def _count_word_usage(examples: DataFrame, is_holdout: Column) -> DataFrame:
    """Count each ``word`` per class, once per distinct preceding word, so duplicate texts barely affect the counts."""
    tokenised = examples.select(
        "toxic",
        ~is_holdout,
        F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(_WORD_PATTERN), 0),
    )
    bigrams = tokenised.toDF("toxic", "trains", "word").withColumn(
        "before", F.array_prepend("word", "")
    )
    return (
        bigrams.select(
            "toxic", "trains", F.inline_outer(F.arrays_zip("word", "before"))
        )
        .dropna()
        .groupBy("toxic", "word", F.hash("before"))
        .agg(F.bool_or("trains").alias("trains"))
        .groupBy("toxic", F.format_string(" %s ", "word").cast("binary").alias("word"))
        .agg(F.count("*").alias("uses"), F.count_if("trains").alias("training_uses"))
    )


def _build_dictionaries(word_counts: DataFrame, count_col: str) -> ToxicityModel:
    """Build each class's dictionary from the maximal excerpts of its words in which every n-gram is discriminative."""
    words = word_counts.filter(F.col(count_col) > 0)
    is_toxic = F.col("toxic")
    aggs = F.zeroifnull(F.sum(F.when(is_toxic, F.col(count_col)))).alias(
        "rude"
    ), F.zeroifnull(F.sum(count_col)).alias("both")
    toxic_total, overall_total = words.agg(*aggs).first()
    placeholders = F.array_repeat(F.lit(0), F.length("word") - MATCH_BYTES + 1)
    ngrams = F.array_distinct(
        F.transform(placeholders, lambda _, i: F.substring("word", i + 1, MATCH_BYTES))
    )
    ngram_counts = (
        words.select("toxic", count_col, F.explode(ngrams).alias("match"))
        .groupBy("match")
        .agg(*aggs)
    )

    def is_discriminative(count: Column, prior: float) -> Column:
        total = F.col("both")
        other = F.col("both") - count
        llr = count * F.log(count / (total * prior)) + F.zeroifnull(
            other * F.log(other / (total * (1 - prior)))
        )
        return (count / prior >= _MIN_FREQUENCY_RATIO * other / (1 - prior)) & (
            llr >= _MIN_EVIDENCE
        )

    toxic_prior = (toxic_total + 1) / (overall_total + 2)
    toxic_count = F.col("rude")
    label_expr = F.when(is_discriminative(toxic_count, toxic_prior), True).when(
        is_discriminative(F.col("both") - toxic_count, 1 - toxic_prior), False
    )
    ngram_labels = {
        bytes(ngram): label
        for ngram, label in ngram_counts.select("match", label_expr.alias("label"))
        .dropna()
        .collect()
    }

    def extract_excerpts(word: bytes, label: bool) -> list[bytes]:
        mask = bytes(
            ngram_labels.get(word[i : i + MATCH_BYTES]) == label
            for i in range(len(word) - MATCH_BYTES + 1)
        )
        return [
            word[run.start() : run.end() + MATCH_BYTES - 1]
            for run in re.finditer(b"\x01+", mask)
        ]

    def extract_shard_excerpts(*columns: pa.Array) -> list:
        return [
            list(map(extract_excerpts, *(column.to_pylist() for column in columns)))
        ]

    excerpts_df = with_shard_results(
        words, ["word", "toxic"], "excerpts array<binary>", extract_shard_excerpts
    )
    excerpts = sorted(
        excerpts_df.select("toxic", F.explode("excerpts")).distinct().collect()
    )
    return ToxicityModel(
        *(
            _SEPARATOR.join(text for label, text in excerpts if label == target)
            for target in (True, False)
        )
    )


def _with_window_gains(
    documents: DataFrame, model: ToxicityModel, text: str
) -> DataFrame:
    """Add ``window_gains``, computed after ASCII lowercasing and replacing punctuation with spaces.

    Windows overlap so that no match is lost at a window boundary.
    """

    def compute_gains(texts: pa.Array) -> list:
        windows, window_counts = [], []
        for content in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
            normalised = b" %s " % content.lower().translate(_PUNCTUATION_TO_SPACES)
            starts = range(
                0, len(normalised) - MATCH_BYTES + 1, WINDOW_BYTES - MATCH_BYTES + 1
            )
            windows += [
                normalised[start : start + WINDOW_BYTES] + _COMPRESSIBLE_PADDING
                for start in starts
            ]
            window_counts.append(len(starts))
        non_toxic_sizes, toxic_sizes = (
            np.fromiter(map(len, map(c.compress, windows)), np.int32)
            for c in build_compressors(model)
        )
        return [
            pa.ListArray.from_arrays(
                counts_to_offsets(window_counts).astype(np.int32),
                non_toxic_sizes - toxic_sizes,
            )
        ]

    return with_shard_results(
        documents, [text], "window_gains array<int>", compute_gains
    )


def _with_flagged_count(gains_df: DataFrame, model: ToxicityModel) -> DataFrame:
    flagged_gains = F.filter("window_gains", lambda gain: gain > model.window_threshold)
    return gains_df.withColumn("n_flagged", F.size(flagged_gains))


def _damped_log_likelihood_ratio(model: ToxicityModel) -> Column:
    """Return the damped log-likelihood ratio of a text's flagged and unflagged windows."""
    (base_rate, toxic_rate), n_flagged = model.flag_rates, F.col("n_flagged")
    llr = n_flagged * log(toxic_rate / base_rate) + (
        F.size("window_gains") - n_flagged
    ) * log((1 - toxic_rate) / (1 - base_rate))
    return F.asinh(llr / _EVIDENCE_DAMPING_SCALE)


def _calibrate_model(
    model: ToxicityModel, examples: DataFrame, class_counts: dict[bool, int]
) -> ToxicityModel:
    gains_df = staged(
        _with_window_gains(examples, model, "text").select("toxic", "window_gains")
    )
    non_toxic_gains = gains_df.filter(~F.col("toxic")).select(
        F.explode("window_gains").alias("gain")
    )
    threshold = non_toxic_gains.agg(
        F.percentile("gain", _NON_TOXIC_THRESHOLD_QUANTILE)
    ).first()[0]
    model = replace(model, window_threshold=max(int(threshold or 0), 0))

    flagged_df = _with_flagged_count(gains_df, model)
    flag_rate = (F.sum("n_flagged") + 0.5) / (F.sum(F.size("window_gains")) + 1)
    rates = dict(flagged_df.groupBy("toxic").agg(flag_rate).collect())
    if len(rates) == 2 and rates[False] < rates[True]:
        model = replace(model, flag_rates=(rates[False], rates[True]))

    # Add a zero-evidence pseudo-example for each missing class to keep the fit well defined.
    pseudo_rows = [(label, 0.0) for label in (False, True) if label not in rates]
    labels, llrs = np.array(
        [
            *sorted(
                flagged_df.select(
                    "toxic", _damped_log_likelihood_ratio(model)
                ).collect()
            ),
            *pseudo_rows,
        ]
    ).T
    is_toxic = labels == 1
    prior = (class_counts[True] + 0.5) / (sum(class_counts.values()) + 1)
    weights = len(labels) * np.where(
        is_toxic, prior / is_toxic.sum(), (1 - prior) / (~is_toxic).sum()
    )
    intercept, slope = _fit_logistic_regression(
        np.column_stack([np.ones(len(labels)), llrs]), is_toxic, weights
    ).tolist()
    return replace(model, weights=(intercept, max(slope, 0.0)))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted ridge logistic regression using Newton's method."""
    coefs = np.zeros(features.shape[1])
    for _ in range(50):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (weights * (probs - labels)) + _RIDGE_PENALTY * coefs
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + _RIDGE_PENALTY * np.eye(len(coefs))
        coefs -= np.linalg.solve(hessian, gradient)
    return coefs
