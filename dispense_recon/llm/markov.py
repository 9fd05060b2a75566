"""Binary string classification with character-level language models.

Each class has a variable-order Markov model. A character is predicted from the longest context
that is frequent enough in that class, interpolated with all shorter ones by Witten-Bell smoothing:

    P(c | context) = (count(context, c) + alpha * P(c | shorter context)) / (count(context) + alpha)

where the backoff weight `alpha` is proportional to the number of distinct characters seen after
the context. A string's *score* is its mean log-likelihood ratio per character. Platt scaling on
held-out examples converts the score to a probability.

The n-gram counts grow with the training data, so they stay in a DataFrame and are read via joins.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispense_recon.llm.tasks import settle
from dispense_recon.operators.joins import lookup_join

# Start- and end-of-string markers. The end marker is predicted like any other character.
START, END = "\x02", "\x03"
# The final backoff is a uniform distribution over this many characters.
ALPHABET_SIZE = 256

_CLASSES = ("positive", "negative")
_SCORE_STEPS = 1024
_MAX_NEWTON_ITERATIONS = 100


@dataclass(frozen=True)
class MarkovSettings:
    """Hyperparameters for fitting the Markov models.

    Attributes:
        order: Maximum context length, in characters.
        least_context: Minimum number of times a context must occur in a class to be used for it.
        smoothing: Backoff weight per distinct character after a context. Standard Witten-Bell uses
            1, which lets random patterns in serial numbers outweigh the surrounding words.
        folds: One in this many distinct strings is held out for calibration.
    """

    order: int = 4
    least_context: int = 3
    smoothing: float = 8.0
    folds: int = 5

    def __post_init__(self) -> None:
        if self.order < 0 or self.least_context < 1 or self.folds < 2:
            raise ValueError(
                "order, least_context and folds must be at least 0, 1 and 2"
            )
        if self.smoothing <= 0:
            raise ValueError(
                "without smoothing, an unseen character would be impossible"
            )


@dataclass(frozen=True)
class MarkovModels:
    """Per-class Markov models. `counts` has one row per `gram` (context plus next character)."""

    counts: DataFrame
    settings: MarkovSettings

    def scores(self, strings: DataFrame) -> DataFrame:
        """Return each distinct non-null `string` and its `score`, in nats for the positive class."""
        distinct_strings = strings.select("string").dropna().distinct()
        indexed = settle(
            distinct_strings.withColumn("number", F.monotonically_increasing_id()),
            "strings",
        )
        ngrams = indexed.select("number", _explode_ngrams(self.settings.order))
        log_ratios = settle(
            self._log_ratios(ngrams.select("gram").distinct()), "log-ratios"
        )
        # Decimal addition is order-independent, so scores do not depend on the partitioning.
        mean = F.sum(F.col("log_ratio").cast("decimal(16, 12)")).cast(
            "double"
        ) / F.count("*")
        scores = (
            lookup_join(ngrams, log_ratios, ["gram"])
            .groupBy("number")
            .agg(mean.alias("score"))
        )
        return indexed.join(scores.hint("merge"), "number").drop("number")

    def _log_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Compute the log-likelihood ratio of the last character of each full-length n-gram."""
        context_counts = self.counts.groupBy(
            _ngram_context("gram").alias("context")
        ).agg(
            *(F.sum(name).alias(f"{name}_total") for name in _CLASSES),
            *(F.count_if(F.col(name) > 0).alias(f"{name}_kinds") for name in _CLASSES),
        )
        suffixes = ngrams.selectExpr("gram AS whole").select(
            "whole", _explode_suffixes("whole", self.settings)
        )
        suffixes = suffixes.withColumn("context", _ngram_context("gram"))
        suffix_counts = lookup_join(
            lookup_join(suffixes, context_counts, ["context"], "left"),
            self.counts,
            ["gram"],
            "left",
        )
        count_cols = (
            name + stat for name in _CLASSES for stat in ("", "_total", "_kinds")
        )
        counts_by_length = F.sort_array(
            F.collect_list(F.struct(F.length("gram"), *count_cols))
        )
        positive_prob, negative_prob = map(self._probability, _CLASSES)
        return (
            suffix_counts.groupBy("whole")
            .agg(counts_by_length.alias("tails"))
            .select(
                F.col("whole").alias("gram"),
                F.log(positive_prob / negative_prob).alias("log_ratio"),
            )
        )

    def _probability(self, class_name: str) -> Column:
        def interpolate(backoff_prob: Column, suffix: Column) -> Column:
            total = suffix[f"{class_name}_total"]
            alpha = suffix[f"{class_name}_kinds"] * self.settings.smoothing
            smoothed = (
                F.coalesce(suffix[class_name], F.lit(0)) + alpha * backoff_prob
            ) / (total + alpha)
            return F.when(total >= self.settings.least_context, smoothed).otherwise(
                backoff_prob
            )

        return F.aggregate("tails", F.lit(1 / ALPHABET_SIZE), interpolate)


@dataclass(frozen=True)
class StringClassifier:
    """Markov models with an optional linear calibration from score to log-odds."""

    models: MarkovModels
    slope: float | None = None
    intercept: float | None = None

    def probabilities(self, strings: DataFrame) -> DataFrame:
        """Return `MarkovModels.scores` plus the positive-class `probability` (null if uncalibrated)."""
        log_odds = F.col("score") * F.lit(self.slope) + F.lit(self.intercept)
        return self.models.scores(strings).withColumn(
            "probability", 1 / (1 + F.exp(-log_odds))
        )


def fit_markov_models(
    examples: DataFrame, settings: MarkovSettings = MarkovSettings()
) -> MarkovModels:
    """Count the n-grams of `string` per boolean `label`, skipping rows where either is null."""
    class_sums = [F.sum(name).alias(name) for name in _CLASSES]
    by_string = examples.dropna(subset=["string", "label"]).groupBy("string")
    label_counts = by_string.agg(
        F.count_if("label").alias("positive"),
        F.count_if(~F.col("label")).alias("negative"),
    )
    max_order_counts = (
        label_counts.select(_explode_ngrams(settings.order), *_CLASSES)
        .groupBy("gram")
        .agg(*class_sums)
    )
    counts = (
        max_order_counts.select(_explode_suffixes("gram", settings), *_CLASSES)
        .groupBy("gram")
        .agg(*class_sums)
    )
    return MarkovModels(settle(counts, "gram-counts"), settings)


def fit_string_classifier(
    examples: DataFrame, settings: MarkovSettings = MarkovSettings()
) -> StringClassifier:
    """Fit the models on a training split and calibrate them on the holdout split.

    All rows with the same string go to the same split. Calibration is skipped unless both splits
    contain both classes. Only a histogram of the holdout scores is collected to the driver, and its
    size is bounded by the score range.
    """
    is_holdout = F.pmod(F.xxhash64("string"), F.lit(settings.folds)) == 0
    examples = settle(examples.select("string", "label").dropna(), "examples")
    models = fit_markov_models(examples.where(~is_holdout), settings)
    if examples.select(is_holdout, "label").distinct().count() < 2 * len(_CLASSES):
        return StringClassifier(models)
    holdout_counts = examples.where(is_holdout).groupBy("string", "label").count()
    scored = holdout_counts.join(models.scores(holdout_counts).hint("merge"), "string")
    score_bin = F.round(F.col("score") * _SCORE_STEPS) / _SCORE_STEPS
    histogram = scored.groupBy(score_bin, "label").agg(F.sum("count")).collect()
    return StringClassifier(
        models, *fit_platt_scaling(*np.array(sorted(histogram), float).T)
    )


def fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression weighted by `counts` and return its slope and intercept.

    The 0/1 labels are smoothed by Platt's rule, which keeps the slope finite when the classes are
    perfectly separable. The solver is Newton's method with a step-halving line search.
    """
    n_positive = counts @ labels
    n_negative = counts @ (1 - labels)
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([scores, np.ones_like(scores)])
    weights = counts / counts.sum()

    def loss(coefs: np.ndarray) -> float:
        return weights @ (np.logaddexp(0, design @ coefs) - targets * (design @ coefs))

    coefs = np.zeros(2)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = design.T * (weights * probs * (1 - probs)) @ design
        step = np.linalg.pinv(hessian) @ design.T @ (weights * (probs - targets))
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-9:
            break
    return float(coefs[0]), float(coefs[1])


def _explode_ngrams(order: int) -> Column:
    """Explode `string` into an n-gram of length `order + 1` for each character and the end marker."""
    padded = F.concat(F.lit(START * order), "string", F.lit(END))
    overlapping_pattern = F.lit(f"(?s)(?=(.{{{order + 1}}})).")
    return F.explode(F.regexp_extract_all(padded, overlapping_pattern, 1)).alias("gram")


def _explode_suffixes(ngram_col: str, settings: MarkovSettings) -> Column:
    """Explode an n-gram into its suffixes, one for each context length."""
    lengths = range(1, settings.order + 2)
    return F.explode(
        F.array(*(F.right(ngram_col, F.lit(length)) for length in lengths))
    ).alias("gram")


def _ngram_context(ngram_col: str) -> Column:
    return F.left(ngram_col, F.length(ngram_col) - 1)
