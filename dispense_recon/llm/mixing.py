"""Resample a corpus to target domain weights using soft domain assignments.

A classifier trained on a labelled table gives each document a posterior over the domains, and the
document's tokens are attributed to the domains in those proportions. Projected gradient descent
then fits a per-document sampling rate so that the expected tokens per domain match the targets.
Only built-in Spark functions are used, and the driver collects just a few aggregates per domain.
"""

import logging
import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispense_recon.llm.documents import KEY, key_columns, join_annotations
from dispense_recon.llm.sampling import sample_per_class
from dispense_recon.llm.words import extract_words
from dispense_recon.sources.workspace import materialize

log = logging.getLogger(__name__)

# The classifier is broadcast; these limits cap its size at 34 MB.
NUM_FEATURES = 1 << 16
MAX_DOMAINS = 64

_SMOOTHING = 0.5
_CHECKPOINT_INTERVAL = 10
_MIXTURE_TOLERANCE = 0.005


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    # One row per observed `feature`, with its log-likelihood for the nth domain in `weight_<n>`.
    weights: DataFrame


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture and sampling settings. Tokens are counted as words."""

    # Relative share of sampled tokens per domain. Unlisted domains get weight 0.
    weights: Mapping[str, float]
    # Number of tokens to sample, as a multiple of the corpus token count.
    budget: float = 1.0
    # Maximum sampling rate for a single document.
    max_rate: float = 4.0
    # Stop when no domain's expected tokens change by more than this fraction of the budget.
    tolerance: float = 1e-4
    max_steps: int = 200
    seed: int = 0

    def __post_init__(self) -> None:
        if min([*self.weights.values(), self.budget, self.max_rate]) < 0:
            raise ValueError("weights, budget and rates cannot be negative")


def fit_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 1000
) -> DomainClassifier:
    """Train a domain classifier on the documents listed in `labels` (`doc_id`, `domain`).

    Word counts use at most `max_examples` ids per domain, sampled by hash, while priors use all
    labels. Labels containing nulls are dropped and the rest are deduplicated. A document with
    several labels is an example for each. With no labels, the classifier has no domains.
    """
    labels = labels.select("doc_id", F.col("domain").cast("string")).dropna().distinct()
    domain_sizes = dict(
        labels.groupBy("domain").count().orderBy("domain").take(MAX_DOMAINS + 1)
    )
    if len(domain_sizes) > MAX_DOMAINS:
        raise ValueError(f"the labels name more than {MAX_DOMAINS} domains")
    examples = sample_per_class(
        labels, "domain", F.xxhash64("doc_id"), domain_sizes, max_examples
    )
    words = docs.select("doc_id", "text").join(F.broadcast(examples), "doc_id")
    words = words.select("domain", F.explode(extract_words("text")).alias("word"))
    counts = words.groupBy(_hash_feature("word")).agg(
        F.count("*").alias("words"),
        *(
            F.count_if(F.col("domain") == name).alias(f"in_{n}")
            for n, name in enumerate(domain_sizes)
        ),
    )
    counts = materialize(counts, "domain-words")
    smoothed_counts = [F.col(f"in_{n}") + _SMOOTHING for n in range(len(domain_sizes))]
    totals = _sum_columns(counts, smoothed_counts)
    weights = (
        F.log(count / totals[n]).alias(f"weight_{n}")
        for n, count in enumerate(smoothed_counts)
    )
    log_priors = tuple(
        math.log(size / sum(domain_sizes.values())) for size in domain_sizes.values()
    )
    return DomainClassifier(
        tuple(domain_sizes), log_priors, counts.select("feature", *weights)
    )


def compute_mixing_rates(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, per-domain `posteriors`, `rate` and `copies` for each row.

    Rates are bounded by 0 and `max_rate`. They minimize the squared error between each domain's
    expected and target token counts, divided by that domain's token count in the corpus, so
    infeasible targets are approximated as closely as possible. Weights are normalized over the
    classifier's domains; if all of those have zero weight, the mixture is unchanged. `copies` is
    the rate stochastically rounded using a row hash, making it unbiased and deterministic. A
    warning is logged if the fit does not converge or misses a target.

    Texts that are null or contain no words get the prior as their posterior and a rate of 0.
    Duplicate rows are all counted and get the same result. Null and duplicate ids receive no
    special handling. Other columns are ignored, and texts are not truncated.
    """
    rates = _compute_sampling_rates(docs, classifier, config)
    pairs = (
        (F.lit(name), F.col(f"share_{n}")) for n, name in enumerate(classifier.domains)
    )
    posteriors = F.create_map(*(col for pair in pairs for col in pair))
    return rates.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "doc_id",
        "n_tokens",
        posteriors.cast("map<string, double>").alias("posteriors"),
        "rate",
        "copies",
    )


def mix_documents(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Repeat each row, with all its columns, by its `copies` from `compute_mixing_rates`."""
    sampled = (
        _compute_sampling_rates(docs, classifier, config)
        .where("copies > 0")
        .select(*KEY, "copies")
    )
    return join_annotations(docs, sampled, "inner").select(
        F.inline(F.array_repeat("doc", "copies"))
    )


def _compute_sampling_rates(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    posteriors = materialize(_compute_posteriors(docs, classifier), "memberships")
    rates = _fit_rates(posteriors, classifier.domains, config)
    uniform_draw = F.shiftrightunsigned(
        F.xxhash64(*KEY, F.lit(config.seed)), 24
    ) / float(1 << 40)
    return rates.withColumn("copies", F.floor(F.col("rate") + uniform_draw).cast("int"))


def _hash_feature(word_col: str) -> Column:
    return F.when(
        F.isnotnull(word_col), F.pmod(F.hash(word_col), F.lit(NUM_FEATURES))
    ).alias("feature")


def _compute_posteriors(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Return the row count (`rows`), `n_tokens` and posteriors (`share_<n>`) per distinct document.

    Naive Bayes assumes independent words, so it is overconfident on long texts. Dividing the
    log-likelihood by the square root of the length keeps posteriors soft for mixed-domain texts.
    """
    domain_indices = range(len(classifier.domains))
    keyed = docs.select("doc_id", *key_columns(), "text")
    words = keyed.select(
        "doc_id", *KEY, F.posexplode_outer(extract_words("text")).alias("at", "word")
    )
    features = words.select("*", _hash_feature("word"))
    features = features.join(F.broadcast(classifier.weights), "feature", "left")
    log_likelihoods = features.groupBy("doc_id", *KEY).agg(
        F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("rows"),
        F.count("at").alias("words"),
        *(
            F.sum(F.coalesce(f"weight_{n}", F.lit(0.0))).alias(f"sum_{n}")
            for n in domain_indices
        ),
    )
    damping = F.expr("rows * sqrt(greatest(words / rows, 1))")
    logits = [
        F.col(f"sum_{n}") / damping + classifier.log_priors[n] for n in domain_indices
    ]
    scored = log_likelihoods.withColumn(
        "logits", F.array(*logits).cast("array<double>")
    )
    scored = scored.withColumn(
        "odds", F.expr("transform(logits, x -> exp(x - array_max(logits)))")
    )
    scored = scored.withColumn(
        "all_odds", _total(F.col("odds")[n] for n in domain_indices)
    )
    shares = (
        (F.col("odds")[n] / F.col("all_odds")).alias(f"share_{n}")
        for n in domain_indices
    )
    return scored.select(
        "doc_id", *KEY, "rows", F.expr("words div rows AS n_tokens"), *shares
    )


def _fit_rates(
    posteriors: DataFrame, domains: Sequence[str], config: MixtureConfig
) -> DataFrame:
    """Add a `rate` column fitted by projected gradient descent, using one aggregation per step.

    Each document's gradient is divided by its token count, which bounds the curvature by 1 and
    makes a unit step size safe. A step subtracts each domain's relative excess from the rate,
    weighted by the document's posterior for that domain. The rate expression grows with every
    step, so it is materialized periodically to keep the query plan small.
    """
    tokens = (F.col("rows") * F.col("n_tokens")).cast("double")
    shares = [F.col(f"share_{n}") for n in range(len(domains))]
    upper_bound = F.when(tokens > 0, float(config.max_rate)).otherwise(0.0)
    rate = F.least(F.lit(float(config.budget)), upper_bound)

    total_tokens, *domain_tokens = _sum_columns(
        posteriors, [tokens, *(tokens * share for share in shares)]
    )
    weights = [config.weights.get(name, 0.0) for name in domains]
    if not total_tokens or not sum(weights):
        return posteriors.withColumn("rate", rate)
    token_budget = config.budget * total_tokens
    targets = [token_budget * weight / sum(weights) for weight in weights]

    expected = [
        min(config.budget, config.max_rate) * available for available in domain_tokens
    ]
    for step in range(1, config.max_steps + 1):
        relative_excess = [
            round((current - target) / max(available, 1.0), 9)
            for current, target, available in zip(
                expected, targets, domain_tokens, strict=True
            )
        ]
        unclipped_rate = rate - _total(map(operator.mul, shares, relative_excess))
        rate = F.greatest(F.least(unclipped_rate, upper_bound), F.lit(0.0))
        if step % _CHECKPOINT_INTERVAL == 0:
            posteriors = materialize(posteriors.withColumn("rate", rate), "rates")
            rate = F.col("rate")
        sampled_tokens = posteriors.withColumn("drawn", rate * tokens)
        previous, expected = expected, _sum_columns(
            sampled_tokens, [F.col("drawn") * share for share in shares]
        )
        if (
            max(map(abs, map(operator.sub, expected, previous)))
            <= config.tolerance * token_budget
        ):
            break
    else:
        log.warning("the mixing rates had not settled after %d steps", config.max_steps)
    max_error, domain = max(
        zip(map(abs, map(operator.sub, expected, targets)), domains, strict=True)
    )
    if max_error > _MIXTURE_TOLERANCE * token_budget:
        log.warning(
            "%s misses its target by %.1f%% of the budget",
            domain,
            100 * max_error / token_budget,
        )
    return posteriors.withColumn("rate", rate)


def _sum_columns(df: DataFrame, columns: Sequence[Column]) -> list[float]:
    totals = df.agg(F.count("*"), *map(F.sum, columns)).first()
    return [total or 0.0 for total in totals[1:]]


def _total(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns, F.lit(0.0))
