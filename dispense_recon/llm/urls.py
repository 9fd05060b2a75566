"""Rule-based URL filtering, with a language-model likelihood ratio as the fallback."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.llm.markov import (
    MarkovSettings,
    StringClassifier,
    fit_string_classifier,
)
from dispense_recon.llm.tasks import settle
from dispense_recon.llm.words import ascii_lower
from dispense_recon.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = ""


# A short list of rules, or a DataFrame of any size with the `UrlRule` columns (e.g. a blocklist).
UrlRules = Sequence[UrlRule] | DataFrame


def fit_url_model(
    labeled_urls: DataFrame, settings: MarkovSettings = MarkovSettings()
) -> StringClassifier:
    """Train a classifier of blocked versus allowed URLs on all rows of `url` and `verdict`.

    Rows with a null URL or any other verdict are ignored.
    """
    label = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict") == BLOCK)
    return fit_string_classifier(
        labeled_urls.select(_normalize_url_for_model(), label.alias("label")), settings
    )


def classify_urls(
    pages: DataFrame,
    rules: UrlRules = (),
    model: StringClassifier | None = None,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify each row of `page_id` and `url` as `allow` or `block`.

    Returns `page_id`, `host`, `path`, the matching `rule`, `verdict`, and the model's `score` and
    `block_probability`. The longest matching rule wins; ties prefer a block rule, then the longer
    host. A URL that matches no rule is blocked if its probability exceeds `block_threshold`. If no
    `model` is given, one is trained on all input URLs that match a rule.

    A rule with a null host matches nothing, one with a null path matches every path, and one with
    a verdict other than allow or block raises `ValueError`. Rules are deduplicated.

    A URL without `://` has an empty host and path and falls back to the model. A null URL also has
    no score and is allowed. If the model had too few examples to be calibrated, all unmatched URLs
    are allowed. URLs are not truncated, duplicate rows and null ids are preserved, other columns
    are ignored, and empty input gives an empty result.
    """
    page_urls = pages.select("page_id", "url")
    return _with_verdicts(page_urls, rules, model, block_threshold).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "score",
        "probability AS block_probability",
    )


def filter_urls(
    pages: DataFrame,
    rules: UrlRules = (),
    model: StringClassifier | None = None,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return the pages that `classify_urls` allows, keeping all their columns."""
    classified = _with_verdicts(pages.select("url"), rules, model, block_threshold)
    blocked_urls = classified.where(F.col("verdict") == BLOCK).select("url").distinct()
    keyed_pages = pages.select("url", F.struct("*").alias("page"))
    return lookup_join(keyed_pages, blocked_urls, ["url"], "left_anti").select("page.*")


def _with_verdicts(
    df: DataFrame,
    rules: UrlRules,
    model: StringClassifier | None,
    block_threshold: float,
) -> DataFrame:
    rule_matches = _match_rules(
        df.select("url"), _materialize_rules(df.sparkSession, rules)
    )
    labeled = settle(lookup_join(df, rule_matches, ["url"], "left"), "ruled").select(
        "*", _normalize_url_for_model()
    )
    model = model or fit_url_model(labeled)
    scored = lookup_join(labeled, model.probabilities(labeled), ["string"], "left")
    model_verdict = F.when(F.col("probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return _with_host_and_path(scored).withColumn(
        "verdict", F.coalesce("verdict", model_verdict)
    )


def _materialize_rules(spark: SparkSession, rules: UrlRules) -> DataFrame:
    """Materialize and validate the distinct rules as `verdict`, host `suffix` and path `prefix`."""
    if not isinstance(rules, DataFrame):
        rules_array = F.lit([list(rule) for rule in rules]).cast("array<array<string>>")
        fields = (
            f"rule[{index}] AS {name}" for index, name in enumerate(UrlRule._fields)
        )
        rules = (
            spark.range(0, 1, 1, 1)
            .select(F.explode(rules_array).alias("rule"))
            .selectExpr(*fields)
        )
    suffix = ascii_lower("host").alias("suffix")
    prefix = F.nvl("path", F.lit("")).alias("prefix")
    distinct_rules = (
        rules.where("host IS NOT NULL").select("verdict", suffix, prefix).distinct()
    )
    materialized = settle(distinct_rules, "url-rules")
    if invalid_rule := materialized.where(
        ~F.col("verdict").isin(ALLOW, BLOCK).eqNullSafe(True)
    ).first():
        raise ValueError(
            f"the rule for {invalid_rule.suffix} must allow or block, not {invalid_rule.verdict}"
        )
    return materialized


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence `rule` and its `verdict` for each distinct matching `url`.

    Matching uses two equi-joins: first on the URL's host suffixes, then on one path prefix for each
    prefix length among that suffix's rules. This avoids a cross product of pages and rules for
    hosts that have many of both.
    """
    (label_counts,) = rules.agg(
        F.collect_set(F.regexp_count("suffix", F.lit("[.]")) + 1)
    ).first()
    suffixes = F.array(
        *(F.substring_index("host", ".", -count) for count in label_counts or [1])
    )
    prefix_lengths = rules.groupBy("suffix").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    by_suffix = _with_host_and_path(urls).withColumn(
        "suffix", F.explode(F.array_distinct(suffixes))
    )
    prefixes_sql = (
        "transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))"
    )
    by_prefix = lookup_join(by_suffix, prefix_lengths, ["suffix"]).selectExpr(
        "url", "suffix", f"explode({prefixes_sql}) AS prefix"
    )
    rule = F.concat("suffix", "prefix")
    precedence = F.length(rule), F.col("verdict") == BLOCK, F.length("suffix")
    best_match = F.max(F.struct(*precedence, rule.alias("rule"), "verdict")).alias(
        "deciding"
    )
    matches = lookup_join(by_prefix, rules, ["suffix", "prefix"])
    return (
        matches.groupBy("url")
        .agg(best_match)
        .select("url", "deciding.rule", "deciding.verdict")
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(F.nvl("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return df.withColumns({"host": ascii_lower(host), "path": path})


def _normalize_url_for_model() -> Column:
    """Lowercase the URL and strip its scheme and fragment, which do not distinguish pages."""
    return ascii_lower(F.regexp_replace("url", "(?s)^[A-Za-z]+://|#.*", "")).alias(
        "string"
    )
