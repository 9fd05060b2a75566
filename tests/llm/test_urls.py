"""Tests for URL rule matching and models, using Python reference implementations and synthetic URLs."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dispense_recon.llm.markov import (
    ALPHABET_SIZE,
    END,
    START,
    MarkovSettings,
    fit_markov_models,
    fit_platt_scaling,
)
from dispense_recon.llm.queries import URL_RULES, url_verdicts
from dispense_recon.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    fit_url_model,
    classify_urls,
)
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    sort_rows,
    run_corpus_spec,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "verdict string, host string, path string"
TOPICS = {
    ALLOW: "library garden history recipe science museum travel school".split(),
    BLOCK: "casino pills jackpot bonus cheap winner xxx loan".split(),
}


def steps(string: str, order: int) -> list[tuple[str, str]]:
    padded = START * order + string + END
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def log_likelihood(
    string: str, training_strings: list[str], settings: MarkovSettings
) -> float:
    transition_counts = defaultdict(Counter)
    for context, char in (
        step for text in training_strings for step in steps(text, settings.order)
    ):
        for start in range(settings.order + 1):
            transition_counts[context[start:]][char] += 1

    def probability(context: str, char: str) -> float:
        backoff_prob = probability(context[1:], char) if context else 1 / ALPHABET_SIZE
        counts = transition_counts[context]
        if counts.total() < settings.least_context:
            return backoff_prob
        backoff_weight = settings.smoothing * len(counts)
        return (counts[char] + backoff_weight * backoff_prob) / (
            counts.total() + backoff_weight
        )

    return sum(math.log(probability(*step)) for step in steps(string, settings.order))


def addresses(
    seed: int, count: int, wrong_share: float = 0.0
) -> list[tuple[int, str, str]]:
    rng, rows = random.Random(seed), []
    for page_id in range(count):
        verdict, flipped_verdict = rng.sample([ALLOW, BLOCK], 2)
        first, second, third = rng.choices(TOPICS[verdict], k=3)
        url = f"https://{first}-{second}.test/{third}/{rng.randrange(10**6)}"
        rows.append(
            (page_id, url, flipped_verdict if rng.random() < wrong_share else verdict)
        )
    return rows


@pytest.mark.parametrize(
    "settings", [MarkovSettings(), MarkovSettings(0, 1), MarkovSettings(2, 9)]
)
def test_markov_scores_match_reference_implementation(spark, settings):
    rng = random.Random(1)
    strings = ["".join(rng.choices("ab/é\n\U0001f9e4", k=n % 12)) for n in range(120)]
    examples = [(string, "a" in string[:2]) for string in strings[:80] + strings[:10]]
    train_df = table(
        spark, "string string, label boolean", [*examples, (None, True), ("ab", None)]
    )
    test_df = table(
        spark, "string string", [(text,) for text in [*strings, "unseen", None]]
    )

    def reference_score(string: str) -> float:
        classes = (
            [text for text, label in examples if label == target]
            for target in (True, False)
        )
        positive, negative = (
            log_likelihood(string, texts, settings) for texts in classes
        )
        return (positive - negative) / (len(string) + 1)

    actual = dict(fit_markov_models(train_df, settings).scores(test_df).collect())
    assert actual == pytest.approx(
        {text: reference_score(text) for text in [*strings, "unseen"]}, abs=1e-9
    )


def test_platt_scaling_recovers_sigmoid_parameters_and_stays_finite():
    scores = np.linspace(-2, 2, 41)
    probs = 1 / (1 + np.exp(-(3 * scores - 1)))
    params = fit_platt_scaling(
        np.tile(scores, 2), np.repeat([1, 0], 41), np.r_[probs, 1 - probs] * 1e7
    )
    assert params == pytest.approx((3, -1), abs=1e-3)
    separable_params = fit_platt_scaling(
        np.array([-1.0, 1.0]), np.array([0, 1]), np.array([8, 8])
    )
    assert separable_params == pytest.approx((math.log(9), 0), abs=1e-6)
    assert fit_platt_scaling(
        np.ones(2), np.array([0, 1]), np.array([5, 5])
    ) == pytest.approx((0, 0))


def test_model_is_accurate_and_calibrated_on_unseen_urls(spark):
    schema = f"{PAGES_SCHEMA}, verdict string"
    model = fit_url_model(table(spark, schema, addresses(1, 4000, wrong_share=0.1)))
    test_rows = addresses(2, 500)
    predictions = classify_urls(table(spark, schema, test_rows), model=model).toArrow()
    correct = set(to_sorted_rows(predictions, "page_id", "verdict")) & {
        row[::2] for row in test_rows
    }
    assert len(correct) >= 0.98 * len(test_rows)
    probabilities = predictions["block_probability"].to_numpy()
    assert np.maximum(probabilities, 1 - probabilities).mean() == pytest.approx(
        0.9, abs=0.04
    )


def test_longest_matching_rule_applies_to_host_and_subdomains(spark):
    long_path = "/es/" + "x" * 200_000
    cases = [
        (
            "https://A.Example.ORG/es/É?x#y",
            "a.example.org",
            "/es/É",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("a/b://É.com/de/\n://org/", "É.com", "/de/\n://org/", "com/de/", BLOCK),
        ("://com/fr/", "com", "/fr/", "com/fr/", ALLOW),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            BLOCK,
        ),
        ("http://example.org?/es/", "example.org", "", None, None),
        ("http://x.com/de#/", "x.com", "/de", None, None),
        ("example.org/es/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    rows = [(n or None, *case) for n, case in enumerate(cases)] * 2
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [row[:2] for row in rows])
    )
    classified = classify_urls(pages_df, URL_RULES).collect()
    rule_verdicts = sort_rows(
        (*row[:4], row.rule and row.verdict) for row in classified
    )
    assert rule_verdicts == sort_rows((row[0], *row[2:]) for row in rows)
    assert {row.verdict for row in classified} == {ALLOW, BLOCK}
    assert [row.verdict for row in classified if row.score is None] == [ALLOW, ALLOW]


def test_block_rule_wins_ties_and_single_class_model_blocks_nothing(spark):
    rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "test", "/ab")]
    rows = [(n, f"http://a.test/ab{n}") for n in range(40)] + [
        (40, "http://a.text/ab"),
        (41, None),
    ]
    allowed_df = filter_urls(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, rows)), rules
    )
    assert sort_rows(map(tuple, allowed_df.collect())) == [
        (*row, *CONFLICTING_COLUMNS) for row in rows[40:]
    ]


def test_large_rule_table_matches_linear_scan(spark, spark_settings):
    rng = random.Random(3)

    def random_location(max_labels: int) -> tuple[str, str]:
        labels = rng.choices(
            ["a", "b", "ab", "B", "é", ""], k=rng.randint(2, max_labels)
        )
        return ".".join(labels), "/" + "".join(rng.choices("xy/", k=rng.randint(1, 6)))

    rules = [(rng.choice([ALLOW, BLOCK]), *random_location(4)) for _ in range(1500)]
    locations = [random_location(6) for _ in range(400)]

    def find_best_rule(host: str, path: str) -> tuple:
        matches = (
            (
                len(suffix + prefix),
                verdict == BLOCK,
                len(suffix),
                suffix.lower() + prefix,
                verdict,
            )
            for verdict, suffix, prefix in [*rules, (BLOCK, "ab.é", "")]
            if f".{host}".lower().endswith(f".{suffix}".lower())
            and path.startswith(prefix)
        )
        return max(matches, default=(None, None))[-2:]

    rules_df = table(
        spark,
        RULES_SCHEMA,
        [*rules, *rules[:9], (BLOCK, "ab.é", None), (BLOCK, None, "/")],
    )
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(n, "http://" + "".join(loc)) for n, loc in enumerate(locations)],
    )
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        classified = sorted(classify_urls(pages_df, rules_df).collect())
    expected = [find_best_rule(*loc) for loc in locations]
    assert [(row.rule, row.rule and row.verdict) for row in classified] == expected
    assert {verdict for _, verdict in expected} == {ALLOW, BLOCK, None}


@pytest.mark.parametrize("verdict", ["deny", None])
def test_rule_with_invalid_verdict_raises(spark, verdict):
    with pytest.raises(ValueError, match="the rule for a.test must allow or block"):
        classify_urls(table(spark, PAGES_SCHEMA, []), [UrlRule(verdict, "a.test")])


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(table(spark, PAGES_SCHEMA, []), URL_RULES).collect() == []


def test_url_verdicts_applies_rules_and_generalizes_to_other_hosts(
    spark, medium_sample
):
    classified_df = url_verdicts(spark, medium_sample)
    rule_verdicts_df = classified_df.selectExpr(
        *classified_df.columns[:4], "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(
        rule_verdicts_df, run_corpus_spec("url_rule_verdicts", medium_sample)
    )
    unmatched_df = classified_df.where("rule IS NULL AND left(path, 4) != '/en/'")
    majority_verdicts = to_sorted_rows(
        unmatched_df.groupBy(F.left("path", F.lit(4))).agg(F.mode("verdict"))
    )
    assert majority_verdicts == [("/de/", BLOCK), ("/es/", BLOCK), ("/fr/", ALLOW)]
