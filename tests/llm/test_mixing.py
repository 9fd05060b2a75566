"""Tests that fitted sampling rates give each domain its target share of tokens."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from dispense_recon.llm.mixing import (
    MixtureConfig,
    fit_domain_classifier,
    mix_documents,
    compute_mixing_rates,
)
from dispense_recon.llm.queries import DOMAIN_WEIGHTS, domain_mixing_rates
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    make_repetitive_text,
    documents,
    sort_rows,
    table,
    words,
)

# Synthetic domains, each with its own vocabulary plus one word common to all.
ALPHABETS = {"code": "abcz", "news": "defz", "it's.odd": "ghiz"}
LABELS_SCHEMA = "doc_id long, domain string"
DOMAINS = ["code"] * 420 + ["news"] * 120 + ["it's.odd"] * 60


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(13)
    texts = [
        make_repetitive_text(rng, rng.randint(1, 60), ALPHABETS[domain])
        for domain in DOMAINS
    ]
    texts += [make_repetitive_text(rng, 12, "abcdef") for _ in range(100)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def classifier(spark, rows):
    labels = [*list(enumerate(DOMAINS))[::2], (0, "code"), (None, "lost"), (1, None)]
    return fit_domain_classifier(
        documents(spark, rows), table(spark, LABELS_SCHEMA, labels), 40
    )


def run_mixture_fit(
    spark, rows, classifier, config
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return per-document mixing results and posterior-weighted token counts by domain."""
    rate_rows = (
        compute_mixing_rates(documents(spark, rows), classifier, config)
        .orderBy("doc_id")
        .collect()
    )
    rates_pdf = pd.DataFrame([row.asDict() for row in rate_rows])
    return rates_pdf, pd.DataFrame(list(rates_pdf.posteriors)).mul(
        rates_pdf.n_tokens, axis=0
    )


def test_expected_tokens_meet_targets_with_soft_domain_assignment(
    spark, rows, classifier
):
    config = MixtureConfig(
        {"code": 2, "news": 5, "it's.odd": 3, "unknown": 9}, budget=0.8
    )
    rates_pdf, domain_tokens = run_mixture_fit(spark, rows, classifier, config)
    target_tokens = (
        pd.Series({"code": 0.2, "news": 0.5, "it's.odd": 0.3})
        * 0.8
        * rates_pdf.n_tokens.sum()
    )
    assert np.allclose((rates_pdf.rate @ domain_tokens) / target_tokens, 1, atol=0.002)
    assert np.allclose((rates_pdf.copies @ domain_tokens) / target_tokens, 1, atol=0.25)
    assert (
        rates_pdf.rate.between(0, 4).all()
        and ((rates_pdf.copies - rates_pdf.rate).abs() < 1).all()
    )

    posteriors = domain_tokens.div(rates_pdf.n_tokens, axis=0)
    assert np.allclose(posteriors.sum(axis=1), 1)
    assert (posteriors.idxmax(axis=1)[1:600:2] == DOMAINS[1::2]).mean() > 0.98
    assert posteriors.news[600:].between(0.02, 0.98).mean() > 0.25


def test_infeasible_targets_converge_to_least_squares_solution(spark, rows, classifier):
    config = MixtureConfig(
        {"news": 1, "code": 1}, max_rate=1.0, tolerance=1e-7, max_steps=25
    )
    rates_pdf, domain_tokens = run_mixture_fit(spark, rows, classifier, config)
    target_tokens = (
        pd.Series({"code": 0.5, "news": 0.5, "it's.odd": 0}) * rates_pdf.n_tokens.sum()
    )

    def compute_loss(rates: np.ndarray) -> float:
        return (
            ((rates @ domain_tokens) - target_tokens) ** 2 / domain_tokens.sum()
        ).sum()

    reference_rates = np.ones(len(rates_pdf))
    for _ in range(500):
        gradient = (
            domain_tokens
            @ (
                ((reference_rates @ domain_tokens) - target_tokens)
                / domain_tokens.sum()
            )
            / rates_pdf.n_tokens
        )
        reference_rates = np.clip(reference_rates - gradient.to_numpy(), 0, 1)
    assert rates_pdf.rate.between(0, 1).all()
    assert (
        compute_loss(rates_pdf.rate.to_numpy())
        < 1.01 * compute_loss(reference_rates)
        < compute_loss(np.ones(len(rates_pdf)))
    )


def test_edge_case_rows_are_counted_and_sampled_at_their_rates(spark, rows, classifier):
    rows, config = [*rows[::5], *EDGE_CASE_DOCUMENTS], MixtureConfig(
        {"code": 3, "news": 1}, 2, max_steps=3
    )
    rates = compute_mixing_rates(documents(spark, rows), classifier, config).toArrow()
    rate_rows = to_sorted_rows(rates, "doc_id", "n_tokens", "copies")
    assert [row[:2] for row in rate_rows] == sort_rows(
        (doc_id, len(words(text))) for doc_id, text in rows
    )
    assert all(copies == 0 for _, n_tokens, copies in rate_rows if not n_tokens)

    sampled_df = mix_documents(
        documents(spark, rows).repartition(4), classifier, config
    )
    sampled_rows = assert_extra_columns_preserved(sampled_df)
    assert set(sampled_rows) <= set(rows) and len(sampled_rows) > len(set(sampled_rows))
    expected = [row[:2] for row in rate_rows for _ in range(row[2])]
    assert (
        sort_rows((doc_id, len(words(text))) for doc_id, text in sampled_rows)
        == expected
    )


def test_posteriors_match_reference_naive_bayes_and_empty_text_gets_prior(spark, rows):
    labels = list(enumerate(DOMAINS))[::10]
    classifier = fit_domain_classifier(
        documents(spark, rows), table(spark, LABELS_SCHEMA, labels)
    )
    word_counts = Counter(
        (domain, word) for doc_id, domain in labels for word in words(rows[doc_id][1])
    )
    vocabulary = sorted({word for _, word in word_counts})
    smoothed_counts = np.array(
        [
            [word_counts[domain, word] + 0.5 for word in vocabulary]
            for domain in ALPHABETS
        ]
    )
    weights = np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True))
    priors = np.array([DOMAINS.count(domain) / len(DOMAINS) for domain in ALPHABETS])

    test_rows = [*rows[595:620], (900, "unknown"), (901, None), (902, " ")]
    # Spark hashes null to 42, so a missing word must not be matched to this feature.
    null_collision_df = spark.sql("SELECT 42, -1.0D, -9.0D, -20.0D")
    classifier = replace(
        classifier, weights=classifier.weights.union(null_collision_df)
    )
    rates_pdf, _ = run_mixture_fit(spark, test_rows, classifier, MixtureConfig({}))
    for (_, text), posteriors in zip(test_rows, rates_pdf.posteriors, strict=True):
        log_likelihoods = weights @ [words(text).count(word) for word in vocabulary]
        scores = priors * np.exp(log_likelihoods / np.sqrt(max(len(words(text)), 1)))
        assert [posteriors[domain] for domain in ALPHABETS] == pytest.approx(
            scores / scores.sum()
        )


def test_unconverged_fit_logs_deviation_from_target(spark, rows, classifier, caplog):
    compute_mixing_rates(
        documents(spark, rows),
        classifier,
        MixtureConfig({"news": 1}, max_rate=1, max_steps=1),
    )
    assert "had not settled after 1 steps" in caplog.text
    assert "news misses its target by" in caplog.text


def test_no_labels_give_uniform_rates_and_empty_input_returns_no_rows(
    spark, rows, classifier
):
    docs_df = documents(spark, rows[:9])
    config = MixtureConfig({"code": 1}, budget=0.5)
    untrained_classifier = fit_domain_classifier(
        docs_df, table(spark, LABELS_SCHEMA, [])
    )
    assert set(
        to_sorted_rows(
            compute_mixing_rates(docs_df, untrained_classifier, config), "rate"
        )
    ) == {(0.5,)}
    assert mix_documents(documents(spark, []), classifier, config).collect() == []


def test_rejects_negative_weights_and_too_many_domains(spark):
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig({"code": -1})
    labels_df = table(spark, LABELS_SCHEMA, [(n, str(n)) for n in range(65)])
    with pytest.raises(ValueError, match="more than 64 domains"):
        fit_domain_classifier(documents(spark, []), labels_df)


def test_query_meets_domain_weights_and_classifies_unlabelled_documents(
    spark, medium_sample
):
    rates_pdf = domain_mixing_rates(spark, medium_sample).toPandas().set_index("doc_id")
    sampled_token_shares = (
        rates_pdf.rate * rates_pdf.n_tokens / rates_pdf.n_tokens.sum()
    )
    for domain, weight in DOMAIN_WEIGHTS.items():
        assert sampled_token_shares @ rates_pdf[f"share_{domain}"] == pytest.approx(
            weight, abs=0.002
        )

    docs_pdf = pd.read_parquet(f"{medium_sample}/documents.parquet").set_index("doc_id")
    unlabelled_pdf = rates_pdf.drop(
        pd.read_parquet(f"{medium_sample}/labels.parquet").doc_id
    )
    predicted_domains = (
        unlabelled_pdf.filter(like="share_").idxmax(axis=1).str.removeprefix("share_")
    )
    predicted_langs = predicted_domains[predicted_domains != "low_quality"]
    assert len(rates_pdf) == len(docs_pdf) and len(predicted_langs) > 0.7 * len(
        unlabelled_pdf
    )
    assert (predicted_langs == docs_pdf.lang[predicted_langs.index]).mean() > 0.95
