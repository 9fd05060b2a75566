"""Tests for collocation mining against brute-force n-gram counts."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest

from dispense_recon.llm.frequent_phrases import PhraseCounts, count_phrases
from dispense_recon.llm.phrases import (
    CollocationConfig,
    mine_collocations,
    rank_collocations,
)
from dispense_recon.llm.queries import phrase_collocations
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    run_corpus_spec,
    table,
    with_conflicting_columns,
)

TEXTS_SCHEMA = "lang string, text string"


def reference_phrase_counts(rows: list[tuple], max_length: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for width in range(1, max_length + 1):
                for start in range(len(words) - width + 1):
                    counts[
                        "und" if lang is None else lang, *words[start : start + width]
                    ] += 1
    return counts


def reference_top_phrases(rows: list[tuple], config: CollocationConfig) -> list[tuple]:
    counts = reference_phrase_counts(rows, config.longest)
    collocations = []
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= config.least_count
    }
    word_totals = Counter(
        lang for lang, _ in reference_phrase_counts(rows, 1).elements()
    )
    for (lang, *words), phrase_count in candidates.items():
        phrase, splits = " ".join(words), []
        superphrase_counts = (
            count
            for (other_lang, *other_words), count in candidates.items()
            if other_lang == lang
            and other_words != words
            and f" {phrase} " in f" {' '.join(other_words)} "
        )
        for split_index in range(1, len(words)):
            left_count = counts[lang, *words[:split_index]]
            right_count = counts[lang, *words[split_index:]]
            splits.append(
                (
                    10**6 * phrase_count * phrase_count // (left_count * right_count),
                    split_index,
                    left_count,
                    right_count,
                )
            )
        score, _, left_count, right_count = min(splits)
        if all(
            100 * count < config.nested_percent * phrase_count
            for count in superphrase_counts
        ):
            collocations.append(
                (
                    lang,
                    phrase,
                    phrase_count,
                    left_count,
                    right_count,
                    word_totals[lang],
                    score,
                )
            )
    collocations.sort(key=lambda row: (row[0], -row[6], -row[2], row[1].encode()))
    return [
        (lang, rank, *row[1:])
        for lang, lang_rows in groupby(collocations, lambda row: row[0])
        for rank, row in enumerate(list(lang_rows)[: config.top], 1)
    ]


def make_repetitive_documents(seed: int) -> list[tuple]:
    """Generate highly repetitive texts from a small vocabulary, using every separator type."""
    rng = random.Random(seed)
    words = [
        "a",
        "A",
        "a",
        "b",
        "É",
        "é",
        "\uff5e",
        "\U0001f9e4",
        "x\u00a0\x00",
        "new york city",
    ]
    separators = [" "] * 40 + ["\t", "  ", " , ", *".,;:!?\n\x0b\x0c\r"]

    def make_text(length: int) -> str:
        return "".join(
            rng.choice(separators) + rng.choice(words) for _ in range(length)
        ).strip(" ")

    return [
        (rng.choice(["en", "en", "", "und", None]), make_text(n % 60))
        for n in range(120)
    ]


@pytest.mark.parametrize(
    "mining",
    [
        CollocationConfig(),
        CollocationConfig(5, 3, 30, None),
        CollocationConfig(2, 1, 50, 7),
    ],
)
def test_collocations_match_reference(spark, spark_settings, mining):
    rows = make_repetitive_documents(mining.longest)
    with spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = to_sorted_rows(
            mine_collocations(table(spark, TEXTS_SCHEMA, rows), mining)
        )
    assert actual and actual == reference_top_phrases(rows, mining)


def test_counts_edge_case_and_long_texts_without_truncation(spark):
    rows = [("en", text) for _, text in EDGE_CASE_DOCUMENTS] + [
        (None, "la " * 400_000),
        ("de", "..."),
    ]
    counts = count_phrases(
        with_conflicting_columns(table(spark, TEXTS_SCHEMA, rows)), 3, 2
    )
    expected = {
        key: count
        for key, count in reference_phrase_counts(rows, 3).items()
        if count >= 2
    }
    assert {
        (lang, *words): count for lang, words, count in counts.phrases.collect()
    } == expected
    assert expected["und", "la", "la", "la"] == 399_998


def test_scores_are_exact_when_products_overflow_int64(spark):
    phrase_count = 3 * 10**15 - 1
    left_count = 6 * 10**15
    right_count = 6 * 10**15
    rows = [
        ("en", ["x", "y"], phrase_count),
        ("en", ["x"], left_count),
        ("en", ["y"], right_count),
    ]
    counts = PhraseCounts(
        table(spark, "lang string, words array<string>, count long", rows),
        table(spark, "lang string, n long", [("en", left_count + right_count)]),
    )
    assert to_sorted_rows(rank_collocations(counts), "phrase", "score") == [
        ("x y", 249_999)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", "")], [("en", "word")] * 20]
)
def test_input_without_frequent_phrases_returns_no_rows(spark, rows):
    assert mine_collocations(table(spark, TEXTS_SCHEMA, rows)).collect() == []


def test_query_matches_sql_spec(spark, medium_sample):
    expected = run_corpus_spec("phrase_collocations", medium_sample)
    assert_same_rows(phrase_collocations(spark, medium_sample), expected)
