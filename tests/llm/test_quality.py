"""Tests for quality filtering, checking suffix array repeat detection against brute force."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dispense_recon.llm.quality import QualityRules, assess_quality, filter_quality
from dispense_recon.llm.queries import repetition_quality
from dispense_recon.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    make_repetitive_text,
    documents,
    sort_rows,
    get_physical_plan,
    make_unique_text,
    run_corpus_spec,
    words,
)


def repeated_ngram_positions(text: str | None, width: int) -> set[int]:
    tokens = words(text)
    ngrams = [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(width)
    }


def reference_quality_metrics(text: str | None) -> tuple:
    lines = [line for line in (text or "").split("\n") if words(line)]
    longest_repeat = 0
    while repeated_ngram_positions(text, longest_repeat + 1):
        longest_repeat += 1
    return (
        len(words(text)),
        len("".join(words(text))),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_ngram_positions(text, 3)),
        len(repeated_ngram_positions(text, 5)),
        longest_repeat,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 4))
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, repetitions):
    symbols = [*pattern * repetitions, 0]
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    suffix_array = build_suffix_array(np.array(symbols))
    assert [symbols[start:] for start in suffix_array] == suffixes
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
    assert build_lcp_array(np.array(symbols), suffix_array).tolist() == expected_lcp


def test_quality_metrics_match_reference(spark):
    rng = random.Random(1)
    alphabets = ["a", "ab", "abc#", "abcdefgé<|"]
    rows = [
        (n, make_repetitive_text(rng, rng.randrange(90), alphabets[n % 4]))
        for n in range(200)
    ]
    rows += EDGE_CASE_DOCUMENTS
    actual = assess_quality(documents(spark, rows)).toArrow()
    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    assert to_sorted_rows(actual, *actual.column_names[:8]) == sort_rows(expected)

    spans_by_doc = dict(
        zip(
            actual["doc_id"].to_pylist(),
            actual["repeat_spans"].to_pylist(),
            strict=True,
        )
    )
    for doc_id, text in rows[:200]:
        covered_positions = [
            position
            for span in spans_by_doc[doc_id]
            for position in range(span["start"], span["end"])
        ]
        assert covered_positions == sorted(repeated_ngram_positions(text, 5))


def make_text_with_repeat(repeat_length: int, total_length: int) -> str:
    return f"{make_unique_text(1, repeat_length)} {make_unique_text(2, total_length - 2 * repeat_length)} {make_unique_text(1, repeat_length)}"


def test_each_rule_rejects_just_beyond_its_threshold(spark):
    cases = {
        make_unique_text(1, 49): (True, False),
        make_unique_text(1, 50): (False, True),
        make_text_with_repeat(20, 100): (False, True),
        make_text_with_repeat(20, 99): (False, False),
        make_text_with_repeat(25, 100): (False, False),
        make_text_with_repeat(25, 99): (True, False),
        make_text_with_repeat(200, 2000): (False, True),
        make_text_with_repeat(201, 2000): (False, False),
    }
    quality_df = assess_quality(documents(spark, enumerate(cases)))
    assert [
        row[1:] for row in to_sorted_rows(quality_df, "doc_id", "base_failed", "kept")
    ] == [*cases.values()]


def test_measures_long_run_of_repeated_word_without_truncation(spark):
    metrics = assess_quality(documents(spark, [(1, "la " * 300_000)])).first()
    assert (metrics.covered_words, metrics.longest_repeat) == (300_000, 299_999)


def test_filter_preserves_columns_and_computes_metrics_once_without_shuffle(spark):
    filtered_df = filter_quality(
        documents(spark, EDGE_CASE_DOCUMENTS), QualityRules(min_words=60)
    )
    expected = [row for row in EDGE_CASE_DOCUMENTS if len(words(row[1])) >= 60]
    assert get_physical_plan(filtered_df).count(
        "_measure_texts"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    assert assert_extra_columns_preserved(filtered_df) == sort_rows(expected)


@pytest.mark.parametrize("operator", [assess_quality, filter_quality])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_query_matches_sql_spec_and_keeps_high_quality_documents(spark, medium_sample):
    result_df = repetition_quality(spark, medium_sample)
    expected = run_corpus_spec("base_quality_measures", medium_sample)
    assert_same_rows(result_df.select(expected.column_names), expected)
    high_quality_df = spark.read.parquet(f"{medium_sample}/labels.parquet").where(
        "quality = 1"
    )
    kept_flags = to_sorted_rows(
        result_df.join(high_quality_df, "doc_id").where("NOT base_failed"), "kept"
    )
    assert np.mean(kept_flags) > 0.99
