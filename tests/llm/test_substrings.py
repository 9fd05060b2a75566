"""Tests for hash-based substring deduplication against exact n-gram comparison."""

import random
from collections import Counter

import pytest

from dispense_recon.llm.occurrences import BucketConfig
from dispense_recon.llm.queries import repeated_passage_removal
from dispense_recon.llm.substrings import strip_repeated_spans, deduplicate_substrings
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


def reference_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    def get_ngrams(text: str | None) -> list[tuple]:
        tokens = words(text)
        return [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]

    counts = Counter(ngram for _, text in rows for ngram in get_ngrams(text))
    deduplicated_rows = []
    for doc_id, text in rows:
        repeat_starts = (
            start for start, ngram in enumerate(get_ngrams(text)) if counts[ngram] > 1
        )
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(width)
        }
        deduplicated_rows.append(
            (
                doc_id,
                [
                    word
                    for position, word in enumerate(words(text))
                    if position not in removed_positions
                ],
            )
        )
    return sort_rows(deduplicated_rows)


@pytest.mark.parametrize(
    ("window", "buckets"),
    [
        (1, BucketConfig()),
        (13, BucketConfig()),
        (14, BucketConfig(entries=5000, fan_out=4)),
    ],
    ids=["single words", "one shuffle", "three shuffles"],
)
def test_keeps_only_words_outside_repeated_windows(spark, window, buckets):
    rng = random.Random(2)
    rows = [
        *((n, make_repetitive_text(rng, rng.randrange(150))) for n in range(80)),
        *EDGE_CASE_DOCUMENTS,
    ]
    stripped_df = strip_repeated_spans(documents(spark, rows), window, buckets).select(
        "doc.doc_id", "kept_text"
    )
    actual = sort_rows((doc_id, words(text)) for doc_id, text in stripped_df.collect())
    assert actual == reference_substring_dedup(rows, window)


def test_removed_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ty\na  b\nc d e f z\n"),
        (3, "u\n\nd e f \n"),
        (4, "d e f v a b c w"),
        (5, " a b\tC "),
        (6, "k k k k"),
        (7, None),
    ]
    stripped_df = strip_repeated_spans(documents(spark, rows), 3).select(
        "doc.doc_id", "removed", "kept_text"
    )
    assert sorted(stripped_df.collect()) == [
        (1, [(0, 3)], ""),
        (2, [(2, 8)], " x\ty\nz\n"),
        (3, [(1, 4)], "u"),
        (4, [(0, 3), (4, 7)], "v w"),
        (5, [], " a b\tC "),
        (6, [(0, 4)], ""),
        (7, [], None),
    ]


def test_removes_repeats_of_at_least_35_words_regardless_of_document_count(spark):
    rows = [
        (n, f"{make_unique_text(n, 3)} {make_unique_text(2000, 35)}")
        for n in range(900)
    ]
    short_repeat_rows = [
        (n, f"{make_unique_text(n, 3)} {make_unique_text(2001, 34)}")
        for n in range(900, 905)
    ]
    deduplicated_df = deduplicate_substrings(
        documents(spark, [*rows, *short_repeat_rows, *EDGE_CASE_DOCUMENTS])
    )
    unchanged_rows = [
        row for row in EDGE_CASE_DOCUMENTS if row[1] != make_unique_text(1007, 70)
    ]
    expected = [
        *((n, make_unique_text(n, 3)) for n in range(900)),
        *short_repeat_rows,
        *unchanged_rows,
    ]
    assert get_physical_plan(deduplicated_df).count("_cut_texts") == 1
    assert assert_extra_columns_preserved(deduplicated_df) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_rows(deduplicate_substrings(documents(spark, []))) == []


@pytest.mark.parametrize("window", [0, 256])
def test_rejects_out_of_range_window_size(spark, window):
    with pytest.raises(ValueError, match="window"):
        strip_repeated_spans(documents(spark, []), window)


def test_query_matches_sql_spec(spark, small_sample):
    expected = run_corpus_spec("repeated_passage_removal", small_sample)
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(repeated_passage_removal(spark, small_sample), expected)
