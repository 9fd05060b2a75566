"""Tests that the Jaccard similarity join finds every link that brute-force comparison finds."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from dispense_recon.llm import jaccard
from dispense_recon.llm.components import find_connected_components
from dispense_recon.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    jaccard_components,
)
from dispense_recon.llm.queries import near_duplicate_groups
from dispense_recon.llm.signatures import prefix_signatures
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    make_repetitive_text,
    documents,
    sort_rows,
    make_unique_text,
    run_corpus_spec,
    table,
    words,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words((text or "").encode().lower().decode())
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def are_similar(left: set, right: set, threshold: Fraction) -> bool:
    overlap = len(left & right)
    return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)


def reference_clusters(rows: list[tuple], join: JaccardJoin) -> list[tuple]:
    shingle_sets = [shingles(text, join.shingle_words) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and are_similar(
            shingle_sets[a], shingle_sets[b], join.ratio
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    result = []
    for (doc_id, _), doc_shingles, label in zip(
        rows, shingle_sets, labels, strict=True
    ):
        member_ids = [
            row[0]
            for row, row_label in zip(rows, labels, strict=True)
            if row_label == label
        ]
        component_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        result.append((doc_id, len(doc_shingles), component_id, len(member_ids)))
    return sort_rows(result)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = words(text)
    for _ in range(num_edits):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randrange(2)] = rng.choices(
            "PQpq", k=rng.randrange(2)
        )
    return " ".join(tokens)


def families() -> list[tuple]:
    """Generate star- and chain-shaped near-duplicate clusters, plus coincidentally similar texts.

    Pairwise similarities fall on both sides of any threshold.
    """
    rng, texts = random.Random(3), []
    for seed, length in enumerate([1, 2, 4, 9, 17, 34, 66, 130, 400]):
        texts += [
            apply_random_edits(rng, make_unique_text(seed, length), rng.randrange(6))
            for _ in range(25)
        ]
        texts.append(make_unique_text(100 + seed, length))
        for _ in range(12):
            texts.append(apply_random_edits(rng, texts[-1], rng.randrange(3)))
    texts += [make_repetitive_text(rng, rng.randrange(40)) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def make_templated_documents(num_docs: int, num_choices: int) -> list[tuple]:
    """Generate documents from a 200-word template with five randomly filled slots.

    Documents that match in two slots are 90% similar.
    """
    rng = random.Random(7)
    template = words(make_unique_text(8, 200))
    rows = []
    for doc_id in range(num_docs):
        template[20::40] = [f"blank{rng.randrange(num_choices)}" for _ in range(5)]
        rows.append((doc_id, " ".join(template)))
    return rows


@pytest.mark.parametrize("threshold", ["3/10", "1/2", "4/5", "9/10", "1"])
@pytest.mark.parametrize("class_limits", [(), (0,), (0, 0), (10, 30), (5, 15, 40)])
def test_similar_sets_always_share_a_signature(threshold, class_limits):
    rng, threshold = random.Random(4), Fraction(threshold)
    universe = [rng.getrandbits(64) - 2**63 for _ in range(90)]
    token_sets = [
        set(universe[:size]) ^ set(rng.sample(universe, rng.randrange(1 + size // 5)))
        for size in rng.choices(range(1, 70), k=120)
    ]
    counts = Counter(token for token_set in token_sets for token in token_set)

    def compute_signatures(token_set: set) -> set:
        shared_tokens = sorted(
            (counts[token], token) for token in token_set if counts[token] > 1
        )
        frequencies, tokens = zip(*shared_tokens, strict=True)
        return prefix_signatures(
            len(token_set), tokens, frequencies, threshold, class_limits
        )

    pairs = combinations(
        [(token_set, compute_signatures(token_set)) for token_set in token_sets], 2
    )
    shared_signatures = [
        sigs_a & sigs_b
        for (a, sigs_a), (b, sigs_b) in pairs
        if are_similar(a, b, threshold)
    ]
    assert shared_signatures and all(shared_signatures)


def test_frequent_token_combinations_reduce_candidates_with_bounded_signature_count():
    rng = random.Random(5)
    universe = [rng.getrandbits(63) for _ in range(20_000)]
    token_sets = [sorted(rng.sample(universe, 400)) for _ in range(40)]

    def count_candidate_pairs(class_limits: tuple) -> int:
        signatures = [
            prefix_signatures(400, tokens, [99] * 400, Fraction(9, 10), class_limits)
            for tokens in token_sets
        ]
        assert max(map(len, signatures)) < 800
        return sum(bool(left & right) for left, right in combinations(signatures, 2))

    assert (
        count_candidate_pairs((1, 2))
        < count_candidate_pairs((1,))
        < count_candidate_pairs(()) / 5
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.9),
        JaccardJoin(5, 0.8, class_limits=(2, 9), block_shingles=900),
        JaccardJoin(2, 0.5, class_limits=(1,), block_shingles=2000),
    ],
    ids=["default blocks", "tiny blocks", "low threshold"],
)
def test_components_match_brute_force(spark, join):
    rows = [
        *families(),
        *EDGE_CASE_DOCUMENTS,
        (999, f"{make_unique_text(1010, 150_000)} more"),
    ]
    components_df = jaccard_components(documents(spark, rows), join)
    assert to_sorted_rows(components_df) == reference_clusters(rows, join)


def test_large_sparsely_linked_block_misses_no_links(spark):
    join = JaccardJoin(3, 0.9, block_shingles=10_000)
    rows = make_templated_documents(400, 55)
    expected = reference_clusters(rows, join)
    assert 50 < len({component for _, _, component, _ in expected}) < 300
    assert to_sorted_rows(jaccard_components(documents(spark, rows), join)) == expected


def test_tile_rows_scale_linearly_with_component_size(spark, monkeypatch):
    original_joining_links = jaccard._joining_links
    tile_row_counts = []

    def spy_joining_links(tiles_df, join):
        tile_row_counts.append(tiles_df.count())
        return original_joining_links(tiles_df, join)

    def count_tile_rows(num_docs: int) -> int:
        tile_row_counts.clear()
        components_df = jaccard_components(
            documents(spark, make_templated_documents(num_docs, 20)),
            JaccardJoin(3, 0.9),
        )
        assert to_sorted_rows(
            components_df.select("component_id", "component_size").distinct()
        ) == [(0, num_docs)]
        return sum(tile_row_counts)

    monkeypatch.setattr(jaccard, "_joining_links", spy_joining_links)
    assert count_tile_rows(16_000) <= 5 * count_tile_rows(4_000)


def test_link_counts_match_brute_force(spark):
    join = JaccardJoin(3, 0.8, class_limits=(2, 9), block_shingles=2000)
    rows = [*families(), *EDGE_CASE_DOCUMENTS]
    shingle_sets = [shingles(text, join.shingle_words) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    degrees = Counter(
        n
        for a, b in pairs
        if are_similar(shingle_sets[a], shingle_sets[b], join.ratio)
        for n in (a, b)
    )
    components_df = jaccard_components(documents(spark, rows), join, count_links=True)
    assert components_df.columns == [
        "doc_id",
        "n_shingles",
        "component_id",
        "component_size",
        "n_links",
    ]
    expected = sort_rows((doc_id, degrees[i]) for i, (doc_id, _) in enumerate(rows))
    assert to_sorted_rows(components_df, "doc_id", "n_links") == expected


def test_deduplication_keeps_one_row_per_component_with_inclusive_threshold(spark):
    at_threshold = [(3, make_unique_text(1, 84)), (2, make_unique_text(1, 104).upper())]
    below_threshold = [(4, make_unique_text(2, 83)), (5, make_unique_text(2, 104))]
    null_id_pair = [(None, make_unique_text(3, 20)), (6, make_unique_text(3, 20))]
    rows = [*at_threshold, *below_threshold, *null_id_pair, *EDGE_CASE_DOCUMENTS]
    deduplicated = assert_extra_columns_preserved(
        drop_near_duplicates(documents(spark, rows))
    )
    assert deduplicated == sort_rows(
        {at_threshold[1], *below_threshold, null_id_pair[1], *EDGE_CASE_DOCUMENTS}
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_path_star_and_self_loop_each_form_one_component(spark):
    path = random.Random(6).sample(range(20), 20)
    edges = [*zip(path, path[1:]), *((n, 109) for n in range(100, 109)), (200, 200)]
    labels = dict(
        to_sorted_rows(find_connected_components(table(spark, "a long, b long", edges)))
    )
    for component in (set(path), set(range(100, 110)), {200}):
        (label,) = {labels.pop(node) for node in component}
        assert label in component
    assert not labels


@pytest.mark.parametrize("settings", [(0, 0.8), (3, 0.0), (3, 1.1)])
def test_invalid_settings_raise_value_error(settings):
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(*settings)


def test_query_matches_sql_spec(spark, medium_sample):
    expected = run_corpus_spec("near_duplicate_groups", medium_sample)
    assert_same_rows(near_duplicate_groups(spark, medium_sample), expected)
