"""Tests that sequence packing includes every token exactly once with little padding."""

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dispense_recon.llm.packing import (
    PackingConfig,
    assemble_sequences,
    first_fit,
    pack_documents,
)
from dispense_recon.llm.queries import PACKING_TOKENIZER, packed_pieces
from dispense_recon.llm.tokens import TextEncoder, resolve_vocabulary_path
from tests.comparing import to_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, sort_rows, make_unique_text

TOKENIZER = resolve_vocabulary_path(PACKING_TOKENIZER)


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_packing(rows: list[tuple], sequence_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        starts = range(0, len(ids), sequence_length)
        pieces += [
            (doc_id, start, len(ids), as_bytes(ids[start : start + sequence_length]))
            for start in starts
        ]
    return sort_rows(pieces)


def check_sequence_lengths(pieces: pa.Table) -> list[int]:
    """Assert that each sequence's pieces are contiguous from offset 0 and return its token count."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in to_sorted_rows(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=70))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(
            index for index, load in enumerate(bin_loads) if load + length <= 20
        )
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(first_fit(lengths, len(lengths), 20)) == expected


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    rng = random.Random(8)
    path = resolve_vocabulary_path(name)
    fragments = [
        *"aB1.' \t\n\x0b\x1c\x85\u00a0\u0301Σİß\U0001f9e4",
        "'s",
        "<|endoftext|>",
        "long" * 9,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    expected = [as_bytes(encoding.ids) for encoding in encodings]
    encoder = TextEncoder(Path(path).read_text("utf-8"))
    assert encoder.encode(pa.array(texts[:700])) == expected[:700]
    assert encoder.encode(pa.array([*texts, None])) == [*expected, b""]


def test_pieces_cover_every_token_once_and_assemble_into_padded_sequences(spark):
    rows = [
        *((n, make_unique_text(n, n % 70)) for n in range(300)),
        *EDGE_CASE_DOCUMENTS,
    ]
    config = PackingConfig(sequence_length=200, pad_id=7, group_documents=100)
    pieces = pack_documents(documents(spark, rows), TOKENIZER, config).toArrow()
    assert to_sorted_rows(
        pieces, "doc_id", "start", "doc_tokens", "ids"
    ) == reference_packing(rows, 200)
    assert max(check_sequence_lengths(pieces)) == 200

    expected = defaultdict(bytes)
    for sequence_id, _, ids in to_sorted_rows(pieces, "sequence_id", "offset", "ids"):
        expected[sequence_id] += ids
    sequences = assemble_sequences(spark.createDataFrame(pieces), config).collect()
    assert len(sequences) == len(expected)
    for row in sequences:
        padding = 0 if row.n_tokens.bit_count() == 1 else 200 - row.n_tokens
        assert row.ids == expected[row.sequence_id] + as_bytes([7] * padding)
        assert sum(row.piece_lengths) == row.n_tokens


def test_packs_longest_pieces_first(spark):
    rows = [
        (n, "a " * (n_tokens - 1)) for n, n_tokens in enumerate([2, 5, 4, 7, 1, 3, 8])
    ]
    pieces_df = pack_documents(
        documents(spark, rows), TOKENIZER, PackingConfig(sequence_length=10)
    )
    placements = to_sorted_rows(pieces_df, "sequence_id", "offset", "length")
    assert placements == [
        (0, 0, 8),
        (0, 8, 2),
        (1, 0, 7),
        (1, 7, 3),
        (2, 0, 5),
        (2, 5, 4),
        (2, 9, 1),
    ]


def test_packing_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(spark, [(n, make_unique_text(n, n % 40)) for n in range(200)])

    def pack_with_seed(df, seed: int) -> list[tuple]:
        return to_sorted_rows(
            pack_documents(df, TOKENIZER, PackingConfig(group_documents=50, seed=seed))
        )

    assert (
        pack_with_seed(docs_df, 1)
        == pack_with_seed(docs_df.repartition(5), 1)
        != pack_with_seed(docs_df, 2)
    )


def test_duplicate_rows_are_distributed_across_groups(spark):
    docs_df = documents(spark, [(1, "a")] * 400)
    pieces = pack_documents(
        docs_df, TOKENIZER, PackingConfig(group_documents=100)
    ).toArrow()
    assert len(check_sequence_lengths(pieces)) == 4 and len(pieces) == 400


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(pack_documents(documents(spark, []), TOKENIZER)).collect()
        == []
    )


def test_query_covers_all_documents_with_little_padding(spark, medium_sample):
    rows = to_sorted_rows(
        spark.read.parquet(f"{medium_sample}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in reference_packing(rows, 2048)
    ]
    pieces = packed_pieces(spark, medium_sample).toArrow()
    assert (
        to_sorted_rows(pieces, "doc_id", "start", "doc_tokens", "ids_crc32") == expected
    )
    lengths = check_sequence_lengths(pieces)
    assert max(lengths) == 2048 and np.mean(lengths) > 0.99 * 2048
