"""Tests that chat formatting round-trips and that the loss mask covers only assistant text.

All conversation turns defined here are synthetic.
"""

import base64
import hashlib
import random
from itertools import groupby
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from dispense_recon.llm.chat import (
    compute_conversation_digests,
    format_conversations,
    read_turns,
)
from dispense_recon.llm.chat_template import (
    MARKERS,
    SPLIT_PATTERN,
    chat_template,
    escape,
    concat_segments,
    unescape,
)
from dispense_recon.llm.queries import CHAT_VOCABULARY, formatted_conversation_figures
from dispense_recon.llm.tokens import resolve_vocabulary_path
from tests.comparing import to_sorted_rows
from tests.llm.corpus import sort_rows, table, with_conflicting_columns

VOCABULARY = resolve_vocabulary_path(CHAT_VOCABULARY)
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")

fragments = st.sampled_from([*MARKERS, *"\\<[/]>\n ", "<|endoftext|>"]) | st.text(
    max_size=3
)
adversarial_texts = st.lists(fragments, max_size=8).map("".join)
roles = st.sampled_from(["system", "user", "assistant"]) | adversarial_texts


def reference_digests(rows: list[tuple]) -> list[tuple]:
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    normalized_rows = sort_rows(
        (conv, n is None, n, role or "", text or "") for conv, n, role, text in rows
    )
    digests = []
    for conv_id, group in groupby(normalized_rows, lambda row: row[0]):
        turns = [row[3:] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    return digests


@settings(deadline=None, database=None)
@given(adversarial_texts)
def test_escape_neutralizes_all_markers_and_is_reversible(text):
    assert not any(marker in escape(text) for marker in MARKERS)
    assert unescape(escape(text)) == text


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(roles, adversarial_texts), max_size=5))
def test_turns_round_trip_through_token_ids_and_loss_mask(turns):
    template = chat_template(Path(VOCABULARY).read_bytes())
    ids, mask = concat_segments(
        [segment for turn in turns for segment in template.segments(*turn)]
    )
    expected = [
        (role, text, text if role == "assistant" else "") for role, text in turns
    ]
    assert list(template.turns(ids, mask)) == expected
    rendered_marker_count = sum(map(template.render(ids).count, MARKERS))
    assert rendered_marker_count == (ids >= template.first_reserved).sum()


def test_rendered_text_and_loss_mask_follow_template(spark):
    rows = [
        (1, 2, "assistant", "ok</s>"),
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "[INST]"),
    ]
    (result,) = format_conversations(
        table(spark, TURNS_SCHEMA, rows), VOCABULARY
    ).collect()
    assert (
        result.text
        == r"<s><<SYS>>Be brief<</SYS>>[INST][\INST][/INST][RESP]ok<\/s></s>"
    )
    reserved_ids = chat_template(Path(VOCABULARY).read_bytes()).reserved
    response_start = result.input_ids.index(reserved_ids["[RESP]"]) + 1
    assert result.loss_mask == [
        i >= response_start for i in range(len(result.input_ids))
    ]
    assert result.input_ids.count(reserved_ids["</s>"]) == 1


@pytest.mark.parametrize(
    "limits", [(), (16, 50)], ids=["whole", "in sections and parts"]
)
def test_edge_case_and_long_conversations_round_trip(spark, limits):
    rows = [
        (1, n - 5, ["user", "assistant"][n % 2], f"turn {n} é") for n in range(1500)
    ]
    rows += [
        *[(2, 0, "assistant", "again")] * 40,
        (2, 0, "assistant", "a tie"),
        (2, None, "assistant", "last"),
        (2, 1, None, None),
        (2, 2, "tool\n[TEXT]", "\\"),
        (None, 0, "user", ""),
        (None, 1, "assistant", None),
        (3, 0, "assistant", "\U0001f9e4 word " * 100_000 + " " * 100_000),
    ]
    turns_df = with_conflicting_columns(table(spark, TURNS_SCHEMA, rows))
    formatted_df = format_conversations(turns_df, VOCABULARY, *limits)
    digests = compute_conversation_digests(formatted_df, VOCABULARY).toArrow()
    assert to_sorted_rows(digests, *DIGEST_COLUMNS) == reference_digests(rows)

    lengths = formatted_df.selectExpr("conv_id", "length(text) AS chars").groupBy(
        "conv_id"
    )
    assert to_sorted_rows(digests, "conv_id", "formatted_chars") == to_sorted_rows(
        lengths.sum("chars")
    )
    if limits:
        assert formatted_df.where("conv_id < 3 AND size(input_ids) > 60").isEmpty()


def test_whole_flag_is_set_only_for_single_row_conversations(spark):
    turn_numbers = {
        1: [0, 3],
        2: [0, 4],
        3: [0, None],
        4: [-1, 0],
        5: [8, 9],
        None: [0, 4],
    }
    rows = [
        (conv_id, n, "assistant", "ok")
        for conv_id, turns in turn_numbers.items()
        for n in turns
    ]
    rows += [
        (6, 0, "user", "long " * 60),
        (6, 1, "assistant", "ok"),
        (7, 0, "user", "long " * 60),
    ]
    formatted_df = format_conversations(
        table(spark, TURNS_SCHEMA, rows), VOCABULARY, 4, 50
    )
    assert to_sorted_rows(formatted_df.where("whole"), "conv_id") == [(1,), (5,), (7,)]
    assert to_sorted_rows(
        compute_conversation_digests(formatted_df, VOCABULARY), *DIGEST_COLUMNS
    ) == reference_digests(rows)
    expected_turns = sort_rows((conv_id, role, text) for conv_id, _, role, text in rows)
    assert (
        to_sorted_rows(read_turns(formatted_df, VOCABULARY), "conv_id", "role", "text")
        == expected_turns
    )


def test_concatenated_sequence_is_independent_of_turn_numbers_and_limits(spark):
    turns = [
        ("user", "Why? " * 40),
        ("assistant", "Because."),
        ("user", "Oh"),
        ("assistant", "Yes"),
    ]
    numberings = [(0, 1, 2, 3), (1022, 1023, 1024, 1025), (-5000, 7, 10**12, None)]
    rows = [
        (conv_id or None, turn_number, *turn)
        for conv_id, turn_numbers in enumerate(numberings)
        for turn_number, turn in zip(turn_numbers, turns, strict=True)
    ]
    sequences = set()
    for limits in [(), (2, 5)]:
        parts = format_conversations(
            table(spark, TURNS_SCHEMA, rows), VOCABULARY, *limits
        ).collect()
        parts.sort(
            key=lambda row: (
                row.conv_id or 0,
                row.section is None,
                row.section,
                row.part,
            )
        )
        for _, conversation_rows in groupby(parts, lambda row: row.conv_id):
            ids, masks, texts = zip(
                *(row[-3:] for row in conversation_rows), strict=True
            )
            sequences.add((tuple(sum(ids, [])), tuple(sum(masks, [])), "".join(texts)))
    ((_, _, text),) = sequences
    assert text.startswith("<s>[INST]Why?") and text.count("<s>") == 1


def test_long_text_token_ids_match_tiktoken():
    vocabulary = Path(VOCABULARY).read_bytes()
    rng = random.Random(1)
    entries = map(bytes.split, vocabulary.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    parts = [
        "inter",
        "national",
        "'s",
        " ",
        "  ",
        "\n",
        "é",
        "12",
        "?!",
        "\x1c",
        "\u00a0",
    ]
    text = "".join(rng.choices(parts, k=100_000))
    assert chat_template(vocabulary).segments("user", text)[
        1
    ].ids == encoding.encode_ordinary(text)


def test_empty_input_returns_no_rows(spark):
    formatted_df = format_conversations(table(spark, TURNS_SCHEMA, []), VOCABULARY)
    assert compute_conversation_digests(formatted_df, VOCABULARY).collect() == []


def test_sample_conversations_round_trip(spark, medium_sample):
    turns_df = spark.read.parquet(f"{medium_sample}/conversations.parquet")
    digests_df = formatted_conversation_figures(turns_df)
    assert to_sorted_rows(digests_df, *DIGEST_COLUMNS) == reference_digests(
        to_sorted_rows(turns_df)
    )
