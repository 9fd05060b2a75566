"""Format and tokenize conversations for fine-tuning, and decode them back into turns."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispense_recon.llm.chat_template import (
    BOS_TOKEN,
    ChatTemplate,
    Segment,
    chat_template,
    concat_segments,
)
from dispense_recon.llm.tasks import Columns, batch_rows, map_partitions, iter_rows
from dispense_recon.operators.joins import lookup_join

_PART_KEY_SCHEMA = "conv_id long, section long, part int"
_FORMATTED_SCHEMA = f"{_PART_KEY_SCHEMA}, whole boolean, input_ids array<int>, loss_mask array<boolean>, text string"
_DECODE_COLUMNS = (
    *("conv_id", "section", "part", "whole", "input_ids", "loss_mask"),
    "bigint(length(text)) AS part_chars",
)
_TURNS_SCHEMA = f"{_PART_KEY_SCHEMA}, position int, role string, text string, trained_text string, part_chars long"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 binary, loss_chars long, loss_sha256 binary, formatted_chars long"


def format_conversations(
    turns: DataFrame,
    vocabulary_path: str,
    section_turns: int = 1024,
    part_tokens: int = 1 << 17,
) -> DataFrame:
    """Assemble rows of `conv_id`, `turn`, `role` and `text` into training sequences.

    Returns `conv_id`, `section`, `part`, `whole`, `input_ids`, `loss_mask` and the `text` rendered
    with `chat_template`. Each conversation is one sequence, determined only by its ordered turns.
    A typical conversation fits in one row, flagged `whole`. A long one is distributed across tasks
    in sections of `section_turns` turn numbers, and each section is split at turn boundaries into
    parts of about `part_tokens` tokens. Concatenating its rows, ordered by section (nulls last)
    and then by part, gives the full sequence: only the first row has the BOS token.

    Turns are ordered by `turn` with nulls last, then by role and text. Duplicate rows are kept. A
    null role or text is treated as empty, and null ids form one conversation. Other columns are
    ignored.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.floor(F.col("turn") / section_turns).alias("section"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = rows.unionByName(_build_section_markers(rows), allowMissingColumns=True)
    ordered = rows.repartition("conv_id", "section").sortWithinPartitions(
        "conv_id",
        "section",
        F.isnotnull("role"),
        F.asc_nulls_last("turn"),
        "role",
        "text",
    )
    vocabulary = Path(vocabulary_path).read_bytes()
    assemble = partial(
        _assemble_sequences, vocabulary=vocabulary, part_tokens=part_tokens
    )
    return map_partitions(ordered, assemble, _FORMATTED_SCHEMA)


def read_turns(formatted: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode formatted rows into turns, using their token ids and loss masks.

    Returns the row's `conv_id`, `section` and `part`, the turn's `position` in it, its `role` and
    `text`, the `trained_text` under the loss mask, and `part_chars`, the rendered row's length.
    """
    decode = partial(
        _decode_turn_batches, vocabulary=Path(vocabulary_path).read_bytes()
    )
    return map_partitions(formatted.selectExpr(*_DECODE_COLUMNS), decode, _TURNS_SCHEMA)


def compute_conversation_digests(
    formatted: DataFrame, vocabulary_path: str
) -> DataFrame:
    """Compute counts and checksums to validate each formatted conversation against its source.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over role, newline, text and newline of each
    turn), `loss_chars` and `loss_sha256` (over the text under the mask), and `formatted_chars`.

    A `whole` row is hashed map-side, so its text is not shuffled. Partial SHA-256 digests cannot
    be merged, so the decoded turns of any other conversation are streamed through a single task,
    in constant memory.
    """
    digest_rows = partial(
        _digest_complete_rows, vocabulary=Path(vocabulary_path).read_bytes()
    )
    ordered = (
        map_partitions(
            formatted.selectExpr(*_DECODE_COLUMNS),
            digest_rows,
            f"{_TURNS_SCHEMA}, {_DIGEST_SCHEMA}",
        )
        .repartition("conv_id")
        .sortWithinPartitions(
            "conv_id", F.asc_nulls_last("section"), "part", "position"
        )
    )
    digests = map_partitions(
        ordered, _digest_split_conversations, f"conv_id long, {_DIGEST_SCHEMA}"
    )
    return digests.withColumns(
        {name: F.lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
    )


def _build_section_markers(turns: DataFrame) -> DataFrame:
    """Build a marker row, with no role, for each section of a multi-section conversation.

    `opens` flags the first section. The markers are unioned with the turns to avoid joining the
    text rows.
    """
    sections = turns.select(
        "conv_id", "section", F.struct("conv_id").alias("key")
    ).distinct()
    stats = sections.groupBy("key").agg(
        F.min("section").alias("first"), F.count("*").alias("n")
    )
    return lookup_join(sections, stats.where("n > 1"), ["key"]).selectExpr(
        "conv_id", "section", "section <=> first AS opens"
    )


def _assemble_sequences(
    batches: Iterator[pa.RecordBatch], vocabulary: bytes, part_tokens: int
) -> Iterator[Columns]:
    template = chat_template(vocabulary)

    def generate_rows() -> Iterator[dict]:
        for (conv_id, section), rows in groupby(
            iter_rows(batches), itemgetter("conv_id", "section")
        ):
            first_row = next(rows)
            has_marker = first_row["role"] is None
            parts = _split_into_parts(
                rows if has_marker else chain([first_row], rows), template, part_tokens
            )
            for part, (segments, is_last) in enumerate(parts):
                needs_bos = part == 0 and (not has_marker or first_row["opens"])
                ids, mask = concat_segments(
                    [template.marker(BOS_TOKEN), *segments] if needs_bos else segments
                )
                is_whole = needs_bos and is_last and not has_marker
                metadata = {
                    "conv_id": conv_id,
                    "section": section,
                    "part": part,
                    "whole": is_whole,
                }
                yield metadata | {
                    "input_ids": ids,
                    "loss_mask": mask,
                    "text": template.render(ids),
                }

    return batch_rows(generate_rows(), "text")


def _split_into_parts(
    turns: Iterable[dict], template: ChatTemplate, token_limit: int
) -> Iterator[tuple[list[Segment], bool]]:
    """Split a section at turn boundaries, yielding `(segments, is_last)` for each part."""
    segments, token_count = [], 0
    for turn in turns:
        if token_count >= token_limit:
            yield segments, False
            segments, token_count = [], 0
        for segment in template.segments(turn["role"], turn["text"]):
            segments.append(segment)
            token_count += len(segment.ids)
    if segments:
        yield segments, True


def _decode_turns_by_row(
    batches: Iterator[pa.RecordBatch], vocabulary: bytes
) -> Iterator[list[dict]]:
    template = chat_template(vocabulary)
    for batch in batches:
        metadata_rows = batch.drop_columns(["input_ids", "loss_mask"]).to_pylist()
        for metadata, *arrays in zip(
            metadata_rows, batch["input_ids"], batch["loss_mask"], strict=True
        ):
            turns = template.turns(
                *(array.values.to_numpy(zero_copy_only=False) for array in arrays)
            )
            yield [
                metadata | turn._asdict() | {"position": i}
                for i, turn in enumerate(turns)
            ]


def _decode_turn_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: bytes
) -> Iterator[Columns]:
    return batch_rows(
        chain.from_iterable(_decode_turns_by_row(batches, vocabulary)), "text"
    )


def _digest_complete_rows(
    batches: Iterator[pa.RecordBatch], vocabulary: bytes
) -> Iterator[Columns]:
    """Emit a digest for each `whole` row and decoded turns for the rest, padded with nulls."""
    null_digest = dict.fromkeys(_compute_digest(None, []))

    def generate_rows() -> Iterator[dict]:
        for turns in _decode_turns_by_row(batches, vocabulary):
            if turns and turns[0]["whole"]:
                yield dict.fromkeys(turns[0]) | _compute_digest(
                    turns[0]["conv_id"], turns
                )
            else:
                yield from (null_digest | turn for turn in turns)

    return batch_rows(generate_rows(), "text")


def _digest_split_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    digest_columns = list(_compute_digest(None, []))

    def generate_digests() -> Iterator[dict]:
        for (conv_id, digested_turns), rows in groupby(
            iter_rows(batches), itemgetter("conv_id", "n_turns")
        ):
            if digested_turns:
                yield from (
                    {name: row[name] for name in digest_columns} for row in rows
                )
            else:
                yield _compute_digest(conv_id, rows)

    return batch_rows(generate_digests(), "turns_sha256")


def _compute_digest(conv_id: int | None, turns: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    stats = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for turn in turns:
        turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
        loss_hash.update(turn["trained_text"].encode())
        stats["n_turns"] += 1
        stats["loss_chars"] += len(turn["trained_text"])
        stats["formatted_chars"] += 0 if turn["position"] else turn["part_chars"]
    return stats | {
        "turns_sha256": turns_hash.digest(),
        "loss_sha256": loss_hash.digest(),
    }
