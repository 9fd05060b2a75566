"""Pack documents into training sequences using first-fit decreasing within random groups."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispense_recon.llm.documents import measure_corpus_size
from dispense_recon.llm.tasks import Columns, to_list_array, map_groups, map_text_slices
from dispense_recon.llm.tokens import ID_BYTES, text_encoder
from dispense_recon.llm.words import concat_ranges, segment_sums

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long"
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, doc_ids array<long>, piece_starts array<long>,"
    " piece_lengths array<long>, input_ids array<int>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence format and target size of the independently packed groups."""

    sequence_length: int = 2048
    end_id: int = 1
    pad_id: int = 0
    # Approximate per-group limits on document count and text size; the tighter one applies.
    group_documents: int = 4096
    group_bytes: int = 32 << 20
    seed: int = 0


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    packing: PackingConfig = PackingConfig(),
    carry: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Tokenize documents and bin-pack them into sequences with little padding.

    Each document is terminated with `end_id` and split only if it exceeds the sequence length.
    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens`, `ids` (little-endian uint32), `sequence_id` and `offset` in that sequence. To
    compute the layout without shuffling the tokens, pass a `carry` that maps `ids` to a smaller
    value.

    The result depends on the rows and the seed, not on row order or partitioning. Null or empty
    text encodes to just `end_id`. Every row is packed, including duplicates and rows with a null
    id. Other columns are ignored. Texts are encoded whole, so memory scales with the longest text.
    """
    pieces, groups = _assign_piece_groups(docs, tokenizer_path, packing)
    pieces = pieces.withColumn("ids", carry(F.col("ids")))
    ids_type = pieces.schema["ids"].dataType.simpleString()
    pack_fn = partial(_pack_group, capacity=packing.sequence_length, groups=groups)
    schema = f"{_PIECE_SCHEMA}, ids {ids_type}, sequence_id long, offset long"
    return map_groups(pieces, ["group"], pack_fn, schema)


def pack_into_sequences(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents as in `pack_documents` and assemble the sequences, using a single shuffle.

    Returns `sequence_id`, `n_tokens`, the per-piece arrays `doc_ids`, `piece_starts` and
    `piece_lengths`, and `input_ids` as an integer array, padded as in `assemble_sequences`.
    """
    pieces, groups = _assign_piece_groups(docs, tokenizer_path, packing)
    build_fn = partial(_build_sequences, packing=packing, groups=groups)
    return map_groups(pieces, ["group"], build_fn, _SEQUENCE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Concatenate pieces into training rows: `sequence_id`, `n_tokens`, `piece_lengths` and `ids`.

    `ids` is padded to the sequence length with `pad_id`, unless its length is a power of two.
    """
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        ),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.expr(
        f"int(IF(bit_count(n_tokens) = 1, n_tokens, {packing.sequence_length}))"
    )
    padded_ids = F.rpad(
        ids,
        padded_length * ID_BYTES,
        F.lit(packing.pad_id.to_bytes(ID_BYTES, "little")),
    )
    piece_lengths = F.col("pieces.length").alias("piece_lengths")
    return grouped_df.select(
        "sequence_id", "n_tokens", piece_lengths, padded_ids.alias("ids")
    )


def first_fit(
    lengths: Iterable[int], num_bins: int, capacity: int
) -> Iterator[tuple[int, int]]:
    """Assign each length to the first bin that fits it, yielding the bin index and offset.

    Free space is tracked in a tournament tree whose leaves are the bins and whose inner nodes hold
    the maximum of their children. The search descends left whenever that subtree has enough space.
    """
    num_leaves = 1 << (num_bins - 1).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        yield node - num_leaves, capacity - free_space[node]
        free_space[node] -= length
        while (node := node // 2) and free_space[node] > (
            child_max := max(free_space[2 * node : 2 * node + 2])
        ):
            free_space[node] = child_max


def _assign_piece_groups(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig
) -> tuple[DataFrame, int]:
    """Return the pieces, each with a seeded hash (`lot`) and a `group`, and the group count."""
    corpus_size = measure_corpus_size(docs)
    min_groups = max(
        corpus_size.documents / packing.group_documents,
        corpus_size.text_bytes / packing.group_bytes,
        1,
    )
    groups = math.ceil(min_groups)
    split_fn = partial(
        _split_into_pieces,
        definition=Path(tokenizer_path).read_text("utf-8"),
        packing=packing,
    )
    # Duplicate rows are numbered within each slice to salt the hash and avoid skewed groups.
    texts_df = docs.select(F.col("doc_id").cast("long"), "text").sortWithinPartitions(
        "doc_id", "text"
    )
    pieces = map_text_slices(
        texts_df, split_fn, f"{_PIECE_SCHEMA}, copy long, ids binary"
    )
    piece_hash = F.xxhash64("doc_id", "copy", "start", "ids", F.lit(packing.seed))
    assigned_df = pieces.withColumns(
        {"lot": piece_hash, "group": F.pmod(piece_hash, F.lit(groups))}
    )
    return assigned_df.drop("copy"), groups


def _split_into_pieces(
    docs: pa.RecordBatch, definition: str, packing: PackingConfig
) -> Columns:
    end_token = packing.end_id.to_bytes(ID_BYTES, "little")
    max_length = packing.sequence_length
    encoded = [ids + end_token for ids in text_encoder(definition).encode(docs["text"])]
    token_counts = np.array([len(ids) // ID_BYTES for ids in encoded])
    piece_counts = -(-token_counts // max_length)
    doc_indices = np.repeat(np.arange(len(encoded)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * max_length
    first_seen: dict[tuple, int] = {}
    rows = enumerate(zip(docs["doc_id"].to_pylist(), encoded, strict=True))
    copy_numbers = np.array(
        [index - first_seen.setdefault(row, index) for index, row in rows]
    )
    piece_bytes = max_length * ID_BYTES
    return {
        "doc_id": docs["doc_id"].take(doc_indices),
        "start": starts,
        "length": np.minimum(token_counts[doc_indices] - starts, max_length),
        "doc_tokens": token_counts[doc_indices],
        "copy": copy_numbers[doc_indices],
        "ids": [
            ids[i : i + piece_bytes]
            for ids in encoded
            for i in range(0, len(ids), piece_bytes)
        ],
    }


def _pack_group(pieces: pa.Table, capacity: int, groups: int) -> Columns:
    pieces = pieces.sort_by([("length", "descending"), ("lot", "ascending")])
    assignments = first_fit(pieces["length"].to_pylist(), len(pieces), capacity)
    bin_indices, offsets = np.array(list(assignments)).T
    return {
        **{name: pieces[name] for name in pieces.column_names},
        "sequence_id": bin_indices * groups + pieces["group"][0].as_py(),
        "offset": offsets,
    }


def _build_sequences(pieces: pa.Table, packing: PackingConfig, groups: int) -> Columns:
    """Build one group's padded sequences, sorting row indices so token ids are copied only once."""
    indexed = pieces.drop_columns("ids").append_column(
        "row", pa.array(np.arange(len(pieces)))
    )
    packed = pa.table(_pack_group(indexed, packing.sequence_length, groups))
    packed = packed.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    sequence_ids, piece_counts = np.unique(packed["sequence_id"], return_counts=True)
    token_counts = segment_sums(packed["length"].to_numpy(), piece_counts)
    padded_lengths = np.where(
        np.bitwise_count(token_counts) == 1, token_counts, packing.sequence_length
    )

    input_ids = np.full(padded_lengths.sum(), packing.pad_id, np.int32)
    encoded = pieces["ids"]
    offsets = (
        np.repeat(np.cumsum(padded_lengths) - padded_lengths, piece_counts)
        + packed["offset"].to_numpy()
    )
    for row_index, offset in zip(packed["row"].to_pylist(), offsets, strict=True):
        piece = np.frombuffer(encoded[row_index].as_buffer(), "<u4")
        input_ids[offset : offset + len(piece)] = piece
    list_columns = {
        "doc_ids": "doc_id",
        "piece_starts": "start",
        "piece_lengths": "length",
    }
    return {
        "sequence_id": sequence_ids,
        "n_tokens": token_counts,
        **{
            name: to_list_array(packed[source].combine_chunks(), piece_counts)
            for name, source in list_columns.items()
        },
        "input_ids": to_list_array(input_ids, padded_lengths),
    }
