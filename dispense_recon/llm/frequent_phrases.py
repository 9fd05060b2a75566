"""Frequent phrase counting using set-oriented mining.

Implements SETM (Houtsma and Swami, 1995). For each phrase length:

1. Materialize the *occurrence relation* (piece, position, phrase), sorted by piece and position.
   A *piece* is a clause: the text between two clause delimiters.
2. Count each phrase across the corpus and assign ids to the frequent ones.
3. Semi-join with the frequent phrases to filter the occurrences.
4. Self-join the remaining occurrences (a merge join on the same piece and the next position) to
   get the relation for the next length. A phrase is therefore only counted if both its *head* (all
   but the last word) and its *tail* (all but the first) are frequent, and those two ids uniquely
   identify it.

One Spark row per occurrence would be many times larger than the text, so a relation is stored in
*blocks* of whole documents, one row per block. Each block holds pre-aggregated counts of its
distinct phrases (`tallies`), and only these are expanded into rows for aggregations and joins.
Even a very common phrase yields only one such row per block.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispense_recon.llm.tasks import Columns, map_partitions, map_text_slices, settle
from dispense_recon.operators.joins import lookup_join

NO_LANGUAGE = "und"
# Phrases never span a clause delimiter. Word delimiters only separate words.
CLAUSE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"

_IS_CLAUSE_DELIMITER = np.isin(np.arange(256), list(CLAUSE_DELIMITERS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(CLAUSE_DELIMITERS + WORD_DELIMITERS))

_BLOCK_SCHEMA = "occurrences binary, tallies binary"
# For unigrams, `head` holds the language and `tail` holds the word itself.
_WORD_COUNTS_SCHEMA = "block long, code int, head string, tail string, count long"
_PHRASE_COUNTS_SCHEMA = "block long, code int, head long, tail long, count long"
_PHRASE_KEY = ["head", "tail"]
# Block rows are megabytes each, and by default Parquet buffers 100 rows before its first size check.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "compression": "none",
}


class PhraseCounts(NamedTuple):
    """`phrases` has `lang`, `words` and `count`; `totals` has the word count `n` per `lang`."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame, max_length: int = 3, min_count: int = 10
) -> PhraseCounts:
    """Count phrases of 1 to `max_length` words that occur at least `min_count` times in a language.

    ASCII letters are lowercased. Overlapping occurrences and those in duplicate rows all count.
    A null `text` is treated as empty and a null `lang` as `und`; other columns are ignored. Counts
    are exact. Texts are processed whole, so memory use is proportional to the longest text.
    """
    if max_length < 1 or min_count < 1:
        raise ValueError("a phrase needs a word and an occurrence")
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    blocks = _materialize_blocks(
        map_text_slices(texts, _build_unigram_block, _BLOCK_SCHEMA)
    )
    block_counts = _read_block_counts(blocks, _WORD_COUNTS_SCHEMA)
    totals = block_counts.groupBy(F.col("head").alias("lang")).agg(
        F.sum("count").alias("n")
    )
    frequent = _find_frequent_phrases(block_counts, min_count)
    phrase_dfs = [
        frequent.selectExpr("id", "head AS lang", "array(tail) AS words", "count")
    ]
    for _ in range(1, max_length):
        blocks = _materialize_blocks(_extend_phrases(blocks, block_counts, frequent))
        block_counts = _read_block_counts(blocks, _PHRASE_COUNTS_SCHEMA)
        frequent = _find_frequent_phrases(block_counts, min_count)
        phrase_dfs.append(_resolve_phrase_words(frequent, phrase_dfs[-1]))
    return PhraseCounts(
        reduce(DataFrame.union, phrase_dfs).drop("id"), settle(totals, "word-totals")
    )


def _materialize_blocks(blocks: DataFrame) -> DataFrame:
    blocks_with_id = blocks.withColumn("block", F.monotonically_increasing_id())
    return settle(blocks_with_id, "occurrences", **_LARGE_ROW_PARQUET_OPTIONS)


def _read_block_counts(blocks: DataFrame, schema: str) -> DataFrame:
    return map_partitions(
        blocks.select("block", "tallies"), _unpack_block_counts, schema
    )


def _find_frequent_phrases(block_counts: DataFrame, min_count: int) -> DataFrame:
    counts = block_counts.groupBy(*_PHRASE_KEY).agg(F.sum("count").alias("count"))
    frequent = counts.where(F.col("count") >= min_count)
    return settle(
        frequent.withColumn("id", F.monotonically_increasing_id()), "frequent-phrases"
    )


def _extend_phrases(
    blocks: DataFrame, block_counts: DataFrame, frequent: DataFrame
) -> DataFrame:
    """Build the occurrence blocks for phrases that are one word longer.

    A partition has far fewer frequent phrases than block counts, so a shuffle hash join builds on
    the former and avoids sorting. The semi-join is materialized to release its shuffle data before
    the occurrences are shuffled.
    """
    frequent_codes = block_counts.join(
        frequent.hint("shuffle_hash"), _PHRASE_KEY
    ).select("block", "code", "id")
    frequent_codes = settle(frequent_codes, "kept-tallies", compression="zstd")
    grouped_blocks = blocks.selectExpr("block AS number", "occurrences").groupBy(
        "number"
    )
    return grouped_blocks.cogroup(frequent_codes.groupBy("block")).applyInArrow(
        _extend_block, _BLOCK_SCHEMA
    )


def _resolve_phrase_words(frequent: DataFrame, shorter_phrases: DataFrame) -> DataFrame:
    """Resolve the head and tail ids of each frequent phrase to its language and words."""
    heads = shorter_phrases.selectExpr("id AS head", "lang", "words").hint("merge")
    tails = shorter_phrases.selectExpr(
        "id AS tail", "element_at(words, -1) AS last"
    ).hint("merge")
    joined = lookup_join(lookup_join(frequent, heads, ["head"]), tails, ["tail"])
    resolved = joined.selectExpr(
        "id", "lang", "array_append(words, last) AS words", "count"
    )
    return settle(resolved, "spelt-phrases")


def _build_unigram_block(docs: pa.RecordBatch) -> Columns:
    """Build a block of unigrams. All delimiters are ASCII, so texts are tokenized as bytes."""
    texts = pc.ascii_lower(docs["text"].fill_null("")).cast(pa.binary())
    text_bytes = np.frombuffer(b"\n".join([b"", *texts.to_pylist(), b""]), np.uint8)
    in_word = _IS_WORD_BYTE[text_bytes]
    starts, ends = (np.flatnonzero(np.diff(in_word)) + 1).reshape(-1, 2).T
    clause_ids = np.searchsorted(
        np.flatnonzero(_IS_CLAUSE_DELIMITER[text_bytes]), starts
    )
    positions = np.arange(len(starts)) - np.searchsorted(clause_ids, clause_ids)
    doc_indices = np.searchsorted(
        np.cumsum(pc.binary_length(texts).to_numpy() + 1), starts
    )

    buffers = map(
        pa.py_buffer, (np.r_[0, np.cumsum(ends - starts)], text_bytes[in_word])
    )
    words = pa.LargeStringArray.from_buffers(len(starts), *buffers).cast(pa.string())
    languages = docs["lang"].dictionary_encode().take(doc_indices)
    return _build_block(clause_ids, positions, languages, words.dictionary_encode())


def _extend_block(block: pa.Table, kept: pa.Table) -> pa.Table:
    """Filter to occurrences of frequent phrases and join each with the one at the next position."""
    clause_ids, positions, codes = (
        column.to_numpy() for column in _unpack_columns(block["occurrences"][0])
    )
    code_to_index = np.full(codes.max(initial=-1) + 1, -1, np.int32)
    code_to_index[kept["code"].to_numpy()] = np.arange(len(kept))
    frequent_rows = np.flatnonzero(code_to_index[codes] >= 0)
    clause_ids = clause_ids[frequent_rows]
    positions = positions[frequent_rows]
    phrases = code_to_index[codes[frequent_rows]]

    # This is a self-join of a sorted relation, so a row can only match the row right after it.
    left = np.flatnonzero(
        (clause_ids[:-1] == clause_ids[1:]) & (positions[:-1] + 1 == positions[1:])
    )
    ids = kept["id"].combine_chunks()
    heads, tails = (
        pa.DictionaryArray.from_arrays(phrases[side], ids) for side in (left, left + 1)
    )
    return pa.table(_build_block(clause_ids[left], positions[left], heads, tails))


def _build_block(
    clause_ids: np.ndarray,
    positions: np.ndarray,
    heads: pa.DictionaryArray,
    tails: pa.DictionaryArray,
) -> Columns:
    """Serialize sorted occurrences and their counts. `code` is the phrase's index in `tallies`."""
    num_tails = max(len(tails.dictionary), 1)
    keys = (
        heads.indices.to_numpy().astype(np.int64) * num_tails + tails.indices.to_numpy()
    )
    unique_keys, codes, counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    occurrences = {"piece": clause_ids, "position": positions, "code": codes}
    block_counts = {
        "head": heads.dictionary.take(unique_keys // num_tails),
        "tail": tails.dictionary.take(unique_keys % num_tails),
        "count": counts,
    }
    occurrences_int32 = {
        name: column.astype(np.int32) for name, column in occurrences.items()
    }
    return {
        "occurrences": [_pack_columns(occurrences_int32)],
        "tallies": [_pack_columns(block_counts)],
    }


def _unpack_block_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for block_id, packed in zip(
            batch["block"].to_pylist(), batch["tallies"], strict=True
        ):
            head, tail, count = _unpack_columns(packed)
            index_columns = {
                "block": np.full(len(count), block_id),
                "code": np.arange(len(count)),
            }
            yield {**index_columns, "head": head, "tail": tail, "count": count}


def _pack_columns(columns: Columns) -> bytes:
    """Serialize columns to Parquet bytes.

    Sorted integers use delta encoding and other integers byte stream split, which compresses best.
    """
    table = pa.table(columns)
    sink = pa.BufferOutputStream()
    encodings = {
        field.name: (
            "DELTA_BINARY_PACKED" if field.name == "piece" else "BYTE_STREAM_SPLIT"
        )
        for field in table.schema
        if pa.types.is_integer(field.type)
    }
    pq.write_table(
        table, sink, compression="zstd", use_dictionary=False, column_encoding=encodings
    )
    return sink.getvalue().to_pybytes()


def _unpack_columns(packed: pa.BinaryScalar) -> list[pa.Array]:
    table = pq.ParquetFile(pa.BufferReader(packed.as_buffer())).read(use_threads=False)
    return [column.combine_chunks() for column in table.columns]
