"""Count hashes across a corpus to separate unique items from duplicates.

A corpus has about as many hashed windows or shingles as words, so one Spark row per hash would be
several times the corpus size. Entries are instead packed into binary blocks, one row per block,
and shuffled into buckets of bounded size so that equal hashes are colocated.

Entries are deduplicated by hash at every stage, including map-side before the first shuffle, so
even a hot key covering a third of the corpus causes no skew. Each task writes to at most `fan_out`
buckets, which keeps blocks large. If more buckets are needed, entries are radix-partitioned over
several shuffles, each resolving one digit of the bucket id: one shuffle for up to 3 GB of text,
two for up to 3 TB and three for up to 3 PB.

The bucket id comes from a second, independent hash. Each entry is therefore compared with a bounded
number of others, and the false-positive rate is about 1 in 10**13 regardless of corpus size.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame

from dispense_recon.llm.documents import KEY, key_columns
from dispense_recon.llm.tasks import Columns, map_groups, map_text_slices

# `counted` marks an entry already reported as a duplicate, kept only to flag its hash as repeated.
_ENTRY_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("bucket", "<u4"),
        ("counted", "?"),
        ("key_id", "<i8"),
        ("key_text", "<i8"),
        ("position", "<i4"),
    ]
)
_HASH_BYTES = _ENTRY_DTYPE["hash"].itemsize
_BLOCK_SCHEMA = "bucket long, found boolean, hashes binary, details binary"
_OCCURRENCE_SCHEMA = "key_id long, key_text long, position int"


class HashedItems(NamedTuple):
    """Hashed items extracted from a batch of texts, flattened in text order."""

    counts: np.ndarray  # Number of items per text.
    hashes: np.ndarray
    second_hashes: np.ndarray
    positions: np.ndarray | int


@dataclass(frozen=True)
class BucketConfig:
    """Partitioning settings for the count. They do not affect the result."""

    entries: int = 500_000
    fan_out: int = 1024


def occurrences(
    docs: DataFrame,
    extract: Callable[[pa.Array], HashedItems],
    estimated_items: int,
    repeated: bool,
    config: BucketConfig = BucketConfig(),
) -> DataFrame:
    """Return the document key and `position` of duplicate items if `repeated`, else unique items.

    `extract` returns the items in a batch of texts. `estimated_items` is their approximate total.
    """
    target_buckets = max(
        estimated_items / config.entries,
        docs.sparkSession.sparkContext.defaultParallelism,
        2,
    )
    num_shuffles = math.ceil(math.log(target_buckets, config.fan_out))
    counter = _OccurrenceCounter(
        extract, math.ceil(target_buckets ** (1 / num_shuffles)), num_shuffles, repeated
    )
    # Sort so that a retried task forms the same batches and therefore emits the same blocks.
    texts = docs.select(*key_columns(), "text").sortWithinPartitions(*KEY)
    blocks = map_text_slices(texts, counter.deal_hashes, _BLOCK_SCHEMA)
    for digit in range(1, num_shuffles):
        blocks = map_groups(
            blocks, ["bucket"], partial(counter.deal_again, digit=digit), _BLOCK_SCHEMA
        )
    return map_groups(blocks, ["bucket"], counter.count_hashes, _OCCURRENCE_SCHEMA)


@dataclass(frozen=True)
class _OccurrenceCounter:
    """The partitioning and counting stages. Bucket ids have `digits` digits in base `radix`."""

    extract: Callable[[pa.Array], HashedItems]
    radix: int
    digits: int
    repeated: bool

    def deal_hashes(self, batch: pa.RecordBatch) -> Columns:
        items = self.extract(batch["text"])
        entries = np.zeros(len(items.hashes), _ENTRY_DTYPE)
        entries["hash"], entries["position"] = items.hashes, items.positions
        entries["bucket"] = (items.second_hashes >> 16) % self.radix**self.digits
        for name in KEY:
            entries[name] = np.repeat(batch[name].to_numpy(), items.counts)
        initial_bucket = (
            xxhash.xxh3_64_intdigest(batch["key_id"].to_numpy())
            % self.radix**self.digits
        )
        return self._deal(*_deduplicate_entries(entries), initial_bucket, 0)

    def deal_again(self, blocks: pa.Table, digit: int) -> Columns:
        return self._deal(*_merge_blocks(blocks), blocks["bucket"][0].as_py(), digit)

    def count_hashes(self, blocks: pa.Table) -> Columns:
        distinct, duplicates = _merge_blocks(blocks)
        selected = (
            duplicates if self.repeated else distinct.compress(~distinct["counted"])
        )
        return {
            name: np.ascontiguousarray(selected[name]) for name in (*KEY, "position")
        }

    def _deal(
        self, distinct: np.ndarray, duplicates: np.ndarray, bucket: int, digit: int
    ) -> Columns:
        """Partition entries into blocks, setting one digit of `bucket` from their final bucket id."""
        place_value = self.radix**digit
        digit_values = (distinct["bucket"] // place_value % self.radix).astype(
            np.uint16
        )
        end_offsets = np.cumsum(np.bincount(digit_values))
        parts = np.split(
            distinct.take(np.argsort(digit_values, kind="stable")), end_offsets[:-1]
        )
        base_bucket = bucket - bucket // place_value % self.radix * place_value
        blocks = [
            (base_bucket + value * place_value, False, part)
            for value, part in enumerate(parts)
        ]
        if self.repeated:
            blocks.append((bucket, True, duplicates))
        blocks = [block for block in blocks if len(block[2])]
        compress = zstandard.ZstdCompressor(level=1).compress
        return {
            "bucket": [target for target, _, _ in blocks],
            "found": [is_duplicate for _, is_duplicate, _ in blocks],
            "hashes": [
                None if is_duplicate else part["hash"].tobytes()
                for _, is_duplicate, part in blocks
            ],
            "details": [compress(_delta_encode(part)) for _, _, part in blocks],
        }


def _deduplicate_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one entry per hash, and all entries newly identified as duplicates."""
    hashes = np.ascontiguousarray(entries["hash"])
    order = np.argsort(hashes)
    ties = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_redundant = np.zeros(len(entries), bool)
    is_redundant[order[ties + 1]] = True
    is_duplicate = is_redundant.copy()
    is_duplicate[order[ties]] = True
    duplicates = entries.compress(is_duplicate & ~entries["counted"])
    entries["counted"] |= is_duplicate
    return entries.compress(~is_redundant), duplicates


def _merge_blocks(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge a bucket's blocks into distinct entries and duplicates, including earlier stages'."""
    rows = blocks.to_pylist()
    distinct, duplicates = _deduplicate_entries(
        _decode_blocks([row for row in rows if not row["found"]])
    )
    return distinct, np.concatenate(
        [duplicates, _decode_blocks([row for row in rows if row["found"]])]
    )


def _delta_encode(entries: np.ndarray) -> bytes:
    """Delta-encode the non-hash fields bytewise against the previous entry, giving mostly zeros."""
    details = entries.view(np.uint8).reshape(len(entries), -1)[:, _HASH_BYTES:]
    return np.diff(np.ascontiguousarray(details.T), prepend=np.uint8(0)).tobytes()


def _decode_blocks(blocks: list[Mapping]) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    parts = [np.empty((0, _ENTRY_DTYPE.itemsize), np.uint8)]
    for block in blocks:
        deltas = np.frombuffer(decompress(block["details"]), np.uint8)
        details = (
            deltas.reshape(_ENTRY_DTYPE.itemsize - _HASH_BYTES, -1)
            .cumsum(axis=1, dtype=np.uint8)
            .T
        )
        hashes = np.frombuffer(
            block["hashes"] or bytes(len(details) * _HASH_BYTES), np.uint8
        )
        parts.append(np.hstack([hashes.reshape(-1, _HASH_BYTES), details]))
    return np.concatenate(parts).reshape(-1).view(_ENTRY_DTYPE)
