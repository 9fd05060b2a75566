"""Shared helpers for document operators.

A documents table has an integer `doc_id`, a `text` and any other columns. Both can be null and ids
are not unique, so per-document annotations use a 128-bit join key: the id plus a 64-bit hash of
the text, or two such hashes if the id is null.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispense_recon.operators.bloom import BloomFilter
from dispense_recon.operators.joins import lookup_join

KEY = ("key_id", "key_text")


def key_columns() -> list[Column]:
    """Return the expressions for the two non-null `KEY` columns."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.xxhash64(F.lit(1), "text")).alias("key_id"),
        F.xxhash64("text", doc_id.isNull()).alias("key_text"),
    ]


def wrapped(docs: DataFrame) -> DataFrame:
    """Return `KEY` plus the full row, nested in a `doc` struct to avoid column name collisions."""
    return docs.select(*key_columns(), F.struct("*").alias("doc"))


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Nest each row in a `doc` struct and join it with `annotations` on `KEY`."""
    return lookup_join(wrapped(docs), annotations, KEY, how)


def split_by_annotations(
    docs: DataFrame, annotations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents using a Bloom filter over the materialized `annotations`.

    Returns the possible matches, left-joined with `annotations`, and the remaining rows, both in
    `wrapped` form. The documents are scanned twice, but the remaining rows are never shuffled.
    """
    keyed_docs = wrapped(docs)
    bloom_filter = BloomFilter(annotations, "key_text", annotations.count())
    return lookup_join(
        bloom_filter.passing(keyed_docs), annotations, KEY, "left"
    ), bloom_filter.failing(keyed_docs)


class CorpusSize(NamedTuple):
    """Corpus statistics that operators use to split work into partitions of bounded size."""

    documents: int
    text_bytes: int

    @property
    def words(self) -> int:
        """Estimated word count. At most 3x too low, since a word takes at least two bytes."""
        return self.text_bytes // 6 + self.documents


def measure_corpus_size(docs: DataFrame) -> CorpusSize:
    """Compute the document count and the total text size in bytes."""
    num_documents, text_bytes = docs.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    return CorpusSize(num_documents, text_bytes or 0)
