"""Substring deduplication: remove spans repeated in a corpus, using Rabin-Karp rolling hashes."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispense_recon.llm.documents import KEY, measure_corpus_size, split_by_annotations
from dispense_recon.llm.occurrences import BucketConfig, HashedItems, occurrences
from dispense_recon.llm.tasks import apply_to_texts, settle
from dispense_recon.llm.words import (
    concat_ranges,
    rolling_hashes,
    split_words,
    extract_words,
)

WINDOW_WORDS = 35
# Longer windows allow crafted collisions, because the hashes are computed modulo a power of two.
MAX_WINDOW_WORDS = 255


def strip_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    bucket_config: BucketConfig = BucketConfig(),
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once.

    All occurrences are removed, including repeats within one document, and repeats are detected on
    the original input only. Words are compared exactly, ignoring the whitespace between them.
    Returns, for each row:

    - `doc`: the input row as a struct, regardless of its column names;
    - `removed`: the maximal removed intervals, as half-open word ranges [`start`, `end`);
    - `kept_text`: the remaining text, with its original whitespace.

    Text that is null, empty or shorter than the window is unchanged. Duplicate rows count as
    repeats of each other. Rows with a null or non-unique id are processed like any other document.
    Texts are processed whole, so memory scales with the longest text.
    """
    if not 1 <= window <= MAX_WINDOW_WORDS:
        raise ValueError(
            f"the window must have 1 to {MAX_WINDOW_WORDS} words, not {window}"
        )
    hash_windows = partial(_hash_windows, window=window)
    repeats_df = occurrences(
        docs, hash_windows, measure_corpus_size(docs).words, True, bucket_config
    )
    annotated_df, unchanged_df = split_by_annotations(
        docs, settle(_merged(repeats_df, window), "repeats")
    )
    text = F.col("doc.text")
    removed = F.col("removed")
    stripped_text = apply_to_texts(
        _cut_texts, "string", F.when(removed.isNotNull(), text), removed
    )
    stripped_df = annotated_df.select(
        "doc",
        F.coalesce(removed, F.array()).alias("removed"),
        F.coalesce(stripped_text, text).alias("kept_text"),
    )
    return stripped_df.union(unchanged_df.select("doc", F.array(), text))


def deduplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, min_words: int = 1
) -> DataFrame:
    """Apply `strip_repeated_spans` to `text` and drop documents it shortens below `min_words`."""
    # Filter on the intervals, because filtering on `kept_text` would evaluate the UDF twice.
    removed_count = F.expr(
        "aggregate(removed, 0, (words, span) -> words + span.end - span.start)"
    )
    is_too_short = F.when(
        removed_count > 0, F.size(extract_words("doc.text")) - removed_count < min_words
    )
    retained_df = strip_repeated_spans(docs, window).where(
        ~is_too_short.otherwise(False)
    )
    updated_doc = F.col("doc").withField("text", F.col("kept_text"))
    return retained_df.select(updated_doc.alias("doc")).select("doc.*")


def _hash_windows(texts: pa.Array, window: int) -> HashedItems:
    words = split_words(texts)
    window_counts = np.maximum(words.counts - window + 1, 0)
    starts = concat_ranges(words.firsts, window_counts)
    positions = starts - np.repeat(words.firsts, window_counts)
    return HashedItems(
        window_counts, *rolling_hashes(words, starts, starts + window), positions
    )


def _merged(repeats_df: DataFrame, window: int) -> DataFrame:
    """Merge each document's overlapping or adjacent repeated windows into intervals."""
    starts_df = repeats_df.groupBy(*KEY).agg(
        F.sort_array(F.collect_set("position")).alias("starts")
    )
    first_starts_sql = (
        f"filter(starts, (s, i) -> coalesce(s - get(starts, i - 1) > {window}, true))"
    )
    last_starts_sql = (
        f"filter(starts, (s, i) -> coalesce(get(starts, i + 1) - s > {window}, true))"
    )
    interval_sql = f"(a, b) -> named_struct('start', a, 'end', b + {window})"
    return starts_df.selectExpr(
        *KEY,
        f"zip_with({first_starts_sql}, {last_starts_sql}, {interval_sql}) AS removed",
    )


def _cut_texts(texts: pa.Array, removed: pa.Array) -> list[bytes | None]:
    pairs = zip(texts.cast(pa.binary()).to_pylist(), removed.to_pylist(), strict=True)
    return [
        None if text is None else _remove_intervals(text, intervals)
        for text, intervals in pairs
    ]


def _remove_intervals(text: bytes, intervals: list[dict[str, int]]) -> bytes:
    """Remove each interval and its trailing whitespace, or leading whitespace if it ends the text."""
    byte_values = np.frombuffer(text, np.uint8)
    is_whitespace = np.r_[
        True, (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    ]
    word_starts = np.r_[
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    ]
    byte_offsets = word_starts[
        [
            bound
            for interval in intervals
            for bound in (interval["start"], interval["end"])
        ]
    ]
    segments = [
        text[start:end]
        for start, end in np.r_[0, byte_offsets, len(text)].reshape(-1, 2)
    ]
    return b"".join(segments) if segments[-1] else b"".join(segments).rstrip()
