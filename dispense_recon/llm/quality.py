"""Quality filters for short and repetitive texts, using suffix arrays to detect repeats."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispense_recon.llm.suffix_arrays import longest_repeat_lengths
from dispense_recon.llm.tasks import apply_to_texts, to_list_array, slices
from dispense_recon.llm.words import Words, split_words, segment_sums

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " covered_words long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>"
)
# Sorting is fastest when the arrays fit in the CPU cache.
_SORT_BATCH_BYTES = 256 << 10


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Lengths are in words, and a value equal to its threshold passes."""

    # Base rules: minimum word count and maximum percentage of words in repeated n-grams.
    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    # Maximal-repeat rules: limits on coverage by long repeats and on the longest repeat.
    min_repeat_words: int = 5
    max_covered_percent: int = 40
    max_repeat_words: int = 200


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics and evaluate the rules per document, without a shuffle.

    Returns one row per input row, including duplicates, with `doc_id` and:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a phrase that occurs at least twice in the text;
    - `repeat_spans`: the union of all occurrences of maximal repeats of `min_repeat_words` or more,
      as half-open word ranges [`start`, `end`), and `covered_words`, their total length;
    - `longest_repeat`: length of the longest repeated word sequence. Occurrences may overlap;
    - `base_failed`, and `kept`, which requires passing both the base and maximal-repeat rules.

    Null or empty text gets 0 for every metric and fails the base rules. Texts are processed whole,
    so memory scales with the longest text. Other columns are ignored, and null ids pass through.
    """
    metrics_df = docs.select("doc_id", _quality_metrics_column(rules).alias("measures"))
    return metrics_df.select(
        "doc_id",
        "measures.*",
        _fails_base_rules(F.col("measures"), rules).alias("base_failed"),
        _passes_quality_rules(F.col("measures"), rules).alias("kept"),
    )


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that `assess_quality` marks as `kept`, with all columns unchanged."""
    return docs.where(_passes_quality_rules(_quality_metrics_column(rules), rules))


def _fails_base_rules(metrics: Column, rules: QualityRules) -> Column:
    exceeds_phrase_limit = (
        100 * metrics.n_repeat_words > rules.max_phrase_percent * metrics.n_words
    )
    return (metrics.n_words < rules.min_words) | exceeds_phrase_limit


def _passes_quality_rules(metrics: Column, rules: QualityRules) -> Column:
    return (
        ~_fails_base_rules(metrics, rules)
        & (100 * metrics.covered_words <= rules.max_covered_percent * metrics.n_words)
        & (metrics.longest_repeat <= rules.max_repeat_words)
    )


def _quality_metrics_column(rules: QualityRules) -> Column:
    return apply_to_texts(
        partial(_measure_texts, rules=rules), _METRICS_SCHEMA, F.col("text")
    )


def _measure_texts(texts: pa.Array, rules: QualityRules) -> pa.Array:
    return pa.concat_arrays(
        [
            _compute_metrics(texts[chunk], rules)
            for chunk in slices(texts, _SORT_BATCH_BYTES)
        ]
    )


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    words = split_words(texts)
    raw_texts = texts.fill_null("").cast(pa.binary()).to_pylist()
    segment_lengths = words.counts + 1
    text_offsets = np.cumsum(segment_lengths) - segment_lengths
    repeat_lengths = longest_repeat_lengths(_concatenate_texts(words))
    coverage_mask = _repeat_coverage_mask(repeat_lengths, rules.min_repeat_words)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    metrics = {
        "n_words": words.counts,
        "word_chars": segment_sums(word_lengths[words.codes], words.counts),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in raw_texts],
        "n_repeat_words": segment_sums(
            _repeat_coverage_mask(repeat_lengths, rules.phrase_words), segment_lengths
        ),
        "covered_words": segment_sums(coverage_mask, segment_lengths),
        "longest_repeat": np.maximum.reduceat(repeat_lengths, text_offsets),
        "repeat_spans": _mask_to_spans(coverage_mask, text_offsets),
    }
    return pa.record_batch(metrics).to_struct_array()


def _concatenate_texts(words: Words) -> np.ndarray:
    """Concatenate the texts' word codes, giving each text a disjoint alphabet and end sentinel."""
    alphabet_size = len(words.vocabulary) + 1
    symbols = np.insert(words.codes + 1, np.cumsum(words.counts), 0)
    return symbols + np.repeat(
        np.arange(len(words.counts)) * alphabet_size, words.counts + 1
    )


def _repeat_coverage_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the positions covered by a repeat of at least `min_length` words."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            np.where(repeat_lengths >= min_length, positions + repeat_lengths, 0)
        )
        > positions
    )


def _mask_to_spans(mask: np.ndarray, text_offsets: np.ndarray) -> pa.ListArray:
    starts, ends = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
    text_indices = np.searchsorted(text_offsets, starts, side="right") - 1
    spans = pa.record_batch(
        {
            "start": starts - text_offsets[text_indices],
            "end": ends - text_offsets[text_indices],
        }
    )
    return to_list_array(
        spans.to_struct_array(), np.bincount(text_indices, minlength=len(text_offsets))
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
