"""Word tokenization and rolling hashes over word spans. Words are delimited by ASCII whitespace."""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The base of the polynomial hash. It is odd, so it has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C13
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def extract_words(text: Column | str) -> Column:
    """Split text into an array of words. Null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


class Words(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts."""

    vocabulary: pa.Array  # Distinct words.
    codes: np.ndarray  # Vocabulary index of each word.
    counts: np.ndarray  # Number of words in each text.

    @property
    def firsts(self) -> np.ndarray:
        """The offset of each text's first word in `codes`."""
        return np.cumsum(self.counts) - self.counts


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts into dictionary-encoded words. A null text has no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    counts = segment_sums(is_word, token_lists.value_lengths().to_numpy())
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)


def rolling_hashes(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> Iterator[np.ndarray]:
    """Lazily yield two independent 64-bit Rabin-Karp hashes of each word span.

    A span's hash is the polynomial in `_HASH_BASE` whose coefficients are the hashes of its words.
    It is computed from the difference of two prefix sums, so its cost is independent of its length.
    """
    vocabulary_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, vocabulary_bytes)), "<u8"
    )
    powers = np.cumprod(np.full(len(words.codes) + 1, _HASH_BASE, np.uint64))[ends]
    inverse_powers = np.cumprod(
        np.full(len(words.codes), _HASH_BASE_INVERSE, np.uint64)
    )
    prefix_sums = np.zeros(len(words.codes) + 1, np.uint64)
    for word_hashes in digests.reshape(-1, 2).T:
        np.cumsum(word_hashes[words.codes] * inverse_powers, out=prefix_sums[1:])
        yield (prefix_sums[ends] - prefix_sums[starts]) * powers


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive integer segments of the given lengths. An empty segment sums to 0."""
    prefix_sums = np.r_[0, np.cumsum(values, dtype=np.int64)]
    return np.diff(prefix_sums[np.r_[0, np.cumsum(lengths, dtype=np.int64)]])
