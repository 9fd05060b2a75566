"""Encode texts to token ids using a public tokenizer's vocabulary file.

The file is read on the driver and serialized with the tasks, so executors need no local copy.
"""

import os
from array import array
from functools import lru_cache, partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dispense_recon.llm.tasks import to_list_array
from dispense_recon.llm.words import split_words

ID_BYTES = 4

# Limits for the per-worker word cache: number of entries, and word length in characters.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
# Storing the cache as Arrow columns takes a fifth of the memory of a dict.
_WORD_IDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
# A word's `Encoding` object is far larger than its ids, so encode in small batches.
_ENCODE_BATCH_SIZE = 1024
_WHITESPACE_PROBE = " It's one,  two\t3\r\n\nFOUR.\x0b(é)\x0c5 "


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class TextEncoder:
    """Encodes texts exactly as a `tokenizers` definition does, without adding special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. In
    that case each word is encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _WORD_IDS_SCHEMA.empty_table()
        text_ids, *word_ids = self._encode(
            [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
        )
        self._drops_spaces = text_ids == b"".join(word_ids)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as little-endian uint32 bytes. Null text yields no ids."""
        if not self._drops_spaces:
            return self._encode(texts.fill_null("").to_pylist())
        words = split_words(texts)
        ids = self._encode_words(words.vocabulary).take(words.codes)
        return pc.binary_join(to_list_array(ids, words.counts), b"").to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct `words`, caching new words until the cache is full."""
        match_indices = pc.index_in(self._known["word"], words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.setdiff1d(
            np.arange(len(words)), hit_indices, assume_unique=True
        )
        uncached_words = words.take(miss_indices)
        new_entries = pa.table(
            [uncached_words, self._encode(uncached_words.to_pylist())],
            schema=_WORD_IDS_SCHEMA,
        )
        entries = pa.concat_tables(
            [self._known.filter(match_indices.is_valid()), new_entries]
        )
        if free_slots := _MAX_CACHED_WORDS - len(self._known):
            cacheable = new_entries.filter(
                pc.less_equal(
                    pc.utf8_length(new_entries["word"]), _MAX_CACHED_WORD_LENGTH
                )
            )
            self._known = pa.concat_tables(
                [self._known, cacheable[:free_slots]]
            ).combine_chunks()
        return (
            entries["ids"]
            .combine_chunks()
            .take(np.argsort(np.r_[hit_indices, miss_indices]))
        )

    def _encode(self, texts: list[str]) -> list[bytes]:
        encode_batch = partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        encodings = chain.from_iterable(
            map(encode_batch, batched(texts, _ENCODE_BATCH_SIZE))
        )
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the worker's cached encoder for `definition`, reusing its word cache across tasks."""
    return TextEncoder(definition)
