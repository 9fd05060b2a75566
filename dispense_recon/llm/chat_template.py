"""Chat template that encodes turns as token ids with a loss mask, and decodes them back.

    <s><<SYS>>rules<</SYS>>[INST]question[/INST][RESP]answer</s>[ROLE]tool[TEXT]result[/ROLE]

Each marker is a special token with a reserved id outside the base vocabulary. The texts between
markers are encoded separately, so no text can produce a special token or merge with adjacent text.
Literal markers inside a text are also escaped, so the rendered string is as unambiguous as the ids.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import regex
import tiktoken

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[RESP]", "</s>"),
}
# Any other role is encoded as plain text between the NAME and TEXT markers.
NAME, TEXT, END = "[ROLE]", "[TEXT]", "[/ROLE]"
MARKERS = (BOS_TOKEN, *chain(*ROLE_MARKERS.values()), NAME, TEXT, END)
TRAINED_ROLE = "assistant"

# The pre-tokenization pattern used by public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ESCAPE_PATTERN = re.compile(rf"\\|(?={'|'.join(map(re.escape, MARKERS))}).")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_OPENING_MARKER = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
# tiktoken's regex engine overflows on runs of one character class far longer than this limit.
# Texts over the limit are pre-tokenized here with the same pattern, which gives the same ids.
_ENCODER_SPLIT_LIMIT = 1 << 15
_PRETOKENIZE_REGEX = regex.compile(SPLIT_PATTERN)


class Segment(NamedTuple):
    """A contiguous span of token ids, and whether it is included in the loss."""

    ids: Sequence[int]
    trained: bool = False


class Turn(NamedTuple):
    """A decoded turn, with the part of its text that is included in the loss."""

    role: str
    text: str
    trained_text: str


def escape(text: str) -> str:
    """Double each backslash, and insert one after the first character of each marker."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def concat_segments(segments: Sequence[Segment]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the segments and return their token ids and loss mask.

    Segment offsets are the prefix sums of the lengths. The mask is the prefix sum of a difference
    array with +1 where a trained segment starts and -1 where it ends.
    """
    offsets = np.cumsum([0, *(len(segment.ids) for segment in segments)])
    trained = np.array([segment.trained for segment in segments], np.int8)
    deltas = np.zeros(offsets[-1] + 1, np.int8)
    np.add.at(deltas, offsets[:-1], trained)
    np.subtract.at(deltas, offsets[1:], trained)
    ids = np.fromiter(
        chain.from_iterable(segment.ids for segment in segments), np.int32, offsets[-1]
    )
    return ids, np.cumsum(deltas[:-1]) > 0


class ChatTemplate:
    """Chat template for a byte-level BPE vocabulary, given as the contents of a `.tiktoken` file."""

    def __init__(self, vocabulary: bytes) -> None:
        entries = map(bytes.split, vocabulary.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._ranks = ranks
        self.first_reserved = max(ranks.values()) + 1
        self.reserved = {
            marker: self.first_reserved + i for i, marker in enumerate(MARKERS)
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.reserved,
        )

    def marker(self, marker: str, trained: bool = False) -> Segment:
        """Return a segment containing a single special token."""
        return Segment([self.reserved[marker]], trained)

    def segments(self, role: str, text: str) -> list[Segment]:
        """Encode one turn. The loss covers only an assistant's text and its closing marker."""
        trained = role == TRAINED_ROLE
        opening, closing = ROLE_MARKERS.get(role, (TEXT, END))
        role_prefix = (
            []
            if role in ROLE_MARKERS
            else [self.marker(NAME), Segment(self._encode(role))]
        )
        content = Segment(self._encode(text), trained)
        return [
            *role_prefix,
            self.marker(opening),
            content,
            self.marker(closing, trained),
        ]

    def render(self, ids: np.ndarray) -> str:
        """Decode token ids to a string, keeping the markers and leaving the text escaped."""
        return self._encoding.decode(ids.tolist())

    def turns(self, ids: np.ndarray, mask: np.ndarray) -> Iterator[Turn]:
        """Decode the turns of a sequence using only its token ids and loss mask."""
        marker_positions = np.flatnonzero(ids >= self.first_reserved).tolist()
        custom_role = ""
        for start, end in zip(marker_positions, marker_positions[1:], strict=False):
            marker = MARKERS[ids[start] - self.first_reserved]
            content_ids = ids[start + 1 : end]
            if marker == NAME:
                custom_role = self._decode(content_ids)
            elif marker == TEXT or marker in _ROLE_BY_OPENING_MARKER:
                trained_text = self._decode(content_ids[mask[start + 1 : end]])
                yield Turn(
                    _ROLE_BY_OPENING_MARKER.get(marker, custom_role),
                    self._decode(content_ids),
                    trained_text,
                )

    def _encode(self, text: str) -> list[int]:
        text = escape(text)
        if len(text) <= _ENCODER_SPLIT_LIMIT:
            return self._encoding.encode_ordinary(text)
        pieces = (match[0] for match in _PRETOKENIZE_REGEX.finditer(text))
        return list(
            chain.from_iterable(map(self._unsplit_encoding.encode_ordinary, pieces))
        )

    @cached_property
    def _unsplit_encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "piece", pat_str="(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        )

    def _decode(self, ids: np.ndarray) -> str:
        return unescape(self.render(ids))


@lru_cache(maxsize=1)
def chat_template(vocabulary: bytes) -> ChatTemplate:
    """Return the template for a vocabulary, cached per worker process."""
    return ChatTemplate(vocabulary)
