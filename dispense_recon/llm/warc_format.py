"""Serialization of WARC 1.1 records and of archives compressed with a Zstandard dictionary.

Archives follow the IIPC's "Zstandard Compression for WARC Files": a skippable frame containing the
dictionary, followed by one frame per record so that each record can be read independently.
"""

import io
import math
import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain

import zstandard

# Magic numbers of the skippable frames for the dictionary and for padding, which readers ignore.
DICTIONARY_MAGIC = 0x184D2A5D
PADDING_MAGIC = 0x184D2A50
SKIPPABLE_HEADER = struct.Struct("<II")

_MAX_DICTIONARY_BYTES = 64 << 10
_MIN_DICTIONARY_BYTES = 1 << 10
_TRAINING_BYTES = 2 << 20
_TRAINING_SAMPLES = 16
_COMPRESSION_LEVEL = 3


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding `Content-Length` and omitting headers set to None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def build_archives(records: Iterable[bytes], archive_bytes: int) -> Iterator[bytes]:
    """Yield archives of about `archive_bytes`, training each dictionary on its first records."""
    records = iter(records)
    while samples := _take_bytes(records, min(_TRAINING_BYTES, archive_bytes)):
        dictionary = _train_dictionary(samples)
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dictionary, write_checksum=True
        )
        dictionary_data = dictionary.as_bytes()
        frames = [
            SKIPPABLE_HEADER.pack(DICTIONARY_MAGIC, len(dictionary_data)),
            dictionary_data,
        ]
        frames += map(compressor.compress, samples)
        remaining_bytes = archive_bytes - sum(map(len, frames))
        yield b"".join(
            chain(
                frames, _take_bytes(map(compressor.compress, records), remaining_bytes)
            )
        )


def read_archive(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, with lowercased names, and its content block.

    The dictionary is optional and may itself be compressed. Raises on corrupt or truncated records.
    """
    source, dictionary = io.BytesIO(archive), None
    if int.from_bytes(archive[:4], "little") == DICTIONARY_MAGIC:
        dictionary_data = source.read(
            SKIPPABLE_HEADER.unpack(source.read(SKIPPABLE_HEADER.size))[1]
        )
        if dictionary_data.startswith(zstandard.FRAME_HEADER):
            dictionary_data = (
                zstandard.ZstdDecompressor().decompressobj().decompress(dictionary_data)
            )
        dictionary = zstandard.ZstdCompressionDict(dictionary_data)
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        source, read_across_frames=True
    )
    stream = io.BufferedReader(reader)
    while version := stream.readline():
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip(" \t")
        block = stream.read(int(headers.get("content-length", 0)))
        if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise ValueError("the archive holds a damaged or incomplete record")
        yield headers, block


def _take_bytes(items: Iterator[bytes], size: int) -> list[bytes]:
    """Consume and return items until their total length reaches `size` or the iterator ends."""
    chunks = []
    while size > 0 and (item := next(items, None)) is not None:
        chunks.append(item)
        size -= len(item)
    return chunks


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Train a dictionary, repeating the records if there are too few samples for the trainer."""
    size = min(
        max(sum(map(len, records)) // 32, _MIN_DICTIONARY_BYTES), _MAX_DICTIONARY_BYTES
    )
    samples = [record[:_TRAINING_BYTES] for record in records]
    samples *= math.ceil(_TRAINING_SAMPLES / len(samples))
    return zstandard.train_dictionary(
        size, samples, k=256, d=8, level=_COMPRESSION_LEVEL, split_point=1.0
    )
