"""Read and write the ``.warc.zst`` container: an optional dictionary, then one Zstandard frame per record.

The dictionary is stored in a skippable frame at the start of the file and may itself be compressed. Other
skippable frames may appear between records and are ignored. See RFC 8878 and the IIPC's "Zstandard
Compression for WARC Files".
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for data frames, the dictionary frame and the sixteen skippable frame variants.
DATA_MAGIC = struct.pack("<I", 0xFD2FB528)
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
SKIPPABLE_MAGICS = [struct.pack("<I", 0x184D2A50 + variant) for variant in range(16)]

EMPTY_FRAME = SKIPPABLE_MAGICS[0] + bytes(4)

# Readers must accept dictionaries of up to 8 MiB, and may reject larger ones.
MAX_DICTIONARY_BYTES = 8 * 1024 * 1024

DICTIONARY_BYTES = 32 * 1024
TRAINING_BYTES = 1024 * 1024
READ_BYTES = 16 * 1024

# Decompression bomb guard: a frame can expand 30,000x. Past this size, its expected length limits buffering.
TRUSTED_BYTES = 16 * 1024 * 1024

# Sizes of the frame prefix (magic number and descriptor), block header and checksum.
PREFIX_BYTES = 5
BLOCK_HEADER_BYTES = 3
CHECKSUM_BYTES = 4
RLE_BLOCK_TYPE = 1


class Frame(NamedTuple):
    """A frame's byte range in the file, with either its decompressed ``content`` or an ``error``."""

    offset: int
    size: int
    content: bytes | None = None
    error: str | None = None


def write_frames(records: Iterable[bytes], level: int = 3) -> Iterator[bytes]:
    """Yield the frames of one archive, training a dictionary on the first records if there are enough."""
    records, samples, n_bytes = iter(records), [], 0
    while n_bytes < TRAINING_BYTES and (record := next(records, None)) is not None:
        samples.append(record)
        n_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            min(DICTIONARY_BYTES, n_bytes // 16), samples, k=256, d=8, f=16
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
            dictionary.as_bytes()
        )
        yield DICTIONARY_MAGIC + struct.pack(
            "<I", len(compressed_dict)
        ) + compressed_dict
    yield from map(
        zstandard.ZstdCompressor(level, dictionary, write_checksum=True).compress,
        chain(samples, records),
    )


def _build_decompressor(dict_data: bytes) -> zstandard.ZstdDecompressor:
    if dict_data.startswith(DATA_MAGIC):
        dict_data = (
            zstandard.ZstdDecompressor()
            .stream_reader(dict_data)
            .read(MAX_DICTIONARY_BYTES + 1)
        )
    if len(dict_data) > MAX_DICTIONARY_BYTES:
        raise zstandard.ZstdError("the dictionary is too large")
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))


def _find_next_data_frame(archive: BinaryIO, offset: int) -> int:
    """Resync after a corrupt frame: return the offset of the next data magic number, or the end of the file."""
    while True:
        archive.seek(offset)
        chunk = archive.read(READ_BYTES)
        if DATA_MAGIC in chunk:
            return offset + chunk.index(DATA_MAGIC)
        if len(chunk) < READ_BYTES:
            return offset + len(chunk)
        offset += READ_BYTES - len(DATA_MAGIC) + 1


def _iter_frame_parts(archive: BinaryIO, offset: int) -> Iterator[bytes]:
    """Yield a frame's header, blocks and possible checksum bytes. Each part decompresses to at most 128 KiB."""
    archive.seek(offset)
    prefix = archive.read(PREFIX_BYTES)
    is_last = False
    yield prefix + archive.read(
        zstandard.frame_header_size(prefix.ljust(PREFIX_BYTES)) - PREFIX_BYTES
    )
    while not is_last and (header := archive.read(BLOCK_HEADER_BYTES)):
        fields = int.from_bytes(header, "little")
        is_last = fields & 1
        block_type = fields >> 1 & 3
        size = fields >> 3
        yield header + archive.read(1 if block_type == RLE_BLOCK_TYPE else size)
    yield archive.read(CHECKSUM_BYTES)


def _read_data_frame(
    archive: BinaryIO,
    offset: int,
    decompressor: zstandard.ZstdDecompressor,
    expected_bytes: Callable[[bytes], float],
) -> Frame:
    stream = decompressor.decompressobj()
    content = bytearray()
    limit = None
    try:
        for part in _iter_frame_parts(archive, offset):
            if limit is None and len(content) > TRUSTED_BYTES:
                limit = expected_bytes(bytes(content))
            decompressed = stream.decompress(part)
            if limit is None or len(content) <= limit:
                content += decompressed
            if stream.eof:
                return Frame(
                    offset,
                    archive.tell() - len(stream.unused_data) - offset,
                    bytes(content),
                )
    except zstandard.ZstdError:
        error = "bad_frame"
    else:
        error = "truncated"
    return Frame(
        offset, _find_next_data_frame(archive, offset + 1) - offset, error=error
    )


def read_frames(
    archive: BinaryIO, expected_bytes: Callable[[bytes], float] = lambda _: math.inf
) -> Iterator[Frame]:
    """Decompress a seekable archive frame by frame, reporting corrupt frames and continuing past them.

    ``expected_bytes`` takes the start of a large frame's content and returns its expected length. For an
    oversized frame, only enough content is buffered to show that it exceeds that length.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    file_size = archive.seek(0, 2)
    while offset < file_size:
        archive.seek(offset)
        magic = archive.read(4)
        size = 8 + int.from_bytes(archive.read(4), "little")
        is_dictionary = offset == 0 and magic == DICTIONARY_MAGIC
        if is_dictionary and size > file_size:
            yield Frame(offset, file_size, error="truncated")
        elif is_dictionary:
            try:
                decompressor = _build_decompressor(
                    archive.read(min(size - 8, MAX_DICTIONARY_BYTES + 1))
                )
            except zstandard.ZstdError:
                yield Frame(offset, size, error="bad_dictionary")
        elif magic not in SKIPPABLE_MAGICS or offset + size > file_size:
            yield (
                frame := _read_data_frame(archive, offset, decompressor, expected_bytes)
            )
            size = frame.size
        offset += size
