"""Read and write a file of token ids in the Zstandard seekable format.

The file contains one Zstandard frame per document, then a skippable frame with the document index, then the seek
table with each frame's sizes and checksum. Any Zstandard tool can decompress it to the raw ids. For random access, a
reader loads the index and seek table from the end of the file and then reads only the frames it needs.
"""

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from daybook.llm import arrays
from daybook.llm.tokens import ID_TYPE

# Magic numbers and layouts of the Zstandard seekable format, version 0.1.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_FOOTER = "<IBI"
_SEEK_ENTRY = np.dtype(
    [("compressed", "<u4"), ("decompressed", "<u4"), ("checksum", "<u4")]
)

_CONTENTS_MAGIC = 0x184D2A50
_CONTENTS_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


class CorruptFileError(ValueError):
    """Raised when a file is truncated or corrupt."""


class SeekableWriter:
    """Appends documents to a stream as little-endian token ids of ``id_bytes`` bytes each."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int, level: int):
        self._stream = stream
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._frames: list[tuple[int, int, int]] = []
        self._contents: list[tuple[int, bool, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Write one document as an independent frame."""
        content = ids.astype(self._id_type).tobytes()
        self._write(self._compressor.compress(content), content)
        self._contents.append((doc_id or 0, doc_id is not None, len(ids)))

    def close(self) -> None:
        """Write the document index and seek table, then close the stream."""
        self._write(
            _build_skippable_frame(
                _CONTENTS_MAGIC, np.array(self._contents, _CONTENTS_ENTRY).tobytes()
            ),
            b"",
        )
        footer = struct.pack(_FOOTER, len(self._frames), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(self._frames, _SEEK_ENTRY).tobytes() + footer,
            )
        )
        self._stream.close()

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(content), _checksum(content)))


class SeekableReader:
    """Random access to a file's documents. ``contents`` lists their ``doc_id``, ``has_id`` and ``n_tokens``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._frames = _read_seek_table(file)
        self._offsets = arrays.lengths_to_bounds(self._frames["compressed"]).tolist()
        index_frame = self._frame(len(self._frames) - 1)
        self.contents = np.frombuffer(
            index_frame, _CONTENTS_ENTRY, offset=struct.calcsize(_SKIPPABLE_HEADER)
        )

    def read(self, positions: Iterable[int]) -> Iterator[np.ndarray]:
        """Yield the token ids of the documents at the given positions in ``contents``, verifying each checksum."""
        for position in positions:
            try:
                content = self._decompressor.decompress(self._frame(position))
            except zstandard.ZstdError as error:
                raise CorruptFileError(
                    f"frame {position} cannot be decompressed"
                ) from error
            if _checksum(content) != self._frames["checksum"][position]:
                raise CorruptFileError(f"frame {position} does not match its checksum")
            yield np.frombuffer(
                content, f"<u{len(content) // self.contents['n_tokens'][position]}"
            ).astype(ID_TYPE)

    def _frame(self, position: int) -> bytes:
        start, end = self._offsets[position : position + 2]
        return self._file.read_at(end - start, start)


def _read_seek_table(file: pa.NativeFile) -> np.ndarray:
    footer_size = struct.calcsize(_FOOTER)
    if (table_end := file.size() - footer_size) >= 0:
        n_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(footer_size, table_end)
        )
        table_size = n_frames * _SEEK_ENTRY.itemsize
        if (magic, flags) == (
            _FOOTER_MAGIC,
            _HAS_CHECKSUMS,
        ) and 0 < table_size <= table_end:
            return np.frombuffer(
                file.read_at(table_size, table_end - table_size), _SEEK_ENTRY
            )
    raise CorruptFileError("the file does not end in a seek table")


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
