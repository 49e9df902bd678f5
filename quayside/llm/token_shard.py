"""Binary shard format for the token ids of consecutive documents.

File layout, in order (all little-endian):

- the concatenated token ids of all documents, unsigned, so that a trainer can memory-map them;
- the document offsets into that array, Elias-Fano encoded;
- the document ids, Elias-Fano encoded;
- a footer with the sizes of those three sections, the bytes per token id, and the magic bytes.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quayside.llm.batches import sizes_to_offsets
from quayside.llm.elias_fano import EliasFano

_FOOTER = "<QQQB7s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_MAGIC = b"QTOKEN1"
_DOCUMENTS_PER_READ = 1024


class ShardWriter:
    """Streams documents into a new shard. Documents must be added in ``doc_id`` order."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int) -> None:
        self._stream, self._id_bytes = stream, id_bytes
        self._doc_ids, self._sizes = [], []
        self.n_docs = self.n_tokens = 0

    def add(
        self, doc_ids: np.ndarray, token_counts: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their token counts and flattened token ids."""
        self._stream.write(token_ids.astype(f"<u{self._id_bytes}").tobytes())
        self._doc_ids.append(doc_ids.copy())
        self._sizes.append(token_counts)
        self.n_docs += len(doc_ids)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the index and the footer."""
        offsets = EliasFano.of(sizes_to_offsets(np.concatenate(self._sizes))).to_bytes()
        doc_ids = EliasFano.of(np.concatenate(self._doc_ids)).to_bytes()
        section_sizes = self.n_tokens * self._id_bytes, len(offsets), len(doc_ids)
        footer = struct.pack(_FOOTER, *section_sizes, self._id_bytes, _MAGIC)
        self._stream.write(offsets + doc_ids + footer)


class ShardReader:
    """Random-access shard reader that keeps only the compressed index in memory."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer = source.read_at(_FOOTER_BYTES, max(source.size() - _FOOTER_BYTES, 0))
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        tokens_size, offsets_size, doc_ids_size, self._id_bytes, _ = struct.unpack(
            _FOOTER, footer
        )
        index = source.read_at(offsets_size + doc_ids_size, tokens_size)
        self._source = source
        self.boundaries = EliasFano.from_bytes(index[:offsets_size])
        self.doc_ids = EliasFano.from_bytes(index[offsets_size:])

    def read(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return doc ids, token offsets in the shard and token ids for documents [start, stop)."""
        offsets = self.boundaries.select(np.arange(start, stop + 1))
        start_byte, stop_byte = (
            int(offset) * self._id_bytes for offset in offsets[[0, -1]]
        )
        token_ids = np.frombuffer(
            self._source.read_at(stop_byte - start_byte, start_byte),
            f"<u{self._id_bytes}",
        )
        return self.doc_ids.select(np.arange(start, stop)), offsets, token_ids

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for start in range(0, self.doc_ids.count, _DOCUMENTS_PER_READ):
            yield self.read(start, min(start + _DOCUMENTS_PER_READ, self.doc_ids.count))
