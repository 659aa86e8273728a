"""Cut the texts of an Arrow batch into chunks and handle every distinct chunk once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time, so that memory does not follow the number of rows in a batch.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row ranges of a batch with at most `most` bytes in `column`, or one longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the n + 1 offsets that part them. NULL counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def distinct_chunks(
    data: np.ndarray, offsets: np.ndarray, starts_chunk: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut texts before every byte that `starts_chunk` marks.

    Returns the distinct chunks, the number of its distinct chunk for every chunk in order, and the
    n + 1 positions that part the chunks of one text from the next. An empty text has no chunk.
    """
    marks = starts_chunk(data)
    marks[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(marks)
    ends = np.append(starts, len(data)).astype(np.int64)
    chunks = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    encoded = chunks.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(zero_copy_only=False), np.searchsorted(starts, offsets)
