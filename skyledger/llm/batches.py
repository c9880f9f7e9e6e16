"""Helpers for operators that read texts in Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def ascii_cut_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters and digits and of all other non-ASCII characters, A-Z lower-cased."""
    return text.translate(_LOWER).split() if text else []


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """The column's texts as UTF-8 bytes."""
    return batch.column(column).cast(pa.large_binary()).to_pylist()


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 16_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds a bounded amount of text, or a single row."""
    for batch in batches:
        start, size = 0, 0
        lengths = pa.compute.binary_length(batch.column(column)).to_pylist()
        for i, n in enumerate(lengths):
            if size and size + (n or 0) > most_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        if start < len(lengths):
            yield batch.slice(start)
