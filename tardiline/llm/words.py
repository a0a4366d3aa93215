"""Split batches of texts into words, with configurable separators and optional lowercasing."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tardiline.llm import arrays


def build_byte_table(separators: bytes = b"", lower_case: bool = False) -> np.ndarray:
    """Build a byte translation table so that `separators`, which must be ASCII, delimit words as whitespace does."""
    byte_table = np.arange(256, dtype=np.uint8)
    byte_table = arrays.lower_ascii_bytes(byte_table) if lower_case else byte_table
    byte_table[list(separators)] = ord(" ")
    return byte_table


@dataclass(frozen=True)
class WordSpans:
    """Word spans over `data`, which keeps the texts' original byte positions. `offsets` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_table: np.ndarray | None = None) -> Self:
        """Split non-null texts on whitespace, after applying an optional table from `build_byte_table`."""
        data, text_offsets = arrays.flat_bytes(texts)
        data = data if byte_table is None else byte_table.take(data)
        starts, lengths, offsets = arrays.word_spans(data, text_offsets)
        return cls(data, starts, starts + lengths, offsets)

    def spelled(self) -> pa.LargeBinaryArray:
        """Return the bytes of each word."""
        gap_and_word_offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return arrays.binary_array(self.data, gap_and_word_offsets).take(
            np.arange(1, len(gap_and_word_offsets), 2)
        )

    def joined(self, keep_mask: np.ndarray | None = None) -> pa.StringArray:
        """Join each text's words with single spaces, optionally filtering them by `keep_mask`."""
        words = self.spelled().cast(pa.binary())
        offsets = self.offsets
        if keep_mask is not None:
            words = words.filter(keep_mask)
            offsets = arrays.lengths_to_offsets(keep_mask)[offsets]
        return pc.binary_join(arrays.list_array(words, offsets), b" ").view(pa.string())


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any half-open span `[start, end)`."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )
