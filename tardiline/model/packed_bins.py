"""Packed storage for a block of binned rows, optimized for tree traversal and histogram building.

Columns that use few bins in the block share a byte, as the digits of a mixed-radix code. One histogram of a byte's
codes covers all of its columns, and the narrower rows are cheaper to cache and to send to a task.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_CODES_PER_BYTE = 256
# Process rows in batches small enough for their arrays to stay in the CPU cache.
_BATCH_ROWS = 16_384


@dataclass(frozen=True)
class PackedBins:
    """Packed `codes` indexed by (row, byte), with each column's `used` bins, byte index and place value in its byte."""

    codes: np.ndarray
    used: list[np.ndarray]
    byte_of: np.ndarray
    place_of: np.ndarray
    n_codes: list[int]

    @classmethod
    def of(cls, bins: np.ndarray) -> Self:
        """Pack an array of bin indices with shape (columns, rows)."""
        used_bins = [np.flatnonzero(np.bincount(column)) for column in bins]
        byte_indices = np.zeros(len(bins), int)
        place_values = np.zeros(len(bins), int)
        n_codes = [1]
        for column in sorted(
            range(len(bins)), key=lambda column: -len(used_bins[column])
        ):
            if min(n_codes) * len(used_bins[column]) > _CODES_PER_BYTE:
                n_codes.append(1)
            byte_indices[column], place_values[column] = np.argmin(n_codes), min(
                n_codes
            )
            n_codes[byte_indices[column]] *= len(used_bins[column])
        codes = np.zeros((len(n_codes), bins.shape[1]), np.uint8)
        for column, bin_ids, byte, place in zip(
            bins, used_bins, byte_indices, place_values
        ):
            codes[byte] += np.uint8(
                place * bin_ids.searchsorted(np.arange(bin_ids[-1] + 1))
            ).take(column)
        return cls(codes.T.copy(), used_bins, byte_indices, place_values, n_codes)

    def walk(
        self,
        split_columns: np.ndarray,
        transitions: np.ndarray,
        n_steps: int,
        node_values: np.ndarray,
    ) -> np.ndarray:
        """Traverse a tree for `n_steps` (at least one) from node 0 and return the value of each row's final node.

        Node i tests `split_columns[i]`. `transitions` maps (node, bin) to the next node, for nodes where a step starts.
        """
        all_codes = np.arange(_CODES_PER_BYTE)
        code_to_bin = np.array(
            [
                bin_ids[all_codes // place % len(bin_ids)]
                for bin_ids, place in zip(self.used, self.place_of)
            ]
        )
        next_node = transitions.take(
            code_to_bin[split_columns[: len(transitions)]]
            + transitions.shape[1] * np.arange(len(transitions))[:, None]
        )
        node_and_byte = (
            _CODES_PER_BYTE * np.arange(len(split_columns))
            + self.byte_of[split_columns]
        ).astype("<i8")
        next_state = node_and_byte.take(next_node)
        final_values = node_values.take(next_node)

        result = np.empty(len(self.codes), node_values.dtype)
        row_offsets = len(self.n_codes) * np.arange(_BATCH_ROWS)
        for start in range(0, len(result), _BATCH_ROWS):
            codes = self.codes[start : start + _BATCH_ROWS]
            states = codes[:, self.byte_of[split_columns[0]]]
            for _ in range(n_steps - 1):
                states = next_state.take(states, mode="wrap")
                flat_indices = states & (_CODES_PER_BYTE - 1)
                flat_indices += row_offsets[: len(codes)]
                _set_lowest_bytes(states, codes.take(flat_indices, mode="wrap"))
            final_values.take(
                states, mode="wrap", out=result[start : start + _BATCH_ROWS]
            )
        return result

    def count(self, group_ids: np.ndarray, n_groups: int, n_bins: int) -> np.ndarray:
        """Return a histogram of row counts by (group, column, bin), skipping rows with a negative group ID."""
        selected_rows = np.flatnonzero(group_ids >= 0)
        byte_histograms = [np.zeros((n_groups, n), int) for n in self.n_codes]
        batch_size = max(2 * _BATCH_ROWS, _CODES_PER_BYTE * n_groups)
        for start in range(0, len(selected_rows), batch_size):
            rows = selected_rows[start : start + batch_size]
            flat_indices = group_ids.take(rows, mode="wrap").astype("<i8")
            flat_indices *= _CODES_PER_BYTE
            for counts, codes in zip(
                byte_histograms, self.codes.take(rows, axis=0, mode="wrap").T
            ):
                _set_lowest_bytes(flat_indices, codes)
                counts += np.bincount(
                    flat_indices, minlength=n_groups * _CODES_PER_BYTE
                ).reshape(n_groups, -1)[:, : counts.shape[1]]

        histogram = np.zeros((len(self.used), n_bins, n_groups), int)
        for column_histogram, bin_ids, byte, place in zip(
            histogram, self.used, self.byte_of, self.place_of
        ):
            column_histogram[bin_ids] = (
                byte_histograms[byte]
                .reshape(n_groups, -1, len(bin_ids), place)
                .sum(axis=(1, 3))
                .T
            )
        return np.moveaxis(histogram, 2, 0)


def _set_lowest_bytes(values: np.ndarray, codes: np.ndarray) -> None:
    values.view(np.uint8)[:: values.itemsize] = codes
