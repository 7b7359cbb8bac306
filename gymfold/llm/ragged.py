"""Ragged arrays with one row per text, stored flat for vectorized NumPy operations on a batch."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_ranges(cls, starts: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Build an array whose row ``i`` is ``range(starts[i], starts[i] + sizes[i])``."""
        indices = cls.of_sizes(np.arange(sizes.sum()), sizes)
        return indices.like(
            indices.values + indices.spread(starts - indices.bounds[:-1])
        )

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> RaggedArray:
        return cls.of_sizes(
            list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return self.spread(np.arange(len(self)))

    @property
    def remaining(self) -> np.ndarray:
        """The number of values from each position (inclusive) to the end of its row."""
        return self.spread(self.bounds[1:]) - np.arange(len(self.values))

    def like(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.bounds)

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        return np.repeat(row_values, self.sizes, axis=0)

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, rows: np.ndarray) -> RaggedArray:
        indices = RaggedArray.of_ranges(
            self.bounds[rows], self.bounds[rows + 1] - self.bounds[rows]
        )
        return indices.like(self.values[indices.values])

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row with ``ufunc``, returning 0 for empty rows."""
        result = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        non_empty = self.sizes > 0
        result[non_empty] = ufunc.reduceat(self.values, self.bounds[:-1][non_empty])
        return result

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts."""
        values = self.values.copy()
        for row in np.split(values, self.bounds[1:-1]):
            row.sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        return self.like(values).where(is_first[:-1]), np.diff(np.flatnonzero(is_first))

    def distinct(self) -> RaggedArray:
        return self.tally()[0]
