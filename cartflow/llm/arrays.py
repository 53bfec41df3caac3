"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use about 20 times as much memory as the input text.
SLICE_BYTES = 2 * 1024 * 1024
# Fibonacci hashing constant (2^64 / golden ratio), which is odd and has well-mixed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterable[pa.RecordBatch]


def slice_batches(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``slice_bytes`` of ``text`` each."""
    for batch in batches:
        for start, end in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        ):
            yield batch.slice(start, end - start)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose total weight, excluding the last item, is below ``limit``."""
    start_offsets = lengths_to_offsets(weights)[:-1]
    return pairwise([*find_run_starts(start_offsets // limit).tolist(), len(weights)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column changes value."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly combining two subwindows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each pair of uint64 values element-wise."""
    hashes = left * HASH_MULTIPLIER + right
    hashes *= HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    return hashes


class EncodedWords(NamedTuple):
    """The flattened words of several texts, dictionary-encoded against a shared vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace (space, and tab through carriage return) and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    row_indices = word_lists.value_parent_indices().to_numpy()[is_word]
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], row_indices, offsets
    )


def merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order."""
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


class LocalUnionFind:
    """Union-find over the nodes of a single task, so that the task emits fewer edges than it has nodes."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the components of each pair of nodes."""
        while len(left):
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root nodes and their roots."""
        nodes = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return nodes, self.roots[nodes]
