"""NumPy helpers for flattened ragged arrays and 64-bit hashes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with SplitMix64. Distinct inputs never collide."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last list."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent list index and its position within that list."""
    list_ids = np.repeat(np.arange(len(lengths)), lengths)
    return list_ids, np.arange(len(list_ids)) - lengths_to_offsets(lengths)[list_ids]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort 64-bit hashes and return the sorted values with their original indices.

    Sorting values is several times faster than `argsort`, so the indices are packed into the low bits of the sort
    keys. A second pass corrects the order of hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes.take(fixup_order), order.take(fixup_order)
    return sorted_hashes, order


def distinct_pairs(
    list_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the values within each list, preserving order. `list_ids` must be sorted."""
    order = np.argsort(values, kind="stable")
    unique_indices = np.sort(order[run_starts(values[order], list_ids[order])])
    return list_ids[unique_indices], values[unique_indices]


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode the values, returning a small integer code for each element."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def build_list_array(
    list_ids: np.ndarray, values: np.ndarray | pa.Array, n_lists: int
) -> pa.ListArray:
    """Group values into an Arrow ListArray. The values must be sorted by list id."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(list_ids, minlength=n_lists)).astype(np.int32),
        values,
    )


def slice_by_size(sizes, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size exceeds `limit` by at most the size of their last row."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))
