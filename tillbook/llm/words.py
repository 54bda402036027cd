"""Vectorized word tokenization for batches of texts. Words are delimited by ASCII whitespace."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    mix64,
    lengths_to_offsets,
    explode_indices,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words:
    """Flattened words of a batch of UTF-8 texts. Text `i` has `counts[i]` words, starting at index `first[i]`."""

    def __init__(self, texts: Sequence[bytes]):
        self._bytes = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        in_word = (self._bytes != 0x20) & ((self._bytes < 0x09) | (self._bytes > 0x0D))
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.first = np.searchsorted(
            self._edges[::2], lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.first)

    def strings(self) -> pa.Array:
        """Return the words as a binary array."""
        buffers = [
            None,
            pa.py_buffer(np.append(self._edges, len(self._bytes))),
            pa.py_buffer(self._bytes),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as positive integers. Codes are collision-free but local to this batch."""
        return factorize(self.strings()) + 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, stable across tasks. Words are read in 8-byte chunks."""
        chunks = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        starts = self._edges[::2]
        lengths = self._edges[1::2] - self._edges[::2]

        def read_chunk(position, n_remaining):
            return chunks[position] << (64 - 8 * np.minimum(n_remaining, 8)).view(
                np.uint64
            )

        hashes = mix64(
            read_chunk(starts, lengths) + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        long_word_idx, chunk_idx = explode_indices((lengths[long_words] - 1) // 8)
        word = long_words[long_word_idx]
        offset = 8 * chunk_idx + 8
        np.add.at(
            hashes,
            word,
            mix64(
                read_chunk(starts[word] + offset, lengths[word] - offset)
                ^ mix64(offset)
            ),
        )
        return hashes

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word position and hash of every `n`-word window within each text."""
        text_idx, positions = explode_indices(np.maximum(self.counts - n + 1, 0))
        return (
            text_idx,
            positions,
            sliding_hashes(self.hashes(), n)[self.first[text_idx] + positions],
        )


def sliding_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each complete sliding window of `n` values."""
    n_windows = max(len(hashes) - n + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, n):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def sliding_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """Compute collision-free codes for the same windows as `sliding_hashes`, using prefix doubling."""
    prefix_length = 1
    while prefix_length < n:
        step = min(prefix_length, n - prefix_length)
        codes = factorize(codes[:-step] << 32 | codes[step:])
        prefix_length += step
    return codes


def join_words(strings: pa.Array, counts: np.ndarray) -> pa.Array:
    """Join consecutive words into space-separated texts, where text `i` has `counts[i]` words."""
    word_lists = pa.LargeListArray.from_arrays(lengths_to_offsets(counts), strings)
    return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())).cast(
        pa.binary()
    )
