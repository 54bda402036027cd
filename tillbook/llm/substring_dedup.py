"""Deduplicate passages across documents using relative Lempel-Ziv (RLZ) parsing.

The corpus serves as its own reference (Kuruppu, Puglisi and Zobel, 2010). It is split into overlapping blocks so
that every word window fits entirely within one block, and an index maps each window to the first block containing
it. Each document is then greedily factorized against the blocks indexed for its windows; no other block could match
additional words. Matches are verified on the actual words, so hash collisions never remove text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import build_list_array, run_starts, explode_indices
from tillbook.llm.shards import Shards, ShardTotals, combine_min, decompress_texts
from tillbook.llm.words import Words, join_words

# The number of windows that start in one reference block.
BLOCK_WINDOWS = 128

_FACTOR_FIELDS = ("start", "length", "source_id", "source_start")
_FACTORS_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: long' for name in _FACTOR_FIELDS)}>>"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of `min_words` words that also appears in a document with a smaller id.

    Returns one row per input row with its integer id, `n_words`, `n_removed`, `kept_text` (the remaining words,
    space-separated) and `factors`. A factor is a removed span: its zero-based `start` and `length` in words, plus the
    `source_id` and `source_start` of the match. Adjacent factors may overlap. Other columns are ignored.

    Matching is case-sensitive and uses the original input. Null text has no words. Duplicates within a document, or
    between rows with the same id, are kept. Rows with a null id are neither deduplicated nor used as a source.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    parser = _Parser(min_words, BLOCK_WINDOWS)
    corpus = Shards.of(docs, id_col, text_col)
    # Use short hashes to filter out windows that occur only once, which keeps most of the corpus out of the index.
    occurrences = corpus.count(
        lambda shard: Words(decompress_texts(shard["text"])).windows(min_words)[2],
        confusion=2**-7,
    )
    index = corpus.aggregate(
        parser.index_entries, occurrences, n_measures=3, combine=_combine_first_and_last
    )

    block_requests = corpus.apply(
        parser.wanted_blocks,
        "source_id long, block long, node long",
        occurrences,
        index,
    )
    blocks = corpus.apply(
        parser.copied_blocks,
        "source_id long, block long, words binary",
        occurrences,
        index,
    )
    schema = f"id long, n_words long, n_removed long, kept_text binary, factors {_FACTORS_SCHEMA}"
    parsed = corpus.meet(
        block_requests.join(blocks, ["source_id", "block"]), parser.parse, schema
    )
    return parsed.withColumn(
        "kept_text", F.col("kept_text").cast("string")
    ).withColumnRenamed("id", id_col)


class _Parser(NamedTuple):
    """Per-shard RLZ parsing steps, in execution order."""

    min_words: int
    block_windows: int

    def repeated_windows(
        self, shard: pa.Table, words: Words, occurrences: ShardTotals
    ) -> tuple[np.ndarray, ...]:
        """Return the row, block and hash of each candidate duplicate window."""
        rows, positions, hashes = words.windows(self.min_words)
        is_candidate = (occurrences.of(hashes)[0] > 1) & shard[
            "id"
        ].is_valid().to_numpy()[rows]
        return (
            rows[is_candidate],
            positions[is_candidate] // self.block_windows,
            hashes[is_candidate],
        )

    def index_entries(
        self, shard: pa.Table, occurrences: ShardTotals
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        rows, blocks, hashes = self.repeated_windows(
            shard, Words(decompress_texts(shard["text"])), occurrences
        )
        ids = _ids(shard)[rows]
        return hashes, [ids, blocks, ids]

    def wanted_blocks(
        self, shard: pa.Table, occurrences: ShardTotals, index: ShardTotals
    ) -> pa.Table:
        """Return the distinct reference blocks required by this shard's documents."""
        rows, _, hashes = self.repeated_windows(
            shard, Words(decompress_texts(shard["text"])), occurrences
        )
        first_id, first_block, _ = index.of(hashes)
        ids, blocks = _distinct_blocks(
            first_id, first_block, first_id < _ids(shard)[rows]
        )
        return pa.table(
            {
                "source_id": ids,
                "block": blocks,
                "node": np.full(len(ids), shard["node"][0].as_py()),
            }
        )

    def copied_blocks(
        self, shard: pa.Table, occurrences: ShardTotals, index: ShardTotals
    ) -> pa.Table:
        """Return the text of each block in this shard that a later document references."""
        words = Words(decompress_texts(shard["text"]))
        ids = _ids(shard)
        rows, blocks, hashes = self.repeated_windows(shard, words, occurrences)
        first_id, first_block, last_id = index.of(hashes)
        is_referenced = (
            (first_id == ids[rows]) & (first_block == blocks) & (first_id < last_id)
        )
        rows, blocks = _distinct_blocks(rows, blocks, is_referenced)
        starts = words.first[rows] + blocks * self.block_windows
        lengths = np.minimum(
            words.first[rows + 1] - starts, self.block_windows + self.min_words - 1
        )
        block_idx, positions = explode_indices(lengths)
        texts = join_words(words.strings().take(starts[block_idx] + positions), lengths)
        return pa.table({"source_id": ids[rows], "block": blocks, "words": texts})

    def parse(self, shard: pa.Table, reference: pa.Table) -> pa.Table:
        n_docs = shard.num_rows
        reference = reference.sort_by(
            [(name, "ascending") for name in ("source_id", "block", "words")]
        )
        words = Words(decompress_texts(shard["text"]) + reference["words"].to_pylist())
        ids = np.concatenate([_ids(shard), reference["source_id"].to_numpy()])
        rows, starts, lengths, blocks, offsets = self.factors(words, ids, n_docs)

        factor_idx, positions = explode_indices(lengths)
        keep_mask = np.ones(words.first[n_docs], bool)
        keep_mask[(words.first[rows] + starts)[factor_idx] + positions] = False
        kept_indices = np.flatnonzero(keep_mask)
        n_kept = np.diff(np.searchsorted(kept_indices, words.first[: n_docs + 1]))
        source_starts = (
            reference["block"].to_numpy()[blocks - n_docs] * self.block_windows
            + offsets
        )
        factors = pa.StructArray.from_arrays(
            [starts, lengths, ids[blocks], source_starts], _FACTOR_FIELDS
        )
        return pa.table(
            {
                "id": shard["id"],
                "n_words": words.counts[:n_docs],
                "n_removed": words.counts[:n_docs] - n_kept,
                "kept_text": join_words(words.strings().take(kept_indices), n_kept),
                "factors": build_list_array(rows, factors, n_docs),
            }
        )

    def factors(self, words: Words, ids: np.ndarray, n_docs: int) -> np.ndarray:
        """Factorize the first `n_docs` texts against the rest, which are reference blocks sorted by id.

        Returns arrays of (document, start, length, block, offset in block) for factors of at least `min_words` words.
        """
        text_idx, positions, hashes = words.windows(self.min_words)
        n_doc_windows = np.searchsorted(text_idx, n_docs)
        matches = (
            pc.index_in(
                pa.array(hashes[:n_doc_windows]), pa.array(hashes[n_doc_windows:])
            )
            .fill_null(-1)
            .to_numpy()
        )
        seeds = np.flatnonzero(matches >= 0)
        seeds = seeds[
            ids[text_idx[n_doc_windows + matches[seeds]]] < ids[text_idx[seeds]]
        ]
        codes = words.codes()

        def get_suffix(window):
            return codes[
                words.first[text_idx[window]]
                + positions[window] : words.first[text_idx[window] + 1]
            ]

        spans, next_seed = [], 0
        while next_seed < len(seeds):
            window = seeds[next_seed]
            source = n_doc_windows + matches[window]
            length = _common_prefix_length(get_suffix(window), get_suffix(source))
            if length >= self.min_words:
                spans.append(
                    (
                        text_idx[window],
                        positions[window],
                        length,
                        text_idx[source],
                        positions[source],
                    )
                )
            # Resume at the first window that crosses the end of the factor, since it may match elsewhere.
            next_seed = np.searchsorted(
                seeds, window + max(length - self.min_words + 1, 1)
            )
        return np.array(spans, np.int64).reshape(-1, 5).T


def _combine_first_and_last(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the document id and block of each window's first occurrence, and the document id of its last."""
    return np.vstack(
        [combine_min(values[:2], starts), np.maximum.reduceat(values[2], starts)]
    )


def _distinct_blocks(
    docs: np.ndarray, blocks: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    pairs = np.stack([docs[mask], blocks[mask]])
    return np.unique(pairs[:, run_starts(*pairs)], axis=1)


def _ids(shard: pa.Table) -> np.ndarray:
    """Return the shard's ids, with nulls replaced by the minimum int64 so that no id sorts before them."""
    return shard["id"].fill_null(np.iinfo(np.int64).min).to_numpy()


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length
