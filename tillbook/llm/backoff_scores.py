"""Score documents with a stupid backoff language model trained on the corpus (Brants et al., 2007).

The model has one count table per n-gram order, partitioned by the n-gram's 64-bit hash. Documents are exploded
into n-grams, which are aggregated to build the table and joined back to it to look up their counts. Word scores are
then summed per document. No part of the model is collected or broadcast.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import run_starts, sort_hashes
from tillbook.llm.shards import Shards, ShardTotals, decompress_texts
from tillbook.llm.words import Words, sliding_hashes

# Reserved key for each table's total n-gram count. In the unigram table, this is the corpus size.
_TOTAL_KEY = np.zeros(1, np.uint64)


def stupid_backoff_scores(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    counted: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each document with leave-one-out n-gram counts, so that it cannot inflate its own score.

    A word's score is count(n-gram) / count(its first n - 1 words), using the longest n-gram of up to `order` words
    that ends at that word and occurs in another document, multiplied by `backoff` for each context word dropped. The
    unigram score is (count + 1) / (number of words + 1). ASCII letters are lowercased. If `counted` is given, the
    model is trained only on rows where it is true, such as those from a trusted source.

    Returns one row per input row with its integer id, `n_words`, `n_unknown` (words found in no other document),
    `log10_score` (summed over its words) and `perplexity`. Other columns are ignored. Null or blank text gets a score
    of 0 and a null perplexity. Each row is treated as a separate document, even if its id is null or duplicated.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff must lie in (0, 1]")
    corpus = Shards.of(
        docs,
        id_col,
        text_col,
        counted=F.lit(True) if counted is None else counted.eqNullSafe(True),
    )
    tables = []
    n_measures = 1 if counted is None else 2

    def extract_ngrams(shard, *ngram_totals):
        return _ShardNgrams(shard, ngram_totals).entries(n_measures)

    for _ in range(order):
        tables.append(corpus.aggregate(extract_ngrams, *tables, n_measures=n_measures))
    schema = "id long, n_words long, n_unknown long, log10_score double"
    scores = corpus.apply(
        lambda shard, *totals: _ShardNgrams(shard, totals).scores(backoff),
        schema,
        *tables
    )
    perplexity = F.expr("power(10, try_divide(-log10_score, n_words))")
    return scores.withColumn("perplexity", perplexity).withColumnRenamed("id", id_col)


class _ShardNgrams:
    """A shard's words, joined to the count tables of the n-gram orders computed so far.

    An n-gram can occur in another document only if both its prefix and suffix (n - 1)-grams do. All other n-grams
    have a leave-one-out count of 0 wherever they are looked up, so they are pruned from the next table.
    """

    def __init__(self, shard: pa.Table, ngram_totals: Sequence[ShardTotals]):
        words = Words([text.lower() for text in decompress_texts(shard["text"])])
        self._ids = shard["id"]
        self._n_words = words.counts
        self._hashes = words.hashes()
        self._is_counted = shard["counted"].to_numpy()
        self._known = ngram_totals
        self._rows = np.repeat(
            np.arange(len(words.counts), dtype=np.int32), words.counts
        )
        # For each word after the first, whether it is in the same document as the previous word.
        self._continues = self._rows[1:] == self._rows[:-1]

    def entries(self, n_measures: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the next order's n-gram keys, with their occurrences in training and then non-training documents."""
        ends = np.arange(len(self._rows))
        for context_len, totals in enumerate(self._known):
            ends = self._longer_ends(*self._grouped(ends, context_len), totals)
        is_counted = self._is_counted.take(self._rows.take(ends))
        keys = np.concatenate([_TOTAL_KEY, self._keys(ends, len(self._known))])
        measures = [np.append(np.count_nonzero(is_counted), is_counted)]
        return keys, (
            measures if n_measures == 1 else [*measures, np.append(0, ~is_counted)]
        )

    def scores(self, backoff: float) -> pa.Table:
        counts_by_order = list(self._counts())
        n_other_words = self._known[0].values[0, 0] - self._n_words * self._is_counted
        scores = (counts_by_order[0] + 1) / np.repeat(n_other_words + 1, self._n_words)
        for context_len, (prefix_counts, counts) in enumerate(
            pairwise(counts_by_order), start=1
        ):
            tail_scores = scores[context_len:]
            np.multiply(
                tail_scores,
                backoff,
                out=tail_scores,
                where=self._rows[context_len:] == self._rows[:-context_len],
            )
            seen = np.flatnonzero(counts != 0)
            scores[seen] = counts.take(seen) / prefix_counts.take(seen - 1)
        n_docs = len(self._n_words)
        return pa.table(
            {
                "id": self._ids,
                "n_words": self._n_words,
                "n_unknown": np.bincount(
                    self._rows[counts_by_order[0] == 0], minlength=n_docs
                ),
                "log10_score": np.bincount(self._rows, np.log10(scores), n_docs).astype(
                    np.float64
                ),
            }
        )

    def _counts(self) -> Iterator[np.ndarray]:
        """For each order, yield the leave-one-out training count of the n-gram ending at each word."""
        ends = np.arange(len(self._rows))
        for context_len, totals in enumerate(self._known):
            ends, is_first = self._grouped(ends, context_len)
            doc_indices = self._rows.take(ends)
            ngram_ids = np.cumsum(is_first) - 1
            run_lengths = np.diff(run_starts(ngram_ids, doc_indices), append=len(ends))
            same_doc_counts = np.repeat(
                run_lengths, run_lengths
            ) * self._is_counted.take(doc_indices)
            counts = np.zeros(len(self._rows), np.int64)
            counts[ends] = (
                _get_ngram_totals(totals, np.count_nonzero(is_first))[0].take(ngram_ids)
                - same_doc_counts
            )
            yield counts
            if context_len + 1 < len(self._known):
                ends = self._longer_ends(ends, is_first, totals)

    def _keys(self, ends: np.ndarray, context_len: int) -> np.ndarray:
        return sliding_hashes(self._hashes, context_len + 1).take(ends - context_len)

    def _grouped(
        self, ends: np.ndarray, context_len: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort end positions by n-gram hash (count table order), then position, and flag each first occurrence."""
        keys, order = sort_hashes(self._keys(ends, context_len))
        is_first = np.ones(len(keys), bool)
        is_first[1:] = keys[1:] != keys[:-1]
        return ends.take(order), is_first

    def _longer_ends(
        self, ends: np.ndarray, is_first: np.ndarray, totals: ShardTotals
    ) -> np.ndarray:
        """Return the end positions of next-order n-grams whose prefix and suffix both occur in other documents.

        `ends` and `is_first` must come from `_grouped`.
        """
        bounds = np.append(np.flatnonzero(is_first), len(ends))
        shard_only_ngrams = np.flatnonzero(
            _get_ngram_totals(totals, len(bounds) - 1).sum(axis=0) == np.diff(bounds)
        )
        starts = bounds.take(shard_only_ngrams)
        stops = bounds.take(shard_only_ngrams + 1)
        in_single_doc = self._rows.take(ends.take(starts)) == self._rows.take(
            ends.take(stops - 1)
        )
        deltas = np.zeros(len(ends) + 1, np.int8)
        deltas[starts] = in_single_doc
        deltas[stops] -= in_single_doc
        is_shared = np.zeros(len(self._rows), bool)
        is_shared[ends] = np.cumsum(deltas[:-1], dtype=np.int8) == 0
        return 1 + np.flatnonzero(is_shared[:-1] & is_shared[1:] & self._continues)


def _get_ngram_totals(totals: ShardTotals, n_distinct: int) -> np.ndarray:
    """Return the totals for a shard's distinct n-grams, skipping the leading `_TOTAL_KEY` entry."""
    return totals.values[:, totals.values.shape[1] - n_distinct :]
