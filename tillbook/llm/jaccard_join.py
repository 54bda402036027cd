"""Exact partition-based self-join of documents on the Jaccard similarity of their word shingles.

The method follows Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins"
(2015). Sets in the same size band hash-partition their shingles into the same segments. A set that may differ from
a match by `d` shingles allocates a probe budget of `d + 1` units across its segments. The first unit on a segment
finds sets that match it exactly, and the second finds sets that differ in it by one shingle. By the pigeonhole
principle, any allocation finds every match, so units go to the segments with the shortest posting lists. As a
result, boilerplate is rarely probed.
"""

import hashlib
import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    factorize,
    distinct_pairs,
    build_list_array,
    mix64,
    lengths_to_offsets,
    explode_indices,
)
from tillbook.llm.links import deduplicate_by_digest, with_components
from tillbook.llm.shards import Shards, ShardTotals, combine_min, decompress_texts
from tillbook.llm.words import Words, sliding_codes, sliding_hashes
from tillbook.operators.frames import union_all
from tillbook.operators.materialize import (
    materialize,
    materialize_with_metrics,
    materialize_with_size,
)

# Multiplier on the segment count that a band's largest set needs, so that empty and common segments can be skipped.
_SPARE_SEGMENTS = Fraction(5, 4)
_NO_LEADER = np.iinfo(np.int64).max
_CELLS_PER_BATCH = 1 << 22


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find connected components of documents linked by a shingle Jaccard similarity of at least `threshold`.

    Returns one row per input row, with its integer id, `n_shingles`, `component_id` (smallest id in the component)
    and `n_links` (number of directly linked rows). Other columns are ignored. ASCII letters are lowercased. A text
    with fewer than `shingle_words` words is a single shingle. Null or blank texts have no shingles and are never
    linked. Rows with a null id are never linked and get a null component. Repeated rows count as exact duplicates.

    Exact duplicates are compared only once. Because every link is counted, a cluster of distinct but mutually
    similar texts takes quadratic time, although the work is split into bounded tiles.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    join = _JaccardJoin(Fraction(threshold).limit_denominator(10**6), shingle_words)

    # Most sets have too many unique segments to match anything. Prune them before building deletion neighbourhoods.
    corpus = Shards.of(docs, id_col, text_col)
    subset_counts = corpus.count(
        lambda shard: join.segments(shard).subsets, confusion=2**-7
    )
    schema = "id long, size long, digest binary, text binary, n_bytes long"
    rows = materialize(corpus.apply(join.screen, schema, subset_counts))
    items, metrics = materialize_with_metrics(
        deduplicate_by_digest(rows, "size", "text", "n_bytes"), total="sum(n_bytes)"
    )

    candidates = Shards(items, metrics["total"] or 0)
    posting_counts = candidates.aggregate(join.postings, n_measures=2, confusion=2**-20)
    initial_leaders = candidates.aggregate(
        join.nominations, posting_counts, combine=combine_min
    )
    leaders = candidates.aggregate(
        join.nominations, posting_counts, initial_leaders, combine=combine_min
    )
    schema = "digest binary, size long, probed array<long>, listed array<long>"
    item_leaders = materialize(
        candidates.apply(join.lists, schema, posting_counts, leaders)
    )
    return with_components(
        rows.select("id", "size", "digest"), items, item_leaders, join.verify
    ).select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each component from `jaccard_components`.

    If several rows share that id, keep one whose text sorts first. All rows with a null id are kept.
    """
    duplicate_ids = (
        jaccard_components(docs, threshold, shingle_words, id_col, text_col)
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.count("*").alias("n_rows"), F.min("component_id").alias("first_id"))
        .filter("first_id < id OR n_rows > 1")
    )
    duplicate_ids = materialize_with_size(
        duplicate_ids.selectExpr("id", "first_id = id AS stays")
    )
    rows = docs.select(F.col(id_col).cast("long"), text_col, F.struct("*")).toDF(
        "id", "text", "row"
    )
    first_row = F.expr("min_by(row, struct(text)) AS row")
    deduplicated = (
        rows.join(duplicate_ids.join_side.filter("stays"), "id")
        .groupBy("id")
        .agg(first_row)
    )
    return union_all(
        rows.join(duplicate_ids.join_side, "id", "left_anti"), deduplicated
    ).select("row.*")


class _Segments:
    """Shingle sets, partitioned into segments for each band where they can be the smaller set of a similar pair.

    Band `b` covers sizes below 2^b. A *visit* is a (set, band) pair; each set's first visit is for its own band.
    """

    def __init__(
        self, rows: np.ndarray, shingles: np.ndarray, n_sets: int, threshold: Fraction
    ):
        self.sizes = np.bincount(rows, minlength=n_sets)
        self.largest_partners = (
            self.sizes * threshold.denominator // threshold.numerator
        )
        min_bands = np.frexp(self.sizes)[1]
        max_bands = np.frexp(self.largest_partners)[1]
        self.visitors, band_offsets = explode_indices(
            np.where(self.sizes > 0, max_bands - min_bands + 1, 0)
        )
        bands = min_bands[self.visitors] + band_offsets
        segments_per_shingle = _SPARE_SEGMENTS * (1 - threshold) / threshold
        n_segments = np.array(
            [
                math.floor(segments_per_shingle * 2**b) + 1
                for b in range(bands.max(initial=0) + 1)
            ]
        )

        self.visits, segment_indices = explode_indices(n_segments[bands])
        self.owners = self.visitors[self.visits]
        self.in_own_band = band_offsets[self.visits] == 0
        visit_indices, positions = explode_indices(self.sizes[self.visitors])
        self._members = shingles[
            lengths_to_offsets(self.sizes)[self.visitors][visit_indices] + positions
        ]
        assigned_segments = (self._members >> 33).view(np.int64) * n_segments[bands][
            visit_indices
        ] >> 31
        self.member_segments = (
            lengths_to_offsets(n_segments[bands])[visit_indices] + assigned_segments
        )
        self._sums = mix64(bands[self.visits] << 40 | segment_indices)
        np.add.at(self._sums, self.member_segments, self._members)

    @property
    def subsets(self) -> np.ndarray:
        """The hash of each segment's band, index and shingles."""
        return mix64(self._sums)

    @property
    def deletions(self) -> np.ndarray:
        """The deletion neighbourhood: for each shingle, the hash of its segment with that shingle removed."""
        return mix64(self._sums[self.member_segments] - self._members)


class _JaccardJoin(NamedTuple):
    """The per-shard and per-tile steps of the join, in execution order."""

    threshold: Fraction
    shingle_words: int

    def shingles(
        self, table: pa.Table, exact: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's distinct shingles as row indices and hashes, or collision-free codes if `exact`."""
        n = self.shingle_words
        words = Words([text.lower() for text in decompress_texts(table["text"])])
        values, shingle_fn = (
            (words.codes(), sliding_codes)
            if exact
            else (words.hashes(), sliding_hashes)
        )
        padding = np.where(words.counts > 0, np.maximum(n - words.counts, 0), 0)
        values = np.insert(values, np.repeat(words.first[1:], padding), 0)
        lengths = words.counts + padding
        rows, positions = explode_indices(np.maximum(lengths - n + 1, 0))
        return distinct_pairs(
            rows, shingle_fn(values, n)[lengths_to_offsets(lengths)[rows] + positions]
        )

    def segments(self, shard: pa.Table) -> _Segments:
        return _Segments(*self.shingles(shard), shard.num_rows, self.threshold)

    def screen(self, shard: pa.Table, subset_counts: ShardTotals) -> pa.Table:
        """Return every row's set size, with the text and its digest populated only for rows that could match."""
        segments = self.segments(shard)
        n_unshared = np.bincount(
            segments.visits,
            subset_counts.of(segments.subsets)[0] == 1,
            len(segments.visitors),
        )
        can_match = (
            n_unshared
            <= (segments.largest_partners - segments.sizes)[segments.visitors]
        )
        has_id = shard["id"].is_valid().to_numpy()
        candidate_mask = has_id & np.isin(
            np.arange(shard.num_rows), segments.visitors[can_match]
        )
        texts = decompress_texts(shard["text"])
        digests = [
            (
                hashlib.sha256(b" ".join(text.lower().split())).digest()
                if is_candidate
                else None
            )
            for text, is_candidate in zip(texts, candidate_mask)
        ]
        return pa.table(
            {
                "id": shard["id"],
                "size": segments.sizes,
                "digest": pa.array(digests, pa.binary()),
                "text": shard["text"].take(
                    pa.array(np.arange(shard.num_rows), mask=~candidate_mask)
                ),
                "n_bytes": pa.array(map(len, texts), pa.int64()),
            }
        )

    def postings(self, shard: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the inverted index entries. Each key has one posting list for subsets and one for deletions."""
        segments = self.segments(shard)
        keys = np.concatenate([segments.subsets, segments.deletions])
        is_subset = np.arange(len(keys)) < len(segments.owners)
        return keys, [is_subset, ~is_subset]

    def allocate(
        self, segments: _Segments, first_costs: np.ndarray, second_costs: np.ndarray
    ) -> np.ndarray:
        """Allocate 0 to 2 probe units per segment, cheapest first within each set. A second unit requires the first."""
        budget_ratio = 2 * (1 - self.threshold) / (1 + self.threshold)
        budgets = (
            segments.sizes * budget_ratio.numerator // budget_ratio.denominator + 1
        )
        eligible = np.flatnonzero(segments.in_own_band)
        unit_segments = np.repeat(eligible, 2)
        costs = np.column_stack(
            [first_costs[eligible], np.maximum(first_costs, second_costs)[eligible]]
        ).ravel()
        rows, positions = explode_indices(
            np.bincount(segments.owners[unit_segments], minlength=len(budgets))
        )
        selected = unit_segments[np.lexsort((costs, rows))][positions < budgets[rows]]
        return np.bincount(selected, minlength=len(segments.owners))

    def contacts(
        self, shard: pa.Table, posting_counts: ShardTotals
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probes and postings that can yield candidate pairs, as row indices, list keys and probe flags."""
        segments = self.segments(shard)
        subsets = segments.subsets
        deletions = segments.deletions
        member_segments = segments.member_segments
        subset_counts, deletion_counts = posting_counts.of(
            np.concatenate([subsets, deletions])
        )
        n = len(subsets)
        n_equal = subset_counts[:n] - 1
        n_larger = deletion_counts[:n]
        n_smaller = subset_counts[n:]
        units = self.allocate(
            segments, n_equal, n_larger + np.bincount(member_segments, n_smaller, n)
        )

        # A key's deletion posting list is identified by the key's bitwise complement.
        segment_rows = segments.owners
        member_rows = segments.owners[member_segments]
        cases = [
            (segment_rows, subsets, (units > 0) & (n_equal > 0), True),
            (segment_rows, ~subsets, (units > 1) & (n_larger > 0), True),
            (
                member_rows,
                deletions,
                (units[member_segments] > 1) & (n_smaller > 0),
                True,
            ),
            (segment_rows, subsets, n_equal + n_larger > 0, False),
            (member_rows, ~deletions, n_smaller > 0, False),
        ]
        parts = [
            (rows[mask], keys[mask], np.full(mask.sum(), is_probe))
            for rows, keys, mask, is_probe in cases
        ]
        rows, keys, is_probe = map(np.concatenate, zip(*parts))
        order = np.argsort(rows, kind="stable")
        return rows[order], keys[order], is_probe[order]

    def nominations(
        self,
        shard: pa.Table,
        posting_counts: ShardTotals,
        initial_leaders: ShardTotals | None = None,
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Propose a leader for each probed posting list, as one round of minimum-label propagation.

        A row proposes its own id hash in the first round, and the smallest initial leader of its probed lists in
        the second. Probes are spread across the cheapest lists, so a large cluster needs the second round to
        converge on a few leaders.
        """
        rows, keys, is_probe = self.contacts(shard, posting_counts)
        proposals = (mix64(shard["id"].to_numpy()) >> 16).view(np.int64)
        if initial_leaders:
            np.minimum.at(
                proposals, rows[is_probe], initial_leaders.of(keys)[0][is_probe]
            )
        return keys, [np.where(is_probe, proposals[rows], _NO_LEADER)]

    def lists(
        self, shard: pa.Table, posting_counts: ShardTotals, leaders: ShardTotals
    ) -> pa.Table:
        rows, keys, is_probe = self.contacts(shard, posting_counts)
        (leader,) = leaders.of(keys)
        probed, listed = (
            build_list_array(*distinct_pairs(rows[mask], leader[mask]), shard.num_rows)
            for mask in (is_probe, ~is_probe & (leader != _NO_LEADER))
        )
        return pa.table(
            {
                "digest": shard["digest"],
                "size": shard["size"],
                "probed": probed,
                "listed": listed,
            }
        )

    def verify(
        self, tile: pa.Table, probe_rows: np.ndarray, indexed_rows: np.ndarray
    ) -> np.ndarray:
        """Check pairs against the threshold, counting shared exact shingles with an incidence matrix product."""
        rows, shingles = self.shingles(tile, exact=True)
        sizes = np.bincount(rows, minlength=tile.num_rows)
        is_shared = np.bincount(shingles)[shingles] > 1
        rows = rows[is_shared]
        columns = factorize(shingles[is_shared])
        n_columns = columns.max(initial=-1) + 1
        batch_size = _CELLS_PER_BATCH // tile.num_rows
        intersection = np.zeros((len(probe_rows), len(indexed_rows)), np.int64)
        for start in range(0, n_columns, batch_size):
            in_batch = (columns >= start) & (columns < start + batch_size)
            incidence = np.zeros(
                (tile.num_rows, min(batch_size, n_columns - start)), np.float32
            )
            incidence[rows[in_batch], columns[in_batch] - start] = 1
            intersection += (incidence[probe_rows] @ incidence[indexed_rows].T).astype(
                np.int32
            )
        union = sizes[probe_rows, None] + sizes[indexed_rows] - intersection
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
