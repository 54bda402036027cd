"""Aggregate hash keys across a corpus and join the totals back to the documents that contain them.

A corpus has several keys per word, so one Spark row per key would shuffle many times the size of the text. Instead,
documents are grouped into shards of a few megabytes, and keys are shuffled in batches as columnar messages:

1. Each shard pre-aggregates and sorts its keys, then splits them into one message per hash range.
2. Grouping the messages by range gives one partition of the corpus-wide table.
3. Each message gets a response with its keys' totals in the same order, and responses are cogrouped with the shard.

Above `FAN_OUT` shards, steps 1 and 2 repeat over successively narrower ranges, as in a tree aggregation. Messages
therefore stay large at any corpus size, no group exceeds the size of a shard, and a hot key reaches a group at most
`FAN_OUT` times. Every step is independent of input row order, so failed tasks can be retried safely.
"""

import math
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets, run_starts, sort_hashes
from tillbook.operators.frames import union_all

SHARD_BYTES = 4 << 20
FAN_OUT = 512

_MESSAGE_SCHEMA = "node long, sender long, payload binary"

# Reduces each run of columns in a (measures, entries) array to one column, given the start index of each run.
CombineFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def combine_sum(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts, axis=1)


def combine_min(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the minimum entry of each run, comparing measures lexicographically."""
    lengths = np.diff(starts, append=values.shape[1])
    minima, is_tied = [], True
    for measure in values:
        minima.append(
            np.minimum.reduceat(
                np.where(is_tied, measure, np.iinfo(np.int64).max), starts
            )
        )
        is_tied &= measure == np.repeat(minima[-1], lengths)
    return np.stack(minima)


def compress_text(text: Column) -> Column:
    """Compress a text column with zstd, treating null as empty.

    The result is a third smaller than with Spark's shuffle compression alone.
    """

    @F.arrow_udf("binary")
    def compress_batch(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array([compress(text.as_py() or b"") for text in texts], pa.binary())

    return compress_batch(text.cast("string").cast("binary"))


def decompress_texts(texts: pa.ChunkedArray) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, texts.to_pylist()))


class ShardTotals(NamedTuple):
    """Corpus-wide totals for one shard's distinct keys, in key order."""

    values: np.ndarray
    mask: np.uint64

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the totals for `keys` as a (measures, keys) array.

        `keys` must be the same set of keys that the shard emitted, in any order and with duplicates allowed.
        """
        return _scatter_totals(*sort_hashes(keys & self.mask), self.values)


class KeyTable(NamedTuple):
    """A lazy table of totals by key, represented as the response messages for each shard."""

    answers: DataFrame
    n_measures: int
    mask: np.uint64


class Shards:
    """Documents with an `id` and compressed `text`, hash-partitioned into shards of about `SHARD_BYTES` uncompressed.

    All passes over the shards in one query reuse the same shuffle. A document is never split across shards.
    """

    def __init__(self, docs: DataFrame, n_bytes: int):
        spark = docs.sparkSession
        min_parallelism = min(
            spark.sparkContext.defaultParallelism, 16 * n_bytes // SHARD_BYTES
        )
        n_shards = max(math.ceil(n_bytes / SHARD_BYTES), min_parallelism, 1)
        self._n_levels = max(math.ceil(math.log(n_shards, FAN_OUT)), 1)
        self._fan_out = math.ceil(n_shards ** (1 / self._n_levels))
        self._n_partitions = min(
            n_shards,
            max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_shards // 64),
        )
        self._n_bytes = n_bytes
        self._docs = self._by_node(
            docs.withColumn("node", F.pmod(F.xxhash64("id", "text"), F.lit(n_shards)))
        )

    @classmethod
    def of(
        cls, docs: DataFrame, id_col: str, text_col: str, **more: Column
    ) -> "Shards":
        """Compute the size of a table of uncompressed texts and shard it, including any extra columns in `more`."""
        row_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)) + 16
        n_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
        columns = {
            "id": F.col(id_col).cast("long"),
            "text": compress_text(F.col(text_col)),
            **more,
        }
        return cls(
            docs.select(*[column.alias(name) for name, column in columns.items()]),
            n_bytes,
        )

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *tables: KeyTable
    ) -> DataFrame:
        """Apply `func(shard, *totals)` to each shard, passing the shard's `ShardTotals` from each of `tables`."""
        if not tables:
            return self._docs.groupBy("node").applyInArrow(
                lambda shard: func(shard), schema
            )
        table_specs = [(table.n_measures, table.mask) for table in tables]

        def apply_with_totals(shard, responses):
            table_indices = responses["table"].to_numpy()
            totals = [
                ShardTotals(
                    _opened(responses.filter(table_indices == index), n_measures)[0],
                    mask,
                )
                for index, (n_measures, mask) in enumerate(table_specs)
            ]
            return func(shard, *totals)

        responses = union_all(
            *[
                table.answers.withColumn("table", F.lit(index))
                for index, table in enumerate(tables)
            ]
        )
        return (
            self._docs.groupBy("node")
            .cogroup(responses.groupBy("node"))
            .applyInArrow(apply_with_totals, schema)
        )

    def meet(
        self,
        rows: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the shards with `rows` on the `node` column and apply `func(shard, shard_rows)` to each pair."""
        cogrouped = self._docs.groupBy("node").cogroup(
            self._by_node(rows).groupBy("node")
        )
        return cogrouped.applyInArrow(
            lambda shard, shard_rows: func(shard, shard_rows), schema
        )

    def aggregate(
        self,
        extract_entries: Callable[..., tuple[np.ndarray, Sequence[np.ndarray]]],
        *tables: KeyTable,
        n_measures: int = 1,
        combine: CombineFn = combine_sum,
        confusion: float = 0.0,
    ) -> KeyTable:
        """Group by the 64-bit keys returned by `extract_entries(shard, *totals)` and combine their integer measures.

        `confusion` is the tolerated collision rate. If positive, keys are truncated so that roughly this fraction
        of them collides with another key.
        """
        n_bits = (
            min(math.ceil(math.log2((self._n_bytes / 4 + 1) / confusion)), 64)
            if confusion
            else 64
        )
        mask = np.uint64((1 << 64) - (1 << 64 - n_bits))
        send = self._sender(0)

        def send_entries(shard, *totals):
            keys, measures = extract_entries(shard, *totals)
            return send(
                shard,
                *_reduce_by_key(keys & mask, np.array(measures, np.int64), combine),
            )

        messages = self.apply(send_entries, _MESSAGE_SCHEMA, *tables)
        return KeyTable(
            self._answers(messages, 1, n_measures, combine), n_measures, mask
        )

    def count(
        self, extract_keys: Callable[[pa.Table], np.ndarray], confusion: float
    ) -> KeyTable:
        """Count the occurrences of each key. Colliding keys share a count, so counts are never underestimated."""

        def emit_unit_counts(shard):
            keys = extract_keys(shard)
            return keys, [np.ones(len(keys), np.int64)]

        return self.aggregate(emit_unit_counts, confusion=confusion)

    def _answers(
        self, messages: DataFrame, level: int, n_measures: int, combine: CombineFn
    ) -> DataFrame:
        groups = self._by_node(messages).groupBy("node")

        def build_responses(group, totals=None):
            keys, values, bounds = _decode_messages(group, n_measures)
            keys, order = sort_hashes(keys)
            if totals is None:
                totals = combine(values.take(order, axis=1), run_starts(keys))
            senders = np.sort(group["sender"].to_numpy())
            return _encode_messages(
                group, senders, _scatter_totals(keys, order, totals), bounds
            )

        if level == self._n_levels:
            return self._by_node(
                groups.applyInArrow(
                    lambda group: build_responses(group), _MESSAGE_SCHEMA
                )
            )
        send = self._sender(level)

        def reduce_and_send(group):
            keys, values, _ = _decode_messages(group, n_measures)
            return send(group, *_reduce_by_key(keys, values, combine))

        def relay_totals(group, responses):
            return build_responses(group, _opened(responses, n_measures)[0])

        responses = self._answers(
            groups.applyInArrow(reduce_and_send, _MESSAGE_SCHEMA),
            level + 1,
            n_measures,
            combine,
        )
        return self._by_node(
            groups.cogroup(responses.groupBy("node")).applyInArrow(
                relay_totals, _MESSAGE_SCHEMA
            )
        )

    def _sender(
        self, level: int
    ) -> Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]:
        """Return a function that splits sorted keys into delta-encoded messages by hash range.

        Each level routes a key by replacing one digit of the node id with the matching digit of the key's range.
        """
        base = self._fan_out
        n_ranges = base**self._n_levels
        place_value = base ** (self._n_levels - 1 - level)

        def send(group, keys, values):
            node = group["node"][0].as_py()
            digits = (
                ((keys >> 32) * n_ranges >> 32).view(np.int64) // place_value % base
            )
            starts = run_starts(digits)
            deltas = np.diff(keys, prepend=np.uint64(0))
            deltas[starts] = keys[starts]
            receivers = (
                node + (digits[starts] - node // place_value % base) * place_value
            )
            return _encode_messages(
                group,
                receivers,
                np.vstack([deltas.view(np.int64), values]),
                [*starts, len(keys)],
            )

        return send

    def _by_node(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self._n_partitions, "node")


def _reduce_by_key(
    keys: np.ndarray, values: np.ndarray, combine: CombineFn
) -> tuple[np.ndarray, np.ndarray]:
    keys, order = sort_hashes(keys)
    starts = run_starts(keys)
    return keys.take(starts), combine(values.take(order, axis=1), starts)


def _scatter_totals(
    keys: np.ndarray, order: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Scatter each distinct key's totals back to its original positions, given the output of `sort_hashes`."""
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.repeat(
        np.arange(totals.shape[1]), np.diff(run_starts(keys), append=len(keys))
    )
    return totals.take(ranks, axis=1)


def _encode_messages(
    group: pa.Table, receivers: np.ndarray, columns: np.ndarray, bounds: Sequence[int]
) -> pa.Table:
    """Encode one message row per receiver. Values are split into byte planes so that unused bytes compress away."""
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for start, stop in pairwise(bounds):
        planes = (
            columns[:, start:stop, None]
            .view(np.uint8)
            .transpose(0, 2, 1)
            .copy()
            .reshape(-1, stop - start)
        )
        frame = compressor.compressobj(planes.size)
        blocks = [
            frame.compress(plane) + frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        payloads.append(b"".join([*blocks, frame.flush()]))
    senders = np.full(len(receivers), group["node"][0].as_py())
    return pa.table(
        {
            "node": receivers,
            "sender": senders,
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _opened(messages: pa.Table, n_columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Decompress the payloads and return their columns, concatenated in sender order, with the message offsets."""
    payloads = decompress_texts(messages.sort_by("sender")["payload"])
    bounds = lengths_to_offsets(
        [len(payload) // (8 * n_columns) for payload in payloads]
    )
    columns = np.empty((n_columns, bounds[-1], 8), np.uint8)
    for payload, (start, stop) in zip(payloads, pairwise(bounds)):
        columns[:, start:stop] = (
            np.frombuffer(payload, np.uint8)
            .reshape(n_columns, 8, -1)
            .transpose(0, 2, 1)
        )
    return columns.view(np.int64)[:, :, 0], bounds


def _decode_messages(
    messages: pa.Table, n_measures: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    columns, bounds = _opened(messages, 1 + n_measures)
    keys = columns[0].view(np.uint64)
    for start, stop in pairwise(bounds):
        np.cumsum(keys[start:stop], out=keys[start:stop])
    return keys, columns[1:], bounds
