"""Byte-level BPE encoding and decoding that matches tiktoken's output for the same ranks.

Each task processes the corpus in chunks of `REPLAY_BYTES`, applies the merges once to a chunk's distinct words, and
reassembles the documents from the encoded words. Words are tokenized independently, so the result is the same as
a single pass over the whole corpus and requires no shuffle.
"""

import base64
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillbook.llm.arrays import lengths_to_offsets, slice_by_size
from tillbook.llm.merge_replay import Merges, encode_words

# Pre-tokenization pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

REPLAY_BYTES = 8 << 20
# Cap the vocabulary size because it is broadcast.
MAX_TOKENS = 1 << 21

_DECODE_BATCH_BYTES = 4 << 20


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary in tiktoken format: one base64-encoded token and its rank (token id) per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    as_bytes: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize `text_col`, adding or replacing the `token_ids` and `n_tokens` columns.

    Token ids are an array or, with `as_bytes`, packed little-endian uint32 values as consumed by training jobs.
    Each match of `pattern` is encoded separately, with no special tokens. Null text is treated as empty. Each row
    is encoded independently, regardless of its length or other columns.
    """
    broadcast_merges = docs.sparkSession.sparkContext.broadcast(
        tuple(Merges.from_ranks(_validate_ranks(ranks)))
    )
    splitter = regex.compile(pattern)
    if splitter.groups:
        raise ValueError("the split pattern must not have capturing groups")

    @F.arrow_udf("binary" if as_bytes else "array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_size(
                pc.binary_length(texts).fill_null(0).to_numpy(), REPLAY_BYTES
            ):
                ids = _encode_batch(
                    texts[chunk], splitter.findall, Merges(*broadcast_merges.value)
                )
                yield _to_bytes(ids) if as_bytes else ids

    n_tokens = F.expr(
        "octet_length(token_ids) DIV 4" if as_bytes else "bigint(size(token_ids))"
    )
    return docs.withColumn(
        "token_ids", encode(F.col(text_col).cast("string"))
    ).withColumn("n_tokens", n_tokens)


def decode_tokens(
    docs: DataFrame, ranks: Mapping[bytes, int], ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids to bytes, adding or replacing the `decoded` column.

    Accepts either output format of `encode_texts`. The result is binary because a slice of a token sequence may
    not be valid UTF-8. It is null if the input is null or contains a null or out-of-vocabulary id.
    """
    id_to_token = {rank: token for token, rank in _validate_ranks(ranks).items()}
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)]
    )
    as_bytes = docs.select(ids_col).schema[0].dataType == BinaryType()

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = pa.array(broadcast_vocab.value, pa.binary())
        for rows in batches:
            id_lists = _to_lists(rows) if as_bytes else rows
            for chunk in slice_by_size(
                4 * id_lists.value_lengths().fill_null(0).to_numpy(),
                _DECODE_BATCH_BYTES,
            ):
                yield _decode_batch(id_lists[chunk], vocab)

    ids = F.col(ids_col)
    return docs.withColumn(
        "decoded",
        decode(F.when(F.octet_length(ids) % 4 == 0, ids) if as_bytes else ids),
    )


def _validate_ranks(ranks: Mapping[bytes, int]) -> Mapping[bytes, int]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    if len(set(ranks.values())) < len(ranks) or not all(
        0 <= rank < MAX_TOKENS for rank in ranks.values()
    ):
        raise ValueError(
            f"ranks must be distinct and lie between 0 and {MAX_TOKENS - 1}"
        )
    return ranks


def _encode_batch(
    texts: pa.Array, split: Callable[[str], list[str]], merges: Merges
) -> pa.ListArray:
    word_to_id = defaultdict(count().__next__)
    word_ids, doc_offsets = array("i"), [0]
    for text in texts:
        word_ids.extend(map(word_to_id.__getitem__, split(text.as_py() or "")))
        doc_offsets.append(len(word_ids))
    distinct_words = [word.encode() for word in word_to_id]
    word_to_id.clear()
    tokens = encode_words(distinct_words, merges).take(
        np.frombuffer(word_ids, np.int32)
    )
    return pa.ListArray.from_arrays(tokens.offsets.take(doc_offsets), tokens.values)


def _decode_batch(id_lists: pa.ListArray, vocab: pa.Array) -> pa.Array:
    """Decode lists of token ids to bytes. The last `vocab` entry is a null sentinel for out-of-vocabulary ids."""
    ids = np.minimum(
        id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint64), len(vocab) - 1
    )
    offsets = lengths_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    ).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, vocab.take(ids), mask=id_lists.is_null()), b""
    )


def _to_bytes(id_lists: pa.ListArray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(4 * id_lists.offsets.to_numpy()),
        pa.py_buffer(id_lists.values.to_numpy()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)


def _to_lists(rows: pa.Array) -> pa.ListArray:
    rows = rows.cast(pa.binary())
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(rows) + 1, 4 * rows.offset)
    ids = np.frombuffer(data[offsets[0] : offsets[-1]], "<i4")
    return pa.ListArray.from_arrays(
        (offsets - offsets[0]) // 4, ids, mask=rows.is_null()
    )
