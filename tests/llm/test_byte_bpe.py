import random
import struct
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
import tiktoken

from tests.llm.corpora import EDGE_CASE_TEXTS, create_df
from tests.support import collect_tuples
from tillbook.llm import byte_bpe
from tillbook.llm.byte_bpe import SPLIT_PATTERN, decode_tokens, encode_texts
from tillbook.llm.merge_replay import Merges, encode_words
from tillbook.llm.queries import load_production_ranks, token_digests


@pytest.fixture(scope="module")
def ranks():
    return load_production_ranks()


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REPLAY_BYTES", 30_000)
    rng = random.Random(1)
    pieces = [
        *"aab  \n\t'sdé中😀1٣!?\x00\x1c\x85\xa0\u3000\u0301",
        "the",
        "'ll",
        "<|endoftext|>",
        "....",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "the" * 9000,
        " " * 999,
        *["".join(rng.choices(pieces, k=60)) for _ in range(300)],
    ]
    rows = [(None, text, "clash", -1) for text in texts + texts[:3]]
    docs = create_df(
        spark, rows, "doc_id long, text string, token_ids string, n_tokens long"
    )
    actual = collect_tuples(decode_tokens(encode_texts(docs, ranks), ranks))
    encode = make_tiktoken_encoder(ranks)
    assert len(actual) == len(rows)
    for _, text, ids, n_tokens, decoded in actual:
        assert (ids, n_tokens, decoded) == (
            encode(text or ""),
            len(ids),
            (text or "").encode(),
        )


def test_merges_match_tiktoken_for_arbitrary_rank_order():
    """Cover vocabularies where a token can outrank its own parts, which BPE training would never produce."""
    for seed in range(150):
        rng = random.Random(seed)
        multibyte_tokens = dict.fromkeys(
            "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(16)
        )
        ranks = {
            token: rank
            for rank, token in enumerate(
                [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
            )
        }
        words = [
            "".join(rng.choices("aab", k=rng.randint(1, 24)))
            for _ in range(rng.choice([1, 40]))
        ]
        encoded = encode_words(
            [word.encode() for word in words], Merges.from_ranks(ranks)
        )
        assert encoded.to_pylist() == list(map(make_tiktoken_encoder(ranks), words))


def test_invalid_token_ids_decode_to_null(spark, ranks):
    array_df = create_df(
        spark,
        [([64],), ([],), (None,), ([64, None],), ([-1],), ([10**6],)],
        "token_ids array<int>",
    )
    assert [row[1] for row in collect_tuples(decode_tokens(array_df, ranks))] == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
    ]
    binary_df = create_df(
        spark,
        [(b"@\0\0\0",), (b"",), (None,), (b"@\0",), (b"\xff" * 4,)],
        "token_ids binary",
    )
    assert [row[1] for row in collect_tuples(decode_tokens(binary_df, ranks))] == [
        b"a",
        b"",
        None,
        None,
        None,
    ]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, ranks):
    assert (
        collect_tuples(decode_tokens(encode_texts(create_df(spark, []), ranks), ranks))
        == []
    )
    with pytest.raises(ValueError, match="256 bytes"):
        encode_texts(create_df(spark, []), {b"a": 0})


def test_token_digests_match_tiktoken_on_sample_documents(spark, ranks, data_dir):
    encode = make_tiktoken_encoder(ranks)
    expected = []
    for doc_id, text in collect_tuples(
        pq.read_table(
            data_dir / "sf0.001" / "documents.parquet", columns=["doc_id", "text"]
        )
    ):
        ids = encode(text)
        digests = (
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(
        collect_tuples(token_digests(spark, str(data_dir / "sf0.001")))
    ) == sorted(expected)
