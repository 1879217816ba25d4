"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hazelot.llm import byte_bpe, queries, tokenizing
from hazelot.llm.tokenizing import BYTE_LEVEL_PATTERN, WordCache, get_vocabulary_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_clashing_columns
from tests.support import assert_same_rows, read_table_rows

RANKS_FILE = "byte_bpe_50k.tiktoken"
TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "\x85",
    ".",
    ",",
    "'s",
    "'",
    "a",
    "the",
    "7",
    "é",
    "語",
    "😀",
]


def load(name):
    ranks = byte_bpe.parse_ranks(Path(get_vocabulary_path(name)).read_bytes())
    reference_encoding = tiktoken.Encoding(
        name, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode_with_tiktoken(text):
        return np.array(reference_encoding.encode_ordinary(text or ""), "<u4").tobytes()

    return (
        byte_bpe.PieceEncoder(ranks, BYTE_LEVEL_PATTERN),
        byte_bpe.Decoder(ranks),
        encode_with_tiktoken,
    )


@pytest.fixture(scope="module")
def codec():
    return load(RANKS_FILE)


def assert_round_trip(codec, texts):
    encode, decode, encode_with_tiktoken = codec
    token_ids = WordCache(encode)(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [encode_with_tiktoken(text) for text in texts]
    assert decode(token_ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS)
            | st.text(st.characters(max_codepoint=0x52F), max_size=3)
        )
    )
)
def test_token_ids_match_tiktoken_for_arbitrary_text(codec, texts):
    assert_round_trip(codec, ["".join(fragments) for fragments in texts])


def test_round_trips_merge_ties_and_bucket_width_boundaries(codec):
    rng = random.Random(1)
    sizes = [
        width + offset for width in byte_bpe.BUCKET_WIDTHS for offset in (-1, 0, 1)
    ] + [20_000]
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in ("a", "=-", "etaoin", " ")
        for size in sizes
    ]
    assert_round_trip(codec, texts)


def test_round_trips_with_alternate_vocabulary():
    assert_round_trip(
        load("byte_bpe_multi_50k.tiktoken"), [text or "" for _, text in EDGE_CASE_ROWS]
    )


def test_full_cache_does_not_change_token_ids(codec, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    encode, _, encode_with_tiktoken = codec
    cached_encode = WordCache(encode)
    for seed in (1, 2, 1, 3, 2):
        assert cached_encode(pa.array([prose(seed, 20)])).to_pylist() == [
            encode_with_tiktoken(prose(seed, 20))
        ]


def test_decode_rejects_unknown_token_id(codec):
    with pytest.raises(ValueError, match="no id 4000000000"):
        codec[1](pa.array([np.array([1, 4_000_000_000], "<u4").tobytes()]))


def test_round_trips_edge_case_rows(spark, codec):
    ranks_path = get_vocabulary_path(RANKS_FILE)
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    result_df = docs.select("doc_id", byte_bpe.encode("text", ranks_path).alias("ids"))
    result_df = result_df.withColumn("bytes", byte_bpe.decode("ids", ranks_path))
    expected = [
        {"doc_id": doc_id, "ids": codec[2](text), "bytes": (text or "").encode()}
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(result_df, expected)
    assert (
        documents(spark, []).select(byte_bpe.encode("text", ranks_path)).collect() == []
    )


def test_query_hashes_token_ids_and_decoded_bytes(spark, sample_dir, codec):
    def compute_digests(doc):
        token_ids = codec[2](doc["text"])
        ids_digest, text_digest = (
            hashlib.sha256(content).hexdigest()
            for content in (token_ids, doc["text"].encode())
        )
        return {
            "n_tokens": len(token_ids) // 4,
            "ids_sha256": ids_digest,
            "decoded_sha256": text_digest,
        }

    expected = [
        {"doc_id": doc["doc_id"], **compute_digests(doc)}
        for doc in read_table_rows(sample_dir, "documents")
    ]
    assert_same_rows(queries.byte_pair_round_trip(spark, sample_dir), expected)
