"""Tests that token IDs match the tokenizers library and round-trip through Arrow files."""

import json
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from hazelot.llm import queries
from hazelot.llm.token_files import (
    TokenDataset,
    TokenShard,
    read_manifest,
    read_token_files,
    write_token_files,
)
from hazelot.llm.tokenizing import DocumentEncoder, get_vocabulary_path
from hazelot.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    documents_from_texts,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows, read_table_rows, collect_sorted_rows

BYTE_BPE_FILE = "byte_bpe_50k.json"


def read_tokenizer_definition(name):
    return Path(get_vocabulary_path(name)).read_text(encoding="utf-8")


def reference_token_ids(definition, texts, end_id):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "changes"),
    [
        (BYTE_BPE_FILE, {}),
        ("word_bpe_49k.json", {}),
        (
            BYTE_BPE_FILE,
            {"normalizer": {"type": "Strip", "strip_left": True, "strip_right": True}},
        ),
    ],
    ids=["byte level", "word ends", "only as whole texts"],
)
def test_encoder_matches_tokenizers_library(name, changes):
    definition = json.dumps(json.loads(read_tokenizer_definition(name)) | changes)
    rng = random.Random(1)
    fragments = [
        *"   \n\n\t.,'!7aeAΣİé語́  　\x85\x1c",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
    ]
    encode = DocumentEncoder(definition, 2)
    for _ in range(2):
        texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(500)]
        ids, offsets = encode(pa.array(texts))
        assert [
            row.tolist() for row in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(definition, texts, 2)


@pytest.mark.parametrize(("sequence_length", "end_id"), [(16, 2), (2048, 70_000)])
def test_edge_case_rows_round_trip_in_order_with_zero_copy_reads(
    spark, tmp_path, sequence_length, end_id
):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    output_dir = str(tmp_path)
    # Simulate an orphaned shard file left by a failed task.
    (tmp_path / "shard-000000-lost.arrow").write_bytes(b"ARROW1")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            docs,
            output_dir,
            get_vocabulary_path(BYTE_BPE_FILE),
            end_id,
            sequence_length,
        )

    token_rows = sorted(
        rows(read_token_files(spark, output_dir)), key=lambda row: row["start"]
    )
    ids = [np.frombuffer(row["token_ids"], "<u4").tolist() for row in token_rows]
    expected = reference_token_ids(
        read_tokenizer_definition(BYTE_BPE_FILE),
        [text for _, text in EDGE_CASE_ROWS],
        end_id,
    )
    actual = sorted(
        (str(row["doc_id"]), doc_tokens)
        for row, doc_tokens in zip(token_rows, ids, strict=True)
    )
    assert actual == sorted(
        (str(row[0]), doc_tokens)
        for row, doc_tokens in zip(EDGE_CASE_ROWS, expected, strict=True)
    )
    assert [row["doc_id"] for row in token_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None),
    ]
    assert [row["start"] for row in token_rows] == np.cumsum([0, *map(len, ids)])[
        :-1
    ].tolist()

    token_stream = []
    manifest = rows(read_manifest(spark, output_dir).orderBy("shard"))
    assert len(manifest) > 1
    for entry in manifest:
        mapped_file = pa.memory_map(f"{output_dir}/{entry['file']}")
        shard = TokenShard(mapped_file)
        file_bytes = np.frombuffer(mapped_file.read_buffer(), np.uint8)
        assert len(shard) == entry["sequences"] and np.shares_memory(
            shard[-1][0], file_bytes
        )
        for sequence, mask in shard:
            assert len(sequence) == len(mask) == sequence_length
            token_stream += sequence[mask.to_pylist()].tolist()
    assert token_stream == [token for doc_tokens in ids for token in doc_tokens]


@pytest.mark.parametrize("shard_tokens", [1, 500])
def test_task_writes_size_bounded_shards_that_load_as_one_dataset(
    spark, tmp_path, shard_tokens
):
    texts = [None, *(prose(seed, 1 + seed % 5) for seed in range(8)), prose(8, 40), ""]
    output_dir = str(tmp_path)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(
            documents_from_texts(spark, texts),
            output_dir,
            get_vocabulary_path(BYTE_BPE_FILE),
            2,
            16,
            shard_tokens=shard_tokens,
        )

    expected = reference_token_ids(read_tokenizer_definition(BYTE_BPE_FILE), texts, 2)
    shard_sizes = []
    for ids in expected:
        shard_sizes.append(
            len(ids)
            + (
                shard_sizes.pop()
                if shard_sizes and shard_sizes[-1] < shard_tokens
                else 0
            )
        )
    assert (
        collect_sorted_rows(read_manifest(spark, output_dir), "shard", "tokens")
        == list(enumerate(shard_sizes))
        and len(shard_sizes) > 2
    )
    start_offsets = np.cumsum([0, *map(len, expected)])[:-1].tolist()
    assert collect_sorted_rows(
        read_token_files(spark, output_dir), "doc_id", "start"
    ) == list(enumerate(start_offsets))

    dataset = TokenDataset(output_dir)
    assert (
        len(dataset) == sum(-(-size // 16) for size in shard_sizes)
        and not dataset[-1][0].flags.owndata
    )
    assert [token for ids, mask in dataset for token in ids[mask.to_pylist()]] == sum(
        expected, []
    )


def test_empty_dataset_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), get_vocabulary_path(BYTE_BPE_FILE), 2
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(spark, EDGE_CASE_ROWS),
            str(tmp_path),
            get_vocabulary_path(BYTE_BPE_FILE),
            2,
        )
    assert (
        read_token_files(spark, str(tmp_path)).collect()
        == list(TokenDataset(str(tmp_path)))
        == []
    )


def test_query_returns_checksums_of_stored_token_ids(spark, sample_dir):
    docs = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    expected = []
    start = 0
    for doc, ids in zip(
        docs,
        reference_token_ids(
            read_tokenizer_definition(BYTE_BPE_FILE), [doc["text"] for doc in docs], 2
        ),
        strict=True,
    ):
        checksum = zlib.crc32(np.array(ids, "<u4"))
        expected.append(
            {
                "doc_id": doc["doc_id"],
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": checksum,
            }
        )
        start += len(ids)
    assert_same_rows(queries.token_file_contents(spark, sample_dir), expected)
