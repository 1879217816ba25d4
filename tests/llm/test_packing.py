"""Tests for the sequence packing plan and the assignment of chunks to sequences."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest

from hazelot.llm import queries
from hazelot.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from hazelot.llm.packing_plan import solve_knapsack, plan_sequences, solve_fractional
from hazelot.llm.tokenizing import get_vocabulary_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.llm.test_token_files import read_tokenizer_definition, reference_token_ids
from tests.support import assert_same_rows, create_df, rows, read_table_rows

WORD_BPE_FILE = "word_bpe_49k.json"


def expected_chunks(data, capacity):
    for (doc_id, _), ids in zip(
        data,
        reference_token_ids(
            read_tokenizer_definition(WORD_BPE_FILE), [row[1] for row in data], 0
        ),
        strict=True,
    ):
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk_tokens = np.array(ids[start : start + capacity], "<u4")
            yield {
                "doc_id": doc_id,
                "piece": chunk_index,
                "start": start,
                "length": len(chunk_tokens),
                "token_ids": chunk_tokens.tobytes(),
            }


def assert_tightly_packed(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    assert (
        len(sequence_lengths)
        <= math.ceil(1.01 * sum(sequence_lengths.values()) / capacity) + 1
    )


def test_knapsack_matches_brute_force():
    prices = np.array([0, 0, 0.2, 0.35, 0, 0.62, 0.6, 0.8, 0, 0, 0])
    values, solutions = solve_knapsack(prices)
    candidates = [
        lengths
        for count in range(6)
        for lengths in combinations_with_replacement(range(2, 8), count)
    ]
    for capacity, solution in enumerate(solutions):
        best_value = max(
            sum(prices[list(lengths)])
            for lengths in candidates
            if sum(lengths) <= capacity
        )
        assert sum(solution) <= capacity and values[capacity] == pytest.approx(
            best_value
        ) == sum(prices[list(solution)])


def test_linear_program_finds_optimum_missed_by_greedy_packing():
    # Longest-first packing needs 11,000 sequences for these chunks.
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert sum(solve_fractional(histogram, 100).values()) == pytest.approx(9000)
    assert sum(count for _, count in plan_sequences(histogram, 100)) == 9000


@pytest.mark.parametrize("scale", [1, 40, 10**10])
def test_plan_assigns_every_chunk_exactly_once(scale):
    rng = random.Random(scale)
    lengths = rng.sample(range(1, 257), 200)
    histogram = {
        length: rng.randint(1, scale * (300 - length) // 40) for length in lengths
    }
    plan = plan_sequences(histogram, 256)
    assigned_counts = Counter()
    for configuration, num_sequences in plan:
        assert (
            num_sequences > 0
            and sum(length * count for length, count in configuration) <= 256
        )
        for length, count in configuration:
            assigned_counts[length] += count * num_sequences
    assert assigned_counts == histogram
    assert (
        sum(count for _, count in plan)
        <= 1.02 * sum(length * n for length, n in histogram.items()) / 256
    )


def test_splits_packs_and_assembles_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    packed_df = pack_pieces(
        tokenize_and_split(docs, get_vocabulary_path(WORD_BPE_FILE), 0, capacity=64),
        capacity=64,
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        list(expected_chunks(EDGE_CASE_ROWS, 64)),
    )
    chunks = rows(packed_df)
    sequences = {row["sequence_id"]: row for row in rows(assemble_sequences(packed_df))}
    assert_tightly_packed(chunks, 64)
    for chunk in chunks:
        assert sequences[chunk["sequence_id"]]["token_ids"][
            4 * chunk["offset"] :
        ].startswith(chunk["token_ids"])


def test_identical_chunks_across_partitions_get_unique_positions(spark):
    chunks_df = spark.range(3000, numPartitions=7).selectExpr(
        "if(id < 2000, 3, 4) AS length", "0 AS offset", "1 AS `a.b`"
    )
    packed_df = pack_pieces(chunks_df.withColumn("_row", chunks_df.length), capacity=10)
    assert packed_df.columns == ["length", "a.b", "_row", "sequence_id", "offset"]
    assert_tightly_packed(rows(packed_df), 10)


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            tokenize_and_split(
                documents(spark, []), get_vocabulary_path(WORD_BPE_FILE), 0
            )
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(
            create_df(spark, "length bigint", [(3,), (None,), (9,)]), capacity=8
        )


def test_query_packs_every_chunk(spark, sample_dir):
    data = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    expected = list(expected_chunks(data, 2048))
    for chunk in expected:
        chunk["ids_crc32"] = zlib.crc32(chunk.pop("token_ids"))
    packed_df = queries.packed_pieces(spark, sample_dir)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert_tightly_packed(rows(packed_df), 2048)
