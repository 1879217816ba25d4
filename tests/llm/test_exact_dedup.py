"""Tests for exact deduplication."""

import re

import pytest
from pyspark.sql.functions import lit

from hazelot.llm import exact_dedup, frames, queries
from hazelot.llm.exact_dedup import (
    PREFIX_BYTES,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from hazelot.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    documents_from_texts,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, rows, run_sql

PREFIX = "x" * PREFIX_BYTES
SIMILAR_TEXTS = [
    "ab",
    "ba",
    "ab ",
    f"{PREFIX}a",
    f"{PREFIX}b",
    f"{PREFIX}a",
    "é",
    "é",
    prose(7, 3000),
]
DATA = [
    *EDGE_CASE_ROWS,
    *enumerate(SIMILAR_TEXTS, 20),
    *((n, "hot") for n in range(100, 400)),
]


def expected_dedup_row(doc_id, text):
    ids = [
        other_id for other_id, other_text in DATA if (other_text or "") == (text or "")
    ]
    keep_id = max(set(ids) - {None}, default=None)
    return {
        "doc_id": doc_id,
        "keep_id": keep_id,
        "group_size": len(ids),
        "kept": doc_id == keep_id,
    }


@pytest.mark.parametrize(
    "filter_words", [frames.FILTER_WORDS, 1], ids=["sparse filter", "full filter"]
)
def test_keeps_largest_id_per_duplicate_group(spark, monkeypatch, filter_words):
    monkeypatch.setattr(frames, "FILTER_WORDS", filter_words)
    docs = with_clashing_columns(documents(spark, DATA))
    assert_same_rows(
        find_exact_duplicates(docs), [expected_dedup_row(*row) for row in DATA]
    )
    expected_by_text = {
        row["text"]: row
        for row in rows(docs)
        if expected_dedup_row(row["doc_id"], row["text"])["kept"]
    }
    assert_same_rows(drop_exact_duplicates(docs), list(expected_by_text.values()))


def test_hashes_full_text_only_when_length_and_prefix_match(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    find_exact_duplicates(documents_from_texts(spark, SIMILAR_TEXTS))
    [hashed_df] = [df for df in materialized_dfs if {"id", "digest"} <= set(df.columns)]
    assert sorted(row.id for row in hashed_df.collect()) == [3, 4, 5]


def test_empty_input_returns_no_duplicates(spark):
    docs = documents(spark, []).withColumn("note", lit(1))
    assert find_exact_duplicates(docs, carry=["note"]).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    duplicates_df = queries.exact_duplicates(spark, sample_dir)
    assert not re.search("Python|Arrow|Window", get_physical_plan(duplicates_df))
    assert_same_rows(duplicates_df, run_sql(sample_dir, queries.EXACT_DUPLICATES_SQL))
