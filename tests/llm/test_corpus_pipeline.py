"""End-to-end tests for the corpus pipeline. The email address is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    prose,
    with_clashing_columns,
)
from tests.llm.test_packing import assert_tightly_packed, expected_chunks
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    simulate_crash,
    rows,
    collect_sorted_rows,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    base_text = prose(20, 20)
    pii_text = f"{prose(21)} Write to jo@example.org today."
    extra_rows = [
        (20, base_text),
        (21, f"Home | News | Sport\n{base_text}"),
        (22, replace_random_words(base_text, 1, 1)),
    ]
    extra_rows += [(23, pii_text), (24, "$$$ " * 9)]
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, *extra_rows])
    ).withColumn("n_chars", lit(0).cast("bigint"))
    schema = docs.dtypes
    expected_ids = [doc_id for doc_id, _ in [*EDGE_CASE_ROWS, *extra_rows]]
    dropped_ids_by_stage = {
        "quality_rules": [1, 2, 3, 4, 5, 6, 24],
        "exact_dedup": [8, None, 20],
        "jaccard_join": [22],
        "pii": [],
    }

    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        for doc_id in dropped_ids_by_stage[name]:
            expected_ids.remove(doc_id)
        assert docs.dtypes == schema and sorted(
            str(row["doc_id"]) for row in rows(docs)
        ) == sorted(map(str, expected_ids))

    final_texts = {
        row["doc_id"]: row["text"]
        for row in rows(docs.filter(col("n_chars") == length("text")))
    }
    assert (final_texts[21], final_texts[23]) == (
        base_text,
        pii_text.replace("jo@example.org", "[EMAIL]"),
    )
    packed_df = pack(spark, docs, str(tmp_path))
    expected = list(expected_chunks(collect_sorted_rows(docs, "doc_id", "text"), 2048))
    assert_same_rows(packed_df.select(*expected[0]), expected)
    assert_tightly_packed(rows(packed_df), 2048)


def test_empty_corpus_returns_no_chunks_and_restart_skips_completed_stages(
    spark, tmp_path, sample_dir, monkeypatch
):
    pq.write_table(
        create_arrow_table(DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet"
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/corpus").collect() == []
    )
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, simulate_crash) for name, _ in corpus_pipeline.STAGES],
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/corpus").collect() == []
    )
    with pytest.raises(ValueError, match="was not made from"):
        corpus_pipeline.run(spark, sample_dir, f"{tmp_path}/corpus")
