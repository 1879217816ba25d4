"""Tests for line-level cleaning rules and word statistics."""

import random
import re
from collections import Counter

from hazelot.llm import queries
from hazelot.llm.quality_rules import (
    STATISTICS,
    QualityRules,
    assess_quality,
    clean_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    documents_from_texts,
    prose,
    with_clashing_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    evaluate_column_function,
    get_physical_plan,
    rows,
    read_table_rows,
    collect_sorted_rows,
)


def expected_statistics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return {
        "doc_id": doc_id,
        **dict(zip(STATISTICS, counts, strict=True)),
        "base_failed": failed,
    }


def test_statistics_match_reference_implementation(spark):
    rng, tokens = random.Random(1), [
        "a",
        "b",
        "#",
        "😀",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        " ",
    ]
    data = [
        *EDGE_CASE_ROWS,
        *((100 + n, "".join(rng.choices(tokens, k=n))) for n in range(200)),
    ]
    data += [(400 + n, " ".join(rng.choices("ab", k=n))) for n in range(40)]
    assessed_df = assess_quality(with_clashing_columns(documents(spark, data)))
    assert_same_rows(
        assessed_df.select("doc_id", *STATISTICS, "base_failed"),
        [expected_statistics(*row) for row in data],
    )


def test_reports_first_failed_rule_per_line(spark):
    expected = {
        "A whole sentence.": None,
        'He asked: "Why?"': None,
        "これは文です。": None,
        "A sentence. Then it breaks off": None,
        "It costs $5 & takes 10% off!": None,
        "  ": None,
        "Home | News | Sport | Weather": "navigation",
        "Read more…": "navigation",
        "© 2020 Example. All Rights Reserved.": "boilerplate",
        "A long paragraph may well discuss a privacy policy. " * 4: None,
        "a heading without an end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "Win### big$$$ today.": "punctuation",
        "Fine. spam spam spam spam": "punctuation",
    }
    assert evaluate_column_function(
        spark, QualityRules().failed_rule, "string", list(expected)
    ) == list(expected.values())


def test_rejects_document_when_cleaning_removes_over_half_its_text(spark):
    valid_text = prose(1, 2)
    texts = [
        f"{valid_text}\n{'x' * len(valid_text)}",
        f"{valid_text}\n{'x' * (len(valid_text) + 1)}",
        f"Home\n{valid_text}\n\nAll rights reserved.",
    ]
    assessed_rows = collect_sorted_rows(
        assess_quality(documents_from_texts(spark, texts)),
        "doc_id",
        "kept",
        "clean_text",
        "n_navigation_lines",
    )
    assert assessed_rows == [
        (0, True, valid_text, 0),
        (1, False, valid_text, 0),
        (2, True, f"{valid_text}\n", 1),
    ]


def test_cleaning_preserves_extra_columns_and_duplicate_rows(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    assert_same_rows(
        clean_documents(docs),
        [row for row in rows(docs) if row["doc_id"] not in range(1, 7)],
    )
    assert (
        clean_documents(docs.limit(0)).count()
        == assess_quality(documents(spark, [])).count()
        == 0
    )


def test_query_rejects_low_quality_documents_without_python_udfs(spark, sample_dir):
    results_df = queries.quality_verdicts(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Join|Aggregate\\(", get_physical_plan(results_df)
    )
    results_by_id = {row["doc_id"]: row for row in rows(results_df)}
    for label in read_table_rows(sample_dir, "labels"):
        result = results_by_id[label["doc_id"]]
        assert result["kept"] == (label["quality"] == 1 and not result["base_failed"])
