"""Rule-based quality filtering: drop low-quality lines, then reject documents that lose too much text.

All rules are row-level Spark SQL expressions, so a corpus is cleaned in a single pass without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hazelot.llm.frames import let, text_or_empty, unique_column_name, with_fields
from hazelot.operators.tuning import evaluate_once

RULES = ("navigation", "boilerplate", "punctuation")

# Link and button labels, matched against the whole line.
MENU_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "learn more",
    "log in",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases that indicate legal, consent or placeholder boilerplate.
NOTICE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
    "we use cookies",
)

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEANING = ("clean_text", "lost_share", *(f"n_{rule}_lines" for rule in RULES))

_WINDOW = 5
_WORD_SEPARATOR = r"[\x20\x09-\x0D]+"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&|<>!]"
_MENU_SEPARATOR = r" [|>»·•](?!\S)"
_SENTENCE_END = r"""(?:[.!?…؟।]["'”’»)\]]*+(?!\S)|[。！？])"""
_REPEATED_WORD = r"(?<!\S)(\S++)(?: \1){3}(?!\S)"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters.

    A line is tagged with the first rule below that matches. Blank lines always pass.

    - navigation: the line is one of the ``menu_labels``, or has at least two separators such as ' | '
      and an average item length of at most ``max_menu_item_chars``.
    - boilerplate: the line contains one of the ``notice_phrases`` and is at most ``max_notice_chars`` long.
    - punctuation: the line has no sentence terminator, or is unterminated and repeats a word four times in a
      row, or has at least six symbols and exclamation marks that make up more than ``max_noise_share`` of it.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_share: float = 0.5
    max_menu_item_chars: int = 30
    max_notice_chars: int = 160
    max_noise_share: float = 0.1
    menu_labels: Sequence[str] = MENU_LABELS
    notice_phrases: Sequence[str] = NOTICE_PHRASES

    def failed_rule(self, line: Column) -> Column:
        """Return the name of the first rule that ``line`` fails, or null if it passes them all."""

        def evaluate_rules(line_length: Column) -> Column:
            is_menu = let(
                regexp_count(line, lit(_MENU_SEPARATOR)),
                lambda n_separators: (n_separators >= 2)
                & (line_length / (n_separators + 1) <= self.max_menu_item_chars),
            )
            is_menu_label = (line_length <= self.max_menu_item_chars) & line.rlike(
                rf"(?i)\A\W*{_build_alternation(self.menu_labels)}\W*\z"
            )
            is_notice = (line_length <= self.max_notice_chars) & line.rlike(
                rf"(?i)\b{_build_alternation(self.notice_phrases)}\b"
            )
            is_noisy = let(
                regexp_count(line, lit(_NOISE)),
                lambda n_noise_chars: (n_noise_chars >= 6)
                & (n_noise_chars > line_length * self.max_noise_share),
            )
            ends_sentence = line.endswith(".") | right(rtrim(line), lit(4)).rlike(
                _SENTENCE_END
            )
            is_fragment = ~ends_sentence & (
                ~line.rlike(_SENTENCE_END) | line.rlike(_REPEATED_WORD)
            )
            return (
                when(~line.rlike(_WORD_CHARACTER), None)
                .when(is_menu | is_menu_label, "navigation")
                .when(is_notice, "boilerplate")
                .when(is_fragment | is_noisy, "punctuation")
            )

        return let(length(line), evaluate_rules)


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Add the `STATISTICS` columns for the original text, the `CLEANING` columns, and two quality flags.

    ``base_failed`` is true if a document has too few words or too many in repeated passages. ``kept`` is true
    for all other documents, unless cleaning removed strictly more than ``max_lost_share`` of their characters.
    Null or empty texts have zero counts and fail. Rows of any length are evaluated independently, so duplicates
    get the same result and empty input produces empty output. Existing columns with these names are overwritten.
    """
    return with_fields(
        docs,
        _assessment(text_column, rules),
        (*STATISTICS, "base_failed", "kept", *CLEANING),
    )


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Return the documents that pass `assess_quality`, with failed lines removed. Other columns are unchanged."""
    temp_column = unique_column_name(docs, "assessment")
    assessed = evaluate_once(docs, **{temp_column: _assessment(text_column, rules)})
    return (
        assessed.filter(col(temp_column)["kept"])
        .withColumn(text_column, col(temp_column)["clean_text"])
        .drop(temp_column)
    )


def _assessment(text_column: str, rules: QualityRules) -> Column:
    def apply_thresholds(stats: Column, cleaned: Column) -> Column:
        n_words = stats["n_words"]
        base_failed = (n_words < rules.min_words) | (
            100 * stats["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        return struct(
            *(stats[name].alias(name) for name in STATISTICS),
            base_failed.alias("base_failed"),
            (~base_failed & (cleaned["lost_share"] <= rules.max_lost_share)).alias(
                "kept"
            ),
            *(cleaned[name].alias(name) for name in CLEANING),
        )

    text = text_or_empty(text_column)
    cleaning_expr = clean_lines(text, rules)
    return let(
        text_statistics(text),
        lambda stats: let(
            cleaning_expr, lambda cleaned: apply_thresholds(stats, cleaned)
        ),
    )


def clean_lines(text: Column, rules: QualityRules) -> Column:
    """Return a `CLEANING` struct: the cleaned text, the fraction of characters removed, and failed lines per rule."""

    def count_chars(lines: Column) -> Column:
        return length(array_join(lines["line"], ""))

    def summarize(lines: Column) -> Column:
        def count_failures(rule: str) -> Column:
            return (
                size(F.filter(lines, lambda line: line["rule"] == rule))
                .cast("bigint")
                .alias(f"n_{rule}_lines")
            )

        valid_lines = F.filter(lines, lambda line: line["rule"].isNull())
        removed_chars = count_chars(
            F.filter(lines, lambda line: line["rule"].isNotNull())
        )
        return struct(
            array_join(valid_lines["line"], "\n").alias("clean_text"),
            let(
                removed_chars,
                lambda n: when(n > 0, n / count_chars(lines)).otherwise(0.0),
            ).alias("lost_share"),
            *map(count_failures, RULES),
        )

    def tag_line(line: Column) -> Column:
        return struct(line.alias("line"), rules.failed_rule(line).alias("rule"))

    return let(transform(split(text, "\n"), tag_line), summarize)


def text_statistics(text: Column) -> Column:
    """Return a `STATISTICS` struct, splitting words on ASCII whitespace.

    The fields count words, word characters, symbols, non-blank lines that duplicate an earlier line, and
    words covered by a 5-gram that occurs more than once.
    """

    def compute_stats(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))
        counts = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(_SYMBOL)),
            let(lines, _count_duplicates),
            _count_repeated_words(words),
        )
        return struct(
            *(
                count.cast("bigint").alias(name)
                for name, count in zip(STATISTICS, counts, strict=True)
            )
        )

    return let(array_remove(split(text, _WORD_SEPARATOR), ""), compute_stats)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Duplicates are found by sorting, in O(n log n) time."""
    starts = sequence(lit(0), size(words) - _WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + step) for step in range(_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["text"] == get(ngrams, i - 1)["text"]) | (
                ngram["text"] == get(ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        word_counts = transform(
            dup_starts,
            lambda start, i: least(get(dup_starts, i + 1) - start, lit(_WINDOW)),
        )
        return aggregate(word_counts, lit(0), lambda total, count: total + count)

    # Fast path: most texts have no repeated n-grams, which hashing detects without a sort.
    return (
        when(size(words) <= _WINDOW, 0)
        .when(
            let(
                transform(starts, lambda start: xxhash64(*get_ngram(start))),
                _count_duplicates,
            )
            == 0,
            0,
        )
        .otherwise(
            let(
                let(
                    sort_array(transform(starts, build_ngram_struct)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )


def _build_alternation(phrases: Sequence[str]) -> str:
    return "(?:" + ("|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)") + ")"
