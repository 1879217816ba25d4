"""Document quality scoring using gradient-boosted trees over language-agnostic text features."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from hazelot.llm.batches import (
    dictionary_encode_parts,
    map_slices,
    mix64,
    offsets_to_row_indices,
    to_ragged,
    sanitize_utf8,
)
from hazelot.llm.boosted_trees import BoostedTrees, BoostingParams, fit_trees
from hazelot.llm.frames import sample_labelled_texts

MAX_EXAMPLES = 20_000

# Byte classes. The fraction of a text's bytes in each class is used as a feature.
_BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": string.whitespace.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&<>",
    "bars": b"|",
    "non_ascii": bytes(range(128, 256)),
}

STATISTICS = (
    *_BYTE_KINDS,
    "byte_entropy",
    "words",
    "bytes_per_word",
    "short_words",
    "doubled_words",
    "repeated_words",
    "repeated_word_pairs",
    "repeated_word_fives",
    "words_per_line",
    "finished_lines",
    "repeated_lines",
)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    boosting_params: BoostingParams = BoostingParams(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> BoostedTrees:
    """Train on a hash-based sample of at most ``max_examples`` labelled documents (label 1 means high quality).

    Features are computed on the executors, so the texts are never collected to the driver. Examples are
    deduplicated and null labels are ignored. If there are no examples, the model scores every text 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        vectors = pa.FixedSizeListArray.from_arrays(
            compute_document_statistics(texts).ravel(), len(STATISTICS)
        )
        return vectors.cast(pa.list_(pa.float64()))

    texts = sample_labelled_texts(
        docs, labels, label_column, max_examples, id_column, text_column
    )
    statistics = map_slices(
        sanitize_utf8("text"), lambda: extract_features, "array<double>"
    )
    examples = texts.select(statistics.alias("statistics"), "label").distinct()
    table = (
        examples.orderBy(xxhash64("statistics", "label")).limit(max_examples).toArrow()
    )
    features = (
        pc.list_flatten(table["statistics"]).to_numpy().reshape(-1, len(STATISTICS))
    )
    return fit_trees(features, table["label"].to_numpy(), boosting_params)


def quality_score(text: Column | str, model: BoostedTrees) -> Column:
    """Return the predicted probability that ``text`` is high quality.

    The score depends only on the full text, so identical texts get identical scores. A null text is
    treated as an empty string, whose features are all 0. Empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(compute_document_statistics(texts)))

    return map_slices(sanitize_utf8(text), lambda: score_batch, "double")


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text.

    All are fractions except ``byte_entropy``, ``words``, ``bytes_per_word`` and ``words_per_line``.
    """
    content, offsets = to_ragged(texts)
    sizes = np.diff(offsets)
    histograms = np.array(
        [
            np.bincount(text_bytes, minlength=256)
            for text_bytes in np.split(content, offsets[1:-1])
        ]
    )
    columns = {
        name: histograms[:, list(byte_class)].sum(axis=1) / np.maximum(sizes, 1)
        for name, byte_class in _BYTE_KINDS.items()
    }
    byte_probs = histograms / np.maximum(sizes, 1)[:, None]
    columns["byte_entropy"] = -(
        byte_probs * np.log2(np.maximum(byte_probs, 1e-12))
    ).sum(axis=1)

    vocabulary, word_codes, word_offsets = dictionary_encode_parts(
        pc.ascii_split_whitespace(texts)
    )
    word_counts = np.diff(word_offsets)
    word_keys = _combine_row_and_code(word_codes, word_offsets)
    bigram_hashes = mix64(word_keys) + _lead(word_keys, word_offsets, 1)
    fivegram_hashes = mix64(
        mix64(bigram_hashes) + _lead(bigram_hashes, word_offsets, 2)
    ) + _lead(word_keys, word_offsets, 4)
    columns |= {
        "words": word_counts,
        "bytes_per_word": sizes / np.maximum(word_counts, 1),
        "short_words": _flagged_ratio(
            (pc.utf8_length(vocabulary).to_numpy() <= 3)[word_codes], word_offsets
        ),
        "doubled_words": _flagged_ratio(
            word_keys == _lead(word_keys, word_offsets, 1), word_offsets
        ),
        "repeated_words": _duplicate_ratio(word_keys, word_offsets),
        "repeated_word_pairs": _duplicate_ratio(bigram_hashes, word_offsets),
        "repeated_word_fives": _duplicate_ratio(fivegram_hashes, word_offsets),
    }

    distinct_lines, line_codes, line_offsets = dictionary_encode_parts(
        pc.split_pattern(texts, "\n")
    )
    last_chars = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(distinct_lines), -1)
    ends_sentence = pc.is_in(last_chars, value_set=pa.array(list('.?"。'))).to_numpy(
        zero_copy_only=False
    )
    columns |= {
        "words_per_line": word_counts / np.maximum(np.diff(line_offsets), 1),
        "finished_lines": _flagged_ratio(ends_sentence[line_codes], line_offsets),
        "repeated_lines": _duplicate_ratio(
            _combine_row_and_code(line_codes, line_offsets), line_offsets
        ),
    }
    return np.column_stack([columns[name] for name in STATISTICS])


def _combine_row_and_code(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a non-zero composite key that uniquely identifies each (row, code) pair."""
    return ((offsets_to_row_indices(offsets) + 1) << 32 | codes).view(np.uint64)


def _lead(values: np.ndarray, offsets: np.ndarray, steps: int) -> np.ndarray:
    """Return the value ``steps`` positions ahead within each row, or 0 past the end of the row."""
    shifted = np.concatenate([values, np.zeros(steps, values.dtype)])[steps:]
    for step in range(1, steps + 1):
        shifted[(offsets[1:] - step)[np.diff(offsets) >= step]] = 0
    return shifted


def _flagged_ratio(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets)) / np.maximum(
        np.diff(offsets), 1
    )


def _duplicate_ratio(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each row's keys that duplicate an earlier one. Rows must not share keys."""
    sorted_keys = keys.copy()
    for row in np.split(sorted_keys, offsets[1:-1]):
        row.sort()
    return _flagged_ratio(sorted_keys[:-1] == sorted_keys[1:], offsets)
