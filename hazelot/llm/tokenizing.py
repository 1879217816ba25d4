"""Text tokenization using a vocabulary file from the ``tokenizers`` library.

Token ids are *packed* into a binary column of little-endian unsigned 32-bit integers, which Spark can shuffle,
slice and hash without processing individual ids. Unpack them with ``numpy.frombuffer(ids, "<u4")``.
"""

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from hazelot.llm.batches import (
    BatchFunction,
    from_ragged,
    gather_and_concat,
    sizes_to_offsets,
    to_ragged,
)

ID_TYPE = np.dtype("<u4")

# Pre-tokenization regex for byte-level vocabularies. A match never crosses a `split_words` boundary.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum size of each worker's cache of words and their token ids.
CACHE_BYTES = 48 * 2**20

# Tokenizer steps for vocabularies with end-of-word markers that give the same result per word as on the full text.
_WORD_END_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
_WORD_END_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_END_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

_BYTES = np.arange(256)
_IS_LETTER = ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z"))
_IS_MARK = np.isin(_BYTES, list(b".,\n"))
# In UTF-8, all non-ASCII whitespace starts with one of these four bytes.
_IS_NON_SPACE_START = (_BYTES > ord(" ")) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_count(packed_ids: Column | str) -> Column:
    """Return the number of token ids in each row of a packed column."""
    return (octet_length(packed_ids) / ID_TYPE.itemsize).cast("bigint")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each word's leading space, and between a letter and a following period, comma or newline.

    Returns the segments, which concatenate back to the original texts, and each text's offsets into them.
    """
    content, offsets = to_ragged(texts)
    candidates = np.flatnonzero(content[1:-1] <= ord(".")) + 1
    starts_word = (content[candidates] == ord(" ")) & _IS_NON_SPACE_START[
        content[candidates + 1]
    ]
    ends_word = _IS_MARK[content[candidates]] & _IS_LETTER[content[candidates - 1]]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[candidates[starts_word | ends_word]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_ragged(content, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )


class WordCache:
    """Encodes texts to packed token ids word by word, calling ``encode`` only for cache misses."""

    def __init__(self, encode: BatchFunction) -> None:
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        return gather_and_concat(
            self._look_up(dict_encoded.dictionary),
            dict_encoded.indices.to_numpy(),
            offsets,
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        # Use the cache as the probe side so the hash table is built on the smaller input.
        match_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(match_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        packed_ids = self._ids.take(cache_indices)
        # Evict the newer half of the cache, since frequent words tend to be seen early.
        while len(self._words) and self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return packed_ids


class DocumentEncoder:
    """Encodes texts to packed token ids, appending ``end_id`` to each text.

    No other special tokens are added, and special-token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._end_id = end_id
        self._encode = (
            WordCache(self._encode_whole)
            if _is_wordwise(json.loads(tokenizer_json))
            else self._encode_whole
        )
        self.largest_id = max(end_id, *self._tokenizer.get_vocab().values())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``texts`` as a ragged array."""
        token_ids, offsets = to_ragged(self._encode(texts), ID_TYPE)
        return np.insert(token_ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_whole(self, texts: pa.Array, batch_size: int = 4096) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        for start in range(0, len(texts), batch_size):
            batch = texts[start : start + batch_size].to_pylist()
            token_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            encoded.append(
                from_ragged(
                    np.fromiter(chain.from_iterable(token_ids), ID_TYPE),
                    sizes_to_offsets([*map(len, token_ids)]),
                )
            )
        return pa.concat_arrays(encoded)


def make_encoder_factory(
    tokenizer_file: str, end_id: int
) -> Callable[[], DocumentEncoder]:
    """Return a factory that creates an encoder inside a task.

    The file is read on the driver, so executors do not need a copy of it.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def create_encoder() -> DocumentEncoder:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return DocumentEncoder(tokenizer_json, end_id)

    return create_encoder


def _is_wordwise(config: dict) -> bool:
    """Return whether encoding the `split_words` segments separately is known to match encoding the full text."""

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            config[stage].get(steps_key, [config[stage]]) if config.get(stage) else []
        )

    *split_steps, last_step = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        last_step.get("type") == "ByteLevel"
        and not last_step.get("add_prefix_space", True)
        and split_steps
        == ([] if last_step.get("use_regex", True) else [_WORD_END_SPLIT])
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(token["special"] for token in config.get("added_tokens", []))
        and not config["model"].get("dropout")
    )
