"""Word shingling: represent each text as a sorted set of 64-bit shingle hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hazelot.llm.batches import dictionary_encode_parts, mix64


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingle hashes, after lowercasing A-Z and splitting on ASCII whitespace.

    A text with fewer than ``shingle_size`` words produces one shingle of all its words, or none if it has no words.
    """
    vocabulary, codes, offsets = dictionary_encode_parts(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    )
    vocab_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[codes]
    shingle_hashes = _window_hashes(word_hashes, shingle_size)

    shingle_sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if end - start < shingle_size:
            shingle_sets.append(_window_hashes(word_hashes[start:end], end - start))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return shingle_sets


def _window_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    hashes = word_hashes
    for step in range(1, window_size):
        hashes = mix64(hashes[:-1]) + word_hashes[step:]
    return hashes.view(np.int64)
