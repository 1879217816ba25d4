"""Byte-level BPE encoding and decoding from a ranks file, producing the same token ids as tiktoken.

Pieces of similar length are batched into a padded matrix, one piece per row. Each iteration merges the
leftmost lowest-rank pair of every row, using a hash table for rank lookups. The matrix then shrinks by
one column, and rows with no remaining merges are removed.
"""

import base64
import heapq
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from hazelot.llm.batches import (
    BatchFunction,
    from_ragged,
    gather_and_concat,
    map_slices,
    sizes_to_offsets,
    to_ragged,
    sanitize_utf8,
)
from hazelot.llm.tokenizing import BYTE_LEVEL_PATTERN, ID_TYPE, WordCache

# Matrix width of each length bucket. Cost is quadratic in the width, so longer pieces use a heap-based merge.
BUCKET_WIDTHS = (
    4,
    6,
    8,
    10,
    12,
    14,
    16,
    20,
    24,
    32,
    48,
    64,
    96,
    128,
    192,
    256,
    384,
    512,
)

_MATRIX_CELLS = 2**17
_NONE = np.iinfo(np.int32).max


def encode(
    text: Column | str, ranks_file: str, pattern: str = BYTE_LEVEL_PATTERN
) -> Column:
    """Encode ``text`` as packed token ids, handling each ``pattern`` match separately and without special tokens.

    Null or empty text yields no ids. Rank ties are broken by merging the leftmost pair first. Texts and
    pieces may be of any length. Rows are encoded independently, so duplicate rows get identical ids.
    Other columns are ignored, and empty input produces empty output.
    """
    ranks_bytes = Path(ranks_file).read_bytes()
    return map_slices(
        sanitize_utf8(text),
        lambda: _build_text_encoder(parse_ranks(ranks_bytes), pattern),
        "binary",
    )


def decode(packed_ids: Column | str, ranks_file: str) -> Column:
    """Decode packed token ids to bytes. Null is treated as empty, and an unknown id fails the job."""
    ranks_bytes = Path(ranks_file).read_bytes()
    return map_slices(
        coalesce(packed_ids, lit(b"")),
        lambda: Decoder(parse_ranks(ranks_bytes)),
        "binary",
    )


def encode_and_decode(
    text: Column | str, ranks_file: str, pattern: str = BYTE_LEVEL_PATTERN
) -> Column:
    """Return a struct of the ``ids`` from `encode` and their ``decoded`` bytes, for round-trip validation.

    Equivalent to nesting `encode` and `decode`, but uses one Python worker per task instead of two.
    """
    ranks_bytes = Path(ranks_file).read_bytes()

    def build_round_trip() -> BatchFunction:
        ranks = parse_ranks(ranks_bytes)
        encoder = _build_text_encoder(ranks, pattern)
        decoder = Decoder(ranks)
        return lambda texts: pa.StructArray.from_arrays(
            [ids := encoder(texts), decoder(ids)], ["ids", "decoded"]
        )

    return map_slices(
        sanitize_utf8(text), build_round_trip, "ids binary, decoded binary"
    )


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse ``<base64 token> <rank>`` lines into a token-to-rank mapping. The rank is also the token id."""
    fields = content.split()
    ranks = dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


def _build_text_encoder(ranks: dict[bytes, int], pattern: str) -> BatchFunction:
    encoder = PieceEncoder(ranks, pattern)
    return WordCache(encoder) if pattern == BYTE_LEVEL_PATTERN else encoder


class Decoder:
    """Decodes packed token ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 2)],
            pa.binary(),
        )
        self._is_known = pc.binary_length(self._tokens).to_numpy() > 0

    def __call__(self, packed_ids: pa.Array) -> pa.Array:
        ids, offsets = to_ragged(packed_ids, ID_TYPE)
        is_known = self._is_known.take(ids, mode="clip")
        if not is_known.all():
            raise ValueError(f"the vocabulary has no id {ids[~is_known][0]}")
        return gather_and_concat(self._tokens, ids, offsets)


class PairTable:
    """A linear-probing hash table that maps adjacent token pairs to the rank of the merged token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        self._bits = (4 * len(pairs) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NONE, np.int32)
        keys, slots = self._address(left, right)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or `_NONE` if the pair does not form a token."""
        keys, slots = self._address(left.ravel(), right.ravel())
        stored_keys = self._keys[slots]
        probing = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self._keys)
            stored_keys = self._keys[slots[probing]]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys >= 0)]
        return self._ranks[slots].reshape(left.shape)

    def _address(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        slots = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(
            64 - self._bits
        )
        return keys, slots.view(np.int64)


class PieceEncoder:
    """Pre-tokenizes texts with a regex and encodes each distinct piece."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self._ranks = ranks
        self._split = regex.compile(pattern).findall
        self._pairs = PairTable(ranks)
        self._tokens = pa.array(list(ranks), pa.binary())
        self._token_ids = np.array([*ranks.values(), _NONE], np.int32)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        pieces = [self._split(text) for text in texts.to_pylist()]
        dict_array = pa.array(
            chain.from_iterable(pieces), pa.string()
        ).dictionary_encode()
        encoded = self._encode_pieces(dict_array.dictionary.view(pa.binary()))
        return gather_and_concat(
            encoded,
            dict_array.indices.to_numpy(),
            sizes_to_offsets([*map(len, pieces)]),
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        piece_bytes, offsets = to_ragged(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # A piece never has more ids than bytes, so write its ids at its byte offset and compact at the end.
        ids = np.full(len(piece_bytes), _NONE, np.int32)

        vocab_ids = self._token_ids[
            pc.index_in(pieces, value_set=self._tokens).fill_null(-1).to_numpy()
        ]
        is_token = vocab_ids != _NONE
        ids[starts[is_token]] = vocab_ids[is_token]

        for prev_width, width in pairwise((1, *BUCKET_WIDTHS)):
            bucket = np.flatnonzero(
                ~is_token & (lengths > prev_width) & (lengths <= width)
            )
            columns = np.arange(width)
            batch_size = _MATRIX_CELLS // width
            for batch_start in range(0, len(bucket), batch_size):
                rows = bucket[batch_start : batch_start + batch_size]
                matrix = self._byte_ids[
                    piece_bytes.take(starts[rows, None] + columns, mode="clip")
                ]
                matrix[columns >= lengths[rows, None]] = _NONE
                for output_offsets, merged_tokens in self._merge_matrix(
                    matrix, starts[rows]
                ):
                    row, column = np.nonzero(merged_tokens != _NONE)
                    ids[output_offsets[row] + column] = merged_tokens[row, column]

        for row in np.flatnonzero(~is_token & (lengths > BUCKET_WIDTHS[-1])):
            merged_ids = self._merge_long(pieces[row].as_py())
            ids[starts[row] : starts[row] + len(merged_ids)] = merged_ids

        is_used = ids != _NONE
        return from_ragged(
            ids[is_used].astype(ID_TYPE), sizes_to_offsets(is_used)[offsets]
        )

    def _merge_matrix(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply vectorized BPE merges, yielding the output ``offsets`` and padded tokens of rows as they finish."""
        # Pad both sides so that every pair has a left and a right neighbour.
        tokens = np.pad(tokens, ((0, 0), (1, 1)), constant_values=_NONE)
        ranks = self._pairs.ranks(tokens[:, :-1], tokens[:, 1:])
        while len(tokens):
            pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(pos)), pos]
            active = merged != _NONE
            if not active.all():
                yield offsets[~active], tokens[~active, 1:]
                tokens, ranks, offsets, pos, merged = (
                    array[active] for array in (tokens, ranks, offsets, pos, merged)
                )

            prefix_mask = np.arange(ranks.shape[1]) <= pos[:, None]
            tokens = np.where(prefix_mask, tokens[:, :-1], tokens[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            rows = np.arange(len(pos))
            tokens[rows, pos] = merged
            ranks[rows, pos - 1] = self._pairs.ranks(tokens[rows, pos - 1], merged)
            ranks[rows, pos] = self._pairs.ranks(merged, tokens[rows, pos + 1])

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one long piece, using a linked list of tokens and a min-heap of candidate pairs."""
        size = len(piece)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int, end: int) -> None:
            if (rank := self._ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

        for start in range(size - 1):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not start < middle < end or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start > 0:
                push_candidate(prev_starts[start], end)
            if end < size:
                push_candidate(start, ends[end])
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]
