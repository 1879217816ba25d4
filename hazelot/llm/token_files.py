"""Token files for training: fixed-length sequences in Arrow files that a data loader can memory-map.

A dataset directory contains shards and a ``manifest`` Parquet table that lists them in order. The manifest
is written last and lists only files from successful tasks, so orphaned files from failed tasks are never read.

Each shard is an Arrow IPC file: a stream of record batches and a footer that indexes them. Documents are
concatenated without padding and may span sequence boundaries. Each row is one sequence:

- ``input_ids``: a fixed-size list of 16-bit token ids, or 32-bit if the vocabulary requires it;
- ``attention_mask``: a fixed-size list of booleans, false for the padding in a shard's last sequence;
- ``doc_ids``, ``doc_offsets``: the ids and offsets of the documents that start in the sequence.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from hazelot.llm.batches import (
    from_ragged,
    sizes_to_offsets,
    cache_per_worker,
    iter_row_slices,
    sanitize_utf8,
)
from hazelot.llm.tokenizing import ID_TYPE, make_encoder_factory
from hazelot.sources.filesystem import Storage, qualify_path

# Sequences per record batch (except a shard's last), fixed so a sequence can be located with one division.
BATCH_SEQUENCES = 256

# A task rolls over to a new shard at this many tokens, so shard size does not grow with the corpus.
SHARD_TOKENS = 2**28

_SHARD_COLUMNS = "task bigint, part bigint, file string, documents bigint, tokens bigint, sequences bigint"

# (document ids, token ids, offsets), where the last two form a ragged array.
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    dataset_dir: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize ``docs``, append ``end_id`` to each, and write a new dataset sorted by integer document id.

    A null or empty text produces only ``end_id``, and long texts span multiple sequences. Null ids sort first.
    Rows with duplicate ids are all written, with ties broken deterministically by text. Other columns are ignored.
    Empty input produces an empty manifest. Raises an error if ``dataset_dir`` already contains a manifest.
    A shard is closed after the document that brings it to ``shard_tokens`` tokens, so documents never span shards.
    """
    if sequence_length < 1 or shard_tokens < 1:
        raise ValueError("sequences and shards must hold at least one id")
    dataset_dir = qualify_path(docs.sparkSession, dataset_dir)
    get_encoder = cache_per_worker(make_encoder_factory(tokenizer_file, end_id))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"]):
                yield batch["id"][row_slice], *get_encoder()(batch["text"][row_slice])

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = Storage()
        partition_id = TaskContext.get().partitionId()
        for shard_index, shard_batches in groupby(
            _assign_to_shards(encode(batches), shard_tokens), itemgetter(0)
        ):
            file_name = (
                f"shard-{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.arrow"
            )
            with storage.write(f"{dataset_dir}/{file_name}") as sink:
                writer = ShardWriter(sink, sequence_length, get_encoder().largest_id)
                for _, encoded_batch in shard_batches:
                    writer.add(*encoded_batch)
                counts = writer.finish()
            yield pa.record_batch(
                {
                    "task": [partition_id],
                    "part": [shard_index],
                    "file": [file_name],
                    **counts,
                }
            )

    # Sort before tokenizing, because the texts are smaller than their token ids.
    texts = docs.select(
        col(id_column).cast("bigint").alias("id"),
        sanitize_utf8(text_column).alias("text"),
    )
    keyed_texts = texts.withColumn("tie", F.hash("text"))
    sorted_texts = keyed_texts.repartitionByRange("id", "tie").sortWithinPartitions(
        "id", "tie", "text"
    )
    shards = sorted_texts.mapInArrow(write_shards, _SHARD_COLUMNS)
    window = Window.orderBy("task", "part")
    offset_columns = {
        f"first_{unit}": F.sum(f"{unit}s").over(window) - col(f"{unit}s")
        for unit in ("token", "sequence")
    }
    manifest = shards.withColumns(
        {"shard": row_number().over(window) - 1, **offset_columns}
    ).drop("task", "part")
    manifest.write.parquet(f"{dataset_dir}/manifest")


def _assign_to_shards(
    batches: Iterable[EncodedBatch], shard_tokens: int
) -> Iterator[tuple[int, EncodedBatch]]:
    """Split batches at shard boundaries and yield (shard index, batch) pairs, preserving document order."""
    shard_index, capacity = 0, shard_tokens
    for doc_ids, token_ids, offsets in batches:
        while len(doc_ids):
            n_docs = min(int(np.searchsorted(offsets, capacity)), len(doc_ids))
            n_tokens = int(offsets[n_docs])
            yield shard_index, (
                doc_ids[:n_docs],
                token_ids[:n_tokens],
                offsets[: n_docs + 1],
            )
            doc_ids = doc_ids[n_docs:]
            token_ids = token_ids[n_tokens:]
            offsets = offsets[n_docs:] - n_tokens
            shard_index, capacity = (
                (shard_index, capacity - n_tokens)
                if n_tokens < capacity
                else (shard_index + 1, shard_tokens)
            )


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the manifest: one row per shard with its ``file``, counts, and global token and sequence offsets."""
    return spark.read.parquet(f"{qualify_path(spark, dataset_dir)}/manifest")


def read_token_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read a dataset as one row per document: ``doc_id``, ``start`` (global token offset) and packed ``token_ids``."""
    dataset_dir = qualify_path(spark, dataset_dir)
    manifest = read_manifest(spark, dataset_dir).select("file", "first_token")

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = Storage()
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with storage.open(f"{dataset_dir}/{entry['file']}") as source:
                yield from TokenShard(source).documents(entry["first_token"])

    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return partitioned_manifest.mapInArrow(
        read_shards, "doc_id bigint, start bigint, token_ids binary"
    )


class ShardWriter:
    """Writes documents to a shard, buffering tokens only until they fill a record batch."""

    def __init__(
        self, sink: pa.NativeFile, sequence_length: int, max_token_id: int
    ) -> None:
        self._length = sequence_length
        self._ids = np.zeros(0, np.uint16 if max_token_id < 2**16 else np.uint32)
        self._doc_ids = pa.array([], pa.int64())
        self._starts = np.zeros(0, np.int64)
        self._documents = self._tokens = 0
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(self._ids.dtype), sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_offsets": pa.list_(pa.int32()),
            }
        )
        self._file = pa.ipc.new_file(sink, self._schema)

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents given as a ragged array. Each document must have at least one token."""
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._starts = np.concatenate([self._starts, len(self._ids) + offsets[:-1]])
        self._ids = np.concatenate([self._ids, token_ids.astype(self._ids.dtype)])
        self._documents += len(doc_ids)
        self._tokens += len(token_ids)
        while len(self._ids) >= BATCH_SEQUENCES * self._length:
            self._write_batch(BATCH_SEQUENCES * self._length)

    def finish(self) -> dict[str, list[int]]:
        """Flush the buffer, write the footer, and return the shard's counts as single-row columns."""
        if len(self._ids):
            self._write_batch(len(self._ids))
        self._file.close()
        n_sequences = -(-self._tokens // self._length)
        return {
            "documents": [self._documents],
            "tokens": [self._tokens],
            "sequences": [n_sequences],
        }

    def _write_batch(self, n_tokens: int) -> None:
        padding = (0, -n_tokens % self._length)
        list_offsets = np.searchsorted(
            self._starts, np.arange(0, n_tokens + self._length, self._length)
        ).astype(np.int32)
        n_docs = int(list_offsets[-1])
        columns = [
            pa.FixedSizeListArray.from_arrays(
                np.pad(self._ids[:n_tokens], padding), self._length
            ),
            pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(n_tokens, bool), padding), self._length
            ),
            pa.ListArray.from_arrays(list_offsets, self._doc_ids[:n_docs]),
            pa.ListArray.from_arrays(
                list_offsets, (self._starts[:n_docs] % self._length).astype(np.int32)
            ),
        ]
        self._file.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._doc_ids = self._ids[n_tokens:], self._doc_ids[n_docs:]
        self._starts = self._starts[n_docs:] - n_tokens


class TokenDataset:
    """Gives a training data loader random access to the sequences of all shards in a mounted ``dataset_dir``.

    No Spark session is required. Shards are memory-mapped lazily, at most ``max_open_shards`` at a time.
    """

    def __init__(self, dataset_dir: str, max_open_shards: int = 256) -> None:
        manifest = pq.read_table(f"{dataset_dir}/manifest").sort_by("shard")
        self._files = manifest["file"]
        self._offsets = sizes_to_offsets(manifest["sequences"].to_numpy())
        self._open = lru_cache(max_open_shards)(
            lambda file_name: TokenShard(pa.memory_map(f"{dataset_dir}/{file_name}"))
        )

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views into its shard."""
        index = range(len(self))[index]
        shard_index = int(np.searchsorted(self._offsets, index, "right")) - 1
        return self._open(self._files[shard_index].as_py())[
            index - int(self._offsets[shard_index])
        ]


class TokenShard:
    """Provides random access to a shard's sequences. Access is zero-copy with a ``pyarrow.memory_map(path)`` source."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._file = pa.ipc.open_file(source)
        self._batch_sequences = self._file.get_batch(0).num_rows

    def __len__(self) -> int:
        last_batch_index = self._file.num_record_batches - 1
        return (
            last_batch_index * self._batch_sequences
            + self._file.get_batch(last_batch_index).num_rows
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views into the file."""
        batch_index, row = divmod(range(len(self))[index], self._batch_sequences)
        batch = self._file.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches of the shard's documents in order, with start offsets shifted by ``first_token``."""
        # A batch's last document may continue in the next batch, so buffer it until another starts or the shard ends.
        token_buffer = []
        doc_ids = pa.array([], pa.int64())
        starts = np.zeros(0, np.int64)
        position = first_token
        for batch_index in range(self._file.num_record_batches):
            batch = self._file.get_batch(batch_index)
            sequences = batch["input_ids"]
            offsets = batch["doc_offsets"]
            local_starts = (
                offsets.value_parent_indices().to_numpy() * sequences.type.list_size
                + offsets.flatten().to_numpy()
            )
            starts = np.concatenate([starts, position + local_starts])
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
            token_buffer.append(
                sequences.flatten().filter(batch["attention_mask"].flatten()).to_numpy()
            )
            position += len(token_buffer[-1])
            if batch_index == self._file.num_record_batches - 1:
                starts = np.append(starts, position)
            if n_complete := len(starts) - 1:
                token_ids = np.concatenate(token_buffer, dtype=ID_TYPE)
                bounds = starts - starts[0]
                columns = {
                    "doc_id": doc_ids[:n_complete],
                    "start": starts[:-1],
                    "token_ids": from_ragged(token_ids, bounds),
                }
                yield pa.record_batch(columns)
                token_buffer = [token_ids[bounds[-1] :]]
                doc_ids = doc_ids[n_complete:]
                starts = starts[n_complete:]
