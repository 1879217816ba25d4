"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

Spark computes a histogram of piece lengths, `plan_sequences` builds a packing plan from it,
and Spark then assigns each piece to a slot of matching length.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from hazelot.llm.batches import (
    BatchFunction,
    from_ragged,
    map_slices,
    sizes_to_offsets,
    offsets_to_row_indices,
    sanitize_utf8,
)
from hazelot.llm.frames import unique_column_name
from hazelot.llm.packing_plan import Configuration, plan_sequences
from hazelot.llm.tokenizing import make_encoder_factory, token_count
from hazelot.operators.tuning import apply_join_hint
from hazelot.schemas import quote_identifier
from hazelot.session import materialize

CAPACITY = 2048

# Salt each partition before ranking to reduce skew: full-length pieces alone may account for half of its bytes.
_SALT_BUCKETS = 8

_SLOT_FIELDS = (
    "length",
    "first_rank",
    "pieces",
    "first_sequence",
    "per_sequence",
    "offset",
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = CAPACITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns the id, ``piece``, ``start``, ``length`` and packed ``token_ids`` of each piece. Null or empty text
    yields one piece containing only ``end_id``. Rows with null or duplicate ids are also processed. Other columns
    are ignored, and empty input produces no rows.
    """
    make_encoder = make_encoder_factory(tokenizer_file, end_id)

    def make_splitter() -> BatchFunction:
        encode = make_encoder()

        def split_batch(texts: pa.Array) -> pa.Array:
            ids, offsets = encode(texts)
            piece_offsets = sizes_to_offsets(-(-np.diff(offsets) // capacity))
            row_indices = offsets_to_row_indices(piece_offsets)
            starts = (
                offsets[row_indices]
                + (np.arange(len(row_indices)) - piece_offsets[row_indices]) * capacity
            )
            return pa.ListArray.from_arrays(
                piece_offsets.astype(np.int32),
                from_ragged(ids, np.append(starts, len(ids))),
            )

        return split_batch

    pieces = posexplode(
        map_slices(sanitize_utf8(text_column), make_splitter, "array<binary>")
    ).alias("piece", "token_ids")
    start = (col("piece").cast("bigint") * capacity).alias("start")
    length = token_count("token_ids").alias("length")
    return docs.select(id_column, pieces).select(
        id_column, "piece", start, length, "token_ids"
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece, whose ``length`` must be from 1 to ``capacity``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length, including
    duplicate rows, are interchangeable and each gets its own slot. Existing ``sequence_id`` and ``offset`` columns
    are replaced. A null or out-of-range length raises an error, and empty input produces no rows.
    """
    row_id_column, bucket_column, rank_column, slot_column = (
        unique_column_name(pieces, name) for name in ("row", "part", "rank", "slot")
    )
    # Materialize the row ids with the pieces so that ordering is stable across task retries.
    indexed = pieces.withColumn(row_id_column, monotonically_increasing_id())
    salted = materialize(
        indexed.withColumn(
            bucket_column,
            spark_partition_id() * _SALT_BUCKETS + col(row_id_column) % _SALT_BUCKETS,
        )
    )
    counts = materialize(salted.groupBy("length", bucket_column).count())
    lengths = when(col("length").between(1, capacity), col("length")).otherwise(0)
    plan = plan_sequences(
        dict(counts.groupBy(lengths).sum("count").collect()), capacity
    )

    # Rank within each (length, bucket) to avoid shuffling all pieces of a common length to one partition.
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy(bucket_column)
    ) - col("count")
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("length", bucket_column).orderBy(row_id_column)
        )
        - 1
    )
    ranked = salted.join(
        counts.select("length", bucket_column, bucket_offset.alias(rank_column)),
        ["length", bucket_column],
    )
    ranked = ranked.withColumn(rank_column, col(rank_column) + rank_in_bucket)

    slots = _build_slots_df(pieces.sparkSession, plan, slot_column)
    slot = col(slot_column)
    rank_in_slot = col(rank_column) - slot["first_rank"]
    assigned = ranked.join(
        slots,
        (col("length") == slot["length"]) & rank_in_slot.between(0, slot["pieces"] - 1),
    )
    position_columns = {
        "sequence_id": slot["first_sequence"]
        + call_function("div", rank_in_slot, slot["per_sequence"]),
        "offset": slot["offset"] + rank_in_slot % slot["per_sequence"] * slot["length"],
    }
    passthrough_columns = [
        quote_identifier(name)
        for name in pieces.columns
        if name.lower() not in position_columns
    ]
    return assigned.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in position_columns.items())
    )


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its packed ``token_ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = sort_array(
        collect_list(struct("offset", col(id_column).alias("id"), "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _build_slots_df(
    spark: SparkSession, plan: list[tuple[Configuration, int]], slot_column: str
) -> DataFrame:
    """Build one struct per configuration entry, mapping a range of piece ranks to sequence ids and offsets."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for configuration, num_sequences in plan:
        offset = 0
        for length, count in configuration:
            slots.append(
                (
                    length,
                    assigned_counts[length],
                    count * num_sequences,
                    first_sequence,
                    count,
                    offset,
                )
            )
            assigned_counts[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences
    table = pa.table(
        {
            slot_column: pa.array(
                slots, pa.struct(dict.fromkeys(_SLOT_FIELDS, pa.int64()))
            )
        }
    )
    return apply_join_hint(spark.createDataFrame(table), 2 * table.nbytes)
