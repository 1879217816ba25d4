"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from hazelot.operators.tuning import evaluate_once
from hazelot.session import materialize

# Maximum number of 64-bit words (one per row) in a key filter, regardless of the number of keys.
FILTER_WORDS = 2**20

SMALL_TABLE_BYTES = 64 * 2**20


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores only if it is small, since a single row group is read by one task."""
    is_small = (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= SMALL_TABLE_BYTES
    )
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_small
        else df
    )


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for each element of an array."""
    return transform(array(value), body)[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column, fields: Sequence[str]) -> DataFrame:
    """Add ``fields`` of an expensive ``struct`` expression as columns, evaluating it once per row."""
    name = unique_column_name(df, "fields")
    return (
        evaluate_once(df, **{name: struct})
        .withColumns({field: col(name)[field] for field in fields})
        .drop(name)
    )


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key of id and text hash. Only duplicate rows share it, even with null or non-unique ids."""
    text_hash = xxhash64(text_or_empty(text_column))
    return F.struct(col(id_column).alias("id"), text_hash.alias("text_hash"))


class KeyFilter:
    """A single-hash Bloom filter for pruning rows with non-matching keys without shuffling them.

    It has no false negatives, and its size is bounded by `FILTER_WORDS`, so it is always safe to broadcast.
    The false positive rate grows with the number of keys, so an exact check must follow.
    """

    def __init__(self, rows: DataFrame, *key: Column | str) -> None:
        word_index, bit_mask = self._place(key)
        self._words = materialize(
            rows.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
        )

    def split(self, df: DataFrame, *key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose ``key`` may be in the filter and rows whose key definitely is not."""
        word_index, bit_mask = self._place(key)
        word_name = unique_column_name(df, "word")
        bits_name = unique_column_name(df, "bits")
        joined = df.join(
            broadcast(self._words.toDF(word_name, bits_name)),
            word_index == col(word_name),
            "left",
        )
        may_match = coalesce(bits_name, lit(0)).bitwiseAND(bit_mask) != 0
        return joined.filter(may_match).drop(word_name, bits_name), joined.filter(
            ~may_match
        ).drop(word_name, bits_name)

    @staticmethod
    def _place(key: Sequence[Column | str]) -> tuple[Column, Column]:
        key_hash = xxhash64(*key)
        bit_mask = call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftrightunsigned(key_hash, 58).cast("int"),
        )
        return pmod(key_hash, lit(FILTER_WORDS)), bit_mask


def drop_documents(
    docs: DataFrame, keep_flags: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Filter ``docs`` by ``keep_flags`` (``row_key``, ``kept``), deduplicating the rows marked as kept.

    Documents missing from ``keep_flags`` are retained, and most of them avoid the shuffle.
    """
    candidates, unmatched = KeyFilter(keep_flags, "row_key.id").split(docs, id_column)
    join_key = unique_column_name(docs, "key")
    keys_to_drop = (
        keep_flags.filter(~col("kept"))
        .select(col("row_key").alias(join_key))
        .distinct()
    )
    candidates = candidates.withColumn(
        join_key, row_key(id_column, text_column)
    ).dropDuplicates([join_key])
    return unmatched.union(
        candidates.join(keys_to_drop, join_key, "left_anti").drop(join_key)
    )


def hash_sample(df: DataFrame, key: Column | str, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows of ``df`` by the hash of ``key``."""
    normalized_hash = xxhash64(key) / 2.0**64 + 0.5
    # Pre-filter so that the top-k does not collect max_rows rows from every partition.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(normalized_hash <= fraction).orderBy(normalized_hash).limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample at most ``max_examples`` labelled ids and return the ``text`` and ``label`` of their documents.

    Labels other than 0 and 1 and labels with null ids are ignored. Conflicting labels for an id resolve to 1.
    """
    valid = labels.filter(col(label_column).isin(0, 1) & col(id_column).isNotNull())
    labels_by_id = valid.groupBy(col(id_column).alias("id")).agg(
        F.max(label_column).cast("int").alias("label")
    )
    texts = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    return texts.join(
        broadcast(hash_sample(labels_by_id, "id", max_examples)), "id"
    ).drop("id")
