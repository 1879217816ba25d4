"""Exact deduplication by progressive refinement: compare lengths, then prefix hashes, then full hashes.

The first scan of the corpus computes each text's length and prefix hash, and the first two levels only
count these signatures. A second scan hashes the full text of the remaining duplicate candidates.
Text is never shuffled, and every level pre-aggregates before its shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from hazelot.llm.frames import KeyFilter, drop_documents, row_key, text_or_empty
from hazelot.session import materialize

PREFIX_BYTES = 256

_LEVELS = (("length",), ("length", "prefix_hash"))


def find_exact_duplicates(
    docs: DataFrame,
    carry: Sequence[str] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and pass-through ``carry`` columns for each input row.

    Texts of any length are duplicates if their bytes match, with null treated as empty. Each group keeps its
    largest id, or a null id if it has no other. Duplicate rows each count towards ``group_size`` and get the
    same ``kept`` value. Other columns are ignored, and empty input produces empty output.
    """
    unique, grouped = _refine_duplicate_groups(docs, carry, id_column, text_column)
    singletons = unique.withColumns(
        {"keep_id": col("id"), "group_size": lit(1).cast("bigint"), "kept": lit(True)}
    )
    columns = [col("id").alias(id_column), "keep_id", "group_size", "kept", "carried.*"]
    return singletons.select(*columns).union(grouped.select(*columns))


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping one copy of each row that `find_exact_duplicates` marks as kept."""
    _, grouped = _refine_duplicate_groups(docs, (), id_column, text_column)
    return drop_documents(
        docs, grouped.filter("group_size > 1"), id_column, text_column
    )


def _refine_duplicate_groups(
    docs: DataFrame, carry: Sequence[str], id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows proven unique by length or prefix hash, and the remaining rows with their full-hash groups."""
    text_bytes = text_or_empty(text_column).cast("binary")
    base_columns = [col(id_column).alias("id"), struct(*carry).alias("carried")]
    prefix_hash = xxhash64(substring(text_bytes, 1, PREFIX_BYTES))
    signatures = materialize(
        docs.select(
            *base_columns,
            length(text_bytes).alias("length"),
            prefix_hash.alias("prefix_hash")
        )
    )

    candidates = signatures
    for key in _LEVELS:
        duplicate_keys = candidates.groupBy(*key).count().filter("count > 1")
        candidates, _ = KeyFilter(duplicate_keys, *key).split(candidates, *key)

    candidate_filter = KeyFilter(candidates, "id")
    candidate_docs, _ = candidate_filter.split(docs, id_column)
    digest = unhex(sha2(text_bytes, 256)).alias("digest")
    hashed = materialize(
        candidate_docs.select(
            *base_columns, row_key(id_column, text_column).alias("row_key"), digest
        )
    )
    # Materialize both sides of the join so that AQE can split a partition skewed by a very large group.
    groups = materialize(
        hashed.groupBy("digest").agg(
            F.max("id").alias("keep_id"), count("*").alias("group_size")
        )
    )
    grouped = hashed.join(groups, "digest").withColumn(
        "kept", col("id").eqNullSafe(col("keep_id"))
    )
    return candidate_filter.split(signatures, "id")[1], grouped
