"""Exact Jaccard similarity self-join over the word shingles of documents, using prefix trees.

1. Documents with identical shingle sets are collapsed into one set before the join.
2. Similar sets share many of their lowest hashes. Counting those across the corpus prunes most sets
   at a fraction of the cost of shuffling every shingle.
3. The shingles of the remaining sets are sorted in one global order, rarest first. Shingles unique to one
   set are dropped, and shingles that occur in exactly the same sets are merged into one weighted *run*.
4. Prefix filtering: similar sets share a run in their prefixes. Each such run selects one of its sets as
   a *hub*, and a set is assigned to the neighbourhood of every hub selected by its prefix runs.
5. Neighbourhoods are partitioned into blocks of bounded size. A task indexes a block in a `SetTrie` and searches it.

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hazelot.llm.batches import map_slices, sizes_to_offsets, sanitize_utf8
from hazelot.llm.components import connected_components, relabel
from hazelot.llm.frames import KeyFilter, drop_documents, row_key
from hazelot.llm.set_trie import OrderedSet, SetTrie
from hazelot.llm.shingles import compute_shingle_sets
from hazelot.session import materialize

# For every this many shingles in a set, the pre-filter checks one more hash and requires one more shared hash.
# Extra hashes enlarge the first shuffle, but stop sets from passing on common phrases alone.
_SHINGLES_PER_WITNESS = 10


@dataclass(frozen=True)
class Similarity:
    """Join settings: documents match if their ``words``-word shingles reach ``percent`` percent Jaccard similarity.

    ``block_sets`` is the approximate number of sets per trie. It does not affect the results.
    """

    words: int = 5
    percent: int = 80
    block_sets: int = 128

    def __post_init__(self) -> None:
        if self.words < 1 or self.block_sets < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"out of range: {self}")


def find_similarity_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``component_size`` for each row of ``docs``.

    Each connected component of the similarity graph is identified by its smallest id. The threshold is
    inclusive. Null or wordless texts have no shingles and match nothing; long texts are not truncated. Rows
    with null or duplicate ids match by text as usual and each count towards the size. A component with only
    null ids gets a null id. Other columns are ignored, and empty input produces empty output.
    """
    return _compute_components(docs, similarity, id_column, text_column).select(
        col("row_key.id").alias(id_column),
        col("size").alias("n_shingles"),
        col("leader.id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id per component (see `find_similarity_components`)."""
    duplicates = _compute_components(docs, similarity, id_column, text_column).filter(
        "component_size > 1"
    )
    keep_flags = materialize(
        duplicates.select("row_key", (col("row_key") == col("leader")).alias("kept"))
    )
    return drop_documents(docs, keep_flags, id_column, text_column)


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets (``set_a`` < ``set_b``, ``jaccard``) and each document's ``set_id``.

    Exact duplicates share a set and add no pairs, but n distinct near-duplicates can produce O(n^2) pairs.
    `find_similarity_components` avoids enumerating them.
    """
    members, neighbours = _build_neighbourhoods(
        docs, similarity, id_column, text_column
    )
    block = _block_id("blocks")
    tiles = transform(
        _all_block_ids("blocks"),
        lambda other: _tile_id(least(block, other), greatest(block, other)),
    )
    matches = _search(
        neighbours.withColumn("name", col("set")), tiles, similarity, SetTrie.pairs
    )
    pairs = matches.select(
        least("a", "b").alias("set_a"), greatest("a", "b").alias("set_b"), "jaccard"
    ).distinct()
    return pairs, members.select(
        col("row_key.id").alias(id_column), col("set").alias("set_id")
    )


def count_similar_documents(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``set_id`` and ``n_links`` (the number of other similar rows) for each row of ``docs``.

    Exact duplicates are counted without being paired, so the cost matches `find_similar_pairs`. Nulls,
    duplicate ids and empty input are handled as in `find_similarity_components`.
    """
    pairs, members = find_similar_pairs(docs, similarity, id_column, text_column)
    doc_counts = materialize(members.groupBy("set_id").agg(count("*").alias("n_links")))
    symmetric_pairs = materialize(
        pairs.selectExpr("stack(2, set_a, set_b, set_b, set_a) AS (set_id, partner)")
    )
    near_counts = symmetric_pairs.join(
        doc_counts.withColumnRenamed("set_id", "partner"), "partner"
    ).drop("partner")
    exact_counts = doc_counts.withColumn("n_links", col("n_links") - 1)
    totals = (
        near_counts.unionByName(exact_counts)
        .groupBy("set_id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    return members.join(materialize(totals), "set_id").select(
        id_column, "set_id", "n_links"
    )


def _compute_components(
    docs: DataFrame, similarity: Similarity, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``row_key`` and ``size``, with its component's size and representative key (``leader``)."""
    members, neighbours = _build_neighbourhoods(
        docs, similarity, id_column, text_column
    )
    neighbours = neighbours.withColumn("name", col("set"))

    # Search within blocks first. The hub is replicated to every block, so near-duplicates also connect across them.
    blocks = when(col("set") == col("hub"), _all_block_ids("blocks")).otherwise(
        array(_block_id("blocks"))
    )
    components = connected_components(
        _search(neighbours, blocks, similarity, SetTrie.spanning_pairs)
    )
    members = relabel(members, "set", components)

    # A cross-block edge only matters if an endpoint is outside the largest component of its neighbourhood.
    multi_block = neighbours.filter("blocks > 1")
    if not multi_block.isEmpty():
        members = relabel(
            members,
            "set",
            _merge_remaining_components(
                relabel(multi_block, "name", components), similarity
            ),
        )

    members = materialize(members)
    representative = F.min(struct(col("row_key.id").isNull(), "row_key"))[
        "row_key"
    ].alias("leader")
    return members.join(
        materialize(
            members.groupBy("set").agg(
                representative, count("*").alias("component_size")
            )
        ),
        "set",
    )


def _merge_remaining_components(
    neighbours: DataFrame, similarity: Similarity
) -> DataFrame:
    """Merge the components in ``name`` that are connected by cross-block edges.

    For each hub, every block of minority sets (those outside its largest component) is compared with every
    block of the full neighbourhood.
    """
    sizes = neighbours.groupBy("hub", "name").count()
    minority_blocks = ceil(
        (F.sum("count") - F.max("count")) / similarity.block_sets
    ).alias("stray_blocks")
    unresolved_hubs = (
        sizes.groupBy("hub")
        .agg(max_by("name", "count").alias("main"), minority_blocks)
        .filter("stray_blocks > 0")
    )

    minority_tiles = transform(
        _all_block_ids("blocks"),
        lambda block: _tile_id(_block_id("stray_blocks"), block),
    )
    base_tiles = transform(
        _all_block_ids("stray_blocks"),
        lambda block: _tile_id(block, _block_id("blocks")),
    )
    tiles = when(col("name") == col("main"), base_tiles).otherwise(
        array_union(minority_tiles, base_tiles)
    )
    unresolved_neighbours = neighbours.join(materialize(unresolved_hubs), "hub")
    return connected_components(
        _search(unresolved_neighbours, tiles, similarity, SetTrie.spanning_pairs)
    )


def _build_neighbourhoods(
    docs: DataFrame, similarity: Similarity, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``set``, and the ordered sets in each ``hub``'s neighbourhood with its number of ``blocks``."""
    key = row_key(id_column, text_column).alias("row_key")
    sketched = docs.select(key, _sketch(text_column, similarity).alias("sketch"))
    sketches = materialize(
        sketched.select(
            "row_key", "sketch.*", monotonically_increasing_id().alias("row")
        )
    )

    groups = (
        sketches.filter("size > 0")
        .groupBy("fingerprint")
        .agg(F.min("row").alias("set"), count("*").alias("n"))
    )
    members = sketches.join(
        materialize(groups.filter("n > 1")), "fingerprint", "left"
    ).select(
        "row_key",
        "row",
        "size",
        coalesce("set", "row").alias("set"),
        coalesce("n", lit(1)).alias("copies"),
        "screened",
    )
    members = materialize(members)
    candidates = materialize(
        _filter_candidate_sets(
            sketches, members.filter("row = set AND size > 0"), similarity
        )
    )

    candidate_docs, _ = KeyFilter(candidates, "row_key.id").split(docs, id_column)
    texts = (
        candidate_docs.select(key, col(text_column).alias("text"))
        .dropDuplicates(["row_key"])
        .join(candidates, "row_key")
    )
    sets = materialize(
        texts.select("set", "size", _shingles("text", similarity).alias("shingles"))
    )
    return members.select("row_key", "size", "set"), _assign_to_hubs(
        _build_ordered_runs(sets, similarity), similarity
    )


def _sketch(text_column: str, similarity: Similarity) -> Column:
    """Compute a bottom-k sketch of each shingle set: ``size``, ``fingerprint``, k (``screened``) and ``lowest``."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = compute_shingle_sets(texts, similarity.words)
        sizes = np.array([len(shingles) for shingles in sets])
        max_missing = sizes * (100 - similarity.percent) // 100
        sketch_sizes = np.minimum(
            sizes, max_missing + 1 + sizes // _SHINGLES_PER_WITNESS
        )
        fingerprints = pa.array(
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            pa.binary(),
        )
        lowest_hashes = _to_list_array(
            [shingles[:k] for shingles, k in zip(sets, sketch_sizes, strict=True)]
        )
        field_names = ["size", "screened", "fingerprint", "lowest"]
        return pa.StructArray.from_arrays(
            [sizes, sketch_sizes, fingerprints, lowest_hashes], field_names
        )

    schema = "size bigint, screened bigint, fingerprint binary, lowest array<bigint>"
    return map_slices(sanitize_utf8(text_column), lambda: sketch_batch, schema)


def _shingles(text_column: str, similarity: Similarity) -> Column:
    def shingle_batch(texts: pa.Array) -> pa.Array:
        return _to_list_array(compute_shingle_sets(texts, similarity.words))

    return map_slices(
        sanitize_utf8(text_column), lambda: shingle_batch, "array<bigint>"
    )


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        sizes_to_offsets([*map(len, arrays)]).astype(np.int32), np.concatenate(arrays)
    )


def _filter_candidate_sets(
    sketches: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``sets`` that share enough of their lowest hashes with other sets to be match candidates.

    The threshold bounds the number m of a set's shingles that a similar set can lack. The k lowest hashes
    they share are therefore among the m + k lowest of each set, where k is determined by the smaller set.
    """
    lowest_hashes = sketches.select("row", explode("lowest").alias("shingle"))
    hash_counts = lowest_hashes.groupBy("shingle").agg(
        F.min("row").alias("set"), count("*").alias("copies")
    )
    # A hash is exclusive to a set if that set's duplicates account for all of its occurrences.
    exclusive_counts = hash_counts.groupBy("set", "copies").agg(count("*").alias("own"))
    min_match_size = ceil(col("size") * similarity.percent / 100)
    num_shared = col("screened") - coalesce("own", lit(0))
    is_candidate = num_shared > floor(min_match_size / _SHINGLES_PER_WITNESS)
    return (
        sets.join(exclusive_counts, ["set", "copies"], "left")
        .filter(is_candidate)
        .select("row_key", "set", "size")
    )


def _build_ordered_runs(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per set and run, with its inclusive suffix weight (``remaining``) and set total (``shared``)."""
    postings = sets.select("set", "size", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"), bit_xor(xxhash64("set")).alias("owners")
    )
    shared_postings = postings.join(
        materialize(shingle_stats.filter("holders > 1")), "shingle"
    )
    runs = shared_postings.groupBy("set", "size", "holders", "owners").agg(
        count("*").alias("weight")
    )
    set_window = Window.partitionBy("set")
    suffix_window = set_window.orderBy(desc("holders"), desc("owners")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    runs = runs.withColumns(
        {
            "remaining": F.sum("weight").over(suffix_window),
            "shared": F.sum("weight").over(set_window),
        }
    )
    return materialize(
        runs.filter(100 * col("shared") >= similarity.percent * col("size"))
    )


def _assign_to_hubs(runs: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each ordered set to the hub of every run that could be the first it shares with a similar set.

    Given that first shared run, a set can only match sets whose ``scaled_size`` is within its ``size_bound``.
    The smaller set of a pair therefore satisfies its own bound, and only such sets are eligible as hubs.
    """
    scaled_size = similarity.percent * col("size")
    size_bound = (100 + similarity.percent) * col("remaining") - scaled_size
    hubs = (
        runs.filter(size_bound >= scaled_size)
        .groupBy("holders", "owners")
        .agg(
            F.min(struct(col("size") - col("shared"), "set"))["set"].alias("hub"),
            F.min(scaled_size).alias("least_claim"),
            F.max(size_bound).alias("most_allowance"),
        )
    )
    prefix_runs = runs.filter(100 * col("remaining") >= scaled_size).join(
        materialize(hubs), ["holders", "owners"]
    )
    candidates = prefix_runs.filter(
        (size_bound >= col("least_claim")) & (col("most_allowance") >= scaled_size)
    )
    assignments = materialize(candidates.select("hub", "set").distinct())

    hub_sizes = assignments.groupBy("hub").count().filter("count > 1")
    hub_sizes = materialize(
        hub_sizes.select(
            "hub", ceil(col("count") / similarity.block_sets).alias("blocks")
        )
    )
    sorted_runs = sort_array(collect_list(struct("holders", "owners", "weight"))).alias(
        "runs"
    )
    return materialize(
        assignments.join(hub_sizes, "hub").join(
            runs.groupBy("set", "size").agg(sorted_runs), "set"
        )
    )


def _block_id(num_blocks_column: str) -> Column:
    return pmod(xxhash64("hub", "set"), col(num_blocks_column))


def _all_block_ids(num_blocks_column: str) -> Column:
    return sequence(lit(0), col(num_blocks_column) - 1)


def _tile_id(row_block: Column, column_block: Column) -> Column:
    return row_block * col("blocks") + column_block


def _search(
    neighbours: DataFrame, tiles: Column, similarity: Similarity, search_fn: Callable
) -> DataFrame:
    """Build one trie per hub and tile, and return the pairs (``a``, ``b``, ``jaccard``) found by ``search_fn``."""

    def iter_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for _, tile in groupby(_read_sets(batches), itemgetter(0)):
            for a, b, overlap in search_fn(
                SetTrie(map(itemgetter(1), tile), similarity.percent)
            ):
                yield {
                    "a": a.name,
                    "b": b.name,
                    "jaccard": overlap / (a.size + b.size - overlap),
                }

    def search_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = iter_pairs(batches)
        while chunk := list(islice(pairs, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk)

    exploded = neighbours.select(
        "hub", explode(tiles).alias("tile"), "name", "size", "runs"
    )
    partitioned = exploded.repartition("hub", "tile").sortWithinPartitions(
        "hub", "tile"
    )
    return partitioned.mapInArrow(search_tiles, "a bigint, b bigint, jaccard double")


def _read_sets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], OrderedSet]]:
    """Yield each row's (hub, tile) key and set, packing each run into an integer that preserves the global order."""
    for batch in batches:
        fields = [field.to_numpy() for field in batch["runs"].values.flatten()]
        offsets = batch["runs"].offsets.to_pylist()
        for i, row in enumerate(batch.drop_columns("runs").to_pylist()):
            frequencies, signatures, weights = (
                field[offsets[i] : offsets[i + 1]].tolist() for field in fields
            )
            runs = [
                (freq << 96) + (sig << 32) + w
                for freq, sig, w in zip(frequencies, signatures, weights, strict=True)
            ]
            yield (row["hub"], row["tile"]), OrderedSet(
                row["name"], row["size"], runs, weights
            )
