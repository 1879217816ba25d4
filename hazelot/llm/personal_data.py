"""Detect personal identifiers (PII) by bootstrapping from those that match a strict format.

Valid emails, IP addresses, card numbers, phone numbers and likely generated keys serve as *seeds*. The words
around each identifier-like string are its *patterns*, forming a corpus-wide bipartite graph of patterns and
instances. A pattern's confidence reflects how many of its instances are known and of the same kind, and an
instance's confidence comes from its best pattern. The two scoring steps alternate until no new instances are
found. For example, if 'call me at +1 ...' is common in the corpus, local numbers after 'call me at' are also
detected. Likewise, patterns learned from strong passwords detect weak ones.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from hazelot.llm.batches import map_slices, sanitize_utf8
from hazelot.llm.frames import KeyFilter, row_key, unique_column_name
from hazelot.llm.mentions import (
    MENTION_PREFILTER,
    BASE_KINDS,
    find_base_spans,
    find_mentions,
)
from hazelot.session import materialize

SPANS_TYPE = "array<struct<start: bigint, end: bigint, kind: string, base: boolean>>"

_MENTIONS = pa.list_(
    pa.struct(
        dict.fromkeys(("start", "end"), pa.int64())
        | dict.fromkeys(("kind", "value", "shape"), pa.string())
        | {"patterns": pa.list_(pa.string())}
    )
)


@dataclass(frozen=True)
class BootstrapParams:
    """Parameters for scoring pattern confidence.

    A pattern's confidence is the total confidence of its instances of the dominant kind, divided by its distinct
    instance count plus the smoothing term ``doubt``. Unlabeled instances may be undetected identifiers, so each
    counts only as ``unknown_weight``. A newly discovered instance gets ``decay`` times its pattern's confidence.
    """

    min_confidence: float = 0.7
    doubt: float = 3.0
    unknown_weight: float = 0.25
    decay: float = 0.95
    max_iterations: int = 4


def tag_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapParams = BootstrapParams(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``spans`` column with each identifier's ``start`` and ``end`` in code points, ``kind`` and ``base`` flag.

    ``seeds`` (``kind``, ``value``) supplies additional known identifiers, such as employee ids. Spans are sorted
    by start, then by kind in `BASE_KINDS` order; base spans of different kinds may overlap. Null or empty texts
    have no spans, and long texts are scanned in full. Rows with null or duplicate ids get the spans of their own
    text, and duplicates do not increase pattern confidence. An existing ``spans`` column is replaced, and empty
    input produces no rows.
    """
    spans_column = unique_column_name(docs, "spans")
    tagged, clean = _with_spans(
        docs, spans_column, seeds, bootstrap, id_column, text_column
    )
    empty_spans = array().cast(SPANS_TYPE)
    return clean.withColumn("spans", empty_spans).union(
        tagged.withColumn("spans", coalesce(spans_column, empty_spans)).drop(
            spans_column
        )
    )


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapParams = BootstrapParams(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace each span found by `tag_personal_data` with a placeholder for its kind, such as '[EMAIL]'.

    Overlapping spans are merged and take the kind of the first. If redaction exposes a base identifier that was
    obscured by adjacent digits, it is also redacted. Texts without spans, including nulls, are unchanged.
    """

    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        span_lists = (
            [(span["start"], span["end"], span["kind"]) for span in row.as_py() or []]
            for row in spans
        )
        return pa.array(
            map(_redact, (text.as_py() for text in texts), span_lists),
            pa.string(),
            size=len(texts),
        )

    spans_column = unique_column_name(docs, "spans")
    tagged, clean = _with_spans(
        docs, spans_column, seeds, bootstrap, id_column, text_column
    )
    redacted = arrow_udf(redact, "string")(sanitize_utf8(text_column), spans_column)
    text = when(col(spans_column).isNull(), col(text_column)).otherwise(redacted)
    return clean.union(tagged.withColumn(text_column, text).drop(spans_column))


def learn_trusted_patterns(
    graph: DataFrame, seeds: DataFrame, bootstrap: BootstrapParams = BootstrapParams()
) -> DataFrame:
    """Return each ``pattern`` learned from ``seeds``, with its ``kind``, ``shape`` and ``confidence``.

    ``seeds`` has ``instance`` and ``kind`` columns. ``graph`` has one row per co-occurring ``pattern`` and
    ``instance``, with the instance's ``shape``. A pattern applies only to the shape it was learned for.
    Ties between kinds go to the name that sorts last.
    """

    def select_best_labels(labels: DataFrame) -> DataFrame:
        best = labels.groupBy("instance").agg(
            F.max(struct("confidence", "kind")).alias("best")
        )
        return materialize(best.select("instance", "best.*"))

    def score_patterns(labels: DataFrame) -> DataFrame:
        weight = when(col("kind").isNull(), bootstrap.unknown_weight).otherwise(1.0)
        votes = graph.join(labels, "instance", "left").groupBy(
            "pattern", "kind", "shape"
        )
        votes = votes.agg(
            F.sum("confidence").alias("support"), F.sum(weight).alias("weight")
        )
        top_vote = F.max(struct("support", "kind", "shape"))
        confidence = (top_vote["support"] / (F.sum("weight") + bootstrap.doubt)).alias(
            "confidence"
        )
        scored = votes.groupBy("pattern").agg(
            *(top_vote[name].alias(name) for name in ("kind", "shape")), confidence
        )
        return materialize(
            scored.where(F.round("confidence", 9) >= bootstrap.min_confidence)
        )

    labels = select_best_labels(seeds.withColumn("confidence", lit(1.0)))
    patterns = score_patterns(labels)
    for _ in range(bootstrap.max_iterations - 1):
        decayed = (col("confidence") * bootstrap.decay).alias("confidence")
        predictions = materialize(
            graph.join(patterns, ["pattern", "shape"]).select(
                "instance", decayed, "kind"
            )
        )
        if predictions.join(labels, "instance", "left_anti").isEmpty():
            break
        labels = select_best_labels(labels.unionByName(predictions))
        patterns = score_patterns(labels)
    return patterns


def _with_spans(
    docs: DataFrame,
    spans_column: str,
    seeds: DataFrame | None,
    bootstrap: BootstrapParams,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows that may have spans, with a nullable ``spans_column`` added, and all other rows."""
    spans = materialize(_find_spans(docs, seeds, bootstrap, id_column, text_column))
    tagged, clean = KeyFilter(spans, "row_key.id").split(docs, id_column)
    join_key = unique_column_name(docs, "key")
    tagged = tagged.withColumn(join_key, row_key(id_column, text_column)).join(
        spans.toDF(join_key, spans_column), join_key, "left"
    )
    return tagged.drop(join_key), clean


def _find_spans(
    docs: DataFrame,
    seeds: DataFrame | None,
    bootstrap: BootstrapParams,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return the ``row_key`` and ``spans`` of each document with at least one span."""

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([find_mentions(text) for text in texts.to_pylist()], _MENTIONS)

    mention_array = map_slices(
        sanitize_utf8(text_column),
        lambda: scan_batch,
        from_arrow_type(_MENTIONS).simpleString(),
    )
    mentions = docs.where(col(text_column).rlike(MENTION_PREFILTER))
    mentions = mentions.select(
        row_key(id_column, text_column).alias("row_key"), inline(mention_array)
    )
    mentions = materialize(
        mentions.withColumn("instance", xxhash64("value")).drop("value")
    )
    labeled = mentions.where("kind IS NOT NULL")
    candidates = mentions.where("kind IS NULL").drop("kind")

    confirmed = labeled.withColumn("base", col("kind").isin(*BASE_KINDS))
    all_seeds = labeled.select("instance", "kind")
    if seeds is not None:
        user_seeds = (
            seeds.dropna(subset=["kind", "value"])
            .select(xxhash64("value").alias("instance"), "kind")
            .distinct()
        )
        confirmed = confirmed.unionByName(
            candidates.join(materialize(user_seeds), "instance").withColumn(
                "base", lit(False)
            )
        )
        all_seeds = all_seeds.union(user_seeds)

    pattern = explode("patterns").alias("pattern")
    patterns = learn_trusted_patterns(
        materialize(mentions.select(pattern, "instance", "shape").distinct()),
        all_seeds,
        bootstrap,
    )
    span_keys = ["row_key", "start", "end"]
    discovered = candidates.select(*span_keys, pattern, "shape").join(
        patterns, ["pattern", "shape"]
    )
    predictions = confirmed.select(
        *span_keys, "kind", "base", lit(1.0).alias("confidence")
    )
    predictions = predictions.unionByName(
        discovered.drop("pattern", "shape").withColumn("base", lit(False))
    )

    best_labels = predictions.groupBy(*span_keys, "base").agg(
        F.max(struct("confidence", "kind"))["kind"].alias("kind")
    )
    kind_order = array_position(lit(list(BASE_KINDS)), col("kind"))
    sortable_span = struct(
        "start",
        ~col("base"),
        kind_order,
        struct("start", "end", "kind", "base").alias("span"),
    )
    return best_labels.groupBy("row_key").agg(
        sort_array(collect_list(sortable_span))["span"].alias("spans")
    )


def _redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    while spans:
        parts, pos = [], 0
        for start, end, kind in spans:
            if start >= pos:
                parts += [text[pos:start], f"[{kind.upper()}]"]
            pos = max(pos, end)
        text = "".join([*parts, text[pos:]])
        spans = find_base_spans(text)
    return text
