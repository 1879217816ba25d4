"""Predefined queries that run each corpus operator on a dataset's tables and summarize the result.

The input tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic) and ``pages`` (page_id, url, html).
Vocabulary files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from hazelot.llm import byte_bpe
from hazelot.llm.exact_dedup import find_exact_duplicates
from hazelot.llm.frames import repartition_if_small, text_or_empty
from hazelot.llm.html_extraction import extract_main_text, train_extractor
from hazelot.llm.jaccard_join import Similarity, find_similarity_components
from hazelot.llm.mentions import BASE_KINDS
from hazelot.llm.packing import tokenize_and_split, pack_pieces
from hazelot.llm.personal_data import tag_personal_data
from hazelot.llm.quality_classifier import quality_score, train_quality_classifier
from hazelot.llm.quality_rules import CLEANING, STATISTICS, assess_quality
from hazelot.llm.token_files import read_token_files, write_token_files
from hazelot.llm.tokenizing import token_count, get_vocabulary_path
from hazelot.llm.toxicity import toxicity_score, train_toxicity_model
from hazelot.session import new_scratch_folder

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, quality flags and line-cleaning metrics."""
    assessed = assess_quality(
        repartition_if_small(_read_table(spark, data_dir, "documents"))
    )
    clean_chars = length("clean_text").cast("bigint").alias("clean_chars")
    return assessed.select(
        "doc_id", *STATISTICS, "base_failed", "kept", clean_chars, *CLEANING
    ).drop("clean_text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts by kind, a hash of those spans, and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span.base)
    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    tagged = tag_personal_data(_read_table(spark, data_dir, "documents"))
    return tagged.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of the token ids and the decoded text."""
    ranks_path = get_vocabulary_path("byte_bpe_50k.tiktoken")
    docs = repartition_if_small(_read_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id", byte_bpe.encode_and_decode("text", ranks_path).alias("trip")
    ).select(
        "doc_id",
        token_count("trip.ids").alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on pages whose markup identifies the main content."""
    pages = _read_table(spark, data_dir, "pages")
    texts = repartition_if_small(pages).select(
        "page_id",
        "url",
        extract_main_text("html", train_extractor(pages)).alias("text"),
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at an 85% Jaccard similarity threshold over four-word shingles."""
    return find_similarity_components(
        repartition_if_small(_read_table(spark, data_dir, "documents")),
        Similarity(words=4, percent=85),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a grammar model trained without the 20% holdout set's labels."""
    docs = _read_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, _read_training_labels(spark, data_dir))
    return _build_predictions(
        repartition_if_small(docs), toxicity_score("text", model), TOXICITY_THRESHOLD
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through token files and return each one's offset, token count and checksum."""
    output_dir = new_scratch_folder(spark, "tokens")
    write_token_files(
        _read_table(spark, data_dir, "documents"),
        output_dir,
        get_vocabulary_path("byte_bpe_50k.json"),
        end_id=2,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        token_count("token_ids").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical document id, duplicate group size and text hash."""
    docs = _read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", sha2(text_or_empty("text"), 256)
    )
    return find_exact_duplicates(docs, carry=["text_sha256"])


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with its checksum and its position in a packed 2,048-token sequence."""
    docs = repartition_if_small(_read_table(spark, data_dir, "documents"))
    pieces = tokenize_and_split(
        docs, get_vocabulary_path("word_bpe_49k.json"), end_id=0
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using boosted trees trained without the 20% holdout set's labels."""
    docs = repartition_if_small(_read_table(spark, data_dir, "documents"))
    model = train_quality_classifier(docs, _read_training_labels(spark, data_dir))
    return _build_predictions(docs, quality_score("text", model), QUALITY_THRESHOLD)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _build_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
