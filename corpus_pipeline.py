"""Corpus pipeline that converts raw documents into packed training sequences.

Each stage consumes the output of the previous one. Stage outputs are written to Parquet and read back,
which avoids recomputation and lets each one be inspected afterwards.

All stages support texts of any length, nulls in any column and empty tables. The first stage filters out null
and empty texts. If passed directly to later stages, they count as exact duplicates of each other, have no
near-duplicate matches, are unchanged by redaction and are packed as just the end token ID. The second stage
deduplicates identical rows. Extra columns of any name pass through every stage except the last.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from hazelot.llm.exact_dedup import drop_exact_duplicates
from hazelot.llm.frames import repartition_if_small
from hazelot.llm.jaccard_join import Similarity, drop_near_duplicates
from hazelot.llm.packing import tokenize_and_split, pack_pieces
from hazelot.llm.personal_data import redact_personal_data
from hazelot.llm.quality_rules import clean_documents
from hazelot.llm.tokenizing import get_vocabulary_path
from hazelot.session import build_session, new_scratch_folder
from hazelot.sources.filesystem import qualify_path
from hazelot.sources.tables import Table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove menu, notice and noise lines, and drop documents that are null, empty or fail the quality rules."""
    return _update_char_count(clean_documents(repartition_if_small(docs)))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each connected component, at 80% Jaccard similarity on five-word shingles."""
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type. No documents are dropped."""
    return _update_char_count(redact_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its packed token IDs and position in a 2,048-token sequence."""
    chunks_df = tokenize_and_split(
        docs, get_vocabulary_path("word_bpe_49k.json"), end_id=0
    )
    return pack_pieces(chunks_df).withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_duplicates),
    ("jaccard_join", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Run all `STAGES` on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Stage tables are written to ``output_folder``, which defaults to a new folder in shared scratch storage.
    Completed stages are skipped. Raises ``ValueError`` if an existing table was built from a different dataset.
    """
    output_folder = output_folder or new_scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    lineage = {"dataset": qualify_path(spark, sf_dir)}
    for name, stage in STAGES:
        table = Table(spark, f"{output_folder}/{name}")
        if not table.manifest():
            table.overwrite(stage(spark, docs, sf_dir), lineage)
        elif table.properties() != lineage:
            raise ValueError(
                f"{table.path} was not made from {sf_dir}; choose another output folder"
            )
        docs = table.read()
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    return (
        docs.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("dataset", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.dataset, arguments.output)
