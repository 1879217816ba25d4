"""Extract links from a portal's index pages and select the files to download."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    lit,
    make_valid_utf8,
    posexplode,
    struct,
    when,
)

from hazelot.functions.hyperlinks import (
    parse_attribute_value,
    extract_href_attributes,
    link_file_name,
    resolve_url,
)
from hazelot.operators.latest import latest_per_entity
from hazelot.operators.manifests import exclude_files
from hazelot.operators.tuning import evaluate_once, apply_join_hint
from hazelot.session import materialize

# Data dictionary files, which contain only metadata.
DICTIONARY_NAMES = ("data_dictionary.csv",)


def extract_links(pages: DataFrame) -> DataFrame:
    """Explode each page's ``body`` into one row per link, with its ``pos`` in the page and its ``href``."""
    html = make_valid_utf8(col("body").cast("string"))
    anchors = pages.select(
        "*", posexplode(extract_href_attributes(html)).alias("pos", "attribute")
    ).drop("body")
    return evaluate_once(anchors, href=parse_attribute_value(col("attribute"))).drop(
        "attribute"
    )


def filter_links(links: DataFrame, suffix: str = "csv") -> DataFrame:
    """Keep links whose unmodified ``href`` ends in ``suffix``, and add the target ``file_name``."""
    href = col("href")
    return links.filter(href.endswith(suffix)).withColumn(
        "file_name", link_file_name(href)
    )


def exclude_names(
    links: DataFrame, names: Sequence[str] = DICTIONARY_NAMES
) -> DataFrame:
    """Drop links whose file name is in ``names``."""
    return links.filter(~col("file_name").isin(list(names)))


def get_new_downloads(links: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Return the ``file_name`` and absolute ``url`` of each file not in ``landed_files``, using its last link."""
    latest_links = latest_per_entity(links, ["file_name"], ["page_id", "pos"])
    return exclude_files(latest_links, landed_files).select(
        "file_name", resolve_url(col("url"), col("href")).alias("url")
    )


def build_download_plan(
    links: DataFrame,
    landed_files: DataFrame,
    excluded: Sequence[str] = DICTIONARY_NAMES,
) -> DataFrame:
    """Add a download ``decision`` to each link: either 'fetch' or the reason to skip it.

    Links are aggregated by file name and joined back, since the same file may be linked from every page.
    """
    links = materialize(links.select("page_id", "pos", "href", "file_name"))
    link_position = struct("page_id", "pos")
    existing_files = landed_files.select("file_name", lit(True).alias("present"))
    file_summary = (
        links.select("file_name", link_position.alias("place"))
        .unionByName(existing_files, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(F.max("place").alias("last_place"), bool_or("present").alias("present"))
    )
    decision = (
        when(col("file_name").isin(list(excluded)), "dictionary")
        .when(col("present"), "present")
        .when(link_position < col("last_place"), "superseded")
        .otherwise("fetch")
    )
    joined = links.join(apply_join_hint(materialize(file_summary)), "file_name")
    return joined.select(*links.columns, decision.alias("decision"))
