"""Main text extraction from web pages, using a tree-structured model trained on labelled pages."""

from collections import Counter
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, octet_length

from hazelot.llm.batches import map_slices, sanitize_utf8
from hazelot.llm.frames import hash_sample
from hazelot.llm.page_tree import PageTree
from hazelot.llm.tree_model import Forest, TreeModel, fit_tree_model

MAX_TRAINING_PAGES = 300
MAX_TRAINING_PAGE_BYTES = 256 * 2**10


def train_extractor(
    pages: DataFrame,
    label_column: str | None = None,
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
    html_column: str = "html",
) -> TreeModel:
    """Fit the model on a hash sample of up to ``max_pages`` labelled pages, each at most ``max_page_bytes``.

    ``label_column`` holds a page's main text, one block per line, or null if unknown. If it is omitted,
    labels are derived from pages that have ``article`` or ``main`` elements. Each example is augmented with
    a copy whose semantic tags and class names are masked, so the model does not depend on them.
    Returns the initial model if there are no labelled pages.
    """
    label = col(label_column) if label_column else lit(None).cast("string")
    is_labelled = (
        label.isNotNull()
        if label_column
        else col(html_column).rlike(r"<(?i:article|main)\b")
    )
    eligible_pages = pages.filter(
        is_labelled & (octet_length(html_column) <= max_page_bytes)
    )
    examples = eligible_pages.select(
        sanitize_utf8(html_column).alias("html"), label.alias("text")
    )

    trees, labels = [], []
    for source, text in dict(
        hash_sample(examples, "html", max_pages).collect()
    ).items():
        unmasked_tree = PageTree(source)
        if (
            text := text if label_column else unmasked_tree.marked_up_text()
        ) is not None:
            for tree in (unmasked_tree, PageTree(source, blind=True)):
                trees.append(tree)
                labels += _node_labels(tree, text)
    return (
        fit_tree_model(Forest(trees), np.array(labels))
        if trees
        else TreeModel.initial()
    )


def extract_main_text(html: Column | str, model: TreeModel) -> Column:
    """Extract a page's text blocks with content probability above 0.5, in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and content-free
    pages yield an empty string. Blocks scoring exactly 0.5 are excluded, and duplicate blocks are retained.
    Pages may be of any length and depth. They are scored independently, so duplicate rows get identical text.
    Other columns are ignored, and empty input produces empty output.
    """

    def extract_batch(sources: pa.Array) -> pa.Array:
        return pa.array(extract_texts(sources.to_pylist(), model), pa.string())

    return map_slices(sanitize_utf8(html), lambda: extract_batch, "string")


def extract_texts(sources: list[str], model: TreeModel) -> list[str]:
    """Extract the main text of each page, as in `extract_main_text`. ``sources`` must not be empty."""
    forest = Forest([PageTree(source) for source in sources])
    is_content = (model.content_marginals(forest) > 0.5).tolist()
    spans = pairwise(forest.offsets.tolist())
    return [
        "\n".join(
            filter(None, compress(forest.texts[start:end], is_content[start:end]))
        )
        for start, end in spans
    ]


def _node_labels(tree: PageTree, text: str) -> list[int]:
    """Label each node: 1 for blocks in ``text``, -1 for other blocks, and 0 for elements and ambiguous blocks."""
    text_counts = Counter(" ".join(line.split()) for line in text.split("\n"))
    page_counts = Counter(node.text for node in tree.nodes if node.text)
    labels = {
        block: int(text_counts[block] >= n) if block in text_counts else -1
        for block, n in page_counts.items()
    }
    return [labels.get(node.text, 0) for node in tree.nodes]
