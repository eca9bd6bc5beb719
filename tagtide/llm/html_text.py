"""Main-text extraction using shallow text features (Kohlschütter et al., 2010).

Each page is parsed into text blocks. A decision tree classifies each block by its word count and
link density, those of its two neighbours, and features derived from the markup. Pages are
processed independently, so no shuffle is needed.
"""

import io
from collections.abc import Sequence
from importlib import resources
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pyarrow.csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from tagtide.llm import batches, decision_tree
from tagtide.llm.columns import sanitize_utf8
from tagtide.llm.html_blocks import Block, Region, extract_text_blocks

# Columns returned by `compute_block_features`. `outranked` is the fraction of the page's non-link
# words (excluding FRAME) in higher-priority regions than the block's; it is 1 for FRAME blocks.
FEATURES = (
    *("region", "outranked", "heading", "words", "link_density"),
    *("previous_link_density", "next_link_density", "previous_words", "next_words"),
)
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "position": pa.int32(),
        "text": pa.string(),
        "words": pa.int32(),
        "link_words": pa.int32(),
        "heading": pa.int32(),
        "region": pa.string(),
    }
)
_BLOCK_SCHEMA = (
    "page_id bigint, position int, text string, words int, link_words int, heading int, "
    "region string"
)


def extract_page_blocks(pages: DataFrame) -> DataFrame:
    """Return one row per text block. Add a boolean `is_content` column to use it with `train`."""

    def parse_pages(batch_iter: batches.Batches) -> batches.Batches:
        for batch in batches.split_batches(batch_iter, "html"):
            rows = [
                block._asdict()
                | {
                    "page_id": page["page_id"],
                    "position": i,
                    "region": block.region.name.lower(),
                }
                for page in batch.to_pylist()
                for i, block in enumerate(extract_text_blocks(page["html"]))
            ]
            yield pa.RecordBatch.from_pylist(rows, _BLOCK_ARROW_SCHEMA)

    return batches.map_batches(_prepare_pages(pages), parse_pages, _BLOCK_SCHEMA)


def load_labelled_blocks(spark: SparkSession) -> DataFrame:
    """Load the bundled training set of hand-labelled blocks from typical page layouts."""
    content = resources.files(__package__).joinpath("labelled_blocks.csv").read_bytes()
    return spark.createDataFrame(pyarrow.csv.read_csv(io.BytesIO(content)))


def train(
    labelled: DataFrame, max_depth: int = 8, max_blocks: int = 200_000
) -> decision_tree.Tree:
    """Fit the tree on the first `max_blocks` rows of `labelled`, ordered by page and position.

    Blocks with a null `is_content` only provide context for other blocks' features. If there are
    no labels, the tree classifies every block as content.
    """
    stat_cols = "words", "link_words", "heading"
    rows = labelled.select("page_id", "position", *stat_cols, "region", "is_content")
    rows = (
        rows.dropna(subset=[*stat_cols, "region"])
        .orderBy("page_id", "position")
        .take(max_blocks)
    )
    pages = [
        [
            Block("", *(row[name] for name in stat_cols), Region[row.region.upper()])
            for row in page
        ]
        for _, page in groupby(rows, lambda row: row.page_id)
    ]
    has_label = np.array([row.is_content is not None for row in rows], bool)
    labels = np.array([bool(row.is_content) for row in rows], bool)
    return decision_tree.fit(
        compute_block_features(pages)[has_label], labels[has_label], max_depth
    )


def extract_text(pages: DataFrame, tree: decision_tree.Tree) -> DataFrame:
    """Extract the main text from `html`, returning `page_id`, `url` and `text` for each input row.

    Blocks classified as content are joined with single spaces in page order. The text is empty if
    there are none, e.g. for null or empty HTML. Malformed markup and very long pages are parsed in
    full, duplicate rows produce identical results, and all other columns are ignored.
    """

    def extract(batch_iter: batches.Batches) -> batches.Batches:
        for batch in batches.split_batches(batch_iter, "html"):
            parsed = [
                list(extract_text_blocks(html)) for html in batch["html"].to_pylist()
            ]
            is_content = iter(
                decision_tree.predict(tree, compute_block_features(parsed))
            )
            texts = [
                " ".join(block.text for block in compress(page, is_content))
                for page in parsed
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    return batches.map_batches(
        _prepare_pages(pages), extract, "page_id bigint, url string, text string"
    )


def compute_block_features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return one row of `FEATURES` per block. Neighbour features are 0 past page boundaries."""
    page_idx = np.repeat(np.arange(len(pages)), [len(blocks) for blocks in pages])
    stats = np.array(
        [block[1:] for blocks in pages for block in blocks], np.int64
    ).reshape(-1, 4)
    words, link_words, heading, region = stats.T
    link_density = link_words / np.maximum(words, 1)

    def count_non_link_words(kind: Region) -> np.ndarray:
        return np.bincount(
            page_idx, (words - link_words) * (region == kind), len(pages)
        )[page_idx]

    region_words = {
        kind: count_non_link_words(kind) for kind in Region if kind != Region.FRAME
    }
    higher_priority_words = sum(
        count * (kind > region) for kind, count in region_words.items()
    )
    outranked = np.where(
        region == Region.FRAME,
        1,
        higher_priority_words / np.maximum(sum(region_words.values()), 1),
    )
    has_previous = np.diff(page_idx, prepend=-1) == 0
    has_next = np.diff(page_idx, append=-1) == 0
    neighbour_features = [
        np.roll(values, shift) * exists
        for values in (link_density, words)
        for shift, exists in ((1, has_previous), (-1, has_next))
    ]
    return np.column_stack(
        [region, outranked, heading, words, link_density, *neighbour_features]
    )


def _prepare_pages(pages: DataFrame) -> DataFrame:
    url = make_valid_utf8(col("url").cast("string")).alias("url")
    return pages.select(
        col("page_id").cast("bigint"), url, sanitize_utf8("html").alias("html")
    )
