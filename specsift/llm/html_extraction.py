"""Main text extraction from web pages with a recurrent block labeller.

A page is a sequence of text blocks, each represented by its tag path and hashed words, similar to
Leonhardt et al. (2020). A bidirectional LSTM reads the whole sequence and classifies each block as
article content or boilerplate. No manual labels are needed: it trains on pages whose markup
declares their main content, and on synthetic pages from :mod:`specsift.llm.page_layouts`.

Extraction reads each page once, within its partition, and requires no shuffle.
"""

from collections.abc import Sequence
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, xxhash64

from specsift.llm.batches import Batches, map_chunks
from specsift.llm.bilstm import BiLstm
from specsift.llm.page_blocks import MAIN, block_vectors, parse_blocks
from specsift.llm.page_layouts import SyntheticPageGenerator

_SYNTHETIC_PAGES = 800
_TRAINING_STEPS = 400
# Train on only this many blocks from each end of a long page, where the boilerplate is.
_EDGE_BLOCKS = 20
_BLOCKS_PER_BATCH = 2048


def train_block_labeller(
    pages: DataFrame, max_pages: int = 200, max_page_bytes: int = 200_000
) -> BiLstm:
    """Train on the ``html`` of up to ``max_pages`` pages, each at most ``max_page_bytes`` long.

    Pages are deduplicated and sampled by hash, so the model does not depend on row order. If no
    page qualifies, the labeller is trained on synthetic pages only.
    """
    eligible = pages.filter(octet_length("html") <= max_page_bytes)
    hashed = eligible.select("html", xxhash64("html").alias("hash"))
    sampled_hashes = hashed.select("hash").distinct().orderBy("hash").limit(max_pages)
    sample = (
        hashed.join(broadcast(sampled_hashes), "hash")
        .groupBy("hash")
        .agg(F.min("html"))
    )
    return fit_block_labeller([html for _, html in sorted(sample.collect())])


def fit_block_labeller(sample: Sequence[str]) -> BiLstm:
    """Fit a block labeller on synthetic pages and a ``sample`` of HTML pages from the crawl."""
    parsed = [parse_blocks(html) for html in sample]
    for blocks in parsed:
        del blocks[_EDGE_BLOCKS:-_EDGE_BLOCKS]
    words = [
        word for block in chain(*parsed) for word in block.text.split()[:_EDGE_BLOCKS]
    ]
    generator = SyntheticPageGenerator(words)
    labelled = [generator.page() for _ in range(_SYNTHETIC_PAGES)] + [
        (blocks, [block.zone == MAIN for block in blocks])
        for blocks in parsed
        if blocks and blocks[0].page_declares_main
    ]
    examples = [
        (block_vectors(blocks), np.array(labels))
        for blocks, labels in labelled
        if blocks
    ]
    labeller = BiLstm(inputs=examples[0][0].shape[1])
    labeller.fit(examples, _TRAINING_STEPS)
    return labeller


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html`` for every row.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    article blocks are joined with newlines in page order. Pages are never truncated. The text is
    empty if the page is null, empty or has no article. Rows are processed independently, so nulls
    in the other two columns and duplicate rows are preserved. Other columns are ignored, and empty
    input produces empty output.
    """

    def extract(chunks: Batches) -> Batches:
        for chunk in chunks:
            texts = pa.array(
                extract_batch_texts(chunk["html"].to_pylist(), labeller), pa.string()
            )
            yield chunk.drop_columns("html").append_column("text", texts)

    schema = pages.select(
        "page_id", "url", lit(None).cast("string").alias("text")
    ).schema
    return map_chunks(pages.select("page_id", "url", "html"), "html", extract, schema)


def extract_batch_texts(pages: Sequence[str | None], labeller: BiLstm) -> list[str]:
    """Extract the main text of each page in a batch."""
    parsed = [parse_blocks(html) for html in pages]
    blocks = list(chain(*parsed))
    lengths = np.array([len(page_blocks) for page_blocks in parsed])
    if not blocks:
        return [""] * len(pages)
    projected = [
        labeller.project(
            block_vectors(blocks[start : start + _BLOCKS_PER_BATCH])
        ).astype(np.float32)
        for start in range(0, len(blocks), _BLOCKS_PER_BATCH)
    ]
    masks = np.split(
        labeller.margins(np.vstack(projected), lengths) > 0, lengths.cumsum()[:-1]
    )
    return [
        "\n".join(block.text for block in compress(*page))
        for page in zip(parsed, masks)
    ]
