"""Main text extraction from web pages. A conditional random field labels each leaf block as content or boilerplate."""

from collections import Counter
from difflib import SequenceMatcher
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playa.llm.crf import ChainModel, Item, train_chains
from playa.llm.html_blocks import Block, extract_leaf_blocks
from playa.llm.texts import apply_text_udf

MAX_TRAINING_PAGES = 1000

# Transition types describing how a block relates to the previous block.
_UNRELATED, _SAME_HINT, _SAME_CONTAINER = _LINKS = range(3)
_SENTENCE_ENDS = tuple(".!?。")


def train_extractor(
    labelled: DataFrame, most_pages: int = MAX_TRAINING_PAGES
) -> ChainModel:
    """Train an extractor on pages with ``html`` and ground-truth ``main_text`` (one block per line).

    The model is fitted in the calling process on at most ``most_pages`` pages, sampled by hash. Pages with a null in
    either column are skipped. A model trained on no pages extracts no main text.
    """
    pages = labelled.select("html", "main_text").dropna()
    chains, labels = [], []
    for page, main_text in pages.orderBy(F.xxhash64("html", "main_text")).take(
        most_pages
    ):
        blocks = extract_leaf_blocks(page)
        matcher = SequenceMatcher(
            None,
            [block.text for block in blocks],
            main_text.split("\n"),
            autojunk=False,
        )
        main_indices = {
            start + offset
            for start, _, size in matcher.get_matching_blocks()
            for offset in range(size)
        }
        chains.append(_extract_block_features(blocks))
        labels.extend(index in main_indices for index in range(len(blocks)))
    return train_chains(chains, labels, len(_LINKS))


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Add ``text``, the blocks of the full ``html`` that the model labels as main text, one per line in page order.

    Scripts, styles and markup are always excluded. Null pages and pages without main text give an empty string. Rows
    are processed independently without a shuffle, so duplicates pass through and empty input gives empty output. An
    existing ``text`` column is overwritten.
    """
    return pages.withColumn("text", F.col("html")).withColumn(
        "text", apply_text_udf(partial(_extract_main_text_batch, model), "string")
    )


def _extract_main_text_batch(model: ChainModel, pages: pa.Array) -> pa.Array:
    blocks_by_page = [extract_leaf_blocks(page) for page in pages.to_pylist()]
    is_main = iter(
        model.decode(
            [_extract_block_features(blocks) for blocks in blocks_by_page]
        ).tolist()
    )
    texts = [
        "\n".join(block.text for block in blocks if next(is_main))
        for blocks in blocks_by_page
    ]
    return pa.array(texts, pa.string())


def _extract_block_features(blocks: list[Block]) -> list[Item]:
    """Extract each block's features from its ancestors, its text, and its container's prominence in the page.

    The last two are crossed with the innermost hint because they matter most when the markup is uninformative.
    """
    prose_chars = Counter()
    for text, link_chars, element in blocks:
        prose_chars[element.container] += max(len(text) - link_chars, 0)
    max_prose_chars = max(prose_chars.values(), default=0)
    h1_containers = {
        block.element.container for block in blocks if block.element.block.tag == "h1"
    }
    items, previous = [], None
    for text, link_chars, element in blocks:
        hint, container = element.hint, element.container
        features = [
            *element.ancestry,
            "bias",
            f"innermost:{hint}",
            f"{hint}|tag:{element.block.tag}",
            f"{hint}|container:{container.tag}",
            f"{hint}|in_content:{'hint:content' in element.ancestry}",
            f"{hint}|length:{min(len(text).bit_length(), 9)}",
            f"{hint}|links:{min(-(-3 * link_chars // len(text)), 3)}",
            f"{hint}|sentence:{text.endswith(_SENTENCE_ENDS)}",
            f"{hint}|copyright:{'©' in text}",
            f"{hint}|prose:{4 * prose_chars[container] // max_prose_chars if prose_chars[container] else 'none'}",
            f"{hint}|headed:{container in h1_containers}",
        ]
        transition = _UNRELATED
        if previous and previous.hint == hint:
            transition = (
                _SAME_CONTAINER if previous.container is container else _SAME_HINT
            )
        items.append(Item(features, transition))
        previous = element
    return items
