"""Main text extraction from web pages by two-pass block classification (after Pomikalek, 2011).

The first pass classifies each block independently by length, stop word density and link density.
The second resolves short or ambiguous blocks using their nearest classified neighbours. If the
markup identifies an article, both passes run only within it and use more lenient rules, since
lists, tables and captions are article content even though they resemble navigation menus.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from wearline.llm.batches import map_rows
from wearline.llm.columns import utf8_or_empty, stash_columns
from wearline.llm.html_blocks import ARTICLE, HEADING_TAGS, Block, split_blocks

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he i in is it not of on or she that the
    their they this to was we were which will with you
    als auch auf aus bei das dass dem den der des die ein eine er es für hat im ist mit nach nicht
    sich sie sind und von wird zu
    au avec ce dans de du elle en est et il la le les ne nous par pas plus pour que qui sont sur un
    une à
    al como con del el las lo los más no para pero por se su sus una y
    """.split())

GOOD = "good"
NEARLY_GOOD = "nearly good"
UNDECIDED = "undecided"
BAD = "bad"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.18
    max_link_density: float = 0.35
    max_link_density_in_article: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace `html` with the `text` extracted by `main_text` and its length, `n_chars`.

    Null, empty or boilerplate-only pages yield empty text. Each page is processed independently
    and in full, so other columns may contain nulls or duplicates.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        texts = [main_text(html, rules) for html in batch["html"].to_pylist()]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    df = stash_columns(pages, "html", html=utf8_or_empty("html"))
    return map_rows(df, extract_batch, "text string, n_chars bigint")


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Join the `GOOD` blocks in page order, with HTML entities decoded and whitespace collapsed."""
    blocks = split_blocks(html)
    article_blocks = _find_article_blocks(blocks, rules)
    blocks, in_article = article_blocks or blocks, bool(article_blocks)
    labels = [classify_block(block, rules, in_article) for block in blocks]
    if GOOD not in labels:
        labels = [GOOD if label == NEARLY_GOOD else label for label in labels]
    final_labels = propagate_labels(blocks, labels, in_article)
    return " ".join(
        block.text for block, label in zip(blocks, final_labels) if label == GOOD
    )


def classify_block(block: Block, rules: BlockRules, in_article: bool = False) -> str:
    """Classify a block independently of its neighbours (first pass)."""
    length = len(block.text)
    max_link_density = (
        rules.max_link_density_in_article if in_article else rules.max_link_density
    )
    if block.link_chars > max_link_density * length:
        return UNDECIDED if in_article and block.element.tag == "h1" else BAD
    if not in_article and "©" in block.text and length < rules.long_length:
        return BAD
    if length < rules.short_length:
        return UNDECIDED

    words = block.text.lower().split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.high_stop_density and length >= rules.long_length:
        return GOOD
    if stop_density >= rules.low_stop_density:
        return NEARLY_GOOD
    return UNDECIDED if in_article else BAD


def propagate_labels(
    blocks: list[Block], labels: list[str], in_article: bool = False
) -> list[str]:
    """Resolve `NEARLY_GOOD` and then `UNDECIDED` labels to `GOOD` or `BAD` (second pass).

    A block takes the label of its nearest classified neighbours. Article boundaries count as good
    and page boundaries as bad. One good neighbour is enough if the block is in an article, is
    nearly good, is a heading above that neighbour, or is its sibling with the same tag.
    """
    labels = list(labels)

    def is_good(neighbour: int | None) -> bool:
        return in_article if neighbour is None else labels[neighbour] == GOOD

    def inherits_label(index: int, neighbour: int | None) -> bool:
        if in_article or labels[index] == NEARLY_GOOD:
            return True
        element = blocks[index].element
        other = blocks[neighbour].element
        is_same_tag_sibling = (
            element.parent is other.parent and element.tag == other.tag
        )
        return is_same_tag_sibling or (
            element.tag in HEADING_TAGS and neighbour > index
        )

    for pending_label in (NEARLY_GOOD, UNDECIDED):
        indices = range(len(labels))
        before, after = _find_nearest_classified(
            labels, indices
        ), _find_nearest_classified(labels, indices[::-1])
        for index in (index for index in indices if labels[index] == pending_label):
            good_neighbours = [i for i in (before[index], after[index]) if is_good(i)]
            keep = len(good_neighbours) == 2 or (
                len(good_neighbours) == 1 and inherits_label(index, good_neighbours[0])
            )
            labels[index] = GOOD if keep else BAD
    return labels


def _find_nearest_classified(
    labels: list[str], indices: range
) -> dict[int, int | None]:
    nearest, last_classified = {}, None
    for index in indices:
        nearest[index] = last_classified
        if labels[index] in (GOOD, BAD):
            last_classified = index
    return nearest


def _find_article_blocks(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Return the blocks most strongly marked as the article, or none if they are only a teaser."""
    regions = {block.element.region for block in blocks} - {None}
    max_claim = max((region.claim for region in regions), default=None)
    regions = {region for region in regions if region.claim == max_claim}
    titled_regions = {region for region in regions if region.holds_title}
    if titled_regions and max_claim == ARTICLE:
        regions = titled_regions

    def has_prose(candidates: list[Block]) -> bool:
        return any(classify_block(block, rules) == GOOD for block in candidates)

    article_blocks = [block for block in blocks if block.element.region in regions]
    return (
        article_blocks
        if titled_regions or has_prose(article_blocks) or not has_prose(blocks)
        else []
    )
