"""Extract the main text of web pages by two-pass block classification (after Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop-word density.
The second pass resolves undecided blocks from their nearest good or bad neighbours.

Markup never labels a block directly. It only adjusts the first-pass thresholds, and only after
`html_context` has checked it against the text-only classification.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import DataFrame

from zonecast.llm.html_blocks import Block, parse_page
from zonecast.llm.html_context import BlockContext, compute_block_contexts
from zonecast.llm.stop_words import STOP_WORDS
from zonecast.llm.support.expressions import coalesce_empty
from zonecast.llm.support.tasks import make_arrow_udf


class BlockLabel(Enum):
    """A block's classification. `SHORT` blocks have too little prose to classify in isolation."""

    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()


# Fraction of a block's length that counts towards its prose score.
_PROSE_WEIGHTS = {
    BlockLabel.GOOD: 1,
    BlockLabel.NEAR_GOOD: 0.5,
    BlockLabel.SHORT: 0.25,
    BlockLabel.BAD: 0,
}


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters, densities are fractions."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.10
    high_stop_density: float = 0.20
    max_link_density: float = 0.35
    max_article_link_density: float = 0.7
    length_per_doubt: float = 5
    stop_words: frozenset[str] = STOP_WORDS

    def first_label(
        self, block: Block, context: BlockContext = BlockContext()
    ) -> BlockLabel:
        """Classify a block independently of its neighbours.

        Article blocks may have more links and need no stop words, since articles also contain
        tables, code and languages without a stop-word list. Each point of boilerplate score
        multiplies the required length by `length_per_doubt`, and such a block is at best
        `NEAR_GOOD`, so it still needs a good neighbour.
        """
        boilerplate_score, in_article = context
        link_threshold = (
            self.max_article_link_density if in_article else self.max_link_density
        )
        if block.link_density > link_threshold:
            return BlockLabel.BAD
        is_long = (
            len(block.text)
            >= self.long_length * self.length_per_doubt**boilerplate_score
        )
        if boilerplate_score:
            is_prose = (
                is_long and self.stop_density(block.text) >= self.high_stop_density
            )
            return BlockLabel.NEAR_GOOD if is_prose else BlockLabel.BAD
        if "©" in block.text and not (is_long or in_article):
            return BlockLabel.BAD
        if len(block.text) < self.short_length:
            return (
                BlockLabel.NEAR_GOOD
                if block.heading or in_article
                else BlockLabel.SHORT
            )
        if is_long and in_article:
            return BlockLabel.GOOD
        density = self.stop_density(block.text)
        if density >= self.high_stop_density and (is_long or in_article):
            return BlockLabel.GOOD
        if density >= self.low_stop_density or is_long or in_article or block.heading:
            return BlockLabel.NEAR_GOOD
        return BlockLabel.SHORT

    def stop_density(self, text: str) -> float:
        """Return the fraction of words in `text` that are stop words."""
        words = [word.strip(".,;:!?\"'()") for word in text.lower().split()]
        return sum(map(self.stop_words.__contains__, words)) / len(words)


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add `text`, the main content of each page's `html`, one block per line, without a shuffle.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages produce an empty string. Malformed markup never raises an error.
    """

    def extract_batch(html_batch: pa.Array) -> list[str]:
        return [extract_page_text(page.as_py(), rules) for page in html_batch]

    extract_udf = make_arrow_udf(pages.sparkSession, extract_batch, "string")
    return pages.withColumn("text", extract_udf(coalesce_empty("html")))


def extract_page_text(page_html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of the blocks labelled good after both passes, one per line."""
    page = parse_page(page_html)
    blocks = page.blocks
    context_free_labels = [rules.first_label(block) for block in blocks]
    prose_scores = [
        len(block.text) * _PROSE_WEIGHTS[label]
        for block, label in zip(blocks, context_free_labels)
    ]
    contexts = compute_block_contexts(
        page, prose_scores, [label is BlockLabel.GOOD for label in context_free_labels]
    )
    labels = _seed_good_label(
        list(map(rules.first_label, blocks, contexts)), blocks, contexts
    )
    final_labels = propagate_labels(labels, contexts)
    return "\n".join(
        block.text
        for block, label in zip(blocks, final_labels)
        if label is BlockLabel.GOOD
    )


def propagate_labels(
    labels: Sequence[BlockLabel], contexts: Sequence[BlockContext]
) -> list[BlockLabel]:
    """Resolve `NEAR_GOOD` and `SHORT` labels from neighbouring blocks (the second pass).

    A near-good block becomes good if the nearest decided block on either side is good. A short
    block then becomes good if both are. Page boundaries count as bad. Bad blocks inside the
    article, such as ads and link lists, are skipped when looking for neighbours.
    """

    def resolve_labels(
        labels: Sequence[BlockLabel], pending_label: BlockLabel, combine
    ) -> list[BlockLabel]:
        masked_labels = [
            None if label is BlockLabel.BAD and context.in_article else label
            for label, context in zip(labels, contexts)
        ]
        prev_is_good = _forward_fill_is_good(masked_labels)
        next_is_good = _forward_fill_is_good(masked_labels[::-1])[::-1]
        return [
            (
                (BlockLabel.GOOD if combine(neighbour_flags) else BlockLabel.BAD)
                if label is pending_label
                else label
            )
            for label, *neighbour_flags in zip(labels, prev_is_good, next_is_good)
        ]

    return resolve_labels(
        resolve_labels(labels, BlockLabel.NEAR_GOOD, any), BlockLabel.SHORT, all
    )


def _forward_fill_is_good(labels: Sequence[BlockLabel | None]) -> list[bool]:
    """Return, for each position, whether the most recent `GOOD` or `BAD` label is `GOOD`."""
    is_good, flags = False, []
    for label in labels:
        is_good = label is BlockLabel.GOOD or is_good and label is not BlockLabel.BAD
        flags.append(is_good)
    return flags


def _seed_good_label(
    labels: list[BlockLabel], blocks: Sequence[Block], contexts: list[BlockContext]
) -> list[BlockLabel]:
    """If no block is good, as on a short page, promote the longest unpenalised near-good block."""
    near_good = (i for i, label in enumerate(labels) if label is BlockLabel.NEAR_GOOD)
    candidates = [i for i in near_good if not contexts[i].doubt]
    if BlockLabel.GOOD in labels or not candidates:
        return labels
    seed_idx = max(candidates, key=lambda i: len(blocks[i].text))
    return [
        BlockLabel.GOOD if i == seed_idx else label for i, label in enumerate(labels)
    ]
