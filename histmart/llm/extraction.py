"""Main text extraction from web pages using two-pass, rule-based block classification.

The first pass classifies each block independently by stop-word density, length and link density.
The second resolves uncertain blocks from their nearest good or bad neighbours, since both content
and boilerplate tend to cluster (Pomikálek, "Removing Boilerplate and Duplicate Content from Web
Corpora", 2011). The rules are more lenient for blocks that the markup identifies as an article.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame

from histmart.llm.columns import map_texts
from histmart.llm.html_blocks import Block, Zone, split_blocks
from histmart.llm.stop_words import STOP_WORDS

_PUNCTUATION = ".,;:!?¡¿\"'()«»“”„"

_OUTPUTS = pa.schema([("text", pa.string()), ("n_blocks", pa.int32())])


class Label(Enum):
    """First-pass block label. ``LIKELY`` and ``SHORT`` are resolved from neighbouring blocks."""

    GOOD = auto()
    LIKELY = auto()
    SHORT = auto()
    BAD = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for block classification.

    Attributes:
        short_chars, long_chars: Minimum lengths to classify a block without context, and to label
            it ``GOOD`` without article markup.
        few_stop_words, many_stop_words: Minimum stop-word densities for likely and definite prose.
        link_density, article_link_density: Maximum link densities outside and inside an article.
        article_share: Share of the page's prose an article must exceed for its markup to be used.
    """

    short_chars: int = 70
    long_chars: int = 200
    few_stop_words: float = 0.08
    many_stop_words: float = 0.15
    link_density: float = 0.25
    article_link_density: float = 0.6
    article_share: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block, in_article: bool) -> Label:
        """Classify a block independently of its neighbours."""
        if block.link_density > (
            self.article_link_density if in_article else self.link_density
        ):
            return Label.BAD
        if not in_article and "©" in block.text:
            return Label.BAD
        if len(block.text) < self.short_chars:
            return Label.BAD if block.link_density and not in_article else Label.SHORT
        words = block.text.lower().split()
        density = sum(
            word.strip(_PUNCTUATION) in self.stop_words for word in words
        ) / len(words)
        if density >= self.many_stop_words and (
            in_article or len(block.text) >= self.long_chars
        ):
            return Label.GOOD
        return (
            Label.LIKELY if in_article or density >= self.few_stop_words else Label.BAD
        )


def extract_main_text(
    pages: DataFrame, html: str = "html", rules: BlockRules = BlockRules()
) -> DataFrame:
    """Add ``text``, each page's content blocks joined by blank lines, and their count ``n_blocks``.

    Null, empty and boilerplate-only pages produce an empty string. Unclosed and unmatched tags are
    tolerated, and run time is linear in page length. No shuffle is required.
    """

    def extract_batch(batch: pa.Array) -> tuple[list[str], list[int]]:
        extracted = [extract_main_blocks(page, rules) for page in batch.to_pylist()]
        return ["\n\n".join(blocks) for blocks in extracted], [
            len(blocks) for blocks in extracted
        ]

    return map_texts(pages, html, extract_batch, _OUTPUTS)


def extract_main_blocks(page: str, rules: BlockRules = BlockRules()) -> list[str]:
    """Return a page's content blocks in document order, including any outside article markup."""
    blocks = split_blocks(page)
    article_mask = _article_mask(blocks, rules)
    labels = [
        Label.BAD if _is_boilerplate(block) else rules.classify(block, in_article)
        for block, in_article in zip(blocks, article_mask, strict=True)
    ]
    page_labels = _resolve_labels(blocks, labels, in_article=False)
    # Resolve article blocks as one contiguous sequence, ignoring blocks between or around them.
    article = list(compress(blocks, article_mask)), list(compress(labels, article_mask))
    article_labels = iter(_resolve_labels(*article, in_article=True))
    return [
        block.text
        for block, label, in_article in zip(
            blocks, page_labels, article_mask, strict=True
        )
        if (next(article_labels) if in_article else label) is Label.GOOD
    ]


def _resolve_labels(
    blocks: Sequence[Block], labels: Sequence[Label], in_article: bool
) -> list[Label]:
    """Return the final labels, treating article boundaries as good and page boundaries as bad."""
    if Label.GOOD not in labels:
        labels = [Label.GOOD if label is Label.LIKELY else label for label in labels]
    boundary = Label.GOOD if in_article else Label.BAD
    before = _preceding_labels(labels, boundary)
    after = _preceding_labels(labels[::-1], boundary)[::-1]
    return [
        _classify_by_context(block, label, *context, in_article=in_article)
        for block, label, *context in zip(blocks, labels, before, after, strict=True)
    ]


def _is_boilerplate(block: Block) -> bool:
    """Return whether a block is page chrome or non-heading article header text (bylines, dates)."""
    return block.zone is Zone.FRAME or (
        block.zone is Zone.ARTICLE_HEADER and not block.is_heading
    )


def _article_mask(blocks: Sequence[Block], rules: BlockRules) -> list[bool]:
    """Flag the blocks of the article, falling back to the main section, if it has enough prose."""
    total_prose = sum(block.prose for block in blocks if not _is_boilerplate(block))
    for excluded_zones in ((Zone.UNMARKED, Zone.MAIN), (Zone.UNMARKED,)):
        mask = [
            not _is_boilerplate(block) and block.zone not in excluded_zones
            for block in blocks
        ]
        if (
            sum(block.prose for block in compress(blocks, mask))
            > rules.article_share * total_prose
        ):
            return mask
    return [False] * len(blocks)


def _preceding_labels(
    labels: Sequence[Label], boundary: Label
) -> list[tuple[Label, Label]]:
    """Return each block's nearest preceding ``GOOD``/``BAD`` label and non-``SHORT`` label."""
    preceding = []
    last_definite = boundary
    last_non_short = boundary
    for label in labels:
        preceding.append((last_definite, last_non_short))
        if label is not Label.SHORT:
            last_non_short = label
        if label in (Label.GOOD, Label.BAD):
            last_definite = label
    return preceding


def _classify_by_context(
    block: Block,
    label: Label,
    before: tuple[Label, Label],
    after: tuple[Label, Label],
    in_article: bool,
) -> Label:
    """Return a block's final label, given the ``_preceding_labels`` results in both directions."""
    if label in (Label.GOOD, Label.BAD):
        return label
    if before[0] is after[0]:
        return before[0]
    # At a content boundary, keep a short block if it is a heading that precedes the content or
    # if a LIKELY block separates it from the boilerplate.
    is_content_heading = block.is_heading and after[0] is Label.GOOD
    separated_by_likely = (Label.BAD, Label.LIKELY) in (before, after)
    should_keep = (
        in_article or label is Label.LIKELY or is_content_heading or separated_by_likely
    )
    return Label.GOOD if should_keep else Label.BAD
