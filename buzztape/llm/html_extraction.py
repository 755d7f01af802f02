"""Extract the main text of web pages with a two-pass, rule-based block classifier (based on Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop word density. The
second resolves uncertain blocks from their nearest good or bad neighbours. Both cover the whole page. Blocks
inside the article are classified more leniently, but good prose outside it is also kept. Only blocks
marked as boilerplate, such as menus or ads, are rejected regardless of their text.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from itertools import accumulate, compress, groupby
from string import punctuation

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzztape.llm.html_blocks import Block, Element, split_blocks

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be been but by can for from had has have he her his i if in into is it its not of on or our
    she so than that the their there they this to was we were what when which who will with would you
    als am an auch auf aus bei das dass dem den der des die ein eine er es für hat ich im in ist mit nach nicht
    sich sie sind und von wie wird zu
    au aux avec ce dans de des du elle en est et il je la le les ne nous on ou par pas plus pour que qui se son
    sont sur un une vous à
    al como con de del el en es la las lo los más no o para pero por que se su sus un una y
    """.split())

# Boilerplate next to the main content. Sites also use these names for the wrapper that contains both.
_LAYOUT_NAMES = frozenset(
    "ads footer header menu nav navbar navigation sidebar".split()
)


class BlockLabel(Enum):
    """First-pass classification of a block."""

    GOOD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()
    BAD = auto()


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters, and densities are fractions."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    max_link_density: float = 0.25
    max_link_density_in_article: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block, in_article: bool = False) -> BlockLabel:
        """Classify a block in isolation. Inside the article, non-prose such as headings, tables and code is near-good."""
        link_threshold = (
            self.max_link_density_in_article if in_article else self.max_link_density
        )
        if block.scope.furniture or block.link_density > link_threshold:
            return BlockLabel.BAD
        if block.scope.title and in_article:
            return BlockLabel.GOOD
        if len(block.text) < self.short_length:
            if block.link_density and not in_article:
                return BlockLabel.BAD
            return (
                BlockLabel.NEAR_GOOD
                if in_article or block.scope.title
                else BlockLabel.SHORT
            )
        words = block.text.lower().split()
        stop_density = sum(
            word.strip(punctuation) in self.stop_words for word in words
        ) / len(words)
        if (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        ):
            return BlockLabel.GOOD
        if stop_density >= self.low_stop_density and (
            in_article or "©" not in block.text
        ):
            return BlockLabel.GOOD if in_article else BlockLabel.NEAR_GOOD
        return BlockLabel.NEAR_GOOD if in_article else BlockLabel.BAD


def classify_by_context(
    labels: Sequence[BlockLabel], boundary_label: BlockLabel
) -> list[bool]:
    """Run the second pass and return a mask of blocks to keep, padding both ends with ``boundary_label``.

    A near-good block needs one good neighbour. A short block needs two, or one plus a near-good block
    between itself and the bad neighbour.
    """

    def find_nearest_labels(
        *targets: BlockLabel,
    ) -> list[tuple[BlockLabel, BlockLabel]]:
        def forward_fill(previous: BlockLabel, label: BlockLabel) -> BlockLabel:
            return label if label in targets else previous

        before = list(accumulate(labels, forward_fill, initial=boundary_label))[:-1]
        after = list(
            accumulate(reversed(labels), forward_fill, initial=boundary_label)
        )[-2::-1]
        return list(zip(before, after, strict=True))

    def should_keep(
        label: BlockLabel,
        nearest_definite: tuple[BlockLabel, BlockLabel],
        nearest_non_short: tuple[BlockLabel, BlockLabel],
    ) -> bool:
        if label in (BlockLabel.GOOD, BlockLabel.BAD):
            return label is BlockLabel.GOOD
        return BlockLabel.GOOD in nearest_definite and (
            label is BlockLabel.NEAR_GOOD or BlockLabel.BAD not in nearest_non_short
        )

    return list(
        map(
            should_keep,
            labels,
            find_nearest_labels(BlockLabel.GOOD, BlockLabel.BAD),
            find_nearest_labels(BlockLabel.GOOD, BlockLabel.NEAR_GOOD, BlockLabel.BAD),
        )
    )


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of a page's content blocks in document order, separated by blank lines."""
    blocks = split_blocks(html)
    return "\n\n".join(
        _select_content_texts(blocks, rules)
        or _select_content_texts(_unwrap_article(blocks), rules)
    )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column with the article in each full ``html`` page, minus boilerplate, comments, scripts and markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    two newlines. Pages are processed independently, in a single pass with no shuffle.

    Null or empty pages, and pages without an article, yield an empty string. Malformed HTML is parsed on a
    best-effort basis. Every input row produces one output row, including duplicates. Other columns are
    preserved; an existing ``text`` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py() or "", rules) for html in html_batch],
            pa.string(),
        )

    return pages.withColumn("text", extract("html"))


def _select_content_texts(blocks: Sequence[Block], rules: BlockRules) -> list[str]:
    """Run both passes and return the kept texts. A secondary ``<article>``, such as a teaser, needs its own good block."""
    article_mask = _locate_article(blocks, rules)
    labels = _classify_blocks(blocks, article_mask, rules)

    def get_secondary_article(index: int) -> Element | None:
        article = blocks[index].scope.article
        return (
            article
            if article and article.tag == "article" and not article_mask[index]
            else None
        )

    # Skip boilerplate inside the article so that an ad does not affect the paragraphs around it.
    indices = [
        index
        for index, block in enumerate(blocks)
        if not (article_mask[index] and block.scope.furniture)
    ]
    content_indices = []
    for segment in (
        list(group) for _, group in groupby(indices, get_secondary_article)
    ):
        content_indices += compress(
            segment,
            classify_by_context([labels[index] for index in segment], BlockLabel.BAD),
        )
    return [blocks[index].text for index in content_indices]


def _classify_blocks(
    blocks: Sequence[Block], article_mask: Sequence[bool], rules: BlockRules
) -> list[BlockLabel]:
    """Label each block. In a mostly near-good article (e.g. verse or an unsupported language), non-bad blocks become good."""
    labels = list(map(rules.classify, blocks, article_mask))
    length_by_label = Counter()
    for block, label in compress(zip(blocks, labels, strict=True), article_mask):
        length_by_label[label] += 0 if block.scope.title else len(block.text)
    if length_by_label[BlockLabel.GOOD] >= length_by_label[BlockLabel.NEAR_GOOD]:
        return labels
    return [
        BlockLabel.GOOD if in_article and label is not BlockLabel.BAD else label
        for in_article, label in zip(article_mask, labels, strict=True)
    ]


def _unwrap_article(blocks: Sequence[Block]) -> list[Block]:
    """Return the titled article's blocks without the layout markers of a wrapper such as ``content-sidebar-wrap``."""
    title_scope = next(
        (block.scope for block in blocks if block.scope.title and block.scope.article),
        None,
    )
    article_blocks = [
        block
        for block in blocks
        if title_scope and block.scope.article is title_scope.article
    ]
    layout_markers = (
        title_scope.furniture & _LAYOUT_NAMES if title_scope else frozenset()
    )
    return [
        replace(
            block,
            scope=replace(
                block.scope, furniture=block.scope.furniture - layout_markers
            ),
        )
        for block in article_blocks
    ]


def _locate_article(blocks: Sequence[Block], rules: BlockRules) -> list[bool]:
    """Return a mask of the blocks that likely belong to the main article.

    Elements marked as articles qualify if they have at least half as much text as the longest, and include
    an immediately preceding title. If the longest has under a quarter of the prose, they qualify only
    when a title is present, and the body is located among the unmarked blocks.
    """

    def is_prose(block: Block) -> bool:
        return not block.scope.title and rules.classify(block) in (
            BlockLabel.GOOD,
            BlockLabel.NEAR_GOOD,
        )

    def is_plain_text(block: Block) -> bool:
        return not block.link_density and "©" not in block.text

    candidates = {
        index: block for index, block in enumerate(blocks) if not block.scope.furniture
    }
    title_indices = [
        index
        for index, block in candidates.items()
        if block.scope.title and not block.link_density
    ]
    # Fall back to plain text when the rules detect no prose, e.g. in an unsupported language.
    is_body_text = (
        is_prose if any(map(is_prose, candidates.values())) else is_plain_text
    )
    article_lengths, unmarked_lengths = Counter(), {}
    for index, block in candidates.items():
        if block.scope.article:
            article_lengths[block.scope.article] += len(block.text) * (
                1 - block.link_density
            )
        elif is_body_text(block):
            unmarked_lengths[index] = len(block.text)
    max_length = max(article_lengths.values(), default=0)
    article_mask = [
        0 < max_length <= 2 * article_lengths[block.scope.article] for block in blocks
    ]
    article_title_indices = [
        index for index in title_indices if any(article_mask[index : index + 2])
    ]
    for index in article_title_indices:
        article_mask[index] = True
    if 3 * max_length >= sum(unmarked_lengths.values()):
        return article_mask

    element = _find_main_element(
        blocks, unmarked_lengths, [] if article_title_indices else title_indices
    )
    body = element if element.parent else ()
    return [
        index in body or (in_article and bool(article_title_indices))
        for index, in_article in enumerate(article_mask)
    ]


def _find_main_element(
    blocks: Sequence[Block], prose_lengths: dict[int, int], title_indices: Sequence[int]
) -> Element:
    """Return the lowest common ancestor of the title and the next prose block, or else the element with the most prose."""
    first_prose_index = next(
        (
            index
            for index in prose_lengths
            if title_indices and index > title_indices[0]
        ),
        None,
    )
    if first_prose_index is not None:
        element = blocks[first_prose_index].scope.element
        while title_indices[0] not in element:
            element = element.parent
        return element
    length_by_element = Counter()
    for index, length in prose_lengths.items():
        element = blocks[index].scope.element
        while element.parent and element.end - element.start == 1:
            element = element.parent
        length_by_element[element] += length
    return length_by_element.most_common(1)[0][0]
