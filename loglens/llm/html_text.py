"""Extract the main text of web pages with a two-pass, rule-based classifier. Needs no shuffle.

The first pass labels each block by length, link density and stop-word density, as in Pomikálek,
"Removing boilerplate and duplicate content from web corpora" (2011). The second propagates labels
to undecided blocks from their nearest decided neighbours. Adverts and comments resemble prose, so
they are removed by their markup, as is everything outside a clearly delimited article.
"""

from collections import Counter
from enum import Enum, auto
from itertools import accumulate, compress, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.html_blocks import Block, Element, Page, split_page
from loglens.llm.html_markup import is_article, is_main, remove_boilerplate_elements
from loglens.llm.tables import as_text

SHORT_CHARS = 70
LONG_CHARS = 200
MIN_STOP_WORD_SHARE = 0.15
MAX_PROSE_LINK_SHARE = 0.25
MAX_LINK_SHARE = 0.6

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i in is it its not of on or she
    that the their they this to was we were which will with you
    als am auch auf aus das dem den der des die ein eine er es für im ist mit nicht sich sie und
    von zu
    au avec ce dans de du elle en est et il la le les ne par pas pour que qui se sur un une
    al como con del el las lo los más no para por su una y""".split()
)

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maximum distance in blocks from a headline to its article body, and that body's score multiplier.
_MAX_HEADLINE_DISTANCE = 3
_HEADLINE_WEIGHT = 5


class Label(Enum):
    """Block labels. `GOOD` and `BAD` are decided; `LIKELY` is prose too short to be conclusive."""

    GOOD = auto()
    LIKELY = auto()
    UNDECIDED = auto()
    BAD = auto()


def classify_block(block: Block) -> Label:
    """Classify a single block without considering its neighbours (first pass)."""
    if (
        block.link_share > MAX_LINK_SHARE and block.tag != "h1"
    ) or block.text.startswith("©"):
        return Label.BAD
    if len(block.text) < SHORT_CHARS or block.link_share > MAX_PROSE_LINK_SHARE:
        return Label.UNDECIDED
    words = block.text.lower().split(" ")
    if sum(map(STOP_WORDS.__contains__, words)) < MIN_STOP_WORD_SHARE * len(words):
        return Label.UNDECIDED
    return Label.GOOD if len(block.text) >= LONG_CHARS else Label.LIKELY


def classify_blocks(blocks: list[Block]) -> list[Label]:
    """Run the first pass over a page, promoting the best candidates if no block is `GOOD`."""
    labels = [classify_block(block) for block in blocks]
    if Label.GOOD in labels:
        return labels
    fallback, min_chars = (
        (Label.LIKELY, 0) if Label.LIKELY in labels else (Label.UNDECIDED, LONG_CHARS)
    )
    return [
        Label.GOOD if label is fallback and len(block.text) >= min_chars else label
        for block, label in zip(blocks, labels)
    ]


def propagate_labels(
    blocks: list[Block], labels: list[Label], boundary_label: Label
) -> list[bool]:
    """Resolve undecided blocks from their neighbours and return a keep mask (second pass).

    Both ends are padded with `boundary_label`. A block whose decided neighbours agree takes their
    label. Otherwise it takes the label of the one nearer in the DOM tree, and ties keep headings
    and `LIKELY` blocks. Inside an article, where the boundary is `GOOD`, an undecided block is
    dropped only if it is short and shares a deeper ancestor with a `BAD` neighbour.
    """
    decided_labels = (Label.GOOD, Label.BAD)
    keep_mask = [label is Label.GOOD for label in labels]
    padded = [boundary_label, *labels, boundary_label]
    depths = [0, *(block.depth for block in blocks[1:]), 0]
    if boundary_label is Label.GOOD:
        depths[0] = depths[-1] = min(depths[1:-1], default=0)
    for is_decided, run in groupby(
        range(len(blocks)), lambda i: labels[i] in decided_labels
    ):
        if is_decided:
            continue
        run = list(run)
        prev_label = padded[run[0]]
        next_label = padded[run[-1] + 2]
        prev_depths = accumulate((depths[i] for i in run), min)
        next_depths = reversed(
            list(accumulate((depths[i + 1] for i in reversed(run)), min))
        )
        for i, *shared_depths in zip(run, prev_depths, next_depths):
            neighbours = list(zip((prev_label, next_label), shared_depths))
            good_depth = max(
                (depth for label, depth in neighbours if label is Label.GOOD),
                default=-1,
            )
            bad_depth = max(
                (depth for label, depth in neighbours if label is Label.BAD), default=-1
            )
            if boundary_label is Label.GOOD:
                keep_mask[i] = (
                    max(good_depth, depths[0]) >= bad_depth
                    or len(blocks[i].text) >= SHORT_CHARS
                )
            else:
                keep_on_tie = (
                    labels[i] is Label.LIKELY or blocks[i].tag in _HEADING_TAGS
                )
                keep_mask[i] = good_depth > bad_depth or (
                    good_depth == bad_depth and keep_on_tie
                )
    return keep_mask


def _select_article_by_markup(page: Page, labels: list[Label]) -> list[bool] | None:
    """Return a mask of the blocks in article elements, falling back to main elements, or None.

    Elements with a headline take priority. Multiple articles without one are treated as comments
    or teasers if a headline and its prose precede them.
    """
    cum_headlines = [0, *accumulate(block.tag == "h1" for block in page.blocks)]

    def filter_with_headline(elements: list[Element]) -> list[Element]:
        return [e for e in elements if cum_headlines[e.stop] > cum_headlines[e.first]]

    articles, mains = (
        list(filter(predicate, page.elements)) for predicate in (is_article, is_main)
    )
    candidates = [
        filter_with_headline(articles),
        filter_with_headline(mains),
        articles,
        mains,
    ]
    if len(articles) > 1 and Label.GOOD in compress(
        labels[: articles[0].first], cum_headlines
    ):
        del candidates[1:]
    for elements in candidates:
        mask = [depth > 0 for depth in page.nesting(elements)]
        if any(label is not Label.BAD for label in compress(labels, mask)):
            return mask
    return None


def _find_containers(page: Page) -> list[Element | None]:
    """Return each block's innermost enclosing element that spans more than one block."""
    pending = [
        element
        for element in reversed(page.elements)
        if element.stop - element.first > 1
    ]
    stack, containers = [], []
    for i in range(len(page.blocks)):
        while stack and stack[-1].stop <= i:
            stack.pop()
        while pending and pending[-1].first <= i:
            stack.append(pending.pop())
        containers.append(stack[-1] if stack else None)
    return containers


def _select_article_by_density(page: Page, labels: list[Label]) -> list[bool] | None:
    """Return a mask of the article located by text density, including its headline, or None."""
    h1_indices = {i for i, block in enumerate(page.blocks) if block.tag == "h1"}
    text_scores, near_headline = Counter(), set()
    for i, (block, label, container) in enumerate(
        zip(page.blocks, labels, _find_containers(page))
    ):
        if container and label is not Label.BAD:
            text_scores[container] += len(block.text) / (
                2 if label is Label.UNDECIDED else 1
            )
            if not h1_indices.isdisjoint(range(i - _MAX_HEADLINE_DISTANCE, i)):
                near_headline.add(container)
    weighted_scores = {
        e: text_scores[e] * (_HEADLINE_WEIGHT if e in near_headline else 1)
        for e in text_scores
    }
    body = max(weighted_scores, key=weighted_scores.get, default=None)
    if body is None:
        return None

    def get_group_key(element: Element) -> object:
        class_name = element.attributes.get("class")
        return (
            (element.tag, class_name)
            if class_name or element.tag == "section"
            else element
        )

    parts = [
        element
        for element in text_scores
        if get_group_key(element) == get_group_key(body)
    ]
    first, stop = min(part.first for part in parts), max(part.stop for part in parts)
    is_majority = 2 * sum(text_scores[part] for part in parts) > text_scores.total()
    if stop - first == len(labels) or not (is_majority or body in near_headline):
        return None
    if h1_indices.isdisjoint(range(first, stop)):
        first = max(
            h1_indices.intersection(range(first - _MAX_HEADLINE_DISTANCE, first)),
            default=first,
        )
    return [first <= i < stop for i in range(len(labels))]


def extract_page_text(html: str) -> str:
    """Return a page's content blocks in document order, joined by newlines."""
    page = remove_boilerplate_elements(split_page(html))
    labels = classify_blocks(page.blocks)
    article_mask = _select_article_by_markup(
        page, labels
    ) or _select_article_by_density(page, labels)
    if article_mask:
        page, labels = page.only(article_mask), list(compress(labels, article_mask))
    boundary_label = (
        Label.GOOD if article_mask or Label.BAD not in labels else Label.BAD
    )
    keep_mask = propagate_labels(page.blocks, labels, boundary_label)
    return "\n".join(block.text for block in compress(page.blocks, keep_mask))


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add `text` and `n_chars` columns, overwriting any existing columns with those names.

    Whitespace within a block is collapsed to single spaces. Rows are processed independently,
    without truncation or deduplication. Null, empty and content-free pages yield an empty string.
    As in a browser, everything from an unterminated tag or comment onwards is discarded.
    """

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py()).encode() for html in batch], pa.string()
        )

    extracted_df = pages.withColumn("text", extract(as_text(html_column)))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
