"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A logistic classifier gives the cost of labelling each block as boilerplate or content; these costs are the block's
source and sink capacities. Blocks that are adjacent, or close together in the DOM tree, are connected by edges that
penalize differing labels. Maximum flow then finds the minimum-cost labelling of the whole page. As a result, a short
line or a link inside an article is kept, while a long sentence surrounded by menus is dropped.

The classifier is trained on the corpus itself: pages with semantic markup provide the training labels used to classify
pages without it.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode
from pyspark.sql.pandas.types import from_arrow_type

from cutline.functions.randomness import random_stream, uniform
from cutline.llm.corpus import text_or_empty
from cutline.llm.html_blocks import (
    ADVERT_NAMES,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    parse_blocks,
)
from cutline.llm.min_cut import source_side
from cutline.llm.page_regions import PageRegions

SAMPLE_PAGES, MAX_EXAMPLES = 2000, 50_000
# Block features and their prior weights, used as both the initial values and the regularization target.
PRIOR_WEIGHTS = {
    "bias": -3.0,
    "log_length": 0.25,
    "link_share": -3.0,
    "ends_sentence": 0.5,
    "is_paragraph": 0.5,
    "is_heading": 0.5,
    "is_title": 1.5,
    "in_article": 4.0,
    "in_entry": -1.0,
}
# Tags and class, id and role keywords that commonly identify page sections.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_PARTS = ADVERT_NAMES | frozenset(
    """alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion disqus foot footer header login masthead menu modal nav navigation newsletter
    notice pager pagination popup recommended related replies reply search share sharing side signup social subscribe
    toolbar topbar widget""".split()
)
# These keywords often have a position prefix or a container suffix, as in `topnav`, `sidebar` and `commentlist`.
BOILERPLATE_NAMES = frozenset(
    prefix + keyword + suffix
    for prefix in (
        "",
        "bottom",
        "left",
        "main",
        "page",
        "right",
        "site",
        "sub",
        "top",
        "user",
    )
    for keyword in _BOILERPLATE_PARTS
    for suffix in (
        "",
        "area",
        "bar",
        "block",
        "box",
        "list",
        "slot",
        "unit",
        "wrap",
        "wrapper",
    )
)
CONTENT_TAGS = frozenset(["article", "main"])
CONTENT_NAMES = frozenset("article entry main post story".split())

_PRIOR_STRENGTH, _NEWTON_STEPS = 0.1, 25
_UNITS_PER_NAT = 1000
_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "features": pa.list_(pa.float64()),
            "is_content": pa.bool_(),
        }
    )
)


class LabelingCosts(NamedTuple):
    """Cost parameters for block labelling, in nats.

    The classifier's log odds are clipped to +/- `most_certain`. Markup labels add `marked_content` or subtract
    `marked_boilerplate`. Unlabelled blocks are penalized by `outside_content` if the page marks content elsewhere.
    Giving adjacent blocks different labels costs `adjacency`; for siblings it costs `proximity`, which decays with
    tree distance.
    """

    most_certain: float = 4.0
    marked_content: float = 5.0
    marked_boilerplate: float = 12.0
    outside_content: float = 3.0
    adjacency: float = 0.5
    proximity: float = 1.8


def _infer_markup_labels(
    blocks: Sequence[Block], boxes: Sequence[Element]
) -> dict[Element, bool | None]:
    """Label each element as content (True), boilerplate (False) or unknown (None) based on its markup.

    Descendants inherit the boilerplate label. A page-level wrapper, such as a form or a `sidebar-left`, is not
    boilerplate: it contains the main element, or the title and most of the text. A titled article and its own header
    are also exempt. If such an article exists, nothing outside it is content, and a shorter article nested in it is
    treated as a comment.
    """
    text_length = Counter()
    has_title = set()
    has_main = set()
    for block in blocks:
        text_length[block.box] += (
            len(block.text) * (1 - block.link_share) * (block.box.tag != "h1")
        )
    for box in boxes[:0:-1]:
        text_length[box.parent.box] += text_length[box]
        for containers, tag in ((has_title, "h1"), (has_main, "main")):
            if box.tag == tag or box in containers:
                containers.update((box, box.parent.box))

    articles = {box for box in has_title if box.tag == "article" and text_length[box]}
    labels = {boxes[0]: None}
    max_article_length = max((text_length[box] for box in articles), default=0)
    for box in boxes[1:]:
        inherited = labels[box.parent.box]
        hints = (box.names & BOILERPLATE_NAMES | {box.tag} & BOILERPLATE_TAGS) - (
            {"header"} if inherited else set()
        )
        is_primary = box in has_title and (
            box.tag == "article" or 2 * text_length[box] > text_length[boxes[0]]
        )
        is_comment = (
            inherited and box.tag == "article" and text_length[box] < max_article_length
        )
        if (hints or is_comment) and box not in has_main and not is_primary:
            labels[box] = False
        else:
            has_content_hint = box.tag in CONTENT_TAGS or not box.names.isdisjoint(
                CONTENT_NAMES
            )
            labels[box] = (
                True
                if inherited is None
                and (box in articles if articles else has_content_hint)
                else inherited
            )
    return labels


class _Page:
    """A parsed page with its blocks, their features and their markup labels."""

    def __init__(self, source: str):
        self.blocks, boxes = parse_blocks(source)
        labels = _infer_markup_labels(self.blocks, boxes)
        regions = PageRegions(self.blocks, boxes)
        entries = regions.entries()
        article = regions.article(labels, entries)
        self.marks = [labels[block.box] for block in self.blocks]
        # Ignore links in titles, since a title often links to its own page.
        self.unlinked = [
            1.0 if block.box.tag == "h1" else 1 - block.link_share
            for block in self.blocks
        ]
        self.features = np.array(
            [
                (
                    1,
                    math.log(len(block.text)),
                    1 - unlinked,
                    block.ends_sentence,
                    block.box.tag in PARAGRAPH_TAGS,
                    block.box.tag in HEADING_TAGS,
                    block.box.tag == "h1",
                    (block.box in article) * unlinked,
                    block.box in entries,
                )
                for block, unlinked in zip(self.blocks, self.unlinked, strict=True)
            ],
            float,
        ).reshape(-1, len(PRIOR_WEIGHTS))

    def terminals(self, weights: np.ndarray, costs: LabelingCosts) -> list[int]:
        default_offset = -costs.outside_content * (True in self.marks)
        markup_offsets = [
            (
                costs.marked_content * unlinked
                if label
                else default_offset if label is None else -costs.marked_boilerplate
            )
            for label, unlinked in zip(self.marks, self.unlinked, strict=True)
        ]
        log_odds = (self.features @ weights).clip(
            -costs.most_certain, costs.most_certain
        ) + markup_offsets
        return (log_odds * _UNITS_PER_NAT).astype(int).tolist()

    def edges(self, costs: LabelingCosts) -> Iterator[tuple[int, int, int]]:
        """Yield edges from each block to the previous block and previous sibling, unless their markup labels differ."""
        last_child = {}
        for index, block in enumerate(self.blocks):
            proximity_cost = costs.proximity * (2 / max(block.distance, 2)) ** 2
            sibling = last_child.get(
                parent := block.box.parent and block.box.parent.box, index - 1
            )
            for other, cost in {
                sibling: costs.proximity / 2,
                index - 1: costs.adjacency + proximity_cost,
            }.items():
                if other >= 0 and self.marks[other] == self.marks[index]:
                    yield other, index, int(cost * _UNITS_PER_NAT)
            if self.marks[index] is not False:
                last_child[parent] = index

    def main_text(self, weights: np.ndarray, costs: LabelingCosts) -> str:
        is_content = source_side(self.terminals(weights, costs), self.edges(costs))
        return "\n".join(
            [
                block.text
                for block, keep in zip(self.blocks, is_content, strict=True)
                if keep
            ]
        )


def extract_page_blocks(pages: DataFrame) -> DataFrame:
    """Return one row per `page_id` and `block_no` with `text`, `features` and `is_content` (null if not marked up)."""

    def featurize_pages(html_batch: pa.Array) -> pa.Array:
        parsed = (_Page(source.as_py()) for source in html_batch)
        rows = (
            zip(
                (block.text for block in page.blocks),
                page.features.tolist(),
                page.marks,
            )
            for page in parsed
        )
        return pa.array(map(list, rows), _BLOCKS_TYPE)

    blocks = arrow_udf(featurize_pages, from_arrow_type(_BLOCKS_TYPE))(
        text_or_empty("html")
    )
    exploded = pages.select("page_id", posexplode(blocks).alias("block_no", "block"))
    return exploded.select("page_id", "block_no", "block.*")


def fit_weights(
    blocks: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> np.ndarray:
    """Fit logistic regression weights on a sample of at most `max_examples` blocks with a non-null `is_content`.

    Class weights are balanced. A ridge penalty regularizes towards `PRIOR_WEIGHTS`, which are returned unchanged if
    there are no examples.
    """
    sample_key = uniform(
        random_stream(seed, "block sample", "page_id", "block_no", "features")
    )
    labelled = blocks.dropna(subset="is_content").select(
        "features", "is_content", sample_key.alias("draw")
    )
    examples = labelled.orderBy("draw").limit(max_examples).toArrow()
    x = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(PRIOR_WEIGHTS))
    )
    y = examples["is_content"].to_numpy().astype(int)
    sample_weights = 0.5 / np.bincount(y, minlength=2)[y]
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    weights = prior
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(x @ weights / 2)) / 2
        gradient = x.T @ (sample_weights * (probs - y)) + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = x.T * (
            sample_weights * probs * (1 - probs)
        ) @ x + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, np.abs(x @ step).max(initial=0))
    return weights


def fit_weights_from_markup(
    pages: DataFrame, sample_pages: int = SAMPLE_PAGES, seed: int = 0
) -> np.ndarray:
    """Run `fit_weights` on the markup-labelled blocks of about `sample_pages` pages, sampled by id."""
    is_sampled = uniform(
        random_stream(seed, "page sample", "page_id")
    ) < sample_pages / max(pages.count(), 1)
    return fit_weights(extract_page_blocks(pages.where(is_sampled)), seed=seed)


def extract_main_text(
    pages: DataFrame,
    weights: np.ndarray | None = None,
    costs: LabelingCosts = LabelingCosts(),
) -> DataFrame:
    """Add a `text` column with the content blocks of the full `html` in page order, one per line.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are removed. Within a block,
    character references are decoded and whitespace is collapsed. If `weights` is omitted, it is fitted on the pages.

    Null, empty and boilerplate-only pages get an empty text, and malformed markup is tolerated. A block is dropped if
    both labels cost the same. All rows are preserved, including duplicates and rows with a null id. An existing `text`
    column is overwritten, and empty input gives empty output. No shuffle is required.
    """
    weights = fit_weights_from_markup(pages) if weights is None else weights

    def extract_text(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (_Page(source.as_py()).main_text(weights, costs) for source in html_batch),
            pa.string(),
        )

    return pages.withColumn(
        "text", arrow_udf(extract_text, "string")(text_or_empty("html"))
    )
