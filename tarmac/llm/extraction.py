"""Main text extraction from web pages using a graphical model over each page's DOM tree.

Each node is classified as content, boilerplate (``CLUTTER``) or mixed. Its state depends on both its own features and
its parent's state, so a short line inside an article is kept and a long one inside an advert is dropped.
"""

from collections.abc import Sequence
from difflib import SequenceMatcher
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    inline,
    octet_length,
    xxhash64,
)

from tarmac.llm.arrays import sizes_to_offsets, apply_text_udf, to_struct_array
from tarmac.llm.corpus import bounded_sample, sanitize_text, with_struct_fields
from tarmac.llm.page_examples import ExamplePage
from tarmac.llm.page_trees import Mark, PageTree, Shape
from tarmac.llm.tree_model import Forest, TreeModel
from tarmac.sources.scratch import materialize, materialize_counted

CLUTTER, CONTENT, MIXED = range(3)

# Limits on the number, size and depth of training pages, since every training step traverses all levels of the
# deepest page. These limits do not apply to extraction.
MAX_EXAMPLES = 300
MAX_EXAMPLE_BYTES = 256 << 10
MAX_EXAMPLE_DEPTH = 100

# Prior weights of each feature for (CLUTTER, CONTENT, MIXED). Training starts from these values and stays close
# to them where the labelled pages provide no evidence.
_PRIOR = {
    "constant": (0, -1, -1),
    "is_text": (0, 0, -12),
    "log_length": (0, 1, 0),
    "page_share": (-3, 0, 1),
    "paragraph_share": (0, 4, 0),
    "link_share": (0, -3, 0),
    "holds_headline": (0, 1, 1),
    "in_named_content": (0, 1, 0),
    "prose_in_story": (0, 2, 0),
    "beside_story": (0, -2, -1),
    "in_landmark": (0, 4, 1),
    "beside_landmark": (0, -4, -4),
    "in_clutter": (0, -12, -10),
    "in_hint": (0, -0.6, -0.5),
    "hint_is_anchor": (0, 0, 0),
    "hint_opens_story": (0, 0, 0),
    "hint_is_chapter": (0, 0, 0),
    "hint_is_nested": (0, 0, 0),
    "hint_link_share": (0, 0, 0),
}

# Regularisation strength towards the prior. Hint priors are uncertain, so those features are scaled up to weaken it.
_REGULARISATION = 20
_HINT_SCALE = 20

# Typical paragraph length in characters.
_PARAGRAPH_CHARS = 200

# A parent that is entirely boilerplate or entirely content rarely has a child in a different state.
_PRIOR_EDGE = ((0, -5, -5), (-5, 0, -5), (0, 0, 0))

# Data augmentation: also train with landmarks masked, and with all marks masked, to generalise to pages without them.
_MARK_MASKS = ((), (Mark.ARTICLE, Mark.MAIN), tuple(Mark))


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add a ``text`` column with the blocks of ``html`` whose content probability exceeds 0.5, one per line.

    Null, empty and textless pages give an empty string. Pages are processed in full regardless of size or depth, and
    independently, without a shuffle. Empty input gives an empty result. Other columns pass through, except ``text``.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        batch = _PageBatch(htmls.to_pylist())
        state_probs, _ = model.marginals(batch.forest, batch.features(), batch.shapes)
        return to_struct_array(text=batch.texts(state_probs[:, CONTENT] > 0.5))

    return with_struct_fields(
        pages, apply_text_udf(extract_batch, "text string", sanitize_text("html"))
    )


def generate_examples(
    pages: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> DataFrame:
    """Generate up to ``max_examples`` labelled pages in random layouts from sampled pages of at most ``max_bytes``."""

    @arrow_udf("array<struct<html string, main_text string>>")
    def generate_batch(htmls: pa.Array, seeds: pa.Array) -> pa.Array:
        results = []
        for html, seed in zip(htmls.to_pylist(), seeds.to_pylist(), strict=True):
            blocks = PageTree(html).blocks
            examples = (
                ExamplePage(blocks, seed + i)
                for i in range(examples_per_page)
                if blocks
            )
            results.append([(example.html, example.main_text) for example in examples])
        return pa.array(
            results,
            pa.list_(pa.struct({"html": pa.string(), "main_text": pa.string()})),
        )

    htmls = pages.select(sanitize_text("html").alias("html")).where(
        octet_length("html").between(1, max_bytes)
    )
    sample, sample_size = materialize_counted(bounded_sample(htmls, max_examples))
    examples_per_page = max_examples // max(sample_size, 1)
    return materialize(sample.select(inline(generate_batch("html", xxhash64("html")))))


def label_by_landmarks(
    pages: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> DataFrame:
    """Label a sample of crawled pages with the text of their ``article`` or ``main`` elements."""

    def label_batch(htmls: pa.Array) -> pa.Array:
        batch = _PageBatch(htmls.to_pylist())
        return to_struct_array(
            main_text=batch.texts(
                batch.in_landmark & ~batch.in_clutter & (batch.hints == 0)
            )
        )

    htmls = pages.select(sanitize_text("html").alias("html"))
    candidates = htmls.where(
        (octet_length("html") <= max_bytes) & col("html").rlike(r"<(?i:article|main)\b")
    )
    labelled = with_struct_fields(
        bounded_sample(candidates, max_examples),
        apply_text_udf(label_batch, "main_text string", col("html")),
    )
    return materialize(labelled.where("main_text != ''"))


def fit_page_model(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    max_depth: int = MAX_EXAMPLE_DEPTH,
    disguise: bool = True,
) -> TreeModel:
    """Fit the model's potentials to at most ``max_examples`` rows of ``html`` and ``main_text`` (one block per line).

    Rows that contain a null or exceed ``max_bytes`` or ``max_depth`` are ignored, and duplicate rows count once.
    Returns the prior if no rows remain. ``disguise`` augments the data with copies whose marks are masked, which is
    unnecessary if the pages already vary in their markup.
    """
    non_null = labelled.dropna(subset=["html", "main_text"]).select(
        *(sanitize_text(c).alias(c) for c in ("html", "main_text"))
    )
    within_size_limit = (
        greatest(octet_length("html"), octet_length("main_text")) <= max_bytes
    )
    rows = bounded_sample(non_null.where(within_size_limit), max_examples).collect()
    return _fit_model(
        [row for row in rows if PageTree(row["html"]).depth <= max_depth],
        _MARK_MASKS if disguise else [()],
    )


def _fit_model(rows: Sequence, mark_masks: Sequence[Sequence[Mark]]) -> TreeModel:
    prior = TreeModel(
        np.array([*_PRIOR.values()], float), np.array([_PRIOR_EDGE] * len(Shape), float)
    )
    if not rows:
        return prior

    batch = _PageBatch([row["html"] for row in rows], mark_masks)
    block_labels = [
        _align_blocks(tree.blocks, row["main_text"])
        for tree, row in zip(batch.trees, rows, strict=False)
    ]
    is_content = np.zeros(len(batch.shapes), bool)
    is_content[batch.is_text] = np.concatenate(block_labels * len(mark_masks))
    content_counts = batch.forest.gathered(is_content)
    block_counts = batch.forest.gathered(batch.is_text)
    states = np.select(
        [content_counts == 0, content_counts == block_counts], [CLUTTER, CONTENT], MIXED
    )
    states[batch.forest.inherited(states == CONTENT)] = CONTENT
    return prior.fitted(
        batch.forest, batch.features(), batch.shapes, states, _REGULARISATION
    )


def _align_blocks(blocks: Sequence[str], main_text: str) -> np.ndarray:
    """Return a mask of the blocks in the main text. Sequence alignment distinguishes duplicate blocks by position."""
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    is_matched = np.zeros(len(blocks), bool)
    for start, _, size in SequenceMatcher(
        None, blocks, lines, autojunk=False
    ).get_matching_blocks():
        is_matched[start : start + size] = True
    return is_matched


class _PageBatch:
    """The nodes of a batch of pages. Each page appears once per mark mask, which lists the marks to ignore."""

    def __init__(
        self, htmls: Sequence[str], mark_masks: Sequence[Sequence[Mark]] = ((),)
    ):
        self.trees = [PageTree(html) for html in htmls] * len(mark_masks)
        sizes = np.array([len(tree.nodes) for tree in self.trees])
        fields = chain.from_iterable(node for tree in self.trees for node in tree.nodes)
        parents, depths, self.shapes, marks, chars, link_chars = (
            np.fromiter(fields, np.int64).reshape(-1, 6).T.copy()
        )
        for variant_marks, ignored in zip(
            np.split(marks, len(mark_masks)), mark_masks, strict=True
        ):
            variant_marks[np.isin(variant_marks, ignored)] = Mark.NONE

        self._roots = np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
        self.forest = forest = Forest(parents + self._roots, depths)
        self.is_text = self.shapes == Shape.TEXT
        self._chars = forest.gathered(chars)
        self._prose = forest.gathered(chars - link_chars)
        self._named = forest.inherited(marks == Mark.CONTENT)
        self._headline = self._find_headline(marks)
        self._holds_headline = forest.gathered(self._headline) > 0
        is_wrapper = self._find_wrappers(marks)
        self.in_clutter = forest.inherited(self._find_clutter(marks, is_wrapper))
        # Index of each node's innermost enclosing hinted element, or 0 if there is none.
        self.hints = forest.inherited(
            np.arange(len(marks))
            * (np.isin(marks, (Mark.ANCHOR, Mark.HINT)) & ~is_wrapper)
        )
        self._marks = marks
        self._landmark = self._find_landmarks(marks)
        self.in_landmark = forest.inherited(self._landmark)

    def _page_best(self, values: np.ndarray) -> np.ndarray:
        """Return the per-page maximum of ``values`` for each node. Values must be non-negative."""
        page_max = np.zeros_like(values)
        np.maximum.at(page_max, self._roots, values)
        return page_max[self._roots]

    def _find_headline(self, marks: np.ndarray) -> np.ndarray:
        """Flag each page's first ``h1`` among those least likely to be a site name or sidebar title."""
        rank = np.ones(len(marks), np.int64)
        for mark, expected in (
            (Mark.CLUTTER, False),
            (Mark.ARTICLE, True),
            (Mark.MAIN, True),
            (Mark.HEADER, False),
        ):
            rank = 2 * rank + (self.forest.inherited(marks == mark) == expected)
        rank[self.forest.inherited(marks == Mark.HEADER) & ~self._in_content(marks)] = 1
        rank = (
            (rank * len(marks) - np.arange(len(marks)))
            * (self.shapes == Shape.HEADLINE)
            * (self._chars > 0)
        )
        return (rank > 0) & (rank == self._page_best(rank))

    def _in_content(self, marks: np.ndarray) -> np.ndarray:
        return self.forest.inherited(
            np.isin(marks, (Mark.ARTICLE, Mark.MAIN, Mark.CONTENT))
        )

    def _find_clutter(self, marks: np.ndarray, is_wrapper: np.ndarray) -> np.ndarray:
        """Flag elements marked as boilerplate, page headers, and replies (articles nested in the main article)."""
        forest = self.forest
        is_article = marks == Mark.ARTICLE
        in_article = forest.inherited(is_article) | (
            self._holds_headline & self._in_content(marks)
        )
        is_reply = (
            is_article
            & ~self._holds_headline
            & forest.inherited(is_article & self._holds_headline)
        )
        return is_reply | (
            ((marks == Mark.CLUTTER) | ((marks == Mark.HEADER) & ~in_article))
            & ~is_wrapper
        )

    def _find_wrappers(self, marks: np.ndarray) -> np.ndarray:
        """Flag elements that wrap the whole article. They are not boilerplate, even if named like "sidebar-layout"."""
        forest = self.forest
        roots = self._roots
        is_article = marks == Mark.ARTICLE
        prose_share = self._prose / np.maximum(self._prose[roots], 1)
        article_counts = forest.gathered(is_article)
        main_counts = forest.gathered(marks == Mark.MAIN)
        signals = (
            article_counts
            + main_counts
            + forest.gathered(self._headline & ~forest.inherited(marks == Mark.HEADER))
        )
        wraps_all = (prose_share > 0.9) & (signals == signals[roots])
        return (
            (main_counts > 0)
            | wraps_all
            | (self._holds_headline & ((prose_share > 0.5) | (article_counts > 0)))
        )

    def _find_landmarks(self, marks: np.ndarray) -> np.ndarray:
        """Flag each page's article containing the headline, falling back to all articles, then to the main element."""
        is_article = (marks == Mark.ARTICLE) & ~self.in_clutter
        rank = np.select(
            [is_article & self._holds_headline, is_article, marks == Mark.MAIN],
            [3, 2, 1],
            0,
        )
        return (rank > 0) & (rank == self._page_best(rank))

    def _find_story(
        self, prose_chars: np.ndarray, paragraph_chars: np.ndarray
    ) -> np.ndarray:
        """Flag the headline's nearest ancestor whose other prose is at least half the longest run of paragraphs."""
        body_chars = prose_chars - self._page_best(prose_chars * self._headline)
        is_candidate = (self.forest.gathered(self._headline & ~self.in_clutter) > 0) & (
            body_chars > 0
        )
        rank = (1 + np.arange(len(prose_chars))) * (
            is_candidate & (2 * body_chars >= self._page_best(paragraph_chars))
        )
        return (rank > 0) & (rank == self._page_best(rank))

    def _beside(self, selected: np.ndarray) -> np.ndarray:
        """Flag nodes that neither contain nor lie within a selected node, on pages that have one."""
        subtree_counts = self.forest.gathered(selected)
        return (
            (subtree_counts[self._roots] > 0)
            & (subtree_counts == 0)
            & ~self.forest.inherited(selected)
        )

    def _describe_hints(
        self,
        prose_chars: np.ndarray,
        paragraph_chars: np.ndarray,
        link_density: np.ndarray,
    ) -> dict[str, np.ndarray]:
        """Compute features that indicate whether each node's enclosing hinted element is part of the article."""
        headline_index = self._page_best(np.arange(len(prose_chars)) * self._headline)
        cum_chars = np.cumsum(prose_chars * self.is_text)
        since_headline = (
            cum_chars
            - cum_chars[np.maximum(headline_index, self._roots)]
            - self._page_best(prose_chars * self._headline)
        )
        lead_score = prose_chars / (
            prose_chars + 10 * np.abs(since_headline) + _PARAGRAPH_CHARS
        )
        has_subheading = np.r_[self._marks[1:] == Mark.SUBHEADING, False]
        features = {
            "in_hint": np.ones(len(prose_chars)),
            "hint_is_anchor": self._marks == Mark.ANCHOR,
            "hint_opens_story": (since_headline >= 0)
            * (2 * prose_chars > _PARAGRAPH_CHARS)
            * lead_score,
            "hint_is_chapter": has_subheading
            * paragraph_chars
            / (paragraph_chars + _PARAGRAPH_CHARS),
            "hint_is_nested": 1 - paragraph_chars / np.maximum(prose_chars, 1),
            "hint_link_share": link_density,
        }
        return {
            name: _HINT_SCALE * values[self.hints] * (self.hints > 0)
            for name, values in features.items()
        }

    def features(self) -> np.ndarray:
        """One row per node. Shares are of the prose outside clutter, so a long discussion cannot dwarf an article."""
        forest = self.forest
        prose_chars = forest.gathered(self._prose * (self.is_text & ~self.in_clutter))
        page_chars = np.maximum(prose_chars[self._roots], 1)
        paragraph_chars = np.bincount(
            forest.parents,
            prose_chars * (self.shapes <= Shape.PARAGRAPH),
            len(prose_chars),
        )
        is_story = self._find_story(prose_chars, paragraph_chars)
        link_density = (self._chars - self._prose) / np.maximum(self._chars, 1)
        columns = {
            "constant": np.ones(len(prose_chars)),
            "is_text": self.is_text,
            "log_length": np.log1p(self._chars) / 5,
            "page_share": prose_chars / page_chars,
            "paragraph_share": paragraph_chars / page_chars,
            "link_share": link_density,
            "holds_headline": self._holds_headline,
            "in_named_content": self._named,
            "prose_in_story": forest.inherited(is_story) * (1 - link_density),
            "beside_story": self._beside(is_story) & ~self.in_landmark,
            "in_landmark": self.in_landmark,
            "beside_landmark": self._beside(self._landmark)
            & ~forest.inherited(self._headline),
            "in_clutter": self.in_clutter,
            **self._describe_hints(prose_chars, paragraph_chars, link_density),
        }
        return np.column_stack([columns[name] for name in _PRIOR])

    def texts(self, selected: np.ndarray) -> pa.Array:
        """Return each page's selected blocks, joined by newlines."""
        page_masks = np.split(
            selected[self.is_text],
            np.cumsum([len(tree.blocks) for tree in self.trees[:-1]], dtype=int),
        )
        return pa.array(
            [
                "\n".join(compress(tree.blocks, mask))
                for tree, mask in zip(self.trees, page_masks, strict=True)
            ]
        )
