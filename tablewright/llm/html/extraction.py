"""Train the tree model on labelled pages and use it to extract main text."""

from collections.abc import Callable
from difflib import SequenceMatcher
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from tablewright.llm.arrays import chunk_by_weight
from tablewright.llm.batches import map_text_batches, text_or_empty
from tablewright.llm.html.dom import parse_html
from tablewright.llm.html.features import Forest
from tablewright.llm.html.starter_pages import LabelledPage, generate_synthetic_pages
from tablewright.llm.html.tree_model import CONTENT, TreeModel, fit, compute_node_states
from tablewright.llm.words import to_python_strings

BLOCK_SEPARATOR = "\n\n"
MAX_TRAINING_PAGE_BYTES = 256 << 10
# A parsed node uses far more memory than its markup, so batches are also limited by tag count.
MAX_TAGS_PER_BATCH = 100_000


def sample_training_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Sample up to ``max_pages`` distinct pages by hash, skipping those too large for training."""
    sample_key = pmod(xxhash64("html"), lit(1 << 40))
    # Downsample first so the top-k sort collects few pages, regardless of the number of tasks.
    is_sampled = sample_key < (1 << 40) * min(
        1.0, 2 * max_pages / max(pages.count(), 1)
    )
    eligible_df = pages.filter(
        is_sampled & (octet_length("html") <= MAX_TRAINING_PAGE_BYTES)
    )
    return eligible_df.dropDuplicates(["html"]).orderBy(sample_key).limit(max_pages)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return ``html`` and ``text`` for pages whose markup unambiguously identifies the main text.

    A page qualifies if it has a single ``<article>`` that contains most of its text and consists
    only of plain text blocks.
    """
    text = map_text_batches(
        pages.sparkSession,
        partial(_extract_selected_text, _flag_article_leaves),
        "string",
        _html_or_empty(),
    )
    return pages.select("html", text.alias("text")).filter(col("text") != "")


def train_extractor(
    labelled_df: DataFrame | None = None,
    max_pages: int = 300,
    n_starter_pages: int = 500,
) -> TreeModel:
    """Fit the model on up to ``max_pages`` labelled pages, plus synthetic pages in varied layouts.

    Each row of ``labelled_df`` has ``html`` and its main ``text``, with blocks separated by a blank
    line. Rows with a null in either column and pages over ``MAX_TRAINING_PAGE_BYTES`` are skipped.
    """
    examples = generate_synthetic_pages(n_starter_pages)
    if labelled_df is not None:
        sample_df = sample_training_pages(
            labelled_df.select("html", "text").dropna(), max_pages
        )
        examples += [LabelledPage(*row) for row in sample_df.collect()]
    if not examples:
        raise ValueError("There is no labelled page to learn from")
    forest = Forest([parse_html(example.html) for example in examples])
    return fit(
        forest, compute_node_states(forest, _flag_main_text_leaves(forest, examples))
    )


def extract_main_text(
    pages: DataFrame, model: TreeModel, min_marginal: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with the main text extracted from the full ``html``.

    Blocks with a content probability of at least ``min_marginal`` are kept in document order,
    separated by a blank line. A page that is null, empty or has no content yields an empty string.
    Rows are processed independently, without deduplication or a shuffle. Other columns pass
    through, but an existing ``text`` column is replaced.
    """

    def is_content(forest: Forest) -> np.ndarray:
        return model.marginals(forest, forest.features())[0][:, CONTENT] >= min_marginal

    text = map_text_batches(
        pages.sparkSession,
        partial(_extract_selected_text, is_content),
        "string",
        _html_or_empty(),
    )
    return pages.withColumn("text", text)


def _html_or_empty() -> Column:
    return text_or_empty("html")


def _extract_selected_text(
    choose: Callable[[Forest], np.ndarray], pages: pa.Array
) -> pa.Array:
    """Concatenate the text leaves selected by ``choose`` for each page."""
    texts = []
    for batch in chunk_by_weight(
        pc.count_substring(pages, "<").to_numpy() + 1, MAX_TAGS_PER_BATCH
    ):
        forest = Forest([parse_html(page) for page in to_python_strings(pages[batch])])
        is_selected = (choose(forest) & forest.is_kind("text")).tolist()
        for start, end in pairwise(forest.offsets.tolist()):
            blocks = compress(forest.texts[start:end], is_selected[start:end])
            texts.append(BLOCK_SEPARATOR.join(blocks))
    return pa.array(texts, pa.string())


def _flag_article_leaves(forest: Forest) -> np.ndarray:
    def sum_by_page(values: np.ndarray) -> np.ndarray:
        return forest.of_page(forest.below(values))

    is_article = forest.is_kind("article")
    in_article = forest.within(is_article)
    is_plain = forest.is_kind("article", "headline", "heading", "paragraph", "text")
    chars = np.array(list(map(len, forest.texts)))
    is_unambiguous = (sum_by_page(is_article) == 1) & (
        2 * sum_by_page(chars * in_article) > sum_by_page(chars)
    )
    return (
        in_article
        & is_unambiguous
        & (sum_by_page(in_article & (~is_plain | forest.is_suspect())) == 0)
    )


def _flag_main_text_leaves(forest: Forest, examples: list[LabelledPage]) -> np.ndarray:
    """Return a mask of the text leaves that make up each example's main text."""
    is_main = np.zeros(len(forest.texts), bool)
    for example, (start, end) in zip(examples, pairwise(forest.offsets)):
        leaves = [node for node in range(start, end) if forest.texts[node]]
        target_blocks = [
            " ".join(block.split()) for block in example.text.split(BLOCK_SEPARATOR)
        ]
        matcher = SequenceMatcher(
            None, [forest.texts[n] for n in leaves], target_blocks, autojunk=False
        )
        for match_start, _, length in matcher.get_matching_blocks():
            is_main[leaves[match_start : match_start + length]] = True
    return is_main
