"""An array-backed forest of DOM trees, with a feature vector per node."""

from collections.abc import Sequence
from functools import cached_property
from itertools import chain

import numpy as np

from tablewright.llm.arrays import factorize, sizes_to_offsets, sizes_to_parent_indices
from tablewright.llm.html.cues import (
    AD_LABELS,
    CUE_BITS,
    COMMENT_SECTION_LABELS,
    as_label,
    cue_bits,
)
from tablewright.llm.html.dom import ROOT, TEXT, Node

# Tags grouped by layout role. Any other block is a "box" (a generic container).
KIND_TAGS = {
    "box": "",
    "root": ROOT,
    "text": TEXT,
    "paragraph": "p pre blockquote",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table",
    "cell": "tr td th caption",
    "figure": "figure figcaption",
    "section": "section",
    "article": "article",
    "main": "main",
    "header": "header",
    "furniture": "nav menu aside footer form fieldset dialog",
}
KINDS = list(KIND_TAGS)
BOILERPLATE_KIND = KINDS.index("furniture")

_KIND_BY_TAG = {
    tag: KINDS.index(kind) for kind, tags in KIND_TAGS.items() for tag in tags.split()
}
# A non-h1 heading shorter than this is more likely a widget label than the article title.
MIN_TITLE_CHARS = 24
_SENTENCE_ENDS = (".", "!", "?", "…", "。", '"', "”")


class Forest:
    """The nodes of multiple pages, flattened into arrays with a shared index.

    ``parents`` is -1 for a root, ``levels`` lists the nodes at each depth, ``pages`` and ``kinds``
    give each node's page and kind, and ``texts`` is empty except for text leaves.
    """

    def __init__(self, trees: Sequence[list[Node]]):
        sizes = np.array([len(tree) for tree in trees])
        parents, depths, tags, attributes, self.texts, link_chars = zip(
            *chain.from_iterable(trees)
        )
        self.offsets = sizes_to_offsets(sizes)
        self.pages = sizes_to_parent_indices(sizes)
        self._roots = self.offsets[self.pages]
        self.parents = np.where(
            np.array(parents) < 0, -1, np.array(parents) + self._roots
        )
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.bincount(depths).cumsum()[:-1]
        )
        self.kinds = np.array([_KIND_BY_TAG.get(tag, 0) for tag in tags])
        signatures = factorize(np.array(list(map(hash, zip(tags, attributes)))))
        self._families = factorize(
            signatures * (len(signatures) + 1) + self.parents + 1
        )
        self._is_named = np.array(list(map(bool, attributes)))
        self._cues = np.array(list(map(cue_bits, tags, attributes)))
        self._own_chars = np.array(list(map(len, self.texts)), float)
        self._own_links = np.array(link_chars, float)

    def is_kind(self, *kinds: str) -> np.ndarray:
        """Return a mask of nodes of any of the given kinds."""
        return np.isin(self.kinds, [KINDS.index(kind) for kind in kinds])

    def is_suspect(self) -> np.ndarray:
        """Return a mask of nodes with a boilerplate cue and text leaves that are mostly links."""
        return self._has_cue("furniture") | (2 * self._own_links > self._own_chars)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum the values over each node's subtree, including the node itself."""
        sums = values.astype(float)
        for level in self.levels[:0:-1]:
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Extend the mask to all descendants of the selected nodes."""
        propagated = mask.copy()
        for level in self.levels[1:]:
            propagated[level] |= propagated[self.parents[level]]
        return propagated

    def of_page(self, values: np.ndarray) -> np.ndarray:
        """Return the value at the root of each node's page."""
        return values[self._roots]

    def of_children(self, values: np.ndarray) -> np.ndarray:
        """Sum the values over each node's direct children."""
        return np.bincount(self.parents + 1, values, len(values) + 1)[1:]

    @cached_property
    def roles(self) -> np.ndarray:
        """Each node's role in its parent: its kind, or ``BOILERPLATE_KIND`` for boilerplate."""
        return np.where(self._is_furniture, BOILERPLATE_KIND, self.kinds)

    def features(self) -> np.ndarray:
        """Build one feature row per node. Features are language-agnostic except for a few labels."""
        is_text = self.is_kind("text")
        chars = self.below(self._own_chars)
        link_chars = self.below(self._own_links)
        run_counts = self.below(is_text)
        is_headline = self._headlines
        is_boilerplate = self._is_furniture
        has_headline = self.below(is_headline) > 0
        own_prose = (self._own_chars - self._own_links) * ~self.within(is_boilerplate)
        prose = self.below(own_prose)
        is_container = (
            self.is_kind("box", "section", "article", "header") & ~has_headline
        )
        is_repeated = self._has_twin(self.parents >= 0)
        is_paragraph = (
            self.is_kind("text", "paragraph") | (run_counts == 1) & is_repeated
        )
        direct_prose = self.of_children(prose * is_paragraph) * (run_counts > 1)
        max_direct_prose = np.maximum.reduceat(direct_prose, self.offsets[:-1])[
            self.pages
        ]
        # The article root is the smallest element containing both the headline and other prose.
        contains_article = has_headline & (
            prose > self.of_page(self.below(prose * is_headline))
        )
        is_article_root = contains_article & (self.of_children(contains_article) == 0)
        # An article split by an ad may continue in a sibling with the same tag and attributes.
        is_continuation = self._has_twin(is_article_root) & self._is_named
        in_article = self.within(is_article_root | is_continuation)
        after_headline = is_headline.cumsum() - self.of_page(is_headline.cumsum()) > 0
        is_sentence = np.array([text.endswith(_SENTENCE_ENDS) for text in self.texts])
        starts_with_label = self._opens_with_label(is_sentence) & (run_counts > 1)
        is_line = self.is_kind("text", "paragraph")
        link_density = link_chars / np.maximum(chars, 1)
        mean_run_length = chars / np.maximum(run_counts, 1)
        is_list_or_table = self.is_kind("list", "table", "cell")
        is_unique_article_child = (
            is_container & ~is_repeated & is_article_root[self.parents]
        )
        sibling_prose = self.of_children(prose * ~has_headline)[self.parents] - prose
        outside_article = (
            ~in_article & ~contains_article & self.of_page(contains_article) & ~is_text
        )
        is_confident_root = is_article_root & (
            self.below(is_sentence) * self.below(self.is_kind("headline")) > 0
        )
        is_label = self.is_kind("heading") & (chars < MIN_TITLE_CHARS)
        is_thread = (
            self.of_children(is_container & is_repeated | self.is_kind("list")) > 0
        )
        columns = {
            **{kind: self.is_kind(kind) for kind in KINDS},
            "named as content": self._has_cue("content") & ~self._is_marked,
            "masthead": self._is_masthead() & ~has_headline,
            "another h1": self.is_kind("headline") & ~is_headline,
            "named like the story": is_continuation,
            "marked as furniture": is_boilerplate,
            "holds the headline": has_headline,
            "is the story": is_article_root,
            "in the story": in_article,
            "beside the story": outside_article,
            "beside an h1 with sentences": outside_article
            & (self.of_page(self.below(is_confident_root)) > 0),
            "boxed paragraph": self._like_siblings(
                is_container & (run_counts == 1), run_counts > 0
            )
            * in_article,
            "box among lines": is_container
            & (self.of_children(prose * is_line)[self.parents] > 0),
            "addition to the story": is_unique_article_child & (sibling_prose > 0),
            "thread in the story": is_unique_article_child
            & (sibling_prose > 0)
            & (self.below(is_container) > 1),
            "around the story": contains_article & ~is_article_root,
            "before the headline": ~after_headline
            & ~has_headline
            & self.of_page(has_headline),
            "links in a line": link_density * is_line,
            "links in a container": link_density * ~is_line,
            "nearly all links": (link_density > 0.8) & ~has_headline & ~is_line,
            "length of runs": np.minimum(np.log1p(mean_run_length), 5)
            / 5
            * is_container,
            "share of sentences": self.below(is_sentence)
            / np.maximum(run_counts, 1)
            * is_container,
            "share of the prose": prose / np.maximum(self.of_page(prose), 1),
            "own paragraphs": direct_prose / np.maximum(max_direct_prose, 1),
            "most paragraphs": (direct_prose == max_direct_prose) & (direct_prose > 0),
            "box of one run": is_container & (run_counts == 1),
            "repeated box of one run": is_container & (run_counts == 1) & is_repeated,
            "repeated larger box": is_container & (run_counts > 1) & is_repeated,
            "opens with a label": starts_with_label & ~has_headline & ~is_list_or_table,
            "labelled thread": is_container
            & is_thread
            & (self.of_children(is_label) > 0),
            "labelled box": is_container
            & ~in_article
            & (self.of_children(is_label) > 0),
            "holds furniture": self.below(self.is_kind("furniture")) * is_container > 0,
            "empty": run_counts == 0,
        }
        return np.array(list(columns.values()), np.float32).T

    def _has_cue(self, name: str) -> np.ndarray:
        return self._cues & CUE_BITS[name] > 0

    def _in_content(self) -> np.ndarray:
        return self.within(self.is_kind("article", "main") | self._has_cue("content"))

    def _is_masthead(self) -> np.ndarray:
        return (
            self.is_kind("header") | self._has_cue("masthead")
        ) & ~self._in_content()

    @cached_property
    def _is_marked(self) -> np.ndarray:
        """A mask of nodes whose tag, name or leading label marks them as boilerplate."""
        first_leaves = self._first_leaves()
        run_counts = self.below(self.is_kind("text"))
        labels = np.array(list(map(as_label, self.texts)), object)
        is_comment_heading = np.isin(labels, COMMENT_SECTION_LABELS) & self.within(
            self.is_kind("heading")
        )
        is_labelled = is_comment_heading[first_leaves] | np.isin(labels, AD_LABELS)[
            first_leaves
        ] & (run_counts <= 2)
        is_labelled &= (run_counts > 0) & ~self.is_kind("text", "root")
        return self.is_kind("furniture") | self._has_cue("furniture") | is_labelled

    @cached_property
    def _is_furniture(self) -> np.ndarray:
        has_headline = self.below(self._headlines) > 0
        non_link_chars = self.below(self._own_chars - self._own_links)
        # By HTML convention, comments on an article are nested <article> elements.
        is_article = self.is_kind("article")
        is_marked = self._is_marked | is_article & self.within(
            is_article & has_headline
        )
        # A name such as "sidebar-layout" must not mark the article's container as boilerplate.
        is_main_container = (
            non_link_chars > 0.8 * self.of_page(non_link_chars)
        ) & self.is_kind("box")
        return is_marked & ~np.where(
            self.of_page(has_headline), has_headline, is_main_container
        )

    @cached_property
    def _headlines(self) -> np.ndarray:
        """A mask of each page's most likely title: a long, high-level heading that is not a link."""
        non_link_chars = self.below(self._own_chars - self._own_links)
        is_aside = self.is_kind("furniture") & (
            2 * non_link_chars < self.of_page(non_link_chars)
        )
        is_eligible = ~self.within(is_aside | self._is_masthead())
        is_label = self.within(self._has_cue("furniture")) | (
            non_link_chars < MIN_TITLE_CHARS
        )
        subheading_scores = self.is_kind("heading") & ~is_label
        # A short h1 in its own small container may be the site name.
        maybe_site_name = (non_link_chars < MIN_TITLE_CHARS) & (
            non_link_chars[self.parents] < 4 * MIN_TITLE_CHARS
        )
        h1_scores = np.where(
            maybe_site_name & ~self._in_content(), 0.5, 100 + non_link_chars
        )
        scores = (
            np.where(self.is_kind("headline"), h1_scores, subheading_scores)
            * is_eligible
            * (non_link_chars > 0)
        )
        best_indices = np.lexsort((-scores, self.pages))[self.offsets[:-1]]
        mask = np.zeros(len(scores), bool)
        mask[best_indices] = scores[best_indices] > 0
        return mask

    def _has_twin(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node has a sibling in ``mask`` with the same tag and attributes."""
        return (np.bincount(self._families, mask)[self._families] > mask) & (
            self.parents >= 0
        )

    def _like_siblings(self, mask: np.ndarray, is_eligible: np.ndarray) -> np.ndarray:
        """For each node in ``mask``, return the fraction of its eligible siblings also in it."""
        num_matching, num_siblings = (
            self.of_children(flags)[self.parents] - 1 for flags in (mask, is_eligible)
        )
        return mask * num_matching / np.maximum(num_siblings, 1)

    def _opens_with_label(self, is_sentence: np.ndarray) -> np.ndarray:
        """Return whether each node starts with a short fragment, such as a commenter's name."""
        in_heading = self.within(self.is_kind("headline", "heading"))
        is_label = (self._own_chars < 40) & ~is_sentence & ~in_heading
        return is_label[self._first_leaves()]

    def _first_leaves(self) -> np.ndarray:
        """Return the index of the first text leaf in or after each node."""
        leaves = np.append(np.flatnonzero(self.is_kind("text")), 0)
        return leaves[np.searchsorted(leaves[:-1], np.arange(len(self.parents)))]
