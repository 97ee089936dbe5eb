"""Main-text extraction from web pages using a conditional random field over the DOM tree.

Each node is labelled by whether it contains article text. The potential of a parent-child label
pair is log-linear in the child's features. One upward and one downward sum-product pass give exact
marginals, so a short line within an article is kept while a long reader comment is dropped. The
passes run level by level over a batch of pages and require no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hangarcast.llm import dom
from hangarcast.llm.arrays import maximize_with_adam, lengths_to_offsets
from hangarcast.llm.samples import bounded_sample
from hangarcast.llm.tasks import apply_arrow_udf, sanitize_text

MAX_TRAINING_PAGES = 1_000
MAX_SELF_LABELLED_PAGES = 150
TRAINING_STEPS = 150
LEARNING_RATE = 0.15
REGULARIZATION = 0.1

# Each group of tags is one feature, named after its first tag.
TAG_GROUPS = (
    "div center",
    dom.TEXT,
    "body",
    "p",
    "h1",
    "h2 h3 h4 h5 h6 hgroup",
    "ul ol dl",
    "li dd dt",
    "table caption td th tr",
    "blockquote details figcaption figure pre summary",
    "section",
    "article",
    "main",
    "header",
    "nav address aside dialog fieldset footer form legend menu",
)
# Keywords in a class, id or role attribute that indicate an element's purpose.
BOILERPLATE_WORDS = re.compile(
    r"ads?|advert\w*|adsense|sponsor\w*|promo\w*|nav|nav(bar|igation)|\w*menu|breadcrumbs?|"
    r"pager|pagination|\w*footer|foot|contentinfo|copyright|legal|side|sidebar|aside|widgets?|"
    r"complementary|related|recommend\w*|trending|shar(e|ing)|social|tags|comments?|commentlist|"
    r"repl(y|ies)|respond|responses|discussion|disqus|cookies?|consent|gdpr|notices?|alert|popup|"
    r"modal|dialog|newsletter|subscri\w*|signup|login|search|toolbar|topbar|byline"
)
HEADER_WORDS = re.compile("header|head|hdr|masthead|banner|brand|logo|top")
CONTENT_WORDS = re.compile("article|content|main|post|entry|story|body|text|prose")

_TAG_TO_GROUP = {
    tag: group_id for group_id, tags in enumerate(TAG_GROUPS) for tag in tags.split()
}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_BOILERPLATE_TEXT = re.compile(
    "©|[Cc]opyright|rights reserved|cookies|[Aa]dvertisement|[Ss]ponsored"
)


class DomBatch:
    """DOM trees for a batch of pages, flattened into arrays with one entry per node."""

    def __init__(self, pages: Sequence[str]):
        trees = [dom.parse(html) for html in pages]

        def concat_field(field_name: str) -> list:
            return list(
                chain.from_iterable(getattr(tree, field_name) for tree in trees)
            )

        self.offsets = lengths_to_offsets([len(tree.tags) for tree in trees])
        self.root = np.repeat(self.offsets[:-1], np.diff(self.offsets))
        self.parent = np.array(concat_field("parents"), int).clip(0) + self.root
        self.texts = concat_field("texts")
        self.linked = np.array(concat_field("linked"), int)
        self.lengths = np.array([len(text) for text in self.texts], int)
        self.group = np.array([_TAG_TO_GROUP[tag] for tag in concat_field("tags")], int)
        self.hints = (
            np.array([_attribute_hints(names) for names in concat_field("names")], bool)
            .reshape(-1, 3)
            .T
        )
        depths = np.array(concat_field("depths"), int)
        nodes_by_depth = np.argsort(depths, kind="stable")
        self.levels = np.split(nodes_by_depth, np.cumsum(np.bincount(depths))[:-1])[1:]

    def is_a(self, tag: str) -> np.ndarray:
        """Return a mask of the nodes in the same tag group as ``tag``."""
        return self.group == _TAG_TO_GROUP[tag]

    def below(self, *values: np.ndarray) -> np.ndarray:
        """Sum each array in ``values`` over every node's subtree."""
        totals = np.column_stack(values).astype(float)
        for level in reversed(self.levels):
            np.add.at(totals, self.parent[level], totals[level])
        return totals.T

    def within(self, *masks: np.ndarray) -> np.ndarray:
        """For each mask, return whether it is set on each node or any of its ancestors."""
        inherited = np.column_stack(masks)
        for level in self.levels:
            inherited[level] |= inherited[self.parent[level]]
        return inherited.T

    @cached_property
    def features(self) -> np.ndarray:
        """Feature matrix encoding each node's tag, attributes, subtree text and page position."""
        boilerplate_hint, header_hint, content_hint = self.hints
        non_link_lengths = self.lengths - self.linked
        is_leaf = self.is_a(dom.TEXT)
        has_boilerplate_markup = boilerplate_hint | self.is_a("nav")
        is_title = self.is_a("h1") & ~has_boilerplate_markup[self.parent]
        is_boilerplate_text = [
            len(text) < 300 and bool(_BOILERPLATE_TEXT.search(text))
            for text in self.texts
        ]
        ends_sentence = [text.endswith((".", "!", "?", "。")) for text in self.texts]
        (
            total_chars,
            non_link_chars,
            n_leaves,
            n_titles,
            n_boilerplate_texts,
            n_sentence_ends,
        ) = self.below(
            self.lengths,
            non_link_lengths,
            is_leaf,
            is_title,
            is_boilerplate_text,
            ends_sentence,
        )
        text_share = non_link_chars / non_link_chars[self.root].clip(1)
        # Ignore boilerplate hints such as "has-sidebar" on elements that contain the page title.
        # If there is no title, fall back to the content element holding most of the page's text.
        is_dominant_content = (
            (self.is_a("article") | content_hint)
            & ~has_boilerplate_markup
            & (text_share > 0.8)
        )
        (n_main_containers,) = self.below(
            self.is_a("main") | is_dominant_content & (n_titles[self.root] == 0)
        )
        is_boilerplate = has_boilerplate_markup & (n_titles + n_main_containers == 0)
        in_boilerplate, in_header = self.within(
            is_boilerplate, header_hint | self.is_a("header")
        )
        is_landmark = (self.is_a("article") | self.is_a("main")) & ~in_boilerplate
        is_article = (
            self.is_a("article")
            & ~in_boilerplate
            & ((n_titles > 0) | (text_share > 0.3))
        )
        in_landmark, in_article, in_hinted_content = self.within(
            is_landmark, is_article, content_hint & ~in_boilerplate
        )
        n_landmarks, n_articles, candidate_chars = self.below(
            is_landmark, is_article, non_link_lengths * ~in_boilerplate
        )
        candidate_share = candidate_chars / candidate_chars[self.root].clip(1)
        n_titles_before = np.cumsum(is_title) - np.cumsum(is_title)[self.root]
        binary_features = [
            *(self.group == group_id for group_id in range(len(TAG_GROUPS))),
            is_boilerplate,
            in_boilerplate,
            content_hint,
            in_hinted_content,
            in_landmark,
            in_article & ~in_boilerplate,
            in_header & in_landmark,
            in_header & ~in_landmark,
            ~in_landmark & (n_landmarks == 0) & (n_landmarks[self.root] > 0),
            ~in_article & (n_articles == 0) & (n_articles[self.root] > 0),
            n_titles > 0,
            (n_titles == 0) & (n_titles_before == 0) & (n_titles[self.root] > 0),
            self.parent == self.root,
            total_chars == 0,
            non_link_chars < 0.3 * total_chars,
            candidate_share > 0.5,
        ]
        numeric_features = [
            np.log1p(non_link_chars) / 5,
            np.log1p(non_link_chars / n_leaves.clip(1)) / 5,
            1 - non_link_chars / total_chars.clip(1),
            candidate_share,
            n_boilerplate_texts / n_leaves.clip(1),
            n_sentence_ends / n_leaves.clip(1),
        ]
        return np.array([*binary_features, *numeric_features], float).T

    def pair_marginals(self, weights: np.ndarray) -> np.ndarray:
        """Return each node's joint marginal distribution over its parent's label and its own.

        A root is treated as the child of a content node.
        """
        potentials = (self.features @ weights).reshape(-1, 2, 2)
        upward_messages = np.zeros((len(potentials), 2))
        for level in reversed(self.levels):
            joint = potentials[level] + upward_messages[level, None]
            np.add.at(
                upward_messages,
                self.parent[level],
                np.logaddexp(joint[..., 0], joint[..., 1]),
            )
        joint = potentials + upward_messages[:, None]
        marginals = np.exp(joint - np.logaddexp(joint[..., :1], joint[..., 1:]))
        marginals[self.offsets[:-1], 0] = 0
        for level in self.levels:
            marginals[level] *= marginals[self.parent[level]].sum(1)[..., None]
        return marginals

    def join_texts(self, mask: np.ndarray) -> list[str]:
        """For each page, join the text leaves selected by ``mask`` with newlines."""
        leaves = np.flatnonzero(mask & self.is_a(dom.TEXT))
        lines = [self.texts[leaf] for leaf in leaves.tolist()]
        return [
            "\n".join(lines[start:end])
            for start, end in pairwise(np.searchsorted(leaves, self.offsets))
        ]


@dataclass(frozen=True)
class ContentModel:
    """Tree CRF with one weight per feature for each of the four parent-child label pairs."""

    weights: np.ndarray

    def extract(self, pages: pa.Array) -> pa.Array:
        """Extract each page's text blocks with a content probability of at least 0.5."""
        batch = DomBatch(pages.to_pylist())
        content_probs = batch.pair_marginals(self.weights)[..., 1].sum(1)
        return pa.array(batch.join_texts(content_probs >= 0.5), pa.string())


def fit_extractor(
    labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> ContentModel:
    """Fit by maximum likelihood on at most ``max_pages`` rows of ``html`` and ``text``.

    ``text`` is the ground truth, with one line per block. Rows with a null ``text`` are unlabelled
    and are skipped; at least one labelled row is required.
    """
    training_df = labelled_df.dropna(subset="text").select(
        sanitize_text("html").alias("html"), "text"
    )
    sample = bounded_sample(training_df, "html", max_pages).collect()
    if not sample:
        raise ValueError("There is no labelled page to learn from")
    batch = DomBatch([page.html for page in sample])
    is_content = np.zeros(len(batch.texts))
    for page, (start, end) in zip(sample, pairwise(batch.offsets)):
        is_content[start:end][
            _align_nodes_to_lines(batch.texts[start:end], page.text.split("\n"))
        ] = 1
    labels = batch.below(is_content)[0] > 0
    targets = np.eye(4)[2 * (labels[batch.parent] | batch.is_a("body")) + labels]

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = targets - batch.pair_marginals(weights).reshape(-1, 4)
        return batch.features.T @ errors - REGULARIZATION * weights

    shape = (batch.features.shape[1], 4)
    return ContentModel(
        maximize_with_adam(compute_gradient, shape, TRAINING_STEPS, LEARNING_RATE)
    )


def label_by_markup(
    pages_df: DataFrame, max_pages: int = MAX_SELF_LABELLED_PAGES
) -> DataFrame:
    """Build training rows from at most ``max_pages`` crawled pages, using markup as weak labels.

    A page with exactly one ``<article>`` is labelled with that element's text, excluding any
    descendants marked as boilerplate. Other pages get a null ``text``.
    """

    def label_pages(pages: pa.Array) -> pa.Array:
        batch = DomBatch(pages.to_pylist())
        is_article = batch.is_a("article")
        (in_article,) = batch.within(is_article)
        (in_boilerplate,) = batch.within(
            in_article & ~is_article & (batch.hints[0] | batch.is_a("nav"))
        )
        is_ambiguous = batch.below(is_article)[0][batch.offsets[:-1]] != 1
        return pa.array(
            batch.join_texts(in_article & ~in_boilerplate),
            pa.string(),
            mask=is_ambiguous,
        )

    sample_df = bounded_sample(pages_df.select("page_id", "html"), "page_id", max_pages)
    text = apply_arrow_udf(
        pages_df.sparkSession, label_pages, "string", sanitize_text("html")
    )
    return sample_df.select("html", text.alias("text"))


def extract_main_text(pages_df: DataFrame, model: ContentModel) -> DataFrame:
    """Add or replace the ``text`` column with the article extracted from the full ``html``.

    Blocks are in document order, one per line; line breaks within a block count as whitespace. Null
    or empty HTML and pages without an article give an empty string. All rows and columns are kept.
    """
    text = apply_arrow_udf(
        pages_df.sparkSession, model.extract, "string", sanitize_text("html")
    )
    return pages_df.withColumn("text", text)


@lru_cache(maxsize=1 << 14)
def _attribute_hints(names: str) -> tuple[bool, ...]:
    words = [word.lower() for word in _NAME_WORD.findall(names)]
    patterns = (BOILERPLATE_WORDS, HEADER_WORDS, CONTENT_WORDS)
    return tuple(any(map(pattern.fullmatch, words)) for pattern in patterns)


def _align_nodes_to_lines(texts: Sequence[str], lines: Sequence[str]) -> list[int]:
    """Match ``lines`` to nodes in order, choosing the shortest span that ends at the last match."""
    node_texts = set(texts) - {""}
    target_lines = [
        line
        for line in (" ".join(line.split()) for line in lines)
        if line in node_texts
    ]
    n_matched = last_node = 0
    for node, text in enumerate(texts):
        if n_matched < len(target_lines) and text == target_lines[n_matched]:
            n_matched, last_node = n_matched + 1, node
    nodes = []
    for node in range(last_node, 0, -1):
        if (
            len(nodes) < n_matched
            and texts[node] == target_lines[n_matched - len(nodes) - 1]
        ):
            nodes.append(node)
    return nodes
