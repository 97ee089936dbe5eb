"""A skip-chain conditional random field that tags names, secrets and personal numbers.

Its nodes are the tokens that could be part of such an entity. Chain edges join neighbours. Skip
edges join the mentions of a token, and tokens that look alike, however far apart they are in a
document. Loopy belief propagation then lets one telling mention ("Dr. Vessary") label the others
("Vessary left early").
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd

from hangarcast.llm.arrays import maximize_with_adam, combine_hashes, softmax
from hangarcast.llm.characters import LETTERS_AND_DIGITS, WordBatch, members

LABELS = ("other", "name", "secret", "number")
SWEEPS = 4
TRAINING_STEPS = 100
LEARNING_RATE = 0.3
# The L1 penalty, which leaves weights only on contexts that really are cues.
REGULARIZATION = 1.0
# A feature is learned only if this many training texts have it.
MIN_FEATURE_TEXTS = 6
# Tokens look alike if they begin with the same so many characters.
STEM_LENGTH = 5

_CHARACTER_KINDS = (
    r"\p{Lu}",
    r"\p{Ll}",
    r"\p{N}",
    r"[\n\r]",
    "[=:]",
    r"\s",
    r"\.",
    ",",
)
_UPPER, _LOWER, _DIGIT, _NEWLINE, _ASSIGNS, _BLANK, _DOT, _COMMA = (
    1 << n for n in range(8)
)
_NEW_LINE, _ASSIGNMENT, _JOINER, _SPACE, _STOP, _PAUSE, _OTHER_GAP = range(7)
# The gaps that an entity may span. Each has its kind of chain edge; two kinds of skip edge follow.
_CHAINED_GAPS = (_JOINER, _SPACE)
_NUM_EDGE_TYPES = len(_CHAINED_GAPS) + 2
_LENGTH_BIN_EDGES = (2, 3, 5, 8, 12, 20)


class Span(NamedTuple):
    """A stretch of a text in code points, with the end excluded."""

    kind: str
    start: int
    end: int


class TokenGraph:
    """The nodes, features and edges of several texts. No edge joins two texts.

    A plain lower-case word is never an entity and only serves as context. Nor are tokens within
    the ``settled`` spans, which something else has already explained.
    """

    def __init__(self, texts: Sequence[str], settled: Sequence[Sequence[Span]]):
        self.words = words = WordBatch(texts, LETTERS_AND_DIGITS)
        shapes, gaps = _extract_shapes_and_gaps(words)
        eligible = (shapes & (_UPPER | _DIGIT) != 0) | np.isin(
            gaps[:-1], (_ASSIGNMENT, _JOINER)
        )
        for text, spans in enumerate(settled):
            for span in spans:
                eligible[self.tokens_in(text, span)] = False
        self.tokens = tokens = np.flatnonzero(eligible)
        self.text_of = words.text_of[tokens]
        self.gap_before = gaps[tokens]
        self.follows = np.diff(tokens, prepend=-2) == 1

        nodes = np.arange(len(tokens))
        starts = words.starts[tokens]
        lengths = words.ends[tokens] - starts
        first_mention = _find_first_occurrences(self.text_of, words.hashes[tokens])
        stems = words.hash(starts, starts + lengths.clip(max=STEM_LENGTH))
        first_similar = _find_first_occurrences(self.text_of, stems)
        repeats = first_mention != nodes
        similar = ~repeats & (first_similar != nodes)
        # Two tokens that keep appearing together share one chain edge. An edge for each time would
        # make tight loops, in which the same evidence is counted over and over.
        pairs = combine_hashes(
            first_mention, np.roll(first_mention, 1), self.gap_before, self.follows
        )
        is_new = self.follows & (_find_first_occurrences(self.text_of, pairs) == nodes)
        is_new &= first_mention != np.roll(first_mention, 1)
        chained = [nodes[is_new & (self.gap_before == gap)] for gap in _CHAINED_GAPS]
        self.edges = [
            *((right - 1, right) for right in chained),
            (nodes[repeats], first_mention[repeats]),
            (nodes[similar], first_similar[similar]),
        ]

        shape = shapes[tokens]
        before = gaps[tokens]
        length = np.digitize(lengths, _LENGTH_BIN_EDGES)
        own, previous, two_back, three_back = map(self._word_before, range(4))
        # How a token goes on from the one before, as a family name does from a given one.
        goes_on = (
            shapes[tokens - 1] * ((previous > 0) & (previous != own)),
            before,
            shape,
        )
        templates = [
            (shape,),
            (shape, length),
            (own,),
            (previous, before),
            (previous, before, shape),
            (two_back, previous, before, shape),
            goes_on,
            (two_back, gaps[tokens - 1] * (two_back > 0), *goes_on),
            (three_back, two_back, *goes_on),
        ]
        self.features = np.array(
            [combine_hashes(*parts) + n for n, parts in enumerate(templates)]
        )
        # The mentions of a token share their potentials: a feature that several have counts once.
        alike = [
            pd.factorize(combine_hashes(row, first_mention))[0] for row in self.features
        ]
        self.shares = np.array([1 / np.bincount(group)[group] for group in alike])

    def tokens_in(self, text: int, span: Span) -> slice:
        """The tokens that a span of one of the texts touches."""
        first, last = self.words.first_word[text : text + 2]
        origin = self.words.text_starts[text]
        return slice(
            first
            + np.searchsorted(
                self.words.ends[first:last], origin + span.start, "right"
            ),
            first + np.searchsorted(self.words.starts[first:last], origin + span.end),
        )

    def propagate(
        self, unary: np.ndarray, couplings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each node's label marginals, and how many edges of each kind are expected to agree.

        A sweep sends messages along the chains and in to the first mentions, and then back. Their
        number is fixed, so that no text's result depends on the texts beside it.
        """
        beliefs = unary.copy()
        bonuses = np.expm1(couplings)
        messages = [np.zeros((2, len(LABELS), len(ends[0]))) for ends in self.edges]

        def without_edge(kind: int, side: int) -> np.ndarray:
            return softmax(
                beliefs.take(self.edges[kind][side], 1) - messages[kind][side], axis=0
            )

        inward = [(kind, 1) for kind in range(_NUM_EDGE_TYPES)]
        for kind, side in (
            inward + [(kind, 0) for kind, _ in reversed(inward)]
        ) * SWEEPS:
            message = np.log1p(bonuses[kind] * without_edge(kind, 1 - side))
            for belief, change in zip(beliefs, message - messages[kind][side]):
                np.add.at(belief, self.edges[kind][side], change)
            messages[kind][side] = message
        by_chance = [
            (without_edge(k, 0) * without_edge(k, 1)).sum(0)
            for k in range(_NUM_EDGE_TYPES)
        ]
        agreeing = [
            ((1 + b) * p / (1 + b * p)).sum() for b, p in zip(bonuses, by_chance)
        ]
        return softmax(beliefs, axis=0), np.array(agreeing)

    def _word_before(self, steps: int) -> np.ndarray:
        at = self.tokens - steps
        return self.words.hashes.take(at, mode="clip") * (
            at >= self.words.first_word[self.text_of]
        )


@dataclass(frozen=True)
class SkipChainModel:
    """A weight for each label and feature, and for equal labels on each kind of edge."""

    features: pd.Index
    weights: np.ndarray
    couplings: np.ndarray

    def tag(
        self, texts: Sequence[str], settled: Sequence[Sequence[Span]]
    ) -> list[list[Span]]:
        """The entities of each text, outside its ``settled`` spans."""
        graph = TokenGraph(texts, settled)
        unary = _compute_unary_scores(
            self.weights, _columns(self.features, graph), graph
        )
        labels = graph.propagate(unary, self.couplings)[0].argmax(0)
        joined = graph.follows & np.isin(graph.gap_before, _CHAINED_GAPS)
        opens = ~joined | (labels != np.roll(labels, 1))
        firsts, lasts = (
            np.flatnonzero(m & (labels > 0)) for m in (opens, np.roll(opens, -1))
        )
        origins = graph.words.text_starts[graph.text_of[firsts]]
        starts = graph.words.starts[graph.tokens[firsts]] - origins
        ends = graph.words.ends[graph.tokens[lasts]] - origins
        found: list[list[Span]] = [[] for _ in texts]
        for first, start, end in zip(firsts, starts.tolist(), ends.tolist()):
            found[graph.text_of[first]].append(Span(LABELS[labels[first]], start, end))
        return found


def train(texts: Sequence[str], spans: Sequence[Sequence[Span]]) -> SkipChainModel:
    """Maximize the likelihood of the spans. Those of a kind not in ``LABELS`` count as settled."""
    graph = TokenGraph(
        texts, [[s for s in some if s.kind not in LABELS] for some in spans]
    )
    labels = np.zeros(len(graph.words), int)
    for text, some in enumerate(spans):
        for span in (span for span in some if span.kind in LABELS):
            labels[graph.tokens_in(text, span)] = LABELS.index(span.kind)
    truth = np.eye(len(LABELS))[:, labels[graph.tokens]]
    agreeing = np.array(
        [(truth[:, one] * truth[:, other]).sum() for one, other in graph.edges]
    )

    holders = pd.Series(np.tile(graph.text_of, len(graph.features)))
    texts_with = holders.groupby(graph.features.ravel()).nunique()
    features = texts_with.index[texts_with >= MIN_FEATURE_TEXTS]
    columns = _columns(features, graph)
    width = len(features) + 1

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            parameters[_NUM_EDGE_TYPES:].reshape(-1, width),
            parameters[:_NUM_EDGE_TYPES],
        )

    def gradient(parameters: np.ndarray) -> np.ndarray:
        weights, couplings = unpack(parameters)
        marginals, expected = graph.propagate(
            _compute_unary_scores(weights, columns, graph), couplings
        )
        errors = (truth - marginals)[:, None] * (graph.shares * (columns > 0))
        by_feature = [
            np.bincount(columns.ravel(), error.ravel(), width) for error in errors
        ]
        return np.concatenate(
            [agreeing - expected, *by_feature]
        ) - REGULARIZATION * np.sign(parameters)

    shape = (_NUM_EDGE_TYPES + len(LABELS) * width,)
    return SkipChainModel(
        features,
        *unpack(maximize_with_adam(gradient, shape, TRAINING_STEPS, LEARNING_RATE)),
    )


def _columns(features: pd.Index, graph: TokenGraph) -> np.ndarray:
    """Where each node's features are among the weights. Unknown ones get column 0, which is 0."""
    return (
        features.get_indexer(graph.features.ravel()).reshape(graph.features.shape) + 1
    )


def _compute_unary_scores(
    weights: np.ndarray, columns: np.ndarray, graph: TokenGraph
) -> np.ndarray:
    return np.array([(row.take(columns) * graph.shares).sum(0) for row in weights])


def _find_first_occurrences(text_of: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    _, first, group = np.unique(
        combine_hashes(hashes, text_of), return_index=True, return_inverse=True
    )
    return first[group]


@cache
def _build_character_flags() -> np.ndarray:
    return sum(
        members(kind).view(np.uint8) << n for n, kind in enumerate(_CHARACTER_KINDS)
    )


def _extract_shapes_and_gaps(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """What each word is made of, and the kind of gap before each word and after the last."""
    flags = _build_character_flags().take(words.codes)
    edges = np.append(0, np.column_stack([words.starts, words.ends]))
    held = np.bitwise_or.reduceat(flags, edges)
    gaps = held[::2]
    widths = np.diff(edges, append=len(flags))[::2]
    tests = {
        _NEW_LINE: gaps & _NEWLINE != 0,
        _ASSIGNMENT: gaps & _ASSIGNS != 0,
        _JOINER: gaps & _BLANK == 0,
        _SPACE: widths == 1,
        _STOP: gaps & _DOT != 0,
        _PAUSE: gaps & _COMMA != 0,
    }
    capitalized = flags[words.starts] & _UPPER
    return held[1::2] | capitalized << 3, np.select(
        list(tests.values()), list(tests), _OTHER_GAP
    )
