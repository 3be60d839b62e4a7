"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) that labels whole segments of a text.

A labelling splits a passage into plain tokens and entities of bounded length. Its score is the sum of each entity's
feature weights and the transition weights between adjacent labels, so boundaries and kinds are predicted jointly.
"""

from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from ontime.llm.personal_data.ceilings import ScoreUpperBounds
from ontime.llm.personal_data.patterns import Span
from ontime.llm.personal_data.segments import MAX_TOKENS, Passage, passages

Example = tuple[str, Sequence[Span]]

_PLAIN_LABEL = 0
_SEGMENT_LENGTHS = np.arange(1, MAX_TOKENS + 1, dtype=np.int8)[:, None]
_MIN_PASSAGES_PER_FEATURE = 3
_BATCH_PASSAGES = 32
_LEARNING_RATE = 0.4


@dataclass
class SemiCrf:
    """A semi-Markov CRF tagger.

    ``weights`` has one row per feature and one column per label. Row 0 is for unknown features and column 0 is for
    plain text.
    """

    kinds: tuple[str, ...]
    rows: dict[Hashable, int]
    weights: np.ndarray
    transitions: np.ndarray
    _ceilings: ScoreUpperBounds | None = field(
        default=None, init=False, repr=False, compare=False
    )

    def spans(self, text: str) -> list[Span]:
        """Return the entity spans in the optimal labelling of the whole text."""
        return [span for passage in passages(text) for span in self.decode(passage)]

    def segment_scores(
        self, passage: Passage, first: int, stops: Sequence[int] | None = None
    ) -> np.ndarray:
        """Score the segments that start at token ``first`` by length and label. Invalid segments score ``-inf``.

        If ``stops`` is given, entities can end only at those indices.
        """
        scores = np.full((MAX_TOKENS, len(self.transitions)), -np.inf)
        scores[0, _PLAIN_LABEL] = 0
        if stops := list(passage.stops(first) if stops is None else stops):
            rows = [
                [self.rows.get(feature, 0) for feature in passage.features(first, stop)]
                for stop in stops
            ]
            scores[np.array(stops) - first - 1, 1:] = self.weights[rows, 1:].sum(axis=1)
        return scores

    def decode(self, passage: Passage) -> list[Span]:
        """Return the entity spans in the optimal labelling, assuming plain text before and after the passage.

        Tokens not covered by any candidate after pruning are plain, so the regions between them are decoded
        independently.
        """
        spans, stops_by_first, end = [], {}, 0
        for first, stop in self.ceilings.contenders(passage):
            if stops_by_first and first > end:
                spans += self._decode_stretch(passage, stops_by_first, end)
                stops_by_first = {}
            stops_by_first.setdefault(first, []).append(stop)
            end = max(end, stop)
        return (
            spans + self._decode_stretch(passage, stops_by_first, end)
            if stops_by_first
            else spans
        )

    @property
    def ceilings(self) -> ScoreUpperBounds:
        """Score upper bounds, built lazily on the first decode. The weights must not change afterwards."""
        self._ceilings = self._ceilings or ScoreUpperBounds(
            self.rows, self.weights, self.transitions
        )
        return self._ceilings

    def __reduce__(self) -> tuple:
        """Pickle the model without its score upper bounds and their token caches."""
        return SemiCrf, (self.kinds, self.rows, self.weights, self.transitions)

    def _decode_stretch(
        self, passage: Passage, stops_by_first: dict[int, list[int]], end: int
    ) -> list[Span]:
        """Run Viterbi decoding over the candidate segments in ``stops_by_first``."""
        start = min(stops_by_first)
        n_tokens = end - start
        best_scores = np.full((n_tokens + MAX_TOKENS, len(self.transitions)), -np.inf)
        lengths = np.zeros(best_scores.shape, np.int8)
        backpointers = np.zeros(best_scores.shape, np.int16)
        best_scores[0, _PLAIN_LABEL] = 0
        for first in range(n_tokens):
            incoming = best_scores[first, :, None] + self.transitions
            backpointers[first] = incoming.argmax(axis=0)
            scores = incoming.max(axis=0) + self.segment_scores(
                passage, start + first, stops_by_first.get(start + first, [])
            )
            ends = slice(first + 1, first + 1 + MAX_TOKENS)
            np.copyto(lengths[ends], _SEGMENT_LENGTHS, where=scores > best_scores[ends])
            np.maximum(best_scores[ends], scores, out=best_scores[ends])

        spans = []
        stop = n_tokens
        label = (best_scores[n_tokens] + self.transitions[:, _PLAIN_LABEL]).argmax()
        while stop:
            first = stop - int(lengths[stop, label])
            if label != _PLAIN_LABEL:
                spans.append(
                    Span(
                        self.kinds[label - 1],
                        *passage.extent(start + first, start + stop),
                    )
                )
            stop, label = first, backpointers[first, label]
        return spans[::-1]


class _Lattice(NamedTuple):
    """The candidates of a labelled passage: first token index, length - 1, feature rows and true label of each."""

    size: int
    firsts: np.ndarray
    extras: np.ndarray
    rows: np.ndarray
    labels: np.ndarray


def train(examples: Iterable[Example], epochs: int = 3, seed: int = 0) -> SemiCrf:
    """Fit a model by maximising the conditional likelihood of the labelled spans with AdaGrad.

    Spans that match no candidate segment are treated as plain text.
    """
    examples = list(examples)
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    labelled_passages = [
        (len(passage), candidates)
        for text, spans in examples
        for passage in passages(text)
        if (candidates := list(_iter_labelled_candidates(passage, spans, kinds)))
    ]
    feature_counts = Counter(
        f
        for _, candidates in labelled_passages
        for f in dict.fromkeys(f for c in candidates for f in c[2])
    )
    frequent_features = (
        feature
        for feature, count in feature_counts.items()
        if count >= _MIN_PASSAGES_PER_FEATURE
    )
    feature_index = {
        feature: row for row, feature in enumerate(frequent_features, start=1)
    }
    lattices = [
        _build_lattice(n_tokens, candidates, feature_index)
        for n_tokens, candidates in labelled_passages
    ]

    n_labels = len(kinds) + 1
    model = SemiCrf(
        kinds,
        feature_index,
        np.zeros((len(feature_index) + 1, n_labels)),
        np.zeros((n_labels, n_labels)),
    )
    accumulators = [
        np.full_like(params, 1e-3) for params in (model.weights, model.transitions)
    ]
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(len(lattices))
        for start in range(0, len(order), _BATCH_PASSAGES):
            gradients = _compute_gradient(
                model, [lattices[i] for i in order[start : start + _BATCH_PASSAGES]]
            )
            for params, accumulator, gradient in zip(
                (model.weights, model.transitions), accumulators, gradients
            ):
                accumulator += gradient**2
                params += _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model


def _iter_labelled_candidates(
    passage: Passage, spans: Sequence[Span], kinds: Sequence[str]
) -> Iterator[tuple]:
    true_labels = {(span.start, span.end): kinds.index(span.kind) + 1 for span in spans}
    last_entity_stop = 0
    for first in range(len(passage)):
        for stop in passage.stops(first):
            label = (
                true_labels.get(passage.extent(first, stop), _PLAIN_LABEL)
                if first >= last_entity_stop
                else _PLAIN_LABEL
            )
            last_entity_stop = last_entity_stop if label == _PLAIN_LABEL else stop
            yield first, stop - first - 1, passage.features(first, stop), label


def _build_lattice(
    n_tokens: int, candidates: list[tuple], feature_index: dict[Hashable, int]
) -> _Lattice:
    firsts, offsets, feature_lists, labels = zip(*candidates)
    rows = [
        [feature_index.get(feature, 0) for feature in features]
        for features in feature_lists
    ]
    return _Lattice(
        n_tokens,
        *(np.array(column, np.int32) for column in (firsts, offsets, rows, labels)),
    )


def _compute_gradient(
    model: SemiCrf, batch: list[_Lattice]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients for feature and transition weights: observed minus expected counts."""
    sizes, *columns = zip(*batch)
    firsts, offsets, rows, labels = map(np.concatenate, columns)
    passage_ids = np.repeat(
        np.arange(len(batch)), [len(lattice.firsts) for lattice in batch]
    )
    scores = np.full(
        (max(sizes) + 1, MAX_TOKENS, len(batch), len(model.transitions)), -np.inf
    )
    scores[:, 0, :, _PLAIN_LABEL] = 0
    scores[firsts, offsets, passage_ids, 1:] = model.weights[rows, 1:].sum(axis=1)
    marginals, expected_transitions = compute_expected_counts(scores, model.transitions)

    residuals = (
        np.eye(len(expected_transitions))[labels]
        - marginals[firsts, offsets, passage_ids]
    )
    weight_grad = np.zeros_like(model.weights)
    for label in range(1, len(expected_transitions)):
        weight_grad[1:, label] = np.bincount(
            rows.ravel(),
            np.repeat(residuals[:, label], rows.shape[1]),
            len(weight_grad),
        )[1:]
    return (
        weight_grad,
        sum(
            _count_true_transitions(lattice, len(scores), len(expected_transitions))
            for lattice in batch
        )
        - expected_transitions,
    )


def _count_true_transitions(
    lattice: _Lattice, padded_length: int, n_labels: int
) -> np.ndarray:
    path, position = [_PLAIN_LABEL], 0
    for entity in np.flatnonzero(lattice.labels):
        path += [_PLAIN_LABEL] * (lattice.firsts[entity] - position) + [
            lattice.labels[entity]
        ]
        position = lattice.firsts[entity] + lattice.extras[entity] + 1
    path = np.array(path + [_PLAIN_LABEL] * (padded_length - position))
    return np.bincount(
        path[:-1] * n_labels + path[1:], minlength=n_labels**2
    ).reshape(n_labels, n_labels)


def compute_expected_counts(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm over ``scores[first token, length - 1, passage, label]``.

    Return each segment's marginal probability and the expected transition counts summed over all passages.
    """
    n_tokens, max_length, *state_shape = scores.shape
    forward, backward = np.full((2, n_tokens + max_length, *state_shape), -np.inf)
    incoming, outgoing = np.empty((2, n_tokens, *state_shape))
    forward[0, :, _PLAIN_LABEL] = backward[n_tokens] = 0
    for i in range(n_tokens):
        ends = slice(i + 1, i + 1 + max_length)
        incoming[i] = _log_matmul(forward[i], transitions)
        forward[ends] = np.logaddexp(forward[ends], incoming[i] + scores[i])
    suffix_scores = np.empty_like(scores)
    for i in reversed(range(n_tokens)):
        suffix_scores[i] = scores[i] + backward[i + 1 : i + 1 + max_length]
        outgoing[i] = np.logaddexp.reduce(suffix_scores[i], axis=0)
        backward[i] = _log_matmul(outgoing[i], transitions.T)
    log_partition = backward[0, :, _PLAIN_LABEL, None]
    transition_probs = np.exp(
        (forward[:n_tokens] - log_partition)[..., None]
        + transitions
        + outgoing[:, :, None]
    )
    return np.exp(
        (incoming - log_partition)[:, None] + suffix_scores
    ), transition_probs.sum(axis=(0, 1))


def _log_matmul(vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    row_max = vectors.max(axis=1, keepdims=True)
    return np.log(np.exp(vectors - row_max) @ np.exp(matrix)) + row_max
