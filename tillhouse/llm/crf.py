"""A linear-chain conditional random field (CRF) that tags each word as inside or outside a span.

The score of a tag sequence is the sum, over the words tagged inside, of a bias and the word's feature weights,
plus ``cohesion`` for each adjacent pair of inside words. With two tags, this is equivalent to a full transition
matrix, except at the first and last word of a text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillhouse.llm.words import Words

# Size of the feature hashing space, independent of the corpus.
NUM_WEIGHTS = 1 << 21
# Byte lengths of the prefix and suffix features used alongside the whole word; they generalise to unseen word forms.
_PREFIX_LENGTHS = (4, 5, 6, 7, 9)
_SUFFIX_LENGTH = 5
_MAX_SCORE = 30


@dataclass(frozen=True)
class Chain:
    """Hashed word features for a batch of texts. Column ``forms[i]`` of ``features`` holds those of word ``i``."""

    features: np.ndarray
    forms: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Chain":
        form_ids, hashes = pd.factorize(words.hashes())
        word_index_by_form = np.empty(len(hashes), np.int64)
        word_index_by_form[form_ids] = np.arange(len(form_ids))
        starts = words.starts[word_index_by_form]
        stops = words.stops[word_index_by_form]
        prefixes = [
            words.hash_spans(starts, np.minimum(stops, starts + length), seed=length)
            for length in _PREFIX_LENGTHS
        ]
        suffixes = words.hash_spans(
            np.maximum(starts, stops - _SUFFIX_LENGTH), stops, seed=1
        )
        features = np.stack([hashes, *prefixes, suffixes]) % NUM_WEIGHTS
        return cls(features.astype(np.int32), form_ids.astype(np.int32), words.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    @property
    def neighbours(self) -> np.ndarray:
        """A mask over all words except the last, true where the next word is in the same text."""
        return np.diff(self.owners) == 0


@dataclass
class Field:
    """The parameters of the CRF model."""

    weights: np.ndarray
    bias: float
    cohesion: float = 0.0

    def marginals(self, chain: Chain) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward and return the probability that each word, and each adjacent pair, is inside a span."""
        scores = self.weights.take(chain.features).sum(axis=0, dtype=float) + self.bias
        emissions = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))[chain.forms]
        transitions = np.where(chain.neighbours, np.exp(self.cohesion), 1.0)
        forward = _compute_forward_odds(emissions, transitions)
        backward = _compute_forward_odds(emissions[::-1], transitions[::-1])[::-1]
        odds = forward * backward / emissions
        pair_scores = forward[:-1] * transitions * backward[1:]
        return odds / (1 + odds), pair_scores / (
            1 + forward[:-1] + backward[1:] + pair_scores
        )

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Chain, np.ndarray]],
        epochs: int = 2,
        learning_rate: float = 0.5,
    ) -> "Field":
        """Maximise the likelihood of the tags with AdaGrad. Runs extra epochs when there are few batches."""
        n_inside = sum(tags.sum() for _, tags in batches)
        n_words = sum(len(tags) for _, tags in batches)
        bias = np.log(n_inside / (n_words - n_inside + 1)) if n_inside else -_MAX_SCORE
        model = cls(np.zeros(NUM_WEIGHTS, np.float32), float(bias))
        if not n_inside:
            return model

        grad_buffer = np.zeros(NUM_WEIGHTS, np.float32)
        grad_sq_sums = np.ones(NUM_WEIGHTS, np.float32)
        shared_grad_sq_sums = np.ones(2)
        for step in range(max(epochs * len(batches), 40)):
            chain, tags = batches[step % len(batches)]
            word_probs, pair_probs = model.marginals(chain)
            form_grads = np.bincount(
                chain.forms, tags - word_probs, chain.features.shape[1]
            ).astype(np.float32)
            feature_ids = chain.features.ravel().astype(np.intp)
            np.add.at(
                grad_buffer, feature_ids, np.tile(form_grads, len(chain.features))
            )
            grads, grad_buffer[feature_ids] = grad_buffer[feature_ids], 0
            grad_sq_sums[feature_ids] += grads**2
            model.weights[feature_ids] += (
                learning_rate * grads / np.sqrt(grad_sq_sums[feature_ids])
            )

            shared_grads = np.array(
                [
                    form_grads.sum(),
                    ((tags[:-1] & tags[1:]) - pair_probs)[chain.neighbours].sum(),
                ]
            )
            shared_grad_sq_sums += shared_grads**2
            model.bias, model.cohesion = np.add(
                [model.bias, model.cohesion],
                learning_rate * shared_grads / np.sqrt(shared_grad_sq_sums),
            )
        return model


def _compute_forward_odds(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the forward-pass odds: ``x[i] = emissions[i] * (1 + transitions[i - 1] * x[i - 1]) / (1 + x[i - 1])``."""
    return _prefix_scan(
        emissions * np.append(1.0, transitions)[: len(emissions)],
        emissions,
        np.ones(len(emissions)),
    )


def _prefix_scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve the recurrence ``x[i] = (a[i] * x[i - 1] + b[i]) / (c[i] * x[i - 1] + 1)`` with initial state 0.

    Two steps compose into one of the same form, so the scan combines adjacent steps, recurses on the half-length
    sequence and fills in the remaining values. Each level takes a few array operations, regardless of text length.
    """
    if len(b) < 2:
        return b
    a1 = a[:-1:2]
    b1 = b[:-1:2]
    c1 = c[:-1:2]
    a2 = a[1::2]
    b2 = b[1::2]
    c2 = c[1::2]
    scale = 1 / (c2 * b1 + 1)
    values = b.copy()
    values[1::2] = _prefix_scan(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    previous = values[1:-1:2]
    values[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return values
