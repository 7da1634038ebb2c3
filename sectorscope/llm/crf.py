"""A linear-chain conditional random field (CRF) that tags each word as inside or outside a span.

With two tags, a tag sequence's score is the sum of the attribute weights of its inside words, plus a
transition weight for each adjacent pair of inside words. Sequences are concatenated into one chain
with no transitions across sequence boundaries, so variable-length batches can be vectorised.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from sectorscope.llm.training import minimise

PREFIX_LENGTHS = (3, 4, 5, 6, 7)

_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_SCORE = 30.0


class Words(NamedTuple):
    """Words stored as spans of `codes`. `bounds` holds each sequence's first word index, then the total word count."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def is_first(self) -> np.ndarray:
        mask = np.zeros(len(self.starts) + 1, bool)
        mask[self.bounds] = True
        return mask[:-1]

    def attributes(self) -> np.ndarray:
        """Return 64-bit hashes of each word and its prefixes, with one row per attribute type and one column per word."""
        powers = np.cumprod(np.full(len(self.codes), _HASH_BASE, np.uint64))
        prefix_hashes = np.r_[np.uint64(0), np.cumsum(powers * self.codes)]
        inverse_powers = np.cumprod(
            np.full(len(self.codes), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        start_hashes = prefix_hashes[self.starts]
        shift = inverse_powers[self.starts] * np.uint64(_HASH_BASE)
        stops = [
            self.ends,
            *(np.minimum(self.starts + length, self.ends) for length in PREFIX_LENGTHS),
        ]
        return np.stack(
            [
                (prefix_hashes[stop] - start_hashes) * shift + np.uint64(kind)
                for kind, stop in enumerate(stops)
            ]
        )


class Tagger(NamedTuple):
    """A fitted CRF. `weights` has one entry per `known` attribute, plus a trailing zero for unknown attributes."""

    known: pd.Index
    weights: np.ndarray
    bias: float
    transition: float

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability of being inside a span, given its full sequence."""
        scores = self.bias + self.weights[
            _index_attributes(words.attributes(), self.known)
        ].sum(axis=0)
        return forward_backward(scores, self.transition, words.is_first()).inside


class Posterior(NamedTuple):
    inside: np.ndarray
    inside_pairs: float
    log_partition: float


def find_words(texts: Sequence[str]) -> tuple[Words, np.ndarray]:
    """Tokenise texts into alphanumeric runs. Return the words and each text's start offset in `codes`."""
    codes, offsets = _normalise_code_points(texts)
    boundaries = np.flatnonzero(np.diff(codes != 0, prepend=False))
    return (
        Words(
            codes,
            boundaries[::2],
            boundaries[1::2],
            np.searchsorted(boundaries[::2], offsets),
        ),
        offsets,
    )


def pack_pretokenised_words(words: Sequence[str], bounds: np.ndarray) -> Words:
    """Pack pre-tokenised sequences into a `Words` batch."""
    codes, offsets = _normalise_code_points(words)
    return Words(codes, offsets[:-1], offsets[1:] - 1, bounds)


def fit_tagger(words: Words, is_inside: np.ndarray, l2_penalty: float = 0.1) -> Tagger:
    """Fit the CRF by L2-regularised maximum likelihood. Only attributes seen on an inside word get a weight."""
    if not is_inside.any():
        return Tagger(pd.Index([], dtype=np.uint64), np.zeros(1), -_MAX_SCORE, 0.0)
    attributes = words.attributes()
    is_first = words.is_first()
    known_attributes = pd.Index(np.unique(attributes[:, is_inside]))
    attribute_ids = _index_attributes(attributes, known_attributes)
    _, word_indices = np.nonzero(attribute_ids >= 0)
    active_attribute_ids = attribute_ids[attribute_ids >= 0]
    inside_pairs = np.count_nonzero(is_inside[:-1] & is_inside[1:] & ~is_first[1:])

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (bias, transition) = parameters[:-2], parameters[-2:]
        scores = bias + np.bincount(
            word_indices, weights[active_attribute_ids], len(is_inside)
        )
        scores = np.clip(scores, -_MAX_SCORE, _MAX_SCORE)
        posterior = forward_backward(scores, transition, is_first)
        loss = (
            posterior.log_partition
            - scores[is_inside].sum()
            - transition * inside_pairs
        )
        residuals = posterior.inside - is_inside
        weight_gradient = np.bincount(
            active_attribute_ids, residuals[word_indices], len(known_attributes)
        )
        gradient = np.r_[
            weight_gradient, residuals.sum(), posterior.inside_pairs - inside_pairs
        ]
        return (
            loss + l2_penalty * (parameters @ parameters) / 2,
            gradient + l2_penalty * parameters,
        )

    fitted_parameters = minimise(objective, len(known_attributes) + 2, tolerance=1e-3)
    return Tagger(
        known_attributes, np.r_[fitted_parameters[:-2], 0.0], *fitted_parameters[-2:]
    )


def forward_backward(
    scores: np.ndarray, transition: float, is_first: np.ndarray
) -> Posterior:
    """Compute exact marginals, the expected number of adjacent inside pairs, and the log partition function."""
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    transition_factor = np.exp(transition)
    has_previous = ~is_first
    has_next = np.roll(has_previous, -1)
    forward = _prefix_scan_odds(
        odds * transition_factor * has_previous, odds, has_previous * 1.0
    )
    backward = _prefix_scan_odds(
        (odds * transition_factor * has_next)[::-1], odds[::-1], has_next[::-1] * 1.0
    )[::-1]

    inside_odds = forward * backward / odds
    previous_forward = np.roll(forward, 1) * has_previous
    pair_weights = transition_factor * previous_forward * backward
    pair_marginals = pair_weights / (1 + previous_forward + backward + pair_weights)
    return Posterior(
        inside_odds / (1 + inside_odds), pair_marginals.sum(), np.log1p(forward).sum()
    )


def _prefix_scan_odds(
    gain: np.ndarray, base: np.ndarray, damping: np.ndarray
) -> np.ndarray:
    """Solve the recurrence x[t] = (gain[t] * x[t-1] + base[t]) / (damping[t] * x[t-1] + 1), with x[-1] = 0.

    Two steps compose into one of the same form. Composing adjacent steps halves the chain, so the scan
    takes O(log n) array operations and O(n) total work.
    """
    if len(base) <= 1:
        return base
    even = slice(0, len(base) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (damping[odd] * base[even] + 1)
    values = np.empty(len(base))
    values[odd] = _prefix_scan_odds(
        (gain[odd] * gain[even] + base[odd] * damping[even]) * scale,
        (gain[odd] * base[even] + base[odd]) * scale,
        (damping[odd] * gain[even] + damping[even]) * scale,
    )
    previous = values[1:-1:2]
    values[0] = base[0]
    values[2::2] = (gain[2::2] * previous + base[2::2]) / (damping[2::2] * previous + 1)
    return values


def _index_attributes(attributes: np.ndarray, known_attributes: pd.Index) -> np.ndarray:
    return known_attributes.get_indexer(attributes.ravel()).reshape(attributes.shape)


def _normalise_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points and text offsets. Zero terminates each text and replaces non-alphanumerics."""
    codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
    lookup_table = np.zeros(codes.max(initial=0) + 1, np.uint32)
    lookup_table[codes] = 1
    for code in np.flatnonzero(lookup_table):
        lookup_table[code] = ord(chr(code).lower()[0]) if chr(code).isalnum() else 0
    return lookup_table.take(codes), np.cumsum([0, *(len(text) + 1 for text in texts)])
