"""Resample a corpus to match target domain weights, using soft domain assignments.

A document with t tokens, domain posteriors p and sampling rate r adds r*t*p to the expected token
totals per domain. The rates are fitted by projected gradient descent on the squared distance between
those totals and their targets, with every rate constrained to be non-negative.

The distance is weighted by the inverse of G = sum(t * p * p'), and each document's gradient is divided
by its token count. A step size of one is then always stable, and updates each rate by the dot product
of p and a small shared vector. Rates therefore need not be stored: each task replays the previous steps
on its own rows. Each iteration scans the posteriors once and returns only per-domain totals.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.batches import (
    lists_to_matrix,
    flatten_to_bytes,
    map_slices,
    matrix_to_lists,
    text_of,
)
from sectorscope.llm.domains import DomainClassifier
from sectorscope.llm.rows import (
    deterministic_uniform,
    unused_column_name,
    with_struct_fields,
)
from sectorscope.scratch import materialize


class RateFit(NamedTuple):
    """The initial sampling rate, the gradient steps taken, and the resulting expected token totals per domain."""

    first_rate: float
    steps: Sequence[np.ndarray] = ()
    expected_tokens: Sequence[float] = ()

    def iterates(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replay all steps and return the sampling rates and the Nesterov lookahead point for the next step."""
        rates = lookahead = np.full(len(posteriors), self.first_rate, float)
        for i, step in enumerate(self.steps):
            prev_rates = rates
            rates = np.maximum(lookahead - posteriors @ step, 0)
            lookahead = rates + i / (i + 3) * (rates - prev_rates)
        return rates, lookahead


def fit_rates(
    memberships: DataFrame,
    shares: Sequence[float],
    budget: float = 1.0,
    tolerance: float = 1e-4,
    max_steps: int = 50,
) -> RateFit:
    """Fit sampling rates for `(tokens, posterior)` rows so that each domain gets its share of the token budget.

    `budget` is a multiple of the corpus token count. The fit converges when every total is within
    `tolerance` of its target, as a fraction of the mixture. If the targets are infeasible, it stops
    when the totals stall or after `max_steps`.
    """
    num_domains = len(shares)
    gram = _sum_over_rows(
        memberships,
        lambda tokens, posteriors: (posteriors.T * tokens) @ posteriors,
        num_domains**2,
    )
    gram = gram.reshape(num_domains, num_domains)
    gram_inv = np.linalg.pinv(gram, rcond=1e-9, hermitian=True)
    targets = np.asarray(shares) * budget * gram.sum()
    abs_tolerance = tolerance * targets.sum()

    totals = lookahead_totals = budget * gram.sum(axis=1)
    fit = RateFit(budget, (), totals)
    while len(fit.steps) < max_steps and np.abs(totals - targets).max() > abs_tolerance:
        next_fit = fit._replace(
            steps=(*fit.steps, gram_inv @ (lookahead_totals - targets))
        )
        totals, lookahead_totals = _compute_expected_tokens(
            memberships, next_fit, num_domains
        )
        has_stalled = np.abs(totals - fit.expected_tokens).max() <= abs_tolerance / 100
        fit = next_fit._replace(expected_tokens=totals)
        if has_stalled:
            break
    return fit


def with_mixing_rates(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    budget: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `n_tokens`, the per-domain `posterior`, the fitted `rate`, and `copies` (the stochastically rounded rate).

    The mixture targets `budget` times the corpus's whitespace-delimited token count. `weights` are
    normalised to sum to one over the classifier's domains: unknown domains are ignored, missing
    weights default to zero, and if all weights are zero, the domains are weighted equally.

    Null or empty text has no tokens, so its rate does not affect the totals. Duplicate rows are each
    counted and get the same number of copies. Existing columns with these four names are overwritten.
    """
    scores = _fit_rate_expression(documents, classifier, weights, budget, text_column)
    posterior = F.map_from_arrays(F.lit(list(classifier.domains)), "posterior")
    return with_struct_fields(
        documents, scores, ["n_tokens", "posterior", "rate"]
    ).withColumns(
        {
            "posterior": posterior,
            "copies": _sample_copy_count(F.col("rate"), seed, id_column, text_column),
        }
    )


def mix_documents(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    budget: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Resample the corpus, emitting each row unchanged `copies` times (see `with_mixing_rates`)."""
    temp_col = unused_column_name(documents)
    scored_df = documents.withColumn(
        temp_col,
        _fit_rate_expression(documents, classifier, weights, budget, text_column),
    )
    copies = _sample_copy_count(F.col(temp_col)["rate"], seed, id_column, text_column)
    return scored_df.withColumn(
        temp_col, F.explode(F.array_repeat(F.lit(True), copies.cast("int")))
    ).drop(temp_col)


def _fit_rate_expression(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    budget: float,
    text_column: str,
) -> Column:
    """Fit the rates and return the scoring expression. Documents are classified twice to avoid shuffling text."""
    if budget < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("the budget and the weights must not be negative")
    shares = np.array(
        [weights.get(domain, 0.0) for domain in classifier.domains], float
    )
    shares = shares if shares.any() else np.ones(len(shares))
    scored_df = documents.select(
        _score_document(text_column, classifier, RateFit(budget)).alias("document")
    )
    memberships = materialize(
        scored_df.select(
            F.col("document.n_tokens").alias("tokens"), "document.posterior"
        )
    )
    return _score_document(
        text_column, classifier, fit_rates(memberships, shares / shares.sum(), budget)
    )


def _score_document(
    text_column: str, classifier: DomainClassifier, fit: RateFit
) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        posteriors = classifier.posteriors(texts)
        fields = [
            _count_tokens(texts),
            matrix_to_lists(posteriors),
            fit.iterates(posteriors)[0],
        ]
        return pa.StructArray.from_arrays(fields, ["n_tokens", "posterior", "rate"])

    return map_slices(
        text_of(text_column),
        score_batch,
        "struct<n_tokens:bigint,posterior:array<double>,rate:double>",
    )


def _count_tokens(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_to_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_space = np.r_[True, is_space]
    follows_space[offsets] = True
    return np.diff(
        np.searchsorted(np.flatnonzero(follows_space[:-1] & ~is_space), offsets)
    )


def _sample_copy_count(
    rate: Column, seed: int, id_column: str, text_column: str
) -> Column:
    return F.floor(rate + deterministic_uniform(id_column, text_column, F.lit(seed)))


def _compute_expected_tokens(
    memberships: DataFrame, fit: RateFit, num_domains: int
) -> np.ndarray:
    """Return the expected token totals per domain at the current rates and at the lookahead point."""

    def sum_batch(tokens: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
        return (np.stack(fit.iterates(posteriors)) * tokens) @ posteriors

    return _sum_over_rows(memberships, sum_batch, 2 * num_domains).reshape(
        2, num_domains
    )


def _sum_over_rows(
    memberships: DataFrame,
    partial_sum: Callable[[np.ndarray, np.ndarray], np.ndarray],
    num_cells: int,
) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(num_cells)
        for batch in batches:
            total += partial_sum(
                batch["tokens"].to_numpy(), lists_to_matrix(batch["posterior"])
            ).ravel()
        yield pa.record_batch({"cell": np.arange(num_cells), "value": total})

    sums_df = (
        memberships.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    sums_by_cell = dict(sums_df.collect())
    return np.array([sums_by_cell.get(cell, 0.0) for cell in range(num_cells)])
