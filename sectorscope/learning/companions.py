"""Activity co-occurrence model built from exact counts. Weak association rules are not pruned."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.amounts import round_score
from sectorscope.operators.baskets import item_counts, pair_counts

# The model has at most one rule per pair of codes, so it doesn't grow with the number of companies.
MAX_MODEL_ROWS = 10_000_000

# Smoothing pseudocount added to each activity's company count, so rare activities aren't overweighted.
_PRIOR_COMPANIES = 5


class CooccurrenceModel(NamedTuple):
    """Sorted activity `codes`, their company counts (`holders`) and co-occurrence weights (`votes`) in CSR format."""

    codes: np.ndarray
    holders: np.ndarray
    offsets: np.ndarray
    companions: np.ndarray
    votes: np.ndarray

    def affinities(self, input_codes: Sequence[str]) -> np.ndarray:
        """Score each of `codes` by its total affinity with `input_codes`. The input codes themselves score -1."""
        input_indices = np.searchsorted(self.codes, input_codes)
        scores = np.zeros(len(self.codes))
        for index in input_indices:
            row_slice = slice(self.offsets[index], self.offsets[index + 1])
            scores[self.companions[row_slice]] += self.votes[row_slice] / (
                self.holders[index] + _PRIOR_COMPANIES
            )
        scores[input_indices] = -1
        return scores.round(12)


def fit_cooccurrence_model(baskets: DataFrame) -> CooccurrenceModel:
    """Count co-occurrences in Spark and collect them into a model that tasks can use for scoring.

    For each of its activities, a company splits a weight of 1 evenly across its other activities. Affinity
    is a co-occurring activity's share of that weight, so highly diversified companies add little to any pair.
    """
    other_item_count = F.size("items") - 1
    pair_weights = pair_counts(
        baskets.where(other_item_count > 0).withColumn(
            "owners", F.col("owners") / other_item_count
        )
    )
    codes, company_counts = _collect_bounded_columns(item_counts(baskets), "item")
    *pair_columns, weights = _collect_bounded_columns(
        pair_weights.withColumn("owners", round_score(F.col("owners"))), "item_a"
    )
    indices_a, indices_b = (np.searchsorted(codes, column) for column in pair_columns)
    sources = np.r_[indices_a, indices_b]
    targets = np.r_[indices_b, indices_a]
    order = np.argsort(sources)
    offsets = np.searchsorted(sources[order], np.arange(len(codes) + 1))
    return CooccurrenceModel(
        codes, company_counts, offsets, targets[order], np.r_[weights, weights][order]
    )


def _collect_bounded_columns(counts: DataFrame, sort_column: str) -> list[np.ndarray]:
    table = counts.limit(MAX_MODEL_ROWS + 1).toArrow()
    if len(table) > MAX_MODEL_ROWS:
        raise ValueError(
            f"over {MAX_MODEL_ROWS} codes or pairs of codes: too many for an activity classification"
        )
    return [column.to_numpy() for column in table.sort_by(sort_column).columns]
