"""A text classifier that predicts a probability for each domain in a labelled dataset."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.batches import (
    lists_to_matrix,
    flatten_to_bytes,
    map_slices,
    matrix_to_lists,
    text_of,
)
from sectorscope.llm.training import labelled_sample, minimise

MAX_TRAINING_ROWS = 8000

_FEATURE_BITS = 9
_L2_PENALTY = 1e-3


class DomainClassifier(NamedTuple):
    """Softmax regression on hashed byte bigrams of the full text. `weights` has one column per domain."""

    domains: tuple[str, ...]
    weights: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        return _softmax(_extract_features(texts) @ self.weights)


def fit_domain_classifier(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
    domain_column: str = "domain",
) -> DomainClassifier:
    """Fit a domain classifier on at most `max_rows` labelled documents, sampled by ID hash.

    Rows with a null domain are ignored, and duplicate IDs count once. If there are no labelled rows,
    the classifier assigns every text to the single domain `unknown`.
    """
    domain_labels_df = labels_df.select(id_column, F.col(domain_column).cast("string"))
    sample_df = labelled_sample(
        documents_df.select(id_column, text_column), domain_labels_df, max_rows
    )
    features = map_slices(
        text_of("text"),
        lambda texts: matrix_to_lists(_extract_features(texts)),
        "array<float>",
    )
    examples = (
        sample_df.select(F.xxhash64("id").alias("rank"), "label", features.alias("x"))
        .toArrow()
        .sort_by("rank")
    )
    if not len(examples):
        return DomainClassifier(("unknown",), np.zeros((2**_FEATURE_BITS + 1, 1)))
    inputs = lists_to_matrix(examples["x"].combine_chunks())
    domains, label_indices = np.unique(
        examples["label"].to_numpy(), return_inverse=True
    )
    one_hot_labels = np.eye(len(domains))[label_indices]

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        posteriors = _softmax(
            (inputs @ parameters.reshape(-1, len(domains)).astype(np.float32)).astype(
                float
            )
        )
        loss = (
            -np.log((posteriors * one_hot_labels).sum(axis=1) + 1e-300).sum()
            + _L2_PENALTY * (parameters @ parameters) / 2
        )
        return (
            loss,
            (inputs.T @ (posteriors - one_hot_labels).astype(np.float32)).ravel()
            + _L2_PENALTY * parameters,
        )

    weights = minimise(objective, inputs.shape[1] * len(domains), iterations=100)
    return DomainClassifier(tuple(domains), weights.reshape(-1, len(domains)))


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative frequencies of hashed byte bigrams, plus a bias term."""
    data, offsets = flatten_to_bytes(texts)
    lengths = np.diff(offsets)
    previous_bytes = np.roll(data, 1).astype(np.uint32)
    previous_bytes[offsets[:-1][lengths > 0]] = 0
    bigram_hashes = (previous_bytes << 8 | data) * np.uint32(0x9E3779B1) >> (
        32 - _FEATURE_BITS
    )
    flat_indices = (
        np.repeat(np.arange(len(texts)) << _FEATURE_BITS, lengths) + bigram_hashes
    )
    counts = np.bincount(flat_indices, minlength=len(texts) << _FEATURE_BITS).reshape(
        len(texts), -1
    )
    frequencies = counts / np.maximum(lengths, 1)[:, None]
    return np.column_stack([np.sqrt(frequencies), np.ones(len(texts))]).astype(
        np.float32
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
