"""Shared training utilities for the small classifiers: bounded sampling and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.scratch import materialize

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def labelled_sample(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return `(id, label, text)` for the `limit` ids with the smallest hash that have both a text row and a label.

    `texts` is `(id, text)` and `labels` is `(id, label)`. Duplicate ids resolve to the maximum text and label.
    The ids are sampled first and then broadcast, so text outside the sample is never shuffled.
    """
    texts = texts.toDF("id", "text")
    valid_labels = labels.toDF("id", "label").dropna()
    matched = (
        valid_labels.groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id"), "id", "left_semi")
    )
    sampled = materialize(matched.orderBy(F.xxhash64("id")).limit(limit))
    return (
        texts.join(F.broadcast(sampled), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )


def minimise(
    objective: Objective, num_params: int, iterations: int = 60, tolerance: float = 1e-5
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS, starting from zero. `objective` returns `(loss, gradient)`."""
    params = np.zeros(num_params)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(iterations):
        step = -_newton_step(gradient, history)
        new_loss, new_gradient = objective(params + step)
        while (
            not new_loss <= loss + 1e-4 * (gradient @ step)
            and np.abs(step).max() > 1e-12
        ):
            step /= 2
            new_loss, new_gradient = objective(params + step)
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        converged = loss - new_loss <= tolerance * abs(loss)
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if converged:
            break
    return params


def _newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - (grad_diff @ direction) / (step @ grad_diff)) * step
    return direction
