"""Training loop shared by the small numpy networks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def adam(
    params: dict[str, np.ndarray],
    gradient: Callable[[dict[str, np.ndarray], np.ndarray], dict[str, np.ndarray]],
    rows: int,
    steps: int,
    batch: int = 256,
    rate: float = 3e-3,
    seed: int = 7,
) -> dict[str, np.ndarray]:
    """Adam over random batches of row numbers, its rate falling to zero."""
    rng = np.random.default_rng(seed)
    first = {k: np.zeros_like(v) for k, v in params.items()}
    second = {k: np.zeros_like(v) for k, v in params.items()}
    for step in range(1, steps + 1):
        for k, g in gradient(params, rng.integers(0, rows, min(batch, rows))).items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            size = rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            params[k] = (params[k] - size * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(params[k].dtype)
    return params


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)
