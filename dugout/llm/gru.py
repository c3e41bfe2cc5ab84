"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_weights(inputs: int, hidden: int, random: np.random.Generator) -> Weights:
    """Random weights; the first axis of ``w``, ``u`` and ``b`` is the direction of reading."""
    draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[-2] if len(shape) > 1 else shape[0])).astype(np.float32)
    return {"w": draw(2, inputs, 3 * hidden), "u": draw(2, hidden, 3 * hidden), "b": np.zeros((2, 1, 3 * hidden), np.float32),
            "attend": draw(2 * hidden), "out": draw(2 * hidden), "bias": np.zeros(1, np.float32)}


def forward(weights: Weights, x: np.ndarray, present: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
    """The probability of each sequence; ``x`` is (step, sequence, input), ``present`` (step, sequence) marks real steps."""
    hidden = weights["u"].shape[1]
    both = np.stack([x, x[::-1]], axis=1)
    given = both @ weights["w"] + weights["b"]
    h = np.zeros((2, x.shape[1], hidden), np.float32)
    states, kept = np.empty((len(x), *h.shape), np.float32), []
    for t in range(len(x)):
        recalled = h @ weights["u"]
        gates = _sigmoid(given[t, ..., :2 * hidden] + recalled[..., :2 * hidden])
        z, r, q = gates[..., :hidden], gates[..., hidden:], recalled[..., 2 * hidden:]
        new = np.tanh(given[t, ..., 2 * hidden:] + r * q)
        if keep:
            kept.append((h, z, r, q, new))
        h = new + z * (h - new)
        states[t] = h
    read = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
    energy = np.where(present, read @ weights["attend"], -1e9)
    share = np.exp(energy - energy.max(0))
    share /= share.sum(0)
    pooled = np.einsum("tb,tbh->bh", share, read)
    return _sigmoid(pooled @ weights["out"] + weights["bias"]), (both, kept, read, share, pooled)


def gradients(weights: Weights, error: np.ndarray, seen: tuple) -> Weights:
    """Gradients of all weights from the error of each sequence's logit."""
    both, kept, read, share, pooled = seen
    hidden = weights["u"].shape[1]
    to_pooled = error[:, None] * weights["out"]
    to_share = np.einsum("bh,tbh->tb", to_pooled, read)
    to_energy = share * (to_share - (share * to_share).sum(0))
    to_read = share[..., None] * to_pooled + to_energy[..., None] * weights["attend"]
    to_states = np.stack([to_read[..., :hidden], to_read[::-1, :, hidden:]], axis=1)
    to_given, to_u = np.empty((*both.shape[:3], 3 * hidden), np.float32), np.zeros_like(weights["u"])
    to_h = np.zeros_like(to_states[0])
    for t in reversed(range(len(both))):
        h, z, r, q, new = kept[t]
        to_h = to_h + to_states[t]
        to_new = to_h * (1 - z) * (1 - new * new)
        to_gates = np.concatenate([to_h * (h - new) * z * (1 - z), to_new * q * r * (1 - r)], axis=2)
        to_recalled = np.concatenate([to_gates, to_new * r], axis=2)
        to_given[t] = np.concatenate([to_gates, to_new], axis=2)
        to_u += np.swapaxes(h, 1, 2) @ to_recalled
        to_h = to_h * z + to_recalled @ np.swapaxes(weights["u"], 1, 2)
    return {"w": np.einsum("tdbi,tdbg->dig", both, to_given, optimize=True), "u": to_u, "b": to_given.sum((0, 2))[:, None],
            "attend": np.einsum("tbh,tb->h", read, to_energy), "out": pooled.T @ error, "bias": error.sum(keepdims=True)}


def train(x: np.ndarray, present: np.ndarray, target: np.ndarray, hidden: int = 8, epochs: int = 25, batch: int = 1024,
          rate: float = 0.02, seed: int = 1) -> Weights:
    """Fit a network by Adam to sequences (step, sequence, input) and their targets (0 or 1)."""
    random = np.random.default_rng(seed)
    weights = new_weights(x.shape[2], hidden, random)
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    batch, step = min(batch, max(32, len(target) // 8)), 0
    for _ in range(epochs):
        order = random.permutation(len(target))
        for i in range(0, len(order), batch):
            some, step = order[i:i + batch], step + 1
            score, seen = forward(weights, x[:, some], present[:, some], keep=True)
            for k, g in gradients(weights, ((score - target[some]) / len(some)).astype(np.float32), seen).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                weights[k] = (weights[k] - rate * mean[k] / (1 - 0.9 ** step)
                              / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return weights
